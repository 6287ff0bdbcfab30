"""Registry mapping each analysis name to a function of the sources and run dates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from routebook.analytics import (
    controls,
    estimates,
    feeds,
    hierarchies,
    selling,
    shortage_risk,
)
from routebook.dates import RunDates
from routebook.sources import Sources

ANALYSES: dict[str, Callable[[Sources, RunDates], DataFrame]] = {
    "visit_plan_adherence": lambda src, run: controls.compute_plan_adherence(src),
    "trip_stock_reconciliation": lambda src, run: controls.reconcile_stock(src),
    "order_price_check": lambda src, run: controls.compute_price_deviations(src),
    "center_proposal_coverage": lambda src, run: controls.compute_proposal_coverage(
        src, run.business_day
    ),
    "route_day_scorecard": lambda src, run: selling.summarize_route_days(src),
    "order_scheme_free_goods": lambda src, run: selling.compute_free_goods(src),
    "hierarchy_closure": lambda src, run: hierarchies.build_ancestor_closure(src),
    "product_tree_order_rollup": lambda src, run: hierarchies.roll_up_orders(src),
    "approx_product_reach": lambda src, run: estimates.estimate_product_reach(src),
    "approx_visit_duration": lambda src, run: estimates.estimate_visit_durations(src),
    "local_run_dates": lambda src, run: feeds.get_arrival_days(src),
    "sync_header_versions": lambda src, run: feeds.count_header_versions(src),
    "delivery_shortage_risk": shortage_risk.score_last_week,
}
