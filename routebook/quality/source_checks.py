"""Data quality rules for raw extracts, applied before master-data filters can hide bad rows."""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from routebook.codes import DELIVERY_ADDRESS
from routebook.dates import RunDates
from routebook.functions.visit_plans import WEEKDAYS
from routebook.operators.documents import lines_lookup
from routebook.operators.expectations import not_null
from routebook.operators.lookups import enrich, optional
from routebook.parallel import run_in_parallel
from routebook.quality.publishing import publish, publish_valid_rows, record_rule_counts
from routebook.sinks import Warehouse
from routebook.sources import Sources

USABLE_VISIT_PLANS_TABLE = "usable_visit_plans"

_RETAILER_AND_CENTER_RULES = {
    "valid_retailer_code": "retailer_code IS NOT NULL",
    "valid_sales_center": "center_code IS NOT NULL",
}

WARNING_RULES = {
    "retailers": {
        **not_null("retailer_code", "retailer_name"),
        "has_delivery_address": f"""exists(addresses, a -> a.active
            AND a.address_type = {DELIVERY_ADDRESS} AND coalesce(a.street, a.city) IS NOT NULL)""",
    },
    "skus": not_null("product_code"),
    "visit_plans": {
        **_RETAILER_AND_CENTER_RULES,
        "active_records_only": "active AND retailer_active AND center_active",
    },
    "tray_vouchers": {"valid_org": "legal_entity_code IS NOT NULL"},
}

VISIT_PLAN_DROP_RULES = {
    "active_records_only": "active",
    "has_visit_schedule": f"visit_plan RLIKE '{'|'.join(WEEKDAYS.values())}'",
    **_RETAILER_AND_CENTER_RULES,
}


def _visit_plans(src: Sources) -> DataFrame:
    plans_df = src.links("ROUTE_RETAILER").select(
        "instance",
        "mapping_id",
        "sales_center_id",
        "route_id",
        "retailer_id",
        "visit_plan",
        "active",
    )
    return enrich(
        plans_df,
        optional(
            src.retailers, "retailer_id", "retailer_code", retailer_active="active"
        ),
        optional(
            src.sales_centers, "sales_center_id", "center_code", center_active="active"
        ),
    )


def _tray_voucher_lines(src: Sources) -> DataFrame:
    vouchers_df = src.headers("TRAY_VOUCHER")
    return enrich(
        vouchers_df.select("instance", "header_id", "sales_center_id"),
        lines_lookup(src.lines_of(vouchers_df), "line_id", "product_id", "qty"),
        optional(src.sales_centers, "sales_center_id", "legal_entity_code"),
    )


def check_extracts(src: Sources, warehouse: Warehouse, run_dates: RunDates) -> None:
    """Publish the monitored datasets unfiltered and record their rule counts.

    ``warehouse`` must be separate from the master-data warehouse, as some table names collide.
    """
    datasets = {
        "retailers": src.retailers,
        "skus": src.skus,
        "visit_plans": _visit_plans(src),
        "tray_vouchers": _tray_voucher_lines(src),
    }
    steps = [
        partial(publish, warehouse, name, datasets[name], WARNING_RULES[name])
        for name in WARNING_RULES
    ]
    record_rule_counts(
        warehouse, list(chain(*run_in_parallel(src.spark, steps))), run_dates.today
    )


def publish_usable_visit_plans(
    src: Sources, warehouse: Warehouse, run_dates: RunDates
) -> None:
    """Publish only valid visit plans and record how many were rejected by each rule."""
    plans_df = _visit_plans(src)
    rule_counts = publish_valid_rows(
        warehouse, USABLE_VISIT_PLANS_TABLE, plans_df, VISIT_PLAN_DROP_RULES
    )
    record_rule_counts(warehouse, rule_counts, run_dates.today)
