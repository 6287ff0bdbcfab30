"""Run the analyses on a directory of extracts, using the run dates from ``routebook.trial``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routebook.analytics import (
    controls,
    estimates,
    feeds,
    hierarchies,
    selling,
    shortage_risk,
)
from routebook.trial import TRIAL_RUN, trial_sources


def visit_plan_adherence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count missed and unplanned retailers per route and working day."""
    return controls.compute_plan_adherence(trial_sources(spark, source_dir))


def trip_stock_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile loaded stock against delivered and unloaded stock per trip and product."""
    return controls.reconcile_stock(trial_sources(spark, source_dir))


def order_price_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare order line prices with the base price effective at order time."""
    return controls.compute_price_deviations(trial_sources(spark, source_dir))


def center_proposal_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each center's van stock proposals for the business day."""
    src = trial_sources(spark, source_dir)
    return controls.compute_proposal_coverage(src, TRIAL_RUN.business_day)


def hierarchy_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all ancestors of each product and list entry, with cycles flagged."""
    return hierarchies.build_ancestor_closure(trial_sources(spark, source_dir))


def product_tree_order_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up monthly ordered pieces and value through the product hierarchy."""
    return hierarchies.roll_up_orders(trial_sources(spark, source_dir))


def approx_product_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct retailers per product and month."""
    return estimates.estimate_product_reach(trial_sources(spark, source_dir))


def approx_visit_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate visit duration percentiles per center and month."""
    return estimates.estimate_visit_durations(trial_sources(spark, source_dir))


def local_run_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count changes per local arrival date, with the load windows for a run on that date."""
    return feeds.get_arrival_days(trial_sources(spark, source_dir))


def sync_header_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare app versions in sync request headers with the logged versions, per day."""
    return feeds.count_header_versions(trial_sources(spark, source_dir))


def delivery_shortage_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the last week's delivery lines with a model trained on all earlier lines."""
    return shortage_risk.score_last_week(trial_sources(spark, source_dir), TRIAL_RUN)


def route_day_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize retailers visited and sold to, visit time, sales and fill rate by route and day."""
    return selling.summarize_route_days(trial_sources(spark, source_dir))


def order_scheme_free_goods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the highest qualifying tier and free pieces per ordered product and scheme."""
    return selling.compute_free_goods(trial_sources(spark, source_dir))
