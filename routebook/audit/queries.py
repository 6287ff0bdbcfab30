"""Trial runs of the change audit; see ``routebook.trial``.

Each starts from an empty table, backfills edits up to yesterday and then runs today's load.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull

from routebook.audit import assignments, catalogs, feed
from routebook.dates import DayRange
from routebook.sources import Sources
from routebook.trial import TRIAL_RUN, open_trial

_WINDOWS = (DayRange(last=TRIAL_RUN.business_day), feed.get_audit_window(TRIAL_RUN))
_EDIT_COLUMNS = (
    "instance",
    "module",
    "code",
    "modified_date",
    "description",
    "creator_code",
    "editor_code",
)


def _load_and_read_audit(
    build_catalogs: Callable[[Sources], list[catalogs.Catalog]],
    spark: SparkSession,
    source_dir: str,
) -> DataFrame:
    src, warehouse = open_trial(spark, source_dir)
    audited_catalogs = build_catalogs(src)
    for window in _WINDOWS:
        feed.merge_edits(src, warehouse, window, audited_catalogs)
    return warehouse.read(feed.AUDIT_TABLE).select(*_EDIT_COLUMNS, "ingested_on")


def audit_master_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return edits to retailers, routes, sellers and SKUs."""
    return _load_and_read_audit(catalogs.master_catalogs, spark, source_dir)


def audit_list_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return edits to plants, national accounts, zip locations and postal codes."""
    return _load_and_read_audit(catalogs.list_catalogs, spark, source_dir)


def audit_term_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return edits to prices, taxes, discounts and schemes."""
    return _load_and_read_audit(catalogs.term_catalogs, spark, source_dir)


def audit_mapping_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return edits to visit plans and product distribution."""
    return _load_and_read_audit(catalogs.mapping_catalogs, spark, source_dir)


def audit_link_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return edits to promotion mappings, product group mappings and sales center configuration.

    Includes edits to the linked groups and centers as well as to the links themselves.
    """

    def build_catalogs(src: Sources) -> list[catalogs.Catalog]:
        return [
            *catalogs.build_link_catalogs(src, TRIAL_RUN.today),
            catalogs.build_assignment_catalog(src),
        ]

    return _load_and_read_audit(build_catalogs, spark, source_dir)


def audit_group_address_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return price list and promotion renames and deactivations, and retailer address edits."""
    return _load_and_read_audit(catalogs.group_address_catalogs, spark, source_dir)


def assignment_edit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return edits and deactivations of group assignments, lead times and plant supply links."""
    src, warehouse = open_trial(spark, source_dir)
    for window in _WINDOWS:
        assignments.log_assignment_edits(src, warehouse, window)
    return warehouse.read(assignments.ASSIGNMENT_LOG_TABLE)


def audit_product_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product edits joined to the activity log on editor and minute."""
    src, warehouse = open_trial(spark, source_dir)
    for window in _WINDOWS:
        feed.append_product_edits(src, warehouse, window)
    return warehouse.read(feed.AUDIT_TABLE).select(
        *_EDIT_COLUMNS,
        "editor_name",
        "log_id",
        "ip_address",
        "activity_code",
        "module_name",
        "ingested_on",
    )


def catalog_audit_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit products and core catalogs, then count rows by instance, module and load type."""
    src, warehouse = open_trial(spark, source_dir)
    audited_catalogs = catalogs.build_core_catalogs(src)
    for window in _WINDOWS:
        feed.load_audit(src, warehouse, window, audited_catalogs)
    return (
        warehouse.read(feed.AUDIT_TABLE)
        .groupBy("instance", "module", "load_type")
        .agg(
            count("*").alias("row_count"),
            count_if(col("ingested_on") == _WINDOWS[0].last).alias("first_run_rows"),
            count_if(isnull("editor_code")).alias("rows_without_editor"),
        )
    )


def audit_all_catalogs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the audit table for all thirty catalogs, without the wall-clock ``ingested_at``."""
    src, warehouse = open_trial(spark, source_dir)
    audited_catalogs = catalogs.build_all_catalogs(src, TRIAL_RUN.today)
    for window in _WINDOWS:
        feed.load_audit(src, warehouse, window, audited_catalogs)
    return warehouse.read(feed.AUDIT_TABLE).drop("ingested_at")
