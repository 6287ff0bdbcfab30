"""Audit log of who modified or deactivated an assignment, and which target was affected.

An assignment defines where a group applies, a center's delivery lead time, or its supplying plant.
The audit table records these edits at group or center level. This log has one row per edited link,
based on the link's own audit columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from routebook.dates import DayRange
from routebook.functions.text import parse_id
from routebook.operators.lookups import enrich, optional
from routebook.sinks import Warehouse
from routebook.sinks.merge import Merge
from routebook.sources import Sources

ASSIGNMENT_LOG_TABLE = "assignment_edits"
ASSIGNMENT_TYPES = ("APPLY", "LEAD_TIME", "CENTER_PLANT")
TARGET_COLUMNS = (
    "group_code",
    "center_code",
    "retailer_code",
    "channel_code",
    "location_code",
    "entry_code",
)

# Edits are sparse and span years, so daily partitions would create thousands of small files.
EDIT_MONTH_PARTITION = "trunc(to_date(modified_date), 'month')"

_MERGE = Merge(
    keys=("mapping_id", "modified_date", "instance"),
    rank=("source_id",),
    partition=EDIT_MONTH_PARTITION,
    keep=("ingested_on",),
)


def get_assignments(src: Sources) -> DataFrame:
    """Return all assignment links, active or not, enriched with the ``TARGET_COLUMNS`` codes."""
    return enrich(
        src.table("mappings").filter(col("map_type").isin(*ASSIGNMENT_TYPES)),
        optional(src.table("term_groups"), "group_id", "group_code"),
        optional(src.sales_centers, "sales_center_id", "center_code"),
        optional(src.retailers, "retailer_id", "retailer_code"),
        optional(src.list_values, {"channel_id": "lov_id"}, channel_code="lov_code"),
        optional(src.list_values, {"location_id": "lov_id"}, location_code="lov_code"),
        optional(src.list_values, "lov_id", entry_code="lov_code"),
    )


def log_assignment_edits(src: Sources, warehouse: Warehouse, window: DayRange) -> None:
    """Upsert edits from midnight on the window's first day through midnight on its last day.

    Existing edits have their attributes updated but keep their original ``ingested_on`` date.
    """
    edits = enrich(
        get_assignments(src)
        .filter(window.between_midnights("modified_date"))
        .withColumn("editor_id", parse_id("modified_by")),
        optional(src.app_users, {"created_by": "user_id"}, creator_code="user_code"),
        optional(src.app_users, {"editor_id": "user_id"}, editor_code="user_code"),
    ).select(
        "instance",
        "mapping_id",
        "modified_date",
        "map_type",
        *TARGET_COLUMNS,
        "is_included",
        "period_days",
        "active",
        "creator_code",
        "editor_code",
        lit(window.last).alias("ingested_on"),
        col("mapping_id").alias("source_id"),
    )
    _MERGE.run(edits, warehouse, ASSIGNMENT_LOG_TABLE, window.last)
