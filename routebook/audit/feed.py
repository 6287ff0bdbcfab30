"""Load edits into the audit table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, isnotnull, lit
from pyspark.sql.types import StructType

from routebook.audit.assignments import EDIT_MONTH_PARTITION
from routebook.audit.catalogs import Catalog, build_all_catalogs
from routebook.dates import DayRange, RunDates
from routebook.functions.clock import truncate_to_minute
from routebook.functions.text import parse_id, person_name
from routebook.operators.grouping import least_per_key, union_all
from routebook.operators.lookups import enrich, optional, required
from routebook.parallel import run_in_parallel
from routebook.scratch import materialized, scratch_space
from routebook.sinks import Table, Warehouse
from routebook.sinks.merge import Merge
from routebook.sources import Sources

AUDIT_TABLE = "catalog_edits"
CATALOGS_PER_QUERY = 5

AUDIT_SCHEMA = """
    instance string, module string, code string, modified_date timestamp_ntz,
    description string, active boolean, created_date timestamp_ntz,
    creator_code string, creator_name string,
    editor_id bigint, editor_code string, editor_name string,
    log_id bigint, ip_address string, activity_code string, module_name string,
    load_type string, ingested_on date, ingested_at timestamp"""

_MERGE = Merge(
    keys=("modified_date", "code", "module", "instance"),
    rank=("source_id",),
    winner=least_per_key,
    partition=EDIT_MONTH_PARTITION,
    keep=("ingested_on", "ingested_at"),
)


def get_audit_window(run_dates: RunDates) -> DayRange:
    """Return the date range from the first loaded day through the run date."""
    return DayRange(run_dates.days.first, run_dates.today)


def load_audit(
    src: Sources,
    warehouse: Warehouse,
    window: DayRange | None = None,
    catalogs: Sequence[Catalog] | None = None,
    run_id: str | None = None,
) -> None:
    """Load the edits in ``window``, defaulting to yesterday and today across all catalogs."""
    window = window or get_audit_window(RunDates.on())
    merge_edits(
        src, warehouse, window, catalogs or build_all_catalogs(src, window.last)
    )
    append_product_edits(src, warehouse, window, run_id)


@scratch_space()
def merge_edits(
    src: Sources, warehouse: Warehouse, window: DayRange, catalogs: Sequence[Catalog]
) -> None:
    """Upsert edits from 00:00 on the window's first day through 00:00 on its last day.

    Existing edits have their labels updated and keep their original ingestion time.
    """
    edits = _union_in_batches(
        [_get_catalog_edits(catalog, window) for catalog in catalogs]
    )
    edits = edits.withColumn("editor_id", parse_id("modified_by"))
    audit_rows = _to_audit_rows(src, edits, "upsert", window, *_MERGE.rank)
    _open_table(warehouse)
    _MERGE.run(audit_rows, warehouse, AUDIT_TABLE, window.last)


def append_product_edits(
    src: Sources, warehouse: Warehouse, window: DayRange, run_id: str | None = None
) -> None:
    """Append the window's product edits, joined to the activity log on editor and minute.

    The window covers whole days and rows are not deduplicated, so overlapping runs write
    duplicates. Only a retry with the same ``run_id`` is idempotent.
    """
    edits = src.products.filter(window.covers("modified_date")).withColumns(
        {
            "module": lit("01_Product"),
            "code": col("product_code"),
            "description": col("full_description"),
            "editor_id": parse_id("modified_by"),
            "minute": truncate_to_minute("modified_date"),
        }
    )
    activity = (
        src.logs("ACTIVITY")
        .filter(window.covers("log_date") & isnotnull("module_name"))
        .withColumn("minute", truncate_to_minute("log_date"))
    )
    join_keys = {"editor_id": "user_id", "minute": "minute"}
    edits_with_activity = enrich(
        edits,
        required(
            activity, join_keys, "log_id", "ip_address", "activity_code", "module_name"
        ),
    )
    audit_rows = _to_audit_rows(src, edits_with_activity, "insert", window)
    _open_table(warehouse).append(audit_rows, batch=run_id)


def _open_table(warehouse: Warehouse) -> Table:
    table = warehouse.table(AUDIT_TABLE, _MERGE.partition)
    table.create(StructType.fromDDL(AUDIT_SCHEMA))
    return table


def _get_catalog_edits(catalog: Catalog, window: DayRange) -> DataFrame:
    changed_in_window = window.between_midnights(catalog.changed_at)
    return catalog.rows.filter(changed_in_window | expr(catalog.always)).selectExpr(
        "instance",
        f"'{catalog.module}' AS module",
        f"{catalog.code} AS code",
        f"{catalog.description} AS description",
        f"{catalog.source_id} AS source_id",
        "active",
        "created_by",
        "created_date",
        "modified_by",
        "modified_date",
    )


def _union_in_batches(edits: Sequence[DataFrame]) -> DataFrame:
    """Union the edits of all catalogs, materializing them in batches to keep query plans small.

    Spark re-plans a query after each stage completes. With all catalogs in one query,
    planning takes longer than reading a day's edits.
    """
    if len(edits) <= CATALOGS_PER_QUERY:
        return union_all(edits)
    offsets = range(0, len(edits), CATALOGS_PER_QUERY)
    tasks = [
        partial(materialized, union_all(edits[i : i + CATALOGS_PER_QUERY]))
        for i in offsets
    ]
    return union_all(run_in_parallel(edits[0].sparkSession, tasks))


def _to_audit_rows(
    src: Sources,
    edits: DataFrame,
    load_type: str,
    window: DayRange,
    *extra_columns: str,
) -> DataFrame:
    """Look up creators and editors once for all catalogs, and conform to the audit schema."""
    user_name = person_name()
    enriched_edits = enrich(
        edits,
        optional(
            src.app_users,
            {"created_by": "user_id"},
            creator_code="user_code",
            creator_name=user_name,
        ),
        optional(
            src.app_users,
            {"editor_id": "user_id"},
            editor_code="user_code",
            editor_name=user_name,
        ),
    ).withColumns(
        {
            "load_type": lit(load_type),
            "ingested_on": lit(window.last),
            "ingested_at": current_timestamp(),
        }
    )
    audit_schema = StructType.fromDDL(AUDIT_SCHEMA)
    return enriched_edits.to(
        StructType(
            [
                *audit_schema,
                *(enriched_edits.schema[column] for column in extra_columns),
            ]
        )
    )
