"""Van stock facts: proposals, loads, rejections and unloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from routebook.dates import DayRange, RunDates
from routebook.facts.dataset import rebuilt_fact, slice_fact
from routebook.facts.documents import Documents
from routebook.functions.quantities import (
    UNIT_COLUMNS,
    exact_value,
    total,
    match_unit_column,
    truncate_toward_zero,
)
from routebook.functions.text import person_name
from routebook.masters.pricing import base_piece_prices
from routebook.operators.documents import lines_lookup
from routebook.operators.grouping import count_occurrences
from routebook.operators.lookups import (
    active,
    enrich,
    optional,
    optional_many,
    required,
)
from routebook.sources import Sources

# Maps each quantity column of the unload fact to its REASON id; 0 means fresh goods.
UNLOAD_REASONS = {
    "fresh_qty": 0,
    "cold_qty": 1035,
    "damage_qty": 1003,
    "unsalable_qty": 1002,
}

# Centre code patterns for the daily load status table and the pending loads table.
STATUS_CENTER_PATTERN = "^02"
PENDING_CENTER_PATTERN = "^(02|012)"

_LOAD_STATUS_EXPR = (
    "decode(status, 'A', 'Cargo Aceptado', 'I', 'Cargo pendiente', status)"
)
_LOAD_AMOUNT_COLUMNS = ("qty", "unit_price", "line_value")
_LOAD_LINE_COLUMNS = ("product_id", "uom_id", *_LOAD_AMOUNT_COLUMNS)
_ROUTE_JOIN_KEYS = ["route_id", "sales_center_id"]


@slice_fact(
    Documents("PROPOSAL", dated_by="delivery_date"),
    tables={"submitted_van_proposals": "S", "accepted_van_proposals": "A"},
)
def van_stock_proposals(src: Sources, proposals: DataFrame, status: str) -> DataFrame:
    """Return the stock requested by sellers, in pieces and valued at each product base price.

    Submitted and accepted proposals are written to separate tables by delivery date. The route
    comes from the seller and must belong to the proposal's centre. Each line fans out to one row
    per historical product price, so ``order_value`` must not be summed across prices.
    """
    # Some source routes have the literal string 'NULL' as their code.
    routes = src.routes.filter("route_code <> 'NULL'")
    header_columns = (
        "instance",
        "status",
        "business_date",
        "center_code",
        "user_code",
        "route_code",
        "cost_center",
        "reference_no",
        "submitted_date",
    )
    proposals = enrich(
        proposals.filter(col("status") == status).drop("route_id"),
        required(src.sales_centers, "sales_center_id", "center_code"),
        required(src.app_users, "user_id", "user_code", "route_id"),
        required(routes, _ROUTE_JOIN_KEYS, "route_code", "cost_center"),
    )
    pieces = expr("qty * conversion_qty")
    price = col("term_value")
    return enrich(
        proposals.select(*header_columns, "header_id"),
        lines_lookup(
            src.doc_lines, "product_id", "qty", "conversion_qty", keep_empty=True
        ),
        optional(src.products, "product_id", "product_code", known_id="product_id"),
        optional_many(base_piece_prices(src), {"known_id": "product_id"}, "term_value"),
    ).select(
        *header_columns,
        "product_code",
        truncate_toward_zero(pieces).alias("pieces"),
        price.cast("decimal(18,2)").alias("base_price"),
        exact_value(pieces, price).cast("decimal(28,2)").alias("order_value"),
    )


def _get_accepted_loads(src: Sources, loads: DataFrame) -> DataFrame:
    return enrich(
        loads.filter("status = 'A'"),
        optional(src.sales_centers, "sales_center_id", "center_code"),
        optional(src.routes, _ROUTE_JOIN_KEYS, "route_code"),
    )


@slice_fact(Documents("LOAD"))
def van_load_allocation(src: Sources, loads: DataFrame) -> DataFrame:
    """Aggregate accepted loads by product, pivoting quantities into tray, bag and piece columns.

    One row per load and product. ``load_value`` also includes lines in other units. Duplicate
    headers all count towards the totals: each is joined once and weighted by its occurrence count.
    """
    load_keys = (
        "instance",
        "center_code",
        "route_code",
        "reference_no",
        "doc_date",
        "submitted_date",
    )
    lines = enrich(
        count_occurrences(
            _get_accepted_loads(src, loads).select(
                *load_keys, "business_date", "header_id"
            )
        ),
        lines_lookup(
            src.doc_lines, "product_id", "uom_id", "qty", "line_value", keep_empty=True
        ),
        optional(src.skus, "product_id", "product_code", "short_description"),
        optional(
            src.entries("PRODUCT_UOM"),
            {"uom_id": "lov_id"},
            unit=match_unit_column("lov_name"),
        ),
    )
    weighted_qty = expr("qty * copies")
    return lines.groupBy(
        *load_keys, "product_code", "short_description", "business_date"
    ).agg(
        *(
            total(weighted_qty, expr(f"unit = '{unit}'")).alias(unit)
            for unit in UNIT_COLUMNS
        ),
        total(expr("line_value * copies")).alias("load_value"),
    )


@slice_fact(Documents("LOAD", dated_by="rejection_date"))
def van_rejections(src: Sources, loads: DataFrame) -> DataFrame:
    """Return the quantities that sellers rejected from accepted loads, by rejection date.

    Rejections have no reason code; ``cold_qty`` and ``damage_qty`` are always 0 and exist only to
    match the unload fact's columns.
    """
    header_columns = (
        "instance",
        "business_date",
        "center_code",
        "route_code",
        "reference_no",
        "rejection_date",
    )
    rejected_lines = src.doc_lines.filter("missing_qty IS NOT NULL")
    return enrich(
        _get_accepted_loads(src, loads).select(*header_columns, "header_id"),
        lines_lookup(rejected_lines, "product_id", "missing_qty", keep_empty=True),
        optional(src.skus, "product_id", "product_code"),
    ).selectExpr(
        *header_columns,
        "product_code",
        "missing_qty",
        "0 AS cold_qty",
        "0 AS damage_qty",
    )


def _get_lines_with_supervisors(
    src: Sources, loads: DataFrame, center_pattern: str
) -> DataFrame:
    centers = src.sales_centers.filter(col("center_code").rlike(center_pattern))
    supervisor_keys = {
        "parent_position_id": "position_id",
        "sales_center_id": "sales_center_id",
    }
    seller_code_expr = "if(active, employee_code, NULL)"
    header_columns = (
        "instance",
        "business_date",
        "center_code",
        "route_code",
        "reference_no",
        "status",
        "seller_code",
        "supervisor_code",
        "supervisor_name",
    )
    loads = enrich(
        loads.withColumn("status", expr(_LOAD_STATUS_EXPR)),
        required(centers, "sales_center_id", "center_code"),
        optional(
            src.app_users, "user_id", "parent_position_id", seller_code=seller_code_expr
        ),
        optional_many(
            src.app_users,
            supervisor_keys,
            supervisor_code="user_code",
            supervisor_name=person_name(),
        ),
        optional(src.routes, _ROUTE_JOIN_KEYS, "route_code"),
    )
    return enrich(
        loads.select(*header_columns, "header_id"),
        lines_lookup(src.doc_lines, *_LOAD_LINE_COLUMNS, keep_empty=True),
        optional(active(src.skus), "product_id", "product_code"),
        optional(
            src.entries("PRODUCT_UOM"), {"uom_id": "lov_id"}, unit_name="lov_name"
        ),
    ).select(*header_columns, "product_code", "unit_name", *_LOAD_AMOUNT_COLUMNS)


@slice_fact(Documents("LOAD", dated_by="submitted_date"))
def van_load_status(src: Sources, loads: DataFrame) -> DataFrame:
    """Return load lines with their status, seller and the seller's supervisors in that centre.

    One row per line and supervisor, by submission date. Loads without lines or without a matching
    supervisor are retained.
    """
    return _get_lines_with_supervisors(src, loads, STATUS_CENTER_PATTERN)


def _is_pending_this_year(run: RunDates) -> Column:
    year_to_date = DayRange(run.business_day.replace(month=1, day=1), run.business_day)
    return expr("status = 'I'") & year_to_date.covers("submitted_date")


@rebuilt_fact(
    Documents(
        "LOAD",
        dated_by="submitted_date",
        due=_is_pending_this_year,
        line_columns=_LOAD_LINE_COLUMNS,
    )
)
def pending_van_loads(src: Sources, loads: DataFrame) -> DataFrame:
    """Return year-to-date pending load lines with their seller and supervisors.

    A load of any age can be accepted and must then be removed, so the table is rebuilt on every
    run. The schema matches ``van_load_status``.
    """
    return _get_lines_with_supervisors(src, loads, PENDING_CENTER_PATTERN)


@slice_fact(Documents("TRIP", descendants=("UNLOAD",)))
def van_unload_by_reason(
    src: Sources, trips: DataFrame, unloads: DataFrame
) -> DataFrame:
    """Aggregate stock unloaded after trips into fresh, cold, damaged and unsalable quantities.

    Unloads are attributed to the trip's business date, regardless of when they were recorded.
    """
    trip_keys = ("instance", "center_code", "route_code", "doc_date")
    trips = enrich(
        trips,
        optional(src.sales_centers, "sales_center_id", "center_code"),
        optional(src.routes, "route_id", "route_code"),
    ).selectExpr(*trip_keys, "business_date", "header_id AS parent_id")
    unloads = unloads.select("instance", "parent_id", "header_id")
    lines = enrich(
        count_occurrences(trips, "trip_copies"),
        optional_many(count_occurrences(unloads), "parent_id", "header_id", "copies"),
        lines_lookup(src.doc_lines, "product_id", "reason_id", "qty", keep_empty=True),
        optional(src.products, "product_id", "product_code", "full_description"),
    )
    weighted_qty = expr("qty * (copies * trip_copies)")
    return lines.groupBy(
        *trip_keys, "product_code", "full_description", "business_date"
    ).agg(
        *(
            total(weighted_qty, expr(f"reason_id = {reason_id}")).alias(column)
            for column, reason_id in UNLOAD_REASONS.items()
        )
    )
