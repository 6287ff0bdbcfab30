"""Settlement facts: trips joined to their stock and cash settlements.

Settlements often arrive days after the trip. Each run therefore upserts all trips that may still
be open, so that a late-arriving settlement updates its trip's row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from routebook.dates import DayRange, RunDates
from routebook.facts.dataset import RollingCopy, merged_fact
from routebook.facts.documents import Documents
from routebook.functions.clock import format_time
from routebook.operators.documents import lines_lookup
from routebook.operators.grouping import greatest_per_key
from routebook.operators.lookups import enrich, optional, required
from routebook.sinks.merge import Merge
from routebook.sources import Sources

OPEN_TRIP_DAYS = 30

# Names of the payment types that are reconciled.
PAYMENT_TYPES = (
    "Efectivo",
    "Cheques",
    "Transferencias Electrónicas",
    "Crédito AR",
    "Crédito Tienda",
    "Compra de Producto",
)

# Column name that reports expect for the difference between received and expected cash.
VARIANCE_COLUMN = "Variación"

_SETTLEMENT_COLUMNS = (
    "instance",
    "header_id",
    "active",
    "parent_id",
    "doc_date",
    "amount",
)
_TRIP_JOIN_KEYS = {"trip_id": "parent_id", "active": "active"}
_STOCK_JOIN_KEYS = {"stock_id": "parent_id", "active": "active"}


def _is_trip_open(run: RunDates) -> Column:
    return DayRange(first=run.days_ago(OPEN_TRIP_DAYS)).covers("created_date")


_OPEN_TRIPS = Documents(
    "TRIP",
    due=_is_trip_open,
    descendants=("STOCK_SETTLEMENT", "CASH_SETTLEMENT"),
    before_cutoff=True,
)


def _with_center_and_route(src: Sources, trips: DataFrame) -> DataFrame:
    """Enrich trips with the code and name of their centre and route."""
    return enrich(
        trips.selectExpr(
            "instance",
            "header_id AS trip_id",
            "reference_no AS trip_no",
            "active",
            "sales_center_id",
            "route_id",
            "created_date",
            "status",
        ),
        optional(
            src.sales_centers,
            ["sales_center_id", "active"],
            "center_code",
            "center_name",
        ),
        optional(src.routes, ["route_id", "active"], "route_code", "route_name"),
    )


@merged_fact(
    Merge(
        keys=("trip_no", "center_code", "instance"),
        rank=("trip_id",),
        partition="to_date(created_date)",
        keys_move=True,
    ),
    _OPEN_TRIPS,
)
def trip_settlement_upsert(
    src: Sources,
    trips: DataFrame,
    stock_settlements: DataFrame,
    cash_settlements: DataFrame,
) -> DataFrame:
    """Each trip with its latest stock settlement and that settlement's latest cash settlement.

    A resubmitted trip keeps its number, but its creation date, and so its partition, may change.
    """
    parent_keys = ["instance", "parent_id", "active"]
    stock_settlements, cash_settlements = (
        greatest_per_key(df.select(*_SETTLEMENT_COLUMNS), parent_keys, ["header_id"])
        for df in (stock_settlements, cash_settlements)
    )
    return enrich(
        _with_center_and_route(src, trips),
        optional(
            stock_settlements,
            _TRIP_JOIN_KEYS,
            stock_id="header_id",
            stock_variance="amount",
        ),
        optional(
            cash_settlements,
            _STOCK_JOIN_KEYS,
            settled_at="doc_date",
            cash_received="amount",
        ),
    ).select(
        "instance",
        "trip_no",
        "center_code",
        "center_name",
        "route_code",
        "route_name",
        "created_date",
        "status",
        "stock_variance",
        "settled_at",
        "cash_received",
        "trip_id",
    )


trip_settlement_month = RollingCopy(
    "trip_settlement_month", trip_settlement_upsert, OPEN_TRIP_DAYS
)


@merged_fact(
    Merge(
        keys=("created_date", "center_code", "route_code", "payment_type", "instance"),
        rank=("line_id",),
        partition="to_date(created_date)",
    ),
    _OPEN_TRIPS,
)
def trip_payment_upsert(
    src: Sources,
    trips: DataFrame,
    stock_settlements: DataFrame,
    cash_settlements: DataFrame,
) -> DataFrame:
    """Expected and received cash per trip and payment type.

    Trips are keyed by centre, route and creation time. If a payment type was settled more than
    once, the latest line is kept. The variance is received minus expected.
    """
    trip_keys = ("instance", "center_code", "route_code", "created_date")
    outcome_columns = ("status", "settled_at", "cash_received")
    settled_trips = enrich(
        _with_center_and_route(src, trips).distinct(),
        required(
            stock_settlements.select(*_SETTLEMENT_COLUMNS).distinct(),
            _TRIP_JOIN_KEYS,
            stock_id="header_id",
        ),
        required(
            cash_settlements.select(*_SETTLEMENT_COLUMNS).distinct(),
            _STOCK_JOIN_KEYS,
            "header_id",
            settled_at="doc_date",
            cash_received="amount",
        ),
    )
    payment_types = src.list_values.filter(col("lov_name").isin(*PAYMENT_TYPES))
    return enrich(
        settled_trips.select(*trip_keys, *outcome_columns, "header_id", "active"),
        lines_lookup(
            src.doc_lines,
            "line_id",
            "lov_id",
            "line_value",
            "paid_value",
            same_state=True,
        ),
        required(payment_types, "lov_id", payment_type="lov_name"),
    ).select(
        *trip_keys,
        "payment_type",
        format_time("created_date").alias("created_clock"),
        *outcome_columns,
        "line_value",
        "paid_value",
        expr("paid_value - line_value").alias(VARIANCE_COLUMN),
        "line_id",
    )
