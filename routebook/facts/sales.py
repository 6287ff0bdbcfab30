"""Sales facts: orders, deliveries, invoices and retailer credit."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, to_date

from routebook.codes import PRESALE_SELLER
from routebook.dates import DayRange, RunDates
from routebook.facts.brands import BRAND_COLUMNS, with_brand
from routebook.facts.dataset import merged_fact, slice_fact
from routebook.facts.documents import Documents
from routebook.functions.quantities import (
    UNIT_COLUMNS,
    match_unit_column,
    truncate_toward_zero,
)
from routebook.functions.text import concat_with_spaces
from routebook.operators.documents import lines_lookup
from routebook.operators.grouping import greatest_per_key
from routebook.operators.lookups import active, enrich, having, optional, required
from routebook.sinks.merge import Merge
from routebook.sources import Sources

CHAIN_STORE_COST_CENTER = "561"

# Shortages are reported only for centres whose code has this prefix.
SHORTAGE_CENTER_PREFIX = "02"


def _is_new_or_undelivered(run: RunDates) -> Column:
    is_new = (
        replace(run.days, last=None).covers("doc_date") if run.days.first else lit(True)
    )
    is_undelivered = DayRange(first=run.today).covers("delivery_date")
    return isnotnull("delivery_date") & (is_new | is_undelivered)


@merged_fact(
    Merge(
        keys=("reference_no", "product_code", "order_date", "instance"),
        rank=("loaded_at", "line_id", "header_id"),
        partition="order_date",
    ),
    Documents("ORDER", due=_is_new_or_undelivered, before_cutoff=True),
)
def presale_order_upsert(src: Sources, orders: DataFrame) -> DataFrame:
    """Pre-sale order lines. An amended order keeps its number, so its lines are upserted.

    One row per order number, product and order date, from the most recently loaded version. An
    order can change until it is delivered, so each run merges both new and undelivered orders.
    """
    presellers = active(src.app_users).filter(f"user_type_id = {PRESALE_SELLER}")
    dimension_columns = ("center_code", "route_code", "retailer_code")
    orders = enrich(
        orders,
        required(presellers, "user_id"),
        optional(active(src.sales_centers), "sales_center_id", "center_code"),
        optional(active(src.routes), "route_id", "route_code"),
        optional(active(src.retailers), "retailer_id", "retailer_code"),
    ).selectExpr(
        "instance",
        "header_id",
        "reference_no",
        "business_date AS order_date",
        *dimension_columns,
        "to_date(delivery_date) AS delivery_date",
        "loaded_at",
    )
    amount_columns = ("unit_price", "line_value")
    return enrich(
        orders.distinct(),
        lines_lookup(
            src.doc_lines,
            "line_id",
            "product_id",
            "uom_id",
            "qty",
            "extra_qty",
            *amount_columns,
        ),
        optional(active(src.skus), "product_id", "product_code"),
        optional(
            active(src.entries("PRODUCT_UOM")), {"uom_id": "lov_id"}, uom="lov_code"
        ),
        with_brand(src, active_only=True),
    ).select(
        "instance",
        "reference_no",
        "product_code",
        "order_date",
        *dimension_columns,
        "uom",
        truncate_toward_zero("qty").alias("qty"),
        truncate_toward_zero("extra_qty").alias("extra_qty"),
        "delivery_date",
        *amount_columns,
        *BRAND_COLUMNS,
        "loaded_at",
        "line_id",
        "header_id",
    )


@slice_fact(Documents("ORDER"))
def chain_store_orders(src: Sources, orders: DataFrame) -> DataFrame:
    """Order lines of chain-store routes, with one quantity column per unit of measure.

    One row per line, with 0 in the columns of the other units; an order without lines produces
    one row with no line data.
    """
    chain_routes = active(src.routes).filter(
        f"cost_center = '{CHAIN_STORE_COST_CENTER}'"
    )
    stores = enrich(
        active(src.retailers),
        required(active(src.list_values), {"format_channel_id": "lov_id"}),
    )
    header_columns = (
        "instance",
        "business_date",
        "center_code",
        "route_code",
        "delivery_date",
        "reference_no",
        "retailer_code",
        "retailer_name",
    )
    orders = enrich(
        active(orders).withColumn("delivery_date", to_date("delivery_date")),
        required(active(src.sales_centers), "sales_center_id", "center_code"),
        required(chain_routes, ["route_id", "sales_center_id"], "route_code"),
        optional(stores, "retailer_id", "retailer_code", "retailer_name"),
    )
    product_label = concat_with_spaces("short_description", "bar_code")
    uom_join_keys = {"uom_id": "lov_id", "active": "active"}
    return enrich(
        orders.select(*header_columns, "header_id"),
        lines_lookup(
            src.doc_lines,
            "product_id",
            "uom_id",
            "qty",
            "line_value",
            "active",
            keep_empty=True,
        ),
        optional(
            src.products,
            ["product_id", "active"],
            "product_code",
            product_label=product_label,
        ),
        optional(src.list_values, uom_join_keys, unit=match_unit_column("lov_name")),
    ).selectExpr(
        *header_columns,
        "product_code",
        "product_label",
        "line_value",
        *(f"if(unit = '{unit}', qty, 0) AS {unit}" for unit in UNIT_COLUMNS),
    )


@slice_fact(Documents("DELIVERY"))
def delivery_shortages(src: Sources, deliveries: DataFrame) -> DataFrame:
    """Ordered, delivered, missing and refused quantities per delivery line.

    Fully delivered lines are included so that a shortage rate can be computed. Rows are
    deduplicated on all columns.
    """
    centers = src.sales_centers.filter(
        col("center_code").startswith(SHORTAGE_CENTER_PREFIX)
    )
    header_columns = (
        "instance",
        "business_date",
        "center_code",
        "user_code",
        "trip_id",
    )
    deliveries = enrich(
        deliveries.withColumnRenamed("parent_id", "trip_id"),
        required(centers, "sales_center_id", "center_code"),
        required(src.app_users, "user_id", "user_code"),
    )
    return (
        enrich(
            deliveries.select(*header_columns, "header_id").distinct(),
            lines_lookup(
                src.doc_lines,
                "product_id",
                "ordered_qty",
                "qty AS delivered_qty",
                "missing_qty",
                "damaged_qty AS refused_qty",
                "unit_price",
            ),
            required(src.products, "product_id", "product_code", "full_description"),
        )
        .select(
            *header_columns,
            "product_code",
            "full_description",
            "ordered_qty",
            "delivered_qty",
            "missing_qty",
            "refused_qty",
            "unit_price",
        )
        .distinct()
    )


@slice_fact(Documents("INVOICE", dated_by="created_date"))
def product_buying(src: Sources, invoices: DataFrame) -> DataFrame:
    """Invoice lines with fresh and free quantities, by invoice creation date.

    Includes cancelled invoices, with ``active`` false, and invoices without lines.
    ``modified_by`` is an empty column that consumers expect.
    """
    header_columns = (
        "instance",
        "business_date",
        "doc_date",
        "reference_no",
        "center_code",
    )
    audit_columns = ("active", "created_by", "created_date")
    invoices = enrich(
        invoices,
        optional(src.sales_centers, ["sales_center_id", "active"], "center_code"),
    )
    return (
        enrich(
            invoices.select(*header_columns, *audit_columns, "header_id").distinct(),
            lines_lookup(
                src.doc_lines,
                "product_id",
                "qty",
                "extra_qty",
                keep_empty=True,
                same_state=True,
            ),
            optional(src.products, ["product_id", "active"], "product_code"),
        )
        .selectExpr(
            *header_columns,
            "product_code",
            "qty AS fresh_qty",
            "extra_qty AS free_qty",
            *audit_columns,
            "'' AS modified_by",
        )
        .distinct()
    )


@slice_fact(days=lambda run: DayRange.of(run.business_day))
def retailer_credit_snapshot(src: Sources, run: RunDates) -> DataFrame:
    """The latest state of every credit invoice, as of the morning after the business day.

    The latest state is selected before filtering, so a cancelled invoice is excluded from the
    snapshot instead of falling back to an older state.
    """
    snapshot_cutoff = RunDates.on(run.business_day + timedelta(days=1)).cutoff
    amount_columns = ("amount", "paid_amount", "credit_amount", "commission")
    invoice_states = (
        src.as_of(snapshot_cutoff)
        .headers("DUE")
        .filter("reference_no IS NOT NULL")
        .select(
            "instance",
            "reference_no",
            "modified_date",
            "header_id",
            "active",
            "doc_date",
            "sales_center_id",
            "route_id",
            "retailer_id",
            "balance_amount",
            *amount_columns,
        )
    )
    latest_states = greatest_per_key(
        invoice_states, ["instance", "reference_no"], ["modified_date", "header_id"]
    )
    return enrich(
        active(latest_states).withColumn("business_date", lit(run.business_day)),
        required(active(src.sales_centers), "sales_center_id", "center_code"),
        required(active(src.routes), ["route_id", "sales_center_id"], "route_code"),
        having(active(src.app_users), "route_id"),
        optional(src.retailers, "retailer_id", "retailer_code", "retailer_name"),
    ).selectExpr(
        "instance",
        "business_date",
        "'#' || reference_no AS invoice_no",
        "to_date(doc_date) AS invoice_date",
        "center_code",
        "route_code",
        "retailer_code",
        "retailer_name",
        *amount_columns,
        "paid_amount + commission AS paid_with_commission",
        "balance_amount - credit_amount AS credit_balance",
    )
