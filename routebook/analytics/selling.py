"""Sales analytics: daily route scorecards, promotional free goods and brand totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    to_date,
    when,
)

from routebook.facts import sales, stock
from routebook.facts.brands import BRAND_COLUMNS
from routebook.facts.documents import filter_by_doc_type
from routebook.functions.clock import to_epoch_micros
from routebook.functions.quantities import TOTAL_TYPE, total
from routebook.masters.lists import location_ancestors
from routebook.operators.documents import lines_lookup
from routebook.operators.grouping import greatest_per_key, aggregate_by_key, union_all
from routebook.operators.lookups import active, enrich, having, lacking, required
from routebook.scratch import materialized
from routebook.sinks import Warehouse
from routebook.sources import Sources

_ROUTE_DAY_KEYS = ("instance", "route_id", "business_date")
_TARGET_KEYS = ("target_id", "target_kind")


def summarize_route_days(src: Sources) -> DataFrame:
    """Summarize retailers visited and sold to, visit time, sales and fill rate by route and day.

    Amended orders are deduplicated to the latest loaded version. All document types are unioned
    and aggregated per retailer, then per day, which avoids joins between document types.
    """
    headers = active(src.headers("VISIT", "ORDER", "INVOICE", "DELIVERY"))
    headers = headers.dropna(subset=["route_id", "doc_date"])
    headers = headers.withColumn("business_date", to_date("doc_date"))
    header_cols = (*_ROUTE_DAY_KEYS, "retailer_id", "doc_type", "header_id")

    # Key orders without a reference number by header_id so they are not treated as amendments.
    fallback_key = expr("if(reference_no IS NULL, header_id, NULL) AS unnumbered")
    orders = filter_by_doc_type(headers, "ORDER").select(
        *header_cols, "reference_no", "loaded_at", fallback_key
    )
    dedup_keys = ["reference_no", "unnumbered", "instance"]
    orders = greatest_per_key(orders, dedup_keys, ["loaded_at", "header_id"]).select(
        *header_cols
    )
    lines = src.lines_of(filter_by_doc_type(headers, "ORDER", "DELIVERY"))
    document_lines = enrich(
        orders.unionByName(
            filter_by_doc_type(headers, "DELIVERY").select(*header_cols).distinct()
        ),
        lines_lookup(
            lines, "line_id", "qty", "ordered_qty", "line_value", keep_empty=True
        ),
    )
    duration_micros = (
        (to_epoch_micros("end_time") - to_epoch_micros("start_time"))
        .cast(TOTAL_TYPE)
        .alias("stay")
    )
    visits_and_invoices = filter_by_doc_type(headers, "VISIT", "INVOICE").select(
        *header_cols, "amount", duration_micros
    )

    def is_doc_type(*doc_types: str) -> Column:
        return col("doc_type").isin(*doc_types)

    is_fill_rate_line = (
        is_doc_type("DELIVERY") & isnotnull("qty") & isnotnull("ordered_qty")
    )
    combined_df = document_lines.distinct().unionByName(
        visits_and_invoices.distinct(), allowMissingColumns=True
    )
    retailer_totals = combined_df.groupBy(*_ROUTE_DAY_KEYS, "retailer_id").agg(
        bool_or(is_doc_type("VISIT") & isnotnull("retailer_id")).alias("visited"),
        bool_or(is_doc_type("ORDER", "INVOICE")).alias("sold"),
        total("stay", is_doc_type("VISIT") & (col("stay") > 0)).alias("stay"),
        total("line_value", is_doc_type("ORDER")).alias("order_value"),
        total("amount", is_doc_type("INVOICE")).alias("invoiced"),
        total("qty", is_fill_rate_line).alias("delivered"),
        total("ordered_qty", is_fill_rate_line).alias("ordered"),
    )
    fill_rate = F.sum("delivered").cast("double") / F.sum("ordered").cast("double")
    return retailer_totals.groupBy(*_ROUTE_DAY_KEYS).agg(
        count_if("visited").alias("shops_visited"),
        expr("count_if(visited AND sold) AS shops_sold"),
        (F.sum("stay").cast("double") / 60e6).alias("shop_minutes"),
        total("order_value").alias("order_value"),
        total("invoiced").alias("invoiced"),
        when(F.sum("ordered") > 0, fill_rate).alias("fill_rate"),
    )


def compute_free_goods(src: Sources) -> DataFrame:
    """Return the highest qualifying tier and free pieces per order, product and applicable scheme.

    A scheme applies to a retailer directly, through its format channel or through any ancestor
    location, unless a retailer-level link excludes it. Orders are joined to tiers on both product
    and target, so popular products and large channels do not fan out to inapplicable schemes.
    """
    links = active(src.links("APPLY"))
    tiers = active(src.terms("SCHEME")).filter("buy_qty > 0 AND get_qty IS NOT NULL")
    unpivot_sql = (
        "stack(3, retailer_id, 'shop', channel_id, 'channel', location_id, 'location')"
    )
    targets = enrich(links, having(tiers, "group_id")).select(
        "instance", "group_id", expr(unpivot_sql).alias(*_TARGET_KEYS)
    )
    targets = materialized(targets.filter("target_id IS NOT NULL").distinct())
    offers = enrich(tiers, required(targets, "group_id", *_TARGET_KEYS))

    orders = active(src.headers("ORDER"))
    order_cols = ("instance", "header_id", "retailer_id", "order_date")
    lines = enrich(
        orders.withColumn("order_date", to_date("doc_date"))
        .select(*order_cols)
        .distinct(),
        lines_lookup(
            src.lines_of(orders), "line_id", "product_id", "qty", "conversion_qty"
        ),
        having(tiers, "product_id"),
    )
    tier_cols = ("group_id", "term_id", "group_code", "buy_qty", "get_qty")
    total_pieces = total(expr("qty * conversion_qty"))
    qualifying_tiers = enrich(
        aggregate_by_key(
            lines.distinct(), [*order_cols, "product_id"], pieces=total_pieces
        ),
        required(
            enrich(_get_shop_targets(src), having(targets, _TARGET_KEYS)),
            "retailer_id",
            *_TARGET_KEYS,
        ),
        required(
            offers,
            ["product_id", *_TARGET_KEYS],
            *tier_cols,
            first_day="to_date(effective_from)",
            last_day="to_date(effective_to)",
        ),
    ).filter("buy_qty <= pieces AND order_date BETWEEN first_day AND last_day")
    exclusions = links.filter("is_included IS NOT TRUE")
    applicable_tiers = enrich(
        qualifying_tiers, lacking(exclusions, ["retailer_id", "group_id"])
    )

    group_keys = ["instance", "header_id", "product_id", "group_id"]
    candidates = applicable_tiers.select(
        *group_keys, "term_id", "group_code", "pieces", "buy_qty", "get_qty"
    )
    return greatest_per_key(candidates, group_keys, ["buy_qty", "term_id"]).withColumn(
        "free_pieces", expr("(pieces div buy_qty) * get_qty").cast(TOTAL_TYPE)
    )


def _get_shop_targets(src: Sources) -> DataFrame:
    """Map each retailer to its possible link targets: its own ID, channel and locations."""
    retailer_locations = enrich(
        src.retailers, required(location_ancestors(src), "location_id", "ancestor_id")
    )
    target_sources = {
        "shop": (src.retailers, "retailer_id"),
        "channel": (src.retailers, "format_channel_id"),
        "location": (retailer_locations, "ancestor_id"),
    }
    return union_all(
        df.selectExpr(
            "instance",
            "retailer_id",
            f"{id_col} AS target_id",
            f"'{kind}' AS target_kind",
        )
        for kind, (df, id_col) in target_sources.items()
    )


def compute_brand_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate stored orders, returns and receipts by center, day, company and brand."""
    exprs_by_dataset = {
        sales.presale_order_upsert.name: ("order_date", "nvl(line_value, 0)", "NULL"),
        stock.center_returns.name: ("business_date", "nvl(line_value, 0)", "NULL"),
        stock.goods_receipt_trays.name: ("business_date", "NULL", "received_trays"),
    }
    combined_df = union_all(
        warehouse.read(name).selectExpr(
            f"'{name}' AS dataset",
            "instance",
            f"{date_col} AS business_date",
            "center_code",
            *BRAND_COLUMNS,
            f"{value_expr} AS value",
            f"{trays_expr} AS trays",
        )
        for name, (date_col, value_expr, trays_expr) in exprs_by_dataset.items()
    )
    return combined_df.groupBy(combined_df.drop("value", "trays").columns).agg(
        count("*").alias("row_count"),
        F.sum("value").cast(TOTAL_TYPE).alias("total_value"),
        F.sum("trays").cast(TOTAL_TYPE).alias("received_trays"),
    )
