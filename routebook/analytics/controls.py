"""Reconciliation checks of actual against expected visits, stock and prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr, to_date

from routebook.codes import PIECE
from routebook.dates import DayRange
from routebook.functions.quantities import TOTAL_TYPE, total
from routebook.functions.visit_plans import NUM_SLOTS, planned_slot_mask, date_to_slot
from routebook.masters.pricing import base_piece_prices
from routebook.operators.documents import lines_lookup
from routebook.operators.grouping import aggregate_by_key
from routebook.operators.lookups import active, enrich, having, optional
from routebook.operators.periods import with_effective_term
from routebook.scratch import materialized
from routebook.sources import Sources


def compute_plan_adherence(src: Sources) -> DataFrame:
    """Count planned, visited, missed and unplanned retailers per route and day with visits.

    Plans repeat monthly, so they are not exploded into daily rows. Each retailer's plans are
    encoded as a bitmask with one bit per slot, then counted per route and slot.
    """
    route_keys = ["instance", "route_id"]
    stop_keys = ["instance", "route_id", "retailer_id"]
    links = active(src.links("ROUTE_RETAILER")).filter("retailer_id IS NOT NULL")
    plans = aggregate_by_key(
        links, stop_keys, slots=bit_or(planned_slot_mask("visit_plan"))
    )
    slot_counts_sql = ", ".join(
        f"sum(getbit(slots, {slot}))" for slot in range(NUM_SLOTS)
    )
    retailers_per_slot = aggregate_by_key(
        plans, route_keys, shops=expr(f"array({slot_counts_sql})")
    )

    visits = src.headers("VISIT").selectExpr(
        *stop_keys, "to_date(doc_date) AS business_date"
    )
    route_days = (
        enrich(visits.dropna().distinct(), optional(plans, stop_keys, "slots"))
        .withColumn("slot", date_to_slot("business_date"))
        .groupBy(*route_keys, "business_date", "slot")
        .agg(
            count("*").alias("visited"),
            expr("count_if(getbit(slots, slot) = 1) AS kept"),
        )
    )
    return (
        enrich(route_days, optional(retailers_per_slot, route_keys, "shops"))
        .withColumn("planned", expr("coalesce(shops[slot], 0)"))
        .selectExpr(
            *route_keys,
            "business_date",
            "planned",
            "visited",
            "planned - kept AS missed",
            "visited - kept AS unplanned",
        )
    )


def reconcile_stock(src: Sources) -> DataFrame:
    """Reconcile loaded pieces against rejected, delivered and unloaded, per trip and product."""
    movements = (
        active(src.headers("LOAD", "DELIVERY", "INVOICE", "UNLOAD"))
        .filter("doc_type <> 'LOAD' OR status = 'A'")
        .selectExpr("instance", "header_id", "doc_type", "parent_id AS trip_id")
    )
    product_lines = src.lines_of(movements).filter("product_id IS NOT NULL")
    lines = enrich(
        movements.distinct(),
        having(src.headers("TRIP"), {"trip_id": "header_id"}),
        lines_lookup(
            product_lines,
            "line_id",
            "product_id",
            "qty",
            "missing_qty",
            "conversion_qty",
        ),
    ).distinct()

    def sum_pieces(qty_col: str, *doc_types: str) -> Column:
        return total(
            expr(f"{qty_col} * conversion_qty"), col("doc_type").isin(*doc_types)
        )

    return (
        lines.groupBy("instance", "trip_id", "product_id")
        .agg(
            sum_pieces("qty", "LOAD").alias("loaded"),
            sum_pieces("missing_qty", "LOAD").alias("rejected"),
            sum_pieces("qty", "DELIVERY", "INVOICE").alias("handed_over"),
            sum_pieces("qty", "UNLOAD").alias("unloaded"),
        )
        .withColumn(
            "difference",
            expr("loaded - rejected - handed_over - unloaded").cast(TOTAL_TYPE),
        )
    )


def compute_price_deviations(src: Sources) -> DataFrame:
    """Compare order piece prices with the base price effective at order time, per center and day."""
    orders = src.headers("ORDER").filter("doc_date IS NOT NULL")
    priced_lines = (
        src.lines_of(orders)
        .filter(f"uom_id = {PIECE}")
        .dropna(subset=["qty", "unit_price"])
    )
    lines = enrich(
        orders.select(
            "instance", "header_id", "sales_center_id", "doc_date"
        ).distinct(),
        lines_lookup(priced_lines, "line_id", "product_id", "qty", "unit_price"),
    )
    prices = active(base_piece_prices(src)).filter("term_value IS NOT NULL")
    lines_with_list_price = with_effective_term(
        materialized(lines.drop("header_id")), prices, "product_id", at="doc_date"
    ).withColumnRenamed("term_value", "list_price")
    business_date = to_date("doc_date").alias("business_date")
    return lines_with_list_price.groupBy(
        "instance", "sales_center_id", business_date
    ).agg(
        count("*").alias("line_count"),
        expr("count_if(list_price IS NULL) AS unpriced"),
        expr("count_if(unit_price < list_price) AS below_list"),
        expr("count_if(unit_price > list_price) AS above_list"),
        total(expr("qty * (unit_price - list_price)")).alias("price_gap"),
    )


def compute_proposal_coverage(src: Sources, delivery_day: date) -> DataFrame:
    """Count van stock proposals per center for ``delivery_day``, including centers with none."""
    center_keys = ["instance", "sales_center_id"]
    proposals = src.headers("PROPOSAL").filter(
        DayRange.of(delivery_day).covers("delivery_date")
    )
    count_exprs = {
        "proposals": count("*"),
        "submitted": expr("count_if(status = 'S')"),
        "accepted": expr("count_if(status = 'A')"),
    }
    proposal_stats = aggregate_by_key(
        proposals.select(
            *center_keys, "header_id", "status", "submitted_date"
        ).distinct(),
        center_keys,
        **count_exprs,
        last_submitted=F.max("submitted_date"),
    )
    centers = enrich(
        src.table("sales_centers"),
        optional(proposal_stats, center_keys, *count_exprs, "last_submitted"),
    )
    return centers.select(
        *center_keys, "center_code", *count_exprs, "last_submitted"
    ).fillna(0, list(count_exprs))
