"""Traverse product and list hierarchies of any depth, including ragged and cyclic ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from routebook.functions.clock import month_start
from routebook.functions.quantities import total
from routebook.operators.documents import lines_lookup
from routebook.operators.lookups import active, enrich, required
from routebook.operators.trees import transitive_closure, with_cycle_flags
from routebook.sources import Sources


def _get_product_nodes(src: Sources) -> DataFrame:
    return src.products.selectExpr(
        "'product' AS tree",
        "instance",
        "product_id AS node_id",
        "parent_product_id AS parent_id",
    )


def build_ancestor_closure(src: Sources) -> DataFrame:
    """Return all ancestors of each product and list entry, with distances and cycle flags."""
    list_nodes = src.table("list_values").selectExpr(
        "'list' AS tree", "instance", "lov_id AS node_id", "lov_parent_id AS parent_id"
    )
    nodes = _get_product_nodes(src).unionByName(list_nodes)
    return with_cycle_flags(transitive_closure(nodes), nodes)


def roll_up_orders(src: Sources) -> DataFrame:
    """Roll up monthly order line counts, pieces and value to each product and its ancestors.

    Lines are pre-aggregated per product, so only the totals are joined to the hierarchy.
    """
    orders = active(src.headers("ORDER")).filter("doc_date IS NOT NULL")
    order_months = orders.select(
        "instance", "header_id", month_start("doc_date").alias("order_month")
    )
    measure_cols = ("qty", "conversion_qty", "line_value")
    lines = enrich(
        order_months.distinct(),
        lines_lookup(
            src.lines_of(orders), "line_id", "product_id AS node_id", *measure_cols
        ),
    ).distinct()
    product_totals = lines.groupBy("instance", "node_id", "order_month").agg(
        count("*").alias("line_count"),
        total(expr("qty * conversion_qty")).alias("pieces"),
        total("line_value").alias("order_value"),
    )
    rollup_totals = (
        enrich(
            product_totals,
            required(
                transitive_closure(_get_product_nodes(src)),
                "node_id",
                product_id="ancestor_id",
            ),
        )
        .groupBy("instance", "product_id", "order_month")
        .agg(
            F.sum("line_count").alias("line_count"),
            total("pieces").alias("pieces"),
            total("order_value").alias("order_value"),
        )
    )
    return enrich(
        rollup_totals,
        required(src.products, "product_id", "product_code", "product_level"),
    ).select(
        "instance",
        "product_id",
        "order_month",
        "product_code",
        "product_level",
        "line_count",
        "pieces",
        "order_value",
    )
