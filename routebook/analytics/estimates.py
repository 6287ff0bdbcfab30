"""Approximate monthly metrics using mergeable sketches with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    expr,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from routebook.functions.clock import month_start
from routebook.operators.documents import lines_lookup
from routebook.operators.lookups import enrich
from routebook.sources import Sources

# A theta sketch of 2**12 hashes is exact up to that many retailers, with about 1.6% error above.
REACH_SKETCH_BITS = 12

# The relative rank error of a quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 2000
PERCENTILES = (50, 90, 99)


def estimate_product_reach(src: Sources) -> DataFrame:
    """Estimate the number of distinct retailers that ordered or received each product per month."""
    headers = src.headers("ORDER", "DELIVERY", "INVOICE")
    sales = headers.select(
        "instance",
        "header_id",
        "retailer_id",
        month_start("doc_date").alias("month_start"),
    )
    product_lines = src.lines_of(headers).filter("product_id IS NOT NULL")
    approx_retailer_count = theta_sketch_estimate(
        theta_sketch_agg("retailer_id", REACH_SKETCH_BITS)
    )
    return (
        enrich(sales.dropna().distinct(), lines_lookup(product_lines, "product_id"))
        .groupBy("instance", "product_id", "month_start")
        .agg(approx_retailer_count.alias("retailers_reached"))
    )


def estimate_visit_durations(src: Sources) -> DataFrame:
    """Return visit counts and approximate duration percentiles per center and month."""
    visits = (
        src.headers("VISIT")
        .filter("end_time >= start_time")
        .select(
            "instance",
            "header_id",
            "sales_center_id",
            month_start("doc_date").alias("month_start"),
            expr("(end_time - start_time) div interval 1 second").alias("seconds"),
        )
    )
    quantiles = percentile_approx(
        "seconds", [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    group_keys = ("instance", "sales_center_id", "month_start")
    return (
        visits.dropna()
        .distinct()
        .groupBy(*group_keys)
        .agg(count("*").alias("visits"), quantiles.alias("quantiles"))
        .selectExpr(
            *group_keys,
            "visits",
            *(f"quantiles[{i}] AS p{p}_seconds" for i, p in enumerate(PERCENTILES)),
        )
    )
