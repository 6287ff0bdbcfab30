"""Joins between document headers and their lines.

All document lines are stored in the largest table, which has no document type or date column.
``prefilter_by_headers`` derives filters from the headers to avoid shuffling the whole table.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from routebook.operators.lookups import Lookup, optional_many, required
from routebook.operators.sizing import prefilter_by_keys

# Maximum number of ID ranges pushed down to a scan.
MAX_RANGES = 64


def lines_lookup(
    lines: DataFrame, *columns: str, keep_empty: bool = False, same_state: bool = False
) -> Lookup:
    """Build a lookup that joins headers to lines and lets Spark split a skewed document.

    ``columns`` are SQL expressions on the line. With ``keep_empty``, a header without lines yields
    one row with null line columns. With ``same_state``, the ``active`` flags must also match.
    """
    join_keys = ["header_id", "instance", *(["active"] if same_state else [])]
    lines = lines.selectExpr(*join_keys, *columns)
    return (optional_many if keep_empty else required)(
        lines, join_keys, *lines.columns[len(join_keys) :]
    )


def prefilter_by_headers(
    df: DataFrame, headers: DataFrame, by: str = "header_id"
) -> DataFrame:
    """Keep rows whose ``by`` column references ``headers``; a few false positives may remain.

    This triggers one small job on the headers. Each instance allocates a separate ID range to each
    document type, so pushing the ranges down to the file scan skips the other types. Rows from
    other days are then dropped before any shuffle.
    """
    range_aggs = (
        F.min("header_id").alias("first"),
        F.max("header_id").alias("last"),
        count("*"),
    )
    id_ranges = (
        headers.groupBy("instance", "doc_type").agg(*range_aggs).take(MAX_RANGES + 1)
    )
    predicates = [
        (col("instance") == r.instance) & col(by).between(r.first, r.last)
        for r in id_ranges
    ]
    if len(id_ranges) > MAX_RANGES:
        id_ranges = headers.agg(*range_aggs).collect()
        predicates = [
            col(by).between(id_range.first, id_range.last) for id_range in id_ranges
        ]
    in_range_df = df.filter(reduce(or_, predicates, lit(False)))
    header_keys = headers.select(col("header_id").alias(by), "instance")
    return prefilter_by_keys(
        in_range_df, header_keys, count=sum(id_range[-1] for id_range in id_ranges)
    )
