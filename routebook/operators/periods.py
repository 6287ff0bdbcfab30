"""Effective-dated rows, valid from ``effective_from`` through ``effective_to`` (null is open-ended)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from routebook.functions.clock import timestamp_ntz_literal, to_epoch_micros
from routebook.operators.grouping import aggregate_by_key
from routebook.operators.lookups import enrich, having, lacking, optional, required
from routebook.scratch import materialized

# Time bin sizes in microseconds, coarsest first: 1 day, 5 minutes, 1 s, 1 ms and 1 microsecond.
BIN_SIZES = (86_400_000_000, 300_000_000, 1_000_000, 1_000, 1)

# A bin with more candidate terms than this is split into finer bins.
DENSE_BIN_THRESHOLD = 16

_MAX_TIMESTAMP = 2**63 - 1


def filter_unexpired(terms: DataFrame, today: date) -> DataFrame:
    """Keep terms that end today or later. A promotion without an end date is not published."""
    return terms.filter(col("effective_to") >= timestamp_ntz_literal(today))


def filter_open_ended(terms: DataFrame) -> DataFrame:
    """Keep terms with no end date, i.e. those not superseded by a later term."""
    return terms.filter("effective_to IS NULL")


def with_effective_term(
    df: DataFrame, terms: DataFrame, key: str, at: str
) -> DataFrame:
    """Return each distinct row with the ``term_value`` effective for its key as of ``at``.

    Overlapping terms are resolved by latest start, then highest ``term_id``. The value is null
    if no term applies. ``df`` is read more than once.

    Joining on the key alone would produce a Cartesian product of each key's rows and terms.
    Instead, terms are split into daily bins for the days present in ``df``, keeping only the
    highest-priority term per interval. Each row then joins to at most one full-day term, plus
    those that start or end during that day. Dense bins are split recursively in the same way.
    """
    initial_bin = lit(0).cast("bigint").alias("_slot")
    periods = terms.select(
        key,
        "instance",
        initial_bin,
        to_epoch_micros("effective_from").alias("_opens"),
        coalesce(to_epoch_micros("effective_to"), lit(_MAX_TIMESTAMP)).alias("_closes"),
        struct("effective_from", "term_id", "term_value").alias("_term"),
    )
    joined_df = _join_by_time_bin(
        df.select("*", initial_bin, to_epoch_micros(at).alias("_at")),
        periods.filter("_opens <= _closes"),
        [key, "_slot", "instance"],
        BIN_SIZES,
    )
    effective_term = expr("max(if(_at BETWEEN _opens AND _closes, _term, NULL))")
    return aggregate_by_key(
        joined_df, df.columns, term_value=effective_term["term_value"]
    )


def _join_by_time_bin(
    df: DataFrame, periods: DataFrame, keys: list[str], bin_sizes: Sequence[int]
) -> DataFrame:
    """Left-join each row to the candidate periods in its time bin, recursing into dense bins."""
    bin_size, *finer_sizes = bin_sizes
    bin_start = expr(f"_at - pmod(_at, {bin_size})")
    # The number of bins per key is bounded by the date range or parent bin, regardless of row count.
    bins = df.select(*keys, bin_start.alias("_start")).distinct()
    bins_per_key = aggregate_by_key(bins, keys, _asked=collect_list("_start"))
    binned_periods = _split_periods_into_bins(
        enrich(periods, required(bins_per_key, keys, "_asked")), bin_size
    )
    candidates = materialized(
        aggregate_by_key(
            binned_periods, [*keys, "_opens", "_closes"], _term=F.max("_term")
        )
    )

    df = df.withColumn("_slot", bin_start)
    period_columns = ("_opens", "_closes", "_term")
    dense_bins = (
        candidates.groupBy(keys).count().filter(col("count") > DENSE_BIN_THRESHOLD)
    )
    if dense_bins.isEmpty():
        return enrich(df, optional(candidates, keys, *period_columns))
    exclude_dense = lacking(dense_bins, keys)
    return enrich(
        df, exclude_dense, optional(exclude_dense(candidates), keys, *period_columns)
    ).unionByName(
        _join_by_time_bin(
            materialized(enrich(df, having(dense_bins, keys))),
            candidates,
            keys,
            finer_sizes,
        )
    )


def _split_periods_into_bins(periods: DataFrame, bin_size: int) -> DataFrame:
    """Explode each period into one row per overlapping bin in ``_asked``, clipped to that bin."""
    overlapping_bins_sql = (
        f"filter(_asked, start -> start <= _closes AND start + {bin_size} > _opens)"
    )
    clipped_bounds = {
        "_opens": greatest("_opens", "_slot"),
        "_closes": least("_closes", col("_slot") + (bin_size - 1)),
    }
    return periods.withColumn("_slot", explode(expr(overlapping_bins_sql))).withColumns(
        clipped_bounds
    )
