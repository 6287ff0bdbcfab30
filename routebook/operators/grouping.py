"""Union, aggregation and deduplication helpers. All aggregations combine map-side before shuffling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, max_by, min_by


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, using a balanced tree to keep plan analysis fast."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:]))


def _quote_columns(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in names)


def pack_struct(names: Sequence[str]) -> Column:
    """Pack the named columns into a struct."""
    return expr(f"struct({_quote_columns(names)})")


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], /, **measures: Column
) -> DataFrame:
    """Apply ``groupBy(keys).agg(measures)`` for a result that will be joined on the same keys.

    Spark splits a skewed join key only if both sides come directly from a shuffle. Adding a hash
    of the keys to the grouping stops the join from reusing this shuffle and forces a new one. In
    a sort-based aggregation, the hash also resolves most comparisons with a single number.
    With no measures, return the distinct keys.
    """
    key_hash = expr(f"xxhash64({_quote_columns(keys)}) AS _digest")
    if not measures:
        return rows.select(key_hash, *keys).distinct().drop("_digest")
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return rows.groupBy(key_hash, *keys).agg(*agg_exprs).drop("_digest")


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``by`` values for each key; nulls sort lowest."""
    return _deduplicate_by_key(rows, keys, by, max_by)


def least_per_key(rows: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the row with the smallest ``by`` values for each key; nulls sort lowest."""
    return _deduplicate_by_key(rows, keys, by, min_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    return aggregate_by_key(
        rows, keys, _row=agg_func(pack_struct(value_columns), pack_struct(by))
    ).select(*keys, "_row.*")


def count_occurrences(rows: DataFrame, count_column: str = "copies") -> DataFrame:
    """Return distinct rows with their occurrence counts.

    Weighting by the count gives the same sums as joining the duplicate rows, without the
    join fan-out.
    """
    return rows.groupBy(*rows.columns).agg(count("*").alias(count_column))
