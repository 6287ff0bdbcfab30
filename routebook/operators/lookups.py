"""Joins within one instance, declared as a list of lookups::

    enrich(
        visits,
        required(src.sales_centers, "sales_center_id", "center_code"),
        optional(src.entries("ROLE"), {"role_id": "lov_id"}, role_code="lov_code"),
    )

A lookup specifies a table, a join key and the columns to add. The key is a column, a list of
columns, or a mapping from input columns to lookup table columns. It always includes ``instance``,
which prevents cross-tenant joins. Positional columns keep their name; keyword columns are
renamed or computed. Null keys never match.

Spark splits a skewed key only if both sides of a join come directly from a shuffle. Apply two
lookups on the same key in sequence, rather than joining their tables to each other first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routebook.operators.grouping import aggregate_by_key

JoinKey = str | Sequence[str] | Mapping[str, str]
Lookup = Callable[[DataFrame], DataFrame]

# Number of salt buckets for unmatched rows, each with one null placeholder row.
_BLANKS = 256


def enrich(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Apply the lookups in order; each may use columns added by earlier ones."""
    for lookup in lookups:
        df = lookup(df)
    return df


def active(df: DataFrame) -> DataFrame:
    """Keep rows whose ``active`` flag is true; null is treated as inactive."""
    return df.filter("active")


def required(
    table: DataFrame, key: JoinKey, /, *columns: str, **derived: str | Column
) -> Lookup:
    """Build an inner join lookup that yields one row per match and drops unmatched rows."""
    lookup_df, join_keys = _prepare_lookup_table(table, key, columns, derived)
    return lambda df: df.join(lookup_df, join_keys)


def optional(
    table: DataFrame, key: JoinKey, /, *columns: str, **derived: str | Column
) -> Lookup:
    """Build a left join lookup for tables with few rows per key; unmatched rows get nulls."""
    lookup_df, join_keys = _prepare_lookup_table(table, key, columns, derived)
    return lambda df: df.join(lookup_df, join_keys, "left")


def optional_many(
    table: DataFrame, key: JoinKey, /, *columns: str, **derived: str | Column
) -> Lookup:
    """Build a left join lookup for tables that may have any number of rows per key.

    Spark can split a skewed key on either side of an inner join, but not on the right of a left
    join. Rows are therefore left-joined to the table's distinct keys to flag matches, then
    inner-joined to the table, with each unmatched row joining a null placeholder row.
    """
    lookup_df, join_keys = _prepare_lookup_table(table, key, columns, derived)
    value_columns = lookup_df.columns[len(join_keys) :]
    keys_sql = ", ".join(join_keys)
    keys_df = aggregate_by_key(lookup_df, join_keys).selectExpr(
        "*", f"struct({keys_sql}) AS _sought"
    )
    hashed_df = lookup_df.dropna(subset=join_keys).selectExpr(
        f"xxhash64({keys_sql}) AS _slot",
        f"struct({keys_sql}) AS _offered",
        *value_columns,
    )
    placeholder_df = table.sparkSession.range(_BLANKS, numPartitions=1).toDF("_slot")
    padded_df = hashed_df.unionByName(placeholder_df, allowMissingColumns=True)
    bucket_sql = (
        f"nvl2(_sought, xxhash64({keys_sql}), pmod(xxhash64({keys_sql}), {_BLANKS}))"
    )
    join_condition = F.expr(f"{bucket_sql} = _slot AND _sought <=> _offered")

    def apply_lookup(df: DataFrame) -> DataFrame:
        joined_df = df.join(keys_df, join_keys, "left").join(padded_df, join_condition)
        return joined_df.drop("_sought", "_slot", "_offered")

    return apply_lookup


def having(table: DataFrame, key: JoinKey) -> Lookup:
    """Build a semi join lookup that keeps matched rows without duplicating them."""
    return _existence_lookup(table, key, "left_semi")


def lacking(table: DataFrame, key: JoinKey) -> Lookup:
    """Build an anti join lookup that keeps unmatched rows."""
    return _existence_lookup(table, key, "left_anti")


def _existence_lookup(table: DataFrame, key: JoinKey, how: str) -> Lookup:
    """Build a semi or anti join lookup, deduplicating the table's keys first to avoid skew."""
    lookup_df, join_keys = _prepare_lookup_table(table, key, (), {})
    keys_df = aggregate_by_key(lookup_df, join_keys)
    return lambda df: df.join(keys_df, join_keys, how)


def _prepare_lookup_table(
    table: DataFrame,
    key: JoinKey,
    columns: Sequence[str],
    derived: Mapping[str, str | Column],
) -> tuple[DataFrame, list[str]]:
    """Return the projected lookup table and its join keys, aliased to the left side's names."""
    if isinstance(key, str):
        key = [key]
    if not isinstance(key, Mapping):
        key = {name: name for name in key}
    # Put instance last: sorting is faster when the leading column has high cardinality.
    key = {left: right for left, right in key.items() if left != "instance"} | {
        "instance": "instance"
    }
    projection = {**key, **{name: name for name in columns}}
    for name, value in derived.items():
        if isinstance(value, Column):
            table = table.withColumn(f"_{name}", value)
            value = f"_{name}"
        projection[name] = value
    return table.selectExpr(
        *(f"{expr} AS {alias}" for alias, expr in projection.items())
    ), list(key)
