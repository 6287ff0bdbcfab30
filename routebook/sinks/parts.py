"""Helpers for naming and filtering table partitions.

A partition holds the rows that share a value of the partition expression, usually a date.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

from routebook.dates import DayRange

# Partition name for null partition values, and for the only partition of an unpartitioned table.
NULL_PARTITION = "none"

PartitionFilter = Callable[[str], bool]


def partition_name_sql(partition_expr: str) -> str:
    """Return a SQL expression for a row's partition name."""
    return f"nvl(string({partition_expr}), '{NULL_PARTITION}')"


def collect_partition_names(partition_expr: str, where: str = "true") -> Column:
    """Return an aggregate of the distinct partition names of rows matching ``where``."""
    values_sql = (
        f"CAST(collect_set(if({where}, {partition_expr}, NULL)) AS array<string>)"
    )
    null_partition_sql = (
        f"if(any(({where}) AND ({partition_expr}) IS NULL), '{NULL_PARTITION}', NULL)"
    )
    return expr(f"array_compact(array_append({values_sql}, {null_partition_sql}))")


def partition_name_filter(partition_names: Iterable[str]) -> PartitionFilter:
    """Return a filter that matches the named partitions."""
    selected_names = set(partition_names)
    return lambda name: name in selected_names


def partition_day_filter(days: DayRange) -> PartitionFilter:
    """Selects the parts of a table partitioned by day that lie in ``days``."""
    return lambda name: name != NULL_PARTITION and date.fromisoformat(name) in days
