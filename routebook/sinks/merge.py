"""Upsert rows into a table by key.

Runs overlap, so most source rows are already stored. Unchanged rows are skipped, new keys are
appended, and a partition is rewritten only if one of its existing rows must be replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, nvl2, when

from routebook.dates import DayRange
from routebook.operators.expectations import failed_rules
from routebook.operators.grouping import greatest_per_key, pack_struct
from routebook.operators.sizing import prefilter_by_keys
from routebook.parallel import run_in_parallel
from routebook.scratch import materialize_with_metrics, scratch_space
from routebook.sinks.parts import (
    PartitionFilter,
    partition_name_filter,
    partition_name_sql,
    collect_partition_names,
)
from routebook.sinks.table import OLD_PARTITION_COLUMN, Table
from routebook.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class Merge:
    """An upsert that updates matching rows, inserts new keys and leaves other rows unchanged.

    ``winner`` deduplicates the source to one row per key using the ``rank`` columns, which are
    not stored. The ``keep`` columns retain their existing values on a match.

    Rows with a null key column can never match and would accumulate with every run. They are
    quarantined in the table ``<name>_set_aside`` instead, partitioned by run date and with the
    null key columns listed in ``null_columns``.

    Unless ``keys_move`` is set, the key must determine the ``partition``, and only partitions
    present in the source are scanned for matches.
    """

    keys: Sequence[str]
    rank: Sequence[str]
    partition: str
    winner: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame] = (
        greatest_per_key
    )
    keep: Sequence[str] = ()
    keys_move: bool = False

    def merged_alone(self, df: DataFrame) -> DataFrame:
        """Return the result of merging ``df`` into an empty table."""
        valid_df = df.dropna(subset=list(self.keys))
        return self.winner(valid_df, self.keys, self.rank).select(
            *df.drop(*self.rank).columns
        )

    @scratch_space()
    def run(
        self, df: DataFrame, warehouse: Warehouse, table_name: str, run_date: date
    ) -> None:
        """Merge ``df`` into ``table_name``, creating the table if needed."""
        # Group null-key rows by their rank too, so deduplication does not collapse them.
        not_null_rules = {key: f"{key} IS NOT NULL" for key in self.keys}
        has_valid_key = " AND ".join(not_null_rules.values())
        tagged_df = df.withColumn(
            "_apart", when(~expr(has_valid_key), pack_struct(self.rank))
        )
        source_df, metrics = materialize_with_metrics(
            self.winner(tagged_df, [*self.keys, "_apart"], self.rank).select(
                *df.columns
            ),
            parts=collect_partition_names(self.partition, where=has_valid_key),
            keyed=count_if(expr(has_valid_key)),
            aside=count_if(~expr(has_valid_key)),
        )

        def upsert_valid_rows() -> None:
            table = warehouse.table(table_name, self.partition)
            valid_df = source_df.filter(has_valid_key).drop(*self.rank)
            if table.parts():
                changes = self._changes(
                    table,
                    valid_df,
                    partition_name_filter(metrics["parts"]),
                    metrics["keyed"],
                )
                table.update(changes, self.keys)
            else:
                table.append(valid_df)

        def quarantine_null_keys() -> None:
            table = warehouse.table(f"{table_name}_set_aside", "set_aside_on")
            quarantine_df = source_df.filter(f"NOT ({has_valid_key})").withColumns(
                {
                    "set_aside_on": lit(run_date),
                    "null_columns": failed_rules(not_null_rules),
                }
            )
            if metrics["aside"] or str(run_date) in table.parts():
                table.replace_days(quarantine_df, DayRange.of(run_date))
            else:
                table.create(quarantine_df.schema)

        run_in_parallel(warehouse.spark, [upsert_valid_rows, quarantine_null_keys])

    def _changes(
        self,
        table: Table,
        df: DataFrame,
        partition_filter: PartitionFilter,
        row_count: int,
    ) -> DataFrame:
        """Return the new and changed rows of ``df``, each with its match's partition, if any.

        ``row_count`` is the number of rows in ``df``.
        """
        values = pack_struct(
            [name for name in df.columns if name not in (*self.keys, *self.keep)]
        )
        lookup_cols = [
            *self.keys,
            expr(partition_name_sql(self.partition)).alias(OLD_PARTITION_COLUMN),
        ]
        preserved_cols = [col(name).alias(f"_old_{name}") for name in self.keep]
        existing_df = table.read(partition_filter).select(
            *lookup_cols, *preserved_cols, values.alias("_old_values")
        )
        if self.keys_move:
            # A match in another partition has necessarily changed, so skip its value columns.
            other_partitions_df = table.read(
                lambda name: not partition_filter(name)
            ).select(*lookup_cols, *preserved_cols)
            other_partitions_df = prefilter_by_keys(
                other_partitions_df, df.select(*self.keys), row_count
            )
            existing_df = existing_df.unionByName(
                other_partitions_df, allowMissingColumns=True
            )
        return (
            df.join(existing_df, list(self.keys), "left")
            .filter(~values.eqNullSafe(col("_old_values")))
            .withColumns(
                {
                    name: nvl2(OLD_PARTITION_COLUMN, f"_old_{name}", name)
                    for name in self.keep
                }
            )
            .select(*df.columns, OLD_PARTITION_COLUMN)
        )
