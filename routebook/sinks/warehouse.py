"""Access output tables by name under a warehouse root folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from routebook.dates import DayRange
from routebook.folders import Folder
from routebook.sinks.parts import partition_day_filter
from routebook.sinks.table import Table


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables, each stored in a subfolder of ``root``."""

    spark: SparkSession
    root: str

    def table(self, name: str, partition: str | None = None) -> Table:
        return Table(self.spark, f"{self.root.rstrip('/')}/{name}", partition)

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Create or overwrite an unpartitioned table."""
        self.table(name).overwrite(df)

    def read(self, name: str, days: DayRange | None = None) -> DataFrame:
        """A table's current rows; of one partitioned by day, optionally only some ``days``."""
        return self.table(name).read(partition_day_filter(days) if days else None)

    def names(self) -> list[str]:
        return [
            name
            for name in Folder(self.spark, self.root).names()
            if self.table(name).exists()
        ]

    def register_views(self, namespace: str | None = None) -> None:
        """Register the current version of every table as a SQL view of the same name.

        Without a ``namespace``, these are session-scoped temp views. With a ``[catalog.]schema``,
        they are permanent and available to all users of that catalog; ``root`` must then be
        absolute.
        """
        for name in self.names():
            if namespace:
                select_sql = self.table(name).select_statement()
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {namespace}.`{name}` AS {select_sql}"
                )
            else:
                self.read(name).createOrReplaceTempView(name)
