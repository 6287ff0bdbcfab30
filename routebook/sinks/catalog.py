"""Write results as catalog tables that consumers can query by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Schema:
    """An existing ``[catalog.]schema``, written to with ``saveAsTable`` in the default format.

    Table-format catalogs replace a table atomically. Spark's built-in catalog drops and recreates
    it, so a concurrent reader may find the table missing, but never partially written.
    """

    spark: SparkSession
    name: str

    def overwrite(self, table_name: str, df: DataFrame) -> None:
        """Create or fully overwrite the table."""
        df.write.saveAsTable(f"{self.name}.`{table_name}`", mode="overwrite")

    def read(self, table_name: str) -> DataFrame:
        return self.spark.table(f"{self.name}.`{table_name}`")
