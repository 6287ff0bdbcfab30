"""Helpers for building job summary reports as DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from routebook.operators.grouping import union_all


def create_report_df(spark: SparkSession, records: Sequence[NamedTuple]) -> DataFrame:
    """Create a DataFrame from a few records, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist([record._asdict() for record in records])
    )


def with_row_counts(
    report_df: DataFrame, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``row_count`` for each ``dataset`` in the report, computed in a single job."""
    tagged_df = union_all(
        df.select(lit(name).alias("dataset")) for name, df in datasets.items()
    )
    counts_df = tagged_df.groupBy("dataset").agg(count("*").alias("row_count"))
    return report_df.join(counts_df, "dataset", "left").fillna({"row_count": 0})
