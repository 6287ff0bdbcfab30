"""Staging of intermediate tables and size-aware join helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct

from routebook.operators.sizing import estimate_input_bytes
from routebook.scratch import materialized, scratch_space
from routebook.session import shuffle_settings, using_settings

ROW_KEY = ["row_id", "row_hash"]

# Broadcast threshold in rows: about 64 MB for a table with a few numeric columns.
BROADCAST_ROWS = 400_000

# A step may shuffle several times its input size, so limit the input bytes per partition.
_FILE_BYTES_PER_PARTITION = 32 * 1024 * 1024
_MAX_PARTITIONS = 2**18

_STAGING_SETTINGS = {
    # Shuffle files are not read again once a step is materialized, so delete them to free disk.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the cluster's shared storage so that they survive executor loss."""
    spark = rows.sparkSession
    shuffle_conf = shuffle_settings(
        spark, estimate_input_bytes(rows), _FILE_BYTES_PER_PARTITION, _MAX_PARTITIONS
    )
    with using_settings(spark, _STAGING_SETTINGS | shuffle_conf):
        return materialized(rows)


def stage_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build`` and delete any intermediate tables it staged."""
    outer_context = copy_context()
    with scratch_space():
        return outer_context.run(staged, build())


def broadcast_if_few_rows(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged, fixed-width table of at most ``BROADCAST_ROWS`` rows."""
    return broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def row_key() -> list[Column]:
    """Return a non-null composite key that distinguishes documents with null or duplicate ids."""
    return [
        coalesce(col("doc_id").cast("long"), lit(-(2**63))).alias("row_id"),
        F.hash(col("text")).alias("row_hash"),
    ]


def filter_rows(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a semi or anti join on staged row keys, preserving all columns."""
    keys = broadcast_if_few_rows(keys.select(struct(*ROW_KEY).alias("key")))
    return docs.join(keys, struct(*row_key()) == keys["key"], how)
