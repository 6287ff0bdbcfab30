"""Size checks that guard every broadcast. They affect query plans only, never results."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from routebook.session import using_defaults, using_settings

_UNITS = ("", "k", "m", "g", "t", "p")


class SizeLimit(NamedTuple):
    """A size limit configurable through a session setting, in Spark's size format, e.g. ``64m``."""

    setting: str
    default: str

    def bytes(self, spark: SparkSession) -> int:
        raw_value = spark.conf.get(self.setting, self.default)
        match = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", raw_value.strip().lower())
        if not match:
            raise ValueError(
                f"{self.setting} must be a size such as 64m, not {raw_value!r}"
            )
        return int(match[1]) * 1024 ** _UNITS.index(match[2])


# Inputs whose file size is below this limit may be broadcast.
SMALL_FILES_LIMIT = SizeLimit("spark.routebook.smallFiles", "8m")

# Memory limit for broadcasting a known number of join keys.
BROADCAST_MEMORY_LIMIT = SizeLimit("spark.routebook.broadcastMemory", "64m")

# Upper bound on Spark's auto-broadcast thresholds during a daily job.
AUTO_BROADCAST_LIMIT = SizeLimit("spark.routebook.autoBroadcast", "256k")

# Per-task limit on shuffle input and on the build side of a hash join while masters are rebuilt.
TASK_INPUT_LIMIT = SizeLimit("spark.routebook.taskInput", "16m")

_ADVISORY_PARTITION_SIZE = SizeLimit(
    "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"
)
_PLANNER_BROADCAST_LIMIT = SizeLimit("spark.sql.autoBroadcastJoinThreshold", "10m")
_ADAPTIVE_BROADCAST_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"

# Memory used by one hashed key in a join's hash table.
_KEY_BYTES = 32


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the largest source table of ``df`` without running a Spark job.

    A table of unknown size is treated as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the source files are small; otherwise let Spark plan the join.

    Use only when ``df`` has no more rows than its source tables.
    """
    return (
        broadcast(df)
        if estimate_input_bytes(df) < SMALL_FILES_LIMIT.bytes(df.sparkSession)
        else df
    )


def limit_auto_broadcast(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Spark's auto-broadcast thresholds at ``AUTO_BROADCAST_LIMIT``.

    Spark estimates table size as a fraction of the compressed file size, so half a million
    retailers qualify for broadcast and are collected again for every query that joins them. Jobs
    with dozens of queries shuffle such tables instead. Lower thresholds and explicit broadcast
    hints are unaffected.
    """
    planner_threshold = _PLANNER_BROADCAST_LIMIT.bytes(spark)
    limits = (
        _PLANNER_BROADCAST_LIMIT,
        SizeLimit(_ADAPTIVE_BROADCAST_CONF, str(planner_threshold)),
    )
    max_bytes = AUTO_BROADCAST_LIMIT.bytes(spark)
    overrides = {
        limit.setting: str(min(limit.bytes(spark), max_bytes)) for limit in limits
    }
    return using_settings(spark, overrides)


@contextmanager
def tasks_sized_by_data(
    spark: SparkSession, file_bytes: int, width: int
) -> Iterator[None]:
    """Temporarily tune partitioning for ``width`` concurrent queries on ``file_bytes`` of input.

    Spark splits even a small stage into one task per core and hundreds of shuffle partitions,
    which is pure overhead when other queries keep the cores busy. These settings scale both with
    the input size, targeting ``TASK_INPUT_LIMIT`` per task. Spark uses a shuffled hash join if all
    partitions of one side are below that size, and a sort-merge join otherwise. Partition size
    and count are only ever lowered, and other settings the user has configured are preserved.
    """
    partition_bytes = min(
        _ADVISORY_PARTITION_SIZE.bytes(spark), TASK_INPUT_LIMIT.bytes(spark)
    )
    cores = spark.sparkContext.defaultParallelism
    # A query reads some columns of a few tables, so a shuffle rarely reaches half the total input.
    required_partitions = max(cores, file_bytes // (2 * partition_bytes))
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    defaults = {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            min(required_partitions, shuffle_partitions)
        ),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": str(
            width == 1
        ).lower(),
        "spark.sql.files.minPartitionNum": str(math.ceil(cores / width)),
    }
    overrides = {_ADVISORY_PARTITION_SIZE.setting: str(partition_bytes)}
    with using_settings(spark, overrides), using_defaults(spark, defaults):
        yield


def can_broadcast_keys(spark: SparkSession, count: int) -> bool:
    """Return whether ``count`` hashed keys fit within the broadcast memory limit."""
    return count * _KEY_BYTES <= BROADCAST_MEMORY_LIMIT.bytes(spark)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, count: int) -> DataFrame:
    """Drop rows that cannot match a later join on the columns of ``keys_df``, without a shuffle.

    Only key hashes are broadcast. If ``count`` hashes exceed the limit, return ``df`` unchanged.
    """
    if not can_broadcast_keys(df.sparkSession, count):
        return df
    hashes_df = broadcast(keys_df.select(xxhash64(*keys_df.columns).alias("_wanted")))
    return df.join(hashes_df, xxhash64(*keys_df.columns) == col("_wanted"), "left_semi")
