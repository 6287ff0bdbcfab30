"""Spark session configuration shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark reports only average block sizes, which would hide skewed keys.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A backfill writes hundreds of date partitions. Use all cores to write them, however small
    # they are, and list them with a few tasks instead of one task per partition.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # A daily run executes hundreds of short queries, so per-query overhead adds up. Reuse
    # generated code across queries and skip capturing the Python call site of every column.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_HIGH_CARDINALITY_SETTINGS = {
    # The two-level aggregate hash map only helps with low-cardinality grouping keys.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Code lists fit in this dictionary; unique codes and names fall back to plain encoding sooner.
    "parquet.dictionary.page.size": str(64 * 1024),
}

_FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Jobs shuffle only some columns of a few document types, so one shuffle partition can cover this
# many bytes of the largest extract.
FILE_BYTES_PER_PARTITION = 256 * 1024 * 1024
MAX_PARTITIONS = 32_768

# Size that Spark reports for a catalog table without statistics.
UNKNOWN_SIZE = 2**63 - 1


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session for the CLI; master and resource settings come from ``spark-submit``."""
    merged_settings = {**_STARTUP_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def force_skew_join_optimization(spark: SparkSession) -> None:
    """Make Spark split skewed join partitions even if that requires an extra shuffle.

    By default, a skewed key stays in a single task whenever the next step uses the same key, as
    in lines -> products -> packs. A user-configured value takes precedence.
    """
    _set_default(spark, _FORCE_SKEW_JOIN_CONF, "true")


def configure_shuffle_partitions(spark: SparkSession, extract_bytes: int) -> None:
    """Scale the initial shuffle partition count to the extract size; AQE coalesces small ones.

    A user-configured value takes precedence.
    """
    for key, value in shuffle_settings(spark, extract_bytes).items():
        spark.conf.set(key, value)


def shuffle_settings(
    spark: SparkSession,
    file_bytes: int,
    bytes_per_partition: int = FILE_BYTES_PER_PARTITION,
    max_partitions: int = MAX_PARTITIONS,
) -> dict[str, str]:
    """Return the setting that raises the initial partition count, if the input size requires it."""
    required_partitions = min(file_bytes // bytes_per_partition, max_partitions)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if (
        required_partitions <= shuffle_partitions
        or file_bytes >= UNKNOWN_SIZE
        or spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
    ):
        return {}
    return {_INITIAL_PARTITIONS_CONF: str(required_partitions)}


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def using_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like ``using_settings``, but user-configured values take precedence."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    return using_settings(spark, {key: defaults[key] for key in unset_keys})


def using_high_cardinality_settings(
    spark: SparkSession,
) -> AbstractContextManager[None]:
    """Temporarily tune aggregation and Parquet encoding for high-cardinality master data."""
    return using_defaults(spark, _HIGH_CARDINALITY_SETTINGS)


def _set_default(spark: SparkSession, key: str, value: str) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
