"""Read the change feed and start streaming queries on it."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from routebook.codes import CHANNEL_LEVELS
from routebook.operators.sizing import estimate_input_bytes
from routebook.scratch import scratch_space
from routebook.session import force_skew_join_optimization, using_settings
from routebook.sinks import Warehouse
from routebook.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)

HOUR_MS = 3_600_000
MEGABYTES_PER_STATE_STORE = 128

# Unless the session overrides these, keep state in RocksDB so a backlog cannot exhaust the heap,
# and use one state store per join partition instead of four.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Start queries one at a time, so none mistakes another's temporary overrides for session settings.
_QUERY_START_LOCK = Lock()


def read_feed(
    spark: SparkSession, input_path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream changes from the Parquet files that land in ``input_path``, a folder or a glob.

    With ``batch_bytes``, a backlog is processed in micro-batches of about that size, oldest files
    first, so an interruption loses at most one batch of work.
    """
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(SCHEMAS["channel_changes"])
        .options(**options)
        .parquet(input_path)
    )


def await_query(query: StreamingQuery) -> int:
    """Wait for ``query`` to terminate. Warn about dropped late rows and return their count."""
    late_count = 0
    last_reported_batch_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(10)
        for progress in query.recentProgress:
            dropped_count = sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            )
            if dropped_count and progress.batchId > last_reported_batch_id:
                log.warning(
                    "batch %d dropped %d rows as too late",
                    progress.batchId,
                    dropped_count,
                )
                late_count = late_count + dropped_count
                last_reported_batch_id = progress.batchId
    return late_count


def with_event_time(changes: DataFrame) -> DataFrame:
    return changes.withColumn("event_time", timestamp_millis("event_ms"))


def active_channel_changes(changes: DataFrame, instance: str) -> DataFrame:
    """Return the changes for ``instance`` that leave a channel hierarchy node active."""
    in_hierarchy = col("lov_type").isin(*CHANNEL_LEVELS.values())
    return changes.filter((col("instance") == instance) & col("active") & in_hierarchy)


def estimate_state_partitions(backlog: DataFrame) -> int:
    """Estimate the state partition count: up to one per core, or more for a very large backlog.

    Unlike batch partitions, every state partition is opened and committed even when it is empty.
    """
    backlog_mb = estimate_input_bytes(backlog) // 2**20
    num_cores = backlog.sparkSession.sparkContext.defaultParallelism
    return max(min(backlog_mb + 2, num_cores), backlog_mb // MEGABYTES_PER_STATE_STORE)


@dataclass(frozen=True)
class StreamTarget:
    """Sink and trigger configuration for streaming queries.

    ``every`` sets a processing-time trigger, such as ``"1 minute"``, and the query runs until it
    is stopped. Without it, the query processes the available data and terminates. ``lateness_ms``
    is the watermark delay: stateful queries drop changes further behind the latest event time.

    Two settings are fixed when a query first starts: ``state_partitions``, which defaults to the
    session's shuffle partitions, and the number of ``buckets`` of a table that is updated in place.
    """

    warehouse: Warehouse
    every: str | None = None
    lateness_ms: int = HOUR_MS
    state_partitions: int | None = None
    buckets: int = 64

    def watermarked(self, df: DataFrame, event_time_col: str) -> DataFrame:
        return df.withWatermark(event_time_col, f"{self.lateness_ms} milliseconds")

    def path(self, name: str) -> str:
        return f"{self.warehouse.root}/{name}"

    def append(self, name: str, df: DataFrame) -> StreamingQuery:
        """Append a stream to a Parquet folder using Spark's exactly-once file sink."""
        return self._start(
            name, df.writeStream.format("parquet").option("path", self.path(name))
        )

    def appended(self, name: str) -> DataFrame:
        return self.warehouse.spark.read.parquet(self.path(name))

    def each_batch(
        self, name: str, df: DataFrame, batch_fn: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Call ``batch_fn`` with the new and updated rows of each micro-batch.

        Delivery is at-least-once: the last batch may be replayed after a crash.
        """

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_space():
                batch_fn(batch_df)

        return self._start(
            name, df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint = self.path(f"_checkpoints/{name}")
        writer = writer.trigger(**trigger).option("checkpointLocation", checkpoint)
        spark = self.warehouse.spark
        force_skew_join_optimization(spark)
        # A query copies the session settings on start, so they can be restored immediately.
        with _QUERY_START_LOCK:
            settings = {
                key: spark.conf.get(key, value)
                for key, value in _STATE_SETTINGS.items()
            }
            if self.state_partitions:
                settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
            with using_settings(spark, settings):
                return writer.start()
