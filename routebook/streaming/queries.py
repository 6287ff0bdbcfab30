"""Trial runs of the streaming jobs against a stored change feed; see ``routebook.trial``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.sources import Sources
from routebook.streaming import chains, intake, state
from routebook.streaming.feed import StreamTarget, read_feed, estimate_state_partitions
from routebook.streaming.replay import StreamingJob, replay
from routebook.trial import open_trial

NUM_REPLAY_BATCHES = 3


def _open_stream_trial(
    spark: SparkSession, source_dir: str
) -> tuple[Sources, StreamTarget]:
    sources, warehouse = open_trial(spark, source_dir)
    num_partitions = estimate_state_partitions(sources.channel_changes)
    return sources, StreamTarget(
        warehouse, state_partitions=num_partitions, buckets=4 * num_partitions
    )


def _read_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    # The streaming file source requires a folder; a glob lets the extract be a single file too.
    return read_feed(spark, f"{source_dir}/{{channel_changes.parquet}}")


def _replay_and_read(
    job: StreamingJob, table_name: str, spark: SparkSession, source_dir: str
) -> DataFrame:
    sources, target = _open_stream_trial(spark, source_dir)
    replay(
        sources.channel_changes, job, target, target.path("inbox"), NUM_REPLAY_BATCHES
    )
    return target.warehouse.read(table_name)


def stream_channel_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the changes to active channel nodes with their event time."""
    _, target = _open_stream_trial(spark, source_dir)
    intake.start_intake(_read_backlog(spark, source_dir), target).awaitTermination()
    return target.appended(intake.INTAKE_TABLE)


def stream_change_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the deduplicated change feed."""
    _, target = _open_stream_trial(spark, source_dir)
    intake.start_dedupe(_read_backlog(spark, source_dir), target).awaitTermination()
    return target.appended(intake.UNIQUE_CHANGES_TABLE)


def stream_channel_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each national account change joined to the subsequent changes of its descendants."""
    sources, target = _open_stream_trial(spark, source_dir)
    ended_at_ms = sources.channel_changes.agg(F.max("event_ms")).first()[0] or 0
    chains.close_chains(_read_backlog(spark, source_dir), target, ended_at_ms)
    return target.appended(chains.CHAINS_TABLE)


def stream_channel_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest state of each node after replaying the feed in several batches."""
    return _replay_and_read(state.start_state, state.STATE_TABLE, spark, source_dir)


def stream_customer_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the flattened channel hierarchy after replaying the feed in several batches."""
    return _replay_and_read(
        state.start_hierarchy, state.HIERARCHY_TABLE, spark, source_dir
    )
