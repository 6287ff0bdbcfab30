"""Append-only copies of the change feed: one filtered to channel nodes, one deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import StreamingQuery

from routebook.codes import NATIONAL
from routebook.streaming.feed import (
    StreamTarget,
    active_channel_changes,
    with_event_time,
)

INTAKE_TABLE = "channel_intake"
UNIQUE_CHANGES_TABLE = "unique_channel_changes"

NUM_SALTS = 256


def start_intake(
    changes: DataFrame, target: StreamTarget, instance: str = NATIONAL
) -> StreamingQuery:
    """Ingest changes to active channel nodes with their event time, including late arrivals."""
    intake_df = with_event_time(active_channel_changes(changes, instance)).select(
        "change_id",
        "node_id",
        "lov_type",
        "lov_code",
        "lov_name",
        "parent_node_id",
        "change_type",
        "event_time",
    )
    return target.append(INTAKE_TABLE, intake_df)


def start_dedupe(changes: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Deduplicate the feed, writing one change per instance, node and event time.

    Keys older than the watermark are evicted to bound the state, and changes that arrive behind
    the watermark are dropped. A producer that keeps resending one change can create a hot key, so
    rows are deduplicated on a salted key first and then on the key itself.
    """
    dedupe_keys = ["instance", "node_id", "event_time"]
    events_df = with_event_time(changes.filter("event_ms IS NOT NULL")).select(
        "instance", "node_id", "event_ms", "event_time", "change_id"
    )
    deduplicated_df = (
        target.watermarked(events_df, "event_time")
        .withColumn("salt", pmod(F.hash("change_id"), lit(NUM_SALTS)))
        .dropDuplicates([*dedupe_keys, "salt"])
        .drop("salt")
        .dropDuplicates(dedupe_keys)
    )
    return target.append(UNIQUE_CHANGES_TABLE, deduplicated_df)
