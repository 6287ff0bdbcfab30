"""Chain each change in the channel hierarchy to its children's changes within the next hour.

The four levels are combined with stream-stream left joins. A chain with no matching child change
is emitted only after the watermark passes that hour, so it stays in state while the feed is idle
or after it has ended. ``close_chains`` drains the feed and then advances the watermark.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, nvl, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from routebook.codes import CHANNEL_LEVELS, NATIONAL
from routebook.streaming.feed import (
    HOUR_MS,
    StreamTarget,
    active_channel_changes,
    await_query,
    with_event_time,
)

CHAINS_TABLE = "channel_change_chains"
_HEARTBEATS_PATH = f"_heartbeats/{CHAINS_TABLE}"

# Spark's initial watermark is the Unix epoch, which drops all earlier events. To keep them, event
# times are shifted about 2,000 years forward for the joins.
_CLOCK_AHEAD_MS = 18_000_000 * HOUR_MS


def start_chains(
    changes: DataFrame, target: StreamTarget, instance: str = NATIONAL
) -> StreamingQuery:
    """Write one row per chain rooted at a national account change with a non-null code."""
    root = next(iter(CHANNEL_LEVELS))
    valid_df = active_channel_changes(changes, instance).filter(
        f"event_ms IS NOT NULL AND (lov_type <> '{CHANNEL_LEVELS[root]}' OR lov_code IS NOT NULL)"
    )
    shifted_df = valid_df.withColumn("event_ms", col("event_ms") + _CLOCK_AHEAD_MS)
    feed = with_event_time(shifted_df).unionByName(
        _heartbeats(target), allowMissingColumns=True
    )

    chains = _level(feed, root, target)
    for parent, child in pairwise(CHANNEL_LEVELS):
        # The hour bucket is part of the join key to reduce skew from nodes that change all day.
        # A matching parent change falls in the child's bucket or the previous one.
        hour_buckets = explode(expr(f"array({child}_hour - 1, {child}_hour)"))
        children = _level(feed, child, target).withColumn("hour", hour_buckets)
        join_condition = expr(
            f"""{parent}_node IS NOT NULL AND {child}_parent = {parent}_node
            AND hour = {parent}_hour AND {child}_time >= {parent}_time
            AND {child}_time <= {parent}_time + interval 1 hour"""
        )
        # Only one event-time column may be passed to the next join.
        chains = chains.join(children, join_condition, "left").drop(
            "hour", f"{parent}_time"
        )
        # Unmatched chains cannot match again; salt their null hour with any number to avoid skew.
        chains = chains.withColumn(
            f"{child}_hour", nvl(f"{child}_hour", f"{root}_change_id")
        )

    level_cols = [
        f"{level}_{suffix}"
        for level in CHANNEL_LEVELS
        for suffix in ("change_id", "code")
    ]
    root_event_time = timestamp_millis(col(f"{root}_ms") - _CLOCK_AHEAD_MS).alias(
        "event_time"
    )
    return target.append(CHAINS_TABLE, chains.select(*level_cols, root_event_time))


def close_chains(
    changes: DataFrame, target: StreamTarget, ended_at_ms: int, instance: str = NATIONAL
) -> int:
    """Flush all chains of a finished feed, including open ones, and return the late-row count.

    The heartbeat that advances the watermark is written only after the feed is drained, because
    anything read after it would be dropped as late. If the feed resumes, the next three hours of
    events are dropped too. A late change below the national account level counts as two rows,
    because it is exploded into two hour buckets.
    """
    if target.every:
        raise ValueError("closing chains needs a job that ends when it has caught up")
    late_count = await_query(start_chains(changes, target, instance))
    max_chain_duration_ms = (len(CHANNEL_LEVELS) - 1) * HOUR_MS
    heartbeat_ms = ended_at_ms + max_chain_duration_ms + target.lateness_ms + 1000
    heartbeat_df = target.warehouse.spark.range(1, numPartitions=1).select(
        timestamp_millis(lit(heartbeat_ms + _CLOCK_AHEAD_MS)).alias("event_time")
    )
    heartbeat_df.write.mode("append").parquet(target.path(_HEARTBEATS_PATH))
    return late_count + await_query(start_chains(changes, target, instance))


def _heartbeats(target: StreamTarget) -> DataFrame:
    """Read heartbeats as a stream with one row per heartbeat and hierarchy level.

    Unlike a real change, a heartbeat has an ``event_ms`` that does not match its ``event_time``.
    """
    reader = target.warehouse.spark.readStream.schema("event_time timestamp")
    heartbeat_df = reader.parquet(f"{target.path(_HEARTBEATS_PATH)}/*.parquet")
    return heartbeat_df.withColumn(
        "lov_type", explode(lit(list(CHANNEL_LEVELS.values())))
    ).selectExpr("*", "0L AS event_ms", "0L AS node_id", "0L AS parent_node_id")


def _level(feed: DataFrame, level: str, target: StreamTarget) -> DataFrame:
    level_df = feed.filter(col("lov_type") == CHANNEL_LEVELS[level]).selectExpr(
        f"change_id AS {level}_change_id",
        f"lov_code AS {level}_code",
        f"node_id AS {level}_node",
        f"parent_node_id AS {level}_parent",
        f"event_ms AS {level}_ms",
        f"event_ms div {HOUR_MS} AS {level}_hour",
        f"event_time AS {level}_time",
    )
    # Filter out heartbeats after they advance the watermark. The predicate must reference the
    # event-time column, or Spark would push it down below the watermark operator.
    is_change = f"unix_millis({level}_time) = {level}_ms"
    return target.watermarked(level_df, f"{level}_time").filter(is_change)
