"""Replay a stored change feed extract through a streaming job in arrival order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from routebook.streaming.feed import StreamTarget, await_query, read_feed

StreamingJob = Callable[[DataFrame, StreamTarget], StreamingQuery]


def replay(
    changes: DataFrame,
    job: StreamingJob,
    target: StreamTarget,
    input_dir: str,
    num_batches: int,
) -> None:
    """Rebuild a job's tables by writing ``changes`` to ``input_dir`` in equal arrival-time intervals.

    The job processes each batch and terminates, then resumes from its checkpoint for the next one.
    """
    if target.every:
        raise ValueError("a replay needs a job that ends when it has caught up")
    min_ms, max_ms = (
        changes.agg(F.min("arrived_ms"), F.max("arrived_ms")).fillna(0).first()
    )
    interval_ms = (max_ms - min_ms) // num_batches + 1
    for start_ms in range(min_ms, max_ms + 1, interval_ms):
        batch = changes.filter(
            col("arrived_ms").between(start_ms, start_ms + interval_ms - 1)
        )
        batch.write.mode("append").parquet(input_dir)
        await_query(job(read_feed(changes.sparkSession, input_dir), target))
