"""Materialize intermediate results to shared storage so that they survive executor loss.

Writing them as Parquet truncates their lineage, gives Spark accurate sizes for planning the next
join, and enables column pruning in downstream steps.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from routebook.folders import Folder, write_new

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="routebook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the scratch root that is deleted on application exit."""
    folder = Folder(spark, new_scratch_path(spark, prefix))
    folder.file_system.mkdirs(folder.location)
    folder.file_system.deleteOnExit(folder.location)
    return folder.path


@contextmanager
def scratch_space() -> Iterator[None]:
    """Delete this context's intermediate results on exit; they must not be read afterwards."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialized(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a new directory, partitioned by ``partition_by``, and read them back.

    The directory is deleted when the enclosing ``scratch_space`` exits, or on application exit
    if there is none.
    """
    spark = rows.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "scratch"))
    try:
        write_new(rows, folder.path, *partition_by)
    finally:
        if cleanup := _cleanup.get():
            cleanup.callback(folder.file_system.delete, folder.location, True)
        else:
            folder.file_system.deleteOnExit(folder.location)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    return materialized_df.select(*rows.columns) if partition_by else materialized_df


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialized``, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialized(rows.observe(observation, *metric_columns)), observation.get
