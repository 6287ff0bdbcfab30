"""Shared setup for the trial runs in the ``queries`` modules.

A trial runs one job end to end on a directory of extracts, using a fixed run date and an isolated
warehouse, and returns the job's output. Use it to inspect a dataset, benchmark it or compare it
with its SQL statement without modifying published tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from routebook.dates import RunDates
from routebook.scratch import create_temp_dir
from routebook.sinks import Warehouse
from routebook.sources import Sources

TRIAL_RUN = RunDates.on(date(2024, 7, 18))


def earlier_run_dates(days: int) -> RunDates:
    """Return the dates of the daily run ``days`` days before the trial run."""
    return RunDates.on(TRIAL_RUN.days_ago(days))


def trial_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Return the sources in ``source_dir`` and configure the session for them."""
    return Sources.from_folder(spark, source_dir).prepare_session()


def open_trial(spark: SparkSession, source_dir: str) -> tuple[Sources, Warehouse]:
    """Return the sources in ``source_dir`` and an empty warehouse in the shared scratch directory."""
    return trial_sources(spark, source_dir), Warehouse(
        spark, create_temp_dir(spark, "trial")
    )
