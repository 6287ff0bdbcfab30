"""Run independent Spark jobs concurrently, so one job's last tasks overlap with the next job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from threading import Event
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_PARALLELISM = 6


def run_in_parallel(
    spark: SparkSession,
    steps: Sequence[Callable[[], T]],
    max_workers: int = DEFAULT_PARALLELISM,
) -> list[T]:
    """Start the steps in order, up to ``max_workers`` at a time, and return their results.

    If a step fails, pending steps are skipped and the error is raised once running steps finish.
    """
    if max_workers == 1 or len(steps) == 1:
        return [step() for step in steps]
    failed = Event()

    def run_step(step: Callable[[], T]) -> T | None:
        if failed.is_set():
            return None
        try:
            return step()
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_step), step
            )
            for step in steps
        ]
    return [future.result() for future in futures]
