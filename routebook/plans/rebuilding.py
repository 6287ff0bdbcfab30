"""Shared setup for jobs that fully refresh dozens of tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from routebook.operators.sizing import estimate_input_bytes, tasks_sized_by_data
from routebook.scratch import scratch_space
from routebook.session import using_high_cardinality_settings
from routebook.sources import Sources
from routebook.sources.schemas import DAILY_EXTRACTS


@contextmanager
def rebuilding(src: Sources, width: int) -> Iterator[None]:
    """Set up Spark settings and scratch space to build ``width`` tables at a time from ``src``."""
    file_bytes = sum(estimate_input_bytes(src.table(name)) for name in DAILY_EXTRACTS)
    with (
        scratch_space(),
        tasks_sized_by_data(src.spark, file_bytes, width),
        using_high_cardinality_settings(src.spark),
    ):
        yield
