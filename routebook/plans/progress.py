"""Track completed steps so that a restarted run can skip them."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from urllib.parse import quote

from routebook.folders import Folder
from routebook.sinks import Warehouse

log = logging.getLogger(__name__)


class ProgressTracker:
    """Write a marker file for each completed step. Nothing is persisted without a ``run_id``.

    Every step is safe to rerun, so the markers are only an optimization.
    """

    def __init__(self, warehouse: Warehouse, job: str, run_id: str | None) -> None:
        path = f"{warehouse.root}/_runs/{job}-{quote(run_id or '', safe='')}"
        self._markers = Folder(warehouse.spark, path) if run_id else None
        self.finished = set(self._markers.names() if self._markers else ())

    def step(self, name: str, step_fn: Callable[[], object]) -> None:
        if name in self.finished:
            log.info("%s: finished earlier", name)
            return
        start_time = time.monotonic()
        step_fn()
        if self._markers:
            self._markers.create_text(name, "")
        log.info("%s: %.1f s", name, time.monotonic() - start_time)
