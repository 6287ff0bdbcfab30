"""Daily fact job: load the previous day's documents into every fact table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from routebook.dates import RunDates
from routebook.facts.catalog import COPIES, FACTS
from routebook.facts.dataset import Fact
from routebook.facts.documents import fetch_in_shared_scan
from routebook.facts.late_days import record_load, with_late_days
from routebook.operators.sizing import limit_auto_broadcast
from routebook.parallel import DEFAULT_PARALLELISM, run_in_parallel
from routebook.plans.progress import ProgressTracker
from routebook.reports import create_report_df, with_row_counts
from routebook.scratch import scratch_space
from routebook.sinks import Warehouse
from routebook.sources import Sources
from routebook.trial import TRIAL_RUN, open_trial


class _FactLoadRecord(NamedTuple):
    dataset: str
    write_mode: str


def run_facts(
    src: Sources,
    warehouse: Warehouse,
    run_dates: RunDates | None = None,
    *,
    only: Sequence[str] = (),
    reload_late: bool = False,
    run_id: str | None = None,
    width: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """Load the facts and return each ``dataset`` with its ``write_mode`` and ``row_count``.

    Row counts are read back from storage and cover the loaded days for a date slice, or the whole
    table otherwise. ``only`` selects the facts to load (all by default), and up to ``width`` load
    concurrently. With ``reload_late``, each fact also reloads past days that have received
    late-arriving documents of its type since its last catch-up load.

    On failure, pending facts are skipped and no table is left partially written. Rerun to
    complete the job; reusing the ``run_id`` skips facts that have already been loaded.
    """
    run_dates = run_dates or RunDates.on()
    facts = [FACTS[name] for name in dict.fromkeys(only or FACTS)]
    copies = [copy for copy in COPIES if copy.of in facts]
    src.check()
    dates_by_fact = {fact.name: run_dates for fact in facts}
    if reload_late:
        dates_by_fact |= with_late_days(src, warehouse, run_dates, facts)

    progress = ProgressTracker(warehouse, "facts", run_id)
    pending = [fact for fact in facts if fact.name not in progress.finished]
    with scratch_space(), limit_auto_broadcast(src.spark):
        prefetched = fetch_in_shared_scan(
            src, [(f.documents, dates_by_fact[f.name]) for f in pending if f.documents]
        )

        def load_fact(fact: Fact) -> None:
            fact_dates = dates_by_fact[fact.name]
            fact_sources = prefetched.get((fact.documents, fact_dates), src)
            progress.step(
                fact.name, partial(fact.load, fact_sources, warehouse, fact_dates)
            )
            record_load(warehouse, fact, run_dates, with_late=reload_late)

        run_in_parallel(
            src.spark, [partial(load_fact, fact) for fact in pending], width
        )
    for copy in copies:
        progress.step(copy.name, partial(copy.refresh, warehouse, run_dates))

    report_df = create_report_df(
        src.spark, [_FactLoadRecord(t.name, t.write_mode) for t in (*facts, *copies)]
    )
    loaded_dfs = {
        fact.name: fact.read_loaded(warehouse, dates_by_fact[fact.name])
        for fact in facts
    }
    return with_row_counts(
        report_df, loaded_dfs | {copy.name: copy.read(warehouse) for copy in copies}
    )


def facts_daily_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full fact job twice as a trial; see ``routebook.trial``."""
    src, warehouse = open_trial(spark, source_dir)
    run_facts(src, warehouse, TRIAL_RUN)
    return run_facts(src, warehouse, TRIAL_RUN)
