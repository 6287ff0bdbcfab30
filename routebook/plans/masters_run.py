"""Daily master-data job: publish three layers of masters, archive history and audit changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from routebook.archive.histories import HISTORIES, archive_all
from routebook.audit.feed import get_audit_window, load_audit
from routebook.dates import RunDates
from routebook.facts.documents import fetch_candidates
from routebook.masters.catalog import DAILY_MASTERS, LAYERS
from routebook.masters.dataset import Master
from routebook.operators.expectations import RuleCount
from routebook.operators.sizing import limit_auto_broadcast
from routebook.parallel import DEFAULT_PARALLELISM, run_in_parallel
from routebook.plans.progress import ProgressTracker
from routebook.plans.rebuilding import rebuilding
from routebook.quality.publishing import record_rule_counts
from routebook.reports import create_report_df, with_row_counts
from routebook.sinks import Warehouse
from routebook.sources import Sources
from routebook.trial import TRIAL_RUN, open_trial


class _MasterPublishRecord(NamedTuple):
    dataset: str
    layer: int


def publish_masters(
    datasets: Sequence[Master],
    src: Sources,
    warehouse: Warehouse,
    run_dates: RunDates,
    width: int = DEFAULT_PARALLELISM,
) -> None:
    """Overwrite the tables of ``datasets`` and record their data quality rule counts."""
    with rebuilding(src, min(width, len(datasets) or 1)):
        prefetched = fetch_candidates(
            src, [d.documents for d in datasets if d.documents], run_dates
        )

        def publish_dataset(dataset: Master) -> list[RuleCount]:
            return dataset.publish(
                prefetched.get(dataset.documents, src), warehouse, run_dates
            )

        rule_counts = run_in_parallel(
            src.spark,
            [partial(publish_dataset, dataset) for dataset in datasets],
            width,
        )
    record_rule_counts(warehouse, list(chain(*rule_counts)), run_dates.today)


def run_masters(
    src: Sources,
    warehouse: Warehouse,
    run_dates: RunDates | None = None,
    *,
    run_id: str | None = None,
    width: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """Publish all masters and return each ``dataset`` with its ``layer`` and ``row_count``.

    On failure, later stages are skipped. Rerun to complete the job; reusing the ``run_id`` skips
    completed stages. Up to ``width`` datasets within a layer are built concurrently.
    """
    run_dates = run_dates or RunDates.on()
    src.check()

    def publish_layer(layer: int) -> None:
        publish_masters(LAYERS[layer], src, warehouse, run_dates, width)

    def create_history_tables() -> None:
        for history in HISTORIES:
            history.create(warehouse)

    def run_audit() -> None:
        load_audit(src, warehouse, get_audit_window(run_dates), run_id=run_id)

    progress = ProgressTracker(warehouse, "masters", run_id)
    with limit_auto_broadcast(src.spark):
        progress.step("layer_1", partial(publish_layer, 1))
        progress.step("history_tables", create_history_tables)
        progress.step("layer_2", partial(publish_layer, 2))
        progress.step(
            "archive", partial(archive_all, warehouse, run_dates.business_day)
        )
        progress.step("layer_3", partial(publish_layer, 3))
        progress.step("audit", run_audit)

    published = [
        _MasterPublishRecord(d.name, layer)
        for layer, datasets in LAYERS.items()
        for d in datasets
    ]
    report_df = create_report_df(src.spark, published).selectExpr(
        "dataset", "int(layer) AS layer"
    )
    return with_row_counts(
        report_df, {name: d.read(warehouse) for name, d in DAILY_MASTERS.items()}
    )


def masters_daily_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full master-data job as a trial; see ``routebook.trial``."""
    return run_masters(*open_trial(spark, source_dir), TRIAL_RUN)
