"""Publish all daily full-refresh datasets as catalog tables."""

from __future__ import annotations

import uuid
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from routebook.dates import RunDates
from routebook.facts.catalog import COPIES, FACTS
from routebook.facts.dataset import RebuiltFact, RollingCopy
from routebook.facts.documents import fetch_candidates
from routebook.masters.catalog import LAYERS
from routebook.masters.dataset import Master
from routebook.operators.expectations import RuleCount, Rules, failed_rules
from routebook.operators.grouping import union_all
from routebook.operators.sizing import limit_auto_broadcast, tasks_sized_by_data
from routebook.parallel import DEFAULT_PARALLELISM, run_in_parallel
from routebook.plans.rebuilding import rebuilding
from routebook.quality.publishing import RULE_COUNTS_TABLE, publish
from routebook.reports import create_report_df
from routebook.scratch import create_temp_dir
from routebook.sinks import Schema
from routebook.sources import Sources
from routebook.trial import TRIAL_RUN, earlier_run_dates, trial_sources

# Tables are independent and most stages have few tasks, so using all cores takes more concurrency.
TABLES_PARALLELISM = 2 * DEFAULT_PARALLELISM


class _NamedTableRecord(NamedTuple):
    dataset: str
    kind: str


def _datasets() -> (
    dict[_NamedTableRecord, tuple[Master | RebuiltFact | RollingCopy, Rules]]
):
    """Return datasets and rules in submission order, slowest (facts and upper layers) first."""
    facts = [
        *(fact for fact in FACTS.values() if isinstance(fact, RebuiltFact)),
        *COPIES,
    ]
    masters = chain(*reversed(LAYERS.values()))
    return {
        **{_NamedTableRecord(fact.name, "fact"): (fact, {}) for fact in facts},
        **{
            _NamedTableRecord(master.name, "master"): (master, master.rules)
            for master in masters
        },
    }


def run_tables(
    src: Sources,
    schema: Schema,
    run_dates: RunDates | None = None,
    *,
    width: int = TABLES_PARALLELISM,
) -> DataFrame:
    """Overwrite the table named after each daily master and rebuilt fact, ``width`` at a time.

    Rows that fail a rule are kept, and this run's counts are written to the ``rule_counts`` table.
    Return each ``dataset`` with its ``kind``, ``row_count`` and ``warned_rows`` (rows failing at
    least one rule). Both counts come from reading the table back from the catalog.
    """
    run_dates, datasets = run_dates or RunDates.on(), _datasets()
    src.check()

    required_documents = [
        dataset.documents for dataset, _ in datasets.values() if dataset.documents
    ]
    with limit_auto_broadcast(src.spark), rebuilding(src, width):
        prefetched = fetch_candidates(src, required_documents, run_dates)

        def overwrite_table(record: _NamedTableRecord) -> list[RuleCount]:
            dataset, rules = datasets[record]
            df = dataset.rows(prefetched.get(dataset.documents, src), run_dates)
            return publish(schema, record.dataset, df, rules)

        steps = [partial(overwrite_table, record) for record in datasets]
        rule_counts = run_in_parallel(src.spark, steps, width)
    counts_df = create_report_df(src.spark, list(chain(*rule_counts))).withColumn(
        "run_day", lit(run_dates.today)
    )
    schema.overwrite(RULE_COUNTS_TABLE, counts_df.coalesce(1))

    published_df = union_all(
        schema.read(name).select(
            lit(name).alias("dataset"), failed_rules(rules).alias("failed")
        )
        for (name, _), (_, rules) in datasets.items()
    )
    totals_df = published_df.groupBy("dataset").agg(
        count("*").alias("row_count"), expr("count_if(failed <> '') AS warned_rows")
    )
    return (
        create_report_df(src.spark, list(datasets))
        .join(totals_df, "dataset", "left")
        .fillna(0)
    )


def named_tables_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a trial for two consecutive days in a new schema; see ``routebook.trial``."""
    src = trial_sources(spark, source_dir)
    schema = Schema(spark, f"trial_{uuid.uuid4().hex}")
    spark.sql(
        f"CREATE SCHEMA {schema.name} LOCATION '{create_temp_dir(spark, 'trial')}'"
    )
    run_tables(src, schema, earlier_run_dates(1))
    return run_tables(src, schema, TRIAL_RUN)
