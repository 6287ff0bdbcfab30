"""Find the past days that a fact must reload because of late-arriving documents.

A daily fact loads each day once, the morning after. Devices that were offline deliver their
documents days or weeks later, and those would otherwise never be loaded. Each fact checkpoints
the last run date on which it was up to date, so a missed run loses no data.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from routebook.dates import RunDates
from routebook.facts.dataset import Fact, SliceFact
from routebook.facts.documents import filter_by_doc_type
from routebook.folders import Folder
from routebook.functions.clock import timestamp_ntz_literal
from routebook.operators.grouping import union_all
from routebook.operators.lookups import enrich, having
from routebook.sinks import Warehouse
from routebook.sources import Sources


def with_late_days(
    src: Sources, warehouse: Warehouse, run: RunDates, facts: Iterable[Fact]
) -> dict[str, RunDates]:
    """Map each fact name to ``run`` extended with its late days and the days of missed runs."""
    facts = [fact for fact in facts if _is_sliced(fact)]
    late_days_by_fact = find_late_days(src, warehouse, run, facts)
    runs = {}
    for fact in facts:
        days_since_checkpoint = (
            run.today - _caught_up(warehouse, fact, run).today
        ).days
        reload_days = {
            *late_days_by_fact.get(fact.name, ()),
            *map(run.days_ago, range(2, days_since_checkpoint + 1)),
        }
        runs[fact.name] = replace(
            run,
            days=run.days.plus(reload_days),
            refresh_days=run.refresh_days.plus(reload_days),
        )
    return runs


def find_late_days(
    src: Sources, warehouse: Warehouse, run: RunDates, facts: Iterable[Fact]
) -> dict[str, set[date]]:
    """Map each fact name to the past days that received documents since its last checkpoint.

    Only facts loaded in slices and days before the business day are considered. A late-arriving
    child document, such as an unload, is attributed to its parent's day.
    """
    fact_cutoffs = [
        (f, _caught_up(warehouse, f, run).cutoff) for f in facts if _is_sliced(f)
    ]
    if not fact_cutoffs:
        return {}

    def build_fact_day_struct(fact: Fact) -> Column:
        day = to_date(fact.documents.dated_by).alias("day")
        matches_doc_type = col("doc_type").isin(*fact.documents.doc_types)
        return when(matches_doc_type, struct(lit(fact.name).alias("fact"), day))

    loaded_at = col("loaded_at")
    new_headers = src.doc_headers.filter(
        loaded_at >= timestamp_ntz_literal(min(cutoff for _, cutoff in fact_cutoffs))
    )
    fact_day_structs = [
        when(loaded_at >= timestamp_ntz_literal(cutoff), build_fact_day_struct(fact))
        for fact, cutoff in fact_cutoffs
    ]
    changed_day_dfs = [new_headers.select(inline(array(*fact_day_structs)))]
    for fact, cutoff in fact_cutoffs:
        for doc_type in fact.documents.descendants[:1]:
            children = filter_by_doc_type(new_headers, doc_type).filter(
                loaded_at >= timestamp_ntz_literal(cutoff)
            )
            parents = src.headers(*fact.documents.doc_types)
            parents = enrich(parents, having(children, {"header_id": "parent_id"}))
            changed_day_dfs.append(
                parents.select(inline(array(build_fact_day_struct(fact))))
            )

    # Safe to collect: the result is bounded by distinct dates, not by the number of late documents.
    past_days_by_fact = (
        union_all(changed_day_dfs).filter(col("day") < run.business_day).groupBy("fact")
    )
    return {
        name: set(days)
        for name, days in past_days_by_fact.agg(collect_set("day")).collect()
    }


def record_load(
    warehouse: Warehouse, fact: Fact, run: RunDates, *, with_late: bool
) -> None:
    """Write a checkpoint marker for a fact's first load and each load that included late days."""
    if _is_sliced(fact):
        markers = _markers(warehouse, fact)
        checkpoint_dates = markers.names()
        if (with_late or not checkpoint_dates) and str(
            run.today
        ) not in checkpoint_dates:
            markers.create_text(str(run.today), "")


def _caught_up(warehouse: Warehouse, fact: Fact, run: RunDates) -> RunDates:
    """Return the fact's latest checkpointed run before ``run``, defaulting to yesterday's."""
    checkpoint_dates = map(date.fromisoformat, _markers(warehouse, fact).names())
    return RunDates.on(
        max(
            (day for day in checkpoint_dates if day < run.today),
            default=run.days_ago(1),
        )
    )


def _markers(warehouse: Warehouse, fact: Fact) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.root}/_caught_up/{fact.name}")


def _is_sliced(fact: Fact) -> bool:
    return isinstance(fact, SliceFact) and fact.documents is not None
