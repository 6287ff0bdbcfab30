"""What a master dataset is, and how it is published."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame

from routebook.dates import RunDates
from routebook.facts.documents import Documents
from routebook.operators.expectations import RuleCount, Rules
from routebook.parallel import run_in_parallel
from routebook.quality.publishing import publish
from routebook.scratch import scratch_space
from routebook.sinks import Warehouse
from routebook.sources import Sources

Builder = Callable[..., DataFrame]
Combiner = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Master:
    """A function from the extracts to rows, with the rules those rows should meet."""

    name: str
    build: Builder
    rules: Rules
    dated: bool
    tables: Mapping[str, str | None]
    combine: Combiner
    details: Sequence[str]
    order: Sequence[str]
    documents: Documents | None

    def table_rows(self, src: Sources, run: RunDates, table: str) -> DataFrame:
        """What ``table`` would be replaced with."""
        arguments = [src, run] if self.dated else [src]
        variant = self.tables[table]
        rows = self.build(*arguments, variant) if variant else self.build(*arguments)
        return rows.sortWithinPartitions(*self.order) if self.order else rows

    def rows(self, src: Sources, run: RunDates) -> DataFrame:
        """The whole dataset, without publishing it."""
        return reduce(
            self.combine, (self.table_rows(src, run, table) for table in self.tables)
        )

    def publish(
        self, src: Sources, warehouse: Warehouse, run: RunDates
    ) -> list[RuleCount]:
        """Replace the dataset's tables. Rows that fail a rule stay; they are only counted."""

        @scratch_space()
        def replace_table(table: str) -> list[RuleCount]:
            return publish(
                warehouse, table, self.table_rows(src, run, table), self.rules
            )

        steps = [partial(replace_table, table) for table in self.tables]
        return list(chain(*run_in_parallel(src.spark, steps)))

    def read(self, warehouse: Warehouse) -> DataFrame:
        """The dataset as last published, without its ``details``."""
        return reduce(self.combine, map(warehouse.read, self.tables)).drop(
            *self.details
        )


def master(
    rules: Rules | None = None,
    *,
    dated: bool = False,
    tables: Mapping[str, str] | None = None,
    combine: Combiner = lambda first, second: first.unionByName(second),
    details: Sequence[str] = (),
    order: Sequence[str] = (),
    documents: Documents | None = None,
) -> Callable[[Builder], Master]:
    """Declare a master named after the decorated function, which takes the ``Sources``.

    A ``dated`` function also takes the ``RunDates``. A dataset stored in several ``tables``
    maps each table to a last argument of the function; ``combine`` puts them back together.
    ``details`` are descriptive columns that only the stored table has, and each of its files
    ascends by the ``order`` columns. A function that reads no headers but those of its
    ``documents`` may be given a copy of them in place of the whole extract.
    """

    def declare(build: Builder) -> Master:
        name = build.__name__
        stored_in = tables or {name: None}
        return Master(
            name,
            build,
            rules or {},
            dated,
            stored_in,
            combine,
            details,
            order,
            documents,
        )

    return declare
