"""What a fact is, and the three ways of loading one.

A fact is named after the function that builds its rows. The function takes the ``Sources`` and
then either the headers that its ``Documents`` select, followed by each kind of their descendants,
or, if it declares none, the ``RunDates``. The lines it sees are those of the last of these headers.
Every way of loading can be repeated without changing the result.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from routebook.dates import DayRange, RunDates
from routebook.facts.brands import BRAND_COLUMNS
from routebook.facts.documents import Documents
from routebook.operators.grouping import union_all
from routebook.parallel import run_in_parallel
from routebook.sinks import Warehouse
from routebook.sinks.merge import Merge
from routebook.sources import Sources

Builder = Callable[..., DataFrame]


@dataclass(frozen=True)
class Fact(ABC):
    """A function that builds rows, with the documents it needs and its way of storing them."""

    name: str
    write_mode: str
    build: Builder
    documents: Documents | None

    def rows(self, src: Sources, run: RunDates, *variant: str) -> DataFrame:
        """The rows that a load for ``run`` would bring."""
        if not self.documents:
            return self.build(src, run, *variant)
        headers = self.documents.generations(src, run)
        return self.build(src.about(headers[-1]), *headers, *variant)

    @abstractmethod
    def load(self, src: Sources, warehouse: Warehouse, run: RunDates) -> None:
        """Bring the stored table up to date, creating it on the first run."""

    def read(self, warehouse: Warehouse) -> DataFrame:
        """All stored rows, without the labels that come from a master."""
        return warehouse.read(self.name).drop(*BRAND_COLUMNS)

    def read_loaded(self, warehouse: Warehouse, run: RunDates) -> DataFrame:
        """The stored rows that a load for ``run`` may have changed."""
        return self.read(warehouse)


@dataclass(frozen=True)
class SliceFact(Fact):
    """Stored by ``business_date``; a load replaces its ``days`` and touches no others."""

    days: Callable[[RunDates], DayRange]
    tables: Mapping[str, tuple[str, ...]]

    def load(self, src: Sources, warehouse: Warehouse, run: RunDates) -> None:
        def replace_slice(name: str) -> None:
            rows = self.rows(src, run, *self.tables[name])
            warehouse.table(name, partition="business_date").replace_days(
                rows, self.days(run)
            )

        run_in_parallel(
            src.spark, [partial(replace_slice, name) for name in self.tables]
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        return union_all(map(warehouse.read, self.tables)).drop(*BRAND_COLUMNS)

    def read_loaded(self, warehouse: Warehouse, run: RunDates) -> DataFrame:
        return union_all(warehouse.read(name, self.days(run)) for name in self.tables)


@dataclass(frozen=True)
class MergedFact(Fact):
    """Stored by key; a load updates the rows it knows and adds the others."""

    merge: Merge

    def load(self, src: Sources, warehouse: Warehouse, run: RunDates) -> None:
        self.merge.run(self.rows(src, run), warehouse, self.name, run.today)


@dataclass(frozen=True)
class RebuiltFact(Fact):
    """A current list; a load replaces all of it."""

    def load(self, src: Sources, warehouse: Warehouse, run: RunDates) -> None:
        warehouse.table(self.name).overwrite(self.rows(src, run))


@dataclass(frozen=True)
class RollingCopy:
    """The last ``days`` of a merged fact as a table of their own, rebuilt after each merge."""

    name: str
    of: MergedFact
    days: int
    write_mode: str = "overwrite"

    @property
    def documents(self) -> Documents | None:
        return self.of.documents

    def rows(self, src: Sources, run: RunDates) -> DataFrame:
        """The same rows straight from the sources, since each run merges all of these days anew."""
        return self.of.merge.merged_alone(self.of.rows(src, run))

    def refresh(self, warehouse: Warehouse, run: RunDates) -> None:
        recent = warehouse.read(self.of.name, DayRange(first=run.days_ago(self.days)))
        warehouse.table(self.name).overwrite(recent)

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.name)


def slice_fact(
    documents: Documents | None = None,
    *,
    days: Callable[[RunDates], DayRange] = lambda run: run.days,
    tables: Mapping[str, str] | None = None,
    write_mode: str = "slice",
) -> Callable[[Builder], SliceFact]:
    """Declare a fact whose load replaces the stored rows with a ``business_date`` in ``days``.

    A fact stored in several ``tables`` maps each table to a last argument of the function.
    """

    def declare(build: Builder) -> SliceFact:
        name = build.__name__
        variants = {table: (variant,) for table, variant in (tables or {}).items()}
        return SliceFact(
            name, write_mode, build, documents, days, variants or {name: ()}
        )

    return declare


def merged_fact(
    merge: Merge, documents: Documents | None = None
) -> Callable[[Builder], MergedFact]:
    """Declare a fact whose load is merged into the stored rows by key."""
    return lambda build: MergedFact(build.__name__, "merge", build, documents, merge)


def rebuilt_fact(
    documents: Documents | None = None,
) -> Callable[[Builder], RebuiltFact]:
    """Declare a fact whose load replaces the whole table."""
    return lambda build: RebuiltFact(build.__name__, "overwrite", build, documents)
