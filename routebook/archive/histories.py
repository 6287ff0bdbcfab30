"""History tables with declared types and length limits, loaded one daily partition at a time."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from routebook.dates import DayRange
from routebook.functions.clock import timestamp_ntz_literal
from routebook.masters import vouchers
from routebook.masters.dataset import Master
from routebook.operators.expectations import failed_rules
from routebook.parallel import run_in_parallel
from routebook.sinks import Table, Warehouse
from routebook.sinks.parts import partition_day_filter

log = logging.getLogger(__name__)

_STORE_DAY_PARTITION = "to_date(store_day)"


class ArchiveOutcome(NamedTuple):
    history: str
    store_day: date
    status: str
    archived_rows: int | None
    rejected_rows: int | None
    seconds: float


class ArchiveError(RuntimeError):
    """Archiving a table failed. ``outcomes`` ends with the failure; later tables were skipped."""

    def __init__(self, outcomes: Sequence[ArchiveOutcome]) -> None:
        super().__init__(f"archiving {outcomes[-1].history} failed")
        self.outcomes = outcomes


@dataclass(frozen=True)
class HistoryTable:
    """Snapshot history of a master dataset. ``columns`` is DDL; ``varchar(n)`` sets a length limit.

    Values are never truncated. Rows that exceed a limit go to the rejected table with the
    offending columns listed in ``too_long``, and the remaining rows are archived. ``derived``
    maps columns missing from the master dataset to the SQL expressions that compute them.
    """

    name: str
    current: Master
    columns: str
    derived: Mapping[str, str] | None = None

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(f"{self.name}_history", _STORE_DAY_PARTITION)

    def rejected(self, warehouse: Warehouse) -> Table:
        return warehouse.table(f"{self.name}_history_rejected", _STORE_DAY_PARTITION)

    def schema(self) -> StructType:
        """Return the storage schema. Parquet has no varchar, so limits become column metadata."""
        fields = [StructField("store_day", TimestampNTZType())]
        for field in StructType.fromDDL(self.columns):
            if isinstance(field.dataType, VarcharType):
                metadata = {"max_length": field.dataType.length}
                fields.append(StructField(field.name, StringType(), metadata=metadata))
            else:
                fields.append(field)
        return StructType(fields)

    def create(self, warehouse: Warehouse) -> None:
        self.table(warehouse).create(self.schema())

    def archive(self, warehouse: Warehouse, store_day: date) -> None:
        """Overwrite only the ``store_day`` partition with a snapshot of the published master."""
        self.create(warehouse)
        schema = self.schema()
        length_rules = {
            field.name: f"nvl(char_length({field.name}), 0) <= {field.metadata['max_length']}"
            for field in schema
            if "max_length" in field.metadata
        }
        snapshot_df = (
            self.current.read(warehouse)
            .withColumns(
                {name: F.expr(expr) for name, expr in (self.derived or {}).items()}
            )
            .withColumn("store_day", timestamp_ntz_literal(store_day))
            .to(schema)
            .withColumn("too_long", failed_rules(length_rules))
        )
        day_range = DayRange.of(store_day)
        valid_df = snapshot_df.filter("too_long = ''").drop("too_long")
        write_tasks = (
            partial(self.table(warehouse).replace_days, valid_df, day_range),
            partial(
                self.rejected(warehouse).replace_days,
                snapshot_df.filter("too_long <> ''"),
                day_range,
            ),
        )
        run_in_parallel(warehouse.spark, write_tasks)

    def stored_rows(self, warehouse: Warehouse, store_day: date) -> list[int]:
        """Return the archived and rejected row counts for ``store_day``."""
        partition_filter = partition_day_filter(DayRange.of(store_day))
        tables = (self.table(warehouse), self.rejected(warehouse))
        return run_in_parallel(
            warehouse.spark, [table.read(partition_filter).count for table in tables]
        )


_CENTER_SCHEMA = (
    "instance string, legal_entity_code string, center_code string, center_name string"
)

EMPLOYEE_VOUCHER = HistoryTable(
    "employee_voucher",
    vouchers.employee_vouchers,
    f"""{_CENTER_SCHEMA}, person_code string, person_name string, doc_date timestamp_ntz,
    reference_no varchar(50), type_code varchar(15), type_name string, concept_code string,
    concept_name string, amount decimal(18,4), paid_amount decimal(18,4),
    paid_date timestamp_ntz, creator_code varchar(15), status varchar(1)""",
)
EXPENSE = HistoryTable(
    "expense",
    vouchers.expense_lines,
    f"""{_CENTER_SCHEMA}, user_code varchar(15), doc_date timestamp_ntz, reference_no string,
    type_code varchar(15), expense_sub_type string, amount decimal(18,4),
    line_value decimal(19,4), creator_code varchar(15), note string, status varchar(1)""",
    derived={"type_code": "expense_type", "status": "'I'"},
)
TRAY_VOUCHER = HistoryTable(
    "tray_voucher",
    vouchers.tray_vouchers,
    f"""{_CENTER_SCHEMA}, user_code varchar(15), doc_date timestamp_ntz, reference_no varchar(50),
    amount decimal(18,4), creator_code varchar(15), status varchar(1)""",
)
HISTORIES = (EMPLOYEE_VOUCHER, EXPENSE, TRAY_VOUCHER)


def archive_all(warehouse: Warehouse, store_day: date) -> list[ArchiveOutcome]:
    """Archive the history tables sequentially, stopping at the first failure."""
    outcomes = []
    for history in HISTORIES:
        start_time = time.monotonic()
        try:
            history.archive(warehouse, store_day)
            archived_count, rejected_count = history.stored_rows(warehouse, store_day)
        except Exception as error:
            elapsed = time.monotonic() - start_time
            outcomes.append(
                ArchiveOutcome(history.name, store_day, "FAILED", None, None, elapsed)
            )
            raise ArchiveError(outcomes) from error
        elapsed = time.monotonic() - start_time
        outcomes.append(
            ArchiveOutcome(
                history.name,
                store_day,
                "SUCCESS",
                archived_count,
                rejected_count,
                elapsed,
            )
        )
        log.info(
            "%s: %d rows archived, %d rejected",
            history.name,
            archived_count,
            rejected_count,
        )
    return outcomes


def read_rejected_rows(warehouse: Warehouse) -> DataFrame:
    """Return all rejected rows, untruncated and in a common schema that includes ``too_long``."""
    rejected_dfs = (
        history.rejected(warehouse).read().withColumn("history", lit(history.name))
        for history in HISTORIES
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), rejected_dfs
    )
    return combined_df.selectExpr(
        "history",
        "to_date(store_day) AS store_day",
        "instance",
        "center_code",
        "coalesce(person_code, user_code) AS user_code",
        "doc_date",
        "reference_no",
        "type_code",
        "amount",
        "creator_code",
        "status",
        "too_long",
    )
