"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place exposes partial results to readers and loses data if the job fails.
Instead, every write goes to a new folder and then commits a small numbered version file that
maps folders to table partitions::

    visit_details/
        _versions/0000000002.json
        load-3f.../table_part=2024-07-16/*.parquet
        load-9a.../table_part=2024-07-17/*.parquet

Files are never deleted; ``Table.unused_folders`` lists what a retention job may remove. A table
supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.types import StructType

from routebook.dates import DayRange
from routebook.folders import Folder, write_new
from routebook.sinks.parts import (
    NULL_PARTITION,
    PartitionFilter,
    partition_name_filter,
    partition_day_filter,
    partition_name_sql,
)
from routebook.sinks.versions import PartitionByFolder, TableVersion, VersionLog

# In a changed row, this column holds the partition of the existing row that it replaces.
OLD_PARTITION_COLUMN = "_old_part"

_PARTITION_COLUMN = "table_part"


class OutsideSliceError(ValueError):
    """Raised when replacement rows fall outside the partitions being overwritten."""


class Table:
    """A versioned output table. The first write creates it and sets its schema and partitioning.

    ``partition`` is a SQL expression, evaluating to a date or a small number, that splits the rows
    into partitions which can be read and overwritten independently. It is only needed for writes.
    Partitions are listed by name, so their number should stay within the thousands.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition = partition
        self._versions = VersionLog(Folder(spark, f"{path}/_versions"))

    def exists(self) -> bool:
        return self._versions.current() is not None

    def parts(self) -> set[str]:
        """Return the partition names in the current version."""
        version = self._versions.current()
        return set(version.folders.values()) if version else set()

    def read(self, partition_filter: PartitionFilter | None = None) -> DataFrame:
        """Read the current version, pruning partitions with ``partition_filter`` if given."""
        version = self._existing()
        return self._scan(
            version.only(partition_filter) if partition_filter else version
        )

    def select_statement(self) -> str:
        """Return SQL that reads the current version in any Spark session, without this library."""
        version = self._existing()
        schema = StructType.fromJson(version.schema)
        columns_sql = ", ".join(f"`{name}`" for name in schema.names)
        typed_nulls_sql = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) `{f.name}`" for f in schema
        )
        if not version.folders:
            return f"SELECT {typed_nulls_sql} WHERE false"
        return f"SELECT {columns_sql} FROM parquet.`{self.path}/{{{','.join(version.folders)}}}`"

    def create(self, schema: StructType) -> None:
        """Create an empty table with ``schema`` if the table does not exist."""
        if not self.exists():
            self._commit(TableVersion(0, schema.jsonValue(), self.partition))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. No other write can change the schema or partitioning."""
        previous = self._versions.current()
        empty_version = TableVersion(
            previous.number if previous else 0, df.schema.jsonValue(), self.partition
        )
        self._commit(empty_version.plus(self._write(df)))

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append rows without checking keys. Passing a ``batch`` name makes this idempotent."""
        version = self._matching(df)
        if batch not in version.batches:
            batches = [*version.batches, batch] if batch else version.batches
            self._commit(replace(version, batches=batches).plus(self._write(df)))

    def replace_days(self, df: DataFrame, days: DayRange) -> None:
        """Overwrite the partitions in ``days`` with ``df``, clearing days that have no rows."""
        self.replace_parts(df, partition_day_filter(days), one_part=days.is_one_day)

    def replace_parts(
        self,
        df: DataFrame,
        partition_filter: PartitionFilter,
        *,
        append_others: bool = False,
        one_part: bool = False,
    ) -> None:
        """Overwrite the selected partitions with ``df`` and keep all others.

        Rows outside those partitions fail the write, or are appended if ``append_others`` is set.
        Set ``one_part`` to skip the shuffle when writing a single partition.
        """
        base_version = self._matching(df).without(partition_filter)
        new_folders = self._write(df, one_part)
        unselected_partitions = [
            name for name in new_folders.values() if not partition_filter(name)
        ]
        if unselected_partitions and not append_others:
            raise OutsideSliceError(
                f"{self.path}: rows of {unselected_partitions} lie outside the slice"
            )
        self._commit(base_version.plus(new_folders))

    def update(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``changes`` by ``keys``.

        A row with ``OLD_PARTITION_COLUMN`` set replaces the matching row in that partition. Only
        those partitions are rewritten, and no version is committed if ``changes`` is empty.
        """
        version = self._matching(changes.drop(OLD_PARTITION_COLUMN))
        observation = Observation()
        new_folders = self._write(changes, seen=observation)
        if not new_folders:
            return
        needs_rewrite = partition_name_filter(observation.get[OLD_PARTITION_COLUMN])
        if observation.get[OLD_PARTITION_COLUMN]:
            upserted_df = self._scan(replace(version, folders=new_folders))
            new_folders |= self._write(
                self.read(needs_rewrite).join(upserted_df, list(keys), "anti")
            )
        self._commit(version.without(needs_rewrite).plus(new_folders))

    def unused_folders(self) -> list[str]:
        """List folders the current version does not reference, including in-progress writes."""
        referenced = set(self._existing().folders)
        parent_folders = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        all_folders = set(Folder(self.spark, self.path).names("load-"))
        for load_folder in parent_folders:
            partition_folders = Folder(self.spark, f"{self.path}/{load_folder}").names(
                _PARTITION_COLUMN
            )
            all_folders |= {f"{load_folder}/{folder}" for folder in partition_folders}
        return sorted(
            f"{self.path}/{name}" for name in all_folders - referenced - parent_folders
        )

    def _existing(self) -> TableVersion:
        version = self._versions.current()
        if not version:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return version

    def _matching(self, df: DataFrame) -> TableVersion:
        """Validate the schema and partitioning, and return the base version for writing ``df``."""
        version = self._versions.current() or TableVersion(
            0, df.schema.jsonValue(), self.partition
        )
        table_dtypes = {
            (f.name, f.dataType.simpleString())
            for f in StructType.fromJson(version.schema)
        }
        mismatches = sorted(table_dtypes ^ set(df.dtypes))
        if mismatches:
            raise ValueError(
                f"{self.path}: rows and table differ in the columns {mismatches}"
            )
        if version.partition != self.partition:
            raise ValueError(f"{self.path} is partitioned by {version.partition}")
        return version

    def _commit(self, version: TableVersion) -> None:
        """Atomically make a write visible to readers."""
        self._versions.commit(version)

    def _write(
        self, df: DataFrame, one_part: bool = False, seen: Observation | None = None
    ) -> PartitionByFolder:
        """Write ``df`` to a new load folder and return its folder-to-partition mapping."""
        load_folder = f"load-{uuid.uuid4().hex}"
        path = f"{self.path}/{load_folder}"
        if not self.partition:
            write_new(df, path)
            return {load_folder: NULL_PARTITION}

        seen = seen or Observation()
        df = df.withColumn(_PARTITION_COLUMN, expr(partition_name_sql(self.partition)))
        if not one_part:
            # Rebalance to get evenly sized files per partition and to split skewed partitions.
            df = df.hint("rebalance", _PARTITION_COLUMN)
        metrics = [
            collect_set(c).alias(c)
            for c in (_PARTITION_COLUMN, OLD_PARTITION_COLUMN)
            if c in df.columns
        ]
        write_new(
            df.observe(seen, *metrics).drop(OLD_PARTITION_COLUMN),
            path,
            _PARTITION_COLUMN,
        )
        return {
            f"{load_folder}/{_PARTITION_COLUMN}={name}": name
            for name in sorted(seen.get[_PARTITION_COLUMN])
        }

    def _scan(self, version: TableVersion) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in version.folders))
        return df if version.folders else df.filter("false")
