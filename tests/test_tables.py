from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from routebook import DayRange
from routebook.folders import Folder
from routebook.sinks import OutsideSliceError
from routebook.sinks.parts import partition_day_filter
from routebook.sinks.versions import TableVersion, VersionLog
from tests.support import create_df, collect_sorted

SCHEMA = "day date, value int"
MON, TUE, WED = (date(2024, 7, day) for day in (15, 16, 17))
STORED_ROWS = [(None, 0), (MON, 1), (TUE, 2), (TUE, 2), (WED, 3)]


@pytest.fixture
def days(spark, warehouse):
    table = warehouse.table("days", partition="day")
    table.overwrite(create_df(spark, SCHEMA, *STORED_ROWS))
    return table


def test_replace_days_overwrites_range_and_preserves_other_and_null_partitions(
    spark, days
):
    for _ in range(2):
        days.replace_days(
            create_df(spark, "value int, day date", (9, TUE)), DayRange(TUE, WED)
        )
    assert collect_sorted(days.read()) == [(None, 0), (MON, 1), (TUE, 9)]


def test_replace_days_with_empty_input_clears_range(spark, days):
    days.replace_days(create_df(spark, SCHEMA), DayRange.of(TUE))
    days.replace_days(days.read().filter("value > 9").distinct(), DayRange.of(WED))
    assert collect_sorted(days.read()) == [(None, 0), (MON, 1)]


@pytest.mark.parametrize("stray", [MON, None])
def test_replace_days_rejects_rows_outside_range(spark, days, stray):
    with pytest.raises(OutsideSliceError):
        days.replace_days(
            create_df(spark, SCHEMA, (TUE, 9), (stray, 9)), DayRange.of(TUE)
        )
    assert collect_sorted(days.read()) == STORED_ROWS


def test_failed_write_leaves_table_unchanged(days):
    failing_df = days.read().withColumn(
        "value", expr("if(value = 3, raise_error('stop'), value)")
    )
    with pytest.raises(PySparkException):
        days.overwrite(failing_df)
    assert collect_sorted(days.read()) == STORED_ROWS


def test_reader_keeps_snapshot_across_overwrite(days):
    snapshot_df = days.read()
    days.overwrite(snapshot_df.filter("value = 1"))
    assert collect_sorted(snapshot_df) == STORED_ROWS
    assert collect_sorted(days.read()) == [(MON, 1)]


def test_read_filters_partitions_by_day_range(days):
    assert collect_sorted(days.read(partition_day_filter(DayRange(first=WED)))) == [
        (WED, 3)
    ]
    assert (
        collect_sorted(days.read(partition_day_filter(DayRange(last=date(2020, 1, 1)))))
        == []
    )


def test_replace_days_writes_only_replacement_rows(spark, days):
    files_before = set(days.read().inputFiles())
    days.replace_days(create_df(spark, SCHEMA, (TUE, 9)), DayRange.of(TUE))
    assert collect_sorted(
        spark.read.parquet(*set(days.read().inputFiles()) - files_before)
    ) == [(TUE, 9)]


def test_overlapping_loads_supersede_old_rows_and_list_their_folders_as_unused(
    spark, warehouse
):
    table = warehouse.table("days", partition="day")
    for run in range(1, 6):
        first = date(2024, 7, run)
        last = date(2024, 7, run + 1)
        table.replace_days(
            create_df(spark, SCHEMA, (first, run), (last, run)), DayRange(first, last)
        )
    expected = [(date(2024, 7, day), min(day, 5)) for day in range(1, 7)]
    assert collect_sorted(warehouse.read("days")) == expected
    assert sorted(Path(folder).name[-1] for folder in table.unused_folders()) == list(
        "2345"
    )


def test_cleared_partition_is_listed_as_unused(spark, days):
    days.replace_days(create_df(spark, SCHEMA), DayRange.of(TUE))
    assert f"table_part={TUE}" in [
        Path(folder).name for folder in days.unused_folders()
    ]


def test_single_day_is_written_without_repartitioning(spark, days):
    df = spark.range(30, numPartitions=3).selectExpr(
        f"date '{TUE}' AS day", "int(id) AS value"
    )
    days.replace_days(df, DayRange.of(TUE))
    assert len(days.read(partition_day_filter(DayRange.of(TUE))).inputFiles()) == 3


def test_append_rejects_mismatched_partitioning(days, warehouse):
    with pytest.raises(ValueError, match="partitioned by day"):
        warehouse.table("days").append(days.read())


def test_replace_days_leaves_other_partition_files_untouched(spark, warehouse):
    table = warehouse.table("days", partition="day")
    table.overwrite(create_df(spark, SCHEMA, *STORED_ROWS))
    files_before = set(table.read().inputFiles())
    (old_tuesday_file,) = table.read(
        partition_day_filter(DayRange.of(TUE))
    ).inputFiles()

    table.replace_days(create_df(spark, SCHEMA, (TUE, 9)), DayRange.of(TUE))

    assert files_before - set(table.read().inputFiles()) == {old_tuesday_file}
    (unused_folder,) = table.unused_folders()
    assert (
        unused_folder in old_tuesday_file
        and Path(unused_folder).name == f"table_part={TUE}"
    )


def test_append_is_idempotent_only_for_same_batch_id(spark, warehouse):
    table = warehouse.table("log")
    for batch_id in (None, None, "first", "second", "first"):
        table.append(create_df(spark, "batch string", (batch_id,)), batch_id)
    assert collect_sorted(table.read()) == [(None,), (None,), ("first",), ("second",)]


def test_created_table_is_empty_and_enforces_schema(spark, warehouse):
    table = warehouse.table("declared")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(StructType.fromDDL(SCHEMA))
    table.create(StructType.fromDDL("other string"))
    assert table.read().columns == ["day", "value"] and table.read().isEmpty()
    with pytest.raises(ValueError, match="value"):
        table.append(create_df(spark, "day date, value string", (MON, "1")))


def test_tables_can_be_queried_by_name(spark, warehouse):
    warehouse.table("named_days").overwrite(create_df(spark, SCHEMA, *STORED_ROWS))
    warehouse.register_views()
    assert collect_sorted(spark.sql("SELECT sum(value) FROM named_days")) == [(8,)]


def test_select_statement_returns_current_table_contents(spark, days):
    days.replace_days(
        create_df(spark, "value int, day date", (9, TUE)), DayRange.of(TUE)
    )
    result_df = spark.sql(days.select_statement())
    assert collect_sorted(result_df) == [(None, 0), (MON, 1), (TUE, 9), (WED, 3)]

    days.overwrite(create_df(spark, SCHEMA))
    empty_df = spark.sql(days.select_statement())
    assert (
        empty_df.dtypes == result_df.dtypes == days.read().dtypes and empty_df.isEmpty()
    )


def test_version_log_returns_latest_version(spark, tmp_path):
    writer, reader = (VersionLog(Folder(spark, str(tmp_path))) for _ in range(2))
    assert writer.current() is None
    for version in range(20):
        writer.commit(TableVersion(version, {}, None))
        assert VersionLog(Folder(spark, str(tmp_path))).current().number == version + 1
        if version % 7 == 0:
            assert reader.current().number == version + 1


def test_second_writer_cannot_overwrite_version_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "día")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "other")
    assert folder.names() == ["1.json"] and folder.read_text("1.json") == "día"


def test_exactly_one_concurrent_writer_creates_version_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    writers = "abcdefgh"
    names = list(map(str, range(10, 40)))
    barrier = Barrier(len(writers))

    def try_create(name, writer):
        barrier.wait()
        try:
            folder.create_text(name, writer)
        except FileExistsError:
            return ""
        return writer

    with ThreadPoolExecutor(len(writers)) as pool:
        for name in names:
            successful_writers = "".join(
                pool.map(try_create, [name] * len(writers), writers)
            )
            assert successful_writers == folder.read_text(name)
    assert sorted(path.name for path in tmp_path.iterdir()) == names
