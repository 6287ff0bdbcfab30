"""Retrying a partially completed task must not drop or duplicate rows."""

from datetime import date

import pytest
from pyspark import TaskContext

from routebook.operators.expectations import RuleCount
from routebook.quality.publishing import publish
from routebook.sinks.merge import Merge
from tests.support import collect_sorted

ROW_COUNT = 1000


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.fixture
def numbers(spark):
    return spark.range(ROW_COUNT, numPartitions=2).selectExpr(
        "id", "date '2024-07-01' + int(id % 5) AS day", "0 AS arrival"
    )


def test_published_rows_and_rule_counts_are_exact_after_task_retry(numbers, warehouse):
    counts = publish(
        warehouse, "numbers", fail_first_task_attempt(numbers), {"low": "id < 10"}
    )
    assert counts == [RuleCount("numbers", "low", 10, ROW_COUNT - 10)]
    assert collect_sorted(warehouse.read("numbers")) == collect_sorted(numbers)


def test_append_writes_each_row_once_after_task_retry(numbers, warehouse):
    warehouse.table("numbers", "day").append(fail_first_task_attempt(numbers))
    assert collect_sorted(warehouse.read("numbers")) == collect_sorted(numbers)


def test_merge_writes_each_key_once_after_task_retry(numbers, warehouse):
    merge = Merge(keys=("id",), rank=("arrival",), partition="day", keys_move=True)
    for source_df in (numbers.filter("id < 10"), fail_first_task_attempt(numbers)):
        merge.run(source_df, warehouse, "numbers", date(2024, 7, 18))
    assert collect_sorted(warehouse.read("numbers")) == collect_sorted(
        numbers, "id", "day"
    )
