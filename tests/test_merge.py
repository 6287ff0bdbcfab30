import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from routebook.sinks.merge import Merge
from tests.support import create_df, collect_sorted

SCHEMA = "code string, day date, value int, stamp string, arrival int"
MON, TUE = date(2024, 7, 15), date(2024, 7, 16)
MERGE_BY_CODE_AND_DAY = Merge(keys=("code", "day"), rank=("arrival",), partition="day")


@pytest.fixture
def load(spark, warehouse):
    def merge_and_collect(merge, *rows, run_day=MON):
        merge.run(create_df(spark, SCHEMA, *rows), warehouse, "merged", run_day)
        return collect_sorted(warehouse.read("merged"))

    return merge_and_collect


def test_upserts_source_rows_and_preserves_unmatched_target_rows(load):
    load(MERGE_BY_CODE_AND_DAY, ("a", MON, 1, "x", 9), ("b", MON, 2, "x", 9))
    updates = [
        ("a", MON, None, "y", 2),
        ("a", MON, 4, "y", 1),
        ("a", MON, 5, "y", None),
    ]
    assert load(MERGE_BY_CODE_AND_DAY, *updates, *updates, ("a", TUE, 6, "y", 1)) == [
        ("a", MON, None, "y"),
        ("a", TUE, 6, "y"),
        ("b", MON, 2, "x"),
    ]


def test_insert_only_columns_are_preserved_and_do_not_trigger_rewrite(load, warehouse):
    merge = replace(MERGE_BY_CODE_AND_DAY, keep=("stamp",))
    load(merge, ("a", MON, 1, "first", 1), ("b", MON, 1, None, 1))
    files_before = warehouse.read("merged").inputFiles()
    load(merge, ("a", MON, 1, "second", 1))
    assert warehouse.read("merged").inputFiles() == files_before
    assert load(merge, *((code, MON, 2, "third", 1) for code in "abc")) == [
        ("a", MON, 2, "first"),
        ("b", MON, 2, None),
        ("c", MON, 2, "third"),
    ]


def test_inserts_new_keys_without_rewriting_partition(spark, load, warehouse):
    initial_rows = [("a", MON, 1, "x", 1), ("a", TUE, 1, "x", 1), ("b", TUE, 1, "x", 1)]
    load(MERGE_BY_CODE_AND_DAY, *initial_rows)
    files_before = set(warehouse.read("merged").inputFiles())
    load(
        MERGE_BY_CODE_AND_DAY,
        initial_rows[0],
        ("c", MON, 2, "y", 1),
        ("b", TUE, 2, "y", 1),
    )
    written_df = spark.read.parquet(
        *set(warehouse.read("merged").inputFiles()) - files_before
    )
    assert collect_sorted(written_df, "code", "day") == [
        ("a", TUE),
        ("b", TUE),
        ("c", MON),
    ]
    assert load(MERGE_BY_CODE_AND_DAY, ("a", MON, 3, "z", 1)) == [
        ("a", MON, 3, "z"),
        ("a", TUE, 1, "x"),
        ("b", TUE, 2, "y"),
        ("c", MON, 2, "y"),
    ]


def test_inserts_new_key_with_all_null_values(load):
    load(MERGE_BY_CODE_AND_DAY, ("a", MON, 1, "x", 1))
    assert ("b", MON, None, None) in load(
        MERGE_BY_CODE_AND_DAY, ("b", MON, None, None, 1)
    )


def test_moved_key_is_removed_from_old_partition(load):
    merge = replace(MERGE_BY_CODE_AND_DAY, keys=("code",), keys_move=True)
    load(merge, ("a", MON, 1, "x", 1), ("b", MON, 2, "x", 1), ("c", None, 2, "x", 1))
    assert load(merge, ("a", TUE, 3, "y", 1), ("c", TUE, 4, "y", 1)) == [
        ("a", TUE, 3, "y"),
        ("b", MON, 2, "x"),
        ("c", TUE, 4, "y"),
    ]


def test_random_merge_sequence_matches_reference_model(load):
    merge = replace(
        MERGE_BY_CODE_AND_DAY, keys=("code",), keys_move=True, keep=("stamp",)
    )
    rng, expected = random.Random(11), {}
    days = [None, *(date(2024, 7, day) for day in range(1, 9))]
    for run_id in map(str, range(8)):
        rows = [
            (
                rng.choice("abcdefghijklmnop"),
                rng.choice(days),
                rng.choice([None, 1]),
                run_id,
            )
            for _ in range(6)
        ]
        for code, day, value, stamp in rows:
            expected[code] = (
                code,
                day,
                value,
                expected[code][3] if code in expected else stamp,
            )
        source_rows = [(*row, arrival) for arrival, row in enumerate(rows)]
        assert load(merge, *source_rows) == sorted(expected.values())


def test_null_keys_are_quarantined_once_per_run_day(load, warehouse):
    null_key_rows = [
        (None, MON, 1, "x", 1),
        (None, MON, 2, "x", 2),
        ("a", None, 3, "x", 3),
    ]
    for run_day in (MON, MON, TUE):
        assert load(MERGE_BY_CODE_AND_DAY, *null_key_rows, run_day=run_day) == []
    assert collect_sorted(
        warehouse.read("merged_set_aside"), "set_aside_on", "value"
    ) == [(day, value) for day in (MON, TUE) for value in (1, 2, 3)]


def test_empty_source_creates_table_and_leaves_rows_unchanged(load):
    assert load(MERGE_BY_CODE_AND_DAY) == []
    existing_rows = load(MERGE_BY_CODE_AND_DAY, ("a", MON, 1, "x", 1))
    assert load(MERGE_BY_CODE_AND_DAY) == existing_rows


def test_noop_merge_creates_no_new_version(load, warehouse):
    for _ in range(3):
        load(MERGE_BY_CODE_AND_DAY, ("a", MON, 1, "x", 1))
    assert len(list(Path(warehouse.root).glob("merged*/_versions/*.json"))) == 2


def test_quarantined_rows_list_null_key_columns_and_are_cleared_once_fixed(
    load, warehouse
):
    load(MERGE_BY_CODE_AND_DAY, (None, None, 1, "x", 1), ("a", None, 1, "x", 2))
    assert collect_sorted(warehouse.read("merged_set_aside"), "null_columns") == [
        ("code,day",),
        ("day",),
    ]
    load(MERGE_BY_CODE_AND_DAY, ("a", MON, 1, "x", 2))
    assert warehouse.read("merged_set_aside").isEmpty()
