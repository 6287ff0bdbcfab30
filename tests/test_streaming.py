"""Tests for the streaming jobs, which are stopped and restarted between input batches."""

import time
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from routebook import Warehouse
from routebook.codes import CHANNEL_LEVELS
from routebook.parallel import run_in_parallel
from routebook.sinks import Table
from routebook.streaming import chains, intake, queries, state
from routebook.streaming.feed import HOUR_MS, StreamTarget, await_query, read_feed
from tests.support import bag, collect_sorted, query_duckdb_multiset, write_extract

NOON_MS = 1_720_785_600_000


def change(change_id, node_id, hours, level="format", **overrides):
    return {
        "change_id": change_id,
        "node_id": node_id,
        "event_ms": None if hours is None else NOON_MS + round(hours * HOUR_MS),
        "lov_type": CHANNEL_LEVELS[level],
        "lov_code": f"c{change_id}",
        "change_type": "update",
        "active": True,
        **overrides,
    }


@pytest.fixture
def target(warehouse):
    return StreamTarget(warehouse, state_partitions=2)


@pytest.fixture
def inbox(tmp_path_factory):
    return tmp_path_factory.mktemp("inbox")


@pytest.fixture
def deliver(spark, target, inbox):
    """Return a function that writes changes to the inbox and runs a job on all available data."""
    file_ids = count()

    def run_job(job, *changes, **options):
        write_extract(inbox / f"{next(file_ids)}.parquet", "channel_changes", changes)
        query = job(read_feed(spark, str(inbox)), target, **options)
        query.awaitTermination()
        return query

    return run_job


def test_intake_resumes_filters_by_instance_and_keeps_late_changes(deliver, target):
    regional = {"instance": "Regional"}
    deliver(
        intake.start_intake, change(1, 1, 9, **regional), change(2, 1, 9), **regional
    )
    late_changes = [change(3, 1, 0, **regional), change(4, 1, None, **regional)]
    deliver(
        intake.start_intake,
        *late_changes,
        change(5, 1, 9, active=None, **regional),
        **regional,
    )
    assert collect_sorted(target.appended(intake.INTAKE_TABLE), "change_id") == [
        (1,),
        (3,),
        (4,),
    ]


def test_dedupe_retains_one_hour_of_state_across_restart(spark, deliver, target):
    deliver(intake.start_dedupe, change(1, 1, 0), change(2, 2, 5), change(3, 3, None))
    duplicate_and_late_changes = [change(4, 1, 0), change(5, 2, 5), change(6, 2, 4.01)]
    query = deliver(intake.start_dedupe, *duplicate_and_late_changes, change(7, 2, 9))
    assert collect_sorted(
        target.appended(intake.UNIQUE_CHANGES_TABLE), "change_id"
    ) == [(1,), (2,), (6,), (7,)]
    assert query.lastProgress.stateOperators[0].numRowsRemoved == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_concurrently_started_jobs_have_isolated_settings(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    setting = "spark.sql.shuffle.partitions"
    changes_df = read_feed(session, str(tmp_path))

    def slow_start(writer):
        time.sleep(0.6)
        return session.conf.get(setting)

    def start_job(num_partitions):
        time.sleep(0.3 * num_partitions)
        target = StreamTarget(
            Warehouse(session, str(tmp_path)), state_partitions=num_partitions
        )
        return target.append("changes", changes_df)

    monkeypatch.setattr(DataStreamWriter, "start", slow_start)
    assert run_in_parallel(session, [partial(start_job, 1), partial(start_job, 2)]) == [
        "1",
        "2",
    ]
    assert session.conf.get(setting) == "8"


def test_dedupe_of_backlog_keeps_one_change_per_key(spark, tangled_dir):
    deduped_df = queries.stream_change_dedupe(spark, tangled_dir)
    deduped_df = deduped_df.filter("unix_millis(event_time) = event_ms").drop(
        "event_time"
    )
    changes_sql = "SELECT instance, node_id, event_ms, change_id FROM channel_changes"
    keys_sql = f"SELECT DISTINCT * EXCLUDE change_id FROM ({changes_sql}) WHERE event_ms IS NOT NULL"
    assert bag(deduped_df.drop("change_id")) == query_duckdb_multiset(
        tangled_dir, keys_sql
    )
    assert bag(deduped_df) <= query_duckdb_multiset(tangled_dir, changes_sql)


def test_incomplete_chains_are_buffered_across_restarts_until_window_closes(
    spark, inbox, deliver, target
):
    id_cols = [f"{level}_change_id" for level in CHANNEL_LEVELS]
    deliver(
        chains.start_chains,
        change(1, 10, 0.5, "national"),
        change(2, 11, 0.5, "national"),
        change(3, 10, 0.5, "national", lov_code=None),
        change(4, 30, 2.5, "sub_chain", parent_node_id=20),
    )
    deliver(
        chains.start_chains,
        change(5, 20, 1.5, "account", parent_node_id=10),
        change(6, 21, 1.501, "account", parent_node_id=11),
        change(7, 40, 2.5, parent_node_id=30),
    )
    assert collect_sorted(target.appended(chains.CHAINS_TABLE), *id_cols) == [
        (1, 5, 4, 7)
    ]

    assert (
        chains.close_chains(read_feed(spark, str(inbox)), target, NOON_MS + 3 * HOUR_MS)
        == 0
    )
    assert collect_sorted(target.appended(chains.CHAINS_TABLE), *id_cols) == [
        (1, 5, 4, 7),
        (2, None, None, None),
    ]


def test_dropped_late_rows_are_reported(deliver, caplog):
    changes = [
        change(n, n, 0, level, parent_node_id=9)
        for n, level in enumerate(CHANNEL_LEVELS)
    ]
    assert await_query(deliver(chains.start_chains, *changes)) == 0
    assert await_query(deliver(chains.start_chains, change(8, 8, -9, "national"))) == 1
    assert "dropped 1 rows as too late" in caplog.text


def test_state_uses_event_time_not_arrival_order(deliver, warehouse):
    initial_changes = [
        change(10, 1, 2),
        change(11, 2, 2, change_type="delete"),
        change(12, 3, 2, active=False),
        change(13, 4, 2, active=None),
    ]
    deliver(state.start_state, *initial_changes)
    assert collect_sorted(warehouse.read(state.STATE_TABLE), "lov_code") == [
        ("c10",),
        ("c13",),
    ]

    stale = [change(20, 1, 1), change(9, 1, 2), change(21, 2, 1), change(22, 5, None)]
    deliver(
        state.start_state,
        *stale,
        change(23, 3, 2),
        change(24, 4, 3, change_type="delete"),
    )
    deliver(state.start_state, *initial_changes)
    assert collect_sorted(warehouse.read(state.STATE_TABLE), "lov_code") == [
        ("c10",),
        ("c23",),
    ]


def test_recovers_from_failure_between_state_table_commits(
    deliver, warehouse, monkeypatch
):
    deliver(state.start_state, change(1, 1, 0), change(2, 2, 0))
    original_commit = Table._commit

    def failing_commit(table, version):
        if table.path.endswith(state.STATE_TABLE):
            raise OSError("an outage made up for the test")
        original_commit(table, version)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "_commit", failing_commit)
        deliver(
            state.start_state, change(3, 1, 1), change(4, 2, 1, change_type="delete")
        )
    assert collect_sorted(warehouse.read(state.STATE_TABLE), "lov_code") == [
        ("c1",),
        ("c2",),
    ]

    deliver(state.start_state)
    assert collect_sorted(warehouse.read(state.STATE_TABLE), "lov_code") == [("c3",)]


def test_hierarchy_handles_late_parents_reparenting_and_deletes(deliver, warehouse):
    def apply_and_get_paths(*changes):
        deliver(state.start_hierarchy, *changes)
        return collect_sorted(
            warehouse.read(state.HIERARCHY_TABLE), "national_code", "account_code"
        )

    assert apply_and_get_paths(change(1, 20, 0, "account", parent_node_id=10)) == []
    parents = [change(2, 10, 0, "national"), change(3, 11, 0, "national")]
    assert apply_and_get_paths(*parents) == [("c2", "c1"), ("c3", None)]
    reparented = change(4, 20, 1, "account", parent_node_id=11)
    assert apply_and_get_paths(reparented) == [("c2", None), ("c3", "c4")]
    assert apply_and_get_paths(change(5, 11, 1, "national", change_type="delete")) == [
        ("c2", None)
    ]


@pytest.mark.parametrize(
    "job, table",
    [
        (state.start_state, state.STATE_TABLE),
        (state.start_hierarchy, state.HIERARCHY_TABLE),
    ],
)
def test_batch_writes_scale_with_changes_not_state_size(deliver, warehouse, job, table):
    def count_rows_written(*changes):
        files_before = set(Path(warehouse.root).glob("*/load-*/*/*.parquet"))
        deliver(job, *changes)
        new_files = (
            set(Path(warehouse.root).glob("*/load-*/*/*.parquet")) - files_before
        )
        return sum(pq.read_metadata(file).num_rows for file in new_files)

    tree = [change(n, n, 1, "national") for n in range(640)]
    tree += [
        change(n, n, 1, "account", parent_node_id=n % 640) for n in range(640, 6400)
    ]
    assert count_rows_written(*tree) >= 6400
    stale = change(7000, 1, 0, "national")
    no_op = change(7001, 2, 2, "national", lov_code="c2")
    assert count_rows_written(*tree, stale, no_op) == 0
    assert (
        0
        < count_rows_written(change(7002, 645, 2, "account", parent_node_id=5))
        < 6400 / 16
    )
    labels = {value for row in bag(warehouse.read(table)) for value in row}
    assert {"c7002", "c646", "c1285"} < labels and "c645" not in labels
