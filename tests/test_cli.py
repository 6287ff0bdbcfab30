import os
from datetime import date
from pathlib import Path

import pytest

from routebook import Warehouse
from routebook.cli import main
from routebook.codes import CHANNEL_LEVELS
from routebook.statements import load_statements
from routebook.streaming.feed import HOUR_MS
from tests.support import (
    bag,
    collect_sorted,
    query_duckdb_multiset,
    write_extract,
    write_extracts,
)


@pytest.fixture
def places(sample_dir, warehouse):
    return ["--source", sample_dir, "--target", warehouse.root, "--today", "2024-07-18"]


def test_backfills_single_fact(places, warehouse, capsys):
    main(["facts", *places, "--since", "2024-07-15", "--only", "service_payments"])
    dates_df = warehouse.read("service_payments").select("business_date").distinct()
    assert collect_sorted(dates_df) == [(date(2024, 7, day),) for day in (15, 16, 17)]
    assert "service_payments" in capsys.readouterr().out


def test_publishing_twice_leaves_one_unused_folder(places, warehouse, capsys):
    for _ in range(2):
        main(["publish", *places, "van_master"])
    main(["unused", "--target", warehouse.root])
    (folder,) = capsys.readouterr().out.splitlines()
    assert not any(folder in file for file in warehouse.read("van_master").inputFiles())


def test_catalog_views_are_refreshed_after_each_run(spark, places, warehouse):
    spark.sql("CREATE SCHEMA IF NOT EXISTS published")
    for day in ("2024-07-16", "2024-07-17"):
        selection_args = ["--business-day", day, "--only", "service_payments"]
        main(["facts", *places, "--views", "published", *selection_args])
    view_df = spark.newSession().table("published.service_payments")
    assert collect_sorted(view_df) == collect_sorted(warehouse.read("service_payments"))
    assert view_df.select("business_date").distinct().count() == 2


def test_analyse_writes_table_named_after_analysis(places, warehouse):
    main(["analyse", *places, "center_proposal_coverage"])
    assert (
        warehouse.read("center_proposal_coverage").filter("proposals > 0").count() > 0
    )


def test_check_writes_reports_to_separate_directory(spark, places, warehouse):
    main(["check", *places])
    reports = {"ambiguous_keys", "late_documents", "link_health", "rule_counts"}
    assert reports <= set(Warehouse(spark, f"{warehouse.root}/checks").names())
    assert warehouse.names() == []


def test_stream_processes_backlog_in_batches(warehouse, tmp_path_factory):
    inbox = tmp_path_factory.mktemp("inbox")
    for number in (1, 2):
        change = {
            "change_id": number,
            "node_id": number,
            "event_ms": 0,
            "change_type": "insert",
        }
        write_extract(inbox / f"{number}.parquet", "channel_changes", [change])
    size_args = ["--batch-bytes", "1", "--buckets", "4"]
    main(
        [
            "stream",
            "state",
            "--inbox",
            str(inbox),
            "--target",
            warehouse.root,
            *size_args,
        ]
    )
    state_df = warehouse.read("channel_state")
    assert collect_sorted(state_df, "node_id") == [(1,), (2,)]
    assert len(list(Path(warehouse.root).glob("channel_state/load-*"))) == 2


def test_stream_replays_stored_feed(spark, sample_dir, warehouse):
    path_args = ["--inbox", f"{warehouse.root}/inbox", "--target", warehouse.root]
    main(["stream", "intake", *path_args, "--replay", sample_dir, "--deliveries", "2"])
    expected = query_duckdb_multiset(
        sample_dir, load_statements("streaming")["stream_channel_intake"]
    )
    assert bag(spark.read.parquet(f"{warehouse.root}/channel_intake")) == expected


@pytest.mark.parametrize("reading", ["at once", "in batches", "replayed"])
def test_chains_are_identical_across_read_modes(
    spark, warehouse, tmp_path_factory, reading
):
    """The feed starts before the Unix epoch and has no late rows; its second chain is incomplete."""
    levels = list(CHANNEL_LEVELS.values())
    batches = [
        [
            {"change_id": 10 * n + depth, "node_id": depth, "parent_node_id": depth - 1}
            | {"lov_type": level, "lov_code": "c", "active": True}
            | dict.fromkeys(("event_ms", "arrived_ms"), hour * HOUR_MS + depth)
            for depth, level in enumerate(levels[:length])
        ]
        for n, (hour, length) in enumerate([(-9, 4), (0, 2), (9, 4)])
    ]
    source = tmp_path_factory.mktemp("source")
    inbox = tmp_path_factory.mktemp("inbox")
    write_extracts(
        source, {"channel_changes": [row for rows in batches for row in rows]}
    )
    for n, rows in enumerate(batches if reading != "replayed" else ()):
        write_extract(inbox / f"{n}.parquet", "channel_changes", rows)
        os.utime(inbox / f"{n}.parquet", (10**9 + n,) * 2)
    mode_args = {
        "at once": [],
        "in batches": ["--batch-bytes", "1"],
        "replayed": ["--replay", str(source), "--deliveries", "2"],
    }
    base_args = [
        "--inbox",
        str(inbox),
        "--target",
        warehouse.root,
        "--state-partitions",
        "1",
    ]
    main(
        [
            "stream",
            "chains",
            *base_args,
            "--ended-at-ms",
            str(10 * HOUR_MS),
            *mode_args[reading],
        ]
    )
    expected = query_duckdb_multiset(
        source, load_statements("streaming")["stream_channel_chain"]
    )
    assert (
        bag(spark.read.parquet(f"{warehouse.root}/channel_change_chains")) == expected
    )
    assert expected.total() == 3


def test_facts_look_up_brands_from_masters_path(places, warehouse):
    main(["publish", *places, "product_master"])
    main(["facts", *places, "--only", "center_returns", "--masters", warehouse.root])
    assert warehouse.read("center_returns").filter("brand_name IS NOT NULL").count() > 0


def test_publish_rejects_unknown_dataset(places):
    with pytest.raises(SystemExit):
        main(["publish", *places, "no_such_master"])
