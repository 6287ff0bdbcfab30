"""Query plan tests for large inputs: predicate pushdown, skew handling and broadcast joins."""

import json
import os
import re
import subprocess
import sys
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from routebook import RunDates, Sources
from routebook.facts import stock, visits
from routebook.facts.catalog import FACTS
from routebook.facts.documents import fetch_in_shared_scan
from routebook.operators.documents import lines_lookup
from routebook.operators.lookups import enrich, having, lacking, optional, optional_many
from routebook.operators.sizing import SMALL_FILES_LIMIT, limit_auto_broadcast
from routebook.plans import run_facts
from routebook.session import force_skew_join_optimization, using_settings
from routebook.sinks.table import Table
from tests.support import LARGE_INPUT_SETTINGS, at, get_executed_plan, write_extracts

RUN = RunDates.on(date(2024, 7, 18))


@pytest.fixture
def nothing_is_small(spark):
    force_skew_join_optimization(spark)
    settings = {
        **LARGE_INPUT_SETTINGS,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with using_settings(spark, settings):
        yield


@pytest.fixture
def one_per_key(spark):
    return spark.range(3000).selectExpr("string(id % 2) AS instance", "id AS header_id")


@pytest.fixture
def a_third_on_one_key(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 2000) AS header_id", "xxhash64(id) AS payload"
    )
    return skewed_df.selectExpr("string(header_id % 2) AS instance", "*")


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("lookup", [optional, having, lacking])
def test_skew_join_splits_hot_key_on_left_side(lookup, a_third_on_one_key, one_per_key):
    df = enrich(a_third_on_one_key, lookup(one_per_key, "header_id"))
    assert "skew=true" in get_executed_plan(df)


@pytest.mark.usefixtures("nothing_is_small")
def test_skew_join_splits_hot_key_in_consecutive_joins(a_third_on_one_key, one_per_key):
    lookups = (
        optional(one_per_key, "header_id", **{name: "header_id"}) for name in "ab"
    )
    assert (
        get_executed_plan(enrich(a_third_on_one_key, *lookups)).count("skew=true") == 2
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_skew_join_splits_hot_key_on_lookup_side(a_third_on_one_key, one_per_key):
    for lookup in (
        optional_many(a_third_on_one_key, "header_id", "payload"),
        lines_lookup(a_third_on_one_key, "payload", keep_empty=True),
    ):
        assert "skew=true" in get_executed_plan(enrich(one_per_key, lookup))


@pytest.mark.usefixtures("nothing_is_small")
def test_inputs_above_size_limit_are_not_broadcast(spark, sample_dir):
    df = stock.center_returns.rows(Sources.from_folder(spark, sample_dir), RUN)
    assert "Broadcast" not in get_executed_plan(df)


def test_daily_run_broadcasts_centers_but_not_large_retailer_table(
    extracts, warehouse, monkeypatch
):
    retailers = [
        {"retailer_id": n, "retailer_code": uuid.uuid4().hex, "active": True}
        for n in range(60_000)
    ]
    payments = [
        {"header_id": n, "doc_type": "SERVICE_PAYMENT", "doc_date": at("2024-07-17")}
        | {"retailer_id": n, "sales_center_id": 1}
        for n in range(100)
    ]
    src = extracts(
        retailers=retailers,
        doc_headers=payments,
        sales_centers=[{"sales_center_id": 1}],
    )
    broadcast_keys = []
    original_replace_days = Table.replace_days

    def patched_replace_days(table, df, days):
        broadcast_keys.extend(
            re.findall(r"BroadcastHashJoin \[(\w+)", get_executed_plan(df))
        )
        original_replace_days(table, df, days)

    monkeypatch.setattr(Table, "replace_days", patched_replace_days)
    run_facts(src, warehouse, RUN, only=["service_payments"])
    assert "sales_center_id" in broadcast_keys and "retailer_id" not in broadcast_keys
    stored_codes = [
        row.retailer_code for row in warehouse.read("service_payments").collect()
    ]
    assert sorted(stored_codes) == sorted(
        retailer["retailer_code"] for retailer in retailers[:100]
    )


@pytest.mark.parametrize(
    "own, held", [("-1", "-1"), ("1k", "1024"), ("50MB", "262144")]
)
def test_broadcast_thresholds_are_capped_then_restored(spark, own, held):
    conf_keys = [
        f"spark.sql.{prefix}autoBroadcastJoinThreshold" for prefix in ("", "adaptive.")
    ]
    with using_settings(spark, {conf_keys[0]: own}):
        with limit_auto_broadcast(spark):
            assert [spark.conf.get(key) for key in conf_keys] == [held, held]
        assert [spark.conf.get(key, None) for key in conf_keys] == [own, None]


def test_header_id_ranges_are_pushed_down_to_lines_scan(spark, sample_dir):
    df = stock.center_returns.rows(Sources.from_folder(spark, sample_dir), RUN)
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        scans = [
            line for line in get_executed_plan(df).splitlines() if "/doc_lines" in line
        ]
    assert scans and "paid_value" not in "".join(scans)
    assert all(
        "EqualTo(instance,National),And(GreaterThanOrEqual(header_id" in s
        for s in scans
    )


def test_building_fact_does_not_materialize_intermediate_files(spark, sample_dir):
    df = stock.center_returns.rows(Sources.from_folder(spark, sample_dir), RUN)
    assert all("/sf0.01/" in file for file in df.inputFiles())


def test_shared_scan_avoids_rescanning_headers_per_fact(spark, sample_dir):
    scan_requests = [(fact.documents, RUN) for fact in FACTS.values() if fact.documents]
    for fetched in fetch_in_shared_scan(
        Sources.from_folder(spark, sample_dir), scan_requests
    ).values():
        assert not [
            file for file in fetched.doc_headers.inputFiles() if "/doc_" in file
        ]


def rows_moved(folder, facts):
    """Run the daily job in a subprocess and sum the shuffled and written rows in its event log."""
    settings = {
        "spark.master": "local[2]",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": folder,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    submit_args = " ".join(f"--conf {name}={value}" for name, value in settings.items())
    cli_args = [
        "--source",
        folder,
        "--target",
        folder / "facts",
        "--today",
        str(RUN.today),
    ]
    subprocess.run(
        [sys.executable, "-m", "routebook", "facts", *cli_args, "--only", *facts],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": f"{submit_args} pyspark-shell"},
        cwd=Path(__file__).parents[1],
        check=True,
        capture_output=True,
        timeout=600,
    )
    (event_log,) = folder.glob("local-*")
    events = map(json.loads, event_log.read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
    return shuffled + sum(
        task["Output Metrics"]["Records Written"] for task in task_metrics
    )


def test_daily_run_shuffle_and_write_volume_does_not_grow_with_history(
    spark, tmp_path_factory
):
    parent_offsets = {
        "TRIP": None,
        "LOAD": 0,
        "UNLOAD": 0,
        "STOCK_SETTLEMENT": 0,
        "CASH_SETTLEMENT": 3,
    }
    fact_names = ["van_load_allocation", "van_unload_by_reason", "trip_payment_upsert"]

    def write_history(old_trip_ids):
        # Old trip IDs fall between the IDs being loaded, so ID range filters cannot prune them.
        trip_dates = {0: "2024-07-17", 9999: "2024-07-17"} | dict.fromkeys(
            old_trip_ids, "2023-01-05"
        )
        headers = [
            {
                "header_id": 10 * trip + n,
                "doc_type": doc_type,
                "status": "A",
                "active": True,
            }
            | {
                "parent_id": (
                    None if parent_offset is None else 10 * trip + parent_offset
                )
            }
            | dict.fromkeys(("doc_date", "created_date", "loaded_at"), at(day))
            for trip, day in trip_dates.items()
            for n, (doc_type, parent_offset) in enumerate(parent_offsets.items())
        ]
        lines = [
            {"header_id": header["header_id"], "active": True} for header in headers
        ]
        folder = tmp_path_factory.mktemp("history")
        write_extracts(folder, {"doc_headers": headers, "doc_lines": lines})
        return folder

    folders = [write_history([]), write_history(range(1, 2000))]
    with ThreadPoolExecutor() as pool:
        baseline, with_history = pool.map(rows_moved, folders, [fact_names] * 2)
    assert 0 < with_history <= baseline + 20


def test_size_limits_parse_spark_byte_units(spark):
    for text, size in {
        "7": 7,
        "7b": 7,
        "2k": 2048,
        " 3MB": 3 * 2**20,
        "1t": 2**40,
    }.items():
        with using_settings(spark, {SMALL_FILES_LIMIT.setting: text}):
            assert SMALL_FILES_LIMIT.bytes(spark) == size
    with using_settings(spark, {SMALL_FILES_LIMIT.setting: "big"}), pytest.raises(
        ValueError
    ):
        SMALL_FILES_LIMIT.bytes(spark)


def test_scan_pushes_down_type_and_date_filters_and_prunes_columns(spark, sample_dir):
    df = visits.visit_details.rows(Sources.from_folder(spark, sample_dir), RUN)
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(df)
    assert "EqualTo(doc_type,VISIT)" in plan
    assert "GreaterThanOrEqual(doc_date,2024-07-17" in plan
    assert "remarks" not in plan
