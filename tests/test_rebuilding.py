"""Tables rebuilt together avoid redundant computation, both across tables and within each one."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from routebook import RunDates, Schema, Sources
from routebook.masters import routes, vouchers
from routebook.operators import sizing
from routebook.plans import tables_run
from routebook.plans.masters_run import publish_masters
from routebook.session import using_settings
from routebook.sinks import Warehouse
from tests.support import at, get_executed_plan, collect_sorted

RUN = RunDates.on(date(2024, 7, 18))


def track_input_files(monkeypatch, sink_cls):
    """Record the input files of each table overwritten through the given sink class."""
    input_files = {}
    original_overwrite = sink_cls.overwrite

    def tracking_overwrite(self, table, df):
        input_files[table] = df.inputFiles()
        original_overwrite(self, table, df)

    monkeypatch.setattr(sink_cls, "overwrite", tracking_overwrite)
    return input_files


def test_catalog_tables_share_materialized_documents(spark, tangled_dir, monkeypatch):
    names = {
        "employee_vouchers",
        "expense_lines",
        "tray_vouchers",
        "pending_van_loads",
        "trip_settlement_month",
    }
    selected = {
        key: value
        for key, value in tables_run._datasets().items()
        if key.dataset in names
    }
    monkeypatch.setattr(tables_run, "_datasets", lambda: selected)
    input_files = track_input_files(monkeypatch, Schema)
    spark.sql("CREATE SCHEMA sharing")
    tables_run.run_tables(
        Sources.from_folder(spark, tangled_dir), Schema(spark, "sharing"), RUN
    )
    files = {file for name in names for file in input_files[name]}
    assert not [file for file in files if f"{tangled_dir}/doc_" in file]
    scratch_paths = [Path(urlparse(file).path) for file in files if "/scratch-" in file]
    assert scratch_paths and not any(path.exists() for path in scratch_paths)


@pytest.mark.parametrize("memory, copied", [("64m", True), ("0", False)])
def test_materializes_lines_only_if_keys_fit_in_memory(
    extracts, warehouse, monkeypatch, memory, copied
):
    headers = [
        {
            "header_id": n,
            "doc_type": doc_type,
            "reference_no": doc_type,
            "doc_date": at("2024-07-01"),
        }
        | {"sales_center_id": 1, "active": True}
        for n, doc_type in enumerate(["EXPENSE", "ORDER", "TRAY_VOUCHER"])
    ]
    lines = [
        {"header_id": n, "line_status": "I", "note": str(n)} for n in (0, 1, 2, 2, None)
    ]
    src = extracts(
        doc_headers=headers, doc_lines=lines, sales_centers=[{"sales_center_id": 1}]
    )
    input_files = track_input_files(monkeypatch, Warehouse)
    with using_settings(src.spark, {sizing.BROADCAST_MEMORY_LIMIT.setting: memory}):
        publish_masters(
            [vouchers.expense_lines, vouchers.tray_vouchers], src, warehouse, RUN
        )
    assert collect_sorted(warehouse.read("expense_lines"), "reference_no", "note") == [
        ("EXPENSE", "0")
    ]
    assert (
        collect_sorted(warehouse.read("tray_vouchers"), "reference_no")
        == [("TRAY_VOUCHER",)] * 2
    )
    files = " ".join(input_files["expense_lines"] + input_files["tray_vouchers"])
    assert "/doc_headers" not in files
    assert ("/doc_lines" not in files) == copied


def test_publishes_empty_tables_when_there_are_no_documents(extracts, warehouse):
    datasets = [
        vouchers.employee_vouchers,
        vouchers.expense_lines,
        vouchers.tray_vouchers,
    ]
    publish_masters(
        datasets, extracts(sales_centers=[{"sales_center_id": 1}]), warehouse, RUN
    )
    assert [dataset.read(warehouse).count() for dataset in datasets] == [0, 0, 0]


def test_route_comparison_does_not_join_mappings_once_per_side(spark, tangled_dir):
    df = routes.presale_route_comparison.rows(
        Sources.from_folder(spark, tangled_dir), RUN
    )
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "/mappings" not in get_executed_plan(df)


@pytest.mark.parametrize(
    "most, join", [("16m", "ShuffledHashJoin"), ("1k", "SortMergeJoin")]
)
def test_uses_shuffled_hash_join_only_for_small_partitions(spark, most, join):
    left, right = (
        spark.range(50_000).selectExpr(f"xxhash64(id + {n}) AS key") for n in (0, 1)
    )
    settings = {
        sizing.TASK_INPUT_LIMIT.setting: most,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with using_settings(spark, settings), sizing.tasks_sized_by_data(
        spark, 2**20, width=6
    ):
        assert join in get_executed_plan(left.join(right, "key").groupBy().count())


def test_partition_count_scales_with_input_respects_user_config_and_is_restored(spark):
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")

    def get_partition_count(file_bytes):
        original_conf = session.conf.getAll
        with sizing.tasks_sized_by_data(session, file_bytes, width=6):
            num_partitions = int(session.conf.get(setting))
        assert session.conf.getAll == original_conf
        return num_partitions

    cores = spark.sparkContext.defaultParallelism
    assert [get_partition_count(size) for size in (0, 2**35, 2**50)] == [
        cores,
        1024,
        2000,
    ]
    session.conf.set(setting, "4096")
    assert get_partition_count(0) == 4096
