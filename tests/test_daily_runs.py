"""Failure and restart tests for the two daily jobs."""

from datetime import date

import pytest

from routebook import RunDates, Sources
from routebook.archive.histories import HISTORIES
from routebook.audit.feed import AUDIT_TABLE
from routebook.masters.catalog import DAILY_MASTERS
from routebook.plans import run_facts, run_masters
from routebook.quality.publishing import RULE_COUNTS_TABLE
from routebook.sinks import Table
from routebook.statements import load_statements
from tests.support import at, collect_sorted, query_duckdb_multiset

RUN = RunDates.on(date(2024, 7, 18))


class SimulatedOutage(RuntimeError):
    pass


@pytest.fixture
def storage(monkeypatch):
    """Record committed table names and fail commits to the tables listed in ``failing``."""
    original_commit = Table._commit
    state = {"written": [], "failing": set()}

    def patched_commit(table, version):
        name = table.path.rpartition("/")[2]
        if name in state["failing"]:
            raise SimulatedOutage(name)
        state["written"].append(name)
        original_commit(table, version)

    monkeypatch.setattr(Table, "_commit", patched_commit)
    return state


def test_masters_run_stops_on_failure_and_resumes(
    spark, tangled_dir, warehouse, storage
):
    src = Sources.from_folder(spark, tangled_dir)
    storage["failing"] = {"van_master"}
    with pytest.raises(SimulatedOutage):
        run_masters(src, warehouse, RUN, run_id="2024-07-18T07:00/1")
    assert not {"van_master", "retailer_master", AUDIT_TABLE} & set(warehouse.names())
    assert all(history.table(warehouse).read().isEmpty() for history in HISTORIES)

    storage.update(failing=set(), written=[])
    report = run_masters(src, warehouse, RUN, run_id="2024-07-18T07:00/1")
    assert "product_master" not in storage["written"]

    expected = {
        name: query_duckdb_multiset(tangled_dir, load_statements("masters")[name])
        for name in DAILY_MASTERS
    }
    assert dict(collect_sorted(report, "dataset", "row_count")) == {
        name: rows.total() for name, rows in expected.items()
    }
    assert collect_sorted(report.groupBy("layer").count()) == [(1, 29), (2, 7), (3, 3)]
    assert collect_sorted(
        warehouse.read(RULE_COUNTS_TABLE), "dataset", "rule"
    ) == sorted(
        (table, rule)
        for d in DAILY_MASTERS.values()
        for table in d.tables
        for rule in d.rules
    )
    for history in HISTORIES:
        assert set(collect_sorted(history.table(warehouse).read(), "store_day")) == {
            (at("2024-07-17"),)
        }
    assert set(
        collect_sorted(warehouse.read(AUDIT_TABLE), "load_type", "ingested_on")
    ) == {
        ("insert", RUN.today),
        ("upsert", RUN.today),
    }


def single_run_statement(name, write_mode):
    """Return a fact's reference SQL, restricted to the rows loaded by the last run."""
    sql = load_statements("facts")[name]
    if write_mode == "merge":
        head, _, rest = sql.partition("VALUES ")
        return head + "VALUES " + rest[rest.index("(DATE '2024-07-18')") :]
    days = {"slice": "'2024-07-17'", "range": "'2024-07-16', '2024-07-17'"}.get(
        write_mode
    )
    return f"FROM ({sql}) WHERE business_date IN ({days})" if days else sql


def test_restart_with_same_run_id_skips_completed_facts(extracts, warehouse, storage):
    options = {
        "only": ["visit_details", "center_returns"],
        "run_id": "daily",
        "width": 1,
    }
    storage["failing"] = {"center_returns"}
    with pytest.raises(SimulatedOutage):
        run_facts(extracts(), warehouse, RUN, **options)
    storage["failing"] = set()
    report = run_facts(extracts(), warehouse, RUN, **options)
    assert storage["written"] == ["visit_details", "center_returns"]
    assert collect_sorted(report) == [
        ("center_returns", "slice", 0),
        ("visit_details", "slice", 0),
    ]
