"""Tests for writing results as managed tables in the session catalog."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from routebook import RunDates, Schema, Sources
from routebook.masters.catalog import DAILY_MASTERS
from routebook.plans import run_tables
from routebook.statements import load_all_statements
from tests.support import bag, collect_sorted, query_duckdb

RUN = RunDates.on(date(2024, 7, 18))


@pytest.fixture(scope="module")
def report(spark, tangled_dir):
    spark.sql("CREATE SCHEMA named")
    spark.range(3).write.saveAsTable("named.van_master")
    assert spark.table("named.van_master").count() == 3
    return collect_sorted(
        run_tables(Sources.from_folder(spark, tangled_dir), Schema(spark, "named"), RUN)
    )


def test_tables_are_overwritten_and_match_reference_sql(spark, tangled_dir, report):
    assert sorted(kind for _, kind, *_ in report) == ["fact"] * 4 + ["master"] * 39
    for name, kind, row_count, warned_row_count in report:
        statement = load_all_statements()[name]
        expected = query_duckdb(tangled_dir, statement)
        rules = DAILY_MASTERS[name].rules.values() if kind == "master" else ()
        predicate = " AND ".join(
            ["true", *(f"({rule})" for rule in rules if rule != "active")]
        )
        failing_rows = query_duckdb(
            tangled_dir, f"FROM ({statement}) WHERE ({predicate}) IS NOT TRUE"
        )
        assert (name, row_count, warned_row_count) == (
            name,
            len(expected),
            len(failing_rows),
        )
        assert bag(spark.table(f"named.{name}").select(expected.column_names)) == bag(
            expected
        )
    assert spark.catalog.getTable("named.van_master").tableType == "MANAGED"


@pytest.mark.parametrize(
    "name, order",
    [
        ("retailer_master", ["retailer_code"]),
        (
            "customer_hierarchy",
            ["national_code", "account_code", "sub_chain_code", "format_code"],
        ),
        ("presale_delivery_route_pairs", ["center_code", "presale_route_code"]),
    ],
)
def test_files_are_sorted_ascending_with_nulls_first(spark, report, name, order):
    for file in spark.table(f"named.{name}").inputFiles():
        rows = pq.read_table(file, columns=order).to_pylist()
        sort_keys = [
            [(value is not None, value) for value in row.values()] for row in rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_detail_columns_and_rule_counts_are_written(spark, report):
    products, retailers = (
        spark.table(f"named.{name}_master") for name in ("product", "retailer")
    )
    assert (
        products.select("line_name", "short_description", "sequence_no")
        .dropna()
        .count()
        > 0
    )
    assert retailers.select("tax_regime_name", "modified_date").dropna().count() > 0
    assert {"national_name", "account_name", "sub_chain_name", "format_name"} < {
        *retailers.columns
    }
    assert {
        ("retailer_attributes", "active_records_only", 0),
        ("route_visit_plan", "active_records_only", 0),
        ("route_visit_plan", "valid_primary_id", 0),
    } < set(
        collect_sorted(spark.table("named.rule_counts"), "dataset", "rule", "failed")
    )
