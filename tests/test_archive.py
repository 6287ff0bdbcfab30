from datetime import date

import pytest

from routebook import RunDates
from routebook.archive.histories import (
    EMPLOYEE_VOUCHER,
    TRAY_VOUCHER,
    ArchiveError,
    archive_all,
)
from routebook.archive.queries import archive_run_report
from routebook.statements import load_statements
from tests.support import at, collect_sorted, query_duckdb

RUN = RunDates.on(date(2024, 7, 18))


@pytest.fixture
def publish_vouchers(extracts, warehouse):
    def publish(*reference_numbers):
        voucher = {
            "doc_type": "VOUCHER",
            "status": "I",
            "active": True,
            "sales_center_id": 1,
        }
        headers = [
            {**voucher, "doc_date": at("2024-07-01"), "reference_no": n}
            for n in reference_numbers
        ]
        src = extracts(doc_headers=headers, sales_centers=[{"sales_center_id": 1}])
        EMPLOYEE_VOUCHER.current.publish(src, warehouse, RUN)

    return publish


def test_values_over_max_length_are_rejected_without_truncation(
    publish_vouchers, warehouse
):
    at_limit, over_limit = "𝒳" * 50, "x" + " " * 50
    publish_vouchers(at_limit, over_limit, None)
    EMPLOYEE_VOUCHER.archive(warehouse, RUN.business_day)
    assert EMPLOYEE_VOUCHER.stored_rows(warehouse, RUN.business_day) == [2, 1]
    rejected_df = EMPLOYEE_VOUCHER.rejected(warehouse).read()
    assert collect_sorted(rejected_df, "reference_no", "too_long") == [
        (over_limit, "reference_no")
    ]
    archived_df = EMPLOYEE_VOUCHER.table(warehouse).read()
    assert collect_sorted(archived_df, "reference_no") == [(None,), (at_limit,)]
    assert archived_df.schema["reference_no"].metadata == {"max_length": 50}


def test_rerun_overwrites_only_target_store_day(publish_vouchers, warehouse):
    publish_vouchers("a", "b" * 51)
    for day in (16, 17):
        EMPLOYEE_VOUCHER.archive(warehouse, date(2024, 7, day))
    publish_vouchers("c")
    EMPLOYEE_VOUCHER.archive(warehouse, date(2024, 7, 17))
    assert EMPLOYEE_VOUCHER.stored_rows(warehouse, date(2024, 7, 17)) == [1, 0]
    assert collect_sorted(
        EMPLOYEE_VOUCHER.table(warehouse).read(), "store_day", "reference_no"
    ) == [
        (at("2024-07-16"), "a"),
        (at("2024-07-17"), "c"),
    ]


def test_archive_all_fails_fast_and_reports_outcomes(publish_vouchers, warehouse):
    publish_vouchers("a")
    with pytest.raises(ArchiveError) as exc_info:
        archive_all(warehouse, RUN.business_day)
    outcomes = [
        (outcome.history, outcome.status) for outcome in exc_info.value.outcomes
    ]
    assert outcomes == [("employee_voucher", "SUCCESS"), ("expense", "FAILED")]
    assert not TRAY_VOUCHER.table(warehouse).exists()


def test_report_counts_archived_and_rejected_rows(spark, tangled_dir):
    voucher_limits = {"creator_code": 15, "reference_no": 50, "status": 1}
    histories = {
        "employee_voucher": ("employee_vouchers", {**voucher_limits, "type_code": 15}),
        "expense": (
            "expense_lines",
            {"creator_code": 15, "user_code": 15, "expense_type": 15},
        ),
        "tray_voucher": ("tray_vouchers", {**voucher_limits, "user_code": 15}),
    }
    expected = []
    for history, (master, limits) in histories.items():
        rows = query_duckdb(tangled_dir, load_statements("masters")[master]).to_pylist()
        rejected_count = sum(
            any(len(row[c] or "") > limit for c, limit in limits.items())
            for row in rows
        )
        expected.append(
            (
                history,
                RUN.business_day,
                "SUCCESS",
                len(rows) - rejected_count,
                rejected_count,
            )
        )
    report_df = archive_run_report(spark, tangled_dir)
    assert collect_sorted(report_df.filter("seconds >= 0").drop("seconds")) == expected
