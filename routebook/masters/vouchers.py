"""Vouchers and expenses from the last six months. A daily snapshot is also archived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, lit

from routebook.dates import RunDates
from routebook.facts.documents import Documents
from routebook.functions.text import person_name
from routebook.masters.dataset import master
from routebook.operators.documents import lines_lookup
from routebook.operators.lookups import Lookup, enrich, optional, required
from routebook.sources import Sources

OPEN_MONTHS = 6

_CENTER_COLUMNS = ("legal_entity_code", "center_code", "center_name")


def _is_active_in_open_period(run: RunDates) -> Column:
    period_start = add_months(lit(run.today), -OPEN_MONTHS).cast("timestamp_ntz")
    return col("active") & (col("doc_date") >= period_start)


_VOUCHERS = Documents("VOUCHER", due=_is_active_in_open_period)
_EXPENSE_LINE_COLUMNS = ("lov_id", "reason_id", "line_value", "note")
_EXPENSES = Documents(
    "EXPENSE",
    due=_is_active_in_open_period,
    line_columns=(*_EXPENSE_LINE_COLUMNS, "line_status"),
)
_TRAY_VOUCHERS = Documents(
    "TRAY_VOUCHER", due=_is_active_in_open_period, line_columns=("header_id",)
)


def _get_open_headers(src: Sources, run: RunDates, documents: Documents) -> DataFrame:
    return src.doc_headers.filter(documents.condition(run))


def _get_enriched_open_headers(
    src: Sources, run: RunDates, documents: Documents
) -> DataFrame:
    """Return active document headers in the open period with their centre, user and creator."""
    return enrich(
        _get_open_headers(src, run, documents),
        required(src.sales_centers, "sales_center_id", *_CENTER_COLUMNS),
        optional(
            src.app_users,
            "user_id",
            "user_code",
            "employee_code",
            person_name=person_name(),
        ),
        optional(src.app_users, {"created_by": "user_id"}, creator_code="user_code"),
    )


@master(dated=True, documents=_VOUCHERS)
def employee_vouchers(src: Sources, run: RunDates) -> DataFrame:
    """Return issued vouchers with the person charged, type, concept and creator.

    One row per source voucher record, including duplicates. ``person_code`` is the employee code,
    falling back to the user code if it is null.
    """

    def build_label_lookup(prefix: str, lov_type: str) -> Lookup:
        aliases = {f"{prefix}_code": "lov_code", f"{prefix}_name": "lov_name"}
        return optional(src.entries(lov_type), {f"{prefix}_id": "lov_id"}, **aliases)

    return enrich(
        _get_enriched_open_headers(src, run, _VOUCHERS).filter("status = 'I'"),
        build_label_lookup("type", "VOUCHER_TYPE"),
        build_label_lookup("concept", "VOUCHER_CONCEPT"),
    ).selectExpr(
        "instance",
        *_CENTER_COLUMNS,
        "coalesce(employee_code, user_code) AS person_code",
        "person_name",
        "doc_date",
        "reference_no",
        "type_code",
        "type_name",
        "concept_code",
        "concept_name",
        "amount",
        "paid_amount",
        "modified_date AS paid_date",
        "creator_code",
        "status",
    )


@master(dated=True, documents=_EXPENSES)
def expense_lines(src: Sources, run: RunDates) -> DataFrame:
    """Return issued expense lines with type, subtype, user and creator.

    One row per line. ``amount`` is the total of the whole expense and repeats on each of its
    lines, so sum ``line_value`` instead.
    """
    header_columns = (*_CENTER_COLUMNS, "user_code", "doc_date", "reference_no")
    sub_types = src.entries("EXPENSE_SUB_TYPE")
    issued_lines = src.lines_of(_get_open_headers(src, run, _EXPENSES)).filter(
        "line_status = 'I'"
    )
    return enrich(
        _get_enriched_open_headers(src, run, _EXPENSES).select(
            "instance", "header_id", *header_columns, "amount", "creator_code"
        ),
        lines_lookup(issued_lines, *_EXPENSE_LINE_COLUMNS),
        optional(src.entries("EXPENSE_TYPE"), "lov_id", expense_type="lov_code"),
        optional(sub_types, {"reason_id": "lov_id"}, expense_sub_type="lov_name"),
    ).select(
        "instance",
        *header_columns,
        "expense_type",
        "expense_sub_type",
        "amount",
        "line_value",
        "creator_code",
        "note",
    )


@master(
    {"valid_org": "legal_entity_code IS NOT NULL"}, dated=True, documents=_TRAY_VOUCHERS
)
def tray_vouchers(src: Sources, run: RunDates) -> DataFrame:
    """Return tray vouchers charged to sellers; consumers expect one identical row per line.

    All columns come from the header, so ``amount`` must not be summed across these rows. A voucher
    without lines charges nothing and is excluded.
    """
    voucher_columns = (
        "instance",
        *_CENTER_COLUMNS,
        "user_code",
        "doc_date",
        "reference_no",
        "amount",
        "creator_code",
        "status",
    )
    headers = _get_enriched_open_headers(src, run, _TRAY_VOUCHERS).select(
        *voucher_columns, "header_id"
    )
    lines = src.lines_of(_get_open_headers(src, run, _TRAY_VOUCHERS))
    return enrich(headers, lines_lookup(lines)).select(*voucher_columns)
