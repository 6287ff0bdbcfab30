"""Sales workforce facts: targets, payroll and device activity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebook.dates import DayRange, RunDates
from routebook.facts.dataset import rebuilt_fact, slice_fact
from routebook.facts.documents import Documents
from routebook.operators.documents import lines_lookup
from routebook.operators.lookups import active, enrich, optional, required
from routebook.sources import Sources

LOGIN_DAYS = 7


@slice_fact(Documents("TARGET"))
def route_targets(src: Sources, targets: DataFrame) -> DataFrame:
    """Return performance targets per route and KPI, attributed to the route's centre.

    One row per target line. ``active`` comes from the line, so withdrawn targets can be identified.
    """
    kpi_join_keys = {"type_id": "lov_id", "active": "active"}
    dimension_columns = ("center_code", "route_code", "kpi")
    targets = enrich(
        targets.drop("sales_center_id"),
        optional(src.routes, "route_id", "route_code", "sales_center_id"),
        optional(src.sales_centers, "sales_center_id", "center_code"),
        optional(src.entries("TARGET_PARAMETERS"), kpi_join_keys, kpi="lov_code"),
    ).selectExpr(
        "instance",
        "header_id",
        "business_date",
        *dimension_columns,
        "created_by",
        "to_date(created_date) AS created_day",
    )
    return enrich(
        targets,
        lines_lookup(src.doc_lines, "line_id", "line_value AS target_value", "active"),
    ).select(
        "instance",
        "business_date",
        "line_id",
        *dimension_columns,
        "target_value",
        "active",
        "created_by",
        "created_day",
    )


@slice_fact(
    Documents(
        "PAYROLL",
        due=lambda run: run.refresh_days.covers("doc_date"),
        before_cutoff=True,
    ),
    days=lambda run: run.refresh_days,
    write_mode="range",
)
def payroll_two_day_refresh(src: Sources, payroll: DataFrame) -> DataFrame:
    """Return daily sales per route for payroll; 'SUPLENCIA' marks a substitute driver.

    Payroll rows often arrive a day late, so each run overwrites two days. The status is 'NORMAL'
    only if the route's owner and its actual driver have the same employee code.
    """
    positions = active(src.entries("JOB_POSITION"))
    return enrich(
        payroll,
        optional(
            src.sales_centers, "sales_center_id", "center_code", "legal_entity_code"
        ),
        optional(src.routes, "route_id", "route_code"),
        optional(src.app_users, "user_id", seller_code="employee_code"),
        optional(
            src.app_users, {"backup_user_id": "user_id"}, backup_code="employee_code"
        ),
        optional(positions, {"type_id": "lov_id"}, job_position="lov_name"),
    ).selectExpr(
        "instance",
        "business_date",
        "center_code",
        "legal_entity_code",
        "route_code",
        "seller_code",
        "backup_code",
        "if(seller_code = backup_code, 'NORMAL', 'SUPLENCIA') AS status",
        "job_position",
        "amount",
    )


@rebuilt_fact()
def recent_logins(src: Sources, run: RunDates) -> DataFrame:
    """Return the last seven days of device activity, with the route parsed from the user code.

    One row per device, action and timestamp. Desktop activity has no device id and is excluded.
    """
    is_recent = DayRange(first=run.days_ago(LOGIN_DAYS)).covers("log_date")
    return (
        enrich(
            src.logs("ACTIVITY").filter(is_recent).filter("device_id IS NOT NULL"),
            optional(src.app_users, "user_id", "user_code", "sales_center_id"),
            optional(
                src.sales_centers, "sales_center_id", "center_code", "center_name"
            ),
        )
        .selectExpr(
            "instance",
            "device_id",
            "activity_code",
            "log_date",
            "user_code",
            "substring(user_code, 8, 4) AS route_part",
            "center_code",
            "center_name",
        )
        .distinct()
    )


@slice_fact()
def mobile_app_versions(src: Sources, run: RunDates) -> DataFrame:
    """Return the app versions each user ran when syncing master data.

    One row per user, day and version, to identify users on an outdated version after a release.
    """
    syncs = (
        src.logs("SYNC")
        .filter("request_type = 'UserMaster'")
        .filter(run.days.covers("log_date"))
    )
    versions = syncs.selectExpr(
        "instance", "user_id", "to_date(log_date) AS business_date", "version_code"
    ).distinct()
    user_columns = ("user_code", "first_name", "active")
    versions_with_users = enrich(
        versions, required(src.app_users, "user_id", *user_columns)
    )
    return versions_with_users.select(*versions.columns, *user_columns)
