"""Master datasets for users, sellers and supervisors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from routebook.codes import SELLER_POSITION, SUPERVISOR_POSITION
from routebook.functions.text import person_name, concat_with_spaces
from routebook.masters.dataset import master
from routebook.operators.expectations import not_null
from routebook.operators.lookups import active, enrich, optional, required
from routebook.sources import Sources


def job_positions(src: Sources) -> DataFrame:
    """Return active job positions with a string ``job_position`` key for joining to users.

    Casting the ID to a string, rather than user input to a number, avoids errors on invalid values.
    """
    positions = active(src.entries("JOB_POSITION"))
    return positions.withColumn("job_position", col("lov_id").cast("string"))


def employees(src: Sources) -> DataFrame:
    """Return active users that have an employee code."""
    return active(src.app_users).filter("employee_code IS NOT NULL")


def _supervisors(src: Sources) -> DataFrame:
    return active(src.app_users).filter(f"position_level = {SUPERVISOR_POSITION}")


@master(not_null("center_code"))
def seller_master(src: Sources) -> DataFrame:
    """Return active employees of active centers with their route, seller type and job position.

    One row per employee. ``user_type`` is constant per instance: it is 'SR' where that transaction
    type is configured. If it is configured twice, the join duplicates the employee rows.
    """
    seller_types = active(src.entries("SELLER_TYPE"))
    sales_role = active(src.entries("TRANSACTION_TYPE")).filter("lov_code = 'SR'")
    return enrich(
        employees(src),
        required(active(src.sales_centers), "sales_center_id", "center_code"),
        optional(active(src.routes), "route_id", "route_code"),
        optional(seller_types, {"user_type_id": "lov_id"}, seller_type="lov_code"),
        optional(job_positions(src), "job_position", job_code="lov_code"),
        optional(sales_role, "instance", user_type="lov_code"),
    ).select(
        "instance",
        "center_code",
        "employee_code",
        "first_name",
        "last_name",
        "seller_type",
        "user_type",
        "job_code",
        "route_code",
    )


@master(not_null("center_code"))
def seller_supervisor_map(src: Sources) -> DataFrame:
    """Map sellers and their routes to supervisors through the position hierarchy.

    One row per supervisor and seller; a seller has multiple supervisors if the parent position is
    shared. Sellers must have a route with a known route type in their own center. ``center_code``
    is the supervisor's center.
    """
    full_name = concat_with_spaces("first_name", "middle_name", "last_name")
    route_cols = ("route_code", "route_name", "cost_center")
    supervisors = enrich(
        _supervisors(src), required(src.sales_centers, "sales_center_id", "center_code")
    )
    sellers = enrich(
        employees(src).withColumn("seller_name", full_name),
        required(
            src.routes, ["route_id", "sales_center_id"], *route_cols, "route_type_id"
        ),
        required(src.entries("ROUTE_TYPE"), {"route_type_id": "lov_id"}),
        required(
            supervisors,
            {"parent_position_id": "position_id"},
            "center_code",
            supervisor_code="user_code",
            supervisor_name=full_name,
        ),
    )
    return sellers.selectExpr(
        "instance",
        "center_code",
        "supervisor_code",
        "supervisor_name",
        "employee_code AS seller_code",
        "seller_name",
        "position_name",
        *route_cols,
        f"if(position_level = {SELLER_POSITION}, user_type_id, NULL) AS user_type_id",
    ).distinct()


@master(not_null("user_code", "supervisor_name"))
def supervisor_master(src: Sources) -> DataFrame:
    """Return active supervisors with their center.

    One row per supervisor-level user, even if their center is unknown or inactive.
    """
    return enrich(
        _supervisors(src), optional(src.sales_centers, "sales_center_id", "center_code")
    ).select(
        "instance",
        "user_id",
        "center_code",
        "user_code",
        person_name().alias("supervisor_name"),
        "created_date",
        "modified_date",
    )


def users_with_job_position(src: Sources) -> DataFrame:
    """Return active users with a user code whose free-text job position matches an active one."""
    return enrich(
        active(src.app_users).filter("user_code IS NOT NULL"),
        required(job_positions(src), "job_position", job_code="lov_code"),
    )


@master(not_null("center_code"))
def center_user_master(src: Sources) -> DataFrame:
    """Return active users with their center, role and job position.

    The job position is a free-text field. Users with no matching active position are excluded.
    """
    return (
        enrich(
            users_with_job_position(src),
            optional(src.sales_centers, "sales_center_id", "center_code"),
            optional(src.entries("ROLE"), {"role_id": "lov_id"}, role_code="lov_code"),
        )
        .select(
            "instance",
            "center_code",
            "user_code",
            "first_name",
            "middle_name",
            "last_name",
            "role_code",
            "job_code",
        )
        .distinct()
    )


@master()
def user_access_report(src: Sources) -> DataFrame:
    """Return accounts with their role, using ``modified_date`` as a proxy for deactivation date.

    Inactive accounts are included because access reviews need them. Accounts without a known
    role are excluded.
    """
    return (
        enrich(
            src.app_users,
            required(src.entries("ROLE"), {"role_id": "lov_id"}, role_code="lov_code"),
        )
        .selectExpr(
            "instance",
            "user_code",
            "first_name",
            "role_code",
            "created_date",
            "modified_date AS deactivated_date",
            "active",
        )
        .distinct()
    )
