"""Retailer activity facts: visits, surveys and service payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lit

from routebook.dates import DayRange, RunDates
from routebook.facts.dataset import rebuilt_fact, slice_fact
from routebook.facts.documents import Documents
from routebook.facts.settlements import OPEN_TRIP_DAYS
from routebook.operators.documents import lines_lookup
from routebook.operators.lookups import active, enrich, optional, required
from routebook.sources import Sources

NO_DAY_CLOSE = "Sincronización sin cierre de día"


@slice_fact(Documents("VISIT"))
def visit_details(src: Sources, visits: DataFrame) -> DataFrame:
    """Return retailer visits with centre, route, times and coordinates, one row per seller.

    Each visit is attributed to every seller assigned to its route. Visits with an unknown centre,
    route or retailer are dropped, and the result is deduplicated.
    """
    sellers = src.app_users.select("instance", "route_id", "employee_code").distinct()
    return (
        enrich(
            visits,
            required(src.sales_centers, "sales_center_id", "center_code"),
            required(src.retailers, "retailer_id", "retailer_code"),
            required(src.routes, "route_id", "route_code"),
            required(sellers, "route_id", seller_code="employee_code"),
        )
        .selectExpr(
            "instance",
            "business_date",
            "center_code",
            "route_code",
            "seller_code",
            "retailer_code",
            "parent_id AS trip_id",
            "start_time",
            "end_time",
            "latitude",
            "longitude",
        )
        .distinct()
    )


@slice_fact(Documents("SURVEY"))
def survey_answers(src: Sources, surveys: DataFrame) -> DataFrame:
    """Return survey answers with the question text, retailer and surveying user.

    One row per answer; an unanswered survey produces one row with a null question and answer.
    """
    center_columns = ("center_code", "center_name")
    retailer_columns = ("retailer_code", "retailer_name")
    header_columns = (
        "instance",
        "business_date",
        *center_columns,
        "user_code",
        *retailer_columns,
    )
    surveys = enrich(
        surveys,
        optional(src.sales_centers, "sales_center_id", *center_columns),
        optional(src.app_users, ["user_id", "sales_center_id"], "user_code"),
        optional(active(src.retailers), "retailer_id", *retailer_columns),
    )
    return enrich(
        surveys.select(*header_columns, "header_id"),
        lines_lookup(src.doc_lines, "lov_id", "note AS answer", keep_empty=True),
        optional(src.entries("QUESTION"), "lov_id", question="lov_name"),
    ).select(*header_columns, "question", "answer")


@slice_fact(Documents("SERVICE_PAYMENT"))
def service_payments(src: Sources, payments: DataFrame) -> DataFrame:
    """Return service payments collected on routes, with tax and commission.

    One row per payment. Payments are never dropped: an unknown centre, or an unknown or inactive
    route or retailer, results in a null code.
    """
    return enrich(
        payments,
        optional(src.sales_centers, "sales_center_id", "center_code"),
        optional(active(src.routes), "route_id", "route_code"),
        optional(active(src.retailers), "retailer_id", "retailer_code"),
    ).select(
        "instance",
        "business_date",
        "center_code",
        "route_code",
        "retailer_code",
        "reference_no",
        "amount",
        "tax",
        "commission",
        "remarks",
    )


@rebuilt_fact()
def visits_without_day_close(src: Sources, run: RunDates) -> DataFrame:
    """Return recent route days with a visit but no trip closed on the visit's end date.

    These indicate devices that synchronised without closing the day. A late-arriving close removes
    the row, so the table is rebuilt on every run.
    """
    route_keys = ["instance", "sales_center_id", "route_id"]
    is_recent = DayRange(first=run.days_ago(OPEN_TRIP_DAYS)).covers("doc_date")
    end_events = (
        src.headers("VISIT", "TRIP")
        .filter(is_recent | expr("doc_type = 'TRIP'"))
        .selectExpr(
            *route_keys,
            "doc_type",
            "to_date(end_time) AS ended_on",
            "to_date(doc_date) AS visit_date",
        )
    )
    # After deduplication, each window partition has at most two rows per visit_date.
    end_date_window = Window.partitionBy(*route_keys, "ended_on")
    is_closed = expr("any(doc_type = 'TRIP' AND ended_on IS NOT NULL)").over(
        end_date_window
    )
    return (
        enrich(
            end_events.distinct()
            .withColumn("closed", is_closed)
            .filter("doc_type = 'VISIT' AND NOT closed"),
            required(
                src.sales_centers, "sales_center_id", "center_code", "center_name"
            ),
            required(active(src.routes), route_keys, "route_code", "route_name"),
        )
        .select(
            "instance",
            "center_code",
            "center_name",
            "route_code",
            "route_name",
            "visit_date",
            lit(NO_DAY_CLOSE).alias("status"),
        )
        .distinct()
    )
