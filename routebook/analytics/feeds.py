"""Ingestion metrics for incoming feeds: arrival times and app versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, to_date

from routebook.dates import BUSINESS_ZONE
from routebook.facts.settlements import OPEN_TRIP_DAYS
from routebook.facts.workforce import LOGIN_DAYS
from routebook.functions.clock import epoch_ms_to_local_time
from routebook.functions.text import extract_json_field
from routebook.masters.vouchers import OPEN_MONTHS
from routebook.sources import Sources


def get_arrival_days(src: Sources, time_zone: str = BUSINESS_ZONE) -> DataFrame:
    """Count changes per local arrival date, with the load windows for a run on that date."""
    return (
        src.channel_changes.filter("arrived_ms IS NOT NULL")
        .withColumn("arrived", epoch_ms_to_local_time("arrived_ms", time_zone))
        .groupBy("instance", to_date("arrived").alias("date_end"))
        .agg(count("*").alias("changes"), F.min("arrived").alias("first_local"))
        .selectExpr(
            "instance",
            "date_end",
            "date_end - 1 AS date_begin",
            "date_end - 2 AS two_days_ago",
            f"date_end - {LOGIN_DAYS} AS week_start",
            f"date_end - {OPEN_TRIP_DAYS} AS month_start",
            f"add_months(date_end, -{OPEN_MONTHS}) AS half_year_start",
            "changes",
            "first_local",
        )
    )


def count_header_versions(src: Sources) -> DataFrame:
    """Count sync requests and logged-version mismatches per day and JSON header app version."""
    requests = (
        src.logs("SYNC")
        .filter("log_date IS NOT NULL")
        .select(
            "instance",
            "log_id",
            "version_code",
            to_date("log_date").alias("business_date"),
            extract_json_field("request_header", "VersionCode").alias("header_version"),
        )
    )
    return (
        requests.distinct()
        .groupBy("instance", "business_date", "header_version")
        .agg(
            count("*").alias("requests"),
            expr("count_if(header_version <> version_code) AS mismatches"),
        )
    )
