from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from routebook import DayRange, RunDates, Sources
from routebook.masters.routes import van_master
from routebook.sources import SourceSchemaError
from tests.support import at, bag, create_df, collect_sorted


def test_schema_check_reports_all_missing_columns_and_type_mismatches(
    spark, sample_dir, tmp_path
):
    routes_df = spark.read.parquet(f"{sample_dir}/routes.parquet")
    invalid_df = routes_df.withColumn("route_id", routes_df.route_id.cast("string"))
    invalid_df.withColumnRenamed("van_code", "extra").write.parquet(
        f"{tmp_path}/routes.parquet"
    )
    with pytest.raises(SourceSchemaError) as exc_info:
        Sources.from_folder(spark, str(tmp_path)).check(["routes"])
    assert str(exc_info.value) == (
        "routes.route_id is string, expected bigint; routes.van_code is missing, expected string"
    )


def test_reads_extracts_from_catalog_views(spark, sample_dir):
    file_sources = Sources.from_folder(spark, sample_dir)
    for name in ("routes", "sales_centers"):
        file_sources.table(name).createOrReplaceGlobalTempView(name)
    catalog_sources = Sources.from_catalog(spark, "global_temp")
    catalog_sources.check(["routes", "sales_centers"])
    assert bag(van_master.build(catalog_sources)) == bag(van_master.build(file_sources))


def test_default_dates_use_business_time_zone():
    date_before = datetime.now(ZoneInfo("America/Mexico_City")).date()
    run = RunDates.on()
    assert (
        date_before <= run.today <= datetime.now(ZoneInfo("America/Mexico_City")).date()
    )
    assert run.days == DayRange.of(run.today - timedelta(1))
    assert run.refresh_days == DayRange(
        run.today - timedelta(2), run.today - timedelta(1)
    )


def test_each_date_can_be_overridden():
    today = date(2024, 3, 1)
    run = RunDates.on(
        today, business_day=date(2024, 2, 9), refresh_from=date(2024, 2, 1)
    )
    assert run.cutoff == at("2024-03-01 07:00")
    assert run.days == DayRange.of(date(2024, 2, 9))
    assert run.refresh_days == DayRange(date(2024, 2, 1), date(2024, 2, 9))
    with pytest.raises(ValueError):
        RunDates.on(today, refresh_from=today)


def test_day_range_covers_whole_days(spark):
    in_range = [(at("2024-07-17"),), (at("2024-07-17 23:59:59.999999"),)]
    out_of_range = [(at("2024-07-16 23:59:59.999999"),), (at("2024-07-18"),), (None,)]
    df = create_df(spark, "t timestamp_ntz", *in_range, *out_of_range)
    assert (
        collect_sorted(df.filter(DayRange.of(date(2024, 7, 17)).covers("t")))
        == in_range
    )
    assert df.filter(DayRange().covers("t")).count() == 4
