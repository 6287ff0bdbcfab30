"""Validate approximate aggregates against exact values and risk scores against holdout labels."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr

from routebook import Sources
from routebook.analytics import queries
from routebook.analytics.estimates import (
    estimate_product_reach,
    estimate_visit_durations,
)
from routebook.analytics.shortage_risk import score_lines
from tests.support import at, bag, collect_sorted, query_duckdb_multiset

LAST_WEEK = date(2024, 7, 11)


def test_reach_is_exact_for_small_groups(spark, tangled_dir):
    exact_sql = """
        SELECT instance, product_id, date_trunc('month', doc_date)::DATE,
            count(DISTINCT retailer_id)
        FROM doc_headers JOIN doc_lines USING (instance, header_id)
        WHERE doc_type IN ('ORDER', 'DELIVERY', 'INVOICE') AND product_id IS NOT NULL
            AND retailer_id IS NOT NULL AND doc_date IS NOT NULL
        GROUP BY ALL"""
    assert bag(
        queries.approx_product_reach(spark, tangled_dir)
    ) == query_duckdb_multiset(tangled_dir, exact_sql)


def test_large_group_reach_is_within_tolerance_and_ignores_duplicates_and_order(
    spark, extracts
):
    retailer_count = 60_000
    orders = spark.range(retailer_count).selectExpr(
        "'National' AS instance",
        "id AS header_id",
        "'ORDER' AS doc_type",
        "id AS retailer_id",
        "timestamp_ntz '2024-07-01' AS doc_date",
    )
    lines = orders.selectExpr("instance", "header_id", "1L AS product_id")

    def estimate_reach(doc_lines):
        src = extracts().replacing(doc_headers=orders, doc_lines=doc_lines)
        return estimate_product_reach(src).first().retailers_reached

    baseline = estimate_reach(lines.coalesce(1))
    assert baseline == pytest.approx(retailer_count, rel=0.05)
    assert estimate_reach(lines.union(lines).repartition(5)) == baseline


def assert_quantiles_within_tolerance(row, durations):
    assert row.visits == len(durations)
    for percentile in (50, 90, 99):
        estimate = row[f"p{percentile}_seconds"]
        ranks = [n for n, value in enumerate(sorted(durations), 1) if value == estimate]
        rank_error = min(
            abs(rank - percentile / 100 * len(durations)) for rank in ranks
        )
        assert rank_error <= 0.01 * len(durations) + 1


def test_visit_quantiles_on_edge_case_data(spark, tangled_dir):
    visits_sql = """
        SELECT DISTINCT instance, sales_center_id, date_trunc('month', doc_date)::DATE, header_id,
            (epoch_us(end_time) - epoch_us(start_time)) // 1000000
        FROM doc_headers WHERE doc_type = 'VISIT' AND end_time >= start_time
            AND sales_center_id IS NOT NULL AND doc_date IS NOT NULL"""
    durations_by_group = {}
    for *group_key, _, seconds in query_duckdb_multiset(tangled_dir, visits_sql):
        durations_by_group.setdefault(tuple(group_key), []).append(seconds)
    actual = queries.approx_visit_duration(spark, tangled_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(durations_by_group)
    for row in actual:
        assert_quantiles_within_tolerance(row, durations_by_group[row[:3]])


def test_visit_quantiles_on_large_group(extracts):
    rng = random.Random(2)
    start = at("2024-03-31 01:50")
    durations = [int(rng.expovariate(1 / 900)) for _ in range(30_000)]
    visit = {
        "doc_type": "VISIT",
        "sales_center_id": 1,
        "doc_date": start,
        "start_time": start,
    }
    headers = [
        {**visit, "header_id": n, "end_time": start + timedelta(seconds=duration + 0.9)}
        for n, duration in enumerate(durations)
    ]
    assert_quantiles_within_tolerance(
        estimate_visit_durations(extracts(doc_headers=headers)).first(), durations
    )


@pytest.fixture(scope="module")
def scored(spark, sample_dir):
    return queries.delivery_shortage_risk(spark, sample_dir)


def test_risk_meets_auc_and_calibration_thresholds_on_holdout_week(scored, sample_dir):
    lines = scored.toPandas()
    n_pos = lines.was_short.sum()
    n_neg = (~lines.was_short).sum()
    u_statistic = lines.risk.rank()[lines.was_short].sum() - n_pos * (n_pos + 1) / 2
    assert u_statistic / (n_pos * n_neg) >= 0.65
    assert lines.risk.mean() == pytest.approx(lines.was_short.mean(), abs=0.05)
    assert lines.risk.between(0, 1).all()
    holdout_sql = f"""
        SELECT DISTINCT instance, line_id, missing_qty > 0
        FROM doc_headers JOIN doc_lines USING (instance, header_id)
        WHERE doc_type = 'DELIVERY' AND doc_date >= '{LAST_WEEK}' AND ordered_qty > 0
            AND missing_qty IS NOT NULL"""
    assert bag(scored.drop("risk")) == query_duckdb_multiset(sample_dir, holdout_sql)


def test_holdout_labels_do_not_leak_into_risk_scores(spark, scored, sample_dir):
    src = Sources.from_folder(spark, sample_dir)
    flipped_df = src.doc_lines.join(scored, ["instance", "line_id"], "left").withColumn(
        "missing_qty", expr("coalesce(int(NOT was_short), missing_qty)")
    )
    rescored_df = score_lines(src.replacing(doc_lines=flipped_df), LAST_WEEK)
    assert bag(rescored_df.withColumn("was_short", ~col("was_short"))) == bag(scored)


@pytest.mark.parametrize("past_lines, risk", [(0, 0.5), (4, 0.1)])
def test_risk_is_constant_when_training_data_lacks_a_class(extracts, past_lines, risk):
    delivery = {"doc_type": "DELIVERY"}
    line = {"ordered_qty": Decimal(2), "missing_qty": Decimal(0)}
    src = extracts(
        doc_headers=[
            {**delivery, "header_id": 1, "doc_date": at("2024-07-01")},
            {**delivery, "header_id": 2, "doc_date": at("2024-07-11")},
        ],
        doc_lines=[
            {**line, "line_id": n, "header_id": 1 if n else 2}
            for n in range(past_lines + 1)
        ],
    )
    assert collect_sorted(score_lines(src, LAST_WEEK)) == [("National", 0, False, risk)]
