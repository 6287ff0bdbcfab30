"""Trial runs of the facts: each runs a few loads of one table and returns the stored result.

The facts are documented where they are defined; see ``routebook.trial`` for the trial setup.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from routebook.analytics.selling import compute_brand_totals
from routebook.dates import ALL_DAYS, DayRange, RunDates
from routebook.facts import sales, settlements, stock, vans, visits, workforce
from routebook.facts.dataset import Fact
from routebook.masters.products import product_master
from routebook.parallel import run_in_parallel
from routebook.plans import run_facts
from routebook.sinks import OutsideSliceError
from routebook.trial import TRIAL_RUN, earlier_run_dates, open_trial

log = logging.getLogger(__name__)

_BACKFILL_THEN_DAILY_RUNS = (TRIAL_RUN.loading(ALL_DAYS), TRIAL_RUN)
_FIRST_THREE_RUNS = (
    earlier_run_dates(2).loading(DayRange(last=earlier_run_dates(2).business_day)),
    earlier_run_dates(1),
    TRIAL_RUN,
)
_FORTNIGHTLY_RUNS = (earlier_run_dates(28), earlier_run_dates(14), TRIAL_RUN)


def _load_and_read_fact(
    runs: tuple[RunDates, ...], fact: Fact, spark: SparkSession, source_dir: str
) -> DataFrame:
    src, warehouse = open_trial(spark, source_dir)
    for run in runs:
        fact.load(src, warehouse, run)
    return fact.read(warehouse)


def trip_settlement_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trip with its latest stock settlement and that settlement's latest cash settlement."""
    return _load_and_read_fact(
        _FORTNIGHTLY_RUNS, settlements.trip_settlement_upsert, spark, source_dir
    )


def trip_payment_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected and received cash per trip and payment type."""
    payments = _load_and_read_fact(
        _FORTNIGHTLY_RUNS, settlements.trip_payment_upsert, spark, source_dir
    )
    return payments.withColumnRenamed(settlements.VARIANCE_COLUMN, "variance")


def trip_settlement_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rolling 30-day copy of the merged trip settlements."""
    src, warehouse = open_trial(spark, source_dir)
    for run in (earlier_run_dates(14), TRIAL_RUN):
        settlements.trip_settlement_upsert.load(src, warehouse, run)
        settlements.trip_settlement_month.refresh(warehouse, run)
    return settlements.trip_settlement_month.read(warehouse)


def presale_order_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pre-sale order lines. An amended order keeps its number, so its lines are upserted."""
    return _load_and_read_fact(
        _FIRST_THREE_RUNS, sales.presale_order_upsert, spark, source_dir
    )


def retailer_credit_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest state of every credit invoice, as of the morning after the business day."""
    runs = (earlier_run_dates(1), TRIAL_RUN, TRIAL_RUN)
    return _load_and_read_fact(runs, sales.retailer_credit_snapshot, spark, source_dir)


def chain_store_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines of chain-store routes, with one quantity column per unit of measure."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, sales.chain_store_orders, spark, source_dir
    )


def delivery_shortages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered, delivered, missing and refused quantities per delivery line."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, sales.delivery_shortages, spark, source_dir
    )


def product_buying(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice lines with fresh and free quantities, by invoice creation date."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, sales.product_buying, spark, source_dir
    )


def van_stock_proposals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock requested by sellers, in pieces and valued at each base price of the product."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, vans.van_stock_proposals, spark, source_dir
    )


def van_unload_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock unloaded after each trip, split into fresh, cold, damaged and unsalable."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, vans.van_unload_by_reason, spark, source_dir
    )


def van_load_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted loads per product, with quantities summed into tray, bag and piece columns."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, vans.van_load_allocation, spark, source_dir
    )


def van_load_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load lines with their status, the seller and the seller's supervisors in that centre."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, vans.van_load_status, spark, source_dir
    )


def pending_van_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """All load lines of this year that are still pending, with their follow-up contacts."""
    return _load_and_read_fact((TRIAL_RUN,), vans.pending_van_loads, spark, source_dir)


def van_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantities that sellers rejected from accepted loads, by rejection date."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, vans.van_rejections, spark, source_dir
    )


def stock_freeze_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily snapshots of stock on hand in centres and on vans, as recorded at each stock freeze."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, stock.stock_freeze_snapshots, spark, source_dir
    )


def goods_receipt_trays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods received, with each of five quantities in trays and in loose pieces."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, stock.goods_receipt_trays, spark, source_dir
    )


def accepted_goods_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery notes from plants by acceptance date, with the user who created them."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, stock.accepted_goods_notes, spark, source_dir
    )


def stock_count_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock counts: system stock, counted stock and their variance in trays, pieces and value."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, stock.stock_count_variance, spark, source_dir
    )


def stock_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock transfers within a warehouse; a negative ``source_id`` denotes the salable area."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, stock.stock_transfers, spark, source_dir
    )


def center_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods returned by centres, with value and reason."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, stock.center_returns, spark, source_dir
    )


def purchase_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return lines for accounting: with warehouse, in whole units and rounded to cents."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, stock.purchase_returns, spark, source_dir
    )


def visit_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retailer visits with centre, route, times and position, once per seller of the route."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, visits.visit_details, spark, source_dir
    )


def survey_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shop survey answers with question text, retailer and surveying user."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, visits.survey_answers, spark, source_dir
    )


def service_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments for services collected on routes, with tax and commission."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, visits.service_payments, spark, source_dir
    )


def visits_without_day_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent route days with a visit but no trip that was closed on the day the visit ended."""
    return _load_and_read_fact(
        (TRIAL_RUN,), visits.visits_without_day_close, spark, source_dir
    )


def route_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Performance targets per route and indicator, under the centre that owns the route."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, workforce.route_targets, spark, source_dir
    )


def payroll_two_day_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per route and day for payroll; 'SUPLENCIA' marks a day driven by a substitute."""
    return _load_and_read_fact(
        _FIRST_THREE_RUNS, workforce.payroll_two_day_refresh, spark, source_dir
    )


def recent_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Device activity of the last seven days; the route is derived from the seller's code."""
    return _load_and_read_fact((TRIAL_RUN,), workforce.recent_logins, spark, source_dir)


def mobile_app_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The app versions with which each user downloaded their master data."""
    return _load_and_read_fact(
        _BACKFILL_THEN_DAILY_RUNS, workforce.mobile_app_versions, spark, source_dir
    )


def presale_orders_set_aside(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines quarantined for a null merge key, per run date, with the null columns listed."""
    src, warehouse = open_trial(spark, source_dir)
    fact = sales.presale_order_upsert
    for run in (*_FIRST_THREE_RUNS, TRIAL_RUN):
        fact.load(src, warehouse, run)
    return warehouse.read(f"{fact.name}_set_aside").selectExpr(
        "set_aside_on AS run_day",
        "instance",
        "line_id",
        "header_id",
        *fact.read(warehouse).drop("instance").columns,
        "null_columns",
    )


def facts_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, returns and receipts per centre, day and brand of the published product master."""
    src, warehouse = open_trial(spark, source_dir)
    product_master.publish(src, warehouse, TRIAL_RUN)
    src = src.with_masters(warehouse.read)

    def load_fact(fact: Fact, runs: tuple[RunDates, ...]) -> None:
        for run in runs:
            fact.load(src, warehouse, run)

    load_tasks = (
        partial(load_fact, sales.presale_order_upsert, _FIRST_THREE_RUNS),
        partial(load_fact, stock.center_returns, _BACKFILL_THEN_DAILY_RUNS),
        partial(load_fact, stock.goods_receipt_trays, _BACKFILL_THEN_DAILY_RUNS),
    )
    run_in_parallel(spark, load_tasks)
    return compute_brand_totals(warehouse)


def late_day_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visit fact after a backfill, a missed run, and a run that reloads late days.

    Each run sees only the data that arrived by its cutoff; the final table contains all of it.
    """
    src, warehouse = open_trial(spark, source_dir)
    fact = visits.visit_details
    for run in (_FIRST_THREE_RUNS[0], TRIAL_RUN):
        run_facts(
            src.as_of(run.cutoff), warehouse, run, only=[fact.name], reload_late=True
        )
    return fact.read(warehouse)


def day_slice_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily row counts and amounts in a register of all documents, after partition overwrites.

    The register is first written as of yesterday's run. Then the last two days are reloaded twice
    to pick up late-arriving rows, and the day before them is cleared. Finally, an attempt to
    overwrite one older day with two days of data is rejected.
    """
    src, warehouse = open_trial(spark, source_dir)
    table = warehouse.table("document_register", partition="business_date")

    def to_register_rows(headers: DataFrame) -> DataFrame:
        return headers.selectExpr(
            "instance",
            "header_id",
            "doc_type",
            "amount",
            "to_date(doc_date) AS business_date",
        )

    def get_rows_for_days(days: DayRange) -> DataFrame:
        return to_register_rows(src.doc_headers.filter(days.covers("doc_date")))

    table.overwrite(
        to_register_rows(src.as_of(earlier_run_dates(1).cutoff).doc_headers)
    )
    for _ in range(2):
        table.replace_days(
            get_rows_for_days(TRIAL_RUN.refresh_days), TRIAL_RUN.refresh_days
        )
    table.replace_days(
        to_register_rows(src.doc_headers).filter("false"),
        DayRange.of(TRIAL_RUN.days_ago(3)),
    )
    source_days = DayRange(TRIAL_RUN.days_ago(7), TRIAL_RUN.days_ago(6))
    try:
        table.replace_days(
            get_rows_for_days(source_days), DayRange.of(source_days.last)
        )
    except OutsideSliceError as error:
        log.warning("replacement refused: %s", error)

    return (
        table.read()
        .groupBy("instance", "doc_type", "business_date")
        .agg(count("*").alias("row_count"), F.sum("amount").alias("total_amount"))
    )
