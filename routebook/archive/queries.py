"""Trial runs of the archive; see ``routebook.trial``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routebook.archive.histories import (
    EMPLOYEE_VOUCHER,
    HISTORIES,
    archive_all,
    read_rejected_rows,
)
from routebook.parallel import run_in_parallel
from routebook.reports import create_report_df
from routebook.trial import TRIAL_RUN, earlier_run_dates, open_trial


def voucher_history_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the employee voucher history after three daily runs and a rerun of the last."""
    src, warehouse = open_trial(spark, source_dir)
    for run in (earlier_run_dates(2), earlier_run_dates(1), TRIAL_RUN):
        EMPLOYEE_VOUCHER.current.publish(src.as_of(run.cutoff), warehouse, run)
        EMPLOYEE_VOUCHER.archive(warehouse, run.business_day)
    EMPLOYEE_VOUCHER.archive(warehouse, TRIAL_RUN.business_day)
    return (
        EMPLOYEE_VOUCHER.table(warehouse)
        .read()
        .select(
            "store_day",
            "instance",
            "legal_entity_code",
            "center_code",
            "person_code",
            "doc_date",
            "reference_no",
            "type_code",
            "amount",
            "paid_amount",
            "creator_code",
            "status",
        )
    )


def archive_run_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report status, row counts and duration per history table for a rerun of one snapshot date."""
    src, warehouse = open_trial(spark, source_dir)
    run_in_parallel(
        spark,
        [partial(h.current.publish, src, warehouse, TRIAL_RUN) for h in HISTORIES],
    )
    archive_all(warehouse, TRIAL_RUN.business_day)
    return create_report_df(spark, archive_all(warehouse, TRIAL_RUN.business_day))


def history_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rejected history rows after two daily runs and a rerun of the second."""
    src, warehouse = open_trial(spark, source_dir)
    for run in (earlier_run_dates(1), TRIAL_RUN):
        run_in_parallel(
            spark, [partial(h.current.publish, src, warehouse, run) for h in HISTORIES]
        )
        archive_all(warehouse, run.business_day)
    archive_all(warehouse, TRIAL_RUN.business_day)
    return read_rejected_rows(warehouse)
