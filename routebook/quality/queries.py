"""Trial runs of the data quality checks on raw extracts; see ``routebook.trial``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routebook.quality import ambiguities, losses, source_checks
from routebook.quality.publishing import RULE_COUNTS_TABLE
from routebook.trial import TRIAL_RUN, open_trial, trial_sources


def expectation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pass and fail counts per rule for retailers, SKUs, visit plans and tray vouchers."""
    src, warehouse = open_trial(spark, source_dir)
    source_checks.check_extracts(src, warehouse, TRIAL_RUN)
    return warehouse.read(RULE_COUNTS_TABLE).select(
        "dataset", "rule", "passed", "failed"
    )


def expectation_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each visit plan was published and which rules it failed."""
    src, warehouse = open_trial(spark, source_dir)
    source_checks.publish_usable_visit_plans(src, warehouse, TRIAL_RUN)
    validation_df = warehouse.read(f"{source_checks.USABLE_VISIT_PLANS_TABLE}_verdicts")
    return validation_df.select("instance", "mapping_id", "kept", "failed_rules")


def late_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the business dates with documents that arrived after the daily load."""
    return losses.late_documents(trial_sources(spark, source_dir))


def ambiguous_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate codes, tray sizes and open prices among active rows."""
    return ambiguities.ambiguous_keys(trial_sources(spark, source_dir))


def link_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null, dangling and inactive references per foreign key column."""
    return losses.link_health(trial_sources(spark, source_dir))
