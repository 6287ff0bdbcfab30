"""Overwrite tables, either warning about or dropping rows that fail data quality rules."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr, lit

from routebook.operators.expectations import (
    RuleCount,
    Rules,
    RuleObserver,
    failed_rules,
)
from routebook.reports import create_report_df
from routebook.sinks import Schema, Warehouse

log = logging.getLogger(__name__)

RULE_COUNTS_TABLE = "rule_counts"


def publish(
    target: Warehouse | Schema, name: str, rows: DataFrame, rules: Rules
) -> list[RuleCount]:
    """Overwrite a table with all ``rows`` and log a warning for each rule with failures."""
    observer = RuleObserver(name, rows, rules)
    target.overwrite(name, observer.rows)
    rule_counts = observer.counts()
    for rule_count in rule_counts:
        if rule_count.failed:
            log.warning("%s: %d rows fail %s", name, rule_count.failed, rule_count.rule)
    return rule_counts


def publish_valid_rows(
    warehouse: Warehouse, name: str, rows: DataFrame, rules: Rules
) -> list[RuleCount]:
    """Overwrite a table with the rows that pass every rule.

    All rows are also written to ``<name>_verdicts``, with ``kept`` and ``failed_rules`` columns.
    """
    flagged_df = rows.withColumn("failed_rules", failed_rules(rules))
    flagged_df = flagged_df.select(
        *rows.columns, expr("failed_rules = '' AS kept"), "failed_rules"
    )
    rule_counts = publish(warehouse, f"{name}_verdicts", flagged_df, rules)
    valid_df = warehouse.read(f"{name}_verdicts").filter("kept").select(*rows.columns)
    warehouse.table(name).overwrite(valid_df)
    return rule_counts


def record_rule_counts(
    warehouse: Warehouse, rule_counts: Sequence[RuleCount], run_day: date
) -> None:
    """Append to the rule counts table; ``checked_at`` distinguishes reruns of the same day."""
    if not rule_counts:
        return
    counts_df = create_report_df(warehouse.spark, rule_counts)
    timestamped_df = counts_df.withColumns(
        {"run_day": lit(run_day), "checked_at": current_timestamp()}
    )
    warehouse.table(RULE_COUNTS_TABLE).append(timestamped_df.coalesce(1))
