"""Named data-quality rules. A row passes a rule only if its condition is true; null fails."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import concat_ws, count, count_if, expr, when

# Rule name -> SQL condition.
Rules = Mapping[str, str]

ACTIVE_ONLY_RULES = {"active_records_only": "active"}


class RuleCount(NamedTuple):
    dataset: str
    rule: str
    passed: int
    failed: int


def not_null(*columns: str) -> dict[str, str]:
    """Build a not-null rule named ``valid_<column>`` for each column."""
    return {f"valid_{column}": f"{column} IS NOT NULL" for column in columns}


def failed_rules(rules: Rules) -> Column:
    """Return the comma-separated names of the rules a row fails, in rule order; empty if none."""
    failures = (
        when(expr(f"({rule}) IS NOT TRUE"), name) for name, rule in rules.items()
    )
    return concat_ws(",", *failures)


class RuleObserver:
    """Collects pass/fail counts per rule while ``self.rows`` is written, avoiding a second scan."""

    def __init__(self, dataset: str, df: DataFrame, rules: Rules) -> None:
        self._dataset = dataset
        self._rules = rules
        self._seen = Observation()
        pass_counts = (count_if(expr(rule)).alias(name) for name, rule in rules.items())
        self.rows = df.observe(self._seen, count("*").alias("_rows"), *pass_counts)

    def counts(self) -> list[RuleCount]:
        """Return pass/fail counts per rule. Call only after ``self.rows`` has been written."""
        metrics = self._seen.get
        return [
            RuleCount(
                self._dataset, name, metrics[name], metrics["_rows"] - metrics[name]
            )
            for name in self._rules
        ]
