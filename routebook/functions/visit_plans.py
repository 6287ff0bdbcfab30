"""Column expressions for parsing visit plans such as ``wk1,wk3;MON,THU``.

Plans are free text. Tokens are matched as case-sensitive substrings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, expr, floor, least, lit, weekday

# Plan tokens for the weekdays and the weeks of a month.
WEEKDAYS = {
    "monday": "MON",
    "tuesday": "TUE",
    "wednesday": "WED",
    "thursday": "THU",
    "friday": "FRI",
    "saturday": "SAT",
    "sunday": "SUN",
}
WEEKS = ("wk1", "wk2", "wk3", "wk4")

# A slot is a (week, weekday) pair, indexed from 0 (Monday of wk1) to 27 (Sunday of wk4).
NUM_SLOTS = len(WEEKS) * len(WEEKDAYS)


def _contains_flag(plan_column: str, token: str) -> Column:
    return expr(f"if(contains({plan_column}, '{token}'), 1, 0)")


def plan_flags(plan_column: str) -> list[Column]:
    """Return a 0/1 flag column for each weekday and week; all flags are 0 for a null plan."""
    tokens = {**WEEKDAYS, **{week: week for week in WEEKS}}
    return [
        _contains_flag(plan_column, token).alias(name) for name, token in tokens.items()
    ]


def planned_slot_mask(plan_column: str) -> Column:
    """Return a bitmask with one bit set for each slot in the plan."""
    day_mask = sum(
        _contains_flag(plan_column, day) * (1 << i)
        for i, day in enumerate(WEEKDAYS.values())
    )
    week_mask = sum(
        _contains_flag(plan_column, week) * (1 << i * len(WEEKDAYS))
        for i, week in enumerate(WEEKS)
    )
    return day_mask * week_mask


def date_to_slot(date_column: str) -> Column:
    """Return the slot index of a date; days after the 28th map to wk4."""
    week_index = least(floor((dayofmonth(date_column) - 1) / 7), lit(len(WEEKS) - 1))
    return (week_index * len(WEEKDAYS) + weekday(date_column)).cast("int")
