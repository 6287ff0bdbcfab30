"""Exact decimal arithmetic for quantities, packs and monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod, when

QUANTITY_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"

# Units of measure that are pivoted into columns. Names match the unit list, ignoring case.
UNIT_COLUMNS = ("tray", "bag", "piece")


def match_unit_column(column: str) -> Column:
    """Return the ``UNIT_COLUMNS`` entry that matches a unit name case-insensitively, or null.

    Uses a regex to avoid ``lower``, whose first call takes several seconds on each executor.
    """
    return coalesce(
        *(when(col(column).rlike(rf"(?i)\A{u}\z"), u) for u in UNIT_COLUMNS)
    )


def truncate_toward_zero(value: Column | str) -> Column:
    """Truncate the value toward zero, returning a bigint."""
    return (col(value) if isinstance(value, str) else value).cast("bigint")


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over rows matching the optional ``condition``, defaulting to 0."""
    value = col(value) if isinstance(value, str) else value
    filtered_value = value if condition is None else when(condition, value)
    return coalesce(F.sum(filtered_value), lit(0)).cast(TOTAL_TYPE)


def in_packs(quantity: str, pack_size: str) -> Column:
    """Convert a quantity to fractional packs, returning 0 if either input is null or zero."""
    return coalesce(try_divide(quantity, pack_size), lit(0)).cast(QUANTITY_TYPE)


def loose_pieces(quantity: str, pack_size: str) -> Column:
    """Return the remainder after whole packs, with the sign of ``quantity``.

    Returns 0 if either input is null or zero.
    """
    return coalesce(try_mod(quantity, pack_size), lit(0)).cast(QUANTITY_TYPE)


def exact_value(pieces: Column, price: Column) -> Column:
    """Compute ``pieces * price``, preserving all eight decimal places.

    A direct product exceeds the maximum precision of 38, so Spark would round it to six places,
    and rounding again to cents can be off by one cent. Multiplying the integer and fractional
    parts separately stays within the limit.
    """
    integer_part = truncate_toward_zero(pieces).cast("decimal(19,0)")
    fractional_part = (pieces - integer_part).cast("decimal(4,4)")
    return (integer_part * price).cast("decimal(32,4)") + fractional_part * price
