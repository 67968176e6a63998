"""Quality flag constants and predicates. Flags are matched exactly, and a null flag never matches.

Predicates never evaluate to null, so they are safe to negate. They use only simple comparisons,
so they can be pushed down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Sentinel value for an unknown amount.
UNKNOWN_AMOUNT = 99999

# Hourly flag1: an accumulation starts, ends, or continues from the previous month.
ACCUMULATION_START = "a"
ACCUMULATION_END = "A"
ACCUMULATION_CONTINUED = ","
# Hourly flag1: a missing or a deleted span starts or ends.
OUTAGE_START_FLAGS = ("[", "{")
OUTAGE_END_FLAGS = ("]", "}")
# Hourly flag2: the reading is unusable. Only uppercase "Q" also invalidates an accumulation.
UNUSABLE_FLAGS = ("Q", "q")
INVALID_ACCUMULATION_FLAG = "Q"
# Daily flag1: the day has an error. The repair step always writes "P".
DAILY_ERROR_FLAGS = ("I", "P")
REPAIRED_FLAG = "P"

ACCUMULATION_FLAGS = (ACCUMULATION_START, ACCUMULATION_END)
SPAN_START_FLAGS = (ACCUMULATION_START, *OUTAGE_START_FLAGS)
SPAN_END_FLAGS = (ACCUMULATION_END, *OUTAGE_END_FLAGS)
SPAN_FLAGS = (*SPAN_START_FLAGS, *SPAN_END_FLAGS, ACCUMULATION_CONTINUED)


def flag_in(column: str, values: tuple[str, ...]) -> Column:
    values_sql = ", ".join(f"'{value}'" for value in values)
    return expr(f"{column} IS NOT NULL AND {column} IN ({values_sql})")


def is_error_hour() -> Column:
    """True if the hour starts or ends an outage or is unusable, so its day should have an error flag."""
    return flag_in("flag1", OUTAGE_START_FLAGS + OUTAGE_END_FLAGS) | flag_in(
        "flag2", UNUSABLE_FLAGS
    )


def is_flagged_hour() -> Column:
    """True if the flags indicate that the amount is not a usable single-hour measurement."""
    return flag_in("flag1", SPAN_FLAGS) | flag_in("flag2", UNUSABLE_FLAGS)


def is_error_day() -> Column:
    return flag_in("flag1", DAILY_ERROR_FLAGS)


def has_valid_amount(min_amount: int = 0) -> Column:
    """True if the amount is non-null, at least ``min_amount`` and below the ``UNKNOWN_AMOUNT`` sentinel."""
    return expr(
        f"amount IS NOT NULL AND amount >= {min_amount} AND amount < {UNKNOWN_AMOUNT}"
    )


def is_wet_hour() -> Column:
    return has_valid_amount(1) & ~is_flagged_hour()


def is_wet_day(min_amount: int = 1) -> Column:
    return has_valid_amount(min_amount) & ~is_error_day()
