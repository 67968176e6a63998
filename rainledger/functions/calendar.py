"""Calendar arithmetic in station-local time. All expressions are independent of time zone.

A *clock hour* is the number of hours since 1970-01-01, so hour 2400 of one day and hour 100 of
the next differ by one. A *month number* is a similar consecutive index for ``YYYY-MM`` periods.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, expr, last_day

# The ordinal of 1970-01-01 when 0001-01-01 is day 1.
EPOCH_ORDINAL = 719163

# Valid read_hour values, each marking the end of an hour.
READING_HOURS = tuple(range(100, 2401, 100))


def to_clock_hour(date: str = "read_date", hour: str = "read_hour") -> Column:
    return expr(f"unix_date({date}) * 24 + int({hour} div 100) - 1")


def clock_to_date(clock: str) -> Column:
    return expr(f"date_from_unix_date(int(floor(({clock}) / 24)))")


def clock_to_hour(clock: str) -> Column:
    return expr(f"int(pmod({clock}, 24) + 1) * 100")


def clock_to_date_and_hour(clock: str, prefix: str) -> list[Column]:
    """Split a clock hour into ``<prefix>_date`` and ``<prefix>_hour`` columns."""
    return [
        clock_to_date(clock).alias(f"{prefix}_date"),
        clock_to_hour(clock).alias(f"{prefix}_hour"),
    ]


def day_ordinal(date: str) -> Column:
    return expr(f"unix_date({date}) + {EPOCH_ORDINAL}")


def date_to_period(date: str) -> Column:
    return expr(f"substring(string({date}), 1, 7)")


def period_to_year(period: str = "period") -> Column:
    return expr(f"int(substring({period}, 1, 4))")


def period_to_month(period: str = "period") -> Column:
    return expr(f"int(substring({period}, 6, 2))")


def period_start_date(period: str = "period") -> Column:
    return expr(f"date(concat({period}, '-01'))")


def days_in_period(period: str = "period") -> Column:
    return dayofmonth(last_day(period_start_date(period)))


def period_to_month_number(period: str = "period") -> Column:
    return expr(
        f"int(substring({period}, 1, 4)) * 12 + int(substring({period}, 6, 2)) - 1"
    )


def month_number_to_period(month_number: str) -> Column:
    return expr(
        f"concat(lpad({month_number} div 12, 4, '0'), '-', lpad({month_number} % 12 + 1, 2, '0'))"
    )


def date_to_season(date: str = "read_date") -> Column:
    return expr(f"elt(int(month({date}) % 12 div 3) + 1, 'DJF', 'MAM', 'JJA', 'SON')")


def day_bitmask(date: str = "read_date") -> Column:
    """Encode the day of the month as one bit, so ``bit_or`` can aggregate a month's days into a bitmask."""
    return expr(f"shiftleft(1L, dayofmonth({date}))")
