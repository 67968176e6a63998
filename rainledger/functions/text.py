"""Lenient parsing of fixed-width text. Blank or invalid input yields null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_like,
    substring,
    trim,
    when,
)

# All Unicode whitespace characters, with the ASCII space first. The highest code point is U+3000.
WHITE_SPACE = " " + "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c != " "
)

# Spark's casts also accept "12f", "nan" or "0x1A", so validate the format before casting.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def cut(line: Column | str, start: int, end: int) -> Column:
    """Return the substring from ``start`` to ``end`` (1-based, inclusive)."""
    return substring(line, start, end - start + 1)


def strip_whitespace(text: Column | str) -> Column:
    # Trimming ASCII spaces first is much faster than checking each padding character against the full set.
    return btrim(trim(text), lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    text = col(text) if isinstance(text, str) else text
    # Fast path: nearly every line starts with a visible character, so a one-byte comparison short-circuits.
    return ~text.between("!", "~") & (strip_whitespace(text) == "")


def clean_string(text: Column | str) -> Column:
    return nullif(strip_whitespace(text), lit(""))


def clean_double(text: Column | str) -> Column:
    """Parse a finite, optionally signed number in decimal or scientific notation."""
    number = regexp_extract(strip_whitespace(text), _DECIMAL_PATTERN, 0).try_cast(
        "double"
    )
    return when(F.abs(number) < float("inf"), number)


def clean_int(text: Column | str) -> Column:
    """Parse an optionally signed 32-bit integer."""
    return regexp_extract(strip_whitespace(text), _INTEGER_PATTERN, 0).try_cast("int")


def parse_compact_date(text: Column | str, skipped: int = 0) -> Column:
    """Parse a valid ``YYYYMMDD`` date in year 1 or later.

    ``skipped`` is the number of characters to ignore between the month and the day.
    """
    pattern = rf"(?s)^(?!0000)[0-9]{{6}}.{{{skipped}}}[0-9]{{2}}\z"
    parts = cut(text, 1, 4), cut(text, 5, 6), cut(text, 7 + skipped, 8 + skipped)
    return when(
        regexp_like(text, lit(pattern)), concat_ws("-", *parts).try_cast("date")
    )


def clean_date(text: Column | str) -> Column:
    return parse_compact_date(strip_whitespace(text))


CLEANERS = {
    "string": clean_string,
    "double": clean_double,
    "int": clean_int,
    "date": clean_date,
}
