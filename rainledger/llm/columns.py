"""Column expressions shared by several operators. All of them run in the JVM."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, StructType

# Matches a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str) -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_all(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def group_key(*col_names: str) -> Column:
    """Encode the columns as a single null-safe string key for use in a plain equi-join."""
    return to_json(
        F.array(*(col(name).cast("string") for name in col_names)).cast("array<string>")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be evaluated per element."""
    return transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as its running sum.

    Appending to an array copies it, so this uses log n passes that each double the offset (Hillis-Steele scan).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: when(i < offset, x).otherwise(combine(acc[i - offset], x))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 0.5).cast("int")), array, scan_step
        )

    return let(values, scan)


def literal_struct_array(rows: Iterable[Sequence], schema: str) -> Column:
    """Build a literal array of structs from a small set of parameter rows."""
    struct = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct.names, row, strict=True)) for row in rows])
    return from_json(lit(rows_json), ArrayType(struct))


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from a small set of parameter rows, embedded as a literal in the query plan."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_struct_array(rows, schema))
    )
