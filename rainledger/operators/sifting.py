"""Join a stored table with a batch of any size using a Bloom filter, without broadcasting either side.

Spark estimates a join side's size from its files, where a reading takes about two bytes, so it could
broadcast millions of rows. A plain shuffle join would move the whole table for the few rows that a batch
affects. Instead, the batch's keys are hashed into a single-hash Bloom filter of at most 8 MB. Stored rows
whose bit is unset cannot match and skip the shuffle; only the rest are joined. The join result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from rainledger.operators.skew import disable_broadcast

SIEVE_ROWS = 2**16
_WORDS_PER_ROW = 16


def _add_may_match_flag(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``may_match``. Only the first two keys are hashed, so all hours of a station-day share one bit."""
    cast_keys = (
        f"try_cast(`{name}` AS {rows.select(name).dtypes[0][1]})" for name in keys[:2]
    )
    hash_sql = f"xxhash64({', '.join(cast_keys)}) AS sieve_hash"
    bit_position_exprs = (
        f"pmod(shiftright(sieve_hash, 32), {SIEVE_ROWS}) AS sieve_row",
        f"int(pmod(shiftright(sieve_hash, 6), {_WORDS_PER_ROW})) AS sieve_word",
        "shiftleft(1L, int(sieve_hash & 63)) AS sieve_bit",
    )
    words_sql = ", ".join(
        f"bit_or(if(sieve_word = {word}, sieve_bit, 0L))"
        for word in range(_WORDS_PER_ROW)
    )
    bloom_filter_df = (
        batch.selectExpr(hash_sql)
        .selectExpr(*bit_position_exprs)
        .groupBy("sieve_row")
        .agg(expr(f"array({words_sql}) AS sieve"))
    )
    return (
        rows.selectExpr("*", hash_sql)
        .selectExpr("*", *bit_position_exprs)
        .join(broadcast(bloom_filter_df), "sieve_row", "left")
        .select(
            *rows.columns,
            expr("coalesce(sieve[sieve_word], 0L) & sieve_bit <> 0 AS may_match"),
        )
    )


def prefilter_by_keys(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to keys in ``batch`` without shuffling them. The result may include false positives."""
    return _add_may_match_flag(rows, batch, keys).filter("may_match").drop("may_match")


def prefilter_by_keys_or_condition(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return the rows that pass :func:`prefilter_by_keys` or satisfy ``condition``, in a single scan."""
    return (
        _add_may_match_flag(rows, batch, keys)
        .filter(col("may_match") | condition)
        .drop("may_match")
    )


def prefiltered_join(
    rows: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "left_semi", "left_anti"],
) -> DataFrame:
    """Compute ``rows.join(batch, keys, how)``. Both inputs may be evaluated twice and should be cheap to read."""
    flagged_df = _add_may_match_flag(rows, batch, keys)
    joined_df = flagged_df.filter("may_match").join(
        disable_broadcast(batch), list(keys), how
    )
    if how != "left_semi":
        joined_df = joined_df.unionByName(
            flagged_df.filter("NOT may_match"), allowMissingColumns=True
        )
    return joined_df.drop("may_match")
