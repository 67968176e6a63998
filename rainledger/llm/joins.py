"""Join helpers that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from rainledger.operators.skew import broadcast_if_small, salted_join
from rainledger.scratch import materialize

# Broadcast threshold: at up to 1 KB per row, the broadcast is at most 100 MB.
LOOKUP_ROWS = 100_000


def join_lookup_table(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a materialized lookup table: broadcast it if it has at most ``LOOKUP_ROWS`` rows, else salt the join."""
    if lookup_df.count() <= LOOKUP_ROWS:
        return rows.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(rows, lookup_df, join_keys, salt_cols, how)


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Return the composite key ``doc_id``, ``text_hash``, which distinguishes documents with null or duplicate ids."""
    return [col(id_col).alias("doc_id"), xxhash64(text_col).alias("text_hash")]


def document_join_condition(
    docs: DataFrame, keyed_df: DataFrame, id_col: str, text_col: str
) -> Column:
    """Build the condition for joining ``docs`` to a DataFrame that has the :func:`document_key` columns."""
    same_id = docs[id_col].eqNullSafe(keyed_df["doc_id"])
    return same_id & (xxhash64(docs[text_col]) == keyed_df["text_hash"])


def drop_documents(
    docs: DataFrame, excluded_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Remove the documents whose key is in ``excluded_df``, keeping all columns of ``docs``."""
    keys_df = materialize(excluded_df.select("doc_id", "text_hash").distinct())
    return docs.join(
        broadcast_if_small(keys_df),
        document_join_condition(docs, keys_df, id_col, text_col),
        "left_anti",
    )
