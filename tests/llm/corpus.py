"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rainledger.sources.tables import create_literal_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "É é\u00a0x \U0001f327\x0bnul\x00byte\x1c\u2003",
    "a b\n\na b\n \n ",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row group tie salt place range size key node label words lines kept slot start digest".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words grouped into sentences and lines."""
    rng = random.Random(seed)
    parts = []
    is_sentence_start = True
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = separator.startswith(".")
    return "".join(parts).strip()


def edited(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    return create_literal_df(spark, rows, schema).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows, with optional language and source."""
    return table(spark, [(*row, "en", "web")[:4] for row in rows], DOCUMENTS_SCHEMA)


def sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
