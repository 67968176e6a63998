"""Collocation extraction: find phrases that occur far more often than the counts of their parts predict.

1. Each task sorts the n-grams of a text shard and builds count transducers from them.
2. The transducers are shuffled by prefix range and merged by union, which sums their weights. Range
   boundaries can fall at any depth, so phrases starting with a very common word are spread over many
   tasks. With many ranges the shuffle runs in several stages, to avoid splitting shards into tiny fragments.
3. Composing a frequent phrase with the transducer gives the counts of all its prefixes. Doing the
   same in reverse gives those of its suffixes. Neither is ever a join key, so there are no hot keys.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, coalesce, col, expr, lit

from rainledger.llm.columns import find_all, lower_ascii, text_or_empty
from rainledger.llm.kernels import ngrams
from rainledger.llm.ordering import add_row_numbers
from rainledger.llm.tasks import run_kernel
from rainledger.numbering import numbered
from rainledger.scratch import materialize

UNKNOWN_LANGUAGE = "und"

# Target maximum size of a range: the n-grams of this much text, or this many frequent phrases.
TEXT_BYTES_PER_RANGE = 2**22
PHRASES_PER_RANGE = 2**16

# Range bounds are sampled. They are sent to every task, so beyond MAX_RANGES the ranges grow instead.
SAMPLES_PER_RANGE = 256
MAX_RANGES = 2**20

# Maximum fragments per transducer in one shuffle stage. Each fragment has a fixed overhead, regardless of size.
FAN_OUT = 2**10


def count_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the exact ``count`` of each n-gram (``words``) that occurs at least ``min_count`` times in a ``lang``.

    Text is ASCII-lowercased, split into segments at line breaks and ``.,;:!?``, and tokenized on spaces
    and tabs. Occurrences may overlap but never cross a segment boundary. The row with empty ``words``
    holds the total word count of its language.

    Null text is treated as empty and a null language as 'und'. Texts and words are never truncated.
    Duplicate rows are each counted, other columns are ignored, and empty input returns no rows.
    """
    if min_count < 1 or not 1 <= max_words < 255:
        raise ValueError(
            "min_count must be at least 1, and max_words between 1 and 254."
        )
    lang = coalesce(col(lang_col).cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), text_or_empty(text_col).alias("text"))
    ranges = _compute_prefix_ranges(_sample_phrases(texts, max_words), max_words + 1)
    shuffled = _shuffle_transducers_by_range(texts, ranges)
    schema = "count bigint, path array<binary>"
    return (
        run_kernel(
            shuffled, ngrams.unite_ranges, schema, ranges=ranges, min_count=min_count
        )
        .groupBy(col("path").cast("array<string>").alias("path"))
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
        .selectExpr("path[0] AS lang", f"slice(path, 2, {max_words}) AS words", "count")
    )


def score_phrases(
    counts: DataFrame, max_words: int = 5, absorbed_percent: int = 100
) -> DataFrame:
    """Score each multi-word phrase from :func:`count_phrases` by its lowest-scoring split point.

    Given the phrase count ``a``, the prefix and suffix counts ``l`` and ``r`` at split point ``cut``, and ``n``
    words in the language, ``score`` is floor(1000 * a * n / (l * r)) in exact arithmetic. Ties go to the
    earliest split. A phrase is dropped if a longer one containing it has at least ``absorbed_percent`` of its count.
    """
    directions_sql = "stack(2, '>', words, '<', reverse(words)) AS (direction, words)"
    paths = (
        materialize(counts)
        .selectExpr("lang", "count", directions_sql)
        .selectExpr(
            "count",
            "CAST(array_prepend(words, direction || lang) AS array<binary>) AS path",
        )
    )
    paths_per_range = min(
        PHRASES_PER_RANGE, paths.count() // _get_shuffle_partitions(paths)
    )
    ranges = _compute_prefix_ranges(
        paths.sample(
            SAMPLES_PER_RANGE / max(paths_per_range, SAMPLES_PER_RANGE), seed=0
        ),
        max_words + 1,
    )
    routed = run_kernel(
        paths,
        ngrams.route_prefixes,
        "range int, count bigint, path array<binary>",
        ranges=ranges,
    )
    shuffled = routed.repartitionById(len(ranges), "range").sortWithinPartitions(
        "range", "path"
    )
    schema = "longer bigint, path array<binary>, prefixes array<bigint>"
    min_split_sql = """array_min(transform(sequence(1, size(firsts) - 2), k -> struct(
        1000 * CAST(a AS decimal(19)) * n DIV (CAST(firsts[k] AS decimal(19)) * rests[k]) AS score,
        bigint(k) AS cut, firsts[k] AS l, rests[k] AS r)))"""
    return (
        run_kernel(shuffled, ngrams.count_prefixes, schema, width=max_words + 1)
        .filter("size(path) > 2")
        .withColumn("path", col("path").cast("array<string>"))
        .selectExpr(
            "*",
            "startswith(path[0], '>') AS forwards",
            f"slice(path, 2, {max_words}) AS words",
        )
        .groupBy(
            expr("substring(path[0], 2) AS lang"),
            expr("array_join(IF(forwards, words, reverse(words)), ' ') AS phrase"),
        )
        .agg(
            expr("max(prefixes) FILTER (WHERE forwards) AS firsts"),
            expr("reverse(max(prefixes) FILTER (WHERE NOT forwards)) AS rests"),
            F.max("longer").alias("longer"),
        )
        .selectExpr("*", "rests[0] AS a", "firsts[0] AS n")
        .filter(f"100 * longer < {absorbed_percent} * a")
        .withColumn("weakest", expr(min_split_sql))
        .select(
            "lang",
            "phrase",
            "a",
            "weakest.l",
            "weakest.r",
            "n",
            "weakest.score",
            "weakest.cut",
        )
    )


def top_collocations(
    docs: DataFrame,
    top: int = 2000,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_percent: int = 100,
    **columns,
) -> DataFrame:
    """Return the ``top`` phrases per language from :func:`score_phrases`, with a 1-based ``rank``.

    Score ties are broken by higher frequency, then by UTF-8 byte order. Nulls, duplicates and other
    edge cases are handled as in :func:`count_phrases`.
    """
    scored = score_phrases(
        count_phrases(docs, min_count, max_words, **columns),
        max_words,
        absorbed_percent,
    )
    with_sort_key = materialize(scored).withColumn(
        "order", expr("struct(-score, -a, phrase)")
    )
    top_phrases = add_row_numbers(with_sort_key, "lang", ["order"], "ahead").filter(
        col("ahead") < top
    )
    return top_phrases.selectExpr("lang", "ahead + 1 AS rank", *scored.columns[1:])


def _shuffle_transducers_by_range(
    texts: DataFrame, ranges: ngrams.PrefixRanges
) -> DataFrame:
    """Shuffle transducers to their range's partition in stages, using smaller bundles of ranges at each stage.

    Each bundle is hash-distributed over the partitions of all its ranges, so the load per task is similar in every stage.
    """
    num_stages = max(math.ceil(math.log(len(ranges), FAN_OUT)), 1)
    rows = texts
    fan_out = math.ceil(len(ranges) ** (1 / num_stages))
    for span in (fan_out**stages_left for stages_left in reversed(range(num_stages))):
        kernel = ngrams.count_shards if rows is texts else ngrams.narrow_bundles
        partition_id = expr(
            f"int(range + pmod(xxhash64(transducer), least({span}, {len(ranges)} - range)))"
        )
        fragments = run_kernel(
            rows, kernel, "range int, transducer binary", ranges=ranges, span=span
        )
        rows = fragments.repartitionById(
            len(ranges), partition_id
        ).sortWithinPartitions("range")
    return rows


def _sample_phrases(texts: DataFrame, max_words: int) -> DataFrame:
    """Sample phrases at evenly spaced byte offsets. The sample only balances the ranges and does not affect counts."""
    stride = max(TEXT_BYTES_PER_RANGE // SAMPLES_PER_RANGE, 1)
    snippets_sql = f"transform(sequence(first, length(content), {stride}), at -> substring(content, at, {40 * max_words}))"
    words = find_all(
        lower_ascii(expr("make_valid_utf8(string(snippet))")),
        f"[^{ngrams.BREAKS}{ngrams.SPACES}]+",
    )
    return (
        texts.selectExpr(
            "lang", "binary(text) AS content", f"int(rand(0) * {stride}) + 1 AS first"
        )
        .filter("first <= length(content)")
        .selectExpr("lang", f"explode({snippets_sql}) AS snippet")
        .select(
            array_prepend(F.slice(words, 2, max_words), col("lang"))
            .cast("array<binary>")
            .alias("path")
        )
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_prefix_ranges(samples: DataFrame, width: int) -> ngrams.PrefixRanges:
    """Compute ranges with equal numbers of sampled paths, aiming for at least one range per shuffle partition."""
    samples = materialize(samples.select("path"))
    num_samples = samples.count()
    step = max(
        min(SAMPLES_PER_RANGE, num_samples // _get_shuffle_partitions(samples)),
        num_samples // MAX_RANGES + 1,
    )
    bounds = (
        numbered(samples, ["path"], "nth").filter(col("nth") % step == 0).collect()
        if num_samples
        else []
    )
    return ngrams.PrefixRanges((row.path for row in bounds), width)
