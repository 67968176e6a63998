"""Filter overlap analysis: count the rows each filter removes at every step of every filter ordering."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    when,
)

from rainledger.llm.columns import (
    WORD_PATTERN,
    literal_struct_array,
    find_all,
    text_or_empty,
)
from rainledger.llm.kernels.subsets import subset_survivors
from rainledger.llm.tasks import run_kernel
from rainledger.operators.skew import with_group_summary
from rainledger.scratch import materialize

# With k filters the report has k * k! rows per group, which is 35,280 at this limit.
MAX_FILTERS = 7

TEXT_FILTERS = ("A", "B", "C", "D", "E")

_STEP_SCHEMA = "filter_order string, step int, filter string, earlier int, bit int"


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_key: Column,
    tracked_conditions: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return row counts per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``fail_conditions`` maps each filter name to the condition under which a row fails it.
    ``filter_order`` joins the names with ``separator``, and ``part`` is the value of ``group_key``.
    All counts are computed within the group:

    - ``kept``: rows remaining after the step;
    - ``removed``: rows removed by the step;
    - ``redundant``: rows that fail the step's ``filter`` but were removed earlier;
    - ``unique_fails``: rows that fail only that filter;
    - one column per name in ``tracked_conditions``: rows removed by the step that meet the condition;
    - ``shapley``: rows removed by the filter, summed over all orderings.

    The input is scanned once and pre-aggregated before the shuffle to one row per group and set of
    failed filters. These aggregates give the number of rows passing each subset of filters, from which
    every count is derived by subtraction.

    A null condition is treated as false, and a null group key as the empty string. Duplicate rows are
    counted separately, other columns are ignored, and empty input returns no rows.
    """
    filter_names, tracked_conditions = list(fail_conditions), dict(
        tracked_conditions or {}
    )
    if not 1 <= len(filter_names) <= MAX_FILTERS:
        raise ValueError(f"An audit of all orders takes 1 to {MAX_FILTERS} filters.")
    full_mask = 2 ** len(filter_names) - 1

    def removed_sql(prior_mask: str, metric_idx: int = 0) -> str:
        return f"survivors[{prior_mask}][{metric_idx}] - survivors[({prior_mask}) | bit][{metric_idx}]"

    # A filter is preceded by a given set of s others in s! * (k - 1 - s)! orderings.
    # Subsets that already contain the filter contribute zero.
    weights = [
        factorial(size) * factorial(len(filter_names) - 1 - size)
        for size in range(len(filter_names))
    ]
    shapley_sql = " + ".join(
        f"{weights[s.bit_count()]} * ({removed_sql(str(s))})" for s in range(full_mask)
    )
    return (
        _count_survivors(
            df,
            list(fail_conditions.values()),
            group_key,
            list(tracked_conditions.values()),
        )
        .select(
            "*",
            inline(
                literal_struct_array(
                    _iter_filter_steps(filter_names, separator), _STEP_SCHEMA
                )
            ),
        )
        .selectExpr(
            "part",
            "filter_order",
            "step",
            "survivors[earlier | bit][0] AS kept",
            f"{removed_sql('earlier')} AS removed",
            f"{removed_sql('0')} - ({removed_sql('earlier')}) AS redundant",
            f"{removed_sql(f'{full_mask} ^ bit')} AS unique_fails",
            *(
                f"{removed_sql('earlier', idx)} AS `{name}`"
                for idx, name in enumerate(tracked_conditions, start=1)
            ),
            f"{shapley_sql} AS shapley",
            "filter",
        )
    )


def evaluate_text_filters(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
) -> DataFrame:
    """Return each document's ``doc_id``, ``part`` and a failure flag for each of five common filters.

    - A: fewer than 50 words.
    - B: fewer than 65% of the words are distinct.
    - C: more than 5% of the characters are A to Z.
    - D: contains one of ``#$%&*|``.
    - E: exact duplicate of a document with a smaller id, in any ``part``.

    Null text is treated as empty, and text is never truncated. Duplicates that tie on the minimum id all
    pass E, as do rows with a null id. Digests are shuffled instead of the text, and hot keys are salted.
    """
    texts_df = docs.select(
        col(id_col).alias("doc_id"),
        col(part_col).alias("part"),
        text_or_empty(text_col).alias("text"),
    )
    flags_df = texts_df.withColumn("words", find_all("text", WORD_PATTERN)).selectExpr(
        "doc_id",
        "part",
        "size(words) < 50 AS A",
        "100L * size(array_distinct(words)) < 65L * size(words) AS B",
        "100L * regexp_count(text, '[A-Z]') > 5L * length(text) AS C",
        "text RLIKE '[#$%&*|]' AS D",
        "unhex(sha2(text, 256)) AS digest",
    )
    min_id_df = with_group_summary(
        materialize(flags_df),
        ["digest"],
        [F.min("doc_id").alias("first_id")],
        ["doc_id"],
    )
    return min_id_df.withColumn("E", expr("(doc_id > first_id) IS TRUE")).select(
        "doc_id", "part", *TEXT_FILTERS
    )


def audit_text_filters(
    docs: DataFrame, labels: DataFrame, **column_names: str
) -> DataFrame:
    """Run :func:`audit_filters` on :func:`evaluate_text_filters`, adding ``good_lost`` and ``toxic_lost``.

    ``labels`` has the columns ``doc_id``, ``quality`` and ``toxic``. A document is good if any of its
    label rows has ``quality = 1``, and toxic if any has ``toxic = 1``. Unlabelled documents are neither.
    """
    doc_labels_df = labels.groupBy("doc_id").agg(
        expr("any(quality = 1) AS good"), expr("any(toxic = 1) AS toxic")
    )
    return audit_filters(
        evaluate_text_filters(docs, **column_names).join(
            doc_labels_df, "doc_id", "left"
        ),
        {name: col(name) for name in TEXT_FILTERS},
        col("part"),
        {"good_lost": col("good"), "toxic_lost": col("toxic")},
    )


def _count_survivors(
    df: DataFrame,
    fail_conditions: Sequence[Column],
    group_key: Column,
    tracked_conditions: Sequence[Column],
) -> DataFrame:
    """Count the rows per group that pass each filter subset: the total, then one count per tracked condition."""
    fail_mask = sum(
        when(condition, 2**idx).otherwise(0)
        for idx, condition in enumerate(fail_conditions)
    )
    mask_counts_df = (
        df.groupBy(
            coalesce(group_key.cast("string"), lit("")).alias("part"),
            fail_mask.alias("mask"),
        )
        .agg(array(count("*"), *map(count_if, tracked_conditions)).alias("counts"))
        .groupBy("part")
        .agg(expr("collect_list(struct(mask, counts)) AS cells"))
        .select("part", "cells.mask", "cells.counts")
    )
    return run_kernel(
        mask_counts_df,
        subset_survivors,
        "part string, survivors array<array<bigint>>",
        filters=len(fail_conditions),
    )


def _iter_filter_steps(filter_names: Sequence[str], separator: str) -> Iterator[tuple]:
    """Yield every step of every ordering, with the bitmask of the preceding filters and the current filter's bit."""
    for order in permutations(range(len(filter_names))):
        label = separator.join(filter_names[idx] for idx in order)
        for position, idx in enumerate(order):
            yield label, position + 1, filter_names[idx], sum(
                2**prior_idx for prior_idx in order[:position]
            ), 2**idx
