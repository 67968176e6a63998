"""Allow and block rules for URLs, applied by a sort-merge range join.

With host labels reversed, every URL that a rule matches has the rule's key as a prefix. Each rule is
therefore an interval of the sorted keys, and any two rules are nested or disjoint. A single sweep over
rules and URLs in key order keeps the open rules on a stack, whose top is the longest prefix match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from rainledger.llm.columns import let, lower_ascii, text_or_empty
from rainledger.llm.ordering import sort_into_range_partitions
from rainledger.operators.skew import broadcast_if_small, salted_join
from rainledger.scratch import materialize

RULE_COLUMNS = "host string, path string, verdict string"

# Sorted keys are swept in chunks of this size, so a hot host or a long rule list cannot overload a task.
KEYS_PER_STRETCH = 128

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_RULE = (
    "struct<length: int, host_length: int, verdict: string, rule: string, key: string>"
)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each page's ``host`` and ``path``, its best matching ``rule``, and the ``verdict``.

    ``rules`` has the columns host, path and verdict, and may be of any size. A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest rule (host plus path) takes
    precedence; ties go to the longer host, and then to ``block`` over ``allow``. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, and is not normalised except that
    A to Z are lower-cased. A null URL, or one without ``://``, has an empty host and path. A null rule path
    is treated as empty, and a rule without a host or verdict is ignored. Duplicate rules count once, while
    duplicate pages each produce a row. URLs and rules of any length are compared in full. Other columns
    are ignored, and either table may be empty.
    """
    url = text_or_empty(url_col)
    parsed = materialize(
        pages.select(
            col(id_col).alias("page_id"),
            col(url_col).cast("string").alias("url"),
            lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
            regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
            monotonically_increasing_id().alias("row"),
        )
    )
    intervals = materialize(_build_rule_intervals(rules))
    depths, max_key_length = intervals.selectExpr(
        "collect_set(depth)", "coalesce(max(length(key)), 1)"
    ).first()
    # A URL is looked up under each of its parent domains that has as many labels as some rule's host.
    probes = (
        parsed.select("row", "path", _reversed_host_labels(col("host")).alias("labels"))
        .withColumn("depth", explode(lit(depths).cast("array<int>")))
        .filter("depth <= size(labels)")
        .select(
            substring(
                _build_prefix_key(F.slice("labels", 1, col("depth"))), 1, max_key_length
            ).alias("key"),
            "row",
        )
    )
    matches = (
        _match_innermost_rules(probes, intervals.drop("depth"))
        .groupBy("row")
        .agg(F.max("rule").alias("winner"))
    )
    return parsed.join(matches, "row", "left").select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
        "url",
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Return the pages that are not blocked, with all their columns."""
    verdicts = apply_url_rules(pages, rules, id_col=id_col, url_col=url_col)
    blocked = materialize(
        verdicts.filter("verdict = 'block'").selectExpr(
            "page_id", "xxhash64(url) AS url"
        )
    )
    join_condition = pages[id_col].eqNullSafe(blocked["page_id"]) & (
        xxhash64(pages[url_col]) == blocked["url"]
    )
    return pages.join(broadcast_if_small(blocked), join_condition, "left_anti")


def _reversed_host_labels(host: Column) -> Column:
    return reverse(split(host, r"\."))


def _build_prefix_key(labels: Column) -> Column:
    """Build a key like ``org.example#/es/``. Hosts never contain ``#``, so prefixes only match within a host."""
    return concat(array_join(labels, "."), lit("#"), col("path"))


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Deduplicate to one ``rule`` per ``key``, as a struct that sorts by precedence."""
    valid_rules = rules.select(
        lower_ascii(text_or_empty("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "verdict",
    ).filter("host != '' AND verdict IS NOT NULL")
    labels = _reversed_host_labels(col("host"))
    rule = expr(
        "struct(length(host || path), length(host), verdict, host || path, key)"
    ).cast(_RULE)
    keyed_rules = valid_rules.withColumns(
        {"key": _build_prefix_key(labels), "depth": size(labels)}
    )
    return keyed_rules.groupBy("key", "depth").agg(F.max(rule).alias("rule"))


def _match_innermost_rules(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the ``row`` and innermost matching ``rule`` of each probe that falls in an interval."""
    # Rules have a null row, so they sort before probes with the same key.
    events = sort_into_range_partitions(
        intervals.unionByName(probes, allowMissingColumns=True), "key", "row"
    )
    chunks = materialize(
        events.groupBy(expr(f"place DIV {KEYS_PER_STRETCH} AS stretch")).agg(
            F.min("key").alias("first"),
            expr("sort_array(collect_list(struct(key, row, rule))) AS events"),
        )
    )
    # The rules open at the start of a chunk are those whose keys are prefixes of its first key.
    prefixes = chunks.selectExpr(
        "stretch", "first", "explode(sequence(1, length(first))) AS n"
    )
    prefixes = prefixes.selectExpr("stretch", "left(first, n) AS key")
    initial_stacks = (
        salted_join(prefixes, intervals, ["key"], ["stretch"])
        .groupBy("stretch")
        .agg(expr("sort_array(collect_list(rule)) AS stack"))
    )

    def process_event(state: Column, event: Column) -> Column:
        def update_state(stack: Column) -> Column:
            probe_match = struct(
                event.row.alias("row"), try_element_at(stack, lit(-1)).alias("rule")
            )
            after_rule = struct(
                array_append(stack, event.rule).alias("stack"),
                state.found.alias("found"),
            )
            after_probe = struct(
                stack.alias("stack"),
                array_append(state.found, probe_match).alias("found"),
            )
            return when(event.row.isNull(), after_rule).otherwise(after_probe)

        return let(
            F.filter(state.stack, lambda rule: event.key.startswith(rule.key)),
            update_state,
        )

    empty_matches_sql = f"CAST(array() AS array<struct<row: bigint, rule: {_RULE}>>)"
    initial_state = expr(
        f"struct(coalesce(stack, array()) AS stack, {empty_matches_sql} AS found)"
    )
    matches = chunks.join(initial_stacks, "stretch", "left").select(
        inline(aggregate("events", initial_state, process_event).found)
    )
    return matches.filter("rule IS NOT NULL")
