"""Finding benchmark items in documents, also when their numbers, names or units were changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    lag,
    lead,
    least,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from rainledger.llm.columns import text_or_empty
from rainledger.llm.joins import document_key, drop_documents, join_lookup_table
from rainledger.llm.templates import (
    NAME,
    is_slot,
    tokenize_plain,
    tokenize_for_slots,
    segment_unspaced_scripts,
    build_template,
)
from rainledger.operators.skew import with_group_summary
from rainledger.scratch import materialize

# A template window with fewer words than this, beside its placeholders, fits any list or table.
TELLING_WORDS = 3

# A Bloom filter of at most 2**20 words, three bits a window, whatever the size of the benchmark.
_FILTER_WORD = "shiftrightunsigned(window_hash, 44)"
_FILTER_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(window_hash, {shift}) & 63))" for shift in (0, 6, 12)
)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.7,
    min_consistency: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row for each document and each benchmark item (``item_id``, ``text``) that it contains.

    Both sides are cut into windows of tokens twice: as templates, with typed placeholders, and
    literally, which also finds copies whose case was changed. An item shorter than ``window`` is one
    window of its own length. Windows are joined on their hash, and those that line up form an
    occurrence. A window of nearly all placeholders extends one that a worded window has started, but
    starts none, unless it is the most worded of an item that fills a window and has a word at all.

    An occurrence counts if it covers ``min_tokens`` tokens or ``min_coverage`` of the item, and if its
    slots are consistent. Where the item repeats a name, the document must repeat its own. Numbers and
    units can be equal by chance, so they are free if the whole item is covered; otherwise
    ``slot_consistency``, the share of slots that need no second binding, must reach ``min_consistency``.
    ``match`` says whether the best covered occurrence is ``literal`` or a ``template``.

    Every item that a document holds whole is listed, and every unbroken passage that counts is found. One
    that several items share, such as a common instruction, is listed under the shortest of them.

    Texts and items that are null or have no token match nothing, and those of any length are read
    whole. Repeated rows on either side count once, and other columns are ignored.
    """
    items = benchmark.select("item_id", text_or_empty("text").alias("text")).distinct()
    items = materialize(
        _build_match_forms(
            items.withColumn("item_hash", xxhash64("item_id", "text"))
        ).filter("size(form) > 0")
    )
    own_width = least(size("form"), lit(window))
    widths = sorted(row[0] for row in items.select(own_width).distinct().collect()) or [
        window
    ]
    item_windows = materialize(
        _build_item_windows(
            _explode_token_windows(items, widths).filter(col("width") == own_width),
            window,
        )
    )

    texts = docs.select(
        struct(*document_key(id_col, text_col)).alias("doc"),
        text_or_empty(text_col).alias("text"),
    )
    likely = _prefilter_windows(
        _explode_token_windows(_build_match_forms(texts), widths), item_windows
    )
    likely = materialize(likely.select("doc", "window_hash", "start", "fillers"))
    suspects = join_lookup_table(
        likely,
        materialize(_seeds(item_windows, min_tokens, min_coverage)),
        ["window_hash"],
        ["doc"],
    )
    expected = join_lookup_table(
        suspects.select("doc", "variant").distinct(), item_windows, ["variant"], ["doc"]
    )
    occurrences = _occurrences(
        expected.join(likely.distinct(), ["doc", "window_hash"]), window
    )

    long_enough = (col("matched_tokens") >= min_tokens) | (
        col("coverage") >= min_coverage
    )
    consistent = col("names_hold") & (
        (col("coverage") == 1) | (col("slot_consistency") >= min_consistency)
    )
    details = struct("match", "matched_tokens", "coverage", "slot_consistency")
    return (
        occurrences.filter(long_enough & consistent)
        .groupBy("doc", "item_id")
        .agg(
            F.max(
                struct("coverage", col("match") == "literal", details.alias("details"))
            ).alias("best")
        )
        .select("doc.*", "item_id", "best.details.*")
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **matching,
) -> DataFrame:
    """One row per row of ``docs``: whether it is ``contaminated``, by how many items, and the best.

    The best item has the greatest coverage, and on a tie the greatest id. For a clean document, and
    so for all if the benchmark is empty, ``n_items`` is 0 and the rest is null.
    """
    found = find_benchmark_items(
        docs, benchmark, id_col=id_col, text_col=text_col, **matching
    )
    best = F.max(
        struct("coverage", "item_id", "match", "matched_tokens", "slot_consistency")
    )
    key = struct("doc_id", "text_hash").alias("key")
    summary = found.groupBy(key).agg(count("*").alias("n"), best.alias("best"))
    return (
        docs.select(struct(*document_key(id_col, text_col)).alias("key"))
        .join(summary, "key", "left")
        .selectExpr(
            "key.doc_id",
            "n IS NOT NULL AS contaminated",
            "coalesce(n, 0) AS n_items",
            "best.*",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    **matching,
) -> DataFrame:
    """The documents in which :func:`find_benchmark_items` finds nothing, with all their columns."""
    found = find_benchmark_items(
        docs, benchmark, id_col=id_col, text_col=text_col, **matching
    )
    return drop_documents(docs, found, id_col, text_col)


def _build_match_forms(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by a row for each kind of ``match``: the tokens to compare, and the text's ``own``."""
    return (
        texts.withColumn("text", segment_unspaced_scripts(col("text")))
        .withColumns(
            {
                "plain": tokenize_plain(col("text")),
                "cased": tokenize_for_slots(col("text")),
            }
        )
        .withColumn("template", build_template(col("cased")))
        .selectExpr(
            *texts.drop("text").columns,
            "stack(2, 'literal', plain, plain, 'template', template, cased) AS (match, form, own)",
        )
    )


def _explode_token_windows(forms: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Replace the tokens by their windows of each ``width``: their hash, ``shape`` and own ``fillers``."""
    hashes = [
        f"xxhash64(match, {', '.join(f'codes[start + {step}]' for step in range(width))})"
        for width in widths
    ]
    # An expression that could be null would be evaluated once more, to filter it before the join.
    window_hash = hashes[-1]
    for width, narrower in zip(widths, hashes[:-1]):
        window_hash = f"IF(width = {width}, {narrower}, {window_hash})"
    return (
        forms.withColumn("codes", transform("form", lambda token: xxhash64(token)))
        .withColumn("width", explode(lit(list(widths))))
        .selectExpr(
            "*",
            "explode(IF(size(form) < width, array(), sequence(0, size(form) - width))) AS start",
        )
        .selectExpr(
            "* EXCEPT (form, own, codes)",
            "size(form) AS tokens",
            f"{window_hash} AS window_hash",
            "slice(form, start + 1, width) AS shape",
            "slice(own, start + 1, width) AS fillers",
        )
    )


def _build_item_windows(windows: DataFrame, full_width: int) -> DataFrame:
    """The windows of each ``variant``, which is one form of one item, and whether they are ``telling``."""
    most = F.max("words").over(Window.partitionBy("variant"))
    best_there_is = (col("words") == greatest(most, lit(1))) & (
        col("width") == full_width
    )
    return (
        windows.withColumn("variant", xxhash64("item_hash", "match"))
        .withColumn("words", size(F.filter("shape", lambda token: ~is_slot(token))))
        .withColumn(
            "telling",
            expr(f"match = 'literal' OR words >= {TELLING_WORDS}") | best_there_is,
        )
        .selectExpr(
            "window_hash",
            "variant",
            "item_id",
            "match",
            "telling",
            "shape",
            "tokens AS item_tokens",
            "start AS item_start",
            "fillers AS item_fillers",
        )
    )


def _seeds(item_windows: DataFrame, min_tokens: int, min_coverage: float) -> DataFrame:
    """The variants that a window leads to: the shortest that has it, and those in which it is the rarest,
    either of all their windows or of those of one passage.

    So an instruction that a thousand items share brings a document one suspect, not a thousand.
    """
    shortest = expr(
        "min(IF(telling, struct(item_tokens, variant), NULL)).variant AS shortest"
    )
    shared = materialize(
        with_group_summary(
            item_windows,
            ["window_hash"],
            [count("*").alias("sharers"), shortest],
            ["variant"],
        ).withColumn("rarity", expr("IF(telling, struct(sharers, window_hash), NULL)"))
    )
    rarest = shared.groupBy("variant").agg(
        expr("min(rarity).window_hash AS window_hash")
    )
    of_passages = _select_passage_seeds(shared, min_tokens, min_coverage)
    return (
        rarest.union(shared.select("shortest", "window_hash"))
        .union(of_passages)
        .dropna()
        .distinct()
    )


def _select_passage_seeds(
    shared: DataFrame, min_tokens: int, min_coverage: float
) -> DataFrame:
    """For each passage just long enough to count: the shortest ``variant`` with it, and its rarest window.

    Passages differ in their tokens, or in which of their slots are filled alike. One with a window of its
    own needs no seed, since that window leads to its variant anyway.
    """
    tokens = least(
        lit(min_tokens), ceil(col("item_tokens") * min_coverage - 1e-9)
    ).cast("int")
    windows = greatest(tokens - size("shape") + 1, lit(1))
    ahead = (
        Window.partitionBy("variant")
        .orderBy("item_start")
        .rowsBetween(0, max(min_tokens - 1, 0))
    )
    onward = collect_list(struct("window_hash", "rarity", "item_fillers")).over(ahead)
    return (
        shared.withColumn("passage", F.slice(onward, 1, windows))
        .withColumn("rarest", array_min("passage.rarity"))
        .filter((size("passage") == windows) & (col("rarest.sharers") > 1))
        .withColumn(
            "fillers",
            transform(flatten("passage.item_fillers"), lambda filler: lower(filler)),
        )
        .groupBy(
            expr(
                "xxhash64(passage.window_hash, transform(fillers, each -> array_position(fillers, each)))"
            )
        )
        .agg(expr("min(struct(item_tokens, variant, rarest.window_hash)) AS seed"))
        .select("seed.variant", "seed.window_hash")
    )


def _prefilter_windows(windows: DataFrame, known: DataFrame) -> DataFrame:
    """Drop, inside the scan, nearly all windows that are not among the known ones."""
    word = expr(_FILTER_WORD).alias("word")
    bloom = known.groupBy(word).agg(expr(f"bit_or({_FILTER_BITS}) AS bits"))
    return (
        windows.select("*", word)
        .join(broadcast(bloom), "word")
        .filter(f"({_FILTER_BITS}) & ~bits = 0")
    )


def _occurrences(hits: DataFrame, drift: int) -> DataFrame:
    """Gather matching windows into occurrences, and measure each one's extent and slots.

    Windows with the same shift between document and item lie on one diagonal. Words that were put in
    or left out move it by less than ``drift``; a second occurrence moves it by an item's length. A token
    that several diagonals of an occurrence reach is read on the longest, and then on the first.
    """
    pair = ["doc", "variant", "item_id", "match", "item_tokens"]
    by_shift = Window.partitionBy(*pair).orderBy("shift")
    diagonal = Window.partitionBy(*pair, "shift")
    # A window stands for its tokens up to the next window, so that each is listed once per diagonal.
    stride = lead("start").over(diagonal.orderBy("start")) - col("start")
    tokens = (
        hits.withColumn("shift", col("start") - col("item_start"))
        .repartition(*pair)
        .withColumns(
            {
                "started": bool_or("telling").over(diagonal),
                "length": count("*").over(diagonal),
            }
        )
        .withColumn("stride", least(stride, size("shape")))
        .filter("started")
        .withColumn("jump", col("shift") - lag("shift").over(by_shift) >= drift)
        .withColumn("occurrence", count_if("jump").over(by_shift))
        .selectExpr("*", "posexplode(slice(shape, 1, stride)) AS (step, kind)")
        .selectExpr(
            "*", "item_start + step AS place", "lower(item_fillers[step]) AS original"
        )
        .groupBy(*pair, "occurrence", "place", "kind", "original")
        .agg(expr("lower(max_by(fillers[step], struct(length, -shift))) AS filler"))
    )

    def second_bindings(among: Column) -> Column:
        bindings = collect_set(when(among, struct("original", "filler")))
        return size(bindings) - size(array_distinct(bindings.original))

    slot = is_slot(col("kind"))
    return tokens.groupBy(*pair, "occurrence").agg(
        count("*").cast("int").alias("matched_tokens"),
        (count("*") / col("item_tokens")).alias("coverage"),
        (1 - second_bindings(slot) / greatest(count_if(slot), lit(1))).alias(
            "slot_consistency"
        ),
        (second_bindings(col("kind") == NAME) == 0).alias("names_hold"),
    )
