"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling (Baruah et al., 1996)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    length,
    lit,
    shiftright,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from rainledger.llm.columns import literal_dataframe, group_key, text_or_empty
from rainledger.llm.deadlines import schedule_earliest_deadline_first
from rainledger.llm.joins import (
    document_key,
    join_lookup_table,
    document_join_condition,
)
from rainledger.llm.ordering import add_running_sum
from rainledger.operators.skew import broadcast_if_small, repartition_for_explode
from rainledger.scratch import materialize

# Each source's shuffled order is split into 2**12 buckets so the running sum can be computed in parallel.
_CELL_BITS = 12
_BLOCKS_PER_TASK = 4096

# Relative tolerance for rounding a time to an integer slot. This lets a weight such as 1/7 behave as an
# exact fraction even though it has no exact floating-point representation.
_ROUNDING_TOLERANCE = 2.0**-44


def schedule_mixture(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    block_size: int = 8192,
    epochs: int = 1,
    idle_share: float = 0.0,
    size: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Schedule every document, once per epoch, in a stream that maintains the target source weights.

    Each source is shuffled, concatenated and split into blocks of exactly ``block_size``. A document's
    ``size`` defaults to its character count plus one. The output has one row per document chunk in each block,
    with the chunk's ``size``, its ``start`` in the document and its ``offset`` in the source. Block j of a
    source with weight w is released at floor(j / w) and due at ceil((j + 1) / w), and each ``slot`` is
    assigned to the released block with the earliest deadline. The stream consists of the ``selected`` rows
    ordered by ``slot`` and ``offset``.

    Rows are ``on_target`` until a source is exhausted: in any prefix of the stream, every source is less
    than one block from its target share. The stream ends once exhausted sources account for more than
    ``idle_share`` of the weight; until then their slots stay empty. A value of 0 stops at the first exhausted
    source, and 1 selects everything. If ``weights`` is omitted, a source's weight is its total size to the
    power 1 / ``temperature``. Weights are normalized to sum to 1 and never rounded, regardless of source count.

    Null is treated as a regular source, and a null text has size 1. A long text spans as many blocks as
    needed. Sources without a positive weight get no slots. Deadline ties are broken by higher weight, then
    by source sort order. Duplicate rows are scheduled separately, other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    if min(block_size, epochs) < 1:
        raise ValueError("block_size and epochs must be at least 1.")
    size = (
        length(text_or_empty(text_col)) + 1 if size is None else greatest(size, lit(1))
    )
    sizes_df = materialize(
        docs.select(
            *document_key(id_col, text_col),
            col(source_col).alias("source"),
            group_key(source_col).alias("source_key"),
            size.cast("bigint").alias("size"),
        )
    )
    sources_df = _add_normalized_weights(
        sizes_df.groupBy("source_key").agg(F.sum("size").alias("supply")),
        weights,
        temperature,
    )
    total_size_sql = f"{epochs} * supply"
    sources_df = sources_df.selectExpr(
        "*",
        f"{total_size_sql} DIV {block_size} AS full_blocks",
        f"({total_size_sql} - 1) DIV {block_size} AS last_block",
    )
    first_exhausted_slot, end_slot = _compute_end_slots(sources_df, idle_share)
    slots_df = schedule_earliest_deadline_first(
        _build_block_jobs(sources_df), end_slot
    ).select("job.source_key", "job.block", "slot")

    shuffle_key = xxhash64(lit(seed), "doc_id", "text_hash")
    shuffled_df = sizes_df.withColumns(
        {"draw": shuffle_key, "cell": shiftright(shuffle_key, 64 - _CELL_BITS)}
    )
    offsets_df = add_running_sum(
        shuffled_df, "size", ["source_key"], "cell", ["draw", "size"], "first"
    )
    return (
        join_lookup_table(offsets_df, sources_df, ["source_key"], ["draw"])
        .withColumn("epoch", expr(f"explode(sequence(0, {epochs - 1}))"))
        .withColumn("first", expr("epoch * supply + first"))
        .withColumn(
            "block",
            expr(
                f"explode(sequence(first DIV {block_size}, (first + size - 1) DIV {block_size}))"
            ),
        )
        .withColumn("offset", expr(f"greatest(first, block * {block_size})"))
        .join(materialize(slots_df), ["source_key", "block"], "left")
        .withColumns(
            {"release": _release_slot("block"), "deadline": _deadline_slot("block")}
        )
        .selectExpr(
            "doc_id",
            "source",
            f"least(first + size, (block + 1) * {block_size}) - offset AS size",
            "offset - first AS start",
            "coalesce(weight, 0) AS weight",
            "epoch",
            "offset",
            "block",
            "release",
            "deadline",
            "slot",
            "slot IS NOT NULL AS selected",
            f"(slot < {first_exhausted_slot}) IS TRUE AS on_target",
            "text_hash",
        )
    )


def mix_blocks(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **mixture_options
) -> DataFrame:
    """Return the ``slot``, ``source`` and ``text`` of each block selected by :func:`schedule_mixture`, in order.

    Sizes are measured in characters, and a newline is appended to every document.
    """
    schedule_df = schedule_mixture(
        docs, size=None, id_col=id_col, text_col=text_col, **mixture_options
    ).filter("selected")
    chunks_df = materialize(schedule_df)
    terminated_text = concat(coalesce(docs[text_col], lit("")), lit("\n"))
    chunk = struct(
        chunks_df["offset"],
        substring(terminated_text, chunks_df["start"] + 1, chunks_df["size"]).alias(
            "text"
        ),
    )
    return (
        docs.select(id_col, text_col)
        .distinct()
        .join(
            broadcast_if_small(chunks_df),
            document_join_condition(docs, chunks_df, id_col, text_col),
        )
        .groupBy(chunks_df["slot"], chunks_df["source"])
        .agg(array_join(sort_array(collect_list(chunk)).text, "").alias("text"))
        .orderBy("slot")
    )


def mix_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **mixture_options
) -> DataFrame:
    """Return the whole documents whose first chunk is selected by :func:`schedule_mixture`, ordered by that chunk.

    All input columns are preserved. A document's remaining chunks are emitted early, so its source temporarily
    exceeds its target share by that amount; :func:`mix_blocks` does not have this drift. Rows with the same id
    and text share the position of the earliest one.
    """
    schedule_df = schedule_mixture(
        docs, id_col=id_col, text_col=text_col, **mixture_options
    ).filter("selected AND start = 0")
    first_position = F.min(struct("slot", "offset")).alias("place")
    positions_df = materialize(
        schedule_df.groupBy("doc_id", "text_hash", "epoch").agg(first_position)
    )
    joined_df = docs.join(
        broadcast_if_small(positions_df),
        document_join_condition(docs, positions_df, id_col, text_col),
    )
    return joined_df.orderBy(positions_df["place"]).select(docs["*"])


def _release_slot(block_sql: str) -> Column:
    return expr(f"floor({block_sql} / weight * {1 + _ROUNDING_TOLERANCE!r}D)")


def _deadline_slot(block_sql: str) -> Column:
    return expr(f"ceil(({block_sql} + 1) / weight * {1 - _ROUNDING_TOLERANCE!r}D)")


def _add_normalized_weights(
    source_sizes_df: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
) -> DataFrame:
    """Add a ``weight`` column normalized to sum to 1. It is null for sources without a positive weight."""
    if weights is None:
        sources_df = source_sizes_df.withColumn(
            "weight", F.pow("supply", 1 / temperature)
        )
    else:
        positive_weights = (
            (source, float(weight)) for source, weight in weights.items() if weight > 0
        )
        weights_df = literal_dataframe(
            source_sizes_df.sparkSession,
            positive_weights,
            "source string, weight double",
        )
        sources_df = source_sizes_df.join(
            weights_df.select(group_key("source").alias("source_key"), "weight"),
            "source_key",
            "left",
        )
    sources_df = materialize(sources_df)
    return sources_df.withColumn(
        "weight", col("weight") / (sources_df.agg(F.sum("weight")).first()[0] or 1.0)
    )


def _compute_end_slots(sources_df: DataFrame, idle_share: float) -> tuple[int, int]:
    """Return the first slot at which a source has no full blocks left, and the slot at which the stream ends.

    For the end slot, a source smaller than one block counts as one full block, so it cannot end the stream at slot 0.
    """
    sources_df = sources_df.filter("weight IS NOT NULL").withColumn(
        "runs_out", _release_slot("greatest(full_blocks, 1)")
    )
    agg_exprs = (
        F.min(_release_slot("full_blocks")),
        F.min("runs_out"),
        F.max(_deadline_slot("last_block")),
    )
    first_exhausted, earliest_end, latest_end = (
        slot or 0 for slot in sources_df.agg(*agg_exprs).first()
    )
    if not 0 < idle_share < 1:
        return first_exhausted, latest_end if idle_share >= 1 else earliest_end
    exhausted_weights_df = sources_df.groupBy(
        "runs_out", expr("floor(64 * log2(runs_out)) AS cell")
    ).agg(F.sum("weight").alias("w"))
    idle_df = add_running_sum(
        exhausted_weights_df, "w", [], "cell", ["runs_out"], "idle"
    )
    return (
        first_exhausted,
        idle_df.filter(f"idle + w > {idle_share + _ROUNDING_TOLERANCE!r}D")
        .agg(F.min("runs_out"))
        .first()[0]
        or latest_end,
    )


def _build_block_jobs(sources_df: DataFrame) -> DataFrame:
    """Return one scheduling job per block. Large sources are exploded across multiple tasks to avoid skew."""
    range_starts_sql = f"explode(sequence(0L, last_block, {_BLOCKS_PER_TASK})) AS first"
    ranges_df = repartition_for_explode(
        sources_df.filter("weight IS NOT NULL").selectExpr("*", range_starts_sql),
        "source_key",
        "first",
    )
    block_index = expr(
        f"explode(sequence(first, least(first + {_BLOCKS_PER_TASK - 1}, last_block)))"
    )
    return ranges_df.withColumn("block", block_index).select(
        expr("struct(-weight AS lightness, source_key, block) AS job"),
        _release_slot("block").alias("release"),
        _deadline_slot("block").alias("deadline"),
    )
