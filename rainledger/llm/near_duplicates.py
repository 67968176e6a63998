"""Near-duplicate detection: MinHash LSH finds candidates, odd sketches filter them, exact Jaccard verifies them.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes that share an LSH band go into the same bucket, which is split into blocks of bounded size.
3. The first pass picks two candidate neighbors for each node from its own blocks. This takes linear time
   and already connects nearly all of a large duplicate cluster.
4. The second pass compares the nodes outside their bucket's main component (flagged ``is_stray``) with the
   whole bucket, block by block. No bucket is capped, and pairs within the main component are skipped.
5. Many such nodes in one bucket indicate a shared template. These nodes are re-bucketed by their rarest
   shingles (prefix filtering, which also loses no matches), and each uses its smaller set of buckets.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rainledger.llm.columns import text_or_empty
from rainledger.llm.kernels.sketches import (
    confirm_tiles,
    count_holders,
    hash_shingles,
    rarest_buckets,
    screen_tiles,
    sketch_texts,
)
from rainledger.llm.tasks import run_kernel
from rainledger.operators.components import connected_components, label_components
from rainledger.operators.skew import (
    prepare_for_skew_join,
    broadcast_if_small,
    repartition_for_explode,
    explode_salts,
    add_salt,
    salted_join,
    collect_salts,
    with_group_summary,
)
from rainledger.scratch import materialize

BAND_ROWS = 5

# Target number of nodes per block. A long text counts as one extra node per SHINGLES_PER_NODE shingles.
BLOCK_NODES = 256
SHINGLES_PER_NODE = 2048

# Buckets with more than this many nodes outside the main component are re-bucketed by prefix filtering.
CROWD = 32

_SKETCHED = ("node", "n_shingles", "sketch")
_MEMBER = ("bucket", "group", *_SKETCHED)
_LOAD = f"1 + n_shingles DIV {SHINGLES_PER_NODE}"


def compute_num_bands(threshold: float, miss_rate: float) -> int:
    """Return the number of LSH bands needed to miss a pair at the threshold with probability at most ``miss_rate``."""
    return (
        1
        if threshold == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(threshold**BAND_ROWS)))
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's ``n_shingles``, the minimum id in its group (``component_id``) and a ``kept`` flag.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text with fewer words than a shingle
    forms a single shingle. Two documents match if the Jaccard similarity of their full shingle sets is at
    least ``threshold``, and groups are the connected components of the matches. There are no false
    positives. A pair exactly at the threshold is missed with probability about ``miss_rate``, and more
    similar pairs far less often.

    A text that is null or has no words has no shingles and matches nothing. Ids must be integers. Rows
    that share an id are treated as one document, and each gets an output row. A row with a null id matches
    nothing, has a null ``component_id`` and is kept. Long texts are not truncated. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be in (0, 1], and a shingle needs at least one word."
        )
    texts = docs.select(
        col(id_col).cast("bigint").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    schema = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, sketch binary"
    sketch_params = {
        "width": shingle_words,
        "bands": compute_num_bands(threshold, miss_rate),
        "band_rows": BAND_ROWS,
    }
    sketches = materialize(run_kernel(texts, sketch_texts, schema, **sketch_params))
    is_matchable = expr("doc_id IS NOT NULL AND n_shingles > 0")
    sketch_aggs = (
        any_value(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    )
    salted_docs = add_salt(sketches.filter(is_matchable), "doc_id")
    nodes = materialize(
        salted_docs.groupBy("digest").agg(
            F.min("doc_id").alias("node"), collect_salts(), *sketch_aggs
        )
    )

    components = _find_components(
        nodes, texts, shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    min_ids = with_group_summary(
        components, ["component"], [F.min("node").alias("least")], ["node"]
    )
    groups = explode_salts(
        nodes.select("node", "digest", "salts").join(min_ids, "node", "left")
    )
    return (
        salted_docs.join(groups, ["digest", "salt"])
        .selectExpr("doc_id", "n_shingles", "coalesce(least, node) AS component_id")
        .union(sketches.filter(~is_matchable).select("doc_id", "n_shingles", "doc_id"))
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", **grouping_kwargs
) -> DataFrame:
    """Keep the document with the minimum id in each group, with all its columns. Repeated rows are deduplicated."""
    groups = group_near_duplicates(docs, id_col=id_col, **grouping_kwargs).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = groups.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_ids = materialize(id_stats.filter("NOT kept OR rows > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs[id_col] == ids["doc_id"], how)

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    return (
        unique_docs
        if repeated_ids.isEmpty()
        else unique_docs.union(filter_by_ids(repeated_ids, "left_semi").distinct())
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has a verified match."""
    node_buckets = nodes.select("node", "n_shingles", explode("bands").alias("bucket"))
    aggs = [
        "count(*) AS nodes",
        f"sum({_LOAD}) AS load",
        "min(struct(n_shingles, node)).node AS leader",
    ]
    members = materialize(
        with_group_summary(
            node_buckets,
            ["bucket"],
            list(map(expr, aggs)),
            ["node"],
            having="nodes > 1",
        )
        .join(nodes.select("node", "n_shingles", "sketch"), ["node", "n_shingles"])
        .withColumn(
            "is_first",
            expr(
                "row_number() OVER (PARTITION BY node, n_shingles ORDER BY bucket) = 1"
            ),
        )
    )
    candidates = broadcast_if_small(members.filter("is_first").select("node"))
    texts = materialize(
        texts.withColumnRenamed("doc_id", "node").join(candidates, "node", "left_semi")
    )

    def find_edges(tiles: DataFrame, exhaustive: bool) -> DataFrame:
        sorted_tiles = repartition_for_explode(tiles, "tile").sortWithinPartitions(
            "tile"
        )
        schema = "tile bigint, a bigint, b bigint, size bigint, distance double"
        pairs = run_kernel(
            sorted_tiles,
            screen_tiles,
            schema,
            threshold=threshold,
            exhaustive=exhaustive,
        )
        if not exhaustive:
            best_sql = ", ".join(
                f"min(struct(double({metric}) AS key, b, tile))"
                for metric in ("size", "distance")
            )
            pairs = (
                pairs.groupBy("a")
                .agg(expr(f"array({best_sql}) AS partners"))
                .selectExpr("a", "inline(partners)")
            )
        pairs = (
            pairs.groupBy(least("a", "b"), greatest("a", "b"))
            .agg(F.min("tile"))
            .toDF("a", "b", "tile")
        )
        return materialize(_confirmed(materialize(pairs), texts, width, threshold))

    components = materialize(
        connected_components(
            find_edges(_tiles_within_blocks(members), exhaustive=False)
        )
    )
    component_sizes = with_group_summary(
        components, ["component"], [count("*").alias("size")], ["node"]
    )
    labeled_members = label_components(members, component_sizes).withColumn(
        "group", expr("struct(size, component)")
    )
    unresolved = materialize(
        _add_bucket_loads(_find_multi_group_buckets(labeled_members.select(*_MEMBER)))
    )
    if not (hot_buckets := unresolved.filter(col("strays") > CROWD)).isEmpty():
        rebucketed = _add_bucket_loads(
            _cheaper_buckets(
                hot_buckets,
                _build_prefix_filter_buckets(hot_buckets, texts, width, threshold),
            )
        )
        unresolved = unresolved.filter(col("strays") <= CROWD).unionByName(rebucketed)
    new_edges = find_edges(_build_cross_group_tiles(unresolved), exhaustive=True)
    return (
        components
        if new_edges.isEmpty()
        else materialize(_merge_components(components, new_edges))
    )


def _merge_components(components: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Merge existing components along new edges. Only the small graph between components is traversed."""
    endpoints = label_components(
        new_edges.selectExpr("struct(a, b) AS link", "explode(array(a, b)) AS node"),
        components,
    )
    component_edges = endpoints.groupBy("link").agg(
        F.min("component").alias("a"), F.max("component").alias("b")
    )
    merged = connected_components(component_edges)
    members = (
        components.select("node", "component")
        .union(merged.select("node", "node"))
        .distinct()
    )
    return label_components(members.toDF("member", "node"), merged).selectExpr(
        "member AS node", "component"
    )


def _find_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep buckets with several groups, adding their ``nodes`` count and ``is_stray`` for all but the top group.

    Groups rank the same way in every bucket, so of two unconnected nodes, the same one is always flagged.
    """
    aggs = [
        count("*").alias("nodes"),
        F.max("group").alias("main"),
        F.min("group").alias("least"),
    ]
    multi_group = with_group_summary(
        members, ["bucket"], aggs, ["node"], having="least < main"
    )
    return multi_group.select(
        *_MEMBER, "nodes", (col("group") < col("main")).alias("is_stray")
    )


def _add_bucket_loads(members: DataFrame) -> DataFrame:
    """Keep buckets with ``is_stray`` nodes, adding their count and the total load of flagged and other nodes."""
    aggs = [
        expr("count_if(is_stray) AS strays"),
        expr(f"sum(IF(is_stray, {_LOAD}, 0)) AS stray_load"),
        expr(f"sum(IF(is_stray, 0, {_LOAD})) AS other_load"),
    ]
    return with_group_summary(members, ["bucket"], aggs, ["node"], having="strays > 0")


def _build_prefix_filter_buckets(
    hot_buckets: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Re-bucket nodes by prefix filtering, so any two similar nodes share a bucket (Xiao, Wang, Lin and Yu, 2008).

    Shingles are ordered rarest first, and those that occur in exactly the same nodes form one bucket. The
    overlap of two sets is bounded by what remains of each from their first common shingle onward. A node
    therefore stays in a bucket only if its remaining shingles could reach the threshold with another node
    there. Template shingles sort last, and are not enough for texts with substantial unique content.

    The nodes of a hot bucket are co-located in tiles. Each shingle is counted and looked up once per tile,
    however many of the tile's nodes contain it, and a tile emits only the buckets that its nodes stay in.
    """
    nodes = materialize(hot_buckets.select("group", *_SKETCHED).distinct())
    node_tiles = materialize(
        hot_buckets.groupBy("node")
        .agg(expr("max(struct(stray_load + other_load AS load, bucket)) AS crowd"))
        .select(
            "node",
            xxhash64(
                "crowd.bucket", pmod(xxhash64("node"), _num_blocks("crowd.load"))
            ).alias("tile"),
        )
    )
    tiled_texts = texts.join(broadcast_if_small(node_tiles), "node").selectExpr(
        "tile", "node", "xxhash64(node)", "text"
    )
    schema = "tile bigint, node bigint, mark bigint, shingles array<bigint>"
    shingle_sets = materialize(
        run_kernel(tiled_texts, hash_shingles, schema, width=width)
    )
    tiles = repartition_for_explode(shingle_sets, "tile").sortWithinPartitions("tile")
    tile_counts = materialize(
        run_kernel(
            tiles,
            count_holders,
            "tile bigint, shingle bigint, holders bigint, who bigint",
        )
    )
    shingle_counts = tile_counts.groupBy("shingle").agg(
        expr("sum(holders) AS holders"), expr("bit_xor(who) AS who")
    )
    shingle_counts = shingle_counts.filter("holders > 1").selectExpr(
        "shingle", "holders", "xxhash64(holders, who) AS bucket"
    )
    frequencies = tile_counts.select("tile", "shingle").join(
        prepare_for_skew_join(shingle_counts), "shingle"
    )
    tiles = repartition_for_explode(
        shingle_sets.unionByName(frequencies, allowMissingColumns=True), "tile"
    ).sortWithinPartitions("tile")
    schema = "node bigint, n_shingles bigint, bucket bigint, reach bigint"
    prefix_entries = materialize(
        run_kernel(tiles, rarest_buckets, schema, threshold=threshold)
    )
    aggs = [F.min("n_shingles").alias("smallest"), F.max("reach").alias("furthest")]
    candidates = with_group_summary(
        prefix_entries, ["bucket"], aggs, ["node"], having="smallest <= furthest"
    )
    return candidates.filter("smallest <= reach AND n_shingles <= furthest").join(
        nodes, ["node", "n_shingles"]
    )


def _cheaper_buckets(band_buckets: DataFrame, prefix_buckets: DataFrame) -> DataFrame:
    """Union both bucket types, keeping each node's ``is_stray`` flag only in the type with fewer comparisons."""
    prefix_buckets = _find_multi_group_buckets(prefix_buckets)
    all_buckets = band_buckets.select(
        *prefix_buckets.columns, lit(1).alias("kind")
    ).union(prefix_buckets.select("*", lit(-1)))
    comparisons_saved = F.sum(expr("IF(is_stray, kind * nodes, 0)")).over(
        Window.partitionBy("node")
    )
    is_cheaper = col("kind") == when(comparisons_saved > 0, -1).otherwise(1)
    return materialize(
        all_buckets.withColumn("is_stray", col("is_stray") & is_cheaper).drop("kind")
    )


def _num_blocks(load_col: str) -> Column:
    return ceil(col(load_col) / BLOCK_NODES)


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Build one tile per block. A bucket's smallest shingle set is replicated to all its blocks to connect them."""
    num_blocks = _num_blocks("load")
    own_block = array(pmod(xxhash64("bucket", "node"), num_blocks))
    assigned_blocks = when(
        col("node") == col("leader"), sequence(lit(0), num_blocks - 1)
    ).otherwise(own_block)
    return members.withColumn("block", explode(assigned_blocks)).selectExpr(
        "xxhash64(bucket, block) AS tile", "0 AS side", "node AS label", *_SKETCHED
    )


def _build_cross_group_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each block of ``is_stray`` nodes (numbered first) with every block in its bucket."""
    stray_blocks = _num_blocks("stray_load")
    other_blocks = _num_blocks("other_load")
    is_stray = col("is_stray")
    node_hash = xxhash64("bucket", "node")
    own_block = when(is_stray, pmod(node_hash, stray_blocks)).otherwise(
        stray_blocks + pmod(node_hash, other_blocks)
    )
    paired_blocks = sequence(
        lit(0), stray_blocks + when(is_stray, other_blocks).otherwise(0) - 1
    )
    return members.select(
        *_MEMBER, own_block.alias("own"), explode(paired_blocks).alias("block")
    ).selectExpr(
        "xxhash64(bucket, least(own, block), greatest(own, block)) AS tile",
        "int(sign(own - block)) AS side",
        "group.component AS label",
        *_SKETCHED,
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Verify pairs against their full shingle sets. Each text is shuffled once per tile in which it has a pair."""
    endpoints = (
        pairs.selectExpr("tile", "stack(2, a, b, b, NULL) AS (node, partner)")
        .groupBy("tile", "node")
        .agg(collect_list("partner").alias("partners"))
    )
    endpoint_texts = salted_join(endpoints, texts, ["node"], ["tile"]).selectExpr(
        "tile", "node", "partners", "binary(text)"
    )
    tiles = repartition_for_explode(endpoint_texts, "tile").sortWithinPartitions("tile")
    verified = run_kernel(
        tiles,
        confirm_tiles,
        "a bigint, partners array<bigint>",
        width=width,
        threshold=threshold,
    )
    return verified.selectExpr("a", "explode(partners) AS b")
