"""Group near-duplicate documents with HyperMinHash.

1. Sketch every row. Rows with identical shingle sets are linked directly, and only one of them
   continues to the next step.
2. Rows that match on an LSH band share a bucket, whose most central member is its pivot. Buckets
   with the same pivot form a neighbourhood. Comparing each pivot with its neighbours connects a
   group of near-duplicates of any size in linear time.
3. If a neighbourhood still contains several components, compare them in blocks of bounded size, so
   no edge within a bucket is missed. The largest component is never compared with itself.

Each comparison estimates similarity from the sketches, then verifies it on the full shingle sets.
Tasks emit only the edges that merge two components.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadloom.batches import parse_schema, map_groups
from quadloom.llm.expressions import document_key, unique_column_name
from quadloom.llm.joins import BlockedBloomFilter, bloom_anti_join, bloom_prefilter
from quadloom.llm.shingles import SKETCH_SCHEMA, Similarity
from quadloom.llm.words import text_udf
from quadloom.operators.components import connected_components
from quadloom.operators.joins import salted_join
from quadloom.session import materialize_durable, materialize, temporary_tables

BLOCK_SHINGLES = 1 << 19
# Fixed per-document overhead added to its shingle count; also bounds the documents per block.
_MEMBER_WEIGHT = 512
# Approximate ratio of a neighbourhood's weight to that of its largest bucket.
_BUCKETS_PER_PIVOT = 8


def group_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the rows with
    that id. Rows are compared by text, regardless of id. Texts with no words are never
    near-duplicates. ``component_id`` is null only if every id in the group is null.
    """
    return _assign_groups(docs, similarity, block_shingles).select(
        "key.doc_id",
        "n_shingles",
        F.col("winner.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("winner.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping a row with the smallest id unchanged.

    Rows with the same id and text form a group even if they have no words. Ungrouped rows are not
    shuffled.
    """
    grouped = _assign_groups(docs, similarity, block_shingles).filter("grouped")
    singletons, candidates = BlockedBloomFilter(grouped.select("key")).split(
        docs, document_key()
    )
    key_col = unique_column_name(docs, "key")
    duplicate_keys = (
        grouped.filter("key <> winner").select(F.col("key").alias(key_col)).distinct()
    )
    deduplicated = candidates.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    return singletons.union(
        deduplicated.join(duplicate_keys, key_col, "left_anti").drop(key_col)
    )


def _assign_groups(
    docs: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``grouped`` and the representative (``winner``) per row."""
    with temporary_tables(docs.sparkSession):
        rows = _sketch_documents(docs, similarity)
        exact_edges = _exact_duplicate_edges(rows)
        distinct_rows = bloom_anti_join(
            rows, exact_edges.selectExpr("src AS key"), F.col("node")
        )
        members = _pivot_neighbourhoods(distinct_rows.filter("n_shingles > 0"))
        candidates = bloom_prefilter(rows, members, "node").join(
            members, "node", "left_semi"
        )
        sets = _load_shingle_sets(docs, candidates, similarity)
        edges = exact_edges.union(
            _compare(_assign_pivot_blocks(members, block_shingles), sets, similarity)
        )
        labels = materialize(connected_components(edges))
        unresolved = _unresolved_members(
            members, labels, sets, similarity, block_shingles
        )
        sets = bloom_prefilter(sets, unresolved, "node")
        cross_edges = _compare(
            _assign_cross_component_blocks(unresolved, block_shingles), sets, similarity
        )
        if not cross_edges.isEmpty():
            labels = materialize(connected_components(edges.union(cross_edges)))
        return materialize_durable(_with_representatives(rows, labels))


def _sketch_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Sketch each row and assign a ``node`` id, materializing the result to keep the ids stable."""
    sketch = text_udf(similarity.sketches, SKETCH_SCHEMA, "text").alias("sketch")
    sketched = docs.select(document_key().alias("key"), sketch).select(
        "key", "sketch.*"
    )
    return materialize(sketched.withColumn("node", F.monotonically_increasing_id()))


def _exact_duplicate_edges(rows: DataFrame) -> DataFrame:
    """Link each row to the first with the same shingle set, or the same key if it has no words."""
    dedup_key = F.when(F.col("n_shingles") > 0, F.col("fingerprint")).otherwise(
        F.unhex(F.md5(F.to_json("key")))
    )
    keyed = rows.select(dedup_key.alias("identity"), "node")
    first_nodes = keyed.groupBy("identity").agg(
        F.min("node").alias("dst"), F.count("*").alias("count")
    )
    duplicates = _join_group_totals(keyed, first_nodes.filter("count > 1"), "identity")
    return materialize(
        duplicates.filter("node <> dst").selectExpr("node AS src", "dst")
    )


def _pivot_neighbourhoods(rows: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with each ``node`` in its buckets, with the max bucket size and weight.

    A node's centrality is the sum of its bucket sizes. It is highest for the text from which the
    rest of the group was derived.
    """
    bucketed = rows.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared_buckets = materialize(bucketed.groupBy("bucket").count().filter("count > 1"))
    members = materialize(
        salted_join(
            bloom_prefilter(bucketed, shared_buckets, "bucket"),
            shared_buckets,
            ["bucket"],
            counts=shared_buckets,
        )
        .withColumn("centrality", F.sum("count").over(Window.partitionBy("node")))
        .drop("count")
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.max_by("node", F.struct("centrality", "node")).alias("pivot"),
        F.count("*").alias("count"),
        _total_weight().alias("weight"),
    )
    return materialize(
        _join_group_totals(members, bucket_stats, "bucket")
        .groupBy("pivot", "node", "n_shingles")
        .agg(
            F.max("count").alias("bucket_size"), F.max("weight").alias("bucket_weight")
        )
    )


def _load_shingle_sets(
    docs: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``registers`` and ``shingles`` for the candidate nodes, shingling only their texts."""
    candidates = materialize(candidates.select("key", "node", "registers"))
    keyed = docs.select(document_key().alias("key"), "text")
    texts = (
        bloom_prefilter(keyed, candidates, "key")
        .dropDuplicates(["key"])
        .join(candidates, "key")
    )
    shingles = text_udf(similarity.shingle_sets, "array<bigint>", "text")
    return materialize(texts.select("node", "registers", shingles.alias("shingles")))


def _assign_pivot_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign comparison groups that pair each pivot with one block of its neighbours at a time."""
    block = _block_of_node(
        F.ceil(F.col("bucket_weight") * _BUCKETS_PER_PIVOT / block_shingles)
    )
    neighbours = members.filter("node <> pivot").select(
        "pivot", block.alias("block"), "node"
    )
    pivots = (
        neighbours.select("pivot", "block")
        .distinct()
        .withColumn("node", F.col("pivot"))
    )
    return neighbours.union(pivots).select(
        F.concat_ws(":", "pivot", "block").alias("meeting"),
        "node",
        F.col("node").alias("label"),
        F.expr("node = pivot AS asks"),
        F.expr("node <> pivot AS answers"),
    )


def _unresolved_members(
    members: DataFrame,
    labels: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    block_shingles: int,
) -> DataFrame:
    """Return the members of neighbourhoods that may still contain an edge between components.

    Unrelated documents that share a passage can inflate buckets without ever matching. If they
    exceed one block, prune those whose component shares too few shingles with the other components.
    """
    labelled = (
        members.filter("bucket_size > 2")
        .join(labels, "node", "left")
        .selectExpr("pivot", "node", "n_shingles", "coalesce(label, node) AS label")
    )
    unresolved = _multi_label_neighbourhoods(materialize(labelled))
    is_oversized = F.col("outside") > block_shingles
    oversized = unresolved.filter(is_oversized)
    if oversized.isEmpty():
        return unresolved
    shared_counts = _count_shared_shingles(
        sets.join(oversized.select("node", "label").distinct(), "node")
    )
    # Sets of sizes a and b match if their overlap is at least (a + b) * percent / (100 + percent).
    percent = similarity.percent
    min_partner_size = f"greatest(smallest, n_shingles * {percent} div 100)"
    candidates = salted_join(oversized, shared_counts, ["label"]).filter(
        f"shared * {100 + percent} >= (n_shingles + {min_partner_size}) * {percent}"
    )
    pruned = _multi_label_neighbourhoods(
        materialize(candidates.select(*labelled.columns))
    )
    return unresolved.filter(~is_oversized).unionByName(pruned)


def _multi_label_neighbourhoods(members: DataFrame) -> DataFrame:
    """Keep multi-label neighbourhoods, adding the weight inside and outside the ``main`` label."""
    components = members.groupBy("pivot", "label").agg(
        F.count("*").alias("count"),
        _total_weight().alias("weight"),
        F.min("n_shingles").alias("smallest"),
    )
    totals = components.groupBy("pivot").agg(
        F.sum("count").alias("count"),
        F.max_by("label", F.struct("weight", "label")).alias("main"),
        F.max("weight").alias("inside"),
        (F.sum("weight") - F.max("weight")).alias("outside"),
        F.min("smallest").alias("smallest"),
    )
    return materialize(
        _join_group_totals(members, totals.filter("outside > 0"), "pivot")
    )


def _count_shared_shingles(sets: DataFrame) -> DataFrame:
    """Count, for each ``label``, the shingles that also occur under another label."""
    label_shingles = sets.select(
        "label", F.explode("shingles").alias("shingle")
    ).distinct()
    shingle_counts = label_shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("label").alias("label")
    )
    unshared = shingle_counts.filter("n = 1").selectExpr("label", "-1 AS shared")
    deltas = label_shingles.selectExpr("label", "1 AS shared").union(unshared)
    return deltas.groupBy("label").agg(F.sum("shared").alias("shared"))


def _assign_cross_component_blocks(
    members: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign comparison groups that pair each outer block with itself and all later blocks.

    Outer blocks hold the nodes outside the main component. They are numbered first, so the main
    component's blocks are compared only with outer blocks.
    """
    n_outer, n_inner = (
        F.ceil(F.col(side) / block_shingles) for side in ("outside", "inside")
    )
    is_outer = F.col("label") != F.col("main")
    block = F.when(is_outer, _block_of_node(n_outer)).otherwise(
        n_outer + _block_of_node(n_inner)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
    )
    assignments = members.withColumn("block", block).withColumn(
        "partner", F.explode(partner_blocks)
    )
    return assignments.selectExpr(
        "concat_ws(':', pivot, least(block, partner), greatest(block, partner)) AS meeting",
        "node",
        "label",
        "block <= partner AS asks",
        "block >= partner AS answers",
    )


def _compare(seats: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the near-duplicate edges within each comparison group.

    ``seats`` assigns nodes to comparison groups, which are keyed by the ``meeting`` column.
    """

    def find_edges(key: dict, members: Iterator[dict]) -> Iterator[dict]:
        return (
            {"src": src, "dst": dst}
            for src, dst in similarity.spanning_links(list(members))
        )

    with_shingles = salted_join(seats, sets, ["node"])
    edges = map_groups(
        with_shingles, ["meeting"], find_edges, parse_schema("src bigint, dst bigint")
    )
    return materialize(edges)


def _with_representatives(rows: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = materialize(
        rows.select("node", "key", "n_shingles").join(labels, "node", "left")
    )
    grouped = labelled.filter("label IS NOT NULL")
    min_key = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))
    representatives = grouped.groupBy("label").agg(
        min_key.alias("winner"), F.count("*").alias("count")
    )
    singletons = labelled.filter("label IS NULL")
    return (
        _join_group_totals(grouped, representatives, "label")
        .selectExpr("key", "n_shingles", "true AS grouped", "winner")
        .union(singletons.selectExpr("key", "n_shingles", "false", "key"))
    )


def _join_group_totals(rows: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Join rows to their group aggregates, using the ``count`` column to identify hot keys."""
    totals = materialize(totals)
    return salted_join(rows, totals, [key], counts=totals)


def _total_weight() -> Column:
    return F.sum(F.col("n_shingles") + _MEMBER_WEIGHT)


def _block_of_node(blocks: str | Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks)
