"""Mix data sources to target weights, using only built-in functions.

Each source is treated as a stream of documents in seeded random order, reshuffled every epoch and
truncated at its target. The stream is split into equal-sized blocks, the splitting tree assigns
blocks to shards, and each shard is shuffled independently. Planning uses only document sizes; no
text is shuffled until ``MixPlan.apply``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadloom.llm.expressions import unique_column_name, word_count
from quadloom.llm.joins import salted_lookup_join
from quadloom.llm.ranking import with_rank
from quadloom.llm.splitting_tree import assign_blocks_to_shards
from quadloom.session import materialize

# Maps a source's name and zero-based rank (names sorted by code point, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]

BROADCAST_SOURCES = 100_000


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a weight function that looks up sources by name, defaulting to 0."""

    def get_weight(source: Column, rank: Column) -> Column:
        matches = (
            F.when(source.eqNullSafe(name), value) for name, value in weights.items()
        )
        return F.coalesce(*matches, F.lit(0))

    return get_weight


def cyclic_weights(*weights: float) -> WeightFunction:
    """Return a weight function that cycles through ``weights`` in source rank order."""
    return lambda source, rank: F.lit(list(weights))[rank % len(weights)]


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``share`` times the corpus size, up to ``max_epochs`` per source."""

    share: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 2048
    blocks_per_shard: int = 1024
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.share, self.max_epochs, self.block_words, self.blocks_per_shard)
            <= 0
        ):
            raise ValueError(
                "share, epochs and the sizes of blocks and shards must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling and sharding plan for a mix.

    ``sources`` has one row per ``source`` with its ``weight``, ``source_size`` and ``target``.
    ``documents`` has each document's ``key``, ``size``, ``source_size`` and ``target``. ``draws``
    has one row of ``key``, ``epoch``, ``shard`` and ``position`` each time a document is sampled.
    """

    sources: DataFrame
    documents: DataFrame
    draws: DataFrame

    def apply(self, docs: DataFrame, draw_column: str | None = None) -> DataFrame:
        """Return each row once per draw, partitioned by shard and shuffled within each shard.

        If ``draw_column`` is set, add it as a struct of ``shard``, ``position`` and ``epoch``.
        """
        key_col = unique_column_name(docs, "key")
        draw_struct_col = unique_column_name(docs, "draw")
        draws = self.draws.select("key", F.struct("shard", "position", "epoch")).toDF(
            key_col, draw_struct_col
        )
        sampled = (
            docs.withColumn(key_col, _mix_document_key())
            .join(draws.hint("shuffle_hash"), key_col)
            .drop(key_col)
        )
        shard = F.col(draw_struct_col).shard
        ordered = sampled.repartition(shard).sortWithinPartitions(
            shard, F.col(draw_struct_col).position
        )
        if draw_column is None:
            return ordered.drop(draw_struct_col)
        return ordered.drop(*{draw_column} - {draw_struct_col}).withColumnRenamed(
            draw_struct_col, draw_column
        )

    def report(self) -> DataFrame:
        """Report each document's sampled words (``taken``, including repeats) and ``shards``."""
        doc_shards = self.draws.groupBy("key").agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        shards = F.coalesce("shards", F.array())
        return self.documents.join(doc_shards, "key", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size(shards)).alias("taken"),
            shards.alias("shards"),
        )


def plan_mix(
    docs: DataFrame, weights: WeightFunction, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Sample whole documents so that each ``source`` approximates its target word count.

    Targets are proportional to weight and capped at ``max_epochs`` times the source size, with the
    excess redistributed. The sampled word count is within half a document of the target. The result
    depends only on the rows and the settings, not on row order or partitioning.

    Null is treated as a separate source. Documents with no words and sources without a positive
    weight are never sampled. Rows with the same id, source and text count as one document with
    their combined size.
    """
    sizes = materialize(
        docs.groupBy(
            _mix_document_key().alias("key"), F.struct("source").alias("origin")
        ).agg(F.sum(word_count("text")).alias("size"))
    )
    sources = _compute_source_targets(sizes, weights, settings)
    n_sources, n_blocks = sources.agg(F.count("*"), F.sum("blocks")).first()
    # Join on a digest of the name so rows are fixed-width and row count bounds the broadcast size.
    digest_key = {"origin": F.md5(F.to_json("origin"))}
    source_stats = sources.withColumns(digest_key)
    sizes = sizes.withColumns(digest_key)
    if n_sources <= BROADCAST_SOURCES:
        documents = sizes.join(F.broadcast(source_stats), "origin")
    else:
        documents = salted_lookup_join(sizes, source_stats, "origin", F.col("key"))
    n_shards = max(1, math.ceil((n_blocks or 0) / settings.blocks_per_shard))
    shard_assignments = materialize(
        assign_blocks_to_shards(sources, n_shards, settings.seed)
    )
    position = F.xxhash64(F.lit("position"), F.lit(settings.seed), "epoch", "key")
    draws = _blocks(documents, settings).join(
        shard_assignments.hint("merge"), ["source_rank", "block"]
    )
    return MixPlan(
        sources.select("origin.source", "weight", "source_size", "target"),
        documents.select("key", "size", "source_size", "target"),
        draws.select("key", "epoch", "shard", position.alias("position")),
    )


def _mix_document_key() -> Column:
    return F.struct(
        F.col("doc_id"), F.xxhash64(F.isnull("source"), "source", "text").alias("hash")
    )


def _compute_source_targets(
    sizes: DataFrame, weights: WeightFunction, settings: MixSettings
) -> DataFrame:
    """Return one row per source, with a target of ``least(cap, words_per_weight * weight)``."""
    source = F.col("origin.source")
    totals = sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count("*"))).alias("strata")
    )
    sources = (
        with_rank(totals, "source_rank", source.asc_nulls_last())
        .withColumn(
            "weight", F.greatest(weights(source, F.col("source_rank")), F.lit(0.0))
        )
        .withColumn("cap", settings.max_epochs * F.col("source_size").cast("double"))
    )
    target = F.least(
        "cap", _solve_words_per_weight(sources, settings) * F.col("weight")
    )
    n_blocks = F.ceil(target / settings.block_words)
    return sources.withColumns({"target": target, "blocks": n_blocks}).drop("cap")


def _solve_words_per_weight(sources: DataFrame, settings: MixSettings) -> float:
    """Solve for words per unit of weight by water-filling, redistributing capped sources' excess.

    Each iteration runs one aggregation. The sums are exact, so they do not depend on row order.
    """
    words_per_weight = 0.0
    while True:
        is_capped = F.col("cap") <= words_per_weight * F.col("weight")
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        if not uncapped_weight:
            return words_per_weight
        next_estimate = (
            settings.share * total_size - settings.max_epochs * capped_size
        ) / float(uncapped_weight)
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _blocks(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the draws that fit their source's target, with the ``block`` each one starts in.

    A source of n documents is split into about sqrt(n) random strata. Running sums are computed
    within and then across strata, so no single task processes a large share of a huge source.
    """
    stratum_cols = ["source_rank", "epoch", "stratum"]
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1
    )
    candidates = (
        documents.filter("size > 0 AND target > 0")
        .withColumn("epoch", F.explode(epochs))
        .withColumn("order", F.xxhash64(F.lit(settings.seed), "epoch", "key"))
        .withColumn("stratum", F.pmod("order", "strata"))
    )
    strata_window = Window.partitionBy("source_rank").orderBy("epoch", "stratum")
    stratum_offsets = (
        candidates.groupBy(*stratum_cols)
        .agg(F.sum("size").alias("words"))
        .select(
            *stratum_cols,
            (F.sum("words").over(strata_window) - F.col("words")).alias("base"),
        )
    )
    running_size = F.sum("size").over(
        Window.partitionBy(*stratum_cols).orderBy("order", "key")
    )
    return (
        candidates.join(stratum_offsets, stratum_cols)
        .withColumn("start", F.col("base") + running_size - F.col("size"))
        .filter("start + size / 2 <= target")
        .withColumn("block", F.expr(f"start div {settings.block_words}"))
    )
