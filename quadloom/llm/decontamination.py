"""Detect benchmark passages in training documents, tolerating a few word substitutions.

Both sides are hashed with spaced seeds: masks that skip some positions, so that at least one still
matches when a term is substituted. Candidates are joined on the seed hash and verified by comparing
the surrounding terms. Terms are lowercased alphanumeric runs; punctuation and layout are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadloom.llm.expressions import document_key
from quadloom.llm.joins import bloom_anti_join
from quadloom.llm.words import hash_windows, map_text_batches, split_terms
from quadloom.operators.joins import broadcast_collected, collect_if_small, salted_join
from quadloom.session import materialize

_FILTER_BITS_PER_SEED = 64
_MAX_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (0, 12, 24, 36)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seeds for matching ``window`` aligned terms with at most ``substitutions`` mismatches.

    Each mask hashes the terms at its ``1`` positions. The ``masks`` are validated to be lossless:
    for any set of substitutions, some mask fits in the window without hashing a substituted term.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "a window has up to 32 terms, and more than it has substitutions"
            )
        if not all(
            re.fullmatch("1([01]*1)?", m) and len(m) <= self.window for m in self.masks
        ):
            raise ValueError(
                "a mask is ones and zeros, with ones at its ends, and fits the window"
            )
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"substitutions at {substituted} would escape every mask"
                )

    @property
    def lead(self) -> int:
        """Maximum number of terms that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per overlapping document and ``benchmark`` item (``item_id``, ``text``).

    The output has the document ``key``, the ``item_id``, and the span of the confirmed seeds in the
    document, from ``first_term`` to ``end_term`` (exclusive). An item too short for a regular
    overlap must occur in full and be long enough to fit a mask. Null and empty texts never match.

    Documents are not shuffled. A Bloom filter of the benchmark seeds (at most 32 MB) is applied
    map-side, so the hashing tasks emit only likely matches.
    """
    item_seeds = materialize(
        _extract_seeds(benchmark.selectExpr("item_id AS key", "text"), seeds)
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_seed_bloom_filter(item_seeds)
    )
    doc_seeds = _extract_seeds(
        docs.select(document_key().alias("key"), "text"), seeds, bloom_filter
    )
    min_matches = F.least("n_terms", F.lit(seeds.window - seeds.substitutions))
    item_seeds = item_seeds.select(
        "seed",
        F.col("key").alias("item_id"),
        F.col("around").alias("due"),
        min_matches.alias("needed"),
    ).distinct()
    if (table := collect_if_small(item_seeds)) is not None:
        candidates = doc_seeds.join(broadcast_collected(item_seeds, table), "seed")
    else:
        candidates = salted_join(materialize(doc_seeds), item_seeds, ["seed"])
    match_bitmask_sql = " + ".join(
        f"if(around[{i}] = due[{i}] AND due[{i}] <> 0, {1 << i}L, 0L)"
        for i in range(seeds.lead + seeds.window)
    )
    window_match_counts = (
        F.bit_count(F.col("agreeing").bitwiseAND(((1 << seeds.window) - 1) << shift))
        for shift in range(seeds.lead + 1)
    )
    return (
        candidates.withColumn("agreeing", F.expr(match_bitmask_sql))
        .withColumn(
            "confirmed", F.array_max(F.array(*window_match_counts)) >= F.col("needed")
        )
        .groupBy("key", "item_id")
        .agg(
            F.expr("min(start) FILTER (WHERE confirmed) AS first_term"),
            F.expr("max(end) FILTER (WHERE confirmed) AS end_term"),
        )
        .filter("first_term IS NOT NULL")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and sorted ``item_ids`` per row, including duplicates."""
    overlaps = (
        find_overlaps(docs, benchmark, seeds)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))
    )
    return (
        docs.select(document_key().alias("key"))
        .join(overlaps, "key", "left")
        .select(
            "key.doc_id",
            F.isnotnull("item_ids").alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item. Rows sharing an id are checked separately."""
    # Use a single item id so a passage shared by many items is compared once, not once per item.
    pooled_benchmark = benchmark.selectExpr("0 AS item_id", "text")
    contaminated_keys = materialize(
        find_overlaps(docs, pooled_benchmark, seeds).select("key")
    )
    return bloom_anti_join(docs, contaminated_keys, document_key())


def _extract_seeds(
    texts: DataFrame, seeds: SpacedSeeds, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Extract seeds and their context (``around``) from ``key`` and ``text`` rows.

    If ``bloom_filter`` is given, only seeds that pass it are returned.
    """
    context_offsets = np.arange(-seeds.lead, seeds.window)

    def hash_seeds(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = split_terms(batch["text"])
        hashes, positions = terms.padded_hashes(seeds.window)
        hashes32 = hashes.astype(np.int32)
        term_rows = terms.owners()
        batches = []
        for mask_index, mask in enumerate(seeds.masks):
            seed_hashes = hash_windows(hashes, _mask_offsets(mask), mask_index)[
                positions
            ]
            starts = (
                _probe_bloom_filter(seed_hashes, bloom_filter.value)
                if bloom_filter
                else np.arange(len(seed_hashes))
            )
            starts = starts[starts + len(mask) <= terms.offsets[term_rows[starts] + 1]]
            rows = term_rows[starts]
            context = hashes32[positions[starts, None] + context_offsets].ravel()
            list_offsets = np.arange(len(starts) + 1, dtype=np.int32) * len(
                context_offsets
            )
            columns = {
                "key": batch["key"].take(rows),
                "n_terms": terms.counts[rows],
                "seed": seed_hashes[starts].view(np.int64),
                "start": starts - terms.offsets[rows],
                "end": starts - terms.offsets[rows] + len(mask),
                "around": pa.ListArray.from_arrays(list_offsets, context),
            }
            batches.append(pa.record_batch(columns))
        return pa.concat_batches(batches)

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, n_terms bigint, seed bigint, start bigint, end bigint, around array<int>"
    return map_text_batches(texts, hash_seeds, schema)


def _build_seed_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the ``seed`` column as an array of 64-bit words."""
    n_bits = min(
        _MAX_FILTER_BITS, _FILTER_BITS_PER_SEED << item_seeds.count().bit_length()
    )
    positions_sql = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {n_bits - 1}" for shift in _PROBE_SHIFTS
    )
    table = (
        item_seeds.selectExpr(f"explode(array({positions_sql})) AS place")
        .groupBy(F.expr("int(place div 64) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place % 64))) AS bits"))
        .toArrow()
    )
    words = np.zeros(n_bits // 64, np.uint64)
    words[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return words


def _probe_bloom_filter(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    indices = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bit_positions = (hashes >> shift) & (64 * len(words) - 1)
        hits = np.flatnonzero((words[bit_positions >> 6] >> (bit_positions & 63)) & 1)
        indices, hashes = indices[hits], hashes[hits]
    return indices
