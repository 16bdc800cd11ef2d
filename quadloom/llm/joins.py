"""Joins that reduce shuffle or mitigate skew on large tables, using only built-in functions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadloom.llm.expressions import unique_column_name

MAX_BLOOM_BLOCKS = 1 << 19
_WORDS_PER_BLOCK = 4


class BlockedBloomFilter:
    """A Bloom filter over a DataFrame's ``key`` column, stored as one row per 256-bit block.

    Each key maps to one block and sets a bit in each of its eight 32-bit lanes, so a probe is a
    single lookup. The filter is broadcast and ``max_blocks`` caps its size; past that limit, more
    keys only raise the false positive rate. ``keys`` is scanned twice.
    """

    def __init__(
        self,
        keys: DataFrame,
        bits_per_key: int = 16,
        max_blocks: int = MAX_BLOOM_BLOCKS,
    ):
        self.n_blocks = min(
            max_blocks, keys.count() * bits_per_key // (64 * _WORDS_PER_BLOCK) + 1
        )
        key_hash = F.col("hashed")
        words = (
            F.bit_or(mask).alias(f"word_{i}") for i, mask in enumerate(_bits(key_hash))
        )
        self._blocks = (
            keys.select(F.xxhash64("key").alias("hashed"))
            .groupBy(self._block(key_hash))
            .agg(F.struct(*words))
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definite misses (including null keys) and possible matches."""
        hit_col = unique_column_name(df, "hit")
        marked = self.mark(df, key, hit_col)
        return marked.filter(~F.col(hit_col)).drop(hit_col), marked.filter(
            F.col(hit_col)
        ).drop(hit_col)

    def mark(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether each row's key may be in the filter."""
        hash_col, block_col, words_col = (
            unique_column_name(df, name) for name in ("hashed", "block", "words")
        )
        probed = df.withColumn(hash_col, F.when(key.isNotNull(), F.xxhash64(key))).join(
            F.broadcast(self._blocks.toDF(block_col, words_col)),
            self._block(F.col(hash_col)) == F.col(block_col),
            "left",
        )
        word_matches = (
            F.col(words_col)[f"word_{i}"].bitwiseAND(mask) == mask
            for i, mask in enumerate(_bits(F.col(hash_col)))
        )
        might_contain = F.coalesce(reduce(and_, word_matches), F.lit(False))
        return probed.withColumn(output_col, might_contain).drop(
            hash_col, block_col, words_col
        )

    def _block(self, key_hash: Column) -> Column:
        return F.shiftrightunsigned(key_hash, 10 * _WORDS_PER_BLOCK) % self.n_blocks


def bloom_prefilter(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` for a join to rows whose ``key`` is in ``other``, plus false positives."""
    return BlockedBloomFilter(other.select(key).toDF("key")).split(df, F.col(key))[1]


def bloom_anti_join(df: DataFrame, keys: DataFrame, key: Column) -> DataFrame:
    """Anti-join ``df`` against the ``key`` column of ``keys``, shuffling only possible matches."""
    unmatched, candidates = BlockedBloomFilter(keys).split(df, key)
    key_col = unique_column_name(df, "key")
    return unmatched.union(
        candidates.join(keys.toDF(key_col), key == F.col(key_col), "left_anti")
    )


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left-join ``df``, which may have skewed keys, to a table of any size with one row per key.

    Rows are salted by ``salt_by``. Only distinct (key, salt) pairs are hash-joined with ``lookup``,
    so a hot key contributes at most one row per shuffle partition. ``df`` is scanned twice.
    """
    salt_col = unique_column_name(df, unique_column_name(lookup, "salt"))
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(salt_col, F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    salted_lookup = (
        salted.select(key, salt_col).distinct().join(lookup.hint("shuffle_hash"), key)
    )
    return salted.join(salted_lookup, [key, salt_col], "left").drop(salt_col)


def _bits(key_hash: Column) -> list[Column]:
    """Return a mask per word of a block, with one bit per 32-bit lane chosen by five hash bits."""

    def lane_mask(lane: int) -> Column:
        position = F.shiftrightunsigned(key_hash, 5 * lane).bitwiseAND(31) + 32 * (
            lane % 2
        )
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), position.cast("int")
        )

    return [
        lane_mask(2 * word).bitwiseOR(lane_mask(2 * word + 1))
        for word in range(_WORDS_PER_BLOCK)
    ]
