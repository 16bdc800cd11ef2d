"""Dictionary-encoded tokenization of text batches, and Arrow UDF helpers to process them in NumPy.

String operations run once per distinct word in a batch. Everything else is arithmetic on codes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadloom.batches import settle_worker
from quadloom.llm.expressions import null_to_empty
from quadloom.session import configure_session

BATCH_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 256
_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class Words:
    """A tokenized batch, where text i is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> Words:
        """Dictionary-encode lists of tokens, dropping empty strings."""
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(non_empty).dictionary_encode()
        offsets = counts_to_offsets(non_empty)[
            counts_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``vocab_values``, one value per vocabulary entry, over the tokens of each text."""
        return np.diff(
            counts_to_offsets(np.asarray(vocab_values)[self.codes])[self.offsets]
        )

    def padded_hashes(self, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token hashes with ``padding`` zeros around each text, and each token's position."""
        positions = np.arange(len(self.codes)) + padding * (self.owners() + 1)
        hashes = np.zeros(len(self.codes) + padding * len(self.offsets), np.uint64)
        hashes[positions] = hash_strings(self.vocabulary)[self.codes]
        return hashes, positions


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace."""
    return Words.from_lists(pc.ascii_split_whitespace(texts))


def split_terms(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters and digits."""
    words = split_words(texts)
    lowered = pc.utf8_lower(words.vocabulary)
    terms = Words.from_lists(pc.split_pattern_regex(lowered, _TERM_SEPARATOR_PATTERN))
    counts = terms.counts[words.codes]
    starts = counts_to_offsets(counts)
    indices = np.arange(starts[-1]) + np.repeat(
        terms.offsets[words.codes] - starts[:-1], counts
    )
    return Words(terms.vocabulary, terms.codes[indices], starts[words.offsets])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``counts`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_windows(
    hashes: np.ndarray, offsets: Iterable[int], seed: int = 0
) -> np.ndarray:
    """Hash each complete sliding window, combining the values at ``offsets`` from its start."""
    offsets = list(offsets)
    n_windows = max(0, len(hashes) - max(offsets))
    window_hashes = np.full(n_windows, seed, np.uint64)
    for offset in offsets:
        window_hashes ^= hashes[offset : offset + n_windows]
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes ^= window_hashes >> np.uint64(32)
    return window_hashes


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: str | Column
) -> Column:
    """Apply ``func`` to batches of whole texts as an Arrow UDF. It must return one value per text."""
    configure_session(SparkSession.active())

    def evaluate(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        settle_worker()
        for batch in _rebatch_by_size(
            pa.record_batch({"text": array}) for array in arrays
        ):
            yield func(batch["text"])

    evaluate.__name__ = func.__name__
    return F.arrow_udf(evaluate, return_type)(_sanitize_utf8(text))


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map ``func`` over the record batches of ``df``, which must have a ``text`` column."""
    configure_session(df.sparkSession)

    def evaluate(batches):
        settle_worker()
        for batch in _rebatch_by_size(batches):
            yield from pa.table(func(batch)).to_batches(4096)

    evaluate.__name__ = func.__name__
    return df.withColumn("text", _sanitize_utf8("text")).mapInArrow(evaluate, schema)


def _sanitize_utf8(text: str | Column) -> Column:
    return F.make_valid_utf8(null_to_empty(text))


def _rebatch_by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that exceed ``BATCH_BYTES`` by at most their last text."""
    pending, remaining_bytes = [], BATCH_BYTES
    for batch in batches:
        byte_offsets = counts_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            end = min(
                len(batch),
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
            )
            pending.append(batch.slice(start, end - start))
            remaining_bytes -= byte_offsets[end] - byte_offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], BATCH_BYTES
    if pending:
        yield pa.concat_batches(pending)
