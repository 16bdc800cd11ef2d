"""Build and sketch word shingle sets, and find similar pairs between blocks of sets."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quadloom.llm import hyperminhash
from quadloom.llm.words import hash_windows, counts_to_offsets, split_words

SKETCH_SCHEMA = (
    "n_shingles bigint, fingerprint binary, registers binary, bands array<bigint>"
)


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace and ASCII-lowercased.
    A text with fewer words is a single shingle, and a text with no words has none. Shingles are
    compared by 64-bit hash. LSH banding and the sketch estimate each have a false negative rate of
    ``miss_rate`` for pairs exactly at the threshold, and a much lower one for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingles need a word, and percent and miss rate must be in range"
            )
        hyperminhash.choose_bands(self.threshold, self.miss_rate)

    @property
    def threshold(self) -> float:
        return self.percent / 100

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        hashes, offsets = self._sets(texts)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``SKETCH_SCHEMA`` struct per text. Equal fingerprints mean equal sets."""
        hashes, offsets = self._sets(texts)
        registers = hyperminhash.sketch_sets(hashes, np.diff(offsets))
        n_bands, band_width = hyperminhash.choose_bands(self.threshold, self.miss_rate)
        keys = (
            hyperminhash.band_keys(registers, n_bands, band_width)
            .ravel()
            .view(np.int64)
        )
        columns = {
            "n_shingles": np.diff(offsets),
            "fingerprint": [
                xxhash.xxh3_128_digest(s) for s in np.split(hashes, offsets[1:-1])
            ],
            "registers": [row.tobytes() for row in registers],
            "bands": pa.ListArray.from_arrays(
                np.arange(len(texts) + 1, dtype="i4") * n_bands, keys
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def spanning_links(self, members: list[dict]) -> Iterator[tuple[int, int]]:
        """Yield spanning forest edges between the ``label``s of members with similar ``shingles``.

        Each query member (``asks``) is compared with every target member (``answers``) not yet in
        its component. Candidates that pass the sketch filter are verified on their full sets.
        """
        labels, is_query, is_target = (
            np.array([member[name] for member in members])
            for name in ("label", "asks", "answers")
        )
        registers = np.stack(
            [np.frombuffer(member["registers"], np.uint16) for member in members]
        )
        bitsets = _ShingleBitsets([member["shingles"] for member in members])
        for i in np.flatnonzero(is_query):
            # Similarity is symmetric, so skip the reverse comparison within a block.
            is_target[i] = False
            candidates = np.flatnonzero(is_target & (labels != labels[i]))
            estimates, n_buckets = hyperminhash.estimate_jaccard(
                registers[i],
                bitsets.sizes[i],
                registers[candidates],
                bitsets.sizes[candidates],
            )
            margin = np.sqrt(-math.log(self.miss_rate) / (2 * n_buckets))
            candidates = candidates[estimates + margin >= self.threshold]
            if not len(candidates):
                continue
            intersection = bitsets.shared(i, candidates)
            union = bitsets.sizes[i] + bitsets.sizes[candidates] - intersection
            matched = np.unique(
                labels[candidates[100 * intersection >= self.percent * union]]
            )
            yield from ((int(labels[i]), label) for label in matched.tolist())
            labels[np.isin(labels, matched)] = labels[i]

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes, and the offset of each set."""
        words = split_words(pc.ascii_lower(texts))
        hashes, positions = words.padded_hashes(self.shingle_words)
        windows = hash_windows(hashes, range(self.shingle_words))[positions]
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        per_text = [
            np.sort(windows[start : start + n])
            for start, n in zip(words.offsets, counts)
        ]
        shingles = np.concatenate(per_text)
        offsets = counts_to_offsets(counts)
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], counts_to_offsets(is_first)[offsets]


class _ShingleBitsets:
    """The shingle sets of one block, encoded as bitsets for computing intersection sizes."""

    def __init__(self, sets: list[np.ndarray]):
        self._sets = sets
        self.sizes = np.array([len(shingles) for shingles in sets])

    def shared(self, index: int, candidates: np.ndarray) -> np.ndarray:
        nonzero_cols = np.flatnonzero(self._bits[index])
        common = (
            self._bits[np.ix_(candidates, nonzero_cols)]
            & self._bits[index, nonzero_cols]
        )
        return np.bitwise_count(common).sum(axis=1, dtype=np.int64)

    @cached_property
    def _bits(self) -> np.ndarray:
        """Bit matrix with one row per set and one bit per shingle that occurs in multiple sets."""
        codes = (
            pa.array(np.concatenate(self._sets)).dictionary_encode().indices.to_numpy()
        )
        is_shared = np.bincount(codes) > 1
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)[is_shared[codes]]
        bit_indices = counts_to_offsets(is_shared)[codes[is_shared[codes]]]
        bits = np.zeros((len(self.sizes), is_shared.sum() // 64 + 1), np.uint64)
        flat_indices = rows * bits.shape[1] + bit_indices // 64
        np.add.at(
            bits.ravel(),
            flat_indices,
            np.uint64(1) << (bit_indices % 64).astype(np.uint64),
        )
        return bits
