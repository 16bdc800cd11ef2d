"""Tokenize documents and pack them into fixed-length training sequences.

A document is split only if it exceeds the sequence length, and no tokens are dropped. Each task
packs its own partition one shard at a time, so neither texts nor tokens are shuffled.

Each shard is stored as two NumPy files. ``<name>.ids.npy`` is the token id matrix, one sequence per
row, and can be memory-mapped. ``<name>.index.npz`` holds the remaining ``Shard`` arrays. Only
shards listed in the folder's ``manifest`` table are valid; a failed task may leave orphaned files.
"""

from __future__ import annotations

import base64
import io
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadloom import storage
from quadloom.batches import parse_schema, flat_map, map_partitions
from quadloom.llm.bin_packing import best_fit_decreasing
from quadloom.llm.expressions import null_to_empty
from quadloom.llm.inputs import read_vocabulary
from quadloom.llm.words import counts_to_offsets
from quadloom.session import qualify_path, repartition_by_keys, write_and_read

# Pre-tokenization regex used by GPT-2-style byte-level BPE tokenizers.
BYTE_BPE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

MANIFEST_SCHEMA = (
    "shard string, n_documents bigint, n_sequences bigint, n_tokens bigint"
)
SEQUENCES_SCHEMA = (
    "shard string, sequence int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_numbers array<bigint>, "
    "doc_offsets array<bigint>"
)

_SLICE_CHARS = 1 << 17
_LAST_WORD_BOUNDARY = re.compile(r"(?s).+(?= \S)")


def load_encoding(
    name: str, folder: str | None = None, pattern: str = BYTE_BPE_PATTERN
) -> tiktoken.Encoding:
    """Load a byte-level BPE from a ranks file, using the next id for end-of-text and padding."""
    entries = map(bytes.split, read_vocabulary(name, folder).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    specials = {"<|endoftext|>": max(ranks.values()) + 1}
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=specials
    )


@dataclass(frozen=True)
class Shard:
    """Packed sequences and an index of their document segments.

    ``position_ids`` restart at 0 for each segment and are 0 for padding. Sequence i contains the
    segments from ``first_segments[i]`` up to ``first_segments[i + 1]``. Each segment ends at
    ``segment_ends`` within its sequence and starts at token ``doc_offsets`` of document
    ``doc_numbers``. ``doc_numbers`` indexes into ``doc_ids``, whose validity mask is ``has_id``.
    """

    input_ids: np.ndarray
    position_ids: np.ndarray
    first_segments: np.ndarray
    segment_ends: np.ndarray
    doc_numbers: np.ndarray
    doc_offsets: np.ndarray
    doc_ids: np.ndarray
    has_id: np.ndarray

    @classmethod
    def pack(
        cls, documents: list[tuple[int | None, np.ndarray]], seq_len: int, pad_id: int
    ) -> Shard:
        doc_ids, tokens = zip(*documents)
        segments = [
            (doc_idx, offset, min(seq_len, len(doc_tokens) - offset))
            for doc_idx, doc_tokens in enumerate(tokens)
            for offset in range(0, len(doc_tokens), seq_len)
        ]
        segments = np.array(segments)
        rows = best_fit_decreasing(segments[:, 2], seq_len)
        order = np.argsort(rows, kind="stable")
        rows, (doc_indices, offsets, sizes) = rows[order], segments[order].T
        first_segments = counts_to_offsets(np.bincount(rows))
        cum_sizes = counts_to_offsets(sizes)
        ends = cum_sizes[1:] - cum_sizes[first_segments[rows]]
        input_ids = np.full((rows[-1] + 1, seq_len), pad_id, tokens[0].dtype)
        positions = np.arange(seq_len, dtype=_unsigned_dtype(seq_len - 1))
        position_ids = np.zeros(input_ids.shape, positions.dtype)
        for row, end, doc_idx, offset, size in np.stack(
            [rows, ends, doc_indices, offsets, sizes], 1
        ):
            input_ids[row, end - size : end] = tokens[doc_idx][offset : offset + size]
            position_ids[row, end - size : end] = positions[:size]
        doc_ids = pa.array(doc_ids, pa.int64())
        id_arrays = doc_ids.fill_null(0).to_numpy(), np.asarray(doc_ids.is_valid())
        return cls(
            input_ids,
            position_ids,
            first_segments,
            ends,
            doc_indices,
            offsets,
            *id_arrays,
        )

    def save(self, folder: str, prefix: str) -> str:
        """Write the shard under a content-hashed name, so task retries cannot mix up its files."""
        arrays = dict(vars(self))
        digest = xxhash.xxh3_64()
        for array in arrays.values():
            digest.update(array.tobytes())
        name = f"{prefix}-{digest.hexdigest()}"
        ids_buffer = io.BytesIO()
        index_buffer = io.BytesIO()
        np.save(ids_buffer, arrays.pop("input_ids"))
        np.savez_compressed(index_buffer, **arrays)
        tmp_path = storage.join_path(
            folder, f".{name}-{TaskContext.get().taskAttemptId()}"
        )
        for suffix, buffer in (("ids.npy", ids_buffer), ("index.npz", index_buffer)):
            storage.write_file(
                storage.join_path(folder, f"{name}.{suffix}"),
                buffer.getvalue(),
                tmp_path,
            )
        return name

    @classmethod
    def load(cls, folder: str, name: str) -> Shard:
        def load_file(suffix: str):
            with storage.open_file(
                storage.join_path(folder, f"{name}.{suffix}")
            ) as file:
                return np.load(io.BytesIO(file.read()))

        return cls(load_file("ids.npy"), **load_file("index.npz"))

    def sequences(self) -> Iterator[dict]:
        doc_ids = np.where(self.has_id, self.doc_ids.astype(object), None)[
            self.doc_numbers
        ]
        for row, (start, end) in enumerate(
            zip(self.first_segments, self.first_segments[1:])
        ):
            yield {
                "sequence": row,
                "n_tokens": self.segment_ends[end - 1],
                "input_ids": self.input_ids[row].tobytes(),
                "position_ids": self.position_ids[row].tobytes(),
                "cu_seqlens": [0, *self.segment_ends[start:end].tolist()],
                "doc_ids": doc_ids[start:end].tolist(),
                "doc_numbers": self.doc_numbers[start:end].tolist(),
                "doc_offsets": self.doc_offsets[start:end].tolist(),
            }


def write_token_shards(
    docs: DataFrame,
    folder: str,
    encoding: tiktoken.Encoding,
    sequence_length: int = 2048,
    shard_tokens: int = 1 << 22,
) -> DataFrame:
    """Pack documents into shards in a new ``folder`` and return the manifest (``MANIFEST_SCHEMA``).

    A shard is flushed once it reaches ``shard_tokens``, which bounds task memory. Every row is
    treated as a document, including duplicates and null ids, and ends with the end-of-text token;
    a null or empty text yields only that token. Special token strings are encoded as plain text.
    """
    if min(sequence_length, shard_tokens) < 1:
        raise ValueError("sequences and shards must hold at least one token")
    folder = qualify_path(docs.sparkSession, folder)
    encoding_bc = docs.sparkSession.sparkContext.broadcast(encoding)

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        encoded = (
            (row["doc_id"], _encode_text(row["text"], encoding_bc.value))
            for row in rows
        )
        for shard_idx, documents in enumerate(
            _group_into_shards(encoded, shard_tokens)
        ):
            shard = Shard.pack(documents, sequence_length, encoding_bc.value.eot_token)
            yield {
                "shard": shard.save(
                    folder, f"{TaskContext.get().partitionId():06d}-{shard_idx:04d}"
                ),
                "n_documents": len(documents),
                "n_sequences": len(shard.input_ids),
                "n_tokens": sum(len(tokens) for _, tokens in documents),
            }

    texts = docs.select(
        "doc_id", F.make_valid_utf8(null_to_empty("text")).alias("text")
    )
    manifest = map_partitions(texts, write_partition, parse_schema(MANIFEST_SCHEMA))
    return write_and_read(manifest, storage.join_path(folder, "manifest"))


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored shards as one row per sequence (``SEQUENCES_SCHEMA``).

    ``input_ids`` and ``position_ids`` are little-endian uint16, or uint32 if the values need more
    than 16 bits. ``cu_seqlens`` is 0 followed by the end offset of each segment.
    """
    folder = qualify_path(spark, folder)

    def read_shard(row: dict) -> Iterator[dict]:
        return (
            row | sequence for sequence in Shard.load(folder, row["shard"]).sequences()
        )

    shard_names = (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(storage.join_path(folder, "manifest"))
        .select("shard")
    )
    return flat_map(
        repartition_by_keys(shard_names, "shard"),
        read_shard,
        parse_schema(SEQUENCES_SCHEMA),
    )


def _unsigned_dtype(max_value: int) -> np.dtype:
    return np.dtype("<u2" if max_value < 1 << 16 else "<u4")


def _encode_text(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    dtype = _unsigned_dtype(encoding.max_token_value)
    chunks = [
        encoding.encode_to_numpy(chunk, disallowed_special=())
        for chunk in _split_text(text)
    ]
    return np.concatenate(
        [*chunks, [encoding.eot_token]], dtype=dtype, casting="unsafe"
    )


def _split_text(text: str) -> Iterator[str]:
    """Chunk the text, at word boundaries where possible, to avoid a tokenizer stack overflow."""
    start = 0
    while len(text) - start > _SLICE_CHARS:
        boundary = _LAST_WORD_BOUNDARY.match(text, start, start + _SLICE_CHARS)
        end = boundary.end() if boundary else start + _SLICE_CHARS
        yield text[start:end]
        start = end
    yield text[start:]


def _group_into_shards(
    documents: Iterable[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    """Batch documents until ``shard_tokens`` is reached; a minimum size covers their overhead."""
    batch, batch_tokens = [], 0
    for document in documents:
        batch.append(document)
        batch_tokens += max(len(document[1]), 32)
        if batch_tokens >= shard_tokens:
            yield batch
            batch, batch_tokens = [], 0
    if batch:
        yield batch
