"""Test bin packing against a linear search and token shards for a lossless round trip."""

import time
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from quadloom.llm.bin_packing import best_fit_decreasing
from quadloom.llm.packing import load_encoding, read_token_shards, write_token_shards
from quadloom.llm.queries import packed_sequences
from tests.llm.support import (
    to_multiset,
    create_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoding():
    return load_encoding("byte_bpe_50k.tiktoken")


def unpack(sequences, encoding, sequence_length):
    """Yield each document's ID and tokens, validating the layout of every sequence."""
    segments_by_doc = defaultdict(list)
    for row in sequences:
        input_ids, position_ids = (
            np.frombuffer(buffer, "<u2") for buffer in (row.input_ids, row.position_ids)
        )
        assert (
            len(input_ids) == len(position_ids) == sequence_length
            and row.cu_seqlens[-1] == row.n_tokens
        )
        assert (input_ids[row.n_tokens :] == encoding.eot_token).all()
        segment_metadata = zip(
            pairwise(row.cu_seqlens), row.doc_ids, row.doc_numbers, row.doc_offsets
        )
        for (start, end), doc_id, doc_number, offset in segment_metadata:
            assert position_ids[start:end].tolist() == list(range(end - start))
            segments_by_doc[doc_id, row.shard, doc_number].append(
                (offset, input_ids[start:end].tolist())
            )
    for (doc_id, *_), segments in segments_by_doc.items():
        tokens = [token for _, segment in sorted(segments) for token in segment]
        assert (
            len(segments) == -(-len(tokens) // sequence_length)
            and tokens.pop() == encoding.eot_token
        )
        yield doc_id, tokens


@given(st.data(), st.integers(1, 70))
def test_each_item_is_assigned_to_best_fit_bin(data, capacity):
    lengths = np.array(data.draw(st.lists(st.integers(1, capacity))), int)
    bins = best_fit_decreasing(lengths, capacity)
    free_space = []
    for item in np.argsort(-lengths, kind="stable"):
        if not any(space >= lengths[item] for space in free_space):
            free_space.append(capacity)
        assert free_space[bins[item]] == min(
            space for space in free_space if space >= lengths[item]
        )
        free_space[bins[item]] -= lengths[item]


def test_packed_sample_matches_tokenizer_with_minimal_padding(spark, sample, encoding):
    sequences = packed_sequences(spark, sample).collect()
    rows = read_rows(sample, "documents", "doc_id", "text")
    expected = {doc_id: encoding.encode_ordinary(text) for doc_id, text in rows}
    assert dict(unpack(sequences, encoding, 2048)) == expected
    assert sum(row.n_tokens for row in sequences) > 0.98 * 2048 * len(sequences)


def test_edge_case_documents_round_trip_through_shards(spark, encoding, tmp_path):
    rows = make_edge_case_documents() + [
        (1, "<|endoftext|>"),
        (2, " a" * 127),
        (3, " " * 1_200_000 + "b"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    manifest = write_token_shards(
        docs_df, str(tmp_path), encoding, 128, shard_tokens=500
    ).collect()
    documents = list(
        unpack(read_token_shards(spark, str(tmp_path)).collect(), encoding, 128)
    )
    decoded = to_multiset(
        (doc_id, encoding.decode(tokens)) for doc_id, tokens in documents
    )
    assert decoded == to_multiset((doc_id, text or "") for doc_id, text in rows)
    assert dict(documents)[907] == encoding.encode_ordinary(
        generate_text("long", 40_000)
    )
    assert sum(shard.n_documents for shard in manifest) == len(rows)
    for shard in manifest:
        input_ids = np.load(tmp_path / f"{shard.shard}.ids.npy", mmap_mode="r")
        assert input_ids.shape == (shard.n_sequences, 128)


def test_task_retry_does_not_duplicate_documents(spark, encoding, tmp_path):
    def fail_first_attempt(batches):
        attempt = TaskContext.get().attemptNumber()
        for batch in batches:
            yield batch[::-1] if attempt else batch
        if not attempt:
            time.sleep(3)
            raise OSError("the executor is gone")

    rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(3000)]
    docs_df = (
        create_df(spark, rows)
        .coalesce(1)
        .mapInArrow(fail_first_attempt, "doc_id bigint, text string")
    )
    manifest_df = write_token_shards(
        docs_df, str(tmp_path), encoding, shard_tokens=20_000
    )
    documents = unpack(
        read_token_shards(spark, str(tmp_path)).collect(), encoding, 2048
    )
    assert (
        sorted((doc_id, encoding.decode(tokens)) for doc_id, tokens in documents)
        == rows
    )
    assert len(list(tmp_path.glob("*.npy"))) >= manifest_df.count()


def test_empty_input_writes_no_shards(spark, encoding, tmp_path):
    assert (
        write_token_shards(create_df(spark, []), str(tmp_path), encoding).collect()
        == []
    )
    assert read_token_shards(spark, str(tmp_path)).collect() == []
