"""Test token counts against the tokenizer's own output."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from quadloom.llm.inputs import read_vocabulary
from quadloom.llm.queries import token_counts
from quadloom.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import (
    to_multiset,
    create_df,
    make_edge_case_documents,
    read_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENT_STRATEGY = st.sampled_from(
    ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "'s", "\u0301", *" \n\t"]
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return Tokenizer.from_buffer(read_vocabulary(request.param))


@pytest.fixture(scope="module")
def counter(tokenizer):
    return TokenCounter(tokenizer)


def expected_token_counts(tokenizer, rows):
    for doc_id, text in rows:
        count = len(tokenizer.encode(text or "", add_special_tokens=False))
        yield doc_id, len((text or "").encode()), count, count > 2048


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.text(max_size=6) | TEXT_FRAGMENT_STRATEGY).map("".join), min_size=1
    )
)
def test_counts_match_tokenizer_for_arbitrary_text(tokenizer, counter, texts):
    expected = [
        count for _, _, count, _ in expected_token_counts(tokenizer, enumerate(texts))
    ]
    assert counter.count_batch(pa.array(texts)).tolist() == expected


def test_counts_edge_case_documents_and_preserves_columns(spark, tokenizer, counter):
    counts_df = count_tokens(
        with_conflicting_columns(create_df(spark, make_edge_case_documents())), counter
    )
    result_df = counts_df.filter("key = 'mine'").select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        expected_token_counts(tokenizer, make_edge_case_documents())
    )
    assert count_tokens(create_df(spark, []), counter).collect() == []


def test_sample_counts_match_tokenizer(spark, sample):
    tokenizer = Tokenizer.from_buffer(read_vocabulary("word_bpe_49k.json"))
    rows = read_rows(sample, "documents", "doc_id", "text")
    assert to_multiset(token_counts(spark, sample).collect()) == to_multiset(
        expected_token_counts(tokenizer, rows)
    )


def test_whole_tokens_exclude_vocabulary_entries_unreachable_by_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    counter = TokenCounter(tokenizer)
    assert counter.whole_tokens == vocabulary.keys() - {"abc"}
    assert counter.count("abc ab") == 3


def test_rejects_non_bpe_models():
    with pytest.raises(ValueError, match="BPE"):
        TokenCounter(Tokenizer(models.WordLevel({"a": 0}, "a")))
