"""Exact BPE token counting that skips merges wherever possible."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from quadloom.llm.expressions import null_to_empty
from quadloom.llm.inputs import read_vocabulary
from quadloom.llm.words import split_words, text_udf

_MAX_CACHED_WORDS = 1 << 18
_MAX_CACHED_WORD_CHARS = 32


class TokenCounter:
    """Counts the tokens a ``tokenizers`` BPE tokenizer produces, without adding special tokens.

    A vocabulary entry is not necessarily a single token, because the merge rules may split it
    differently. Each entry is therefore encoded once, and those that round-trip are stored in
    ``whole_tokens``. Pre-tokens in that set count as one token; only the rest go through BPE.
    """

    def __init__(self, tokenizer: Tokenizer):
        model = tokenizer.model
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if (
            not isinstance(model, models.BPE)
            or model.dropout
            or not tokenizer.pre_tokenizer
        ):
            raise ValueError(
                "counting needs a BPE model without dropout, and a pre-tokenizer"
            )
        if any(
            t.normalized or t.single_word or t.lstrip or t.rstrip for t in added_tokens
        ):
            raise ValueError("added tokens must match exactly as they are written")
        self._tokenizer = tokenizer
        literals = sorted((t.content for t in added_tokens), key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, literals)) or "(?!)")
        self.whole_tokens = frozenset(self._prove_whole_tokens())
        self._word_by_word = self._drops_white_space() and not re.search(
            r"\s", "".join(literals)
        )

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> TokenCounter:
        return cls(Tokenizer.from_buffer(read_vocabulary(name, folder)))

    def count(self, text: str) -> int:
        segments = self._added.split(text)
        whole_tokens = self.whole_tokens
        tokenize = self._tokenizer.model.tokenize
        total = len(segments) - 1
        for segment in segments:
            for pre_token in self._pre_tokens(segment):
                total += 1 if pre_token in whole_tokens else len(tokenize(pre_token))
        return total

    def count_batch(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text, encoding each distinct word once if whitespace only delimits."""
        if not self._word_by_word:
            return np.fromiter(map(self.count, texts.to_pylist()), np.int64)
        words = split_words(texts)
        cached_count = self._cached_count
        counts = (
            (
                cached_count(word)
                if len(word) <= _MAX_CACHED_WORD_CHARS
                else self.count(word)
            )
            for word in words.vocabulary.to_numpy(zero_copy_only=False)
        )
        return words.total(np.fromiter(counts, np.int64))

    @cached_property
    def _cached_count(self) -> Callable[[str], int]:
        return lru_cache(_MAX_CACHED_WORDS)(self.count)

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_cached_count"
        }

    def _pre_tokens(self, text: str) -> list[str]:
        if normalizer := self._tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _prove_whole_tokens(self) -> Iterator[str]:
        model = self._tokenizer.model
        for entry, token_id in self._tokenizer.get_vocab(
            with_added_tokens=False
        ).items():
            stripped = entry.removesuffix(model.end_of_word_suffix or "")
            if [token.id for token in model.tokenize(stripped)] == [token_id]:
                yield stripped

    def _drops_white_space(self) -> bool:
        words = ["one", "two", "3", "4", "?", "!", "'s"]
        expected = [pre_token for word in words for pre_token in self._pre_tokens(word)]
        separators = [*" \t\n\v\f\r", "  ", "\n\n"]
        return all(
            self._pre_tokens(sep + sep.join(words) + sep) == expected
            for sep in separators
        )


def count_tokens(
    docs: DataFrame, counter: TokenCounter, limit: int = 2048
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to every row, without a shuffle.

    Texts are not truncated, and a null text is treated as empty. A special token string counts as
    a single token.
    """
    counter_bc = docs.sparkSession.sparkContext.broadcast(counter)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(counter_bc.value.count_batch(texts))

    size_cols = {
        "n_bytes": F.octet_length(null_to_empty("text")).cast("bigint"),
        "n_tokens": text_udf(count_batch, "bigint", "text"),
    }
    return docs.withColumns(size_cols).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
