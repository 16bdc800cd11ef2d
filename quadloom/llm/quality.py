"""Quality filters: two fixed rules and an interpretable decision list learned from labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadloom.llm.decision_list import DecisionList, learn_decision_list
from quadloom.llm.examples import sample_labelled_examples
from quadloom.llm.expressions import unique_column_name
from quadloom.llm.words import Words, split_words, text_udf

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_upper_words",
    "n_letterless_words",
    "n_sentences",
)
# Features available to the rules besides the word count, as (numerator, denominator) columns.
RATIO_COLUMNS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "words_per_sentence": ("n_words", "n_sentences"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``RATIO_COLUMNS`` for each full text; all are 0 if it has no words.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. Symbols
    are ``#*$%&|<>``. Blank lines are ignored, and a line is a duplicate if it equals an earlier
    one. Repeated words are those covered by a word trigram that occurs at least twice.
    """
    counts_col = unique_column_name(docs, "counts")
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    ratios = {
        name: F.col(a) / F.greatest(b, F.lit(1))
        for name, (a, b) in RATIO_COLUMNS.items()
    }
    return (
        docs.withColumn(counts_col, text_udf(_count, schema, "text"))
        .withColumns({name: F.col(counts_col)[name] for name in COUNT_COLUMNS})
        .withColumns(ratios)
        .drop(counts_col)
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules that identify documents whose ``quality`` in ``labels`` is 0.

    The rules are fitted in memory on the statistics of at most ``max_examples`` labelled
    documents. No rules are learned unless both classes are present.
    """
    examples = text_statistics(
        sample_labelled_examples(docs, labels, "quality", max_examples)
    )
    feature_cols = [*RATIO_COLUMNS, "n_words"]
    table = (
        examples.select("doc_id", "label", *feature_cols).toArrow().sort_by("doc_id")
    )
    features = {name: table[name].to_numpy().astype(float) for name in feature_cols}
    return learn_decision_list(features, ~table["label"].to_numpy().astype(bool))


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the ``text_statistics`` columns, ``base_failed``, ``rule`` and ``kept`` to every row.

    ``base_failed`` flags texts with too few words (including null and empty texts) or too many
    repeated words. ``rule`` describes the first learned rule that rejects the text. A document is
    kept if neither applies. Rows are evaluated independently, without a shuffle.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | is_repetitive
    return (
        text_statistics(docs)
        .withColumns({"base_failed": base_failed, "rule": rules.first_match()})
        .withColumn("kept", ~F.col("base_failed") & F.isnull("rule"))
    )


def _count(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    vocab = words.vocabulary
    has_word = np.asarray(pc.invert(pc.ascii_is_space(lines.vocabulary)))
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(vocab)),
        "n_symbols": words.total(pc.count_substring_regex(vocab, "[#*$%&|<>]")),
        "n_lines": lines.total(has_word),
        "n_dup_lines": lines.total(has_word) - _distinct_words(lines).total(has_word),
        "n_repeat_words": _count_repeated_words(words),
        "n_distinct_words": _distinct_words(words).counts,
        "n_upper_words": words.total(pc.utf8_is_upper(vocab)),
        "n_letterless_words": words.total(
            pc.invert(pc.match_substring_regex(vocab, r"\pL"))
        ),
        "n_sentences": words.total(pc.match_substring_regex(vocab, "[.!?]$")),
    }
    return pa.StructArray.from_arrays(
        [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _distinct_words(words: Words) -> Words:
    """Deduplicate the words within each text."""
    vocab_size = max(1, len(words.vocabulary))
    keys = np.sort(words.owners() * vocab_size + words.codes)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    offsets = np.searchsorted(keys, np.arange(len(words.offsets)) * vocab_size)
    return Words(words.vocabulary, keys % vocab_size, offsets)


def _count_repeated_words(words: Words, ngram_size: int = 3) -> np.ndarray:
    text_indices = words.owners()
    starts = np.flatnonzero(
        text_indices[: 1 - ngram_size] == text_indices[ngram_size - 1 :]
    )
    # Dictionary-encode prefixes one word at a time to get unique n-gram ids without hashing.
    ngram_ids = text_indices[starts]
    for i in range(ngram_size):
        prefix_keys = (
            ngram_ids.astype(np.int64) * len(words.vocabulary) + words.codes[starts + i]
        )
        ngram_ids = pa.array(prefix_keys).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[repeated_starts[:, None] + np.arange(ngram_size)] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.counts))
