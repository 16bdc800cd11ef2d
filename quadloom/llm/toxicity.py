"""Toxicity scoring with a factorization machine over hashed terms.

In addition to per-term weights, the model learns pairwise interactions, such as an insult combined
with the name of a group, which a linear model cannot express.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadloom.llm.examples import sample_labelled_examples
from quadloom.llm.factorization import FactorizationMachine, FitSettings
from quadloom.llm.words import hash_strings, split_terms, text_udf
from quadloom.session import materialize, temporary_tables

DEFAULT_THRESHOLD = 0.7
_HASH_BITS = 31
_PREFIX_LENGTHS = range(3, 8)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier whose ``machine`` has one feature per hashed term in ``terms``."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: str | Column) -> Column:
        """Return the probability that the whole text is toxic. Null is scored as empty text."""
        return text_udf(self.score_batch, "double", text)

    def score_batch(self, texts: pa.Array) -> pa.Array:
        features = _term_presence_matrix(_hashed_terms(texts), self.terms)
        return pa.array(self.machine.probabilities(features))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_terms: int = 1024,
    settings: FitSettings = FitSettings(),
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` documents that have a ``toxic`` value in ``labels``.

    Spark counts all their terms and selects the ``max_terms`` most over-represented in toxic texts,
    which bounds the size of the in-memory feature matrix. If there are no labelled documents, every
    text scores 0.5.
    """
    examples = sample_labelled_examples(docs, labels, "toxic", max_examples)
    term_hashes = text_udf(_hashed_terms, "array<int>", "text").alias("terms")
    with temporary_tables(docs.sparkSession):
        examples = materialize(examples.select("doc_id", "label", term_hashes))
        terms, uncertainty = _select_informative_terms(examples, max_terms)
        selected_terms = F.from_json(F.lit(str(terms.tolist())), "array<int>")
        table = examples.withColumn(
            "terms", F.array_intersect("terms", selected_terms)
        ).toArrow()
    table = table.sort_by("doc_id")
    features = _term_presence_matrix(table["terms"].combine_chunks(), terms)
    is_toxic = table["label"].to_numpy().astype(bool)
    return ToxicityModel(
        terms, FactorizationMachine.fit(features, is_toxic, settings, uncertainty)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 at or above ``threshold``) to each row, without a shuffle."""
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.score("text") < threshold)


def _hashed_terms(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct hashes of terms and term prefixes, which inflected forms share.

    Base hashes are even. A term or prefix that repeats within a text also emits its hash plus one.
    """
    terms = split_terms(texts)
    row_bits = terms.owners() << _HASH_BITS
    lengths = pc.utf8_length(terms.vocabulary).to_numpy()

    def pack_row_hashes(hashes: np.ndarray, longer_than: int) -> np.ndarray:
        short_hashes = (hashes >> (65 - _HASH_BITS) << 1).astype(np.int64)
        return (row_bits | short_hashes[terms.codes])[
            (lengths > longer_than)[terms.codes]
        ]

    packed = [pack_row_hashes(hash_strings(terms.vocabulary), 0)]
    for length in _PREFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(
            terms.vocabulary, 0, length
        ).dictionary_encode()
        packed.append(
            pack_row_hashes(
                ~hash_strings(prefixes.dictionary)[prefixes.indices.to_numpy()], length
            )
        )
    pairs = np.sort(np.concatenate(packed))
    pairs += np.diff(pairs, prepend=-1) == 0
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << _HASH_BITS)
    values = pairs & ((1 << _HASH_BITS) - 1)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))


def _term_presence_matrix(term_hashes: pa.ListArray, terms: np.ndarray) -> np.ndarray:
    """Build a boolean matrix marking which of ``terms`` each list contains."""
    columns = pc.index_in(term_hashes.flatten(), pa.array(terms))
    rows = term_hashes.value_parent_indices().filter(columns.is_valid())
    matrix = np.zeros((len(term_hashes), len(terms)), bool)
    matrix[rows.to_numpy(), columns.drop_null().to_numpy()] = True
    return matrix


def _select_informative_terms(
    examples: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-ranked terms that occur in two or more toxic texts, and their uncertainty.

    Terms are ranked by the log-likelihood ratio (LLR) of their toxic rate against the base rate.
    The best of n terms reaches about ln n by chance, so uncertainty is 1 at that value and is
    inversely proportional to the squared LLR.
    """
    base_rate = examples.agg(F.avg(F.col("label").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int32), np.zeros(0)
    counts = materialize(
        examples.select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count_if("label").alias("toxic"),
            F.count_if(~F.col("label")).alias("clean"),
        )
    )
    n_toxic, n_clean = F.col("toxic"), F.col("clean")
    rate = n_toxic / (n_toxic + n_clean)
    llr = n_toxic * F.ln(rate / base_rate) + F.zeroifnull(
        n_clean * F.ln((1 - rate) / (1 - base_rate))
    )
    top_terms = (
        counts.filter((n_toxic >= 2) & (rate > base_rate))
        .select("term", F.greatest(llr, F.lit(1e-3)).alias("evidence"))
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()
    )
    uncertainty = np.square(np.log1p(counts.count()) / top_terms["evidence"].to_numpy())
    return top_terms["term"].to_numpy(), uncertainty
