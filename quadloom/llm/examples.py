"""Select labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """Flag a deterministic third of all ids as the holdout set for evaluation."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents as ``doc_id``, boolean ``label`` and ``text``.

    Sampling is uniform and deterministic. Null ids and labels are excluded. An id with multiple
    labels gets the majority label (true on a tie); one with multiple texts gets the minimum text.
    """
    majority_label = F.avg(F.col(label_col).cast("int")) >= 0.5
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(majority_label.alias("label"))
        .dropna()
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
