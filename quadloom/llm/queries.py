"""Queries that run the text operators on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadloom.llm.decontamination import flag_contaminated
from quadloom.llm.examples import held_out
from quadloom.llm.inputs import load_table
from quadloom.llm.mixing import MixPlan, MixSettings, plan_mix, cyclic_weights
from quadloom.llm.near_duplicates import group_near_duplicates
from quadloom.llm.packing import load_encoding, read_token_shards, write_token_shards
from quadloom.llm.quality import apply_quality_rules, learn_quality_rules
from quadloom.llm.shingles import Similarity
from quadloom.llm.token_counts import TokenCounter, count_tokens
from quadloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from quadloom.session import new_scratch_folder


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 2,048 tokens."""
    counter = TokenCounter.from_file("word_bpe_49k.json", tokenizer_dir)
    counts = count_tokens(load_table(spark, data_dir, "documents"), counter)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words ``training_mix`` samples from each document, and for which shards."""
    return training_mix(load_table(spark, data_dir, "documents")).report()


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics and the results of the fixed and learned rules."""
    docs = load_table(spark, data_dir, "documents")
    flagged = apply_quality_rules(
        docs, learn_quality_rules(docs, _training_labels(spark, data_dir))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return flagged.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def packed_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences; see ``pack_for_training``."""
    return pack_for_training(load_table(spark, data_dir, "documents"), output_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    scored = score_toxicity(
        load_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the matching items."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    similarity = Similarity(shingle_words=3, percent=85)
    return group_near_duplicates(load_table(spark, data_dir, "documents"), similarity)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out set."""
    docs = load_table(spark, data_dir, "documents")
    return train_toxicity_model(docs, _training_labels(spark, data_dir))


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus, with at most two epochs and cyclic source weights 5, 2, 1."""
    return plan_mix(docs, cyclic_weights(5, 2, 1), MixSettings(share=1.5, max_epochs=2))


def pack_for_training(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write shards of 2,048-token sequences, by default to scratch space, and read them back."""
    output_dir = output_dir or new_scratch_folder(docs.sparkSession, "token-shards")
    write_token_shards(
        docs, output_dir, load_encoding("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return read_token_shards(docs.sparkSession, output_dir)


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "labels").filter(~held_out())
