"""From raw documents to packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last preserve the input schema, including extra columns. Every stage treats null text as
empty and a null id or source as a regular value, and returns an empty result for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from quadloom.llm.decontamination import drop_contaminated
from quadloom.llm.inputs import load_table
from quadloom.llm.near_duplicates import drop_near_duplicates
from quadloom.llm.queries import pack_for_training, toxicity_model, training_mix
from quadloom.llm.toxicity import drop_toxic
from quadloom.session import create_session, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels; keep all if none exist."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, of each group that shares 80% of five-word shingles."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by the training mix and shuffle within shards, dropping rows with no words."""
    return training_mix(docs).apply(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return one row per packed sequence."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result as Parquet in shared scratch space."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the packed sequences")
    args = parser.parse_args()
    run(create_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
