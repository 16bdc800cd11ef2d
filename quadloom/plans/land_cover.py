"""Train, evaluate and apply a land cover classifier using labelled ground points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadloom import storage
from quadloom.functions.crs import is_standard_crs
from quadloom.operators.classify import Classifier, train_classifier
from quadloom.operators.points import sample_chunks_at_points
from quadloom.schema import CHUNK_KEY
from quadloom.session import materialize
from quadloom.sources.outputs import publish, read_published


def classify_land_cover(
    chunks: DataFrame, points: DataFrame, is_holdout: Column, folder: str
) -> DataFrame:
    """Train a classifier on each point's colour and ``label``, then classify all true-colour cells.

    The model is published to ``model`` and the classified chunks to ``classes``, with class IDs in
    label order. Returns each point that has a colour sample, with its ``predicted`` label and its
    ``role``: ``unlabelled``, ``test`` if ``is_holdout`` excludes it from training, or ``train``.
    """
    role = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    labels = points.select("point_id", "label", role.alias("role")).distinct()
    samples = materialize(
        sample_chunks_at_points(chunks, points, bands_needed=3).join(labels, "point_id")
    )
    publish(
        train_classifier(samples.filter("role = 'train'")),
        storage.join_path(folder, "model"),
    )
    classifier = Classifier(
        read_published(points.sparkSession, storage.join_path(folder, "model"))
    )
    classified_chunks = classifier.classify_chunks(
        chunks.filter(is_standard_crs("crs"))
    )
    publish(
        classified_chunks.dropDuplicates(CHUNK_KEY),
        storage.join_path(folder, "classes"),
    )
    return samples.withColumn("predicted", classifier.predict("values"))
