"""Maximum-likelihood classification of true-colour cells.

Each class is a normal distribution over red, green and blue. The model is a table with one row
per class, so it is trained by a single aggregation and saved like any other table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadloom.batches import tile_udf
from quadloom.operators.joins import collect_if_small
from quadloom.operators.tiles import select_first_bands
from quadloom.raster.tile import Tile
from quadloom.schema import PACKED_TILE_SCHEMA
from quadloom.session import configure_session

# Each class covariance is shrunk towards the pooled variance with this many pseudo-samples, so that
# a class with few samples, or with identical ones, still has an invertible covariance.
_PRIOR_SAMPLE_COUNT = 4


def train_classifier(samples: DataFrame) -> DataFrame:
    """Compute the count ``n`` and the ``mean`` and ``covariance`` of ``values`` for each ``label``."""
    bands = [f"values[{band}]" for band in range(3)]
    means = ", ".join(f"avg({band})" for band in bands)
    covariances = ", ".join(f"covar_pop({a}, {b})" for a in bands for b in bands)
    return samples.groupBy("label").agg(
        F.count("*").alias("n"),
        F.expr(f"array({means}) AS mean"),
        F.expr(f"array({covariances}) AS covariance"),
    )


class Classifier:
    """A model table loaded for prediction. Classes are numbered in the order of ``labels``."""

    def __init__(self, model: DataFrame):
        configure_session(model.sparkSession)
        table = collect_if_small(model)
        if table is None:
            raise ValueError("the model has too many classes to send to every task")
        class_stats = table.sort_by("label").to_pydict()
        self.labels: list[str] = class_stats["label"]
        counts = np.array(class_stats["n"], np.float64)
        self._means = np.reshape(class_stats["mean"], (-1, 3, 1))
        scatter = (
            np.reshape(class_stats["covariance"], (-1, 3, 3)) * counts[:, None, None]
        )
        pooled_variance = (
            np.trace(scatter.sum(axis=0)) / (3 * max(counts.sum(), 1)) or 1.0
        )
        scatter += _PRIOR_SAMPLE_COUNT * pooled_variance * np.eye(3)
        covariance = scatter / (counts + _PRIOR_SAMPLE_COUNT)[:, None, None]
        self._whitening = np.linalg.inv(np.linalg.cholesky(covariance))
        self._penalties = np.linalg.slogdet(covariance)[1] - 2 * np.log(counts)

    def predict(self, values_col: str) -> Column:
        """Predict the label for an array column of band values, or null if there are no classes."""

        def predict_labels(*bands):
            classes = self._classify(np.stack([band.to_numpy(False) for band in bands]))
            indexes = pa.array(classes, from_pandas=True).cast(pa.int64())
            return pa.array(self.labels, pa.string()).take(indexes)

        return F.arrow_udf(predict_labels, "string")(
            *(F.get(values_col, band) for band in range(3))
        )

    def classify_chunks(self, chunks: DataFrame) -> DataFrame:
        """Replace each cell with its class index, dropping chunks with fewer than three bands."""

        def classify_cells(tile: Tile) -> Tile:
            classes = self._classify(tile.cells.reshape(3, tile.cells[0].size))
            return tile.with_cells(classes.reshape(tile.cells[:1].shape), "int32")

        classified_tile = tile_udf(classify_cells, PACKED_TILE_SCHEMA, "tile")
        return select_first_bands(chunks, 3).withColumn("tile", classified_tile)

    def _classify(self, colors: np.ndarray) -> np.ndarray:
        """Return the class index for each column of ``colors``, or NaN where a band is missing."""
        best_class = np.full(colors.shape[1], np.nan)
        min_cost = np.full(colors.shape[1], np.inf)
        for index, (mean, whitening) in enumerate(zip(self._means, self._whitening)):
            cost = (
                np.square(whitening @ (colors - mean)).sum(axis=0)
                + self._penalties[index]
            )
            best_class[cost < min_cost] = index
            min_cost = np.fmin(min_cost, cost)
        return best_class
