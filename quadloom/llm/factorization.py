"""A sparse factorization machine for binary features (Rendle, 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BATCH_ROWS = 256


@dataclass(frozen=True)
class FitSettings:
    """Hyperparameters for fitting ``rank`` factors per feature in ``steps`` proximal AdaGrad steps.

    Penalties are relative to the summed log loss: L1 on the weights and group lasso on each
    feature's factors, so uninformative features shrink to exactly zero. ``dropout`` is the fraction
    of features masked in each step, which spreads weight across co-occurring features.
    """

    rank: int = 8
    steps: int = 2000
    weight_rate: float = 1.0
    factor_rate: float = 0.5
    weight_penalty: float = 0.1
    factor_penalty: float = 2.0
    dropout: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as a bias plus feature weights plus pairwise dot products of factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict a probability for each row of a binary matrix with one column per feature."""
        return self._evaluate(*np.nonzero(features), len(features))[0]

    def _evaluate(
        self, row_ids: np.ndarray, feature_ids: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability and factor sum, whose square yields the pairwise terms."""
        factor_sums = _sum_by_group(row_ids, self.factors[feature_ids], n_rows)
        linear_terms = self.weights - np.square(self.factors).sum(axis=1) / 2
        log_odds = self.bias + np.bincount(row_ids, linear_terms[feature_ids], n_rows)
        return (
            1 + np.tanh(log_odds / 2 + np.square(factor_sums).sum(axis=1) / 4)
        ) / 2, factor_sums

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        settings: FitSettings = FitSettings(),
        penalty_scale: np.ndarray | float = 1.0,
    ) -> FactorizationMachine:
        """Fit boolean features to boolean labels; ``penalty_scale`` scales each weight's penalty.

        With no features or only one class, the model predicts the smoothed positive rate.
        """
        (n_rows, n_features), n_positives = features.shape, labels.sum()
        prior = float(np.log((n_positives + 1) / (n_rows - n_positives + 1)))
        if not n_features or n_positives in (0, n_rows):
            return cls(
                prior, np.zeros(n_features), np.zeros((n_features, settings.rank))
            )
        rng = np.random.default_rng(settings.seed)
        bias = _AdaGradParameters(np.full((1, 1), prior), settings.weight_rate, 0)
        weights = _AdaGradParameters(
            np.zeros((n_features, 1)),
            settings.weight_rate,
            np.reshape(penalty_scale, (-1, 1)) * settings.weight_penalty / n_rows,
        )
        factors = _AdaGradParameters(
            rng.normal(0, 0.03, (n_features, settings.rank)),
            settings.factor_rate,
            settings.factor_penalty / n_rows,
        )
        for _ in range(settings.steps):
            batch = rng.choice(n_rows, min(n_rows, _BATCH_ROWS), replace=False)
            row_ids, feature_ids = np.divmod(
                np.flatnonzero(features[batch]), n_features
            )
            keep_mask = rng.random(len(feature_ids)) >= settings.dropout
            row_ids = row_ids[keep_mask]
            feature_ids = feature_ids[keep_mask]
            model = cls(bias.values[0, 0], weights.values[:, 0], factors.values)
            probabilities, factor_sums = model._evaluate(
                row_ids, feature_ids, len(batch)
            )
            errors = (probabilities - labels[batch])[:, None] / len(batch)
            weight_grad = _sum_by_group(feature_ids, errors[row_ids], n_features)
            factor_sum_grad = _sum_by_group(
                feature_ids, (errors * factor_sums)[row_ids], n_features
            )
            bias.descend(errors.sum(keepdims=True))
            weights.descend(weight_grad)
            factors.descend(factor_sum_grad - weight_grad * factors.values)
        return cls(float(bias.values[0, 0]), weights.values[:, 0], factors.values)


class _AdaGradParameters:
    """A parameter matrix with per-row AdaGrad step sizes and row-wise soft thresholding."""

    def __init__(
        self, values: np.ndarray, learning_rate: float, penalty: np.ndarray | float
    ):
        self.values = values
        self._squares = np.full((len(values), 1), 1e-6)
        self._rate, self._penalty = learning_rate, penalty

    def descend(self, gradient: np.ndarray) -> None:
        self._squares += np.square(gradient).sum(axis=1, keepdims=True)
        step_size = self._rate / np.sqrt(self._squares)
        updated = self.values - step_size * gradient
        norm = np.sqrt(np.square(updated).sum(axis=1, keepdims=True)) + 1e-12
        self.values = updated * np.maximum(0, 1 - step_size * self._penalty / norm)


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the rows of ``values`` within each of ``n_groups`` groups."""
    sums = np.zeros((n_groups, values.shape[1]))
    for column in range(values.shape[1]):
        sums[:, column] = np.bincount(group_ids, values[:, column], n_groups)
    return sums
