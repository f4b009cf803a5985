"""A logistic factorization machine over binary features (Rendle, 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cellcast.llm.descent import optimize_adam, sigmoid

_BATCH_ROWS = 256
_MIN_STEPS = 400
_LEARNING_RATE = 0.05
_INIT_SCALE = 0.02
_BUCKETS_AT_FULL_VALUE = 64


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as ``bias`` plus the active features' weights and the pairwise dot products of their factors.

    The last ``buckets`` features are hash buckets. When many are active in a row, they are scaled down to a fixed L2
    norm so that spurious pairwise interactions don't dominate the other features.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    buckets: int = 0

    def _values(self, features: np.ndarray, dtype: type) -> np.ndarray:
        values = features.astype(dtype)
        hashed = values[:, len(self.weights) - self.buckets :]
        hashed *= np.sqrt(
            _BUCKETS_AT_FULL_VALUE
            / hashed.sum(axis=1, keepdims=True).clip(_BUCKETS_AT_FULL_VALUE)
        )
        return values

    def _forward(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # The pairwise interactions sum to (square of the factor sum - sum of the squared factors) / 2.
        self_terms = np.square(values) @ np.square(self.factors).sum(axis=1).astype(
            values.dtype
        )
        sums = values @ np.column_stack([self.weights, self.factors]).astype(
            values.dtype
        )
        return (
            sigmoid(
                self.bias
                + sums[:, 0]
                + (np.square(sums[:, 1:]).sum(axis=1) - self_terms) / 2
            ),
            sums[:, 1:],
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a binary feature matrix."""
        return self._forward(self._values(features, np.float64))[0]

    @classmethod
    def fit(
        cls,
        packed: np.ndarray,
        labels: np.ndarray,
        scales: np.ndarray,
        rank: int,
        epochs: int,
        seed: int,
        buckets: int,
    ) -> FactorizationMachine:
        """Fit the model by minimizing regularized log loss on feature rows packed with ``numpy.packbits``.

        Each weight has a Gaussian prior with its standard deviation given by ``scales``, so that many weak features
        can't outweigh a strong one. With ``rank=0`` this reduces to logistic regression.
        """
        n_samples, n_features = len(labels), len(scales)
        base_rate = (labels.sum() + 1) / (n_samples + 2)
        bias = np.array(np.log(base_rate / (1 - base_rate)))
        if len(np.unique(labels)) < 2:
            return cls(
                float(bias), np.zeros(n_features), np.zeros((n_features, rank)), buckets
            )
        rng = np.random.default_rng(seed)
        raw_weights = np.zeros(n_features)
        factors = rng.normal(0, _INIT_SCALE, (n_features, rank))
        factor_penalty = 0.5 / np.sqrt(n_samples)

        def compute_gradients() -> list[np.ndarray]:
            batch_indices = rng.choice(
                n_samples, min(n_samples, _BATCH_ROWS), replace=False
            )
            model = cls(bias, raw_weights * scales, factors, buckets)
            values = model._values(
                np.unpackbits(packed[batch_indices], axis=1, count=n_features),
                np.float32,
            )
            predicted, factor_sums = model._forward(values)
            errors = (predicted - labels[batch_indices]) / len(batch_indices)
            grad_sums = values.T @ np.column_stack(
                [errors, errors[:, None] * factor_sums]
            ).astype(np.float32)
            self_terms = errors.astype(np.float32) @ np.square(values)
            factor_grads = (
                grad_sums[:, 1:]
                - self_terms[:, None] * factors
                + factor_penalty * factors
            )
            return [
                errors.sum(),
                grad_sums[:, 0] * scales + raw_weights / n_samples,
                factor_grads,
            ]

        optimize_adam(
            [bias, raw_weights, factors],
            compute_gradients,
            max(_MIN_STEPS, epochs * n_samples // _BATCH_ROWS),
            _LEARNING_RATE,
        )
        return cls(float(bias), raw_weights * scales, factors, buckets)
