"""A second-order factorisation machine for sparse rows (Rendle, 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillmart.llm.batches import counts_to_offsets, run_indices

_BATCH_ROWS = 64
_LEARNING_RATE = 0.1
_REG_PARAM = 1e-3
_INIT_SCALE = 0.02


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``n`` spans ``offsets[n]`` to ``offsets[n + 1]`` and must be non-empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_idx: np.ndarray) -> SparseRows:
        counts = self.offsets[row_idx + 1] - self.offsets[row_idx]
        entry_idx = run_indices(self.offsets[row_idx], counts)
        return SparseRows(
            counts_to_offsets(counts), self.features[entry_idx], self.values[entry_idx]
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values within each row."""
        return np.add.reduceat(entry_values, self.offsets[:-1], axis=-1)


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with a linear weight and a latent vector (a column of ``factors``) per feature.

    Each pairwise interaction is weighted by the dot product of the two latent vectors.
    """

    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probabilities, the per-entry factor terms and their per-row sums.

        Pairwise interactions are computed in linear time as (square of sums - sum of squares) / 2.
        """
        terms = self.factors.take(rows.features, axis=1) * rows.values
        term_sums = rows.sums(terms)
        interactions = (term_sums**2 - rows.sums(terms**2)).sum(axis=0) / 2
        logits = rows.sums(self.weights[rows.features] * rows.values) + interactions
        return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, terms, term_sums

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        n_steps: int,
    ) -> FactorisationMachine:
        """Minimise the log loss with mini-batch AdaGrad. Training is deterministic."""
        rng = np.random.default_rng(0)
        params = np.zeros((1 + rank, n_features), np.float32)
        seen_features = np.flatnonzero(np.bincount(rows.features))
        params[1:, seen_features] = rng.normal(
            0, _INIT_SCALE, (rank, len(seen_features))
        )
        model = cls(params[0], params[1:])
        squared_grad_sums = np.ones_like(params)
        for _ in range(n_steps):
            batch_idx = rng.integers(len(labels), size=_BATCH_ROWS)
            batch = rows.take(batch_idx)
            predictions, terms, term_sums = model._forward(batch)
            counts = np.diff(batch.offsets)
            weight_grads = (
                np.repeat(predictions - labels[batch_idx], counts) * batch.values
            )
            entry_grads = np.vstack(
                [
                    weight_grads,
                    weight_grads * (np.repeat(term_sums, counts, axis=1) - terms),
                ]
            )
            active_features, inverse = np.unique(batch.features, return_inverse=True)
            gradient = np.array([np.bincount(inverse, grads) for grads in entry_grads])
            gradient += _REG_PARAM * params[:, active_features]
            squared_grad_sums[:, active_features] += gradient**2
            params[:, active_features] -= (
                _LEARNING_RATE
                * gradient
                / np.sqrt(squared_grad_sums[:, active_features])
            )
        return model
