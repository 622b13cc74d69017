"""Multi-task logistic regression using Newton's method, with gradients and Hessians aggregated in Spark.

All tasks share each pass over the examples. The model stores its posterior precision, so
it can be trained incrementally without rereading earlier data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit, transform

from seqrec.functions.batches import sigmoid, to_matrix
from seqrec.functions.columns import clamp
from seqrec.functions.vectors import dot
from seqrec.operators.linear_algebra import summed_array

# Logits are clipped so that predictions stay strictly between 0 and 1.
_LOGIT_LIMIT = 15.0
# Convergence tolerance on a Newton step's expected decrease in log loss per example.
_SETTLED_GAIN = 1e-3
_HOPELESS_PASSES = 200


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model with one row of ``weights`` and one ``precision`` (inverse covariance) matrix per task."""

    weights: np.ndarray
    precision: np.ndarray

    @classmethod
    def untrained(
        cls, intercepts: Sequence[float], features: int, ridge: float
    ) -> LogisticModel:
        """Create an intercept-only model. The first feature must be the constant 1."""
        weights = np.zeros((len(intercepts), features))
        weights[:, 0] = intercepts
        return cls(weights, np.tile(ridge * np.eye(features), (len(intercepts), 1, 1)))

    @classmethod
    def from_json(cls, state: dict) -> LogisticModel:
        return cls(np.array(state["weights"]), np.array(state["precision"]))

    def to_json(self) -> dict:
        return {"weights": self.weights.tolist(), "precision": self.precision.tolist()}

    def loosened(self, forgetting_factor: float, ridge: float) -> LogisticModel:
        """Return a copy with its precision decayed toward the ridge prior, so that newer data has more influence."""
        ridge_prior = ridge * np.eye(self.weights.shape[1])
        return LogisticModel(
            self.weights,
            forgetting_factor * self.precision + (1 - forgetting_factor) * ridge_prior,
        )

    def fit(self, examples: DataFrame) -> LogisticModel:
        """Fit on ``features`` and ``labels`` until convergence, using this model as the prior."""
        weights, best_weights = self.weights, self.weights
        best_loss = np.full(len(weights), np.inf)
        precision = self.precision
        for _ in range(_HOPELESS_PASSES):
            count, loss, gradient, hessian = _compute_newton_stats(examples, weights)
            if not np.isfinite(loss).all():
                raise ArithmeticError("The features and labels must be finite")
            prior_grad = np.einsum("tij,tj->ti", self.precision, weights - self.weights)
            loss = loss + (prior_grad * (weights - self.weights)).sum(axis=1) / 2
            gradient = gradient + prior_grad
            step = np.linalg.solve(hessian + self.precision, gradient[..., None])[
                ..., 0
            ]

            # If a task's loss increased, backtrack halfway to its best weights instead of taking a new step.
            improved = loss <= best_loss
            best_weights = np.where(improved[:, None], weights, best_weights)
            best_loss = np.minimum(loss, best_loss)
            precision = np.where(
                improved[:, None, None], hessian + self.precision, precision
            )
            weights = np.where(
                improved[:, None], weights - step, (weights + best_weights) / 2
            )
            if ((step * gradient).sum(axis=1) / 2 <= _SETTLED_GAIN * count).all():
                return LogisticModel(weights, precision)
        raise ArithmeticError(
            f"The fit did not settle within {_HOPELESS_PASSES} passes"
        )

    def predictions(self, features: str = "features") -> Column:
        """Return an array column with the predicted probability for each task."""
        weights = F.from_json(lit(str(self.weights.tolist())), "array<array<double>>")

        def predict_probability(task_weights: Column) -> Column:
            logit = clamp(dot(task_weights, features), -_LOGIT_LIMIT, _LOGIT_LIMIT)
            return 1 / (1 + exp(-logit))

        return transform(weights, predict_probability)


def _compute_newton_stats(
    examples: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the example count, total log loss, gradient and Hessian for each task."""
    n_tasks, dim = weights.shape

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        features = to_matrix(batch["features"], dim)
        labels = to_matrix(batch["labels"], n_tasks).T
        logits = weights @ features.T
        probs = sigmoid(logits)
        loss = (np.logaddexp(0, logits) - labels * logits).sum(axis=1)
        hessian = [
            ((features.T * variance) @ features).ravel()
            for variance in probs * (1 - probs)
        ]
        return np.column_stack(
            [
                np.full(n_tasks, len(features)),
                loss,
                (probs - labels) @ features,
                hessian,
            ]
        )

    sums = summed_array(
        examples.select("features", "labels"),
        compute_batch_stats,
        (n_tasks, 2 + dim + dim * dim),
    )
    return (
        sums[:, 0],
        sums[:, 1],
        sums[:, 2 : 2 + dim],
        sums[:, 2 + dim :].reshape(n_tasks, dim, dim),
    )
