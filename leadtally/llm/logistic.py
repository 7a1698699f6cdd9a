"""Logistic regression on sparse binary features, producing weights that a native column expression can apply.

Training uses Newton's method. It accesses a bounded sample only through the aggregates of
:class:`~leadtally.llm.examples.TrainingExamples`, so it stores a few values per feature regardless of example length.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtally.llm.examples import Block, TrainingExamples
from leadtally.llm.frames import constant_array

MAX_EXAMPLES = 50_000
NEWTON_STEPS = 50
CONJUGATE_STEPS = 50
LOSS_TOLERANCE = 1e-6
PRIOR_LABEL = 0.25


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature index."""

    intercept: float
    weights: tuple[float, ...]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for an array of distinct feature indices."""
        weights = constant_array(self.weights, "double")
        margin = F.aggregate(
            features, F.lit(self.intercept), lambda acc, feature: acc + weights[feature]
        )
        return 1 / (1 + F.exp(-margin))


def fit_logistic(
    examples: DataFrame,
    n_features: int,
    penalty: float,
    max_examples: int = MAX_EXAMPLES,
) -> LinearModel:
    """Fit a model that predicts ``label`` (a probability) from ``features`` (distinct indices below ``n_features``).

    Identical examples are merged, and at most ``max_examples`` distinct ones are sampled by hash. ``penalty`` is the
    L2 regularisation strength: the precision of a Gaussian prior on each weight. One synthetic example with no
    features and a label biased toward 0 keeps the model well defined when a class is missing.
    """
    # Treat the intercept as an extra, unpenalised feature present in every example.
    n_weights = n_features + 1
    precision = np.append(np.full(n_features, penalty), 0.0)
    sample = TrainingExamples(
        examples.select(
            F.array_append("features", n_features).alias("features"), "label"
        ),
        max_examples,
    )
    prior = Block(
        np.array([0]), np.array([n_features]), np.array([PRIOR_LABEL]), np.array([1])
    )

    def sum_per_feature(value_fn: Callable[[Block], np.ndarray]) -> np.ndarray:
        def sum_block(block: Block) -> np.ndarray:
            return block.per_feature(value_fn(block), n_weights)

        return sample.total(sum_block, n_weights) + sum_block(prior)

    def compute_loss(weights: np.ndarray) -> float:
        def sum_block_loss(block: Block) -> np.ndarray:
            margin = block.per_example(weights)
            return (
                block.counts * (np.logaddexp(0, margin) - block.labels * margin)
            ).sum(keepdims=True)

        return (sample.total(sum_block_loss, 1) + sum_block_loss(prior)).item() + (
            precision * weights**2
        ).sum() / 2

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        def predict_proba(block: Block) -> np.ndarray:
            return np.exp(-np.logaddexp(0, -block.per_example(weights)))

        def hessian_vector_product(direction: np.ndarray) -> np.ndarray:
            def compute_hessian_terms(block: Block) -> np.ndarray:
                probabilities = predict_proba(block)
                return (
                    probabilities * (1 - probabilities) * block.per_example(direction)
                )

            return sum_per_feature(compute_hessian_terms) + precision * direction

        gradient = (
            sum_per_feature(lambda block: predict_proba(block) - block.labels)
            + precision * weights
        )
        return _solve_conjugate_gradient(hessian_vector_product, -gradient)

    weights = np.zeros(n_weights)
    loss = compute_loss(weights)
    for _ in range(NEWTON_STEPS):
        previous_loss = loss
        step = compute_newton_step(weights)
        while (loss := compute_loss(weights + step)) > previous_loss + LOSS_TOLERANCE:
            step /= 2
        weights += step
        if previous_loss - loss < LOSS_TOLERANCE:
            break
    *coefficients, intercept = weights.round(4).tolist()
    return LinearModel(intercept, tuple(coefficients))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite linear system with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(CONJUGATE_STEPS):
        if (residual_norm_sq := (residual**2).sum()) <= 1e-6 * (rhs**2).sum():
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction * product).sum()
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual**2).sum() / residual_norm_sq * direction
    return solution
