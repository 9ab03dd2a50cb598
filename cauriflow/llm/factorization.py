"""A factorization machine classifier over binary features (Rendle, 2010).

A row's logit is the sum of a bias, a linear weight for each of its features, and the dot product of
the latent factors of each pair of its features. The factors model pairwise interactions, whose sum
is computed in time linear in the number of features.
"""

from dataclasses import dataclass

import numpy as np

from cauriflow.llm.ragged import Ragged

# Adam's decay rates for the first and second moments of the gradient.
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999


@dataclass(frozen=True)
class OptimizerConfig:
    """Training hyperparameters. Both L1 penalties shrink uninformative features toward zero."""

    factors: int = 4
    steps: int = 400
    batch_rows: int = 512
    rate: float = 0.1
    weight_penalty: float = 0.3
    factor_penalty: float = 1.5
    seed: int = 0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier with one entry in `weights` and one column in `factors` per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, rows: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's logit, factor sums and interaction scale.

        The number of pairs grows quadratically, so without scaling the interactions would dominate
        the linear term in rows with many features.
        """
        row_indices = rows.owners

        def sum_by_row(feature_values: np.ndarray) -> np.ndarray:
            return np.bincount(row_indices, feature_values[rows.values], len(rows))

        factor_sums = np.stack([sum_by_row(factor) for factor in self.factors])
        interactions = (
            np.square(factor_sums).sum(axis=0)
            - sum_by_row(np.square(self.factors).sum(axis=0))
        ) / 2
        scale = 1 / np.sqrt(np.maximum(rows.lengths, 1))
        return (
            self.bias + sum_by_row(self.weights) + scale * interactions,
            factor_sums,
            scale,
        )

    def predict(self, rows: Ragged) -> np.ndarray:
        """Return the probability of label 1 for each row of distinct feature indices."""
        return _sigmoid(self._forward(rows)[0])

    def gradients(self, rows: Ragged, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean log loss gradients with respect to the bias, weights and factors."""
        logits, factor_sums, scale = self._forward(rows)
        errors = (_sigmoid(logits) - labels) / len(rows)
        row_indices = rows.owners

        def sum_by_feature(row_values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.values, row_values[row_indices], len(self.weights))

        all_terms = np.stack(
            [sum_by_feature(errors * scale * factor_sum) for factor_sum in factor_sums]
        )
        self_terms = self.factors * sum_by_feature(errors * scale)
        return [
            errors.sum(keepdims=True),
            sum_by_feature(errors),
            all_terms - self_terms,
        ]

    @classmethod
    def fit(
        cls,
        rows: Ragged,
        labels: np.ndarray,
        num_features: int,
        config: OptimizerConfig = OptimizerConfig(),
        slots: int = 0,
    ) -> "FactorizationMachine":
        """Minimise the L1-regularised log loss with Adam. Training is deterministic.

        The `num_features` regular features are followed by `slots` interaction-only features, whose
        linear weights stay zero. Their factors are initialised to zero, so one that never appears
        in the training data contributes no interactions.
        """
        rng = np.random.default_rng(config.seed)
        prior_logit = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 2)])
        factors = rng.normal(0, 0.1, (config.factors, num_features))
        model = cls(
            prior_logit,
            np.zeros(num_features + slots),
            np.pad(factors, [(0, 0), (0, slots)]),
        )
        if not num_features:
            return model
        parameters = [model.bias, model.weights, model.factors]
        penalties = [
            0,
            config.weight_penalty / len(rows),
            config.factor_penalty / len(rows),
        ]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in parameters] for _ in range(2)
        )
        for step in range(1, config.steps + 1):
            batch_indices = rng.choice(
                len(rows), min(config.batch_rows, len(rows)), replace=False
            )
            gradients = model.gradients(rows.take(batch_indices), labels[batch_indices])
            gradients[1][num_features:] = 0
            learning_rate = config.rate * min(1, 2 - 2 * step / (config.steps + 1))
            learning_rate *= np.sqrt(1 - _SQUARE_MOMENTUM**step) / (1 - _MOMENTUM**step)
            for param, gradient, penalty, first_moment, second_moment in zip(
                parameters, gradients, penalties, first_moments, second_moments
            ):
                gradient = gradient + penalty * np.sign(param)
                first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
                second_moment += (1 - _SQUARE_MOMENTUM) * (gradient**2 - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-12)
        return model
