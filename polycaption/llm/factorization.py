"""A second-order factorization machine for sets of terms (Rendle, *Factorization Machines*, 2010).

Every term has a weight and a vector of latent factors. The log odds of a text are a bias, plus the
weights of its terms, plus the dot product of the factors of every pair of its terms. This captures
interactions that a linear model cannot, such as two terms that are harmful only in combination.
"""

from dataclasses import dataclass

import numpy as np

from polycaption.llm.arrays import concat_ranges, run_starts

STEPS = 600
TERMS_PER_STEP = 40_000
LEARNING_RATE = 0.1
# The L2 penalty on the factors, in units of the summed log loss.
FACTOR_PENALTY = 8.0


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model. Texts are passed as parallel arrays of term indices and text indices."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, term_ids: np.ndarray, text_ids: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Return each text's positive-class probability. ``text_ids`` must be sorted ascending."""
        return self._forward(term_ids, text_ids, n_texts)[0]

    def gradient(
        self, term_ids: np.ndarray, text_ids: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the gradient of the summed log loss with respect to bias, weights and factors."""
        probabilities, factor_sums, scales = self._forward(
            term_ids, text_ids, len(labels)
        )
        errors = probabilities - labels
        scaled_errors = errors * scales
        n_terms = len(self.weights)
        sum_grads = [
            np.bincount(term_ids, (scaled_errors * factor_sum)[text_ids], n_terms)
            for factor_sum in factor_sums.T
        ]
        self_interaction_grads = (
            np.bincount(term_ids, scaled_errors[text_ids], n_terms)[:, None]
            * self.factors
        )
        factor_grads = (
            np.reshape(sum_grads, self.factors.T.shape).T - self_interaction_grads
        )
        return (
            errors.sum(),
            np.bincount(term_ids, errors[text_ids], n_terms),
            factor_grads,
        )

    def _forward(
        self, term_ids: np.ndarray, text_ids: np.ndarray, n_texts: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute probabilities, factor sums and interaction scales in time linear in the terms."""
        starts = run_starts(text_ids)
        factors = self.factors.take(term_ids, axis=0)
        factor_sums = np.zeros((n_texts, self.factors.shape[1]))
        factor_sums[text_ids[starts]] = np.add.reduceat(factors, starts)
        sum_of_squares = np.bincount(
            text_ids, np.einsum("ij,ij->i", factors, factors), n_texts
        )
        # The pair count is quadratic in text length, so unscaled interactions dominate long texts.
        scales = 1 / np.sqrt(np.maximum(np.bincount(text_ids, minlength=n_texts), 1))
        interactions = ((factor_sums**2).sum(axis=1) - sum_of_squares) / 2
        log_odds = (
            self.bias
            + np.bincount(text_ids, self.weights[term_ids], n_texts)
            + scales * interactions
        )
        return (1 + np.tanh(log_odds / 2)) / 2, factor_sums, scales


def fit_factorization_machine(
    term_ids: np.ndarray,
    text_ids: np.ndarray,
    labels: np.ndarray,
    l1_penalties: np.ndarray,
    rank: int,
    seed: int,
    factor_penalties: np.ndarray | float = FACTOR_PENALTY,
) -> FactorizationMachine:
    """Minimise the regularised log loss with Adam, on random mini-batches of whole texts.

    ``l1_penalties`` holds the L1 penalty on each term's weight, which keeps most weights at 0.
    ``factor_penalties`` is the L2 penalty on the factors, either per term or as a scalar.
    """
    rng = np.random.default_rng(seed)
    n_terms = len(l1_penalties)
    n_texts = len(labels)
    n_positive = labels.sum()
    text_lengths = np.bincount(text_ids, minlength=n_texts)
    text_offsets = np.cumsum(text_lengths) - text_lengths
    batch_size = min(
        n_texts, max(64, TERMS_PER_STEP * n_texts // max(len(term_ids), 1))
    )
    # One row per term: its weight, then its factors. The last row holds the bias.
    params = np.zeros((n_terms + 1, 1 + rank))
    is_observed = np.zeros(n_terms, bool)
    is_observed[term_ids] = True
    params[:-1, 1:] = rng.normal(0, 0.01, (n_terms, rank)) * is_observed[:, None]
    params[-1, 0] = np.log((n_positive + 0.5) / (n_texts - n_positive + 1))
    gradient, first_moment, second_moment = np.zeros((3, *params.shape))
    weights, factors = params[:-1, 0], params[:-1, 1:]
    for step in range(1, STEPS + 1 if len(term_ids) else 0):
        batch = rng.choice(n_texts, batch_size, replace=False)
        gradient[-1, 0], gradient[:-1, 0], gradient[:-1, 1:] = FactorizationMachine(
            params[-1, 0], weights.copy(), factors.copy()
        ).gradient(
            term_ids[concat_ranges(text_offsets[batch], text_lengths[batch])],
            np.repeat(np.arange(batch_size), text_lengths[batch]),
            labels[batch],
        )
        gradient *= n_texts / batch_size
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3
        step_sizes = LEARNING_RATE * (1 - (step - 1) / STEPS) / denominator
        params -= step_sizes * first_moment / (1 - 0.9**step)
        shrinkage = step_sizes[:-1, 0] * l1_penalties
        weights -= np.clip(weights, -shrinkage, shrinkage)
        factors /= 1 + step_sizes[:-1, 1:] * np.reshape(factor_penalties, (-1, 1))
    return FactorizationMachine(float(params[-1, 0]), weights.copy(), factors.copy())
