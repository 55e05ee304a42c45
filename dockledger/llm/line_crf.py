"""A linear-chain conditional random field with labels bad (0) and good (1), vectorized across chains."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from dockledger.llm.arrays import segment_ids

# Knots for a line's hinge features, which let the model penalize both high and low values.
_KNOTS = (0.1, 0.3, 0.6)
_MAX_EVIDENCE = 60
_MAX_ITERATIONS = 200


def _context_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Concatenate each line's raw and hinge features, the previous and next lines' features, and a bias term.

    At chain boundaries, the line's own features replace those of the missing neighbour.
    """
    line_indices = np.arange(len(features))
    chain_ids = segment_ids(bounds)
    prev_indices = np.maximum(line_indices - 1, bounds[chain_ids])
    next_indices = np.minimum(line_indices + 1, bounds[chain_ids + 1] - 1)
    hinges = [np.maximum(features - knot, 0) for knot in _KNOTS]
    return np.hstack(
        [
            features,
            *hinges,
            features[prev_indices],
            features[next_indices],
            np.ones((len(features), 1)),
        ]
    )


def _prefix_products(
    matrices: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix products of each chain's matrices, normalized to sum to 1, and their log scale factors.

    ``positions`` is each matrix's zero-based index in its chain. Recursive doubling scans a chain in log n steps.
    """
    sums = matrices.sum(axis=(0, 1))
    products = matrices / sums
    log_scales = np.log(sums)
    stride = 1
    while len(indices := np.flatnonzero(positions >= stride)):
        left = products.take(indices - stride, axis=2)
        right = products.take(indices, axis=2)
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        sums = combined.sum(axis=(0, 1))
        products[..., indices], log_scales[indices] = combined / sums, log_scales[
            indices - stride
        ] + log_scales[indices] + np.log(sums)
        stride *= 2
    return products, log_scales


def forward_backward(
    emission_scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the pairwise marginals and the sum of the chains' log partition functions.

    Marginal ``[a, b, i]`` is the probability that line i has label b and the previous line has label a.
    ``emission_scores`` holds each line's score for the good label. A chain's first line has no transition score.
    """
    line_indices = np.arange(len(emission_scores))
    chain_ids = segment_ids(bounds)
    first_indices = bounds[:-1]
    last_indices = bounds[1:] - 1
    emissions = np.stack([np.ones(len(emission_scores)), np.exp(emission_scores)])
    potentials = np.exp(transitions)[..., None] * emissions
    potentials[..., first_indices] = emissions[:, first_indices] / 2
    forward, log_scales = _prefix_products(
        potentials, line_indices - first_indices[chain_ids]
    )
    backward, _ = _prefix_products(
        potentials.transpose(1, 0, 2)[..., ::-1],
        (last_indices[chain_ids] - line_indices)[::-1],
    )
    alpha = np.roll(forward.sum(axis=0), 1, axis=1)
    beta = np.roll(backward.sum(axis=0)[:, ::-1], -1, axis=1)
    alpha[:, first_indices], beta[:, last_indices] = 1, 1
    pair_weights = alpha[:, None] * potentials * beta
    return pair_weights / pair_weights.sum(axis=(0, 1)), log_scales[last_indices].sum()


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective, which returns its value and gradient, using L-BFGS with backtracking."""
    (value, gradient), history = objective(params), deque(maxlen=20)
    for _ in range(_MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        for step, grad_delta in history:
            direction = direction + step * (
                alphas.pop() - grad_delta @ direction / (step @ grad_delta)
            )
        direction /= max(1, np.linalg.norm(direction))
        while (trial := objective(params + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if value - trial[0] <= 1e-6 * max(value, 1):
            break
        history.append((direction, trial[1] - gradient))
        params, (value, gradient) = params + direction, trial
    return params


@dataclass(frozen=True)
class LineCrf:
    """Line quality CRF. ``weights`` score the good label, and ``transitions[a, b]`` scores label b after label a."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        bounds: np.ndarray,
        l2_penalty: float = 0.1,
    ) -> LineCrf:
        """Fit to labelled chains by L2-regularized maximum likelihood. Empty input gives all-zero weights."""
        inputs = _context_features(features, bounds)
        has_previous = np.ones(len(labels), bool)
        has_previous[bounds[:-1]] = False
        transition_counts = np.bincount(
            (2 * np.roll(labels, 1) + labels)[has_previous], minlength=4
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls(params[4:], params[:4].reshape(2, 2))
            emission_scores = model._evidence(inputs)
            pair_marginals, log_partition = forward_backward(
                emission_scores, model.transitions, bounds
            )
            loss = (
                log_partition
                - emission_scores @ labels
                - params[:4] @ transition_counts
                + l2_penalty * (params @ params) / 2
            )
            gradients = [
                (pair_marginals @ has_previous).ravel() - transition_counts,
                (pair_marginals[:, 1].sum(axis=0) - labels) @ inputs,
            ]
            return loss, np.concatenate(gradients) + l2_penalty * params

        best_params = _minimize_lbfgs(objective, np.zeros(4 + inputs.shape[1]))
        return cls(best_params[4:], best_params[:4].reshape(2, 2))

    def _evidence(self, inputs: np.ndarray) -> np.ndarray:
        return np.clip(inputs @ self.weights, -_MAX_EVIDENCE, _MAX_EVIDENCE)

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each line's marginal probability of the good label, given its whole chain."""
        pair_marginals, _ = forward_backward(
            self._evidence(_context_features(features, bounds)),
            self.transitions,
            bounds,
        )
        return pair_marginals[:, 1].sum(axis=0)
