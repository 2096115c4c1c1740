"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

The score of a tag sequence is the sum of the feature weights of its tagged tokens, plus a transition weight
(``cohesion``) for each pair of adjacent tagged tokens. Sequences are concatenated, and ``is_start`` marks the
first token of each.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from reelrate.llm.fitting import minimize

FEATURE_BITS = 22
_MAX_SCORE = 30  # prevents overflow when multiplying odds


@dataclass
class ChainCrf:
    """A CRF with sparse ``weights`` for the hashed feature indices in ``slots``; all other weights are zero."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    cohesion: float

    @cached_property
    def _table(self) -> np.ndarray:
        dense_weights = np.zeros(1 << FEATURE_BITS, np.float32)
        dense_weights[self.slots] = self.weights
        return dense_weights

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each token's probability of being tagged. ``features`` has one column of feature indices per token."""
        return forward_backward(
            self._table[features].sum(axis=0, dtype=float) + self.bias,
            self.cohesion,
            is_start,
        )[0]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        is_start: np.ndarray,
        tags: np.ndarray,
        l2_penalty: float,
    ) -> ChainCrf:
        """Fit the model by maximizing the L2-regularized log-likelihood of ``tags``."""
        slots, feature_idx = np.unique(features, return_inverse=True)
        tagged_pairs = np.count_nonzero(tags[1:] & tags[:-1] & ~is_start[1:])
        # Rare features have small gradients, so rescale the parameters by frequency to improve conditioning.
        scale = (
            1
            + np.append(np.bincount(feature_idx.ravel()), [len(tags), len(tags)]) / 1000
        ) ** -0.5

        def loss(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
            params = scaled_params * scale
            scores = params[feature_idx].sum(axis=0) + params[-2]
            marginals, expected_pairs, log_partition = forward_backward(
                scores, params[-1], is_start
            )
            residuals = marginals - tags
            feature_gradient = sum(
                np.bincount(row, residuals, len(slots)) for row in feature_idx
            )
            gradient = (
                np.append(
                    feature_gradient, [residuals.sum(), expected_pairs - tagged_pairs]
                )
                + l2_penalty * params
            )
            value = (
                log_partition
                - scores[tags].sum()
                - params[-1] * tagged_pairs
                + l2_penalty / 2 * params @ params
            )
            return value, gradient * scale

        fitted = minimize(loss, np.zeros(len(scale)), tolerance=1e-4) * scale
        return cls(
            slots.astype(np.int32),
            fitted[:-2].astype(np.float32),
            float(fitted[-2]),
            float(fitted[-1]),
        )


def forward_backward(
    scores: np.ndarray, transition_weight: float, is_start: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the token marginals, the expected number of tagged pairs, and the total log partition function."""
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transition_odds = np.exp(min(transition_weight, _MAX_SCORE))
    has_prev = (~is_start).astype(float)
    has_next = np.roll(has_prev, -1)
    forward = _prefix_scan(odds * transition_odds * has_prev, odds, has_prev)
    backward = _prefix_scan(
        (odds * transition_odds * has_next)[::-1], odds[::-1], has_next[::-1]
    )[::-1]
    product = forward * backward
    pair_potential = forward[:-1] * transition_odds * backward[1:] * has_prev[1:]
    expected_pairs = (
        pair_potential / (1 + forward[:-1] + backward[1:] + pair_potential)
    ).sum()
    return product / (odds + product), expected_pairs, np.log1p(forward).sum()


def _prefix_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve the tag-odds recurrence ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)``, starting from zero.

    Two steps compose into one of the same form, which allows vectorized recursive halving instead of a loop.
    """
    if len(b) < 2:
        return b.copy()
    a0 = a[:-1:2]
    b0 = b[:-1:2]
    c0 = c[:-1:2]
    a1 = a[1::2]
    b1 = b[1::2]
    c1 = c[1::2]
    scale = 1 / (c1 * b0 + 1)
    x = b.copy()
    x[1::2] = _prefix_scan(
        (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
    )
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x
