"""A binary linear-chain conditional random field (Lafferty et al., 2001).

Sequences are concatenated and processed as a batch: ``features`` has one row per position, and
``lengths`` gives each sequence's length, which must be at least one. With two labels, every message
is a single log-odds value, so inference is numerically stable for sequences of any length.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from rowtide.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class ChainCrf:
    """``weights`` score label 1 against 0; ``transitions[i, j]`` scores label ``j`` after ``i``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        penalty: float = 1.0,
    ) -> "ChainCrf":
        """Maximise the conditional log-likelihood of ``labels`` with an L2 ``penalty``."""
        labels = labels.astype(np.int64)
        final_idx = lengths_to_offsets(lengths)[1:] - 1
        nonfinal_idx = np.delete(np.arange(len(labels)), final_idx)
        observed = np.bincount(
            2 * labels[nonfinal_idx] + labels[nonfinal_idx + 1], minlength=4
        ).reshape(2, 2)

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls(params[:-4], params[-4:].reshape(2, 2))
            transitions = model.transitions
            emissions = model.evidence(features)
            forward, backward = model._messages(emissions, lengths)
            log_partition = (
                np.logaddexp(
                    forward[nonfinal_idx] + transitions[1, 0], transitions[0, 0]
                ).sum()
                + np.logaddexp(forward[final_idx], 0).sum()
            )
            pair_scores = (
                transitions
                + forward[nonfinal_idx, None, None] * [[0], [1]]
                + backward[nonfinal_idx + 1, None, None] * [[0, 1]]
            )
            pair_scores = np.exp(
                pair_scores - pair_scores.max(axis=(1, 2), keepdims=True)
            )
            expected = (pair_scores / pair_scores.sum(axis=(1, 2), keepdims=True)).sum(
                axis=0
            )
            errors = _sigmoid(forward + backward - emissions) - labels
            loss = log_partition - emissions @ labels - (transitions * observed).sum()
            gradient = np.append(
                errors.astype(features.dtype) @ features, expected - observed
            )
            return loss + penalty * params @ params / 2, gradient + penalty * params

        best_params = _minimise_lbfgs(
            loss_and_gradient, np.zeros(features.shape[1] + 4)
        )
        return cls(best_params[:-4], best_params[-4:].reshape(2, 2))

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the probability of label 1 at each position using forward-backward."""
        return self.marginals_given(self.evidence(features), lengths)

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Return the emission scores: each position's log-odds from its features alone."""
        return (features @ self.weights.astype(features.dtype)).astype(np.float64)

    def marginals_given(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        forward, backward = self._messages(emissions, lengths)
        return _sigmoid(forward + backward - emissions)

    def _messages(
        self, emissions: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's forward and backward log-odds; both include its emission score."""
        backward = _pass_messages(emissions[::-1], lengths[::-1], self.transitions.T)[
            ::-1
        ]
        return _pass_messages(emissions, lengths, self.transitions), backward


def _pass_messages(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Run forward message passing, vectorised across all sequences."""
    log_odds = emissions.copy()
    offsets = lengths_to_offsets(lengths)
    positions, ends = offsets[:-1] + 1, offsets[1:]
    while (is_active := positions < ends).any():
        positions = positions[is_active]
        ends = ends[is_active]
        messages = np.logaddexp(
            log_odds[positions - 1, None] + transitions[1], transitions[0]
        )
        log_odds[positions] += messages[:, 1] - messages[:, 0]
        positions += 1
    return log_odds


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 80,
) -> np.ndarray:
    """Minimise a strictly convex ``loss_fn`` using L-BFGS with a backtracking line search."""
    loss, gradient = loss_fn(params)
    history = deque(maxlen=10)
    for _ in range(max_iter):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        else:
            step = step / max(np.linalg.norm(gradient), 1)
        for param_delta, grad_delta in history:
            step = step + param_delta * (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            )

        while (expected_decrease := -gradient @ step) > 1e-6 * max(loss, 1):
            next_loss, next_gradient = loss_fn(params + step)
            if next_loss <= loss - 1e-4 * expected_decrease:
                break
            step = step / 2
        else:
            break
        history.append((step, next_gradient - gradient))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params
