"""A binary linear-chain conditional random field (CRF), vectorised over many sequences."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Clip log-odds to this magnitude so that products of potentials cannot underflow to zero.
_MAX_LOG_ODDS = 40


def _prefix_products(matrices: np.ndarray, min_window: int) -> np.ndarray:
    """Compute rescaled 2x2 prefix products over at least ``min_window`` matrices, by doubling."""
    products, stride = matrices.copy(), 1
    while stride < min_window:
        unnormalised = np.einsum(
            "ijn,jkn->ikn", products[..., :-stride], products[..., stride:]
        )
        products[..., stride:] = unnormalised / unnormalised.sum(axis=(0, 1))
        stride *= 2
    return products


def _minimise_bfgs(
    objective: Callable, params: np.ndarray, max_iter: int
) -> np.ndarray:
    """Run BFGS with a backtracking line search. ``objective`` returns the loss and its gradient."""
    identity = inv_hessian = np.eye(len(params))
    loss, grad = objective(params)
    for _ in range(max_iter):
        step = -inv_hessian @ grad
        while (trial := objective(params + step))[
            0
        ] > loss + 1e-4 * step @ grad + 1e-12:
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - grad
        params, (loss, grad) = params + step, trial
        if improvement < 1e-7 or step @ grad_delta <= 0:
            break
        update = identity - np.outer(step, grad_delta) / (step @ grad_delta)
        inv_hessian = update @ inv_hessian @ update.T + np.outer(step, step) / (
            step @ grad_delta
        )
    return params


@dataclass(frozen=True)
class ChainCRF:
    """A CRF where ``weights`` give the log-odds of label 1 and ``transitions[a, b]`` scores a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    def _forward_backward(self, log_odds: np.ndarray, offsets: np.ndarray) -> tuple:
        """Return the joint marginals [previous label, label, item] and the log partition function.

        A sequence's first item ignores the previous label, so sequences can be concatenated.
        """
        lengths = np.diff(offsets)
        potentials = np.repeat(
            np.exp(self.transitions)[..., None], len(log_odds), axis=2
        )
        potentials[..., offsets[:-1][lengths > 0]] = 1
        potentials[:, 1] *= np.exp(log_odds)

        max_length = lengths.max(initial=0)
        forward, backward = np.ones((2, 2, len(log_odds)))
        forward[:, 1:] = _prefix_products(potentials, max_length).sum(axis=0)[:, :-1]
        reversed_potentials = potentials.transpose(1, 0, 2)[..., ::-1]
        backward[:, :-1] = _prefix_products(reversed_potentials, max_length).sum(
            axis=0
        )[:, ::-1][:, 1:]

        forward_scores = (forward / forward.sum(axis=0))[:, None] * potentials
        joint = forward_scores * backward
        return (
            joint / joint.sum(axis=(0, 1)),
            np.log(forward_scores.sum(axis=(0, 1))).sum(),
        )

    def _log_odds(self, features: np.ndarray) -> np.ndarray:
        log_odds = features @ self.weights.astype(features.dtype)
        return np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS).astype(np.float64)

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its whole sequence."""
        joint, _ = self._forward_backward(self._log_odds(features), offsets)
        return np.minimum(joint[:, 1].sum(axis=0), 1)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        l2_penalty: float = 1.0,
        max_iter: int = 100,
    ) -> "ChainCRF":
        """Maximise the log-likelihood of ``labels`` minus ``l2_penalty * ||params||^2 / 2``."""
        has_previous = np.ones(len(labels) + 1, bool)
        has_previous[offsets] = False
        has_previous = np.flatnonzero(has_previous)
        transition_counts = np.bincount(
            2 * labels[has_previous - 1] + labels[has_previous], minlength=4
        )

        def build_model(params: np.ndarray) -> ChainCRF:
            return cls(
                params[4:], params[:4].clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS).reshape(2, 2)
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(params)
            log_odds = model._log_odds(features)
            joint, log_partition = model._forward_backward(log_odds, offsets)
            loss = (
                log_partition
                - log_odds @ labels
                - model.transitions.ravel() @ transition_counts
            )
            residuals = (joint[:, 1].sum(axis=0) - labels).astype(features.dtype)
            transition_grad = (
                joint[..., has_previous].sum(axis=2).ravel() - transition_counts
            )
            grad = (
                np.append(transition_grad, residuals @ features) + l2_penalty * params
            )
            n_items = max(len(labels), 1)
            return (loss + l2_penalty * params @ params / 2) / n_items, grad / n_items

        return build_model(
            _minimise_bfgs(objective, np.zeros(4 + features.shape[1]), max_iter)
        )
