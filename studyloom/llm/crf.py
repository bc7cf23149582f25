"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

A tag sequence's score is the sum of the feature weights of its positive tokens, plus a transition
weight for each adjacent positive pair. With two tags, any transition matrix reduces to that scalar.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from studyloom.llm.batches import stretches

FEATURE_HASH_BITS = 22

_MAX_SCORE = 30.0

# Batch whole sequences into about this many tokens so that each batch fits in a core's cache.
_TOKENS_PER_BATCH = 1 << 15


def _solve_recurrence(
    gain: np.ndarray, base: np.ndarray, damping: np.ndarray
) -> np.ndarray:
    """Solve x[t] = (gain[t] x[t-1] + base[t]) / (damping[t] x[t-1] + 1), starting from zero.

    Two such steps compose into one of the same form, so each recursive call halves the sequence
    instead of iterating token by token.
    """
    if len(base) < 2:
        return base
    even = slice(0, len(base) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (damping[odd] * base[even] + 1)
    values = np.empty(len(base))
    values[0] = base[0]
    values[odd] = _solve_recurrence(
        (gain[odd] * gain[even] + base[odd] * damping[even]) * scale,
        (gain[odd] * base[even] + base[odd]) * scale,
        (damping[odd] * gain[even] + damping[even]) * scale,
    )
    previous = values[1:-1:2]
    values[2::2] = (gain[2::2] * previous + base[2::2]) / (damping[2::2] * previous + 1)
    return values


@dataclass(frozen=True)
class Posterior:
    """Forward-backward output: per-token marginals and the statistics needed for training."""

    marginals: np.ndarray
    expected_pairs: float
    log_partition: float


def forward_backward(
    scores: np.ndarray, transition: float, is_start: np.ndarray
) -> Posterior:
    """Compute the exact posterior of concatenated sequences; `is_start` marks their first tokens.

    Messages are stored as the odds of the positive tag, which cannot underflow.
    """
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    prev_factor = np.where(
        is_start, 1.0, np.exp(np.clip(transition, -_MAX_SCORE, _MAX_SCORE))
    )
    next_factor = np.roll(prev_factor, -1)
    ones = np.ones(len(odds))
    forward = _solve_recurrence(odds * prev_factor, odds, ones)
    backward = _solve_recurrence((odds * next_factor)[::-1], odds[::-1], ones)[::-1]
    joint = forward * backward
    pairwise = forward[:-1] * prev_factor[1:] * backward[1:]
    return Posterior(
        marginals=joint / (joint + odds),
        expected_pairs=(pairwise / (1 + forward[:-1] + backward[1:] + pairwise))[
            ~is_start[1:]
        ].sum(),
        log_partition=np.log1p(forward).sum(),
    )


@dataclass(frozen=True)
class Tagger:
    """A trained CRF. Features are hashed into `2 ** FEATURE_HASH_BITS` slots to bound its size."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    transition: float

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(1 << FEATURE_HASH_BITS, np.float32)
        table[self.slots] = self.weights
        return table

    def __reduce__(self) -> tuple:
        return Tagger, (self.slots, self.weights, self.bias, self.transition)

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each token's positive-tag probability. `features` is (templates, tokens)."""
        marginals = np.empty(len(is_start))
        for batch in _parts(is_start):
            scores = np.full(batch.stop - batch.start, self.bias)
            for template in features[:, batch]:
                scores += self._table[template]
            marginals[batch] = forward_backward(
                scores, self.transition, is_start[batch]
            ).marginals
        return marginals


def _parts(is_start: np.ndarray) -> list[slice]:
    bounds = np.append(np.flatnonzero(is_start), len(is_start))
    batches = stretches(np.diff(bounds), _TOKENS_PER_BATCH)
    return [slice(bounds[batch.start], bounds[batch.stop]) for batch in batches]


def fit_tagger(
    features: np.ndarray, is_start: np.ndarray, tags: np.ndarray, penalty: float
) -> Tagger:
    """Fit a CRF by maximizing the log-likelihood of `tags` minus `penalty * ||weights||^2 / 2`.

    All tokens are used for training. Every feature of the first template gets a weight; features
    of other templates get one only if they occur on a positive token, which keeps the model small.
    """
    active = np.zeros(1 << FEATURE_HASH_BITS, bool)
    active[features[0]] = active[features[:, tags]] = True
    slots = np.flatnonzero(active)
    slot_to_index = np.cumsum(active, dtype=np.int32) - 1
    n_pairs = np.count_nonzero(tags[:-1] & tags[1:] & ~is_start[1:])
    batches = []
    for batch in _parts(is_start):
        is_active = active[features[:, batch]]
        token_indices = np.nonzero(is_active)[1].astype(np.int32)
        batches.append(
            (
                token_indices,
                slot_to_index[features[:, batch][is_active]],
                is_start[batch],
                tags[batch],
            )
        )

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, transition = params[-2:]
        loss = penalty * _dot(params, params) / 2 - transition * n_pairs
        gradient = penalty * params
        gradient[-1] -= n_pairs
        for token_indices, weight_indices, batch_is_start, batch_tags in batches:
            scores = bias + np.bincount(
                token_indices, params.take(weight_indices), len(batch_tags)
            )
            scores = np.clip(scores, -_MAX_SCORE, _MAX_SCORE)
            posterior = forward_backward(scores, transition, batch_is_start)
            residuals = posterior.marginals - batch_tags
            loss += posterior.log_partition - scores[batch_tags].sum()
            np.add.at(gradient, weight_indices, residuals.take(token_indices))
            gradient[-2:] += residuals.sum(), posterior.expected_pairs
        return loss, gradient

    initial_params = np.zeros(len(slots) + 2)
    initial_params[-2] = np.log((tags.sum() + 1) / (len(tags) + 1))
    fitted = minimize(compute_loss, initial_params)
    return Tagger(
        slots.astype(np.int32), fitted[:-2].astype(np.float32), fitted[-2], fitted[-1]
    )


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threads busy-wait on every core between calls."""
    return np.einsum("i,i", left, right)


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    max_iterations: int = 60,
    history_size: int = 6,
) -> np.ndarray:
    """Minimize a strictly convex `loss`, which returns its value and gradient, using L-BFGS."""
    x, history = start, []
    value, gradient = loss(x)
    for _ in range(max_iterations):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(_dot(delta_x, step) / _dot(delta_x, delta_grad))
            step -= alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step *= _dot(delta_x, delta_grad) / _dot(delta_grad, delta_grad)
        else:
            step /= max(1.0, np.sqrt(_dot(gradient, gradient)))
        for delta_x, delta_grad in history:
            step += (
                alphas.pop() - _dot(delta_grad, step) / _dot(delta_x, delta_grad)
            ) * delta_x
        while -_dot(gradient, step) > 1e-7 * max(1.0, abs(value)):
            new_value, new_gradient = loss(x + step)
            if new_value <= value + 1e-4 * _dot(gradient, step):
                break
            step /= 2
        else:
            return x
        history = [*history[1 - history_size :], (step, new_gradient - gradient)]
        x = x + step
        value = new_value
        gradient = new_gradient
    return x
