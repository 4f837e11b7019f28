"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorized across sequences.

Tokens are concatenated, and each sequence is identified by its start index and length. Each time step is processed for
all sequences at once. Label 0 is the "outside" tag, which also serves as the start and end label of every sequence.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

OUTSIDE_TAG = 0
# Number of curvature pairs stored by L-BFGS.
LBFGS_HISTORY_SIZE = 8
# A finite score low enough that neighbouring tokens cannot offset it.
IMPOSSIBLE_SCORE = -1e3


@dataclass(frozen=True)
class ChainModel:
    """A CRF that scores a label sequence by summing ``weights[feature, label]`` and ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        shape: tuple,
        penalty: float,
        steps: int,
    ) -> "ChainModel":
        """Maximize the log-likelihood of ``labels`` with an L2 ``penalty``. ``features`` has one row per token."""
        num_labels = shape[1]
        step_indices = _token_indices_by_step(np.cumsum(lengths) - lengths, lengths)
        padded = np.insert(
            labels, np.append(np.cumsum(lengths) - lengths, len(labels)), OUTSIDE_TAG
        )
        observed_counts = np.bincount(
            padded[:-1] * num_labels + padded[1:], minlength=num_labels**2
        )
        contexts, context_ids = np.unique(features, axis=0, return_inverse=True)

        def build_model(params: np.ndarray) -> "ChainModel":
            return cls(
                params[: -len(observed_counts)].reshape(shape),
                params[-len(observed_counts) :].reshape(num_labels, num_labels),
            )

        def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(params)
            tokens = np.arange(len(labels))
            emissions = sum(model.weights[column] for column in contexts.T)[context_ids]
            log_partition, emission_grad, expected_counts = model._marginals(
                emissions, step_indices
            )
            emission_grad[tokens, labels] -= 1
            context_grads = (
                np.bincount(context_ids, column).repeat(contexts.shape[1])
                for column in emission_grad.T
            )
            weight_grad = np.stack(
                [
                    np.bincount(contexts.ravel(), column, shape[0])
                    for column in context_grads
                ],
                axis=1,
            )
            gold_score = (
                emissions[tokens, labels].sum()
                + model.transitions.ravel() @ observed_counts
            )
            gradient = np.concatenate(
                [weight_grad.ravel(), expected_counts.ravel() - observed_counts]
            )
            return (
                log_partition - gold_score + penalty / 2 * params @ params,
                gradient + penalty * params,
            )

        initial_params = np.zeros(shape[0] * num_labels + len(observed_counts))
        return build_model(
            _minimize_lbfgs(compute_loss_and_grad, initial_params, steps)
            if len(labels)
            else initial_params
        )

    def decode(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the best labels for the sequences delimited by ``offsets``, given per-token emission scores.

        An optimal path leaves the outside tag only where the rest of that span scores higher than staying outside.
        Cumulative sums of an upper bound on that gain prune most tokens. This splits each sequence into short,
        independent segments, which avoids a long loop over very long texts while keeping the result exact.
        """
        exit_scores = self.transitions[:, OUTSIDE_TAG]
        max_transition_gain = (
            (self.transitions - exit_scores[:, None]).max(axis=0)
            + exit_scores
            - exit_scores[OUTSIDE_TAG]
        )
        best_inside = (
            emissions[:, 1:] + max_transition_gain[1:].astype(emissions.dtype)
        ).max(axis=1, initial=-np.inf)
        cum_gain = np.concatenate(
            [
                [0],
                np.cumsum(
                    (best_inside - emissions[:, OUTSIDE_TAG]).clip(IMPOSSIBLE_SCORE),
                    dtype=float,
                ),
            ]
        )
        is_candidate = np.maximum.accumulate(cum_gain[:0:-1])[::-1] > cum_gain[:-1]
        is_continuation = np.concatenate(
            [[False], is_candidate[1:] & is_candidate[:-1], [False]]
        )[: len(is_candidate) + 1]
        is_continuation[offsets] = False
        tokens = np.flatnonzero(is_candidate)
        starts = np.flatnonzero(~is_continuation[tokens])
        labels = np.full(len(emissions), OUTSIDE_TAG)
        labels[tokens] = self._viterbi(
            emissions[tokens],
            _token_indices_by_step(starts, np.diff(starts, append=len(tokens))),
        )
        return labels

    def _viterbi(
        self, emissions: np.ndarray, step_indices: list[np.ndarray]
    ) -> np.ndarray:
        transitions = self.transitions.astype(emissions.dtype)
        best_scores = emissions.copy()
        for step, tokens in enumerate(step_indices):
            if step == 0:
                best_scores[tokens] += transitions[OUTSIDE_TAG]
                continue
            prev_scores = best_scores[tokens - 1].T.copy()
            best_incoming = np.full_like(prev_scores, -np.inf)
            for label, scores in enumerate(prev_scores):
                np.maximum(
                    best_incoming,
                    scores + transitions[label, :, None],
                    out=best_incoming,
                )
            best_scores[tokens] += best_incoming.T

        labels = np.empty(len(emissions), int)
        next_labels = np.full(len(step_indices[0]) if step_indices else 0, OUTSIDE_TAG)
        for tokens in reversed(step_indices):
            best_labels = (
                best_scores[tokens] + transitions.T[next_labels[: len(tokens)]]
            ).argmax(axis=1)
            labels[tokens] = next_labels[: len(tokens)] = best_labels
        return labels

    def _marginals(
        self, emissions: np.ndarray, step_indices: list[np.ndarray]
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run forward-backward and return the log partition function, label marginals and expected transition counts."""
        max_emissions = emissions.max(axis=1, keepdims=True)
        exp_emissions = np.exp(emissions - max_emissions)
        exp_transitions = np.exp(self.transitions)
        forward = np.empty_like(exp_emissions)
        log_partition = max_emissions.sum()
        for step, tokens in enumerate(step_indices):
            unnormalized = (
                forward[tokens - 1] @ exp_transitions
                if step
                else exp_transitions[OUTSIDE_TAG]
            ) * exp_emissions[tokens]
            totals = unnormalized.sum(axis=1, keepdims=True)
            forward[tokens], log_partition = (
                unnormalized / totals,
                log_partition + np.log(totals).sum(),
            )

        marginals = np.empty_like(exp_emissions)
        expected_counts = np.zeros_like(exp_transitions)
        messages = np.tile(
            np.eye(len(exp_transitions))[OUTSIDE_TAG], (len(step_indices[0]), 1)
        )
        num_continuing = 0
        for tokens in reversed(step_indices):
            alpha = forward[tokens]
            beta = messages[: len(tokens)] @ exp_transitions.T
            totals = (alpha * beta).sum(axis=1, keepdims=True)
            log_partition += np.log(totals[num_continuing:]).sum()
            expected_counts += (
                (alpha / totals).T @ messages[: len(tokens)] * exp_transitions
            )
            marginals[tokens] = alpha * beta / totals
            messages[: len(tokens)], num_continuing = beta * exp_emissions[
                tokens
            ] / totals, len(tokens)
        expected_counts[OUTSIDE_TAG] += marginals[step_indices[0]].sum(axis=0)
        return log_partition, marginals, expected_counts


def _token_indices_by_step(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each time step. Sequences are sorted longest first so their positions stay stable."""
    order = np.argsort(-lengths, kind="stable")
    starts, active_counts = starts[order], np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    )
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimize a convex function using L-BFGS with a backtracking line search."""
    history, (loss, gradient) = [], loss_fn(params)
    for _ in range(steps):
        for update in _backtracking_steps(
            -_lbfgs_direction(gradient, history[-LBFGS_HISTORY_SIZE:])
        ):
            new_loss, new_gradient = loss_fn(params + update)
            if new_loss < loss + 1e-4 * gradient @ update:
                break
        else:
            return params
        history = [*history[-LBFGS_HISTORY_SIZE:], (update, new_gradient - gradient)]
        params = params + update
        loss = new_loss
        gradient = new_gradient
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    alphas = []
    for update, grad_diff in reversed(history):
        alphas.append(update @ gradient / (update @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    update, grad_diff = history[-1]
    direction = gradient * (update @ grad_diff) / (grad_diff @ grad_diff)
    for update, grad_diff in history:
        direction += update * (
            alphas.pop() - grad_diff @ direction / (update @ grad_diff)
        )
    return direction


def _backtracking_steps(direction: np.ndarray) -> Iterator[np.ndarray]:
    return (direction / 2**halvings for halvings in range(12))
