"""Linear-chain conditional random field (CRF), vectorized over a batch of sequences.

`scores[token, label]` holds the emission scores of concatenated sequences delimited by `offsets`,
and `transitions[previous, next]` holds the transition scores. Label 0 is the outside label, which
implicitly precedes and follows every sequence. Each NumPy step advances all sequences by one token.
"""

import numpy as np

from tickloom.llm.arrays import segment_ids, run_offsets

OUTSIDE = 0

_PRUNING_MARGIN = 1e3
_ROUNDING_TOLERANCE = 1e-3


def decode(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the optimal labels for all tokens, using Viterbi decoding with exact pruning.

    A labeled span on the best path must score higher than labeling its tokens as outside. Each
    token's gain has an upper bound, so a token can be pruned as outside if no span containing it
    has bounds that sum to a gain. Viterbi runs only on the remaining spans, which are independent.
    """
    relative_transitions = transitions - transitions[OUTSIDE, OUTSIDE]
    upper_bounds = np.full(len(scores), -_PRUNING_MARGIN, scores.dtype)
    for label in range(OUTSIDE + 1, len(transitions)):
        np.maximum(
            upper_bounds,
            scores[:, label] + relative_transitions[:, label].max(),
            out=upper_bounds,
        )
    cumulative_gains = np.cumsum(np.append(0.0, upper_bounds - scores[:, OUTSIDE]))
    max_span_gains = np.maximum.accumulate(cumulative_gains[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(cumulative_gains[:-1])
    candidates = np.flatnonzero(
        max_span_gains + relative_transitions[:, OUTSIDE].max() > -_ROUNDING_TOLERANCE
    )
    span_offsets = run_offsets(
        candidates - np.arange(len(candidates)),
        segment_ids(np.diff(offsets))[candidates],
    )
    labels = np.full(len(scores), OUTSIDE)
    labels[candidates] = viterbi(scores[candidates], transitions, span_offsets)
    return labels


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the labels on each sequence's highest-scoring path, preferring lower labels on ties."""
    best_scores = _add_boundary_transitions(scores, transitions, offsets)
    steps = _later_step_indices(offsets)
    backpointers = np.zeros(best_scores.shape, np.int16)
    for tokens in steps:
        path_scores = best_scores[tokens - 1, :, None] + transitions
        backpointers[tokens] = path_scores.argmax(axis=1)
        best_scores[tokens] += path_scores.max(axis=1)
    labels = best_scores.argmax(axis=1)
    for tokens in reversed(steps):
        labels[tokens - 1] = backpointers[tokens, labels[tokens]]
    return labels


def negative_log_likelihood(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss for the true `labels` and its gradients w.r.t. `scores` and `transitions`.

    The forward and backward passes are rescaled at each token, so long sequences cannot underflow.
    """
    adjusted_scores = _add_boundary_transitions(scores, transitions, offsets)
    steps = _later_step_indices(offsets)
    adjusted_scores -= adjusted_scores.max(axis=1, keepdims=True)
    exp_emissions = np.exp(adjusted_scores)
    exp_transitions = np.exp(transitions)
    scale_factors = exp_emissions.sum(axis=1, keepdims=True)
    forward = exp_emissions / scale_factors
    backward = np.ones_like(exp_emissions)
    for tokens in steps:
        unnormalized = forward[tokens - 1] @ exp_transitions * exp_emissions[tokens]
        scale_factors[tokens] = unnormalized.sum(axis=1, keepdims=True)
        forward[tokens] = unnormalized / scale_factors[tokens]
    exp_emissions /= scale_factors
    for tokens in reversed(steps):
        backward[tokens - 1] = (
            exp_emissions[tokens] * backward[tokens]
        ) @ exp_transitions.T

    non_initial = np.concatenate([np.empty(0, int), *steps])
    all_tokens = np.arange(len(labels))
    transition_counts = np.zeros_like(transitions)
    np.add.at(transition_counts, (labels[non_initial - 1], labels[non_initial]), 1)
    score_grad = forward * backward
    score_grad[all_tokens, labels] -= 1
    transition_grad = (
        forward[non_initial - 1].T
        @ (exp_emissions[non_initial] * backward[non_initial])
        * exp_transitions
        - transition_counts
    )
    first_tokens, last_tokens = _boundary_indices(offsets)
    transition_grad[OUTSIDE] += score_grad[first_tokens].sum(axis=0)
    transition_grad[:, OUTSIDE] += score_grad[last_tokens].sum(axis=0)
    loss = (
        np.log(scale_factors).sum()
        - adjusted_scores[all_tokens, labels].sum()
        - (transition_counts * transitions).sum()
    )
    return loss, score_grad, transition_grad


def _later_step_indices(offsets: np.ndarray) -> list[np.ndarray]:
    """Return the token indices across all sequences for each time step after the first."""
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    return [
        starts[:count] + position
        for position, count in enumerate(active_counts[1:-1].tolist(), 1)
    ]


def _add_boundary_transitions(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return `scores` plus the transitions from and to `OUTSIDE` at each sequence's boundaries."""
    adjusted_scores, (first_tokens, last_tokens) = scores.astype(
        np.float64
    ), _boundary_indices(offsets)
    adjusted_scores[first_tokens] += transitions[OUTSIDE]
    adjusted_scores[last_tokens] += transitions[:, OUTSIDE]
    return adjusted_scores


def _boundary_indices(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    non_empty = np.flatnonzero(np.diff(offsets))
    return offsets[non_empty], offsets[non_empty + 1] - 1
