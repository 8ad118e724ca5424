"""A linear-chain conditional random field (CRF) where tag 0 means "outside any span"."""

import numpy as np

from curbside.llm.batches import sizes_to_offsets

OUTSIDE = 0


def likelihood_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the emission and transition gradients of the negative log-likelihood of ``tags``.

    ``emissions`` has shape (step, tag, window) and ``tags`` has shape (step, window). Each gradient
    is the expected counts from the forward-backward algorithm minus the observed counts.
    """
    potentials = np.exp(
        emissions - emissions.max(axis=1, keepdims=True), dtype=np.float64
    )
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    for step in range(len(emissions)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        normalizer = forward[step].sum(axis=0)
        forward[step] /= normalizer
        potentials[step] /= normalizer
    for step in range(len(emissions) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (potentials[step] * backward[step])

    one_hot = (tags[:, None, :] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    expected_transitions = exp_transitions * (
        forward[:-1] @ (potentials * backward)[1:].mT
    ).sum(axis=0)
    d_transitions = expected_transitions - (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    return (forward * backward - one_hot).astype(emissions.dtype), d_transitions.astype(
        emissions.dtype
    )


def may_contain_span(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask that is false for windows whose best path is provably all ``OUTSIDE``.

    ``emissions`` has shape (step, tag, window). The forward algorithm sums all path weights
    relative to the all-outside path. If the sum is below 2, no other path can score higher.
    """
    exp_transitions = np.exp(transitions - transitions[OUTSIDE, OUTSIDE]).T
    with np.errstate(over="ignore", invalid="ignore"):
        forward = np.exp(emissions[0] - emissions[0, OUTSIDE])
        for step_emissions in emissions[1:]:
            forward = exp_transitions @ forward
            forward *= np.exp(step_emissions - step_emissions[OUTSIDE])
        return ~(forward.sum(axis=0) < 2)


def viterbi_decode(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode a batch of sequences, assuming an ``OUTSIDE`` tag before and after each.

    ``emissions`` has shape (position, tag) and concatenates sequences of the given ``lengths``.
    """
    longest_first = np.argsort(-lengths)
    offsets = sizes_to_offsets(lengths)[longest_first]
    active_counts = (len(lengths) - np.cumsum(np.bincount(lengths)))[:-1]

    # Keep sequences on the last axis so each tag pair is one pass over contiguous memory.
    best_scores = np.full((len(transitions), len(lengths)), -np.inf)
    transition_scores = transitions.astype(np.float64)
    best_scores[OUTSIDE] = 0
    backpointers = np.empty(emissions.shape, np.uint8)
    for step, n_active in enumerate(active_counts):
        positions = offsets[:n_active] + step
        path_scores = best_scores[:, None, :n_active] + transition_scores[:, :, None]
        backpointers[positions] = path_scores.argmax(axis=0).T
        best_scores[:, :n_active] = path_scores.max(axis=0) + emissions[positions].T

    tags = np.empty(len(emissions), np.uint8)
    current_tags = (best_scores.T + transition_scores[:, OUTSIDE]).argmax(axis=1)
    for step, n_active in reversed(list(enumerate(active_counts))):
        positions = offsets[:n_active] + step
        tags[positions] = current_tags[:n_active]
        current_tags[:n_active] = backpointers[positions, current_tags[:n_active]]
    return tags
