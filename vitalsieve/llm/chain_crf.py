"""Batched forward-backward inference for a linear-chain conditional random field (CRF).

Sequences are concatenated. ``scores`` has a row of label scores per position, ``is_start`` is true
where a sequence begins, and ``transitions[a, b]`` scores label ``b`` after label ``a``.
"""

import numpy as np

_LANE_LENGTH = 128
_TOLERANCE = 1e-10


def compute_marginals(
    scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the probability of each label at each position, given the whole sequence."""
    forward, emissions, backward = _forward_backward(scores, is_start, transitions)
    return _normalise_rows(forward * emissions * backward)


def compute_expectations(
    scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals and the expected count of each transition."""
    forward, emissions, backward = _forward_backward(scores, is_start, transitions)
    non_starts = np.flatnonzero(~is_start)
    before = (forward * emissions)[non_starts - 1]
    after = (emissions * backward)[non_starts]
    transition_weights = np.exp(transitions)
    totals = ((before @ transition_weights) * after).sum(axis=1, keepdims=True)
    return _normalise_rows(forward * emissions * backward), transition_weights * (
        (before / totals).T @ after
    )


def _forward_backward(
    scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    transition_weights = np.exp(transitions)
    is_end = np.roll(is_start, -1)
    backward = _propagate_messages(emissions[::-1], is_end[::-1], transition_weights.T)[
        ::-1
    ]
    return (
        _propagate_messages(emissions, is_start, transition_weights),
        emissions,
        backward,
    )


def _propagate_messages(
    emissions: np.ndarray, is_start: np.ndarray, transition_weights: np.ndarray
) -> np.ndarray:
    """Compute each position's incoming message from all earlier positions in its sequence.

    Positions are split into fixed-length lanes, and each step is vectorised across lanes. A lane
    starts from a uniform message and is recomputed whenever the previous lane's output changes.
    This converges to the result of a sequential pass, usually in two or three iterations, because
    the influence of the initial message decays quickly.
    """
    n_positions, n_labels = emissions.shape
    padding = -n_positions % _LANE_LENGTH
    emissions = np.pad(emissions, ((0, padding), (0, 0)), constant_values=1)
    emissions = emissions.reshape(-1, _LANE_LENGTH, n_labels).transpose(1, 2, 0)
    is_start = (
        np.pad(is_start, (0, padding), constant_values=True).reshape(-1, _LANE_LENGTH).T
    )

    messages = np.empty(emissions.shape)
    lane_inputs = np.full(emissions.shape[1:], 1 / n_labels)
    lanes = np.arange(is_start.shape[1])
    while len(lanes):
        message = lane_inputs[:, lanes]
        for step in range(_LANE_LENGTH):
            message[:, is_start[step, lanes]] = 1 / n_labels
            messages[step][:, lanes] = message
            message = transition_weights.T @ (message * emissions[step][:, lanes])
            message /= message.sum(axis=0)
        has_next = lanes + 1 < is_start.shape[1]
        lanes = lanes[has_next] + 1
        message = message[:, has_next]
        changed = np.abs(message / lane_inputs[:, lanes] - 1).max(axis=0) > _TOLERANCE
        lane_inputs[:, lanes] = message
        lanes = lanes[changed]
    return messages.transpose(2, 0, 1).reshape(-1, n_labels)[:n_positions]


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
