"""Forward-backward over many label chains at once."""

from __future__ import annotations

import numpy as np


def marginals(emissions: np.ndarray, first: np.ndarray, transitions: np.ndarray, start: np.ndarray, size: int = 64) -> np.ndarray:
    """Probability of each label at each word, given its whole chain."""
    return expectations(emissions, first, transitions, start, None, size)[0]


def expectations(
    emissions: np.ndarray, first: np.ndarray, transitions: np.ndarray, start: np.ndarray, weights: np.ndarray | None, size: int = 64
) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each word, and how often each label is expected to follow each other.

    A word counts ``weights`` times in the second; without weights nothing is counted. The step from ``start``
    to a chain's first word counts too.

    ``emissions`` holds one row of label potentials per word, chain after chain; chain ``i`` is
    ``first[i]:first[i + 1]``. Chains are cut into stretches of ``size`` words that advance side by
    side: one pass condenses each stretch into a matrix, a short pass carries the state from
    stretch to stretch, and two more fill in the words. The result is exact for any length.
    """
    labels = len(start)
    stretches = -(-np.diff(first) // size)
    chain_start = np.cumsum(stretches) - stretches
    chain = np.repeat(np.arange(len(stretches)), stretches)
    begin = first[chain] + (np.arange(len(chain)) - chain_start[chain]) * size
    length = np.minimum(size, first[chain + 1] - begin)
    order = np.argsort(-length, kind="stable")
    begin, falling = begin[order], -length[order]
    active = [int(np.searchsorted(falling, -c)) for c in range(size)]
    step = np.ascontiguousarray(transitions.T)
    # words in the order of the passes: the first of every stretch, the second of every stretch, ...
    words = np.concatenate([begin[:n] + c for c, n in enumerate(active)]) if len(chain) else np.zeros(0, np.int64)
    places = [slice(end - n, end) for n, end in zip(active, np.cumsum(active).tolist())]
    emissions = np.ascontiguousarray(emissions[words].T, dtype=float)

    # condensed[j, i]: weight of ending a stretch in label j after entering it from label i
    condensed = np.repeat(np.eye(labels)[:, :, None], len(chain), axis=2)
    for c, n in enumerate(active):
        part = (step @ condensed[:, :, :n].reshape(labels, -1)).reshape(labels, labels, n)
        part *= emissions[:, places[c]][:, None]
        if c % 8 == 7:
            part /= part.max(axis=(0, 1), initial=1e-300)
        condensed[:, :, :n] = part
    matrix = np.empty((len(chain), labels, labels))
    matrix[order] = (condensed / condensed.max(axis=(0, 1), initial=1e-300)).transpose(2, 1, 0)

    before, after = np.empty((len(chain), labels)), np.empty((len(chain), labels))
    by_length = np.argsort(-stretches, kind="stable")
    reach = np.searchsorted(-stretches[by_length], -np.arange(int(stretches.max(initial=0))))
    state = np.repeat(start[None], len(stretches), axis=0)
    back = np.ones((len(stretches), labels))
    for k, n in enumerate(reach):
        at = by_length[:n]
        here, there = chain_start[at] + k, chain_start[at] + stretches[at] - 1 - k
        before[here], after[there] = state[at], back[at]
        forward = np.matmul(state[at][:, None], matrix[here])[:, 0]
        backward = np.matmul(matrix[there], back[at][:, :, None])[:, :, 0]
        state[at] = forward / forward.sum(axis=1, keepdims=True)
        back[at] = backward / backward.sum(axis=1, keepdims=True)

    out = np.empty_like(emissions)
    steps = np.zeros((labels, labels))
    earlier = None if weights is None else np.empty_like(emissions)
    state, back = np.ascontiguousarray(before[order].T), np.ascontiguousarray(after[order].T)
    for c, n in enumerate(active):
        if earlier is not None:
            earlier[:, places[c]] = state[:, :n]
        part = (step @ state[:, :n]) * emissions[:, places[c]]
        part /= part.sum(axis=0)
        state[:, :n] = out[:, places[c]] = part
    for c in range(size - 1, -1, -1):
        ahead = back[:, : active[c]]
        out[:, places[c]] *= ahead
        seen = emissions[:, places[c]] * ahead
        part = transitions @ seen
        if earlier is not None:
            steps += (earlier[:, places[c]] * (weights[words[places[c]]] / (earlier[:, places[c]] * part).sum(axis=0))) @ seen.T
        back[:, : active[c]] = part / part.sum(axis=0)
    found = np.empty((len(words), labels))
    found[words] = (out / out.sum(axis=0)).T
    return found, steps * transitions
