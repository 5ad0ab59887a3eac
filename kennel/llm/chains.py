"""Forward and backward recursions over many label sequences at once.

Sequences advance in lockstep, longest first, so that every step is one array
operation over those still running. Each step is scaled to sum to one; the
logarithms of the scales add up to the exact log-likelihood of a sequence,
however long it is.
"""

from __future__ import annotations

import numpy as np


class Lockstep:
    """Layout of sequences given by their lengths: all first items, then all second ones, ..."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        rank = np.empty(len(lengths), np.int64)
        rank[order] = np.arange(len(lengths))
        longest = int(lengths.max(initial=0))
        running = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), "right")
        self.offsets = np.concatenate(([0], np.cumsum(running)))
        step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        #: Where each item of the sequences, laid end to end, stands in this layout.
        self.position = self.offsets[step] + np.repeat(rank, lengths)
        self.bounds = list(zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist(), strict=True))

    def forward(self, emission: np.ndarray, start: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """State probabilities given the items so far, and the scale of each item.

        emission holds a row of weights per item, in this layout.
        """
        state, scale = np.empty_like(emission), np.empty(len(emission), emission.dtype)
        before = None
        for low, high in self.bounds:
            now = emission[low:high] * (start if before is None else before[: high - low] @ change)
            total = now.sum(axis=1)
            now /= total[:, None]
            state[low:high], scale[low:high] = now, total
            before = now
        return state, scale

    def backward(self, emission: np.ndarray, scale: np.ndarray, change: np.ndarray) -> np.ndarray:
        """Weight of the items to come, by state, scaled like the forward recursion."""
        out = np.ones_like(emission)
        back = np.ascontiguousarray(change.T)
        for (low, _), (after, end) in zip(self.bounds[-2::-1], self.bounds[:0:-1], strict=True):
            ahead = emission[after:end] * out[after:end] / scale[after:end, None]
            out[low : low + end - after] = ahead @ back
        return out

    def changes(self, emission: np.ndarray, state: np.ndarray, later: np.ndarray, scale: np.ndarray, change: np.ndarray) -> np.ndarray:
        """Expected number of moves from each state to each other one."""
        total = np.zeros_like(change)
        for (low, _), (after, end) in zip(self.bounds[:-1], self.bounds[1:], strict=True):
            ahead = emission[after:end] * later[after:end] / scale[after:end, None]
            total += state[low : low + end - after].T @ ahead
        return total * change
