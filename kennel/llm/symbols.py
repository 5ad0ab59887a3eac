"""A bounded alphabet for words: frequent words by themselves, all others by their shape."""

from __future__ import annotations

import numpy as np

from kennel.llm.words import Words

#: Letter case (3) x punctuation (3) x length (4) x digits (2).
SHAPES = 72


def _table(characters: str) -> np.ndarray:
    out = np.zeros(256, np.int32)
    out[[ord(c) for c in characters]] = 1
    return out


_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _table("0123456789")
_MARK = _table("!\"#$%&()*+/:;<=>?@[\\]^_`{|}~")
_CLOSING = _table(".,;:!?")


def word_shapes(words: Words) -> np.ndarray:
    """Shape of each word, 0 to SHAPES - 1, from its ASCII characters and its length in bytes."""

    def count(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(table[words.data], dtype=np.int32)))
        return sums[words.ends] - sums[words.starts]

    upper = count(_UPPER)
    case = np.where(upper == 0, 0, np.where((upper == 1) & (_UPPER[words.data[words.starts]] == 1), 1, 2))
    marks = np.where(count(_MARK) > 0, 2, _CLOSING[words.data[words.ends - 1]])
    length = np.searchsorted([4, 8, 13], words.ends - words.starts, "right")
    return ((case * 3 + marks) * 4 + length) * 2 + (count(_DIGIT) > 0)


#: Keys between those that find_sorted looks at first, a power of two.
_STRIDE = 256


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted value in sorted keys, or -1.

    A search through all of a large table waits for memory at nearly every step.
    So a few keys, which stay in the processor's cache, first tell the stretch of
    each value, and all values then halve their stretches together.
    """
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.maximum(np.searchsorted(keys[::_STRIDE], wanted, "right") - 1, 0) * _STRIDE
    half = _STRIDE // 2
    while half:
        at += (keys.take(at + half, mode="clip") <= wanted) * half
        half //= 2
    at = np.minimum(at, len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)
