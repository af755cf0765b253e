"""Words of a text as numbers, so that equal windows of words are found by sorting."""

from __future__ import annotations

import numpy as np


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for each word; two words have the same one exactly if they are equal."""
    number = dict(zip(set(words), range(len(words))))
    return np.fromiter(map(number.__getitem__, words), np.int64, len(words))


def paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair of numbers, again equal exactly for equal pairs."""
    if not len(left):
        return np.empty(0, np.int64)
    pairs = left.astype(np.int64) * (int(right.max()) + 1) + right
    return np.unique(pairs, return_inverse=True)[1]
