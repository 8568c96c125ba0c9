"""Hashed n-gram features of texts, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pandas as pd

MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(np.array(words, dtype=object)) if words else np.zeros(0, dtype=np.uint64)


def slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Hashes as positions in a table of 2**bits entries."""
    return ((hashes * MIX) >> np.uint64(64 - bits)).astype(np.int64)


def sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (along the first axis) over [start, end) for each pair; 0 for an empty one."""
    before = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=before[1:])
    return before[np.maximum(starts, ends)] - before[starts]
