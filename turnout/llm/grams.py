"""Sums of hashed n-gram weights over many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def slices(texts: list[bytes], size: int = 1_000_000) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of neighbouring texts of about ``size`` bytes, each with the place of its first."""
    start = total = 0
    for i, t in enumerate(texts):
        total += len(t)
        if total >= size:
            yield start, texts[start:i + 1]
            start, total = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def trigram_buckets(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all byte trigrams of the texts, where each text's begin, and how many it has.

    A text is framed by blanks, so each has at least one trigram and none spans two texts.
    ``buckets`` is a power of two.
    """
    data = np.frombuffer(b" " + b"  ".join(t or b" " for t in texts) + b" ", np.uint8)
    wide = data.astype(np.uint32)
    grams = (wide[:-2] * np.uint32(0x9E3779B1)) ^ (wide[1:-1] * np.uint32(0x85EBCA77)) ^ (
        wide[2:] * np.uint32(0xC2B2AE3D))
    grams = (grams ^ (grams >> np.uint32(15))) & np.uint32(buckets - 1)
    lengths = np.array([max(len(t), 1) for t in texts])
    starts = np.cumsum(lengths + 2) - (lengths + 2)
    return grams, starts, lengths


def mean_weights(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Mean trigram weight of each text, for each column of ``weights`` (buckets, columns)."""
    out = np.zeros((len(texts), weights.shape[1]))
    columns = [np.ascontiguousarray(w, np.float32) for w in weights.T]
    for first, some in slices(texts):
        grams, starts, lengths = trigram_buckets(some, len(weights))
        ends = np.c_[starts, starts + lengths].ravel()  # leave out grams that span two texts
        ends[-1] = min(ends[-1], len(grams))
        for k, column in enumerate(columns):
            total = np.add.reduceat(np.append(column[grams], 0.0), ends, dtype=np.float64)[::2]
            out[first:first + len(some), k] = total / lengths
    return out


def bucket_counts(text: bytes, buckets: int) -> np.ndarray:
    """How many trigrams of the text fall into each bucket."""
    return np.bincount(trigram_buckets([text], buckets)[0], minlength=buckets)
