"""Fuzzy keys from the binary Golay code: words at most two bits apart share a key."""

from __future__ import annotations

from itertools import combinations

import numpy as np

_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
_LENGTH, _CHECKS = 23, 11


def _remainder(word: int) -> int:
    for shift in range(_LENGTH - 1, _CHECKS - 1, -1):
        if word >> shift & 1:
            word ^= _GENERATOR << (shift - _CHECKS)
    return word


_UNIT = np.array([_remainder(1 << i) for i in range(_LENGTH)])


def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """Per remainder, the errors that lead to the nearby codewords, and which of six are real.

    The code is perfect: every word has one codeword within three bits.  A word three bits away
    has five more at four bits, which a neighbour of the word may be nearer to.
    """
    errors: list[list[int]] = [[] for _ in range(1 << _CHECKS)]
    for weight in range(5):
        for places in combinations(range(_LENGTH), weight):
            found = errors[np.bitwise_xor.reduce(_UNIT[list(places)]) if places else 0]
            if weight < 4 or found[0].bit_count() == 3:
                found.append(sum(1 << p for p in places))
    return (np.array([e + e[:1] * (6 - len(e)) for e in errors], np.int64),
            np.array([[i < len(e) for i in range(6)] for e in errors]))


_ERRORS, _REAL = _error_patterns()


def codeword_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices (12 bits) of the codewords near each 23-bit word, six columns, and which count."""
    remainder = np.zeros(len(words), np.int64)
    for i in range(_LENGTH):
        remainder ^= (words >> i & 1) * _UNIT[i]
    return (words[:, None] ^ _ERRORS[remainder]) >> _CHECKS, _REAL[remainder]
