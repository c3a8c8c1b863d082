"""Token ids of texts, found by encoding each distinct word of a slice of texts once.

A text is cut before every blank that follows a character other than white space.  Byte-level BPE
always starts a token there, and so does a piece vocabulary in which no piece has a blank after
another character, so the tokens of a text are those of its words in turn.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What Python takes for white space, as Arrow's regular expressions put it.
_SPACE = (r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
_AFTER_WHITE_SPACE = _SPACE + " "
_UNUSUAL = f"^$|^[^ ]|^ {_SPACE}|{_SPACE}$"  # not a blank and a word without white space at its ends
_CUT = re.compile(r"(?<=\S) ")
_JOINED = 20_000  # words encoded in one call


@dataclass(frozen=True)
class Encoder:
    """A tokenizer as two parts: from a text to its ids, and the bytes of every token."""

    encode: Callable[[str], list[int]]
    token_bytes: list[bytes]

    @cached_property
    def sizes(self) -> np.ndarray:
        """The bytes of every token, counted."""
        return np.array([len(b) for b in self.token_bytes])


def text_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Runs of neighbouring texts of about ``size`` bytes; a longer text has a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, before + size, "right")), start + 1)
        yield slice(start, stop)
        start = stop


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of the texts, the words of all texts as places among them, and where the
    words of each text begin and end.  Every word but the first of a text starts with its blank."""
    texts = pc.fill_null(texts, "")
    lists = pc.split_pattern(texts, " ")
    odd = pc.match_substring_regex(texts, _AFTER_WHITE_SPACE).to_numpy(zero_copy_only=False)
    if odd.any():
        cut = [_CUT.split(t) for t in texts.filter(pa.array(odd)).to_pylist()]
        place = np.where(odd, len(lists) + np.cumsum(odd) - 1, np.arange(len(lists)))
        lists = pa.concat_arrays([lists, pa.array(cut, lists.type)]).take(pa.array(place))
    ends = np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy())]
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    firsts, place = np.unique(codes[ends[:-1]], return_inverse=True)
    codes[ends[:-1]] = len(coded.dictionary) + place
    spaced = pc.binary_join_element_wise("", coded.dictionary, " ")
    return pa.concat_arrays([spaced, coded.dictionary.take(pa.array(firsts))]), codes, ends


class RememberingEncoder:
    """Encodes texts and remembers the ids of words, as most words of a text came up before.

    What it remembers is emptied when it holds ``most_words``.
    """

    def __init__(self, encoder: Encoder, most_words: int = 2_000_000) -> None:
        self._encoder, self._most = encoder, most_words
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._exact = np.empty(0, np.uint32), np.empty(0, bool)
        self._starts = self._counts = np.empty(0, np.int64)

    def encode(self, words: pa.Array, codes: np.ndarray,
               ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in turn, where those of each text begin and end, and whether they spell
        it byte for byte.  The texts come as :func:`cut_words` gives them."""
        if len(self._words) > self._most:
            self._forget()
        place = pc.fill_null(pc.index_in(words, self._words), -1).to_numpy().astype(np.int64)
        new = place < 0
        unknown = words.filter(pa.array(new))
        ids, starts, counts, exact = encode_words(unknown, self._encoder)
        place[new] = len(self._words) + np.arange(len(unknown))
        self._words = pa.concat_arrays([self._words, unknown])
        self._starts = np.r_[self._starts, len(self._ids) + starts]
        self._counts, self._exact = np.r_[self._counts, counts], np.r_[self._exact, exact]
        self._ids = np.r_[self._ids, ids]
        counts = self._counts[place][codes]
        lost = np.r_[0, np.cumsum(~self._exact[place][codes])]
        return (self._ids[spread(self._starts[place][codes], counts)],
                np.r_[0, np.cumsum(counts)][ends], np.diff(lost[ends]) == 0)


def encode_words(words: pa.Array, encoder: Encoder) -> tuple[np.ndarray, ...]:
    """Ids of all words, where those of each word start, how many it has, and whether they spell it
    byte for byte.  A word that they don't spell has no ids.

    Words of the usual form are encoded many at a time, and told apart by the bytes of the tokens.
    """
    unusual = pc.match_substring_regex(words, _UNUSUAL).to_numpy(zero_copy_only=False)
    order = np.argsort(unusual, kind="stable")
    sizes = pc.binary_length(words).to_numpy()[order].astype(np.int64)
    data = b"".join(words.take(pa.array(order)).cast(pa.binary()).to_pylist())
    ends = np.cumsum(sizes)
    counts, exact, ids = np.zeros(len(words), np.int64), np.ones(len(words), bool), []

    def add(first: int, stop: int) -> None:
        start = ends[first] - sizes[first]
        raw = data[start:ends[stop - 1]]
        found = encoder.encode(raw.decode()) if raw else []
        if b"".join(map(encoder.token_bytes.__getitem__, found)) == raw:
            ids.append(np.array(found, np.uint32))
            until = np.searchsorted(np.cumsum(encoder.sizes[ids[-1]]), ends[first:stop] - start, "right")
            counts[first:stop] = np.diff(until, prepend=0)
        elif stop - first == 1:
            exact[first] = False
        else:
            add(first, (first + stop) // 2)
            add((first + stop) // 2, stop)

    usual = len(words) - int(unusual.sum())
    for at in range(0, usual, _JOINED):
        add(at, min(at + _JOINED, usual))
    for at in range(usual, len(words)):
        add(at, at + 1)
    back = np.argsort(order)
    return (np.concatenate([np.empty(0, np.uint32), *ids]), (np.cumsum(counts) - counts)[back],
            counts[back], exact[back])


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1``, ... of runs with these starts and lengths, in turn."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))
