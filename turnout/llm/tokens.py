"""Token ids of texts, from a public tokenizer file whose tokens never span white space."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

_GAP = "\x00"
MOST_WORDS = 1_500_000


class WordTokenizer:
    """Encodes texts word by word and remembers the words, as most of a text repeats earlier ones.

    This equals encoding the whole text for tokenizers that drop white space, such as the
    word-end BPE vocabularies; others are refused.  Ids come as little-endian unsigned 32-bit
    numbers in ``bytes``.  The memory of words is emptied when it holds ``most_words``.  Strings of
    control tokens inside a text are ordinary text, unless ``control_text`` is false.
    """

    def __init__(self, definition: str, most_words: int = MOST_WORDS, control_text: bool = True) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = control_text
        self._known: dict[str, bytes] = {}
        self._most = most_words
        self._gap = self._ids(_GAP)
        if self._ids("a, b\nc") != self._ids("a,") + self._ids("b") + self._ids("c"):
            raise ValueError("the tokenizer keeps white space, so words can't be encoded apart")

    def _ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode new words in one call, with a mark between them by which the ids are cut."""
        plain = [w for w in words if _GAP not in w]
        for i in range(0, len(plain), 200):
            some = plain[i:i + 200]
            raw = self._ids(f" {_GAP} ".join([*some, ""]))
            ends = np.flatnonzero(np.frombuffer(raw, "<u4") == np.frombuffer(self._gap, "<u4")[0])
            start = 0
            for word, end in zip(some, (ends * 4).tolist(), strict=True):
                self._known[word] = raw[start:end]
                start = end + 4
        for word in words.difference(plain):
            self._known[word] = self._ids(word)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, without special tokens; none for an empty text."""
        if len(self._known) > self._most:
            self._known.clear()
        split = [t.replace("\n", " ").split(" ") for t in texts]
        known = self._known
        new = {w for words in split for w in words if w not in known}
        if new:
            self._learn(new)
        return [b"".join(map(known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str, control_text: bool = True, most_words: int = MOST_WORDS) -> WordTokenizer:
    """The tokenizer of this Python process, which later tasks find with the words it knows."""
    return WordTokenizer(definition, most_words, control_text)


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
