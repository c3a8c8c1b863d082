"""Packing: an exact round trip of the token ids, and best fit under every capacity."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer
from turnout.llm.packing import Capacities, best_fit, pack
from turnout.llm.tokens import WordTokenizer


@pytest.mark.parametrize("control_text", [True, False])
def test_words_apart_equal_the_whole_text(tokenizer, control_text):
    whole, apart = Tokenizer.from_str(tokenizer), WordTokenizer(tokenizer, 3, control_text)
    whole.encode_special_tokens = control_text
    texts = ["a <|endoftext|>b\n<|startoftext|>  c<|endoftext|>", "a  b\tc\r\n d", "x\x00y \x00 z", "漢字 ☃ İ \xdf", "don't can't", "​q \x85 r", ""]
    for text in texts * 2:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(apart.encode([text])[0], "<u4").tolist() == ids


@pytest.mark.parametrize("capacities", [
    Capacities(), Capacities(documents=3), Capacities(attention=2_100_000, tokens=1400),
    Capacities(documents=5, weights=(1.0, 0.5, 0.2))])
def test_best_fit_by_hand(capacities):
    """The same bins as a loop over all open bins, and no capacity exceeded."""
    r = random.Random(5)
    lengths = [min(r.choice([r.randint(1, 40), r.randint(1, 1400)]), capacities.tokens)
               for _ in range(700)]
    bins = best_fit(np.array(lengths), capacities)
    full = (capacities.tokens, capacities.documents, capacities.attention)
    rooms, want = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need = (lengths[i], 1, lengths[i] ** 2)
        fits = [(sum(w * ((x - n) / f) ** 2 for w, x, n, f in
                     zip(capacities.weights, room, need, full, strict=True)), b)
                for b, room in enumerate(rooms) if all(x >= n for x, n in zip(room, need, strict=True))]
        best = min(fits, key=lambda f: (round(f[0], 12), f[1]))[1] if fits else len(rooms)
        if not fits:
            rooms.append(full)
        rooms[best] = tuple(x - n for x, n in zip(rooms[best], need, strict=True))
        want[i] = best
    assert all(min(room) >= 0 for room in rooms)
    assert bins.tolist() == [want[i] for i in range(len(lengths))]


def test_a_full_piece_must_fit(spark, tokenizer, odd_rows):
    with pytest.raises(ValueError):
        pack(odd_rows, tokenizer, Capacities(attention=100))
