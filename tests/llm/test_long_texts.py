"""Long texts that repeat one word or sign take linear time and memory.  All texts are made up."""

import time
import tracemalloc

import numpy as np
import pytest

from tests.llm import plain
from turnout.llm import decontaminate, private


def private_model() -> private.EntityModel:
    """Any two neighbouring numbers are a phone number, whatever else there is."""
    model = private.EntityModel(np.zeros((private._FEATURES, 5)), np.zeros((5, 5)))
    model.weights[:, 1:] = -1.0
    model.weights[9, 4] = model.weights[16, 4] = 20.0  # has digits, has a blank
    return model


@pytest.mark.parametrize("text", ["+" * 1_000_000, "10.20.30.40 " * 80_000, "+ " * 500_000, "1" * 1_000_000,
                                  "a@" * 500_000, "(" * 1_000_000, "+1 " * 300_000])
def test_private_patterns_take_linear_time(text):
    start = time.process_time()
    spans = private.exact_spans(text)
    assert len(spans) == (80_000 if text[0] == "1" and "." in text else 0)
    if spans:
        assert private._further(text, spans, private_model()) == []
    assert time.process_time() - start < 10


def test_entities_across_blocks():
    """A long list of numbers is labelled alike, however many tokens are looked at together."""
    text = "12 345 " * 150
    model = private_model()
    whole = private._further(text, [], model, block=10_000)
    assert whole and all(private._further(text, [], model, block=b) == whole for b in (1, 7, 100))


def test_known_data_stays_apart_from_what_the_model_adds():
    text = "12 345 10.0.0.1 67 89"
    exact = private.exact_spans(text)
    assert exact == [("ip", 7, 15)]
    assert private._further(text, exact, private_model()) == [("phone", 0, 6), ("phone", 16, 21)]


def test_one_word_repeated_in_text_and_item():
    items = [("one", b"la " * 1_000), ("two", b"la " * 12 + b"end")]
    tests = decontaminate.TestSet(items, 10)
    tracemalloc.start()
    start = time.process_time()
    found = tests.search([b"la " * 100_000, b"", b"x " + b"la " * 15 + b"end"])
    assert time.process_time() - start < 30
    assert tracemalloc.get_traced_memory()[1] < 200_000_000
    tracemalloc.stop()
    assert found.field("words").to_pylist() == [100_000, 0, 17]
    matches = found.field("matches")
    assert matches[1].as_py() == []
    assert max(m["length"] for m in matches[0].as_py()) == 1_000
    assert {(m["item"], m["start"], m["item_start"], m["length"]) for m in matches[2].as_py()} >= {
        ("two", 4, 0, 13), ("one", 1, 0, 15)}


def test_overlaps_of_repetitive_texts():
    """Texts over two words have all kinds of partial matches."""
    r = np.random.default_rng(5)
    words = lambda n: " ".join(r.choice(["a", "b"], n, p=[0.9, 0.1]))
    docs, items = [(i, words(60)) for i in range(40)], [(f"i{i}", words(25)) for i in range(8)]
    found = decontaminate.TestSet([(i, t.encode()) for i, t in items], 10).search(
        [t.encode() for _, t in docs]).field("matches").to_pylist()
    want = plain.overlaps(docs, items)
    for (i, text), matches in zip(docs, found, strict=True):
        hit = {k for m in matches for k in range(m["start"], m["start"] + m["length"])}
        assert (len(hit), len({m["item"] for m in matches})) == want[i][1:3]
        own = text.split()
        for m in matches:
            item = dict(items)[m["item"]].split()
            assert own[m["start"]:m["start"] + m["length"]] == item[m["item_start"]:][:m["length"]]
