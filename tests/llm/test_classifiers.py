"""Language, quality and entity models on made-up texts that they didn't learn from."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from turnout.llm import language, private, quality

#: A few syllables per invented language.
SYLLABLES = {"aa": "ka lo mi tu re", "bb": "sch ung ich ver tz", "cc": "eau oux ais qu ette",
             "dd": "да не ко ра ми", "ee": "ij aan oo gh eet", "ff": "çı ğı lar ük şe", "gg": "ść rz czy ów ą",
             "hh": "på och ö ska n"}


def sentence(r, lang, words):
    own = SYLLABLES[lang].split()
    return " ".join("".join(r.choice(own) for _ in range(r.randint(1, 4))) for _ in range(words))


@pytest.mark.parametrize("languages", [("aa",), ("aa", "bb", "cc", "dd"), tuple(SYLLABLES)])
def test_languages_of_new_texts(spark, languages):
    r = random.Random(2)
    texts = [(lang, sentence(r, lang, r.randint(4, 60))) for lang in languages for _ in range(80)]
    frame = spark.createDataFrame(texts, "lang string, text string")
    model = language.fit_languages(frame)
    new = [(lang, sentence(r, lang, 8)) for lang in languages for _ in range(25)]
    found = spark.createDataFrame(new, "lang string, text string").select(
        "lang", language.predict_language(model, F.col("text"), spark).alias("p")).collect()
    assert np.mean([f.lang == f.p.lang for f in found]) > 0.97
    assert all(0 <= f.p.score <= 1 for f in found)


def test_texts_without_letters_are_undetermined(spark):
    frame = spark.createDataFrame([("aa", "kalo mitu"), ("bb", "schung ich")], "lang string, text string")
    model = language.fit_languages(frame)
    odd = spark.createDataFrame([(None,), ("",), ("12 _ 34!",), ("\U0001f600",), ("² ½ ① Ⅷ",)], "text string")
    found = odd.select(language.predict_language(model, F.col("text"), spark).alias("p")).collect()
    assert {(f.p.lang, f.p.score) for f in found} == {("und", 0.0)}


def test_codewords_differ_in_many_bits():
    for n in (2, 3, 5, 7, 8, 20, 60):
        code = language.codewords(n)
        apart = (code[:, None] != code[None]).sum(axis=2) + 1000 * np.eye(n, dtype=int)
        assert apart.min() >= code.shape[1] / 4


def junk(r):
    """Made-up text of one of four kinds that no one wants to learn from."""
    return r.choice([
        lambda: " ".join(r.choice(["BUY", "NOW", "!!!", "$$$"]) for _ in range(60)),
        lambda: "click " * r.randint(20, 80), lambda: "| - | * # / = " * r.randint(5, 20),
        lambda: " ".join(r.choice(["&&", "%%", "x1", "##"]) for _ in range(50))])()


def unspaced(r):
    """Made-up text in a script without blanks."""
    return "".join("".join(r.choice("のにはをたがでてとしれさいるあこ日本人大学生中国年") for _ in range(r.randint(8, 30)))
                   + r.choice("。、") for _ in range(r.randint(2, 30)))


def test_accuracies_by_agreement():
    """Labellers that are wrong with known rates get about these rates back."""
    r = np.random.default_rng(1)
    good = r.random(20_000) < 0.8
    wrong = np.array([0.02, 0.05, 0.1, 0.1, 0.03])
    said = np.where(good[:, None] ^ (r.random((len(good), 5)) < wrong), 1, -1)
    patterns, at, counts = np.unique(said, axis=0, return_inverse=True, return_counts=True)
    posterior, rates, share = quality.labeller_accuracies(patterns, counts.astype(float))
    assert abs(share - 0.8) < 0.02
    assert np.abs(rates[1, :, 0] - wrong).max() < 0.02
    assert np.mean((posterior[at.ravel()] > 0.5) == good) > 0.98


def test_model_finds_data_that_fails_a_pattern(spark):
    """It learns from well-formed addresses and numbers, then meets some with a detail amiss."""
    r = random.Random(8)
    number = lambda n: "".join(r.choice("0123456789") for _ in range(n))
    rows = [(f"write to {r.choice('abc')}{number(2)}@mail{number(1)}.example.org or call "
             f"+{number(2)} {number(3)} {number(4)} in {number(4)} from 10.{number(2)}.0.{number(1)}",)
            for _ in range(300)]
    model = private.fit_entities(spark.createDataFrame(rows, "text string"))
    text = "ask ann77 (at) x, or dial (020) 7946 0958 tomorrow in 1999"
    exact = private.exact_spans(text)
    assert exact == []
    for kind, start, end in private._further(text, exact, model):
        assert kind in private.KINDS and 0 <= start < end <= len(text)
    row = spark.createDataFrame([(rows[0][0],), (text,)], "text string")
    found = private.scan_private(row).collect()
    assert [s.kind for s in found[0].exact] == ["email", "ip", "phone"] and found[1].exact == []


def test_best_segments_by_trying_all():
    """Dynamic programming gives the top score among all segmentations of a short text."""
    r = np.random.default_rng(3)
    labels = len(private._LABELS)
    model = private.EntityModel(r.normal(size=(private._FEATURES, labels)), r.normal(size=(labels, labels)))
    features = r.normal(size=(5, private._LONGEST, private._FEATURES))
    scores = model.scores(features)

    def every(at, before):
        if at == 5:
            yield 0.0
        for end in range(at + 1, 6):
            for label in range(labels):
                own = scores[at, end - 1 - at, label]
                if np.isfinite(own):
                    yield from (own + model.follows[before, label] + x for x in every(end, label))

    total, before = 0.0, 0
    for start, end, label in model.best([features[:2], features[2:]], 5):
        total += scores[start, end - 1 - start, label] + model.follows[before, label]
        before = label
    assert total == pytest.approx(max(every(0, 0)))
