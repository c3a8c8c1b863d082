"""Fingerprint links against all pairs, also where one key holds very many of them."""

import random

import numpy as np
import pytest

from tests.llm.plain import fingerprint
from turnout.llm.components import components
from turnout.llm.golay import codeword_keys
from turnout.llm.near_dedup import link_fingerprints, simhash


def parts(nodes, links):
    """The connected sets of nodes."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    for a, b in links:
        root[find(a)] = find(b)
    return {n: find(n) for n in nodes}


def same_parts(one, two):
    assert len(set(one.values())) == len(set(two.values())) == len(
        {(one[n], two[n]) for n in one})


def all_pairs(values, bits):
    own = np.array(values, np.int64).view(np.uint64)
    for i, v in enumerate(own):
        for j in np.flatnonzero(np.bitwise_count(own[i + 1:] ^ v) <= bits):
            yield values[i], values[i + 1 + int(j)]


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def check(spark, values, bits=4):
    values = sorted(set(map(signed, values)))
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    links = [tuple(r) for r in link_fingerprints(frame, bits).collect()]
    same_parts(parts(values, links), parts(values, all_pairs(values, bits)))


def test_planted_neighbours(spark):
    r = random.Random(3)
    values = [r.getrandbits(64) for _ in range(300)]
    for v in values[:250]:
        for bits in (1, 2, 3, 4, 5):
            values.append(v ^ sum(1 << b for b in r.sample(range(64), bits)))
    for bits in (4, 2, 0):
        check(spark, values, bits)


def test_one_key_of_very_many(spark):
    """Over ten thousand fingerprints agree in two segments and so meet under the same keys."""
    r = random.Random(4)
    base = r.getrandbits(43)
    check(spark, [base | r.getrandbits(21) << 43 for _ in range(11_000)], bits=1)


def test_words_two_bits_apart_share_a_codeword():
    r = np.random.default_rng(1)
    words = r.integers(0, 1 << 23, 3000)
    flips = (1 << r.integers(0, 23, 3000)) | (1 << r.integers(0, 23, 3000))
    (a, real_a), (b, real_b) = codeword_keys(words), codeword_keys(words ^ flips)
    for i in range(len(words)):
        assert set(a[i][real_a[i]]) & set(b[i][real_b[i]])


@pytest.mark.parametrize("text", ["", " \t", "One", "a b c", "A b  c\nd", "a a a a a a", "x " * 70_000 + "y z"])
def test_fingerprint(text):
    assert simhash(text.encode(), 4) & (1 << 64) - 1 == fingerprint(text)


def test_long_chain(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (5, 5), (1002, 1000)]
    frame = spark.createDataFrame(links, "a bigint, b bigint")
    found = {r.node: r.root for r in components(frame).collect()}
    assert found == {**{i: 0 for i in range(1, 301)}, 1001: 1000, 1002: 1000}
