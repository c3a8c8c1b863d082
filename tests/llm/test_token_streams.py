"""Token files and alignments against whole-text encoding, and fragments in any order of composing."""

import hashlib
import os
import random
import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer
from turnout.llm import align, token_files
from turnout.llm.tokens import tokenizer_definition


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@pytest.mark.parametrize("bits", [1, 8])
def test_planes(bits):
    for ids in ([], [0], [1, 2**32 - 1, 256], range(0, 10**6, 997)):
        ids = np.array(ids, np.uint32)
        assert token_files.from_planes(token_files.to_planes(ids, bits), len(ids)).tolist() == ids.tolist()


def test_token_files_of_odd_rows(spark, scratch, odd_rows, definition):
    token_files.write_token_files(odd_rows, f"{scratch}/odd", definition)
    got = token_files.read_token_files(spark, f"{scratch}/odd").orderBy("start").collect()
    assert [r.doc.doc_id for r in got] == [None, None, None, 5, 5, 6, 7]
    token_files.write_token_files(odd_rows.limit(0), f"{scratch}/none", definition)
    assert token_files.read_token_files(spark, f"{scratch}/none").collect() == []


def plain_alignments(rows, definition, model):
    """Each text's figures, found token by token."""
    encoders = token_files.byte_level_encoder(definition, control_text=True), align.piece_encoder(model)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    totals, found = Counter(), {}
    for i, text in rows:
        raw, sides = f" {text}".encode(), []
        for ids, encoder in zip((tokenizer.encode(f" {text}", add_special_tokens=False).ids,
                                 pieces.encode(text or "")), encoders, strict=True):
            parts = [encoder.token_bytes[k] for k in ids]
            sides.append((ids, np.cumsum([len(p) for p in parts]).tolist(), b"".join(parts) == raw))
        (a, a_ends, a_good), (b, b_ends, b_good) = sides
        if not text or not (a_good and b_good):
            found[i] = None
            continue
        links, x, y = [], 0, 0
        while x < len(a) and y < len(b):
            links.append((a[x], b[y]))
            x, y = x + (a_ends[x] <= b_ends[y]), y + (b_ends[y] <= a_ends[x])
        groups, p, q = [], 0, 0
        for end in sorted({*a_ends} & {*b_ends}):
            x, y = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(f"{','.join(map(str, a[p:x]))}|{','.join(map(str, b[q:y]))}")
            p, q = x, y
        totals.update(links)
        found[i] = len(a), len(b), groups, links
    most = Counter()
    for (_, second), n in totals.items():
        most[second] = max(most[second], n)
    return {i: (0, 0, 0, 0, 0, 0, "") if f is None else (
        f[0], f[1], len(f[2]), len(f[3]), sum(totals[k] == most[k[1]] for k in f[3]),
        sum(totals[k] for k in f[3]), hashlib.sha256(";".join(f[2]).encode()).hexdigest())
        for i, f in found.items()}


FIGURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def test_alignments_of_odd_rows(odd_rows, definition, model):
    for rows, n in ((odd_rows, 7), (odd_rows.limit(0), 0)):
        aligned = align.align_tokens(rows, definition, model, carry=("doc_id", "row"))
        assert align.link_counts(aligned, definition, model).count() == n


def test_fragments_compose_in_any_order():
    """Tokens of random sizes, cut at different places for each kind, give the groups of the whole."""
    random.seed(3)
    sizes = np.array([1, 2, 3, 5]), np.array([1, 2, 4, 6])
    for _ in range(200):
        total, sides = 60, []
        for size in sizes:
            ids = []
            while (left := total - sum(size[i] for i in ids)) > 0:
                ids.append(random.choice([i for i in range(4) if size[i] <= left]))
            sides.append(np.array(ids))
        whole = align.fragment(*sides, 0, 0, sizes)
        cuts = [[0, *sorted(random.choices(range(len(s) + 1), k=4)), len(s)] for s in sides]
        parts = [align.fragment(*(s[c[k]:c[k + 1]] for s, c in zip(sides, cuts, strict=True)),
                                *(int(size[s[:c[k]]].sum()) for s, c, size in
                                  zip(sides, cuts, sizes, strict=True)), sizes) for k in range(5)]
        join = lambda x, y: align.compose(x, y, sizes)
        right = reduce(lambda x, y: join(y, x), reversed(parts))
        tree = join(join(parts[0], join(parts[1], parts[2])), join(parts[3], parts[4]))
        for f in (reduce(join, parts), right, tree):
            assert f.cuts.tolist() == whole.cuts.tolist() and f.a.tolist() == sides[0].tolist()
