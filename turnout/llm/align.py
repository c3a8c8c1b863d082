"""Alignment of two tokenizers' tokens over the same text, and how often each pair of ids meets.

Tokens of both kinds that end at the same byte close a group: the smallest stretch that both spell
out whole.  A stretch of text gives a :class:`Fragment`: tokens before its first closing (the open
prefix), closed groups, and tokens after its last closing (the open suffix).  Fragments of
neighbouring stretches compose to that of both, and composing is associative.  So a very long
document is cut, its stretches are tokenized by different tasks, and a tree of compositions yields
the fragment of the whole.
"""

from __future__ import annotations

import hashlib
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.rows import stored
from turnout.llm.token_files import byte_level_encoder
from turnout.llm.tokens import tokenizer_definition
from turnout.llm.words import Encoder, RememberingEncoder, cut_words, text_slices
from turnout.sources.tables import read_table

_SLICE = 3_000_000  # bytes of text that are tokenized at a time
_KNOWN_WORDS = 400_000  # words that each tokenizer of a process remembers
_BRANCHES = 8  # fragments that one composition takes


# ---------------------------------------------------------------- fragments


@dataclass(frozen=True)
class Fragment:
    """Tokens of one stretch of text from both tokenizers, and the groups they close.

    ``a_start`` and ``b_start`` are the bytes before the first token of each kind; the two may
    differ, as each tokenizer is cut where its own tokens end.  ``cuts`` has a row for every
    closing: how many tokens of either kind of this fragment come before it.
    """

    a: np.ndarray
    b: np.ndarray
    a_start: int
    b_start: int
    cuts: np.ndarray


def closings(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """How many tokens of either kind end up to each byte where both have an end."""
    _, i, j = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
    return np.c_[i, j] + 1


def fragment(a: np.ndarray, b: np.ndarray, a_start: int, b_start: int,
             sizes: tuple[np.ndarray, np.ndarray]) -> Fragment:
    """The fragment of neighbouring tokens; ``sizes`` are the bytes of every token of either kind."""
    cuts = closings(a_start + np.cumsum(sizes[0][a]), b_start + np.cumsum(sizes[1][b]))
    return Fragment(a, b, a_start, b_start, cuts)


def compose(left: Fragment, right: Fragment, sizes: tuple[np.ndarray, np.ndarray]) -> Fragment:
    """The fragment of two neighbouring stretches.

    Closed groups stay.  Only the open suffix and the open prefix that meet are looked at again.
    """
    done = left.cuts[-1] if len(left.cuts) else np.zeros(2, np.int64)
    until = right.cuts[0] if len(right.cuts) else np.array([len(right.a), len(right.b)])
    a = np.r_[left.a[done[0]:], right.a[:until[0]]]
    b = np.r_[left.b[done[1]:], right.b[:until[1]]]
    between = fragment(a, b, left.a_start + int(sizes[0][left.a[:done[0]]].sum()),
                       left.b_start + int(sizes[1][left.b[:done[1]]].sum()), sizes).cuts + done
    size = np.array([len(left.a), len(left.b)])
    cuts = np.r_[left.cuts.reshape(-1, 2), between, right.cuts[1:].reshape(-1, 2) + size]
    return Fragment(np.r_[left.a, right.a], np.r_[left.b, right.b], left.a_start, left.b_start, cuts)


# ---------------------------------------------------------------- tokenizing


def piece_encoder(model: bytes) -> Encoder:
    """The encoder of a sentencepiece BPE model that drops nothing of a text."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    spelled = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode()
               for i, n in enumerate(names)]
    if any("\n" in n or "▁" in n.lstrip("▁") for n in names):
        raise ValueError("the model has pieces across words or lines, so words can't be encoded apart")
    framed = len(pieces.encode("\n"))  # the blank put before a text, and a line break joined to nothing
    return Encoder(lambda t: pieces.encode("\n" + t)[framed:], spelled)


@dataclass(frozen=True)
class Pair:
    """Both tokenizers in one Python process, with the words they know, and the bytes of their tokens."""

    encoders: tuple[RememberingEncoder, RememberingEncoder]
    sizes: tuple[np.ndarray, np.ndarray]
    joined: frozenset[str]  # characters that stand together in some piece


@lru_cache(maxsize=1)
def _pair(definition: str, model: bytes) -> Pair:
    encoders = byte_level_encoder(definition, control_text=True), piece_encoder(model)
    texts = [b.decode(errors="ignore") for b in encoders[1].token_bytes]
    return Pair(tuple(RememberingEncoder(e, _KNOWN_WORDS) for e in encoders), tuple(e.sizes for e in encoders),
                frozenset(t[i:i + 2] for t in texts for i in range(len(t) - 1)))


def cut_places(text: str, size: int, joined: frozenset[str]) -> list[tuple[int, int]]:
    """Where to cut a long text for each tokenizer, about every ``size`` characters.

    Byte-level BPE ends a token between a letter and whatever isn't one.  The other vocabulary does
    between two characters that no piece joins.  Text without such places stays whole.
    """
    places = []
    for at in range(size, len(text), size):
        a = next((i for i in range(at, len(text))
                  if text[i - 1].isalpha() and unicodedata.category(text[i])[0] != "L"), len(text))
        b = next((i for i in range(at, len(text)) if text[i - 1:i + 1] not in joined), len(text))
        if not places or (a > places[-1][0] and b > places[-1][1]):
            places.append((a, b))
    return places


def _tokenize(a_texts: pa.Array, b_texts: pa.Array, pair: Pair) -> Iterator[tuple]:
    """Per text, its tokens of either kind, or None where tokens don't spell the text."""
    a_words = cut_words(a_texts)
    a, a_at, a_good = pair.encoders[0].encode(*a_words)
    b, b_at, b_good = pair.encoders[1].encode(*(a_words if b_texts is a_texts else cut_words(b_texts)))
    for i in range(len(a_texts)):
        good = a_good[i] and b_good[i]
        yield (a[a_at[i]:a_at[i + 1]], b[b_at[i]:b_at[i + 1]]) if good else None


# ---------------------------------------------------------------- documents

_ALIGNED = "a binary, b binary, cuts binary"


def _kind(sizes: tuple[np.ndarray, np.ndarray]) -> type[np.unsignedinteger]:
    """The narrowest numbers that hold the ids of both vocabularies."""
    return np.uint16 if max(map(len, sizes)) <= 1 << 16 else np.uint32


def _packed(f: Fragment, kind: type[np.unsignedinteger]) -> tuple[bytes, bytes, bytes]:
    """Both kinds of ids, and a bit for each token, first those of ``a``, that tells if it is the
    last of its kind in a closed group."""
    last = np.zeros(len(f.a) + len(f.b), bool)
    last[f.cuts[:, 0] - 1] = last[len(f.a) + f.cuts[:, 1] - 1] = True
    return f.a.astype(kind).tobytes(), f.b.astype(kind).tobytes(), np.packbits(last).tobytes()


def _unpacked(a: bytes, b: bytes, cuts: bytes, kind: type[np.unsignedinteger]) -> tuple:
    """Ids of both kinds and the rows of :attr:`Fragment.cuts`."""
    a, b = np.frombuffer(a, kind), np.frombuffer(b, kind)
    last = np.unpackbits(np.frombuffer(cuts, np.uint8), count=len(a) + len(b))
    return a, b, np.c_[np.flatnonzero(last[:len(a)]), np.flatnonzero(last[len(a):])] + 1


def align_tokens(docs: DataFrame, definition: str, model: bytes, text: str = "text",
                 carry: tuple[str, ...] = ("doc_id",), stretch: int = 50_000) -> DataFrame:
    """Align the tokens of a byte-level BPE file and a sentencepiece BPE model in every document.

    Both tokenize a blank and the text.  Returns ``doc`` (a struct of the ``carry`` columns), the
    ids ``a`` and ``b`` (unsigned numbers of 16 bits, or 32 for larger vocabularies), and ``cuts``, a
    bit for each token of ``a`` and then of ``b`` that is set where the token is the last of its kind
    in a group.  ``batch`` and ``place`` tell rows apart; those of one
    batch were tokenized together.  The result is stored, as later
    steps read it more than once.

    Documents of more than ``stretch`` characters are cut into stretches, which tasks share.  A text
    that is null, empty, or that one of the tokenizers doesn't spell out has no tokens.  Every input
    row has a result, also if it repeats; an empty table has none.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast((definition, model))
    rows = docs.select(F.struct(*(docs[c] for c in carry)).alias("doc"),
                       F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    short = f"doc {kind}, batch bigint, place int, {_ALIGNED}"
    parts = (f"doc {kind}, id bigint, place int, a_start bigint, b_start bigint, good boolean, "
             f"{_ALIGNED}")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number = _pair(*shipped.value), TaskContext.get().partitionId() << 32
        width = _kind(pair.sizes)
        for batch in batches:
            for some in text_slices(batch.column("text"), _SLICE):
                texts = batch.column("text")[some]
                spaced = pa.array([" " + t if t else "" for t in texts.to_pylist()], pa.string())
                out = [(b"", b"", b"") if t is None else _packed(fragment(*t, 0, 0, pair.sizes), width)
                       for t in _tokenize(spaced, spaced, pair)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc")[some], pa.array([number] * len(out), pa.int64()),
                     pa.array(range(len(out)), pa.int32()),
                     *(pa.array(c, pa.binary()) for c in zip(*out, strict=True))],
                    ["doc", "batch", "place", "a", "b", "cuts"])
                number += 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined, number = _pair(*shipped.value).joined, TaskContext.get().partitionId() << 32
        for batch in batches:
            for i, t in enumerate(batch.column("text").to_pylist()):
                t = " " + t
                places = [(0, 0), *cut_places(t, stretch, joined), (len(t), len(t))]
                sides = []
                for k in range(2):
                    texts = [t[p[k]:q[k]] for p, q in zip(places, places[1:], strict=False)]
                    sizes = [len(x.encode()) for x in texts]
                    sides += [texts, (np.cumsum(sizes) - sizes).tolist()]
                n = len(sides[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([batch.column("doc")[i:i + 1]] * n),
                     pa.array([number] * n, pa.int64()), pa.array(range(n), pa.int32()),
                     pa.array(sides[0], pa.string()), pa.array(sides[1], pa.int64()),
                     pa.array(sides[2], pa.string()), pa.array(sides[3], pa.int64())],
                    ["doc", "id", "place", "a_text", "a_start", "b_text", "b_start"])
                number += 1

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*shipped.value)
        for batch in batches:
            for some in text_slices(batch.column("a_text"), _SLICE):
                own = batch.slice(some.start, some.stop - some.start)
                out = []
                starts = zip(own.column("a_start").to_pylist(), own.column("b_start").to_pylist(),
                             strict=True)
                for t, at in zip(_tokenize(own.column("a_text"), own.column("b_text"), pair), starts,
                                 strict=True):
                    out.append((False, b"", b"", b"") if t is None else
                               (True, *_packed(fragment(*t, *at, pair.sizes), _kind(pair.sizes))))
                good, *packed = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*(own.column(c) for c in ("doc", "id", "place", "a_start", "b_start")),
                     pa.array(good), *(pa.array(c, pa.binary()) for c in packed)],
                    ["doc", "id", "place", "a_start", "b_start", "good", "a", "b", "cuts"])

    def composed(group: pa.Table) -> pa.Table:
        """Neighbouring fragments of one document as one."""
        group, sizes = group.sort_by("place"), _pair(*shipped.value).sizes
        good = all(group["good"].to_pylist())
        first = group.slice(0, 1)
        packed = (b"",) * 3
        if good:
            parts = [(r, *_unpacked(r["a"], r["b"], r["cuts"], _kind(sizes))) for r in group.to_pylist()]
            packed = _packed(reduce(lambda x, y: compose(x, y, sizes), (
                Fragment(a, b, r["a_start"], r["b_start"], cuts) for r, a, b, cuts in parts)), _kind(sizes))
        place = first["place"][0].as_py() // _BRANCHES
        new = {"good": pa.array([good]), "place": pa.array([place], pa.int32()),
               **{c: pa.array([p], pa.binary()) for c, p in zip(("a", "b", "cuts"), packed, strict=True)}}
        return pa.table([new.get(c, first[c]) for c in first.column_names], first.column_names)

    long = F.length("text") > stretch
    found = rows.where(~long).mapInArrow(whole, short)
    stretches = f"doc {kind}, id bigint, place int, a_text string, a_start bigint, b_text string, b_start bigint"
    tree = stored(rows.where(long).mapInArrow(cut, stretches).repartition("id", "place")
                  .mapInArrow(tokenized, parts), "fragments")
    most = tree.agg(F.max("place")).first()[0]
    while most:
        tree = tree.groupBy("id", F.floor(F.col("place") / _BRANCHES)).applyInArrow(composed, parts)
        most //= _BRANCHES
    alone = tree.select("doc", (-1 - F.col("id")).alias("batch"), "place", "a", "b", "cuts")
    return stored(found.unionByName(alone), "aligned")


# ---------------------------------------------------------------- links


def _links(group: pa.Table, sizes: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Both ids of every two tokens that overlap, in one number, and where each row's links end.

    Two tokens share one unbroken stretch of bytes, which ends where the first of them does.  So
    there is a link for every byte at which a token of either kind ends.
    """
    sides, ends = [], []
    for column, size in zip(("a", "b"), sizes, strict=True):
        ids = np.frombuffer(b"".join(group[column].to_pylist()), _kind(sizes))
        sides.append(ids)
        ends.append(np.cumsum(size[ids]))
    marks = np.zeros(int(ends[0][-1]) + 1 if len(ends[0]) else 0, np.uint8)
    marks[ends[0]] = 1
    marks[ends[1]] += 2
    at = np.flatnonzero(marks)
    kinds = marks[at]
    a, b = (side[np.cumsum(own) - own] for side, own in (
        (sides[0], (kinds & 1).astype(np.int64)), (sides[1], (kinds >> 1).astype(np.int64))))
    tokens = np.cumsum(pc.binary_length(group["a"]).to_numpy()) // _kind(sizes)().nbytes
    stops = np.r_[0, ends[0]][tokens]
    return a.astype(np.int64) << 32 | b, np.searchsorted(at, stops, "right")


@lru_cache(maxsize=1)
def _written(n_a: int, n_b: int) -> list[bytes]:
    """Every id in decimal with what follows it: in its group, or as the last of its kind there."""
    return [b"%d%s" % (i, mark) for n, marks in ((n_a, (b",", b"|")), (n_b, (b",", b";")))
            for i in range(n) for mark in marks]


def _digest(a: np.ndarray, b: np.ndarray, cuts: np.ndarray, table: list[bytes], n_a: int) -> str:
    """SHA-256 of a document's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    before = np.r_[[[0, 0]], cuts]
    sizes = np.diff(before, axis=0)
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.repeat(before[:-1, 1], sizes[:, 0])] = 2 * a.astype(np.int64)
    codes[np.arange(len(b)) + np.repeat(cuts[:, 0], sizes[:, 1])] = 2 * (n_a + b.astype(np.int64))
    codes[cuts[:, 0] + before[:-1, 1] - 1] += 1
    codes[cuts.sum(1) - 1] += 1
    text = b"".join(map(table.__getitem__, codes.tolist()))
    return hashlib.sha256(text[:-1]).hexdigest() if text else ""


def link_counts(aligned: DataFrame, definition: str, model: bytes, block: int = 1_000_000) -> DataFrame:
    """Per document of :func:`align_tokens`: its tokens, groups and links, and how well known its
    links are in the whole corpus.

    ``n_best`` counts links that are the most frequent of their second id, ties included, and
    ``count_sum`` adds up how often each link occurs in the corpus.  Links are counted per batch of
    documents before they are exchanged.  The totals go to the documents, which stay where they are:
    in blocks of about ``block`` pairs of ids, so what a task holds is bounded for any vocabulary.
    Each block adds its share to the figures of every document.
    """
    spark = aligned.sparkSession
    shipped = spark.sparkContext.broadcast((definition, model))

    def groups_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows that were tokenized together, as far as they come together."""
        for batch in batches:
            names = batch.column("batch").to_numpy()
            edges = np.flatnonzero(np.diff(names, prepend=names[0] - 1, append=names[-1] + 1))
            for start, stop in zip(edges, edges[1:], strict=False):
                yield batch.slice(start, stop - start)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _pair(*shipped.value).sizes
        for group in groups_of(batches):
            pairs, n = np.unique(_links(group, sizes)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["link", "n"])

    totals = aligned.select("batch", "a", "b").mapInArrow(counted, "link bigint, n bigint").groupBy(
        "link").agg(F.sum("n").alias("n"))
    second = F.col("link").bitwiseAND(0xFFFFFFFF).alias("second")
    totals = stored(totals.withColumn("second", second), "links")
    most = totals.groupBy("second").agg(F.max("n").alias("most"))
    known = totals.join(most, "second").select("link", "n", (F.col("n") == F.col("most")).alias("best"))

    kind = aligned.schema["doc"].dataType.simpleString()
    names = ["doc", "batch", "place", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum"]
    schema = (f"doc {kind}, batch bigint, place int, n_a bigint, n_b bigint, n_groups bigint, "
              "groups_sha256 string, n_links bigint, n_best bigint, count_sum bigint")
    blocks = max(1, -(-totals.count() // block))
    passes = []
    for k in range(blocks):
        some = known.where(F.pmod(F.xxhash64("link"), F.lit(blocks)) == k).toArrow().sort_by("link")
        table = spark.sparkContext.broadcast(tuple(some[c].to_numpy() for c in ("link", "best", "n")))

        def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sizes, (pairs, *figures) = _pair(*shipped.value).sizes, table.value
            texts, width = _written(*map(len, sizes)), _kind(sizes)
            for group in groups_of(batches):
                links, ends = _links(group, sizes)
                at = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1) if len(pairs) else links
                here = pairs[at] == links if len(pairs) else np.zeros(len(links), bool)
                sums = [np.diff(np.r_[0, np.cumsum(np.where(here, f[at] if len(f) else 0, 0), dtype=np.int64)]
                                [np.r_[0, ends]]) for f in figures]
                own = []
                for packed in zip(*(group.column(c).to_pylist() for c in ("a", "b", "cuts")), strict=True):
                    a, b, cuts = _unpacked(*packed, width)
                    own.append((len(a), len(b), len(cuts), _digest(a, b, cuts, texts, len(sizes[0]))))
                *counts, digests = zip(*own, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [group.column("doc"), group.column("batch"), group.column("place"),
                     *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()),
                     *(pa.array(c, pa.int64()) for c in (np.diff(ends, prepend=0), *sums))], names)

        passes.append(stored(aligned.mapInArrow(described, schema), "link_figures"))
        table.destroy()
    if blocks == 1:
        return passes[0].drop("batch", "place")
    return reduce(DataFrame.unionByName, passes).groupBy("batch", "place").agg(
        *(F.any_value(c).alias(c) for c in ("doc", *names[3:8])),
        *(F.sum(c).alias(c) for c in names[8:])).drop("batch", "place")


def document_alignments(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Alignment figures of every document for a byte-level and a piece vocabulary."""
    definition = tokenizer_definition("byte_bpe_50k.json", folder)
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    aligned = align_tokens(read_table(spark, data_dir, "documents"), definition, model)
    return link_counts(aligned, definition, model).select("doc.doc_id", "*").drop("doc")
