"""Near-duplicate documents: SimHash fingerprints that Golay-code keys bring together."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.components import components
from turnout.llm.golay import codeword_keys
from turnout.llm.rows import from_files, stored, with_row_id, without_rows
from turnout.sources.tables import read_table

_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
_MOST_BITS = 4
_BLOCK = 4096
_NO_LINKS = np.empty((0, 2), np.int64)


def simhash(text: bytes, shingle: int) -> int:
    """Signed 64-bit fingerprint: each bit is the majority over the hashes of all word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[shingle - 1:] or ends[-1:]
    first = [0, *ends[:len(last) - 1]]
    ones, step = np.zeros(64, np.int64), 1 << 16
    for i in range(0, len(last), step):
        parts = [joined[a:b - 1] for a, b in zip(first[i:i + step], last[i:i + step], strict=True)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), "<u8", len(parts))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<i8")[0])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fingerprint under all keys of each pair of its segments.

    Of four differing bits, the two segments with the fewest have two at most between them, so
    each of these shares a codeword with its counterpart.
    """
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy()
        found = [codeword_keys(prints >> start & ((1 << size) - 1)) for start, size in _SEGMENTS]
        for pair, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
            keys = (pair << 24) | (found[i][0][:, :, None] << 12) | found[j][0][:, None, :]
            real = found[i][1][:, :, None] & found[j][1][:, None, :]
            yield pa.record_batch({
                "key": pa.array(keys[real].astype(np.int32)),
                "fingerprint": pa.array(np.repeat(prints, real.sum(axis=(1, 2))))})


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _stars(links: np.ndarray) -> np.ndarray:
    """The same connected fingerprints, each linked once, to the least of its component."""
    nodes, flat = np.unique(links, return_inverse=True)
    a, b = flat.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return np.c_[nodes[moved], nodes[root[moved]]]


def _close(keys: np.ndarray, prints: np.ndarray, bits: int) -> np.ndarray:
    """Links between fingerprints under equal, neighbouring keys, reduced as they are found."""
    links, found, lag, at = _NO_LINKS, [], 1, np.arange(len(keys) - 1)
    while len(at):
        at = at[keys[at] == keys[at + lag]]
        near = at[_differing(prints[at], prints[at + lag]) <= bits]
        found.append(np.c_[prints[near], prints[near + lag]])
        lag += 1
        at = at[at + lag < len(keys)]
        if not len(at) or sum(map(len, found)) > 1 << 20:
            links, found = _stars(np.concatenate([links, *found])), []
    return links


def _linker(bits: int):
    """Links within each key.  A key of more than a block of rows also returns its blocks."""
    def out(links: np.ndarray, key: int | None = None, block: np.ndarray | None = None):
        n = len(links)
        extra = [] if block is None else [block.tobytes()]
        return pa.record_batch({
            "a": pa.array([*links[:, 0].tolist(), *(None for _ in extra)], pa.int64()),
            "b": pa.array([*links[:, 1].tolist(), *(None for _ in extra)], pa.int64()),
            "key": pa.array([None] * n + [key for _ in extra], pa.int32()),
            "block": pa.array([None] * n + extra, pa.binary())})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints, split = np.empty(0, np.int32), np.empty(0, np.int64), None
        for batch in batches:
            keys = np.r_[keys, batch.column("key").to_numpy()]
            prints = np.r_[prints, batch.column("fingerprint").to_numpy()]
            while len(keys):
                size = int(np.searchsorted(keys, keys[0], "right"))
                if keys[0] == split or size > _BLOCK:
                    if size <= _BLOCK and size == len(keys):
                        break  # the key may go on
                    size = min(size, _BLOCK)
                    yield out(_close(keys[:size], prints[:size], bits), int(keys[0]), prints[:size])
                    split = keys[0]
                else:
                    last = int(np.searchsorted(keys, keys[-1]))
                    large = np.flatnonzero(keys[_BLOCK:last] == keys[:max(last - _BLOCK, 0)])
                    size = int(np.searchsorted(keys, keys[large[0]])) if len(large) else last
                    if not size:
                        break
                    yield out(_close(keys[:size], prints[:size], bits))
                keys, prints = keys[size:], prints[size:]
        if len(keys):
            rest = keys[0] == split
            own = int(np.searchsorted(keys, keys[0], "right")) if rest else 0
            if rest:
                yield out(_close(keys[:own], prints[:own], bits), int(keys[0]), prints[:own])
            yield out(_close(keys[own:], prints[own:], bits))

    return link


def _across(bits: int):
    """Links between two blocks of one key."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                one, two = (np.frombuffer(row[c], np.int64) for c in ("one", "two"))
                links = _NO_LINKS
                for i in range(0, len(one), 256):
                    a, b = np.nonzero(_differing(one[i:i + 256, None], two) <= bits)
                    links = _stars(np.concatenate([links, np.c_[one[i + a], two[b]]]))
                yield pa.record_batch({"a": pa.array(links[:, 0]), "b": pa.array(links[:, 1])})

    return link


def link_fingerprints(prints: DataFrame, bits: int = _MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all of ``fingerprint`` with ``bits`` or fewer differing bits.

    ``prints`` has no value twice.  Within a key, a set of close fingerprints gives one link each,
    not all pairs.  Keys shared by very many are compared in blocks spread over all tasks.
    """
    if not 0 <= bits <= _MOST_BITS:
        raise ValueError(f"the keys find fingerprints with 0 to {_MOST_BITS} differing bits")
    keyed = prints.select("fingerprint").mapInArrow(_keyed, "key int, fingerprint bigint")
    found = stored(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(
        _linker(bits), "a bigint, b bigint, key int, block binary"), "fingerprint_links")
    blocks = found.where("key IS NOT NULL").select("key", "block", F.xxhash64("block").alias("at"))
    pairs = blocks.select("key", F.col("block").alias("one"), F.col("at").alias("first")).join(
        blocks.select("key", F.col("block").alias("two"), "at"), "key").where("first < at")
    across = pairs.select("one", "two").repartition(F.xxhash64("one", "two")).mapInArrow(
        _across(bits), "a bigint, b bigint")
    return found.where("key IS NULL").select("a", "b").union(across)


def find_near_copies(docs: DataFrame, shingle: int = 4, bits: int = _MOST_BITS,
                     text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Per row ``id``, ``row`` (see with_row_id), ``fingerprint``, ``component_id`` and ``kept``.

    Words are split at ASCII white space with A-Z lower-cased; a text of fewer words than
    ``shingle`` is one shingle.  A null, empty or blank text has fingerprint zero and is linked
    like any other.  A component holds all rows that a chain of links connects; its id is the
    smallest in it, and that row is kept, one of them if the id repeats.  Null ids count last.
    An empty table gives no rows.
    """
    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle)
                         for t in texts.cast(pa.binary())), pa.int64())

    rows = with_row_id(docs)
    prints = stored(rows.select(
        F.col("doc")[id_column].alias("id"), "row",
        fingerprint(F.col("doc")[text].cast("string")).alias("fingerprint")), "fingerprints")
    first = F.struct(F.col("id").isNull().alias("unknown"), "id", "row")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(first).alias("first")),
                      "distinct_fingerprints")
    roots = components(link_fingerprints(distinct, bits))
    placed = stored(distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "placed")
    least = stored(placed.groupBy("root").agg(F.min("first").alias("keeper")), "keepers")
    keepers = stored(placed.join(least, "root").select("fingerprint", "keeper"), "keepers")
    return prints.join(keepers, "fingerprint").select(
        "id", "row", "fingerprint", F.col("keeper.id").alias("component_id"),
        (F.col("row") == F.col("keeper.row")).alias("kept"))


def drop_near_copies(docs: DataFrame, shingle: int = 4, bits: int = _MOST_BITS) -> DataFrame:
    """The rows of ``docs`` that stay, one of each component; see :func:`find_near_copies`."""
    docs = from_files(docs)
    found = find_near_copies(docs, shingle, bits)
    return without_rows(with_row_id(docs), found.where(~F.col("kept")))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its fingerprint and the smallest id among its near copies."""
    found = find_near_copies(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
