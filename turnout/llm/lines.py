"""Removal of lines that many documents share, with two Bloom filters ahead of the exact count."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.rows import from_files, stored, with_row_id
from turnout.sources.tables import read_table

_SPACE = b" \t\n\v\f\r"
_SLICE = 1 << 20  # bits that travel and merge together
_PROBES = 3


def _keys(text: bytes | None) -> list[bytes]:
    """What identifies each line: the line without outer white space, A-Z lower-cased."""
    return [line.strip(_SPACE) for line in (text or b"").lower().split(b"\n")]


def _bits(keys: list[bytes], bits: int) -> np.ndarray:
    """The filter bits of each key, one row each."""
    hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)
    step = (hashes >> np.uint64(33)) | np.uint64(1)
    return np.stack([(hashes + np.uint64(i) * step) % np.uint64(bits)
                     for i in range(_PROBES)], axis=1).astype(np.int64)


def _set(filters: dict[int, np.ndarray], positions: np.ndarray) -> None:
    for part in np.unique(positions // _SLICE).tolist():
        here = positions[positions // _SLICE == part] % _SLICE
        filters.setdefault(part, np.zeros(_SLICE, bool))[here] = True


def _seen_again(docs: DataFrame, bits: int) -> list[bytes | None]:
    """The filter of keys that occur in two documents or more, in slices of packed bits.

    Each task sets the bits of the keys it meets in one filter and, for keys whose bits that
    filter had already, in a second.  Merging two tasks' filters marks as seen twice what either
    marks so or both have once.  Slices merge apart from each other, spread over all tasks.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits, bool), np.zeros(bits, bool)
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                keys = [k for k in set(_keys(text)) if k]
                if keys:
                    at = _bits(keys, bits)
                    again = once[at].all(axis=1)
                    twice[at[again]] = True
                    once[at] = True
        for part in range(0, bits // _SLICE):
            own = slice(part * _SLICE, (part + 1) * _SLICE)
            if once[own].any():
                yield pa.record_batch({
                    "part": pa.array([part], pa.int32()),
                    "once": pa.array([zlib.compress(np.packbits(once[own]).tobytes(), 1)]),
                    "twice": pa.array([zlib.compress(np.packbits(twice[own]).tobytes(), 1)])})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                one, two = (np.frombuffer(zlib.decompress(row[c]), np.uint8)
                            for c in ("once", "twice"))
                part = row["part"]
                if part in once:
                    twice[part] = twice[part] | two | (once[part] & one)
                    once[part] = once[part] | one
                else:
                    once[part], twice[part] = one, two
        for part, bitmap in twice.items():
            yield pa.record_batch({"part": pa.array([part], pa.int32()),
                                   "twice": pa.array([zlib.compress(bitmap.tobytes(), 1)])})

    slices: list[bytes | None] = [None] * (bits // _SLICE)
    built = docs.mapInArrow(build, "part int, once binary, twice binary")
    for row in built.repartition(bits // _SLICE, "part").mapInArrow(
            merge, "part int, twice binary").toLocalIterator():
        slices[row["part"]] = row["twice"]
    return slices


def find_common_lines(docs: DataFrame, min_documents: int = 10, text: str = "text",
                      filter_bits: int = 1 << 26) -> DataFrame:
    """Keys of lines found in at least ``min_documents`` rows: ``row`` (see with_row_id), ``keys``.

    Only keys that the filter of ``filter_bits`` (a multiple of 2**20; 8 MB as it stands) marks as
    seen twice are exchanged, by a 128-bit digest, and counted exactly.  A filter that is small for
    its input lets more keys through, never fewer.
    """
    rows = with_row_id(docs).select("row", F.col("doc")[text].cast("string").alias("text"))
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(_seen_again(rows.select("text"), filter_bits))
    loaded: list[np.ndarray] = []

    @F.arrow_udf("array<binary>")
    def suspects(texts: pa.Array) -> pa.Array:
        if not loaded:
            empty = np.zeros(_SLICE, bool)
            loaded.append(np.concatenate([
                empty if s is None else np.unpackbits(
                    np.frombuffer(zlib.decompress(s), np.uint8)).view(bool)
                for s in shipped.value]))
        out = []
        for raw in texts.cast(pa.binary()).to_pylist():
            keys = [k for k in set(_keys(raw)) if k]
            again = loaded[0][_bits(keys, filter_bits)].all(axis=1) if keys else []
            out.append([_digest(k) for k, a in zip(keys, again, strict=True) if a])
        return pa.array(out, pa.list_(pa.binary()))

    seen = stored(rows.select("row", F.explode(suspects("text")).alias("key")), "repeated_lines")
    common = seen.groupBy("key").count().where(F.col("count") >= min_documents).select("key")
    return seen.join(stored(common, "common_lines"), "key").groupBy("row").agg(
        F.collect_list("key").alias("keys"))


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _without_keys(text: Column, keys: Column) -> Column:
    """The text without the lines whose keys are given, with its lines before and those dropped."""
    @F.arrow_udf("struct<text: string, lines: bigint, dropped: bigint>")
    def drop(texts: pa.Array, keys: pa.Array) -> pa.Array:
        kept, lines, dropped = [], [], []
        for raw, common in zip(texts.cast(pa.binary()).to_pylist(), keys.to_pylist(), strict=True):
            raw = raw or b""
            lines.append(raw.count(b"\n") + 1)
            dropped.append(0)
            if common:
                common = set(common)
                parts = raw.split(b"\n")
                stay = [p for p, k in zip(parts, _keys(raw), strict=True)
                        if not k or _digest(k) not in common]
                dropped[-1] = len(parts) - len(stay)
                raw = b"\n".join(stay)
            kept.append(raw)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()),
             pa.array(dropped, pa.int64())], ["text", "lines", "dropped"])

    return drop(text, keys)


def drop_common_lines(docs: DataFrame, min_documents: int = 10, text: str = "text") -> DataFrame:
    """Each row as ``doc`` and ``cleaned``: its ``text`` without lines found in many documents.

    Lines are compared without outer white space and with A-Z lower-cased; blank lines stay.  A
    line that ``min_documents`` rows have goes from all of them.  ``cleaned`` also has ``lines``,
    counted before, and ``dropped``.  A null or empty text is one empty line; rows that repeat
    count each.  An empty table gives no rows.
    """
    docs = from_files(docs)
    common = find_common_lines(docs, min_documents, text)
    return with_row_id(docs).join(common.hint("shuffle_hash"), "row", "left").select(
        "doc", _without_keys(_text(text), F.col("keys")).alias("cleaned"))


def _text(name: str) -> Column:
    return F.col("doc")[name].cast("string")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as common, and a digest of what stays."""
    return drop_common_lines(read_table(spark, data_dir, "documents")).select(
        "doc.doc_id", F.col("cleaned.lines").alias("n_lines"),
        F.col("cleaned.dropped").alias("n_dropped"),
        F.sha2("cleaned.text", 256).alias("kept_sha256"))
