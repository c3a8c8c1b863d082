"""Which sources of a corpus use words unlike the rest of their language, and which words.

Words are counted by sorting pointers: every word start in the bytes of a slice of texts is a
pointer, and the pointers are sorted by the words that they begin.  Equal words then form runs, and
a run gives how often the word occurs in each source, and in how many documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.llm.rows import stored
from turnout.llm.words import text_slices
from turnout.sources.tables import read_table

_SLICE = 8_000_000  # bytes of text whose pointers are sorted at a time
_HELD = 2_000_000  # counted words that a task merges before it hands them over
_STEP = 8  # bytes of a word that one pass compares
_DEEPEST = 64  # words equal up to here are compared whole

_IN_WORD = np.array([chr(c).isascii() and chr(c).isalpha() or c > 127 for c in range(256)])
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def sort_pointers(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pointers in the order of their words, and which of them begin a run of equal words.

    A multikey quicksort by slices of eight bytes: pointers are sorted by the first slice, and only
    runs that are still equal, and go on, by the next.  No word has a zero byte.
    """
    padded = np.frombuffer(data + bytes(_STEP), np.uint8)
    order = np.arange(len(starts))
    fresh = order == 0
    lengths = ends - starts
    open_places = np.arange(len(starts))
    for depth in range(0, _DEEPEST + 1, _STEP):
        some = order[open_places]
        at, end = starts[some] + depth, ends[some]
        if depth < _DEEPEST:
            keys = np.zeros(len(some), np.uint64)
            for k in range(_STEP):
                byte = padded[np.minimum(at + k, len(data))]
                keys = keys << np.uint64(8) | np.where(at + k < end, byte, 0).astype(np.uint64)
        else:
            rest = [data[a:b] for a, b in zip(at.tolist(), end.tolist(), strict=True)]
            rank = {w: i for i, w in enumerate(sorted(set(rest)))}
            keys = np.array([rank[w] for w in rest], np.uint64)
        runs = np.cumsum(fresh)[open_places]
        by_run = np.lexsort((keys, runs)) if depth else np.argsort(keys)
        order[open_places], keys = some[by_run], keys[by_run]
        fresh[open_places[1:]] |= keys[1:] != keys[:-1]
        runs = np.cumsum(fresh)
        going = np.zeros(len(fresh) + 1, bool)
        going[runs[(lengths[order] > depth + _STEP) & ~(fresh & np.r_[fresh[1:], True])]] = True
        open_places = np.flatnonzero(going[runs])
        if not len(open_places):
            break
    return order, fresh


def _count(texts: list[bytes], groups: np.ndarray) -> pa.Table:
    """Per group and word of these texts: occurrences and documents."""
    data = b"\n".join(texts).translate(_LOWER)
    inside = np.r_[False, _IN_WORD[np.frombuffer(data, np.uint8)], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    order, fresh = sort_pointers(data, starts, ends)
    word = np.cumsum(fresh) - 1
    lengths = np.array([len(t) + 1 for t in texts])
    doc = np.searchsorted(np.cumsum(lengths), starts, "right")[order]
    in_doc, n = np.unique(word * len(texts) + doc, return_counts=True)
    word, doc = np.divmod(in_doc, len(texts))
    width = int(groups.max(initial=0)) + 1
    key, place = np.unique(word * width + groups[doc], return_inverse=True)
    words = pa.array([data[a:b] for a, b in zip(starts[order[fresh]].tolist(),
                                                ends[order[fresh]].tolist(), strict=True)], pa.binary())
    return pa.table({
        "group": pa.array(key % width), "term": words.cast(pa.string()).take(pa.array(key // width)),
        "n": pa.array(np.bincount(place, n, len(key)).astype(np.int64)),
        "docs": pa.array(np.bincount(place, minlength=len(key)).astype(np.int64))})


def _pieces(text: bytes, size: int) -> Iterator[bytes]:
    """A long text in pieces of about ``size`` bytes that end where a word can't go on."""
    start = 0
    while len(text) - start > size:
        stop = start + size
        while stop < len(text) and _IN_WORD[text[stop]]:
            stop += 1
        yield text[start:stop]
        start = stop
    yield text[start:]


def count_terms(docs: DataFrame, text: str = "text", lang: str = "lang",
                source: str = "source") -> DataFrame:
    """Per language, source and word: occurrences ``n`` and documents ``docs``, in parts to be summed.

    Words are runs of letters A-Z and of characters beyond ASCII, with A-Z lower-cased.  Null texts,
    languages and sources count as empty.  Rows that repeat count each.
    """
    rows = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(n)
                         for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    keys = ["lang", "source", "term"]

    def merged(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by(keys).aggregate([("n", "sum"), ("docs", "sum")]) \
            .rename_columns({"n_sum": "n", "docs_sum": "docs"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for some in text_slices(batch.column("text"), _SLICE):
                own = pa.Table.from_batches([batch.slice(some.start, some.stop - some.start)])
                texts = own["text"].cast(pa.binary()).to_pylist()
                names = pa.StructArray.from_arrays(
                    [own[c].combine_chunks() for c in keys[:2]], keys[:2]).to_pylist()
                kinds = {k: i for i, k in enumerate(dict.fromkeys((x["lang"], x["source"]) for x in names))}
                groups = np.array([kinds[x["lang"], x["source"]] for x in names])
                if len(texts) == 1 and len(texts[0]) > _SLICE:
                    found = pa.concat_tables(_count([p], groups) for p in _pieces(texts[0], _SLICE))
                    found = found.group_by(["group", "term"]).aggregate([("n", "sum"), ("docs", "max")]) \
                        .rename_columns({"n_sum": "n", "docs_max": "docs"})
                else:
                    found = _count(texts, groups)
                parts = [pa.array([k[i] for k in kinds], pa.string()).take(
                    found["group"].combine_chunks()) for i in range(2)]
                held.append(pa.table([*parts, found["term"], found["n"], found["docs"]], [*keys, "n", "docs"]))
            if sum(t.num_rows for t in held) > _HELD:
                held = [merged(held)]
                if held[0].num_rows > _HELD // 2:
                    yield from held.pop().combine_chunks().to_batches(50_000)
        if held:
            yield from merged(held).combine_chunks().to_batches(50_000)

    return rows.mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint")


def _share(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + the whole billionths of ``n / total``, by long division, as 10^9 n may be too large."""
    share, rest = np.divmod(n, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digits
    return share + 1


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def audit_sources(docs: DataFrame, least_docs: int = 10, most_terms: int = 10, text: str = "text",
                  lang: str = "lang", source: str = "source") -> DataFrame:
    """Compare the word use of each source of a language with the other sources and the language.

    Words found in at least ``least_docs`` documents of the language are compared by their smoothed
    share (in billionths) of all such words.  Rows with ``part`` 'pair' give each other source and
    the summed divergence; those with 'term' the ``most_terms`` words that the source uses more than
    its language, by their part in the divergence.  ``rank`` counts from 1 in each source and part.

    Every source of a language has its pairs, also without any word; a language with one source has
    none.  An empty table gives no rows.  The sources are listed on Spark's driver: the result has a
    row for every two of them, so they are few beside it.
    """
    spark = docs.sparkSession
    # One exchange serves both sums, as rows of a word are in one place whatever their source.
    counted = count_terms(docs, text, lang, source).repartition("lang", "term") \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = stored(counted.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
        .where(F.col("docs") >= least_docs).drop("docs"), "terms")

    blank = [F.coalesce(docs[c].cast("string"), F.lit("")).alias(n)
             for c, n in ((lang, "lang"), (source, "source"))]
    groups = docs.select(*blank).distinct()
    used = terms.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source").agg(
        F.sum("use.n").alias("n"))
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    totals: dict[str, tuple[dict[str, int], np.ndarray]] = {}
    listed = groups.join(used, ["lang", "source"], "left").join(kept, "lang", "left").fillna(0)
    for r in sorted(listed.collect()):
        names, sums = totals.setdefault(r["lang"], ({}, []))
        names[r["source"]] = len(names)
        sums.append((r["n"], 2 * r["kept"]))
    shipped = spark.sparkContext.broadcast(totals)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang")
            for name in langs.unique().to_pylist():
                own = batch.filter(pc.equal(langs, name))
                names, sums = shipped.value[name]
                sums = np.array(sums, np.int64)
                sources = np.array(list(names), object)
                uses = own.column("uses")
                term = np.repeat(np.arange(len(own)), pc.list_value_length(uses).to_numpy())
                use = uses.flatten()
                place = np.array([names[s] for s in use.field("source").to_pylist()])
                n = np.zeros((len(own), len(names)), np.int64)
                n[term, place] = use.field("n").to_numpy()
                p = _share(n + 2, sums.sum(1))
                whole = _share(n.sum(1) + 2, sums[:, 0].sum() + sums[0, 1])[:, None]
                value = _divergence(p, whole)
                at, by = np.nonzero((n > 0) & (p > whole))
                found = [("term", sources[by], own.column("term").take(pa.array(at)), value[at, by])]
                for i in range(len(names) - 1):
                    apart = _divergence(p[:, i:i + 1], p[:, i + 1:]).sum(0)
                    found.append(("pair", sources[[i] * len(apart)], sources[i + 1:], apart))
                for part, left, item, v in found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(v), pa.string()), pa.array(left, pa.string()),
                         pa.array([part] * len(v), pa.string()),
                         item if isinstance(item, pa.Array) else pa.array(item, pa.string()),
                         pa.array(v, pa.int64())], ["lang", "source", "part", "item", "value"])

    rows = terms.mapInArrow(compared, "lang string, source string, part string, item string, value bigint")
    once = rows.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = once.unionByName(once.select("lang", F.col("item").alias("source"),
                                        F.col("source").alias("item"), "value"))
    others = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source != item")
    pairs = others.join(both, ["lang", "source", "item"], "left").fillna(0, ["value"]).withColumn(
        "part", F.lit("pair"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    top = rows.where("part = 'term'").withColumn("rank", F.row_number().over(ranked)).where(
        F.col("rank") <= most_terms)
    return pairs.withColumn("rank", F.row_number().over(ranked)).select(columns).unionByName(
        top.select(columns))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their words, over all documents."""
    return audit_sources(read_table(spark, data_dir, "documents"))
