"""Benchmark decontamination: test suffixes looked up in suffix arrays over the training text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.grams import slices
from turnout.sources.tables import read_table

#: ASCII other than letters and digits parts words; A-Z are lower-cased.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
MATCHES = "array<struct<item: string, start: bigint, item_start: bigint, length: bigint>>"


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and digits and of all other characters."""
    return text.translate(_FOLD).split()


def _rows_as_bytes(ids: np.ndarray, at: np.ndarray, size: int,
                   before: np.ndarray | int) -> np.ndarray:
    """The ``size`` words from each position on, then ``before``, as strings that sort likewise."""
    rows = np.empty((len(at), size + 1), ">u4")
    for i in range(size):
        rows[:, i] = ids[at + i]
    rows[:, size] = before
    return rows.view(f"S{4 * size + 4}").ravel()


class TestSet:
    """Items of a benchmark, ready to be searched for in training text."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int) -> None:
        self.names = pa.array([name for name, _ in items], pa.string())
        self.vocabulary: dict[bytes, int] = {}
        known, ids, owner, begin, suffixes = self.vocabulary, [0], [0], [0], {}
        for i, (_, text) in enumerate(items):
            words = split_words(text)
            start, size = len(ids), min(window, len(words))
            ids += [known.setdefault(w, len(known) + 1) for w in words]
            ids.append(0)
            owner += [i] * (len(words) + 1)
            begin += [start] * (len(words) + 1)
            if words:
                suffixes.setdefault(size, []).append(np.arange(start, len(ids) - size))
        self.ids, self.owner = np.array(ids, np.int64), np.array(owner)
        self.begin = np.array(begin)
        self.suffixes = {size: np.concatenate(s) for size, s in suffixes.items()}

    def search(self, texts: list[bytes]) -> pa.StructArray:
        """Words of each text, and its longest verbatim matches with the items.

        The texts form one shard.  Its suffix array holds those suffixes that begin with words of
        the benchmark alone, as no other can match.
        """
        lengths, parts = [], [np.zeros(1, np.int64)]
        for t in texts:
            words = split_words(t)
            lengths.append(len(words))
            parts.append(np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64,
                                     len(words)))
            parts.append(np.zeros(1, np.int64))
        ids = np.concatenate(parts)
        starts = np.cumsum([1, *(n + 1 for n in lengths)])
        gaps = np.flatnonzero(ids == 0)
        found = [np.zeros((5, 0), np.int64)]  # text, item, start, start in the item, length
        for size, tests in self.suffixes.items():
            long = np.flatnonzero(np.diff(gaps) > size)
            runs = gaps[long + 1] - gaps[long] - size  # suffixes in each run of known words
            at = np.repeat(gaps[long] + 1 - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
            if not len(at):
                continue
            # Equal windows are ordered by the word before them.  Where that word is the same in the
            # item, the match is part of a longer one, and a range of the array is passed over.
            keys = _rows_as_bytes(ids, at, size, ids[at - 1])
            order = np.argsort(keys, kind="stable")
            array, keys = at[order], keys[order]
            before = self.ids[tests - 1]
            low = np.searchsorted(keys, _rows_as_bytes(self.ids, tests, size, 0))
            high = np.searchsorted(keys, _rows_as_bytes(self.ids, tests, size, 2**32 - 1), "right")
            own = _rows_as_bytes(self.ids, tests, size, before)
            pass_from = np.where(before == 0, low, np.searchsorted(keys, own))
            pass_to = np.where(before == 0, low, np.searchsorted(keys, own, "right"))
            low, high = np.concatenate([low, pass_to]), np.concatenate([pass_from, high])
            n = high - low
            test = np.repeat(np.concatenate([tests, tests]), n)
            place = array[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            length, going = np.full(len(test), size), np.arange(len(test))
            while len(going):
                following = self.ids[test[going] + length[going]]
                going = going[(following != 0) & (following == ids[place[going] + length[going]])]
                length[going] += 1
            text = np.searchsorted(starts, place, "right") - 1
            found.append(np.stack([text, self.owner[test], place - starts[text],
                                   test - self.begin[test], length]))
        text, item, *numbers = np.concatenate(found, axis=1)
        order = np.argsort(text, kind="stable")
        matches = pa.StructArray.from_arrays(
            [self.names.take(pa.array(item[order])), *(pa.array(x[order]) for x in numbers)],
            ["item", "start", "item_start", "length"])
        ends = np.cumsum([0, *np.bincount(text, minlength=len(texts))])
        return pa.StructArray.from_arrays(
            [pa.array(lengths, pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), matches)], ["words", "matches"])


def _test_sets(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[TestSet]:
    """The benchmark in blocks of bounded size; one without items if it has none."""
    block, size, any_yet = [], 0, False
    for item, text in benchmark.toLocalIterator():
        block.append((item, bytes(text)))
        size += len(text)
        if size >= block_bytes:
            yield TestSet(block, window)
            block, size, any_yet = [], 0, True
    if block or not any_yet:
        yield TestSet(block, window)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text",
                  block_bytes: int = 16_000_000, shard_bytes: int = 4_000_000) -> DataFrame:
    """Each row as ``doc``, its ``words`` and the ``matches`` of ``window`` or more item words.

    A shorter item counts where it occurs whole.  Positions count words from 0.  Tasks search the
    texts they read, so nothing is shuffled; the benchmark is sent to them in blocks of about
    ``block_bytes``, and each suffix array covers about ``shard_bytes`` of text.  Null texts have no
    words, and items without words match nothing.  Rows and items that repeat count each; an empty
    table gives no rows, an empty benchmark no matches.
    """
    items = benchmark.where(F.col(item_text).isNotNull()).select(
        F.col(item_id).cast("string"), F.col(item_text).cast("string").cast("binary"))

    def searcher(tests: TestSet):
        shipped = docs.sparkSession.sparkContext.broadcast(tests)

        @F.arrow_udf(f"struct<words: bigint, matches: {MATCHES}>")
        def search(column: pa.Array) -> pa.Array:
            texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
            return pa.concat_arrays([shipped.value.search(some)
                                     for _, some in slices(texts, shard_bytes)] or
                                    [shipped.value.search([])])

        return search(F.col("doc")[text].cast("string"))

    found = docs.select(F.struct("*").alias("doc"))
    parts = []
    for i, tests in enumerate(_test_sets(items, window, block_bytes)):
        parts.append(f"found{i}")
        found = found.withColumn(parts[-1], searcher(tests))
    return found.select("doc", F.col("found0.words").alias("words"),
                        F.concat(*(F.col(p)["matches"] for p in parts)).alias("matches"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark; see :func:`find_overlaps`."""
    return find_overlaps(docs, benchmark, window).where(F.size("matches") == 0).select("doc.*")


def document_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items these come from."""
    found = find_overlaps(read_table(spark, data_dir, "documents"),
                          read_table(spark, data_dir, "benchmark"))
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(
        m["start"].alias("start"), (m["start"] + m["length"]).alias("end"))))
    none = F.struct(F.lit(0).cast("bigint").alias("upto"), F.lit(0).cast("bigint").alias("words"))
    hit = F.aggregate(spans, none, lambda so_far, m: F.struct(
        F.greatest(so_far["upto"], m["end"]).alias("upto"),
        (so_far["words"] + F.greatest(F.lit(0), m["end"] - F.greatest(so_far["upto"], m["start"]))
         ).alias("words")), lambda so_far: so_far["words"])
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return found.select("doc.doc_id", F.col("words").alias("n_words"),
                        hit.alias("n_hit"),
                        F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.size("matches") > 0).alias("contaminated"))
