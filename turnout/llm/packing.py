"""Best-fit packing of documents into training sequences under several capacities at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnout.llm.tokens import MOST_WORDS, WordTokenizer, tokenizer_definition, word_tokenizer
from turnout.sources.tables import read_table


@dataclass(frozen=True)
class Capacities:
    """What one sequence may hold, and how much each residual counts when a bin is chosen.

    ``attention`` bounds the sum of squared piece lengths, the cost of attention within pieces.
    The defaults bind by tokens alone: no sequence of 2048 tokens can exceed the other two.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)


def best_fit(lengths: np.ndarray, capacities: Capacities) -> np.ndarray:
    """The bin of each piece, by vector best-fit over pieces of decreasing length.

    A piece goes into the bin that has room for it in tokens, documents and attention cost and
    whose residual capacities would have the least weighted norm; of equal bins, the oldest.
    A piece that fits nowhere opens a bin.
    """
    full = np.array([capacities.tokens, capacities.documents, capacities.attention], float)
    scale = np.array(capacities.weights) / full ** 2
    weighed = np.flatnonzero(scale)
    bins = np.empty(len(lengths), np.int64)
    room = np.empty((3, len(lengths) + 1))
    names = np.empty(len(lengths) + 1, np.int64)
    opened = used = 0
    order = np.argsort(-lengths, kind="stable")
    least = lengths.min(initial=capacities.tokens)
    for done, item in enumerate(order):
        need = np.array([lengths[item], 1.0, float(lengths[item]) ** 2])
        if done % 256 == 0:  # leave out bins that even the shortest piece can't enter
            free = np.flatnonzero((room[0, :used] >= least) & (room[1, :used] >= 1)
                                  & (room[2, :used] >= float(least) ** 2))
            room[:, :len(free)], names[:len(free)] = room[:, free], names[free]
            used = len(free)
        fits = np.flatnonzero((room[0, :used] >= need[0]) & (room[1, :used] >= 1)
                              & (room[2, :used] >= need[2]))
        if len(fits):
            norm = sum(scale[k] * (room[k, fits] - need[k]) ** 2 for k in weighed)
            best = fits[int(np.argmin(norm))]
        else:
            best = used
            room[:, used], names[used] = full, opened
            used, opened = used + 1, opened + 1
        room[:, best] -= need
        bins[item] = names[best]
    return bins


def _pieces(batch: pa.RecordBatch, tokenizer: WordTokenizer, end: bytes, size: int) -> pa.Table:
    """The documents of a batch as pieces of at most ``size`` tokens, each document ended."""
    source, number, start, length, ids = [], [], [], [], []
    texts = [t or "" for t in batch.column("text").to_pylist()]
    for row, raw in enumerate(tokenizer.encode(texts)):
        raw += end
        for piece, at in enumerate(range(0, len(raw) // 4, size)):
            source.append(row)
            number.append(piece)
            start.append(at)
            ids.append(raw[4 * at:4 * (at + size)])
            length.append(len(ids[-1]) // 4)
    return pa.table({"doc": batch.column("doc").take(pa.array(source, pa.int64())),
                     "piece": pa.array(number, pa.int32()), "start": pa.array(start, pa.int64()),
                     "length": pa.array(length, pa.int64()), "ids": pa.array(ids, pa.binary())})


def pack(docs: DataFrame, definition: str, capacities: Capacities = Capacities(),
         text: str = "text", carry: tuple[str, ...] = ("doc_id",), end_id: int = 0,
         window: int = 8192, control_text: bool = True,
         most_words: int = MOST_WORDS) -> DataFrame:
    """Tokenize every document and place its pieces in sequences; nothing is cut but long ones.

    ``definition`` is the content of a tokenizer file.  Every document is its token ids and
    ``end_id``; one of more than ``capacities.tokens`` is cut into pieces of that many.  Returns
    per piece ``doc`` (a struct of the ``carry`` columns), ``piece`` (from 0), ``start`` in the
    document, ``length``, ``ids`` (little-endian unsigned 32-bit numbers), ``sequence_id`` and
    ``offset``, gapless within the sequence.

    Each task packs the rows it reads, ``window`` pieces at a time, and takes the pieces of its
    emptiest sequences back into the next window.  No text is shuffled, a task's memory is
    bounded by its window, and a task that runs again replaces its own sequences whole.

    Strings of control tokens inside a text are ordinary text; without ``control_text`` they become
    those tokens, as tokenizers do by default.

    Python processes remember the ids of up to about ``most_words`` words, also after the job.

    A null or empty text is one piece of one token.  Rows that repeat are packed each.  An empty
    table gives no rows.
    """
    if capacities.tokens > min(capacities.attention ** 0.5, capacities.tokens * capacities.documents):
        raise ValueError("a piece of the full token length must fit into an empty sequence")
    shipped = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.struct(*(docs[c] for c in carry)).alias("doc"),
                       docs[text].cast("string").alias("text"))
    schema = T.StructType([
        rows.schema["doc"], T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType())])

    def placed(pool: pa.Table, names: Iterator[int], last: bool) -> tuple[pa.Table, pa.Table]:
        """Packed rows, and the pieces of poorly filled sequences unless this is the last call."""
        lengths = pool["length"].to_numpy()
        bins = best_fit(lengths, capacities)
        order = np.argsort(bins, kind="stable")
        bins, lengths = bins[order], lengths[order]
        firsts = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]]) if len(bins) else bins
        sizes = np.diff(np.r_[firsts, len(bins)])
        filled = np.add.reduceat(lengths, firsts) if len(bins) else lengths
        back = np.zeros(len(firsts), bool)
        if not last:
            emptiest = np.argsort(filled, kind="stable")
            within = np.cumsum(sizes[emptiest]) <= window // 2
            back[emptiest[within]] = filled[emptiest[within]] < 0.995 * capacities.tokens
        before = np.cumsum(lengths) - lengths
        offset = before - np.repeat(before[firsts], sizes)
        ids = np.repeat(np.array([next(names) for _ in firsts], np.int64), sizes)
        out, again = ~np.repeat(back, sizes), np.repeat(back, sizes)
        packed = pool.take(pa.array(order[out])).append_column(
            "sequence_id", pa.array(ids[out])).append_column("offset", pa.array(offset[out]))
        return packed, pool.take(pa.array(order[again]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shipped.value, control_text, most_words)
        names = count(TaskContext.get().partitionId() << 40)
        pool = None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                new = _pieces(batch.slice(at, 256), tokenizer, end, capacities.tokens)
                pool = new if pool is None else pa.concat_tables([pool, new])
                if pool.num_rows >= window:
                    packed, pool = placed(pool, names, last=False)
                    yield from packed.combine_chunks().to_batches(max_chunksize=2048)
        if pool is not None:
            yield from placed(pool, names, last=True)[0].combine_chunks().to_batches(2048)

    return rows.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = pack(read_table(spark, data_dir, "documents"),
                  tokenizer_definition("word_bpe_49k.json"), control_text=False)
    return packed.select("doc.doc_id", "piece", "start", "length",
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
