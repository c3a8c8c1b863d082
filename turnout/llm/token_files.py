"""Token ids of a corpus in bit-plane files, in the order of the documents' ids.

The ids of all documents form one long row of numbers, cut into blocks of a fixed size.  Each block
is transposed into planes (all lowest bytes, then all second bytes, ...), whose like values
compress far better than whole numbers, and every plane is compressed by itself.  A block is a row
of a Parquet table, with an index of what it holds: its place, its length and the documents that
start in it.  A reader that wants the index alone, or a single block, reads no other planes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnout.llm.tokens import tokenizer_definition
from turnout.llm.words import Encoder, RememberingEncoder, cut_words, text_slices
from turnout.sources.tables import read_table, run_folder

_SLICE = 8_000_000  # bytes of text that are encoded at a time
_WIDTH = 4  # bytes of an id


def byte_level_encoder(definition: str, control_text: bool = False) -> Encoder:
    """The encoder of a byte-level BPE file.

    Strings of control tokens inside a text become those tokens, or, with ``control_text``, the
    tokens of ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = control_text
    added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    # The alphabet of byte-level vocabularies: printable bytes stand for themselves, in order the
    # others for the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    if set(byte) != set(pre_tokenizers.ByteLevel.alphabet()):
        raise ValueError("the tokenizers library uses another byte alphabet")
    tokens = [added.get(i) or bytes(byte[c] for c in tokenizer.id_to_token(i))
              for i in range(tokenizer.get_vocab_size())]
    return Encoder(lambda t: tokenizer.encode_batch_fast([t], add_special_tokens=False)[0].ids, tokens)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> RememberingEncoder:
    """The encoder of this Python process, which later tasks find with the words it knows."""
    return RememberingEncoder(byte_level_encoder(definition))


def to_planes(ids: np.ndarray, bits: int = 8) -> list[bytes]:
    """The planes of a block of ids, lowest first, each compressed: of bytes, or of single bits."""
    table = ids.astype("<u4").view(np.uint8).reshape(-1, _WIDTH)
    if bits == 1:
        table = np.packbits(np.unpackbits(table, axis=1, bitorder="little"), axis=0)
    packer = zstandard.ZstdCompressor(level=1, write_checksum=True)
    return [packer.compress(np.ascontiguousarray(plane)) for plane in table.T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of a block from its planes."""
    unpacker = zstandard.ZstdDecompressor()
    table = np.array([np.frombuffer(unpacker.decompress(p), np.uint8) for p in planes]).T
    if len(planes) > _WIDTH:
        table = np.packbits(np.unpackbits(table, axis=0, count=n), axis=1, bitorder="little")
    return np.ascontiguousarray(table).view("<u4").ravel()


def _blocks_schema(doc: T.DataType) -> T.StructType:
    """Blocks of one part of the corpus: ``first`` counts its ids before the block, ``running``
    is where the document that runs on from the block before starts."""
    starting = T.StructType([T.StructField("doc", doc), T.StructField("start", T.LongType()),
                             T.StructField("length", T.LongType())])
    return T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("first", T.LongType()),
        T.StructField("n_ids", T.LongType()), T.StructField("running", T.LongType()),
        T.StructField("documents", T.ArrayType(starting)),
        T.StructField("planes", T.ArrayType(T.BinaryType()))])


def write_token_files(docs: DataFrame, path: str, definition: str, text: str = "text",
                      order: tuple[str, ...] = ("doc_id",), end_id: int = 0, block: int = 65_536,
                      bits: int = 8) -> None:
    """Write the token ids of every document to ``path``, ordered by the ``order`` columns.

    ``definition`` is the content of a byte-level BPE file.  Each document is its ids and
    ``end_id``, so a null or empty text is one id.  Documents are spread over tasks by ranges of
    the order columns, and each task encodes and writes a part of the corpus.  Rows alike in all
    order columns follow each other in any order.  An empty table gives an index without blocks.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select(F.struct(*(docs[c] for c in order)).alias("doc"),
                       docs[text].cast("string").alias("text"))
    keys = [F.col("doc")[c].asc_nulls_first() for c in order]
    schema = _blocks_schema(rows.schema["doc"].dataType)
    end = np.array([end_id], np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(shipped.value), TaskContext.get().partitionId()
        held, first, total = np.empty(0, np.uint32), 0, 0
        kind = last = None  # the type of ``doc``, and where the latest document starts
        waiting: list[tuple] = []  # documents that start in ids not yet written

        def row(n: int) -> pa.RecordBatch:
            nonlocal held, first, waiting, last
            here = [w for w in waiting if w[1] < first + n]
            waiting = waiting[len(here):]
            running = None if here and here[0][1] == first else last
            if here:
                last = here[-1][1]
            documents = pa.StructArray.from_arrays(
                [pa.array([w[0] for w in here], kind), pa.array([w[1] for w in here], pa.int64()),
                 pa.array([w[2] for w in here], pa.int64())], ["doc", "start", "length"])
            columns = [pa.array([part], pa.int32()), pa.array([first]), pa.array([n]),
                       pa.array([running], pa.int64()),
                       pa.ListArray.from_arrays(pa.array([0, len(here)], pa.int32()), documents),
                       pa.array([to_planes(held[:n], bits)], pa.list_(pa.binary()))]
            held, first = held[n:], first + n
            return pa.RecordBatch.from_arrays(columns, schema.names)

        for batch in batches:
            kind = batch.column("doc").type
            for some in text_slices(batch.column("text"), _SLICE):
                ids, ends, spelled = encoder.encode(*cut_words(batch.column("text")[some]))
                if not spelled.all():
                    raise ValueError("the tokenizer loses part of a text")
                names = batch.column("doc")[some].to_pylist()
                ids = np.insert(ids, ends[1:], end)
                starts = total + ends[:-1] + np.arange(len(names))
                lengths = np.diff(ends) + 1
                waiting += zip(names, starts.tolist(), lengths.tolist(), strict=True)
                total += len(ids)
                held = np.r_[held, ids]
                while len(held) >= block:
                    yield row(block)
        if len(held):
            yield row(len(held))

    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema) \
        .write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files at ``path``: ``doc``, ``start`` (ids of all documents before
    it) and ``ids`` (little-endian unsigned 32-bit numbers, with the end id)."""
    blocks = spark.read.parquet(path)
    schema = T.StructType([
        T.StructField("doc", blocks.schema["documents"].dataType.elementType["doc"].dataType),
        T.StructField("part", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("place", T.LongType()), T.StructField("ids", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch], complete: bool) -> Iterator[pa.RecordBatch]:
        """Documents that lie in one block, or the pieces of those that don't."""
        for batch in batches:
            for i in range(batch.num_rows):
                part, first, n, running = (batch.column(c)[i].as_py()
                                           for c in ("part", "first", "n_ids", "running"))
                documents = batch.column("documents")[i].values
                raw = from_planes(batch.column("planes")[i].as_py(), n).tobytes()
                starts = documents.field("start").to_pylist()
                lengths = documents.field("length").to_pylist()
                doc = documents.field("doc")
                if running is not None:
                    doc = pa.concat_arrays([pa.nulls(1, doc.type), doc])
                    starts, lengths = [running, *starts], [None, *lengths]
                places = [max(s - first, 0) for s in starts]
                own = [(k, a, b) for k, (a, b, n) in enumerate(zip(places, [*places[1:], n], lengths,
                                                                    strict=True)) if (b - a == n) == complete]
                yield pa.RecordBatch.from_arrays(
                    [doc.take(pa.array([k for k, _, _ in own], pa.int64())),
                     pa.array([part] * len(own), pa.int32()),
                     pa.array([starts[k] for k, _, _ in own], pa.int64()),
                     pa.array([first + a for _, a, _ in own], pa.int64()),
                     pa.array([raw[4 * a:4 * b] for _, a, b in own], pa.binary())], schema.names)

    whole = blocks.mapInArrow(lambda b: read(b, True), schema).drop("place")
    # Only documents that cross the end of a block are exchanged.
    cut = blocks.mapInArrow(lambda b: read(b, False), schema).groupBy("part", "start").agg(
        F.any_value("doc", True).alias("doc"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY place)").alias("ids"))
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))  # one row per writing task
    before = F.coalesce(F.sum("n_ids").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.select("part", before.alias("before"))
    return whole.unionByName(cut).join(F.broadcast(offsets), "part").select(
        "doc", (F.col("before") + F.col("start")).alias("start"), "ids")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back, with a checksum of each one's ids."""
    path = run_folder(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path,
                      tokenizer_definition("byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc.doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
