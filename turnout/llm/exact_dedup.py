"""Exact deduplication by a tree of merges over sorted runs of text digests."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.rows import from_files, stored, with_row_id, without_rows
from turnout.sources.tables import read_table


def text_digest(text: Column) -> Column:
    """SHA-256 and length in bytes of each text with A-Z lower-cased; null counts as empty."""
    @F.arrow_udf("struct<sha256: binary, bytes: bigint>")
    def digest(column: pa.Array) -> pa.Array:
        texts = [(t or b"").lower() for t in column.cast(pa.binary()).to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
             pa.array(map(len, texts), pa.int64())], ["sha256", "bytes"])

    return digest(text.cast("string"))


def merge_runs(rows: DataFrame, runs: int, fan_in: int = 16, keep: str = "largest") -> DataFrame:
    """One row per ``digest`` of ``rows`` (digest, run, id, row): ``keeper`` and ``group_size``.

    Every partition first merges its own rows to a sorted run of digests, each with its best
    row and a count.  Then rounds of exchange follow: in each, groups of ``fan_in`` neighbouring
    runs become one, spread by digest over all tasks.  A digest that a large part of all rows
    share is thus one entry of each run before any exchange.
    """
    known = F.col("id").isNotNull()
    if keep == "largest":
        best, first = F.max, F.struct(known.alias("known"), "id", "row")
    else:
        best, first = F.min, F.struct((~known).alias("known"), "id", "row")
    merged = rows.select("digest", "run", first.alias("keeper"), F.lit(1).cast("bigint").alias("n"))
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = merged.groupBy(
            "digest", F.floor(F.col("run") / fan_in).cast("int").alias("run")).agg(
            best("keeper").alias("keeper"), F.sum("n").alias("n"))
    return merged.groupBy("digest").agg(best("keeper").alias("keeper"),
                                        F.sum("n").alias("group_size"))


def find_copies(docs: DataFrame, text: str = "text", id_column: str = "doc_id",
                keep: str = "largest", fan_in: int = 16) -> DataFrame:
    """The group of equal texts that each row belongs to, and whether the row stays.

    Texts are equal when identical after lower-casing A-Z only; equality is verified by SHA-256
    together with the length.  Returns one row per input row: ``id``, ``row`` (its key, see
    :func:`with_row_id`), ``sha256``, ``keep_id``, ``group_size`` and ``kept``.  The row with the
    largest (or smallest) id stays; a null id stays only if all are null, and of rows that repeat
    an id just one stays.  Null texts equal empty ones.  An empty table gives no rows.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep is 'largest' or 'smallest'")
    rows = with_row_id(docs)
    runs = rows.rdd.getNumPartitions()
    digests = stored(rows.select(
        F.col("doc")[id_column].alias("id"), "row", F.spark_partition_id().alias("run"),
        text_digest(F.col("doc")[text]).alias("digest")), "digests")
    # Written first, so that the join below reads plain shuffles and Spark can split a hot digest.
    merged = stored(merge_runs(digests, runs, fan_in, keep), "merged_digests")
    return digests.drop("run").join(merged, "digest").select(
        "id", "row", F.lower(F.hex("digest.sha256")).alias("sha256"),
        F.col("keeper.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"))


def drop_copies(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns; see :func:`find_copies`."""
    docs = from_files(docs)
    dropped = find_copies(docs, text, id_column).where(~F.col("kept"))
    return without_rows(with_row_id(docs), dropped)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the copy that stays, the size of its group and the digest of its text."""
    found = find_copies(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.col("sha256").alias("text_sha256"))
