"""Match rows arriving as a stream: the current match table and live utilization.

Both jobs keep their progress in a checkpoint folder, so a stopped query resumes where it left off:

* :func:`start_current_table` merges each micro-batch into the store of :mod:`turnout.plans.versions`.
  A batch that is replayed after a failure brings rows that are there already, which changes nothing.
* :func:`start_venue_utilization` joins each batch to the static venue table and keeps the
  utilization aggregates in the state store; each batch publishes the complete per-venue result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnout.operators import analytics
from turnout.plans.versions import merge_matches
from turnout.schemas import MATCH_RESULTS_SCHEMA


def read_match_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Match rows as a stream from a folder of Parquet files, with the declared schema."""
    reader = spark.readStream.schema(MATCH_RESULTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(df: DataFrame, handler, checkpoint: str, mode: str, available_now: bool,
           name: str | None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).outputMode(mode).option(
        "checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_current_table(matches: DataFrame, root: str, checkpoint: str,
                        available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Start merging a stream of match rows into the store at ``root``."""
    return _start(matches, lambda batch, _: merge_matches(batch, root), checkpoint, "append",
                  available_now, name)


def start_venue_utilization(matches: DataFrame, arenas: DataFrame, root: str, checkpoint: str,
                            available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Start maintaining venue utilization from a stream of match rows.

    Every streamed row counts, repeats included.  Each batch writes the result, which is bounded by
    the number of venues, to a folder of its own under ``root``; :func:`read_latest` takes the one
    published last.
    """
    figures = analytics.venue_utilization(matches, arenas)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("published_at", F.current_timestamp()).write.parquet(
            f"{root}/{uuid.uuid4().hex}")

    return _start(figures, publish, checkpoint, "complete", available_now, name)


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The result published last under ``root``."""
    results = spark.read.option("recursiveFileLookup", True).parquet(root)
    last = results.agg(F.max("published_at").alias("published_at"))
    return results.join(F.broadcast(last), "published_at").drop("published_at")
