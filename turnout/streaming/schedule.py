"""Schedule lines arriving as a stream: the sound ones join the stored fact, the others quarantine.

Every line is written once, with the checks that it breaks, to a store partitioned by ``loaded``.
The fact is one part of it and the quarantine the other, so a batch enters both or neither.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from turnout.functions.text import date_status, integer_status
from turnout.operators.joins import sized
from turnout.operators.prepare import is_separator
from turnout.plans.schedule import SEPARATOR_COLUMNS, cleaned_values
from turnout.schemas import MATCH_RESULTS_SCHEMA, PHASE_LEVELS, RAW_FIXTURES_SCHEMA

LINES_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()), T.StructField("line_no", T.LongType()),
    *(MATCH_RESULTS_SCHEMA[c] for c in ("match_date", "phase", "phase_order", "home_team", "away_team",
                                        "score", "attendance", "arena_id")),
    T.StructField("loaded", T.BooleanType()), T.StructField("broken", T.ArrayType(T.StringType()))])


def read_schedule_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw schedule lines as a stream from a folder of Parquet files, with the declared schema."""
    reader = spark.readStream.schema(RAW_FIXTURES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def line_checks() -> dict[str, Column]:
    """What a line can break, in order, each as a condition on the cleaned line."""
    return {
        "missing_attendance": F.col("attendance_status") == "missing",
        "invalid_attendance": F.col("attendance_status") == "invalid",
        "invalid_date": F.col("date_status") != "ok",
        "nonpositive_attendance": F.col("attendance") <= 0,
        "unmatched_venue": F.col("holders").isNull(),
        "ambiguous_venue": F.col("holders") > 1,
        "over_capacity": (F.col("holders") == 1) & (F.col("attendance") > F.col("capacity")),
        "unknown_phase": F.col("phase_order") == 0,
    }


def checked_lines(raw: DataFrame, arenas: DataFrame, levels: Sequence[str] = PHASE_LEVELS) -> DataFrame:
    """Each schedule line once, cleaned, with the checks that it breaks; separators give no row.

    A line is one (feed_id, line_no), and repeats of it are dropped: over a stream, by a state that
    holds the key of every line seen, as a copy may come at any time.  The venue is set only if a
    single one has the name.
    """
    lines = raw.where(~is_separator(SEPARATOR_COLUMNS)).dropDuplicates(["feed_id", "line_no"])
    values = lines.select(*cleaned_values(levels), integer_status("attendance").alias("attendance_status"),
                          date_status("date").alias("date_status"))
    named = arenas.groupBy(F.col("source_name").alias("venue")).agg(
        F.count(F.lit(1)).alias("holders"), F.min("arena_id").alias("arena_id"), F.min("capacity").alias("capacity"))
    broken = F.array_compact(F.array(*(F.when(c, F.lit(n)) for n, c in line_checks().items())))
    return values.join(sized(named, bound=arenas), "venue", "left").withColumn("broken", broken).withColumn(
        "loaded", F.size("broken") == 0).withColumn(
        "arena_id", F.when(F.col("holders") == 1, F.col("arena_id"))).select(*LINES_SCHEMA.names)


def start_schedule_load(raw: DataFrame, arenas: DataFrame, root: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Start loading a stream of schedule lines into the store at ``root``.

    Stopped at any point and started again with the same ``checkpoint``, it goes on where it was,
    and no line is lost or stored twice.
    """
    writer = checked_lines(raw, arenas).writeStream.format("parquet").partitionBy("loaded").option(
        "checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start(root)


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """All lines of the store at ``root``."""
    return spark.read.schema(LINES_SCHEMA).parquet(root).select(*LINES_SCHEMA.names)


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact: lines that break no check."""
    return read_lines(spark, root).where("loaded").drop("loaded", "broken")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines that were held back, with the checks that they break."""
    return read_lines(spark, root).where("NOT loaded").drop("loaded")
