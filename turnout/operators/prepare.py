"""Row preparation: dropping separators, gap-free numbering and the venue lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.text import is_blank
from turnout.operators.joins import sized
from turnout.sources.tables import run_folder


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null or blank (e.g. schedule separator rows)."""
    keep = F.lit(True)
    for c in cols:
        keep = keep & ~is_blank(c)
    return df.where(keep)


def is_separator(cols: Sequence[str]) -> Column:
    """True for a blank separator row: every one of ``cols`` is null or blank."""
    blank = F.lit(True)
    for c in cols:
        blank = blank & is_blank(c)
    return blank


_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def assign_sequence(df: DataFrame, order_by: Sequence[Column], name: str = "match_id",
                    partitions: int | None = None) -> DataFrame:
    """Number rows 1..N, gap-free, in the total order ``order_by``, under any partitioning.

    Rows are range-partitioned on the full sort key, so even a date holding a large
    share of all rows is spread over many tasks, and sorted inside each partition.
    The sorted partitions are written once to the session's shared work folder so
    that per-partition counts and row positions come from one fixed materialisation;
    a running total over the per-partition counts (one row per partition) gives each
    partition's offset.  Ties in ``order_by`` get consecutive numbers in arbitrary
    order, so callers pass a key that is unique up to identical rows.
    """
    # Without a number, adaptive execution fits the partitions to the size of the rows.
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *order_by).sortWithinPartitions(*order_by)
    marked = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id())
    path = run_folder(df.sparkSession, "numbered")
    marked.write.parquet(path)
    positioned = df.sparkSession.read.schema(marked.schema).parquet(path)
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), _POSITION_BITS)
    return (
        positioned.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_part", "_pos", "_offset")
    )


def lookup_dimension(fact: DataFrame, dim: DataFrame, left_on: str, right_on: str,
                     take: Sequence[str], matched: str = "matched",
                     bound: DataFrame | None = None) -> DataFrame:
    """Left join a cleaned name to dimension columns, tagging each row as matched or not.

    Equality is exact; a null name is unmatched.  Several dimension rows with the
    same name repeat the fact row (the fan-out the uniqueness check detects).
    ``bound`` is as in :func:`turnout.operators.joins.sized`.
    """
    right = dim.select(F.col(right_on).alias("_lookup_key"), *take).withColumn(
        "_hit", F.lit(True))
    joined = fact.join(sized(right, bound=bound), F.col(left_on) == F.col("_lookup_key"), "left")
    return joined.withColumn(matched, F.coalesce(F.col("_hit"), F.lit(False))).drop(
        "_lookup_key", "_hit")
