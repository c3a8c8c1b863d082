"""What each level of several factors adds to a measure, estimated for all of them together.

A venue's mean mixes the venue's own pull with that of the teams and phases it hosts.  Here every
row's value is a base plus one effect for each of its levels, and all effects are found at once by
penalised least squares.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.measures import fill_rate
from turnout.operators.joins import join_star, sized
from turnout.operators.prepare import assign_sequence


def _uses(factors: dict[str, Sequence[str]]) -> list[Column]:
    """Each level that a row uses; ``first`` is false where the row has used it already."""
    uses = []
    for factor, columns in factors.items():
        for k, c in enumerate(columns):
            first = F.lit(True)
            for earlier in columns[:k]:
                first = first & ~F.col(earlier).eqNullSafe(F.col(c))
            uses.append(F.struct(F.lit(factor).alias("factor"), F.col(c).cast("string").alias("level"),
                                 first.alias("first")))
    return uses


def _coded(combinations: DataFrame, levels: DataFrame, factors: dict[str, Sequence[str]]) -> DataFrame:
    """``rows`` of each combination and the ids of its levels, as blocks of 64-bit integers.

    A block has one line for ``rows`` and one for each column of ``factors``; as a single value it
    reaches Python without being taken apart.  Combinations are dealt out in ranges of ids, so that a
    task meets few levels of the first factor and a level with very many rows is still shared by
    several tasks.  There is one range for each core: every step starts all tasks anew, which takes
    longer than their sums if there are many.
    """
    cores = combinations.sparkSession.sparkContext.defaultParallelism
    coded = combinations
    ids = []
    for factor, columns in factors.items():
        own = levels.where(F.col("factor") == factor)
        for c in columns:
            ids.append(f"_id_{len(ids)}")
            names = own.select(F.col("level").alias("_level"), F.col("id").alias(ids[-1]))
            coded = coded.join(sized(names), F.col(c).cast("string").eqNullSafe(F.col("_level"))).drop("_level")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block = np.stack([c.to_numpy() for c in batch.columns]).astype(np.int64, copy=False)
                yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()])], ["block"])

    return coded.select("rows", *ids).repartitionByRange(cores, *ids).mapInArrow(pack, "block binary")


def _product(coded: DataFrame, width: int, vector: np.ndarray) -> np.ndarray:
    """Per level, the sum of ``vector`` over all levels of the rows it stands in; a row has ``width``."""
    shipped = coded.sparkSession.sparkContext.broadcast(vector)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(shipped.value))
        for batch in batches:
            for block in batch.column("block"):
                rows, *ids = np.frombuffer(block.as_buffer(), np.int64).reshape(width + 1, -1)
                values = rows * sum(shipped.value[i] for i in ids)
                for i in ids:
                    np.add.at(sums, i, values)
        met = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(sums[met])], ["i", "value"])

    parts = coded.mapInArrow(run, "i bigint, value double").groupBy("i").agg(F.sum("value").alias("value")).toArrow()
    shipped.destroy()
    return np.bincount(parts["i"].to_numpy(), parts["value"].to_numpy(), len(vector))


def main_effects(rows: DataFrame, factors: dict[str, Sequence[str]], value: str,
                 tolerance: float = 1e-7) -> DataFrame:
    """Per factor and level: the rows it takes part in, and the base plus its effect.

    ``factors`` maps each factor to its columns; one with several columns (home and away team) has
    one effect per level, whichever column it is in.  Base and effects minimise the sum of squared
    errors plus the sum of squared effects, and each is within ``tolerance`` of the minimum.  A null
    is a level of its own; ``value`` must not be null.

    The rows are read once, to count each combination of levels.  These counts stay with the tasks;
    conjugate gradients then pass over them once in each step, so a step's work grows with the
    combinations and not with the pairs of levels in them.  Spark's driver holds a few vectors with a
    number per level, so levels should be things like venues and teams, whose number doesn't grow
    with the rows.
    """
    columns = [c for own in factors.values() for c in own]
    combinations = rows.groupBy(*columns).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(value).alias("total")).persist(StorageLevel.MEMORY_AND_DISK)
    used = combinations.select("rows", "total", F.inline(F.array(*_uses(factors))))
    levels = assign_sequence(used.groupBy("factor", "level").agg(
        F.sum(F.when(F.col("first"), F.col("rows")).otherwise(0)).alias("rows"),
        F.sum("rows").alias("uses"), F.sum("total").alias("total")),
        [F.col("factor").asc(), F.col("level").asc()], "id").withColumn("id", F.col("id") - 1)
    n, total = combinations.agg(F.sum("rows"), F.sum("total")).first()
    if not n:
        combinations.unpersist()
        return levels.select("factor", "level", "rows", F.lit(None).cast("double").alias("adjusted"))
    coded = _coded(combinations, levels, factors).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        known = levels.select("id", "uses", "total").toArrow().sort_by("id")
        uses = known["uses"].to_numpy().astype(float)
        effects = np.zeros(len(uses))
        # The base follows from the effects, so it is left out of the unknowns.  What remains has no
        # eigenvalue below 1, so no effect is further off than the length of the residual.
        residual = known["total"].to_numpy() - uses * (total / n)
        scale = uses + 1
        step = residual / scale
        slope = residual @ step
        while np.linalg.norm(residual) > tolerance:
            image = _product(coded, len(columns), step) - uses * (uses @ step / n) + step
            length = slope / (step @ image)
            effects += length * step
            residual -= length * image
            before, slope = slope, residual @ (residual / scale)
            step = residual / scale + slope / before * step
    finally:
        coded.unpersist()
        combinations.unpersist()
    adjusted = (total - uses @ effects) / n + effects
    found = rows.sparkSession.createDataFrame(pa.table({"id": np.arange(len(effects)), "adjusted": adjusted}))
    return levels.join(sized(found), "id").select("factor", "level", "rows", "adjusted")


FILL_FACTORS = {"venue": ("arena_id",), "phase": ("phase",), "team": ("home_team", "away_team")}


def attendance_drivers(current: DataFrame, arenas: DataFrame) -> DataFrame:
    """What venue, phase and teams each add to the fill rate, in percent.

    ``current`` holds one row per match.  Matches without attendance or capacity are left out.  The
    plain mean over a factor's levels is the same base for all three factors.
    """
    filled = join_star(current, arenas, columns=("capacity",)).where("attendance IS NOT NULL AND capacity > 0")
    filled = filled.withColumn("fill_pct", 100 * fill_rate())
    return main_effects(filled, FILL_FACTORS, "fill_pct").select(
        "factor", "level", F.col("rows").alias("matches"), F.col("adjusted").alias("adjusted_fill_pct"))
