"""Names that differ from known ones in a few characters, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.text import strip_marker
from turnout.schemas import NEUTRAL_SITE_MARKER

LONG_NAME = 120  # characters from which on names meet by their parts


def comparable(name: Column | str) -> Column:
    """A venue name in lower case, without the neutral-site marker and white space at its ends."""
    return strip_marker(F.lower(name), NEUTRAL_SITE_MARKER.lower())


def _with_deletions(name: Column, most: int) -> Column:
    """The name and all that is left of it after deleting up to ``most`` characters."""
    found = texts = F.array(name)
    for _ in range(most):
        texts = F.array_distinct(F.flatten(F.transform(
            F.filter(texts, lambda t: F.length(t) > 0), lambda t: F.transform(
                F.sequence(F.lit(1), F.length(t)),
                lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t)))))))
        found = F.concat(found, texts)
    return F.transform(F.array_distinct(found), lambda t: F.xxhash64(t))


def _parts(name: Column, most: int, length: Column, shifts: range) -> list[Column]:
    """Keys of ``most + 1`` equal parts that a name of ``length`` has, each read at every shift."""
    keys = []
    for k in range(most + 1):
        start = F.floor(length * k / (most + 1)).cast("int")
        size = F.floor(length * (k + 1) / (most + 1)).cast("int") - start
        keys += [F.xxhash64(length, F.lit(k), F.substring(name, start + 1 + shift, size)) for shift in shifts]
    return keys


def _keyed(names: DataFrame, most: int, known: bool) -> DataFrame:
    """A row per name and key, so that names within ``most`` edits share a key.

    Two such names become equal after deleting up to ``most`` characters from each.  A long name has
    too many deletions, but one of its ``most + 1`` parts stands unchanged in the other name, at
    most ``most`` places further on or back.
    """
    name, length = F.col("_name"), F.length("_name")
    if known:
        parts = _parts(name, most, length, range(1))
    else:
        around = range(-most, most + 1)
        parts = [key for d in around for key in _parts(name, most, length + d, around)]
    keys = F.concat(F.when(length <= LONG_NAME + most, _with_deletions(name, most)).otherwise(F.array()),
                    F.when(length > LONG_NAME, F.array(*parts)).otherwise(F.array()))
    return names.select("*", F.explode(F.array_distinct(keys)).alias("_key"))


def closest_venues(names: DataFrame, arenas: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each row of ``names`` (``venue`` and any further columns), the closest known venue.

    The distance is the least number of characters to insert, delete or replace.  Adds the venue's
    ``arena_id`` (the smallest on a tie), ``source_name`` and ``distance``, and how many venues are
    equally close (``candidates``); null and 0 if none is within ``max_distance``.
    """
    wanted = names.select("venue").distinct().withColumn("_name", comparable("venue"))
    known = arenas.select("arena_id", "source_name", comparable("source_name").alias("_name"))
    met = _keyed(wanted, max_distance, False).join(
        _keyed(known, max_distance, True).withColumnRenamed("_name", "_known"), "_key")
    near = met.drop("_key").distinct().withColumn(
        "distance", F.levenshtein("_name", "_known", max_distance)).where("distance >= 0")
    best = near.groupBy("venue", "distance").agg(
        F.min(F.struct("arena_id", "source_name")).alias("arena"),
        F.count(F.lit(1)).alias("candidates")).groupBy("venue").agg(
        F.min(F.struct("distance", "arena", "candidates")).alias("best"))
    return names.join(best, "venue", "left").select(
        *names.columns, "best.arena.arena_id", "best.arena.source_name", "best.distance",
        F.coalesce("best.candidates", F.lit(0)).alias("candidates"))
