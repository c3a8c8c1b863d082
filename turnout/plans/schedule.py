"""From raw schedule rows to the typed, keyed and looked-up match rows.

The cleaning follows the feed's printing conventions: blank separator rows have
no attendance; venues may carry a neutral-site marker; home teams end with a
short lower-case country code and away teams start with one; attendance is
printed as a float; phases are free-text labels with a business order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.text import (
    encode_ordinal,
    known_label,
    parse_date,
    strip_leading_code,
    strip_marker,
    strip_space,
    strip_trailing_code,
    to_integer,
)
from turnout.operators.prepare import assign_sequence, drop_missing, lookup_dimension
from turnout.schemas import PHASE_LEVELS

CLEAN_COLUMNS = (
    "match_id", "feed_id", "line_no", "match_date", "phase", "phase_order", "home_team",
    "away_team", "score", "attendance", "venue", "arena_id", "capacity", "matched", "parse_ok",
)

# The columns that number_matches orders rows by.
NUMBERED_BY = ("parse_ok", "match_date", "time", "feed_id", "line_no")

# Raw columns that carry a match; a row with all of them blank is a separator.
SEPARATOR_COLUMNS = ("round", "date", "time", "home", "score", "away", "attendance", "venue")


def chronological_order():
    """Date, then kick-off time as text (missing last), then the row's source position."""
    return [F.col("match_date").asc(), F.col("time").asc_nulls_last(),
            F.col("feed_id").asc(), F.col("line_no").asc()]


def cleaned_values(levels: Sequence[str] = PHASE_LEVELS) -> list[Column]:
    """The cleaned columns of a raw schedule row; each is null if its own text doesn't parse."""
    return [
        F.col("feed_id"), F.col("line_no"), F.col("time"), F.col("score"),
        parse_date("date").alias("match_date"),
        known_label("round", levels).alias("phase"),
        encode_ordinal("round", levels).alias("phase_order"),
        strip_trailing_code("home").alias("home_team"),
        strip_leading_code("away").alias("away_team"),
        to_integer("attendance").alias("attendance"),
        strip_marker("venue").alias("venue"),
    ]


def typed_rows(raw: DataFrame, levels: Sequence[str] = PHASE_LEVELS) -> DataFrame:
    """Raw rows with attendance, cleaned and typed, before numbering and lookup."""
    parsed = to_integer("attendance").isNotNull() & parse_date("date").isNotNull()
    return drop_missing(raw, ["attendance"]).select(*cleaned_values(levels), parsed.alias("parse_ok"))


def number_matches(typed: DataFrame, partitions: int | None = None) -> DataFrame:
    """Give parse_ok rows a gap-free match_id in chronological order; others get null.

    All rows are numbered in one pass with the parse_ok rows sorted first, so they
    take exactly the ids 1..N; the ids of the remaining rows are then blanked.
    ``partitions`` is as in :func:`turnout.operators.prepare.assign_sequence`.
    """
    numbered = assign_sequence(typed, [F.col("parse_ok").desc()] + chronological_order(), "match_id", partitions)
    return numbered.withColumn("match_id", F.when(F.col("parse_ok"), F.col("match_id")))


def with_venues(rows: DataFrame, arenas: DataFrame) -> DataFrame:
    """Typed rows looked up against the venue table by name.

    ``name_holders`` says how many venues have the name; each of them gives a row.
    """
    same_name = Window.partitionBy("source_name")
    named = arenas.withColumn("name_holders", F.count(F.lit(1)).over(same_name))
    return lookup_dimension(rows, named, "venue", "source_name",
                            ["arena_id", "capacity", "name_holders"], bound=arenas)


def clean_schedule(raw: DataFrame, arenas: DataFrame, levels: Sequence[str] = PHASE_LEVELS,
                   columns: Sequence[str] = (*CLEAN_COLUMNS, "name_holders"),
                   only: Column | None = None) -> DataFrame:
    """Raw schedule rows -> typed, keyed rows looked up against the venue table.

    No gate is applied: unparseable rows are kept with ``parse_ok`` false and
    unmatched venues with ``matched`` false, so the checks can count them.

    ``columns`` are those of the result, and ``only`` limits it to typed rows that meet a condition,
    with the ids they have among all.  Numbering sorts and stores all rows, and Spark can't apply a
    later select or filter to what was stored, so a report names here what it shows.
    """
    typed = typed_rows(raw, levels)
    needed = {*columns, *NUMBERED_BY, "venue"}
    kept = typed.select(*(c for c in typed.columns if c in needed))
    if only is not None:
        # Of the other rows, just the place in the order counts.
        kept = typed.withColumn("_shown", F.coalesce(only, F.lit(False))).select("_shown", *(
            c if c in NUMBERED_BY else F.when(F.col("_shown"), F.col(c)).alias(c) for c in kept.columns))
    # Adaptive execution merges small partitions by their compressed size.  Short rows compress so well
    # that a task would then sort more of them than of whole rows, so their partitions stay as they are.
    whole = kept.columns == typed.columns
    partitions = None if whole else int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = number_matches(kept, partitions)
    return with_venues(numbered if only is None else numbered.where("_shown"), arenas).select(*columns)


def phase_labels(raw: DataFrame, levels: Sequence[str] = PHASE_LEVELS) -> DataFrame:
    """Each distinct raw round label with its phase and 1-based order (0 when unknown)."""
    return raw.select("round").distinct().select(
        "round", known_label("round", levels).alias("phase"),
        encode_ordinal("round", levels).alias("phase_order"))


def team_name_cleaning(raw: DataFrame) -> DataFrame:
    """Each distinct raw home and away value with its cleaned team name."""
    home = raw.select(F.lit("home").alias("side"), F.col("home").alias("raw")).where(
        F.col("raw").isNotNull()).distinct().withColumn("team", strip_trailing_code("raw"))
    away = raw.select(F.lit("away").alias("side"), F.col("away").alias("raw")).where(
        F.col("raw").isNotNull()).distinct().withColumn("team", strip_leading_code("raw"))
    return home.unionByName(away)


def venue_name_cleaning(raw: DataFrame) -> DataFrame:
    """Each distinct raw venue value with the neutral-site marker removed."""
    return raw.select(F.col("venue").alias("raw")).where(F.col("raw").isNotNull()).distinct() \
        .withColumn("venue", strip_marker("raw"))


def unknown_phase_labels(raw: DataFrame, levels: Sequence[str] = PHASE_LEVELS) -> DataFrame:
    """Trimmed round labels of rows with attendance that are not known phases, with counts."""
    kept = drop_missing(raw, ["attendance"]).select(strip_space("round").alias("label"))
    return kept.where(~F.coalesce(F.col("label").isin(*levels), F.lit(False))).groupBy(
        "label").agg(F.count(F.lit(1)).alias("rows"))
