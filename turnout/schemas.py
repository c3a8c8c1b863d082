"""Table layouts and column contracts of the star schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Tournament phases in business order; a label's 1-based position is its phase_order.
PHASE_LEVELS = ("Group stage", "Round of 16", "Quarter-finals", "Semi-finals", "Final")

# Marker that schedule feeds append to a venue name for neutral-ground matches.
NEUTRAL_SITE_MARKER = "(Neutral Site)"

# Attendance of at least this share of capacity counts as a sell-out.
SELLOUT_THRESHOLD = "0.995"

ARENAS_SCHEMA = T.StructType(
    [
        T.StructField("arena_id", T.LongType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("official_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("capacity", T.LongType()),
    ]
)

MATCH_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("match_date", T.DateType()),
        T.StructField("phase", T.StringType()),
        T.StructField("phase_order", T.IntegerType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("score", T.StringType()),
        T.StructField("attendance", T.LongType()),
        T.StructField("arena_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Raw schedule rows as feeds export them: positions are typed, every printed field is text.
RAW_TEXT_COLUMNS = (
    "round", "wk", "day", "date", "time", "home", "score", "away",
    "attendance", "venue", "referee", "notes",
)
RAW_FIXTURES_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
)

# The nine-column validated match fact written by the cleaning job.
FACT_COLUMNS = (
    "match_id", "match_date", "phase", "phase_order", "home_team",
    "away_team", "score", "attendance", "arena_id",
)


@dataclass(frozen=True)
class ColumnRule:
    """Declared load rule for one column: NOT NULL and/or a maximum length."""

    column: str
    not_null: bool = True
    max_length: int | None = None


# Declared column contracts of the two star tables (NOT NULL and VARCHAR(n) limits).
ARENAS_CONTRACT = (
    ColumnRule("arena_id"),
    ColumnRule("source_name", max_length=100),
    ColumnRule("official_name", max_length=100),
    ColumnRule("city", max_length=50),
    ColumnRule("capacity"),
)

MATCH_RESULTS_CONTRACT = (
    ColumnRule("match_id"),
    ColumnRule("match_date"),
    ColumnRule("phase", max_length=30),
    ColumnRule("phase_order"),
    ColumnRule("home_team", max_length=50),
    ColumnRule("away_team", max_length=50),
    ColumnRule("score", not_null=False, max_length=15),
    ColumnRule("attendance"),
    ColumnRule("arena_id"),
)
