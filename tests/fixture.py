"""A small, invented schedule with known results.

Phase levels are Pool, Knockout and Decider.  Eight real matches, one blank
separator row and one match without attendance.  The cases it covers: a match
exactly on the sell-out threshold and one just below it, a row percentage that
comes out wrong when divided before multiplying, zero variance at a venue, a
one-match venue, a null kick-off time, a shoot-out score, a padded phase label,
a trailing word that is not a country code, and a venue that hosts nothing.
"""

from __future__ import annotations

import datetime as dt

from turnout.schemas import ARENAS_SCHEMA, RAW_FIXTURES_SCHEMA

LEVELS = ("Pool", "Knockout", "Decider")

ARENAS = [
    (1, "North Park", "North Arena", "Aldby", "Norland", 1000),
    (2, "Süd-Halle", "Süd Arena", "Börg", "Sudland", 2000),
    (3, "East Bowl", "East Arena", "Corve", "Eastland", 500),
    (4, "West Field", "West Arena", "Dunmor", "Westland", 4000),
    (5, "Old Ground", "Old Arena", "Elvan", "Oldland", 300),
]

# (line_no, round, date, time, home, score, away, attendance, venue)
RAW = [
    (0, "Pool", "2030-05-01", "18:00", "Çedar ce", "0–0", "ro Red Oak", "1833.0", "Süd-Halle (Neutral Site)"),
    (1, "Pool", "2030-05-01", "15:00", "Ash as", "2–1", "bir Birch", "995.0", "North Park (Neutral Site)"),
    (2, None, None, None, None, None, None, None, None),
    (3, " Pool ", "2030-05-02", "21:00", "Ash as", "1–0", "ce Çedar", "500.0", "East Bowl"),
    (4, "Pool", "2030-05-02", "21:00", "Birch bir", "1–1", "ro Red Oak", "994.0", "North Park (Neutral Site)"),
    (5, "Pool", "2030-05-03", "18:00", "Red Oak ro", None, "as Ash", "500.0", "East Bowl"),
    (6, "Pool", "2030-05-04", "18:00", "Çedar ce", None, "bir Birch", None, "Old Ground"),
    (7, "Knockout", "2030-05-06", None, "Birch bir", "2–0", "ce Çedar", "1500.0", "Süd-Halle"),
    (8, "Knockout", "2030-05-06", "18:00", "Ash as", "(4) 1–1 (2)", "ro Red Oak", "901.0", "North Park"),
    (9, "Decider", "2030-05-09", "20:00", "Ash as", "3–2", "bir Birch", "3000.0", "West Field"),
]

EXPORTED = dt.datetime(2030, 6, 1, 12, 0, 0)


def raw_rows(changes: dict[int, dict] | None = None) -> list[tuple]:
    """Raw rows in the stored layout, with optional per-line field changes."""
    changes = changes or {}
    names = ("line_no", "round", "date", "time", "home", "score", "away", "attendance", "venue")
    out = []
    for r in RAW:
        rec = dict(zip(names, r))
        rec.update(changes.get(rec["line_no"], {}))
        out.append((1, rec["line_no"], EXPORTED, rec["round"], None, None, rec["date"], rec["time"],
                    rec["home"], rec["score"], rec["away"], rec["attendance"], rec["venue"], None, None))
    return out


def raw_df(spark, changes=None):
    return spark.createDataFrame(raw_rows(changes), RAW_FIXTURES_SCHEMA)


def arenas_df(spark, rows=ARENAS):
    return spark.createDataFrame(rows, ARENAS_SCHEMA)
