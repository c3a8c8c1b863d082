"""Fact-to-dimension joins with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension at or below this many rows is shipped whole to every executor
# (a few tens of MB for the few narrow columns a join takes).  The venue table
# grows with the number of venues only (thousands of rows), far below this
# bound; beyond it the join falls back to a shuffle join, where adaptive
# execution splits a hot venue's partition.
BROADCAST_MAX_ROWS = 500_000


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows (counted, not estimated)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def sized(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
          bound: DataFrame | None = None) -> DataFrame:
    """``dim`` marked for broadcast when its counted size allows, else unchanged.

    For a ``dim`` that is computed from a large table, ``bound`` names a stored one with at least as
    many rows (say, the venues for a figure per venue), which is counted in its place.
    """
    return F.broadcast(dim) if fits_broadcast(dim if bound is None else bound, max_rows) else dim


def join_star(matches: DataFrame, arenas: DataFrame, key: str = "arena_id",
              columns: tuple[str, ...] = ("official_name", "city", "capacity"),
              how: str = "inner") -> DataFrame:
    """Join match rows to the venue columns they need (inner by default).

    Repeated match rows each survive; match rows with a dangling or null key drop
    out of an inner join.  Only ``columns`` are taken from the venue table.
    """
    dim = arenas.select(key, *columns)
    return matches.join(sized(dim), key, how)


def find_orphans(fact: DataFrame, dim: DataFrame, key: str = "arena_id") -> DataFrame:
    """Fact rows whose key is null or matches no dimension row (a left anti join)."""
    return fact.join(sized(dim.select(key)), key, "left_anti")
