"""Dashboard calculations re-expressed as table operators.

The dashboard recomputes venue and phase figures from match grain under a
user's selection, compares each match with a fixed per-venue norm, and guards
labels against mixed granularity.  These functions compute the same figures
as DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.measures import (
    fill_rate_pct,
    round_half_up,
    rounded_mean,
    safe_divide,
    sellout_flag,
    single_value,
)
from turnout.operators.analytics import (
    RATE,
    rated_matches,
    trends_by_phase,
    utilization_by_venue,
)
from turnout.operators.joins import join_star, sized

KNOCKOUT_PHASES = ("Quarter-finals", "Semi-finals", "Final")


def cross_filter_venues(matches: DataFrame, arenas: DataFrame,
                        phases: Sequence[str] = KNOCKOUT_PHASES) -> DataFrame:
    """Venue utilization recomputed from exact row rates over matches of the selected phases."""
    kept = matches.where(F.col("phase").isin(*phases))
    return utilization_by_venue(rated_matches(kept, arenas))


def cross_filter_phases(matches: DataFrame, arenas: DataFrame,
                        arena_ids: Sequence[int] = (7,)) -> DataFrame:
    """Phase trends recomputed from exact row rates over matches at the selected venues."""
    kept = matches.where(F.col("arena_id").isin(*arena_ids))
    return trends_by_phase(rated_matches(kept, arenas))


_SUMS = ("matches", "attended", "total_attendance", "rated", "fill_sum", "sellout_matches")


def cross_filter_totals(matches: DataFrame, arenas: DataFrame) -> DataFrame:
    """Totals from which :func:`answer_cross_filter` answers any choice of venues and phases.

    There is a row for every venue, phase and team that occur together, and for each with any of the
    three left out, which is then null.  With a team, a match counts once for each side that the team
    is on.  Phases and teams must not be null themselves.
    """
    sides = F.array(F.struct(F.lit(None).cast("string").alias("team")),
                    F.struct(F.col("home_team").alias("team")), F.struct(F.col("away_team").alias("team")))
    rated = rated_matches(matches, arenas).select(
        "arena_id", "phase", "phase_order", F.inline(sides), "attendance", "capacity", RATE)
    finest = rated.groupBy("arena_id", "phase", "phase_order", "team").agg(
        F.count(F.lit(1)).alias("matches"), F.count("attendance").alias("attended"),
        F.coalesce(F.sum("attendance"), F.lit(0)).alias("total_attendance"), F.count(RATE).alias("rated"),
        F.coalesce(F.sum(RATE), F.lit(0.0)).alias("fill_sum"),
        F.sum(sellout_flag()).alias("sellout_matches"))
    keys = [F.col(c) for c in ("arena_id", "phase", "phase_order", "team")]
    arena, phase, order, team = keys
    return finest.groupingSets([keys, [arena, team], [phase, order, team], [team]], *keys).agg(
        *(F.sum(c).alias(c) for c in _SUMS))


def answer_cross_filter(totals: DataFrame, by: str, arena_ids: Sequence[int] | None = None,
                        phases: Sequence[str] | None = None) -> DataFrame:
    """Figures per ``by`` ('arena_id', 'phase' or 'team') over the chosen venues and phases, from the
    result of :func:`cross_filter_totals` alone.  None chooses all."""
    chosen = F.col("team").isNotNull() if by == "team" else F.col("team").isNull()
    for column, values in (("arena_id", arena_ids), ("phase", phases)):
        if values is not None:
            chosen = chosen & F.col(column).isin(*values)
        else:
            chosen = chosen & (F.col(column).isNotNull() if by == column else F.col(column).isNull())
    keys = ["phase", "phase_order"] if by == "phase" else [by]
    return totals.where(chosen).groupBy(*keys).agg(*(F.sum(c).alias(c) for c in _SUMS)).select(
        *keys, "matches", "total_attendance", "sellout_matches",
        rounded_mean("total_attendance", "attended").alias("avg_attendance"),
        round_half_up(100 * safe_divide("fill_sum", "rated"), 1).alias("avg_fill_rate_pct"))


def fixed_deviation(matches: DataFrame, arenas: DataFrame,
                    phases: Sequence[str] | None = None) -> DataFrame:
    """Each match's fill rate against its venue's fixed mean, with signed deviation.

    The venue mean is taken over all of the venue's matches before the phase
    selection, so the selection never moves it.  Direction is 'above', 'below' or
    'at' by the sign of the unrounded deviation, null when the rate is null.
    """
    rated = rated_matches(matches, arenas)
    norms = rated.where(F.col(RATE).isNotNull()).groupBy("arena_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("attendance").alias("_total"))
    kept = rated if phases is None else rated.where(F.col("phase").isin(*phases))
    joined = kept.join(sized(norms, bound=arenas), "arena_id", "left")
    # A venue has one capacity, so the deviation has the sign of this difference of integers.
    over = F.col("attendance").cast("decimal(38,0)") * F.col("_n") - F.col("_total")
    places = F.col("_n") * F.nullif(F.col("capacity"), F.lit(0))
    mean = F.col("_total").cast("double") * F.lit(100.0) / places.cast("double")
    dev = over.cast("double") * F.lit(100.0) / places.cast("double")
    direction = F.when(dev.isNotNull(), F.element_at(
        F.array(*map(F.lit, ("below", "at", "above"))), F.signum(over).cast("int") + 2))
    return joined.select(
        "match_id", "match_date", "phase", "arena_id",
        F.col("official_name").alias("venue_name"),
        fill_rate_pct().alias("fill_rate_pct"),
        round_half_up(mean, 1).alias("venue_mean_pct"),
        round_half_up(dev, 1).alias("deviation_pts"),
        direction.alias("direction"),
    )


def deviation_ranking(matches: DataFrame, arenas: DataFrame,
                      phases: Sequence[str] | None = None, k: int | None = None) -> DataFrame:
    """:func:`fixed_deviation` ordered by absolute rounded deviation, largest first."""
    ranked = fixed_deviation(matches, arenas, phases).orderBy(
        F.abs("deviation_pts").desc_nulls_last(), "match_id", "arena_id",
        "match_date", "phase", "venue_name", "fill_rate_pct", "venue_mean_pct",
        "deviation_pts", "direction",
    )
    return ranked if k is None else ranked.limit(k)


def granularity_guard(matches: DataFrame, arenas: DataFrame) -> DataFrame:
    """Per match id: row count, and venue name and attendance shown only when single-valued."""
    j = join_star(matches, arenas, columns=("official_name",))
    return j.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("rows"),
        single_value("official_name").alias("venue_name"),
        single_value("attendance").alias("attendance"),
    )
