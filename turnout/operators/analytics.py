"""The analytical views of the star schema: utilization, phases, teams, anomalies.

Each function takes the match fact and the venue table and returns a DataFrame.
Every view starts from the same inner join: repeated match rows each count and
match rows whose venue key resolves to nothing drop out.  The row fill rate is
attendance / capacity, null for a null input or zero capacity; means skip nulls
and rounding (half away from zero) happens once, at output.

Per-venue statistics are grouped aggregates joined back to the rows, not window
functions: a window puts all rows of one venue into one task, and a single hot
venue can hold a large share of all matches, while a grouped aggregate combines
partial results on the map side first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.measures import (
    fill_rate,
    fill_rate_pct,
    round_half_up,
    rounded_mean,
    sellout_flag,
)
from turnout.operators.joins import find_orphans, join_star, sized

RATE = "_rate"


def rated_matches(matches: DataFrame, arenas: DataFrame) -> DataFrame:
    """Joined match rows carrying venue name, city, capacity and the exact row rate."""
    return join_star(matches, arenas).withColumn(RATE, fill_rate("attendance", "capacity"))


def mean_pct(rate: Column | str = RATE) -> Column:
    """Aggregate: 100 * mean row rate, rounded to one place."""
    return round_half_up(F.avg(rate) * F.lit(100.0), 1)


def exact_mean_pct_at(capacity: Column | str = "capacity") -> tuple[list[Column], Column]:
    """Mean row fill rate in percent for groups sharing one ``capacity``, rounded exactly.

    With one capacity per group, the mean of the row rates equals the attendance of
    the rated rows over (rated rows x capacity), so the percentage is rounded from
    integers instead of from a floating-point mean that can land just beside a tie.
    Returns the aggregates to compute and the column that finishes the figure.
    """
    rated = F.col(RATE).isNotNull()
    aggs = [F.count(F.when(rated, F.lit(1))).alias("_rated_n"),
            F.sum(F.when(rated, F.col("attendance"))).alias("_rated_total")]
    pct = F.when(F.col("_rated_n") > 0,
                 fill_rate_pct(F.col("_rated_total"), F.col("_rated_n") * F.col(capacity), 1))
    return aggs, pct


def utilization_by_venue(rated: DataFrame) -> DataFrame:
    """Group rated rows per (official name, city, capacity) into the utilization figures."""
    mean_aggs, mean_col = exact_mean_pct_at("capacity")
    return rated.groupBy("official_name", "city", "capacity").agg(
        F.count(F.lit(1)).alias("matches_hosted"),
        F.sum("attendance").alias("total_attendance"),
        *mean_aggs,
        F.sum(sellout_flag("attendance", "capacity")).cast("bigint").alias("sellout_matches"),
    ).select(
        F.col("official_name").alias("venue_name"), "city", "capacity", "matches_hosted",
        "total_attendance", mean_col.alias("avg_fill_rate_pct"), "sellout_matches",
    )


def venue_utilization(matches: DataFrame, arenas: DataFrame) -> DataFrame:
    """Per venue (official name, city, capacity, not per id): matches hosted, total
    attendance, mean fill rate in percent and the number of sell-outs."""
    return utilization_by_venue(rated_matches(matches, arenas))


def trends_by_phase(rated: DataFrame) -> DataFrame:
    """Group rated rows per (phase, phase_order), in phase order."""
    return (
        rated.groupBy("phase", "phase_order")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            rounded_mean(F.sum("attendance"), F.count("attendance")).alias("avg_attendance"),
            mean_pct().alias("avg_fill_rate_pct"),
        )
        .orderBy("phase_order", "phase")
    )


def phase_trends(matches: DataFrame, arenas: DataFrame) -> DataFrame:
    """Per tournament phase as stored: match count, mean attendance and mean fill rate."""
    return trends_by_phase(rated_matches(matches, arenas))


def stack_roles(df: DataFrame, roles: dict[str, str], keep: Sequence[str],
                value_name: str = "team", role_name: str = "role") -> DataFrame:
    """One row per input row and role (``UNION ALL`` of the role projections), in one scan.

    ``roles`` maps the role label to its column, e.g. ``{"home": "home_team"}``.
    Null values are kept.
    """
    projected = df.select(*keep, *[F.col(c).alias(r) for r, c in roles.items()])
    return projected.unpivot(list(keep), list(roles), role_name, value_name)


def stack_team_roles(matches: DataFrame) -> DataFrame:
    """Two rows per match row: ('home', home_team) and ('away', away_team)."""
    stacked = stack_roles(matches, {"home": "home_team", "away": "away_team"},
                          ["match_id", "attendance", "arena_id"])
    return stacked.select("match_id", "role", "team", "attendance", "arena_id")


def team_draw(matches: DataFrame, arenas: DataFrame) -> DataFrame:
    """Per team, home or away: appearances, mean attendance and mean row fill rate.

    Both sides get the match's full attendance; the rate is a mean of per-match
    rates, not a ratio of totals.  Best fill rate first.
    """
    return team_draw_from(rated_matches(matches, arenas))


def team_draw_from(rated: DataFrame) -> DataFrame:
    """:func:`team_draw` over already rated rows."""
    stacked = stack_roles(rated, {"home": "home_team", "away": "away_team"},
                          ["attendance", RATE])
    return (
        stacked.groupBy("team")
        .agg(
            F.count(F.lit(1)).alias("matches_played"),
            rounded_mean(F.sum("attendance"), F.count("attendance")).alias("avg_attendance"),
            mean_pct().alias("avg_fill_rate_pct"),
        )
        .orderBy(F.col("avg_fill_rate_pct").desc_nulls_last(), "team")
    )


def top_teams(matches: DataFrame, arenas: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` teams with the highest mean attendance (not fill rate)."""
    return (
        team_draw(matches, arenas)
        .orderBy(F.col("avg_attendance").desc_nulls_last(), "team")
        .limit(k)
    )


def venue_rate_stats(matches: DataFrame, arenas: DataFrame) -> DataFrame:
    """Per venue id: rows, rated rows, mean row rate and its sample standard deviation."""
    return rate_stats(rated_matches(matches, arenas))


def rate_stats(rated: DataFrame, key: str = "arena_id") -> DataFrame:
    """Per-key statistics of the row rate, computed with partial aggregation."""
    return rated.groupBy(key).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(RATE).alias("rated"),
        F.avg(RATE).alias("mean_rate"),
        F.stddev_samp(RATE).alias("stddev_rate"),
    )


def with_rate_stats(rated: DataFrame, arenas: DataFrame, key: str = "arena_id") -> DataFrame:
    """Attach each key's mean and sample deviation of the row rate to its rows.

    The statistics table has one row per venue, so it is bounded by the venue
    table and joined back with a size-checked broadcast.
    """
    stats = rate_stats(rated, key).select(key, "mean_rate", "stddev_rate")
    return rated.join(sized(stats, bound=arenas), key, "inner")


def attendance_anomalies(matches: DataFrame, arenas: DataFrame) -> DataFrame:
    """Every joined match scored against its own venue: z = (rate - mean) / stddev.

    The z-score uses unrounded inputs and is null for a null rate or a venue whose
    deviation is null or 0.  Largest absolute z-score first, nulls last.
    """
    return anomalies_from(rated_matches(matches, arenas), arenas)


def anomalies_from(rated: DataFrame, arenas: DataFrame) -> DataFrame:
    """:func:`attendance_anomalies` over already rated rows."""
    scored = with_rate_stats(rated, arenas)
    z = F.when(F.col("stddev_rate") != 0,
               (F.col(RATE) - F.col("mean_rate")) / F.col("stddev_rate"))
    out = scored.select(
        "match_id", "match_date", "phase", "home_team", "away_team",
        F.col("official_name").alias("venue_name"), "attendance",
        fill_rate_pct().alias("fill_rate_pct"),
        round_half_up(F.col("mean_rate") * F.lit(100.0), 1).alias("venue_avg_pct"),
        round_half_up(z, 2).alias("z_score"),
    )
    return out.orderBy(*anomaly_order(out))


def anomaly_order(df: DataFrame) -> list[Column]:
    """|z_score| descending with nulls last, then match_id, then every other column."""
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in ("z_score", "match_id")]
    return [F.abs("z_score").desc_nulls_last(), F.col("match_id").asc()] + rest


def top_anomalies(matches: DataFrame, arenas: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` rows of :func:`attendance_anomalies` in its order."""
    return attendance_anomalies(matches, arenas).limit(k)


def matches_enriched(matches: DataFrame, arenas: DataFrame) -> DataFrame:
    """Match-grain wide table with venue name, city, capacity and the row fill rate in percent."""
    return enriched_from(join_star(matches, arenas))


def enriched_from(j: DataFrame) -> DataFrame:
    """:func:`matches_enriched` over already joined rows."""
    return j.orderBy("match_id", "loaded_at").select(
        "match_id", "match_date", "phase", "phase_order", "home_team", "away_team",
        "score", "attendance", F.col("official_name").alias("venue_name"), "city",
        "capacity", fill_rate_pct("attendance", "capacity", 1).alias("fill_rate_pct"),
    )


def venue_fill_ranking(matches: DataFrame, arenas: DataFrame) -> DataFrame:
    """Per (official name, city): matches hosted and mean fill rate, best first."""
    return (
        rated_matches(matches, arenas)
        .groupBy("official_name", "city")
        .agg(F.count(F.lit(1)).alias("matches_hosted"), mean_pct().alias("avg_fill_rate_pct"))
        .select(F.col("official_name").alias("venue_name"), "city", "matches_hosted",
                "avg_fill_rate_pct")
        .orderBy(F.col("avg_fill_rate_pct").desc_nulls_last(), "venue_name", "city")
    )


def sellout_flags(matches: DataFrame, arenas: DataFrame) -> DataFrame:
    """Per joined match: the exact fill rate and a 0/1 sell-out flag at 99.5% of capacity."""
    return join_star(matches, arenas, columns=("capacity",)).select(
        "match_id", "arena_id", "attendance", "capacity",
        fill_rate("attendance", "capacity").alias("fill_rate"),
        sellout_flag("attendance", "capacity").alias("sellout"),
    )


def orphan_matches(matches: DataFrame, arenas: DataFrame) -> DataFrame:
    """Match rows whose venue key is null or resolves to no venue, all columns unchanged."""
    return find_orphans(matches, arenas).select(*matches.columns)


def dangling_arena_ids(matches: DataFrame, arenas: DataFrame) -> DataFrame:
    """Per venue key with no venue row (null included): how many match rows carry it."""
    return orphan_matches(matches, arenas).groupBy("arena_id").agg(
        F.count(F.lit(1)).alias("rows"))


def rounding_drift(matches: DataFrame, arenas: DataFrame) -> DataFrame:
    """Per phase: exact mean row percentage, mean of the rounded row percentages, and drift."""
    j = join_star(matches, arenas, columns=("capacity",))
    pct = F.col("attendance").cast("double") * F.lit(100.0) / F.nullif(
        F.col("capacity"), F.lit(0)).cast("double")
    return (
        j.select("phase", "phase_order", pct.alias("pct"),
                 fill_rate_pct("attendance", "capacity", 1).alias("rounded_pct"))
        .groupBy("phase", "phase_order")
        .agg(F.avg("pct").alias("exact_pct"), F.avg("rounded_pct").alias("rounded_mean_pct"))
        .withColumn("drift", F.col("rounded_mean_pct") - F.col("exact_pct"))
    )


def monthly_venue_trends(current: DataFrame, arenas: DataFrame) -> DataFrame:
    """Per venue and calendar month of the match date: matches, total attendance and mean
    fill rate in percent.

    ``current`` should hold one row per match (the latest version), so that corrected
    and repeated loads do not count twice in a month.  Within one venue the capacity
    is constant, so the mean of the row rates equals total attendance over (rated
    matches x capacity); that ratio is rounded exactly.
    """
    rated = rated_matches(current, arenas)
    rated_rows = F.count(F.when(F.col(RATE).isNotNull(), F.lit(1)))
    rated_total = F.sum(F.when(F.col(RATE).isNotNull(), F.col("attendance")))
    return (
        rated.groupBy("arena_id", "official_name", F.trunc("match_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum("attendance").alias("total_attendance"),
            rated_rows.alias("_n"), rated_total.alias("_t"), F.max("capacity").alias("_cap"),
        )
        .select("arena_id", F.col("official_name").alias("venue_name"), "month", "matches",
                "total_attendance",
                F.when(F.col("_n") > 0, fill_rate_pct(F.col("_t"), F.col("_n") * F.col("_cap"), 1))
                .alias("avg_fill_rate_pct"))
    )


def home_away_split(matches: DataFrame, arenas: DataFrame) -> DataFrame:
    """Per team: home and away appearances, mean fill rate at home and away, and the
    home advantage in percentage points (home minus away, from unrounded means)."""
    rated = rated_matches(matches, arenas)
    stacked = stack_roles(rated, {"home": "home_team", "away": "away_team"}, [RATE])
    home = F.col("role") == F.lit("home")
    per_team = stacked.groupBy("team").agg(
        F.count_if(home).alias("home_matches"),
        F.count_if(~home).alias("away_matches"),
        F.avg(F.when(home, F.col(RATE))).alias("_home"),
        F.avg(F.when(~home, F.col(RATE))).alias("_away"),
    )
    return per_team.select(
        "team", "home_matches", "away_matches",
        round_half_up(F.col("_home") * F.lit(100.0), 1).alias("home_fill_rate_pct"),
        round_half_up(F.col("_away") * F.lit(100.0), 1).alias("away_fill_rate_pct"),
        round_half_up((F.col("_home") - F.col("_away")) * F.lit(100.0), 1).alias("home_advantage_pts"),
    )


def venue_rate_quartiles(matches: DataFrame, arenas: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per venue: rated matches and the lower quartile, median and upper quartile of the
    row fill rate in percent (one place), a norm less pulled by sell-outs than the mean.

    The quartiles come from Spark's approximate percentile: a mergeable sketch with
    map-side partial aggregation, so a venue holding a large share of all matches is
    never gathered into one task.  Each returned value is an observed rate whose rank is
    within ``1 / accuracy`` of the requested fraction.
    """
    rated = rated_matches(matches, arenas).where(F.col(RATE).isNotNull())
    q = F.percentile_approx(F.col(RATE), [0.25, 0.5, 0.75], accuracy)
    return (
        rated.groupBy("arena_id", "official_name")
        .agg(F.count(F.lit(1)).alias("rated_matches"), q.alias("_q"))
        .select(
            "arena_id", F.col("official_name").alias("venue_name"), "rated_matches",
            round_half_up(F.col("_q")[0] * F.lit(100.0), 1).alias("p25_fill_rate_pct"),
            round_half_up(F.col("_q")[1] * F.lit(100.0), 1).alias("median_fill_rate_pct"),
            round_half_up(F.col("_q")[2] * F.lit(100.0), 1).alias("p75_fill_rate_pct"),
        )
    )
