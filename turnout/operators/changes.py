"""What moved each venue's figures from one monthly extract to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def utc_month(at: str) -> Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(F.col(at)) / 86_400).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def _change(kind: str, match: Column, since: Column | None = None) -> Column:
    """One match's part in a venue's change: attendance, and matches whose attendance is known."""
    value = lambda m: F.coalesce(m["attendance"], F.lit(0))
    known = lambda m: m["attendance"].isNotNull().cast("bigint")
    people, rated = value(match), known(match)
    if since is not None:
        people, rated = people - value(since), rated - known(since)
    return F.struct(match["arena_id"].alias("arena_id"), F.lit(kind).alias("kind"),
                    people.alias("attendance"), rated.alias("rated"))


def venue_changes(monthly: DataFrame, arenas: DataFrame) -> DataFrame:
    """Per month and venue: matches added, removed and corrected since the month before.

    ``monthly`` has, for each match and ``month`` in which it was loaded, the version current at the
    month's end.  A match counts until a later month replaces it, so months without a load need no
    rows.  A match that moves is removed from one venue and added to the other.  Figures of the
    whole extract are running sums of the changes, over one row per venue and month; the capacity of
    a venue is constant, so its mean fill rate follows from them.
    """
    now = F.struct("arena_id", "attendance")
    versions = monthly.select("month", now.alias("now"), F.lag(now).over(
        Window.partitionBy("match_id").orderBy("month")).alias("before"))
    now, before = F.col("now"), F.col("before")
    stays = before.isNotNull() & now["arena_id"].eqNullSafe(before["arena_id"])
    changes = versions.where(~now.eqNullSafe(before)).select("month", F.inline(
        F.when(stays, F.array(_change("corrected", now, before)))
        .when(before.isNull(), F.array(_change("added", now)))
        .otherwise(F.array(_change("added", now), _change("removed", before)))))

    def of(kind: str, value: str | None = None) -> Column:
        own = F.col("kind") == kind
        return F.coalesce(F.sum(F.when(own, F.col(value) if value else F.lit(1))), F.lit(0)).cast("bigint")

    kinds = ("added", "removed", "corrected")
    moved = changes.groupBy("month", "arena_id").agg(
        *(of(k).alias(f"{k}_matches") for k in kinds),
        *(of(k, "attendance").alias(f"{k}_attendance") for k in kinds),
        (of("added", "rated") - of("removed", "rated") + of("corrected", "rated")).alias("rated"))
    by_month = Window.partitionBy("arena_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    capacities = arenas.groupBy("arena_id").agg(F.max("capacity").alias("capacity"))
    totals = moved.join(capacities, "arena_id").select(
        "*", F.sum(F.col("added_matches") - F.col("removed_matches")).over(so_far).alias("matches"),
        F.sum(F.col("added_attendance") - F.col("removed_attendance") + F.col("corrected_attendance"))
        .over(so_far).alias("total_attendance"), F.sum("rated").over(so_far).alias("rated_so_far"))
    seats = F.col("rated_so_far") * F.col("capacity")
    filled = totals.withColumn("fill_pct", F.when(
        seats != 0, 100.0 * F.col("total_attendance") / seats))
    return filled.select(
        "month", "arena_id", *(f"{k}_{v}" for k in kinds for v in ("matches", "attendance")),
        "matches", "total_attendance", F.lag("fill_pct").over(by_month).alias("previous_fill_pct"),
        "fill_pct")
