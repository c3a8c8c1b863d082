"""Jobs over raw schedule exports (raw_fixtures) and the venue table.

They cover the parsing steps one by one, the cleaned and looked-up rows, the
blocking checks on them and the quick fill-rate summaries computed before the
star is loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnout.functions.measures import ratio_half_even, round_half_up, fill_rate
from turnout.functions.text import date_status, integer_status, is_blank, parse_date, to_integer
from turnout.operators.prepare import assign_sequence, drop_missing, is_separator
from turnout.operators.quality import QualityGateError, duplicate_keys, export_lag
from turnout.operators.spelling import closest_venues
from turnout.plans import schedule
from turnout.plans.fact import FactBuild, build_fact, gate_report
from turnout.plans.warehouse import default_namespace_location
from turnout.sources.storage import ensure_namespace, replace_table
from turnout.sources.tables import read_table, run_folder, spread


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "raw_fixtures"))


def _cleaned(spark: SparkSession, data_dir: str, columns: Sequence[str] = schedule.CLEAN_COLUMNS,
             only: Column | None = None) -> DataFrame:
    return schedule.clean_schedule(_raw(spark, data_dir), read_table(spark, data_dir, "arenas"),
                                   columns=columns, only=only)


def _looked_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned rows without ids, for reports that show none: no sort and no checkpoint."""
    return schedule.with_venues(schedule.typed_rows(_raw(spark, data_dir)),
                                read_table(spark, data_dir, "arenas"))


def cleaned_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw schedule rows cleaned, numbered and looked up against the venue table."""
    return _cleaned(spark, data_dir)


def phase_label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw round label with its phase and business order."""
    return schedule.phase_labels(_raw(spark, data_dir))


def team_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw home/away value with its country code removed."""
    return schedule.team_name_cleaning(_raw(spark, data_dir))


def venue_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw venue value with the neutral-site marker removed."""
    return schedule.venue_name_cleaning(_raw(spark, data_dir))


def attendance_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw attendance text with its integer value and parse status."""
    raw = _raw(spark, data_dir).select(F.col("attendance").alias("raw")).distinct()
    return raw.select("raw", to_integer("raw").alias("value"), integer_status("raw").alias("status"))


def date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw date text with its parsed date and parse status."""
    raw = _raw(spark, data_dir).select(F.col("date").alias("raw")).distinct()
    return raw.select("raw", parse_date("raw").alias("match_date"), date_status("raw").alias("status"))


def match_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free chronological ids for rows with attendance text and a valid date."""
    raw = drop_missing(_raw(spark, data_dir), ["attendance"])
    dated = raw.select("feed_id", "line_no", parse_date("date").alias("match_date"), "time") \
        .where(F.col("match_date").isNotNull())
    numbered = assign_sequence(dated, schedule.chronological_order(), "match_id")
    return numbered.select("match_id", "feed_id", "line_no", "match_date", "time")


def unknown_phase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round labels outside the known phase list, with how many rows carry each."""
    return schedule.unknown_phase_labels(_raw(spark, data_dir))


def missing_attendance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real (non-separator) raw rows that have no attendance figure."""
    raw = _raw(spark, data_dir)
    return raw.where(~is_separator(schedule.SEPARATOR_COLUMNS) & is_blank("attendance")) \
        .select("feed_id", "line_no", "date", "home", "away", "venue")


def feed_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows of every feed in line order.

    Filtering a row number lets Spark cut each feed to ``n`` rows per input
    partition before the shuffle, so a feed holding most rows is never sorted whole.
    """
    w = Window.partitionBy("feed_id").orderBy("line_no")
    raw = _raw(spark, data_dir).select("feed_id", "line_no", "round", "date", "home", "away",
                                       "attendance", "venue")
    return raw.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def unmatched_venue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned venue names with no venue row, and how many rows carry each."""
    return _looked_up(spark, data_dir).where(~F.col("matched")).groupBy("venue").agg(
        F.count(F.lit(1)).alias("rows"))


def nonpositive_attendance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned matches with attendance of zero or less."""
    return _cleaned(spark, data_dir, ["match_id", "match_date", "home_team", "away_team", "venue", "attendance"],
                    only=F.col("parse_ok") & (F.col("attendance") <= 0))


def over_capacity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, matched matches whose attendance exceeds the venue's listed capacity."""
    c = _cleaned(spark, data_dir)
    return c.where(F.col("parse_ok") & F.col("matched") & (F.col("attendance") > F.col("capacity"))) \
        .select("match_id", "match_date", "home_team", "away_team", "venue", "attendance", "capacity")


def duplicate_match_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ids held by several cleaned rows (lookup fan-out), with the venue ids involved."""
    c = _cleaned(spark, data_dir, ["match_id", "arena_id", "parse_ok", "name_holders"])
    # A match gets as many rows as venues hold its venue's name, so the others needn't be grouped.
    return duplicate_keys(c.where("parse_ok AND name_holders > 1"), ["match_id"], collect="arena_id",
                          count_name="copies", list_name="arena_ids")


def gate_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each of the eight blocking checks on the cleaned rows."""
    return gate_report(_looked_up(spark, data_dir), expected_rows=None)


def fact_row_count_report(spark: SparkSession, data_dir: str, expected_rows: int | None = None) -> DataFrame:
    """Raw rows, cleaned match rows and those with attendance, against an optional total."""
    raw = _raw(spark, data_dir).select(
        F.lit(1).alias("_raw"), F.lit(False).alias("_ok"), F.lit(None).cast("bigint").alias("attendance"))
    cleaned = _looked_up(spark, data_dir).select(
        F.lit(0).alias("_raw"), F.col("parse_ok").alias("_ok"), "attendance")
    both = raw.unionByName(cleaned)
    out = both.agg(
        F.sum("_raw").cast("bigint").alias("raw_rows"),
        F.count_if("_ok").alias("rows"),
        F.count_if(F.col("_ok") & F.col("attendance").isNotNull()).alias("with_attendance"),
    )
    expected = F.lit(expected_rows).cast("bigint")
    return out.select("raw_rows", "rows", "with_attendance", expected.alias("expected"),
                      (expected.isNull() | (expected == F.col("rows"))).alias("ok"))


def _rated_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _looked_up(spark, data_dir)
    return c.where(F.col("parse_ok") & F.col("matched") & (F.col("capacity") > 0))


def venue_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quick fill rate per cleaned venue name as a ratio of totals, best first."""
    g = _rated_clean(spark, data_dir).groupBy("venue").agg(
        F.count(F.lit(1)).alias("rows"), F.max("capacity").alias("capacity"),
        F.sum("attendance").alias("_total"))
    return g.select(
        "venue", "rows", "capacity",
        ratio_half_even(F.col("_total") * F.lit(100), F.col("capacity") * F.col("rows"), 1).alias("fill_pct"),
    ).orderBy(F.col("fill_pct").desc_nulls_last(), "venue")


def reconcile_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue id: the ratio-of-totals fill rate against the mean of row rates."""
    g = _rated_clean(spark, data_dir).groupBy("arena_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("capacity").alias("_cap"),
        F.sum("attendance").alias("_total"), F.avg(fill_rate("attendance", "capacity")).alias("_mean"))
    totals = ratio_half_even(F.col("_total") * F.lit(100), F.col("_cap") * F.col("rows"), 1)
    mean = round_half_up(F.col("_mean") * F.lit(100.0), 1)
    out = g.select("arena_id", "rows", totals.alias("totals_pct"), mean.alias("mean_pct"))
    diff = F.col("mean_pct") - F.col("totals_pct")
    return out.withColumn("diff", diff).withColumn("agree", F.abs(diff) <= F.lit(0.1 + 1e-9))


def _gated(spark: SparkSession, data_dir: str, **options) -> FactBuild:
    raw = _raw(spark, data_dir)
    cleaned = schedule.clean_schedule(raw, read_table(spark, data_dir, "arenas"))
    dropped = raw.where(~is_separator(schedule.SEPARATOR_COLUMNS) & is_blank("attendance"))
    return build_fact(cleaned, dropped, **options)


def gated_fact(spark: SparkSession, data_dir: str, expected_rows: int | None = None) -> DataFrame:
    """Clean the raw schedule, run every blocking check and write the fact only if all pass.

    The fact rows are returned whether or not the gate passes; the check report is
    logged and nothing is written on failure.
    """
    return _gated(spark, data_dir, out_dir=run_folder(spark, "fact"), expected_rows=expected_rows,
                  raise_on_failure=False).rows


def publish_fact(spark: SparkSession, data_dir: str, table: str = "turnout.fact",
                 expected_rows: int | None = None) -> int:
    """Replace the catalog ``table`` with the fact built from the raw schedule; return its rows.

    If a check fails, all that failed are logged, the job ends in a QualityGateError that names
    them, and the table stays as it was.
    """
    rows = _gated(spark, data_dir, expected_rows=expected_rows).rows
    namespace, name = table.split(".")
    before = spark.catalog.currentDatabase()
    try:
        ensure_namespace(spark, namespace, default_namespace_location(spark, namespace))
    finally:
        spark.catalog.setCurrentDatabase(before)
    replace_table(rows, namespace, name, f"{run_folder(spark, 'published')}/{name}")
    return spark.table(table).count()


def gate_outcome(spark: SparkSession, data_dir: str, expected_rows: int | None = None) -> DataFrame:
    """Run :func:`publish_fact` and report how it ended, in one row."""
    try:
        ended = (False, [], publish_fact(spark, data_dir, expected_rows=expected_rows))
    except QualityGateError as error:
        ended = (True, [f["check_name"] for f in error.failures], 0)
    return spark.createDataFrame(
        [ended], "run_failed boolean, failed_checks array<string>, rows_published bigint")


def late_export_report(spark: SparkSession, data_dir: str, min_lag_days: int = 60) -> DataFrame:
    """Per feed: dated rows, rows exported at least ``min_lag_days`` after the match, largest lag."""
    return export_lag(_raw(spark, data_dir), min_lag_days)


def venue_suggestions(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """For every schedule venue name that no venue has, the closest known venue."""
    unmatched = unmatched_venue_report(spark, data_dir).where(F.col("venue").isNotNull())
    return closest_venues(unmatched, read_table(spark, data_dir, "arenas"), max_distance)
