"""Competition pages that are saved again and again over a season, and the match fact they give.

Each save is parsed once: its schedule lines are kept in a store, which also records the saves that
had no schedule table.  What counts for a competition is its newest usable save, whatever order the
saves came in.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnout.functions.text import is_blank, parse_date
from turnout.operators.effects import attendance_drivers
from turnout.operators.joins import sized
from turnout.plans.collect import REQUIRED_HEADERS, SCHEDULE_HEADERS, schedule_texts
from turnout.plans.schedule import cleaned_values, number_matches, typed_rows, with_venues
from turnout.schemas import PHASE_LEVELS
from turnout.sources.html_tables import extract_tables
from turnout.sources.storage import ensure_namespace, replace_table
from turnout.sources.tables import run_folder

#: A save without a schedule table has one row with ``usable`` false; one whose table is empty has one
#: without ``line_no``.
_STORE = T.StructType([
    T.StructField("save_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("saved_at", T.TimestampType()), T.StructField("usable", T.BooleanType()),
    T.StructField("line_no", T.LongType()),
    *(T.StructField(c, T.StringType()) for c in SCHEDULE_HEADERS.values())])

FACT = ("match_id", "save_id", "match_date", "phase", "phase_order", "home_team", "away_team", "score",
        "attendance", "arena_id")


def read_saves(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all saves parsed into the store at ``root``; none if there is no store yet."""
    try:
        return spark.read.schema(_STORE).option("recursiveFileLookup", True).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _STORE)


def parse_saves(pages: DataFrame, root: str, required: Sequence[str] = REQUIRED_HEADERS) -> None:
    """Parse the saves that the store at ``root`` doesn't hold yet, and add them to it.

    All of a run's saves are added in one write, so a run that failed can simply be repeated.
    """
    known = read_saves(pages.sparkSession, root).select("save_id").distinct()
    new = pages.select("save_id", "url", "saved_at", "html").join(known, "save_id", "left_anti")
    found = extract_tables(new, id_col="save_id", required=required).where("table_index = chosen")
    lines = found.select(F.col("page_id").alias("save_id"), F.col("row_index").cast("bigint").alias("line_no"),
                         F.lit(True).alias("usable"), *schedule_texts())
    new.drop("html").join(lines, "save_id", "left").withColumn("usable", F.col("usable").isNotNull()).select(
        *_STORE.names).write.parquet(f"{root}/{uuid.uuid4().hex}")


def _newest(saves: DataFrame) -> DataFrame:
    return saves.groupBy("url").agg(F.max(F.struct("saved_at", "save_id")).alias("save")).select("url", "save.*")


def counting_lines(saves: DataFrame) -> DataFrame:
    """The lines of each competition's newest usable save, in the raw schedule layout."""
    usable = saves.where("usable")
    return usable.join(_newest(usable).select("save_id"), "save_id", "left_semi").where(
        "line_no IS NOT NULL").withColumn("feed_id", F.col("save_id"))


def season_fact(saves: DataFrame, arenas: DataFrame, levels: Sequence[str] = PHASE_LEVELS) -> DataFrame:
    """The played matches of all competitions, cleaned, numbered by time and looked up by venue."""
    played = typed_rows(counting_lines(saves), levels).where("parse_ok")
    return with_venues(number_matches(played), arenas).withColumnRenamed("feed_id", "save_id").select(*FACT)


def without_table(saves: DataFrame) -> DataFrame:
    """Competitions whose newest save has no schedule table, with that save."""
    return _newest(saves).join(saves.where("NOT usable").select("save_id"), "save_id", "left_semi").select(
        "url", "save_id", "saved_at")


def refresh_fact(pages: DataFrame, arenas: DataFrame, root: str, table: str, location: str) -> DataFrame:
    """Parse new saves into ``root`` and replace the catalog ``table`` with the fact they now give.

    ``location`` is where the table's database goes if there is none yet.  Returns the stored fact.
    """
    spark = pages.sparkSession
    parse_saves(pages, root)
    namespace, name = table.split(".")
    before = spark.catalog.currentDatabase()
    try:
        ensure_namespace(spark, namespace, location)
    finally:
        spark.catalog.setCurrentDatabase(before)
    replace_table(season_fact(read_saves(spark, root), arenas), namespace, name,
                  f"{run_folder(spark, 'season_fact')}/{name}")
    return spark.table(table)


def _unplayed(saves: DataFrame) -> DataFrame:
    """Lines with a valid date and neither score nor attendance, with ``match_date``."""
    return counting_lines(saves).withColumn("match_date", parse_date("date")).where(
        F.col("match_date").isNotNull() & is_blank("score") & is_blank("attendance"))


def pages_to_save_again(saves: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Competitions whose page is worth saving again, most overdue matches first.

    A match is overdue if it was to be played before ``as_of`` (the day of the latest save, if not
    given) and has neither score nor attendance.  A competition is also listed if its newest save
    has no schedule table.
    """
    day = F.lit(as_of) if as_of else F.to_date(F.lit(saves.agg(F.max("saved_at")).first()[0]))
    overdue = _unplayed(saves).where(F.col("match_date") < day).groupBy("url").agg(
        F.count(F.lit(1)).alias("overdue_matches"), F.min("match_date").alias("first_overdue"))
    newest = _newest(saves).select("url", F.col("save_id").alias("newest"))
    counting = _newest(saves.where("usable"))
    return newest.join(counting, "url", "left").join(overdue, "url", "left").select(
        "url", "save_id", "saved_at", F.col("save_id").eqNullSafe(F.col("newest")).alias("newest_usable"),
        F.coalesce("overdue_matches", F.lit(0)).alias("overdue_matches"), "first_overdue").where(
        "overdue_matches > 0 OR NOT newest_usable").orderBy(F.col("overdue_matches").desc(), "url")


def forecast_attendance(saves: DataFrame, current: DataFrame, arenas: DataFrame,
                        levels: Sequence[str] = PHASE_LEVELS) -> DataFrame:
    """Expected attendance of matches that are listed but not played.

    The fill rate is the base of :func:`turnout.operators.effects.attendance_drivers` plus the
    effects of the match's venue, phase and teams, between 0 and 100 percent.  What never occurred
    in ``current`` adds nothing; without any past match there is no forecast.
    """
    drivers = attendance_drivers(current, arenas)
    base = drivers.where("factor = 'phase'").agg(F.avg("adjusted_fill_pct").alias("base"))
    rows = with_venues(_unplayed(saves).select("url", *cleaned_values(levels)), arenas)
    fill = F.col("base")
    for factor, column in (("venue", "arena_id"), ("phase", "phase"), ("team", "home_team"), ("team", "away_team")):
        known = drivers.where(F.col("factor") == factor).select(
            F.col("level").alias("_level"), F.col("adjusted_fill_pct").alias(f"_{column}"))
        rows = rows.join(sized(known), F.col(column).cast("string") == F.col("_level"), "left").drop("_level")
        fill = fill + F.coalesce(F.col(f"_{column}") - F.col("base"), F.lit(0.0))
    rows = rows.join(F.broadcast(base)).withColumn(
        "forecast_fill_pct", F.when(F.col("base").isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(100.0), fill))))
    return rows.select(
        "url", F.col("feed_id").alias("save_id"), "match_date", "phase", "home_team", "away_team", "arena_id",
        "forecast_fill_pct", F.when(F.col("capacity") != 0, F.col("forecast_fill_pct") / 100 * F.col("capacity"))
        .alias("expected_attendance"))
