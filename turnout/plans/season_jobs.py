"""Jobs over competition pages (season_pages) in a folder of Parquet tables.

Each parses the pages into a new store under the session's shared work folder.  A recurring job would
keep the store, and then parse only what was saved since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.plans import seasons
from turnout.plans.versions import latest_versions
from turnout.plans.warehouse import default_namespace_location
from turnout.sources.tables import read_table, run_folder, spread


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "season_pages"))


def _saves(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "saves")
    seasons.parse_saves(_pages(spark, data_dir), root)
    return seasons.read_saves(spark, root)


def refreshed_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match fact as the newest usable save of each competition shows it."""
    return seasons.refresh_fact(
        _pages(spark, data_dir), read_table(spark, data_dir, "arenas"), run_folder(spark, "saves"),
        "turnout.season_matches", default_namespace_location(spark, "turnout"))


def stale_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competitions with overdue results, or whose newest save can't be used."""
    return seasons.pages_to_save_again(_saves(spark, data_dir))


def expected_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance forecasts for the matches that competition pages list as not yet played."""
    return seasons.forecast_attendance(
        _saves(spark, data_dir), latest_versions(read_table(spark, data_dir, "match_results")),
        read_table(spark, data_dir, "arenas"))
