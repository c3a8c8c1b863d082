"""Jobs over saved schedule pages (schedule_pages) in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.plans import collect
from turnout.sources.html_tables import extract_tables
from turnout.sources.tables import read_table, spread


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "schedule_pages").select("page_id", "saved_at", "html"))


def page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table of every page: header cells and row cells, one row per body row."""
    return extract_tables(_pages(spark, data_dir))


def schedule_table_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, the first table with Home, Away and Attendance headers, or ``found`` false."""
    return collect.select_schedule_table(_pages(spark, data_dir))


def extraction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: tables found, chosen table and columns, its rows and rows with attendance."""
    return collect.profile_extraction(_pages(spark, data_dir))


def collected_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw schedule rows of every page's schedule table, separator rows kept."""
    return collect.collect_schedule(_pages(spark, data_dir))
