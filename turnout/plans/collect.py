"""Saved schedule pages -> raw schedule rows.

The tables of each page are extracted once (the only Python step), which also finds the page's
schedule table: the first whose header names include every required column.  Its body rows are
emitted with the header names as columns, without any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.sources.html_tables import extract_tables

REQUIRED_HEADERS = ("Home", "Away", "Attendance")

# Header names of a schedule table and the raw column each one feeds.
SCHEDULE_HEADERS = {
    "Round": "round", "Wk": "wk", "Day": "day", "Date": "date", "Time": "time",
    "Home": "home", "Score": "score", "Away": "away", "Attendance": "attendance",
    "Venue": "venue", "Referee": "referee", "Notes": "notes",
}


def _per_page(pages: DataFrame, required: Sequence[str], *aggregates: Column) -> DataFrame:
    """Per page: tables found, the chosen one's index and header names, and further aggregates."""
    per_page = extract_tables(pages, required=required).groupBy("page_id").agg(
        (F.max("table_index") + 1).cast("bigint").alias("tables_found"),
        F.max("chosen").alias("table_index"),
        F.max(F.when(_in_chosen(), F.col("headers"))).alias("columns"), *aggregates)
    return pages.select("page_id").join(per_page, "page_id", "left").withColumn(
        "tables_found", F.coalesce("tables_found", F.lit(0)))


def _in_chosen() -> Column:
    return F.col("table_index") == F.col("chosen")


def select_schedule_table(pages: DataFrame, required: Sequence[str] = REQUIRED_HEADERS) -> DataFrame:
    """Per page: tables found, the chosen table's index and header names, and ``found``.

    Pages without a matching table (or without any table) are reported with
    ``found`` false instead of failing the run.
    """
    return _per_page(pages, required).select(
        "page_id", "tables_found", "table_index", "columns",
        F.col("table_index").isNotNull().alias("found"))


def profile_extraction(pages: DataFrame, required: Sequence[str] = REQUIRED_HEADERS,
                       measure: str = "Attendance") -> DataFrame:
    """Per page: tables found, chosen table index and columns, its rows and rows with a measure."""
    row = _in_chosen() & F.col("row_index").isNotNull()
    return _per_page(pages, required, F.count_if(row).alias("rows"),
                     F.count_if(row & cell(measure).isNotNull()).alias("rows_with_measure")).select(
        "page_id", "tables_found", "table_index", "columns",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("rows_with_measure", F.lit(0)).alias("rows_with_attendance"))


def cell(name: str) -> Column:
    """The cell under header ``name`` in a row of (headers, cells); null if there is none."""
    return F.get(F.col("cells"), F.array_position(F.col("headers"), F.lit(name)) - 1)


def schedule_texts() -> list[Column]:
    """The cells of a schedule table's row under their raw column names, and attendance without
    thousands separators."""
    return [(F.regexp_replace(cell(h), ",", "") if c == "attendance" else cell(h)).alias(c)
            for h, c in SCHEDULE_HEADERS.items()]


def collect_schedule(pages: DataFrame, required: Sequence[str] = REQUIRED_HEADERS) -> DataFrame:
    """Pages -> raw schedule rows of each page's schedule table, separator rows kept.

    Output has the raw schedule layout: ``feed_id`` (the page), ``line_no`` (body
    row position), ``exported_at`` (when the page was saved) and one text column
    per schedule header.  Thousands separators are removed from attendance, the
    way table readers parse printed numbers.
    """
    rows = extract_tables(pages, required=required, carry=["saved_at"]).where(
        _in_chosen() & F.col("row_index").isNotNull())
    return rows.select(
        F.col("page_id").alias("feed_id"), F.col("row_index").cast("bigint").alias("line_no"),
        F.col("saved_at").alias("exported_at"), *schedule_texts())
