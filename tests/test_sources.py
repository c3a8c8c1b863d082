"""Readers and writers at the edges: saved HTML files and CSV."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from tests.fixture import arenas_df
from tests.test_html import NO_SCHEDULE_PAGE, SCHEDULE_PAGE
from turnout.operators.quality import QualityGateError
from turnout.plans import pipeline
from turnout.sources.html_tables import scan_html
from turnout.sources.storage import read_csv, write_csv


def test_scan_html_reads_each_file_whole(spark, scratch):
    folder = os.path.join(scratch, "pages")
    os.makedirs(folder)
    for name, body in (("a.html", SCHEDULE_PAGE), ("b.html", NO_SCHEDULE_PAGE)):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    rows = scan_html(spark, folder).collect()
    assert len(rows) == 2
    assert {r.html for r in rows} == {SCHEDULE_PAGE, NO_SCHEDULE_PAGE}
    assert len({r.page_id for r in rows}) == 2


def test_pipeline_runs_from_saved_files(spark, scratch):
    folder = os.path.join(scratch, "pages")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.html"), "w", encoding="utf-8") as fh:
        fh.write(SCHEDULE_PAGE)
    pages = scan_html(spark, folder)
    assert pages.first().saved_at is not None
    rep = dict(pipeline.run_pipeline(pages, arenas_df(spark), os.path.join(scratch, "run")).collect())
    assert rep["matches_enriched"] == 2


def test_scan_html_fails_on_a_missing_path(spark, scratch):
    with pytest.raises(AnalysisException):
        scan_html(spark, os.path.join(scratch, "nowhere")).collect()


def test_csv_round_trip_keeps_text_nulls_and_names(spark, scratch):
    schema = T.StructType([T.StructField("team", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("note", T.StringType())])
    # Invented rows with padded names, a literal NA and an empty string.
    rows = [(" Ash ", 1, None), ("Çedar\t", 2, "NA"), ("Süd", None, "")]
    path = os.path.join(scratch, "csv")
    write_csv(spark.createDataFrame(rows, schema), path, upper_header=True)
    back = read_csv(spark, path)
    assert back.columns == ["TEAM", "N", "NOTE"]
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(" Ash ", "1", None), ("Süd", None, ""), ("Çedar\t", "2", "NA")]
    typed = read_csv(spark, path, T.StructType([T.StructField("N", T.LongType()),
                                                T.StructField("TEAM", T.StringType())]))
    assert {r.TEAM: r.N for r in typed.collect()} == {" Ash ": 1, "Çedar\t": 2, "Süd": None}


def test_strict_pipeline_writes_nothing_on_a_failed_check(spark, scratch):
    import datetime as dt

    pages = spark.createDataFrame([(1, dt.datetime(2030, 6, 1), SCHEDULE_PAGE)],
                                  "page_id long, saved_at timestamp, html string")
    out = os.path.join(scratch, "run")
    with pytest.raises(QualityGateError):
        pipeline.run_pipeline(pages, arenas_df(spark), out, strict=True)
    assert not os.path.exists(out)


def test_csv_agrees_with_a_standard_reader_and_writer(spark, scratch):
    import csv
    import glob

    # Made-up notes that need quoting.
    rows = [("1", 'said "no", twice'), ("2", "two\nlines"), ("3", "  padded  "), ("4", '"'), ("5", "a\\"),
            ("6", "\\\"x"), ("7", "é,")]
    path = os.path.join(scratch, "out")
    write_csv(spark.createDataFrame(rows, "n string, note string").coalesce(1), path)
    with open(glob.glob(f"{path}/part-*.csv")[0], newline="", encoding="utf-8") as f:
        assert [tuple(r) for r in csv.reader(f)] == [("n", "note"), *rows]
    with open(os.path.join(scratch, "in.csv"), "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows([("n", "note"), *rows])
    assert sorted(map(tuple, read_csv(spark, os.path.join(scratch, "in.csv")).collect())) == rows
