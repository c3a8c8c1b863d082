"""Column functions on small invented values, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from turnout.functions.measures import (
    fill_rate,
    fill_rate_pct,
    ratio_half_even,
    round_half_up,
    rounded_mean,
    safe_divide,
    sellout_flag,
    single_value,
)
from turnout.functions.text import (
    date_status,
    encode_ordinal,
    integer_status,
    is_blank,
    known_label,
    parse_date,
    strip_leading_code,
    strip_marker,
    strip_space,
    strip_trailing_code,
    to_integer,
)
from turnout.schemas import PHASE_LEVELS
from turnout.sources.tables import spread, work_dir


def one(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_unicode_whitespace_trim(spark):
    got = one(spark, [" \tAsh ", "　Birch ", "  ", None, "in side"], strip_space)
    assert got == ["Ash", "Birch", "", None, "in side"]
    assert one(spark, ["", "  ", None, "x"], is_blank) == [True, True, True, False]


def test_marker_and_codes(spark):
    assert one(spark, ["North Park (Neutral Site)", "A (Neutral Site) B", "Plain"], strip_marker) == [
        "North Park", "A B", "Plain"]
    # A trailing blank keeps the code, because the code is removed before trimming.
    assert one(spark, ["Ash as", "Red Oak ro", "Birch bir ", "Oak", "Big Oak"], strip_trailing_code) == [
        "Ash", "Red Oak", "Birch bir", "Oak", "Big Oak"]
    assert one(spark, ["ro Red Oak", "bir Birch", " as Ash", "Oak"], strip_leading_code) == [
        "Red Oak", "Birch", "as Ash", "Oak"]


def test_integer_parsing(spark):
    values = ["995.0", " 1833 ", "12.9", "1,833", "n/a", "", None, "-3", "99999999999999999999999"]
    assert one(spark, values, to_integer) == [995, 1833, 12, None, None, None, None, -3, None]
    assert one(spark, values, integer_status) == [
        "ok", "ok", "ok", "invalid", "invalid", "missing", "missing", "ok", "invalid"]


def test_date_parsing(spark):
    values = ["2030-05-01", " 2030-05-02\t", "2030-02-30", "TBD", "01/05/2030", None]
    assert one(spark, values, parse_date) == [dt.date(2030, 5, 1), dt.date(2030, 5, 2), None, None, None, None]
    assert one(spark, values, date_status) == ["ok", "ok", "invalid", "invalid", "invalid", "missing"]


def test_phase_labels(spark):
    values = ["Final", " Round of 16 ", "final", "Play-off", None]
    assert one(spark, values, lambda c: encode_ordinal(c, PHASE_LEVELS)) == [5, 2, 0, 0, 0]
    assert one(spark, values, lambda c: known_label(c, PHASE_LEVELS)) == ["Final", "Round of 16", None, None, None]


def test_rates_and_rounding(spark):
    df = spark.createDataFrame([(1803, 2000), (49750, 50000), (49749, 50000), (10, 0), (None, 100)],
                               "a long, c long")
    rows = df.select(fill_rate("a", "c"), fill_rate_pct("a", "c", 1), sellout_flag("a", "c"),
                     safe_divide("a", "c")).collect()
    assert [r[1] for r in rows] == [90.2, 99.5, 99.5, None, None]
    # Zero capacity meets "attendance >= 0.995 * capacity", so it counts as a sell-out.
    assert [r[2] for r in rows] == [0, 1, 0, 1, 0]
    assert rows[3][0] is None and rows[3][3] is None
    ties = spark.createDataFrame([(2.5,), (-2.5,), (0.05,)], "x double")
    assert [r[0] for r in ties.select(round_half_up("x", 0)).collect()] == [3.0, -3.0, 0.0]
    means = spark.createDataFrame([(5, 2), (7, 2), (-5, 2), (1, 0)], "t long, n long")
    assert [r[0] for r in means.select(rounded_mean("t", "n")).collect()] == [3, 4, -3, None]
    even = spark.createDataFrame([(25, 2), (35, 2), (1, 3)], "t long, n long")
    assert [r[0] for r in even.select(ratio_half_even("t", "n", 0)).collect()] == [12.0, 18.0, 0.0]


def test_single_value_guard(spark):
    df = spark.createDataFrame(
        [(1, "A"), (1, "A"), (2, "A"), (2, "B"), (3, None), (3, "A"), (4, None)], "k int, v string")
    got = {r.k: r.v for r in df.groupBy("k").agg(single_value("v").alias("v")).collect()}
    assert got == {1: "A", 2: "*", 3: "*", 4: None}


def test_spread_only_widens_small_scans(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(10).coalesce(1)).rdd.getNumPartitions() == cores
    wide = spark.range(100).repartition(cores + 3)
    assert spread(wide).rdd.getNumPartitions() == cores + 3


def test_work_folder_is_under_the_session_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert configured.rstrip("/").split("/")[-1] in work_dir(spark)


def test_round_half_up_on_a_decimal_tie(spark):
    assert one(spark, [0.05, 0.15, -0.25], lambda c: round_half_up(c, 1), "double") == [0.1, 0.2, -0.3]


def test_fractions_truncate_toward_zero(spark):
    assert one(spark, ["0.99999999999", "-0.99999999999", "7.5", "99999999999999999999.0"], to_integer) == [0, 0, 7, None]


def test_code_before_a_final_line_break_stays(spark):
    assert one(spark, ["Name xx\n", "Name xx"], strip_trailing_code) == ["Name xx", "Name"]


def test_ratios_round_exactly_for_large_divisors(spark):
    from turnout.functions.measures import fill_rate_pct, ratio_half_even, rounded_mean

    row = spark.createDataFrame([(935499999999, 1000000000000, 4999999, 10000000)],
                                "a bigint, b bigint, c bigint, d bigint").select(
        fill_rate_pct("a", "b"), rounded_mean("c", "d"), ratio_half_even("c", "d", 0)).first()
    assert tuple(row) == (93.5, 0, 0.0)
