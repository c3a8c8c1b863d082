"""Each single change to the small schedule trips the check made for it."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.fixture import ARENAS, LEVELS, arenas_df, raw_df
from turnout.operators import analytics, quality
from turnout.operators.quality import QualityGateError
from turnout.plans import schedule, schedule_jobs
from turnout.plans.fact import build_fact, fact_rows, gate_report
from turnout.plans.schedule import clean_schedule
from turnout.schemas import ARENAS_CONTRACT, MATCH_RESULTS_CONTRACT


def report(spark, changes=None, arenas=ARENAS, expected=8):
    cleaned = clean_schedule(raw_df(spark, changes), arenas_df(spark, arenas), LEVELS)
    return {r.check_name: r.violations for r in gate_report(cleaned, expected).collect()}


def failing(rep):
    return {k: v for k, v in rep.items() if v}


def test_blank_attendance_shows_only_as_row_count(spark):
    assert failing(report(spark, {9: {"attendance": None}})) == {"row_count": 1}


def test_unknown_venue(spark):
    rep = failing(report(spark, {9: {"venue": "Nowhere"}}))
    assert rep == {"unmatched_venue": 1}


def test_zero_attendance(spark):
    assert failing(report(spark, {9: {"attendance": "0.0"}})) == {"nonpositive_attendance": 1}


def test_over_capacity_and_proposed_capacity(spark):
    arenas = [a if a[0] != 3 else a[:5] + (450,) for a in ARENAS]
    assert failing(report(spark, arenas=arenas)) == {"over_capacity": 2}
    cleaned = clean_schedule(raw_df(spark), arenas_df(spark, arenas), LEVELS)
    fact = fact_rows(cleaned)
    proposals = [tuple(r) for r in quality.capacity_conflicts(fact, arenas_df(spark, arenas)).collect()]
    assert proposals == [(3, 450, 500, 2)]
    fixed = {r.arena_id: (r.capacity, r.corrected)
             for r in quality.apply_capacity_corrections(fact, arenas_df(spark, arenas)).collect()}
    assert fixed[3] == (500, True) and fixed[1] == (1000, False)


def test_unknown_phase_label(spark):
    assert failing(report(spark, {9: {"round": "Friendly"}})) == {"unknown_phase": 1}


def test_duplicate_venue_name_fans_out(spark):
    arenas = ARENAS + [(6, "West Field", "West Annex", "Dunmor", "Westland", 4000)]
    rep = failing(report(spark, arenas=arenas))
    assert rep == {"row_count": 1, "duplicate_match_id": 2}
    dups = [tuple(r) for r in quality.duplicate_venue_names(arenas_df(spark, arenas)).collect()]
    assert dups == [("West Field", 2, [4, 6])]


@pytest.fixture()
def sorted_frames(monkeypatch):
    """The frames that are numbered, and so sorted and stored, during a test."""
    frames = []
    numbering = schedule.assign_sequence
    monkeypatch.setattr(schedule, "assign_sequence", lambda df, *rest: frames.append(df) or numbering(df, *rest))
    return frames


def test_matches_at_shared_venue_names(spark, scratch, monkeypatch, sorted_frames):
    """A line that came twice is two matches; lines without a date or venue are none, or at no venue."""
    raw = raw_df(spark, {1: {"venue": "East Bowl"}, 3: {"date": None}, 4: {"venue": None}, 8: {"attendance": "many"}})
    monkeypatch.setattr(schedule_jobs, "_raw", lambda *_: raw.unionByName(raw.where("line_no = 9")))
    arenas_df(spark, ARENAS + [(8, "East Bowl", None, None, None, None), (7, "East Bowl", None, None, None, 10),
                               (6, "West Field", "West Annex", "Dunmor", "Westland", 4000),
                               (9, None, None, None, None, 1), (10, None, None, None, None, 1)]).write.parquet(
        os.path.join(scratch, "arenas.parquet"))
    found = schedule_jobs.duplicate_match_id_report(spark, scratch)
    assert sorted(map(tuple, found.collect())) == [
        (1, 3, [3, 7, 8]), (4, 3, [3, 7, 8]), (6, 2, [4, 6]), (7, 2, [4, 6])]
    # Only what orders the matches and finds their venues is sorted and stored.
    assert [set(f.columns) for f in sorted_frames] == [{*schedule.NUMBERED_BY, "venue"}]


def test_matches_without_spectators(spark, scratch, monkeypatch, sorted_frames):
    """Their ids are those among all matches; a match has a row for each venue of its venue's name."""
    raw = raw_df(spark, {0: {"attendance": "-3.0", "home": None}, 3: {"attendance": "0", "time": None, "venue": None},
                         5: {"attendance": "0.0", "date": "soon"}, 7: {"attendance": "n/a"}, 9: {"attendance": "0.0"}})
    monkeypatch.setattr(schedule_jobs, "_raw", lambda *_: raw.unionByName(raw.where("line_no = 3")))
    arenas = ARENAS + [(6, "West Field", None, None, None, None), (7, None, None, None, None, 1)]
    arenas_df(spark, arenas).write.parquet(os.path.join(scratch, "arenas.parquet"))
    found = schedule_jobs.nonpositive_attendance_rows(spark, scratch)
    first, second, last = dt.date(2030, 5, 1), dt.date(2030, 5, 2), dt.date(2030, 5, 9)
    assert sorted(map(tuple, found.collect())) == [
        (2, first, None, "Red Oak", "Süd-Halle", -3), (4, second, "Ash", "Çedar", None, 0),
        (5, second, "Ash", "Çedar", None, 0), (7, last, "Ash", "Birch", "West Field", 0),
        (7, last, "Ash", "Birch", "West Field", 0)]
    # The other matches are sorted and stored without their teams, venue and attendance.
    others = sorted_frames[0].where("NOT parse_ok OR feed_id = 1 AND line_no IN (1, 4, 8)")
    assert {(r.away_team, r.venue, r.attendance) for r in others.collect()} == {(None, None, None)}


def test_unparseable_attendance_and_date(spark):
    rep = failing(report(spark, {9: {"attendance": "many"}, 8: {"date": "soon"}}))
    assert rep == {"row_count": 1, "parse_failure": 2}


def test_dangling_venue_key_drops_from_views(spark):
    cleaned = clean_schedule(raw_df(spark), arenas_df(spark), LEVELS)
    fact = fact_rows(cleaned).withColumn(
        "arena_id", F.when(F.col("match_id") == 8, F.lit(99)).otherwise(F.col("arena_id"))
    ).withColumn("loaded_at", F.current_timestamp())
    arenas = arenas_df(spark)
    assert [tuple(r) for r in analytics.dangling_arena_ids(fact, arenas).collect()] == [(99, 1)]
    assert analytics.matches_enriched(fact, arenas).count() == 7


def test_contract_violations(spark):
    cleaned = clean_schedule(raw_df(spark, {9: {"score": "1234567890123456"}}), arenas_df(spark), LEVELS)
    fact = fact_rows(cleaned)
    rows = [tuple(r) for r in quality.contract_violations(fact, "match_results", MATCH_RESULTS_CONTRACT).collect()]
    assert rows == [("match_results", "score", "max_length", 1)]
    arenas = [a if a[0] != 2 else a[:3] + (None,) + a[4:] for a in ARENAS]
    rows = [tuple(r) for r in quality.contract_violations(arenas_df(spark, arenas), "arenas", ARENAS_CONTRACT).collect()]
    assert rows == [("arenas", "city", "not_null", 1)]


def test_failed_gate_writes_nothing(spark, scratch):
    raw = raw_df(spark, {9: {"venue": "Nowhere"}})
    cleaned = clean_schedule(raw, arenas_df(spark), LEVELS)
    out = os.path.join(scratch, "out")
    with pytest.raises(QualityGateError) as err:
        build_fact(cleaned, raw.limit(0), out_dir=out, expected_rows=8)
    assert not os.path.exists(out)
    assert err.value.failures[0]["check_name"] == "unmatched_venue"
    assert err.value.failures[0]["samples"]


def test_passing_gate_writes_fact(spark, scratch):
    raw = raw_df(spark)
    cleaned = clean_schedule(raw, arenas_df(spark), LEVELS)
    out = os.path.join(scratch, "out")
    result = build_fact(cleaned, raw.where("attendance is null and venue is not null"), out_dir=out,
                        expected_rows=8)
    assert result.passed and result.dropped_without_attendance == 1
    assert spark.read.parquet(f"{out}/fact").count() == 8


def test_published_fact_stays_after_a_failed_check(spark, scratch, monkeypatch):
    from turnout.plans import schedule_jobs

    def outcome(changes, expected=None):
        monkeypatch.setattr(schedule_jobs, "_raw", lambda *_: raw_df(spark, changes))
        monkeypatch.setattr(schedule_jobs.schedule, "PHASE_LEVELS", LEVELS)
        return tuple(schedule_jobs.gate_outcome(spark, scratch, expected).first())

    arenas_df(spark).write.parquet(os.path.join(scratch, "arenas.parquet"))
    known = {i: {"round": "Final"} for i in range(12)}
    bad = {**known, 9: {"round": "Final", "venue": "Nowhere", "attendance": "0.0"}}
    assert outcome(known) == (False, [], 8)
    assert outcome(bad, expected=7) == (
        True, ["row_count", "unmatched_venue", "nonpositive_attendance"], 0)
    assert spark.table("turnout.fact").count() == 8


def test_constant_attendance_is_at_its_mean(spark):
    import datetime as dt

    from turnout.operators.dashboard import deviation_ranking, fixed_deviation
    from turnout.schemas import MATCH_RESULTS_SCHEMA

    at = dt.datetime(2030, 5, 2)
    row = lambda i, n, arena: (i, at.date(), "Pool", 1, "A", "B", None, n, arena, at)
    # Invented matches: venue 1 (1000 places) always has 333, venue 2 (2000) varies.
    matches = spark.createDataFrame([row(i, 333, 1) for i in range(7)] + [
        row(10, 1000, 2), row(11, 1100, 2), row(12, 1500, 2), row(13, None, 2)], MATCH_RESULTS_SCHEMA)
    got = {r.match_id: (r.fill_rate_pct, r.venue_mean_pct, r.deviation_pts, r.direction)
           for r in fixed_deviation(matches, arenas_df(spark)).collect()}
    assert all(got[i] == (33.3, 33.3, 0.0, "at") for i in range(7))
    assert got[10] == (50.0, 60.0, -10.0, "below") and got[12] == (75.0, 60.0, 15.0, "above")
    assert got[13] == (None, 60.0, None, None)
    order = [r.match_id for r in deviation_ranking(matches, arenas_df(spark)).collect()]
    assert order == [12, 10, 11, *range(7), 13]
