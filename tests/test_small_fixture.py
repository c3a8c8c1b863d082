"""The small invented schedule cleans to the expected fact and views."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.fixture import LEVELS, arenas_df, raw_df
from turnout.operators import analytics
from turnout.plans.fact import fact_rows, gate_report
from turnout.plans.schedule import clean_schedule


@pytest.fixture(scope="module")
def cleaned(spark):
    return clean_schedule(raw_df(spark), arenas_df(spark), LEVELS).cache()


@pytest.fixture(scope="module")
def star(spark, cleaned):
    fact = fact_rows(cleaned).withColumn("loaded_at", F.current_timestamp())
    return fact, arenas_df(spark)


def test_ids_teams_and_venues(cleaned):
    got = sorted((r.match_id, r.line_no, r.home_team, r.away_team, r.arena_id)
                 for r in cleaned.collect())
    assert got == [
        (1, 1, "Ash", "Birch", 1),
        (2, 0, "Çedar", "Red Oak", 2),
        (3, 3, "Ash", "Çedar", 3),
        (4, 4, "Birch", "Red Oak", 1),
        (5, 5, "Red Oak", "Ash", 3),
        (6, 8, "Ash", "Red Oak", 1),
        (7, 7, "Birch", "Çedar", 2),
        (8, 9, "Ash", "Birch", 4),
    ]


def test_phase_padding_and_score_pass_through(cleaned):
    by_id = {r.match_id: r for r in cleaned.collect()}
    assert (by_id[3].phase, by_id[3].phase_order) == ("Pool", 1)
    assert by_id[6].score == "(4) 1–1 (2)"
    assert by_id[5].score is None


def test_gate_passes_with_expected_count(cleaned):
    report = {r.check_name: r.violations for r in gate_report(cleaned, expected_rows=8).collect()}
    assert set(report.values()) == {0}


def test_venue_utilization(star):
    got = {tuple(r) for r in analytics.venue_utilization(*star).collect()}
    assert got == {
        ("East Arena", "Corve", 500, 2, 1000, 100.0, 2),
        ("North Arena", "Aldby", 1000, 3, 2890, 96.3, 1),
        ("Süd Arena", "Börg", 2000, 2, 3333, 83.3, 0),
        ("West Arena", "Dunmor", 4000, 1, 3000, 75.0, 0),
    }


def test_phase_trends_round_half_up(star):
    got = [tuple(r) for r in analytics.phase_trends(*star).collect()]
    assert got == [
        ("Pool", 1, 5, 964, 98.1),
        ("Knockout", 2, 2, 1201, 82.6),
        ("Decider", 3, 1, 3000, 75.0),
    ]


def test_team_draw_mean_of_ratios(star):
    got = [tuple(r) for r in analytics.team_draw(*star).collect()]
    assert got == [
        ("Red Oak", 4, 1057, 95.3),
        ("Ash", 5, 1179, 92.9),
        ("Çedar", 3, 1278, 88.9),
        ("Birch", 4, 1622, 87.2),
    ]
    top = [r.team for r in analytics.top_teams(*star, k=2).collect()]
    assert top == ["Birch", "Çedar"]


def test_anomalies_sample_deviation_and_order(star):
    rows = analytics.attendance_anomalies(*star).collect()
    assert [r.match_id for r in rows] == [6, 2, 7, 1, 4, 3, 5, 8]
    z = {r.match_id: r.z_score for r in rows}
    assert z == {1: 0.59, 2: 0.71, 3: None, 4: 0.57, 5: None, 6: -1.15, 7: -0.71, 8: None}
    pct = {r.match_id: (r.fill_rate_pct, r.venue_avg_pct) for r in rows}
    assert pct[1] == (99.5, 96.3) and pct[2] == (91.7, 83.3) and pct[8] == (75.0, 75.0)


def test_enriched_multiplies_before_dividing(star):
    rows = {r.match_id: r.fill_rate_pct for r in analytics.matches_enriched(*star).collect()}
    assert rows[2] == 91.7 and rows[1] == 99.5 and rows[4] == 99.4


def test_sellout_boundary(star):
    flags = {r.match_id: r.sellout for r in analytics.sellout_flags(*star).collect()}
    assert flags[1] == 1 and flags[4] == 0 and flags[3] == 1


def test_appearances_total_twice_the_matches(star):
    draw = analytics.team_draw(*star)
    assert draw.agg(F.sum("matches_played")).first()[0] == 2 * star[0].count()


def test_venue_totals_add_up(star):
    util = analytics.venue_utilization(*star)
    assert util.agg(F.sum("total_attendance")).first()[0] == star[0].agg(F.sum("attendance")).first()[0]
