"""Competition pages saved several times.  All pages, teams and figures are made up."""

import datetime as dt
import os
import random

import pytest

from turnout.plans import season_jobs, seasons
from turnout.plans.star_jobs import attendance_drivers_report
from turnout.sources.tables import read_table

HEADER = "<tr>" + "".join(f"<th>{h}</th>" for h in (
    "Round", "Date", "Time", "Home", "Score", "Away", "Attendance", "Venue")) + "</tr>"


def page(*rows):
    body = "".join(f"<tr>{''.join(f'<td>{c}</td>' for c in r)}</tr>" for r in rows)
    return f"<table><tr><th>Rk</th></tr><tr><td>1</td></tr></table><table>{HEADER}{body}</table>"


PLAYED = ("Final", "2030-05-02", "18:00", "<a>Ash</a> xx", "2–1", "yy Birch", "1,200", "Oak Park (Neutral Site)")
EARLIER = ("Cup", "2030-05-01", "", "Elm xx", "0–0", "yy Ash", "900", "Twin Field")
OPEN = ("Final", "2030-05-03", "18:00", "Elm xx", "", "yy Birch", "", "Oak Park")
NO_TABLE = "<p>Try again later</p>"
SAVES = [  # save_id, url, day of May, html
    (1, "cup", 2, page(PLAYED[:6] + ("1,100", PLAYED[7]), OPEN)), (2, "cup", 4, page(EARLIER, PLAYED, (), OPEN)),
    (3, "cup", 6, NO_TABLE), (4, "league", 5, page()), (5, "bowl", 5, NO_TABLE), (7, "open", 3, page(EARLIER)),
    (6, "open", 3, page(PLAYED))]
ARENAS = [(1, "Oak Park", None, None, None, 2000), (2, "Twin Field", None, None, None, 1000),
          (3, "Twin Field", None, None, None, None)]
FACT = [  # two venues are called Twin Field, so its matches have two rows
    (1, 2, 1, None, 0, "Elm", "Ash", "0–0", 900, 2), (1, 2, 1, None, 0, "Elm", "Ash", "0–0", 900, 3),
    (2, 7, 1, None, 0, "Elm", "Ash", "0–0", 900, 2), (2, 7, 1, None, 0, "Elm", "Ash", "0–0", 900, 3),
    (3, 2, 2, "Final", 5, "Ash", "Birch", "2–1", 1200, 1)]


def pages(spark, saves):
    rows = [(i, url, dt.datetime(2030, 5, day), html) for i, url, day, html in saves]
    return spark.createDataFrame(rows, "save_id bigint, url string, saved_at timestamp, html string")


@pytest.fixture()
def arenas(spark):
    return spark.createDataFrame(ARENAS, "arena_id bigint, source_name string, official_name string, "
                                 "city string, country string, capacity bigint")


def fact(df):
    return sorted((r[0], r[1], r[2].day, *r[3:]) for r in df.collect())


def test_newest_usable_save_counts_in_any_order(spark, scratch, arenas):
    random.seed(2)
    for run in range(3):
        root, saves = f"{scratch}/saves{run}", random.sample(SAVES, len(SAVES))
        for some in (saves[:run * 2], saves):  # at first only some of the saves exist
            got = seasons.refresh_fact(pages(spark, some), arenas, root, "season_test.matches", f"{scratch}/db")
        assert fact(got) == FACT
        assert seasons.read_saves(spark, root).where("line_no IS NULL OR line_no = 0").count() == len(SAVES)
    stale = seasons.without_table(seasons.read_saves(spark, root)).collect()
    assert sorted((r.url, r.save_id) for r in stale) == [("bowl", 5), ("cup", 3)]


def test_only_new_saves_are_parsed(spark, scratch):
    root = f"{scratch}/saves"
    seasons.parse_saves(pages(spark, SAVES[:2]), root)
    changed = [(1, "cup", 2, NO_TABLE), (2, "cup", 4, NO_TABLE), *SAVES[2:]]
    seasons.parse_saves(pages(spark, changed), root)
    lines = seasons.read_saves(spark, root)
    assert lines.where("save_id <= 2 AND usable").select("save_id").distinct().count() == 2
    assert lines.select("save_id").distinct().count() == len(SAVES)


def test_pages_to_save_again(spark, scratch):
    seasons.parse_saves(pages(spark, SAVES), f"{scratch}/saves")
    saves = seasons.read_saves(spark, f"{scratch}/saves")
    got = [(r.url, r.save_id, r.newest_usable, r.overdue_matches, r.first_overdue and r.first_overdue.day)
           for r in seasons.pages_to_save_again(saves).collect()]
    assert got == [("cup", 2, False, 1, 3), ("bowl", None, False, 0, None)]
    early = seasons.pages_to_save_again(saves, dt.date(2030, 5, 3)).collect()
    assert [(r.url, r.overdue_matches) for r in early] == [("bowl", 0), ("cup", 0)]


def test_forecasts_add_up_the_effects(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    levels = {(r.factor, r.level): r.adjusted_fill_pct for r in attendance_drivers_report(spark, data_dir).collect()}
    phases = [v for (factor, _), v in levels.items() if factor == "phase"]
    base = sum(phases) / len(phases)
    capacity = {a.arena_id: a.capacity for a in read_table(spark, data_dir, "arenas").collect()}
    got = season_jobs.expected_attendance(spark, data_dir).collect()
    for r in got:
        keys = (("venue", str(r.arena_id)), ("phase", r.phase), ("team", r.home_team), ("team", r.away_team))
        want = min(100, max(0, base + sum(levels.get(k, base) - base for k in keys)))
        assert abs(r.forecast_fill_pct - want) < 1e-6
        room = capacity.get(r.arena_id)
        assert (r.expected_attendance is None) == (not room)
        assert not room or abs(r.expected_attendance - want / 100 * room) < 1e-6 * room
    assert len(got) > 10
