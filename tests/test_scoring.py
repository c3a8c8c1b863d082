"""Scores at load time against recomputing every norm from all earlier loads."""

import os
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from turnout.operators import dashboard
from turnout.operators.analytics import team_draw
from turnout.sources.tables import read_table


def plain_scores(matches, arenas):
    """(match_id, loaded_at) -> arena, attendance, rate, norm size, norm mean, z."""
    capacity = {a.arena_id: a.capacity for a in arenas}
    rate = lambda m: m.attendance / capacity[m.arena_id] if m.attendance is not None and capacity.get(
        m.arena_id) else None
    loads = defaultdict(set)
    for m in matches:
        loads[m.loaded_at.date()].add(m)
    current, norms, out = {}, defaultdict(dict), {}
    for day in sorted(loads):
        for m in loads[day]:
            if m.arena_id in capacity:
                own, r = list(norms[m.arena_id].values()), rate(m)
                z = None
                if r is not None and len(set(own)) > 1:
                    z = (r - statistics.fmean(own)) / statistics.stdev(own)
                out[m.match_id, m.loaded_at] = (
                    m.arena_id, m.attendance, r and 100 * r, len(own), 100 * statistics.fmean(own) if own else None, z)
        for m in sorted(loads[day], key=lambda m: m.loaded_at):
            if m.match_id in current:
                norms[current[m.match_id].arena_id].pop(m.match_id, None)
            current[m.match_id] = m
            if rate(m) is not None:
                norms[m.arena_id][m.match_id] = rate(m)
    return out


def agrees(got, want):
    found = {(r.match_id, r.loaded_at): tuple(r[2:]) for r in got}
    assert len(found) == len(got) and found.keys() == want.keys()
    for key, own in found.items():
        for a, b in zip(own[:5], want[key][:5], strict=True):
            assert a == b or abs(a - b) < 1e-6, (key, own, want[key])
        z = want[key][5]
        assert (own[5] is None) == (z is None) and (z is None or abs(own[5] - z) < 0.0051), (key, own, z)


def test_totals_answer_every_choice(spark, data_root):
    star = [read_table(spark, os.path.join(data_root, "odd"), n) for n in ("match_results", "arenas")]
    totals = dashboard.cross_filter_totals(*star).cache()
    phases, venues = ["Final", "Semi-finals"], [7, 3, 12]
    by_phase = dashboard.answer_cross_filter(totals, "phase", arena_ids=venues)
    columns = ["phase", "phase_order", "matches", "avg_attendance", "avg_fill_rate_pct"]
    want = dashboard.cross_filter_phases(*star, arena_ids=venues)
    assert sorted(map(tuple, by_phase.select(columns).collect())) == sorted(map(tuple, want.select(columns).collect()))
    kept = star[0].where(F.col("phase").isin(phases))
    columns = ["arena_id", "matches", "total_attendance", "sellout_matches"]
    for chosen, rows in ((phases, kept), (None, star[0])):
        got = dashboard.answer_cross_filter(totals, "arena_id", phases=chosen).select(columns)
        joined = rows.join(star[1], "arena_id")
        per_venue = joined.groupBy("arena_id").agg(
            F.count(F.lit(1)), F.coalesce(F.sum("attendance"), F.lit(0)),
            F.count_if(F.col("attendance") * 1000 >= F.col("capacity") * 995))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, per_venue.collect()))
    teams = dashboard.answer_cross_filter(totals, "team").select("team", "matches", "avg_attendance", "avg_fill_rate_pct")
    assert sorted(map(str, teams.collect())) == sorted(
        str(r) for r in team_draw(*star).withColumnRenamed("matches_played", "matches").collect())
    totals.unpersist()
