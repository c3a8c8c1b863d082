"""Schedule lines loaded as a stream against checking every line in plain Python."""

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest
from turnout.schemas import PHASE_LEVELS
from turnout.sources.tables import read_table
from turnout.streaming import schedule

SPACES = "\t\n\x0b\x0c\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))


def plain_lines(raw, arenas):
    """(feed_id, line_no) -> what the store holds of the line."""
    trim = lambda t: None if t is None else t.strip(SPACES)
    holders = {}
    for a in arenas:
        holders.setdefault(a["source_name"], []).append(a)
    out = {}
    for r in raw:
        texts = {c: trim(r[c]) for c in ("round", "date", "time", "home", "score", "away", "attendance", "venue")}
        if not any(texts.values()):
            continue
        count = texts["attendance"]
        attendance = int(count.split(".")[0]) if count and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", count) else None
        try:
            day = dt.datetime.strptime(texts["date"] or "", "%Y-%m-%d").date()
        except ValueError:
            day = None
        venue = r["venue"] and trim(re.sub(rf"[{SPACES}]*\(Neutral Site\)", "", r["venue"]))
        found = holders.get(venue, [])
        order = PHASE_LEVELS.index(texts["round"]) + 1 if texts["round"] in PHASE_LEVELS else 0
        capacity = found[0]["capacity"] if len(found) == 1 else None
        broken = [name for name, bad in (
            ("missing_attendance", not count), ("invalid_attendance", count and attendance is None),
            ("invalid_date", day is None), ("nonpositive_attendance", attendance is not None and attendance <= 0),
            ("unmatched_venue", not found), ("ambiguous_venue", len(found) > 1),
            ("over_capacity", None not in (attendance, capacity) and attendance > capacity),
            ("unknown_phase", order == 0)) if bad]
        home = r["home"] and trim(re.sub(rf"[{SPACES}]+[a-z]{{2,3}}\Z", "", r["home"]))
        away = r["away"] and trim(re.sub(rf"\A[a-z]{{2,3}}[{SPACES}]+", "", r["away"]))
        out[r["feed_id"], r["line_no"]] = (
            day, texts["round"] if order else None, order, home, away, r["score"], attendance,
            found[0]["arena_id"] if len(found) == 1 else None, not broken, broken)
    return out


def by_line(df):
    rows = df.collect()
    found = {(r[0], r[1]): tuple(r[2:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_restarts_give_the_same_tables(spark, data_root, scratch):
    """The lines come in several files, in another order, and again in a later file."""
    data_dir = os.path.join(data_root, "odd")
    raw = pq.read_table(f"{data_dir}/raw_fixtures.parquet")
    arenas = read_table(spark, data_dir, "arenas")
    source, root = f"{scratch}/lines", f"{scratch}/store"
    os.makedirs(source)
    for k, (start, length) in enumerate(((9000, 3000), (0, 5000), (5000, 4000), (2000, 12_000), (12_000, 10**6))):
        pq.write_table(raw.slice(start, length), f"{source}/{k}.parquet")
        stream = schedule.read_schedule_stream(spark, source, max_files_per_trigger=1)
        query = schedule.start_schedule_load(stream, arenas, root, f"{scratch}/checkpoint", available_now=k != 2)
        if k == 2:  # stopped at no point in particular, then started again
            query.processAllAvailable()
            query.stop()
        else:
            query.awaitTermination()
    want = plain_lines(raw.to_pylist(), arenas.toArrow().to_pylist())
    assert by_line(schedule.read_lines(spark, root)) == want
    assert schedule.read_fact(spark, root).count() == sum(line[-2] for line in want.values())
    held = schedule.read_quarantine(spark, root)
    assert held.count() == sum(not line[-2] for line in want.values())
    assert held.where("size(broken) = 0").count() == 0
