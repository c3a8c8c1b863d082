"""Closest venue names against comparing all pairs."""

import os
import random

import pytest

from turnout.operators.spelling import closest_venues
from turnout.plans import schedule_jobs
from turnout.sources.tables import read_table

SPACES = " \t\n\x0b\x0c\r\x85\xa0 　"


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_closest(names, arenas, most=2):
    clean = lambda t: t.lower().replace(" (neutral site)", "").replace("(neutral site)", "").strip(SPACES)
    known = [(i, n, clean(n)) for i, n in arenas]
    out = {}
    for name in names:
        own = clean(name)
        near = [(plain_distance(own, k), i, n) for i, n, k in known if abs(len(k) - len(own)) <= most]
        near = [x for x in near if x[0] <= most]
        best = min(near, default=(None, None, None))
        out[name] = (best[1], best[2], best[0], sum(x[0] == best[0] for x in near))
    return out


def found(df):
    return {r.venue: (r.arena_id, r.source_name, r.distance, r.candidates) for r in df.collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_suggestions_for_stored_schedule(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    names = [r.venue for r in schedule_jobs.unmatched_venue_report(spark, data_dir).collect() if r.venue is not None]
    arenas = [(r.arena_id, r.source_name) for r in read_table(spark, data_dir, "arenas").collect()]
    got = found(schedule_jobs.venue_suggestions(spark, data_dir))
    assert got == plain_closest(names, arenas)
    assert any(v[2] for v in got.values())


def test_changed_names(spark):
    """Made-up names with up to three edits each, short, long, and around the length where the keys
    change."""
    random.seed(4)
    letters = "abé ß漢"
    known = ["", "a", "ab", "Ab (NEUTRAL SITE)", *("".join(random.choices(letters, k=n)) for n in
             (3, 5, 8, 13, 30, 117, 118, 119, 120, 121, 122, 123, 124, 125, 300) for _ in range(3))]
    names = set()
    for text in known * 4:
        text = list(text)
        for _ in range(random.randint(0, 3)):
            at = random.randint(0, len(text))
            text[at:at + random.randint(0, 1)] = random.choices(letters, k=random.randint(0, 1))
        names.add("".join(text))
    arenas = list(enumerate(known))
    got = closest_venues(spark.createDataFrame([(n,) for n in names], "venue string"),
                         spark.createDataFrame(arenas, "arena_id bigint, source_name string"))
    assert found(got) == plain_closest(names, arenas)
