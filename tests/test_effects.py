"""Joint effects of venue, phase and teams against a dense solution of the same equations."""

import os

import numpy as np
import pytest

from turnout.operators import effects
from turnout.operators.effects import main_effects
from turnout.sources.tables import read_table


def dense(rows):
    """(factor, level) -> (rows, base plus effect), from the full matrix.  ``rows`` holds
    (venue, phase, home, away, value)."""
    names = sorted({("venue", str(r[0])) for r in rows} | {("phase", r[1]) for r in rows}
                   | {("team", t) for r in rows for t in r[2:4]}, key=str)
    place = {n: i + 1 for i, n in enumerate(names)}
    x, seen = np.zeros((len(rows), len(names) + 1)), np.zeros(len(names) + 1, int)
    x[:, 0] = 1
    for k, r in enumerate(rows):
        own = [place["venue", str(r[0])], place["phase", r[1]], place["team", r[2]], place["team", r[3]]]
        np.add.at(x[k], own, 1)
        seen[list(set(own))] += 1
    penalty = np.eye(len(names) + 1)
    penalty[0, 0] = 0
    found = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([r[4] for r in rows], float))
    return {n: (seen[i], found[0] + found[i]) for n, i in place.items()}


FACTORS = {"venue": ["venue"], "phase": ["phase"], "team": ["home", "away"]}


def test_small_tables(spark):
    # Made-up rows: a team that meets itself, a null phase, and one row alone.
    rows = [(1, "a", "x", "x", 50.0), (1, None, "x", "y", 70.0), (2, "a", "z", "y", 10.0)]
    schema = "venue int, phase string, home string, away string, value double"
    for some in (rows, rows[:1]):
        got = {(r.factor, r.level): (r.rows, r.adjusted) for r in
               main_effects(spark.createDataFrame(some, schema), FACTORS, "value").collect()}
        want = dense(some)
        assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
        assert all(abs(got[k][1] - want[k][1]) < 1e-6 for k in want)
    assert main_effects(spark.createDataFrame([], schema), FACTORS, "value").collect() == []


def test_steps_read_no_more_rows_than_there_are_combinations(spark, monkeypatch):
    # Made-up rows: every one is a combination of its own.
    rows = [(k % 7, "ab"[k % 2], f"t{k % 11}", f"u{k % 13}", float(k % 17)) for k in range(1000)]
    product, read = effects._product, []
    monkeypatch.setattr(effects, "_product", lambda kept, *a: read.append(kept.count()) or product(kept, *a))
    schema = "venue int, phase string, home string, away string, value double"
    got = {(r.factor, r.level): r.adjusted for r in
           main_effects(spark.createDataFrame(rows, schema), FACTORS, "value").collect()}
    want = dense(rows)
    assert all(abs(got[k] - want[k][1]) < 1e-6 for k in want)
    assert read and max(read) <= len(rows)


def test_steps_start_no_more_tasks_than_there_are_cores(spark, monkeypatch):
    # Made-up rows, and many shuffle partitions.
    rows = [(k % 7, "ab"[k % 2], f"t{k % 11}", f"u{k % 13}", float(k % 17)) for k in range(1000)]
    product, tasks = effects._product, []
    monkeypatch.setattr(
        effects, "_product", lambda kept, *a: tasks.append(kept.rdd.getNumPartitions()) or product(kept, *a))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        schema = "venue int, phase string, home string, away string, value double"
        main_effects(spark.createDataFrame(rows, schema), FACTORS, "value").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tasks and max(tasks) <= spark.sparkContext.defaultParallelism
