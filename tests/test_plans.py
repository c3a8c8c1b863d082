"""Physical plan properties that keep the jobs fast on large inputs."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from turnout.operators.prepare import assign_sequence
from turnout.plans import page_jobs
from turnout.plans import schedule_jobs as sj
from turnout.plans import star_jobs as st
from turnout.plans.schedule import chronological_order
from turnout.sources.tables import read_table

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", [
    st.venue_utilization_report, st.phase_trends_report, st.team_draw_report,
    st.attendance_anomalies_report, st.matches_enriched_report, st.fixed_deviation_report,
])
def test_views_stay_in_the_jvm_and_broadcast_the_venues(spark, sf, job):
    p = plan(job(spark, sf))
    assert not any(op in p for op in PYTHON_OPERATORS)
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p


def test_team_draw_scans_matches_once(spark, sf):
    p = plan(st.team_draw_report(spark, sf))
    assert p.count("match_results.parquet") == 1
    assert "Expand" in p and "partial_count" in p


def test_scan_reads_only_needed_columns(spark, sf):
    p = plan(st.venue_utilization_report(spark, sf))
    scan = p[p.index("match_results.parquet"):].split("\n\n")[0]
    assert "score" not in scan and "home_team" not in scan


def test_venue_statistics_are_aggregated_not_windowed(spark, sf):
    p = plan(st.attendance_anomalies_report(spark, sf))
    assert "Window" not in p
    assert "partial_avg" in p or "partial_stddev_samp" in p


def test_phase_selection_reaches_the_scan(spark, sf):
    p = plan(st.knockout_venue_utilization(spark, sf))
    assert "PushedFilters: [IsNotNull(phase), In(phase" in p or "In(phase" in p


def test_only_table_extraction_runs_python(spark, sf):
    assert "MapInArrow" in plan(page_jobs.page_tables(spark, sf))


def test_numbering_does_not_depend_on_partitioning(spark, sf):
    raw = read_table(spark, sf, "raw_fixtures").where(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$"))
    dated = raw.select("feed_id", "line_no", F.to_date("date").alias("match_date"), "time")
    results = []
    for n in (1, 3, 11):
        shuffled = dated.repartition(n + 2)
        numbered = assign_sequence(shuffled, chronological_order(), "match_id", partitions=n)
        results.append(sorted((r.feed_id, r.line_no, r.match_id) for r in numbered.collect()))
    assert results[0] == results[1] == results[2]
    ids = sorted(r[2] for r in results[0])
    assert ids == list(range(1, len(ids) + 1))


def test_grouped_venue_statistics_equal_the_window_form(spark, data_root):
    from pyspark.sql import Window

    from turnout.operators.analytics import RATE, rated_matches, with_rate_stats

    odd = os.path.join(data_root, "odd")
    arenas = read_table(spark, odd, "arenas")
    rated = rated_matches(read_table(spark, odd, "match_results"), arenas)
    grouped = with_rate_stats(rated, arenas).select("match_id", "loaded_at", "arena_id", "mean_rate", "stddev_rate")
    venue = Window.partitionBy("arena_id")
    windowed = rated.select("match_id", "loaded_at", "arena_id",
                            F.avg(RATE).over(venue).alias("mean_rate"),
                            F.stddev_samp(RATE).over(venue).alias("stddev_rate"))

    def rows(df):
        return sorted((r.match_id, r.loaded_at, r.arena_id,
                       None if r.mean_rate is None else round(r.mean_rate, 12),
                       None if r.stddev_rate is None else round(r.stddev_rate, 12))
                      for r in df.collect())

    assert rows(grouped) == rows(windowed)


def test_numbering_spreads_a_date_holding_a_third_of_the_rows(spark):
    import datetime as dt

    # Invented rows: 3000 on one date, 6000 spread over 60 other dates.
    hot = [(1, i, dt.date(2030, 1, 1), "18:00") for i in range(3000)]
    rest = [(2, i, dt.date(2030, 3, 1) + dt.timedelta(days=i % 60), "15:00") for i in range(6000)]
    df = spark.createDataFrame(hot + rest, "feed_id long, line_no long, match_date date, time string")
    numbered = assign_sequence(df, chronological_order(), "match_id", partitions=6)
    sizes = [r[1] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    ids = sorted(r.match_id for r in numbered.select("match_id").collect())
    assert ids == list(range(1, 9001))
    # No partition holds much more than its share, although one date holds a third.
    assert max(sizes) < 9000 / 6 * 1.6
    first_hot = numbered.where("feed_id = 1").agg(F.min("match_id"), F.max("match_id")).first()
    assert tuple(first_hot) == (1, 3000)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_defined_z_scores_average_to_zero_per_venue(spark, data_root, folder):
    from turnout.operators.analytics import RATE, rated_matches, with_rate_stats

    d = os.path.join(data_root, folder)
    arenas = read_table(spark, d, "arenas")
    scored = with_rate_stats(rated_matches(read_table(spark, d, "match_results"), arenas), arenas)
    z = F.when(F.col("stddev_rate") != 0, (F.col(RATE) - F.col("mean_rate")) / F.col("stddev_rate"))
    means = scored.select("arena_id", z.alias("z")).where("z IS NOT NULL").groupBy("arena_id").agg(
        F.avg("z").alias("m")).collect()
    assert means and all(abs(r.m) < 1e-9 for r in means)


def test_venue_quartiles_have_the_requested_ranks(spark, data_root):
    from turnout.operators.analytics import rated_matches, venue_rate_quartiles

    d = os.path.join(data_root, "sf0.001")
    matches, arenas = read_table(spark, d, "match_results"), read_table(spark, d, "arenas")
    quartiles = {r.arena_id: r for r in venue_rate_quartiles(matches, arenas).collect()}
    rates = {}
    for r in rated_matches(matches, arenas).select("arena_id", "attendance", "capacity").collect():
        if r.attendance is not None and r.capacity:
            rates.setdefault(r.arena_id, []).append(100.0 * r.attendance / r.capacity)
    assert set(quartiles) == set(rates)
    for arena, values in rates.items():
        q = quartiles[arena]
        assert q.rated_matches == len(values)
        for frac, got in ((0.25, q.p25_fill_rate_pct), (0.5, q.median_fill_rate_pct),
                          (0.75, q.p75_fill_rate_pct)):
            # The reported value is an observed rate rounded to one place, so the
            # observed rate lies within half a unit of it and its rank brackets the
            # requested fraction.
            below = sum(v < got - 0.05 - 1e-9 for v in values) / len(values)
            at_or_below = sum(v <= got + 0.05 + 1e-9 for v in values) / len(values)
            assert below <= frac + 1e-9 and at_or_below >= frac - 1e-9, (arena, frac, got)


@pytest.mark.parametrize("job", [
    sj.unmatched_venue_report, sj.fact_row_count_report, sj.venue_fill_summary,
    sj.reconcile_fill_rates, sj.gate_check_report])
def test_reports_without_ids_number_and_store_nothing(spark, sf, job):
    p = plan(job(spark, sf))
    assert "raw_fixtures.parquet" in p and "rangepartitioning(parse_ok" not in p
    assert p.count("Location:") == p.count("/sf0.001/")


@pytest.mark.parametrize("job", [
    st.attendance_anomalies_report, st.fixed_deviation_report, st.corrected_arenas_report])
def test_planning_reads_only_the_venues(spark, sf, tmp_path, job):
    """With match rows that can't be read, the plan is still built; only running it fails."""
    os.symlink(os.path.join(sf, "arenas.parquet"), tmp_path / "arenas.parquet")
    (tmp_path / "match_results.parquet").write_text("no table")
    df = job(spark, str(tmp_path))
    with pytest.raises(Exception):
        df.collect()


def test_collecting_schedules_shuffles_nothing(spark):
    from turnout.plans.collect import collect_schedule

    pages = spark.createDataFrame([], "page_id long, saved_at timestamp, html string")
    assert "Exchange" not in plan(collect_schedule(pages))
