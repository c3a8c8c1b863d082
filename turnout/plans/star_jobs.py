"""Jobs over the loaded star (match_results and arenas) in a folder of Parquet tables.

Each job takes a session and the folder holding ``<table>.parquet`` files and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import analytics, changes, dashboard, effects, quality
from turnout.plans.versions import latest_versions
from turnout.schemas import ARENAS_CONTRACT, MATCH_RESULTS_CONTRACT
from turnout.sources.tables import read_table


def _star(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "match_results"), read_table(spark, data_dir, "arenas")


def venue_utilization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utilization per venue: matches, attendance, mean fill rate, sell-outs."""
    return analytics.venue_utilization(*_star(spark, data_dir))


def phase_trends_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, mean attendance and mean fill rate per tournament phase."""
    return analytics.phase_trends(*_star(spark, data_dir))


def team_draw_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appearances, mean attendance and mean fill rate per team."""
    return analytics.team_draw(*_star(spark, data_dir))


def attendance_anomalies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match's z-score against its venue's mean and sample deviation."""
    return analytics.attendance_anomalies(*_star(spark, data_dir))


def matches_enriched_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match-grain wide table with venue fields and row fill rate."""
    return analytics.matches_enriched(*_star(spark, data_dir))


def venue_fill_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load check: mean fill rate per venue name and city, best first."""
    return analytics.venue_fill_ranking(*_star(spark, data_dir))


def top_anomalies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five matches with the largest absolute z-score."""
    return analytics.top_anomalies(*_star(spark, data_dir), k=5)


def top_teams_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five teams with the highest mean attendance."""
    return analytics.top_teams(*_star(spark, data_dir), k=5)


def team_roles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match row unpivoted into a home row and an away row."""
    return analytics.stack_team_roles(read_table(spark, data_dir, "match_results"))


def venue_rate_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue id: the mean and sample deviation each anomaly is scored against."""
    return analytics.venue_rate_stats(*_star(spark, data_dir))


def sellout_flags_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match: exact fill rate and sell-out flag."""
    return analytics.sellout_flags(*_star(spark, data_dir))


def orphan_matches_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows whose venue key resolves to no venue."""
    return analytics.orphan_matches(*_star(spark, data_dir))


def dangling_arena_ids_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venue keys with no venue row, and how many match rows carry each."""
    return analytics.dangling_arena_ids(*_star(spark, data_dir))


def rounding_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phase: how far a mean of rounded row rates drifts from the exact mean."""
    return analytics.rounding_drift(*_star(spark, data_dir))


def capacity_conflicts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed capacities for venues whose matches all show one figure above capacity."""
    return quality.capacity_conflicts(*_star(spark, data_dir), min_matches=2)


def corrected_arenas_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The venue table with proposed capacity corrections applied and flagged."""
    return quality.apply_capacity_corrections(*_star(spark, data_dir), min_matches=2)


def duplicate_venue_names_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source venue names shared by several venue rows."""
    return quality.duplicate_venue_names(read_table(spark, data_dir, "arenas"))


def knockout_venue_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venue utilization over the knockout phases only (a dashboard cross-filter)."""
    return dashboard.cross_filter_venues(*_star(spark, data_dir))


def hot_venue_phase_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase trends over the busiest venue only (a dashboard cross-filter)."""
    return dashboard.cross_filter_phases(*_star(spark, data_dir), arena_ids=(7,))


def fixed_deviation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match's deviation from its venue's fixed mean fill rate."""
    return dashboard.fixed_deviation(*_star(spark, data_dir))


def deviation_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches ranked by absolute deviation from their venue's fixed mean."""
    return dashboard.deviation_ranking(*_star(spark, data_dir))


def granularity_guard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match id: venue name and attendance, or '*' when a match has several values."""
    return dashboard.granularity_guard(*_star(spark, data_dir))


def load_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null and length-limit violations of both star tables."""
    matches, arenas = _star(spark, data_dir)
    return quality.contract_violations(arenas, "arenas", ARENAS_CONTRACT).unionByName(
        quality.contract_violations(matches, "match_results", MATCH_RESULTS_CONTRACT))


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and non-null measure counts of the four input tables."""
    return quality.row_counts({
        "arenas": (read_table(spark, data_dir, "arenas"), "capacity"),
        "raw_fixtures": (read_table(spark, data_dir, "raw_fixtures"), "attendance"),
        "match_results": (read_table(spark, data_dir, "match_results"), "attendance"),
        "schedule_pages": (read_table(spark, data_dir, "schedule_pages"), "html"),
    })


def venue_month_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue and month: matches, attendance and mean fill rate over the latest
    version of each match."""
    matches, arenas = _star(spark, data_dir)
    return analytics.monthly_venue_trends(latest_versions(matches), arenas)


def venue_changes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and venue: what moved its figures since the extract of the month before."""
    matches, arenas = _star(spark, data_dir)
    loads = matches.where(F.col("loaded_at").isNotNull()).withColumn("month", changes.utc_month("loaded_at"))
    return changes.venue_changes(latest_versions(loads, "month"), arenas)


def team_home_away_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: fill rate at home against away, and the difference in points."""
    return analytics.home_away_split(*_star(spark, data_dir))


def venue_quartiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue: quartiles of the row fill rate."""
    return analytics.venue_rate_quartiles(*_star(spark, data_dir))


def attendance_drivers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What venue, phase and teams each add to a match's fill rate, over the latest versions."""
    matches, arenas = _star(spark, data_dir)
    return effects.attendance_drivers(latest_versions(matches), arenas)
