"""Data-quality operators.

Each check returns a DataFrame of violations that is empty on success.  Checks are written as aggregates or joins so
that they run distributed, and only counts or bounded samples reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.schemas import ColumnRule
from turnout.operators.joins import sized


class QualityGateError(RuntimeError):
    """Raised when one or more blocking checks fail; carries the failure report."""

    def __init__(self, failures: list[dict]):
        self.failures = failures
        lines = [f"{f['check_name']}: {f['violations']} violating rows" for f in failures]
        super().__init__("quality gate failed:\n" + "\n".join(lines))


def count_rows(df: DataFrame, measure: str | None = None) -> DataFrame:
    """One row: all rows, and rows whose ``measure`` is not null (all rows without a measure)."""
    non_null = F.count(measure) if measure else F.count(F.lit(1))
    return df.agg(F.count(F.lit(1)).alias("rows"), non_null.alias("non_null"))


def row_counts(tables: dict[str, tuple[DataFrame, str | None]]) -> DataFrame:
    """Per named table: row count and non-null count of its measure column."""
    parts = [
        count_rows(df, measure).select(F.lit(name).alias("table_name"), "rows", "non_null")
        for name, (df, measure) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def contract_violations(df: DataFrame, table_name: str, contract: Iterable[ColumnRule]) -> DataFrame:
    """Per (column, rule) with at least one breaking row: the number of breaking rows.

    All rules are evaluated in one aggregate over one scan.  Length counts Unicode
    characters; a null never breaks a length rule.
    """
    exprs = []
    for rule in contract:
        if rule.not_null:
            exprs.append((rule.column, "not_null", F.col(rule.column).isNull()))
        if rule.max_length is not None:
            exprs.append((rule.column, "max_length",
                          F.char_length(F.col(rule.column)) > F.lit(rule.max_length)))
    counts = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(exprs)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"c{i}").alias("rows"))
        for i, (col, rule, _) in enumerate(exprs)
    ])).alias("v")
    return (
        counts.select(stack)
        .select(F.lit(table_name).alias("table_name"), "v.column_name", "v.rule", "v.rows")
        .where(F.col("rows") > 0)
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], collect: str | None = None,
                   count_name: str = "copies", list_name: str | None = None) -> DataFrame:
    """Keys held by more than one row, with their row count and optionally the sorted
    distinct values of ``collect`` (nulls left out) among those rows."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    if collect:
        aggs.append(F.array_sort(F.collect_set(collect)).alias(list_name or collect + "s"))
    return df.groupBy(*keys).agg(*aggs).where(F.col(count_name) > 1)


def duplicate_venue_names(arenas: DataFrame) -> DataFrame:
    """Source venue names held by several venue rows, which multiply matches in the lookup."""
    return (
        arenas.groupBy("source_name")
        .agg(F.count(F.lit(1)).alias("arenas"), F.array_sort(F.collect_list("arena_id")).alias("arena_ids"))
        .where(F.col("arenas") > 1)
    )


def capacity_conflicts(matches: DataFrame, arenas: DataFrame, min_matches: int = 2) -> DataFrame:
    """Venues whose matches all show one identical attendance above the listed capacity.

    That shared figure is proposed as the real capacity.  Match rows are reduced
    to one row per venue before the join, so only per-venue totals meet the
    venue table.
    """
    per_venue = (
        matches.where(F.col("attendance").isNotNull())
        .groupBy("arena_id")
        .agg(F.count(F.lit(1)).alias("matches"), F.min("attendance").alias("_lo"),
             F.max("attendance").alias("_hi"))
    )
    dim = arenas.select("arena_id", F.col("capacity").alias("listed_capacity"))
    return (
        per_venue.join(sized(dim), "arena_id", "inner")
        .where((F.col("matches") >= min_matches) & F.col("listed_capacity").isNotNull()
               & (F.col("_lo") == F.col("_hi")) & (F.col("_lo") > F.col("listed_capacity")))
        .select("arena_id", "listed_capacity", F.col("_lo").alias("proposed_capacity"), "matches")
    )


def apply_capacity_corrections(matches: DataFrame, arenas: DataFrame,
                               min_matches: int = 2) -> DataFrame:
    """The venue table with proposed capacities applied and a ``corrected`` flag."""
    proposals = capacity_conflicts(matches, arenas, min_matches).select(
        "arena_id", "proposed_capacity")
    joined = arenas.join(sized(proposals, bound=arenas), "arena_id", "left")
    return joined.select(
        "arena_id", "source_name", "official_name", "city", "country",
        F.coalesce("proposed_capacity", "capacity").alias("capacity"),
        F.col("proposed_capacity").isNotNull().alias("corrected"),
    )


def export_lag(raw: DataFrame, min_lag_days: int = 60) -> DataFrame:
    """Per feed: rows with a valid match date, how many of them were exported at least
    ``min_lag_days`` after the match date (in the session time zone), and the largest lag.

    Late exports are the rows a daily load misses; the figure shows which feeds to
    re-read over a longer window.
    """
    from turnout.functions.text import parse_date

    dated = raw.select("feed_id", parse_date("date").alias("_d"),
                       F.to_date("exported_at").alias("_e")).where(F.col("_d").isNotNull())
    lag = F.datediff(F.col("_e"), F.col("_d"))
    return dated.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("dated_rows"),
        F.count_if(lag >= F.lit(min_lag_days)).alias("late_rows"),
        F.max(lag).alias("max_lag_days"),
    )
