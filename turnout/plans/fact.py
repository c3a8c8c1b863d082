"""Blocking checks on the cleaned schedule and the gated build of the match fact.

All eight checks are evaluated in one aggregate over the looked-up rows;
only the eight counts and a few sample rows per failing check reach the
driver.  Nothing is written unless every check passes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.quality import QualityGateError
from turnout.schemas import FACT_COLUMNS
from turnout.sources.storage import write_csv

log = logging.getLogger(__name__)

CHECKS = (
    "row_count", "unmatched_venue", "parse_failure", "null_attendance",
    "nonpositive_attendance", "over_capacity", "unknown_phase", "duplicate_match_id",
)

def _ok():
    return F.col("parse_ok")


def row_conditions() -> dict:
    """Row-level conditions of the checks that look at single rows, in check order."""
    ok = _ok()
    return {
        "unmatched_venue": ~F.col("matched"),
        "parse_failure": ~ok,
        "null_attendance": ok & F.col("attendance").isNull(),
        "nonpositive_attendance": ok & (F.col("attendance") <= 0),
        "over_capacity": ok & (F.col("attendance") > F.col("capacity")),
        "unknown_phase": ok & (F.col("phase_order") == 0),
        # A match gets as many rows, all with its id, as venues hold its venue's name.
        "duplicate_match_id": ok & (F.col("name_holders") > 1),
    }


def gate_report(cleaned: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """One row per blocking check, in check order: violations and passed."""
    counts = cleaned.agg(
        F.count_if(_ok()).alias("_rows"),
        *[F.count_if(cond).alias(name) for name, cond in row_conditions().items()],
    )
    row_count = (
        F.lit(0) if expected_rows is None
        else F.when(F.col("_rows") != F.lit(expected_rows), F.lit(1)).otherwise(F.lit(0))
    ).cast("bigint")
    return counts.select(F.explode(F.array(
        F.struct(F.lit(1).alias("check_order"), F.lit("row_count").alias("check_name"),
                 row_count.alias("violations")),
        *[F.struct(F.lit(i + 2).alias("check_order"), F.lit(name).alias("check_name"),
                   F.col(name).cast("bigint").alias("violations"))
          for i, name in enumerate(row_conditions())],
    )).alias("c")).select("c.*").withColumn("passed", F.col("violations") == 0).orderBy("check_order")


def fact_rows(cleaned: DataFrame) -> DataFrame:
    """The nine-column match fact: parse_ok cleaned rows, projected."""
    return cleaned.where(_ok()).select(*FACT_COLUMNS)


@dataclass
class FactBuild:
    """Outcome of :func:`build_fact`: the fact rows, the check report and what was written."""

    rows: DataFrame
    report: list[dict]
    dropped_without_attendance: int
    written: dict[str, str] = field(default_factory=dict)

    @property
    def passed(self) -> bool:
        return all(r["passed"] for r in self.report)


def _samples(cleaned: DataFrame, name: str, n: int) -> list[dict]:
    condition = row_conditions().get(name)
    return [] if condition is None else [r.asDict() for r in cleaned.where(condition).limit(n).collect()]


def build_fact(cleaned: DataFrame, dropped_without_attendance: DataFrame, out_dir: str | None = None,
               expected_rows: int | None = None, raise_on_failure: bool = True,
               sample_rows: int = 5) -> FactBuild:
    """Gate the cleaned rows and, only if every check passes, write the fact.

    ``dropped_without_attendance`` holds the real (non-separator) rows that were
    dropped for having no attendance; their count is reported because a missing
    figure otherwise only shows up as a wrong row count.  On success the fact is
    written to ``out_dir`` as Parquet (``fact``) and as headered CSV
    (``fact_csv``).  On failure every failed check is logged with samples and,
    unless ``raise_on_failure`` is false, :class:`QualityGateError` is raised;
    nothing is written either way.
    """
    report = [r.asDict() for r in gate_report(cleaned, expected_rows).collect()]
    dropped = dropped_without_attendance.count()
    log.info("rows dropped for missing attendance: %d", dropped)
    result = FactBuild(rows=fact_rows(cleaned), report=report, dropped_without_attendance=dropped)
    failures = [r for r in report if not r["passed"]]
    if failures:
        for f in failures:
            f["samples"] = _samples(cleaned, f["check_name"], sample_rows)
            log.warning("check %s failed: %d rows, e.g. %s", f["check_name"], f["violations"],
                        f["samples"][:2])
        if raise_on_failure:
            raise QualityGateError(failures)
        return result
    if out_dir is not None:
        result.rows.write.mode("overwrite").parquet(f"{out_dir}/fact")
        write_csv(result.rows, f"{out_dir}/fact_csv")
        result.written = {"fact": f"{out_dir}/fact", "fact_csv": f"{out_dir}/fact_csv"}
    return result
