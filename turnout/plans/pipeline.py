"""Saved pages to served extracts in one application.

pages -> schedule table rows -> cleaned, numbered, looked-up rows -> blocking
checks -> match fact (written as Parquet, which also cuts the lineage) ->
views registered by name -> five CSV extracts.

``strict`` decides what a failed check does.  Strict runs stop before writing
anything, as a release build should.  Otherwise the rows that cannot enter the
star (unmatched venue, unparseable date or attendance, missing or non-positive
attendance) and every row of a match id that occurs more than once are held
back in a quarantine folder beside the fact, and the run goes on with the rest.
Rows above capacity or with an unknown phase label are real matches: they are
reported by the checks and kept, with phase order 0 for an unknown label, as in
the loaded match table.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.quality import QualityGateError
from turnout.plans.collect import collect_schedule
from turnout.plans.fact import gate_report, row_conditions
from turnout.plans.schedule import clean_schedule
from turnout.plans.warehouse import export_extracts, publish_views
from turnout.schemas import FACT_COLUMNS

log = logging.getLogger(__name__)


# Row-level checks whose failing rows cannot be loaded into the star.
HOLD_BACK = ("unmatched_venue", "parse_failure", "null_attendance", "nonpositive_attendance",
             "duplicate_match_id")


def split_by_gate(cleaned: DataFrame, hold_back=HOLD_BACK) -> tuple[DataFrame, DataFrame]:
    """(rows passing the ``hold_back`` checks, the other rows)."""
    conditions = row_conditions()
    bad = reduce(lambda a, b: a | b, [F.coalesce(conditions[name], F.lit(False)) for name in hold_back])
    return cleaned.where(~bad), cleaned.where(bad)


def run_pipeline(pages: DataFrame, arenas: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Run pages -> star -> views -> extracts and return ``(extract_name, rows)``.

    Writes ``out_dir/fact`` (Parquet), ``out_dir/quarantine`` (Parquet, non-strict
    runs) and ``out_dir/extracts/<name>`` (CSV).  The four views stay registered
    by name in the session.
    """
    spark = pages.sparkSession
    # Parsing is the costly step and numbering reads its input twice (sampling the
    # ranges, then numbering), so the collected rows are kept until the cleaned rows
    # exist.
    raw = collect_schedule(pages).persist(StorageLevel.MEMORY_AND_DISK)
    cleaned = clean_schedule(raw, arenas).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = [r.asDict() for r in gate_report(cleaned).collect()]
        raw.unpersist()
        failures = [r for r in report if not r["passed"]]
        for f in failures:
            log.warning("check %s: %d rows", f["check_name"], f["violations"])
        if failures and strict:
            raise QualityGateError(failures)
        good, held = split_by_gate(cleaned)
        fact = good.select(*FACT_COLUMNS).withColumn("loaded_at", F.current_timestamp())
        fact.write.mode("overwrite").parquet(f"{out_dir}/fact")
        if not strict:
            held.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    finally:
        raw.unpersist()
        cleaned.unpersist()
    star = spark.read.parquet(f"{out_dir}/fact")
    publish_views(star, arenas)
    return export_extracts(star, arenas, f"{out_dir}/extracts")

