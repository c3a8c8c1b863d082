"""Changes of venue figures between monthly extracts, over a few made-up loads."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from turnout.operators.changes import utc_month, venue_changes

ARENAS = [(1, 100), (2, 0), (3, 50)]
# match, month of the load, arena, attendance
LOADS = [
    (10, "2024-01-01", 1, 50), (11, "2024-01-01", 1, None), (12, "2024-01-01", 9, 5),
    (10, "2024-02-01", 1, 50),  # loaded again, unchanged
    (11, "2024-03-01", 1, 100),  # attendance now known
    (10, "2024-04-01", 3, 40),  # moved, with another attendance
    (11, "2024-05-01", 2, 100), (12, "2024-05-01", None, 5),
]


@pytest.fixture(scope="module")
def changes(spark):
    monthly = spark.createDataFrame(LOADS, "match_id bigint, month string, arena_id bigint, attendance bigint")
    arenas = spark.createDataFrame(ARENAS, "arena_id bigint, capacity bigint")
    found = venue_changes(monthly.withColumn("month", F.to_date("month")), arenas).collect()
    return {(r.month.month, r.arena_id): tuple(r)[2:] for r in found}


def test_changes(changes):
    assert changes == {
        (1, 1): (2, 50, 0, 0, 0, 0, 2, 50, None, 50.0),
        (3, 1): (0, 0, 0, 0, 1, 100, 2, 150, 50.0, 75.0),
        (4, 1): (0, 0, 1, 50, 0, 0, 1, 100, 75.0, 100.0),
        (4, 3): (1, 40, 0, 0, 0, 0, 1, 40, None, 80.0),
        (5, 1): (0, 0, 1, 100, 0, 0, 0, 0, 100.0, None),
        (5, 2): (1, 100, 0, 0, 0, 0, 1, 100, None, None),
    }


def test_month_in_another_time_zone(spark):
    """The last hour of a UTC month belongs to it, also where the next month has begun."""
    at = datetime(2024, 1, 31, 23, 30, tzinfo=timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = spark.createDataFrame([(at,)], "at timestamp").select(utc_month("at").cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == "2024-01-01"
