"""Jobs that need only extremes or delays of the event log: their plans and their independence of the session's zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retentia.functions.dates import elapsed_micros
from retentia.operators import ranking
from retentia.plans import features


@pytest.mark.parametrize("job", ["activity_span", "last_event_time", "churn_labels"])
def test_events_are_not_shuffled_by_event(spark, small, job):
    plan = getattr(features, job)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id" in plan and "hashpartitioning(event_id" not in plan


def test_delay_across_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_ntz'2024-03-10 01:50:00.5' a, timestamp_ntz'2024-03-10 03:10:00' b")
        assert row.select(elapsed_micros(F.col("a"), F.col("b"))).first()[0] == 4_799_500_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("ranges", [400, 600, 900])
def test_ranges_are_even(spark, ranges):
    df = spark.range(90_000).withColumn("x", F.col("id").cast("double"))
    ranged, column = ranking._range_column(df, "x", 90_000, 90_000 // ranges)
    assert ranged.groupBy(column).count().agg(F.max("count")).first()[0] <= 3 * 90_000 / ranges
