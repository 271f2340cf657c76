"""Plan checks: filters reach the scan, no row-at-a-time Python UDF, windows split into ranges."""

from __future__ import annotations

from pyspark.sql import functions as F

from retentia.operators import ranking
from retentia.plans import features, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_pushes_filters_and_prunes_columns(spark, small):
    df = features.build_snapshot(spark, small)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "LessThan(order_time," in text and "LessThan(campaign_time," in text
    # an event's first arrival is chosen before its time is cut, or a later copy with an earlier time would count
    assert "IsNotNull(event_time)" in text and "LessThan(event_time," not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "channel" not in [ln for ln in text.splitlines() if "ReadSchema" in ln and "event_id" in ln][0]


def test_report_jobs_stay_in_the_jvm(spark, small):
    for df in [reports.funnel_report(spark, small), reports.overview_report(spark, small),
               features.churn_by_region_plan(spark, small)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_running_sums_window_is_partitioned_by_range(spark):
    df = spark.range(5000).select(F.col("id").cast("double").alias("v"), F.lit(1).cast("bigint").alias("n"))
    ranked, totals = ranking.running_sums(df, ["v"], ["n"], rows_per_range=500)
    windows = [ln for ln in _plan(ranked).splitlines() if "Window [" in ln]
    assert windows and all("_range" in ln for ln in windows)
    assert totals[()]["n"] == 5000
    assert ranked.agg(F.max("cum_n")).first()[0] == 5000
