"""Dashboard measures and report tables.

Measures are aggregate columns over one-row-per-user tables, so each report is
a single grouped aggregate (``rollup`` for subtotals).  Distinct-user counts
rely on that grain; distinct counts over raw events use sketches instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.functions.dates import DateLike, midnight_lit
from retentia.operators.facts import usable_events

HIGH_RISK = ["High", "Very High"]
FUNNEL_STAGES = ["view", "search", "add_to_cart", "checkout"]


def is_high_risk(bucket: Column) -> Column:
    """Bucket is exactly High or Very High."""
    return F.coalesce(bucket.isin(*HIGH_RISK), F.lit(False))


def inactivity_score(inactivity_days: Column) -> Column:
    """A transparent risk score: ``d / (d + 30)``, or 1.0 when there is no activity at all."""
    return F.coalesce(inactivity_days / (inactivity_days + F.lit(30)), F.lit(1.0)).cast("double")


def engagement_uplift(discount_hits: Column, v30: Column) -> Column:
    """A transparent uplift score: ``0.01 * discount_hits - 0.001 * v30``."""
    return (F.lit(0.01) * discount_hits - F.lit(0.001) * v30).cast("double")


def high_risk_users(predictions: DataFrame) -> DataFrame:
    return predictions.where(is_high_risk(F.col("risk_bucket"))).select("user_id", "churn_proba", "risk_bucket")


def expected_saves(high_risk: Column, selected_rates: DataFrame, selected: float | None) -> DataFrame:
    """Single-row frame with the what-if rate when exactly one rate is selected, else 0."""
    chosen = selected_rates
    if selected is not None:
        chosen = selected_rates.where(F.abs(F.col("rate") - F.lit(selected)) < 1e-12)
    return chosen.agg(F.when(F.count(F.lit(1)) == 1, F.max("rate")).otherwise(F.lit(0.0)).alias("pct"))


def kpi_measures(users: DataFrame, scored: DataFrame, rates: DataFrame, selected_rate: float | None = 0.10,
                 by: Sequence[str] = (), where: Column | None = None) -> DataFrame:
    """Customers, average risk, high-risk customers, 90-day revenue, expected saves, average uplift.

    ``scored`` has one row per user with ``churn_proba``, ``risk_bucket``,
    ``rev90`` and ``uplift``.  ``by`` and ``where`` play the part of dashboard
    filters: without them ``customers`` counts every distinct user in
    ``users``; with them it counts the distinct users of each filtered group.
    Single-row aggregates are combined on a constant key.
    """
    by = list(by)
    if where is not None:
        scored = scored.where(where)
    measures = [
        F.avg("churn_proba").alias("avg_churn_risk"),
        F.count_if(is_high_risk(F.col("risk_bucket"))).alias("high_risk_customers"),
        F.sum("rev90").alias("revenue_90d"),
        F.avg("uplift").alias("avg_uplift"),
    ]
    k = F.lit(1).alias("_k")
    pct = expected_saves(F.col("high_risk_customers"), rates, selected_rate).select("*", k)
    if by or where is not None:
        main = scored.groupBy(*by).agg(F.count_distinct("user_id").alias("customers"), *measures)
        joined = main.select("*", k).join(F.broadcast(pct), "_k")
    else:
        customers = users.agg(F.count_distinct("user_id").alias("customers"))
        main = scored.agg(*measures)
        joined = customers.select("*", k).join(main.select("*", k), "_k").join(pct, "_k")
    return joined.select(
        *by,
        F.col("customers").cast("bigint"),
        "avg_churn_risk",
        F.col("high_risk_customers").cast("bigint"),
        "revenue_90d",
        (F.col("high_risk_customers") * F.col("pct")).cast("double").alias("expected_saves"),
        "avg_uplift",
    )


def overview(scored: DataFrame) -> DataFrame:
    """Customers, average risk, high-risk customers and 90-day revenue by region and risk bucket,
    with region subtotals (level 1) and a grand total (level 2)."""
    g = scored.rollup("region", "risk_bucket").agg(
        F.grouping_id().alias("_gid"),
        F.count("user_id").alias("customers"),
        F.avg("churn_proba").alias("avg_churn_risk"),
        F.count_if(is_high_risk(F.col("risk_bucket"))).alias("high_risk_customers"),
        F.sum("rev90").alias("revenue_90d"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return g.select(level.alias("level"), "region", "risk_bucket", "customers", "avg_churn_risk",
                    F.col("high_risk_customers").cast("bigint"), "revenue_90d")


def funnel(events: DataFrame, as_of: DateLike, stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """Per stage: events, users, users reaching it and every earlier stage, and step conversion.

    Events are counted once per ``event_id`` before ``as_of``.  Each user is
    reduced to one row of per-stage counts (a partial aggregate, so a very
    active user is pre-aggregated in every task), then one global aggregate
    gives every measure.
    """
    ev = usable_events(events.where(F.col("event_time") < midnight_lit(as_of)), list(stages))
    per_user = ev.groupBy("user_id").agg(*[
        F.count_if(F.col("type_code") == i).alias(f"n{i}") for i in range(len(stages))
    ])
    aggs = []
    for i in range(len(stages)):
        reached = F.lit(True)
        for j in range(i + 1):
            reached = reached & (F.col(f"n{j}") > 0)
        aggs += [
            F.coalesce(F.sum(f"n{i}"), F.lit(0)).cast("bigint").alias(f"events{i}"),
            F.count_if(F.col(f"n{i}") > 0).alias(f"users{i}"),
            F.count_if(reached).alias(f"reached{i}"),
        ]
    totals = per_user.agg(*aggs)
    rows = []
    for i, s in enumerate(stages):
        conv = F.lit(None).cast("double") if i == 0 else F.try_divide(
            F.col(f"reached{i}").cast("double"),
            F.when(F.col(f"reached{i - 1}") > 0, F.col(f"reached{i - 1}").cast("double")))
        rows.append(F.struct(
            F.lit(i + 1).alias("stage_order"), F.lit(s).alias("stage"),
            F.col(f"events{i}").alias("events"), F.col(f"users{i}").cast("bigint").alias("users"),
            F.col(f"reached{i}").cast("bigint").alias("reached"), conv.cast("double").alias("conversion"),
        ))
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def causal_impact(frame: DataFrame, by: str = "plan_at_signup") -> DataFrame:
    """Users, treated share and mean uplift per value of ``by``; ``frame`` has one row per user
    with ``treatment`` and ``uplift``."""
    return frame.groupBy(by).agg(
        F.count("user_id").alias("users"),
        (F.count_if(F.col("treatment") == 1) / F.count("user_id")).alias("treated_share"),
        F.avg("uplift").alias("avg_uplift"),
    )


def what_if(scored: DataFrame, rates: DataFrame, by: str = "region") -> DataFrame:
    """Expected saved customers for each offered rate and each value of ``by``.

    The rate list is a small fixed dimension; it is gathered into one array
    and exploded next to each segment's count, so no join pairs rows.
    """
    per_segment = scored.groupBy(by).agg(F.count_if(is_high_risk(F.col("risk_bucket"))).alias("high_risk_customers"))
    rate_list = rates.agg(F.collect_set("rate").alias("rates"))
    k = F.lit(1).alias("_k")
    joined = per_segment.select("*", k).join(F.broadcast(rate_list.select("*", k)), "_k")
    return joined.select(F.explode("rates").alias("rate"), by, F.col("high_risk_customers").cast("bigint")).select(
        "rate", by, "high_risk_customers",
        (F.col("high_risk_customers") * F.col("rate")).cast("double").alias("expected_saves"),
    )


def approx_distinct_users(events: DataFrame, group: Column, name: str, lg_entries: int) -> DataFrame:
    """Distinct users per group from a theta sketch: exact below ``2**lg_entries`` users,
    then a relative standard error of about ``1 / sqrt(2**lg_entries)``."""
    return events.groupBy(group.alias(name)).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.col("user_id"), lg_entries)).cast("bigint").alias("_n")
    )


def retention_cohorts(users: DataFrame, last_events: DataFrame, as_of: DateLike,
                      horizons: Sequence[int] = (30, 60, 90)) -> DataFrame:
    """Weekly signup cohorts: users, and for each horizon N the share of users observable for N
    days (signed up at least N days before ``as_of``) who still had an event N or more days
    after signup.  ``last_events`` has one row per user with ``last_event_time`` before ``as_of``.
    """
    cutoff = midnight_lit(as_of)
    joined = users.where(F.col("signup_date").isNotNull()).select("user_id", "signup_date") \
        .join(last_events.select("user_id", "last_event_time"), "user_id", "left")
    aggs = [F.count(F.lit(1)).alias("users")]
    for n in horizons:
        mark = F.col("signup_date") + F.expr(f"INTERVAL {int(n)} DAYS")
        eligible = mark <= cutoff
        kept = eligible & F.coalesce(F.col("last_event_time") >= mark, F.lit(False))
        aggs.append(F.try_divide(F.count_if(kept).cast("double"),
                                 F.when(F.count_if(eligible) > 0, F.count_if(eligible).cast("double")))
                    .alias(f"retained_{n}"))
    return joined.groupBy(F.to_date(F.date_trunc("week", F.col("signup_date"))).alias("cohort_week")).agg(*aggs)
