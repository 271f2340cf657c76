"""Report jobs: risk buckets, KPI measures, dashboard pages and approximate counts.

These jobs score customers with transparent stand-in formulas (risk
``d / (d + 30)`` from inactivity days, uplift ``0.01 * discount_hits -
0.001 * v30``), so the report logic can be checked and refreshed without a
trained model; the model-driven versions reuse the same operators on model
output (see ``retentia.plans.models``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentia.functions.dates import midnight_lit
from retentia.operators import ranking, reports, snapshot
from retentia.operators.cleaning import distinct_users
from retentia.operators.encoding import (
    FeatureEncoder,
    feature_matrix,
    fit_encoder,
    mean_abs_by_position,
    top_k_by_magnitude,
)
from retentia.plans.features import SNAPSHOT_DATE, read_inputs, build_snapshot
from retentia.sources.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from retentia.sources.tables import read_source
from retentia.sources.workspace import materialize


def standin_scores(snapshot: DataFrame) -> DataFrame:
    """The snapshot with the stand-in ``churn_proba`` and ``uplift`` of every user."""
    return snapshot.withColumns({
        "churn_proba": reports.inactivity_score(F.col("inactivity_days")),
        "uplift": reports.engagement_uplift(F.col("discount_hits"), F.col("v30")),
    })


def scored_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in scores and risk buckets over the snapshot, materialised once."""
    scored = materialize(standin_scores(build_snapshot(spark, root)))
    return ranking.quantile_buckets(scored, "churn_proba", "risk_bucket")


def risk_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Population quintile buckets of the stand-in churn score."""
    return scored_snapshot(spark, root).select("user_id", "churn_proba", "risk_bucket")


def high_risk_users(spark: SparkSession, root: str) -> DataFrame:
    """Customers in the High or Very High risk bucket."""
    return reports.high_risk_users(risk_buckets(spark, root))


def kpi_measures(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard headline measures, with 0.10 as the selected what-if rate."""
    users, rates = read_source(spark, root, "users"), read_source(spark, root, "whatif_rates")
    return reports.kpi_measures(users, scored_snapshot(spark, root), rates, selected_rate=0.10)


def overview_report(spark: SparkSession, root: str) -> DataFrame:
    """Overview page by region and risk bucket, with subtotals and a grand total."""
    return reports.overview(scored_snapshot(spark, root))


def funnel_report(spark: SparkSession, root: str) -> DataFrame:
    """Funnel page: view, search, add to cart, checkout."""
    (events,) = read_inputs(spark, root, "user_events")
    return reports.funnel(events, SNAPSHOT_DATE)


def causal_impact_report(spark: SparkSession, root: str) -> DataFrame:
    """Causal impact page by plan, with the stand-in uplift."""
    frame = standin_scores(build_snapshot(spark, root)).withColumn(
        "treatment", (F.col("campaign_exposures") > 0).cast("int"))
    return reports.causal_impact(frame, "plan_at_signup")


def what_if_report(spark: SparkSession, root: str) -> DataFrame:
    """What-if page: expected saved customers per offered rate and region."""
    rates = read_source(spark, root, "whatif_rates")
    return reports.what_if(scored_snapshot(spark, root), rates, "region")


# ---------------------------------------------------------------- encoding stand-ins

def snapshot_encoder(snapshot: DataFrame) -> FeatureEncoder:
    """Levels and scaling fitted over every snapshot user."""
    return fit_encoder(snapshot, CATEGORICAL_FEATURES, NUMERIC_FEATURES)


def churn_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Encoded churn-model input per user with ordered feature names."""
    snap = materialize(build_snapshot(spark, root))
    return feature_matrix(snap, snapshot_encoder(snap))


def top_drivers_standin(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the three encoded features of largest magnitude (stand-in attributions)."""
    m = churn_feature_matrix(spark, root)
    return top_drivers(m, "features")


def top_drivers(m: DataFrame, values_col: str) -> DataFrame:
    tops = top_k_by_magnitude(F.col(values_col), F.col("names"), 3)
    return m.select("user_id", *[t.alias(f"top{i + 1}_feature") for i, t in enumerate(tops)])


def global_importance_standin(spark: SparkSession, root: str) -> DataFrame:
    """The 20 encoded features of largest mean magnitude (stand-in attributions)."""
    snap = materialize(build_snapshot(spark, root))
    enc = snapshot_encoder(snap)
    return global_importance(feature_matrix(snap, enc), enc.names, "features")


def global_importance(m: DataFrame, names: list[str], values_col: str, k: int = 20) -> DataFrame:
    """Top ``k`` features by mean absolute value, ties by name; one row per rank.

    The per-feature means are one small aggregate (one row per feature); the
    ranking runs over those rows only.
    """
    spark = m.sparkSession
    name_df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "pos int, feature string")
    means = mean_abs_by_position(m, values_col).join(F.broadcast(name_df), "pos")
    top = means.orderBy(F.col("abs_mean").desc(), F.col("feature")).limit(k)
    w = F.row_number().over(Window.orderBy(F.col("abs_mean").desc(), F.col("feature")))
    return top.select(w.cast("int").alias("rank"), "feature", "abs_mean")


def churn_explorer(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's segment, stand-in score, risk bucket and top three drivers."""
    snap = materialize(build_snapshot(spark, root))
    scored = ranking.quantile_buckets(standin_scores(snap), "churn_proba", "risk_bucket")
    drivers = top_drivers(feature_matrix(snap, snapshot_encoder(snap)), "features")
    return (
        snap.select("user_id", "region", "plan_at_signup", "acq_channel")
        .join(scored.select("user_id", "churn_proba", "risk_bucket"), "user_id", "left")
        .join(drivers, "user_id", "left")
    )


# ---------------------------------------------------------------- approximate counts

def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active users per calendar day over the whole history."""
    (events,) = read_inputs(spark, root, "user_events")
    ev = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    out = reports.approx_distinct_users(ev, F.to_date("event_time"), "day", lg_entries=14)
    return out.select("day", F.col("_n").alias("active_users"))


def approx_users_by_event_type(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per stored event type before the snapshot date."""
    (events,) = read_inputs(spark, root, "user_events")
    ev = events.where(F.col("user_id").isNotNull() & (F.col("event_time") < midnight_lit(SNAPSHOT_DATE)))
    out = reports.approx_distinct_users(ev, F.col("event_type"), "event_type", lg_entries=16)
    return out.select("event_type", F.col("_n").alias("users"))


def approx_order_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts."""
    (purchases,) = read_inputs(spark, root, "purchases")
    orders = purchases.dropDuplicates(["order_id"]).where(F.col("order_amount").isNotNull())
    qs = [0.5, 0.9, 0.99]
    row = orders.agg(F.percentile_approx("order_amount", qs, 100_000).alias("v"))
    return row.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("amount")))
                      .alias("z")).select(F.col("z.q").alias("q"), F.col("z.amount").alias("amount"))


def approx_risk_quintile_edges(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quintile edges of the stand-in churn score."""
    scores = standin_scores(build_snapshot(spark, root)).where(F.col("churn_proba").isNotNull())
    fr = [0.2, 0.4, 0.6, 0.8]
    row = scores.agg(F.percentile_approx("churn_proba", fr, 100_000).alias("v"))
    idx = F.array(*[F.lit(i + 1) for i in range(len(fr))])
    return row.select(F.explode(F.arrays_zip(idx.alias("edge_index"), F.col("v").alias("edge"))).alias("z")).select(
        F.col("z.edge_index").cast("int").alias("edge_index"), F.col("z.edge").alias("edge"))



def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly signup cohorts with the share of users still active 30, 60 and 90 days after signup."""
    users, events = read_inputs(spark, root, "users", "user_events")
    last = snapshot.event_summary(events, SNAPSHOT_DATE)
    return reports.retention_cohorts(distinct_users(users), last, SNAPSHOT_DATE)
