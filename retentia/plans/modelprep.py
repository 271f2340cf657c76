"""Model-preparation jobs: encodings, holdout split, folds, metrics and the causal frame.

They run on the snapshot and the labelled training view with transparent
inputs (no fitted model), so every step of the churn and uplift pipelines can
be checked on its own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.operators import cleaning, encoding, facts, metrics, ranking, reports, snapshot
from retentia.operators.linear import normal_equations, solve_min_norm
from retentia.operators.uplift import pseudo_outcome
from retentia.plans.features import SNAPSHOT_DATE, read_inputs, build_snapshot
from retentia.plans.reports import snapshot_encoder
from retentia.sources.schemas import CATEGORICAL_FEATURES, UPLIFT_NUMERIC_FEATURES
from retentia.sources.workspace import materialize


def training_view(spark: SparkSession, root: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Snapshot at a date with the deduplicated observed label attached."""
    users, events, purchases, exposures, flags = read_inputs(
        spark, root, "users", "user_events", "purchases", "exposures", "churn_flags")
    snap = snapshot.customer_snapshot(users, events, purchases, exposures, as_of)
    return snapshot.features_training(snap, cleaning.dedup_labels(flags))


def categorical_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """One row per user and level of region, plan and acquisition channel."""
    (users,) = read_inputs(spark, root, "users")
    dim = materialize(facts.dim_users(users))
    levels = encoding.fit_levels(dim, CATEGORICAL_FEATURES)
    return encoding.one_hot_long(dim, encoding.FeatureEncoder(list(CATEGORICAL_FEATURES), [], levels))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """z-scores of the 13 numeric snapshot features, one row per user and feature."""
    snap = materialize(build_snapshot(spark, root))
    return encoding.zscores_long(snap, snapshot_encoder(snap))


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """The 12 numeric uplift covariates with NULL replaced by the column mean."""
    snap = materialize(build_snapshot(spark, root))
    return encoding.impute_mean_long(snap, UPLIFT_NUMERIC_FEATURES)


def treatment_outcome(training: DataFrame) -> DataFrame:
    """Labelled users with ``treatment`` (any campaign exposure) and ``retained`` (not churned)."""
    return training.where(F.col("is_churn").isNotNull()).withColumns({
        "treatment": (F.col("campaign_exposures") > 0).cast("int"),
        "retained": (F.lit(1) - F.col("is_churn")).cast("int"),
    })


def causal_frame(training: DataFrame, predictions: DataFrame | None = None) -> DataFrame:
    """The causal frame, with the published churn score attached when ``predictions`` is given."""
    frame = treatment_outcome(training)
    if predictions is not None:
        frame = frame.join(predictions.select("user_id", "churn_proba"), "user_id", "left")
    return frame


def treatment_outcome_frame(spark: SparkSession, root: str) -> DataFrame:
    """Per labelled user: exposed to any campaign, and retained."""
    return treatment_outcome(training_view(spark, root)).select("user_id", "treatment", "retained")


def cross_fit_folds(spark: SparkSession, root: str) -> DataFrame:
    """Two cross-fitting folds of labelled users, balanced within each treatment value."""
    frame = materialize(treatment_outcome(training_view(spark, root)).select("user_id", "treatment"))
    return ranking.assign_folds(frame, "treatment", "user_id", k=2, seed=42).select("user_id", "treatment", "fold")


def stratified_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split of labelled users keeping the churn class proportions."""
    labelled = materialize(training_view(spark, root).where(F.col("is_churn").isNotNull()).select("user_id", "is_churn"))
    return ranking.stratified_split(labelled, "is_churn", "user_id", 0.2, 42).select("user_id", "is_churn", "split")


def classifier_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of the inactivity score against the observed labels."""
    training = training_view(spark, root).where(F.col("is_churn").isNotNull())
    scored = training.withColumn("score", reports.inactivity_score(F.col("inactivity_days")))
    return metrics.binary_metrics(scored, "is_churn", "score", 0.5)


def mean_arm_nuisances(frame: DataFrame) -> DataFrame:
    """Constant nuisances: treated share ``p`` and mean outcome per arm ``g0``, ``g1``."""
    return frame.agg(
        F.avg("treatment").alias("p"),
        F.avg(F.when(F.col("treatment") == 0, F.col("retained"))).alias("g0"),
        F.avg(F.when(F.col("treatment") == 1, F.col("retained"))).alias("g1"),
    )


def pseudo_outcomes(frame: DataFrame) -> DataFrame:
    """Per user pseudo-outcome with constant nuisances; NULL when an arm is empty."""
    k = F.lit(1).alias("_k")
    nu = mean_arm_nuisances(frame).select("*", k)
    joined = frame.select("*", k).join(F.broadcast(nu), "_k")
    pseudo = F.when(F.col("g0").isNull() | F.col("g1").isNull(), F.lit(None).cast("double")).otherwise(
        pseudo_outcome(F.col("treatment"), F.col("retained"), F.col("g0"), F.col("g1"), F.col("p")))
    return joined.select("*", pseudo.cast("double").alias("pseudo")).drop("_k")


def dr_pseudo_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Doubly robust pseudo-outcome per labelled user with mean-per-arm nuisances."""
    frame = treatment_outcome(training_view(spark, root))
    return pseudo_outcomes(frame).select("user_id", "pseudo")


def cate_linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients of the pseudo-outcome on an intercept and the 12
    mean-imputed uplift covariates (minimum norm when not unique)."""
    training = materialize(training_view(spark, root))
    imputed, _ = encoding.impute_mean(training, UPLIFT_NUMERIC_FEATURES)
    frame = pseudo_outcomes(treatment_outcome(imputed)).where(F.col("pseudo").isNotNull())
    xtx, xty, _ = normal_equations(frame, UPLIFT_NUMERIC_FEATURES, "pseudo")
    beta = solve_min_norm(xtx, xty)
    terms = ["intercept", *UPLIFT_NUMERIC_FEATURES]
    return spark.createDataFrame([(t, float(b)) for t, b in zip(terms, np.asarray(beta), strict=True)],
                                 "term string, coefficient double")
