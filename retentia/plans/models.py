"""Model jobs: churn training and publishing, nightly scoring, forecast model,
Shapley explanations and the doubly robust uplift estimate.

Each job reads the raw tables under ``root`` and keeps its outputs in the
workspace of that folder: the saved churn model, the published
``predictions``, ``churn_holdout_metrics``, ``shap_global``,
``shap_top_features`` and ``uplift_effects`` tables.  Fitted models and the
frames they are fitted on are written to the shared folder first, so a lost
executor only costs the recomputation of its partitions.

Every job fits 500 boosted trees of depth 5 and forests of 200 trees without a depth limit
unless it is given other ``ModelSettings``.  A saved model is a version of its
own, which becomes current only when it is complete.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.functions.dates import DateLike, as_date
from retentia.operators import boosting, cleaning, explain, labels, metrics, ranking, snapshot, uplift
from retentia.operators import reports as reports_ops
from retentia.operators.boosting import BoostedTrees, BoostingSettings
from retentia.operators.encoding import FeatureEncoder, top_k_by_magnitude
from retentia.plans import features, io
from retentia.plans.features import FORECAST_FEATURE_DATE, SNAPSHOT_DATE, read_inputs, build_snapshot
from retentia.plans.modelprep import training_view, treatment_outcome
from retentia.plans.reports import global_importance
from retentia.sources.releases import Release, Releases
from retentia.sources.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, UPLIFT_NUMERIC_FEATURES
from retentia.sources.tables import read_source
from retentia.sources.workspace import Workspace, folder_state, materialize


log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelSettings:
    churn_trees: int = 500
    churn_depth: int = 5
    churn_rate: float = 0.05
    forest_trees: int = 200
    seed: int = 42


DEFAULT_SETTINGS = ModelSettings()
HOLDOUT_FRACTION = 0.2


def fit_churn_model(train: DataFrame, label_col: str, settings: ModelSettings) -> BoostedTrees:
    """Boosted trees on the churn features of labelled users."""
    return boosting.fit(train, label_col, CATEGORICAL_FEATURES, NUMERIC_FEATURES, settings=BoostingSettings(
        trees=settings.churn_trees, depth=settings.churn_depth, rate=settings.churn_rate, seed=settings.seed))


def predict_churn(model: BoostedTrees, df: DataFrame, *keep: str) -> DataFrame:
    """Per user the model's churn probability, with the columns to keep."""
    return boosting.predict(model, df, ["user_id", *keep], "churn_proba")


def train_and_evaluate(labelled: DataFrame, label_col: str, settings: ModelSettings) -> tuple[BoostedTrees, DataFrame, DataFrame]:
    """Stratified 80/20 split, fit on the training part, holdout metrics.

    Returns the model, the split frame and the one-row metrics frame.
    """
    split = materialize(ranking.stratified_split(labelled, label_col, "user_id", HOLDOUT_FRACTION, settings.seed))
    model = fit_churn_model(split.where(F.col("split") == "train"), label_col, settings)
    holdout = predict_churn(model, split.where(F.col("split") == "test"), label_col)
    return model, split, metrics.binary_metrics(holdout, label_col, "churn_proba", 0.5)


def bucketed(scores: DataFrame) -> DataFrame:
    """Churn probabilities with their risk bucket among this run's scores."""
    return ranking.quantile_buckets(materialize(scores), "churn_proba", "risk_bucket").select("user_id", "churn_proba", "risk_bucket")


def churn_train_and_publish(spark: SparkSession, root: str, settings: ModelSettings = DEFAULT_SETTINGS,
                            as_of: DateLike = SNAPSHOT_DATE) -> DataFrame:
    """Train the churn classifier, store holdout metrics and the model, publish every user's score."""
    ws = Workspace.for_source(spark, root)
    training = materialize(training_view(spark, root, str(as_of)))
    labelled = training.where(F.col("is_churn").isNotNull())
    model, split, report = train_and_evaluate(labelled, "is_churn", settings)
    report = ws.publish(report, "clean", "churn_holdout_metrics")
    log.info("churn holdout quality: %s", report.first().asDict())
    folder = ws.new_model_version("churn")
    boosting.save(spark, model, folder)
    split.where(F.col("split") == "test").select("user_id").write.parquet(f"{folder}/holdout")
    ws.release_model(spark, "churn", folder)
    return ws.publish(bucketed(predict_churn(model, training)), "clean", "predictions")


def _ensure_churn_model(spark: SparkSession, root: str, settings: ModelSettings = DEFAULT_SETTINGS) -> Workspace:
    ws = Workspace.for_source(spark, root)
    if ws.current_model(spark, "churn") is None:
        churn_train_and_publish(spark, root, settings)
    return ws


def churn_holdout_evaluation(spark: SparkSession, root: str, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Quality of the saved churn model on the users its training left out (trained first if there is none).

    Those users are saved with the model, so later labels don't move anyone into the holdout.
    """
    ws = _ensure_churn_model(spark, root, settings)
    folder = ws.current_model(spark, "churn")
    labelled = training_view(spark, root).where(F.col("is_churn").isNotNull()).join(holdout_users(spark, folder), "user_id", "left_semi")
    holdout = predict_churn(boosting.load(spark, folder), labelled, "is_churn")
    return metrics.binary_metrics(materialize(holdout), "is_churn", "churn_proba", 0.5)


def holdout_users(spark: SparkSession, folder: str) -> DataFrame:
    """The users that the training of a saved model left out."""
    return spark.read.parquet(f"{folder}/holdout")


def saved_model(spark: SparkSession, root: str) -> BoostedTrees:
    """The current churn model; FileNotFoundError if none has been trained."""
    ws = Workspace.for_source(spark, root)
    folder = ws.current_model(spark, "churn")
    if folder is None:
        raise FileNotFoundError(f"no churn model in {ws.model('churn')}; run churn_train_and_publish first")
    return boosting.load(spark, folder)


def score_at(spark: SparkSession, root: str, run_date: DateLike, model: BoostedTrees) -> DataFrame:
    """Every user's churn probability and risk bucket from the snapshot at a date."""
    return bucketed(predict_churn(model, build_snapshot(spark, root, as_of=str(run_date))))


def nightly_scoring(spark: SparkSession, root: str, run_date: DateLike = SNAPSHOT_DATE) -> DataFrame:
    """Rebuild the snapshot for ``run_date``, score it with the saved model, replace predictions.

    Reads no labels and never trains: without a saved model it raises FileNotFoundError.
    """
    scores = score_at(spark, root, run_date, saved_model(spark, root))
    return Workspace.for_source(spark, root).publish(scores, "clean", "predictions")


def risk_bucket_moves(spark: SparkSession, root: str, run_date: DateLike = SNAPSHOT_DATE) -> DataFrame:
    """Customers whose risk bucket changed since the run of the day before, both scored by the saved model."""
    _ensure_churn_model(spark, root)
    model = saved_model(spark, root)
    before = score_at(spark, root, as_date(run_date) - timedelta(days=1), model).select(
        "user_id", F.col("churn_proba").alias("previous_proba"), F.col("risk_bucket").alias("previous_bucket"))
    return before.join(score_at(spark, root, run_date, model), "user_id").where("previous_bucket <> risk_bucket")


def churn_learning_curve(spark: SparkSession, root: str, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Log loss of the saved churn model after each of its trees, on training and holdout users, to choose their number."""
    ws = _ensure_churn_model(spark, root, settings)
    held_out = holdout_users(spark, ws.current_model(spark, "churn")).withColumn("part", F.lit("holdout"))
    labelled = training_view(spark, root).where(F.col("is_churn").isNotNull()).join(held_out, "user_id", "left").fillna("train", ["part"])
    losses = boosting.log_loss_by_round(saved_model(spark, root), labelled, "is_churn", "part")
    return losses.groupBy("round").agg(*[F.max(F.when(F.col("group") == part, F.col("log_loss"))).alias(f"{part}_log_loss")
                                         for part in ("train", "holdout")])


def forecast_frame(spark: SparkSession, root: str) -> DataFrame:
    users, events, purchases, exposures = read_inputs(spark, root, "users", "user_events", "purchases", "exposures")
    feats = snapshot.customer_snapshot(users, events, purchases, exposures, FORECAST_FEATURE_DATE)
    future = labels.churn_labels(users, events, SNAPSHOT_DATE).select(
        "user_id", F.col("is_churn").alias("future_churn"))
    return feats.join(future, "user_id", "left")


def churn_forecast_model(spark: SparkSession, root: str, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Leak-free churn forecast: features before 2024-05-15, rule label at 2024-06-29."""
    frame = materialize(forecast_frame(spark, root))
    model, _, report = train_and_evaluate(frame.where(F.col("future_churn").isNotNull()),
                                          "future_churn", settings)
    ws = Workspace.for_source(spark, root)
    ws.publish(report, "clean", "forecast_holdout_metrics")
    return predict_churn(model, frame)


# ---------------------------------------------------------------- explanations

def _attributions(spark: SparkSession, root: str, as_of: DateLike = SNAPSHOT_DATE) -> tuple[DataFrame, FeatureEncoder]:
    _ensure_churn_model(spark, root)
    model = saved_model(spark, root)
    rows = materialize(training_view(spark, root, str(as_of)), spark.sparkContext.defaultParallelism)
    return explain.shap_values(rows, model), model.encoder


def drivers(attributions: DataFrame, encoder: FeatureEncoder) -> tuple[DataFrame, DataFrame]:
    """The 20 features with the largest mean attribution, and each user's three strongest ones."""
    attributions = materialize(attributions)
    names = F.array(*[F.lit(n) for n in encoder.names])
    tops = top_k_by_magnitude(F.col("shap"), names, 3)
    return (global_importance(attributions, encoder.names, "shap").select("feature", F.col("abs_mean").alias("abs_mean_shap")),
            attributions.select("user_id", *[t.alias(f"top{i + 1}_feature") for i, t in enumerate(tops)]))


def shap_values(spark: SparkSession, root: str) -> DataFrame:
    """Per user and encoded feature, the Tree SHAP attribution of the churn log-odds."""
    attributions, encoder = _attributions(spark, root)
    names = F.array(*[F.lit(n) for n in encoder.names])
    return attributions.select(
        "user_id", F.explode(F.arrays_zip(names.alias("feature"), F.col("shap").alias("shap_value"))).alias("z"),
    ).select("user_id", "z.feature", "z.shap_value")


def shap_explain(spark: SparkSession, root: str, as_of: DateLike = SNAPSHOT_DATE) -> DataFrame:
    """Publish each user's three strongest attributions and the 20 strongest features overall."""
    ws = Workspace.for_source(spark, root)
    glob, top = drivers(*_attributions(spark, root, as_of))
    ws.publish(glob, "clean", "shap_global")
    top = ws.publish(top, "clean", "shap_top_features")
    ws.publish(_model_version(spark, ws), "clean", "shap_model")
    return top


def _model_version(spark: SparkSession, ws: Workspace) -> DataFrame:
    return spark.createDataFrame([(ws.current_model(spark, "churn"),)], "model string")


def _explained(spark: SparkSession, ws: Workspace) -> bool:
    """Whether the published drivers belong to the current model."""
    return ws.has_table(spark, "clean", "shap_model") and \
        ws.read(spark, "clean", "shap_model").first() == _model_version(spark, ws).first()


# ---------------------------------------------------------------- uplift

def _uplift(spark: SparkSession, root: str, settings: ModelSettings = DEFAULT_SETTINGS,
            as_of: DateLike = SNAPSHOT_DATE) -> uplift.UpliftResult:
    frame = materialize(treatment_outcome(training_view(spark, root, str(as_of))))
    return uplift.estimate_uplift(
        frame, CATEGORICAL_FEATURES, UPLIFT_NUMERIC_FEATURES, folds=2, seed=settings.seed,
        trees=settings.forest_trees)


def propensity_scores(spark: SparkSession, root: str, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Out-of-fold probability of campaign exposure per labelled user."""
    return _uplift(spark, root, settings).effects.select("user_id", "propensity")


def outcome_predictions(spark: SparkSession, root: str, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Out-of-fold predicted retention under no exposure (g0) and exposure (g1)."""
    return _uplift(spark, root, settings).effects.select("user_id", "g0", "g1")


def uplift_estimate(spark: SparkSession, root: str, as_of: DateLike = SNAPSHOT_DATE,
                    settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each labelled user's uplift on retention with a quintile bucket; replaces ``uplift_effects``."""
    ws = Workspace.for_source(spark, root)
    result = _uplift(spark, root, settings, as_of)
    ws.publish(
        spark.createDataFrame([("clipped_propensities", float(result.clipped))], "measure string, value double"),
        "clean", "uplift_diagnostics")
    return ws.publish(bucketed_uplift(result), "clean", "uplift_effects")


def bucketed_uplift(result: uplift.UpliftResult) -> DataFrame:
    effects = materialize(result.effects.select("user_id", "uplift"))
    return ranking.quantile_buckets(effects, "uplift", "uplift_bucket").select("user_id", "uplift", "uplift_bucket")


def release_run(spark: SparkSession, root: str, releases: Releases, run_date: DateLike,
                settings: ModelSettings = DEFAULT_SETTINGS) -> Release:
    """Make snapshot, scores, drivers and uplift for a date with the saved churn model, and release them together."""
    model = saved_model(spark, root)
    training = materialize(training_view(spark, root, str(run_date)), spark.sparkContext.defaultParallelism)
    overall, top = drivers(explain.shap_values(training, model), model.encoder)
    result = uplift.estimate_uplift(treatment_outcome(training), CATEGORICAL_FEATURES, UPLIFT_NUMERIC_FEATURES,
                                    seed=settings.seed, trees=settings.forest_trees)
    return releases.publish({
        "customer_snapshot": training.drop("is_churn"), "predictions": bucketed(predict_churn(model, training)),
        "shap_global": overall, "shap_top_features": top, "uplift_effects": bucketed_uplift(result)}, str(run_date))


def results_release(spark: SparkSession, root: str, run_date: DateLike = SNAPSHOT_DATE, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Release the results of the day before and then of ``run_date``; returns what a reader gets afterwards."""
    _ensure_churn_model(spark, root, settings)
    releases = Releases(spark, f"{Workspace.for_source(spark, root).root}/releases")
    for date in (as_date(run_date) - timedelta(days=1), as_date(run_date)):
        release_run(spark, root, releases, date, settings)
        releases.remove_unused()
    with releases.latest() as release:
        rows = [(name, as_date(release.run_date), release.read(spark, name).count()) for name in release.tables]
    return spark.createDataFrame(rows, "table_name string, run_date date, row_count long")


def daily_refresh(spark: SparkSession, root: str, run_date: DateLike = SNAPSHOT_DATE,
                  settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One entry point for a run date: raw load, clean layer, training (first run) or scoring,
    explanations, uplift and every report table; returns a row count per published table.

    Each finished step leaves a marker for the run date and the state of the
    landed files in the workspace, so a run restarted after a stop resumes with
    the first unfinished step, and changed files are worked on anew.  Every step replaces its own tables, so
    repeating a step is harmless.
    """
    ws = Workspace.for_source(spark, root)
    markers = f"{ws.root}/runs/daily-{run_date}-{folder_state(spark, root)}"

    def step(name: str, work) -> None:
        marker = f"{markers}/{name}.done"
        if ws.exists(spark, marker):
            return
        work()
        spark.createDataFrame([(name,)], "step string").coalesce(1).write.mode("overwrite").text(marker)

    step("raw_load", lambda: io.load_raw(spark, root, ws))
    step("features", lambda: features.feature_refresh(spark, root, str(run_date)))
    if ws.current_model(spark, "churn"):
        step("scoring", lambda: nightly_scoring(spark, root, run_date))
    else:
        step("scoring", lambda: churn_train_and_publish(spark, root, settings, run_date))
    step("explain", lambda: shap_explain(spark, root, run_date))
    step("uplift", lambda: uplift_estimate(spark, root, run_date, settings))
    step("reports", lambda: publish_reports(spark, root, ws, run_date))
    tables = [("clean", "customer_snapshot"), ("clean", "predictions"), ("clean", "shap_global"),
              ("clean", "shap_top_features"), ("clean", "uplift_effects"), ("reports", "kpi_measures"),
              ("reports", "overview"), ("reports", "funnel"), ("reports", "what_if"),
              ("reports", "causal_impact"), ("reports", "churn_explorer")]
    counts = [ws.read(spark, layer, name).agg(F.lit(f"{layer}.{name}").alias("table_name"),
                                              F.count(F.lit(1)).alias("row_count")) for layer, name in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_reports(spark: SparkSession, root: str, ws: Workspace, run_date: DateLike) -> None:
    """Refresh the report tables from the published snapshot, scores, drivers and uplift."""
    predictions = ws.read(spark, "clean", "predictions")
    snap = ws.read(spark, "clean", "customer_snapshot")
    scored = snap.join(predictions, "user_id", "left").join(
        ws.read(spark, "clean", "uplift_effects").select("user_id", "uplift"), "user_id", "left")
    users = ws.read(spark, "raw", "users")
    rates = read_source(spark, root, "whatif_rates")
    ws.publish(reports_ops.kpi_measures(users, scored, rates, 0.10), "reports", "kpi_measures")
    ws.publish(reports_ops.overview(scored), "reports", "overview")
    ws.publish(reports_ops.funnel(ws.read(spark, "raw", "user_events"), run_date), "reports", "funnel")
    ws.publish(reports_ops.what_if(scored, rates, "region"), "reports", "what_if")
    frame = scored.withColumn("treatment", (F.col("campaign_exposures") > 0).cast("int"))
    ws.publish(reports_ops.causal_impact(frame.where(F.col("uplift").isNotNull()), "plan_at_signup"),
               "reports", "causal_impact")
    tops = ws.read(spark, "clean", "shap_top_features")
    ws.publish(snap.select("user_id", "region", "plan_at_signup", "acq_channel")
               .join(predictions, "user_id", "left").join(tops, "user_id", "left"), "reports", "churn_explorer")


def risk_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Model monitoring: per risk bucket of the published churn scores, its users, and over those
    that the model's training left out their number, mean predicted probability and observed churn rate."""
    ws = _ensure_churn_model(spark, root)
    predictions = ws.read(spark, "clean", "predictions")
    (flags,) = read_inputs(spark, root, "churn_flags")
    held_out = cleaning.dedup_labels(flags).where(F.col("is_churn").isNotNull()).join(
        holdout_users(spark, ws.current_model(spark, "churn")), "user_id", "left_semi")
    joined = predictions.join(held_out.select("user_id", "is_churn"), "user_id", "left")
    return joined.groupBy("risk_bucket").agg(
        F.count("user_id").alias("users"),
        F.count("is_churn").alias("holdout_users"),
        F.avg(F.when(F.col("is_churn").isNotNull(), F.col("churn_proba"))).alias("mean_churn_proba"),
        F.avg("is_churn").cast("double").alias("observed_churn_rate"),
    )


def churn_reason_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Per region: how often each encoded feature is the strongest driver of a high-risk
    customer's churn score, as a share of the region's high-risk customers."""
    ws = _ensure_churn_model(spark, root)
    if not _explained(spark, ws):
        shap_explain(spark, root)
    high = ws.read(spark, "clean", "predictions").where(reports_ops.is_high_risk(F.col("risk_bucket")))
    regions = features.dim_users(spark, root).select("user_id", "region")
    tops = ws.read(spark, "clean", "shap_top_features").select("user_id", "top1_feature")
    joined = high.select("user_id").join(regions, "user_id", "left").join(tops, "user_id", "left")
    counts = joined.groupBy("region", "top1_feature").agg(F.count(F.lit(1)).alias("users"))
    totals = joined.groupBy("region").agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(totals, counts["region"].eqNullSafe(totals["region"]), "inner").select(
        counts["region"], "top1_feature", "users", (F.col("users") / F.col("_total")).alias("share"))
