"""Feature jobs: the clean layer, point-in-time snapshots and churn labels.

Each job takes a SparkSession and the folder holding the raw tables, reads
only the tables it needs and returns a DataFrame.  Jobs that publish write
into the workspace of that folder (see ``retentia.sources.workspace``).
The SQL constants state, in DuckDB SQL over the raw tables registered under
their names, what the matching job returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.functions.dates import date_lit, elapsed_micros
from retentia.operators import cleaning, facts, labels, snapshot
from retentia.sources.tables import read_source, register_views
from retentia.sources.workspace import Workspace

# Snapshot date of the published clean layer and of the dashboard reports.
SNAPSHOT_DATE = "2024-06-29"
# Feature date of the leak-free forecast: labels come from SNAPSHOT_DATE.
FORECAST_FEATURE_DATE = "2024-05-15"
# Month starts of the snapshot backfill, plus the snapshot date.
BACKFILL_DATES = ["2024-02-01", "2024-03-01", "2024-04-01", "2024-05-01", "2024-06-01", "2024-06-29"]


def read_inputs(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """The named raw tables under ``root``, each conformed to its declared schema."""
    return [read_source(spark, root, n) for n in names]


# ---------------------------------------------------------------- clean layer

def dim_users(spark: SparkSession, root: str) -> DataFrame:
    """User dimension: one row per user, signup as a date."""
    (users,) = read_inputs(spark, root, "users")
    return facts.dim_users(users)


def fact_user_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily activity fact over the whole event history."""
    (events,) = read_inputs(spark, root, "user_events")
    return facts.fact_user_day(events)


def fact_orders_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily order fact over the whole purchase history."""
    (purchases,) = read_inputs(spark, root, "purchases")
    return facts.fact_orders_day(purchases)


def event_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Events with redeliveries and replays removed, keeping the first arrival."""
    (events,) = read_inputs(spark, root, "user_events")
    return cleaning.dedup_events(events)


def purchase_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Orders with repeated rows removed: one row per order id."""
    (purchases,) = read_inputs(spark, root, "purchases")
    return cleaning.dedup_purchases(purchases)


def event_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write valid and quarantined events apart in one pass; return the quarantine with reasons.

    The tagged events are written once, partitioned by ``status``, so valid
    rows (``status=valid``) and quarantined rows with their reason
    (``status=quarantined``) sit in separate folders.
    """
    users, events = read_inputs(spark, root, "users", "user_events")
    tagged = cleaning.quarantine_events(cleaning.dedup_events(events), users)
    status = F.when(F.col("reason").isNull(), "valid").otherwise("quarantined")
    ws = Workspace.for_source(spark, root)
    stored = ws.publish(tagged.withColumn("status", status), "clean", "events_checked", partition_by=("status",))
    return stored.where(F.col("status") == "quarantined").select("event_id", "reason")


def valid_events(spark: SparkSession, root: str) -> DataFrame:
    """Events that passed validation, as written by ``event_quarantine``."""
    stored = Workspace.for_source(spark, root).read(spark, "clean", "events_checked")
    return stored.where(F.col("status") == "valid").drop("status", "reason")


def orphan_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and user ids of each activity table that refer to no known user."""
    users, events, purchases, exposures, flags = read_inputs(
        spark, root, "users", "user_events", "purchases", "exposures", "churn_flags")
    parts = [
        cleaning.orphan_counts(users, df, name)
        for name, df in [("user_events", events), ("purchases", purchases),
                         ("exposures", exposures), ("churn_flags", flags)]
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- snapshot parts

def trailing_activity_30d(spark: SparkSession, root: str) -> DataFrame:
    """Per user with a day before the snapshot date: 30-day activity totals."""
    (events,) = read_inputs(spark, root, "user_events")
    summary = snapshot.event_summary(events, SNAPSHOT_DATE)
    return summary.select("user_id", *snapshot.TRAILING_COLUMNS, "eng30")


def revenue_recency_90d(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer before the snapshot date: 90-day revenue and last order day."""
    (purchases,) = read_inputs(spark, root, "purchases")
    return snapshot.order_summary(purchases, SNAPSHOT_DATE).select("user_id", "rev90", "last_order_day")


def activity_span(spark: SparkSession, root: str) -> DataFrame:
    """Per user: first and last calendar day with an event before the snapshot date."""
    (events,) = read_inputs(spark, root, "user_events")
    return snapshot.activity_span(events, SNAPSHOT_DATE)


def campaign_exposure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per user: campaign exposures before the snapshot date and discount promotions among them."""
    (exposures,) = read_inputs(spark, root, "exposures")
    return snapshot.campaign_summary(exposures, SNAPSHOT_DATE).select(
        "user_id", "campaign_exposures", "discount_hits")


def last_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Every user with the exact time of their latest event before the snapshot date."""
    users, events = read_inputs(spark, root, "users", "user_events")
    return labels.last_event_time(users, events, SNAPSHOT_DATE)


def churn_labels(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based churn label of every user at the snapshot date."""
    users, events = read_inputs(spark, root, "users", "user_events")
    return labels.churn_labels(users, events, SNAPSHOT_DATE)


# ---------------------------------------------------------------- snapshots

def build_snapshot(spark: SparkSession, root: str, as_of: str = SNAPSHOT_DATE, bounded: bool = True) -> DataFrame:
    users, events, purchases, exposures = read_inputs(spark, root, "users", "user_events", "purchases", "exposures")
    return snapshot.customer_snapshot(users, events, purchases, exposures, as_of, bounded)


def customer_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The customer snapshot at the snapshot date, written as a stored table."""
    ws = Workspace.for_source(spark, root)
    return ws.publish(build_snapshot(spark, root), "clean", "customer_snapshot")


def customer_snapshot_open_window(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot with open-ended windows: rows on or after the snapshot date count too."""
    return build_snapshot(spark, root, bounded=False)


def snapshot_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time snapshots at each month start, computed in one pass."""
    users, events, purchases, exposures = read_inputs(spark, root, "users", "user_events", "purchases", "exposures")
    return snapshot.customer_snapshots(users, events, purchases, exposures, BACKFILL_DATES)


def snapshot_partition_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the snapshot into a table partitioned by date, replacing only that date's partition."""
    ws = Workspace.for_source(spark, root)
    path = ws.table("clean", "customer_snapshot_by_date")
    rows = build_snapshot(spark, root).withColumn("as_of", date_lit(SNAPSHOT_DATE))
    write_date_partition(rows, path)
    stored = spark.read.parquet(path).where(F.col("as_of") == date_lit(SNAPSHOT_DATE))
    return stored.select("as_of", *snapshot.SNAPSHOT_COLUMNS)


def write_date_partition(rows: DataFrame, path: str, column: str = "as_of") -> None:
    """Replace only the partitions of ``column`` present in ``rows`` (dynamic overwrite).

    Other dates stay untouched and a rerun leaves exactly one copy.
    """
    spark = rows.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.write.mode("overwrite").partitionBy(column).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def feature_refresh(spark: SparkSession, root: str, as_of: str = SNAPSHOT_DATE) -> DataFrame:
    """Build the clean layer at a date: views of the dimension and facts, the stored snapshot
    and the labelled training view."""
    users, events, purchases, exposures, flags = read_inputs(
        spark, root, "users", "user_events", "purchases", "exposures", "churn_flags")
    register_views({
        "dim_users": facts.dim_users(users),
        "fact_user_day": facts.fact_user_day(events),
        "fact_orders_day": facts.fact_orders_day(purchases),
    })
    ws = Workspace.for_source(spark, root)
    snap = ws.publish(snapshot.customer_snapshot(users, events, purchases, exposures, as_of),
                      "clean", "customer_snapshot")
    training = snapshot.features_training(snap, cleaning.dedup_labels(flags))
    register_views({"customer_snapshot": snap, "features_training": training})
    return training


def forecast_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Features at the forecast date paired with the rule label at the snapshot date."""
    users, events, purchases, exposures = read_inputs(spark, root, "users", "user_events", "purchases", "exposures")
    feats = snapshot.customer_snapshot(users, events, purchases, exposures, FORECAST_FEATURE_DATE)
    future = labels.churn_labels(users, events, SNAPSHOT_DATE).select(
        "user_id", F.col("is_churn").alias("future_churn"))
    return feats.join(future, "user_id", "left")


def churn_by_region_plan(spark: SparkSession, root: str) -> DataFrame:
    """Churned customers and the 90-day revenue they carry, by region and plan."""
    users, events, purchases, exposures = read_inputs(spark, root, "users", "user_events", "purchases", "exposures")
    snap = snapshot.customer_snapshot(users, events, purchases, exposures, SNAPSHOT_DATE)
    lab = labels.churn_labels(users, events, SNAPSHOT_DATE)
    return churn_summary(snap.join(lab.select("user_id", "is_churn"), "user_id", "left"))


def churn_summary(labelled: DataFrame) -> DataFrame:
    churned = F.col("is_churn") == 1
    return labelled.groupBy("region", "plan_at_signup").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(churned).alias("churned"),
        F.coalesce(F.sum(F.when(churned, F.col("rev90"))), F.lit(0.0)).alias("churned_rev90"),
    ).withColumn("churn_rate", F.col("churned") / F.col("users"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """How late events arrive, per event day, to choose stream lateness limits."""
    (events,) = read_inputs(spark, root, "user_events")
    return lateness_by_day(cleaning.dedup_events(events))


def lateness_by_day(events: DataFrame) -> DataFrame:
    delay = elapsed_micros(F.col("event_time"), F.col("ingested_at"))
    hour = 3_600_000_000
    return (
        events.where(F.col("event_time").isNotNull())
        .withColumn("_d", delay)
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if((F.col("_d") >= 0) & (F.col("_d") < hour)).alias("on_time"),
            F.count_if((F.col("_d") >= hour) & (F.col("_d") < 24 * hour)).alias("hours_late"),
            F.count_if(F.col("_d") >= 24 * hour).alias("days_late"),
            F.count_if(F.col("_d") < 0).alias("clock_ahead"),
            F.floor(F.max("_d") / F.lit(hour)).cast("bigint").alias("max_delay_hours"),
        )
    )
