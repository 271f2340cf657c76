"""Deduplication, validation and referential checks of the raw tables.

Raw delivery is at least once: users, orders and labels carry exact repeated
rows, and events are redelivered with the same ``event_id`` and payload but a
later ``ingested_at``.  Every operator here is one hash aggregation keyed by
the entity id, planned by Spark as a map-side partial plus a final aggregate,
so repeats collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The six event types the product emits, in funnel and feature order.
EVENT_TYPES = ["view", "search", "add_to_cart", "checkout", "subscription_renewal", "support_ticket"]

EVENT_PAYLOAD = ["user_id", "event_time", "channel", "event_type", "event_value"]


def distinct_users(users: DataFrame) -> DataFrame:
    """One row per ``user_id``; rows sharing a ``user_id`` are copies, so a hash
    aggregation over all columns collapses them."""
    return users.distinct()


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` with the payload of any copy and the earliest ``ingested_at``.

    Copies of an event share their payload, so the payload is taken from the
    copy that arrived first; rows with NULL fields are kept.  Payload columns that
    ``events`` lacks are left out.
    """
    payload = [c for c in EVENT_PAYLOAD if c in events.columns]
    first = F.min_by(F.struct(*payload), F.col("ingested_at"))
    return (
        events.groupBy("event_id")
        .agg(first.alias("p"), F.min("ingested_at").alias("ingested_at"))
        .select("event_id", *[F.col(f"p.{c}").alias(c) for c in payload], "ingested_at")
    )


def dedup_purchases(purchases: DataFrame) -> DataFrame:
    """One row per ``order_id``; repeated rows of an order are identical."""
    return purchases.dropDuplicates(["order_id"])


def dedup_labels(churn_flags: DataFrame) -> DataFrame:
    """One label per ``user_id``; NULL labels are ignored."""
    return (
        churn_flags.where(F.col("is_churn").isNotNull())
        .groupBy("user_id")
        .agg(F.max("is_churn").cast("int").alias("is_churn"))
    )


# Largest set of unknown user ids broadcast to every task (about 8 bytes each).
BROADCAST_ID_ROWS = 2_000_000


def unknown_user_ids(table: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct non-NULL user ids of ``table`` that are not in ``users``.

    Only distinct ids are shuffled (a partial aggregate first), so an account
    producing a large share of ``table`` costs one row per task.
    """
    ids = table.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return ids.join(known, "user_id", "left_anti")


def quarantine_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Tag each deduplicated event with the first reason it is unusable, or NULL.

    Reasons, in order: ``missing_user``, ``missing_time``, ``unknown_user``,
    ``unknown_type`` (not exactly one of the six types) and ``clock_ahead``
    (event time after ingestion).  Unknown users are found on distinct ids;
    the events then meet that id set in a broadcast join when its measured
    size allows, and otherwise in a shuffled join that adaptive execution
    splits when one user holds many events.
    """
    unknown = unknown_user_ids(events, users).withColumn("_unknown", F.lit(True))
    if unknown.count() <= BROADCAST_ID_ROWS:
        unknown = F.broadcast(unknown)
    tagged = events.join(unknown, "user_id", "left")
    reason = (
        F.when(F.col("user_id").isNull(), "missing_user")
        .when(F.col("event_time").isNull(), "missing_time")
        .when(F.col("_unknown"), "unknown_user")
        .when(F.col("event_type").isNull() | ~F.col("event_type").isin(*EVENT_TYPES), "unknown_type")
        .when(F.col("event_time") > F.col("ingested_at"), "clock_ahead")
    )
    return tagged.withColumn("reason", reason).drop("_unknown")


def orphan_counts(users: DataFrame, table: DataFrame, table_name: str) -> DataFrame:
    """Rows and distinct user ids of ``table`` that name no known user, and rows with no user.

    The check aggregates ``table`` per user id first, so the join with the
    user register moves one row per id rather than one per activity row.
    """
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    per_user = table.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    joined = per_user.join(known, "user_id", "left")
    orphan = F.col("user_id").isNotNull() & F.col("_known").isNull()
    return joined.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).cast("bigint").alias("orphan_users"),
        F.coalesce(F.sum(F.when(F.col("user_id").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_user_rows"),
    )
