"""User dimension and the daily activity and order facts.

The event fact is the widest aggregation in the engine.  Events are first
deduplicated by ``event_id`` (a shuffle on a near-unique key, so no task is
hot) and then rolled up per user and day with a map-side partial aggregate,
so a user who produces a large share of all events contributes only one
partial row per task to the second exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.functions.dates import day
from retentia.operators.cleaning import EVENT_TYPES, distinct_users

# Output column of each counted event type, in the order of EVENT_TYPES.
EVENT_COUNT_COLUMNS = ["views", "searches", "add_to_cart", "checkouts", "renewals", "support_tickets"]

FACT_USER_DAY_COLUMNS = ["user_id", "day", *EVENT_COUNT_COLUMNS, "engagement_score"]


def dim_users(users: DataFrame) -> DataFrame:
    """One row per user with ``signup_date`` cast to a date; text kept as stored."""
    return distinct_users(users).select(
        "user_id",
        F.to_date("signup_date").alias("signup_date"),
        "region",
        "plan_at_signup",
        "acq_channel",
    )


def type_code(event_type: Column, types: Sequence[str] = EVENT_TYPES) -> Column:
    """Position of the exact stored type in ``types``; -1 for any other type, NULL for NULL."""
    code = F.lit(-1)
    for i in reversed(range(len(types))):
        code = F.when(event_type == F.lit(types[i]), F.lit(i)).otherwise(code)
    return F.when(event_type.isNotNull(), code).cast("int")


def usable_events(events: DataFrame, types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Events with a user and a time, one row per ``event_id``, with their calendar day.

    Rows without a user or a time are dropped first; of the remaining copies
    of an event, the payload of the earliest arrival is kept.  The type is
    carried as ``type_code`` (see ``type_code``), so the deduplication is a
    hash aggregation over fixed-width values rather than a sort.
    """
    def first(c: Column) -> Column:
        return F.min_by(c, F.col("ingested_at"))

    return (
        events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .select("event_id", "user_id", "event_time", "event_value", "ingested_at",
                type_code(F.col("event_type"), types).alias("type_code"))
        .groupBy("event_id")
        .agg(*[first(F.col(c)).alias(c) for c in ["user_id", "event_time", "type_code", "event_value"]])
        .withColumn("day", day(F.col("event_time")))
    )


def user_day_activity(events: DataFrame) -> DataFrame:
    """The daily activity fact plus the first and last event time of each user-day.

    The two extra columns let the snapshot and the churn rule reuse this one
    aggregate instead of scanning the events again.
    """
    counts = [F.count_if(F.col("type_code") == i).alias(name) for i, name in enumerate(EVENT_COUNT_COLUMNS)]
    return usable_events(events).groupBy("user_id", "day").agg(
        *counts,
        F.sum("event_value").alias("engagement_score"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def fact_user_day(events: DataFrame) -> DataFrame:
    """Per user and calendar day: counts of the six event types and summed engagement.

    Types are matched exactly (case and spaces matter); ``engagement_score``
    sums ``event_value`` over every event of the day, of any type.
    """
    return user_day_activity(events).select(*FACT_USER_DAY_COLUMNS)


def usable_orders(purchases: DataFrame) -> DataFrame:
    """Orders with a user and a time, one row per ``order_id``, with their calendar day."""
    return (
        purchases.where(F.col("user_id").isNotNull() & F.col("order_time").isNotNull())
        .select("order_id", "user_id", "order_time", "order_amount")
        .dropDuplicates(["order_id"])
        .withColumn("day", day(F.col("order_time")))
    )


def fact_orders_day(purchases: DataFrame) -> DataFrame:
    """Per user and calendar day: number of orders and revenue (refunds included)."""
    return usable_orders(purchases).groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_amount").alias("revenue"),
    )
