"""Customer journeys: sessions, the flow from step to step, and channels credited with orders.

One account can hold a tenth of all events, so no operator sorts all events of
a user in one task.  Sessions are cut from half-hour slots, steps are ordered
within days and joined at the days' borders, and touches are matched with orders
by user and month-long period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.operators.cleaning import EVENT_TYPES, dedup_events, dedup_purchases

SESSION_GAP_MINUTES = 30
TOUCH_DAYS = 30


def located_events(events: DataFrame) -> DataFrame:
    """Events with a user and a time, each once, as it first arrived."""
    return dedup_events(events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()))


def sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per user the runs of events that follow each other in less than the gap.

    Events in one slot as long as the gap always belong together, so slots are
    aggregated first; a user then has at most one row per slot to put in order.
    """
    placed = located_events(events.select("event_id", "user_id", "event_time", "ingested_at"))
    slots = placed.groupBy("user_id", F.window("event_time", f"{gap_minutes} minutes").start.alias("slot")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("events"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    apart = lambda earlier, later: later >= earlier + F.expr(f"INTERVAL {gap_minutes} MINUTES")
    before, after = F.lag("last").over(in_order), F.lead("first").over(in_order)
    # of each session only its first and last slots are kept, so it needs no table of sessions to be summed up
    edges = slots.withColumns({"begins": before.isNull() | apart(before, F.col("first")), "ends": after.isNull() | apart(F.col("last"), after),
                               "so_far": F.sum("events").over(in_order)}).where("begins or ends")
    at_end = lambda name: F.when(F.col("ends"), F.col(name)).otherwise(F.lead(name).over(in_order))
    found = edges.withColumns({"session_end": at_end("last"), "up_to": at_end("so_far")}).where("begins").select(
        "user_id", F.col("first").alias("session_start"), "session_end", (F.col("up_to") - F.col("so_far") + F.col("events")).alias("events"))
    return found.select("user_id", "session_start", "session_end", "events",
                        (F.timestamp_diff("MICROSECOND", "session_start", "session_end") / 1e6).alias("duration_seconds"))


def step_flow(events: DataFrame, steps: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """How often users go from one step to their next; a null step stands for the beginning and the end.

    Steps are ordered by time and event id within each user's days.  Each day's last
    step leads to the first one of the user's next day with any.
    """
    taken = located_events(events).where(F.col("event_type").isin(*steps)).select(
        "user_id", F.to_date("event_time").alias("day"), F.struct("event_time", "event_id", "event_type").alias("step"))
    within = Window.partitionBy("user_id", "day").orderBy("step")
    inside = taken.select("user_id", F.col("step.event_type").alias("from_step"), F.lead("step").over(within)["event_type"].alias("to_step"))
    days = taken.groupBy("user_id", "day").agg(F.min("step")["event_type"].alias("first"), F.max("step")["event_type"].alias("last"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    between = days.select("user_id", F.col("last").alias("from_step"), F.lead("first").over(by_day).alias("to_step"))
    begun = days.withColumn("before", F.lag("day").over(by_day)).where("before is null").select(
        "user_id", F.lit(None).cast("string").alias("from_step"), F.col("first").alias("to_step"))
    per_user = inside.where("to_step is not null").unionByName(between).unionByName(begun).groupBy("from_step", "to_step", "user_id").agg(
        F.count("*").alias("transitions"))
    pairs = per_user.groupBy("from_step", "to_step").agg(F.sum("transitions").alias("transitions"), F.count("*").alias("users"))
    total = F.sum("transitions").over(Window.partitionBy("from_step"))  # at most one row per pair of steps
    return pairs.withColumn("share", F.col("transitions") / total)


def _period(day: Column, days: int) -> Column:
    return F.floor(F.date_diff(day, F.lit("2000-01-01").cast("date")) / days)


def channel_attribution(purchases: DataFrame, events: DataFrame, days: int = TOUCH_DAYS) -> DataFrame:
    """Orders and their amounts credited to the channels that their user touched in the days before.

    The first touch, the last touch, and all touches in equal shares each get the
    whole credit once.  Orders without a touch go to a null channel.
    """
    orders = dedup_purchases(purchases.where(F.col("user_id").isNotNull() & F.col("order_time").isNotNull())).select(
        "order_id", "user_id", "order_time", F.coalesce("order_amount", F.lit(0.0)).alias("amount"))
    touches = located_events(events).where(F.col("channel").isNotNull()).select(
        "user_id", _period(F.to_date("event_time"), days).alias("period"), "event_time", "event_id", "channel")
    # the days before an order lie in its own period and the one before
    last = _period(F.to_date("order_time"), days)
    reached = orders.withColumn("period", F.explode(F.array(last, last - 1))).join(touches, ["user_id", "period"]).where(
        (F.col("event_time") < F.col("order_time")) & (F.col("event_time") >= F.col("order_time") - F.expr(f"INTERVAL {days} DAYS")))
    touch = F.struct("event_time", "event_id")
    by_channel = reached.groupBy("order_id", "channel").agg(F.count("*").alias("touches"), F.min(touch).alias("first"), F.max(touch).alias("last"))
    order = Window.partitionBy("order_id")  # one row per channel
    shares = by_channel.select("order_id", "channel", (F.col("touches") / F.sum("touches").over(order)).alias("linear"),
                               (F.col("first") == F.min("first").over(order)).cast("long").alias("is_first"),
                               (F.col("last") == F.max("last").over(order)).cast("long").alias("is_last"))
    credited = orders.join(shares, "order_id", "left").fillna(1, ["linear", "is_first", "is_last"])
    credit = {"first": F.col("is_first"), "last": F.col("is_last"), "linear": F.col("linear")}
    return credited.groupBy("channel").agg(
        *[F.sum(share).alias(f"{name}_orders") for name, share in credit.items()],
        *[F.sum(share * F.col("amount")).alias(f"{name}_revenue") for name, share in credit.items()])
