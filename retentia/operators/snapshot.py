"""Point-in-time customer features.

A snapshot at date S describes each customer using only rows before S
(``bounded=True``): a trailing window is ``[S - n, S)``.  ``bounded=False``
keeps the windows open-ended (no upper bound) and takes the recency columns
over the whole history, as a view over the full tables does.

All per-user aggregates are computed *before* the joins with the user
dimension, so a join can never multiply rows, and each aggregate leaves Spark
hash-partitioned on the join key.  Several snapshot dates are computed in one
pass: each fact row is exploded to the dates it counts for, and every
aggregate is keyed by ``(as_of, user_id)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentia.functions.dates import DateLike, as_date, date_lit, midnight_lit
from retentia.operators.facts import (
    EVENT_COUNT_COLUMNS,
    dim_users,
    fact_orders_day,
    user_day_activity,
)

TRAILING_COLUMNS = ["v30", "s30", "atc30", "co30", "ren30", "sup30"]

SNAPSHOT_COLUMNS = [
    "user_id", "signup_date", "region", "plan_at_signup", "acq_channel",
    "v30", "s30", "atc30", "co30", "ren30", "sup30", "eng30", "rev90",
    "days_since_order", "tenure_days", "inactivity_days",
    "campaign_exposures", "discount_hits",
]

def _dates(as_of: DateLike | Sequence[DateLike]) -> list:
    if isinstance(as_of, (list, tuple)):
        return [as_date(d) for d in as_of]
    return [as_date(as_of)]


def _with_as_of(df: DataFrame, day_col: Column | None, dates: list, bounded: bool) -> DataFrame:
    """Tag each row with every snapshot date it counts for.

    With one date this is a filter (pushed to the scan) plus a literal; with
    several it is an ``explode`` of the dates the row precedes, never a join.
    """
    if len(dates) == 1:
        d = date_lit(dates[0])
        if bounded and day_col is not None:
            df = df.where(day_col < d)
        return df.withColumn("as_of", d)
    arr = F.array(*[date_lit(d) for d in dates])
    if bounded and day_col is not None:
        arr = F.filter(arr, lambda d: day_col < d)
    return df.withColumn("as_of", F.explode(arr))


def event_summary(
    events: DataFrame,
    as_of: DateLike | Sequence[DateLike],
    bounded: bool = True,
    days: int = 30,
) -> DataFrame:
    """Per (as_of, user): 30-day activity totals, first and last event day, last event time.

    Built from the daily activity fact in one aggregate.  With ``bounded``
    only days before ``as_of`` count; the window totals are NULL when no day
    falls in the window.  An event's first arrival is chosen before its date is
    looked at, so a later copy with another time changes nothing.
    """
    dates = _dates(as_of)
    activity = user_day_activity(events)
    tagged = _with_as_of(activity, F.col("day"), dates, bounded)
    in_window = F.col("day") >= F.date_sub(F.col("as_of"), days)
    if bounded:
        in_window = in_window & (F.col("day") < F.col("as_of"))
    sums = [
        F.sum(F.when(in_window, F.col(src))).alias(dst)
        for src, dst in zip(EVENT_COUNT_COLUMNS, TRAILING_COLUMNS, strict=True)
    ]
    return tagged.groupBy("as_of", "user_id").agg(
        *sums,
        F.sum(F.when(in_window, F.col("engagement_score"))).alias("eng30"),
        F.min("day").alias("first_event_day"),
        F.max("day").alias("last_event_day"),
        F.max("last_time").alias("last_event_time"),
    )


def event_extremes(events: DataFrame, as_of: DateLike, bounded: bool = True) -> DataFrame:
    """Per user: first and last event day and last event time (before ``as_of`` when bounded).

    Redelivered events can't change a minimum or maximum, so the log is reduced
    to one row per user and task before its only shuffle.
    """
    rows = events.where(F.col("event_id").isNotNull() & F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    if bounded:
        rows = rows.where(F.to_date("event_time") < date_lit(as_of))
    return rows.groupBy("user_id").agg(F.min("event_time").alias("_first"), F.max("event_time").alias("last_event_time")).select(
        "user_id", F.to_date("_first").alias("first_event_day"), F.to_date("last_event_time").alias("last_event_day"),
        "last_event_time")


def order_summary(
    purchases: DataFrame,
    as_of: DateLike | Sequence[DateLike],
    bounded: bool = True,
    days: int = 90,
) -> DataFrame:
    """Per (as_of, buyer): revenue in the trailing window and the last order day."""
    dates = _dates(as_of)
    if bounded:
        purchases = purchases.where(F.col("order_time") < midnight_lit(max(dates)))
    tagged = _with_as_of(fact_orders_day(purchases), F.col("day"), dates, bounded)
    in_window = F.col("day") >= F.date_sub(F.col("as_of"), days)
    if bounded:
        in_window = in_window & (F.col("day") < F.col("as_of"))
    return tagged.groupBy("as_of", "user_id").agg(
        F.sum(F.when(in_window, F.col("revenue"))).alias("rev90"),
        F.max("day").alias("last_order_day"),
    )


def campaign_summary(
    exposures: DataFrame,
    as_of: DateLike | Sequence[DateLike],
    bounded: bool = True,
) -> DataFrame:
    """Per (as_of, user): exposures (exact repeats once) and those that were ``discount``.

    Rows of any treatment value count.  With ``bounded`` only rows sent before
    ``as_of`` count; otherwise every row counts, NULL send time included.
    """
    dates = _dates(as_of)
    if bounded:
        exposures = exposures.where(F.col("campaign_time") < midnight_lit(max(dates)))
    distinct_rows = exposures.select("user_id", "campaign_time", "promo_type", "treatment").distinct()
    tagged = _with_as_of_time(distinct_rows, dates, bounded)
    return tagged.groupBy("as_of", "user_id").agg(
        F.count(F.lit(1)).alias("campaign_exposures"),
        F.count_if(F.col("promo_type") == "discount").alias("discount_hits"),
    )


def _with_as_of_time(df: DataFrame, dates: list, bounded: bool) -> DataFrame:
    """``_with_as_of`` for a timestamp column compared with midnight of each date."""
    if len(dates) == 1:
        if bounded:
            df = df.where(F.col("campaign_time") < midnight_lit(dates[0]))
        return df.withColumn("as_of", date_lit(dates[0]))
    arr = F.array(*[date_lit(d) for d in dates])
    if bounded:
        arr = F.filter(arr, lambda d: F.col("campaign_time") < d.cast("timestamp_ntz"))
    return df.withColumn("as_of", F.explode(arr))


def customer_snapshots(
    users: DataFrame,
    events: DataFrame,
    purchases: DataFrame,
    exposures: DataFrame,
    as_of: DateLike | Sequence[DateLike],
    bounded: bool = True,
) -> DataFrame:
    """One feature row per (as_of, user) for every user in ``users`` at every date.

    Counts and sums default to 0; ``days_since_order``, ``tenure_days`` (from
    the first event, not signup) and ``inactivity_days`` are calendar-day
    differences to ``as_of`` and stay NULL without rows.
    """
    dates = _dates(as_of)
    dim = _with_as_of(dim_users(users), None, dates, bounded=False)
    ev = event_summary(events, dates, bounded)
    od = order_summary(purchases, dates, bounded)
    cp = campaign_summary(exposures, dates, bounded)
    keys = ["as_of", "user_id"]
    joined = dim.join(ev, keys, "left").join(od, keys, "left").join(cp, keys, "left")
    return joined.select(
        "as_of",
        "user_id", "signup_date", "region", "plan_at_signup", "acq_channel",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in TRAILING_COLUMNS],
        F.coalesce(F.col("eng30"), F.lit(0.0)).alias("eng30"),
        F.coalesce(F.col("rev90"), F.lit(0.0)).alias("rev90"),
        _days_to("last_order_day").alias("days_since_order"),
        _days_to("first_event_day").alias("tenure_days"),
        _days_to("last_event_day").alias("inactivity_days"),
        F.coalesce(F.col("campaign_exposures"), F.lit(0)).cast("bigint").alias("campaign_exposures"),
        F.coalesce(F.col("discount_hits"), F.lit(0)).cast("bigint").alias("discount_hits"),
    )


def customer_snapshot(
    users: DataFrame,
    events: DataFrame,
    purchases: DataFrame,
    exposures: DataFrame,
    as_of: DateLike,
    bounded: bool = True,
) -> DataFrame:
    """One feature row per user at ``as_of`` (see ``customer_snapshots``)."""
    return customer_snapshots(users, events, purchases, exposures, as_of, bounded).drop("as_of")


def _days_to(c: str) -> Column:
    return F.datediff(F.col("as_of"), F.col(c)).cast("bigint")


def features_training(snapshot: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach the deduplicated churn label; unlabelled users stay with a NULL label."""
    return snapshot.join(labels.select("user_id", "is_churn"), "user_id", "left")


def trailing_activity(user_day: DataFrame, as_of: DateLike, days: int = 30, bounded: bool = True) -> DataFrame:
    """Per user with a day before ``as_of``: sums of the daily activity fact over ``[as_of - days, as_of)``.

    ``user_day`` has the columns of ``facts.fact_user_day``; totals are NULL
    when no day falls in the window.
    """
    d = date_lit(as_of)
    rows = user_day.where(F.col("day") < d) if bounded else user_day
    in_window = F.col("day") >= F.date_sub(d, days)
    if bounded:
        in_window = in_window & (F.col("day") < d)
    sums = [F.sum(F.when(in_window, F.col(src))).alias(dst)
            for src, dst in zip(EVENT_COUNT_COLUMNS, TRAILING_COLUMNS, strict=True)]
    return rows.groupBy("user_id").agg(*sums, F.sum(F.when(in_window, F.col("engagement_score"))).alias("eng30"))


def revenue_recency(orders_day: DataFrame, as_of: DateLike, days: int = 90, bounded: bool = True) -> DataFrame:
    """Per buyer: revenue over ``[as_of - days, as_of)`` and the last order day, from the daily order fact."""
    d = date_lit(as_of)
    rows = orders_day.where(F.col("day") < d) if bounded else orders_day
    in_window = F.col("day") >= F.date_sub(d, days)
    if bounded:
        in_window = in_window & (F.col("day") < d)
    return rows.groupBy("user_id").agg(F.sum(F.when(in_window, F.col("revenue"))).alias("rev90"),
                                       F.max("day").alias("last_order_day"))


def activity_span(events: DataFrame, as_of: DateLike, bounded: bool = True) -> DataFrame:
    """Per user: first and last calendar day with an event (before ``as_of`` when bounded)."""
    return event_extremes(events, as_of, bounded).select("user_id", "first_event_day", "last_event_day")


def campaign_exposure(exposures: DataFrame, as_of: DateLike, bounded: bool = True) -> DataFrame:
    """Per user: exposures (exact repeats once) and discount exposures (before ``as_of`` when bounded)."""
    return campaign_summary(exposures, as_of, bounded).drop("as_of")
