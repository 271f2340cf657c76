"""Rule-based churn labels.

A user has churned at date S when at least ``inactive_days`` whole 24-hour
periods have passed since their latest event before S and their plan is not
exempt.  Only the exact stored plan value is exempt: NULL and variants such as
``Enterprise`` are not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.functions.dates import DateLike, elapsed_days
from retentia.operators.cleaning import distinct_users
from retentia.operators.snapshot import event_extremes


def label_rule(last_event_time, plan, as_of: DateLike, inactive_days: int = 45,
               exempt_plans: Sequence[str] = ("enterprise",), no_event_days: int = 180):
    """Columns ``inactive_days`` and ``is_churn`` from a last event time and a plan."""
    idle = F.coalesce(elapsed_days(last_event_time, as_of), F.lit(no_event_days).cast("bigint"))
    exempt = F.coalesce(plan.isin(*exempt_plans), F.lit(False))
    churn = ((idle >= inactive_days) & ~exempt).cast("int")
    return idle, churn


def churn_labels(
    users: DataFrame,
    events: DataFrame,
    as_of: DateLike,
    inactive_days: int = 45,
    exempt_plans: Sequence[str] = ("enterprise",),
    no_event_days: int = 180,
    last_events: DataFrame | None = None,
) -> DataFrame:
    """One row per user in ``users``: whole days inactive before ``as_of`` and the churn flag.

    ``last_events`` may pass an already computed ``event_summary`` at the same
    date so the events are not aggregated twice.
    """
    if last_events is None:
        last_events = event_extremes(events, as_of)
    last = last_events.select("user_id", "last_event_time")
    joined = distinct_users(users).select("user_id", "plan_at_signup").join(last, "user_id", "left")
    idle, churn = label_rule(F.col("last_event_time"), F.col("plan_at_signup"), as_of,
                             inactive_days, exempt_plans, no_event_days)
    return joined.select("user_id", idle.alias("inactive_days"), churn.alias("is_churn"))


def last_event_time(users: DataFrame, events: DataFrame, as_of: DateLike) -> DataFrame:
    """Every user with the exact time of their latest event before ``as_of``, or NULL."""
    last = event_extremes(events, as_of).select("user_id", "last_event_time")
    return distinct_users(users).select("user_id").join(last, "user_id", "left")
