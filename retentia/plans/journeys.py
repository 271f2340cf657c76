"""Journey jobs: sessions, step flow, channel attribution and the response to campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentia.operators import journeys
from retentia.plans.features import read_inputs


def event_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per user, cut by 30 minutes without an event."""
    (events,) = read_inputs(spark, root, "user_events")
    return journeys.sessions(events)


def journey_step_flow(spark: SparkSession, root: str) -> DataFrame:
    """How often customers go from one step to the next, from their first event to their last."""
    (events,) = read_inputs(spark, root, "user_events")
    return journeys.step_flow(events)


def channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue credited to the channels touched in the 30 days before."""
    return journeys.channel_attribution(*read_inputs(spark, root, "purchases", "user_events"))


EVENT_SESSIONS_SQL = """
WITH d AS (
  SELECT event_id, arg_min({'u': user_id, 't': event_time}, ingested_at) AS p
  FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY event_id),
e AS (SELECT p.u AS user_id, p.t AS t, lag(p.t) OVER (PARTITION BY p.u ORDER BY p.t) AS before FROM d),
n AS (SELECT user_id, t, sum(CASE WHEN before IS NULL OR t >= before + INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS session FROM e)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, CAST(count(*) AS BIGINT) AS events,
       date_diff('microsecond', min(t), max(t)) / 1e6 AS duration_seconds
FROM n GROUP BY user_id, session
"""

JOURNEY_STEP_FLOW_SQL = """
WITH d AS (
  SELECT event_id, arg_min({'u': user_id, 't': event_time, 'e': event_type}, ingested_at) AS p
  FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY event_id),
s AS (SELECT p.u AS u, p.t AS t, event_id, p.e AS step FROM d
      WHERE p.e IN ('view', 'search', 'add_to_cart', 'checkout', 'subscription_renewal', 'support_ticket')),
n AS (SELECT u, step AS from_step, lead(step) OVER w AS to_step, lag(step) OVER w IS NULL AS starts
      FROM s WINDOW w AS (PARTITION BY u ORDER BY t, event_id)),
p AS (SELECT u, from_step, to_step FROM n UNION ALL SELECT u, NULL, from_step FROM n WHERE starts),
c AS (SELECT from_step, to_step, count(*) AS transitions, count(DISTINCT u) AS users FROM p GROUP BY ALL)
SELECT from_step, to_step, CAST(transitions AS BIGINT) AS transitions, CAST(users AS BIGINT) AS users,
       transitions / sum(transitions) OVER (PARTITION BY from_step) AS share
FROM c
"""

CHANNEL_ATTRIBUTION_SQL = """
WITH o AS (SELECT order_id, any_value(user_id) AS u, any_value(order_time) AS t, coalesce(any_value(order_amount), 0) AS amount
           FROM purchases WHERE user_id IS NOT NULL AND order_time IS NOT NULL GROUP BY order_id),
d AS (
  SELECT event_id, arg_min({'u': user_id, 't': event_time, 'c': channel}, ingested_at) AS p
  FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY event_id),
r AS (SELECT order_id, amount, p.c AS channel, row_number() OVER (PARTITION BY order_id ORDER BY p.t, event_id) AS i,
             count(p.c) OVER (PARTITION BY order_id) AS n
      FROM o LEFT JOIN d ON p.u = o.u AND p.c IS NOT NULL AND p.t >= o.t - INTERVAL 30 DAYS AND p.t < o.t)
SELECT channel, CAST(count(*) FILTER (i = 1) AS BIGINT) AS first_orders, CAST(count(*) FILTER (i = greatest(n, 1)) AS BIGINT) AS last_orders,
       sum(1.0::DOUBLE / greatest(n, 1)) AS linear_orders, coalesce(sum(amount) FILTER (i = 1), 0) AS first_revenue,
       coalesce(sum(amount) FILTER (i = greatest(n, 1)), 0) AS last_revenue, sum(amount / greatest(n, 1)) AS linear_revenue
FROM r GROUP BY channel
"""
