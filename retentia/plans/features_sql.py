"""DuckDB SQL stating what the feature jobs return.

Each constant is a complete query over the raw tables registered as views
under their names (``users``, ``user_events``, ``purchases``, ``exposures``,
``churn_flags``, ``whatif_rates``).  DuckDB's ``count`` and integer ``sum``
give HUGEINT, so results are cast to the published types.
"""

from __future__ import annotations

import datetime as dt

SNAPSHOT_DATE = "2024-06-29"
FORECAST_FEATURE_DATE = "2024-05-15"


def _minus(d: str, n: int) -> str:
    return (dt.date.fromisoformat(d) - dt.timedelta(days=n)).isoformat()


def _snapshot_ctes(s: str, bounded: bool = True) -> str:
    """CTEs ``u, ev, fud, act, od, fod, rev, cp, snap`` of the snapshot at date ``s``."""
    ev_cut = f"AND event_time < TIMESTAMP '{s}'" if bounded else ""
    od_cut = f"AND order_time < TIMESTAMP '{s}'" if bounded else ""
    cp_cut = f"WHERE campaign_time < TIMESTAMP '{s}'" if bounded else ""
    w30 = f"day >= DATE '{_minus(s, 30)}'" + (f" AND day < DATE '{s}'" if bounded else "")
    w90 = f"day >= DATE '{_minus(s, 90)}'" + (f" AND day < DATE '{s}'" if bounded else "")
    return f"""
u AS (
  SELECT DISTINCT user_id, CAST(signup_date AS DATE) AS signup_date, region, plan_at_signup, acq_channel
  FROM users),
ev0 AS (
  SELECT event_id,
         arg_min({{'user_id': user_id, 'event_time': event_time, 'event_type': event_type,
                  'event_value': event_value}}, ingested_at) AS p
  FROM user_events
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL
  GROUP BY event_id),
ev AS (
  SELECT event_id, p.user_id AS user_id, p.event_time AS event_time, p.event_type AS event_type,
         p.event_value AS event_value
  FROM ev0 WHERE true {ev_cut}),
fud AS (
  SELECT user_id, CAST(event_time AS DATE) AS day,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'search') AS searches,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart,
         count(*) FILTER (WHERE event_type = 'checkout') AS checkouts,
         count(*) FILTER (WHERE event_type = 'subscription_renewal') AS renewals,
         count(*) FILTER (WHERE event_type = 'support_ticket') AS support_tickets,
         sum(event_value) AS engagement_score,
         max(event_time) AS last_time
  FROM ev GROUP BY 1, 2),
act AS (
  SELECT user_id,
         sum(views) FILTER (WHERE {w30}) AS v30,
         sum(searches) FILTER (WHERE {w30}) AS s30,
         sum(add_to_cart) FILTER (WHERE {w30}) AS atc30,
         sum(checkouts) FILTER (WHERE {w30}) AS co30,
         sum(renewals) FILTER (WHERE {w30}) AS ren30,
         sum(support_tickets) FILTER (WHERE {w30}) AS sup30,
         sum(engagement_score) FILTER (WHERE {w30}) AS eng30,
         min(day) AS first_event_day, max(day) AS last_event_day,
         max(last_time) AS last_event_time
  FROM fud GROUP BY 1),
od AS (
  SELECT order_id, min(user_id) AS user_id, min(order_time) AS order_time, min(order_amount) AS order_amount
  FROM purchases
  WHERE user_id IS NOT NULL AND order_time IS NOT NULL {od_cut}
  GROUP BY order_id),
fod AS (
  SELECT user_id, CAST(order_time AS DATE) AS day, count(*) AS orders, sum(order_amount) AS revenue
  FROM od GROUP BY 1, 2),
rev AS (
  SELECT user_id, sum(revenue) FILTER (WHERE {w90}) AS rev90, max(day) AS last_order_day
  FROM fod GROUP BY 1),
cp AS (
  SELECT user_id, count(*) AS campaign_exposures,
         count(*) FILTER (WHERE promo_type = 'discount') AS discount_hits
  FROM (SELECT DISTINCT user_id, campaign_time, promo_type, treatment FROM exposures {cp_cut})
  GROUP BY 1),
snap AS (
  SELECT u.user_id, u.signup_date, u.region, u.plan_at_signup, u.acq_channel,
         CAST(coalesce(a.v30, 0) AS BIGINT) AS v30,
         CAST(coalesce(a.s30, 0) AS BIGINT) AS s30,
         CAST(coalesce(a.atc30, 0) AS BIGINT) AS atc30,
         CAST(coalesce(a.co30, 0) AS BIGINT) AS co30,
         CAST(coalesce(a.ren30, 0) AS BIGINT) AS ren30,
         CAST(coalesce(a.sup30, 0) AS BIGINT) AS sup30,
         CAST(coalesce(a.eng30, 0) AS DOUBLE) AS eng30,
         CAST(coalesce(r.rev90, 0) AS DOUBLE) AS rev90,
         CAST(date_diff('day', r.last_order_day, DATE '{s}') AS BIGINT) AS days_since_order,
         CAST(date_diff('day', a.first_event_day, DATE '{s}') AS BIGINT) AS tenure_days,
         CAST(date_diff('day', a.last_event_day, DATE '{s}') AS BIGINT) AS inactivity_days,
         CAST(coalesce(c.campaign_exposures, 0) AS BIGINT) AS campaign_exposures,
         CAST(coalesce(c.discount_hits, 0) AS BIGINT) AS discount_hits
  FROM u LEFT JOIN act a USING (user_id) LEFT JOIN rev r USING (user_id) LEFT JOIN cp c USING (user_id))
"""


def _labels_cte(s: str) -> str:
    """CTE ``lab`` of the rule label at ``s``; needs the CTEs of ``_snapshot_ctes(s)``."""
    return f"""
lab AS (
  SELECT u.user_id,
         CAST(coalesce((epoch_us(TIMESTAMP '{s}') - epoch_us(a.last_event_time)) // 86400000000, 180) AS BIGINT)
           AS inactive_days,
         u.plan_at_signup
  FROM u LEFT JOIN act a USING (user_id))
"""


SNAPSHOT_CTES = _snapshot_ctes(SNAPSHOT_DATE)

DIM_USERS_SQL = f"WITH {SNAPSHOT_CTES} SELECT * FROM u"

FACT_USER_DAY_SQL = f"""
WITH {_snapshot_ctes(SNAPSHOT_DATE, bounded=False)}
SELECT user_id, day, CAST(views AS BIGINT) AS views, CAST(searches AS BIGINT) AS searches,
       CAST(add_to_cart AS BIGINT) AS add_to_cart, CAST(checkouts AS BIGINT) AS checkouts,
       CAST(renewals AS BIGINT) AS renewals, CAST(support_tickets AS BIGINT) AS support_tickets,
       engagement_score
FROM fud
"""

FACT_ORDERS_DAY_SQL = f"""
WITH {_snapshot_ctes(SNAPSHOT_DATE, bounded=False)}
SELECT user_id, day, CAST(orders AS BIGINT) AS orders, revenue FROM fod
"""

TRAILING_ACTIVITY_30D_SQL = f"""
WITH {SNAPSHOT_CTES}
SELECT user_id, CAST(v30 AS BIGINT) AS v30, CAST(s30 AS BIGINT) AS s30, CAST(atc30 AS BIGINT) AS atc30,
       CAST(co30 AS BIGINT) AS co30, CAST(ren30 AS BIGINT) AS ren30, CAST(sup30 AS BIGINT) AS sup30, eng30
FROM act
"""

REVENUE_RECENCY_90D_SQL = f"WITH {SNAPSHOT_CTES} SELECT user_id, rev90, last_order_day FROM rev"

ACTIVITY_SPAN_SQL = f"WITH {SNAPSHOT_CTES} SELECT user_id, first_event_day, last_event_day FROM act"

CAMPAIGN_EXPOSURE_COUNTS_SQL = f"""
WITH {SNAPSHOT_CTES}
SELECT user_id, CAST(campaign_exposures AS BIGINT) AS campaign_exposures,
       CAST(discount_hits AS BIGINT) AS discount_hits
FROM cp
"""

LAST_EVENT_TIME_SQL = f"""
WITH {SNAPSHOT_CTES}
SELECT u.user_id, a.last_event_time FROM u LEFT JOIN act a USING (user_id)
"""

CUSTOMER_SNAPSHOT_SQL = f"WITH {SNAPSHOT_CTES} SELECT * FROM snap"

CUSTOMER_SNAPSHOT_OPEN_WINDOW_SQL = f"WITH {_snapshot_ctes(SNAPSHOT_DATE, bounded=False)} SELECT * FROM snap"

CHURN_LABELS_SQL = f"""
WITH {SNAPSHOT_CTES}, {_labels_cte(SNAPSHOT_DATE)}
SELECT user_id, inactive_days,
       CAST(inactive_days >= 45 AND plan_at_signup IS DISTINCT FROM 'enterprise' AS INTEGER) AS is_churn
FROM lab
"""

LABELS_DEDUP_CTE = """
flags AS (
  SELECT user_id, CAST(max(is_churn) AS INTEGER) AS is_churn
  FROM churn_flags WHERE is_churn IS NOT NULL GROUP BY user_id)
"""

FEATURES_TRAINING_CTES = f"""{SNAPSHOT_CTES}, {LABELS_DEDUP_CTE},
training AS (SELECT snap.*, flags.is_churn FROM snap LEFT JOIN flags USING (user_id))
"""

FEATURE_REFRESH_SQL = f"WITH {FEATURES_TRAINING_CTES} SELECT * FROM training"

FORECAST_TRAINING_SET_SQL = f"""
WITH feat AS (
  WITH {_snapshot_ctes(FORECAST_FEATURE_DATE)} SELECT * FROM snap),
future AS (
  WITH {SNAPSHOT_CTES}, {_labels_cte(SNAPSHOT_DATE)}
  SELECT user_id, CAST(inactive_days >= 45 AND plan_at_signup IS DISTINCT FROM 'enterprise' AS INTEGER) AS future_churn
  FROM lab)
SELECT feat.*, future.future_churn FROM feat LEFT JOIN future USING (user_id)
"""

SNAPSHOT_BACKFILL_SQL = " UNION ALL ".join(
    f"(WITH {_snapshot_ctes(d)} SELECT DATE '{d}' AS as_of, * FROM snap)"
    for d in ["2024-02-01", "2024-03-01", "2024-04-01", "2024-05-01", "2024-06-01", "2024-06-29"]
)

SNAPSHOT_PARTITION_WRITE_SQL = f"WITH {SNAPSHOT_CTES} SELECT DATE '{SNAPSHOT_DATE}' AS as_of, * FROM snap"

CHURN_BY_REGION_PLAN_SQL = f"""
WITH {SNAPSHOT_CTES}, {_labels_cte(SNAPSHOT_DATE)},
j AS (
  SELECT snap.*, CAST(lab.inactive_days >= 45 AND lab.plan_at_signup IS DISTINCT FROM 'enterprise' AS INTEGER) AS is_churn
  FROM snap LEFT JOIN lab USING (user_id))
SELECT region, plan_at_signup, CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE is_churn = 1) AS BIGINT) AS churned,
       CAST(coalesce(sum(rev90) FILTER (WHERE is_churn = 1), 0) AS DOUBLE) AS churned_rev90,
       count(*) FILTER (WHERE is_churn = 1) / count(*) AS churn_rate
FROM j GROUP BY region, plan_at_signup
"""

EVENT_DEDUP_SQL = """
SELECT event_id, p.user_id AS user_id, p.event_time AS event_time, p.channel AS channel,
       p.event_type AS event_type, p.event_value AS event_value, ingested_at
FROM (
  SELECT event_id,
         arg_min({'user_id': user_id, 'event_time': event_time, 'channel': channel,
                  'event_type': event_type, 'event_value': event_value}, ingested_at) AS p,
         min(ingested_at) AS ingested_at
  FROM user_events GROUP BY event_id)
"""

PURCHASE_DEDUP_SQL = "SELECT DISTINCT order_id, user_id, order_time, order_amount FROM purchases"

EVENT_QUARANTINE_SQL = f"""
WITH d AS ({EVENT_DEDUP_SQL}),
known AS (SELECT DISTINCT user_id FROM users),
t AS (
  SELECT d.event_id,
    CASE WHEN d.user_id IS NULL THEN 'missing_user'
         WHEN d.event_time IS NULL THEN 'missing_time'
         WHEN k.user_id IS NULL THEN 'unknown_user'
         WHEN d.event_type IS NULL OR d.event_type NOT IN
              ('view', 'search', 'add_to_cart', 'checkout', 'subscription_renewal', 'support_ticket')
           THEN 'unknown_type'
         WHEN d.event_time > d.ingested_at THEN 'clock_ahead' END AS reason
  FROM d LEFT JOIN known k ON d.user_id = k.user_id)
SELECT event_id, reason FROM t WHERE reason IS NOT NULL
"""

ORPHAN_REFERENCE_REPORT_SQL = " UNION ALL ".join(
    f"""(SELECT '{t}' AS table_name,
        CAST(count(*) FILTER (WHERE x.user_id IS NOT NULL AND u.user_id IS NULL) AS BIGINT) AS orphan_rows,
        CAST(count(DISTINCT x.user_id) FILTER (WHERE u.user_id IS NULL) AS BIGINT) AS orphan_users,
        CAST(count(*) FILTER (WHERE x.user_id IS NULL) AS BIGINT) AS null_user_rows
      FROM {t} x LEFT JOIN (SELECT DISTINCT user_id FROM users) u ON x.user_id = u.user_id)"""
    for t in ["user_events", "purchases", "exposures", "churn_flags"]
)

LATE_ARRIVAL_REPORT_SQL = f"""
WITH d AS ({EVENT_DEDUP_SQL}),
x AS (SELECT CAST(event_time AS DATE) AS day, epoch_us(ingested_at) - epoch_us(event_time) AS dl
      FROM d WHERE event_time IS NOT NULL)
SELECT day, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE dl >= 0 AND dl < 3600000000) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE dl >= 3600000000 AND dl < 86400000000) AS BIGINT) AS hours_late,
       CAST(count(*) FILTER (WHERE dl >= 86400000000) AS BIGINT) AS days_late,
       CAST(count(*) FILTER (WHERE dl < 0) AS BIGINT) AS clock_ahead,
       CAST(floor(max(dl) / 3600000000) AS BIGINT) AS max_delay_hours
FROM x GROUP BY day
"""
