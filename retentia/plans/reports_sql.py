"""DuckDB SQL stating what the report and encoding jobs return.

Quantile edges are located with exact integer positions ``(n - 1) * i / 5``
so that an edge lying exactly on a score is found exactly.
"""

from __future__ import annotations

from retentia.plans.features_sql import FEATURES_TRAINING_CTES, SNAPSHOT_CTES, SNAPSHOT_DATE

RISK_LABELS_SQL_LIST = "['Very Low', 'Low', 'Medium', 'High', 'Very High']"

NUMERIC = ["v30", "s30", "atc30", "co30", "ren30", "sup30", "eng30", "rev90",
           "days_since_order", "tenure_days", "inactivity_days", "campaign_exposures", "discount_hits"]
UPLIFT_NUMERIC = [c for c in NUMERIC if c != "campaign_exposures"]


def _numeric_long(cols: list[str]) -> str:
    """One row per user and numeric snapshot column: ``user_id, col, x``."""
    return " UNION ALL ".join(
        f"SELECT user_id, '{c}' AS col, CAST({c} AS DOUBLE) AS x FROM snap" for c in cols)


def _quantile_bucket_ctes(src: str, score: str, key: str = "user_id") -> str:
    """CTEs ``srt, qe, bk``: sorted scores, the four edges and each key's bucket label."""
    return f"""
srt AS (
  SELECT {score} AS v, row_number() OVER (ORDER BY {score}) - 1 AS pos, count(*) OVER () AS n
  FROM {src} WHERE {score} IS NOT NULL),
qp AS (
  SELECT i, ((n - 1) * i) // 5 AS lo, ((n - 1) * i) % 5 AS rem, n
  FROM (SELECT DISTINCT n FROM srt), range(1, 5) t(i)),
qe AS (
  SELECT qp.i, CASE WHEN qp.rem = 0 OR a.v = b.v THEN a.v ELSE a.v + (b.v - a.v) * (qp.rem / 5.0) END AS edge
  FROM qp JOIN srt a ON a.pos = qp.lo JOIN srt b ON b.pos = least(qp.lo + 1, qp.n - 1)),
bk AS (
  SELECT s.{key}, s.{score},
         CASE WHEN s.{score} IS NULL THEN NULL
              ELSE {RISK_LABELS_SQL_LIST}[1 + (SELECT count(*) FROM qe WHERE qe.edge < s.{score})] END AS bucket
  FROM {src} s)
"""


STANDIN_CTES = f"""{SNAPSHOT_CTES},
scored AS (
  SELECT snap.*,
         CAST(coalesce(inactivity_days / (inactivity_days + 30), 1.0) AS DOUBLE) AS churn_proba,
         CAST(0.01 * discount_hits - 0.001 * v30 AS DOUBLE) AS uplift
  FROM snap),
{_quantile_bucket_ctes("scored", "churn_proba")},
rb AS (SELECT scored.*, bk.bucket AS risk_bucket FROM scored JOIN bk USING (user_id))
"""

RISK_BUCKETS_SQL = f"WITH {STANDIN_CTES} SELECT user_id, churn_proba, risk_bucket FROM rb"

HIGH_RISK_USERS_SQL = f"""
WITH {STANDIN_CTES}
SELECT user_id, churn_proba, risk_bucket FROM rb WHERE risk_bucket IN ('High', 'Very High')
"""

KPI_MEASURES_SQL = f"""
WITH {STANDIN_CTES},
m AS (
  SELECT avg(churn_proba) AS avg_churn_risk,
         count(*) FILTER (WHERE risk_bucket IN ('High', 'Very High')) AS high_risk_customers,
         sum(rev90) AS revenue_90d, avg(uplift) AS avg_uplift FROM rb),
sel AS (
  SELECT CASE WHEN count(*) = 1 THEN max(rate) ELSE 0.0 END AS pct
  FROM whatif_rates WHERE abs(rate - 0.10) < 1e-12)
SELECT CAST((SELECT count(DISTINCT user_id) FROM users) AS BIGINT) AS customers,
       m.avg_churn_risk, CAST(m.high_risk_customers AS BIGINT) AS high_risk_customers,
       m.revenue_90d, CAST(m.high_risk_customers * sel.pct AS DOUBLE) AS expected_saves, m.avg_uplift
FROM m, sel
"""

OVERVIEW_REPORT_SQL = f"""
WITH {STANDIN_CTES}
SELECT CAST(CASE grouping(region, risk_bucket) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       region, risk_bucket,
       CAST(count(user_id) AS BIGINT) AS customers, avg(churn_proba) AS avg_churn_risk,
       CAST(count(*) FILTER (WHERE risk_bucket IN ('High', 'Very High')) AS BIGINT) AS high_risk_customers,
       sum(rev90) AS revenue_90d
FROM rb GROUP BY ROLLUP (region, risk_bucket)
"""

FUNNEL_REPORT_SQL = f"""
WITH {SNAPSHOT_CTES},
pu AS (
  SELECT user_id,
         count(*) FILTER (WHERE event_type = 'view') AS n0,
         count(*) FILTER (WHERE event_type = 'search') AS n1,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS n2,
         count(*) FILTER (WHERE event_type = 'checkout') AS n3
  FROM ev GROUP BY user_id),
st AS (
  SELECT 1 AS stage_order, 'view' AS stage, sum(n0) AS events, count(*) FILTER (WHERE n0 > 0) AS users,
         count(*) FILTER (WHERE n0 > 0) AS reached FROM pu
  UNION ALL
  SELECT 2, 'search', sum(n1), count(*) FILTER (WHERE n1 > 0),
         count(*) FILTER (WHERE n0 > 0 AND n1 > 0) FROM pu
  UNION ALL
  SELECT 3, 'add_to_cart', sum(n2), count(*) FILTER (WHERE n2 > 0),
         count(*) FILTER (WHERE n0 > 0 AND n1 > 0 AND n2 > 0) FROM pu
  UNION ALL
  SELECT 4, 'checkout', sum(n3), count(*) FILTER (WHERE n3 > 0),
         count(*) FILTER (WHERE n0 > 0 AND n1 > 0 AND n2 > 0 AND n3 > 0) FROM pu)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, CAST(coalesce(events, 0) AS BIGINT) AS events,
       CAST(users AS BIGINT) AS users, CAST(reached AS BIGINT) AS reached,
       CAST(reached AS DOUBLE) / nullif(lag(reached) OVER (ORDER BY stage_order), 0) AS conversion
FROM st
"""

CAUSAL_IMPACT_REPORT_SQL = f"""
WITH {STANDIN_CTES}
SELECT plan_at_signup, CAST(count(*) AS BIGINT) AS users,
       count(*) FILTER (WHERE campaign_exposures > 0) / count(*) AS treated_share,
       avg(uplift) AS avg_uplift
FROM scored GROUP BY plan_at_signup
"""

WHAT_IF_REPORT_SQL = f"""
WITH {STANDIN_CTES},
seg AS (
  SELECT region, count(*) FILTER (WHERE risk_bucket IN ('High', 'Very High')) AS h FROM rb GROUP BY region)
SELECT r.rate, seg.region, CAST(seg.h AS BIGINT) AS high_risk_customers, CAST(seg.h * r.rate AS DOUBLE) AS expected_saves
FROM seg, (SELECT DISTINCT rate FROM whatif_rates) r
"""

# --------------------------------------------------------------- encoding

ENCODING_CTES = f"""{SNAPSHOT_CTES},
lv AS (
  SELECT DISTINCT 0 AS ci, 'region' AS c, region AS l FROM snap WHERE region IS NOT NULL
  UNION ALL SELECT DISTINCT 1, 'plan_at_signup', plan_at_signup FROM snap WHERE plan_at_signup IS NOT NULL
  UNION ALL SELECT DISTINCT 2, 'acq_channel', acq_channel FROM snap WHERE acq_channel IS NOT NULL),
oh AS (
  SELECT s.user_id, lv.ci, lv.l, 'cat__' || lv.c || '_' || lv.l AS feature,
         CAST(coalesce(CASE lv.ci WHEN 0 THEN s.region = lv.l WHEN 1 THEN s.plan_at_signup = lv.l
                                  ELSE s.acq_channel = lv.l END, false) AS INTEGER) AS value
  FROM snap s, lv),
nums AS ({_numeric_long(NUMERIC)}),
nord AS (
  SELECT * FROM (VALUES ('v30', 0), ('s30', 1), ('atc30', 2), ('co30', 3), ('ren30', 4), ('sup30', 5),
                        ('eng30', 6), ('rev90', 7), ('days_since_order', 8), ('tenure_days', 9),
                        ('inactivity_days', 10), ('campaign_exposures', 11), ('discount_hits', 12)) t(col, ni)),
stats AS (
  SELECT col, avg(x) AS m, CASE WHEN coalesce(stddev_pop(x), 0) = 0 THEN 1.0 ELSE stddev_pop(x) END AS sd
  FROM nums GROUP BY col),
z AS (
  SELECT nums.user_id, nord.ni, 'num__' || nums.col AS feature, (nums.x - stats.m) / stats.sd AS z
  FROM nums JOIN stats USING (col) JOIN nord USING (col)),
mat AS (
  SELECT user_id, list(v ORDER BY grp, ci, l) AS features, list(feature ORDER BY grp, ci, l) AS names
  FROM (SELECT user_id, 0 AS grp, ci, l, feature, CAST(value AS DOUBLE) AS v FROM oh
        UNION ALL SELECT user_id, 1, ni, NULL, feature, z FROM z)
  GROUP BY user_id)
"""

CATEGORICAL_ONE_HOT_SQL = f"WITH {ENCODING_CTES} SELECT user_id, feature, value FROM oh"

STANDARDIZE_FEATURES_SQL = f"WITH {ENCODING_CTES} SELECT user_id, feature, z FROM z"

CHURN_FEATURE_MATRIX_SQL = f"WITH {ENCODING_CTES} SELECT user_id, features, names FROM mat"

TOP_DRIVERS_STANDIN_SQL = f"""
WITH {ENCODING_CTES},
e AS (SELECT user_id, unnest(features) AS x, unnest(names) AS n,
             unnest(range(1, len(features) + 1)) AS pos FROM mat),
r AS (SELECT user_id, n, row_number() OVER (PARTITION BY user_id ORDER BY abs(coalesce(x, 0)) DESC, pos) AS rk
      FROM e)
SELECT user_id, max(n) FILTER (WHERE rk = 1) AS top1_feature, max(n) FILTER (WHERE rk = 2) AS top2_feature,
       max(n) FILTER (WHERE rk = 3) AS top3_feature
FROM r GROUP BY user_id
"""

GLOBAL_IMPORTANCE_STANDIN_SQL = f"""
WITH {ENCODING_CTES},
e AS (SELECT unnest(features) AS x, unnest(names) AS n FROM mat),
g AS (SELECT n AS feature, avg(abs(coalesce(x, 0))) AS abs_mean FROM e GROUP BY n)
SELECT CAST(row_number() OVER (ORDER BY abs_mean DESC, feature) AS INTEGER) AS rank, feature, abs_mean
FROM g QUALIFY rank <= 20
"""

CHURN_EXPLORER_SQL = f"""
WITH {ENCODING_CTES},
scored AS (
  SELECT snap.*, CAST(coalesce(inactivity_days / (inactivity_days + 30), 1.0) AS DOUBLE) AS churn_proba FROM snap),
{_quantile_bucket_ctes("scored", "churn_proba")},
e AS (SELECT user_id, unnest(features) AS x, unnest(names) AS n,
             unnest(range(1, len(features) + 1)) AS pos FROM mat),
r AS (SELECT user_id, n, row_number() OVER (PARTITION BY user_id ORDER BY abs(coalesce(x, 0)) DESC, pos) AS rk
      FROM e),
td AS (SELECT user_id, max(n) FILTER (WHERE rk = 1) AS top1_feature, max(n) FILTER (WHERE rk = 2) AS top2_feature,
              max(n) FILTER (WHERE rk = 3) AS top3_feature FROM r GROUP BY user_id)
SELECT s.user_id, s.region, s.plan_at_signup, s.acq_channel, bk.churn_proba, bk.bucket AS risk_bucket,
       td.top1_feature, td.top2_feature, td.top3_feature
FROM snap s LEFT JOIN bk USING (user_id) LEFT JOIN td USING (user_id)
"""

IMPUTE_MEAN_SQL = f"""
WITH {SNAPSHOT_CTES},
nums AS ({_numeric_long(UPLIFT_NUMERIC).replace(' AS col,', ' AS feature,')}),
m AS (SELECT feature, avg(x) AS mu FROM nums GROUP BY feature)
SELECT user_id, feature, coalesce(x, mu) AS value FROM nums JOIN m USING (feature)
"""

# --------------------------------------------------------------- causal frame and metrics

TREATMENT_OUTCOME_FRAME_SQL = f"""
WITH {FEATURES_TRAINING_CTES}
SELECT user_id, CAST(campaign_exposures > 0 AS INTEGER) AS treatment, CAST(1 - is_churn AS INTEGER) AS retained
FROM training WHERE is_churn IS NOT NULL
"""

DR_PSEUDO_OUTCOME_SQL = f"""
WITH {FEATURES_TRAINING_CTES},
f AS (SELECT user_id, CAST(campaign_exposures > 0 AS INTEGER) AS t, CAST(1 - is_churn AS INTEGER) AS y
      FROM training WHERE is_churn IS NOT NULL),
n AS (SELECT avg(t) AS p, avg(y) FILTER (WHERE t = 0) AS g0, avg(y) FILTER (WHERE t = 1) AS g1 FROM f)
SELECT f.user_id,
       CASE WHEN n.g0 IS NULL OR n.g1 IS NULL THEN NULL
            ELSE n.g1 - n.g0 + f.t * (f.y - n.g1) / n.p - (1 - f.t) * (f.y - n.g0) / (1 - n.p) END AS pseudo
FROM f, n
"""

CLASSIFIER_METRICS_SQL = f"""
WITH {FEATURES_TRAINING_CTES},
s AS (SELECT is_churn AS label, CAST(coalesce(inactivity_days / (inactivity_days + 30), 1.0) AS DOUBLE) AS score
      FROM training WHERE is_churn IS NOT NULL),
ps AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
       FROM s GROUP BY score),
c AS (SELECT *, sum(neg) OVER (ORDER BY score ROWS UNBOUNDED PRECEDING) - neg AS neg_below,
             sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS pos_ge,
             sum(pos + neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS all_ge FROM ps),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM ps),
agg AS (
  SELECT sum(pos * (neg_below + 0.5 * neg)) AS auc_num, sum(pos * pos_ge / all_ge) AS ap_num,
         coalesce(sum(neg) FILTER (WHERE score < 0.5), 0) AS tn, coalesce(sum(neg) FILTER (WHERE score >= 0.5), 0) AS fp,
         coalesce(sum(pos) FILTER (WHERE score < 0.5), 0) AS fn, coalesce(sum(pos) FILTER (WHERE score >= 0.5), 0) AS tp
  FROM c)
SELECT CAST(auc_num / (t.p * t.n) AS DOUBLE) AS roc_auc, CAST(ap_num / t.p AS DOUBLE) AS average_precision,
       CAST(CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS DOUBLE) AS f1,
       CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp
FROM agg, t
"""

RETENTION_COHORTS_SQL = f"""
WITH {SNAPSHOT_CTES},
j AS (SELECT u.user_id, u0.signup_date, a.last_event_time
      FROM (SELECT DISTINCT user_id, signup_date FROM users WHERE signup_date IS NOT NULL) u0
      JOIN u USING (user_id) LEFT JOIN act a USING (user_id))
SELECT CAST(date_trunc('week', signup_date) AS DATE) AS cohort_week, CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE signup_date + INTERVAL 30 DAY <= TIMESTAMP '{SNAPSHOT_DATE}'
                              AND last_event_time >= signup_date + INTERVAL 30 DAY) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE signup_date + INTERVAL 30 DAY <= TIMESTAMP '{SNAPSHOT_DATE}'), 0)
         AS retained_30,
       CAST(count(*) FILTER (WHERE signup_date + INTERVAL 60 DAY <= TIMESTAMP '{SNAPSHOT_DATE}'
                              AND last_event_time >= signup_date + INTERVAL 60 DAY) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE signup_date + INTERVAL 60 DAY <= TIMESTAMP '{SNAPSHOT_DATE}'), 0)
         AS retained_60,
       CAST(count(*) FILTER (WHERE signup_date + INTERVAL 90 DAY <= TIMESTAMP '{SNAPSHOT_DATE}'
                              AND last_event_time >= signup_date + INTERVAL 90 DAY) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE signup_date + INTERVAL 90 DAY <= TIMESTAMP '{SNAPSHOT_DATE}'), 0)
         AS retained_90
FROM j GROUP BY 1
"""
