"""Feature jobs against their DuckDB statements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from retentia.plans import features
from retentia.plans import features_sql as fsql

from .conftest import assert_matches_sql

CASES = [
    ("dim_users", fsql.DIM_USERS_SQL),
    ("fact_user_day", fsql.FACT_USER_DAY_SQL),
    ("fact_orders_day", fsql.FACT_ORDERS_DAY_SQL),
    ("trailing_activity_30d", fsql.TRAILING_ACTIVITY_30D_SQL),
    ("revenue_recency_90d", fsql.REVENUE_RECENCY_90D_SQL),
    ("activity_span", fsql.ACTIVITY_SPAN_SQL),
    ("campaign_exposure_counts", fsql.CAMPAIGN_EXPOSURE_COUNTS_SQL),
    ("last_event_time", fsql.LAST_EVENT_TIME_SQL),
    ("customer_snapshot", fsql.CUSTOMER_SNAPSHOT_SQL),
    ("customer_snapshot_open_window", fsql.CUSTOMER_SNAPSHOT_OPEN_WINDOW_SQL),
    ("churn_labels", fsql.CHURN_LABELS_SQL),
    ("feature_refresh", fsql.FEATURE_REFRESH_SQL),
    ("forecast_training_set", fsql.FORECAST_TRAINING_SET_SQL),
    ("snapshot_backfill", fsql.SNAPSHOT_BACKFILL_SQL),
    ("snapshot_partition_write", fsql.SNAPSHOT_PARTITION_WRITE_SQL),
    ("churn_by_region_plan", fsql.CHURN_BY_REGION_PLAN_SQL),
    ("event_dedup", fsql.EVENT_DEDUP_SQL),
    ("purchase_dedup", fsql.PURCHASE_DEDUP_SQL),
    ("event_quarantine", fsql.EVENT_QUARANTINE_SQL),
    ("orphan_reference_report", fsql.ORPHAN_REFERENCE_REPORT_SQL),
    ("late_arrival_report", fsql.LATE_ARRIVAL_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_feature_job_matches_sql(spark, request, which, name, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(getattr(features, name)(spark, root), root, sql)
