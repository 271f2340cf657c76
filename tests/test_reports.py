"""Report, encoding and metric jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from retentia.plans import modelprep, reports
from retentia.plans import reports_sql as rsql

from .conftest import assert_matches_sql

CASES = [
    (reports, "risk_buckets", rsql.RISK_BUCKETS_SQL),
    (reports, "high_risk_users", rsql.HIGH_RISK_USERS_SQL),
    (reports, "kpi_measures", rsql.KPI_MEASURES_SQL),
    (reports, "overview_report", rsql.OVERVIEW_REPORT_SQL),
    (reports, "funnel_report", rsql.FUNNEL_REPORT_SQL),
    (reports, "causal_impact_report", rsql.CAUSAL_IMPACT_REPORT_SQL),
    (reports, "what_if_report", rsql.WHAT_IF_REPORT_SQL),
    (modelprep, "categorical_one_hot", rsql.CATEGORICAL_ONE_HOT_SQL),
    (modelprep, "standardize_features", rsql.STANDARDIZE_FEATURES_SQL),
    (reports, "churn_feature_matrix", rsql.CHURN_FEATURE_MATRIX_SQL),
    (reports, "top_drivers_standin", rsql.TOP_DRIVERS_STANDIN_SQL),
    (reports, "global_importance_standin", rsql.GLOBAL_IMPORTANCE_STANDIN_SQL),
    (reports, "churn_explorer", rsql.CHURN_EXPLORER_SQL),
    (modelprep, "impute_mean", rsql.IMPUTE_MEAN_SQL),
    (modelprep, "treatment_outcome_frame", rsql.TREATMENT_OUTCOME_FRAME_SQL),
    (modelprep, "dr_pseudo_outcome", rsql.DR_PSEUDO_OUTCOME_SQL),
    (modelprep, "classifier_metrics", rsql.CLASSIFIER_METRICS_SQL),
    (reports, "retention_cohorts", rsql.RETENTION_COHORTS_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_job_matches_sql(spark, request, which, module, name, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(getattr(module, name)(spark, root), root, sql, tol=1e-7)
