"""Model-preparation jobs on the test tables, against brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from retentia.plans import modelprep
from retentia.sources.schemas import UPLIFT_NUMERIC_FEATURES


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_split_job_sizes(spark, root):
    split = modelprep.stratified_holdout_split(spark, root).collect()
    n = len(split)
    test = [r for r in split if r.split == "test"]
    assert len({r.user_id for r in split}) == n
    assert len(test) == math.ceil(0.2 * n)
    for cls in (0, 1):
        n_c = sum(1 for r in split if r.is_churn == cls)
        assert abs(sum(1 for r in test if r.is_churn == cls) - 0.2 * n_c) <= 1
    again = {(r.user_id, r.split) for r in modelprep.stratified_holdout_split(spark, root).collect()}
    assert again == {(r.user_id, r.split) for r in split}


def test_folds_job_balance(spark, root):
    folds = modelprep.cross_fit_folds(spark, root).collect()
    for t in (0, 1):
        sizes = [sum(1 for r in folds if r.treatment == t and r.fold == f) for f in (0, 1)]
        assert abs(sizes[0] - sizes[1]) <= 1


def test_cate_linear_fit_matches_numpy(spark, root):
    got = {r.term: r.coefficient for r in modelprep.cate_linear_fit(spark, root).collect()}
    pseudo = {r.user_id: r.pseudo for r in modelprep.dr_pseudo_outcome(spark, root).collect()}
    imputed = {}
    for r in modelprep.impute_mean(spark, root).collect():
        imputed.setdefault(r.user_id, {})[r.feature] = r.value
    users = sorted(u for u, p in pseudo.items() if p is not None)
    x = np.array([[1.0] + [imputed[u][c] for c in UPLIFT_NUMERIC_FEATURES] for u in users])
    y = np.array([pseudo[u] for u in users])
    expected = np.linalg.lstsq(x, y, rcond=None)[0]
    terms = ["intercept", *UPLIFT_NUMERIC_FEATURES]
    assert [got[t] for t in terms] == pytest.approx(list(expected), rel=1e-6, abs=1e-6)
    fitted = x @ np.array([got[t] for t in terms])
    assert fitted.mean() == pytest.approx(y.mean(), abs=1e-9)
