"""Approximate counts and quantiles against exact DuckDB answers."""

from __future__ import annotations

import pytest

from retentia.plans import reports

from .conftest import duck


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_daily_active_users_within_bounds(spark, root):
    got = {r.day: r.active_users for r in reports.approx_daily_active_users(spark, root).collect()}
    _, exact = duck(root, """
        SELECT CAST(event_time AS DATE), count(DISTINCT user_id) FROM user_events
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1""")
    exact = dict(exact)
    assert set(got) == set(exact)
    within2 = 0
    for day, n in exact.items():
        if n <= 100:
            assert got[day] == n
        assert abs(got[day] - n) <= 0.05 * n
        within2 += abs(got[day] - n) <= 0.02 * n
    assert within2 >= 0.95 * len(exact)


def test_users_by_event_type_within_bounds(spark, root):
    got = {r.event_type: r.users for r in reports.approx_users_by_event_type(spark, root).collect()}
    _, exact = duck(root, """
        SELECT event_type, count(DISTINCT user_id) FROM user_events
        WHERE user_id IS NOT NULL AND event_time < TIMESTAMP '2024-06-29' GROUP BY 1""")
    exact = dict(exact)
    assert set(got) == set(exact)
    for t, n in exact.items():
        assert got[t] == n if n <= 100 else abs(got[t] - n) <= 0.02 * n


def test_order_amount_quantiles_rank_bounds(spark, root):
    got = {r.q: r.amount for r in reports.approx_order_amount_quantiles(spark, root).collect()}
    _, rows = duck(root, "SELECT DISTINCT order_id, order_amount FROM purchases WHERE order_amount IS NOT NULL")
    amounts = [a for _, a in rows]
    n = len(amounts)
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        assert v in amounts
        rank = sum(1 for a in amounts if a <= v)
        assert abs(rank - q * n) <= 0.005 * n + 1


def test_risk_quintile_edges_rank_bounds(spark, root):
    got = sorted((r.edge_index, r.edge) for r in reports.approx_risk_quintile_edges(spark, root).collect())
    scores = [r.churn_proba for r in reports.risk_buckets(spark, root).collect() if r.churn_proba is not None]
    n = len(scores)
    assert [i for i, _ in got] == [1, 2, 3, 4]
    assert [e for _, e in got] == sorted(e for _, e in got)
    for i, e in got:
        at_or_below = sum(1 for s in scores if s <= e)
        below = sum(1 for s in scores if s < e)
        target = i * n / 5
        # With tied scores the rank of a value spans [below, at_or_below].
        assert below - 0.01 * n <= target <= at_or_below + 0.01 * n
