"""Journey jobs against SQL over the test tables, and edges on made-up events."""

from __future__ import annotations

import datetime as dt

import pytest

from retentia.operators import journeys
from retentia.plans import journeys as jobs
from retentia.sources.schemas import USER_EVENTS
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", ["event_sessions", "journey_step_flow", "channel_attribution"])
def test_equals_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, getattr(jobs, f"{name.upper()}_SQL"), tol=1e-7)


def test_sessions_end_after_exactly_the_gap_and_cross_midnight(spark):
    # made-up events of one user, in minutes after 23:50 on the day before the year 1970
    minutes = [0, 29, 29, 58.5, 88.5, 200, 229.99]
    start = dt.datetime(1969, 12, 31, 23, 50)
    rows = [(i, 1, start + dt.timedelta(minutes=m), None, None, None, start) for i, m in enumerate(minutes)]
    got = journeys.sessions(spark.createDataFrame(rows, USER_EVENTS)).orderBy("session_start").collect()
    assert [(r.events, r.duration_seconds) for r in got] == [(4, 58.5 * 60), (1, 0.0), (2, pytest.approx(29.99 * 60))]


def test_sessions_of_many_slots_are_never_held_in_a_table_of_sessions(spark):
    # made-up events of two users, every 20 minutes for a day and then once more after a day
    start = dt.datetime(2024, 1, 1)
    minutes = [*range(0, 1440, 20), 2880]
    rows = [(100 * u + i, u, start + dt.timedelta(minutes=m), None, None, None, start) for u in (1, 2) for i, m in enumerate(minutes)]
    found = journeys.sessions(spark.createDataFrame(rows, USER_EVENTS))
    got = found.orderBy("user_id", "session_start").collect()
    assert [(r.user_id, r.events, r.duration_seconds) for r in got] == [(u, n, s) for u in (1, 2) for n, s in ((72, 1420 * 60.0), (1, 0.0))]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Window")]  # slots are put in order, not summed up again
