"""Property checks: snapshots ignore rows on or after the snapshot date, and results ignore
row order and partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retentia.operators import snapshot
from retentia.sources import schemas

S = dt.date(2024, 6, 29)
TYPES = ["view", "search", "add_to_cart", "checkout", "VIEW", None]

event_rows = st.lists(
    st.tuples(
        st.integers(1, 40),                      # event id (repeats are redeliveries)
        st.integers(1, 5),                       # user id
        st.integers(-60, 10),                    # day offset from S
        st.integers(0, 23),                      # hour
        st.sampled_from(TYPES),
        st.one_of(st.none(), st.floats(0, 5, allow_nan=False)),
    ),
    min_size=1, max_size=25,
)


def _events(spark, rows):
    out = []
    for eid, uid, off, hour, typ, val in rows:
        t = dt.datetime.combine(S, dt.time(hour)) + dt.timedelta(days=off)
        # Made-up redelivery: copies of an event id share the payload of its first row.
        out.append((eid, uid, t, "web", typ, val, t + dt.timedelta(minutes=5)))
    first = {}
    for r in out:
        first.setdefault(r[0], r)
    return [first[r[0]][:6] + (r[6] + dt.timedelta(hours=i),) for i, r in enumerate(out)]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=event_rows)
def test_rows_after_snapshot_date_never_change_it(spark, rows):
    users = spark.createDataFrame([(u, None, "EU", "free", "paid") for u in range(1, 6)], schemas.USERS)
    empty_orders = spark.createDataFrame([], schemas.PURCHASES)
    empty_exp = spark.createDataFrame([], schemas.EXPOSURES)
    ev = _events(spark, rows)
    all_events = spark.createDataFrame(ev, schemas.USER_EVENTS)
    before = spark.createDataFrame([r for r in ev if r[2].date() < S], schemas.USER_EVENTS)
    a = snapshot.customer_snapshot(users, all_events, empty_orders, empty_exp, S).collect()
    b = snapshot.customer_snapshot(users, before.repartition(3), empty_orders, empty_exp, S).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=event_rows, parts=st.integers(1, 7))
def test_daily_fact_ignores_row_order_and_partitioning(spark, rows, parts):
    from pyspark.sql import functions as F

    from retentia.operators import facts

    events = spark.createDataFrame(_events(spark, rows), schemas.USER_EVENTS)
    shuffled = events.repartition(parts).orderBy(F.rand(parts))
    def rounded(df):
        # Sums of doubles may differ in the last bits with the order of addition.
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())

    assert rounded(facts.fact_user_day(events)) == rounded(facts.fact_user_day(shuffled))
