"""Hand-worked cases for the snapshot, ranking, metrics, encoding and least squares operators."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentia.operators import encoding, labels, ranking, snapshot
from retentia.sources import schemas


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def tiny(spark):
    """Six made-up customers around the snapshot date 2024-06-29 (times are midnight unless given)."""
    users = spark.createDataFrame([
        (1, ts("2024-01-05"), "EU", "pro", "organic"),
        (2, ts("2024-01-05"), "EU", "free", "paid"),
        (3, ts("2024-01-05"), "EU", "enterprise", "sales"),
        (4, ts("2024-01-05"), "EU", "basic", "organic"),
        (5, ts("2024-01-05"), "EU", "free", "organic"),
        (6, ts("2024-01-05"), "EU", "basic", "organic"),
        (6, ts("2024-01-05"), "EU", "basic", "organic"),
    ], schemas.USERS)
    ev = [
        (1, 1, ts("2024-05-29"), "web", "view", 1.0, ts("2024-05-29 01:00")),
        (2, 1, ts("2024-05-30"), "web", "view", 0.5, ts("2024-05-30 01:00")),
        (3, 1, ts("2024-05-30 18:00"), "web", "search", 1.25, ts("2024-05-30 19:00")),
        (4, 1, ts("2024-06-28"), "web", "checkout", 2.0, ts("2024-06-28 01:00")),
        (4, 1, ts("2024-06-28"), "web", "checkout", 2.0, ts("2024-06-30 01:00")),
        (5, 2, ts("2024-05-15"), "web", "view", 1.0, ts("2024-05-15 01:00")),
        (6, 3, ts("2024-01-01"), "web", "support_ticket", 1.0, ts("2024-01-01 01:00")),
        (7, 5, ts("2024-05-15 12:00"), "web", "view", 1.0, ts("2024-05-15 13:00")),
        (8, 6, ts("2024-06-01"), "web", "add_to_cart", None, ts("2024-06-01 01:00")),
        (9, 6, ts("2024-07-02"), "web", "view", 1.0, ts("2024-07-02 01:00")),
    ]
    events = spark.createDataFrame(ev, schemas.USER_EVENTS)
    purchases = spark.createDataFrame([
        (1, 1, ts("2024-03-30"), 10.0), (2, 1, ts("2024-03-31"), 20.0), (3, 1, ts("2024-06-28"), 30.0),
        (3, 1, ts("2024-06-28"), 30.0), (4, 2, ts("2024-02-01"), 99.0),
    ], schemas.PURCHASES)
    exposures = spark.createDataFrame([
        (1, ts("2024-02-01 09:00"), "discount", 1), (1, ts("2024-03-01 09:00"), "push", 1),
        (1, ts("2024-03-01 09:00"), "push", 1), (2, ts("2024-02-10 12:00"), "email_reengage", 1),
    ], schemas.EXPOSURES)
    return users, events, purchases, exposures


def test_snapshot_hand_worked(tiny):
    users, events, purchases, exposures = tiny
    snap = {r["user_id"]: r for r in snapshot.customer_snapshot(users, events, purchases, exposures,
                                                                 "2024-06-29").collect()}
    assert len(snap) == 6
    u1 = snap[1]
    assert (u1.v30, u1.s30, u1.atc30, u1.co30, u1.ren30, u1.sup30) == (1, 1, 0, 1, 0, 0)
    assert u1.eng30 == pytest.approx(3.75)
    assert u1.rev90 == pytest.approx(50.0)
    assert (u1.days_since_order, u1.tenure_days, u1.inactivity_days) == (1, 31, 1)
    assert (u1.campaign_exposures, u1.discount_hits) == (2, 1)
    assert (snap[2].days_since_order, snap[2].tenure_days, snap[2].inactivity_days) == (149, 45, 45)
    assert (snap[3].days_since_order, snap[3].tenure_days, snap[3].inactivity_days) == (None, 180, 180)
    assert (snap[4].tenure_days, snap[4].inactivity_days, snap[4].v30) == (None, None, 0)
    assert (snap[6].atc30, snap[6].v30, snap[6].eng30, snap[6].inactivity_days) == (1, 0, 0.0, 28)


def test_open_window_counts_later_rows(tiny):
    users, events, purchases, exposures = tiny
    snap = {r["user_id"]: r for r in snapshot.customer_snapshot(
        users, events, purchases, exposures, "2024-06-29", bounded=False).collect()}
    assert (snap[6].v30, snap[6].atc30, snap[6].eng30, snap[6].inactivity_days) == (1, 1, 1.0, -3)


def test_later_copies_with_other_times_change_no_snapshot(tiny):
    users, events, purchases, exposures = tiny[:4]
    before = sorted(snapshot.customer_snapshot(users, events, purchases, exposures, "2024-06-29").collect())
    later = events.withColumns({"event_time": F.col("event_time") - F.expr("INTERVAL 3 DAYS"), "ingested_at": F.col("ingested_at") + F.expr("INTERVAL 1 DAY")})
    again = sorted(snapshot.customer_snapshot(users, later.union(events), purchases, exposures, "2024-06-29").collect())
    assert again == before


def test_labels_elapsed_days(tiny):
    users, events, _, _ = tiny
    lab = {r["user_id"]: (r["inactive_days"], r["is_churn"])
           for r in labels.churn_labels(users, events, "2024-06-29").collect()}
    assert lab[2] == (45, 1)
    assert lab[3] == (180, 0)
    assert lab[4] == (180, 1)
    assert lab[5] == (44, 0)
    assert lab[1][1] == 0


def test_fact_level_operators_agree_with_snapshot(tiny):
    from retentia.operators import facts

    users, events, purchases, exposures = tiny
    snap = {r.user_id: r for r in snapshot.customer_snapshot(users, events, purchases, exposures,
                                                             "2024-06-29").collect()}
    trail = {r.user_id: r for r in snapshot.trailing_activity(facts.fact_user_day(events), "2024-06-29").collect()}
    assert (trail[1].v30, trail[1].co30, trail[1].eng30) == (1, 1, 3.75)
    assert trail[3].v30 is None and 4 not in trail
    rev = {r.user_id: r for r in snapshot.revenue_recency(facts.fact_orders_day(purchases), "2024-06-29").collect()}
    assert rev[1].rev90 == snap[1].rev90 and rev[2].rev90 is None
    span = {r.user_id: r for r in snapshot.activity_span(events, "2024-06-29").collect()}
    assert span[1].first_event_day == dt.date(2024, 5, 29)
    camp = {r.user_id: (r.campaign_exposures, r.discount_hits)
            for r in snapshot.campaign_exposure(exposures, "2024-06-29").collect()}
    assert camp == {1: (2, 1), 2: (1, 0)}


def test_backfill_matches_single_dates(tiny):
    users, events, purchases, exposures = tiny
    dates = ["2024-03-01", "2024-06-01", "2024-06-29"]
    many = snapshot.customer_snapshots(users, events, purchases, exposures, dates)
    for d in dates:
        one = snapshot.customer_snapshot(users, events, purchases, exposures, d)
        got = many.where(F.col("as_of") == F.lit(dt.date.fromisoformat(d))).drop("as_of")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, one.collect()))


def test_quantile_buckets_cases(spark):
    df = spark.createDataFrame([(i, float(v) if v is not None else None)
                                for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, None])], "k int, s double")
    got = {r.k: r.b for r in ranking.quantile_buckets(df, "s", "b").collect()}
    labels_ = ranking.RISK_LABELS
    assert [got[i] for i in range(8)] == [labels_[j - 1] for j in [1, 1, 2, 3, 4, 5, 5]] + [None]
    df2 = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 0, 0, 0, 1])], "k int, s double")
    got2 = [r.b for r in ranking.quantile_buckets(df2, "s", "b").orderBy("k").collect()]
    assert got2 == ["Very Low"] * 4 + ["Very High"]


def _brute_edges(values, q=5):
    v = sorted(x for x in values if x is not None)
    n = len(v)
    out = []
    for i in range(1, q):
        lo, rem = divmod((n - 1) * i, q)
        hi = min(n - 1, lo + 1)
        out.append(v[lo] if rem == 0 or v[lo] == v[hi] else v[lo] + (v[hi] - v[lo]) * (rem / q))
    return out


def test_quantile_edges_many_ranges_match_brute_force(spark):
    rng = random.Random(7)
    values = [round(rng.random() * 50) / 10 for _ in range(3000)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "s double")
    ranked, totals = ranking.running_sums(
        df.where("s is not null").groupBy("s").count().withColumnRenamed("count", "n"), ["s"], ["n"],
        rows_per_range=10)
    cum = {r.s: r.cum_n for r in ranked.collect()}
    srt = sorted(v for v in values if v is not None)
    for s_val, c in cum.items():
        assert c == sum(1 for x in srt if x <= s_val)
    assert ranking.quantile_edges(df, "s") == pytest.approx(_brute_edges(values))


def test_stratified_split_and_folds(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "user_id long, is_churn int")
    split = ranking.stratified_split(df, "is_churn", "user_id", 0.2, 42)
    test = split.where("split = 'test'")
    assert test.count() == math.ceil(0.2 * 1000)
    for cls, n_c in [(0, sum(1 for r in rows if r[1] == 0)), (1, sum(1 for r in rows if r[1] == 1))]:
        assert abs(test.where(F.col("is_churn") == cls).count() - 0.2 * n_c) <= 1
    again = ranking.stratified_split(df.repartition(5).orderBy(F.rand(3)), "is_churn", "user_id", 0.2, 42)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))
    folds = ranking.assign_folds(df.withColumnRenamed("is_churn", "treatment"), "treatment", "user_id", 2, 42)
    counts = {(r.treatment, r.fold): r["count"] for r in folds.groupBy("treatment", "fold").count().collect()}
    for t in (0, 1):
        assert abs(counts[(t, 0)] - counts[(t, 1)]) <= 1


def test_encoder_cases(spark):
    fit = spark.createDataFrame([("b",), ("a",)], "c string")
    enc = encoding.FeatureEncoder(["c"], [], encoding.fit_levels(fit, ["c"]), {}, {})
    apply = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z"), (4, None)], "user_id long, c string")
    got = {r.user_id: list(r.features) for r in encoding.feature_matrix(apply, enc).collect()}
    assert got == {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, 0.0], 4: [0.0, 0.0]}
    nums = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, None)], "user_id long, x double")
    means, scales = encoding.fit_scaling(nums, ["x"])
    z = encoding.FeatureEncoder([], ["x"], {}, means, scales)
    zs = {r.user_id: r.features[0] for r in encoding.feature_matrix(nums, z).collect()}
    assert zs[1] == pytest.approx(-1.2247449) and zs[2] == pytest.approx(0.0) and zs[4] is None
    imputed, m = encoding.impute_mean(spark.createDataFrame([(1.0,), (2.0,), (None,)], "x double"), ["x"])
    assert sorted(r.x for r in imputed.collect()) == [1.0, 1.5, 2.0]


def test_top_drivers_case(spark):
    df = spark.createDataFrame([([1.0, -3.0, 3.0, 0.0], ["f0", "f1", "f2", "f3"])], "v array<double>, n array<string>")
    tops = df.select(*encoding.top_k_by_magnitude(F.col("v"), F.col("n"), 3)).first()
    assert list(tops) == ["f1", "f2", "f0"]
