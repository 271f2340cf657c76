"""Boosted trees against a plain version that tries every split of every row set, and both ways of fitting against each other.

All input rows are made up for the tests.
"""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentia.operators import boosting, trees
from retentia.operators.boosting import BoostingSettings
from retentia.operators.trees import Binning, Tree, best_splits, chosen_sums, grow_by_level, occupied_bins


def _customers(n: int, seed: int = 1, levels: int = 3) -> list[tuple]:
    rng = np.random.default_rng(seed)
    rows = []
    for uid in range(n):
        plan = f"plan{rng.integers(levels)}" if rng.random() < 0.9 else None
        idle = None if rng.random() < 0.3 else float(rng.integers(0, 12))
        visits = int(rng.poisson(3))
        risk = (idle is None) * 1.2 + (idle or 0) / 6 - visits / 4 + (plan == "plan1") * 1.5 - 0.8
        rows.append((uid, plan, idle, visits, int(rng.random() < 1 / (1 + math.exp(-risk)))))
    return rows


SCHEMA = "user_id long, plan string, idle double, visits long, is_churn int"


def _plain_boosting(rows, drawn, features, s: BoostingSettings):
    """Every row's probability after each tree, by trying every split of every node in turn."""
    plans = sorted({r[1] for r in rows if r[1] is not None})
    x = [[None if r[1] is None else float(r[1] == p) or 0.0 for p in plans] + [r[2], float(r[3])] for r in rows]
    for row in x:
        row[: len(plans)] = [v or 0.0 for v in row[: len(plans)]]
    y = [r[4] for r in rows]
    start = math.log(sum(y) / (len(y) - sum(y)))
    margin = [start] * len(y)
    for t in range(s.trees):
        p = [1 / (1 + math.exp(-m)) for m in margin]

        def weight(members):
            return sum(p[i] - y[i] for i in members), sum(p[i] * (1 - p[i]) for i in members)

        def score(members):
            g, h = weight(members)
            return g * g / (h + s.l2)

        def grow(fitted, everyone, depth):
            best = (1e-6, None)
            for f in range(len(x[0])) if depth < s.depth else ():
                for cut in sorted({x[i][f] for i in fitted if x[i][f] is not None}) if features[t][f] else ():
                    for missing_left in (False, True):
                        left = lambda i, f=f, cut=cut, m=missing_left: m if x[i][f] is None else x[i][f] <= cut
                        sides = [i for i in fitted if left(i)], [i for i in fitted if not left(i)]
                        if min(weight(side)[1] for side in sides) >= s.min_child_weight:
                            gain = sum(map(score, sides)) - score(fitted)
                            if gain > best[0] + 1e-7:
                                best = gain, left
            if best[1] is None:
                g, h = weight(fitted)
                for i in everyone:
                    margin[i] -= s.rate * g / (h + s.l2)
                return
            for side in (True, False):
                grow([i for i in fitted if best[1](i) == side], [i for i in everyone if best[1](i) == side], depth + 1)

        grow([i for i in range(len(y)) if drawn[t][i]], list(range(len(y))), 0)
    return [1 / (1 + math.exp(-m)) for m in margin]


def test_equals_a_search_over_every_split(spark):
    rows = _customers(150)
    settings = BoostingSettings(trees=6, depth=3, rate=0.3)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    model = boosting.fit(df, "is_churn", ["plan"], ["idle", "visits"], settings=settings)
    keys = np.array([r[0] for r in df.select(F.xxhash64("user_id"), "user_id").orderBy("user_id").collect()], np.int64)
    drawn, features = [settings.rows(t, keys) for t in range(6)], [settings.features(t, 5) for t in range(6)]
    assert 0.7 < np.mean(drawn) < 0.9 and all(f.sum() == 4 for f in features)
    expected = _plain_boosting(rows, drawn, features, settings)
    got = {r.user_id: r.probability for r in boosting.predict(model, df).collect()}
    assert [got[i] for i in range(150)] == pytest.approx(expected, abs=1e-5)


def test_passes_over_all_tasks_give_the_trees_of_one_task(spark, monkeypatch):
    df = spark.createDataFrame(_customers(400, 2), SCHEMA).repartition(5)
    settings = BoostingSettings(trees=3, depth=3, rate=0.5)
    monkeypatch.setattr(boosting, "STORED_TREES", 2)
    one, many = (boosting.fit(df, "is_churn", ["plan"], ["idle", "visits"], settings=settings, one_task_bins=n) for n in (10**6, 0))
    for a, b in zip(one.trees, many.trees, strict=True):
        for part in ("column", "cut", "missing_left", "left", "g", "h"):
            assert getattr(a, part).tolist() == getattr(b, part).tolist()
    assert len(one.trees[0].column) > 7


def test_only_one_of_two_siblings_is_summed():
    rng = np.random.default_rng(3)
    binning = Binning((4,), (np.arange(20.0), np.arange(6.0)))
    bins = np.stack([rng.integers(0, size, 3000) for size in binning.sizes], axis=1)
    g, h = np.round(rng.normal(size=3000) + (bins[:, 1] > 9) - (bins[:, 2] == 3), 2) * 2.0**10 // 1, np.ones(3000)
    find = lambda *sums: best_splits(*sums, binning, np.ones(binning.n_features, bool), 1.0, 1.0)
    summed = []

    def sums(tree, nodes):
        at = tree.leaves(bins, binning)
        summed.append(np.isin(at, nodes).sum())
        return chosen_sums(nodes, at, tree, bins.T, g, h, binning)

    tree, level = grow_by_level(sums, binning, find, 5, 1e-6), Tree()
    for _ in range(5):  # the same tree from the sums of every node
        at = level.leaves(bins, binning)
        use = at >= level.open
        assert level.split(find(*occupied_bins(bins[use], at[use], g[use], h[use], binning)), 1e-6)
    for part in ("column", "cut", "missing_left", "left", "g", "h"):
        assert getattr(tree, part).tolist() == getattr(level, part).tolist()
    assert summed[0] == 3000 and len(summed) == 5 and max(summed[1:]) <= 1500


def test_sums_are_added_up_by_tasks_if_they_are_many(spark, monkeypatch):
    df = spark.createDataFrame(_customers(300, 6), SCHEMA).repartition(5)
    settings = BoostingSettings(trees=2, depth=3, rate=0.5)
    collected = boosting.fit(df, "is_churn", ["plan"], ["idle", "visits"], settings=settings, one_task_bins=0)
    monkeypatch.setattr(boosting, "COLLECTED_BINS", 0)
    reduced = boosting.fit(df, "is_churn", ["plan"], ["idle", "visits"], settings=settings, one_task_bins=0)
    assert [t.g.tolist() for t in collected.trees] == [t.g.tolist() for t in reduced.trees]


def test_many_levels_train_and_score(spark):
    n = 120_000  # most levels have one row, one has a third of all and decides the label
    df = spark.range(n).select(
        F.col("id").alias("user_id"), F.when(F.col("id") % 3 == 0, "common").otherwise(F.concat(F.lit("rare"), "id")).alias("plan"),
        (F.col("id") % 7).alias("visits"), (F.col("id") % 3 == 0).cast("int").alias("is_churn"))
    model = boosting.fit(df, "is_churn", ["plan"], ["visits"], settings=BoostingSettings(trees=5, rate=0.5))
    assert len(model.encoder.levels["plan"]) == 80_001
    scored = boosting.predict(model, df, ["is_churn"]).groupBy("is_churn").agg(F.min("probability"), F.max("probability")).collect()
    least, most = {r[0]: r[1] for r in scored}, {r[0]: r[2] for r in scored}
    assert least[1] > 0.6 > 0.25 > most[0]


def test_saved_models_score_alike_and_odd_rows_are_scored(spark):
    df = spark.createDataFrame(_customers(200, 3), SCHEMA)
    model = boosting.fit(df, "is_churn", ["plan"], ["idle", "visits"], settings=BoostingSettings(trees=10))
    path = tempfile.mkdtemp(prefix="run-") + "/model"
    boosting.save(spark, model, path)
    odd = df.unionByName(spark.createDataFrame([(900, "unseen", math.nan, None, None), (901, None, None, -5, None)], SCHEMA))
    first, again = ({r.user_id: r.probability for r in boosting.predict(m, odd).collect()} for m in (model, boosting.load(spark, path)))
    assert first == again and len(first) == 202 and all(0 < p < 1 for p in first.values())
    alone = boosting.fit(df.limit(0), "is_churn", ["plan"], ["idle", "visits"])
    assert {r.probability for r in boosting.predict(alone, df).collect()} == {0.5}


def test_columns_counted_together_give_the_sums_of_each():
    rng = np.random.default_rng(5)
    binning = Binning((3, 40), tuple(np.arange(n, dtype=float) for n in (200, 7, 0, 90, 5000)))
    bins = np.stack([rng.integers(0, size, 30_000) for size in binning.sizes], axis=1)
    node, g, h = rng.integers(0, 3, len(bins)), rng.integers(-50, 50, len(bins)) / 4, rng.integers(1, 9, len(bins)) / 4
    groups = trees.counted_together(binning.sizes.tolist(), 4096)
    assert sorted(c for group in groups for c in group) == list(range(len(binning.sizes))) and len(groups) < len(binning.sizes)
    keys = (node * binning.width)[:, None] + binning.starts + bins
    expected = [np.bincount(keys.ravel(), np.repeat(x, bins.shape[1]), 3 * binning.width) for x in (g, h)]
    for kind in (np.int32, np.uint16):
        found = trees.occupied_bins(bins.astype(kind), node, g, h, binning)
        assert np.array_equal(found[0], np.flatnonzero(expected[1]))
        assert all(np.array_equal(x, total[found[0]]) for x, total in zip(found[1:], expected, strict=True))


def test_a_table_leads_rows_to_the_same_leaves(monkeypatch):
    rng = np.random.default_rng(6)
    binning = Binning((3, 20), (np.arange(30.0), np.arange(255.0)))
    bins = np.stack([rng.integers(0, size, 40_000) for size in binning.sizes], axis=1).astype(np.uint16)
    g = np.where((bins[:, 1] == 4) | (bins[:, 3] > 100), 1.0, -1.0) + rng.integers(-2, 3, len(bins))
    find = lambda *sums: trees.best_splits(*sums, binning, np.ones(binning.n_features, bool), 1.0, 1.0)
    tree = trees.grow(bins, g, np.ones(len(g)), binning, find, 5, 1e-6)
    by_table = [tree.leaves(x, binning) for x in (bins, np.asfortranarray(bins))]
    monkeypatch.setattr(trees, "TABLE_NODES", 0)
    assert len(np.unique(by_table[0])) > 16
    assert all(np.array_equal(x, tree.leaves(bins, binning)) for x in by_table)
    again = trees.grow(bins, g, np.ones(len(g)), binning, find, 5, 1e-6)
    assert all(np.array_equal(getattr(tree, c), getattr(again, c)) for c in ("column", "cut", "missing_left", "left", "g", "h"))


def test_cached_rows_are_not_packed_again_for_each_pass(spark):
    binning = Binning((2,), (np.arange(4.0),))
    rows = spark.range(200).selectExpr("xxhash64(id) as key", "cast(id % 2 as double) as label", "array(cast(id % 3 as int), cast(id % 5 as int)) as bins")
    before = set(spark.sparkContext._jsc.getPersistentRDDs())
    trees_found = boosting._distributed(boosting.BoostedTrees(None, binning, 0.0, BoostingSettings(trees=2), []), rows, 200)
    next(trees_found)
    cached = {k: rdd.getStorageLevel() for k, rdd in spark.sparkContext._jsc.getPersistentRDDs().items() if k not in before}
    assert cached and all(level.deserialized() and level.useDisk() for level in cached.values())
    assert len(list(trees_found)) == 1
