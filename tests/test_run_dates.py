"""Jobs for other dates than the default one, and text that looks like a CSV marker."""

from __future__ import annotations

import tempfile

from retentia.plans import features, models
from retentia.sources.tables import read_csv, write_csv
from retentia.sources.workspace import Workspace


def test_text_that_reads_like_the_null_marker_survives_csv(spark):
    rows = [(1, "\\N"), (2, None), (3, "\\\\N"), (4, ""), (5, "a\\N"), (6, "\\")]
    df = spark.createDataFrame(rows, "id int, note string")
    path = tempfile.mkdtemp(prefix="run-") + "/notes"
    write_csv(df, path)
    assert sorted(tuple(r) for r in read_csv(spark, path, df.schema).collect()) == rows


def test_daily_refresh_uses_its_date_for_features(spark, small):
    day = "2024-05-15"
    few = models.ModelSettings(churn_trees=5, forest_trees=10)
    models.daily_refresh(spark, small, run_date=day, settings=few)
    stored = Workspace.for_source(spark, small).read(spark, "clean", "customer_snapshot")
    expected = features.build_snapshot(spark, small, as_of=day)
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
    assert not stored.exceptAll(features.build_snapshot(spark, small)).isEmpty()
