"""Publishing: a replaced table keeps earlier scans valid and readers see the new version."""

from __future__ import annotations

import tempfile

from retentia.sources.workspace import Workspace


def test_publish_replaces_atomically_and_keeps_old_scans(spark):
    ws = Workspace(tempfile.mkdtemp(prefix="run-"))
    first = ws.publish(spark.createDataFrame([(1,), (2,)], "x long"), "clean", "t")
    second = ws.publish(spark.createDataFrame([(3,)], "x long"), "clean", "t")
    assert sorted(r.x for r in first.collect()) == [1, 2]
    assert [r.x for r in second.collect()] == [3]
    assert [r.x for r in ws.read(spark, "clean", "t").collect()] == [3]
    assert ws.has_table(spark, "clean", "t") and not ws.has_table(spark, "clean", "missing")
