"""Nearest-neighbour votes: quality on held-out texts, exact neighbours and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from retentia.llm import neighbour_quality as nq


@pytest.mark.parametrize("size, floor", [("sf0.001", 0.85), ("sf0.01", 0.95)])
def test_held_out_texts_are_told_apart(spark, data_dir, size, floor):
    root = f"{data_dir}/{size}"
    rows = nq.neighbour_quality(spark, root)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    right = {0: [], 1: []}
    for r in rows.where("held_out").collect():
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
        if labels.get(r.doc_id) is not None:
            right[labels[r.doc_id]].append(r.predicted == labels[r.doc_id])
    assert rows.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    assert np.mean(right[0] + right[1]) >= floor and np.mean(right[1]) >= 0.95


def test_votes_equal_a_plain_search():
    rng = np.random.default_rng(3)
    labelled, texts = (nq._unit(rng.normal(size=(n, 5))) for n in (60, 40))
    good = (rng.random(60) < 0.5).astype(float)
    labelled[50:] = labelled[40:50]  # ties
    space = nq.LabelledSpace(np.ones(1), np.ones((1, 5)), labelled, good)
    for text, vote in zip(texts, space.vote(texts, 7), strict=True):
        cosines = [float(text @ v) for v in labelled]
        least = sorted(cosines)[-7]
        votes = [(max(c, 0) ** nq.NEARNESS, g) for c, g in zip(cosines, good, strict=True) if c >= least - 1e-6]
        assert vote == pytest.approx(sum(w * g for w, g in votes) / sum(w for w, _ in votes))
    assert space.vote(np.zeros((1, 5))) == pytest.approx([good.mean()])


def test_odd_rows_and_labels(spark):
    # invented texts; ids and columns repeat, and labels are missing, unknown or doubled
    texts = ["plain words in a row", "!! ## !! ##", None, "", " \n", "word", "long words " * 50_000, "é", "ab", "plain words in a row"]
    documents = spark.createDataFrame([(i % 8, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(0, 1), (0, 1), (1, 0), (5, None), (6, 7), (99, 1)], "doc_id long, quality int")
    got = nq.score(documents, nq.fit(documents, labels)).collect()
    assert sorted(r.doc_id for r in got) == sorted(i % 8 for i in range(10)) and all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in nq.score(documents, nq.fit(documents, labels.limit(0))).collect()} == {0.5}
    assert nq.score(documents.limit(0), nq.fit(documents, labels)).count() == 0
