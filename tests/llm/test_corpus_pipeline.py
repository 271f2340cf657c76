"""The whole pipeline on the smallest tables."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_the_documents_columns_and_end_in_a_mix(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns = docs.columns
    kept = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small))
        assert docs.columns == columns
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > kept[0] / 2
    mix = corpus_pipeline.mix_sources(spark, docs, small)
    assert mix.select("doc_id").distinct().join(docs, "doc_id").count() > kept[-1] / 2


def test_one_full_text_of_a_large_group_of_copies_reaches_the_mix(spark, small):
    # invented prose: of 60 documents, 10 are the same text and 10 have one of its lines changed
    rng = random.Random(3)
    line = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(10))
    text = [line() for _ in range(20)]
    texts = [text] * 10 + [[*text[:i], line(), *text[i + 1:]] for i in range(10)] + [[line() for _ in range(20)] for _ in range(40)]
    rows = [(i, "\n".join(["All rights reserved", *t]), "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "length(text) as n_chars")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small))
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert sorted(kept) == [0, *range(20, 60)] and kept[0] == "\n".join(text)
    mix = corpus_pipeline.mix_sources(spark, docs, small)
    words = {r["first_word"] + i: w for r in mix.where("doc_id = 0").collect() for i, w in enumerate(r["text"].split(" "))}
    assert [words[i] for i in sorted(words)] == " ".join(text).split(" ")
