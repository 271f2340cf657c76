"""Aligned tokens against a comparison of all pairs of tokens, on small invented texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from retentia.llm import token_alignment as ta

TEXTS = [None, "", " ", "a", "\n", "Überraschung für   alle!\n\n日本語のテキスト 🙂🙂", "holds ▁ itself", "a b c", "<|endoftext|> and <s>",
         "internationalisation, unhappily 12345.67 é é", "the the the the", "tab\tand\r\nbreak ", "  led by spaces", "ﬁ ligature ½"]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def encoders(folder) -> ta.Encoders:
    return ta.Encoders.read(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def test_links_equal_all_overlapping_pairs():
    rng = random.Random(2)
    for size in [0, 1, 2, 3, 10, 200] * 30:
        a, b = (sorted({*rng.sample(range(1, size + 1), rng.randrange(size + 1)), *([size] if size else [])}) for _ in "ab")
        if rng.random() < 0.5:  # long one-to-one stretches
            b = sorted({*a, *b[:2], *a[-1:]} - {*a[3:4]} | {*a[-1:]})
        spans = lambda ends: list(zip([0, *ends], ends, strict=False))
        expected = [(i, j) for i, (s, e) in enumerate(spans(a)) for j, (t, f) in enumerate(spans(b)) if s < f and t < e]
        assert list(zip(*ta.links(a, b), strict=True)) == expected


def _tokens(folder, text):
    """Ids and their bytes in both tokenizers, by the libraries' own decoding."""
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    encoding = one.encode(f" {text}", add_special_tokens=False)
    b = two.encode(text)
    pieces = [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(two.id_to_piece, b), strict=True)]
    assert ByteLevel().decode(encoding.tokens) == f" {text}"
    return encoding.ids, b, pieces


def test_documents_equal_all_pairs_of_tokens(spark, folder, encoders):
    rows, times = [], Counter()
    for text in TEXTS * 2:
        a, b, pieces = _tokens(folder, text) if text else ([], [], [])
        if not text or b"".join(pieces) != f" {text}".encode():
            rows.append(([], [], [], []))
            continue
        ends_a = [sum(len(encoders.bytes_a[i]) for i in a[:k + 1]) for k in range(len(a))]
        ends_b = [sum(map(len, pieces[:k + 1])) for k in range(len(b))]
        linked = [(x, y) for x, s, e in zip(a, [0, *ends_a], ends_a, strict=False) for y, t, f in zip(b, [0, *ends_b], ends_b, strict=False) if s < f and t < e]
        groups, i, j = [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
            i, j = k, m
        rows.append((a, b, linked, groups))
        times.update(linked)
    most = {}
    for (_, y), n in times.items():
        most[y] = max(n, most.get(y, 0))
    expected = [(7, len(a), len(b), len(groups), len(linked), sum(times[x] == most[x[1]] for x in linked), sum(times[x] for x in linked),
                 hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for a, b, linked, groups in rows]
    documents = spark.createDataFrame([(7, t, 1) for t in TEXTS * 2], "doc_id long, text string, n int").repartition(3)
    got = [tuple(r) for r in ta.alignment_strength(ta.align(documents, encoders)).collect()]
    assert sorted(got) == sorted(expected)
    assert sum(r[1] > 0 for r in expected) >= 16 and sum(r[1] == 0 for r in expected) > 4


def test_common_and_rare_pairs_join_alike(spark):
    linked = spark.createDataFrame([(i % 7 * (i % 3), i % 5, 1 + i % 2, i) for i in range(400)], "a int, b int, n int, row int")
    counts = ta.pair_counts(linked).cache()
    at_once, apart = (ta.with_pair_counts(linked, counts, n).select("row", "a", "b", "times", "best") for n in (1000, 12))
    assert apart.count() == 400 and apart.exceptAll(at_once).count() == 0


def test_empty_table_gives_no_rows(spark, encoders):
    assert ta.alignment_strength(ta.align(spark.createDataFrame([], "doc_id long, text string"), encoders)).count() == 0
