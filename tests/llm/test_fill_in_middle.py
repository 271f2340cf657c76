"""Fill-in-the-middle texts against a plain Python version, and back again."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from retentia.llm.fill_in_middle import Marks, fill_in_middle, restore


def _expected(doc_id, text, seed, percent):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return (len(lines), "plain", None, None, text, text)
    spm = h[3] % 100 < 50
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (len(lines), "spm" if spm else "psm", len(prefix), len(middle), output, text)


@pytest.mark.parametrize("percent", [100, 60])
def test_outputs_equal_plain_python_and_are_restored(spark, percent):
    rng = random.Random(1)  # invented texts
    texts = [None, "", "\n", "\n\n\n", "one", "one\n", "a\nb", "<P", "holds <S> itself", "<S\nP>\n<\n>M>", "é\n日本\n🙂", "\r\n \n"]
    texts += ["".join(rng.choice("ab é日\n\n<>PSM") for _ in range(rng.randrange(60))) for _ in range(300)]
    texts.append("\n".join("long line é" * 50 for _ in range(5000)))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "\n\n\n", "y"), (None, "no\nid", "z"), (4, "same id,\nother text", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, output string")
    got = restore(fill_in_middle(documents, 7, percent).repartition(5)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted(((i, *_expected(i, t, 7, percent)) for i, t, _ in rows), key=repr)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table_gives_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert restore(fill_in_middle(documents)).collect() == []


@pytest.mark.parametrize("marks", [("<A>", "<A>", "<B>"), ("ab", "bc", "x"), ("a", "xay", "z"), ("", "b", "c"), ("aba", "c", "d")])
def test_marks_that_could_be_confused_are_refused(marks):
    with pytest.raises(ValueError):
        Marks(*marks)
