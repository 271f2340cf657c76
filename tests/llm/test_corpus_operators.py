"""The corpus operators against plain Python versions, on small tables with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retentia.llm import (
    chat_preferences, decontamination, html_wrapper, language_model, line_dedup, mixing, ngram_join, quality, secrets_crf,
    substring_dedup,
)

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented prose with copies, near copies, shared passages, empty, null and long texts."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mi", "né", "Ru", "su") for b in ("ta", "ri", "vo", "wen", "x")]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, base = prose(50), prose(120)
    out: list[str | None] = [None, "", " \n\t ", "one", "Two words", "two  words", prose(5000)]
    out += [base, base, base.upper()]
    for i in range(8):  # near copies with a few words changed
        words = base.split(" ")
        for _ in range(i // 2):
            words[rng.randrange(len(words))] = f"new{i}"
        out.append(" ".join(words))
    out += [f"{prose(30)}\n{passage}\n{prose(20)}" for _ in range(6)]
    return out + [prose(rng.randrange(10, 200)) for _ in range(15)] + ["", " \n\t "]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).withColumn("n_words", F.lit("clash")).withColumn("start", F.lit(None).cast("int"))


def _lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _rows(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select(*columns).collect()}


def test_near_duplicates_equal_all_pairs(documents, texts):
    sets = []
    for text in texts:
        w = SPACED.findall(_lower(text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    found = _rows(ngram_join.near_duplicates(documents), "doc_id", "n_shingles", "component_id")
    assert found == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_repeated_passages_equal_counted_windows(documents, texts):
    words = [SPACED.findall(t or "") for t in texts]
    times = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    expected = {}
    for doc, w in enumerate(words):
        gone = {i + k for i in range(len(w) - 34) if times[tuple(w[i:i + 35])] > 1 for k in range(35)}
        expected[doc] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    assert _rows(substring_dedup.remove_repeats(documents), "doc_id", "n_words", "n_removed", "kept") == expected


def test_rows_with_one_id_are_searched_apart(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")  # invented words
    rows = [(1, f"{a} end", None), (1, "short", None), (1, f"{b} {c}", None), (2, f"start {a}", None), (3, c, None), (3, c, None), (None, "x", None)]
    got = sorted(map(tuple, substring_dedup.remove_repeats(spark.createDataFrame(rows, DOCUMENTS)).collect()), key=repr)
    assert got == sorted([(1, 61, 60, "end"), (1, 1, 0, "short"), (1, 120, 60, b), (2, 61, 60, "start"), (3, 60, 60, ""), (3, 60, 60, ""), (None, 1, 0, "x")], key=repr)


def test_contamination_equals_window_search(spark, documents, texts):
    items = [(1, texts[20]), (2, "two WORDS"), (3, None), (4, "..."), (4, texts[7]), (5, texts[7])]
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t or ""))
    windows = {}
    for item, text in items:
        w = plain(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    expected = {}
    for doc, text in enumerate(texts):
        w, hit, ids = plain(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    ids |= found
        expected[doc] = (len(w), len(hit), sorted(ids))
    out = decontamination.contamination(documents, spark.createDataFrame(items, "item_id long, text string"))
    found = {k: (n, h, sorted(i or [])) for k, (n, h, i) in _rows(out, "doc_id", "n_words", "n_hit", "item_ids").items()}
    assert found == expected


def test_mix_meets_its_targets_and_repeats_nothing_too_often(documents, texts):
    sizes, pieces = mixing.mix(documents, block_words=16)
    size = _rows(sizes, "doc_id", "size", "source_size", "target")
    taken = Counter()
    for r in pieces.collect():
        taken[r["doc_id"]] += r["n_words"]
    assert {k: v[0] for k, v in size.items()} == {i: len(SPACED.findall(t or "")) for i, t in enumerate(texts)}
    assert all(taken[d] <= 3 * size[d][0] for d in size)
    by_source = {}
    for doc, (_, whole, target) in size.items():
        by_source.setdefault((whole, target), []).append(taken[doc])
    assert sum(t for _, t in by_source) == pytest.approx(sum(w for w, _ in by_source))
    assert all(sum(v) == round(target) and target <= 3 * whole + 1e-6 for (whole, target), v in by_source.items())
    again = mixing.mix(documents, block_words=16)[1]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, pieces.collect()))


def _shared_again(sizes: list[int], weights: list[float]) -> list[float]:
    """Targets by sharing what sources above their limit can't take, until none is above it."""
    targets, full = [0.0] * len(sizes), set()
    while True:
        left = sum(sizes) - sum(3 * sizes[i] for i in full)
        rest = [i for i in range(len(sizes)) if i not in full]
        for i in rest:
            targets[i] = left * weights[i] / sum(weights[j] for j in rest)
        above = {i for i in rest if targets[i] > 3 * sizes[i]}
        if not above:
            return targets
        for i in above:
            targets[i] = 3.0 * sizes[i]
        full |= above


@pytest.mark.parametrize("sizes", [[25, 50, 125], [125, 50, 25], [1, 1000, 1, 1, 7], [10], [5, 5, 5, 400, 5, 90]])
def test_targets_equal_repeated_sharing_and_are_met(spark, sizes):
    names = [f"s{i}" for i in range(len(sizes) - 1)] + [None]  # made-up sources, null last
    documents = spark.createDataFrame([(i, " ".join(["w"] * n), name) for i, (n, name) in enumerate(zip(sizes, names, strict=True))], DOCUMENTS)
    found, pieces = mixing.mix(documents, block_words=8)
    expected = _shared_again(sizes, [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sizes))])
    assert [t for (t,) in (_rows(found, "doc_id", "target")[i] for i in range(len(sizes)))] == pytest.approx(expected)
    taken = _rows(pieces.groupBy("doc_id").agg(F.sum("n_words").alias("n")), "doc_id", "n")
    assert [taken.get(i, (0,))[0] for i in range(len(sizes))] == [int(t + 0.5) for t in expected]


@pytest.mark.parametrize("n", [1, 2, 3, 10, 330, 1024, 4096, 13650])
def test_blocks_are_permuted_anew_in_every_lap(spark, n):
    laps = spark.range(3).withColumnRenamed("id", "lap").crossJoin(spark.range(n)).withColumn("n", F.lit(n).cast("long"))
    got = laps.select("lap", "id", mixing._permuted(F.col("id"), F.col("n"), F.xxhash64("lap")).alias("to")).orderBy("lap", "id").collect()
    orders = [[r.to for r in got if r.lap == lap] for lap in range(3)]
    assert all(sorted(o) == list(range(n)) for o in orders)
    if n > 300:
        assert len({tuple(o) for o in orders}) == 3
        assert all(len({(b - a) % n for a, b in zip(o, o[1:])}) > n / 4 for o in orders)  # no fixed step


def test_pieces_of_a_mix_hold_the_texts_words(documents, texts):
    _, pieces = mixing.mix(documents, block_words=16)
    for r in mixing.with_text(pieces, documents).collect():
        words = SPACED.findall(texts[r["doc_id"]])
        assert r["text"] == " ".join(words[r["first_word"]:r["first_word"] + r["n_words"]])


def test_boilerplate_lines_go_where_they_are_common(spark):
    rows = [(i, f"Menu\nbody {i}\n\nbody {i}" if i < 8 else None, "a") for i in range(9)]
    rows += [(10, "Menu\nother", "b"), (11, "Menu", None), (12, "", "a")]
    out = _rows(line_dedup.remove_boilerplate(spark.createDataFrame(rows, DOCUMENTS), "source"), "doc_id", "text", "n_lines", "n_removed")
    assert out[3] == ("body 3\n\nbody 3", 4, 1)
    assert out[8] == (None, 0, 0) and out[12] == ("", 1, 0)
    assert out[10] == ("Menu\nother", 2, 0) and out[11] == ("Menu", 1, 0)


def test_copies_of_a_page_keep_their_lines(spark):
    rows = [(i, "Menu\nsame\ntext" if i < 10 else f"Menu\nbody {i}", "a") for i in range(30)]
    out = _rows(line_dedup.remove_boilerplate(spark.createDataFrame(rows, DOCUMENTS), "source"), "doc_id", "text")
    assert out == {i: ("same\ntext" if i < 10 else f"body {i}",) for i in range(30)}


def test_near_copies_of_a_page_keep_their_lines(spark):
    # made-up pages: 3 of 20, and then a third of 90, are one text with another line changed in each
    text = [f"line {i} of the copied text {'x' * i}" for i in range(12)]
    for n, copies in ((20, 3), (90, 30)):
        near = [[*text[:i % 12], f"changed {i}", *text[i % 12 + 1:]] for i in range(copies)]
        rows = [(i, "\n".join(["Menu", *lines]), "a") for i, lines in enumerate(near)]
        rows += [(i, f"Menu\nbody {i}\nmore {i}", "a") for i in range(copies, n)]
        clash = spark.createDataFrame(rows, DOCUMENTS).withColumns({"n_lines": F.lit("clash"), "n_removed": F.lit(-1), "site_key": F.lit(1)})
        out = _rows(line_dedup.remove_boilerplate(clash, "source"), "doc_id", "text", "n_removed")
        assert all(out[i] == ("\n".join(lines), 1) for i, lines in enumerate(near)) and out[n - 1] == (f"body {n - 1}\nmore {n - 1}", 1)


def test_small_sites_lose_their_menu(spark):
    rows = [(i, f"Menu\nbody {i}", "four pages" if i < 4 else "two pages") for i in range(6)]
    out = _rows(line_dedup.remove_boilerplate(spark.createDataFrame(rows, DOCUMENTS), "source"), "doc_id", "text")
    assert out == {i: (f"body {i}" if i < 4 else f"Menu\nbody {i}",) for i in range(6)}


def test_quality_model_tells_held_out_texts_apart(spark, data_dir):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    known = labels.where("doc_id % 2 = 0")
    judged = quality.judge(documents, quality.fit(documents, known)).join(labels.where("doc_id % 2 = 1"), "doc_id")
    right = judged.where("not base_failed").agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.97


def test_quality_rules_without_labels(documents, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.fit(documents, labels) is None
    out = _rows(quality.judge(documents, None), "doc_id", "n_words", "base_failed", "kept")
    assert out[0] == (0, True, False) and out[7] == (120, False, True)


def test_language_model_prefers_texts_like_its_target(spark):
    rows = [(i, f"red green blue red green {i}" if i % 2 else f"cat dog bird cat dog {i}", "s") for i in range(40)] + [(99, None, "s")]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    out = _rows(language_model.score(documents, documents.where("doc_id % 2 = 1 and doc_id < 20")), "doc_id", "difference")
    assert max(v[0] for k, v in out.items() if k % 2 and k != 99) < min(v[0] for k, v in out.items() if k % 2 == 0)
    assert out[99] == (None,)


def test_language_model_equals_plain_counts(documents, texts, monkeypatch):
    monkeypatch.setattr(language_model, "PART_BYTES", 5_000)
    monkeypatch.setattr(language_model, "RANGE_BYTES", 10_000)
    words = [SPACED.findall(_lower(t or "")) for t in texts]
    losses = []
    for chosen in ([w for i, w in enumerate(words) if i % 3 == 0], words):
        single, pairs = Counter(x for w in chosen for x in w), Counter(x for w in chosen for x in zip(w, w[1:]))
        p = lambda x: (single[x] + 1) / (single.total() + len({x for w in words for x in w}))
        loss = lambda a, x: -math.log(p(x) if a is None else (pairs[a, x] + 20 * p(x)) / (single[a] + 20))
        losses.append([sum(map(loss, [None, *w], w)) / len(w) if w else None for w in words])
    found = _rows(language_model.score(documents, documents.where("doc_id % 3 = 0")), "doc_id", "n_words", "target_loss", "background_loss")
    assert found == {i: (len(w), *(x[i] if x[i] is None else pytest.approx(x[i]) for x in losses)) for i, w in enumerate(words)}


def test_secret_model_learns_the_patterns_finds(spark):
    # the keys below are made up for this test
    rng = random.Random(1)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32))
    rows = [(i, f'some plain words here then token = "{key()}" and more plain words follow after it {i}' * (i % 3), "s") for i in range(300)]
    model = secrets_crf.fit(spark.createDataFrame(rows, DOCUMENTS))
    odd = [(1, 'some plain words here then "' + key()[:20].upper().replace("A", "a") + '" and more plain words', "s"), (2, None, "s"), (3, "", "s")]
    found = _rows(secrets_crf.find_secrets(spark.createDataFrame(rows[:9] + [(1000 + i, t, s) for i, t, s in odd], DOCUMENTS), model), "doc_id", "spans")
    assert [s["kind"] for s in found[1][0]] == ["assign", "hex"]
    assert found[1002] == ([],) and found[1003] == ([],)


def test_viterbi_with_cuts_equals_plain_viterbi():
    import numpy as np

    rng = np.random.default_rng(3)
    scores, moves = rng.normal(0, 3, (200, 3)), rng.normal(0, 1, (3, 3))
    scores[:, 0] += 4
    first = np.array([0, 70, 70, 200])
    plain = [t for a, b in zip(first, first[1:]) if b > a for t in secrets_crf.viterbi(scores[a:b], moves)]
    assert secrets_crf.tag(scores, moves, first).tolist() == plain


def test_preferences_share_the_longest_equal_start(spark):
    # invented chat turns
    turn = "array<struct<role:string,text:string>>"
    ask, good, bad = ("user", "Hi"), ("assistant", "Hello"), ("assistant", "No")
    rows = [(1, [ask, good], [ask, bad]), (2, [ask], [ask]), (3, None, [ask]), (4, [good], [bad])]
    out = _rows(chat_preferences.format_preferences(spark.createDataFrame(rows, f"id int, chosen {turn}, rejected {turn}")),
                "id", "prompt_turns", "prompt", "chosen", "rejected")
    assert out[1][:2] == (1, "<|im_start|>user\nHi<|im_end|>\n")
    assert [tuple(x) for x in out[1][2]] == [("<|im_start|>assistant\n", False), ("Hello<|im_end|>\n", True)]
    assert out[2][0] == 1 and out[2][2] == out[2][3] == []
    assert out[3][0] == 0 and len(out[3][3]) == 2 and out[4][0] == 0


def test_wrapper_finds_the_article_without_a_named_element(spark):
    page = lambda i: (f"<html><body><div class='top'>Our site since 1999</div><nav>Home {i}</nav><div id='x'><h1>Title {i}</h1>"
                      f"<p>Text&nbsp;of <b>page</b>s {i} &amp; more<p>Second  part {i * 7}</div><div class='sidebar'>Buy {i}</div>"
                      f"<script>var a = '<p>{i}</p>'</script><!-- {i} --></body>")
    rows = [(i, "http://a.example/x", page(i)) for i in range(30)] + [(90, None, None), (91, "http://b.example", ""), (92, "http://b.example", "5 < 6")]
    out = _rows(html_wrapper.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id", "text")
    assert out[4] == ("Title 4 Text of pages 4 & more Second part 28",)
    assert out[90] == ("",) and out[91] == ("",) and out[92] == ("5 < 6",)


@pytest.mark.parametrize("tag", ["main", "div"])
def test_wrapper_keeps_title_lead_and_end_beside_the_largest_part(spark, tag):
    page = lambda i: (f"<body><div class=top>Our site</div><{tag}><h1>Title {i}</h1><div class=lead>Lead {i}</div>"
                      f"<div class=content><p>{f'Long text {i} ' * 50}</p></div><div class=end>End {i}</div></{tag}></body>")
    rows = [(i, f"http://{'a' if i else 'b'}.example/x", page(i)) for i in range(30)]
    out = _rows(html_wrapper.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id", "text")
    whole = lambda i: " ".join([f"Title {i} Lead {i}", *[f"Long text {i}"] * 50, f"End {i}"])
    assert {i: out[i][0] for i in range(1, 30)} == {i: whole(i) for i in range(1, 30)}
    assert out[0][0].endswith(whole(0))


@pytest.mark.parametrize("inner", ["<article>{}</article>", "<main><div class='post no-comments'>{}</div></main>", "<p>{}</p>"])
def test_wrapper_reads_an_article_inside_an_element_named_after_its_neighbour(spark, inner):
    text = lambda i: f"Title {i} and a text {i} that is longer than what stands beside it"
    page = lambda i: (f"<body><div class='content has-sidebar'>{inner.format(text(i))}<div class=sidebar>Buy {i}</div></div>"
                      f"<div class=related>Next {i}</div></body>")
    rows = [(i, "http://a.example/x", page(i)) for i in range(30)]
    out = _rows(html_wrapper.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id", "text")
    assert out == {i: (text(i),) for i in range(30)}


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert ngram_join.near_duplicates(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert decontamination.contamination(none, items).count() == 0
    assert decontamination.contamination(documents, items).where("n_hit > 0").count() == 0
    assert mixing.mix(none)[1].count() == 0
    assert line_dedup.remove_boilerplate(none, "source").count() == 0
    assert language_model.score(none, none).count() == 0
    assert secrets_crf.find_secrets(none, secrets_crf.fit(none)).count() == 0
    assert html_wrapper.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
