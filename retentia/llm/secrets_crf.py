"""Secret scans: fixed patterns, and a conditional random field that finds secrets the patterns miss.

The patterns mark assignments, access keys and long hexadecimal strings.  The
linear-chain model tags each word as the begin of a secret, inside one or
outside, from the word's shape, its neighbours and how much code the text
holds.  It learns from a bounded number of texts, with the patterns' finds as
labels, and is decoded by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm import wordarrays as wa

#: Texts that the model learns from, the first by a hash of their id.
TRAINING_TEXTS = 4000
#: Training looks at this many words around each find, and at as many elsewhere.
CONTEXT = 12
KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_NEIGHBOURS = 1 << 12
_SHAPES = 1 << 12
_LETTER, _CAPITAL, _DIGIT, _JOINER, _OTHER, _HIGH = (1 << i for i in range(6))
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[128:] = _HIGH
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123] = _DIGIT, _CAPITAL, _LETTER
_CLASS[np.frombuffer(b"+/_=-", np.uint8)] = _JOINER
_CLASS[[0x20, *range(0x09, 0x0E)]] = 0
OUTSIDE, BEGIN, INSIDE = range(3)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """The patterns' finds as (start, end, kind), the end exclusive, in order of start, then kind."""
    spans = [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _features(found: wa.Words) -> np.ndarray:
    """For each word the numbers of its active features, one per column."""
    n = len(found.start)
    if not n:
        return np.zeros((0, 5), np.int32)
    classes = _CLASS[found.data]
    kinds = np.bitwise_or.reduceat(classes, found.start).astype(np.int64)
    change = np.append(classes[1:] != classes[:-1], False)
    changes = np.add.reduceat(change.astype(np.int32), found.start)
    length = found.end - found.start
    shape = kinds | np.minimum(np.log2(length).astype(np.int64), 7) << 6 | np.minimum(changes // 3, 7) << 9
    hashes = (found.hashes(lower=True) & np.uint64(_NEIGHBOURS - 1)).astype(np.int64)
    first = np.zeros(n, bool)
    first[found.first[:-1][found.counts > 0]] = True
    before = np.where(first, 0, np.roll(hashes, 1))
    second = np.where(first | np.roll(first, 1), 0, np.roll(hashes, 2))
    after = np.where(np.roll(first, -1), 0, np.roll(hashes, -1))
    code = wa.per_text((kinds & _DIGIT > 0) & (kinds & (_LETTER | _CAPITAL) > 0), found.first)
    share = np.minimum(np.log2(1 + 1000 * code / np.maximum(found.counts, 1)).astype(np.int64), 15)
    columns = [shape, before, second, after, np.repeat(share, found.counts)]
    starts = np.cumsum([0, _SHAPES, _NEIGHBOURS, _NEIGHBOURS, _NEIGHBOURS])
    return np.stack([c + s for c, s in zip(columns, starts, strict=True)], axis=1).astype(np.int32)


N_FEATURES = _SHAPES + 3 * _NEIGHBOURS + 16


def _labels(found: wa.Words, texts: list[str]) -> np.ndarray:
    """Words that hold a secret's value by the patterns, as BEGIN, or INSIDE after another such word."""
    secret = np.zeros(len(found.start), bool)
    for i, text in enumerate(texts):
        values = [m.span(2) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        values += [m.span() for p in (_ACCESS, _HEX) for m in p.finditer(text)]
        for start, end in values:
            at = found.offsets[i] + len(text[:start].encode())
            stop = at + len(text[start:end].encode())
            secret[np.searchsorted(found.end, at, "right"):np.searchsorted(found.start, stop)] = True
    follows = np.append(False, secret[:-1])
    return np.where(secret, np.where(follows, INSIDE, BEGIN), OUTSIDE)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


def fit(documents: DataFrame, texts: int = TRAINING_TEXTS, steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Weights per feature and tag, and per pair of successive tags, at the greatest penalised likelihood."""
    ids = documents.where("text is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wa.slices(batch):
                found = wa.words(part.column("text"))
                features, tags = _features(found), _labels(found, part.column("text").to_pylist())
                at = np.union1d(np.flatnonzero(tags) - CONTEXT // 2, np.arange(CONTEXT, len(tags), 40 * CONTEXT))
                at = at[(at >= 0) & (at + CONTEXT <= len(tags))]
                rows = at[:, None] + np.arange(CONTEXT)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(features[rows].reshape(len(at), -1)), pa.list_(pa.int32())),
                     pa.array(list(tags[rows]), pa.list_(pa.int64()))], names=["features", "tags"])

    table = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").mapInArrow(run, "features array<int>, tags array<long>").toArrow()
    weights, moves = np.zeros((N_FEATURES, 3)), np.zeros((3, 3))
    if not table.num_rows:
        return weights, moves
    tags = np.array(table["tags"].to_pylist())
    features = np.array(table["features"].to_pylist()).reshape(len(tags), CONTEXT, -1)
    order = np.lexsort(features.reshape(len(tags), -1).T[:24])
    return _train(features[order], tags[order], weights, moves, steps)


def _train(features: np.ndarray, tags: np.ndarray, weights: np.ndarray, moves: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    n, length, _ = features.shape
    flat = features.reshape(n * length, -1)
    wanted = np.eye(3)[tags]
    wanted_moves = np.einsum("nti,ntj->ij", wanted[:, :-1], wanted[:, 1:])
    squares, move_squares = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(steps):
        scores = weights[features].sum(axis=2)
        ahead, back = np.zeros((length, n, 3)), np.zeros((length, n, 3))
        ahead[0] = scores[:, 0]
        for t in range(1, length):
            ahead[t] = scores[:, t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            back[t] = _log_sum(moves + (scores[:, t + 1] + back[t + 1])[:, None, :], 2)
        whole = _log_sum(ahead[-1], 1)
        given = np.exp(ahead + back - whole[None, :, None]).transpose(1, 0, 2)
        joint = sum(np.exp(ahead[t][:, :, None] + moves + (scores[:, t + 1] + back[t + 1])[:, None, :] - whole[:, None, None]).sum(0)
                    for t in range(length - 1))
        miss = ((given - wanted) / n).reshape(n * length, 3)
        slope = np.stack([np.bincount(flat.ravel(), np.repeat(miss[:, k], flat.shape[1]), N_FEATURES) for k in range(3)], 1) + 1e-5 * weights
        move_slope = (joint - wanted_moves) / n + 1e-5 * moves
        squares += slope**2
        move_squares += move_slope**2
        weights = weights - 0.5 * slope / np.sqrt(squares)
        moves = moves - 0.5 * move_slope / np.sqrt(move_squares)
    return weights, moves


def viterbi(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    """The best tags of one sequence by the words' scores and the moves between tags."""
    best, back = scores[0].tolist(), []
    step = moves.tolist()
    for row in scores[1:].tolist():
        sources = [max(range(3), key=lambda i, j=j: best[i] + step[i][j]) for j in range(3)]
        best = [best[i] + step[i][j] + row[j] for j, i in enumerate(sources)]
        back.append(sources)
    tags = [max(range(3), key=best.__getitem__)]
    for sources in reversed(back):
        tags.append(sources[tags[-1]])
    return tags[::-1]


def tag(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The best tags of all texts; text i has the scores first[i] up to first[i + 1].

    A word whose lead for OUTSIDE is larger than the moves on both sides can
    ever make up for is outside in every best sequence.  Such words cut the
    texts into short stretches that are decoded one by one.
    """
    tags = np.zeros(len(scores), np.int64)
    slack = 2 * (moves.max() - moves.min())
    unsure = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= slack)
    text = np.searchsorted(first, unsure, "right") - 1
    stretches = np.split(unsure, np.flatnonzero((np.diff(unsure) > 1) | (np.diff(text) > 0)) + 1) if len(unsure) else []
    for places in stretches:
        i = np.searchsorted(first, places[0], "right") - 1
        start, stop = max(places[0] - 1, first[i]), min(places[-1] + 2, first[i + 1])
        part = scores[start:stop].copy()
        for edge in {0, len(part) - 1}:
            if start + edge not in (places[0], places[-1]):
                part[edge, 1:] = -1e9  # the sure word next to the stretch
        tags[start:stop] = np.maximum(tags[start:stop], viterbi(part, moves))
    return tags


def find_secrets(documents: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per document: doc_id and spans, an array of (kind, start, end) in order of start, then kind.

    start and end count characters, the end exclusive.  The model's spans are
    those that don't overlap a pattern's.  A null text counts as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, moves = shared.value
        for batch in batches:
            for part in wa.slices(batch):
                found = wa.words(part.column("text"))
                features = _features(found)
                scores = sum(weights[features[:, k]] for k in range(features.shape[1])) if len(features) else np.zeros((0, 3))
                tags = tag(scores, moves, found.first)
                begins = np.flatnonzero((tags > 0) & ((tags == BEGIN) | (np.append(0, tags[:-1]) == 0)))
                text_of = np.searchsorted(found.first, begins, "right") - 1
                more: dict[int, list[tuple[int, int]]] = {}
                for word, i in zip(begins.tolist(), text_of.tolist(), strict=True):
                    last = word
                    while last + 1 < found.first[i + 1] and tags[last + 1] == INSIDE:
                        last += 1
                    more.setdefault(i, []).append((found.start[word] - found.offsets[i], found.end[last] - found.offsets[i]))
                spans = []
                for i, text in enumerate(part.column("text").to_pylist()):
                    own = pattern_spans(text or "")
                    if i in more:
                        data = text.encode()
                        extra = [(len(data[:a].decode()), len(data[:b].decode()), 3) for a, b in more[i]]
                        own = sorted(own + [s for s in extra if all(s[1] <= o[0] or s[0] >= o[1] for o in own)],
                                     key=lambda s: (s[0], s[2]))
                    spans.append([{"kind": KINDS[k], "start": a, "end": b} for a, b, k in own])
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def _is(kind: str):
    return lambda k: k == kind


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document, with counts and a digest of the patterns' finds."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    found = find_secrets(documents, fit(documents))
    base = F.filter("spans", lambda s: s["kind"] != "model")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(F.size(F.filter("spans.kind", _is(k))).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
