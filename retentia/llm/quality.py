"""Quality rules: counts that every text must satisfy, and a classifier trained on labelled texts.

The classifier is a logistic regression over hashed word and character
n-grams.  A text's features are the relative frequencies of its single words,
word pairs and four-byte pieces, so long and short texts compare.  It is fitted
on a bounded number of labelled texts; a held-out part of them calibrates its
scores to probabilities.  Texts are then scored in Arrow batches against a
fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm import wordarrays as wa

#: Labelled texts used to fit the classifier, the first by a hash of their id.
TRAINING_ROWS = 3000
#: Hash slots of each kind of n-gram.
SLOTS = 1 << 17
#: Features worked through at once while fitting.
BLOCK_FEATURES = 250_000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: A text is kept if its calibrated probability of being good is at least this.
MIN_PROBABILITY = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


@dataclass(frozen=True)
class QualityModel:
    """Weights per n-gram slot, and the calibration probability = 1 / (1 + exp(-(slope * score + offset)))."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.offset, -500, 500)))


def text_counts(found: wa.Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """The counts that the fixed rules use, one value per text."""
    data = found.data
    letters = ((data & 0xC0) != 0x80) & ~wa._IS_SPACE[data]
    at, windows = wa.windows(found, hashes, REPEAT_WINDOW)
    text_of = found.text_of.astype(np.uint64)
    twice = at[wa.repeated(wa.mix(windows + text_of[at] * np.uint64(0x9E3779B97F4A7C15)))]
    return {
        "n_words": found.counts,
        "word_chars": wa.per_text(letters, found.offsets),
        "n_symbols": wa.per_text(_SYMBOL[data], found.offsets),
        "n_dup_lines": _repeated_lines(found),
        "n_repeat_words": wa.per_text(wa.covered(len(hashes), twice, REPEAT_WINDOW), found.first),
    }


def _repeated_lines(found: wa.Words) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of it."""
    breaks = np.flatnonzero(found.data == 10)
    start = np.union1d(found.offsets[:-1], breaks + 1)
    text = np.searchsorted(found.offsets, start, "right") - 1
    n_texts = len(found.offsets) - 1
    keep = text < n_texts
    start, text = start[keep], text[keep]
    stop = np.minimum(np.append(breaks, len(found.data))[np.searchsorted(breaks, start)], found.offsets[text + 1])
    has_word = np.searchsorted(found.start, stop) > np.searchsorted(found.start, start)
    start, stop, text = start[has_word], stop[has_word], text[has_word]
    lines = wa.Words(found.data, found.offsets, start, stop, found.first).hashes()
    keys = wa.mix(lines + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(keys, return_index=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return np.bincount(text[later], minlength=n_texts)


def _ngrams(found: wa.Words, hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words, word pairs and four-byte pieces: the slots of all texts in a row, and each text's bounds there."""
    slot = np.uint64(SLOTS - 1)
    at, pairs = wa.windows(found, hashes, 2)
    data = found.data.astype(np.uint32)
    pieces = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24 if len(data) > 3 else data[:0]
    pieces = (pieces * np.uint32(0x9E3779B1)) >> np.uint32(32 - (SLOTS.bit_length() - 1))
    # a text's pieces begin in it; the last three bytes begin none
    return [
        ((hashes & slot).astype(np.int64), found.first),
        ((pairs & slot).astype(np.int64) + SLOTS, np.searchsorted(at, found.first)),
        (pieces.astype(np.int64) + 2 * SLOTS, np.minimum(found.offsets, len(pieces))),
    ]


def _scores(found: wa.Words, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    total = np.zeros(len(found.offsets) - 1)
    for slots, bounds in _ngrams(found, hashes):
        sums = np.zeros(len(slots) + 1)
        np.cumsum(weights[slots], out=sums[1:])
        total += np.diff(sums[bounds]) / np.maximum(np.diff(bounds), 1)
    return total


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's n-gram slots with their relative frequencies."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            found = wa.words(row.column("text"))
            parts = [np.unique(slots, return_counts=True) for slots, _ in _ngrams(found, found.hashes())]
            slots = np.concatenate([s for s, _ in parts]).astype(np.int32)
            share = np.concatenate([c / max(c.sum(), 1) for _, c in parts]).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [row.column("doc_id"), row.column("quality"), pa.array([slots]), pa.array([share])],
                names=["doc_id", "quality", "slots", "share"])


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit and calibrate on up to rows labelled texts; None if the labels don't hold both classes.

    labels has doc_id and quality (1 good, 0 bad).  Rows without a label are
    left out.  Every fifth text is held out for the calibration.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    features = texts.mapInArrow(_features, "doc_id long, quality int, slots array<int>, share array<float>")
    fitted = features.repartition(1).mapInArrow(_fitted, "weights binary, slope double, offset double").first()
    return fitted and QualityModel(np.frombuffer(fitted["weights"], np.float32), fitted["slope"], fitted["offset"])


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model of all rows, whose number is bounded; none if they don't hold both classes."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held).sort_by("doc_id")
    held.clear()
    good = table["quality"].to_numpy().astype(float)
    if len(set(good)) < 2:
        return
    slots, share = (pa.concat_arrays(table[c].chunks) for c in ("slots", "share"))
    del table
    model = _fit(slots.flatten().to_numpy(), share.flatten().to_numpy(), slots.value_lengths().to_numpy(), good)
    yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.slope]), pa.array([model.offset])],
                                     names=["weights", "slope", "offset"])


def _fit(slots: np.ndarray, share: np.ndarray, lengths: np.ndarray, good: np.ndarray, steps: int = 80) -> QualityModel:
    """Gradient steps over all texts, worked through in blocks so that little is held beside the features."""
    train = np.arange(len(good)) % 5 > 0
    if len(set(good[train])) < 2 or len(set(good[~train])) < 2:
        train[:] = True
    balance = np.where(good > 0, 0.5 / max(good[train].sum(), 1), 0.5 / max((1 - good)[train].sum(), 1)) * train
    weights, squares, bias = np.zeros(3 * SLOTS, np.float32), np.full(3 * SLOTS, 1e-12, np.float32), 0.0
    bounds = np.append(0, np.cumsum(lengths))
    blocks = np.unique(np.append(np.searchsorted(bounds, np.arange(0, bounds[-1], BLOCK_FEATURES)), len(good)))
    score = np.zeros(len(good))
    for _ in range(steps):
        miss = (balance * (1 / (1 + np.exp(-np.clip(score + bias, -50, 50))) - good)).astype(np.float32)
        slope = 1e-7 * weights
        for first, last in zip(blocks, blocks[1:], strict=False):
            part = slice(bounds[first], bounds[last])
            slope += np.bincount(slots[part], share[part] * np.repeat(miss[first:last], lengths[first:last]), len(weights))
        squares += slope * slope
        weights -= 2.0 * slope / np.sqrt(squares)
        bias -= float(miss.sum())
        for first, last in zip(blocks, blocks[1:], strict=False):
            part = slice(bounds[first], bounds[last])
            row = np.repeat(np.arange(last - first), lengths[first:last])
            score[first:last] = np.bincount(row, weights[slots[part]] * share[part], last - first)
    held = ~train if (~train).any() else train
    return QualityModel(weights, *_calibrate(score[held], good[held]))


def _calibrate(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from scores to probabilities, by Newton's method.

    The targets are drawn in from 0 and 1 by the class sizes, so that classes
    which the scores separate fully still give a finite curve.
    """
    n_good, n_bad = good.sum(), (1 - good).sum()
    target = np.where(good > 0, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    scale = score.std() or 1.0
    x = np.stack([(score - score.mean()) / scale, np.ones(len(score))])
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(curve @ x, -50, 50)))
        step = np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-6 * np.eye(2), x @ (target - p))
        curve += np.clip(step, -2, 2)
    slope = float(curve[0] / scale)
    return slope, float(curve[1] - slope * score.mean())


def judge(documents: DataFrame, model: QualityModel | None, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Per document: the counts, base_failed, kept and probability.

    A document fails the fixed rules with fewer than 20 words, or with over 30%
    of its words in eight-word windows that it repeats.  A null text counts as
    empty and fails.  Without a model the fixed rules decide alone and the
    probability is null.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in wa.slices(batch):
                found = wa.words(part.column("text"))
                hashes = found.hashes()
                counts = text_counts(found, hashes)
                failed = (counts["n_words"] < MIN_WORDS) | (
                    100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
                if model is None:
                    probability, kept = pa.nulls(part.num_rows, pa.float64()), ~failed
                else:
                    p = model.probability(_scores(found, hashes, model.weights))
                    probability, kept = pa.array(p), ~failed & (p >= min_probability)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS),
                     pa.array(failed), pa.array(kept), probability],
                    names=["doc_id", *COUNTS, "base_failed", "kept", "probability"])

    schema = f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean, probability double"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document with a classifier fitted on the labelled ones."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return judge(documents, fit(documents, spark.read.parquet(f"{root}/labels.parquet")))
