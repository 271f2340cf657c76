"""Quality by nearest neighbours: labelled texts vote on every document in a latent-semantic space.

A text's terms are its hashed three-byte pieces and the shapes of its words
(length, first and last character, and whether it repeats the word before).
Their weighted counts are projected onto the main directions of the labelled
texts.  The labelled vectors, bounded in number, are sent to every task, which
multiplies them with its documents block by block: every cosine is computed, so
the neighbours are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm import wordarrays as wa

#: Labelled texts that vote, the first by a hash of their id.
LABELLED_ROWS = 4000
DIMENSIONS = 64
NEIGHBOURS = 15
#: A neighbour's vote weighs its cosine to this power.
NEARNESS = 4
#: From this share of good votes on a text is predicted to be good.
MIN_SCORE = 0.3

_PIECE_BITS = 11
_PIECES = 1 << _PIECE_BITS
#: 128 shapes of words, and one term that only texts without words have.
_SHAPES = 129
_BLOCK = 512
#: Classes of characters by their first byte: other, digit, upper case, lower case or beyond ASCII.
_CLASS = np.zeros(256, np.int64)
for _letters, _class in ((b"0123456789", 1), (bytes(range(65, 91)), 2), (bytes([*range(97, 123), *range(128, 256)]), 3)):
    _CLASS[list(_letters)] = _class


def _terms(texts: pa.Array) -> np.ndarray:
    """The square roots of how often each text has each term."""
    found = wa.words(texts)
    n, data, text_of = len(texts), found.data, found.text_of
    codes = data.astype(np.uint32)
    pieces = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    slots = (pieces * np.uint32(0x9E3779B1)) >> np.uint32(32 - _PIECE_BITS)
    piece_text = np.repeat(np.arange(n), np.diff(found.offsets))[: len(slots)]

    hashes = found.hashes()
    repeats = np.zeros(len(hashes), np.int64)
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
    length = np.minimum(np.ceil(np.log2(found.end - found.start)).astype(np.int64), 3)
    shape = ((repeats * 4 + length) * 4 + _CLASS[data[found.start]]) * 4 + _CLASS[data[found.end - 1]]

    counted = [np.bincount(piece_text * _PIECES + slots, minlength=n * _PIECES).reshape(n, _PIECES),
               np.bincount(text_of * _SHAPES + shape, minlength=n * _SHAPES).reshape(n, _SHAPES)]
    counted[1][:, -1] = found.counts == 0
    return np.sqrt(np.hstack(counted), dtype=np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    """Each row at length 1; rows of zeros stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _weighted(terms: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Terms weighted by rarity; pieces and shapes count alike."""
    terms = terms * rarity
    return np.hstack([_unit(terms[:, :_PIECES]), _unit(terms[:, _PIECES:])])


@dataclass(frozen=True)
class LabelledSpace:
    """Term weights, the projection onto the latent directions, and the labelled texts' vectors with their labels."""

    rarity: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    good: np.ndarray

    def place(self, terms: np.ndarray) -> np.ndarray:
        return _unit(_weighted(terms, self.rarity) @ self.projection)

    def vote(self, vectors: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """The share of good votes among the nearest labelled texts, all that tie for the last place included.

        A text that resembles none gets the share of all labelled texts; 0.5 without any.
        """
        if not len(self.good):
            return np.full(len(vectors), 0.5)
        cosine = vectors @ self.vectors.T
        last = min(neighbours, len(self.good))
        least = np.partition(cosine, -last, axis=1)[:, [-last]]
        weight = np.where(cosine >= least - 1e-6, np.maximum(cosine, 0) ** NEARNESS, 0).astype(float)
        total = weight.sum(axis=1)
        return np.where(total > 1e-9, weight @ self.good / np.maximum(total, 1e-9), self.good.mean())


def _latent_directions(rows: np.ndarray, dimensions: int) -> np.ndarray:
    """The leading right singular vectors of rows, by repeated multiplication with a random start."""
    dimensions = min(dimensions, *rows.shape)
    basis = np.random.default_rng(0).normal(size=(rows.shape[1], min(dimensions + 10, *rows.shape))).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    return (basis @ np.linalg.svd(rows @ basis, full_matrices=False)[2].T)[:, :dimensions]


def fit(documents: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS, dimensions: int = DIMENSIONS) -> LabelledSpace:
    """Place up to rows labelled texts in their latent space.

    labels has doc_id and quality (1 good, 0 bad); rows with another or no label are left out.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wa.slices(batch):
                for at in range(0, part.num_rows, _BLOCK):
                    block = part.slice(at, _BLOCK)
                    terms = [row.tobytes() for row in _terms(block.column("text"))]
                    yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("quality"), pa.array(terms, pa.binary())],
                                                     names=["doc_id", "quality", "terms"])

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    table = texts.mapInArrow(run, "doc_id long, quality int, terms binary").toArrow().sort_by("doc_id")
    terms = np.frombuffer(b"".join(table["terms"].to_pylist()), np.float32).reshape(-1, _PIECES + _SHAPES)
    rarity = (np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))) + 1).astype(np.float32)
    good = table["quality"].to_numpy().astype(float)
    if not len(good):
        return LabelledSpace(rarity, np.zeros((len(rarity), 1), np.float32), np.zeros((0, 1), np.float32), good)
    weighted = _weighted(terms, rarity)
    projection = _latent_directions(weighted, dimensions)
    return LabelledSpace(rarity, projection, _unit(weighted @ projection), good)


def score(documents: DataFrame, space: LabelledSpace, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Per document: doc_id and score, from 0 to 1, the higher the likelier good.

    Only the text counts.  Null and empty texts are compared with labelled texts without words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(space)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wa.slices(batch):
                for at in range(0, part.num_rows, _BLOCK):
                    block = part.slice(at, _BLOCK)
                    votes = shared.value.vote(shared.value.place(_terms(block.column("text"))), neighbours)
                    yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(votes)], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def neighbour_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by labelled ones; a fifth of the ids, by checksum, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    return score(documents, fit(documents, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))
