"""Cross-entropy difference: how much more a text resembles a target corpus than the corpus at large.

Two word-pair models, one of the target texts and one of all texts, have the
same form and share one vocabulary.  Their counts cover every text and every
word and pair, told apart by 64-bit hashes.  A text's score is the mean over its
words of the target model's loss minus the background model's; the lower, the
closer to the target.

The models are as large as the corpus needs and never in one place.  Texts are
dealt into parts, and the hashes into ranges.  Each part sends every range the
words and pairs that it holds, once, with their counts.  The range adds them up
over all parts and answers with the sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm import wordarrays as wa
from retentia.llm.storage import sized, stored

#: Bytes of text in a part, and bytes of text for each range of hashes; both bound what a task holds at once.
PART_BYTES, RANGE_BYTES = 8_000_000, 8_000_000
#: How many observations the single-word model is worth against the pairs that follow a word.
BACKOFF = 20.0

#: A part's own counts fit into 32 bits; their sums may not.
_HELD = "part long, pairs boolean, range long, target array<int>, background array<int>, keys binary"
_COUNTS = "part long, pairs boolean, range long, target array<long>, background array<long>"


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table[name].chunks) if table.num_rows else pa.array([], table.schema.field(name).type)


def _grams(texts: pa.Array) -> tuple[wa.Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words, their hashes, the places of words that follow another, and the hashes of those pairs."""
    found = wa.words(texts)
    hashes = found.hashes(lower=True)
    first, pairs = wa.windows(found, hashes, 2)
    return found, hashes, first + 1, pairs


def _packed(keys: np.ndarray) -> bytes:
    """Ascending keys as the steps between them, byte by byte of equal weight, so that their many high zeros compress."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64)
    return np.cumsum(steps.ravel(), dtype=np.uint64)


def _held(bits: int):
    """The distinct words and pairs of a part with their counts: a row per range of hashes, in ascending order."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def run(part: pa.Table) -> pa.Table:
        found, hashes, second, pairs = _grams(_column(part, "text"))
        chosen = _column(part, "is_target").to_numpy(zero_copy_only=False)[found.text_of]
        tables = []
        for is_pair, grams, mine in ((False, hashes, chosen), (True, pairs, chosen[second])):
            keys, at = np.unique(grams, return_inverse=True)
            at_edges = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]]).astype(np.int32)
            bounds, lists = pa.array(at_edges), [*(np.bincount(x, minlength=len(keys)).astype(np.int32) for x in (at[mine], at))]
            n = 1 << bits
            tables.append(pa.table({
                "part": pa.array(np.full(n, part["part"][0].as_py())), "pairs": pa.array(np.full(n, is_pair)), "range": pa.array(np.arange(n)),
                **{c: pa.ListArray.from_arrays(bounds, pa.array(x)) for c, x in zip(("target", "background"), lists, strict=True)},
                "keys": pa.array([_packed(keys[a:b]) for a, b in zip(at_edges, at_edges[1:], strict=False)])}))
        return pa.concat_tables(tables)
    return run


def _summed(held: pa.Table) -> pa.Table:
    """The counts of a range's words or pairs over all parts, in each part's order; a row without a part has the totals."""
    lists = {c: _column(held, c) for c in ("target", "background")}
    keys, at = np.unique(np.concatenate([_unpacked(k) for k in held["keys"].to_pylist()]), return_inverse=True)
    bounds = np.append(0, np.cumsum(lists["target"].value_lengths().to_numpy()))
    bounds = pa.array(np.append(bounds, bounds[-1] + 2).astype(np.int32))
    columns = {"part": pa.concat_arrays([_column(held, "part"), pa.nulls(1, pa.int64())])}
    for c in ("pairs", "range"):
        columns[c] = pa.concat_arrays([_column(held, c), _column(held, c)[:1]])
    for c in ("target", "background"):
        sums = np.bincount(at, lists[c].flatten().to_numpy(), len(keys)).astype(np.int64)
        columns[c] = pa.ListArray.from_arrays(bounds, pa.array(np.append(sums[at], [sums.sum(), len(keys)])))
    return pa.table(columns)


def _scored(totals: dict[str, int], vocabulary: int):
    """Each text's mean losses, from a part's texts and the counts of its words and pairs."""
    def run(part: pa.Table, counts: pa.Table) -> pa.Table:
        found, hashes, second, pairs = _grams(_column(part, "text"))
        counts = counts.sort_by([("pairs", "ascending"), ("range", "ascending")])
        words, word_at = np.unique(hashes, return_inverse=True)
        pair_at = np.unique(pairs, return_inverse=True)[1] + len(words)
        means = []
        for model, total in totals.items():
            times = _column(counts, model).flatten().to_numpy()
            single = times[word_at]
            p = (single + 1.0) / (total + vocabulary)
            p[second] = (times[pair_at] + BACKOFF * p[second]) / (single[second - 1] + BACKOFF)
            sums = np.append(0.0, np.cumsum(-np.log(p)))
            means.append(np.diff(sums[found.first]) / np.maximum(found.counts, 1))
        empty = found.counts == 0
        return pa.table([_column(part, "doc_id"), pa.array(found.counts), *(pa.array(x, mask=empty) for x in (*means, means[0] - means[1]))],
                        names=["doc_id", "n_words", "target_loss", "background_loss", "difference"])
    return run


def score(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """Per document: n_words, target_loss and background_loss (means per word) and their difference.

    targets holds the doc_id of the target texts; ids may repeat or be unknown.
    Texts without words have null losses.  Without target texts the target
    model knows nothing and gives every word the same loss.
    """
    texts = documents.select("doc_id", "text")
    size = int(texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0])
    bits = max(1, (size // RANGE_BYTES).bit_length())
    chosen = sized(stored(targets.select("doc_id").distinct().withColumn("is_target", F.lit(True))))
    parts = (texts.join(chosen, "doc_id", "left").fillna({"is_target": False})
             .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(size // PART_BYTES + 1))).groupBy("part"))
    held = parts.applyInArrow(_held(bits), _HELD)
    counts = stored(held.groupBy("pairs", "range").applyInArrow(_summed, _COUNTS))
    # a row of totals holds the number of words and of different words
    target, background, vocabulary = counts.where("part is null and not pairs").agg(
        *(F.coalesce(F.sum(c), F.lit(0)) for c in (F.col("target")[0], F.col("background")[0], F.col("background")[1]))).first()
    return parts.cogroup(counts.where("part is not null").groupBy("part")).applyInArrow(
        _scored({"target": target, "background": background}, vocabulary),
        "doc_id long, n_words long, target_loss double, background_loss double, difference double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by its likeness to those labelled as good and not toxic."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return score(spark.read.parquet(f"{root}/documents.parquet"), labels.where("quality = 1 and toxic = 0"))
