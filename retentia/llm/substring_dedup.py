"""Repeated passages: removes words inside windows of words that occur more than once.

Repeats are found level by level.  Only windows that are repeated at one length
are extended to twice that length, until the wanted length is reached or no
candidate is left.  Before the last level it is enough to look at a sample: of
all shorter windows inside a wanted window, the one with the smallest hash.  Two
equal passages have the same one, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm import wordarrays as wa
from retentia.llm.storage import sized, stored

MIN_WORDS = 35
#: The first level looks at windows of at least this length.
FIRST_WORDS = 16
_LAST = np.uint64(2**64 - 1)


def _levels(length: int, first: int = FIRST_WORDS) -> list[int]:
    """Window lengths from short to length, each at most twice its predecessor."""
    levels = [length]
    while levels[0] >= 2 * first:
        levels.insert(0, (levels[0] + 1) // 2)
    return levels


def _sliding(values: np.ndarray, span: int, least, fill) -> np.ndarray:
    """The least (or greatest) of each value and the span - 1 that follow it."""
    width, out = 1, values
    while width < span:
        step = min(width, span - width)
        out = least(out, np.append(out[step:], np.full(min(step, len(out)), fill, np.uint64))[: len(out)])
        width += step
    return out


def _window_hashes(found: wa.Words, hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the window at each word; the largest value where a text has no room for one."""
    out = np.full(len(hashes), _LAST)
    at, values = wa.windows(found, hashes, length)
    out[at] = np.minimum(values, _LAST - np.uint64(1))
    return out


def _has_room(found: wa.Words, length: int) -> np.ndarray:
    return np.repeat(found.first[1:], found.counts) - np.arange(len(found.start)) >= length


def _places(positions: pa.Array, found: wa.Words) -> np.ndarray:
    """Positions within the texts as places in the array of words."""
    lists = positions.cast(pa.large_list(pa.int32())).fill_null([]) if positions.null_count else positions
    counts = np.diff(lists.offsets.to_numpy())
    return lists.flatten().to_numpy().astype(np.int64) + np.repeat(found.first[:-1], counts)


def _search(level: int, levels: list[int]):
    """Windows of one level inside passages that the level before left over, as known repeats or still open.

    Windows that are repeated among the texts at hand are known to be, and go
    on once, in a row without a document, for the sake of texts elsewhere.
    """
    target, length = levels[-1], levels[level]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wa.slices(batch):
                found = wa.words(part.column("text"))
                hashes = found.hashes()
                live = _has_room(found, target)
                if level:
                    span = target - levels[level - 1] + 1
                    before = _window_hashes(found, hashes, levels[level - 1])
                    again = np.full(len(before), _LAST)
                    at = _places(part.column("positions"), found)
                    again[at] = before[at]
                    live &= _sliding(again, span, np.minimum, _LAST) == _sliding(before, span, np.minimum, _LAST)
                span = target - length + 1
                windows = _window_hashes(found, hashes, length)
                smallest = np.where(live, _sliding(windows, span, np.minimum, _LAST), np.uint64(0))
                reach = _sliding(smallest[::-1], span, np.maximum, 0)[::-1]
                at = np.flatnonzero((windows == reach) & (windows != _LAST))
                text, windows = found.text_of[at], windows[at]
                place = (at - found.first[text]).astype(np.int32)
                shared = wa.repeated(windows)
                common = np.unique(windows[shared])
                n = part.num_rows
                known, opened = (np.append(np.bincount(text[x], minlength=n), 0) for x in (shared, ~shared))
                opened[-1] = len(common)
                lists = lambda values, counts: pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(values))
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([part.column("row"), pa.nulls(1, part.column("row").type)]), lists(place[shared], known),
                    lists(np.append(place[~shared], np.zeros(len(common), np.int32)), opened),
                    lists(np.append(windows[~shared], common).view(np.int64), opened),
                ], names=["row", "known", "open", "hashes"])
    return run


def _keyed(documents: DataFrame) -> DataFrame:
    """row, which is equal only for rows equal in id and text, with both."""
    return documents.select(F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")).alias("row"), "doc_id", "text")


def repeated_windows(documents: DataFrame, length: int = MIN_WORDS) -> DataFrame:
    """Per text with repeats: row (doc_id and a hash of the text) and positions, where windows of length words begin that occur again.

    Words stand between white space and count unchanged.  A repeat may lie in
    the same document and may overlap.  Null texts have no words.
    """
    levels = _levels(length)
    documents = _keyed(documents).select("row", "text")
    texts = documents
    for level in range(len(levels)):
        found = stored(texts.mapInArrow(_search(level, levels), "row struct<id: long, text: long>, known array<int>, open array<int>, hashes array<long>"))
        opened = found.select("row", F.explode(F.arrays_zip("open", "hashes")).alias("w")).select("row", "w.open", "w.hashes")
        again = (opened.withColumn("times", F.expr("count(*) over (partition by hashes)")).where("times > 1 and row is not null")
                 .groupBy("row").agg(F.collect_list("open").alias("again")))
        none = F.array().cast("array<int>")
        repeats = stored(found.where("row is not null").select("row", "known").join(again, "row", "left")
                         .select("row", F.concat("known", F.coalesce("again", none)).alias("positions")).where("size(positions) > 0").dropDuplicates(["row"]))
        texts = documents.join(sized(repeats.select("row")), "row").join(repeats, "row")
    return repeats


def remove_repeats(documents: DataFrame, length: int = MIN_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept, the other words joined by one space.

    A word goes if any window of length words that covers it occurs again, the
    first occurrence included.  Texts without words keep nothing.  Rows with one
    id are documents of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wa.slices(batch):
                found = wa.words(part.column("text"))
                gone = wa.covered(len(found.start), _places(part.column("positions"), found), length)
                data, kept = found.data.tobytes(), []
                for i in range(part.num_rows):
                    here = slice(found.first[i], found.first[i + 1])
                    all_words = data[found.offsets[i]:found.offsets[i + 1]].split()
                    kept.append(b" ".join(w for w, x in zip(all_words, gone[here].tolist(), strict=True) if not x)
                                if gone[here].any() else b" ".join(all_words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found.counts), pa.array(wa.per_text(gone, found.first)),
                     pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    repeats = repeated_windows(documents, length)
    ids = sized(repeats.select("row"))
    texts = _keyed(documents)
    whole = texts.join(ids, "row", "left_anti").withColumn("positions", F.array().cast("array<int>"))
    cut = texts.join(ids, "row").join(repeats, "row")
    return whole.unionByName(cut).mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur elsewhere, as a digest."""
    kept = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
