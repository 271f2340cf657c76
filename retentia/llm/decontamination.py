"""Benchmark decontamination: finds passages of benchmark items in documents.

An item matters in windows of ten consecutive words (an item with fewer words
is one window).  A document can hold a window only if it holds every shingle of
it, so it is enough to look for the window's rarest shingle: shingles are
counted over all documents, each window is filed under its rarest one, and the
documents' shingles are joined with those.  A match fixes where the window would
begin; windows that would stick out of the document are dropped, and the rest
are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentia.llm.storage import BROADCAST_ROWS, sized, stored
from retentia.llm.texts import NOT_PLAIN, lower_ascii, words

WINDOW_WORDS = 10
SHINGLE_WORDS = 3


def _words(text: str) -> Column:
    return words(lower_ascii(F.col(text)), NOT_PLAIN)


def _shingles(texts: DataFrame, lengths: list[int], *keep: str) -> DataFrame:
    """Every place pos of words with the hashes of the shingles that begin there, one row for each length.

    A text without words gives one row for pos null.
    """
    # the outer form: the plain one would have the words split twice, to leave out empty texts beforehand
    placed = texts.select(*keep, "words", F.posexplode_outer("words").alias("pos", "word"))
    hashed = [F.when(F.col("pos") + n <= F.size("words"), F.xxhash64(
        F.lit(n), "word", *(F.get("words", F.col("pos") + i) for i in range(1, n)))) for n in lengths]
    return placed.select(*keep, "pos", F.size("words").alias("n_words"),
                         hashed[0].alias("shingle") if len(hashed) == 1 else F.explode(F.array(*hashed)).alias("shingle"))


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The distinct windows of all items: window (its hash), window_words and the ids of the items that hold it."""
    split = items.select("item_id", _words("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    windows = (split.withColumn("start", F.explode(starts))
               .select("item_id", F.slice("words", F.col("start"), window_words).alias("window_words")))
    return (windows.groupBy("window_words").agg(F.collect_set("item_id").alias("item_ids"))
            .withColumn("window", F.xxhash64("window_words")))


def _shingle_hits(documents: DataFrame, shingles: DataFrame, lengths: list[int]) -> DataFrame:
    """Where the documents hold one of the shingles: doc_id, n_words, pos, shingle.

    Each document also has a row without a shingle at least, which tells its
    n_words.  The shingles are sent to the documents in blocks of bounded size.
    """
    texts = documents.select("doc_id", _words("text").alias("words"))
    placed = _shingles(texts, lengths, "doc_id")
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    blocks = max(1, -(-shingles.count() // BROADCAST_ROWS))
    hits = None
    for block in range(blocks):
        part = shingles.where(F.pmod("shingle", F.lit(blocks)) == block).select(F.col("shingle").alias("hit"))
        found = placed.join(F.broadcast(part), F.col("shingle") == F.col("hit"), "left").where(F.col("hit").isNotNull() | first)
        found = found.select("doc_id", "n_words", "pos", F.col("hit").alias("shingle"))
        hits = found if hits is None else hits.unionByName(found)
    return stored(hits)


def window_matches(documents: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """Every occurrence of an item's window in a document, and every document's number of words.

    The first table has doc_id, start (counted in words from 0), n_words and
    item_ids; the second doc_id and n_words.  Words are runs of letters, digits
    and characters beyond ASCII, with A to Z in lower case.  Null texts have no
    words; items without words match nothing.
    """
    windows = stored(item_windows(items, window_words))
    short = F.least(F.size("window_words"), F.lit(SHINGLE_WORDS))
    lengths = sorted(r[0] for r in windows.select(short.alias("n")).distinct().collect())  # at most SHINGLE_WORDS values
    tokens = stored(_shingles(windows.select("window", F.col("window_words").alias("words")), lengths or [SHINGLE_WORDS], "window")
                    .where("shingle is not null"))
    hits = _shingle_hits(documents, stored(tokens.select("shingle").distinct()), lengths or [SHINGLE_WORDS])
    counts = hits.where("shingle is not null").groupBy("shingle").agg(F.count("*").alias("in_documents"))
    keys = (tokens.join(counts, "shingle", "left").groupBy("window")
            .agg(F.min(F.struct(F.coalesce("in_documents", F.lit(0)).alias("in_documents"), "shingle", "pos", "n_words")).alias("key"))
            .where("key.in_documents > 0")  # a window can't occur if one of its shingles doesn't
            .select("window", "key.shingle", F.col("key.pos").alias("offset"), F.col("key.n_words").alias("length")))
    start = F.col("pos") - F.col("offset")
    candidates = (hits.join(keys, "shingle").where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
                  .select("doc_id", "window", start.alias("start"))
                  .join(windows.select("window", "window_words", "item_ids"), "window")
                  .groupBy("doc_id").agg(F.collect_list(F.struct("start", "window_words", "item_ids")).alias("candidates")))
    same = lambda c: F.slice("words", c["start"] + 1, F.size(c["window_words"])) == c["window_words"]
    candidates = stored(candidates)
    matches = (documents.select("doc_id", "text").join(sized(candidates.select("doc_id")), "doc_id").join(candidates, "doc_id")
               .select("doc_id", "candidates", _words("text").alias("words"))
               .select("doc_id", F.explode(F.filter("candidates", same)).alias("m"))
               .select("doc_id", "m.start", F.size("m.window_words").alias("n_words"), "m.item_ids"))
    return matches, hits.groupBy("doc_id").agg(F.max("n_words").cast("long").alias("n_words"))


def contamination(documents: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per document: n_words, n_hit (words inside an occurrence of a window) and item_ids, null if there are none.

    Items with equal ids count once; an item without an id counts as hits but
    not among the ids.
    """
    matches, sizes = window_matches(documents, items, window_words)
    matches = stored(matches)
    stop = F.col("start") + F.col("n_words")
    earlier = Window.partitionBy("doc_id").orderBy("start", "n_words").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(stop - F.greatest("start", F.coalesce(F.max(stop).over(earlier), F.lit(0))), F.lit(0))
    hits = (matches.select("doc_id", "start", "n_words").distinct().withColumn("fresh", fresh)
            .groupBy("doc_id").agg(F.sum("fresh").alias("n_hit")))
    ids = (matches.select("doc_id", F.explode("item_ids").alias("item_id"))
           .groupBy("doc_id").agg(F.collect_set("item_id").alias("item_ids")))
    return (sizes.join(hits, "doc_id", "left").join(ids, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), "item_ids"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How far every document overlaps with benchmark items, and with which."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    ids = F.coalesce(F.transform("item_ids", lambda i: i.cast("string")), F.array().cast("array<string>"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(ids), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
