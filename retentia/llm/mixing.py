"""Mixing sources to target weights in fixed-length blocks.

The texts of a source, in a fixed order, form one long run of words that is cut
into blocks.  A mix is a number of output shards whose slots each hold one
block.  Every slot of a source lands in a random shard, so the sources' counts
in a shard follow a multinomial draw, while each source's total is exact.  The
slots of a source pass through a pseudorandom permutation of its block numbers,
again and again if the source is repeated, and are joined with the blocks by
number.  All randomness is a hash of the seed, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentia.llm.storage import stored
from retentia.llm.texts import word_count, words

BLOCK_WORDS = 128
SHARD_SLOTS = 4096
#: The largest number of times that a source is repeated.
MAX_REPEATS = 3
WEIGHTS = (5, 2, 1)
#: At most the square root of all numbers lies outside a permutation's range, so this many turns are never all needed.
_TURNS = 64
_CHUNK = 8192


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Per source: its place in the order of names (null last), source_size and target.

    sizes has source and size.  Weights are dealt to the sources in order,
    again from the start when they run out.  The targets share the sum of all
    sizes by weight; a source stops at max_repeats times its size and what it
    can't take goes to the others by weight.  Filling the sources in the order
    in which they reach their limits gives the same targets as dealing out the
    excess again until none is above its limit.  There is one row per source,
    so the windows here sort source names only.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    dealt = F.array(*(F.lit(float(w)) for w in weights))
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("source_no", F.row_number().over(order) - 1)
              .withColumn("weight", F.get(dealt, F.col("source_no") % len(weights)))
              .withColumn("limit", max_repeats * F.col("source_size")))
    full = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    used = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - full) / (F.sum("weight").over(everything) - used)
    return (totals.withColumn("level", level)
            .withColumn("open_level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(
                F.col("limit") / F.col("weight"), "source_no", "level"))).over(everything)["level"])
            .select("source", "source_no", "source_size",
                    F.coalesce(F.least("limit", F.col("open_level") * F.col("weight")), "limit").alias("target")))


def _offsets(documents: DataFrame, n_buckets: int) -> DataFrame:
    """Where each document begins in its source's run of words.

    Documents are ordered by a hash bucket, then id.  Running sums go over the
    bucket totals and then within each bucket, so no task sorts a whole source.
    """
    bucketed = documents.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets)))
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (bucketed.groupBy("source_no", "bucket").agg(F.sum("size").alias("bucket_size"))
              .select("source_no", "bucket", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("bucket_start")))
    within = Window.partitionBy("source_no", "bucket").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (bucketed.join(starts, ["source_no", "bucket"])
            .withColumn("start", F.col("bucket_start") + F.sum("size").over(within) - F.col("size"))
            .drop("bucket", "bucket_start"))


def _slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """The mix's slots: shard, source_no, slot, the block that each takes, and the words still wanted there.

    A source's blocks are visited in laps.  Only its last block may be short and it ends each
    lap, so the words before any slot are known and the last slot is cut to the target.
    """
    wanted, size = F.round("target").cast("long"), F.col("source_size")
    counted = (targets.where("source_size > 0").withColumn("wanted", wanted)
               .withColumn("blocks", F.ceil(size / block_words))
               .withColumn("slots", F.expr("wanted div source_size") * F.col("blocks") + F.ceil((F.col("wanted") % size) / block_words)))
    shards = counted.agg(F.greatest(F.ceil(F.sum("slots") / shard_slots), F.lit(1)).alias("shards"))
    chunks = (counted.where("slots > 0").crossJoin(F.broadcast(shards))  # one row: the number of shards
              .withColumn("chunk", F.explode(F.expr(f"sequence(0, (slots - 1) div {_CHUNK})")))
              .repartition("source_no", "chunk"))
    slot = chunks.withColumn("slot", F.explode(F.expr(
        f"sequence(chunk * {_CHUNK}, least((chunk + 1) * {_CHUNK}, slots) - 1)")))
    lap, place, whole = F.expr("slot div blocks"), F.expr("slot % blocks"), F.expr(f"source_size div {block_words}")
    return slot.select(
        F.pmod(F.xxhash64(F.lit(seed), "source_no", "slot"), "shards").alias("shard"), "source_no", "slot",
        F.when(place < whole, _permuted(place, whole, F.xxhash64(F.lit(seed), "source_no", lap))).otherwise(place).alias("block"),
        (F.col("wanted") - lap * size - place * block_words).alias("room"))


def _permuted(place: Column, n: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0 ... n - 1 for each seed.

    Numbers are written as two digits, and each digit in turn is shifted by a hash
    of the other (a Feistel network).  The few results from n on are permuted again until
    they fall below it; on average that takes hardly more than one turn.
    """
    low = F.ceil(F.sqrt(n))
    high = F.ceil(n / low)

    def turn(x: Column) -> Column:
        a, b = F.floor(x / low), x % low
        for i in range(2):
            a = F.pmod(a + F.pmod(F.xxhash64(seed, b, F.lit(2 * i)), high), high)
            b = F.pmod(b + F.pmod(F.xxhash64(seed, a, F.lit(2 * i + 1)), low), low)
        return (a * low + b).cast("long")

    return F.aggregate(F.sequence(F.lit(1), F.lit(_TURNS)), turn(place), lambda x, _: F.when(x < n, x).otherwise(turn(x)))


def mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS,
        block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Mix documents (doc_id, source, text) and return (sizes, pieces).

    sizes has a row per document: doc_id, size in words, source_size and
    target.  pieces has the mix: shard, source_no, slot, block, and of each
    document in that block doc_id, first_word, and n_words.  Each source gives
    exactly its target, rounded to a word.  No word is taken more than
    max_repeats times (rounded up).  A null or empty text has no words and gives no piece;
    a null source is a source like any other.  An empty table gives empty
    results.
    """
    known = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = stored(source_targets(known, weights, max_repeats))
    same = known["source"].eqNullSafe(targets["source"])
    sizes = known.join(targets, same).select("doc_id", "size", "source_no", "source_size", "target")
    n_buckets = int(known.count() ** 0.5) + 1
    placed = _offsets(sizes.where("size > 0").select("doc_id", "source_no", "size"), n_buckets)
    spans = (placed.withColumn("block", F.explode(F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
        .withColumn("first_word", F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)))
        .withColumn("n_words", F.least((F.col("block") + 1) * block_words - F.col("start"), "size") - F.col("first_word"))
        .select("source_no", "block", "doc_id", "start", "first_word", "n_words"))
    slots = stored(_slots(targets, block_words, shard_slots, seed))  # so that the join is planned by their size
    within = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    pieces = (slots.join(spans, ["source_no", "block"]).withColumn("n_words", F.least("n_words", F.col("room") - within))
              .where("n_words > 0").drop("room", "start"))
    return sizes.drop("source_no"), pieces


def with_text(pieces: DataFrame, documents: DataFrame) -> DataFrame:
    """The pieces of a mix with the words that each holds, joined by one space."""
    about = [c for c in pieces.columns if c != "doc_id"]
    taken = pieces.groupBy("doc_id").agg(F.collect_list(F.struct(*about)).alias("pieces"))  # as many as the text has blocks
    piece = lambda all_words, p: F.struct(*[p[c].alias(c) for c in about], F.array_join(
        F.slice(all_words, (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")), " ").alias("text"))
    # the outer list, of one element, has each text split once
    cut = F.transform(F.array(words(F.col("text"))), lambda all_words: F.transform("pieces", lambda p: piece(all_words, p)))
    return documents.select("doc_id", "text").join(taken, "doc_id").select("doc_id", F.inline(cut[0]))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all documents takes."""
    sizes, pieces = mix(spark.read.parquet(f"{root}/documents.parquet"))
    taken = pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return sizes.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
