"""Near-duplicate documents: an exact join of documents whose word shingles overlap enough.

A document is its set of five-word shingles; two documents link when the
Jaccard similarity of their sets reaches 80%.  The join loses no link:

* Exact copies are represented by one document.
* A document can only link if others hold at least 80% of its shingles.  A
  fixed fraction of all shingles, the same in every document, rules out most
  documents before whole sets are compared.
* Two sets differ in at least as many shingles as their parity sketches differ
  in bits, which rules out most pairs before they are formed.
* The remaining shingles get one global order, the rarest first.  Linked
  documents share one of the first fifth of their shingles (prefix filter).
* The order is cut into fragments.  A pair's overlap is counted in each
  fragment on its own and summed (vertical partitioning).
* Documents that share a prefix shingle are first compared with a few central
  ones.  Only those that stay unconnected are compared further, so a large
  group of near copies doesn't lead to all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm import wordarrays as wa
from retentia.llm.components import component_roots
from retentia.llm.storage import sized, stored
from retentia.llm.texts import SPACED_WORD

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: The part of all possible shingle hashes that the first filter looks at.
SAMPLED_PART = 0.3
#: 64-bit numbers in a set's parity sketch.
SKETCH_LONGS = 4
_SKETCH_TYPE = "struct<" + ",".join(f"b{i}:long" for i in range(SKETCH_LONGS)) + ">"


def _sets(found: wa.Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text: the texts' numbers, ascending, and the hashes."""
    hashes = found.hashes(lower=True)
    parts = [wa.windows(found, hashes, length)]
    for short in range(1, length):  # a shorter text is one shingle
        at, whole = wa.windows(found, hashes, short)
        lone = found.counts[found.text_of[at]] == short
        parts.append((at[lone], whole[lone]))
    at, shingles = (np.concatenate(x) for x in zip(*parts, strict=True))
    text = found.text_of[at]
    order = np.argsort(text, kind="stable")
    text, shingles = text[order], shingles[order]
    keys = wa.mix(shingles + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    again = np.flatnonzero(wa.repeated(keys))
    _, first = np.unique(keys[again], return_index=True)
    keep = np.ones(len(keys), bool)
    keep[again] = False
    keep[again[first]] = True
    return text[keep], shingles[keep]


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    bounds = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=bounds[1:])
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.view(np.int64)))


def _sampled(length: int):
    """Each text's set size and sampled shingles, as known (also held by a text nearby) or still open.

    Shingles that several texts of a slice share are passed on once, in a row
    without a document, so a very common shingle costs a row per slice.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = np.uint64(int(SAMPLED_PART * 2**64))
        for batch in batches:
            for part in wa.slices(batch):
                text, shingles = _sets(wa.words(part.column("text")), length)
                n = part.num_rows
                size = np.bincount(text, minlength=n)
                chosen = shingles < limit
                text, shingles = text[chosen], shingles[chosen]
                shared = wa.repeated(shingles)
                yield pa.RecordBatch.from_arrays([
                    pa.concat_arrays([part.column("doc_id"), pa.nulls(1, pa.int64())]),
                    pa.array(np.append(size, 0)), pa.array(np.append(np.bincount(text, minlength=n), 0)),
                    pa.array(np.append(np.bincount(text[shared], minlength=n), 0)),
                    _lists(np.concatenate([shingles[~shared], common := np.unique(shingles[shared])]),
                           np.append(np.bincount(text[~shared], minlength=n), len(common))),
                ], names=["doc_id", "n", "sampled", "known", "open"])
    return run


def _sketches(text: np.ndarray, shingles: np.ndarray, n: int) -> pa.Array:
    """Per text a row of bits: whether an odd number of its shingles falls on each bit."""
    bits = 64 * SKETCH_LONGS
    place = text * bits + (shingles & np.uint64(bits - 1)).astype(np.int64)
    odd = (np.bincount(place, minlength=n * bits) & 1).astype(np.uint8)
    longs = np.packbits(odd).view(np.int64).reshape(n, SKETCH_LONGS)
    return pa.StructArray.from_arrays([pa.array(longs[:, i]) for i in range(SKETCH_LONGS)],
                                      names=[f"b{i}" for i in range(SKETCH_LONGS)])


def _whole(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wa.slices(batch):
                text, shingles = _sets(wa.words(part.column("text")), length)
                size = np.bincount(text, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(size), _sketches(text, shingles, part.num_rows), _lists(shingles, size)],
                    names=["doc_id", "n", "sketch", "shingles"])
    return run


def exact_copies(documents: DataFrame) -> DataFrame:
    """Documents whose text another has too: doc_id and same_as, the smallest id with that text.

    Texts without a word are no copies of each other.
    """
    digests = documents.where(F.col("text").rlike(SPACED_WORD)).select("doc_id", F.md5("text").alias("digest"))
    groups = digests.groupBy("digest").agg(F.min("doc_id").alias("same_as"), F.count("*").alias("n")).where("n > 1")
    return stored(digests.join(groups, "digest").where("doc_id <> same_as").select("doc_id", "same_as"))


def _candidates(texts: DataFrame, length: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The set size of every text, and the ids of those that may have a partner."""
    sampled = stored(texts.mapInArrow(_sampled(length), "doc_id long, n long, sampled long, known long, open array<long>"))
    opened = sampled.select("doc_id", F.explode("open").alias("shingle"))
    held = (opened.withColumn("holders", F.expr("count(*) over (partition by shingle)"))
            .where("holders > 1 and doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("found")))
    sizes = sampled.where("doc_id is not null").select("doc_id", "n", "sampled", "known")
    missing = F.col("sampled") - F.col("known") - F.coalesce("found", F.lit(0))
    possible = sizes.join(held, "doc_id", "left").where((F.col("n") > 0) & (100 * missing <= (100 - percent) * F.col("n")))
    return sizes.select("doc_id", "n"), stored(possible.select("doc_id"))


def _ordered_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Per document that may link: n, and its shared shingles as (holders, shingle), the rarest first.

    central tells how widely held its shingles are; the middle of a group of
    near copies has the highest value.
    """
    places = sets.select("doc_id", "n", "sketch", F.explode("shingles").alias("shingle"))
    shared = places.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    return (places.join(shared, "shingle").groupBy("doc_id", "n", "sketch")
            .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("shared"))
            .withColumn("n_shared", F.size("shared")).where(100 * F.col("n_shared") >= percent * F.col("n"))
            .withColumn("central", F.aggregate("shared", F.lit(0.0), lambda x, s: x + F.log2(s["holders"])) / F.col("n")))


def _fragments(ordered: DataFrame) -> DataFrame:
    """The sets cut at fixed places of the global order: doc_id, fragment, part."""
    fragment = lambda s: (F.floor(F.log2(s["holders"])) * 4 + F.shiftrightunsigned(s["shingle"], 62)).cast("int")
    return (ordered.select("doc_id", F.explode("shared").alias("s")).select("doc_id", fragment(F.col("s")).alias("fragment"), "s.shingle")
            .groupBy("doc_id", "fragment").agg(F.collect_list("shingle").alias("part")))


def _can_link(n: Column, shared: Column, other_n: Column, other_shared: Column, percent: int) -> Column:
    """Whether two sets can be similar enough, by their sizes and by how much of each any other holds."""
    return (100 + percent) * F.least(shared, other_shared) >= percent * (n + other_n)


def _may_differ_so_little(n: Column, sketch: str, other_n: Column, other_sketch: str, percent: int) -> Column:
    """Whether two sets can be similar enough, by the least number of shingles that only one of them holds."""
    differing = sum((F.bit_count(F.col(f"{sketch}.b{i}").bitwiseXOR(F.col(f"{other_sketch}.b{i}")))
                     for i in range(SKETCH_LONGS)), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * (n + other_n)


def _verified(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, with set sizes a_n, b_n) that are similar enough: overlaps by fragment, summed."""
    left = fragments.select(F.col("doc_id").alias("a"), "fragment", F.col("part").alias("a_part"))
    right = fragments.select(F.col("doc_id").alias("b"), "fragment", F.col("part").alias("b_part"))
    overlap = (pairs.join(left, "a").join(right, ["b", "fragment"])
               .select("a", "b", "a_n", "b_n", F.size(F.array_intersect("a_part", "b_part")).alias("both"))
               .groupBy("a", "b", "a_n", "b_n").agg(F.sum("both").alias("both")))
    return overlap.where(100 * F.col("both") >= percent * (F.col("a_n") + F.col("b_n") - F.col("both"))).select("a", "b")


def _prefixes(ordered: DataFrame, percent: int) -> DataFrame:
    """The shingles of each document that a linked one must share one of: a row per shingle.

    Two sets that overlap in k shingles share one of the first size - k + 1 of
    each.  How large k must be depends on the partner's size, which is at least
    the smallest size found among the holders of the first, longer prefix.
    """
    longest = F.col("n_shared") - F.ceil(percent * F.col("n") / 100) + 1
    placed = stored(ordered.select("doc_id", "n", "n_shared", "central", "sketch", F.posexplode(
        F.slice("shared", F.lit(1), longest.cast("int"))["shingle"]).alias("place", "shingle")))
    smallest = placed.groupBy("shingle").agg(F.min("n").alias("least_n"), F.count("*").alias("holders")).where("holders > 1")
    partner = placed.join(smallest, "shingle").groupBy("doc_id").agg(F.min("least_n").alias("partner_n"))
    partner_n = F.greatest("partner_n", F.ceil(percent * F.col("n") / 100))
    needed = F.ceil(percent * (F.col("n") + partner_n) / (100 + percent) - 1e-6)
    return (placed.join(partner, "doc_id").where(F.col("place") <= F.col("n_shared") - needed)
            .select("doc_id", "n", "n_shared", "central", "sketch", "shingle"))


def _pairs(members: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Hubs with the members of other components that share a shingle with them, as a < b with set sizes."""
    first = F.col("doc_id") < F.col("hub")
    return (members.join(hubs, "shingle")
            .where((F.col("component") != F.col("hub_component"))
                   & _can_link(F.col("n"), F.col("n_shared"), F.col("hub_n"), F.col("hub_shared"), percent)
                   & _may_differ_so_little(F.col("n"), "sketch", F.col("hub_n"), "hub_sketch", percent))
            .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"),
                    F.when(first, F.col("n")).otherwise(F.col("hub_n")).alias("a_n"),
                    F.when(first, F.col("hub_n")).otherwise(F.col("n")).alias("b_n")))


def _connected(ordered: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """doc_id and component_id of the documents that link with a smaller one.

    Each round compares some holders of a prefix shingle, its hubs, with all
    others, and then leaves the hubs out there.  A shingle is done with once
    its remaining holders are connected.  In the first round the hub is the most
    central holder; later there are more and more, taken from outside the
    shingle's largest component.
    """
    members = stored(_prefixes(ordered, percent))
    roots = None
    hubs_each = 1
    while True:
        placed = members.withColumn("component", F.col("doc_id")) if roots is None else (
            members.join(roots.select(F.col("node").alias("doc_id"), "root"), "doc_id", "left")
            .withColumn("component", F.coalesce("root", "doc_id")).drop("root"))
        if roots is not None:
            sizes = roots.groupBy(F.col("root").alias("component")).agg(F.count("*").alias("size"))
            placed = placed.join(sizes, "component", "left")
        else:
            placed = placed.withColumn("size", F.lit(0))
        shingles = (placed.groupBy("shingle").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least_n"),
            F.max(F.struct(F.coalesce("size", F.lit(0)), "component"))["component"].alias("main")).where("low < high"))
        reach = (100 + percent) * F.col("n_shared") >= percent * (F.col("n") + F.col("least_n"))
        open_members = stored(placed.join(shingles, "shingle").where(reach)
                              .select("shingle", "doc_id", "n", "n_shared", "central", "sketch", "component", "main"))
        outside = open_members if roots is None else open_members.where("component <> main")
        hubs = stored(outside.groupBy("shingle", F.pmod(F.xxhash64("doc_id"), F.lit(hubs_each)).alias("of"))
                      .agg(F.max(F.struct("central", -F.col("doc_id")))["col2"].alias("hub"))
                      .select("shingle", (-F.col("hub")).alias("doc_id")))
        if hubs.isEmpty():
            break
        centre = open_members.join(hubs, ["shingle", "doc_id"]).select(
            "shingle", F.col("doc_id").alias("hub"), F.col("n").alias("hub_n"), F.col("n_shared").alias("hub_shared"),
            F.col("sketch").alias("hub_sketch"), F.col("component").alias("hub_component"))
        pairs = _pairs(open_members, centre, percent).distinct()
        links = _verified(stored(pairs), fragments, percent)
        if roots is not None:
            links = links.union(roots.select("node", "root"))
        roots = component_roots(links)
        members = stored(open_members.join(hubs, ["shingle", "doc_id"], "left_anti").select("doc_id", "n", "n_shared", "shingle", "central", "sketch"))
        hubs_each *= 64
    return roots if roots is not None else stored(hubs.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("root")))


def near_duplicates(documents: DataFrame, length: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that it reaches by links.

    Words stand between white space, with A to Z in lower case.  A text of
    fewer than length words is one shingle; a null text or one without words
    has none and links with nothing.  doc_id must be unique and not null.
    """
    documents = documents.select("doc_id", "text")
    copies = exact_copies(documents)
    distinct = documents.join(sized(copies.select("doc_id")), "doc_id", "left_anti")
    sizes, possible = _candidates(distinct, length, percent)
    sets = stored(distinct.join(sized(possible), "doc_id").mapInArrow(_whole(length), f"doc_id long, n long, sketch {_SKETCH_TYPE}, shingles array<long>"))
    ordered = stored(_ordered_sets(sets, percent))
    roots = _connected(ordered, stored(_fragments(ordered)), percent)
    found = (sizes.join(roots.select(F.col("node").alias("doc_id"), "root"), "doc_id", "left")
             .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id")))
    found = stored(found)
    same = copies.join(found.withColumnRenamed("doc_id", "same_as"), "same_as").select("doc_id", "n_shingles", "component_id")
    return found.unionByName(same)


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
