"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both tokenizers spell the same bytes, so their tokens are aligned by where they
end.  Most stretches are one-to-one: with the index shift between the two
sequences fixed, ends are compared in runs of doubling length, and a whole run
is taken at once.  Where the ends part, the tokens are walked one by one until
both end together again, which gives the shift for the next run.

How often two ids are linked over the whole corpus says how firmly they belong
together, for example to carry embeddings over from one vocabulary to the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retentia.llm import wordarrays as wa
from retentia.llm.storage import BROADCAST_ROWS, stored


#: How the byte-level vocabulary's texts are split before their bytes are merged.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass(frozen=True)
class Encoders:
    """A byte-level BPE (a JSON file whose ids follow the order of its merges) and a sentencepiece model, as file contents.

    They travel to the executors, which need no copy of the files, and are loaded once per Python worker.
    """

    byte_level: bytes
    pieces: bytes

    @classmethod
    def read(cls, byte_level: str, pieces: str) -> Encoders:
        with open(byte_level, "rb") as a, open(pieces, "rb") as b:
            return cls(a.read(), b.read())

    def __getstate__(self) -> dict[str, bytes]:
        return {"byte_level": self.byte_level, "pieces": self.pieces}  # not what was loaded from them

    @cached_property
    def _a(self) -> tiktoken.Encoding:
        ranks = {spelled: i for i, spelled in enumerate(self.bytes_a) if spelled}
        return tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def bytes_a(self) -> list[bytes]:
        """The bytes of each id: the entries write bytes that aren't visible characters as letters from U+0100 on."""
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in set(shown)]
        byte_of = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
        file = json.loads(self.byte_level)
        entries = file["model"]["vocab"]
        spelled = [b""] * (max(entries.values()) + 1)
        for entry in entries.keys() - {t["content"] for t in file["added_tokens"]}:
            spelled[entries[entry]] = bytes(byte_of[c] for c in entry)
        return spelled

    @cached_property
    def bytes_b(self) -> list[bytes]:
        return [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))]

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([len(x) for x in spelled]) for spelled in (self.bytes_a, self.bytes_b))

    def encode(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Both sequences of ids per text; none where the pieces don't spell a space and the text, as bytes always do."""
        out = []
        for text, b in zip(texts, self._b.encode([t or "" for t in texts], num_threads=1), strict=True):
            same = text and f" {text}".encode() == b"".join([self.bytes_b[i] for i in b])
            out.append((self._a.encode_ordinary(f" {text}"), b) if same else ([], []))
        return out


def _one_to_one(a: list[int], b: list[int], at: int, shift: int) -> int:
    """How many tokens from a[at] and b[at + shift] on end at the same places, found in runs of doubling length."""
    begin, size = at, 1
    while (run := a[at:at + size]) == b[at + shift:at + shift + size]:
        at += len(run)
        if len(run) < size:
            return at - begin
        size *= 2
    while size > 1:  # the first difference lies in the last run
        size //= 2
        if a[at:at + size] == b[at + shift:at + shift + size]:
            at += size
    return at - begin


def links(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Positions of all pairs of tokens that share bytes, in order, from where the tokens end.

    No token may be empty, and the last ones must end together.
    """
    at_a: list[int] = []
    at_b: list[int] = []
    i = shift = 0
    while i < len(a):
        run = _one_to_one(a, b, i, shift)
        at_a.extend(range(i, i + run))
        at_b.extend(range(i + shift, i + shift + run))
        i += run
        j = i + shift
        together = i == len(a)
        while not together:
            at_a.append(i)
            at_b.append(j)
            end_a, end_b = a[i], b[j]
            together = end_a == end_b
            i += end_a <= end_b
            j += end_b <= end_a
        shift = j - i
    return at_a, at_b


def _lists(bounds: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values)


def _aligned(texts: list[str | None], encoders: Encoders) -> list[pa.Array]:
    """The groups, and the distinct pairs of linked ids, of each text."""
    pairs = encoders.encode(texts)
    ids, first, ends = [], [], []
    for side in (0, 1):
        ids.append(np.array([i for pair in pairs for i in pair[side]], np.int64))
        first.append(np.append(0, np.cumsum([len(pair[side]) for pair in pairs])))
        ends.append(np.cumsum(encoders.lengths[side][ids[side]]))
    at_a, at_b = (np.array(x, np.int64) for x in links(ends[0].tolist(), ends[1].tolist()))
    last = np.flatnonzero(ends[0][at_a] == ends[1][at_b])
    group_a, group_b = (np.append(0, at[last] + 1) for at in (at_a, at_b))
    sides = [pc.binary_join(_lists(bounds, pa.array(x).cast(pa.string())), ",") for bounds, x in zip((group_a, group_b), ids, strict=True)]
    group_bounds = np.searchsorted(group_a, first[0])
    groups = pc.binary_join(_lists(group_bounds, pc.binary_join_element_wise(*sides, "|")), ";")
    text_of = np.searchsorted(first[0], at_a, "right") - 1
    wide = np.int64(len(encoders.bytes_a)), np.int64(len(encoders.bytes_b))
    keys, times = np.unique((text_of * wide[0] + ids[0][at_a]) * wide[1] + ids[1][at_b], return_counts=True)
    linked = pa.StructArray.from_arrays(
        [pa.array(x.astype(np.int32)) for x in (keys // wide[1] % wide[0], keys % wide[1], times)], ["a", "b", "n"])
    return [*(pa.array(np.diff(bounds)) for bounds in (*first, group_bounds)), groups,
            _lists(np.searchsorted(keys // wide[1] // wide[0], np.arange(len(texts) + 1)), linked)]


def align(documents: DataFrame, encoders: Encoders) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, groups and links.

    groups are the smallest runs of ids a and b that cover the same bytes, in
    order, as in ``a1,a2|b1;a3|b2,b3``; links are the distinct pairs of ids that share bytes, each with n,
    how often.  Both are empty for a text that is null or empty, or that one of the
    tokenizers doesn't spell out byte by byte.  Rows may repeat, and other columns don't matter.
    """
    shared = documents.sparkSession.sparkContext.broadcast(encoders)
    sizes = ("n_a", "n_b", "n_groups")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wa.slices(batch):
                columns = _aligned(part.column("text").to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], names=["doc_id", *sizes, "groups", "links"])

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a int, b int, n int>>"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def pair_counts(linked: DataFrame) -> DataFrame:
    """How often each pair (a, b) is linked in all rows of linked (a, b, n), and whether no other a has more links with its b."""
    times = linked.groupBy("a", "b").agg(F.sum("n").alias("times"))
    return times.withColumn("best", F.col("times") == F.max("times").over(Window.partitionBy("b")))


def with_pair_counts(linked: DataFrame, counts: DataFrame, most_sent: int = BROADCAST_ROWS) -> DataFrame:
    """Join linked (a, b, ...) with the stored counts of its pairs.

    Pairs with at least one in most_sent of all links number at most most_sent;
    they are sent to every task, so that no common pair burdens one.  The rest is shuffled.
    """
    pairs, total = counts.agg(F.count("*"), F.coalesce(F.sum("times"), F.lit(0))).first()
    if pairs <= most_sent:
        return linked.join(F.broadcast(counts), ["a", "b"])
    common = F.col("times") * most_sent >= total
    frequent = F.broadcast(counts.where(common))
    rest = linked.join(frequent, ["a", "b"], "left_anti").join(counts.where(~common), ["a", "b"])
    return linked.join(frequent, ["a", "b"]).unionByName(rest)


def alignment_strength(aligned: DataFrame) -> DataFrame:
    """Per document of align(): sizes, the groups' SHA-256, and how common its links are in the whole corpus.

    n_best counts links whose pair is the most common one of its id b, ties
    included; count_sum adds up the links' pair counts.
    """
    n_links = F.aggregate("links", F.lit(0).cast("long"), lambda n, x: n + x["n"])
    rows = stored(aligned.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", n_links.alias("n_links"),
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "links"))
    linked = rows.select("row", F.inline("links"))
    sums = with_pair_counts(linked, stored(pair_counts(linked))).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))
    return rows.drop("links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align a byte-level BPE with a piece model over every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoders = Encoders.read(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return alignment_strength(align(spark.read.parquet(f"{root}/documents.parquet"), encoders))
