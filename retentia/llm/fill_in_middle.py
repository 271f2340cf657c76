"""Fill-in-the-middle training texts: the lines of a document in another order, with marks between the parts.

A document is cut twice between lines into prefix, middle and suffix.  Its
output puts the middle last, so that a model learns to write it from what
stands around it.  All texts of a batch are moved at once: the cuts say by how
much each part shifts, a running sum over those steps gives every byte its
place, and one scatter writes the output.  The same places, read instead of
written, restore the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from retentia.llm import wordarrays as wa

#: An output's form: the text as it was, prefix-suffix-middle, or suffix-prefix-middle.
FORMS = ("plain", "psm", "spm")


@dataclass(frozen=True)
class Marks:
    """What stands before each part in an output.

    No mark may end as a mark begins, or a text next to one could complete another.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        marks = (self.prefix, self.suffix, self.middle)
        shared = any(a[-n:] == b[:n] for a, b in product(marks, marks) for n in range(1, min(len(a), len(b))))
        if not all(marks) or shared or any(a in b for a, b in permutations(marks, 2)):
            raise ValueError(f"marks must be filled and must not overlap: {marks}")

    def __iter__(self) -> Iterator[bytes]:
        return (m.encode() for m in (self.prefix, self.suffix, self.middle))


def _cut_places(offsets: np.ndarray, data: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines per text, and where its middle and its suffix begin; a line holds its line break."""
    start, end = offsets[:-1], offsets[1:]
    line_ends = np.flatnonzero(data == 10) + 1
    before = np.searchsorted(line_ends, start, "right")
    closed = np.searchsorted(line_ends, end, "right") - before
    lines = closed + ((end > start) & (np.append(data, 10)[end - 1] != 10))
    cuts = np.sort(draws % (lines + 1), axis=0)
    at = np.append(line_ends, 0)[np.minimum(before + cuts - 1, len(line_ends))]
    return lines, np.where(cuts == 0, start, np.where(cuts <= closed, at, end))


def _places(offsets: np.ndarray, cuts: np.ndarray, form: np.ndarray, marks: Marks) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each byte of the texts stands in the outputs, the outputs' offsets, and where their marks stand."""
    p, s, m = (len(mark) for mark in marks)
    start, end, (middle, suffix) = offsets[:-1], offsets[1:], cuts
    cut = form > 0
    out = np.append(0, np.cumsum(end - start + cut * (p + s + m)))
    first = out[:-1]
    prefix_size, suffix_size, spm = middle - start, end - suffix, form == 2
    prefix_mark = first + spm * (s + suffix_size)
    suffix_mark = first + ~spm * (p + prefix_size)
    middle_mark = first + p + s + prefix_size + suffix_size
    shifts = np.where(cut, [prefix_mark + p - start, middle_mark + m - middle, suffix_mark + s - suffix], first - start)
    steps = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(steps, np.stack([start, middle, suffix]).T.ravel(), np.diff(shifts.T.ravel(), prepend=0))
    places = np.cumsum(steps)[:-1] + np.arange(offsets[-1])
    return places, out, np.stack([prefix_mark, suffix_mark, middle_mark])[:, cut]


def _strings(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def fill_in_middle(documents: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50,
                   marks: Marks = Marks()) -> DataFrame:
    """Per document: doc_id, n_lines, form, prefix_chars, middle_chars and output.

    Cuts and form depend on seed and doc_id alone: reruns agree, and rows with
    one id are cut alike if their texts are equal.  percent of the documents are cut, and
    spm_percent of those put the suffix first.  A text that is empty or null, or
    holds a mark itself, stays plain, with null sizes.  Other columns don't matter.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wa.slices(batch):
                texts = part.column("text")
                offsets, data = wa._offsets(texts)
                draws = np.stack([part.column(f"draw{i}").to_numpy() for i in range(4)])
                lines, cuts = _cut_places(offsets, data, draws[:2])
                plain = (np.diff(offsets) == 0) | (draws[2] % 100 >= percent)
                for mark in marks:
                    plain |= pc.match_substring(texts, mark.decode()).fill_null(False).to_numpy(zero_copy_only=False)
                form = np.where(plain, 0, np.where(draws[3] % 100 < spm_percent, 2, 1))
                places, out, marked = _places(offsets, cuts, form, marks)
                output = np.empty(out[-1], np.uint8)
                output[places] = data
                for mark, at in zip(marks, marked, strict=True):
                    output[at[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
                chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                sizes = (chars[cuts[0]] - chars[offsets[:-1]], chars[cuts[1]] - chars[cuts[0]])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(lines), pa.array(FORMS).take(pa.array(form)),
                     *(pa.array(x, mask=plain) for x in sizes), _strings(out, output)],
                    names=["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output"])

    schema = "doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, output string"
    return documents.select("doc_id", "text", *drawn).mapInArrow(run, schema)


def restore(formatted: DataFrame, marks: Marks = Marks()) -> DataFrame:
    """Add restored: the text that each row's output and form were made of; a null output gives an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in wa.slices(batch, "output"):
                outputs = part.column("output")
                offsets, data = wa._offsets(outputs)
                form = pc.index_in(part.column("form"), pa.array(FORMS)).fill_null(0).to_numpy()
                p, s, m = (len(mark) for mark in marks)
                found = [pc.find_substring(outputs, mark.decode()).fill_null(-1).to_numpy().astype(np.int64) for mark in marks]
                end = np.append(0, np.cumsum(np.diff(offsets) - (form > 0) * (p + s + m)))
                # the part before the middle begins with the later of the other two marks
                prefix_size = np.where(form == 2, found[2] - found[0], found[1] - found[0]) - p
                suffix_size = np.where(form == 2, found[0] - found[1], found[2] - found[1]) - s
                cuts = np.where(form > 0, [end[:-1] + prefix_size, end[1:] - suffix_size], end[:-1])
                places, _, _ = _places(end, cuts, form, marks)
                columns = [c for i, c in enumerate(part.columns) if part.schema.names[i] != "restored"]
                yield pa.RecordBatch.from_arrays([*columns, _strings(end, data[places])], names=schema.names)

    schema = StructType([f for f in formatted.schema if f.name != "restored"]).add("restored", StringType())
    return formatted.mapInArrow(run, schema)


def document_digests(spark: SparkSession, root: str) -> DataFrame:
    """Form every document and restore it; of both texts return the SHA-256."""
    rows = restore(fill_in_middle(spark.read.parquet(f"{root}/documents.parquet")))
    return rows.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
