"""Boilerplate lines: those that a large part of one site's pages share.

For each site the pages that contain a line are divided by all pages of the
site.  Lines above a ratio are menus, notices and the like and are cut from
every page of that site; the same line stays on sites where it is rare.  Copies
and near copies of a page count once, or the text of a page with many copies would be
boilerplate.  Pages are taken for copies if their two longest lines agree: these are
hardly ever both menus or notices, and near copies that share many lines mostly share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentia.llm.storage import stored
from retentia.llm.texts import SPACED_WORD

#: Lines on more than this share of a site's pages are boilerplate.
BOILERPLATE_RATIO = 0.1
#: A line on fewer different pages is never boilerplate: two pages may share a quotation, and a single one would lose all.
MIN_PAGES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def boilerplate_lines(pages: DataFrame, site: str, text: str = "text", ratio: float = BOILERPLATE_RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per site that has boilerplate: site_key and the 64-bit hashes of its boilerplate lines.

    A page counts once for a line that it repeats, and pages of a site with the
    same two longest lines count as one page.
    Lines without a word are never boilerplate.  A site's array holds at most 1/ratio times the mean
    number of lines of its pages.
    """
    lines = F.transform(F.array_distinct(_lines(F.col(text))), lambda line: F.struct(
        F.char_length(line).alias("chars"), F.xxhash64(line).alias("hash"), line.rlike(SPACED_WORD).alias("has_word")))
    keyed = pages.select(_site_key(site).alias("site_key"), F.sort_array(lines, asc=False).alias("lines")).select(
        "site_key", "lines", F.xxhash64(F.slice("lines.hash", 1, 2)).alias("page"))
    counted = (keyed.select("site_key", "page", F.inline("lines")).where("has_word")
               .groupBy("site_key", F.col("hash").alias("line_hash")).agg(F.count_distinct("page").alias("with_line"))
               .where(F.col("with_line") >= min_pages))
    totals = keyed.groupBy("site_key").agg(F.count_distinct("page").alias("site_pages"))
    return (counted.join(totals, "site_key").where(F.col("with_line") > ratio * F.col("site_pages"))
            .groupBy("site_key").agg(F.sort_array(F.collect_set("line_hash")).alias("boilerplate")))


def _site_key(site: str) -> Column:
    """Sites as one number, so that pages without a site form a group like any other."""
    return F.xxhash64(F.col(site), F.col(site).isNull())


def remove_boilerplate(pages: DataFrame, site: str, text: str = "text", ratio: float = BOILERPLATE_RATIO,
                       min_pages: int = MIN_PAGES) -> DataFrame:
    """All pages and columns, with the boilerplate lines cut from the text column.

    Adds n_lines and n_removed.  Line order and all other lines stay as they
    are; a page of boilerplate only gets an empty text, and a null text stays
    null with no lines.  Input columns named n_lines or n_removed are replaced.
    """
    found = stored(boilerplate_lines(pages, site, text, ratio, min_pages))
    found = found.withColumnsRenamed({"site_key": "_site_key", "boilerplate": "_boilerplate"})
    lines, hashes = _lines(F.col(text)), F.col("_boilerplate")
    kept = F.when(hashes.isNull(), lines).otherwise(
        F.filter(lines, lambda line: ~F.array_contains(hashes, F.xxhash64(line))))
    out = (pages.withColumn("_page_site", _site_key(site)).join(found, F.col("_page_site") == F.col("_site_key"), "left")
           .withColumn("_kept", kept))
    count = lambda lines: F.when(F.col(text).isNull(), 0).otherwise(F.size(lines)).cast("long")
    return out.select(
        *(F.array_join("_kept", "\n").alias(c) if c == text else F.col(f"`{c}`") for c in pages.columns if c not in ("n_lines", "n_removed")),
        count(lines).alias("n_lines"), (count(lines) - count(F.col("_kept"))).alias("n_removed"))


def site_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that over a tenth of its source's documents share."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return remove_boilerplate(documents, "source").select("doc_id", "source", "n_lines", "n_removed", "text")
