"""Reading, conforming, exporting and publishing tables.

Landed files are matched to the declared schemas by column *name*, ignoring
case, never by position: a CSV export may carry its columns in any order.
Published tables are written with ``mode("overwrite")`` one table at a time,
so a rerun after a stop replaces rather than appends.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from retentia.sources import schemas

# Text layout of exported CSV timestamps: microseconds are kept.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Marker of NULL in exported CSV, so an empty string stays an empty string.
CSV_NULL = "\\N"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by case-insensitive name and cast them.

    Columns outside the schema are dropped; columns missing from ``df`` become
    typed NULLs.  Rows are never filtered or changed otherwise.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def source_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed Parquet table under ``root`` and conform it to its declared schema."""
    df = spark.read.parquet(source_path(root, name))
    return conform(df, schemas.ALL_SOURCE_TABLES[name])


def read_sources(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_source(spark, root, n) for n in names}


def write_csv(df: DataFrame, path: str, last: Sequence[str] = ()) -> None:
    """Export ``df`` as CSV files with a header row and no index column.

    Columns named in ``last`` are moved to the end, as landed exports do for
    the signup date.  White space is kept byte for byte; NULL is written as
    ``\\N`` and an empty string as ``""``, so the two stay apart.  Text that
    reads ``\\N`` itself gets one more backslash, which ``read_csv`` removes.
    """
    order = [c for c in df.columns if c not in last] + [c for c in last if c in df.columns]
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    marked = [F.regexp_replace(F.col(f"`{c}`"), r"^(\\+N)\z", r"\\$1").alias(c) if c in text else F.col(f"`{c}`")
              for c in order]
    (
        df.select(*marked)
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("nullValue", CSV_NULL)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header, matching columns to ``schema`` by header name.

    Every field is read as text and then cast by name, so a file whose column
    order differs from the schema is still read correctly.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", CSV_NULL)
        .csv(path)
    )
    by_lower = {c.lower(): c for c in raw.columns}
    cols: list[Column] = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, TimestampNTZType):
            cols.append(F.to_timestamp_ntz(F.col(f"`{src}`"), F.lit(CSV_TIMESTAMP_FORMAT)).alias(field.name))
        elif isinstance(field.dataType, StringType):
            cols.append(F.regexp_replace(F.col(f"`{src}`"), r"^\\(\\+N)\z", "$1").alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def append_batches(spark: SparkSession, frames: Sequence[DataFrame], schema: StructType) -> DataFrame:
    """Concatenate batches by column name, keeping every row including repeats.

    No batches gives an empty table with ``schema``.
    """
    conformed = [conform(f, schema) for f in frames]
    if not conformed:
        return spark.createDataFrame([], schema)
    return functools.reduce(lambda a, b: a.unionByName(b), conformed)


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
