"""Intermediate tables in the shared folder, and joins that broadcast only what has been measured."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.sources.workspace import shared_dir

#: A side of a join is sent to every executor up to this many rows; the callers' rows take under 200 bytes.
BROADCAST_ROWS = 200_000


def stored(df: DataFrame) -> DataFrame:
    """Write df once as Parquet in the shared folder and return a scan of it.

    This cuts the lineage, so a lost executor costs only its own tasks, and
    lets the planner see the real size.  Columns of type void are not allowed.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/retentia/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table, marked for broadcast if its row count is within the bound; else it is shuffled."""
    return F.broadcast(df) if df.count() <= rows else df
