"""Connected components of a graph of links, as joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentia.llm.storage import BROADCAST_ROWS, stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """For every node of links (a, b) that isn't the smallest of its component: node, root (the smallest).

    Alternates two steps until nothing changes.  First each node ties its
    larger neighbours to its smallest one, then each ties its smaller
    neighbours to the smallest.  Both keep the components and pull every node
    towards the smallest; long chains halve in each turn.  Neighbours are
    reduced to a minimum before they are shuffled, so a node with very many
    links is no burden on one task.  The minima are broadcast while the counted
    links are few, and shuffled otherwise.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")))
    before, now = None, _state(edges)
    while now != before:
        sent = F.broadcast if now[0] <= BROADCAST_ROWS else (lambda minima: minima)
        both = edges.union(edges.select(F.col("root"), F.col("node"))).toDF("node", "next")
        least = both.groupBy("node").agg(F.least(F.min("next"), F.first("node")).alias("least"))
        tied = both.join(sent(least), "node").where("next > node").select(F.col("next").alias("node"), F.col("least").alias("root"))
        lowest = tied.groupBy("node").agg(F.min("root").alias("least"))
        edges = stored(tied.join(sent(lowest), "node").select(
            F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("least").alias("root")).distinct())
        before, now = now, _state(edges)
    return edges
