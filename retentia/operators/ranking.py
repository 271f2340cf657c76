"""Exact global ranks, running sums and quantile buckets without a single-task window.

An unpartitioned window sorts every row in one task and exact ``percentile``
gathers every value in one buffer; neither survives a large user base.  The
helpers here split the ordering key into ranges at approximate quantiles (a
distributed sketch), total each range, turn the totals into offsets (one small
row per range, broadcast), and run the running sum *within* each range.  The
result is exact whatever the range boundaries are; the boundaries only decide
how evenly the work spreads.

Ties must be made unique before a running sum (aggregate equal keys first, or
order by a unique tie-breaker), so a hot value becomes one row, not one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

# Rows per range that one window task sorts; candidate range boundaries are the
# 1/MAX_RANGES quantiles, so there are at most MAX_RANGES ranges.
ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 1024

RISK_LABELS = ["Very Low", "Low", "Medium", "High", "Very High"]


def _range_column(df: DataFrame, order_col: str, n_rows: int, rows_per_range: int) -> tuple[DataFrame, str]:
    """Add ``_range``, a non-decreasing function of ``order_col`` with about ``rows_per_range`` rows each.

    The candidate boundaries come from one distributed quantile sketch.
    """
    n_ranges = min(MAX_RANGES, max(1, math.ceil(n_rows / rows_per_range)))
    if n_ranges == 1:
        return df.withColumn("_range", F.lit(0.0)), "_range"
    fractions = [i / MAX_RANGES for i in range(1, MAX_RANGES)]
    row = df.agg(F.percentile_approx(F.col(order_col).cast("double"), fractions, 20 * MAX_RANGES).alias("b")).first()
    if not row["b"]:
        return df.withColumn("_range", F.lit(0.0)), "_range"
    picked = [row["b"][round(i * MAX_RANGES / n_ranges) - 1] for i in range(1, n_ranges)]
    bounds = sorted({float(b) for b in picked if b is not None and not math.isnan(b)})
    if not bounds:
        return df.withColumn("_range", F.lit(0.0)), "_range"
    splits = [-math.inf, *bounds, math.inf]
    keyed = df.withColumn("_range_key", F.col(order_col).cast("double"))
    out = Bucketizer(splits=splits, inputCol="_range_key", outputCol="_range", handleInvalid="keep").transform(keyed)
    return out.drop("_range_key"), "_range"


def running_sums(
    df: DataFrame,
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    rows_per_range: int = ROWS_PER_RANGE,
) -> tuple[DataFrame, dict[tuple, dict[str, float]]]:
    """Inclusive running sums of ``sum_cols`` in ascending ``order_cols`` order within ``group_cols``.

    ``order_cols`` must be unique within a group.  Returns the frame with
    ``cum_<col>`` columns and the grand totals per group.  Only one row per
    (group, range) reaches the driver, at most ``MAX_RANGES`` per group.
    """
    group_cols = list(group_cols)
    # One job gives every group's totals and row count; a frame small enough
    # for one range per group needs no quantile sketch at all.
    group_rows = df.groupBy(*group_cols).agg(
        *[F.sum(c).alias(c) for c in sum_cols], F.count(F.lit(1)).alias("_rows")).collect()
    n_rows = max((r["_rows"] for r in group_rows), default=0)
    ranged, rcol = _range_column(df, order_cols[0], n_rows, rows_per_range)
    keys = [*group_cols, rcol]
    if n_rows <= rows_per_range:
        totals_rows = [{**r.asDict(), rcol: 0.0} for r in group_rows]
    else:
        totals_rows = [r.asDict() for r in ranged.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sum_cols]).collect()]

    offsets, grand = [], {}
    by_group: dict[tuple, list] = {}
    for r in totals_rows:
        by_group.setdefault(tuple(r[g] for g in group_cols), []).append(r)
    for g, rows in by_group.items():
        acc = {c: 0 for c in sum_cols}
        for r in sorted(rows, key=lambda x: x[rcol]):
            offsets.append((*g, r[rcol], *[acc[c] for c in sum_cols]))
            for c in sum_cols:
                acc[c] += r[c] or 0
        grand[g] = dict(acc)

    w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if n_rows <= rows_per_range:
        # One range per group: every offset is zero.
        out = ranged.select(*ranged.columns, *[F.sum(c).over(w).alias(f"cum_{c}") for c in sum_cols]).drop(rcol)
        return out, grand

    schema_fields = [ranged.schema[g] for g in group_cols] + [StructField(rcol, DoubleType())]
    sum_types = {c: ranged.schema[c].dataType for c in sum_cols}
    schema_fields += [
        StructField(f"_off_{c}", LongType() if isinstance(sum_types[c], LongType) else DoubleType()) for c in sum_cols
    ]
    spark = df.sparkSession
    off_df = spark.createDataFrame(
        [tuple(_cast_offset(v, f.dataType) for v, f in zip(row, schema_fields, strict=True)) for row in offsets],
        StructType(schema_fields),
    )
    joined = ranged.join(F.broadcast(off_df), keys, "left")
    out = joined.select(
        *ranged.columns,
        *[(F.sum(c).over(w) + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sum_cols],
    ).drop(rcol)
    return out, grand


def _cast_offset(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, LongType):
        return int(value)
    if isinstance(dtype, DoubleType):
        return float(value)
    return value


def _value_counts(df: DataFrame, col: str) -> tuple[DataFrame, int]:
    """Distinct non-NULL values with multiplicity ``n`` and inclusive running count ``cum_n``."""
    counted = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    ranked, totals = running_sums(counted, [col], ["n"])
    return ranked, int(totals.get((), {}).get("n", 0))


def _pick(ranked: DataFrame, col: str, ranks: Sequence[int]) -> dict[int, float]:
    wanted = F.array(*[F.lit(int(r)) for r in ranks])
    hit = F.exists(wanted, lambda r: (r >= F.col("cum_n") - F.col("n")) & (r < F.col("cum_n")))
    rows = ranked.where(hit).select(col, "n", "cum_n").collect()
    out: dict[int, float] = {}
    for r in ranks:
        for row in rows:
            if row["cum_n"] - row["n"] <= r < row["cum_n"]:
                out[int(r)] = row[col]
    return out


def values_at_ranks(df: DataFrame, col: str, ranks: Sequence[int]) -> dict[int, float]:
    """Exact values at 0-based ``ranks`` of the non-NULL ``col`` sorted ascending.

    Equal values are counted once with their multiplicity first, so a value
    held by a third of all rows is one row of the ranking.
    """
    ranked, _ = _value_counts(df, col)
    return _pick(ranked, col, ranks)


def quantile_edges(df: DataFrame, col: str, q: int = 5) -> list[float]:
    """Edges ``i = 1..q-1`` at positions ``(n - 1) i / q`` of the sorted non-NULL values.

    Fractional positions interpolate linearly between neighbours.  Empty input
    gives no edges.
    """
    ranked, n = _value_counts(df, col)
    if n == 0:
        return []
    lows = [((n - 1) * i) // q for i in range(1, q)]
    fracs = [((n - 1) * i) % q / q for i in range(1, q)]
    needed = sorted(set(lows) | {min(n - 1, lo + 1) for lo in lows})
    vals = _pick(ranked, col, needed)
    edges = []
    for frac, lo in zip(fracs, lows, strict=True):
        hi = min(n - 1, lo + 1)
        v_lo, v_hi = vals[lo], vals[hi]
        edges.append(v_lo if frac == 0 or v_lo == v_hi else v_lo + (v_hi - v_lo) * frac)
    return edges


def bucket_column(score: Column, edges: Sequence[float], labels: Sequence[str] = RISK_LABELS) -> Column:
    """Label of ``1 + (number of edges strictly below score)``; NULL score gives NULL.

    Bins are closed on the right, equal scores share a bucket and repeated
    edges leave buckets empty.
    """
    if not edges:
        return F.when(score.isNotNull(), F.lit(labels[0]))
    index = sum((F.when(F.lit(float(e)) < score, 1).otherwise(0) for e in edges), F.lit(0))
    label_array = F.array(*[F.lit(x) for x in labels])
    return F.when(score.isNotNull(), F.element_at(label_array, index + 1))


def quantile_buckets(df: DataFrame, score_col: str, out_col: str, q: int = 5,
                     labels: Sequence[str] = RISK_LABELS) -> DataFrame:
    """Cut ``score_col`` into population quantiles labelled by ``labels``."""
    edges = quantile_edges(df, score_col, q)
    return df.withColumn(out_col, bucket_column(F.col(score_col), edges, labels))


def seeded_hash(key: Column, seed: int) -> Column:
    """A 64-bit hash of ``key`` and ``seed``: the same for a key on every run and partitioning."""
    return F.xxhash64(F.lit(seed), key)


def largest_remainder(counts: dict, fraction: float, total: int) -> dict:
    """Integer shares of ``total`` close to ``fraction * count`` per class, each within 1."""
    base = {k: math.floor(fraction * n) for k, n in counts.items()}
    rest = total - sum(base.values())
    order = sorted(counts, key=lambda k: (-(fraction * counts[k] - base[k]), str(k)))
    for k in order[:max(0, rest)]:
        base[k] += 1
    return base


def hash_ranks(df: DataFrame, key: str, group_cols: Sequence[str], seed: int) -> tuple[DataFrame, dict]:
    """0-based rank of each row within its group, in the order of a seeded hash of ``key``.

    ``key`` must be unique.  The order depends only on key values and the
    seed, never on row order or partitioning.
    """
    hashed = df.withColumn("_h", seeded_hash(F.col(key), seed)).withColumn("_one", F.lit(1).cast("bigint"))
    ranked, totals = running_sums(hashed, ["_h", key], ["_one"], group_cols)
    return ranked.withColumn("_rank", F.col("cum__one") - 1).drop("_h", "_one", "cum__one"), totals


def stratified_split(df: DataFrame, label_col: str, key: str = "user_id", test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` (``test`` or ``train``): ``ceil(fraction * n)`` test rows, each class within 1
    of its proportional share, chosen by a seeded hash so reruns agree."""
    ranked, totals = hash_ranks(df, key, [label_col], seed)
    counts = {g[0]: int(t["_one"]) for g, t in totals.items()}
    n = sum(counts.values())
    test_counts = largest_remainder(counts, test_fraction, math.ceil(test_fraction * n - 1e-9))
    cutoff = F.lit(0).cast("bigint")
    for cls, t in test_counts.items():
        cutoff = F.when(F.col(label_col) == F.lit(cls), F.lit(t).cast("bigint")).otherwise(cutoff)
    return ranked.withColumn("split", F.when(F.col("_rank") < cutoff, "test").otherwise("train")).drop("_rank")


def assign_folds(df: DataFrame, group_col: str, key: str = "user_id", k: int = 2, seed: int = 42) -> DataFrame:
    """Add ``fold`` in ``0..k-1``; within each ``group_col`` value fold sizes differ by at most 1."""
    ranked, _ = hash_ranks(df, key, [group_col], seed)
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_rank")
