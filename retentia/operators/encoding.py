"""Feature encoding: one-hot levels, z-scores, mean imputation and the encoded matrix.

Fitting means computing a few statistics with one distributed aggregate
(distinct levels per categorical column, mean and population deviation per
numeric column); only those statistics reach the driver, and applying them is
a row-local projection.  Encoded names follow ``cat__<column>_<level>`` and
``num__<column>``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class FeatureEncoder:
    """Fitted one-hot levels and standardisation statistics."""

    categorical: list[str]
    numeric: list[str]
    levels: dict[str, list[str]] = field(default_factory=dict)
    means: dict[str, float | None] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        cats = [f"cat__{c}_{lv}" for c in self.categorical for lv in self.levels[c]]
        return cats + [f"num__{c}" for c in self.numeric]

    def one_hot_columns(self) -> list[Column]:
        """One 0/1 column per level; NULL or unseen values are 0 in every level."""
        return [
            F.coalesce((F.col(c) == F.lit(lv)).cast("double"), F.lit(0.0))
            for c in self.categorical for lv in self.levels[c]
        ]

    def z_columns(self) -> list[Column]:
        """``(x - mean) / deviation`` per numeric column; NULL stays NULL."""
        out = []
        for c in self.numeric:
            mean = self.means[c]
            if mean is None:
                out.append(F.lit(None).cast("double"))
            else:
                out.append((F.col(c).cast("double") - F.lit(mean)) / F.lit(self.scales[c]))
        return out

    def feature_array(self) -> Column:
        """The encoded row: one-hot values, then z-scores, as ``array<double>``."""
        return F.array(*self.one_hot_columns(), *self.z_columns())

    def to_dict(self) -> dict:
        return {"categorical": self.categorical, "numeric": self.numeric, "levels": self.levels,
                "means": self.means, "scales": self.scales}

    @classmethod
    def from_dict(cls, d: dict) -> FeatureEncoder:
        return cls(d["categorical"], d["numeric"], d["levels"], d["means"], d["scales"])


def fit_levels(df: DataFrame, categorical: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-NULL values per column, sorted by code point (byte order of UTF-8)."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in categorical
    ])).alias("s")).select("s.column", "s.level").where(F.col("level").isNotNull()).distinct()
    levels: dict[str, list[str]] = {c: [] for c in categorical}
    for row in stacked.collect():
        levels[row["column"]].append(row["level"])
    return {c: sorted(v, key=lambda s: s.encode("utf-8")) for c, v in levels.items()}


def fit_scaling(df: DataFrame, numeric: Sequence[str]) -> tuple[dict, dict]:
    """Mean and population deviation of each column over its non-NULL values (deviation 0 → 1)."""
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    means = {c: row[f"m_{c}"] for c in numeric}
    scales = {c: (row[f"s_{c}"] if row[f"s_{c}"] not in (None, 0.0) else 1.0) for c in numeric}
    return means, scales


def fit_encoder(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> FeatureEncoder:
    levels = fit_levels(df, categorical)
    means, scales = fit_scaling(df, numeric)
    return FeatureEncoder(list(categorical), list(numeric), levels, means, scales)


def one_hot_long(df: DataFrame, encoder: FeatureEncoder, key: str = "user_id") -> DataFrame:
    """One row per (key, level): ``feature`` name and 0/1 ``value``."""
    pairs = [
        F.struct(F.lit(f"cat__{c}_{lv}").alias("feature"),
                 F.coalesce((F.col(c) == F.lit(lv)).cast("int"), F.lit(0)).alias("value"))
        for c in encoder.categorical for lv in encoder.levels[c]
    ]
    if not pairs:
        return df.select(key, F.lit(None).cast("string").alias("feature"),
                         F.lit(None).cast("int").alias("value")).where(F.lit(False))
    return df.select(key, F.explode(F.array(*pairs)).alias("p")).select(key, "p.feature", "p.value")


def zscores_long(df: DataFrame, encoder: FeatureEncoder, key: str = "user_id") -> DataFrame:
    """One row per (key, numeric feature): ``num__<column>`` and its z-score."""
    pairs = [
        F.struct(F.lit(f"num__{c}").alias("feature"), z.alias("z"))
        for c, z in zip(encoder.numeric, encoder.z_columns(), strict=True)
    ]
    return df.select(key, F.explode(F.array(*pairs)).alias("p")).select(key, "p.feature", "p.z")


def impute_mean_long(df: DataFrame, columns: Sequence[str], key: str = "user_id") -> DataFrame:
    """One row per (key, column): the value as a double, or the column mean when NULL."""
    means, _ = fit_scaling(df, columns)
    pairs = [
        F.struct(F.lit(c).alias("feature"),
                 F.coalesce(F.col(c).cast("double"), F.lit(means[c]).cast("double")).alias("value"))
        for c in columns
    ]
    return df.select(key, F.explode(F.array(*pairs)).alias("p")).select(key, "p.feature", "p.value")


def impute_mean(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, dict]:
    """Replace NULL in ``columns`` (cast to double) by the column mean; returns the means too."""
    means, _ = fit_scaling(df, columns)
    out = df.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.lit(means[c]).cast("double")) for c in columns
    })
    return out, means


def feature_matrix(df: DataFrame, encoder: FeatureEncoder, key: str = "user_id") -> DataFrame:
    """One row per key: ``features`` array and the ordered ``names`` array."""
    names = F.array(*[F.lit(n) for n in encoder.names])
    return df.select(key, encoder.feature_array().alias("features"), names.alias("names"))


def top_k_by_magnitude(values: Column, names: Column, k: int = 3) -> list[Column]:
    """Names of the ``k`` largest absolute values, ties to the earlier position; NULL counts as 0."""
    keyed = F.transform(values, lambda x, i: F.struct((-F.abs(F.coalesce(x, F.lit(0.0)))).alias("m"), i.alias("i")))
    top = F.slice(F.array_sort(keyed), 1, k)
    return [F.element_at(names, F.element_at(top, j + 1).getField("i") + 1) for j in range(k)]


def mean_abs_by_position(df: DataFrame, values_col: str = "features") -> DataFrame:
    """Per array position: mean absolute value over all rows, NULL counting as 0."""
    return (
        df.select(F.posexplode(values_col).alias("pos", "x"))
        .groupBy("pos")
        .agg(F.avg(F.abs(F.coalesce(F.col("x"), F.lit(0.0)))).alias("abs_mean"))
    )
