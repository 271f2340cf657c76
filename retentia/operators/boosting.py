"""Second-order gradient boosting for 0/1 outcomes on Spark.

Each tree is fitted to the gradient and curvature of the log loss, on a drawn
share of the rows and of the encoded features.  A leaf adds
``-rate * G / (H + l2)`` to the log-odds.

Rows are binned once and stay with the tasks, together with their log-odds.  A level
of a tree is then one pass: every task sums gradient and curvature per node and bin
over its own rows, and the best splits are found from the sums over all tasks.  Of two
sibling nodes only the lighter one is summed.  A table that one task can hold is boosted in
that task, which saves thousands of small jobs.  Both ways give the same trees: rows are
drawn by a hash of their key, and gradients are rounded to a fixed grain, so
sums are exact in any order.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from retentia.operators.encoding import FeatureEncoder, fit_encoder
from retentia.operators.trees import SPLIT, Binning, Find, Sums, Tree, add_up, best_splits, chosen_sums, grow, grow_by_level, occupied_bins
from retentia.sources.workspace import materialize, shared_dir

#: Gradients are multiples of this; sums over up to two billion rows are then exact.
GRAIN = 2.0**-22
MAX_EDGES = 255
#: A table of up to this many bins (rows times columns, four bytes each) is boosted in one task.
ONE_TASK_BINS = 32_000_000
#: Rows whose sums are made together; they fit into a processor's cache.
ROWS_AT_ONCE = 32_768
#: The most bins that a task holds when there are more.
TASK_BINS = 16_000_000
#: The rows' log-odds are stored anew after so many trees, so that a lost executor's rows are soon back.
STORED_TREES = 50
#: Sums of up to so many bins over all tasks are added up where the trees are; more are first added up by tasks.
COLLECTED_BINS = 4_000_000

_NODES = "tree int, column array<long>, cut array<long>, missing_left array<boolean>, left array<long>, g array<double>, h array<double>"
_TYPES = {np.int64: "long", float: "double", bool: "boolean"}


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 500
    depth: int = 5
    rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    l2: float = 1.0
    #: The least curvature in a child.
    min_child_weight: float = 1.0
    seed: int = 42

    def features(self, tree: int, n: int) -> np.ndarray:
        """Which of n encoded features a tree may use."""
        drawn = np.zeros(n, bool)
        drawn[np.random.default_rng([self.seed, tree]).permutation(n)[: max(1, int(self.feature_share * n))]] = True
        return drawn

    def rows(self, tree: int, keys: np.ndarray) -> np.ndarray:
        """Which rows a tree is fitted on, by their 64-bit keys."""
        x = keys.view(np.uint64) + np.uint64((self.seed * 0x9E3779B97F4A7C15 + (tree + 1) * 0xD1B54A32D192ED03) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return (x >> np.uint64(11)) < np.uint64(round(self.row_share * 2**53))


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def gradients(log_odds: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = probability(log_odds)
    return np.round((p - label) / GRAIN) * GRAIN, np.maximum(np.round(p * (1 - p) / GRAIN), 1) * GRAIN


def encoded_bins(batch: pa.RecordBatch, encoder: FeatureEncoder, binning: Binning) -> np.ndarray:
    """Bins of rows with the feature columns; unseen levels count as none."""
    codes = [pc.index_in(batch.column(c).cast(pa.string()), pa.array(encoder.levels[c], pa.string())).fill_null(-1)
             .to_numpy(zero_copy_only=False) for c in encoder.categorical]
    numbers = []
    for c in encoder.numeric:
        mean = encoder.means[c]
        x = batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False)
        numbers.append(np.full(len(x), np.nan) if mean is None else (x - mean) / encoder.scales[c])
    return binning.bins(codes, numbers)


def binned_rows(df: DataFrame, encoder: FeatureEncoder, binning: Binning, keep: dict[str, Column]) -> DataFrame:
    """The keep columns of every row and its bins, stored."""
    features, names = [*encoder.categorical, *encoder.numeric], list(keep)
    kept = df.select(*[c.alias(name) for name, c in keep.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = encoded_bins(batch.select(range(len(names), batch.num_columns)).rename_columns(features), encoder, binning)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(bins) + 1, dtype=np.int32) * bins.shape[1]), pa.array(bins.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], lists], names=[*names, "bins"])

    columns = [F.col(c).alias(f"_f{i}") for i, c in enumerate(features)]
    return materialize(df.select(*[c.alias(name) for name, c in keep.items()], *columns).mapInArrow(
        run, kept.schema.add("bins", ArrayType(IntegerType()))))


@dataclass
class BoostedTrees:
    """A fitted model with its preprocessing."""

    encoder: FeatureEncoder
    binning: Binning
    start: float
    settings: BoostingSettings
    trees: list[Tree]

    def leaf_values(self, tree: Tree) -> np.ndarray:
        """What each node would add to the log-odds as a leaf."""
        return -self.settings.rate * tree.g / (tree.h + self.settings.l2)

    def steps(self, bins: np.ndarray, trees: Sequence[Tree] | None = None) -> Iterator[np.ndarray]:
        """What each tree in turn adds to the rows' log-odds."""
        for tree in self.trees if trees is None else trees:
            yield self.leaf_values(tree)[tree.leaves(bins, self.binning)]

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        return sum(self.steps(bins), np.full(len(bins), self.start))

    def bins(self, batch: pa.RecordBatch) -> np.ndarray:
        return encoded_bins(batch, self.encoder, self.binning)

    def find(self, t: int) -> Find:
        """How tree t finds its splits."""
        allowed = self.settings.features(t, self.binning.n_features)
        return lambda keys, g, h: best_splits(keys, g, h, self.binning, allowed, self.settings.l2, self.settings.min_child_weight)

    def feature_columns(self) -> list[str]:
        return [*self.encoder.categorical, *self.encoder.numeric]


def numeric_edges(df: DataFrame, encoder: FeatureEncoder) -> tuple[np.ndarray, ...]:
    """Up to 255 quantiles of each standardised column, every value if there are few."""
    shares = [i / (MAX_EDGES + 1) for i in range(1, MAX_EDGES + 1)]
    found = df.agg(*[F.percentile_approx(z, shares, 20 * MAX_EDGES).alias(f"q{i}") for i, z in enumerate(encoder.z_columns())]).first()
    return tuple(np.unique(np.array(q or [], float)) for q in found)


def _local(model: BoostedTrees, rows: pa.Table) -> Iterator[Tree]:
    """Boost rows that are at hand."""
    keys, label, bins = rows["key"].to_numpy(), rows["label"].to_numpy(), matrix(rows["bins"], len(model.binning.sizes))
    columns = np.ascontiguousarray(bins.T, np.min_scalar_type(int(model.binning.sizes.max())))
    log_odds = np.full(len(label), model.start)
    for t in range(model.settings.trees):
        g, h = gradients(log_odds, label)
        drawn = model.settings.rows(t, keys)
        tree = grow(columns.compress(drawn, axis=1).T, g[drawn], h[drawn], model.binning, model.find(t), model.settings.depth, 1e-6)
        log_odds += next(model.steps(columns.T, [tree]))
        yield tree


def matrix(lists: pa.Array | pa.ChunkedArray, columns: int) -> np.ndarray:
    flat = lists.combine_chunks().flatten() if isinstance(lists, pa.ChunkedArray) else lists.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(-1, columns)


def level_splits(rows: DataFrame, open_rows: Callable[[pa.RecordBatch], Iterator[tuple]], binning: Binning,
                 find: Callable[..., dict[str, np.ndarray]]) -> dict[int, dict[str, np.ndarray]]:
    """The best split of each open node of one or more trees, from one pass over all rows.

    open_rows gives for a batch, per tree, its number and the bins, node, g and h of
    the rows in its open nodes; find takes that number, then keys and sums.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple] = {}
        for batch in batches:
            for tree, *columns in open_rows(batch):
                more = occupied_bins(*columns, binning)
                held[tree] = add_up(*(np.append(x, y) for x, y in zip(held[tree], more, strict=True))) if tree in held else more
        for tree, found in held.items():
            column = binning.column[found[0] % binning.width]
            for c in np.unique(column):
                yield pa.RecordBatch.from_arrays([pa.array([tree]), pa.array([c]), *(pa.array([x[column == c]]) for x in found)],
                                                 names=["tree", "part", "keys", "g", "h"])

    def choose(part: pa.Table) -> pa.Table:
        tree = part["tree"][0].as_py()
        found = find(tree, *add_up(*(part[c].combine_chunks().flatten().to_numpy() for c in ("keys", "g", "h"))))
        return pa.table({"tree": pa.array(np.full(len(found["node"]), tree)), **{k: pa.array(v) for k, v in found.items()}})

    schema = ", ".join(f"`{k}` {_TYPES[kind]}" for k, kind in SPLIT.items())
    found = (rows.mapInArrow(sums, "tree long, part long, keys array<long>, g array<double>, h array<double>")
             .groupBy("tree", "part").applyInArrow(choose, f"tree long, {schema}").toArrow())
    found = found.sort_by([("tree", "ascending"), ("node", "ascending"), ("gain", "descending"), ("column", "ascending")])
    tree, node = found["tree"].to_numpy(), found["node"].to_numpy()
    first = np.append(True, (np.diff(tree) != 0) | (np.diff(node) != 0)) if len(tree) else np.zeros(0, bool)
    return {int(t): {k: found[k].to_numpy()[first & (tree == t)] for k in SPLIT} for t in np.unique(tree)}


@dataclass(frozen=True)
class Block:
    """Rows of one task, with bins as columns × rows."""

    keys: np.ndarray
    label: np.ndarray
    log_odds: np.ndarray
    bins: np.ndarray

    def moved(self, model: BoostedTrees, tree: Tree) -> Block:
        """The rows with what a tree adds to their log-odds."""
        return replace(self, log_odds=self.log_odds + next(model.steps(self.bins.T, [tree])))

    def sums(self, model: BoostedTrees, t: int, tree: Tree, nodes: np.ndarray) -> Sums:
        """The sums of the rows drawn for tree t in some nodes of its last level."""
        found = []
        for start in range(0, max(1, len(self.keys)), ROWS_AT_ONCE):
            keys, label, log_odds, bins = (x[..., start:start + ROWS_AT_ONCE] for x in (self.keys, self.label, self.log_odds, self.bins))
            drawn = np.flatnonzero(model.settings.rows(t, keys))
            bins = bins.take(drawn, axis=1)
            g, h = gradients(log_odds[drawn], label[drawn])
            found.append(chosen_sums(nodes, tree.leaves(bins.T, model.binning), tree, bins, g, h, model.binning))
        return _added(*found)


def _added(*found: Sums) -> Sums:
    return add_up(*map(np.concatenate, zip(*found, strict=True)))


def _blocks(model: BoostedTrees, rows: DataFrame, tasks: int) -> RDD[Block]:
    """The rows dealt evenly to tasks."""
    columns, small = len(model.binning.sizes), np.min_scalar_type(int(model.binning.sizes.max()))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("key").to_numpy(), batch.column("label").to_numpy().astype(np.int8), matrix(batch.column("bins"), columns).astype(small)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in parts], names=["key", "label", "bins"])

    def together(found: Iterator[Row]) -> Iterator[Block]:
        held = list(found)
        keys, label, bins = (np.frombuffer(b"".join(r[c] for r in held), kind) for c, kind in (("key", np.int64), ("label", np.int8), ("bins", small)))
        yield Block(keys, label, np.full(len(keys), model.start), np.ascontiguousarray(bins.reshape(-1, columns).T))

    return rows.select("key", "label", "bins").mapInArrow(packed, "key binary, label binary, bins binary").repartition(tasks).rdd.mapPartitions(together)


def _distributed(model: BoostedTrees, rows: DataFrame, n: int) -> Iterator[Tree]:
    """Boost n stored rows, one pass per level; the rows stay with the tasks, with their log-odds before the current tree."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(rows.sparkSession))
    tasks = max(context.defaultParallelism, -(-n * len(model.binning.sizes) // TASK_BINS))
    blocks, before, bare = _blocks(model, rows, tasks), None, replace(model, trees=[])
    for t in range(model.settings.trees):
        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if t % STORED_TREES == 0:
            blocks.checkpoint()

        def sums(tree: Tree, nodes: np.ndarray, t: int = t, blocks: RDD[Block] = blocks) -> Sums:
            found = blocks.map(lambda block: block.sums(bare, t, tree, nodes))
            return found.treeReduce(_added) if tasks * len(nodes) * model.binning.width > COLLECTED_BINS else _added(*found.collect())

        tree = grow_by_level(sums, model.binning, model.find(t), model.settings.depth, 1e-6)
        if before is not None:
            before.unpersist()
        yield tree
        before, blocks = blocks, blocks.map(lambda block, tree=tree: block.moved(bare, tree))
    if before is not None:
        before.unpersist()


def fit(train: DataFrame, label: str, categorical: Sequence[str], numeric: Sequence[str], key: str = "user_id",
        settings: BoostingSettings = BoostingSettings(), one_task_bins: int = ONE_TASK_BINS) -> BoostedTrees:
    """Fit encoding and trees on rows with a 0/1 label and a distinct key; rows without a label are left out.

    Boosting starts from the log-odds of the mean label.
    """
    train = train.where(F.col(label).isNotNull())
    encoder = fit_encoder(train, categorical, numeric)
    binning = Binning(tuple(len(encoder.levels[c]) for c in encoder.categorical), numeric_edges(train, encoder))
    rows = binned_rows(train, encoder, binning, {"key": F.xxhash64(key), "label": F.col(label).cast("double")})
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    share = min(max(good / n, 1e-6), 1 - 1e-6) if n else 0.5
    start = float(np.log(share / (1 - share)))
    model = BoostedTrees(encoder, binning, start, settings, [])
    if n * len(binning.sizes) > one_task_bins:
        trees = list(_distributed(model, rows, n))
    else:
        trees = _boost_in_one_task(model, rows) if n else []
    return replace(model, trees=trees)


def _boost_in_one_task(model: BoostedTrees, rows: DataFrame) -> list[Tree]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t, tree in enumerate(_local(model, pa.Table.from_batches(batches))):
            yield _tree_row(t, tree)

    return _trees(rows.coalesce(1).mapInArrow(run, _NODES))


def _tree_row(t: int, tree: Tree) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([t], pa.int32()), *(pa.array([getattr(tree, c)]) for c in ("column", "cut", "missing_left", "left", "g", "h"))],
        names=["tree", "column", "cut", "missing_left", "left", "g", "h"])


def _trees(rows: DataFrame) -> list[Tree]:
    """Trees from their stored rows; they are as large as the model, not the data."""
    return [Tree(*(np.array(r[c], kind) for c, kind in (("column", np.int64), ("cut", np.int64), ("missing_left", bool), ("left", np.int64), ("g", float), ("h", float))))
            for r in rows.orderBy("tree").toArrow().to_pylist()]


def predict(model: BoostedTrees, df: DataFrame, keep: Sequence[str] = ("user_id",), output: str = "probability") -> DataFrame:
    """The ``keep`` columns of every row with the probability of label 1."""
    fields = [df.schema[c] for c in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.select(range(len(fields), batch.num_columns)).rename_columns(model.feature_columns())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(fields)], pa.array(probability(model.log_odds(model.bins(features))))],
                                             names=[*keep, output])

    schema = df.select(*keep).schema.add(output, "double")
    columns = [F.col(c).alias(f"_f{i}") for i, c in enumerate(model.feature_columns())]
    return df.select(*[f.name for f in fields], *columns).mapInArrow(run, schema)


def log_loss_by_round(model: BoostedTrees, rows: DataFrame, label: str, group: str) -> DataFrame:
    """Per group and tree (``round``, from 1): the rows' mean log loss after that tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.filter(pc.is_valid(batch.column("_label")))
            groups = kept.column("_group").dictionary_encode()
            which, y = groups.indices.to_numpy(), kept.column("_label").to_numpy()
            bins = model.bins(kept)
            log_odds, n = np.full(len(y), model.start), np.bincount(which, minlength=len(groups.dictionary))
            for t, step in enumerate(model.steps(bins), 1):
                log_odds += step
                loss = np.bincount(which, np.logaddexp(0, np.where(y > 0, -log_odds, log_odds)), len(n))
                yield pa.RecordBatch.from_arrays([groups.dictionary, pa.array(np.full(len(n), t, np.int32)), pa.array(loss), pa.array(n)],
                                                 names=["group", "round", "loss", "rows"])

    chosen = rows.select(F.col(group).alias("_group"), F.col(label).cast("double").alias("_label"), *model.feature_columns())
    return chosen.mapInArrow(run, "group string, round int, loss double, rows long").groupBy("group", "round").agg(
        (F.sum("loss") / F.sum("rows")).alias("log_loss"))


def save(spark: SparkSession, model: BoostedTrees, path: str) -> None:
    """Store the trees and what they need to read raw rows together under ``path``."""
    rows = pa.Table.from_batches([_tree_row(t, tree) for t, tree in enumerate(model.trees)] or [_tree_row(0, Tree())])
    spark.createDataFrame(rows).coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")
    about = {"encoder": model.encoder.to_dict(), "edges": [e.tolist() for e in model.binning.edges], "start": model.start,
             "settings": asdict(model.settings)}
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/about")


def load(spark: SparkSession, path: str) -> BoostedTrees:
    about = json.loads(spark.read.text(f"{path}/about").first()["value"])
    encoder = FeatureEncoder.from_dict(about["encoder"])
    binning = Binning(tuple(len(encoder.levels[c]) for c in encoder.categorical), tuple(np.array(e) for e in about["edges"]))
    return BoostedTrees(encoder, binning, about["start"], BoostingSettings(**about["settings"]), _trees(spark.read.parquet(f"{path}/trees")))
