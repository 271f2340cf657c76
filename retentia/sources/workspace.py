"""Where jobs keep their published tables, models and checkpoints.

A workspace is a folder in the shared location that the cluster names in
``spark.checkpoint.dir``; every executor can read and write it, so published
tables, saved models and stream checkpoints survive the loss of any executor.
When the setting is absent (a local test session) a fresh folder is created
and registered as the checkpoint directory.

Publishing a table writes a new version folder and then replaces the small
``_CURRENT`` file that names it.  Replacing a table is therefore a single
file write, readers always see a complete version, and a DataFrame read from
an earlier version stays valid after the table is replaced.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session without the setting gets a folder of its own; a
    cluster session without it is a configuration error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="retentia-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def materialize(df: DataFrame, min_partitions: int = 0) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back, cutting its lineage.

    Used before a frame is scanned by several jobs (ranking passes, model
    fits), so the raw tables are not re-aggregated for each pass; the scan
    also gives the optimizer exact sizes.  ``min_partitions`` spreads a small
    frame over at least that many files, so iterative fits use every core.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/retentia/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    scan = spark.read.parquet(path)
    if min_partitions and scan.rdd.getNumPartitions() < min_partitions:  # of a scan, this runs no job
        path = f"{path}-spread"
        scan.repartition(min_partitions).write.parquet(path)
        scan = spark.read.parquet(path)
    return scan


@dataclass(frozen=True)
class Workspace:
    """Folder layout for one source: ``raw`` and ``clean`` tables, models, streams."""

    root: str

    @classmethod
    def for_source(cls, spark: SparkSession, source_root: str, name: str = "default") -> Workspace:
        """The workspace of jobs that read ``source_root``: stable across reruns."""
        digest = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
        return cls(f"{shared_dir(spark)}/retentia/{name}-{digest}")

    def table(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def model(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def new_model_version(self, name: str) -> str:
        """A folder to save a model in; ``release_model`` makes it the current one."""
        return f"{self.model(name)}/{new_version()}"

    def release_model(self, spark: SparkSession, name: str, folder: str) -> None:
        """Name a completely saved folder as the model's current version."""
        write_text(spark, f"{self.model(name)}/_CURRENT", folder.rsplit("/", 1)[1])

    def current_model(self, spark: SparkSession, name: str) -> str | None:
        """The folder of the model's current version, None if none was ever completed."""
        pointer = f"{self.model(name)}/_CURRENT"
        return f"{self.model(name)}/{read_text(spark, pointer)}" if self.exists(spark, pointer) else None

    def stream(self, name: str) -> str:
        return f"{self.root}/streams/{name}"

    def publish(self, df: DataFrame, layer: str, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Replace one stored table with ``df`` and return a scan of the new version."""
        spark = df.sparkSession
        base = self.table(layer, name)
        version = new_version()
        writer = df.write.mode("error")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{base}/{version}")
        write_text(spark, f"{base}/_CURRENT", version)
        return spark.read.parquet(f"{base}/{version}")

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        """Scan the current version of a published table."""
        base = self.table(layer, name)
        return spark.read.parquet(f"{base}/{read_text(spark, f'{base}/_CURRENT')}")

    def has_table(self, spark: SparkSession, layer: str, name: str) -> bool:
        return self.exists(spark, f"{self.table(layer, name)}/_CURRENT")

    def exists(self, spark: SparkSession, path: str) -> bool:
        return exists(spark, path)


def folder_state(spark: SparkSession, path: str) -> str:
    """A short text that changes when files directly in ``path``, or in its tables' folders, come, go or grow."""
    fs, jpath = _fs(spark, path)
    tables = sorted((s.getPath().getName(), s.getModificationTime()) for s in fs.listStatus(jpath))
    total = fs.getContentSummary(jpath)
    return hashlib.sha1(repr((tables, total.getLength(), total.getFileCount())).encode()).hexdigest()[:12]


def new_version() -> str:
    return f"v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def names(spark: SparkSession, folder: str) -> list[str]:
    """What a folder holds; nothing if there is no such folder."""
    fs, jpath = _fs(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []


def rename(spark: SparkSession, old: str, new: str) -> None:
    fs, jpath = _fs(spark, old)
    if not fs.rename(jpath, _fs(spark, new)[1]):
        raise OSError(f"could not rename {old} to {new}")


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller made itself."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine().strip()
    finally:
        stream.close()
