"""Structured Streaming jobs over the behavioural event log.

Events land as Parquet files in a folder, in arrival (``ingested_at``) order,
and are read with ``readStream``.  ``merge_new_events`` adds each micro-batch to a
table with one row per event: within the batch the earliest arrival of each
event is kept, and events that are already in the table are skipped.  ``keep_rollup`` does
the same for the rows that a rollup can use, and adds up what is new per key.

Each batch writes folders of its own, ``batch_id=N``, and a batch that runs again after
a stop replaces them, so nothing is lost or counted twice.  All state lies in these
tables.  With ``redelivery``, such as ``"10 days"``, a batch is only compared with events
that arrived within that time before it; it must exceed the time within which
events are delivered again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retentia.operators.cleaning import EVENT_TYPES, dedup_events
from retentia.operators.facts import EVENT_COUNT_COLUMNS
from retentia.sources.schemas import USER_EVENTS


def event_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of event files arriving in ``landing`` (declared schema, oldest files first)."""
    reader = spark.readStream.schema(USER_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def merge_new_events(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True, redelivery: str | None = None,
                     then: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Merge each micro-batch into the event table at ``target``, exactly once per ``event_id``.

    ``then`` is called with the stored new events and the batch's number.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = dedup_events(batch)
        first_id, last_id, since = batch.agg(F.min("event_id"), F.max("event_id"), F.min("ingested_at")).first()
        if _exists(spark, target) and first_id is not None:
            # Only stored ids inside this batch's id range can match; files are
            # written sorted by id, so the range filter skips most of them.
            seen = spark.read.parquet(target).where((F.col("batch_id") < batch_id) & F.col("event_id").between(first_id, last_id))
            if redelivery and since is not None:
                seen = seen.where(F.col("ingested_at") >= F.lit(since).cast("timestamp_ntz") - F.expr(f"INTERVAL {redelivery}"))
            new = new.join(seen.select("event_id"), "event_id", "left_anti")
        _write_batch(new.sortWithinPartitions("event_id"), target, batch_id)
        if then:
            then(spark.read.schema(USER_EVENTS).parquet(f"{target}/batch_id={batch_id}"), batch_id)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_merged_events(spark: SparkSession, target: str) -> DataFrame:
    """The merged event table: one row per event id."""
    return spark.read.parquet(target).select(*USER_EVENTS.fieldNames())


@dataclass(frozen=True)
class Rollup:
    """Measures per key over the events that are usable; each combines over batches by a sum or a maximum."""

    #: The payload columns that keys and measures read; no others are kept.
    columns: tuple[str, ...]
    usable: Column
    keys: list[Column]
    measures: dict[str, tuple[Column, Callable[[str], Column]]]

    def of(self, events: DataFrame) -> DataFrame:
        return events.groupBy(*self.keys).agg(*[measure.alias(name) for name, (measure, _) in self.measures.items()])

    def combined(self, parts: DataFrame) -> DataFrame:
        keys = [c for c in parts.columns if c not in self.measures and c != "batch_id"]
        return parts.groupBy(*keys).agg(*[combine(name).alias(name) for name, (_, combine) in self.measures.items()])


def user_day_facts() -> Rollup:
    """Per (user, day): the six type counts and summed engagement."""
    counts = {name: (F.count_if(F.col("event_type") == t), F.sum) for t, name in zip(EVENT_TYPES, EVENT_COUNT_COLUMNS, strict=True)}
    return Rollup(("user_id", "event_time", "event_type", "event_value"), F.col("user_id").isNotNull() & F.col("event_time").isNotNull(),
                  [F.col("user_id"), F.to_date("event_time").alias("day")],
                  counts | {"engagement_score": (F.sum("event_value"), F.sum)})


def last_seen() -> Rollup:
    """Per user: latest event time, whatever the arrival order, and number of distinct events."""
    return Rollup(("user_id", "event_time"), F.col("user_id").isNotNull() & F.col("event_time").isNotNull(), [F.col("user_id")],
                  {"last_event_time": (F.max("event_time"), F.max), "events": (F.count("*"), F.sum)})


def hourly_type_counts() -> Rollup:
    """Distinct events per one-hour tumbling window of ``event_time`` and stored event type."""
    hour = F.window("event_time", "1 hour").start.alias("window_start")
    return Rollup(("event_time", "event_type"), F.col("event_time").isNotNull(), [hour, F.col("event_type")], {"events": (F.count("*"), F.sum)})


def keep_rollup(stream: DataFrame, rollup: Rollup, table: str, checkpoint: str, available_now: bool = True,
                redelivery: str | None = None) -> StreamingQuery:
    """Keep a rollup current at ``table``: each batch adds the measures of its new events."""
    needed = stream.where(rollup.usable).select("event_id", *rollup.columns, "ingested_at")
    return merge_new_events(needed, f"{table}/events", checkpoint, available_now, redelivery,
                            lambda new, batch_id: _write_batch(rollup.of(new), f"{table}/parts", batch_id))


def read_rollup(spark: SparkSession, rollup: Rollup, table: str) -> DataFrame:
    """The rollup over all batches so far."""
    return rollup.combined(spark.read.parquet(f"{table}/parts"))
