"""Bounded comparison with earlier arrivals: copies count once, old events that arrive late still count."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from retentia.plans import models
from retentia.sources.schemas import USER_EVENTS
from retentia.sources.workspace import Workspace
from retentia.streaming import events as stream_events


def _event(event_id, user_id, happened, arrived):
    """A made-up event; columns not named here are null."""
    known = {"event_id": event_id, "user_id": user_id, "event_time": happened, "ingested_at": arrived}
    return tuple(known.get(f.name) for f in USER_EVENTS.fields)


def test_copies_count_once_and_late_events_count(spark):
    base = tempfile.mkdtemp(prefix="run-")
    start = dt.datetime(2024, 3, 1)
    ids = iter(range(1000))
    kind = str if dict(spark.createDataFrame([], USER_EVENTS).dtypes)["event_id"] == "string" else int
    for week in range(4):
        arrived = start + dt.timedelta(days=7 * week)
        rows = [_event(kind(next(ids)), 1, arrived, arrived) for _ in range(10)]
        rows.append(_event(kind(next(ids)), 1, start - dt.timedelta(days=90), arrived))  # happened long ago
        rows.append((*rows[0],))  # delivered twice
        rows.append(_event(rows[0][0], 1, arrived + dt.timedelta(days=300), arrived + dt.timedelta(hours=1)))  # and with another time
        spark.createDataFrame(rows, USER_EVENTS).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        stream_events.keep_rollup(stream_events.event_stream(spark, f"{base}/landing"), stream_events.last_seen(), f"{base}/table",
                                  f"{base}/checkpoint", redelivery="4 days").awaitTermination()
    row = stream_events.read_rollup(spark, stream_events.last_seen(), f"{base}/table").first()
    assert row.events == 44 and row.last_event_time == start + dt.timedelta(days=21)


def test_rollups_keep_only_the_columns_they_read(spark):
    base, time = tempfile.mkdtemp(prefix="run-"), dt.datetime(2024, 3, 1)
    spark.createDataFrame([_event(1, 1, time, time), _event(2, 1, time, time)], USER_EVENTS).write.parquet(f"{base}/landing")
    for name, rollup, read in (("days", stream_events.user_day_facts(), {"user_id", "event_time", "event_type", "event_value"}),
                               ("users", stream_events.last_seen(), {"user_id", "event_time"}),
                               ("hours", stream_events.hourly_type_counts(), {"event_time", "event_type"})):
        stream_events.keep_rollup(stream_events.event_stream(spark, f"{base}/landing"), rollup, f"{base}/{name}", f"{base}/{name}-checkpoint").awaitTermination()
        assert {*spark.read.parquet(f"{base}/{name}/events").columns} == read | {"event_id", "ingested_at", "batch_id"}
        assert stream_events.read_rollup(spark, rollup, f"{base}/{name}").count() == 1


def test_scoring_without_a_model_raises(spark):
    with pytest.raises(FileNotFoundError):
        models.nightly_scoring(spark, tempfile.mkdtemp(prefix="run-"))


def test_a_model_counts_only_when_released(spark):
    ws = Workspace(tempfile.mkdtemp(prefix="run-"))
    first, torn = ws.new_model_version("m"), ws.new_model_version("m")
    assert ws.current_model(spark, "m") is None
    ws.release_model(spark, "m", first)
    assert ws.current_model(spark, "m") == first != torn
    assert models.DEFAULT_SETTINGS.churn_trees == 500
