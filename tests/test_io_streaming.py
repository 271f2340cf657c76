"""Loading, CSV round trips and the exactly-once streaming sinks, on made-up rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from retentia.operators.cleaning import dedup_events
from retentia.operators.facts import fact_user_day
from retentia.sources import schemas
from retentia.sources.tables import append_batches, conform, read_csv, read_source, write_csv
from retentia.streaming import events as streams


def test_conform_matches_names_ignoring_case(spark):
    df = spark.createDataFrame([("EU", 7, "x")], "REGION string, User_Id int, extra string")
    out = conform(df, schemas.USERS)
    assert out.columns == schemas.USERS.fieldNames()
    row = out.first()
    assert (row.user_id, row.region, row.signup_date) == (7, "EU", None)
    assert out.schema == schemas.USERS


def test_csv_round_trip_keeps_text_nulls_and_microseconds(spark):
    # Made-up rows with awkward text: spaces, quotes, commas, a line break, empty string and NULL.
    rows = [
        (1, dt.datetime(2024, 1, 2, 3, 4, 5, 123456), " EU ", 'pro "x", y', "utm_source=a,b\nc"),
        (2, None, "", None, "organic "),
        (2, None, "", None, "organic "),
        (3, dt.datetime(2023, 12, 31), "APAC", "free", "x" * 3000),
    ]
    users = spark.createDataFrame(rows, schemas.USERS)
    path = tempfile.mkdtemp(prefix="run-") + "/users_csv"
    write_csv(users, path, last=["signup_date"])
    header = spark.read.text(path).first()[0]
    assert header.split(",")[-1] == "signup_date"
    back = read_csv(spark, path, schemas.USERS)
    assert back.schema == schemas.USERS
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_append_batches_keeps_repeats(spark):
    a = spark.createDataFrame([(1, 5)], "event_id long, user_id long")
    b = spark.createDataFrame([(5, 1)], "user_id long, event_id long")
    out = append_batches(spark, [a, b, a], schemas.USER_EVENTS)
    assert out.count() == 3 and out.columns == schemas.USER_EVENTS.fieldNames()
    assert append_batches(spark, [], schemas.USER_EVENTS).count() == 0


def _ev(eid, uid, t, typ, ing):
    return (eid, uid, dt.datetime.fromisoformat(t), "web", typ, 1.0, dt.datetime.fromisoformat(ing))


def test_stream_merge_and_upserts_are_exactly_once_across_restarts(spark):
    # Made-up arrivals: event 1 is redelivered a day later, event 3 arrives days late.
    first = [_ev(1, 10, "2024-03-01 10:00", "view", "2024-03-01 10:01"),
             _ev(2, 10, "2024-03-01 11:00", "search", "2024-03-01 11:01")]
    second = [_ev(1, 10, "2024-03-01 10:00", "view", "2024-03-02 09:00"),
              _ev(3, 11, "2024-02-25 08:00", "view", "2024-03-02 09:30"),
              _ev(3, 11, "2024-02-25 08:00", "view", "2024-03-02 09:30")]
    run = tempfile.mkdtemp(prefix="run-")
    landing = f"{run}/landing"
    for batch in (first, second):
        spark.createDataFrame(batch, schemas.USER_EVENTS).coalesce(1).write.mode("append").parquet(landing)
        q1 = streams.merge_new_events(streams.event_stream(spark, landing), f"{run}/target", f"{run}/ck1")
        q1.awaitTermination()
        streams.keep_rollup(streams.event_stream(spark, landing), streams.last_seen(), f"{run}/seen", f"{run}/ck2").awaitTermination()
    merged = streams.read_merged_events(spark, f"{run}/target")
    got = {r.event_id: r.ingested_at for r in merged.collect()}
    assert got == {1: dt.datetime(2024, 3, 1, 10, 1), 2: dt.datetime(2024, 3, 1, 11, 1),
                   3: dt.datetime(2024, 3, 2, 9, 30)}
    seen = {r.user_id: (r.last_event_time, r.events) for r in streams.read_rollup(spark, streams.last_seen(), f"{run}/seen").collect()}
    assert seen == {10: (dt.datetime(2024, 3, 1, 11, 0), 2), 11: (dt.datetime(2024, 2, 25, 8, 0), 1)}
    # A rerun with nothing new changes nothing.
    streams.merge_new_events(streams.event_stream(spark, landing), f"{run}/target", f"{run}/ck1").awaitTermination()
    assert streams.read_merged_events(spark, f"{run}/target").count() == 3


def test_rollups_equal_batch_facts_where_copies_differ(spark, odd):
    events = read_source(spark, odd, "user_events")
    run = tempfile.mkdtemp(prefix="run-")
    middle = F.lit("2024-04-10").cast("timestamp_ntz")
    rollups = {"facts": streams.user_day_facts(), "hourly": streams.hourly_type_counts()}
    for chunk in (events.where(F.col("ingested_at") < middle), events.where(F.col("ingested_at") >= middle)):
        chunk.repartition(3).write.mode("append").parquet(f"{run}/landing")
        for name, rollup in rollups.items():
            streams.keep_rollup(streams.event_stream(spark, f"{run}/landing"), rollup, f"{run}/{name}", f"{run}/{name}-log").awaitTermination()
    facts = fact_user_day(events)
    got = streams.read_rollup(spark, rollups["facts"], f"{run}/facts").select(facts.columns)
    rounded = [F.round(c, 6).alias(c) if c == "engagement_score" else F.col(c) for c in facts.columns]
    assert_same(facts.select(rounded), got.select(rounded))
    first = dedup_events(events.where("event_time is not null"))
    hourly = first.groupBy(F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("window_start"), "event_type").agg(F.count("*").alias("events"))
    assert_same(hourly, streams.read_rollup(spark, rollups["hourly"], f"{run}/hourly"))


def assert_same(expected, got):
    assert expected.count() > 0 and expected.exceptAll(got).count() == 0 and got.exceptAll(expected).count() == 0


def test_date_partition_write_replaces_only_its_date(spark):
    from retentia.plans.features import write_date_partition

    path = tempfile.mkdtemp(prefix="run-") + "/by_date"
    d1, d2 = dt.date(2024, 6, 1), dt.date(2024, 6, 29)
    write_date_partition(spark.createDataFrame([(1, d1), (2, d1)], "user_id long, as_of date"), path)
    for _ in range(2):
        write_date_partition(spark.createDataFrame([(1, d2), (3, d2)], "user_id long, as_of date"), path)
    rows = sorted((r.as_of, r.user_id) for r in spark.read.parquet(path).collect())
    assert rows == [(d1, 1), (d1, 2), (d2, 1), (d2, 3)]
