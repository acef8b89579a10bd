"""Messages and lines reach their topics once, whatever happens to the job. All records are invented."""

import datetime as dt

import pytest

from clickpulse.plans import behavior, publishing
from clickpulse.sources.tables import SCHEMAS
from clickpulse.streaming import board_messages

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def record(partition, offset, value="1,2,3,pv,1772409600"):
    return (partition, offset, START, "shop-behavior", value)


def land(spark, folder, records):
    spark.createDataFrame(records, SCHEMAS["action_records"]).coalesce(1).write.mode("append").parquet(folder + "/action_records.parquet")


@pytest.fixture()
def data(spark, scratch_dir):
    land(spark, scratch_dir, [record(0, i, f"line {i}") for i in range(5)] + [record(0, 4, "line 4"), record(1, 0, None), record(1, 1, "")])
    offsets = [(0, 2, START, "hot-items-board"), (0, 4, START, "other"), (1, 9, START, "other")]
    spark.createDataFrame(offsets, SCHEMAS["committed_offsets"]).write.parquet(scratch_dir + "/committed_offsets.parquet")
    return scratch_dir


def places(df):
    return sorted((r["topic_partition"], r["topic_offset"], r["value"]) for r in df.collect())


def test_a_lost_run_is_completed_without_repeats(spark, data, monkeypatch):
    out = data + "/out"
    first = [(0, 2, "line 2"), (0, 3, "line 3"), (0, 4, "line 4"), (1, 1, "")]

    def lost(*args, **kwargs):
        raise ConnectionError("lost before its offsets were recorded")

    with monkeypatch.context() as m:
        m.setattr(behavior, "commit_offsets", lost)
        with pytest.raises(ConnectionError):
            publishing.resume_behavior_publishing(spark, data, out)
    land(spark, data, [record(0, 5, "line 4")])
    assert places(publishing.resume_behavior_publishing(spark, data, out)) == [(0, 5, "line 4")]
    topic = spark.read.parquet(out + "/behavior-lines")
    assert places(topic) == sorted([*first, (0, 5, "line 4")])
    assert publishing.resume_behavior_publishing(spark, data, out).count() == 0
    assert topic.count() == spark.read.parquet(out + "/behavior-lines").count()
    kept = behavior.stored_offsets(spark, data, out + "/published").where("consumer_group = 'other'")
    assert sorted((r["topic_partition"], r["next_offset"]) for r in kept.collect()) == [(0, 4), (1, 9)]


def test_kafka_keys_name_the_place_of_a_line(spark):
    sent = publishing.kafka_messages(spark.createDataFrame([(3, 7, "t", "x")], publishing.PUBLISHED))
    assert [tuple(r) for r in sent.collect()] == [("t", "3:7", "x")]
    assert [tuple(r) for r in publishing.published_to_kafka(sent).collect()] == [(3, 7)]


def test_each_window_is_sent_once_across_stops(spark, scratch_dir):
    def views(offset, hour, items):
        seconds = int(START.timestamp()) + hour * 3600
        land(spark, scratch_dir, [record(0, offset + i, f"1,{item},3,pv,{seconds}") for i, item in enumerate(items)])

    out = scratch_dir + "/out"
    views(0, 0, [7, 7, 8])
    assert board_messages.publish_hot_items_board(spark, scratch_dir, out).count() == 0
    views(3, 0, [8, 8])
    views(5, 40, [9])
    sent = board_messages.publish_hot_items_board(spark, scratch_dir, out).collect()
    first_end = int(START.timestamp() * 1000) + 300_000
    assert sorted(int(r["key"]) for r in sent) == [first_end + i * 300_000 for i in range(12)]
    assert {r["value"] for r in sent if r["key"] == str(first_end)} == {
        "Window end: 2026-03-02 00:05:00\nNo 1: item 8 views 3\nNo 2: item 7 views 2"
    }
    closed = board_messages.publish_hot_items_board(spark, scratch_dir, out, close=True).collect()
    assert len(closed) == len({r["key"] for r in closed}) == 24 and set(map(tuple, sent)) < set(map(tuple, closed))


def test_a_lost_ingestion_is_completed_without_repeats(spark, data, monkeypatch):
    out = data + "/ingested"
    land(spark, data, [record(0, 6), record(1, 2)])

    def lost(*args, **kwargs):
        raise ConnectionError("lost before its offsets were committed")

    with monkeypatch.context() as m:
        m.setattr(behavior, "commit_offsets", lost)
        with pytest.raises(ConnectionError):
            behavior.resume_behavior_ingest(spark, data, out)
    land(spark, data, [record(0, 7)])
    assert [r["topic_offset"] for r in behavior.resume_behavior_ingest(spark, data, out).collect()] == [7]
    typed, rejects = (spark.read.parquet(f"{out}/{t}").select("topic_partition", "topic_offset") for t in ("typed", "quarantine"))
    assert sorted(map(tuple, typed.collect())) == [(0, 6), (0, 7), (1, 2)]
    assert sorted(map(tuple, rejects.collect())) == [(0, 2), (0, 3), (0, 4), (1, 0), (1, 1)]
