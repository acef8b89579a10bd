"""Long-running jobs on topics: any order of delivery, records delivered twice, stops and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from clickpulse.operators.ranking import top_n
from clickpulse.plans import access, hot_pages, jobs
from clickpulse.sources.tables import KEYED_RECORDS, SCHEMAS
from clickpulse.streaming import live_pages, live_traffic
from clickpulse.streaming.batches import BatchTable
from clickpulse.streaming.items import quarantined
from clickpulse.streaming.source import console, run_available, stream_topic_folder

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
START_MS = int(START.timestamp() * 1000)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def request(key, seconds, url="/a", method="GET"):
    # An invented log line; 192.0.2.0/24 is reserved for examples.
    at = START + dt.timedelta(seconds=seconds)
    return ("access-log", str(key), f"192.0.2.1 - - {at:%d/%m/%Y:%H:%M:%S} +0000 {method} {url}")


def deliver(spark, folder, records):
    spark.createDataFrame(records, KEYED_RECORDS).coalesce(1).write.mode("append").parquet(folder)


def test_a_late_delivery_closes_windows_for_requests_already_counted(spark, scratch_dir):
    topic, out = scratch_dir + "/topic", scratch_dir + "/out"
    deliver(spark, topic, [request(1, 0), request(3, 2), ("access-log", "no number", "x"), ("access-log", "4", "broken")])
    state = live_pages.run_hot_pages_board(stream_topic_folder(spark, topic), out)
    board = state.board.current_board()
    assert board.count() == 120 and board.where("cnt = 2").count() == 120
    # Key 2 is a row 661 s later: windows that end up to 600 s later no longer take key 3.
    deliver(spark, topic, [request(2, 661, method="POST"), request(1, 0)])
    state = live_pages.run_hot_pages_board(stream_topic_folder(spark, topic), out)
    assert rows(state.board.current_board()) == [(START_MS + i * 5000, 1, "/a", 1) for i in range(1, 121)]
    assert [r["seq"] for r in state.late.appended().collect()] == [3]
    assert state.unkeyed.appended().count() == 1 and state.lines.quarantine.appended().count() == 1
    # Key 0 closes the windows of key 1 too, and the board is empty.
    deliver(spark, topic, [request(0, 7200, "/b.png")])
    state = live_pages.run_hot_pages_board(stream_topic_folder(spark, topic), out)
    assert rows(state.board.current_board()) == [] and rows(state.board.current_counts()) == []


def test_live_board_does_not_depend_on_the_order_of_delivery(spark, data_root, scratch_dir):
    odd = os.path.join(data_root, "odd")
    published = jobs.publish_access_lines(spark, odd).select(*KEYED_RECORDS.fieldNames())
    topic = scratch_dir + "/topic"
    for remainder in (2, 0, 1):
        part = published.where(F.pmod(F.xxhash64("key"), F.lit(3)).isin(remainder, 2))
        part.coalesce(1).write.mode("append").parquet(topic)
    state = live_pages.run_hot_pages_board(stream_topic_folder(spark, topic, files_per_batch=1), scratch_dir + "/out")
    parsed = access.ingest_access_lines(spark, odd)
    assert rows(state.board.current_board()) == rows(top_n(hot_pages.late_counts(parsed), "url", hot_pages.TOP_N))
    assert rows(state.late.appended()) == rows(hot_pages.late_rows_of(parsed))


def test_live_traffic_writes_each_hour_once(spark, scratch_dir):
    def record(offset, user, hours, behavior="pv"):
        return (0, offset, START, "shop-behavior", f"{user},1,1,{behavior},{int(START.timestamp() + hours * 3600)}")

    def land(*records):
        table = spark.createDataFrame(list(records), SCHEMAS["action_records"])
        table.coalesce(1).write.mode("append").parquet(scratch_dir + "/action_records.parquet")

    def hours(**options):
        got = live_traffic.live_hourly_traffic(spark, scratch_dir, scratch_dir + "/out", **options)
        return {((r["window_end"] - START_MS) // 3_600_000): (r["pv"], r["uv"]) for r in got.collect()}

    broken = (0, 9, START, "shop-behavior", "broken")
    land(record(0, 1, 0), record(1, 1, 0.5), record(2, 2, 0.5), record(3, 3, 0.5, "buy"), record(0, 1, 0), broken)
    assert hours() == {}
    land(record(4, 1, 30), broken)
    assert hours() == {1: (3, 2)}
    land(record(5, 2, 5), record(4, 1, 30))
    assert hours() == {1: (3, 2)}
    assert hours(close=True) == {1: (3, 2), 6: (1, 1), 31: (1, 1)}
    assert quarantined(spark, scratch_dir + "/out").count() == 1


def test_a_late_batch_opens_only_what_overtook_it(spark, scratch_dir, monkeypatch):
    state, opened = live_pages.LivePages(spark, scratch_dir + "/state"), []
    read = BatchTable.of_versions

    def counted(table, versions):
        if table.root == state.lines.typed.root:
            opened.append(len(versions))
        return read(table, versions)

    monkeypatch.setattr(BatchTable, "of_versions", counted)
    # Blocks of one key, so that no batch is opened for the largest time before it.
    monkeypatch.setattr(live_pages, "KEY_BLOCK", 1)
    most = []
    for batch in range(6):
        # The last of every ten keys comes late, after those of the next batch have begun.
        keys = [*([10 * batch - 11] if batch > 1 else []), *range(10 * batch, 10 * batch + 9)]
        state.process(spark.createDataFrame([request(k, k) for k in keys], KEYED_RECORDS), batch)
        most.append(max(opened))
        opened.clear()
    assert most == [0, 0, 1, 1, 1, 1]
    assert state.board.current_counts().where(f"window_end = {START_MS + 600_000}").first()["cnt"] == 58


def test_records_can_be_watched_on_the_console(spark, scratch_dir):
    deliver(spark, scratch_dir + "/topic", [request(1, 0), request(2, 1)])
    writer = console(stream_topic_folder(spark, scratch_dir + "/topic"), label="data")
    query = run_available(writer, scratch_dir + "/checkpoint")
    assert query.lastProgress["sink"]["description"].startswith("org.apache.spark.sql.execution.streaming")
    assert sum(p["numInputRows"] for p in query.recentProgress) == 2
