"""Stored state stays small over many batches, and settled hours keep their counts. All rows are invented."""

import datetime as dt
import os

from pyspark.sql.types import LongType, StructField, StructType

from clickpulse.plans import visitor_store
from clickpulse.sources import store
from clickpulse.sources.tables import SCHEMAS
from clickpulse.streaming import items
from clickpulse.streaming.batches import KEPT_BASES, BatchTable

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
PAIR = StructType([StructField("k", LongType()), StructField("v", LongType())])
HOUR_MS = 3_600_000


def end_ms(hour):
    return int(START.timestamp() * 1000) + hour * HOUR_MS


def view(seq, user, hour, item=1):
    return (seq, user, item, 1, "pv", START + dt.timedelta(hours=hour))


def folders(spark, table):
    return len(store.complete_versions(spark, table.root)) + len(store.complete_versions(spark, table.base_root))


def test_replaced_versions_are_removed_and_reruns_still_work(spark, scratch_dir):
    table = BatchTable(spark, scratch_dir + "/t", PAIR)
    counts = []
    for batch in range(40):
        table.write(spark.createDataFrame([(batch % 3, batch)], PAIR).coalesce(1), batch)
        if (batch + 1) % 4 == 0:
            opened = table.latest(["k"])
            table.compact(["k"], batch)
            # A table opened before the compaction can still be read, and the batch can run again.
            assert sorted(map(tuple, opened.collect())) == [((batch - i) % 3, batch - i) for i in sorted(range(3), key=lambda i: (batch - i) % 3)]
            table.compact(["k"], batch)
            counts.append(folders(spark, table))
    assert counts[3:] == [counts[3]] * len(counts[3:]) and counts[3] <= KEPT_BASES + 4 * KEPT_BASES
    assert sorted(map(tuple, table.latest(["k"]).collect())) == [(0, 39), (1, 37), (2, 38)]


def test_versions_of_an_earlier_run_are_listed_but_left_alone(spark, scratch_dir):
    earlier = BatchTable(spark, scratch_dir + "/t", PAIR)
    for batch in range(3):
        earlier.write(spark.createDataFrame([(1, batch)], PAIR), batch)
    later = BatchTable(spark, scratch_dir + "/t", PAIR)
    for batch in range(3, 9):
        later.write(spark.createDataFrame([(1, batch)], PAIR), batch)
        later.compact(["k"], batch)
    assert store.complete_versions(spark, later.root)[:3] == [1, 2, 3]
    assert later.replaced() == [store.version_path(later.root, v) for v in (1, 2, 3)]
    assert [tuple(r) for r in later.latest(["k"]).collect()] == [(1, 8)]


def test_old_hours_settle_and_ignore_later_views(spark, scratch_dir):
    def run(*views):
        df = spark.createDataFrame(list(views), SCHEMAS["user_actions"])
        through = kept.settle(df, keep_ms=10 * HOUR_MS)
        counts = {r["window_end"]: r["uv"] for r in kept.counts().collect()}
        return through, counts, {r["window_end"] for r in kept.bitmaps().collect()}

    kept = visitor_store.VisitorStore(spark, scratch_dir + "/store")
    assert run(view(1, 5, 0), view(2, 6, 0), view(3, 5, 4)) == (end_ms(-6), {end_ms(1): 2, end_ms(5): 1}, {end_ms(1), end_ms(5)})
    # Hour 0 takes one more view in the run that settles it; later ones are ignored.
    assert run(view(4, 7, 0), view(5, 5, 11)) == (end_ms(1), {end_ms(1): 3, end_ms(5): 1, end_ms(12): 1}, {end_ms(5), end_ms(12)})
    expected = (end_ms(1), {end_ms(1): 3, end_ms(5): 2, end_ms(12): 1}, {end_ms(5), end_ms(12)})
    again = [view(6, 8, 0), view(7, 9, 4), view(5, 5, 11)]
    assert run(*again) == expected and run(*again) == expected
    assert run() == (None, expected[1], expected[2])


def test_settling_a_seeded_store(spark, scratch_dir):
    """Stored counts without bitmaps are final if old and known; all others are counted or stay."""
    bitmap = bytearray(4096)
    bitmap[0] = 0b111
    at = START
    spark.createDataFrame([(end_ms(1), 3, bitmap, at), (end_ms(90), 3, bitmap, at)], SCHEMAS["visitor_bitmaps"]).write.parquet(scratch_dir + "/visitor_bitmaps.parquet")
    stored = [(end_ms(0), 50, at), (end_ms(1), 1, at), (end_ms(2), None, at), (end_ms(3), None, at), (end_ms(91), 7, at)]
    spark.createDataFrame(stored, SCHEMAS["uv_counts"]).write.parquet(scratch_dir + "/uv_counts.parquet")
    views = [view(1, 5, -1), view(2, 5, 2), view(3, 6, 90), view(4, 6, 91), view(4, 6, 91), view(5, None, 91)]
    spark.createDataFrame(views, SCHEMAS["user_actions"]).write.parquet(scratch_dir + "/user_actions.parquet")
    got = visitor_store.settle_visitor_hours(spark, scratch_dir, scratch_dir + "/store")
    expected = {0: (50, True), 1: (3, True), 2: (None, True), 3: (1, True), 90: (3, False), 91: (1, False), 92: (1, False)}
    assert {r["window_end"]: (r["uv"], r["settled"]) for r in got.collect()} == {end_ms(h): v for h, v in expected.items()}


def test_final_windows_keep_one_state_row_per_item_and_pane(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "user_actions.parquet")
    views = [(i, i, i % 2, 1, "pv", START + dt.timedelta(seconds=i)) for i in range(100)]
    spark.createDataFrame(views, SCHEMAS["user_actions"]).coalesce(1).write.parquet(folder)
    stream = spark.readStream.schema(SCHEMAS["user_actions"]).parquet(folder)
    query = (
        items.final_item_counts(stream.withWatermark("ts", "25 hours")).writeStream.outputMode("append").format("noop")
        .option("checkpointLocation", scratch_dir + "/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert [p["numRowsTotal"] for p in query.lastProgress["stateOperators"]] == [0, 2]


def test_a_quiet_hour_takes_kilobytes(spark, scratch_dir):
    users = spark.range(1000).selectExpr("id * 7919 + 1000000000 AS user_id", "'pv' AS behavior", "timestamp_seconds(1772409600) AS ts")
    kept = visitor_store.VisitorStore(spark, scratch_dir + "/store")
    assert [r["uv"] for r in kept.apply(visitor_store.slot_views(users)).collect()] == [1000]
    sizes = [os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(kept.bitmap_table.root) for f in files if f.endswith(".parquet")]
    assert kept.bitmaps().count() > 900 and sum(sizes) < 50_000
