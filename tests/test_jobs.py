"""Jobs that keep state, and questions across tables, on small invented rows with results worked out by hand."""

import datetime as dt
import os

import pytest

from clickpulse.operators import arrival
from clickpulse.plans import behavior, catch_up, insights, jobs, traffic, visitor_store
from clickpulse.sources import store
from clickpulse.sources.tables import ACCESS_LINES, SCHEMAS
from clickpulse.streaming import hourly, ingest, items
from clickpulse.streaming.batches import BatchTable

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(hours=0.0, seconds=0):
    return START + dt.timedelta(hours=hours, seconds=seconds)


def end_ms(hour):
    return int(at(hour).timestamp() * 1000)


@pytest.fixture()
def actions(spark, scratch_dir):
    """Writes ``(seq, user, item, behavior, ts)`` rows as one file of the behaviour table; returns the data folder."""

    def write(rows, folder=scratch_dir):
        df = spark.createDataFrame([(s, u, i, 1, b, t) for s, u, i, b, t in rows], SCHEMAS["user_actions"])
        df.coalesce(1).write.mode("append").parquet(os.path.join(folder, "user_actions.parquet"))
        return folder

    return write


def test_a_view_exactly_25_hours_old_still_counts(spark, actions, scratch_dir):
    batches = [[(1, 1, 1, "pv", at(30))], [(2, 1, 1, "pv", at(30, 5))], [(3, 2, 1, "pv", at(5, 5))], [(4, 2, 1, "pv", at(30, 6))]]
    for batch in batches:
        data = actions(batch)
        got = hourly.stream_page_views(spark, data, scratch_dir + "/out", files_per_batch=1)
    got = hourly.stream_page_views(spark, data, scratch_dir + "/out", close=True)
    assert {r["window_end"]: r["pv"] for r in got.collect()} == {end_ms(6): 1, end_ms(31): 3}


def test_emitted_windows_stay_as_they_are(spark, actions, scratch_dir):
    data = actions([(1, 1, 1, "pv", at(0)), (2, 1, 1, "pv", at(40))])
    first = items.stream_hot_items(spark, data, scratch_dir + "/out").collect()
    assert {r["window_end"] for r in first} == {end_ms(0) + m * 300_000 for m in range(1, 13)}
    actions([(3, 2, 2, "pv", at(40, 1))])
    second = items.stream_hot_items(spark, data, scratch_dir + "/out", close=True).collect()
    assert set(map(tuple, first)) < set(map(tuple, second))
    # Input after the announced end opens later windows only.
    actions([(4, 3, 3, "pv", at(40, 2)), (5, 3, 3, "pv", at(90))])
    third = items.stream_hot_items(spark, data, scratch_dir + "/out").collect()
    assert set(map(tuple, second)) == set(map(tuple, third))


def test_resuming_twice_adds_nothing(spark, scratch_dir):
    def record(p, o, value):
        return (p, o, at(0), "shop-behavior", value)

    lines = [record(0, 0, "1,10,1,pv,1772409600"), record(0, 1, "2,10,1,pv,1772409600"), record(0, 2, "broken"), record(1, 0, "3,10,1,buy,1772409600")]
    records = spark.createDataFrame(lines, SCHEMAS["action_records"])
    records.write.parquet(scratch_dir + "/action_records.parquet")
    offsets = [(0, 1, at(0), "hot-items-board"), (0, 3, at(0), "another"), (7, 4, at(0), "hot-items-board")]
    spark.createDataFrame(offsets, SCHEMAS["committed_offsets"]).write.parquet(scratch_dir + "/committed_offsets.parquet")
    out = scratch_dir + "/out"
    first = behavior.resume_behavior_ingest(spark, scratch_dir, out)
    assert sorted((r["topic_partition"], r["topic_offset"]) for r in first.collect()) == [(0, 1), (1, 0)]
    assert behavior.resume_behavior_ingest(spark, scratch_dir, out).count() == 0
    assert spark.read.parquet(out + "/typed").count() == 2
    assert spark.read.parquet(out + "/quarantine").count() == 1
    committed = behavior.advance_committed_offsets(spark, scratch_dir, out)
    assert sorted((r["topic_partition"], r["next_offset"]) for r in committed.collect()) == [(0, 3), (1, 1), (7, 4)]
    stored = behavior.stored_offsets(spark, scratch_dir, out + "/offsets")
    assert stored.where("consumer_group = 'another'").count() == 1


def test_catching_up_replaces_only_touched_windows(spark, scratch_dir):
    def record(offset, item, seconds):
        return (0, offset, at(0), "shop-behavior", f"1,{item},1,pv,{int(START.timestamp()) + seconds}")

    def deliver(*records):
        spark.createDataFrame(list(records), SCHEMAS["action_records"]).write.mode("append").parquet(scratch_dir + "/action_records.parquet")

    spark.createDataFrame([], SCHEMAS["committed_offsets"]).write.parquet(scratch_dir + "/committed_offsets.parquet")
    out = scratch_dir + "/out"
    deliver(record(0, 10, 0), record(1, 10, 1), record(2, 20, 7200))
    first = catch_up.catch_up_hot_items(spark, scratch_dir, out).collect()
    assert len(first) == 24
    # One new view and a redelivered one: only the twelve windows of the new view come again.
    deliver(record(3, 30, 3300), record(0, 10, 0))
    second = {(r["window_end"], r["row_num"]): (r["item_id"], r["cnt"]) for r in catch_up.catch_up_hot_items(spark, scratch_dir, out).collect()}
    window = end_ms(0) + 300_000
    expected = {(window + 3_300_000 + i * 300_000, 1): (30, 1) for i in range(12)}
    # Its first window still holds the earlier two views of another item.
    expected |= {(window + 3_300_000, 1): (10, 2), (window + 3_300_000, 2): (30, 1)}
    assert second == expected
    board = store.read_versioned(spark, out + "/board").collect()
    stored = {(r["window_end"], r["row_num"]): (r["item_id"], r["cnt"]) for r in board}
    assert stored == {(r["window_end"], r["row_num"]): (r["item_id"], r["cnt"]) for r in first} | second
    assert catch_up.catch_up_hot_items(spark, scratch_dir, out).count() == 0


def test_replaying_views_changes_neither_store(spark, actions, scratch_dir):
    data = actions([(1, 0, 1, "pv", at(0)), (2, 42, 1, "pv", at(0)), (3, 42, 1, "pv", at(1))])
    slots = visitor_store.slot_views(spark.read.parquet(data + "/user_actions.parquet"))
    kept = visitor_store.VisitorStore(spark, scratch_dir + "/store")
    kept.apply(slots)
    before = sorted(map(tuple, kept.bitmaps().collect())), sorted(map(tuple, kept.counts().collect()))
    assert [(w, uv) for w, uv, _ in before[1]] == [(end_ms(1), 2), (end_ms(2), 1)]
    kept.apply(slots)
    assert (sorted(map(tuple, kept.bitmaps().collect())), sorted(map(tuple, kept.counts().collect()))) == before


@pytest.mark.parametrize("compact_every", [1, 50])
def test_a_merge_writes_only_the_hours_it_touches(spark, actions, scratch_dir, monkeypatch, compact_every):
    monkeypatch.setattr(visitor_store, "COMPACT_EVERY", compact_every)
    kept = visitor_store.VisitorStore(spark, scratch_dir + "/store")

    def merge(folder, *rows):
        data = actions(list(rows), scratch_dir + folder)
        return kept.apply(visitor_store.slot_views(spark.read.parquet(data + "/user_actions.parquet")))

    merge("/a", (1, 0, 1, "pv", at(0)), (2, 42, 1, "pv", at(1)))
    touched = merge("/b", (3, 42, 1, "pv", at(0)), (4, 0, 1, "pv", at(0)))
    assert [(r["window_end"], r["uv"]) for r in touched.collect()] == [(end_ms(1), 2)]
    written = store.read_version(spark, kept.bitmap_table.root, 2)
    assert {r["window_end"] for r in written.collect()} == {end_ms(1)}
    assert sorted((r["window_end"], r["uv"]) for r in kept.counts().collect()) == [(end_ms(1), 2), (end_ms(2), 1)]
    # The slots of users 0 and 42 are 48 and 3222.
    bits = {(r["window_end"], r["bucket"]): int.from_bytes(r["bitmap"], "little") for r in kept.bitmaps().collect()}
    assert bits == {(end_ms(1), 0): 1 << 48 | 1 << 3222, (end_ms(2), 0): 1 << 3222}
    assert merge("/c", (5, None, 1, "pv", at(3))).count() == 0


def test_item_conversion(spark, actions):
    data = actions([
        (1, 1, 10, "pv", at(1)), (2, 1, 10, "buy", at(1)), (3, 1, 10, "buy", at(2)),
        (4, 2, 10, "pv", at(3)), (5, 2, 10, "buy", at(2)),
        (6, 3, 10, "buy", at(2)), (7, 4, 11, "buy", at(2)), (8, 4, 12, "pv", at(2)), (8, 4, 12, "pv", at(2)),
        (9, None, 12, "pv", at(2)), (10, 5, 12, "PV", at(2)),
    ])
    assert sorted(map(tuple, insights.item_conversion(spark, data).collect())) == [(10, 2, 1, 0.5), (12, 1, 0, 0.0)]


def test_daily_visitors(spark, actions):
    # The hour that ends at midnight belongs to the day it closes.
    data = actions([(1, 1, 1, "pv", at(23.5)), (2, 2, 1, "pv", at(1)), (3, 1, 1, "pv", at(24)), (4, 3, 1, "pv", at(30)), (5, 3, 1, "pv", at(75))])
    spark.createDataFrame([], SCHEMAS["visitor_bitmaps"]).write.parquet(data + "/visitor_bitmaps.parquet")
    got = sorted(map(tuple, insights.daily_visitors(spark, data).collect()))
    assert got == [(end_ms(24), 2, 0), (end_ms(48), 2, 1), (end_ms(96), 1, 0)]


def test_late_view_losses(spark, actions):
    # Seq 3 comes 61 s after its hour closed, by a row of another behaviour; seq 1 and 2 are on time.
    data = actions([(1, 1, 1, "pv", at(0.5)), (2, 1, 1, "cart", at(1, 61)), (3, 1, 1, "pv", at(0.9)), (3, 1, 1, "pv", at(0.9))])
    got = sorted(map(tuple, insights.late_view_losses(spark, data, (0, 61, 62)).collect()))
    assert got == [(end_ms(1), 0, 2, 1), (end_ms(1), 61, 2, 1), (end_ms(1), 62, 2, 0)]


def test_one_outlying_arrival_number_keeps_the_blocks_even(spark):
    rows = spark.range(20_000).selectExpr("id as seq", "id * 7 % 1000 as ms").union(spark.sql("select 9000000000000000000L, 5L"))
    blocks = rows.groupBy(arrival.block_of(rows, "seq", None).alias("b")).count().collect()
    assert len(blocks) > 50 and max(r["count"] for r in blocks) < 1000
    got = {r["seq"]: r["latest"] for r in arrival.prior_max(rows, "ms", "latest", raw=rows.union(rows)).collect()}
    largest = None
    for seq in [*range(20_000), 9_000_000_000_000_000_000]:
        assert got[seq] == largest
        largest = max(largest or 0, seq * 7 % 1000)


def test_salted_page_views_equal_plain_ones(spark, actions):
    data = actions([(i, i % 3, 1, "pv" if i % 4 else "buy", at(i / 10)) for i in range(50)])
    assert sorted(traffic.page_views_salted(spark, data).collect()) == sorted(traffic.page_views(spark, data).collect())


def test_versions_are_found_across_groups(spark, scratch_dir):
    path = scratch_dir + "/versioned"
    for v in (1, store.GROUP - 1, store.GROUP, 2 * store.GROUP + 5):
        store.write_version(spark.range(v, v + 1), path, v)
    # A version folder without a success marker: its write never finished.
    os.makedirs(store.version_path(path, 2 * store.GROUP + 6))
    assert store.complete_versions(spark, path) == [1, store.GROUP - 1, store.GROUP, 2 * store.GROUP + 5]
    assert store.complete_versions(spark, path, since=store.GROUP) == [store.GROUP, 2 * store.GROUP + 5]
    assert store.latest_version(spark, path) == 2 * store.GROUP + 5
    assert store.latest_version(spark, path, at_most=2 * store.GROUP) == store.GROUP
    assert store.latest_version(spark, path, at_most=0) is None
    assert store.write_version(spark.range(1), path) == 2 * store.GROUP + 6


@pytest.mark.parametrize("compact_every", [2, 50])
def test_ingestion_opens_only_batches_with_the_same_keys(spark, scratch_dir, monkeypatch, compact_every):
    monkeypatch.setattr(ingest, "COMPACT_RANGES_EVERY", compact_every)
    job = ingest.access_ingest(spark, scratch_dir + "/access")
    opened = []
    read = BatchTable.of_versions
    monkeypatch.setattr(BatchTable, "of_versions", lambda t, versions: opened.append(versions) or read(t, versions))

    def deliver(batch, *seqs):
        # Made-up requests; every third line is cut short and gets rejected.
        lines = [(s, "web-1", "192.0.2.7 - - 02/03/2026:10:00:00 +0000 GET /a" if s % 3 else "192.0.2.7 -") for s in seqs]
        opened.clear()
        job.process(spark.createDataFrame(lines, ACCESS_LINES), batch)
        return opened[0]

    assert deliver(0, 1, 2, 3) == []
    assert deliver(1, 11, 12) == []
    assert deliver(2, 21, 22) == []
    assert deliver(3, 12, 13, 11) == [2]
    assert deliver(3, 12, 13, 11) == [2]
    assert deliver(4, 2, 3, 4) == [1]
    assert sorted(r.seq for r in job.typed.appended().collect()) == [1, 2, 4, 11, 13, 22]
    assert sorted(r.seq for r in job.quarantine.appended().collect()) == [3, 12, 21]


def plain_slot(user):
    slot = 0
    for c in str(user):
        slot = (slot * 61 + ord(c)) % 2**29
    return slot


def test_bitmap_visitors_of_topic_records(spark, scratch_dir):
    """Stored bitmaps gain the visitors of new records; hours that no record touches are not returned."""
    stored = bytearray(4096)
    stored[plain_slot(5) // 8] |= 1 << plain_slot(5) % 8
    stored[100] |= 1
    bitmaps = [(end_ms(1), 0, stored, at()), (end_ms(9), 0, stored, at())]
    spark.createDataFrame(bitmaps, SCHEMAS["visitor_bitmaps"]).write.parquet(scratch_dir + "/visitor_bitmaps.parquet")
    spark.createDataFrame([(end_ms(1), 2, at())], SCHEMAS["uv_counts"]).write.parquet(scratch_dir + "/uv_counts.parquet")
    # Invented records: user 5 is known in hour 1, the others are new, and one is delivered twice.
    views = [(0, 5), (0, 6), (0, 70000001), (1, 5), (1, 5), (1, -3)]
    records = [(0, i, at(), "t", f"{user},1,1,pv,{int(at(hour).timestamp())}") for i, (hour, user) in enumerate(views)]
    spark.createDataFrame(records + records[:1], SCHEMAS["action_records"]).write.parquet(scratch_dir + "/action_records.parquet")
    got = jobs.bitmap_visitors_job(spark, scratch_dir, scratch_dir + "/store", scratch_dir + "/out")
    assert {r["window_end"]: r["uv"] for r in got.collect()} == {end_ms(1): 4, end_ms(2): 2}


def test_estimated_visitors_are_within_their_error(spark, actions):
    n = 20_000
    hours = spark.range(2 * n).selectExpr("id AS seq", f"id % {n} * 31 AS user_id", "1L AS item_id", "1 AS category_id", "'pv' AS behavior",
                                          f"timestamp_seconds({int(at().timestamp())} + id % 2 * 3600) AS ts")
    data = actions([(-1, None, 1, "pv", at())])
    hours.write.mode("append").parquet(data + "/user_actions.parquet")
    got = {r["window_end"]: r["uv"] for r in traffic.approx_unique_visitors(spark, data).collect()}
    assert got.keys() == {end_ms(1), end_ms(2)}
    # Four standard errors of 0.4 %.
    assert all(abs(uv - n / 2) <= 4 * 0.004 * n / 2 for uv in got.values())
