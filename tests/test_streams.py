"""Streaming jobs against the batch queries that state their final results.

The input is the odd copy of the tables (nulls, repeated rows, repeated keys), cut into parts by
``seq`` so that a file stream reads it in several micro-batches in ``seq`` order. Restart tests
run a job over the first parts, add the rest and run it again on the same checkpoint.
"""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickpulse.operators.ranking import top_n
from clickpulse.plans import access, behavior, hot_items, hot_pages, traffic, visitor_store
from clickpulse.streaming import hourly, ingest, items, pages, visitors

PARTS = 3
SEQ_TABLES = ["user_actions", "web_requests", "access_lines"]
OTHER_TABLES = ["action_records", "visitor_bitmaps", "uv_counts", "committed_offsets"]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def write_parts(table, folder, start, stop):
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    for i in range(start, stop):
        lo, hi = i * n // PARTS, (i + 1) * n // PARTS
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        # File streams take files in modification order; make it the seq order.
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def split_tables(src, dst, parts_now=PARTS):
    for name in SEQ_TABLES:
        t = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by("seq")
        write_parts(t, os.path.join(dst, f"{name}.parquet"), 0, parts_now)
    for name in OTHER_TABLES:
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))


def add_remaining_parts(src, dst, parts_now):
    for name in SEQ_TABLES:
        t = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by("seq")
        write_parts(t, os.path.join(dst, f"{name}.parquet"), parts_now, PARTS)


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def split(odd):
    dst = tempfile.mkdtemp(prefix="clickpulse-split-")
    split_tables(odd, dst)
    return dst


@pytest.mark.parametrize(
    "stream, batch",
    [
        (hourly.stream_page_views, traffic.page_views),
        (hourly.stream_unique_visitors, traffic.unique_visitors),
        (hourly.stream_uv_bitmap, traffic.uv_bitmap),
        (hourly.stream_hourly_traffic, traffic.hourly_traffic),
        (items.stream_item_window_counts, hot_items.item_window_counts),
        (items.stream_hot_items, hot_items.hot_items),
        (pages.stream_url_window_counts, hot_pages.url_window_counts_late),
        (pages.stream_hot_pages, hot_pages.hot_pages),
        (pages.stream_late_rows, hot_pages.late_rows),
        (ingest.stream_ingest_behavior, behavior.ingest_behavior_records),
        (ingest.stream_ingest_access, access.ingest_access_lines),
    ],
    ids=lambda f: f.__name__,
)
def test_stream_in_batches_equals_batch_query(spark, split, odd, stream, batch):
    got = stream(spark, split, files_per_batch=1)
    assert rows(got) == rows(batch(spark, odd).select(*got.columns))


def test_hot_items_from_topic_equals_board_of_parsed_rows(spark, split, odd):
    got = items.hot_items_stream(spark, split, files_per_batch=1)
    parsed = behavior.ingest_behavior_records(spark, odd)
    views = parsed.where((F.col("behavior") == "pv") & F.col("item_id").isNotNull())
    assert rows(got) == rows(hot_items.board(views))


def test_hot_pages_from_lines_equals_board_of_parsed_rows(spark, split, odd):
    got = pages.hot_pages_stream(spark, split, tempfile.mkdtemp(prefix="clickpulse-out-"), files_per_batch=1)
    parsed = access.ingest_access_lines(spark, odd)
    assert rows(got) == rows(top_n(hot_pages.late_counts(parsed), "url", hot_pages.TOP_N))


def test_restart_resumes_where_it_stopped(spark, odd):
    data = tempfile.mkdtemp(prefix="clickpulse-restart-")
    split_tables(odd, data, parts_now=2)
    out = tempfile.mkdtemp(prefix="clickpulse-out-")
    pages.run_hot_pages(spark, data, out, files_per_batch=1)
    first_late = pages.HotPagesState(spark, f"{out}/state").late.appended().count()
    add_remaining_parts(odd, data, 2)
    state = pages.run_hot_pages(spark, data, out, files_per_batch=1)
    assert state.late.appended().count() >= first_late
    assert rows(state.board.current_counts()) == rows(hot_pages.url_window_counts_late(spark, odd))
    assert rows(state.late.appended()) == rows(hot_pages.late_rows(spark, odd))


def test_hourly_restart_emits_each_hour_once(spark, odd):
    data = tempfile.mkdtemp(prefix="clickpulse-restart-")
    split_tables(odd, data, parts_now=1)
    out = tempfile.mkdtemp(prefix="clickpulse-out-")
    hourly.stream_page_views(spark, data, out, files_per_batch=1, close=False)
    add_remaining_parts(odd, data, 1)
    got = hourly.stream_page_views(spark, data, out, files_per_batch=1, close=True)
    assert got.count() == got.select("window_end").distinct().count()
    assert rows(got) == rows(traffic.page_views(spark, odd))


def test_running_again_without_new_input_changes_nothing(spark, split):
    out = tempfile.mkdtemp(prefix="clickpulse-out-")
    first = rows(ingest.stream_ingest_access(spark, split, out, files_per_batch=1))
    assert rows(ingest.stream_ingest_access(spark, split, out, files_per_batch=1)) == first


def test_rerun_of_a_batch_is_a_no_op(spark, split):
    out = tempfile.mkdtemp(prefix="clickpulse-out-")
    state = pages.HotPagesState(spark, out)
    requests = spark.read.parquet(os.path.join(split, "web_requests.parquet"))
    state.process(requests, 0)
    before = rows(state.board.current_counts())
    state.process(requests, 0)
    assert rows(state.board.current_counts()) == before
    assert rows(state.late.appended()) == rows(state.late.appended().distinct())


def test_visitor_store_stream_equals_batch_merge(spark, split, odd):
    out = tempfile.mkdtemp(prefix="clickpulse-out-")
    counts = visitors.stream_uv_upsert(spark, split, out, files_per_batch=1)
    expected = visitor_store.uv_count_upsert(spark, odd)
    assert rows(counts.select("window_end", "uv")) == rows(expected.select("window_end", "uv"))
    stored = visitor_store.VisitorStore(spark, f"{out}/store", seed_dir=split).bitmaps()
    assert rows(stored.select("window_end", "bucket", "bitmap")) == rows(visitor_store.uv_bitmap_merge(spark, odd))


def test_running_visitors_end_at_the_bitmap_count(spark, split, odd):
    running = visitors.stream_uv_running(spark, split, tempfile.mkdtemp(prefix="clickpulse-out-"), files_per_batch=1)
    last = running.groupBy("window_end").agg(F.max_by("uv", "batch").alias("uv"))
    assert rows(last) == rows(traffic.uv_bitmap(spark, odd))


def test_changelog_replays_to_the_final_board(spark, split, odd):
    log = items.hot_items_changelog(spark, split, tempfile.mkdtemp(prefix="clickpulse-out-"), files_per_batch=1)
    board = {}
    for r in sorted(log.collect(), key=lambda r: (r.batch, r.is_add)):
        key = (r.window_end, r.row_num)
        if r.is_add:
            board[key] = (r.item_id, r.cnt)
        else:
            assert board.pop(key) == (r.item_id, r.cnt)
    final = sorted((k[0], k[1], v[0], v[1]) for k, v in board.items())
    assert final == rows(hot_items.hot_items(spark, odd))


def test_kafka_rows_become_topic_records(spark):
    # Made-up Kafka rows for the test.
    kafka = spark.createDataFrame(
        [(None, bytearray(b"1,2,3,pv,1511658000"), "behavior", 0, 7, None),
         (None, None, "behavior", 1, 8, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    from clickpulse.sources.tables import ACTION_RECORDS
    from clickpulse.streaming.source import topic_records

    got = topic_records(kafka)
    assert got.schema.fieldNames() == ACTION_RECORDS.fieldNames()
    assert rows(got.select("topic_partition", "topic_offset", "value")) == [(0, 7, "1,2,3,pv,1511658000"), (1, 8, None)]


def test_live_board_on_a_record_stream(spark, split, odd):
    from clickpulse.streaming.source import stream_table

    out = tempfile.mkdtemp(prefix="clickpulse-out-")
    queries = items.start_hot_items_board(stream_table(spark, split, "action_records"), out)
    for q in queries:
        q.processAllAvailable()
        q.stop()
    written = items._item_board(spark, f"{out}/board").ranking.appended()
    parsed = behavior.ingest_behavior_records(spark, odd)
    expected = hot_items.board(parsed.where((F.col("behavior") == "pv") & F.col("item_id").isNotNull()))
    # Windows the watermark has passed are final and equal the batch board.
    assert written.count() > 0
    assert set(rows(written)) <= set(rows(expected))


@pytest.mark.parametrize("every", [1, 2])
def test_compacted_state_gives_the_same_results(spark, split, odd, every):
    out = tempfile.mkdtemp(prefix="clickpulse-out-")
    state = pages.run_hot_pages(spark, split, out, files_per_batch=1, compact_every=every, keep_revisions=True)
    assert state.board.final_counts.versions()
    assert rows(state.board.current_counts()) == rows(hot_pages.url_window_counts_late(spark, odd))
    assert rows(state.board.current_board()) == rows(hot_pages.hot_pages(spark, odd))
    assert rows(state.late.appended()) == rows(hot_pages.late_rows(spark, odd))
    plain = pages.run_hot_pages(spark, split, tempfile.mkdtemp(prefix="clickpulse-out-"), files_per_batch=1, compact_every=None)
    assert rows(state.board.revisions()) == rows(plain.board.revisions())


def test_compaction_rerun_keeps_closed_windows(spark, split, odd):
    out = tempfile.mkdtemp(prefix="clickpulse-out-")
    state = pages.run_hot_pages(spark, split, out, files_per_batch=1, compact_every=1)
    before = rows(state.board.current_counts())
    last = state.progress.versions()[-1] - 1
    state.board.compact(last, state.carried(last + 1)[1] - hot_pages.GRACE_MS)
    assert rows(state.board.current_counts()) == before


def test_compacted_item_counts_and_changelog(spark, split, odd):
    out = tempfile.mkdtemp(prefix="clickpulse-out-")
    got = items.stream_item_window_counts(spark, split, out, files_per_batch=1, compact_every=1)
    assert rows(got) == rows(hot_items.item_window_counts(spark, odd))
    log = items.hot_items_changelog(spark, split, tempfile.mkdtemp(prefix="clickpulse-out-"), files_per_batch=1, compact_every=1)
    plain = items.hot_items_changelog(spark, split, tempfile.mkdtemp(prefix="clickpulse-out-"), files_per_batch=1, compact_every=None)
    assert rows(log) == rows(plain)


def test_hot_pages_changelog_replays_to_the_final_board(spark, split, odd):
    log = pages.hot_pages_changelog(spark, split, tempfile.mkdtemp(prefix="clickpulse-out-"), files_per_batch=1)
    board = {}
    for r in sorted(log.collect(), key=lambda r: (r.batch, r.is_add)):
        key = (r.window_end, r.row_num)
        if r.is_add:
            board[key] = (r.url, r.cnt)
        else:
            assert board.pop(key) == (r.url, r.cnt)
    final = sorted((k[0], k[1], v[0], v[1]) for k, v in board.items())
    assert final == rows(hot_pages.hot_pages(spark, odd))


def test_line_files_stream_into_parsed_rows(spark):
    from clickpulse.functions.parsing import behavior_fields
    from clickpulse.streaming.source import run_available, stream_lines

    folder = tempfile.mkdtemp(prefix="clickpulse-lines-")
    # Made-up behaviour lines for the test, one malformed.
    for i, lines in enumerate([["1,10,100,pv,1511658000", "2,11,100,buy,1511658001"], ["x,y,z,pv,1", "3,10,100,pv,1511658060"]]):
        with open(os.path.join(folder, f"part-{i}.txt"), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    out = tempfile.mkdtemp(prefix="clickpulse-out-")
    parsed = stream_lines(spark, folder, files_per_batch=1).select(behavior_fields("value").alias("p")).select("p.*")
    run_available(parsed.writeStream.format("parquet").option("path", f"{out}/rows"), f"{out}/checkpoint")
    got = spark.read.parquet(f"{out}/rows")
    assert got.where("reason IS NULL").count() == 3
    assert got.where("reason IS NOT NULL").count() == 1
