"""Properties that tie the queries together, checked on the small and the odd tables."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickpulse.operators.heavy import approx_top_n
from clickpulse.operators.sliding import sliding_counts
from clickpulse.plans import behavior, hot_items, hot_pages, traffic


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_every_view_counts_in_twelve_windows(spark, folder):
    views = behavior.view_events(spark, folder).where("item_id IS NOT NULL").count()
    total = hot_items.item_window_counts(spark, folder).agg(F.sum("cnt")).first()[0] or 0
    assert total == 12 * views


def test_sql_board_equals_dataframe_board(spark, folder):
    cols = ["window_end", "row_num", "item_id", "cnt"]
    a = sorted(tuple(r) for r in hot_items.hot_items(spark, folder).select(*cols).collect())
    b = sorted(tuple(r) for r in hot_items.hot_items_sql(spark, folder).select(*cols).collect())
    assert a == b


def test_visitor_counts_are_ordered(spark, folder):
    t = traffic.hourly_traffic(spark, folder).collect()
    for r in t:
        assert r.uv_bitmap <= r.uv <= r.pv


def test_late_rows_have_no_open_window(spark, folder):
    opened = hot_pages.request_open_windows(spark, folder)
    late = hot_pages.late_rows(spark, folder)
    assert late.count() == opened.where("open_windows = 0").count()


def within_error(approx, exact, key, n):
    """Check an approximate board against all exact counts: cnt bounds, missing keys and the number of ranks."""
    counts = defaultdict(dict)
    for r in exact.select("window_end", key, "cnt").collect():
        counts[r[0]][r[1]] = r[2]
    board = defaultdict(list)
    for r in approx.orderBy("window_end", "row_num").select("window_end", "row_num", key, "cnt").collect():
        board[r[0]].append(r[1:])
    assert board.keys() == counts.keys()
    for end, ranks in board.items():
        c, slack = counts[end], 0.001 * sum(counts[end].values())
        assert [r[0] for r in ranks] == list(range(1, min(n, len(c)) + 1))
        assert [r[1:] for r in ranks] == sorted((r[1:] for r in ranks), key=lambda r: (-r[1], r[0]))
        assert all(c[k] <= cnt <= c[k] + slack for _, k, cnt in ranks)
        reported = {k for _, k, _ in ranks}
        assert len(reported) == len(ranks)
        least = sorted(c.values(), reverse=True)[len(ranks) - 1]
        assert all(k in reported for k, v in c.items() if v > least + slack)


def test_approx_boards_within_error(spark, folder):
    within_error(hot_items.approx_hot_items(spark, folder), hot_items.item_window_counts(spark, folder), "item_id", 5)
    # No window of these tables has more pages than a sketch tracks, so the board is exact.
    columns = ["window_end", "row_num", "url", "cnt"]
    approx, exact = hot_pages.approx_hot_pages(spark, folder), hot_pages.hot_pages_all_rows(spark, folder)
    assert sorted(map(tuple, approx.select(*columns).collect())) == sorted(map(tuple, exact.select(*columns).collect()))


@pytest.mark.parametrize("hot", [0, 3, 40])
def test_approx_board_with_more_keys_than_a_sketch_tracks(spark, hot):
    """Three panes with 15,000 rare keys each, and ``hot`` frequent ones, in windows of two panes."""
    rare = spark.range(90_000).select((F.col("id") % 45_000 + 1_000).alias("k"), (F.col("id") % 3).alias("pane"))
    often = spark.range(hot * 900).select((F.col("id") % max(hot, 1)).alias("k"), (F.col("id") % 3).alias("pane"))
    rows = rare.unionByName(often).withColumn("ts", F.timestamp_seconds(F.col("pane") * 60))
    exact = sliding_counts(rows, "k", 120_000, 60_000)
    within_error(approx_top_n(rows, "k", 5, 120_000, 60_000), exact, "k", 5)
