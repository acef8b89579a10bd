"""Boards as of every change, against boards worked out change by change. All rows are invented."""

import datetime as dt
import random
from collections import Counter

import pytest
from clickpulse.plans import hot_pages, rank_changes
from clickpulse.plans.hot_items import SLIDE_MS
from clickpulse.sources.tables import SCHEMAS

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
START_MS = int(START.timestamp() * 1000)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("block", [7, 1000])
def test_rank_changes_replay_to_the_board_of_every_prefix(spark, block):
    r = random.Random(2)
    views = [(100 + i, START + dt.timedelta(seconds=40 * i - r.choice([0, 0, 3000])), min(r.randrange(9), r.randrange(9))) for i in range(120)]
    df = spark.createDataFrame(views, "seq long, ts timestamp, item_id long")
    changes = sorted(map(tuple, rank_changes.rank_changes(df, n=3, block=block).collect()), key=lambda c: (c[1], c[3], c[2], c[0]))
    board, counts, at = {}, Counter(), 0
    for seq, ts, item in views:
        pane = int(ts.timestamp() * 1000) // SLIDE_MS
        counts.update({((pane + i) * SLIDE_MS, item): 1 for i in range(1, 13)})
        while at < len(changes) and changes[at][1] == seq:
            end, _, rank, is_add, changed, cnt = changes[at]
            if is_add:
                assert (end, rank) not in board
                board[end, rank] = (changed, cnt)
            else:
                assert board.pop((end, rank)) == (changed, cnt)
            at += 1
        best = {}
        for (end, key), n in counts.items():
            best.setdefault(end, []).append((-n, key))
        assert board == {(end, i + 1): (k, -n) for end, b in best.items() for i, (n, k) in enumerate(sorted(b)[:3])}
    assert at == len(changes)


def test_first_ranking_and_each_late_revision(spark):
    def request(seq, seconds, url):
        return (seq, "192.0.2.1", "-", START + dt.timedelta(seconds=seconds), "GET", url)

    # The request at 601 s closes the window that ends at 600 s for on-time requests, the one at 661 s for all.
    requests = [request(1, 0, "/a"), request(2, 1, "/b"), request(3, 601, "/x.png"), request(4, 599, "/b"), request(5, 598, "/c"), request(5, 598, "/c")]
    requests += [request(6, 661, "/x.png"), request(7, 597, "/c")]
    found = hot_pages.late_revisions(spark.createDataFrame(requests, SCHEMAS["web_requests"]), n=2).where(f"window_end = {START_MS + 600_000}")
    assert rows(found.drop("window_end")) == [
        (0, 1, None, "/a", 1), (0, 2, None, "/b", 1),
        (1, 1, 4, "/b", 2), (1, 2, 4, "/a", 1),
        (2, 1, 5, "/b", 2), (2, 2, 5, "/a", 1),
    ]


def test_nothing_to_rank(spark):
    empty = spark.createDataFrame([], SCHEMAS["web_requests"])
    assert hot_pages.late_revisions(empty).count() == 0
    views = spark.createDataFrame([], "seq long, ts timestamp, item_id long")
    assert rank_changes.rank_changes(views).count() == 0


def test_blocks_hold_as_many_views_however_wide_the_gaps(spark):
    views = spark.range(200).selectExpr("id * 100000 AS seq")
    sizes = [r["count"] for r in views.groupBy(rank_changes.arrival_block(views, 50).alias("block")).count().collect()]
    assert sum(sizes) == 200 and len(sizes) <= 6
