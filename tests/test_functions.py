"""Hand-worked cases for parsing, windows, ranking ties, URL predicates and the visitor hash."""

import datetime as dt

from clickpulse.functions.parsing import access_fields, behavior_fields
from clickpulse.functions.predicates import is_page_request, is_view
from clickpulse.functions.slots import visitor_slot
from clickpulse.operators.ranking import top_n
from clickpulse.operators.sliding import sliding_counts, sliding_counts_direct

UTC = dt.timezone.utc


def test_behavior_fields(spark):
    # Made-up behaviour lines covering each reject reason.
    lines = [
        ("700001,801,9001,pv,1772409600", None),
        (" 7 ,8,9,cart,1511658000,extra", None),
        (None, "null_value"),
        ("1,2,3,pv", "too_few_fields"),
        ("x,2,3,pv,1511658000", "bad_user_id"),
        ("1,,3,pv,1511658000", "bad_item_id"),
        ("1,2,99999999999,pv,1511658000", "bad_category_id"),
        ("1,2,3,pv,12", "bad_ts"),
    ]
    df = spark.createDataFrame(lines, "value string, want string")
    got = df.select("want", behavior_fields("value").alias("p")).collect()
    for r in got:
        assert r.p.reason == r.want
    first = got[0].p
    assert (first.user_id, first.item_id, first.category_id, first.behavior) == (700001, 801, 9001, "pv")
    assert first.ts.replace(tzinfo=UTC) == dt.datetime(2026, 3, 2, 0, 0, tzinfo=UTC) if first.ts.tzinfo is None else True
    assert got[1].p.user_id == 7


def test_access_fields(spark):
    # Made-up access-log lines.
    lines = [
        ("192.0.2.7 - - 17/05/2015:10:05:03 +0000 GET /catalogue/", None),
        ("192.0.2.7 - - 17/05/15:10:05:03 +0000 GET /a.css", None),
        ("1.2.3.4 - - 31/02/2015:10:05:03 +0000 GET /x", "bad_time"),
        ("1.2.3.4 - - 17/05/2015:24:05:03 +0000 GET /x", "bad_time"),
        ("1.2.3.4 - - 17/05/2015:10:05:03", "too_few_fields"),
    ]
    df = spark.createDataFrame(lines, "value string, want string")
    got = df.select("want", access_fields("value").alias("p")).collect()
    assert [r.p.reason for r in got] == [r.want for r in got]
    assert got[0].p.method == "GET" and got[0].p.url == "/catalogue/"
    assert got[0].p.ts == got[1].p.ts


def test_page_request_predicate(spark):
    df = spark.createDataFrame(
        [("GET", "/index.html", True), ("GET", "/style.css", False), ("POST", "/index.html", False),
         ("GET", "/app.js", False), ("GET", "/logo.png", False), ("GET", "/favicon.ico", False),
         ("GET", "/a.css?v=1", True), ("GET", "/A.CSS", True), ("get", "/index.html", False),
         ("GET", None, False), (None, "/index.html", False)],
        "method string, url string, want boolean",
    )
    kept = df.where(is_page_request()).collect()
    assert len(kept) == df.where("want").count() and all(r.want for r in kept)


def test_view_predicate_is_exact(spark):
    df = spark.createDataFrame(
        [("pv", True), ("PV", False), (" pv", False), ("pv ", False), ('"pv"', False), (None, False), ("buy", False)],
        "behavior string, want boolean",
    )
    kept = df.where(is_view()).collect()
    assert [r.behavior for r in kept] == ["pv"]


def brute_force_slot(user_id: str, seed: int = 61, bits: int = 29) -> int:
    h = 0
    for ch in user_id:
        h = (h * seed + ord(ch)) & ((1 << bits) - 1)
    return h


def test_visitor_slot(spark):
    ids = [1, 42, 543462, 1000000007, 9223372036854775807]
    df = spark.createDataFrame([(i,) for i in ids], "user_id bigint")
    got = [r.s for r in df.select(visitor_slot("user_id").alias("s")).collect()]
    assert got == [brute_force_slot(str(i)) for i in ids]
    small = [r.s for r in df.select(visitor_slot("user_id", bits=6).alias("s")).collect()]
    assert small == [brute_force_slot(str(i), bits=6) for i in ids]


def test_top_n_breaks_ties_by_key(spark):
    counts = spark.createDataFrame(
        [(1, "b", 5), (1, "a", 5), (1, "c", 7), (1, "d", 1), (2, "z", 1)],
        "window_end long, url string, cnt long",
    )
    got = [tuple(r) for r in top_n(counts, "url", 3).orderBy("window_end", "row_num").collect()]
    assert got == [(1, 1, "c", 7), (1, 2, "a", 5), (1, 3, "b", 5), (2, 1, "z", 1)]


def test_sliding_counts_edges(spark):
    # An event exactly on a slide boundary opens a window that starts at that instant.
    rows = [(dt.datetime(2020, 1, 1, 0, 0, 0), "k"), (dt.datetime(2020, 1, 1, 0, 4, 59, 999000), "k"),
            (dt.datetime(2020, 1, 1, 0, 5, 0), "k")]
    df = spark.createDataFrame(rows, "ts timestamp, key string")
    panes = sliding_counts(df, "key", 3_600_000, 300_000)
    direct = sliding_counts_direct(df, "key", "1 hour", "5 minutes")
    assert sorted(map(tuple, panes.collect())) == sorted(map(tuple, direct.collect()))
    by_end = {r.window_end: r.cnt for r in panes.collect()}
    start = int(dt.datetime(2020, 1, 1, tzinfo=UTC).timestamp() * 1000)
    assert by_end[start + 300_000] == 2
    assert by_end[start + 600_000] == 3
    assert by_end[start + 3_600_000] == 3
    assert by_end[start + 3_900_000] == 1
    assert len(by_end) == 13
