"""Hot pages: the most requested pages in sliding ten-minute windows that start every five seconds.

Requests arrive out of order. A live job with one second of disorder and one minute of allowed
lateness keeps a window open until a request with event time at or beyond ``end + 61 s`` has
arrived; later requests no longer count in it, and a request too late for all of its windows goes
to a late-row output. The batch jobs reproduce that rule exactly from the arrival order ``seq``:
``M`` is the largest event time among rows that arrived earlier (of any method or URL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.predicates import is_page_request
from clickpulse.functions.report import leaderboard_text
from clickpulse.functions.timewin import epoch_ms, first_open_window, pane_index, window_ends, windows_per_pane
from clickpulse.operators.arrival import arrival_rank, prior_max
from clickpulse.operators.as_of import top_n_as_of
from clickpulse.operators.dedupe import dealt_by, distinct_copies
from clickpulse.operators.heavy import approx_top_n
from clickpulse.operators.ranking import top_n
from clickpulse.operators.sliding import sliding_counts
from clickpulse.sources.tables import read_table, shared_dir

SIZE_MS = 600_000  # ten minutes
SLIDE_MS = 5_000  # five seconds
DISORDER_MS = 1_000  # how far the first ranking of a window waits behind the largest event time
GRACE_MS = 61_000  # one second of disorder plus one minute of allowed lateness
TOP_N = 3
WINDOWS = windows_per_pane(SIZE_MS, SLIDE_MS)


# The columns the arrival-order rules and the counts read.
ORDER_COLUMNS = ["seq", "ts", "method", "url"]


def page_requests_of(requests: DataFrame) -> DataFrame:
    """Page requests once per seq (copies of a seq are identical rows)."""
    return distinct_copies(requests.where(is_page_request()))


def page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """GET requests for non-static URLs, once per seq, columns unchanged."""
    return page_requests_of(read_table(spark, data_dir, "web_requests"))


def url_counts(requests: DataFrame) -> DataFrame:
    return sliding_counts(requests, "url", SIZE_MS, SLIDE_MS)


def url_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "web_requests").select("seq", "ts", "method", "url")
    return url_counts(page_requests_of(requests))


def hot_pages_all_rows(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    return top_n(url_window_counts(spark, data_dir), "url", n)


def open_windows_in_order(
    rows: DataFrame, seq: str = "seq", grace_ms: int = GRACE_MS, raw: DataFrame | None = None
) -> DataFrame:
    """Page requests among ``rows`` (unique ``seq``, any method or URL) with ``_first``, the
    first of their windows still open on arrival, and ``open_windows``, how many were open.
    ``raw`` may hold the same rows with their copies (see :func:`prior_max`)."""
    raw = None if raw is None else raw.withColumn("_ms", epoch_ms("ts"))
    ordered = prior_max(rows.withColumn("_ms", epoch_ms("ts")), "_ms", "_prior", seq=seq, raw=raw)
    pages = ordered.where(is_page_request())
    first = first_open_window(pane_index("_ms", SLIDE_MS), "_prior", SLIDE_MS, WINDOWS, grace_ms)
    return pages.withColumn("_first", first).withColumn(
        "open_windows", (F.lit(WINDOWS + 1) - F.col("_first")).cast("long")
    )


def with_open_windows(requests: DataFrame, grace_ms: int = GRACE_MS) -> DataFrame:
    """Page requests (once per seq) with their first open window and open window count."""
    return open_windows_in_order(distinct_copies(requests), "seq", grace_ms, raw=requests)


def counted_in_open_windows(opened: DataFrame) -> DataFrame:
    """``(window_end, url, cnt)`` over the open windows of requests from :func:`open_windows_in_order`."""
    return sliding_counts(opened, "url", SIZE_MS, SLIDE_MS, first_window="_first")


def late_counts(requests: DataFrame, grace_ms: int = GRACE_MS) -> DataFrame:
    return counted_in_open_windows(with_open_windows(requests.select(*ORDER_COLUMNS), grace_ms))


def url_window_counts_late(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_counts(read_table(spark, data_dir, "web_requests"))


def hot_pages(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    return top_n(url_window_counts_late(spark, data_dir), "url", n)


def request_open_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "web_requests").select(*ORDER_COLUMNS)
    return with_open_windows(requests).select("seq", "open_windows")


def late_revisions(requests: DataFrame, n: int = TOP_N) -> DataFrame:
    """``(window_end, revision, row_num, seq, url, cnt)``: the board of every window as late requests revise it.

    Revision 0 ranks the requests that were on time: no earlier one had an event time a second beyond the window.
    Each late request that still counts makes the next revision, in arrival order, and gives it its ``seq``.
    """
    rows = distinct_copies(requests.select(*ORDER_COLUMNS))
    raw = requests.withColumn("_ms", epoch_ms("ts"))
    pages = prior_max(rows.withColumn("_ms", epoch_ms("ts")), "_ms", "_prior", raw=raw).where(is_page_request())
    pane = pane_index("_ms", SLIDE_MS)
    pages = pages.withColumns({
        "_counted": first_open_window(pane, "_prior", SLIDE_MS, WINDOWS, GRACE_MS),
        "_on_time": first_open_window(pane, "_prior", SLIDE_MS, WINDOWS, DISORDER_MS),
    })
    on_time = sliding_counts(pages, "url", SIZE_MS, SLIDE_MS, first_window="_on_time")

    late_windows = window_ends(pane, F.col("_counted"), F.col("_on_time") - 1, SLIDE_MS)
    late = pages.where(F.col("_counted") < F.col("_on_time")).select(F.explode(late_windows).alias("window_end"), "url", "seq")
    # Several steps start from the few late requests; they are kept, so that their order is found once.
    shared_dir(requests.sparkSession)
    late = arrival_rank(late, ["window_end"], "revision").checkpoint()

    # A page's count changes with its own late requests only, and holds until the next of them.
    own = late.groupBy("window_end", "url").agg(F.sort_array(F.collect_list("revision")).alias("_late"))
    # Spark judges the window counts by the far fewer pane counts they are copied from, and would broadcast them.
    changing = on_time.join(own.hint("merge"), ["window_end", "url"], "full")
    start = F.array(F.lit(0).cast("long"))
    steps = changing.withColumn("_steps", F.coalesce(F.concat(start, "_late"), start)).select("*", F.posexplode("_steps").alias("_more", "since"))
    levels = steps.select(
        "window_end", "url", (F.coalesce("cnt", F.lit(0)) + F.col("_more")).alias("cnt"), "since", F.get("_steps", F.col("_more") + 1).alias("until")
    ).where(F.col("cnt") > 0)
    # Asking for the first ranking of a window that has none gives no rows.
    panes = raw.where(is_page_request()).select(pane.alias("_pane")).distinct()
    windows = panes.select(F.explode(window_ends(F.col("_pane"), F.lit(1), WINDOWS, SLIDE_MS)).alias("window_end")).distinct()
    revisions = windows.withColumn("position", F.lit(0).cast("long")).unionByName(late.select("window_end", F.col("revision").alias("position")))
    boards = top_n_as_of(levels, revisions, "url", n).withColumnRenamed("position", "revision")
    numbered = late.select("window_end", "revision", "seq")
    return boards.join(numbered, ["window_end", "revision"], "left").select("window_end", "revision", "row_num", "seq", "url", "cnt")


def hot_pages_late_revisions(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The hot-pages board request by request: first rankings, then one revision per late request."""
    return late_revisions(read_table(spark, data_dir, "web_requests"), n)


def late_rows_of(requests: DataFrame) -> DataFrame:
    cols = requests.columns
    return with_open_windows(requests).where(F.col("open_windows") == 0).select(*cols)


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page requests that counted in none of their windows: the hot-pages side output."""
    return late_rows_of(read_table(spark, data_dir, "web_requests"))


def hot_pages_report(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    return leaderboard_text(hot_pages(spark, data_dir, n), "url", "url", "hits")


def approx_hot_pages(spark: SparkSession, data_dir: str, n: int = TOP_N, tracked: int = 10_000) -> DataFrame:
    """Top pages per window from sketches of fixed size: counts at most 0.1 % of the window's requests too high."""
    requests = read_table(spark, data_dir, "web_requests").where(is_page_request()).select("seq", "ts", "url")
    return approx_top_n(distinct_copies(dealt_by(requests, "seq")), "url", n, SIZE_MS, SLIDE_MS, tracked)
