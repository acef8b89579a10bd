"""Hot items: the most viewed items in sliding one-hour windows that start every five minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.predicates import VIEW_BEHAVIOR, is_view
from clickpulse.functions.report import leaderboard_text
from clickpulse.functions.timewin import epoch_ms, first_open_window, pane_index, windows_per_pane
from clickpulse.operators.arrival import prior_max
from clickpulse.operators.dedupe import dealt_by, distinct_seq
from clickpulse.operators.heavy import approx_top_n
from clickpulse.operators.ranking import top_n
from clickpulse.operators.sliding import sliding_counts
from clickpulse.sources.tables import read_table

SIZE_MS = 3_600_000  # one hour
SLIDE_MS = 300_000  # five minutes
TOP_N = 5


def counted_views(actions: DataFrame, behavior: str = VIEW_BEHAVIOR) -> DataFrame:
    """Views with an item, once per seq."""
    return distinct_seq(actions.where(is_view("behavior", behavior) & F.col("item_id").isNotNull()))


def item_counts(views: DataFrame, size_ms: int = SIZE_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    return sliding_counts(views, "item_id", size_ms, slide_ms)


def board(views: DataFrame, n: int = TOP_N, size_ms: int = SIZE_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """``(window_end, row_num, item_id, cnt)``: top ``n`` items per window."""
    return top_n(item_counts(views, size_ms, slide_ms), "item_id", n)


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_counts(counted_views(read_table(spark, data_dir, "user_actions")))


def hot_items(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    return board(counted_views(read_table(spark, data_dir, "user_actions")), n)


def hot_items_report(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """One printable leaderboard text per window of :func:`hot_items`."""
    return leaderboard_text(hot_items(spark, data_dir, n), "item_id", "item", "views")


# The ranking as a statement of its own, for counts that any other job exposes as a view.
RANKED_SQL = """
SELECT window_end, CAST(row_num AS BIGINT) AS row_num, item_id, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
  FROM {counts}
) WHERE row_num <= {n}
"""

# Counting and ranking as one statement over a view of the typed table. The window columns are
# computed from the event time: a view at second t lies in the 12 windows whose ends are the next
# 12 multiples of five minutes after it.
HOT_ITEMS_SQL = """
WITH views AS (
  SELECT DISTINCT seq, item_id, ts FROM {view}
  WHERE behavior = '{behavior}' AND item_id IS NOT NULL
),
counts AS (
  SELECT unix_millis(w.end) AS window_end, item_id, count(*) AS cnt
  FROM (SELECT item_id, window(ts, '1 hour', '5 minutes') AS w FROM views)
  GROUP BY w.end, item_id
)
""" + RANKED_SQL.replace("{counts}", "counts")


def hot_items_sql(
    spark: SparkSession, data_dir: str, n: int = TOP_N, view: str = "user_actions", behavior: str = VIEW_BEHAVIOR
) -> DataFrame:
    """The hot-items board as one Spark SQL statement over a temporary view with an event time."""
    read_table(spark, data_dir, "user_actions").createOrReplaceTempView(view)
    return spark.sql(HOT_ITEMS_SQL.format(view=view, behavior=behavior, n=int(n)))


def hot_items_ranked_view(spark: SparkSession, data_dir: str, n: int = TOP_N, view: str = "item_window_counts") -> DataFrame:
    """The hot-items board ranked in SQL over a temporary view of counts made with the DataFrame API."""
    item_window_counts(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(RANKED_SQL.format(counts=view, n=int(n)))


def streamed_counts(
    actions: DataFrame,
    behavior: str = VIEW_BEHAVIOR,
    size_ms: int = SIZE_MS,
    slide_ms: int = SLIDE_MS,
    grace_ms: int = 0,
) -> DataFrame:
    """Item counts as a live job counts them: a view counts in a window only if no earlier-arrived
    row (of any behaviour) had an event time at or beyond the window end plus ``grace_ms``."""
    rows = prior_max(
        distinct_seq(actions).withColumn("_ms", epoch_ms("ts")), "_ms", "_prior", raw=actions.withColumn("_ms", epoch_ms("ts"))
    )
    views = rows.where(is_view("behavior", behavior) & F.col("item_id").isNotNull())
    k = windows_per_pane(size_ms, slide_ms)
    first = first_open_window(pane_index("_ms", slide_ms), "_prior", slide_ms, k, grace_ms)
    return sliding_counts(views, "item_id", size_ms, slide_ms, first_window=first)


def hot_items_as_streamed(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The board a live job with no allowed lateness produces from rows in arrival order."""
    return top_n(streamed_counts(read_table(spark, data_dir, "user_actions")), "item_id", n)


def approx_hot_items(spark: SparkSession, data_dir: str, n: int = TOP_N, tracked: int = 10_000) -> DataFrame:
    """Top items per window from sketches of fixed size: counts at most 0.1 % of the window's views too high."""
    actions = read_table(spark, data_dir, "user_actions").where(is_view() & F.col("item_id").isNotNull())
    views = distinct_seq(dealt_by(actions.select("seq", "item_id", "ts"), "seq"))
    return approx_top_n(views, "item_id", n, SIZE_MS, SLIDE_MS, tracked)
