"""Bringing the stored hot-items board up to date after an outage.

Records that arrived while the job was down touch few of the board's windows. Only those are counted and
ranked again, from all records that lie in them; every other window of the stored board stays as it is.

The board is written before the offsets are committed. A run lost in between is repeated on the same
records and replaces the same windows by the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickpulse.functions.timewin import epoch_ms, pane_index, window_ends, windows_per_pane
from clickpulse.operators.dedupe import distinct_records
from clickpulse.operators.ranking import top_n
from clickpulse.plans import behavior as B
from clickpulse.plans import hot_items as H
from clickpulse.sources import store
from clickpulse.sources.tables import read_table, run_dir, shared_dir

BOARD = StructType([StructField(name, LongType()) for name in ("window_end", "row_num", "item_id", "cnt")])
WINDOWS = windows_per_pane(H.SIZE_MS, H.SLIDE_MS)


def touched_windows(views: DataFrame) -> DataFrame:
    """``window_end`` of every window that holds at least one of the views."""
    panes = views.select(pane_index(epoch_ms("ts"), H.SLIDE_MS).alias("pane")).distinct()
    return panes.select(F.explode(window_ends(F.col("pane"), F.lit(1), WINDOWS, H.SLIDE_MS)).alias("window_end")).distinct()


def views_within(views: DataFrame, windows: DataFrame) -> DataFrame:
    """The views that lie in at least one of the windows."""
    last = F.call_function("div", F.col("window_end"), F.lit(H.SLIDE_MS)) - 1
    panes = windows.select(F.explode(F.sequence(last - (WINDOWS - 1), last)).alias("_pane")).distinct()
    return views.withColumn("_pane", pane_index(epoch_ms("ts"), H.SLIDE_MS)).join(panes, "_pane", "left_semi").drop("_pane")


def catch_up_hot_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, group: str = B.DEFAULT_GROUP, n: int = H.TOP_N
) -> DataFrame:
    """Rank the windows again that records beyond the committed offsets of ``group`` touch; returns their rows.

    Under ``out_dir``: ``board``, where the touched windows are replaced, ``quarantine``, to which rejected
    pending records are appended, and ``offsets``, committed last. Nothing pending gives no rows.
    """
    out = out_dir or run_dir(spark, "catch_up_hot_items")
    shared_dir(spark)
    records = read_table(spark, data_dir, "action_records")
    offsets = B.stored_offsets(spark, data_dir, f"{out}/offsets")
    pending = B.parse_records(B.pending_records(records, offsets, group)).checkpoint(eager=True)
    B.rejected(pending).write.mode("append").parquet(f"{out}/quarantine")
    windows = touched_windows(B.behavior_views(B.accepted(pending))).checkpoint(eager=True)

    # Records outside the touched windows are dropped before copies are removed, so they are never shuffled.
    views = B.behavior_views(B.accepted(B.parse_deliveries(records)))
    counts = H.item_counts(distinct_records(views_within(views, windows)))
    fresh = top_n(counts.join(windows, "window_end", "left_semi"), "item_id", n).checkpoint(eager=True)

    stored = store.read_versioned(spark, f"{out}/board", BOARD)
    kept = fresh if stored is None else stored.join(windows, "window_end", "left_anti").unionByName(fresh)
    store.write_version(kept, f"{out}/board")
    B.commit_offsets(records, offsets, f"{out}/offsets", group)
    return fresh
