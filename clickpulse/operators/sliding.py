"""Counts per key in sliding event-time windows, computed through panes.

``F.window`` copies every row once per window it belongs to (12 copies for a one-hour window
sliding every five minutes, 120 for ten minutes every five seconds) before aggregating. Here rows
are first counted per (pane, key), a pane being one slide long; each pane count is then added to
the ``size / slide`` windows that contain the pane (panes as in Li et al., "No pane, no gain", SIGMOD
Record 2005). Rows are counted before they are shuffled, so a hot key costs one row per pane and task.

Pane counts are copied to their windows only after the last shuffle. It deals them by key and stretch of time, so that
all panes of a window meet in one task while a hot key is spread over its stretches. A pane whose windows end in
two stretches goes to both.

Lateness is supported by a per-row index of the first window still open for the row
(``first_window``); the row then counts only in windows ``first_window .. size / slide`` of its
pane. Because rows of a pane mostly share the same index, pre-aggregation still applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.timewin import epoch_ms, floor_div, pane_index, windows_per_pane

# Length of a stretch of time, in window sizes.
STRETCH = 6


def sliding_counts(
    df: DataFrame,
    key: str,
    size_ms: int,
    slide_ms: int,
    ts: str = "ts",
    first_window: str | Column | None = None,
    count_col: str = "cnt",
) -> DataFrame:
    """``(window_end, key, cnt)``: rows per key in every window ``[end - size, end)``.

    ``window_end`` is in epoch milliseconds; only windows with at least one row appear.
    """
    k = windows_per_pane(size_ms, slide_ms)
    first = F.lit(1) if first_window is None else (F.col(first_window) if isinstance(first_window, str) else first_window)
    panes = (
        df.select(
            pane_index(epoch_ms(ts), slide_ms).alias("_pane"),
            F.col(key),
            first.cast("int").alias("_first"),
        )
        .where(F.col("_first") <= k)
        .groupBy("_pane", key, "_first")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    slide, stretch = F.lit(slide_ms).cast("long"), STRETCH * size_ms
    ends = panes.select(
        key, "_n", ((F.col("_pane") + F.col("_first")) * slide).alias("_from"), ((F.col("_pane") + F.lit(k)) * slide).alias("_to")
    )
    placed = ends.withColumn("_stretch", F.explode(F.sequence(floor_div("_from", stretch), floor_div("_to", stretch))))
    # A set number of tasks: Spark would take fewer for the few pane counts, but they grow once copied.
    placed = placed.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key, "_stretch")
    start = F.col("_stretch") * F.lit(stretch)
    within = F.sequence(F.greatest("_from", start), F.least("_to", start + F.lit(stretch) - slide), slide)
    expanded = placed.select("_stretch", key, "_n", F.explode(within).alias("window_end"))
    counts = expanded.groupBy("_stretch", key, "window_end").agg(F.sum("_n").cast("long").alias(count_col))
    return counts.select("window_end", key, count_col)


def sliding_counts_direct(df: DataFrame, key: str, size: str, slide: str, ts: str = "ts") -> DataFrame:
    """Same result via ``F.window``; for slides that do not divide the size, and for streams."""
    return (
        df.groupBy(F.window(ts, size, slide), key)
        .count()
        .select(F.unix_millis(F.col("window.end")).alias("window_end"), key, F.col("count").alias("cnt"))
    )
