"""Hourly page views and visitors over the typed behaviour table read as a stream.

Each job stores views until no view that still counts can fall in their hour, and then counts that hour once with the
query of the batch job (:class:`~clickpulse.streaming.settled.SettledWindows`). Views up to 25 hours older than the
newest row still count.

An emitted hour is never revised. A job that will go on leaves the hours that may still change open, and a later run
on the same folder finishes them. Only when the input has ended for good are they closed, by
:func:`close_open_windows`, from the stored views recent enough to fall in them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clickpulse.functions.predicates import VIEW_BEHAVIOR, is_view
from clickpulse.functions.timewin import HOUR_MS
from clickpulse.operators import visitors as V
from clickpulse.operators.dedupe import distinct_seq
from clickpulse.plans.traffic import traffic_table
from clickpulse.sources.store import path_exists
from clickpulse.sources.tables import USER_ACTIONS, run_dir
from clickpulse.streaming.batches import BatchTable
from clickpulse.streaming.settled import LATENESS_MS, SettledWindows
from clickpulse.streaming.source import run_available, stream_table

# What tells copies of a view from other views in the typed table.
SEQ = [USER_ACTIONS["seq"]]
LATENESS = f"{LATENESS_MS} milliseconds"


def stream_views(actions: DataFrame, behavior: str = VIEW_BEHAVIOR, lateness: str = LATENESS) -> DataFrame:
    """Views of a behaviour stream, each ``seq`` once.

    Copies of a row share its ``seq`` and ``ts``, so removing copies within the watermark delay
    is exact while the state of a ``seq`` is dropped once the watermark passes its time.
    """
    return (
        actions.withWatermark("ts", lateness)
        .dropDuplicatesWithinWatermark(["seq"])
        .where(is_view("behavior", behavior))
    )


def input_ends(close: bool | None, out_dir: str | None) -> bool:
    """Whether a run closes all windows: as told, or else if it has no folder that a later run could resume."""
    return out_dir is None if close is None else close


def with_closed(emitted: DataFrame, out: str) -> DataFrame:
    """Emitted windows and those an earlier run closed at the end of its input, each once."""
    spark = emitted.sparkSession
    if not path_exists(spark, out):
        return emitted
    closed = spark.read.schema(emitted.schema).parquet(out)
    return emitted.join(closed.select("window_end").distinct(), "window_end", "left_anti").select(*emitted.columns).unionByName(closed)


def close_open_windows(
    emitted: DataFrame,
    source: DataFrame,
    batch: Callable[[DataFrame], DataFrame],
    size_ms: int,
    out: str,
) -> DataFrame:
    """Emitted windows plus those still open when the input ended, appended to ``out``.

    Windows are emitted in order of their end, so every non-empty window ending at or before the
    last emitted end ``L`` was emitted; the open ones end after ``L`` and hold only rows with
    ``ts >= L - size``. ``batch`` computes the result from such rows. Windows closed here stay as they
    are, even if more input arrives after all and the stream emits them too.
    """
    known = with_closed(emitted, out)
    last = known.agg(F.max("window_end")).first()[0]
    tail = source if last is None else source.where(F.col("ts") >= F.timestamp_millis(F.lit(int(last) - size_ms)))
    rest = batch(tail)
    if last is not None:
        rest = rest.where(F.col("window_end") > F.lit(int(last)))
    rest.select(*emitted.columns).write.mode("append").parquet(out)
    return with_closed(emitted, out)


def run_settled(
    job: SettledWindows, rows: DataFrame, emitted: Callable[[], DataFrame], out: str, name: str, close: bool
) -> DataFrame:
    """Run ``job`` on the stream ``rows`` until it has caught up; returns what was ``emitted`` so far.

    With ``close``, the input has ended, and the windows still open are closed for good.
    """
    run_available(job.writer(rows), f"{out}/checkpoint", name)
    if not close:
        return with_closed(emitted(), f"{out}/closed")
    return close_open_windows(emitted(), job.rows(), job.settle, job.size_ms, f"{out}/closed")


def settled_hours(
    spark: SparkSession, out: str, key: list[StructField], settle: Callable[[DataFrame], DataFrame]
) -> tuple[SettledWindows, BatchTable]:
    """Hours over views known by the fields ``key``, and the table ``out/emitted`` to which they are appended."""
    schema = StructType([*key, USER_ACTIONS["user_id"], USER_ACTIONS["ts"]])
    no_views = spark.range(0).select(F.lit(None).cast(schema).alias("view")).select("view.*")
    emitted = BatchTable(spark, f"{out}/emitted", settle(no_views).schema)
    return SettledWindows(spark, f"{out}/views", schema, is_view("behavior"), settle, emitted.write, HOUR_MS, HOUR_MS), emitted


def _hourly_job(
    spark: SparkSession,
    data_dir: str,
    job: str,
    batch: Callable[[DataFrame], DataFrame],
    out_dir: str | None,
    files_per_batch: int | None,
    close: bool | None,
) -> DataFrame:
    out = out_dir or run_dir(spark, job)
    hours, emitted = settled_hours(spark, out, SEQ, lambda views: batch(distinct_seq(views)))
    actions = stream_table(spark, data_dir, "user_actions", files_per_batch).select("seq", "user_id", "behavior", "ts")
    return run_settled(hours, actions, emitted.appended, out, job, input_ends(close, out_dir))


def stream_page_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None, close: bool | None = None
) -> DataFrame:
    """Hourly page views, each hour appended once when final."""
    return _hourly_job(
        spark, data_dir, "stream_page_views", V.page_views, out_dir, files_per_batch, close
    )


def stream_unique_visitors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None, close: bool | None = None
) -> DataFrame:
    """Exact hourly distinct visitors, each hour appended once when final."""
    return _hourly_job(
        spark,
        data_dir,
        "stream_unique_visitors",
        V.unique_visitors,
        out_dir,
        files_per_batch,
        close,
    )


def stream_uv_bitmap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None, close: bool | None = None
) -> DataFrame:
    """Hourly bitmap visitor counts, each hour appended once when final."""
    return _hourly_job(
        spark,
        data_dir,
        "stream_uv_bitmap",
        V.bitmap_visitors,
        out_dir,
        files_per_batch,
        close,
    )


def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None, close: bool | None = None
) -> DataFrame:
    """Hourly page views, exact visitors and bitmap visitors from one stream, each hour once."""
    return _hourly_job(
        spark,
        data_dir,
        "stream_hourly_traffic",
        traffic_table,
        out_dir,
        files_per_batch,
        close,
    )
