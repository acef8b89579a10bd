"""Stored per-hour visitor bitmaps and counts kept current by a stream of views.

Each micro-batch merges the visitor slots of its views into the stored bitmaps and upserts the
counts of the hours it touched (:class:`clickpulse.plans.visitor_store.VisitorStore`), writing
version ``batch id + 1`` on top of the versions before it. Bits are only ever set, so a batch run
again after a failure, or a view delivered twice, leaves the bitmaps and counts as they were.

The running count of an hour is the count after each batch that set at least one new slot in it:
one update per hour and micro-batch, in batch order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickpulse.plans.visitor_store import VisitorStore, slot_views
from clickpulse.sources.tables import UV_COUNTS, run_dir
from clickpulse.streaming.batches import VERSION, BatchTable
from clickpulse.streaming.source import run_available, stream_table

RUNNING = StructType([StructField("window_end", LongType()), StructField("uv", LongType())])


def _merge_batch(vs: VisitorStore, running: BatchTable | None):
    def apply(views: DataFrame, batch_id: int) -> None:
        before = vs.counts(batch_id + 1)
        touched = vs.apply(slot_views(views), batch_id + 1)
        if running is not None:
            grown = touched.alias("t").join(before.alias("b"), "window_end", "left").where(
                F.col("b.uv").isNull() | (F.col("t.uv") > F.col("b.uv"))
            )
            running.write(grown.select("window_end", F.col("t.uv").alias("uv")), batch_id)

    return apply


def stream_uv_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream views into the stored bitmaps (seeded from the data folder); returns the count table."""
    out = out_dir or run_dir(spark, "stream_uv_upsert")
    vs = VisitorStore(spark, f"{out}/store", seed_dir=data_dir)
    views = stream_table(spark, data_dir, "user_actions", files_per_batch)
    run_available(views.writeStream.foreachBatch(_merge_batch(vs, None)), f"{out}/checkpoint", "stream_uv_upsert")
    return vs.counts().select(*UV_COUNTS.fieldNames())


def stream_uv_running(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """``(batch, window_end, uv)``: an hour's bitmap count after every batch that grew it."""
    out = out_dir or run_dir(spark, "stream_uv_running")
    vs = VisitorStore(spark, f"{out}/store")
    running = BatchTable(spark, f"{out}/running", RUNNING)
    views = stream_table(spark, data_dir, "user_actions", files_per_batch)
    run_available(views.writeStream.foreachBatch(_merge_batch(vs, running)), f"{out}/checkpoint", "stream_uv_running")
    return running.rows().select((F.col(VERSION) - 1).cast("long").alias("batch"), "window_end", "uv")
