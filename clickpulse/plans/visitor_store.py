"""The stored per-hour visitor bitmaps and counts, and the jobs that keep them current.

The store is two tables under one folder: ``bitmaps`` with one 4096-byte bitmap per (hour, bucket) and
``counts`` with one row per hour. A merge ORs the slots of new views into the stored buckets with Spark's
``bitmap_or_agg``; bits are never cleared, so merging the same views again gives the same bitmaps. The count
of an hour is the number of set bits over its buckets, recomputed from the merged bitmaps, so a rerun
overwrites a count instead of adding to it.

A merge reads and writes only the hours that its views touch, each whole, as a new version of both tables
(:class:`clickpulse.streaming.batches.BatchTable`). The current rows of an hour are those of the newest
version that holds it. Every ``COMPACT_EVERY`` merges the current rows become a base that later ones read.

Bitmaps are written before counts. A failure between the two leaves counts one merge behind; the
next run merges the same views again (a no-op on the bits) and writes the counts.

Bitmaps only serve to merge further views, so an hour that gets none any more is settled: its count is written, then
its bitmaps leave the store. A settled hour is known by a count without bitmaps, and views that come for it after all
are ignored, as they would count anew from nothing. The store so holds bitmaps of the last hours only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickpulse.functions.predicates import VIEW_BEHAVIOR, is_view
from clickpulse.functions.timewin import HOUR_MS, epoch_ms
from clickpulse.operators.visitors import bitmap_counts, slot_bitmaps, with_hour, with_slot
from clickpulse.sources.tables import UV_COUNTS, VISITOR_BITMAPS, read_table, run_dir
from clickpulse.streaming.batches import VERSION, BatchTable

COMPACT_EVERY = 50
KEEP_MS = 72 * HOUR_MS  # how long an hour stays open for late views and for the visitors of several days
BITMAP_COLUMNS = ["window_end", "bucket", "bitmap", "updated_at"]
COUNT_COLUMNS = ["window_end", "uv", "updated_at"]


def slot_views(actions: DataFrame, behavior: str = VIEW_BEHAVIOR, user: str = "user_id") -> DataFrame:
    """Views with a user, with their hour and visitor slot. Copies need no removal: setting a
    bit twice is the same as setting it once."""
    views = actions.where(is_view("behavior", behavior) & F.col(user).isNotNull())
    return with_slot(with_hour(views), user)


def merge_bitmaps(stored: DataFrame, fresh: DataFrame, now: F.Column | None = None) -> DataFrame:
    """Stored bitmaps with those of new views ORed in, one row per (window_end, bucket).

    Only buckets that gain a bit are stamped ``now``; all others keep their ``updated_at``, so merging
    the same views again changes nothing.
    """
    now = now if now is not None else F.current_timestamp()
    old = stored.select("window_end", "bucket", "bitmap", "updated_at", F.lit(False).alias("_new"))
    both = old.unionByName(fresh.withColumn("_new", F.lit(True)), allowMissingColumns=True)
    merged = both.groupBy("window_end", "bucket").agg(
        F.bitmap_or_agg("bitmap").alias("bitmap"),
        F.bitmap_or_agg(F.when(~F.col("_new"), F.col("bitmap"))).alias("_stored"),
        F.count(F.when(~F.col("_new"), F.lit(1))).alias("_known"),
        F.max("updated_at").alias("_stored_at"),
    )
    return merged.select(
        "window_end",
        "bucket",
        "bitmap",
        F.when((F.col("_known") > 0) & (F.col("bitmap") == F.col("_stored")), F.col("_stored_at")).otherwise(now).alias("updated_at"),
    )


def count_hours(stored: DataFrame, merged: DataFrame, now: F.Column | None = None) -> DataFrame:
    """Counts of the hours in ``merged``; an hour whose count stays the same keeps its ``updated_at``."""
    now = now if now is not None else F.current_timestamp()
    earlier = stored.select("window_end", F.col("uv").alias("_uv"), F.col("updated_at").alias("_at"))
    fresh = bitmap_counts(merged).join(earlier, "window_end", "left")
    stamp = F.when(F.col("uv") == F.col("_uv"), F.col("_at")).otherwise(now)
    return fresh.select("window_end", "uv", stamp.alias("updated_at"))


def newest_hours(rows: DataFrame) -> DataFrame:
    """The rows of each hour in the newest version that holds it."""
    newest = rows.groupBy("window_end").agg(F.max(VERSION).alias(VERSION))
    return rows.join(newest, ["window_end", VERSION], "left_semi").drop(VERSION)


@dataclass
class VisitorStore:
    """The bitmap and count tables under ``root``, seeded from ``seed_dir`` when empty."""

    spark: SparkSession
    root: str
    seed_dir: str | None = None

    def __post_init__(self) -> None:
        # Most bits of a quiet hour are 0. Its 4096-byte buckets take little over ten bytes each once compressed.
        self.bitmap_table = BatchTable(self.spark, f"{self.root}/bitmaps", VISITOR_BITMAPS, compression="zstd")
        self.count_table = BatchTable(self.spark, f"{self.root}/counts", UV_COUNTS)
        slots = StructType([f for f in VISITOR_BITMAPS if f.name != "updated_at"])
        self.incoming = BatchTable(self.spark, f"{self.root}/incoming", slots)

    def _current(self, table: BatchTable, seed: str, before: int | None) -> DataFrame:
        if table.last_change() is not None:
            return newest_hours(table.rows(None if before is None else before - 1))
        if self.seed_dir is not None:
            return read_table(self.spark, self.seed_dir, seed)
        return self.spark.createDataFrame([], table.schema)

    def bitmaps(self, before: int | None = None) -> DataFrame:
        """The stored bitmaps, as of the versions below ``before`` if given."""
        return self._current(self.bitmap_table, "visitor_bitmaps", before).select(*BITMAP_COLUMNS)

    def counts(self, before: int | None = None) -> DataFrame:
        """The stored counts, as of the versions below ``before`` if given."""
        return self._current(self.count_table, "uv_counts", before).select(*COUNT_COLUMNS)

    def _next_version(self) -> int:
        """The version to write next; a new store first writes what it is seeded from."""
        for table, seed in ((self.bitmap_table, self.bitmaps), (self.count_table, self.counts)):
            if table.last_change() is None:
                table.write(seed(), -1)
        return self.bitmap_table.last_change() + 1

    def _merge(self, slots: DataFrame, v: int) -> tuple[int, int] | None:
        """Write the touched hours' bitmaps with ``slots`` merged in as version ``v``; returns the first and last hour."""
        # The views are read once; all that follows works on their bitmaps.
        self.incoming.write(slot_bitmaps(slots), v - 1)
        self.incoming.keep_newest()
        fresh = self.incoming.of_versions([v])
        first, last = fresh.agg(F.min("window_end"), F.max("window_end")).first()
        if first is None:
            return None
        stored = self._touched(self.bitmaps(v), fresh, first, last)
        self.bitmap_table.write(merge_bitmaps(stored, fresh), v - 1)
        return first, last

    def _touched(self, stored: DataFrame, fresh: DataFrame, first: int, last: int) -> DataFrame:
        hours = fresh.select("window_end").distinct()
        return stored.where(F.col("window_end").between(first, last)).join(hours, "window_end", "left_semi")

    def apply(self, slots: DataFrame, version: int | None = None) -> DataFrame:
        """Merge ``slots`` into the bitmaps, then write the counts of the touched hours and return them.

        With ``version`` (from 1), the hours are written as that version on top of those below it, so
        applying the same input as the same version again changes nothing; without it, each call
        writes the next version.
        """
        following = self._next_version()
        v = version if version is not None else following
        hours = self._merge(slots, v)
        if hours is None:
            return self.spark.createDataFrame([], UV_COUNTS)
        merged = self.bitmap_table.of_versions([v])
        self.count_table.write(count_hours(self._touched(self.counts(v), merged, *hours), merged), v - 1)
        if v % COMPACT_EVERY == 0:
            self.bitmap_table.compact(["window_end", "bucket"], v - 1)
            self.count_table.compact(["window_end"], v - 1)
        return self.count_table.of_versions([v])

    def settle(self, actions: DataFrame, keep_ms: int = KEEP_MS) -> int | None:
        """Merge the views of ``actions``, then settle the hours that ended ``keep_ms`` before the latest of its rows.

        Every hour with bitmaps is counted. Counts are written first and the bitmaps of settled hours left out last,
        so a run lost in between is repeated in full by the next one. Returns the end through which hours are
        settled, or None without rows.
        """
        v = self._next_version()
        latest = actions.agg(F.max(epoch_ms("ts"))).first()[0]
        through = None if latest is None else latest - keep_ms
        old = F.lit(False) if through is None else F.col("window_end") <= F.lit(through)
        held = self.bitmaps().select("window_end").distinct()
        settled = self.counts().where(old & F.col("uv").isNotNull()).join(held, "window_end", "left_anti").select("window_end")
        self._merge(slot_views(actions).join(settled, "window_end", "left_anti"), v)
        bitmaps, counts = self.bitmaps(v + 1), self.counts()
        counted = count_hours(counts, bitmaps)
        self.count_table.write_base(counts.join(counted, "window_end", "left_anti").unionByName(counted), v - 1)
        self.bitmap_table.write_base(bitmaps.where(~old), v - 1)
        return through

    def replaced(self) -> list[str]:
        """Folders under the store that earlier runs wrote and nothing needs any more."""
        return self.bitmap_table.replaced() + self.count_table.replaced()


def _store(spark: SparkSession, data_dir: str, root: str | None) -> VisitorStore:
    return VisitorStore(spark, root or run_dir(spark, "visitor_store"), seed_dir=data_dir)


def uv_bitmap_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the slots of the typed views into the stored bitmaps; returns the new bitmap table."""
    vs = _store(spark, data_dir, root)
    vs.apply(slot_views(read_table(spark, data_dir, "user_actions")))
    return vs.bitmaps().select("window_end", "bucket", "bitmap")


def uv_count_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the typed views into the store and return the whole upserted count table."""
    vs = _store(spark, data_dir, root)
    vs.apply(slot_views(read_table(spark, data_dir, "user_actions")))
    return vs.counts()


def settle_visitor_hours(spark: SparkSession, data_dir: str, root: str | None = None, keep_ms: int = KEEP_MS) -> DataFrame:
    """Merge the typed views, settle the hours that can't change any more, and return every stored hour's count."""
    vs = _store(spark, data_dir, root)
    through = vs.settle(read_table(spark, data_dir, "user_actions"), keep_ms)
    settled = F.lit(False) if through is None else F.col("window_end") <= F.lit(through)
    return vs.counts().select("window_end", "uv", settled.alias("settled"))
