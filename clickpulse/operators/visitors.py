"""Hourly page views and visitors.

All counts are per tumbling, epoch-aligned hour identified by its end in epoch milliseconds.
Exact distinct counts are two hash aggregates (distinct (hour, user), then count per hour), each
with map-side partial aggregation, so a crawler-like user with a large share of the rows costs one
row per task in the shuffle. Bitmap counts set one bit per visitor slot in 4096-byte buckets with
Spark's bitmap aggregates: memory per hour is bounded by the bitmap size, not by the visitors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.slots import SLOT_BITS, SLOT_SEED, slot_bit, slot_bucket, visitor_slot
from clickpulse.functions.timewin import HOUR_MS, epoch_ms, tumbling_end
from clickpulse.operators.arrival import arrival_rank


def with_hour(views: DataFrame, size_ms: int = HOUR_MS, ts: str = "ts") -> DataFrame:
    return views.withColumn("window_end", tumbling_end(epoch_ms(ts), size_ms))


def page_views(views: DataFrame, size_ms: int = HOUR_MS) -> DataFrame:
    """``(window_end, pv)``: views per window."""
    return with_hour(views, size_ms).groupBy("window_end").agg(F.count(F.lit(1)).alias("pv"))


def page_views_salted(views: DataFrame, size_ms: int = HOUR_MS, salts: int = 10) -> DataFrame:
    """Page views counted per (window, salt) and then summed; equal to :func:`page_views`.

    The salt is a hash of the row, stable when a task is retried. Spark's partial aggregation
    already combines counts before the shuffle, so this form only matters when the first stage
    must spread one window over more tasks.
    """
    salted = with_hour(views, size_ms).withColumn("_salt", F.pmod(F.xxhash64(*views.columns), F.lit(salts)))
    return (
        salted.groupBy("window_end", "_salt").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("window_end").agg(F.sum("_n").cast("long").alias("pv"))
    )


def hourly_users(views: DataFrame, size_ms: int = HOUR_MS, user: str = "user_id") -> DataFrame:
    """Distinct ``(window_end, user_id)`` of views with a user."""
    return (
        with_hour(views.where(F.col(user).isNotNull()), size_ms)
        .select("window_end", user)
        .distinct()
    )


def unique_visitors(views: DataFrame, size_ms: int = HOUR_MS, user: str = "user_id") -> DataFrame:
    """``(window_end, uv)``: distinct non-null users per window."""
    return hourly_users(views, size_ms, user).groupBy("window_end").agg(F.count(F.lit(1)).alias("uv"))


def with_slot(df: DataFrame, user: str = "user_id", seed: int = SLOT_SEED, bits: int = SLOT_BITS) -> DataFrame:
    return df.withColumn("slot", visitor_slot(user, seed, bits))


def slot_bitmaps(slots: DataFrame) -> DataFrame:
    """``(window_end, bucket, bitmap)`` of the slots set per window (one row per occupied bucket)."""
    return (
        slots.select("window_end", slot_bucket("slot").alias("bucket"), slot_bit("slot").alias("_bit"))
        .groupBy("window_end", "bucket")
        .agg(F.bitmap_construct_agg("_bit").alias("bitmap"))
    )


def bitmap_counts(bitmaps: DataFrame, out: str = "uv") -> DataFrame:
    """``(window_end, out)``: set bits summed over a window's buckets."""
    return bitmaps.groupBy("window_end").agg(F.sum(F.bitmap_count("bitmap")).cast("long").alias(out))


def bitmap_visitors(views: DataFrame, size_ms: int = HOUR_MS, user: str = "user_id") -> DataFrame:
    """``(window_end, uv)``: occupied slots of the one-hash visitor bitmap per window."""
    slots = with_slot(with_hour(views.where(F.col(user).isNotNull()), size_ms), user)
    return bitmap_counts(slot_bitmaps(slots))


def visitor_collisions(views: DataFrame, size_ms: int = HOUR_MS, user: str = "user_id") -> DataFrame:
    """``(window_end, uv, uv_bitmap, uv_64, lost)``: what the one-hash bitmap loses per window.

    Works on distinct (window, user) pairs, since a slot is a function of the user: the exact
    count, the occupied 2^29-bit slots and the occupied slots of a 64-bit bitmap (slot mod 64).
    """
    users = with_slot(hourly_users(views, size_ms, user), user)
    exact = users.groupBy("window_end").agg(
        F.count(F.lit(1)).alias("uv"),
        F.bitmap_count(F.bitmap_construct_agg(F.pmod("slot", F.lit(64)))).alias("uv_64"),
    )
    occupied = bitmap_counts(slot_bitmaps(users), "uv_bitmap")
    return exact.join(occupied, "window_end").select(
        "window_end",
        "uv",
        "uv_bitmap",
        F.col("uv_64").cast("long").alias("uv_64"),
        (F.col("uv") - F.col("uv_bitmap")).alias("lost"),
    )


def running_visitors(views: DataFrame, size_ms: int = HOUR_MS, user: str = "user_id") -> DataFrame:
    """``(window_end, slot, seq, uv)``: the running bitmap count as each new slot is set.

    For each window and slot, the view with the smallest ``seq`` setting it; ``uv`` is its rank
    in arrival order among the window's first-setting views, i.e. the count so far.
    """
    slots = with_slot(with_hour(views.where(F.col(user).isNotNull()), size_ms), user)
    first = slots.groupBy("window_end", "slot").agg(F.min("seq").alias("seq"))
    ranked = arrival_rank(first, ["window_end"], "uv")
    return ranked.select("window_end", "slot", "seq", "uv")


def approx_visitors(
    views: DataFrame,
    size_ms: int = HOUR_MS,
    user: str = "user_id",
    relative_sd: float = 0.004,
) -> DataFrame:
    """``(window_end, uv)``: distinct users estimated with HyperLogLog++ registers.

    Memory per window is fixed by ``relative_sd`` (2^p registers). Registers merge by maximum,
    so the estimate does not depend on the order or partitioning of rows.
    """
    return (
        with_hour(views.where(F.col(user).isNotNull()), size_ms)
        .groupBy("window_end")
        .agg(F.approx_count_distinct(user, relative_sd).cast("long").alias("uv"))
    )
