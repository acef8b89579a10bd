"""Hourly traffic of the typed behaviour table: page views and visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.predicates import VIEW_BEHAVIOR, is_view
from clickpulse.functions.slots import slot_bit, slot_bucket
from clickpulse.operators import visitors as V
from clickpulse.operators.dedupe import distinct_seq
from clickpulse.sources.tables import read_table


def hourly_views(spark: SparkSession, data_dir: str, behavior: str = VIEW_BEHAVIOR) -> DataFrame:
    """Views of the typed behaviour table once per seq (null users and items included)."""
    return distinct_seq(read_table(spark, data_dir, "user_actions").where(is_view("behavior", behavior)))


def view_rows(spark: SparkSession, data_dir: str, behavior: str = VIEW_BEHAVIOR) -> DataFrame:
    """Views with copies left in: enough for distinct visitors, and it saves a shuffle of all views."""
    return read_table(spark, data_dir, "user_actions").where(is_view("behavior", behavior))


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.page_views(hourly_views(spark, data_dir))


def page_views_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views counted per hour and salt first, then summed; equal to :func:`page_views`."""
    return V.page_views_salted(hourly_views(spark, data_dir))


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.unique_visitors(view_rows(spark, data_dir))


def uv_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.bitmap_visitors(view_rows(spark, data_dir))


def uv_bitmap_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.visitor_collisions(view_rows(spark, data_dir))


def uv_running(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.running_visitors(view_rows(spark, data_dir))


def approx_unique_visitors(spark: SparkSession, data_dir: str, relative_sd: float = 0.004) -> DataFrame:
    return V.approx_visitors(view_rows(spark, data_dir), relative_sd=relative_sd)


def traffic_table(views: DataFrame) -> DataFrame:
    """``(window_end, pv, uv, uv_bitmap)`` per hour with a view, from one pass over the views.

    Views are counted per (hour, user), then per (hour, bitmap bucket), then per hour. Views without a
    user form the group (hour, null), which counts as views only.
    """
    users = V.with_hour(views).groupBy("window_end", "user_id").agg(F.count(F.lit(1)).alias("pv"))
    buckets = V.with_slot(users).groupBy("window_end", slot_bucket("slot").alias("bucket")).agg(
        F.sum("pv").alias("pv"),
        F.count("user_id").alias("uv"),
        F.bitmap_construct_agg(slot_bit("slot")).alias("bitmap"),
    )
    occupied = F.sum(F.when(F.col("bucket").isNotNull(), F.bitmap_count("bitmap")))
    return buckets.groupBy("window_end").agg(
        F.sum("pv").cast("long").alias("pv"),
        F.sum("uv").cast("long").alias("uv"),
        F.coalesce(occupied, F.lit(0)).cast("long").alias("uv_bitmap"),
    )


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_table(hourly_views(spark, data_dir))
