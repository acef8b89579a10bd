"""Questions about visitors, purchases and clients, across the typed behaviour and request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.functions.predicates import is_view
from clickpulse.functions.timewin import HOUR_MS, epoch_ms, floor_div, tumbling_end
from clickpulse.operators.arrival import prior_max
from clickpulse.operators.dedupe import distinct_seq
from clickpulse.operators.visitors import slot_bitmaps
from clickpulse.plans.visitor_store import merge_bitmaps, slot_views
from clickpulse.sources.tables import read_table

DAY_MS = 24 * HOUR_MS
WAITS = (0, 61, 3600, 90_000)
VISIT_GAP_SECONDS = 30 * 60
RATE_SPAN_SECONDS = 60


def item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(item_id, viewers, buyers, conversion)``: how many viewers of an item later bought it.

    One row per item and user with the first view and the last purchase decides both, so copies need
    no removal and a hot item is spread over its users.
    """
    viewed, bought = is_view("behavior"), F.col("behavior") == "buy"
    pairs = (
        read_table(spark, data_dir, "user_actions")
        .where((viewed | bought) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("item_id", "user_id")
        .agg(F.min(F.when(viewed, F.col("ts"))).alias("viewed"), F.max(F.when(bought, F.col("ts"))).alias("bought"))
        .where(F.col("viewed").isNotNull())
    )
    buyers = F.count(F.when(F.col("bought") >= F.col("viewed"), F.lit(1)))
    return pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("viewers"), buyers.alias("buyers")).withColumn(
        "conversion", F.col("buyers") / F.col("viewers")
    )


def daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(window_end, uv, returned)``: visitors per day, and those also seen the day before.

    Hourly bitmaps merge into daily ones by OR. Every day's bucket is also handed to the next day, so
    that the common bits are counted in one aggregate.
    """
    stored = read_table(spark, data_dir, "visitor_bitmaps")
    hourly = merge_bitmaps(stored, slot_bitmaps(slot_views(read_table(spark, data_dir, "user_actions"))))
    day_end = tumbling_end(F.col("window_end") - 1, DAY_MS)
    daily = hourly.groupBy(day_end.alias("window_end"), "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    both = daily.select("window_end", "bucket", F.col("bitmap").alias("today"), F.lit(None).cast("binary").alias("before")).unionByName(
        daily.select(F.col("window_end") + DAY_MS, "bucket", F.lit(None).cast("binary"), "bitmap").toDF("window_end", "bucket", "today", "before")
    )
    # |a and b| = |a| + |b| - |a or b|
    merged = both.groupBy("window_end", "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("today")).alias("today"),
        F.bitmap_count(F.bitmap_or_agg("before")).alias("before"),
        F.bitmap_count(F.bitmap_or_agg(F.coalesce("today", "before"))).alias("either"),
    )
    return (
        merged.groupBy("window_end")
        .agg(F.sum("today").cast("long").alias("uv"), F.sum(F.col("today") + F.col("before") - F.col("either")).cast("long").alias("returned"))
        .where("uv > 0")
    )


def late_view_losses(spark: SparkSession, data_dir: str, waits: tuple[int, ...] = WAITS) -> DataFrame:
    """``(window_end, wait_seconds, pv, lost)``: views an hour would lose if it closed after each wait.

    A view is lost if a row that arrived before it has an event time at or past the hour's end plus
    the wait.
    """
    raw = read_table(spark, data_dir, "user_actions").select("seq", "ts", "behavior").withColumn("ms", epoch_ms("ts"))
    views = prior_max(distinct_seq(raw), "ms", "latest", raw=raw).where(is_view("behavior"))
    hours = views.withColumn("window_end", tumbling_end(F.col("ms"), HOUR_MS)).groupBy("window_end")
    lost = (F.count(F.when(F.col("latest") >= F.col("window_end") + w * 1000, F.lit(1))).alias(f"w{w}") for w in waits)
    per_wait = F.explode(F.array(*(F.struct(F.lit(w).cast("long").alias("wait_seconds"), F.col(f"w{w}").alias("lost")) for w in waits)))
    return hours.agg(F.count(F.lit(1)).alias("pv"), *lost).select("window_end", "pv", per_wait.alias("at")).select(
        "window_end", "at.wait_seconds", "pv", "at.lost"
    )


def visits_of(views: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """``(user_id, start_ts, end_ts, views, items)``: each user's views, cut wherever more than the gap lies between two.

    Two views less than the gap apart share a visit, so all of a user's views within one gap-long stretch of the clock
    do. Visits are made from one row per user and stretch; however active a user is, these are few.
    """
    gap = gap_seconds * 1_000_000
    at = F.unix_micros("ts")
    stretch = floor_div(at, gap).alias("stretch")
    items = views.groupBy("user_id", stretch, "item_id").agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n"))
    by_time = Window.partitionBy("user_id").orderBy("stretch")
    stretches = items.groupBy("user_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    before = F.lag("last").over(by_time)
    opens = F.when(before.isNull() | (F.col("first") - before > gap), F.col("first"))
    starts = stretches.withColumn("opens", opens).select("user_id", "stretch", F.max("opens").over(by_time).alias("start"))
    return (
        items.join(starts, ["user_id", "stretch"])
        .groupBy("user_id", "start")
        .agg(F.max("last").alias("end"), F.sum("n").cast("long").alias("views"), F.count_distinct("item_id").alias("items"))
        .select("user_id", F.timestamp_micros("start").alias("start_ts"), F.timestamp_micros("end").alias("end_ts"), "views", "items")
    )


def visits(spark: SparkSession, data_dir: str, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Every visit: a user's page views without a pause longer than the gap."""
    actions = read_table(spark, data_dir, "user_actions").where(is_view("behavior") & F.col("user_id").isNotNull())
    return visits_of(distinct_seq(actions.select("seq", "user_id", "item_id", "ts")), gap_seconds)


def client_peak_rates(spark: SparkSession, data_dir: str, span_seconds: int = RATE_SPAN_SECONDS) -> DataFrame:
    """``(ip, requests, peak, peak_start)``: the most requests of every address within any ``span_seconds``.

    The busiest span can start at a request. Requests are counted per address and instant first. Time is cut into
    stretches, each with the start of the next one at its end, so that a busy address is spread over many tasks.
    """
    span = span_seconds * 1_000_000
    stretch = 60 * span
    requests = distinct_seq(read_table(spark, data_dir, "web_requests").select("seq", "ip", "ts"))
    instants = requests.groupBy("ip", F.unix_micros("ts").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    own, earlier = floor_div("at", stretch), floor_div(F.col("at") - span, stretch)
    placed = instants.withColumn("own", own).withColumn("stretch", F.explode(F.array_distinct(F.array(own, earlier))))
    ahead = Window.partitionBy("ip", "stretch").orderBy("at").rangeBetween(0, span - 1)
    counted = placed.withColumn("within", F.sum("n").over(ahead)).where(F.col("stretch") == F.col("own"))
    best = F.max(F.struct(F.col("within").alias("peak"), (-F.col("at")).alias("before")))
    return counted.groupBy("ip").agg(F.sum("n").cast("long").alias("requests"), best.alias("best")).select(
        "ip", "requests", F.col("best.peak").cast("long").alias("peak"), F.timestamp_micros(-F.col("best.before")).alias("peak_start")
    )
