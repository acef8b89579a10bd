"""Batch jobs that read raw lines and write their results as tables.

Each job writes under ``out_dir`` (default: a fresh folder in the session's shared checkpoint
folder) and returns its main table read back from storage. The jobs over topic records read and parse
them once: the typed rows are checkpointed, and both the quarantine table and the result come from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.parsing import access_fields, behavior_fields, with_fields
from clickpulse.functions.predicates import VIEW_BEHAVIOR
from clickpulse.operators import visitors
from clickpulse.operators.dedupe import distinct_records, distinct_seq
from clickpulse.operators.ranking import top_n
from clickpulse.plans import behavior, hot_items, hot_pages
from clickpulse.plans.visitor_store import VisitorStore, slot_views
from clickpulse.sources.files import read_lines, read_ordered_lines
from clickpulse.sources.tables import read_table, run_dir, shared_dir

BEHAVIOR_TOPIC = "behavior-lines"
ACCESS_TOPIC = "access-log"


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _typed_records(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Accepted topic records, redelivered copies included; rejects go once each to ``out/quarantine``.

    Only rejects keep their line in the checkpoint, and only they are shuffled to remove copies here.
    """
    shared_dir(spark)
    parsed = behavior.parse_deliveries(read_table(spark, data_dir, "action_records"))
    is_reject = F.col("reason").isNotNull()
    staged = parsed.withColumn("value", F.when(is_reject, F.col("value"))).checkpoint(eager=True)
    distinct_records(behavior.rejected(staged)).write.mode("overwrite").parquet(f"{out}/quarantine")
    return behavior.accepted(staged)


def _record_job(spark: SparkSession, data_dir: str, job: str, out_dir: str | None, compute) -> DataFrame:
    """Parse the topic records, quarantine rejects, and write ``compute(views)`` as the result."""
    out = out_dir or run_dir(spark, job)
    views = behavior.behavior_views(_typed_records(spark, data_dir, out))
    return _write(compute(views), f"{out}/result")


def page_views_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly page views from the raw topic records, written to a table.

    The count is partial-aggregated per task before the shuffle on the hour, so an hour holding
    a third of all views costs one row per task.
    """
    return _record_job(spark, data_dir, "page_views", out_dir, lambda views: visitors.page_views(distinct_records(views)))


def unique_visitors_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly exact distinct visitors from the raw topic records, written to a table.

    Copies of a record need no removal: they repeat a visitor already counted.
    """
    return _record_job(spark, data_dir, "unique_visitors", out_dir, visitors.unique_visitors)


def bitmap_visitors_job(
    spark: SparkSession, data_dir: str, store_root: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Hourly bitmap visitor counts from the raw topic records, kept in the visitor store.

    The slots of the views are merged into the stored bitmaps, and each touched hour's count is
    upserted; the result is the touched hours with their stored count. The store is seeded from
    ``data_dir``'s ``visitor_bitmaps`` and ``uv_counts`` when it has no version yet. Replaying
    the same records writes the same bits and counts.
    """
    out = out_dir or run_dir(spark, "bitmap_visitors")
    typed = _typed_records(spark, data_dir, out)
    store = VisitorStore(spark, store_root or f"{out}/store", seed_dir=data_dir)
    counts = store.apply(slot_views(typed))
    return counts.select("window_end", "uv")


def parse_behavior_lines(lines: DataFrame) -> DataFrame:
    """``value`` lines with their parsed behaviour fields and reject reason."""
    return with_fields(lines.select("value"), behavior_fields("value"))


def hot_items_from_files(
    spark: SparkSession,
    paths: str | list[str],
    out_dir: str | None = None,
    line_sep: str | None = None,
    n: int = hot_items.TOP_N,
) -> DataFrame:
    """Hot-items board from files of behaviour lines; every view counts wherever it lies.

    Writes ``quarantine`` (value, reason) and ``board`` under ``out_dir`` and returns the board.
    """
    out = out_dir or run_dir(spark, "hot_items_files")
    parsed = parse_behavior_lines(read_lines(spark, paths, line_sep))
    parsed.where(F.col("reason").isNotNull()).select("value", "reason").write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    views = parsed.where(F.col("reason").isNull() & (F.col("behavior") == F.lit(VIEW_BEHAVIOR)))
    return _write(hot_items.board(views, n), f"{out}/board")


def _parse_access_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with their fields; only rejects keep their text."""
    return with_fields(lines, access_fields("value")).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def hot_pages_from_files(
    spark: SparkSession,
    paths: str | list[str],
    out_dir: str | None = None,
    n: int = hot_pages.TOP_N,
) -> DataFrame:
    """Hot-pages board from access-log files read in (file name, line) order.

    The position of a line is its arrival order: a request counts in a window only while no
    earlier line had an event time at or beyond the window end plus the grace period. Writes
    ``quarantine`` (seq, value, reason), ``board`` and ``late`` (requests counted in none of
    their windows) under ``out_dir`` and returns the board.
    """
    out = out_dir or run_dir(spark, "hot_pages_files")
    parsed = read_ordered_lines(spark, paths, out="seq", parse=_parse_access_lines)
    parsed.where(F.col("reason").isNotNull()).select("seq", "value", "reason").write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    rows = parsed.where(F.col("reason").isNull()).select("seq", "ip", "user_id", "ts", "method", "url")
    opened = hot_pages.open_windows_in_order(rows, "seq").checkpoint(eager=True)
    opened.where(F.col("open_windows") == 0).select(*rows.columns).write.mode("overwrite").parquet(f"{out}/late")
    return _write(top_n(hot_pages.counted_in_open_windows(opened), "url", n), f"{out}/board")


def behavior_topic_records(records: DataFrame, topic: str = BEHAVIOR_TOPIC) -> DataFrame:
    """``(topic, value)``: each distinct record with a value once, its line unchanged."""
    return distinct_records(records.where(F.col("value").isNotNull())).select(
        F.lit(topic).alias("topic"), F.col("value")
    )


def access_topic_records(lines: DataFrame, topic: str = ACCESS_TOPIC) -> DataFrame:
    """``(topic, key, value)``: each distinct line once, keyed by its arrival order as text."""
    return distinct_seq(lines).select(
        F.lit(topic).alias("topic"), F.col("seq").cast("string").alias("key"), F.col("value")
    )


def publish(records: DataFrame, path: str | None = None, kafka_servers: str | None = None) -> None:
    """Write ``records`` to Kafka (``topic``, ``value`` and optional ``key`` columns) when
    ``kafka_servers`` is given, else as a Parquet topic folder at ``path``."""
    if kafka_servers:
        records.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()
    else:
        records.write.mode("overwrite").parquet(path)


def publish_behavior_lines(
    spark: SparkSession, data_dir: str, topic: str = BEHAVIOR_TOPIC, path: str | None = None
) -> DataFrame:
    """Publish every landed behaviour record once; returns the published records."""
    out = path or f"{run_dir(spark, 'publish_behavior')}/{topic}"
    publish(behavior_topic_records(read_table(spark, data_dir, "action_records"), topic), out)
    return spark.read.parquet(out)


def publish_access_lines(
    spark: SparkSession, data_dir: str, topic: str = ACCESS_TOPIC, path: str | None = None
) -> DataFrame:
    """Publish every shipped access-log line once, keyed by seq; returns the published records."""
    out = path or f"{run_dir(spark, 'publish_access')}/{topic}"
    publish(access_topic_records(read_table(spark, data_dir, "access_lines"), topic), out)
    return spark.read.parquet(out)
