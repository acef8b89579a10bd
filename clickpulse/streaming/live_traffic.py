"""Page views and exact visitors per hour, live from the behaviour topic.

The job parses topic records, sets rejects aside, and appends each hour to a table once, when no view that
still counts can fall in it. Stopping it, or catching up with the topic, closes no hour: the next run on the same
folder goes on where this one stopped. Only a declared end of the input closes the remaining hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators.dedupe import distinct_records
from clickpulse.operators.visitors import with_hour
from clickpulse.plans import behavior as B
from clickpulse.sources.tables import run_dir
from clickpulse.streaming.batches import BatchTable
from clickpulse.streaming.hourly import input_ends, run_settled, settled_hours
from clickpulse.streaming.ingest import quarantine_writer
from clickpulse.streaming.items import RECORD_KEY
from clickpulse.streaming.settled import SettledWindows
from clickpulse.streaming.source import run_available, stream_table


def views_and_visitors(views: DataFrame) -> DataFrame:
    """``(window_end, pv, uv)`` per hour of a table of views."""
    users = with_hour(views).groupBy("window_end", "user_id").agg(F.count(F.lit(1)).alias("pv"))
    return users.groupBy("window_end").agg(F.sum("pv").cast("long").alias("pv"), F.count("user_id").alias("uv"))


def _hours(spark: SparkSession, out: str) -> tuple[SettledWindows, BatchTable]:
    return settled_hours(spark, out, RECORD_KEY, lambda views: views_and_visitors(distinct_records(views)))


def start_hourly_traffic(records: DataFrame, out: str) -> list[StreamingQuery]:
    """Start the job on a stream of topic records; returns its traffic and quarantine queries.

    Hours are appended to the table ``out/emitted``, rejected records to ``out/quarantine``.
    """
    hours, _ = _hours(records.sparkSession, out)
    writers = {"checkpoint": hours.writer(B.accepted(B.parse_deliveries(records))), "checkpoint-quarantine": quarantine_writer(B.parse_suspects(records), f"{out}/quarantine")}
    return [writer.option("checkpointLocation", f"{out}/{folder}").start() for folder, writer in writers.items()]


def live_hourly_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None, close: bool | None = None
) -> DataFrame:
    """Run the job on the landed topic until it has caught up; returns the hours written so far.

    With ``close``, the input has ended and the open hours are closed for good; by default that is so
    unless ``out_dir`` names a folder that a later run can resume.
    """
    out = out_dir or run_dir(spark, "live_hourly_traffic")
    records = stream_table(spark, data_dir, "action_records", files_per_batch)
    run_available(quarantine_writer(B.parse_suspects(records), f"{out}/quarantine"), f"{out}/checkpoint-quarantine", "live_traffic_quarantine")
    hours, emitted = _hours(spark, out)
    return run_settled(hours, B.accepted(B.parse_deliveries(records)), emitted.appended, out, "live_traffic", input_ends(close, out_dir))
