"""The hot-items board as messages: each window's leaderboard text, sent to a topic once it is final.

A window is ranked from the stored views once it is final (:class:`~clickpulse.streaming.settled.SettledWindows`). Its
message goes to Kafka or to a Parquet topic folder, which shows each message once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.functions.report import leaderboard_text
from clickpulse.operators.dedupe import distinct_records
from clickpulse.plans import behavior as B
from clickpulse.plans import hot_items as H
from clickpulse.plans.jobs import publish
from clickpulse.sources.tables import KEYED_RECORDS, run_dir
from clickpulse.streaming.batches import BatchTable
from clickpulse.streaming.hourly import input_ends, run_settled
from clickpulse.streaming.ingest import quarantine_writer
from clickpulse.streaming.items import RECORD_KEY, settled_boards
from clickpulse.streaming.settled import SettledWindows
from clickpulse.streaming.source import run_available, stream_table

TOPIC = "hot-items-board"
LABELS = ("item_id", "item", "views")


def _sent(spark: SparkSession, out: str) -> BatchTable:
    return BatchTable(spark, f"{out}/topic", KEYED_RECORDS)


def _messages_job(spark: SparkSession, out: str, topic: str, n: int, kafka_servers: str | None = None) -> SettledWindows:
    """``(window_end, topic, key, value)`` messages of final windows, sent to Kafka or to the folder ``out/topic``."""

    def settle(views: DataFrame) -> DataFrame:
        texts = leaderboard_text(H.board(distinct_records(views), n), *LABELS)
        return texts.select("window_end", F.lit(topic).alias("topic"), F.col("window_end").cast("string").alias("key"), F.col("report").alias("value"))

    sent = _sent(spark, out)

    def send(messages: DataFrame, batch_id: int) -> None:
        if kafka_servers:
            publish(messages.select("topic", "key", "value"), kafka_servers=kafka_servers)
        # A batch that runs again after its messages were written must not show them to readers of the folder again.
        elif batch_id + 1 not in sent.versions(since=batch_id + 1):
            sent.write(messages, batch_id)

    return settled_boards(spark, out, RECORD_KEY, settle, send)


def start_board_messages(
    records: DataFrame, out: str, topic: str = TOPIC, kafka_servers: str | None = None, n: int = H.TOP_N
) -> list[StreamingQuery]:
    """Start the job on a stream of topic records; returns its message and quarantine queries.

    Messages go to Kafka if ``kafka_servers`` is given, else to the folder ``out/topic``; rejects go to ``out/quarantine``.
    Kafka may show the messages of a batch twice if the job is lost while sending them; their keys tell.
    """
    job = _messages_job(records.sparkSession, out, topic, n, kafka_servers)
    writers = {"checkpoint": job.writer(B.accepted(B.parse_deliveries(records))), "checkpoint-quarantine": quarantine_writer(B.parse_suspects(records), f"{out}/quarantine")}
    return [writer.option("checkpointLocation", f"{out}/{folder}").start() for folder, writer in writers.items()]


def publish_hot_items_board(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    topic: str = TOPIC,
    n: int = H.TOP_N,
    close: bool | None = None,
) -> DataFrame:
    """Run the job on the landed topic until it has caught up; returns the messages sent so far.

    With ``close``, the input has ended and the messages of all open windows are sent; by default that is so unless
    ``out_dir`` names a folder that a later run can resume.
    """
    out = out_dir or run_dir(spark, "publish_hot_items_board")
    records = stream_table(spark, data_dir, "action_records", files_per_batch)
    run_available(quarantine_writer(B.parse_suspects(records), f"{out}/quarantine"), f"{out}/checkpoint-quarantine", "board_messages_quarantine")

    def sent() -> DataFrame:
        messages = _sent(spark, out).appended()
        return messages.select(F.col("key").cast("long").alias("window_end"), *messages.columns)

    job = _messages_job(spark, out, topic, n)
    messages = run_settled(job, B.accepted(B.parse_deliveries(records)), sent, out, "board_messages", input_ends(close, out_dir))
    return messages.select("topic", "key", "value")
