"""Hot items over streams: per-item sliding-hour counts, the final board and its changelog.

Views are counted in one-hour windows sliding every five minutes; the watermark trails the largest event
time by 25 hours. No view is copied into the 12 windows that hold it. It is counted in its pane of five minutes
first, and only pane counts are added to windows.

* :func:`stream_item_window_counts` counts the views of every batch and adds them to a stored count table.
* :func:`stream_hot_items` stores views until their windows are final and then ranks those with the batch board
  (:class:`~clickpulse.streaming.settled.SettledWindows`), so that every window's top five are written once. Windows
  still open when the input ends are closed the same way.
* :func:`hot_items_stream` is the live job from the raw topic: it parses records, quarantines
  rejects and feeds the same board.
* :func:`final_item_counts` gives the counts of final windows as a stream, for sinks of your own. It keeps a state row
  per item and pane for as long as late views may come.
* :func:`hot_items_changelog` re-ranks touched windows after each batch and writes the rank rows
  that changed as retractions and additions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from clickpulse.functions.predicates import is_view
from clickpulse.operators.dedupe import distinct_records, distinct_seq
from clickpulse.plans import behavior as B
from clickpulse.plans import hot_items as H
from clickpulse.sources.tables import ACTION_RECORDS, USER_ACTIONS, run_dir
from clickpulse.streaming.batches import BatchTable
from clickpulse.streaming.boards import Board
from clickpulse.streaming.hourly import SEQ, input_ends, run_settled, stream_views
from clickpulse.streaming.ingest import quarantine_writer, reject_table
from clickpulse.streaming.settled import LATENESS_MS, SettledWindows
from clickpulse.streaming.source import run_available, stream_table

SIZE = "1 hour"
SLIDE = "5 minutes"

# What tells copies of a view from other views in the topic.
RECORD_KEY = [ACTION_RECORDS["topic_partition"], ACTION_RECORDS["topic_offset"]]


def final_item_counts(views: DataFrame) -> DataFrame:
    """``(window_end, item_id, cnt)`` of a stream of views with an item, once a window is final."""
    panes = views.where(F.col("item_id").isNotNull()).groupBy(F.window("ts", SLIDE), "item_id").agg(F.count(F.lit(1)).alias("cnt"))
    counts = panes.groupBy(F.window(F.window_time("window"), SIZE, SLIDE), "item_id").agg(F.sum("cnt").cast("long").alias("cnt"))
    return counts.select(F.unix_millis(F.col("window.end")).alias("window_end"), "item_id", "cnt")


# A batch whose largest changed window ends at E holds a view at or after E - 1 hour, so the
# watermark that follows it is at least E - 1 hour - the lateness, and no earlier window changes again.
CLOSED_LAG_MS = H.SIZE_MS + LATENESS_MS


def _item_board(spark: SparkSession, root: str, n: int = H.TOP_N, compact_every: int | None = 10) -> Board:
    return Board(spark, root, "item_id", LongType(), n, compact_every, CLOSED_LAG_MS)


def _count_writer(views: DataFrame, board: Board, changelog: bool = False) -> DataStreamWriter:
    """Adds the window counts of each batch of ``views`` to the counts of ``board``."""

    def count(batch: DataFrame, batch_id: int) -> None:
        board.update(H.item_counts(batch.where(F.col("item_id").isNotNull())), batch_id, increments=True, changelog=changelog)

    return views.writeStream.foreachBatch(count)


def stream_item_window_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    compact_every: int | None = 10,
) -> DataFrame:
    """Sliding-hour view counts per item, upserted into a table after every batch."""
    out = out_dir or run_dir(spark, "stream_item_window_counts")
    board = _item_board(spark, f"{out}/board", compact_every=compact_every)
    writer = _count_writer(stream_views(stream_table(spark, data_dir, "user_actions", files_per_batch)), board)
    run_available(writer, f"{out}/checkpoint", "stream_item_window_counts")
    return board.current_counts()


def settled_boards(
    spark: SparkSession, out: str, key: list[StructField], settle: Callable[[DataFrame], DataFrame], emit: Callable[[DataFrame, int], None]
) -> SettledWindows:
    """Sliding hours over views with an item, known by ``key``."""
    schema = StructType([*key, USER_ACTIONS["item_id"], USER_ACTIONS["ts"]])
    counted = is_view("behavior") & F.col("item_id").isNotNull()
    return SettledWindows(spark, f"{out}/views", schema, counted, settle, emit, H.SIZE_MS, H.SLIDE_MS)


def stream_hot_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    n: int = H.TOP_N,
    close: bool | None = None,
) -> DataFrame:
    """The hot-items board over the typed behaviour stream, each window's ranking written once.

    With ``close``, the input has ended and the open windows are closed for good; by default that
    is so unless ``out_dir`` names a folder that a later run can resume.
    """
    out = out_dir or run_dir(spark, "stream_hot_items")
    ranking = _item_board(spark, f"{out}/board", n).ranking
    job = settled_boards(spark, out, SEQ, lambda views: H.board(distinct_seq(views), n), ranking.write)
    actions = stream_table(spark, data_dir, "user_actions", files_per_batch).select("seq", "item_id", "behavior", "ts")
    return run_settled(job, actions, ranking.appended, out, "stream_hot_items", input_ends(close, out_dir))


def _record_boards(spark: SparkSession, out: str, n: int) -> tuple[SettledWindows, BatchTable]:
    """The live board under ``out`` for parsed topic records, and the table of its rankings."""
    ranking = _item_board(spark, f"{out}/board", n).ranking
    return settled_boards(spark, out, RECORD_KEY, lambda views: H.board(distinct_records(views), n), ranking.write), ranking


def start_hot_items_board(records: DataFrame, out: str, n: int = H.TOP_N) -> list:
    """Start the live board on a stream of topic records (a table stream or
    :func:`clickpulse.streaming.source.stream_topic`); returns the board and quarantine queries.

    Each window's ranking is appended to the board table under ``out`` once the watermark passes
    its end; rejected records go to ``out/quarantine``.
    """
    job, _ = _record_boards(records.sparkSession, out, n)
    quarantine = (
        quarantine_writer(B.parse_suspects(records), f"{out}/quarantine")
        .option("checkpointLocation", f"{out}/checkpoint-quarantine").queryName("hot_items_quarantine").start()
    )
    board = (
        job.writer(B.accepted(B.parse_deliveries(records)))
        .option("checkpointLocation", f"{out}/checkpoint").queryName("hot_items_board").start()
    )
    return [board, quarantine]


def hot_items_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    n: int = H.TOP_N,
    close: bool | None = None,
) -> DataFrame:
    """Live board from the landed behaviour topic, run until caught up; windows still open when
    the input ends are closed with the batch board."""
    out = out_dir or run_dir(spark, "hot_items_stream")
    records = stream_table(spark, data_dir, "action_records", files_per_batch)
    run_available(quarantine_writer(B.parse_suspects(records), f"{out}/quarantine"), f"{out}/checkpoint-quarantine", "hot_items_stream_quarantine")
    job, ranking = _record_boards(spark, out, n)
    return run_settled(job, B.accepted(B.parse_deliveries(records)), ranking.appended, out, "hot_items_stream", input_ends(close, out_dir))


def hot_items_changelog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    n: int = H.TOP_N,
    compact_every: int | None = 10,
) -> DataFrame:
    """``(batch, is_add, window_end, row_num, item_id, cnt)``: how each batch changed the board."""
    out = out_dir or run_dir(spark, "hot_items_changelog")
    board = _item_board(spark, f"{out}/board", n, compact_every)
    writer = _count_writer(stream_views(stream_table(spark, data_dir, "user_actions", files_per_batch)), board, changelog=True)
    run_available(writer, f"{out}/checkpoint", "hot_items_changelog")
    return board.changelog()


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine table a live job wrote under ``out_dir``."""
    return reject_table(spark, f"{out_dir}/quarantine").appended()

