"""Hot pages over a stream of requests, with one second of disorder and one minute of lateness.

A request counts in a window ending ``E`` only if the largest event time ``M`` among rows that
arrived before it (smaller ``seq``) is absent or ``M < E + 61 s``. Spark's watermark moves only
between micro-batches, so the rule is applied per row inside ``foreachBatch``: ``M`` is the
largest of the carried maximum of earlier batches and the in-batch prefix maximum by ``seq``
(a distributed block scan, :func:`clickpulse.operators.arrival.prior_max`).

Each batch writes, as one version of each table: the changed counts per (window, url) and the
re-ranked boards of the windows it touched (:class:`Board`), the requests counted in none of their
windows (late rows), and last the progress row ``(seq, max_ms)`` - the last ``seq`` and the
largest event time so far. A restart resumes from the checkpoint and the stored progress; a rerun
of a batch reads the state of the batches before it and overwrites its own writes.

The stream is read in ``seq`` order, so a redelivered copy of a row has a ``seq`` at or below the
stored last ``seq`` (or is in the same batch) and is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clickpulse.functions.predicates import is_page_request
from clickpulse.functions.timewin import epoch_ms, first_open_window, pane_index
from clickpulse.operators.arrival import prior_max
from clickpulse.operators.dedupe import distinct_copies
from clickpulse.operators.sliding import sliding_counts
from clickpulse.plans import access as A
from clickpulse.plans import hot_pages as P
from clickpulse.sources import store
from clickpulse.sources.tables import ACCESS_LINES, WEB_REQUESTS, run_dir
from clickpulse.streaming.batches import BatchTable
from clickpulse.streaming.boards import Board
from clickpulse.streaming.source import run_available, stream_table

PROGRESS = StructType([StructField("seq", LongType()), StructField("max_ms", LongType())])
QUARANTINE = StructType([
    StructField("seq", LongType()),
    StructField("server", StringType()),
    StructField("value", StringType()),
    StructField("reason", StringType()),
])


@dataclass
class HotPagesState:
    """The stored board, counts, late rows and progress of a hot-pages stream under ``root``."""

    spark: SparkSession
    root: str
    n: int = P.TOP_N
    compact_every: int | None = 10
    changelog: bool = False
    keep_revisions: bool = False

    def __post_init__(self) -> None:
        self.board = Board(self.spark, f"{self.root}/board", "url", StringType(), self.n, self.compact_every, keep_revisions=self.keep_revisions)
        self.late = BatchTable(self.spark, f"{self.root}/late", WEB_REQUESTS)
        self.progress = BatchTable(self.spark, f"{self.root}/progress", PROGRESS)
        self.quarantine = BatchTable(self.spark, f"{self.root}/quarantine", QUARANTINE)

    def carried(self, batch_id: int) -> tuple[int | None, int | None]:
        """``(last seq, largest event ms)`` after the batches before ``batch_id``."""
        v = self.progress.newest(batch_id)
        if v is None:
            return None, None
        row = store.read_version(self.spark, self.progress.root, v, PROGRESS).first()
        return (None, None) if row is None else (row["seq"], row["max_ms"])

    def process(self, requests: DataFrame, batch_id: int) -> None:
        """Apply one batch of typed requests (any method or URL)."""
        last_seq, max_ms = self.carried(batch_id)
        rows = requests.select(*WEB_REQUESTS.fieldNames())
        if last_seq is not None:
            rows = rows.where(F.col("seq") > F.lit(last_seq))
        rows = distinct_copies(rows).withColumn("_ms", epoch_ms("ts")).persist()
        try:
            ordered = prior_max(rows, "_ms", "_prior")
            if max_ms is not None:
                ordered = ordered.withColumn("_prior", F.greatest(F.col("_prior"), F.lit(max_ms)))
            first = first_open_window(pane_index("_ms", P.SLIDE_MS), "_prior", P.SLIDE_MS, P.WINDOWS, P.GRACE_MS)
            opened = ordered.where(is_page_request()).withColumn("_first", first)
            seen = rows.agg(F.max("seq").alias("seq"), F.max("_ms").alias("max_ms")).first()
            new_seq = max((v for v in (seen["seq"], last_seq) if v is not None), default=None)
            new_max = max((v for v in (seen["max_ms"], max_ms) if v is not None), default=None)
            self.late.write(opened.where(F.col("_first") > P.WINDOWS), batch_id)
            increments = sliding_counts(opened, "url", P.SIZE_MS, P.SLIDE_MS, first_window="_first")
            # A window ending at E no longer counts anything once an event at E + grace has arrived.
            closed = None if new_max is None else int(new_max) - P.GRACE_MS
            self.board.update(increments, batch_id, increments=True, changelog=self.changelog, closed_through=closed)
            progress = self.spark.createDataFrame([(new_seq, new_max)], PROGRESS)
            self.progress.write(progress, batch_id)
            self.progress.keep_newest()
        finally:
            rows.unpersist()

    def process_lines(self, lines: DataFrame, batch_id: int) -> None:
        """Apply one batch of raw access-log lines: quarantine rejects, process accepted rows."""
        last_seq, _ = self.carried(batch_id)
        if last_seq is not None:
            lines = lines.where(F.col("seq") > F.lit(last_seq))
        parsed = A.parse_lines(lines).persist()
        try:
            self.quarantine.write(A.rejected(parsed), batch_id)
            self.process(A.accepted(parsed), batch_id)
        finally:
            parsed.unpersist()


def run_hot_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    compact_every: int | None = 10,
    changelog: bool = False,
    keep_revisions: bool = False,
) -> HotPagesState:
    """Run the hot-pages stream over the typed access log until it has caught up."""
    out = out_dir or run_dir(spark, "stream_hot_pages")
    state = HotPagesState(spark, f"{out}/state", compact_every=compact_every, changelog=changelog, keep_revisions=keep_revisions)
    writer = stream_table(spark, data_dir, "web_requests", files_per_batch).writeStream.foreachBatch(state.process)
    run_available(writer, f"{out}/checkpoint", "stream_hot_pages")
    return state


def stream_url_window_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per-page sliding ten-minute counts under the lateness rules, upserted per batch."""
    return run_hot_pages(spark, data_dir, out_dir, files_per_batch).board.current_counts()


def stream_hot_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The stored hot-pages board, revised as late requests change counts."""
    return run_hot_pages(spark, data_dir, out_dir, files_per_batch).board.current_board()


def stream_late_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Requests too late for all of their windows, appended as they arrive."""
    return run_hot_pages(spark, data_dir, out_dir, files_per_batch).late.appended()


def hot_pages_revisions(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """``(revision, window_end, row_num, url, cnt)``: every ranking the board wrote, by batch."""
    return run_hot_pages(spark, data_dir, out_dir, files_per_batch, keep_revisions=True).board.revisions()


def hot_pages_changelog(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """``(batch, is_add, window_end, row_num, url, cnt)``: the rank rows each batch retracted
    and added as requests, late ones included, changed the counts."""
    return run_hot_pages(spark, data_dir, out_dir, files_per_batch, changelog=True).board.changelog()


def hot_pages_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The live job from raw access-log lines: parse, quarantine, count, rank, set late rows aside."""
    out = out_dir or run_dir(spark, "hot_pages_stream")
    state = HotPagesState(spark, f"{out}/state")
    lines = stream_table(spark, data_dir, "access_lines", files_per_batch).select(*ACCESS_LINES.fieldNames())
    run_available(lines.writeStream.foreachBatch(state.process_lines), f"{out}/checkpoint", "hot_pages_stream")
    return state.board.current_board()
