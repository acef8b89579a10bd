"""The hot-pages board, live from a topic whose record keys carry the arrival order.

A topic delivers records of different partitions in any order, and some twice. Whether a request counts in
a window depends on the rows that arrived before it, so a record delivered after larger keys can close
windows for requests already counted. Each micro-batch therefore

1. parses its new lines and stores them by key, each once;
2. takes the largest event time before its smallest key from a small table of maxima per block of keys;
3. works out the open windows of its requests, and again those of stored requests with larger keys;
4. adds what changed to the counts, up or down, and ranks the touched windows again.

Records in key order touch no stored row; a late one costs the rows that overtook it, and only the batches that hold
such rows are opened. As any window can still change, none is moved to final tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clickpulse.functions.predicates import is_page_request
from clickpulse.functions.timewin import epoch_ms, first_open_window, floor_div, pane_index
from clickpulse.operators.arrival import prior_max
from clickpulse.operators.sliding import sliding_counts
from clickpulse.plans import hot_pages as P
from clickpulse.sources import store
from clickpulse.sources.tables import ACCESS_LINES, KEYED_RECORDS, WEB_REQUESTS
from clickpulse.streaming.batches import BatchTable
from clickpulse.streaming.boards import Board
from clickpulse.streaming.ingest import access_ingest
from clickpulse.streaming.source import run_available

KEY_BLOCK = 100_000
COMPACT_MAXIMA_EVERY = 50
MAXIMA = StructType([StructField("block", LongType()), StructField("max_ms", LongType())])


def _first_open(prior: str) -> Column:
    return first_open_window(pane_index("_ms", P.SLIDE_MS), prior, P.SLIDE_MS, P.WINDOWS, P.GRACE_MS)


@dataclass
class LivePages:
    """The board and everything it is made from, stored under ``root``.

    ``lines`` holds typed requests and the quarantine, ``unkeyed`` the records whose key is no number, and
    ``late`` the requests that count in none of their windows.
    """

    spark: SparkSession
    root: str
    n: int = P.TOP_N
    compact_every: int | None = 100

    def __post_init__(self) -> None:
        self.lines = access_ingest(self.spark, f"{self.root}/lines")
        self.board = Board(self.spark, f"{self.root}/board", "url", StringType(), self.n, self.compact_every, shrinking=True)
        self.late = BatchTable(self.spark, f"{self.root}/late", WEB_REQUESTS)
        self.maxima = BatchTable(self.spark, f"{self.root}/maxima", MAXIMA)
        self.unkeyed = BatchTable(self.spark, f"{self.root}/unkeyed", KEYED_RECORDS)

    def process(self, records: DataFrame, batch_id: int) -> None:
        """Apply one batch of ``(topic, key, value)`` records."""
        keyed = records.withColumn("seq", F.col("key").try_cast("long")).withColumn("server", F.lit(None).cast("string"))
        self.unkeyed.write(keyed.where(F.col("seq").isNull()), batch_id)
        self.lines.process(keyed.where(F.col("seq").isNotNull()).select(*ACCESS_LINES.fieldNames()), batch_id)
        typed = self.lines.typed
        fresh = store.read_version(self.spark, typed.root, batch_id + 1, typed.schema).withColumn("_ms", epoch_ms("ts"))
        low = fresh.agg(F.min("seq")).first()[0]
        if low is None:
            return
        self.maxima.write(fresh.groupBy(floor_div("seq", KEY_BLOCK).alias("block")).agg(F.max("_ms").alias("max_ms")), batch_id)
        if (batch_id + 1) % COMPACT_MAXIMA_EVERY == 0:
            self.maxima.compact(["block"], batch_id, merge=lambda rows: rows.groupBy("block").agg(F.max("max_ms").alias("max_ms")))
        changed = self._changed_requests(fresh, self._stored(batch_id, low), self._latest_before(low, batch_id)).persist()
        try:
            self.late.write(changed.where(F.col("_now") > P.WINDOWS), batch_id)
            gained = sliding_counts(changed, "url", P.SIZE_MS, P.SLIDE_MS, first_window="_now")
            lost = sliding_counts(changed, "url", P.SIZE_MS, P.SLIDE_MS, first_window="_then").withColumn("cnt", -F.col("cnt"))
            change = gained.unionByName(lost).groupBy("window_end", "url").agg(F.sum("cnt").alias("cnt")).where("cnt != 0")
            self.board.update(change, batch_id, increments=True)
        finally:
            changed.unpersist()

    def _stored(self, batch_id: int, low: int, before: int | None = None) -> DataFrame:
        """Requests of earlier batches with keys from ``low`` on (and below ``before``), with their time in ``_ms``."""
        versions = self.lines.ranges.versions(batch_id, low, None if before is None else before - 1)
        rows = self.lines.typed.of_versions(versions).where(F.col("seq") >= low)
        return (rows if before is None else rows.where(F.col("seq") < before)).withColumn("_ms", epoch_ms("ts"))

    def _latest_before(self, low: int, batch_id: int) -> int | None:
        """The largest event time among stored rows with a key below ``low``."""
        block = low // KEY_BLOCK
        whole = self.maxima.appended(batch_id).where(F.col("block") < block).agg(F.max("max_ms")).first()[0]
        part = self._stored(batch_id, block * KEY_BLOCK, low).agg(F.max("_ms")).first()[0]
        return max((ms for ms in (whole, part) if ms is not None), default=None)

    def _changed_requests(self, fresh: DataFrame, stored: DataFrame, before: int | None) -> DataFrame:
        """New page requests, and ``stored`` ones that lose windows, with their first open window now (``_now``)
        and before this batch (``_then``; beyond the last window for new ones)."""
        stored = stored.withColumn("_stored_ms", F.col("_ms"))
        rows = stored.unionByName(fresh.withColumn("_stored_ms", F.lit(None).cast("long")))
        ordered = prior_max(prior_max(rows, "_ms", "_prior"), "_stored_ms", "_was", raw=rows)
        if before is not None:
            ordered = ordered.withColumn("_prior", F.greatest("_prior", F.lit(before))).withColumn("_was", F.greatest("_was", F.lit(before)))
        then = F.when(F.col("_stored_ms").isNull(), F.lit(P.WINDOWS + 1)).otherwise(_first_open("_was"))
        requests = ordered.where(is_page_request()).withColumn("_now", _first_open("_prior")).withColumn("_then", then)
        return requests.where(F.col("_stored_ms").isNull() | (F.col("_now") != F.col("_then")))


def _board_writer(records: DataFrame, state: LivePages) -> DataStreamWriter:
    return records.writeStream.foreachBatch(state.process)


def start_hot_pages_board(records: DataFrame, out: str, n: int = P.TOP_N) -> StreamingQuery:
    """Start the board on a stream of keyed records; it runs until stopped and resumes from ``out``."""
    state = LivePages(records.sparkSession, f"{out}/state", n)
    return _board_writer(records, state).option("checkpointLocation", f"{out}/checkpoint").queryName("hot_pages_board").start()


def run_hot_pages_board(records: DataFrame, out: str, n: int = P.TOP_N) -> LivePages:
    """Run the board until it has caught up with the stream; returns its stored state."""
    state = LivePages(records.sparkSession, f"{out}/state", n)
    run_available(_board_writer(records, state), f"{out}/checkpoint", "hot_pages_board")
    return state
