"""Results of event-time windows, each made once, when no row that still counts can change it any more.

A micro-batch stores the rows that count as one version of a table, as they come. Once the largest event time is
further than the allowed lateness beyond the end of a window, the window is settled: the query that a batch job
would use computes it from the stored rows that fall in it. Copies of a row are removed there, and share its event
time, so it does not matter in which batches they came.

The rows lie in Parquet, not in the memory of a state store, so a large backlog takes disk, and memory only as any
batch query does. Of the batches stored, a window reads those that hold rows of its time. Batches that no open window
needs are removed, as :mod:`clickpulse.streaming.batches` describes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from clickpulse.streaming.batches import BatchTable

# Views up to 25 hours older than the largest event time seen so far still count. A row exactly at
# the watermark is already late, so the delay is a second longer.
LATENESS_MS = 25 * 3_600_000 + 1000

# Per stored batch its version, the smallest and largest time of its rows, and the largest time of any row so far.
OPEN = StructType([StructField(name, LongType()) for name in ("version", "first", "last", "latest")])


@dataclass
class SettledWindows:
    """Windows of ``size_ms`` that start every ``slide_ms``, over the rows of a stream that are ``counted``.

    ``schema`` names what is stored of a row, its event time ``ts`` included. ``settle`` makes rows with a
    ``window_end`` from a table of such rows, copies among them, and ``emit`` takes those of a batch with its id.
    """

    spark: SparkSession
    root: str
    schema: StructType
    counted: Column
    settle: Callable[[DataFrame], DataFrame]
    emit: Callable[[DataFrame, int], None]
    size_ms: int
    slide_ms: int
    lateness_ms: int = LATENESS_MS

    def __post_init__(self) -> None:
        self.stored = BatchTable(self.spark, f"{self.root}/rows", self.schema)
        self.open = BatchTable(self.spark, f"{self.root}/open", OPEN)

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        return rows.writeStream.foreachBatch(self.process)

    def rows(self) -> DataFrame:
        """The stored rows, which include all of the windows that are still open."""
        return self.stored.appended()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        version = self.open.newest(batch_id)
        earlier = self.open.of_versions([] if version is None else [version])
        batches = earlier.collect()
        before = max((b["latest"] for b in batches if b["latest"] is not None), default=None)

        # Every row moves the time on, also those that do not count.
        ms, every, kept = F.unix_millis("ts"), Observation(), Observation()
        rows = batch.observe(every, F.max(ms).alias("latest")).where(self.counted).select(*self.schema.fieldNames())
        self.stored.write(rows.observe(kept, F.min(ms).alias("first"), F.max(ms).alias("last")), batch_id)
        latest = max((t for t in (before, every.get["latest"]) if t is not None), default=None)
        this = {"version": batch_id + 1, **kept.get, "latest": latest}
        if latest is not None:
            self._settle([b.asDict() for b in batches] + [this], before, latest, batch_id)

        # What this batch settled stays one batch longer, in case the batch runs again.
        needed = F.lit(True) if before is None else F.col("last") >= before - self.lateness_ms - self.size_ms
        new = self.spark.range(1).select(*[F.lit(this[c]).cast("long").alias(c) for c in OPEN.fieldNames()])
        self.open.write(earlier.where(needed).unionByName(new).coalesce(1), batch_id)
        self.open.keep_newest()
        if before is not None:
            self.stored.remove([b["version"] for b in batches if b["last"] is None or b["last"] < before - self.lateness_ms - self.size_ms])

    def _settle(self, batches: list[dict], before: int | None, latest: int, batch_id: int) -> None:
        """Emit the windows whose end the largest time less the lateness has passed with this batch."""
        through = latest - self.lateness_ms
        start = None if before is None else before - self.lateness_ms
        if start is not None and through // self.slide_ms == start // self.slide_ms:
            return
        since = None if start is None else start - self.size_ms
        hold = [b["version"] for b in batches if b["last"] is not None and b["first"] < through and (since is None or b["last"] >= since)]
        if not hold:
            return
        inside, final = F.col("ts") < F.timestamp_millis(F.lit(through)), F.col("window_end") <= through
        if start is not None:
            inside &= F.col("ts") >= F.timestamp_millis(F.lit(since))
            final &= F.col("window_end") > start
        self.emit(self.settle(self.stored.of_versions(hold).where(inside)).where(final), batch_id)
