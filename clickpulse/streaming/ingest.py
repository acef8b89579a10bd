"""Continuous ingestion of raw lines into typed tables, exact across restarts and redelivery.

Each micro-batch parses its lines and writes accepted rows to the typed table and rejects, with
their reason, to the quarantine table, as one version of each (:class:`BatchTable`): a batch run
again after a failure overwrites its own version. A line delivered again in a later batch is
dropped by an anti-join with the keys already written. A small table holds the key range of every
batch (:class:`KeyRanges`), so the join opens only the files of batches whose range overlaps: its cost
follows the batch, not the table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from clickpulse.operators.dedupe import distinct_records
from clickpulse.plans import access as A
from clickpulse.plans import behavior as B
from clickpulse.sources.tables import SCHEMAS, run_dir
from clickpulse.streaming.batches import BatchTable
from clickpulse.streaming.source import run_available, stream_table

RANGES = StructType([StructField("batch", LongType()), StructField("first", LongType()), StructField("last", LongType())])
COMPACT_RANGES_EVERY = 50


@dataclass
class KeyRanges:
    """The smallest and largest key that every batch brought, so that a lookup opens only the batches it concerns."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        self.table = BatchTable(self.spark, self.root, RANGES)

    def record(self, batch_id: int, lo: int | None, hi: int | None) -> None:
        values = zip(RANGES.fieldNames(), (batch_id, lo, hi))
        self.table.write(self.spark.range(1).select(*(F.lit(value).cast("long").alias(name) for name, value in values)), batch_id)
        if (batch_id + 1) % COMPACT_RANGES_EVERY == 0:
            self.table.compact(["batch"], batch_id)

    def versions(self, batch_id: int, lo: int | None = None, hi: int | None = None) -> list[int]:
        """Versions written before ``batch_id`` that may hold keys from ``lo`` to ``hi`` (None: no limit)."""
        ranges = self.table.appended(batch_id).where(F.col("first").isNotNull())
        if lo is not None:
            ranges = ranges.where(F.col("last") >= lo)
        if hi is not None:
            ranges = ranges.where(F.col("first") <= hi)
        return sorted(r["batch"] + 1 for r in ranges.select("batch").distinct().collect())


@dataclass
class Ingest:
    """Typed and quarantine tables under ``root`` for lines keyed by ``keys``."""

    spark: SparkSession
    root: str
    source: str
    keys: list[str]
    range_col: str
    parse: Callable[[DataFrame], DataFrame]
    accepted: Callable[[DataFrame], DataFrame]
    rejected: Callable[[DataFrame], DataFrame]

    def __post_init__(self) -> None:
        empty = self.parse(self.spark.createDataFrame([], SCHEMAS[self.source]))
        self.typed = BatchTable(self.spark, f"{self.root}/typed", _schema(self.accepted(empty)))
        self.quarantine = BatchTable(self.spark, f"{self.root}/quarantine", _schema(self.rejected(empty)))
        self.ranges = KeyRanges(self.spark, f"{self.root}/ranges")

    def written_keys(self, batch_id: int, lo: int, hi: int) -> DataFrame:
        versions = self.ranges.versions(batch_id, lo, hi)

        def keys_of(t: BatchTable) -> DataFrame:
            return t.of_versions(versions).where(F.col(self.range_col).between(lo, hi)).select(*self.keys)

        return keys_of(self.typed).unionByName(keys_of(self.quarantine))

    def process(self, lines: DataFrame, batch_id: int) -> None:
        batch = lines.persist()
        try:
            lo, hi = batch.agg(F.min(self.range_col), F.max(self.range_col)).first()
            if lo is None:
                fresh = batch
            else:
                fresh = batch.join(self.written_keys(batch_id, lo, hi), self.keys, "left_anti")
            parsed = self.parse(fresh).persist()  # parse removes copies within the batch
            try:
                self.quarantine.write(self.rejected(parsed), batch_id)
                self.typed.write(self.accepted(parsed), batch_id)
                self.ranges.record(batch_id, lo, hi)
            finally:
                parsed.unpersist()
        finally:
            batch.unpersist()

    def run(self, data_dir: str, files_per_batch: int | None, name: str) -> DataFrame:
        lines = stream_table(self.spark, data_dir, self.source, files_per_batch)
        run_available(lines.writeStream.foreachBatch(self.process), f"{self.root}/checkpoint", name)
        return self.typed.appended()


def _schema(df: DataFrame) -> StructType:
    return df.schema


def behavior_ingest(spark: SparkSession, root: str) -> Ingest:
    return Ingest(
        spark, root, "action_records", ["topic_partition", "topic_offset"], "topic_offset",
        B.parse_records, B.accepted, B.rejected,
    )


def access_ingest(spark: SparkSession, root: str) -> Ingest:
    return Ingest(spark, root, "access_lines", ["seq"], "seq", A.parse_lines, A.accepted, A.rejected)


def reject_table(spark: SparkSession, root: str) -> BatchTable:
    """The table at ``root`` to which :func:`quarantine_writer` writes."""
    empty = B.rejected(B.parse_deliveries(spark.createDataFrame([], SCHEMAS["action_records"])))
    return BatchTable(spark, root, empty.schema)


def quarantine_writer(parsed: DataFrame, root: str) -> DataStreamWriter:
    """Writes the rejects of a parsed record stream to the table at ``root``, each record once.

    A batch is compared only with earlier ones that hold rejects of its range of offsets.
    """
    table = reject_table(parsed.sparkSession, root)
    ranges = KeyRanges(parsed.sparkSession, f"{root}/_ranges")

    def write(rejects: DataFrame, batch_id: int) -> None:
        keys = ["topic_partition", "topic_offset"]
        batch = distinct_records(rejects).persist()
        try:
            lo, hi = batch.agg(F.min("topic_offset"), F.max("topic_offset")).first()
            earlier = table.of_versions([] if lo is None else ranges.versions(batch_id, lo, hi))
            table.write(batch.join(earlier.select(*keys), keys, "left_anti"), batch_id)
            ranges.record(batch_id, lo, hi)
        finally:
            batch.unpersist()

    return B.rejected(parsed).writeStream.foreachBatch(write)


def stream_ingest_behavior(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The typed behaviour table written from the topic stream; rejects are quarantined."""
    out = out_dir or run_dir(spark, "stream_ingest_behavior")
    return behavior_ingest(spark, out).run(data_dir, files_per_batch, "stream_ingest_behavior")


def stream_ingest_access(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The typed request table written from the shipped access-log lines; rejects are quarantined."""
    out = out_dir or run_dir(spark, "stream_ingest_access")
    return access_ingest(spark, out).run(data_dir, files_per_batch, "stream_ingest_access")
