"""Tables that a stream writes one micro-batch at a time.

Batch ``N`` of a ``foreachBatch`` job writes its rows as version ``N + 1`` of each of its tables
(see :mod:`clickpulse.sources.store`) and reads earlier state only from versions at or below
``N``. Spark runs a failed batch again with the same id, so the rerun reads the same state and
overwrites what the failed attempt wrote: every table changes exactly once per batch. Readers
see only versions whose write finished.

A table of upserts keeps, per key, the row of the newest version (merge on read); a table of
appends is the union of its versions.

Compaction replaces the versions of a table of upserts by a base. The last ``KEPT_BASES`` bases and all that was
written since the oldest of them stay: a batch run again reads at most one base back, and a reader that opened the
table before a compaction has until the next but one to finish. Older versions are removed if this run wrote them.
What an earlier run left behind is never removed here; :meth:`BatchTable.replaced` lists it for whoever owns the
storage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickpulse.sources import store

VERSION = "_version"
KEPT_BASES = 3


@dataclass
class BatchTable:
    """A table at ``root`` written per batch; ``schema`` gives its columns when it is empty.

    With ``keep_history``, replaced versions stay readable through :meth:`history`.
    """

    spark: SparkSession
    root: str
    schema: StructType
    keep_history: bool = False
    compression: str = "snappy"
    # Folders of versions that this run wrote, with the version of each.
    _own: dict[str, set[int]] = field(default_factory=dict, init=False, repr=False)

    def _write(self, df: DataFrame, root: str, batch_id: int) -> None:
        store.write_version(df.select(*self.schema.fieldNames()), root, batch_id + 1, self.compression)
        self._own.setdefault(root, set()).add(batch_id + 1)

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._write(df, self.root, batch_id)

    def write_base(self, df: DataFrame, batch_id: int) -> None:
        """Make ``df`` the whole table after batch ``batch_id``, and let go of what it replaces."""
        self._write(df, self.base_root, batch_id)
        if not self.keep_history:
            for root, versions in self._unneeded().items():
                own = self._own.get(root, set())
                store.remove_versions(self.spark, root, sorted(own & set(versions)))
                own.difference_update(versions)

    def keep_newest(self, n: int = KEPT_BASES) -> None:
        """For a table whose every version holds all of it: remove what this run wrote, but the newest ``n``."""
        own = self._own.get(self.root, set())
        replaced = sorted(own)[:-n]
        store.remove_versions(self.spark, self.root, replaced)
        own.difference_update(replaced)

    def remove(self, versions: list[int]) -> None:
        """Remove those of ``versions`` that this run wrote; callers know that nothing reads them any more."""
        own = self._own.get(self.root, set())
        store.remove_versions(self.spark, self.root, sorted(own & set(versions)))
        own.difference_update(versions)

    def _unneeded(self) -> dict[str, list[int]]:
        bases = store.complete_versions(self.spark, self.base_root)
        if len(bases) < KEPT_BASES:
            return {}
        oldest = bases[-KEPT_BASES]
        return {
            self.base_root: [b for b in bases if b < oldest],
            self.root: [v for v in store.complete_versions(self.spark, self.root) if v <= oldest],
        }

    def replaced(self) -> list[str]:
        """Folders of versions that no reader and no rerun of a batch needs any more."""
        return [store.version_path(root, v) for root, versions in self._unneeded().items() for v in versions]

    def versions(self, before_batch: int | None = None, since: int = 0) -> list[int]:
        vs = store.complete_versions(self.spark, self.root, since)
        return vs if before_batch is None else [v for v in vs if v <= before_batch]

    def newest(self, before_batch: int | None = None) -> int | None:
        """The newest finished version (of the batches before ``before_batch``), or None."""
        return store.latest_version(self.spark, self.root, before_batch)

    @property
    def base_root(self) -> str:
        return f"{self.root}/_base"

    def base_version(self, before_batch: int | None = None) -> int | None:
        """The newest compacted base at or below the batch limit, or None."""
        return store.latest_version(self.spark, self.base_root, before_batch)

    def last_change(self) -> int | None:
        """The newest finished version, written by a batch or as a base, or None."""
        return max((v for v in (self.newest(), self.base_version()) if v is not None), default=None)

    def _paths(self, before_batch: int | None, from_base: bool, base_before: int | None = None) -> list[str]:
        base = self.base_version(before_batch if base_before is None else base_before) if from_base else None
        bases = [] if base is None else [store.version_path(self.base_root, base)]
        later = self.versions(before_batch, since=0 if base is None else base + 1)
        return bases + [store.version_path(self.root, v) for v in later]

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            # createDataFrame would start Python workers to make no rows, and keep them.
            empty = self.spark.range(0).select(F.lit(None).cast(self.schema).alias("row")).select("row.*")
            return empty.withColumn(VERSION, F.lit(0))
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .withColumn(VERSION, F.regexp_extract(F.col("_metadata.file_path"), r"/v=(\d+)/", 1).cast("int"))
        )

    def rows(self, before_batch: int | None = None) -> DataFrame:
        """Rows of finished versions (those of batches before ``before_batch``) from the newest
        compacted base on, with the version number in ``_version``."""
        return self._read(self._paths(before_batch, from_base=True))

    def of_versions(self, versions: list[int]) -> DataFrame:
        """The rows that the given versions wrote."""
        return self._read([store.version_path(self.root, v) for v in versions]).drop(VERSION)

    def history(self) -> DataFrame:
        """Every row every batch wrote, compaction ignored, with ``_version``."""
        return self._read(self._paths(None, from_base=False))

    def appended(self, before_batch: int | None = None) -> DataFrame:
        return self.rows(before_batch).drop(VERSION)

    def latest(self, keys: list[str], before_batch: int | None = None) -> DataFrame:
        """The newest row per ``keys``: the table of upserts as of the batch.

        A batch (and a base) holds each key at most once, so one version is already current.
        """
        paths = self._paths(before_batch, from_base=True)
        if len(paths) == 1:
            return self._read(paths).drop(VERSION)
        return newest_per_key(self._read(paths), keys)

    def compact(
        self,
        keys: list[str],
        batch_id: int,
        closed=None,
        final: BatchTable | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """After batch ``batch_id`` wrote, make the newest row per key (or what ``merge`` makes of all rows) its base.

        With ``closed`` (a condition on rows that can no longer change) and ``final``, closed rows
        move to ``final`` once and the base keeps only open rows, so later batches read and
        rewrite only what can still change. A rerun of the batch writes the same base.
        """
        # The base this batch writes is not an input: a rerun must merge what the first attempt did.
        rows = self._read(self._paths(batch_id + 1, True, base_before=batch_id))
        merged = newest_per_key(rows, keys) if merge is None else merge(rows)
        if closed is not None and final is not None:
            final.write(merged.where(closed), batch_id)
            merged = merged.where(~closed)
        self.write_base(merged, batch_id)


def newest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``, the one with the largest ``_version``.

    ``max_by`` is a hash aggregate with map-side partial aggregation, so a key rewritten by
    every batch costs one row per task in the shuffle.
    """
    values = [c for c in df.columns if c not in keys and c != VERSION]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.col(VERSION)).alias("_row"))
        .select(*keys, *[F.col("_row." + c).alias(c) for c in values])
    )
