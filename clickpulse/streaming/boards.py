"""A leaderboard kept current by a stream: counts per (window, key) and the top N per window.

Each micro-batch brings changed counts for some windows, either the new totals (from an
update-mode aggregation) or increments (counted by the batch itself). The batch reads the stored
counts of the windows it touches, writes the changed counts, ranks the touched windows again and
writes their new rankings; optionally it writes the rank rows that changed as retractions and
additions. All writes go through :class:`BatchTable`, so a rerun of a batch changes nothing.

The newest row per (window, rank) is the current board. Counts usually only grow, so that a window never
loses a rank; a board whose counts may fall says so (``shrinking``) and marks lost ranks by a zero count.

Every ``compact_every`` batches the newest rows become a base that later batches read instead of
the versions before it; rows of windows that can no longer change move once to final tables, so
the state a batch reads and rewrites is bounded by the open windows, not by the history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, LongType, StructField, StructType

from clickpulse.operators.ranking import top_n
from clickpulse.sources import store
from clickpulse.streaming.batches import VERSION, BatchTable


@dataclass
class Board:
    spark: SparkSession
    root: str
    key: str
    key_type: DataType
    n: int
    compact_every: int | None = None
    # With no ``closed_through`` given, windows ending ``closed_lag`` ms before the largest window
    # a batch changed are taken as closed (for counts from a watermarked aggregation).
    closed_lag: int | None = None
    # Whether counts may fall. Ranks that a window loses are then written with a count of zero.
    shrinking: bool = False
    # Whether every ranking ever written stays readable, for :meth:`revisions`.
    keep_revisions: bool = False

    def __post_init__(self) -> None:
        k = StructField(self.key, self.key_type)
        counts = StructType([StructField("window_end", LongType()), k, StructField("cnt", LongType())])
        ranked = StructType([
            StructField("window_end", LongType()), StructField("row_num", LongType()), k, StructField("cnt", LongType())
        ])
        changes = StructType(ranked.fields + [StructField("is_add", BooleanType())])
        self.counts = BatchTable(self.spark, f"{self.root}/counts", counts)
        self.ranking = BatchTable(self.spark, f"{self.root}/board", ranked, self.keep_revisions)
        self.changes = BatchTable(self.spark, f"{self.root}/changes", changes)
        self.final_counts = BatchTable(self.spark, f"{self.root}/final_counts", counts)
        self.final_ranking = BatchTable(self.spark, f"{self.root}/final_board", ranked)

    def _touched(self, table: BatchTable, keys: list[str], windows: DataFrame, lo: int, hi: int, batch_id: int) -> DataFrame:
        # The range filter prunes row groups of older versions by their window_end statistics.
        rows = table.rows(batch_id).where(F.col("window_end").between(lo, hi)).join(windows, "window_end", "left_semi")
        return rows.groupBy(*keys).agg(
            F.max_by(F.struct(*[c for c in table.schema.fieldNames() if c not in keys]), F.col(VERSION)).alias("_r")
        ).select(*keys, "_r.*")

    def update(
        self,
        changed: DataFrame,
        batch_id: int,
        increments: bool,
        changelog: bool = False,
        closed_through: int | None = None,
    ) -> None:
        """Apply ``(window_end, key, cnt)`` of batch ``batch_id``, one row per key: new totals,
        or increments to add to the stored totals.

        ``closed_through``: windows ending at or before it can no longer change; compaction moves
        them to the final tables.
        """
        changed = changed.select("window_end", self.key, "cnt").persist()
        try:
            bounds = changed.agg(F.min("window_end"), F.max("window_end")).first()
            if bounds[0] is None:
                return
            lo, hi = int(bounds[0]), int(bounds[1])
            if closed_through is None and self.closed_lag is not None:
                closed_through = hi - self.closed_lag
            keys = ["window_end", self.key]
            windows = changed.select("window_end").distinct()
            has_stored = self.counts.newest(batch_id) is not None
            stored = self._touched(self.counts, keys, windows, lo, hi, batch_id)
            if increments and has_stored:
                fresh = (
                    changed.withColumnRenamed("cnt", "_inc")
                    .join(stored, keys, "left")
                    .select(*keys, (F.coalesce(F.col("cnt"), F.lit(0)) + F.col("_inc")).cast("long").alias("cnt"))
                )
            else:
                fresh = changed
            self.counts.write(fresh, batch_id)
            written = store.read_version(self.spark, self.counts.root, batch_id + 1, self.counts.schema)
            current = stored.join(written, keys, "left_anti").unionByName(written) if has_stored else written
            board = top_n(current.where(F.col("cnt") > 0), self.key, self.n)
            if self.shrinking:
                ranks = windows.withColumn("row_num", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(self.n).cast("long"))))
                board = ranks.join(board, ["window_end", "row_num"], "left").fillna(0, ["cnt"])
            if changelog:
                old = self._touched(self.ranking, ["window_end", "row_num"], windows, lo, hi, batch_id)
                self.changes.write(rank_changes(old, board, self.key), batch_id)
            self.ranking.write(board, batch_id)
        finally:
            changed.unpersist()
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id, closed_through)

    def compact(self, batch_id: int, closed_through: int | None = None) -> None:
        closed = None if closed_through is None else F.col("window_end") <= F.lit(closed_through)
        self.counts.compact(["window_end", self.key], batch_id, closed, self.final_counts)
        self.ranking.compact(["window_end", "row_num"], batch_id, closed, self.final_ranking)

    def current_counts(self) -> DataFrame:
        active = self.counts.latest(["window_end", self.key]).where(F.col("cnt") > 0)
        if self.final_counts.newest() is None:
            return active
        return self.final_counts.appended().unionByName(active)

    def current_board(self) -> DataFrame:
        active = self.ranking.latest(["window_end", "row_num"]).select("window_end", "row_num", self.key, "cnt").where(F.col("cnt") > 0)
        if self.final_ranking.newest() is None:
            return active
        return self.final_ranking.appended().unionByName(active)

    def revisions(self) -> DataFrame:
        """Every ranking written, with the batch that wrote it as ``revision``; needs ``keep_revisions``."""
        return self.ranking.history().select(
            (F.col(VERSION) - 1).cast("long").alias("revision"), "window_end", "row_num", self.key, "cnt"
        )

    def changelog(self) -> DataFrame:
        """Retractions (``is_add`` false) and additions per batch, retractions first."""
        return self.changes.rows().select(
            (F.col(VERSION) - 1).cast("long").alias("batch"), "is_add", "window_end", "row_num", self.key, "cnt"
        )


def rank_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rank rows that differ between two rankings of the same windows: the old row retracted,
    the new row added."""
    o, n = old.alias("o"), new.alias("n")
    both = o.join(n, ["window_end", "row_num"], "full")
    same = F.coalesce((F.col(f"o.{key}") == F.col(f"n.{key}")) & (F.col("o.cnt") == F.col("n.cnt")), F.lit(False))
    retract = both.where(F.col(f"o.{key}").isNotNull() & ~same).select(
        "window_end", "row_num", F.col(f"o.{key}").alias(key), F.col("o.cnt").alias("cnt"), F.lit(False).alias("is_add")
    )
    add = both.where(F.col(f"n.{key}").isNotNull() & ~same).select(
        "window_end", "row_num", F.col(f"n.{key}").alias(key), F.col("n.cnt").alias("cnt"), F.lit(True).alias("is_add")
    )
    return retract.unionByName(add)
