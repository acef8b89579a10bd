"""Removing redelivered rows.

Landed tables repeat rows when a delivery is replayed; the copies share the key and are
identical, so keeping any one row per key is exact. ``dropDuplicates`` plans a hash aggregate
with partial (map-side) aggregation, so a key repeated many times in one task costs one row in
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# A task that removes copies holds about 100 bytes for each of its rows.
TASK_ROWS = 500_000


def distinct_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct ``keys``; for tables whose rows sharing the key are copies."""
    return df.dropDuplicates(keys)


def distinct_records(records: DataFrame) -> DataFrame:
    """Topic records once per (topic_partition, topic_offset)."""
    return distinct_by(records, ["topic_partition", "topic_offset"])


def distinct_seq(df: DataFrame) -> DataFrame:
    """Rows once per arrival sequence number ``seq``."""
    return distinct_by(df, ["seq"])


def distinct_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row, for tables whose rows sharing a key are identical copies.

    Equal to :func:`distinct_by` on the key, but planned as a hash aggregate keyed on every
    column, with no aggregate buffer; ``dropDuplicates`` keeps string columns with ``first``,
    which falls back to a sort-based aggregate. Select the columns a query needs first.
    """
    return df.distinct()


def dealt_by(df: DataFrame, key: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` dealt by ``key`` over so many tasks that each takes about ``task_rows`` rows at most.

    Copies meet in one task, so removing them afterwards needs no further shuffle, and no more memory for a larger table.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, df.count() // task_rows), key)
