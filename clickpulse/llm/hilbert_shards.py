"""Shards of documents cut from a Hilbert-curve order over several metadata columns.

Each metadata column is quantised to bins of about equal row counts that keep its order. The bins of
a row are a cell of a grid, and the Hilbert curve visits neighbouring cells one after another. Runs
of the curve order are the shards, so each shard covers a compact region in every dimension at once,
and a filter on any of the columns can skip the shards whose value range misses it. The runs have
equal row counts, whatever share of the rows one source or language has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.prefix_sums import running_total

BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each grid cell, given as rows of ``dimensions`` coordinates."""
    axes = [c.astype(np.int64) for c in cells.T]
    # From the coarsest level down, turn each half-size cube so that the curve enters where the last one left.
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = axis >> level & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    index = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | ((axis ^ flips) >> level & 1)
    return index


def _binned(rows: DataFrame, col: str, bits: int, total: int) -> DataFrame:
    """``rows`` with ``col`` replaced by its bin: the share of rows with smaller values; nulls come last."""
    keys = [F.col(col).isNull().alias("_null"), F.coalesce(F.col(col), F.lit("")).alias("_key")]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    before = running_total(counts, [F.col("_null"), F.col("_key")], F.col("n"), "before")
    bins = before.select("_null", "_key", F.floor(F.col("before") * (1 << bits) / total).cast("int").alias("_bin"))
    return rows.select("*", *keys).join(bins, ["_null", "_key"]).drop("_null", "_key", col).withColumnRenamed("_bin", col)


def curve_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", by: tuple[str, ...] = ("lang", "source"), bits: int = BITS
) -> DataFrame:
    """A shard and a slot in it for every row: ``id, size, text_crc32, curve, shard, slot``.

    The dimensions are the columns ``by`` and the text's size. Shard row counts differ by at most
    one, and slots run from 0 without gaps in curve order. ``size`` is the text's UTF-8 bytes plus
    one; a null text has none and the checksum of an empty one. Null metadata sort last; repeated
    rows and null ids keep a place each; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        *(F.col(c).cast("string").alias(f"_by{i}") for i, c in enumerate(by)),
    ).checkpoint()
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    total, cuts = rows.agg(F.count(F.lit(1)), F.percentile_approx("size", steps, 10_000)).first()
    for i in range(len(by)):
        rows = _binned(rows, f"_by{i}", bits, max(1, total))
    size_bin = F.size(F.filter(F.array(*map(F.lit, cuts or [0])), lambda c: c < F.col("size")))

    @F.pandas_udf("long")
    def curve(*axes: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack(axes), bits))

    placed = rows.withColumn("curve", curve(*(F.col(f"_by{i}") for i in range(len(by))), size_bin))
    order = [F.col(c) for c in ("curve", "id", "text_crc32", "size")]
    placed = running_total(placed, order, F.lit(1), "place")
    shard = F.call_function("div", F.col("place") * shards, F.lit(max(1, total)))
    # The first place of shard s is the smallest p with p * shards >= s * total.
    first = F.call_function("div", F.col("shard").cast("long") * total + (shards - 1), F.lit(shards))
    return placed.withColumn("shard", shard.cast("int")).select(
        "id", "size", "text_crc32", "curve", "shard", (F.col("place") - first).cast("long").alias("slot")
    )


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` to ``path``, one folder per shard, each sorted along the curve.

    ``assigned`` is the result of ``curve_shards`` for ``docs``, whose ids must be unique here.
    """
    placed = docs.join(assigned.select(F.col("id").alias(id_col), "shard", "slot"), id_col)
    # Several files per shard, cut along the curve, so that no task holds a whole shard.
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").parquet(path)
