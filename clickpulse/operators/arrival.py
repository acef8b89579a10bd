"""Scans in arrival order (``seq``) that stay distributed.

Both scans answer "what happened before this row": the largest event time among rows that
arrived earlier (which decides whether a window had already closed when the row arrived), and the
rank of a row in arrival order within a group. A window ordered by ``seq`` without a partition
runs in one task; here ``seq`` is cut into contiguous blocks instead:

1. aggregate per block (max or count) - a small table with one row per block;
2. scan the block table (exclusive prefix max or sum over earlier blocks);
3. finish within each block with a window partitioned by block, adding the block's prefix.

Blocks have equal width between the smallest and largest thousandth of ``seq``; the first and last
block take what lies beyond, so that an outlying ``seq`` does not stretch the others. The number of
blocks grows with the rows up to ``MOST_BLOCKS``, which bounds the block table that is broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 100_000
LEAST_BLOCKS = 64
MOST_BLOCKS = 100_000


def block_of(measured: DataFrame, seq: str, blocks: int | None, rows: int = BLOCK_ROWS, least: int = LEAST_BLOCKS) -> Column:
    """The block of a ``seq``, for blocks cut from the range and number of the rows of ``measured``.

    Unless ``blocks`` says how many, there are at least ``least``, and more where that leaves over ``rows`` rows in one.
    """
    ends, n = measured.agg(F.percentile_approx(seq, [0.001, 0.999], 10_000), F.count(F.lit(1))).first()
    low, high = ends or (0, 0)
    blocks = blocks or min(MOST_BLOCKS, max(least, n // rows))
    width = max(1, math.ceil((high - low + 1) / blocks))
    inside = F.greatest(F.lit(low), F.least(F.lit(high), F.col(seq)))
    # One block before and one after the measured range.
    beyond = F.when(F.col(seq) < low, -1).when(F.col(seq) > high, blocks + 1)
    return F.coalesce(beyond.cast("long"), F.call_function("div", inside - F.lit(low), F.lit(width)))


def prior_max(
    df: DataFrame,
    value: str,
    out: str,
    seq: str = "seq",
    blocks: int | None = None,
    raw: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows with a smaller ``seq`` (null if none).

    ``seq`` must be unique (remove redelivered copies first). ``raw`` may hold the same rows with
    their copies: blocks and their largest values are the same, and reading them there saves
    removing the copies again for each.
    """
    measured = df if raw is None else raw
    block = block_of(measured, seq, blocks)
    with_block = df.withColumn("_blk", block)
    per_block = measured.groupBy(block.alias("_blk")).agg(F.max(value).alias("_bmax"))
    before = per_block.select(
        "_blk",
        F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    # A bounded number of blocks by construction, so broadcasting it is bounded.
    joined = with_block.join(F.broadcast(before), "_blk")
    within = F.max(value).over(
        Window.partitionBy("_blk").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    )
    return joined.withColumn(out, F.greatest(F.col("_before"), within)).drop("_blk", "_before")


def arrival_rank(
    df: DataFrame,
    group: list[str],
    out: str,
    seq: str = "seq",
    blocks: int | None = None,
) -> DataFrame:
    """Add ``out``: 1-based rank of the row by ``seq`` within ``group`` (``seq`` unique per group).

    The rank is the count of the group's rows in earlier blocks plus the row number within the
    block, so a large group is spread over many tasks.
    """
    with_block = df.withColumn("_blk", block_of(df, seq, blocks))
    keys = group + ["_blk"]
    per_block = with_block.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bn"))
    before = per_block.select(
        *keys,
        F.coalesce(
            F.sum("_bn").over(
                Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
    )
    joined = with_block.join(before, keys)
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(seq))
    return joined.withColumn(out, (F.col("_before") + within).cast("long")).drop("_blk", "_before")
