"""Top-N per window.

``row_number() <= n`` over ``partition by window_end`` is planned with ``WindowGroupLimit``:
each task keeps at most ``n`` rows per window before the shuffle, so the exchange carries
``n`` rows per window and task whatever the number of distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    counts: DataFrame,
    key: str,
    n: int,
    partition: str = "window_end",
    count_col: str = "cnt",
) -> DataFrame:
    """``(window_end, row_num, key, cnt)``: the ``n`` largest counts per window.

    Ties are broken by the key ascending (strings by code point), so ranks are deterministic.
    """
    w = Window.partitionBy(partition).orderBy(F.col(count_col).desc(), F.col(key).asc())
    return (
        counts.withColumn("row_num", F.row_number().over(w))
        .where(F.col("row_num") <= n)
        .select(partition, F.col("row_num").cast("long").alias("row_num"), key, count_col)
    )
