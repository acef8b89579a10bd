"""Running totals over a whole table in a global order, without bringing it to one task.

The rows are range-partitioned by the order, each partition's total is taken, and a row's running
total is that of the partitions before it plus its own within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, order: list[Column], value: Column, out: str) -> DataFrame:
    """``df`` with ``out``: the sum of ``value`` over all rows before this one in ``order``, as a long.

    Rows that tie in ``order`` follow one another in any sequence, so give an order that only equal
    rows tie in. The partitioned rows are checkpointed: the ranges are cut from a sample, and every
    later step must see the same cut.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = (
        df.withColumn("_value", value.cast("long"))
        .repartitionByRange(tasks, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, however large the table.
    before = cut.groupBy("_part").agg(F.sum("_value").alias("_sum")).select("_part", F.sum("_sum").over(earlier).alias("_before"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.withColumn(out, F.sum("_value").over(within))
        .join(F.broadcast(before), "_part")
        .withColumn(out, F.coalesce(out, F.lit(0)) + F.coalesce("_before", F.lit(0)))
        .drop("_part", "_value", "_before")
    )
