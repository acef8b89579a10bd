"""Line files: reading a file set as lines, optionally with each line's position in file order.

Log files are read in name order and, within a file, in line order. Spark splits large files and
packs small ones into tasks, so the position of a line is rebuilt without a single-task sort:

1. every line carries its file, the start of its split and a ``monotonically_increasing_id``
   that increases within a task, so the lines of one split are consecutive ids;
2. one small row per split (its line count and first id) gets the number of lines in earlier
   splits: those of earlier files, summed over one row per file, and those of its own file;
3. a line's position is that prefix plus its distance from the split's first id.

The lines are checkpointed first so that a recomputed task sees the same ids. A parser given to the reader runs before
that, once per line, however many steps use its fields.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.sources.tables import shared_dir


def read_lines(spark: SparkSession, paths: str | list[str], line_sep: str | None = None) -> DataFrame:
    """``value`` per line of the text files at ``paths``. ``line_sep`` replaces the default
    terminators (``\\n``, ``\\r`` and ``\\r\\n``) when lines may contain them."""
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(paths if isinstance(paths, list) else [paths])


def read_ordered_lines(
    spark: SparkSession,
    paths: str | list[str],
    out: str = "line_no",
    line_sep: str | None = None,
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``(out, value)``: lines with their 1-based position in (file name, line) order.

    ``parse`` may change ``value`` and add columns, one row per line.
    """
    shared_dir(spark)
    lines = read_lines(spark, paths, line_sep).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    )
    raw = (lines if parse is None else parse(lines)).checkpoint(eager=True)
    splits = raw.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    files = splits.groupBy("_file").agg(F.sum("_n").alias("_lines"))
    files = files.select("_file", F.coalesce(F.sum("_lines").over(earlier.orderBy("_file")), F.lit(0)).alias("_in_files"))
    in_file = F.coalesce(F.sum("_n").over(earlier.partitionBy("_file").orderBy("_start")), F.lit(0))
    before = splits.withColumn("_in_file", in_file).join(files, "_file").select(
        "_file", "_start", "_first", (F.col("_in_files") + F.col("_in_file")).alias("_before")
    )
    # One row per split, so the lines stay where they are; a shuffle would put all lines of a split into one task.
    joined = raw.join(F.broadcast(before), ["_file", "_start"])
    position = (F.col("_before") + F.col("_id") - F.col("_first") + F.lit(1)).cast("long")
    return joined.select(position.alias(out), *[c for c in raw.columns if c not in ("_file", "_start", "_id")])
