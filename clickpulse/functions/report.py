"""Printable leaderboard text, one block per window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utc_text(epoch_ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an epoch-millisecond instant in UTC, whatever the session zone."""
    secs = F.call_function("div", epoch_ms - F.pmod(epoch_ms, F.lit(1000)), F.lit(1000))
    day = F.call_function("div", secs - F.pmod(secs, F.lit(86400)), F.lit(86400)).cast("int")
    sod = F.pmod(secs, F.lit(86400))
    return F.concat(
        F.date_from_unix_date(day).cast("string"),
        F.format_string(" %02d:%02d:%02d", (sod / 3600).cast("int"), (F.pmod(sod, F.lit(3600)) / 60).cast("int"), F.pmod(sod, F.lit(60))),
    )


def leaderboard_text(
    board: DataFrame,
    key: str,
    key_label: str,
    count_label: str,
    title: str = "Window end: ",
) -> DataFrame:
    """One ``(window_end, report)`` row per window of a ranked board.

    The report's first line is the title and the window end as ``yyyy-MM-dd HH:mm:ss`` UTC; each
    following line is ``No <row_num>: <key_label> <key> <count_label> <cnt>`` in rank order. A
    window holds at most the board's N ranks, so collecting them per window is bounded.
    """
    line = F.format_string(
        f"No %d: {key_label} %s {count_label} %d",
        F.col("row_num"),
        F.col(key).cast("string"),
        F.col("cnt"),
    )
    end_text = utc_text(F.col("window_end"))
    grouped = board.groupBy("window_end").agg(
        F.sort_array(F.collect_list(F.struct(F.col("row_num"), line.alias("line")))).alias("lines")
    )
    return grouped.select(
        "window_end",
        F.concat_ws(
            "\n",
            F.concat(F.lit(title), end_text),
            F.array_join(F.transform("lines", lambda x: x["line"]), "\n"),
        ).alias("report"),
    )
