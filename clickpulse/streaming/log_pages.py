"""The hot-pages board of a web server's own access log, followed while it grows and rotates.

The lines carry no arrival number; their place in the log is their order (:mod:`clickpulse.sources.growing_log`). All
else is the hot-pages stream: rejects are quarantined with a reason, the board is revised when counts change, and
requests too late for all their windows go to a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickpulse.plans import hot_pages as P
from clickpulse.sources.growing_log import stream_log
from clickpulse.streaming.pages import HotPagesState
from clickpulse.streaming.source import run_available


def _board_writer(lines: DataFrame, state: HotPagesState) -> DataStreamWriter:
    return lines.select("seq", F.lit(None).cast("string").alias("server"), "value").writeStream.foreachBatch(state.process_lines)


def start_log_board(spark: SparkSession, log: str, out: str, n: int = P.TOP_N) -> StreamingQuery:
    """Start the board on the log files in the folder ``log``; it runs until stopped and resumes from ``out``."""
    state = HotPagesState(spark, f"{out}/state", n)
    return _board_writer(stream_log(spark, log), state).option("checkpointLocation", f"{out}/checkpoint").queryName("log_pages").start()


def run_log_board(spark: SparkSession, log: str, out: str, n: int = P.TOP_N) -> HotPagesState:
    """Run the board until it has caught up with the log; returns its stored state."""
    state = HotPagesState(spark, f"{out}/state", n)
    run_available(_board_writer(stream_log(spark, log), state), f"{out}/checkpoint", "log_pages")
    return state
