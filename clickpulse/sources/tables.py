"""The project's tables, their schemas, and the shared folder jobs write to.

Every table is one Parquet dataset named ``<name>.parquet`` inside a data folder. Reading with a
fixed schema keeps the jobs independent of schema inference and lets file streams reuse it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

USER_ACTIONS = StructType([
    StructField("seq", LongType()),
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("category_id", IntegerType()),
    StructField("behavior", StringType()),
    StructField("ts", TimestampType()),
])

ACTION_RECORDS = StructType([
    StructField("topic_partition", IntegerType()),
    StructField("topic_offset", LongType()),
    StructField("append_ts", TimestampType()),
    StructField("topic", StringType()),
    StructField("value", StringType()),
])

COMMITTED_OFFSETS = StructType([
    StructField("topic_partition", LongType()),
    StructField("next_offset", LongType()),
    StructField("committed_at", TimestampType()),
    StructField("consumer_group", StringType()),
])

WEB_REQUESTS = StructType([
    StructField("seq", LongType()),
    StructField("ip", StringType()),
    StructField("user_id", StringType()),
    StructField("ts", TimestampType()),
    StructField("method", StringType()),
    StructField("url", StringType()),
])

ACCESS_LINES = StructType([
    StructField("seq", LongType()),
    StructField("server", StringType()),
    StructField("value", StringType()),
])

VISITOR_BITMAPS = StructType([
    StructField("window_end", LongType()),
    StructField("bucket", IntegerType()),
    StructField("bitmap", BinaryType()),
    StructField("updated_at", TimestampType()),
])

UV_COUNTS = StructType([
    StructField("window_end", LongType()),
    StructField("uv", LongType()),
    StructField("updated_at", TimestampType()),
])

# Published topic records whose key carries the arrival order.
KEYED_RECORDS = StructType([
    StructField("topic", StringType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
])

SCHEMAS = {
    "user_actions": USER_ACTIONS,
    "action_records": ACTION_RECORDS,
    "committed_offsets": COMMITTED_OFFSETS,
    "web_requests": WEB_REQUESTS,
    "access_lines": ACCESS_LINES,
    "visitor_bitmaps": VISITOR_BITMAPS,
    "uv_counts": UV_COUNTS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and stream checkpoints.

    It is the session's ``spark.checkpoint.dir``, a folder every executor and the driver can
    reach (such as a distributed file system path). A cluster session must set it. A ``local``
    session, whose executors share the driver's disk, gets a fresh folder when it is unset.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickpulse-"))
        d = sc.getCheckpointDir()
    return d


def run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under ``base`` (default: the shared folder)."""
    root = base or shared_dir(spark)
    return os.path.join(root, "clickpulse", job, uuid.uuid4().hex[:12])
