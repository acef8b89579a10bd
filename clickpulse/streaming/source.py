"""Reading the project's tables as streams, and running a stream until it has caught up.

A table folder read as a file stream delivers its files in arrival order; each micro-batch takes
up to ``files_per_batch`` new files. Progress is kept in the query's checkpoint folder, so a job
started again with the same checkpoint resumes after the last committed batch and a batch that
failed is run again with the same id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickpulse.sources.tables import KEYED_RECORDS, SCHEMAS, table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a stream with its fixed schema."""
    return stream_path(spark, table_path(data_dir, name), name, files_per_batch)


def stream_lines(spark: SparkSession, path: str, files_per_batch: int | None = None, line_sep: str | None = None) -> DataFrame:
    """Text files arriving in the folder ``path`` as a stream of lines in ``value``."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def single_file_glob(path: str) -> str:
    """A glob matching exactly the file ``path``.

    A file stream over a plain file path fails (the path becomes the partition base, which must
    be a folder); a glob is listed like a folder. Glob characters in the name are escaped and the
    last character is put in brackets to make the path a glob.
    """
    escaped = "".join("\\" + c if c in "*?[]{}\\" else c for c in path)
    return escaped[:-1] + "[" + escaped[-1] + "]"


def stream_path(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files at ``path`` (a file, folder or glob) as a stream with the schema of ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(single_file_glob(path) if _is_file(spark, path) else path)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop; raises if a batch failed."""
    if name:
        writer = writer.queryName(name)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def topic_records(kafka: DataFrame) -> DataFrame:
    """Kafka rows (``partition``, ``offset``, ``timestamp``, ``topic``, binary ``value``) as topic
    records with the schema of ``action_records``."""
    return kafka.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("long").alias("topic_offset"),
        F.col("timestamp").alias("append_ts"),
        F.col("topic"),
        F.col("value").cast("string").alias("value"),
    )


def keyed_records(kafka: DataFrame) -> DataFrame:
    """Kafka rows as ``(topic, key, value)`` text, for topics whose keys carry the arrival order."""
    return kafka.select(F.col("topic"), F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def stream_topic_folder(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet topic folder, as the publishing jobs write it, as a stream of ``(topic, key, value)``."""
    reader = spark.readStream.schema(KEYED_RECORDS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(path)


def stream_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_batch: int | None = None,
    keyed: bool = False,
) -> DataFrame:
    """A Kafka topic as a stream of topic records; needs Spark's Kafka connector on the classpath.

    With ``keyed``, the stream has the columns of :func:`keyed_records` instead. Offsets are tracked in
    the checkpoint of the query that reads the stream, so a restarted job continues after the last
    committed batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_batch:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_batch))
    return keyed_records(reader.load()) if keyed else topic_records(reader.load())


def console(df: DataFrame, label: str | None = None, rows: int = 20) -> DataStreamWriter:
    """A console sink for a stream, each row tagged with ``label`` when given; for watching a job."""
    tagged = df if label is None else df.select(F.lit(label).alias("label"), "*")
    return tagged.writeStream.format("console").option("truncate", "false").option("numRows", rows)
