"""Publishing landed behaviour lines to a topic in several runs, each line once.

A run publishes the records beyond the offsets that earlier runs recorded, and records its own offsets last. If it is
lost before that, the next run starts from the same offsets, finds what the lost one brought into the topic by the
records' partitions and offsets, and publishes only the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from clickpulse.operators.dedupe import distinct_records
from clickpulse.plans import behavior as B
from clickpulse.plans.jobs import BEHAVIOR_TOPIC
from clickpulse.sources.store import path_exists
from clickpulse.sources.tables import read_table, run_dir, shared_dir

KEYS = ["topic_partition", "topic_offset"]
PUBLISHED = StructType([
    StructField("topic_partition", IntegerType()),
    StructField("topic_offset", LongType()),
    StructField("topic", StringType()),
    StructField("value", StringType()),
])


def kafka_messages(records: DataFrame) -> DataFrame:
    """``records`` as Kafka messages, keyed ``<partition>:<offset>`` by the place they were landed from."""
    return records.select("topic", F.concat_ws(":", *KEYS).alias("key"), "value")


def published_to_kafka(messages: DataFrame) -> DataFrame:
    """The places that the messages of :func:`kafka_messages`, read back from the topic, were landed from."""
    place = F.split(F.col("key").cast("string"), ":")
    return messages.select(F.get(place, 0).try_cast("int").alias(KEYS[0]), F.get(place, 1).try_cast("long").alias(KEYS[1]))


def missing_records(records: DataFrame, offsets: DataFrame, published: DataFrame, topic: str, group: str) -> DataFrame:
    """Records with a value beyond the ``offsets`` of ``group`` that are not among those ``published``, each once."""
    pending = distinct_records(B.pending_records(records.where(F.col("value").isNotNull()), offsets, group))
    return pending.join(published.select(*KEYS), KEYS, "left_anti").select(*KEYS, F.lit(topic).alias("topic"), "value")


def resume_behavior_publishing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = BEHAVIOR_TOPIC,
    group: str = B.DEFAULT_GROUP,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Publish what earlier runs have not; returns the records that this run published.

    Lines go to the Parquet topic folder ``<out_dir>/<topic>``, or to Kafka if ``kafka_servers`` is given. What has been
    published is recorded in ``<out_dir>/published``, which starts as a copy of the offsets in the data folder; those, and
    the rows of other groups, stay as they are.
    """
    out = out_dir or run_dir(spark, "resume_publishing")
    shared_dir(spark)
    records = read_table(spark, data_dir, "action_records")
    offsets = B.stored_offsets(spark, data_dir, f"{out}/published")
    folder = f"{out}/{topic}"
    if kafka_servers:
        kafka = spark.read.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("subscribe", topic)
        published = published_to_kafka(kafka.load())
    elif path_exists(spark, folder):
        published = spark.read.schema(PUBLISHED).parquet(folder)
    else:
        published = spark.createDataFrame([], PUBLISHED)
    # Kept, because what this run adds to the topic must not count as published before it.
    missing = missing_records(records, offsets, published, topic, group).checkpoint(eager=True)
    if kafka_servers:
        kafka_messages(missing).write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save()
    else:
        missing.write.mode("append").parquet(folder)
    B.commit_offsets(records, offsets, f"{out}/published", group)
    return missing
