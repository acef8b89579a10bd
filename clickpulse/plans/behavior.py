"""Behaviour events: ingestion of topic records, quarantine, views and consumer offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.parsing import PLAIN_BEHAVIOR_LINE, behavior_fields, with_fields
from clickpulse.functions.predicates import VIEW_BEHAVIOR, is_view
from clickpulse.operators.dedupe import distinct_records, distinct_seq
from clickpulse.sources import store
from clickpulse.sources.tables import COMMITTED_OFFSETS, read_table, run_dir, shared_dir

TYPED_COLUMNS = ["topic_partition", "topic_offset", "user_id", "item_id", "category_id", "behavior", "ts"]
QUARANTINE_COLUMNS = ["topic_partition", "topic_offset", "value", "reason"]
DEFAULT_GROUP = "hot-items-board"


def parse_deliveries(records: DataFrame) -> DataFrame:
    """Topic records with their parsed fields and reject reason (null when accepted), copies left in."""
    return with_fields(records.select("topic_partition", "topic_offset", "value"), behavior_fields("value"))


def parse_suspects(records: DataFrame) -> DataFrame:
    """:func:`parse_deliveries` of the records that may be rejects; all others are accepted at a glance and left out."""
    return parse_deliveries(records.where(~F.coalesce(F.col("value").rlike(PLAIN_BEHAVIOR_LINE), F.lit(False))))


def parse_records(records: DataFrame) -> DataFrame:
    """Distinct topic records with their parsed fields and reject reason."""
    return parse_deliveries(distinct_records(records))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def behavior_views(typed: DataFrame, behavior: str = VIEW_BEHAVIOR) -> DataFrame:
    """Parsed rows that are page views."""
    return typed.where(is_view("behavior", behavior))


def ingest_behavior_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed table and the quarantine table; returns the typed one.

    It has one row per accepted distinct (topic_partition, topic_offset).
    """
    return spark.read.parquet(run_behavior_ingest(spark, data_dir, out_dir)["typed"])


def quarantine_behavior_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected distinct records with the first failing check."""
    return rejected(parse_records(read_table(spark, data_dir, "action_records")))


def write_ingest(parsed: DataFrame, typed_path: str, quarantine_path: str, mode: str = "overwrite") -> DataFrame:
    """Write accepted rows and rejects from one parse; returns the accepted rows. The parse is checkpointed first, so the
    input is read and parsed once for both outputs."""
    shared_dir(parsed.sparkSession)
    staged = parsed.checkpoint(eager=True)
    accepted(staged).write.mode(mode).parquet(typed_path)
    rejected(staged).write.mode(mode).parquet(quarantine_path)
    return accepted(staged)


def run_behavior_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Ingestion job: typed table and quarantine table under ``out_dir``."""
    out = out_dir or run_dir(spark, "behavior_ingest")
    paths = {"typed": f"{out}/typed", "quarantine": f"{out}/quarantine"}
    write_ingest(parse_records(read_table(spark, data_dir, "action_records")), paths["typed"], paths["quarantine"])
    return paths


def dedupe_behavior_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic records once per (topic_partition, topic_offset), unparsed."""
    return distinct_records(read_table(spark, data_dir, "action_records"))


def dedupe_user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour rows once per seq."""
    return distinct_seq(read_table(spark, data_dir, "user_actions"))


def view_events(spark: SparkSession, data_dir: str, behavior: str = VIEW_BEHAVIOR) -> DataFrame:
    """Page-view rows of the typed behaviour table, once per seq."""
    return distinct_seq(read_table(spark, data_dir, "user_actions").where(is_view("behavior", behavior)))


def pending_records(records: DataFrame, offsets: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Records at or beyond their partition's committed offset for ``group``.

    The offsets table has one row per partition and group; Spark broadcasts it when its size
    estimate is under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    committed = offsets.where(F.col("consumer_group") == F.lit(group)).select(
        F.col("topic_partition").alias("_p"), F.col("next_offset").alias("_next")
    )
    joined = records.join(committed, records["topic_partition"].cast("long") == committed["_p"], "left")
    return joined.where(F.col("_next").isNull() | (F.col("topic_offset") >= F.col("_next"))).drop("_p", "_next")


def stored_offsets(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The offsets last committed to ``path``, or those an earlier consumer left in the data folder."""
    committed = store.read_versioned(spark, path, COMMITTED_OFFSETS)
    return committed if committed is not None else read_table(spark, data_dir, "committed_offsets")


def next_offsets(records: DataFrame, offsets: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Offsets to commit once every record has been processed; they never move backwards."""
    seen = records.groupBy(F.col("topic_partition").cast("long").alias("topic_partition")).agg(
        (F.max("topic_offset") + 1).alias("_seen")
    )
    stored = offsets.where(F.col("consumer_group") == F.lit(group)).select(
        "topic_partition", F.col("next_offset").alias("_stored")
    )
    return seen.join(stored, "topic_partition", "full").select(
        "topic_partition",
        F.greatest("_seen", "_stored").alias("next_offset"),
        F.lit(group).alias("consumer_group"),
        F.current_timestamp().alias("committed_at"),
    )


def advance_committed_offsets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, group: str = DEFAULT_GROUP
) -> DataFrame:
    """Commit the offsets after every record of the topic table; returns the group's stored rows."""
    path = f"{out_dir or run_dir(spark, 'offsets')}/offsets"
    commit_offsets(read_table(spark, data_dir, "action_records"), stored_offsets(spark, data_dir, path), path, group)
    committed = store.read_versioned(spark, path, COMMITTED_OFFSETS).where(F.col("consumer_group") == F.lit(group))
    return committed.select("topic_partition", "next_offset", "consumer_group", "committed_at")


def commit_offsets(records: DataFrame, offsets: DataFrame, path: str, group: str = DEFAULT_GROUP) -> None:
    """Replace the group's rows by those after all of ``records``, as the next version of the table at ``path``."""
    store.write_version(replace_group_offsets(offsets, next_offsets(records, offsets, group), group), path)


def replace_group_offsets(offsets: DataFrame, new_rows: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """The offsets table with ``group``'s rows replaced by ``new_rows``."""
    others = offsets.where(F.col("consumer_group") != F.lit(group))
    return others.unionByName(new_rows.select(*offsets.columns))


def resume_behavior_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, group: str = DEFAULT_GROUP
) -> DataFrame:
    """Ingest the records beyond the committed offsets of ``group``; returns the rows this run accepted.

    Typed rows and rejects are appended first and the offsets committed last. Another run on the same
    ``out_dir`` reads the offsets committed there, so it adds nothing that is already written. After a run
    that was lost between the two steps, the next one ingests only the pending records that are not there yet.
    """
    out = out_dir or run_dir(spark, "behavior_resume")
    records = read_table(spark, data_dir, "action_records")
    offsets = stored_offsets(spark, data_dir, f"{out}/offsets")
    pending = pending_records(records, offsets, group)
    keys = ["topic_partition", "topic_offset"]
    for written in (f"{out}/typed", f"{out}/quarantine"):
        if store.path_exists(spark, written):
            pending = pending.join(pending_records(spark.read.parquet(written).select(*keys), offsets, group), keys, "left_anti")
    rows = write_ingest(parse_records(pending), f"{out}/typed", f"{out}/quarantine", mode="append")
    commit_offsets(records, offsets, f"{out}/offsets", group)
    return rows
