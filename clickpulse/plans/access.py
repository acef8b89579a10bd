"""Access-log lines: ingestion into typed requests and the quarantine of rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.parsing import access_fields, with_fields
from clickpulse.operators.dedupe import distinct_seq
from clickpulse.sources.tables import read_table, run_dir, shared_dir

REQUEST_COLUMNS = ["seq", "ip", "user_id", "ts", "method", "url"]
QUARANTINE_COLUMNS = ["seq", "server", "value", "reason"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines (by seq) with their parsed fields and reject reason."""
    return with_fields(distinct_seq(lines).select("seq", "server", "value"), access_fields("value"))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*REQUEST_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_access_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed request table and the quarantine table; returns the typed one."""
    return spark.read.parquet(run_access_ingest(spark, data_dir, out_dir)["typed"])


def quarantine_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected(parse_lines(read_table(spark, data_dir, "access_lines")))


def run_access_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, str]:
    """Ingestion job: typed request table and quarantine table under ``out_dir``."""
    out = out_dir or run_dir(spark, "access_ingest")
    paths = {"typed": f"{out}/typed", "quarantine": f"{out}/quarantine"}
    shared_dir(spark)
    staged = parse_lines(read_table(spark, data_dir, "access_lines")).checkpoint(eager=True)
    accepted(staged).write.mode("overwrite").parquet(paths["typed"])
    rejected(staged).write.mode("overwrite").parquet(paths["quarantine"])
    return paths
