"""From raw documents to token ids: filter, remove near copies, mask secrets, mix sources, encode.

Every stage takes ``(spark, docs, data_dir)``, works on all documents its predecessor kept, and returns
the columns of ``documents``; the last one returns token ids. ``run`` writes each stage's result to the
shared folder before the next one reads it, so that a lost executor never repeats earlier stages.

Stages treat a null text as an empty one, keep rows with null or repeated ids, and carry further columns along,
whatever their names. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import byte_pairs, secret_ledger, simhash, source_mix, toxicity
from clickpulse.llm.queries import held_out
from clickpulse.sources.tables import read_table, run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model learned from the labels takes for clean."""
    model = toxicity.learn_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out("doc_id")))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    whole = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text")
    scanned = secret_ledger.scan_new_blobs(whole, run_dir(spark, "secret-ledger"))
    masked = scanned.select("document", secret_ledger.redacted(F.col("text"), F.col("findings")).alias("text"))
    n_chars = F.length("text").cast("long")
    return masked.select(F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars).alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often, and as far, as the mix of sources takes them."""
    return source_mix.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and whether decoding them gives the text back."""
    tokens = byte_pairs.encode_texts(docs, byte_pairs.default_vocabulary(), decoded_col="decoded")
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return tokens.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), exact.alias("decodes_exactly"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
