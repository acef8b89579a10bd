"""The operators of this package applied to whole tables, one function ``(spark, data_dir)`` each."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import (
    bit_slices,
    byte_pairs,
    hilbert_shards,
    personal_data,
    repeated_text,
    rotated_codes,
    secret_ledger,
    simhash,
    source_mix,
    spread_join,
    text_keys,
    token_alignment,
    toxicity,
    vector_codes,
    web_archives,
)
from clickpulse.sources.tables import read_table, run_dir


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 largest quantised inner products of every hundredth embedding with all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return bit_slices.top_inner_products(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 embeddings nearest by cosine to every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return rotated_codes.nearest_by_cosine(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as eight codebook indexes, with its error, the error of its label and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))
    coded = coded.select("vec_id", "label", "code", "error").checkpoint()
    fits = F.every(F.col("error").isNotNull())
    by_label = coded.groupBy("label").agg(F.when(fits, F.try_sum("error")).alias("label_error"))
    numbers = ",".join(str(v) for book in codebooks for v in book.ravel().tolist())
    return spread_join.join_spread(coded, by_label, "label", by="vec_id").select(
        "vec_id",
        F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def _joined_spans(spans):
    """``kind:start:end`` of every span, in order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, from a scan with a fresh ledger: counts, spans and a digest of the base kinds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = secret_ledger.scan_new_blobs(docs, run_dir(spark, "secret-ledger"))
    found = F.coalesce("findings", F.array().cast(secret_ledger.FINDINGS))
    base = ["assign", "access", "hex"]
    return scanned.select("doc_id", found.alias("found")).select(
        "doc_id",
        *(_count(F.col("found"), kind).alias(f"n_{kind}") for kind in base),
        F.sha2(_joined_spans(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _joined_spans(F.col("found")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, spans and a digest of the base kinds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = F.col("personal_data")
    base = ["email", "ip", "card", "phone"]
    return personal_data.find_personal_data(docs).select(
        "doc_id",
        *(_count(found, kind).alias(f"n_{kind}") for kind in base),
        F.sha2(_joined_spans(F.filter(found, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _joined_spans(found).alias("spans"),
        F.transform(found, lambda s: s["score"]).alias("scores"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of the ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = byte_pairs.encode_texts(docs, byte_pairs.default_vocabulary(), decoded_col="decoded")
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its linked tokens are in all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    path = run_dir(spark, "aligned-tokens")
    groups = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = token_alignment.align_documents(docs, *token_alignment.default_models())
    aligned.withColumn("groups_sha256", groups).drop("groups").write.parquet(path)
    return token_alignment.count_links(spark.read.parquet(path)).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest document id its near copies reach."""
    docs = read_table(spark, data_dir, "documents")
    return simhash.near_duplicate_groups(docs).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, cut from a Hilbert order over language, source and size."""
    placed = hilbert_shards.curve_shards(read_table(spark, data_dir, "documents"), 16)
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of every document."""
    docs = read_table(spark, data_dir, "documents")
    laid, ranges = source_mix.mix_ranges(docs)
    place = ["source_no", "start", "_id", "_content", "size"]
    taken = ranges.groupBy(*place).agg(F.sum(F.col("word_to") - F.col("word_from")).alias("taken"))
    # Documents without words share their start with the next one, and never join a range.
    return laid.join(taken, place, "left").select(
        text_keys.original_id().alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def without_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes that occur elsewhere are taken out."""
    cleaned = repeated_text.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def held_out(id_col: str):
    """Whether a labelled document is kept from training: a fifth of all ids, by checksum."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id"))
    model = toxicity.learn_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in the archives written from them says; a damaged record fails the query."""
    path = run_dir(spark, "web-archives")
    web_archives.write_archives(read_table(spark, data_dir, "pages"), path)
    records = web_archives.read_archives(spark, path)
    sound = F.when(F.col("problem").isNull(), F.col("record_id")).otherwise(F.raise_error(F.col("problem")))
    return records.select(
        web_archives.page_of(sound).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        web_archives.page_of(F.col("refers_to")).alias("refers_to"),
    )
