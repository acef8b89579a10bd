"""Incremental secret scans over every version of every document, through a ledger of blobs.

A version's text is addressed by its SHA-256, so equal texts under many paths are one blob. The
ledger records which blob was scanned with which version of the rules, and what was found. A scan
reads only pairs of blob and rules version that the ledger lacks, appends them, and then joins the
findings back to every path that holds the blob. New documents, moved files and copies cost nothing
but their hash; new rules scan everything once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickpulse.llm import spread_join, text_keys
from clickpulse.sources.store import path_exists

# A change to any rule below needs a new version; the ledger then scans every blob again.
RULES_VERSION = "2"

KINDS = ["assign", "access", "hex", "private_key", "forge_token", "web_token"]
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_NAMES = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_KEY_LINE = re.compile(r"-----(BEGIN|END) (?:[A-Z]+ )*PRIVATE KEY-----")
# Between the pieces of a key: white space, also written as an escape, and marks of quotes, comments and joined strings.
_KEY_GAP = r"""(?:\\[nrt]|[\s"'\\,;>#*|]|\+(?=\s))*+"""
# Headers, then long runs of base64, shorter ones that no plain word looks like, and words alone on the next line.
_KEY_BODY = re.compile(
    rf"""(?:{_KEY_GAP}(?:Proc-Type|DEK-Info):\x20*[^\s\\"']++)*+"""
    rf"""(?:{_KEY_GAP}(?:[A-Za-z0-9+/=]{{20,}}+|(?=[A-Za-z]*(?:[0-9+/=]|[a-z][A-Z]))[A-Za-z0-9+/=]++|(?<=[^\n]\n)[A-Za-z]++(?=\s*?(?:\n|\Z))))*+"""
)
_FORGE_TOKEN = re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}")
_WEB_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}")

FINDINGS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"rules string, blob string, findings {FINDINGS}"


def _private_keys(text: str) -> Iterator[tuple[int, int]]:
    """Spans of private keys, from the BEGIN line through the END line, or to the end of the base64 where that is missing."""
    lines = list(_KEY_LINE.finditer(text))
    for line, following in zip(lines, [*lines[1:], None]):
        if line[1] == "BEGIN":
            closed = following and following[1] == "END"
            yield line.start(), following.end() if closed else _KEY_BODY.match(text, line.end()).end()


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, in characters, by start and then kind as listed."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "-----BEGIN " in text:
        found += [("private_key", *span) for span in _private_keys(text)]
    if "gh" in text:
        found += [("forge_token", *m.span()) for m in _FORGE_TOKEN.finditer(text)]
    if "eyJ" in text:
        found += [("web_token", *m.span()) for m in _WEB_TOKEN.finditer(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def _scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in batch])


def _empty_ledger(spark: SparkSession) -> DataFrame:
    # createDataFrame would start Python workers to make no rows, and keep them.
    return spark.range(0).select(F.lit(None).cast(StructType.fromDDL(LEDGER)).alias("row")).select("row.*")


def _read_ledger(spark: SparkSession, path: str, rules: str) -> DataFrame:
    ledger = spark.read.schema(LEDGER).parquet(path) if path_exists(spark, path) else _empty_ledger(spark)
    # Repeated rows, or a run lost after its append, may have recorded a blob twice.
    return ledger.where(F.col("rules") == rules).groupBy("blob").agg(F.first("findings").alias("findings"))


def scan_new_blobs(
    docs: DataFrame, ledger_path: str, rules: str = RULES_VERSION, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Scan what the ledger at ``ledger_path`` lacks, record it, and return ``docs`` with ``findings``.

    ``findings`` is an array of ``(kind, start, end)`` in characters, null for texts without secrets.
    A null text counts as an empty one. All rows of ``docs`` are kept, with repeated rows and null
    ids, and all columns, except that one named ``findings`` is replaced.
    """
    spark = docs.sparkSession
    texts = text_keys.keyed_texts(docs, id_col, text_col)
    unseen = (
        texts.groupBy(F.sha2("text", 256).alias("blob"))
        .agg(F.min(F.struct(*text_keys.KEYS)).alias("holder"))
        .join(_read_ledger(spark, ledger_path, rules), "blob", "left_anti")
        .select("blob", "holder.*")
    )
    # One holder of each unseen blob is scanned; only its text moves to meet the blob.
    scanned = texts.join(unseen, text_keys.KEYS).select(F.lit(rules).alias("rules"), "blob", F.pandas_udf(_scan, FINDINGS)("text").alias("findings"))
    scanned.write.mode("append").parquet(ledger_path)
    found = _read_ledger(spark, ledger_path, rules).where(F.size("findings") > 0)
    blob = F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256)
    docs = docs.drop("findings")
    rows = docs.select(F.struct(*docs.columns).alias("row"), blob.alias("blob"), F.col(id_col).alias("id"))
    # Any number of documents may hold the same text.
    return spread_join.join_spread(rows, found, "blob", by="id").select("row.*", "findings")


def redacted(text: Column, findings: Column, mask: str = "[secret]") -> Column:
    """``text`` with every found span replaced by ``mask``; spans that overlap are replaced together."""

    def mask_all(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, found in batches:
            out = []
            for t, spans in zip(texts, found):
                pieces, end = [], 0
                for a, b in sorted((s["start"], s["end"]) for s in spans):
                    if a >= end:
                        pieces += [t[end:a], mask]
                    end = max(end, b)
                out.append("".join(pieces) + t[end:])
            yield pd.Series(out, dtype=object)

    # Only texts with findings go through Python.
    none = F.array().cast(FINDINGS)
    return F.when(findings.isNull(), text).otherwise(F.pandas_udf(mask_all, "string")(F.when(findings.isNotNull(), text).otherwise(""), F.coalesce(findings, none)))
