"""Keys that tie what was computed from a document back to its row.

A document table promises unique ids, but real ones hold nulls and repeats. Rows are therefore
matched by id and content together: rows that agree in both are interchangeable, so results computed
for one of them hold for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["_id", "_content"]


def key_columns(id_col: str = "doc_id", text_col: str = "text") -> dict[str, Column]:
    """The key columns of a row, never null."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return {"_id": F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))), "_content": F.xxhash64(text)}


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(_id, _content, text)`` of every row, with an empty text for a null one."""
    keys = (column.alias(name) for name, column in key_columns(id_col, text_col).items())
    return docs.select(*keys, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def keyed_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row whole, as the struct ``row``, beside its keys, so that no column name can clash."""
    keys = (column.alias(name) for name, column in key_columns(id_col, text_col).items())
    return docs.select(F.struct(*docs.columns).alias("row"), *keys)


def original_id(key: str = "_id") -> Column:
    """The document id a key was made from, null where it was null."""
    return F.when(F.col(key) != -(2**63), F.col(key))
