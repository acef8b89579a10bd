"""Join a table with one row per key to rows of which any key may hold a large share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 32


def join_spread(rows: DataFrame, found: DataFrame, key: str, by: str, salts: int = SALTS) -> DataFrame:
    """All ``rows`` with the other columns of ``found``, which has at most one row per ``key``; nulls match.

    The rows of a key are dealt over ``salts`` tasks by a hash of ``by``, a column that tells them apart. Each
    task gets its own copy of the key's one row of ``found``.
    """
    salted = found.withColumnRenamed(key, "_key").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.pmod(F.xxhash64(by), F.lit(salts)) == F.col("_salt"))
    return rows.join(salted, same, "left").drop("_key", "_salt")
