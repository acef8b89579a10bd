"""Versioned Parquet tables for state that a job replaces as a whole (bitmaps, counts, offsets).

Parquet has no in-place update and Spark cannot overwrite a path it is reading, so each
replacement is written as a new numbered version folder. A version is complete once its
``_SUCCESS`` marker exists; readers take the newest complete version. A rerun writes a new
version with the same content, so replaying the same input leaves the visible table unchanged.

Versions lie in groups of ``GROUP``, so that finding the newest ones lists one group, not every version
ever written.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

GROUP = 1000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _numbered(fs, folder, prefix: str) -> list[int]:
    """Numbers of the subfolders of ``folder`` named ``<prefix><number>``, ascending."""
    if not fs.exists(folder):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(folder)]
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())


def _complete(spark: SparkSession, path: str, since: int, newest_first: bool) -> Iterator[int]:
    fs, jpath, jvm = _fs(spark, path)
    order = reversed if newest_first else iter
    for group in order([g for g in _numbered(fs, jpath, "g=") if g >= since // GROUP]):
        for v in order(_numbered(fs, jvm.org.apache.hadoop.fs.Path(_group_path(path, group)), "v=")):
            if v >= since and fs.exists(jvm.org.apache.hadoop.fs.Path(version_path(path, v), "_SUCCESS")):
                yield v


def complete_versions(spark: SparkSession, path: str, since: int = 0) -> list[int]:
    """Version numbers from ``since`` on of the table at ``path`` whose write finished, ascending."""
    return list(_complete(spark, path, since, newest_first=False))


def latest_version(spark: SparkSession, path: str, at_most: int | None = None) -> int | None:
    """The newest version whose write finished, not above ``at_most`` if given."""
    found = _complete(spark, path, 0, newest_first=True)
    return next((v for v in found if at_most is None or v <= at_most), None)


def read_versioned(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    v = latest_version(spark, path)
    if v is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(path, v))


def version_path(path: str, version: int) -> str:
    return f"{_group_path(path, version // GROUP)}/v={version:010d}"


def _group_path(path: str, group: int) -> str:
    return f"{path}/g={group:07d}"


def read_version(spark: SparkSession, path: str, version: int, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(path, version))


def write_version(df: DataFrame, path: str, version: int | None = None, compression: str = "snappy") -> int:
    """Write ``df`` as ``version`` of the table at ``path`` (default: the next one).

    Writing a version again replaces what an earlier attempt at that version wrote.
    """
    spark = df.sparkSession
    v = version if version is not None else (latest_version(spark, path) or 0) + 1
    df.write.mode("overwrite").parquet(version_path(path, v), compression=compression)
    return v


def remove_versions(spark: SparkSession, path: str, versions: list[int]) -> None:
    """Delete versions of the table at ``path``; callers pass only those that they wrote themselves in this run."""
    fs, _, jvm = _fs(spark, path)
    for v in versions:
        fs.delete(jvm.org.apache.hadoop.fs.Path(version_path(path, v)), True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))
