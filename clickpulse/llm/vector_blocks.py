"""Cut a table of vectors into blocks of bounded size and meet a stated query set with all of them.

A search of many queries against all rows is a blocked matrix product: every block of queries
meets every block of the index once. Blocks hold a bounded number of rows, and the pairs of
blocks are spread over tasks by an equi-join on the two block numbers, so no task sees a whole
table and nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
MOST_PARTITIONS = 20_000


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector, dim)`` of the rows whose vector can be compared; vectors of floats stay so, half as large as doubles.

    Null and empty vectors, and vectors with a null or non-finite component, are left out, as are
    null ids. If an id occurs more than once, its smallest vector (in array order) stands for it.
    """
    finite = F.forall(F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    kind = "float" if df.schema[vector_col].dataType.simpleString() == "array<float>" else "double"
    return (
        df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast(f"array<{kind}>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0))
        .where(finite)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dim", F.size("vector"))
    )


def as_matrix(vectors, dim: int) -> np.ndarray:
    """The Arrow column ``vectors`` as rows of doubles."""
    return vectors.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, dim)


def pack_blocks(vectors: DataFrame, pack: Callable, schema: str, block: str, rows: int) -> tuple[DataFrame, int]:
    """One row ``(dim, <block>, packed columns)`` per block, and the number of blocks.

    ``pack`` turns the Arrow table of one block, sorted by ``vec_id``, into a dict of its packed
    columns. Ids are hashed to blocks, so that blocks have about ``rows`` rows each.
    """
    n = max(1, math.ceil(vectors.count() / rows))

    def one_block(key, table):
        import pyarrow as pa

        packed = pack(table.sort_by("vec_id"))
        if packed is None:
            return pa.table({name: [] for name in ("dim", block, *names)}).cast(target(pa))
        return pa.table({"dim": [key[0].as_py()], block: [key[1].as_py()], **{k: [v] for k, v in packed.items()}}).cast(target(pa))

    fields = [f.strip().split(" ") for f in schema.split(",")]
    names = [name for name, _ in fields]

    def target(pa):
        kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
        return pa.schema([("dim", pa.int32()), (block, pa.int32()), *((name, kinds[kind]) for name, kind in fields)])

    blocks = vectors.withColumn(block, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).repartition(
        min(n, MOST_PARTITIONS), "dim", block
    )
    return blocks.groupBy("dim", block).applyInArrow(one_block, f"dim int, {block} int, {schema}"), n


def meet_blocks(queries: DataFrame, n_queries: int, index: DataFrame, n_index: int) -> DataFrame:
    """Every query block beside every index block of the same dimension, spread over tasks."""
    tasks = min(n_queries * n_index, MOST_PARTITIONS)
    keys = ["dim", "query_block", "index_block"]
    left = queries.withColumn("index_block", F.explode(F.sequence(F.lit(0), F.lit(n_index - 1))))
    right = index.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))))
    return right.repartition(tasks, *keys).join(left.repartition(tasks, *keys), keys)


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller ``vec_id``, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
