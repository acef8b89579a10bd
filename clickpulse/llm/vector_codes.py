"""Compress vectors to a few small numbers each: one codebook per part of the vector, learned by Lloyd's rounds.

Vectors are cut into equal parts. Every part has a codebook, and a vector's code names the nearest entry of
each. Every task builds cover trees (:mod:`clickpulse.llm.cover_trees`) over its own vectors once and keeps
them in a written table; a round sends the codebooks to the trees, which assign whole subtrees at a time, and
adds up what each entry got. Components are whole numbers, so that the result does not depend on how the
vectors are spread over tasks. Only the codebooks and their sums, a few numbers per vector component, pass
through the driver.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from clickpulse.llm.cover_trees import CoverTree, squared_distances, whole_numbers
from clickpulse.sources.tables import run_dir

BLOCK_ROWS = 16_384
MOST_LONG = 2**63 - 1
SUMS = "part int, entry int, component int, digit int, value long"


def part_edges(dim: int, parts: int) -> list[tuple[int, int]]:
    """Where each part starts and ends; parts are equal if ``parts`` divides ``dim``, else they differ by one."""
    cuts = [dim * p // parts for p in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, list[np.ndarray]]:
    """``vectors`` with ``code``, the nearest entry in every part, and ``error``; and the codebook of every part.

    Components are taken as ``floor(scale * x)``. A codebook starts as that part of the ``entries`` vectors
    with the smallest ids. Each round assigns all vectors (ties to the first entry) and moves every entry to the
    floor of the mean of what it got; an entry that got nothing stays. ``error`` is the squared distance to the
    entries, summed over the parts, or null where that is beyond a long.

    All columns but the vector are kept; those named ``code`` or ``error`` are replaced. Null and empty vectors, those
    with a null or non-finite component, and those of another length than the first vector are left out. Repeated
    rows and null ids are kept; of vectors that share an id, the smallest starts the entry, and null ids come last.
    An empty table gives an empty result and no codebooks.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    kept = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    usable = vectors.select(
        F.struct(*kept).alias("row"), F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where(F.size("vector") > 0).where(finite)
    codebooks = _first_codebooks(usable, parts, entries, scale)
    dim = sum(book.shape[1] for book in codebooks)

    path = run_dir(spark, "vector-trees")
    blocks = usable.where(F.size("vector") == dim).select("row", "vector").mapInArrow(_tree_builder(parts, scale), "rows binary, trees binary")
    blocks.write.parquet(path)
    blocks = spark.read.parquet(path)
    for _ in range(rounds if codebooks else 0):
        moved = _moved_entries(blocks.select("trees"), codebooks)
        if all(np.array_equal(a, b) for a, b in zip(moved, codebooks)):
            break
        codebooks = moved

    schema = StructType([usable.schema["row"], StructField("code", ArrayType(IntegerType())), StructField("error", LongType())])
    return blocks.mapInArrow(_coder(codebooks), schema).select("row.*", "code", "error"), codebooks


def _first_codebooks(usable: DataFrame, parts: int, entries: int, scale: int) -> list[np.ndarray]:
    # Ids alone are sorted out first, so that no vector moves but the chosen ones.
    chosen = usable.select("id").distinct().orderBy(F.asc_nulls_last("id")).limit(entries)
    rows = (
        usable.join(F.broadcast(chosen.withColumnRenamed("id", "_chosen")), F.col("id").eqNullSafe(F.col("_chosen")))
        .groupBy("id").agg(F.min("vector").alias("vector")).orderBy(F.asc_nulls_last("id")).collect()
    )
    if not rows:
        return []
    dim = len(rows[0]["vector"])
    first = whole_numbers(np.array([r["vector"] for r in rows if len(r["vector"]) == dim]), scale)
    return [first[:, a:b] for a, b in part_edges(dim, parts)]


def _tree_builder(parts: int, scale: int):
    """Packs the rows of a task, up to ``BLOCK_ROWS`` at a time, with a cover tree for every part."""

    def build(batches):
        import pyarrow as pa

        def packed(table):
            vectors = table["vector"].combine_chunks()
            x = whole_numbers(vectors.flatten().to_numpy().reshape(len(vectors), -1), scale)
            trees = [CoverTree.build(x[:, a:b]) for a, b in part_edges(x.shape[1], parts)]
            sink = pa.BufferOutputStream()
            rows = table.select(["row"])
            with pa.ipc.new_stream(sink, rows.schema) as out:
                out.write_table(rows)
            return pa.RecordBatch.from_pydict({"rows": [sink.getvalue().to_pybytes()], "trees": [pickle.dumps(trees)]})

        waiting, n = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, BLOCK_ROWS - n)
                batch = batch.slice(part.num_rows)
                waiting.append(part)
                n += part.num_rows
                if n == BLOCK_ROWS:
                    yield packed(pa.Table.from_batches(waiting))
                    waiting, n = [], 0
        if n:
            yield packed(pa.Table.from_batches(waiting))

    return build


def _moved_entries(trees: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Every entry at the floor of the mean of the vector parts nearest to it.

    Sums of any size cross from task to task as digits of 32 bits, which add up without overflow.
    """

    def add_up(batches):
        import pyarrow as pa

        sums = [np.zeros((len(b), b.shape[1] + 1), object) for b in codebooks]
        for batch in batches:
            for packed in batch["trees"]:
                for total, tree, book in zip(sums, pickle.loads(packed.as_py()), codebooks):
                    _, got, counts = tree.assign(book)
                    total += np.column_stack([got, counts]).astype(object)
        digits = []
        for part, total in enumerate(sums):
            for (entry, component), value in np.ndenumerate(total):
                sign, value, digit = (1 if value >= 0 else -1), abs(int(value)), 0
                while value:
                    digits.append((part, entry, component, digit, sign * (value & 0xFFFFFFFF)))
                    value, digit = value >> 32, digit + 1
        columns = list(zip(*digits)) or [()] * 5
        kinds = [pa.int32()] * 4 + [pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "entry", "component", "digit", "value"])

    place = ["part", "entry", "component", "digit"]
    sums = [np.zeros((len(b), b.shape[1] + 1), object) for b in codebooks]
    for r in trees.mapInArrow(add_up, SUMS).groupBy(*place).agg(F.sum("value").alias("value")).collect():
        sums[r["part"]][r["entry"], r["component"]] += r["value"] << 32 * r["digit"]
    moved = []
    for total, book in zip(sums, codebooks):
        rows = [[s // got[-1] for s in got[:-1]] if got[-1] else list(old) for got, old in zip(total.tolist(), book.tolist())]
        small = all(abs(v) < 2**30 // max(1, book.shape[1]) for row in rows for v in row)
        moved.append(np.array(rows, np.int64 if small else object).reshape(book.shape))
    return moved


def _coder(codebooks: list[np.ndarray]):
    def code(batches):
        import pyarrow as pa

        for batch in batches:
            for rows, trees in zip(batch["rows"], batch["trees"]):
                codes, error = [], 0
                for tree, book in zip(pickle.loads(trees.as_py()), codebooks):
                    nearest, _, _ = tree.assign(book)
                    points = np.empty_like(tree.points)
                    points[tree.place] = tree.points
                    error = error + squared_distances(points, book[nearest])
                    codes.append(nearest)
                table = pa.ipc.open_stream(rows.as_buffer()).read_all()
                code = np.column_stack(codes).astype(np.int32)
                offsets = pa.array(np.arange(len(code) + 1, dtype=np.int32) * len(codes))
                table = table.append_column("code", pa.ListArray.from_arrays(offsets, pa.array(code.ravel())))
                error = pa.array([e if e <= MOST_LONG else None for e in error.tolist()], pa.int64())
                yield from table.append_column("error", error).to_batches()

    return code
