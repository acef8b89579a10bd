"""Exact top-k inner products over a bit-sliced index.

Each vector component is quantised to the integer ``floor(scale * x)``. A block of rows stores, for
every dimension and bit, one bitmap with a bit per row (a slice). The inner products of a query with
all rows of a block are then sums of slices, added with bitmap logic (AND, XOR, OR) on 64 rows per
machine word. The sum is itself bit-sliced, so the best rows are found from its most significant
slice downward: rows surely inside the top k gather in one bitmap, rows still undecided in another.
Rows left undecided after the last slice have equal scores; the smaller ids among them win.

Slices hold scores that fit a long. Vectors with components so large that they might not are rare: their
products are computed one by one in Python's unbounded integers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm import vector_blocks
from clickpulse.llm.cover_trees import whole_numbers

SCALE = 1024
# Scores stay below this size. A long holds twice as much, which leaves room for rounding in the test.
SCORE_LIMIT = float(1 << 62)
LONGEST = (1 << 63) - 1
# Hex digits of a number above any score of double-precision vectors; with it added, scores sort as text.
WIDE_DIGITS = 560
# Every block of queries meets a copy of the whole index.
QUERY_ROWS = 4096
QUERIES_AT_ONCE = 64
FOUND = "query_id long, vec_id long, wide string, score long"


def _quantised(table, dim: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].combine_chunks().to_numpy()
    return ids, np.floor(vector_blocks.as_matrix(table["vector"], dim) * scale).astype(np.int64)


def slice_rows(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slices ``[dim, bit, word]`` of the integer rows ``x`` less each dimension's minimum, and the minima."""
    low = x.min(axis=0)
    shifted = x - low
    bits = max(1, int(shifted.max()).bit_length())
    rows = np.zeros((x.shape[1], bits, -(-len(x) // 64) * 64), np.uint8)
    for b in range(bits):
        rows[:, b, : len(x)] = (shifted >> b & 1).T
    return np.packbits(rows, axis=2, bitorder="little").view(np.uint64), low


def _add(total: list[np.ndarray], at: int, addend: list[np.ndarray]) -> None:
    """Add the bit-sliced number ``addend``, shifted left by ``at`` bits, into ``total``."""
    carry = None
    for i, a in enumerate(addend):
        t = total[at + i]
        half = t ^ a
        if carry is None:
            carry = t & a
            total[at + i] = half
        else:
            both = t & a
            total[at + i] = half ^ carry
            carry = both | (half & carry)
    i = at + len(addend)
    while i < len(total) and carry.any():
        total[i], carry = total[i] ^ carry, total[i] & carry
        i += 1


def slice_products(slices: np.ndarray, low: np.ndarray, q: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit-sliced inner products of the queries ``q`` with all rows, and what to add to each query's.

    A negative weight w takes the inverted slices: ``w*u = |w|*(m - u) - |w|*m`` for ``m = 2**bits - 1``.
    """
    dims, bits, words = slices.shape
    weight, negative = np.abs(q), q < 0
    top = (1 << bits) - 1
    offset = (q * low).sum(axis=1) - np.where(negative, weight, 0).sum(axis=1) * top
    most = int(weight.sum(axis=1).max()) * top
    total = [np.zeros((len(q), words), np.uint64) for _ in range(max(1, most.bit_length()))]
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    for d in range(dims):
        flip = np.where(negative[:, d], ones, np.uint64(0))[:, None]
        signed = [s ^ flip for s in slices[d]]
        for c in range(int(weight[:, d].max()).bit_length()):
            has = np.where(weight[:, d] >> c & 1 == 1, ones, np.uint64(0))[:, None]
            _add(total, c, [s & has for s in signed])
    return total, offset


def top_rows(total: list[np.ndarray], candidates: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(query, row)`` positions of the ``k`` largest sums per query; of equal sums the first rows."""
    inside, open_ = np.zeros_like(candidates), candidates
    for s in reversed(total):
        with_bit = open_ & s
        more = inside | with_bit
        over = np.bitwise_count(more).sum(axis=1, dtype=np.int64)[:, None] > k
        inside = np.where(over, inside, more)
        open_ = np.where(over, with_bit, open_ & ~s)

    def positions(words):
        q, w = np.nonzero(words)
        set_ = np.unpackbits(words[q, w].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        i, b = np.nonzero(set_)
        return q[i], w[i] * 64 + b

    sure_q, sure_row = positions(inside)
    tied_q, tied_row = positions(open_)
    order = np.arange(len(tied_q)) - np.searchsorted(tied_q, tied_q)
    fits = order < k - np.bitwise_count(inside).sum(axis=1, dtype=np.int64)[tied_q]
    return np.concatenate([sure_q, tied_q[fits]]), np.concatenate([sure_row, tied_row[fits]])


def _search_block(ids, slices, low, query_ids, q, k):
    everyone = np.zeros(slices.shape[2] * 64, np.uint8)
    everyone[: len(ids)] = 1
    everyone = np.packbits(everyone, bitorder="little").view(np.uint64)
    for a in range(0, len(q), QUERIES_AT_ONCE):
        own, part = query_ids[a : a + QUERIES_AT_ONCE], q[a : a + QUERIES_AT_ONCE]
        candidates = np.repeat(everyone[None], len(part), axis=0)
        at = np.searchsorted(ids, own)
        mine = np.flatnonzero((at < len(ids)) & (ids[np.minimum(at, len(ids) - 1)] == own))
        candidates[mine, at[mine] // 64] &= ~(np.uint64(1) << (at[mine] % 64).astype(np.uint64))
        total, offset = slice_products(slices, low, part)
        which, row = top_rows(total, candidates, k)
        score = offset[which]
        for b, s in enumerate(total):
            score = score + ((s[which, row // 64] >> (row % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << b)
        yield own[which], ids[row], score


def _is_small(scale: int) -> Column:
    """Whether the products of a vector with any other such vector surely fit a long."""
    size = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double") * scale))) + 1
    return F.col("dim") * size * size < SCORE_LIMIT


def _wide_products(queries: DataFrame, vectors: DataFrame, k: int, scale: int, block_rows: int) -> DataFrame:
    """The best ``vectors`` for each of ``queries`` in the columns of ``FOUND``, by integers of any size."""

    def pack(ids: str, rows: str):
        def packed(table):
            x = vector_blocks.as_matrix(table["vector"], table["dim"][0].as_py())
            return {ids: table["vec_id"].combine_chunks().to_numpy().tobytes(), rows: x.tobytes()}

        return packed

    index, n_index = vector_blocks.pack_blocks(vectors, pack("ids", "rows"), "ids binary, rows binary", "index_block", block_rows)
    asked, n_asked = vector_blocks.pack_blocks(
        queries, pack("query_ids", "query_rows"), "query_ids binary, query_rows binary", "query_block", QUERIES_AT_ONCE
    )

    def search(batches):
        import pandas as pd

        for batch in batches:
            for b in batch.itertuples():
                x, q = (whole_numbers(np.frombuffer(v).reshape(-1, b.dim), scale).astype(object) for v in (b.rows, b.query_rows))
                ids = np.frombuffer(b.ids, np.int64).tolist()
                rows = []
                for query_id, own in zip(np.frombuffer(b.query_ids, np.int64).tolist(), q):
                    scores = sorted((-score, i) for score, i in zip((x @ own).tolist(), ids) if i != query_id)[:k]
                    rows += [(query_id, i, -less) for less, i in scores]
                found = pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])
                found["wide"] = [f"{s + (1 << 4 * WIDE_DIGITS - 1):0{WIDE_DIGITS}x}" if abs(s) > LONGEST else None for s in found["score"]]
                found["score"] = [max(-LONGEST - 1, min(LONGEST, s)) for s in found["score"]]
                yield found.astype({"query_id": "int64", "vec_id": "int64", "score": "int64"})[["query_id", "vec_id", "wide", "score"]]

    return vector_blocks.meet_blocks(asked, n_asked, index, n_index).mapInPandas(search, FOUND)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    scale: int = SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = vector_blocks.BLOCK_ROWS,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest quantised inner product, for each of ``queries``.

    Returns ``query_id, rank, vec_id, score``. A row is never its own neighbour, equal scores go to
    the smaller id, and only vectors of the query's dimension are its candidates. Left out are only
    vectors that ``vector_blocks.usable_vectors`` leaves out. A score beyond a long is ranked by its true size
    and returned as the largest or smallest long. Fewer than ``k`` candidates are all returned; an empty
    table gives an empty result.
    """
    schema = "ids binary, low binary, slices binary, bits int"
    every_vector = vector_blocks.usable_vectors(vectors, id_col, vector_col)
    every_query = vector_blocks.usable_vectors(queries, id_col, vector_col)
    index, asked = every_vector.where(_is_small(scale)), every_query.where(_is_small(scale))

    def pack_index(table):
        ids, x = _quantised(table, table["dim"][0].as_py(), scale)
        slices, low = slice_rows(x)
        return {"ids": ids.tobytes(), "low": low.tobytes(), "slices": slices.tobytes(), "bits": slices.shape[1]}

    def pack_queries(table):
        ids, x = _quantised(table, table["dim"][0].as_py(), scale)
        return {"query_ids": ids.tobytes(), "query_rows": x.tobytes()}

    index_blocks, n_index = vector_blocks.pack_blocks(index, pack_index, schema, "index_block", block_rows)
    query_blocks, n_queries = vector_blocks.pack_blocks(
        asked, pack_queries, "query_ids binary, query_rows binary", "query_block", QUERY_ROWS
    )

    def search(batches):
        import pandas as pd

        for batch in batches:
            for b in batch.itertuples():
                slices = np.frombuffer(b.slices, np.uint64).reshape(b.dim, b.bits, -1)
                q = np.frombuffer(b.query_rows, np.int64).reshape(-1, b.dim)
                ids, low = np.frombuffer(b.ids, np.int64), np.frombuffer(b.low, np.int64)
                for query_id, vec_id, score in _search_block(ids, slices, low, np.frombuffer(b.query_ids, np.int64), q, k):
                    yield pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})

    pairs = vector_blocks.meet_blocks(query_blocks, n_queries, index_blocks, n_index)
    found = pairs.mapInPandas(search, "query_id long, vec_id long, score long").withColumn("wide", F.lit(None).cast("string"))
    large = every_vector.where(~_is_small(scale))
    if not large.isEmpty():
        found = found.unionByName(_wide_products(every_query, large, k, scale, block_rows))
        found = found.unionByName(_wide_products(every_query.where(~_is_small(scale)), index, k, scale, block_rows))
    # Scores beyond a long stand before or after all others, by their own order.
    above = F.when(F.col("wide").isNull(), 0).otherwise(F.signum(F.col("score").cast("double")))
    order = Window.partitionBy("query_id").orderBy(above.desc(), F.desc("wide"), F.desc("score"), F.asc("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
