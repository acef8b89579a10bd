"""Approximate nearest neighbours by cosine from randomly rotated one-bit codes.

Unit vectors are turned by one random rotation and coded by the signs of their components, one bit
each. With the stored scalar ``<code vector, rotated vector>`` the code gives an unbiased estimate of
the inner product with any query, and a bound on its error that shrinks with the square root of the
dimension. Queries are rotated too and quantised to a few bits, so that an estimate is a handful of
AND and popcount steps on packed words. Only vectors whose bound reaches the best exact scores found
so far are compared in full precision, so every returned score is exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from clickpulse.llm import vector_blocks

QUERY_BITS = 6
# Error bounds in standard deviations of the estimate; 3 misses about one neighbour in a thousand.
ERROR_WIDTH = 3.0
# Every block of queries meets a copy of the whole index.
QUERY_ROWS = 4096


def rotation(dim: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same wherever it is made."""
    q, r = np.linalg.qr(np.random.default_rng([seed, dim]).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def sign_codes(unit: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits ``[row, word]`` of the turned unit vectors, and their correction scalars."""
    turned = unit @ turn
    bits = np.zeros((len(unit), -(-unit.shape[1] // 64) * 64), np.uint8)
    bits[:, : unit.shape[1]] = turned > 0
    scalar = np.abs(turned).sum(axis=1) / np.sqrt(unit.shape[1])
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64), scalar


def query_planes(turned: np.ndarray, bits: int) -> tuple[np.ndarray, float, float]:
    """Bit planes ``[bit, word]`` of one turned query rounded to ``low + step * integer``."""
    low, high = float(turned.min()), float(turned.max())
    step = (high - low) / ((1 << bits) - 1) or 1.0
    level = np.rint((turned - low) / step).astype(np.int64)
    planes = np.zeros((bits, -(-len(turned) // 64) * 64), np.uint8)
    planes[:, : len(turned)] = level >> np.arange(bits)[:, None] & 1
    return np.packbits(planes, axis=1, bitorder="little").view(np.uint64), low, step


def estimate(codes: np.ndarray, scalar: np.ndarray, turned: np.ndarray, bits: int = QUERY_BITS) -> np.ndarray:
    """Estimated inner products of one turned unit query with the coded unit vectors."""
    planes, low, step = query_planes(turned, bits)
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    level_sum = sum(int(np.bitwise_count(p).sum()) << b for b, p in enumerate(planes))
    picked = np.zeros(len(codes), np.int64)
    for b, p in enumerate(planes):
        picked += np.bitwise_count(codes & p).sum(axis=1, dtype=np.int64) << b
    # <signs, q> = 2 * (sum of q where the bit is 1) - sum of q
    dim = len(turned)
    product = 2 * (low * ones + step * picked) - (low * dim + step * level_sum)
    return product / (np.sqrt(dim) * scalar)


def error_bound(scalar: np.ndarray, dim: int, width: float) -> np.ndarray:
    return width * np.sqrt(np.maximum(0.0, 1 - scalar**2)) / (scalar * np.sqrt(max(1, dim - 1)))


def cosines(rows: np.ndarray, norms: np.ndarray, query: np.ndarray, norm: float) -> np.ndarray:
    """Exact cosines, summed the same way for every row so that equal vectors score equally."""
    return (rows * query).sum(axis=1) / (norms * norm)


def _norms(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(axis=1))


def nearest_by_cosine(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    seed: int = 7,
    width: float = ERROR_WIDTH,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = vector_blocks.BLOCK_ROWS,
) -> DataFrame:
    """The ``k`` vectors nearest to each of ``queries`` by cosine that the codes' bounds let through.

    Returns ``query_id, rank, vec_id, score``; scores are exact cosines in double precision. Every
    row is coded and estimated for every query of its dimension, never its own. A true neighbour
    is missed only if its estimate is off by more than ``width`` standard deviations. Left out are
    the vectors that ``vector_blocks.usable_vectors`` leaves out and those whose length is zero or
    beyond double precision. Equal scores go to the smaller id; fewer than ``k`` candidates are
    all returned; an empty table gives an empty result.
    """

    def rows_of(table):
        ids = table["vec_id"].combine_chunks().to_numpy()
        x = vector_blocks.as_matrix(table["vector"], table["dim"][0].as_py())
        with np.errstate(over="ignore", under="ignore"):
            norm = _norms(x)
        ok = (norm > 0) & np.isfinite(norm)
        return ids[ok], np.ascontiguousarray(x[ok]), norm[ok]

    def pack_index(table):
        ids, x, norm = rows_of(table)
        if not len(ids):
            return None
        codes, scalar = sign_codes(x / norm[:, None], rotation(x.shape[1], seed))
        # Vectors that came as floats travel as floats.
        short = x.astype(np.float32) if table["vector"].type.value_type.bit_width == 32 else x
        return {"ids": ids.tobytes(), "rows": short.tobytes(), "codes": codes.tobytes(), "scalar": scalar.tobytes()}

    def pack_queries(table):
        ids, x, _ = rows_of(table)
        return {"query_ids": ids.tobytes(), "query_rows": x.tobytes()} if len(ids) else None

    index_blocks, n_index = vector_blocks.pack_blocks(
        vector_blocks.usable_vectors(vectors, id_col, vector_col),
        pack_index,
        "ids binary, rows binary, codes binary, scalar binary",
        "index_block",
        block_rows,
    )
    query_blocks, n_queries = vector_blocks.pack_blocks(
        vector_blocks.usable_vectors(queries, id_col, vector_col),
        pack_queries,
        "query_ids binary, query_rows binary",
        "query_block",
        QUERY_ROWS,
    )

    def search(batches):
        import pandas as pd

        for batch in batches:
            for b in batch.itertuples():
                ids, scalar = np.frombuffer(b.ids, np.int64), np.frombuffer(b.scalar)
                kind = np.float32 if len(b.rows) == 4 * len(ids) * b.dim else np.float64
                x = np.frombuffer(b.rows, kind).astype(np.float64).reshape(len(ids), b.dim)
                codes = np.frombuffer(b.codes, np.uint64).reshape(len(ids), -1)
                norm, error, turn = _norms(x), error_bound(scalar, b.dim, width), rotation(b.dim, seed)
                found = []
                for query_id, q in zip(np.frombuffer(b.query_ids, np.int64), np.frombuffer(b.query_rows).reshape(-1, b.dim)):
                    q_norm = float(_norms(q[None])[0])
                    guess = estimate(codes, scalar, (q / q_norm) @ turn)
                    guess[ids == query_id] = -np.inf
                    first = np.argpartition(-guess, min(4 * k, len(ids)) - 1)[: 4 * k]
                    exact = cosines(x[first], norm[first], q, q_norm)
                    exact[ids[first] == query_id] = -np.inf
                    bar = np.sort(exact)[-k] if len(exact) >= k else -np.inf
                    chosen = guess + error >= bar
                    chosen[first] = True
                    rest = np.flatnonzero(chosen & (ids != query_id))
                    score = cosines(x[rest], norm[rest], q, q_norm)
                    best = np.lexsort((ids[rest], -score))[:k]
                    found.append((np.full(len(best), query_id), ids[rest][best], score[best]))
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    pairs = vector_blocks.meet_blocks(query_blocks, n_queries, index_blocks, n_index)
    return vector_blocks.best_per_query(pairs.mapInPandas(search, "query_id long, vec_id long, score double"), k)
