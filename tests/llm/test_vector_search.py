"""Vector searches against brute force over small invented vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import bit_slices, rotated_codes

SCHEMA = "vec_id long, embedding array<float>, score int, block int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, 0) for i, v in rows], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    r = np.random.default_rng(5)
    x = r.standard_normal((600, 40)).astype(np.float32) * 0.2
    x[100:130] = x[7]  # ties
    return x


def odd_vectors():
    return [
        (9001, None),
        (9002, []),
        (9003, [None] * 40),
        (9004, [math.nan] * 40),
        (9005, [math.inf] * 40),
        (9006, [0.1, 0.2]),
        (None, [0.1] * 40),
    ]


def expected(scores, own, k):
    order = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != own]
    return [(int(i), scores[i]) for i in order[:k]]


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_inner_products_are_exact(spark, vectors):
    df = table(spark, [*((i, v.tolist()) for i, v in enumerate(vectors)), *odd_vectors()])
    got = found(bit_slices.top_inner_products(df.where("vec_id % 50 = 7"), df, k=10, block_rows=64))
    z = np.floor(vectors.astype(float) * 1024).astype(int)
    assert got == {q: expected(z @ z[q], q, 10) for q in range(7, 600, 50)}


def test_large_components_take_part(spark):
    """Huge and small queries beside one another; scores beyond a long rank by their true size."""
    rows = [(1, [1.0, -2.0]), (2, [40_000.0, 3.0]), (3, [-5e6, 7e6]), (4, [1e12, -1e12]), (5, [1e30, 0.0]), (6, [3e38, 1.0]), (7, [-2e38, 0.5])]
    df = table(spark, rows)
    got = found(bit_slices.top_inner_products(df, df, k=10))
    z = {i: [math.floor(float(np.float32(x)) * 1024) if abs(x) < 1e9 else int(np.float32(x)) * 1024 for x in v] for i, v in rows}
    for q, own in z.items():
        scores = {i: own[0] * v[0] + own[1] * v[1] for i, v in z.items() if i != q}
        ranked = sorted(scores.items(), key=lambda s: (-s[1], s[0]))
        assert got[q] == [(i, max(-(2**63), min(2**63 - 1, s))) for i, s in ranked]


def test_nearest_by_cosine(spark, vectors):
    df = table(spark, [*((i, v.tolist()) for i, v in enumerate(vectors)), *odd_vectors(), (9007, [0.0] * 40)])
    got = found(rotated_codes.nearest_by_cosine(df.where("vec_id % 20 = 7"), df, k=5, block_rows=64))
    x = vectors.astype(float)
    hits = total = 0
    for q in range(7, 600, 20):
        want = expected((x * x[q]).sum(axis=1) / np.linalg.norm(x, axis=1) / np.linalg.norm(x[q]), q, 5)
        assert len(got[q]) == 5
        hits += len({i for i, _ in want} & {i for i, _ in got[q]})
        total += 5
    assert hits / total >= 0.95


def test_code_estimates_stay_within_their_bound(vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turn = rotated_codes.rotation(40, 1)
    codes, scalar = rotated_codes.sign_codes(unit, turn)
    for q in unit[:20]:
        error = np.abs(rotated_codes.estimate(codes, scalar, q @ turn) - unit @ q)
        assert (error <= rotated_codes.error_bound(scalar, 40, 3.0) + 0.02).mean() > 0.98


@pytest.mark.parametrize("search", [bit_slices.top_inner_products, rotated_codes.nearest_by_cosine])
def test_few_and_no_candidates(spark, search):
    df = table(spark, [(1, [1.0, 0.0]), (2, [1.0, 0.5]), (2, [1.0, 0.5])])
    assert [(r["query_id"], r["vec_id"]) for r in search(df.where("vec_id = 1"), df).collect()] == [(1, 2)]
    assert search(df, df.where(F.lit(False))).count() == 0
