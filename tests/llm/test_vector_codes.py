"""Codebook compression against plain Lloyd rounds over small invented vectors."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import queries, vector_codes
from clickpulse.llm.cover_trees import CoverTree, squared_distances, whole_numbers


def plain_rounds(ids, vectors, parts=8, entries=16, rounds=6, scale=4096):
    """Codes, errors and codebooks in Python integers, every vector compared with every entry."""
    x = [[math.floor(v * scale) if abs(v) < 2**40 else int(v) * scale for v in row] for row in vectors]
    first = [x[ids.index(i)] for i in sorted(set(ids))[:entries]]
    step = len(x[0]) // parts
    codes, errors, books = [[] for _ in x], [0] * len(x), []
    for p in range(parts):
        part = [row[p * step : (p + 1) * step] for row in x]
        book = [row[p * step : (p + 1) * step] for row in first]
        for round_no in range(rounds + 1):
            far = [[sum((a - b) ** 2 for a, b in zip(row, e)) for e in book] for row in part]
            nearest = [f.index(min(f)) for f in far]
            if round_no < rounds:
                for e in range(len(book)):
                    own = [row for row, n in zip(part, nearest) if n == e]
                    book[e] = [sum(c) // len(own) for c in zip(*own)] if own else book[e]
        for i, n in enumerate(nearest):
            codes[i].append(n)
            errors[i] += far[i][n]
        books.append(book)
    return codes, errors, books


@pytest.mark.parametrize("size", [1.0, 1e9, 1e300])
def test_tree_assigns_like_a_full_comparison(size):
    r = np.random.default_rng(3)
    x = r.standard_normal((700, 6)) * 0.2
    x[50:200] = x[3]
    x[::90] *= size
    points = whole_numbers(x, 4096)
    entries = points[:12]
    nearest, sums, counts = CoverTree.build(points).assign(entries)
    expected = squared_distances(points[:, None], entries[None]).argmin(axis=1)
    assert (nearest == expected).all()
    assert (counts == np.bincount(expected, minlength=12)).all()
    assert all((sums[e] == points[expected == e].sum(axis=0)).all() for e in range(12) if counts[e])


def test_codes_match_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 50)
    r = np.random.default_rng(4)
    x = (r.standard_normal((300, 16)) * 0.2).astype(np.float32)
    x[40:90] = x[2]
    ids = [int(i) for i in r.permutation(300)]
    rows = [(i, v.tolist(), 1, "c", "r") for i, v in zip(ids, x)]
    rows += [rows[0], (901, None, 1, "", ""), (902, [], 1, "", ""), (903, [None] * 16, 1, "", ""), (904, [math.nan] * 16, 1, "", "")]
    rows += [(905, [-math.inf] * 16, 1, "", ""), (906, [0.5], 1, "", "")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, error int, row string, id string")
    coded, books = vector_codes.compress_vectors(df)
    assert coded.columns == ["vec_id", "row", "id", "code", "error"]
    codes, errors, expected = plain_rounds([*ids, ids[0]], [*x.astype(float).tolist(), x[0].astype(float).tolist()])
    assert [b.tolist() for b in books] == expected
    got = sorted((c["vec_id"], c["code"], c["error"]) for c in coded.collect())
    assert got == sorted(zip([*ids, ids[0]], codes, errors))


def test_huge_components_and_missing_ids(spark):
    rows = [(3, [0.1] * 8), (None, [0.2] * 8), (5, [1e200] + [0.3] * 7), (7, [-0.4] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    coded, books = vector_codes.compress_vectors(df, entries=2, rounds=3)
    codes, errors, expected = plain_rounds([3, 9, 5, 7], [v for _, v in rows], entries=2, rounds=3)
    assert [b.tolist() for b in books] == expected
    got = {c["vec_id"]: (c["code"], c["error"]) for c in coded.collect()}
    assert got == {i: (c, e if e < 2**63 else None) for (i, _), c, e in zip(rows, codes, errors)}
    empty, books = vector_codes.compress_vectors(df.limit(0))
    assert empty.count() == 0 and books == []


def test_query_sums_errors_by_label(spark, scratch_dir):
    r = np.random.default_rng(6)
    x = (r.standard_normal((60, 8)) * 0.2).round(3)
    labels = [None if i % 3 == 0 else i % 2 for i in range(60)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(x, labels))]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(scratch_dir + "/embeddings.parquet")
    codes, errors, books = plain_rounds(list(range(60)), x.tolist())
    digest = hashlib.sha256(",".join(str(v) for b in books for e in b for v in e).encode()).hexdigest()
    by_label = {k: sum(e for e, other in zip(errors, labels) if other == k) for k in set(labels)}
    got = queries.compressed_embeddings(spark, scratch_dir).orderBy(F.col("vec_id")).collect()
    assert [tuple(g) for g in got] == [
        (i, "".join(f"{c:02x}" for c in codes[i]), errors[i], by_label[labels[i]], digest) for i in range(60)
    ]
