"""Near-duplicate documents by SimHash fingerprints, found with pigeonring filtering.

A document's fingerprint has a bit set where more than half of its shingle hashes have it. Two
documents are linked if their fingerprints differ in few bits. To find such pairs, a fingerprint is
cut into a ring of segments. If two fingerprints differ in at most ``distance`` bits, then from some
segment on every chain of ``l`` consecutive segments differs in at most ``l * distance / segments``
bits. Short chains have a budget below one bit, so they must be equal: their value is the bucket key.
Longer chains are checked inside the bucket before the full Hamming distance.

Fingerprints, not documents, are compared, so a group of exact copies counts once. Buckets beyond
``BUCKET_ROWS`` are not paired up: two fingerprints at most two bits apart share a fingerprint at
most one bit from each, and linking every member to such shared neighbours costs a fixed number of
rows per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm import text_keys
from clickpulse.llm.components import connected_components

SHINGLE_WORDS = 3
DISTANCE = 2
SEGMENTS = 8
BUCKET_ROWS = 256
SEED = 42
_HASHES_AT_ONCE = 1 << 18


def fingerprint(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number; zero for a text without words.

    A-Z count as a-z, and words are split at ASCII white space. A text with fewer words than a
    shingle is one shingle.
    """
    import xxhash

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - words_per_shingle + 1)
    first = [0, *ends[: n - 1].tolist()]
    last = (ends[len(words) - n :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for a in range(0, n, _HASHES_AT_ONCE):
        spans = zip(first[a : a + _HASHES_AT_ONCE], last[a : a + _HASHES_AT_ONCE])
        hashes = np.array([digest(joined[i:j], SEED) for i, j in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(words_per_shingle: int = SHINGLE_WORDS):
    """A column function from texts to fingerprints, as signed longs; a null text has fingerprint zero."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values = np.array([fingerprint(t or "", words_per_shingle) for t in batch], np.uint64)
            yield pd.Series(values.view(np.int64))

    return of


def _segment_edges(segments: int) -> list[int]:
    return [round(64 * i / segments) for i in range(segments + 1)]


def _equal_run(segments: int, distance: int) -> int:
    """The longest chain whose budget is below one bit."""
    return max(1, -(-segments // distance) - 1)


def ring_pairs(prints: np.ndarray, start: int, segments: int, distance: int) -> np.ndarray:
    """Index pairs of ``prints`` whose chains from segment ``start`` keep their budgets, then fully compared."""
    edges = _segment_edges(segments)
    a, b = np.triu_indices(len(prints), 1)
    differs = prints[a] ^ prints[b]
    spent = np.zeros(len(a), np.int64)
    for length in range(1, segments + 1):
        s = (start + length - 1) % segments
        width = edges[s + 1] - edges[s]
        spent = spent + np.bitwise_count(differs >> np.uint64(edges[s]) & np.uint64((1 << width) - 1))
        ok = spent * segments <= length * distance
        a, b, differs, spent = a[ok], b[ok], differs[ok], spent[ok]
    return np.column_stack([a, b])


def _spanning_links(prints: np.ndarray, pairs: np.ndarray) -> list[tuple[int, int]]:
    """Links that join what ``pairs`` join, at most one per member."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    out = []
    for i, j in pairs.tolist():
        i, j = find(i), find(j)
        if i != j:
            root[max(i, j)] = min(i, j)
            out.append((int(prints[i]), int(prints[j])))
    return out


def _bucket_links(segments: int, distance: int):
    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(start: pd.Series, members: pd.Series) -> pd.Series:
        out = []
        for s, m in zip(start, members):
            prints = np.sort(np.asarray(m, np.int64))
            pairs = ring_pairs(prints.view(np.uint64), int(s), segments, distance)
            out.append([{"a": a, "b": b} for a, b in _spanning_links(prints, pairs)])
        return pd.Series(out)

    return links


def near_links(prints: DataFrame, distance: int = DISTANCE, segments: int = SEGMENTS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``distance`` (1 or 2) bits apart."""
    if distance not in (1, 2):
        raise ValueError("distance must be 1 or 2")
    edges, run = _segment_edges(segments), _equal_run(segments, distance)

    def bucket(start):
        value = F.lit(0).cast("long")
        for s in (x % segments for x in range(start, start + run)):
            mask = (1 << (edges[s + 1] - edges[s])) - 1
            value = value.bitwiseOR(F.shiftleft(F.shiftrightunsigned("fingerprint", edges[s]).bitwiseAND(F.lit(mask)), edges[s]))
        return F.struct(F.lit(start).alias("start"), value.alias("value"))

    placed = prints.select("fingerprint", F.explode(F.array(*map(bucket, range(segments)))).alias("at")).select("fingerprint", "at.*")
    sizes = placed.groupBy("start", "value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = placed.join(sizes, ["start", "value"]).checkpoint()
    paired = (
        shared.where(F.col("size") <= bucket_rows)
        .groupBy("start", "value")
        .agg(F.collect_list("fingerprint").alias("members"))
        .select(F.explode(_bucket_links(segments, distance)("start", "members")).alias("link"))
        .select("link.*")
    )
    near = F.array(F.col("fingerprint"), *(F.col("fingerprint").bitwiseXOR(F.shiftleft(F.lit(1).cast("long"), b)) for b in range(64)))
    crowded = shared.where(F.col("size") > bucket_rows).select("fingerprint").distinct()
    around = crowded.select("fingerprint", F.explode(near).alias("near"))
    # One bit apart, each is near itself and the other; two bits apart, both are near the two prints between.
    hubs = around.groupBy("near").agg(F.min("fingerprint").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    if distance == 1:
        hubs = hubs.join(crowded.select(F.col("fingerprint").alias("near")), "near", "left_semi")
    return paired.union(around.join(hubs, "near").select(F.col("fingerprint").alias("a"), "b").where("a <> b").distinct())


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_shingle: int = SHINGLE_WORDS,
    distance: int = DISTANCE,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """``(id, fingerprint, component_id, group)`` for every row.

    ``component_id`` is the smallest id that links reach from the row. ``group`` is a fingerprint that
    names the same rows, also where ids are null or repeated. The columns ``carry`` are passed through.

    Documents without words all have fingerprint zero and are linked like any others. A null id is
    never a component's name, unless all ids of the component are null. Repeated rows are returned
    as often as they occur.
    """
    prints = docs.select(
        F.col(id_col).cast("long").alias("id"), fingerprints(words_per_shingle)(F.col(text_col).cast("string")).alias("fingerprint"), *carry
    ).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    groups = connected_components(near_links(distinct.select("fingerprint"), distance))
    grouped = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id", F.col("component").alias("group"))
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component_id", "group", *carry)


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that with the smallest id.

    A document without an id comes before all others, and a row that occurs more than once stays once.
    """
    texts = text_keys.keyed_texts(docs, id_col, text_col)
    groups = near_duplicate_groups(texts, "_id", "text", carry=("_content",))
    stays = groups.groupBy("group").agg(F.min(F.struct(F.col("id").alias("_id"), "_content")).alias("first")).select("first.*")
    rows = text_keys.keyed_rows(docs, id_col, text_col)
    return rows.join(stays, text_keys.KEYS, "left_semi").dropDuplicates(text_keys.KEYS).select("row.*")
