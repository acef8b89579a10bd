"""Remove text that a long enough passage repeats anywhere in the corpus.

A byte goes if some string of ``WINDOW`` bytes that covers it also starts anywhere else. Finding these
strings is a suffix-array job, split so that it runs in many tasks. Every string of ``WINDOW`` bytes has
an anchor: the short gram in it with the smallest hash, the first of equals. Equal strings have equal
anchors at equal offsets, so strings can only repeat inside the group of their anchor's gram.
Consecutive strings with one anchor overlap and are kept as one run of text.

Most grams occur once and are dropped unread. Runs that occur twice as a whole repeat throughout. For
the different runs of a gram, the texts right and left of the anchor are sorted (``suffix_order``),
and walking the shared prefixes from long to short finds how far each run's repeated strings reach.
All repeated strings of a run contain its anchor, so together they cover one stretch of it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm import text_keys
from clickpulse.llm.suffix_order import common_prefix, sort_strings
from clickpulse.sources.tables import run_dir

WINDOW = 400
GRAM = 24
# Different runs of one gram that one task sorts; beyond it their strings are compared by hash.
GROUP_RUNS = 20_000
ROWS_AT_ONCE = 10_000
_PLACE_BITS = 20
_CHUNK = (1 << _PLACE_BITS) - 1
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def gram_hashes(data: np.ndarray, up: np.ndarray, down: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from every place on, from sums weighted by powers of an odd base."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    h = (sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1]
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xBF58476D1CE4E5B9)):
        h ^= h >> np.uint64(shift)
        h *= np.uint64(factor)
    return h ^ h >> np.uint64(32)


def _window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring keys, from running minima of blocks in both directions."""
    n = len(keys) - width + 1
    blocks = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def anchored_runs(data: np.ndarray, ends: np.ndarray, up: np.ndarray, down: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor in texts laid end to end: first start, last start, anchor and gram.

    ``ends`` holds where each text ends; no string crosses an end.
    """
    if len(data) < WINDOW:
        return (np.zeros(0, np.int64),) * 4
    grams = gram_hashes(data, up, down)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    keys = grams & ~low | np.arange(len(grams), dtype=np.uint64)
    anchor = (_window_minima(keys, WINDOW - GRAM + 1) & low).astype(np.int64)
    room = np.repeat(ends, np.diff(np.append(0, ends)))[: len(anchor)] - np.arange(len(anchor)) >= WINDOW
    changes = np.append(True, (anchor[1:] != anchor[:-1]) | (room[1:] != room[:-1]))
    first = np.flatnonzero(changes)
    last = np.append(first[1:], len(anchor)) - 1
    kept = room[first]
    first, last = first[kept], last[kept]
    return first, last, anchor[first], grams[anchor[first]].view(np.int64)


def _runs_of_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import xxhash

    up = _powers(_BASE, _CHUNK + 1)
    down = _powers(pow(_BASE, -1, 1 << 64), _CHUNK + 1)

    def runs(parts):
        whole = b"".join(p[3] for p in parts)
        ends = np.cumsum([len(p[3]) for p in parts])
        first, last, anchor, gram = anchored_runs(np.frombuffer(whole, np.uint8), ends, up, down)
        part = np.searchsorted(ends, first, side="right")
        begins = np.append(0, ends)[part]
        stop = last + WINDOW
        digest = [xxhash.xxh3_64_intdigest(whole[a:b]) for a, b in zip(first.tolist(), stop.tolist())]
        ids, contents, offsets = (np.array([p[i] for p in parts], np.int64) for i in range(3))
        return pd.DataFrame({
            "_id": ids[part],
            "_content": contents[part],
            "at": offsets[part] + first - begins,
            "size": (stop - first).astype(np.int32),
            "anchor": (anchor - first).astype(np.int32),
            "gram": gram,
            "digest": np.array(digest, np.uint64).view(np.int64),
        })

    parts, held = [], 0
    for batch in batches:
        for i, content, text in batch[["_id", "_content", "text"]].itertuples(index=False, name=None):
            data = text.encode("utf-8", "replace")
            # A text beyond the chunk goes in pieces that overlap, so that every string starts in one piece.
            for a in range(0, max(1, len(data) - WINDOW + 1), _CHUNK - WINDOW + 1):
                piece = data[a : a + _CHUNK]
                if len(piece) < WINDOW:
                    continue
                if held + len(piece) > _CHUNK:
                    yield runs(parts)
                    parts, held = [], 0
                parts.append((i, content, a, piece))
                held += len(piece)
    if parts:
        yield runs(parts)


def _reach(order: list[int], shares: list[int], other: list[bytes], rank: list[int]) -> list[int]:
    """For every run the longest match on the ``other`` side with a run whose two sides add up to a window.

    ``order`` and ``shares`` sort the runs by their first side. Groups that share long prefixes join
    first; in a group, the longest match on the other side is with a neighbour in that side's order
    (``rank``), so only new neighbours are compared. -1 means that no string of the run repeats.
    """
    best = [-1] * len(order)
    at = sorted(range(len(rank)), key=rank.__getitem__)
    groups = {i: [rank[i]] for i in order}
    head = list(range(len(order)))
    longest = max(map(len, other))

    def find(i):
        while head[i] != i:
            head[i] = head[head[i]]
            i = head[i]
        return i

    for place in sorted(range(1, len(order)), key=lambda p: -shares[p]):
        shared = shares[place]
        if shared + longest < WINDOW:
            break
        a, b = find(order[place - 1]), find(order[place])
        if len(groups[a]) < len(groups[b]):
            a, b = b, a
        large, small = groups[a], groups.pop(b)
        head[b] = a
        for r in small:
            i, p = at[r], bisect_left(large, r)
            for near in large[max(0, p - 1) : p + 1]:
                j = at[near]
                match = common_prefix(other[i], other[j])
                if match + shared >= WINDOW:
                    best[i], best[j] = max(best[i], match), max(best[j], match)
            large.insert(p, r)
    return best


def repeated_stretches(runs: list[tuple[bytes, int]]) -> list[tuple[int, int] | None]:
    """The stretch of each run that strings repeated in another run cover, or None.

    ``runs`` are different texts with the place of their common anchor.
    """
    right = [text[anchor:] for text, anchor in runs]
    left = [text[:anchor][::-1] for text, anchor in runs]
    by_right, by_left = sort_strings(right), sort_strings(left)
    rank_right, rank_left = [0] * len(runs), [0] * len(runs)
    for rank, (order, _) in ((rank_right, by_right), (rank_left, by_left)):
        for place, i in enumerate(order):
            rank[i] = place
    to_left, to_right = _reach(*by_right, left, rank_left), _reach(*by_left, right, rank_right)
    return [None if a < 0 else (anchor - a, anchor + b) for (_, anchor), a, b in zip(runs, to_left, to_right)]


def _stretches_of_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def solve(gram, runs):
        digests = list(runs)
        found = repeated_stretches([runs[d] for d in digests]) if len(runs) > 1 else []
        return [(gram, d, *f) for d, f in zip(digests, found) if f]

    gram, runs, out = None, {}, []
    for batch in batches:
        for g, digest, anchor, text in batch[["gram", "digest", "anchor", "run"]].itertuples(index=False, name=None):
            if g != gram:
                out += solve(gram, runs)
                gram, runs = g, {}
            runs[digest] = (bytes(text), anchor)
        yield pd.DataFrame(out, columns=["gram", "digest", "from", "to"])
        out = []
    yield pd.DataFrame(solve(gram, runs), columns=["gram", "digest", "from", "to"])


def _strings_of_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import xxhash

    for batch in batches:
        for gram, digest, text in batch[["gram", "digest", "run"]].itertuples(index=False, name=None):
            hashes = [xxhash.xxh3_128_digest(text[a : a + WINDOW]) for a in range(len(text) - WINDOW + 1)]
            yield pd.DataFrame({"gram": gram, "digest": digest, "from": range(len(hashes)), "string": hashes})


def _packed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([zlib.compress(t.encode("utf-8", "replace"), 1) for t in batch], dtype=object)


def _packed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Keys and UTF-8 bytes of every text, compressed: whole texts are most of what the joins move."""
    texts = text_keys.keyed_texts(docs, id_col, text_col)
    return texts.select(*text_keys.KEYS, F.octet_length("text").cast("long").alias("n_bytes"), F.pandas_udf(_packed, "binary")("text").alias("packed"))


def _cut_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["gram", "digest", "anchor", "runs", "run"]
    for batch in batches:
        rows = []
        for packed, wanted in batch[["packed", "wanted"]].itertuples(index=False, name=None):
            data = zlib.decompress(packed)
            rows += [(w["gram"], w["digest"], w["anchor"], w["runs"], data[w["at"] : w["at"] + w["size"]]) for w in wanted]
            if len(rows) >= ROWS_AT_ONCE:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        yield pd.DataFrame(rows, columns=columns)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(_id, _content, spans)``: the byte ranges that repeated strings cover, for documents that have any."""
    spark = docs.sparkSession
    texts = text_keys.keyed_texts(docs, id_col, text_col)
    schema = "_id long, _content long, at long, size int, anchor int, gram long, digest long"
    path = run_dir(spark, "repeated-text")
    texts.where(F.octet_length("text") >= WINDOW).mapInPandas(_runs_of_texts, schema).write.parquet(path)
    runs = spark.read.parquet(path)

    different = runs.groupBy("gram", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*text_keys.KEYS, "at", "size", "anchor")).alias("holder")
    ).select("gram", "digest", "n", "holder.*").checkpoint()
    whole = different.where("n > 1").select("gram", "digest", F.lit(0).cast("long").alias("from"), F.col("size").cast("long").alias("to"))
    # Grams with several runs, of which some occur once and so may repeat in part.
    mixed = different.groupBy("gram").agg(F.count(F.lit(1)).alias("runs"), F.min("n").alias("least")).where("runs > 1 and least = 1")
    wanted = (
        different.join(mixed.select("gram", "runs"), "gram")
        .groupBy(*text_keys.KEYS)
        .agg(F.collect_list(F.struct("gram", "digest", "anchor", "runs", "at", "size")).alias("wanted"))
    )
    long_texts = _packed_texts(docs.where(F.octet_length(F.col(text_col).cast("string")) >= WINDOW), id_col, text_col)
    cut = long_texts.join(wanted, text_keys.KEYS).select("packed", "wanted")
    cut = cut.mapInPandas(_cut_runs, "gram long, digest long, anchor int, runs long, run binary").checkpoint()
    stretch = "gram long, digest long, from long, to long"
    few = cut.where(F.col("runs") <= GROUP_RUNS).repartition("gram").sortWithinPartitions("gram").mapInPandas(_stretches_of_groups, stretch)

    many = cut.where(F.col("runs") > GROUP_RUNS).dropDuplicates(["gram", "digest"])
    strings = many.mapInPandas(_strings_of_runs, "gram long, digest long, from long, string binary")
    again = strings.groupBy("string").count().where("count > 1").select("string")
    crowded = strings.join(again, "string").groupBy("gram", "digest").agg(F.min("from").alias("from"), (F.max("from") + WINDOW).alias("to"))

    covered = whole.union(few).union(crowded)
    return (
        runs.join(covered, ["gram", "digest"])
        .groupBy(*text_keys.KEYS)
        .agg(F.collect_list(F.struct((F.col("at") + F.col("from")).alias("start"), (F.col("at") + F.col("to")).alias("end"))).alias("spans"))
    )


def _without(texts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for text, spans in texts:
        kept, removed = [], []
        for packed, found in zip(text, spans):
            data, runs = zlib.decompress(packed), []
            for a, b in sorted((s["start"], s["end"]) for s in (found if found is not None else [])):
                if runs and a <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], b)
                else:
                    runs.append([a, b])
            edges = [0, *(x for run in runs for x in run), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in runs])
        yield pd.DataFrame({"kept": kept, "removed": removed})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, kept, removed)`` for every row of ``docs``.

    ``kept`` are the text's UTF-8 bytes without the repeated ones, ``removed`` the byte ranges taken
    out, joined where they touch. A repeated string goes everywhere it occurs, its first place
    included. Null texts count as empty; a row that repeats another one's text is a repetition like
    any other.
    """
    texts = _packed_texts(docs, id_col, text_col)
    found = texts.join(repeated_spans(docs, id_col, text_col), text_keys.KEYS, "left")
    cleaned = F.pandas_udf(_without, "kept binary, removed array<struct<start:long,end:long>>")("packed", "spans").alias("cleaned")
    return found.select(text_keys.original_id().alias("id"), "n_bytes", cleaned).select(
        "id", "n_bytes", "cleaned.*"
    )
