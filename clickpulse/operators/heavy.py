"""Top-N per sliding window from Spark's mergeable frequency sketches, in bounded memory.

A sketch tracks at most a fixed number of keys, however many a window has. With ``tracked`` keys it
estimates a count at most ``SLACK / tracked * N`` too high and never too low, where ``N`` is the number of
rows it saw; merging sketches keeps that bound for their total.

Plan:
1. One sketch per pane (one slide long). Tasks build partial sketches, so a busy pane costs one sketch per
   task in the shuffle.
2. A window of ``w = a * b`` panes is merged in two steps: runs of ``a`` consecutive panes, then ``b`` runs.
   That takes ``a + b`` merges a window instead of ``w``.
3. The keys with the highest estimates are ranked.

A sketch names only keys that surely exceed its own error. Where counts are so even that it names fewer than
``n``, other keys of the window fill the ranks with the error bound as their count. For that, every pane
keeps one key of each of ``n`` hash classes: named keys can take at most as many classes as ranks.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.timewin import epoch_ms, pane_index, windows_per_pane

# A sketch of ``m`` tracked keys has at least m / 0.75 slots, and errs by at most 3.5 rows in as many as it has slots.
SLACK = 3.5 * 0.75


def _merge(sketches: DataFrame, to: str, starts: Column, n: int) -> DataFrame:
    """Merge every sketch into those numbered by the array ``starts``."""
    spread = sketches.select(F.explode(starts).alias(to), "sketch", "rows", *_spares(n))
    return spread.groupBy(to).agg(
        F.call_function("approx_top_k_combine", F.col("sketch")).alias("sketch"),
        F.sum("rows").alias("rows"),
        *[F.min(c).alias(c) for c in _spares(n)],
    )


def _spares(n: int) -> list[str]:
    return [f"spare_{i}" for i in range(n)]


def window_sketches(df: DataFrame, key: str, n: int, size_ms: int, slide_ms: int, tracked: int, ts: str = "ts") -> DataFrame:
    """``(window_end, sketch, rows, spare_0 .. spare_{n-1})`` per sliding window; rows without a key are left out."""
    w = windows_per_pane(size_ms, slide_ms)
    a = max(d for d in range(1, isqrt(w) + 1) if w % d == 0)
    keyed = df.where(F.col(key).isNotNull()).select(pane_index(epoch_ms(ts), slide_ms).alias("pane"), F.col(key).alias("key"))
    hash_class = F.pmod(F.xxhash64("key"), F.lit(n))
    panes = keyed.groupBy("pane").agg(
        F.call_function("approx_top_k_accumulate", F.col("key"), F.lit(tracked)).alias("sketch"),
        F.count("*").alias("rows"),
        *[F.min(F.when(hash_class == i, F.col("key"))).alias(c) for i, c in enumerate(_spares(n))],
    )
    pane, run = F.col("pane"), F.col("run")
    runs = _merge(panes, "run", F.sequence(pane - (a - 1), pane, F.lit(1).cast("long")), n)
    windows = _merge(runs, "first_pane", F.sequence(run - (w - a), run, F.lit(a).cast("long")), n)
    return windows.withColumn("window_end", (F.col("first_pane") + w) * slide_ms).drop("first_pane")


def approx_top_n(
    df: DataFrame,
    key: str,
    n: int,
    size_ms: int,
    slide_ms: int,
    tracked: int = 10_000,
    ts: str = "ts",
) -> DataFrame:
    """``(window_end, row_num, key, cnt)`` with ``c <= cnt <= c + 2 * SLACK / tracked * N`` for a window of ``N`` rows.

    Counts are exact while a window has no more than ``tracked`` keys; ties go to the smaller key.
    """
    named = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(tracked))
    found = window_sketches(df, key, n, size_ms, slide_ms, tracked, ts).withColumn("named", named)
    # An unnamed key's count is at most twice the error of the sketch.
    bound = F.floor(F.col("rows") * (2 * SLACK / tracked))
    listed = F.transform("named", lambda x: x["item"])
    spare = F.filter(F.array(*_spares(n)), lambda k: k.isNotNull() & ~F.array_contains(listed, k))
    fill = F.transform(spare, lambda k: F.struct((-bound).alias("less"), k.alias("key")))
    # ``named`` comes with the highest counts first: only keys that tie with rank n or beat it need sorting.
    least = F.element_at("named", n)["count"]
    best = F.transform(
        F.filter("named", lambda x: x["count"] >= least), lambda x: F.struct((-x["count"]).alias("less"), x["item"].alias("key"))
    )
    few = F.transform("named", lambda x: F.struct((-x["count"]).alias("less"), x["item"].alias("key")))
    ranked = F.slice(F.array_sort(F.when(F.size("named") >= n, best).otherwise(F.concat(few, fill))), 1, n)
    return found.select("window_end", F.posexplode(ranked).alias("_rank", "_row")).select(
        "window_end",
        (F.col("_rank") + 1).cast("long").alias("row_num"),
        F.col("_row.key").alias(key),
        (-F.col("_row.less")).cast("long").alias("cnt"),
    )
