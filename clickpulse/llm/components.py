"""Connected components of a table of links, by alternating star contractions.

Each round points every node's neighbours at the smallest node seen there: first the larger
neighbours, then the smaller ones. Links only ever move toward smaller nodes, and after a number of
rounds that grows with the logarithm of the longest chain every component is one star around its
smallest node. All steps are joins and aggregates over the links; nothing is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _point_to_smallest(links: DataFrame, of: str) -> DataFrame:
    """For links ``(node, other)``: each ``other``, and the node itself for ``of='smaller'``, beside the smallest."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    near = links.join(least, "node")
    if of == "larger":
        return near.where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("other"))
    moved = near.select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.union(least.select("node", F.col("least").alias("other"))).where("node <> other")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (two long columns); the smallest node names it."""
    a, b = links.columns
    links = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node <> other").distinct().checkpoint()
    )
    state = None
    while True:
        # Both directions, for the larger neighbours of every node.
        both = links.union(links.select("other", "node"))
        links = _point_to_smallest(_point_to_smallest(both, "larger").distinct(), "smaller").distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other")), F.sum(F.col("other") % 1_000_003)).first()
        if now == state:
            break
        state = now
    stars = links.select("node", F.col("other").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component")).distinct()
