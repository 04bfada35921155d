"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quitanda.operators.materialize import materialize


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Join every link (a, b) with the smallest node that a is linked to."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(low, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (a, b: long) with the smallest node they reach.

    Returns (node, root), one row for each linked node except the roots
    themselves. Null ends and self-links are ignored; no links give no rows.
    Every round links nodes straight to ever smaller neighbours (large star,
    then small star), so long chains shrink in a logarithmic number of rounds.
    Each round keeps at most one row per link and is checkpointed.
    """
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = links.union(links.select("b", "a"))
        large = (_towards_smallest(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        small = _towards_smallest(large)
        links = materialize(
            small.select("a", F.col("low").alias("b"))
            .union(small.where("b <> low").select("b", "low")).distinct())
