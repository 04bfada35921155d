"""Walks over parent links (the category tree) with joins, not recursion
on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quitanda.operators.materialize import materialize


def bounded_paths(nodes: DataFrame, key: str, parent: str, name: str, max_depth: int = 3,
                  sep: str = " > ") -> DataFrame:
    """Level and root-first path of each node, following at most
    ``max_depth`` nodes up to a root (NULL parent).

    ``max_depth - 1`` left self-joins walk the chain. Level and path are
    NULL when the chain reaches a missing parent, revisits a node, or needs
    more than ``max_depth`` nodes.
    """
    links = nodes.select(F.col(key).alias("_k"), F.col(parent).alias("_p"), F.col(name).alias("_n"))
    walk = nodes.select(F.col(key).alias("k0"), F.col(parent).alias("p0"), F.col(name).alias("n0"))
    for i in range(1, max_depth):
        step = links.select(F.col("_k").alias(f"k{i}"), F.col("_p").alias(f"p{i}"),
                            F.col("_n").alias(f"n{i}"))
        walk = walk.join(step, F.col(f"p{i - 1}") == F.col(f"k{i}"), "left")
    level = None
    path = None
    # Walk from the node upwards: chain i ends at a root when p{i} is NULL,
    # every parent so far was found, and no node repeats.
    for i in reversed(range(max_depth)):
        found = F.lit(True)
        distinct = F.lit(True)
        for j in range(1, i + 1):
            found = found & F.col(f"k{j}").isNotNull()
            for m in range(j):
                distinct = distinct & (F.col(f"k{j}") != F.col(f"k{m}"))
        ends = found & distinct & F.col(f"p{i}").isNull()
        names = [F.col(f"n{j}") for j in reversed(range(i + 1))]
        lvl = F.when(ends, F.lit(i + 1))
        pth = F.when(ends, F.concat_ws(sep, *names))
        level = lvl if level is None else F.coalesce(lvl, level)
        path = pth if path is None else F.coalesce(pth, path)
    return walk.select(F.col("k0").alias(key), level.cast("int").alias("nivel_calculado"),
                       path.alias("caminho"))


def ancestor_closure(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Pairs (descendant, ancestor) for every node and each node reachable by
    following parent links from it, the node itself included.

    A walk stops at a NULL or missing parent or at a node already visited,
    so cycles terminate. Each pass extends the frontier by one link with a
    join and drops pairs already known; the passes stop when the frontier is
    empty, so the count of passes is the longest chain. The node table is a
    dimension; each pass is checkpointed so lineage stays short.
    """
    links = nodes.select(F.col(key).alias("_child"), F.col(parent).alias("_parent")) \
        .filter(F.col("_parent").isNotNull())
    keys = nodes.select(F.col(key).alias("_k")).distinct()
    links = links.join(keys, F.col("_parent") == F.col("_k"), "left_semi")
    pairs = nodes.select(F.col(key).alias("descendente"), F.col(key).alias("ancestral")).distinct()
    pairs = materialize(pairs)
    frontier = pairs
    while True:
        step = (frontier.join(links, F.col("ancestral") == F.col("_child"))
                .select("descendente", F.col("_parent").alias("ancestral")).distinct()
                .join(pairs, ["descendente", "ancestral"], "left_anti")).checkpoint(eager=True)
        if step.isEmpty():
            return pairs
        pairs = pairs.unionByName(step).checkpoint(eager=True)
        frontier = step
