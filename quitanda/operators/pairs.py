"""Count how often two items occur in the same group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = 64  # items of a group that are paired at once


def count_pairs(members: DataFrame, group: str, item: str, part: int = PART) -> DataFrame:
    """For each pair of items, the number of groups that hold both: a, b (a < b), n.

    ``members`` has one row per group and item. Most groups fit one part of about
    ``part`` items and yield their pairs where they are. A larger group is dealt into
    several parts, and each two parts meet in a row of their own. So its pairs are
    counted by many tasks, and no row grows with the group.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / part).alias("_parts"))
    dealt = (members.join(sizes, group)
             .withColumn("_part", F.pmod(F.xxhash64(item), F.col("_parts")))
             .groupBy(group, "_parts", "_part").agg(F.sort_array(F.collect_list(item)).alias("_items")))
    inside = dealt.select(F.explode(F.expr("""flatten(transform(_items, (x, i) ->
        transform(slice(_items, i + 2, size(_items)), y -> struct(x AS a, y AS b))))""")).alias("p")).select("p.*")
    large = dealt.filter("_parts > 1")
    other = large.select(group, F.col("_part").alias("_other"), F.col("_items").alias("_others"))
    x, y = F.col("_x"), F.col("_y")
    across = (large.join(other, group).filter("_part < _other")
              .select("_others", F.explode("_items").alias("_x")).select("_x", F.explode("_others").alias("_y"))
              .select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")))
    return inside.unionByName(across).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
