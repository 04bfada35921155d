"""Running totals over a whole table, without one task that sees every row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quitanda.operators.materialize import stored


def totals_before(df: DataFrame, group: list[str], value: str, totals: dict[str, Column]) -> DataFrame:
    """Sum ``totals`` over the rows of each (group, value) and over those with a greater value.

    Returns one row per distinct (group, value), with each total as ``name`` and its
    sum over all greater values of the group as ``name_before``. NULL values count as the
    greatest. Shares and ranks follow from these: a rank is 1 + the rows before.

    The distinct values are dealt out in ranges of the sort order. Each range is summed
    in its own task, and the sums of whole ranges carry over to the next ones. So
    neither a large group nor a group with many distinct values meets in one task.
    """
    each = df.groupBy(*group, value).agg(*[total.alias(name) for name, total in totals.items()])
    order = [*group, F.col(value).desc_nulls_first()]
    ranges = stored(each.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "value-ranges")
    carried = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    within = (Window.partitionBy("_range", *group).orderBy(F.col(value).desc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))

    def sums(window: Window) -> list[Column]:
        return [F.coalesce(F.sum(name).over(window), F.lit(0)).alias(f"_{name}") for name in totals]

    whole = ranges.groupBy("_range", *group).agg(*[F.sum(name).alias(name) for name in totals])
    offsets = whole.select(F.col("_range").alias("_from"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], *sums(carried))
    offsets = offsets.withColumnsRenamed({f"_{name}": f"_{name}_carried" for name in totals})
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)],
                  F.col("_range") == F.col("_from"))
    return (ranges.select("*", *sums(within)).join(offsets, same)
            .select(*group, value, *totals, *[(F.col(f"_{n}") + F.col(f"_{n}_carried")).alias(f"{n}_before") for n in totals]))
