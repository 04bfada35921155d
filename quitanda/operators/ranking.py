"""Rank rows within groups without sending a whole group to one task.

``rank()`` over a window puts every row of a group into one task. When one
group is a third of the data (one state, one peak month) that task is the
job. A rank is only "1 + rows that sort strictly before", so it can be read
off a histogram of the ranked value per group instead: the histogram is
built with partial aggregation, is as small as the number of distinct
values, and joins back to the rows on (group, value).

When even the histogram of a group can be large (a rank over all customers
by spend has about one distinct value per customer), ``spread`` reads the
ranks off running totals instead, which no single task computes alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quitanda.operators.totals import totals_before


def rank_desc(df: DataFrame, group: list[str], value: str, name: str, spread: bool = False) -> DataFrame:
    """Add ``name``: SQL ``rank()`` by ``value`` descending, NULLs first, per ``group``.

    Ties share a rank and the next rank skips, exactly as ``rank()`` does.
    An empty ``group`` ranks over all rows. Group keys and the value may be
    NULL; a NULL group is its own group. ``spread`` suits values that are
    nearly all distinct; ``name`` is then bigint, else int.
    """
    keys = [*group, value]
    if spread:
        ranks = totals_before(df, group, value, {"_n": F.count(F.lit(1))}).withColumn(name, F.col("_n_before") + 1)
    else:
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        before = (Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_first())
                  .rowsBetween(Window.unboundedPreceding, -1))
        ranks = counts.withColumn(name, (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int"))
    renamed = {k: f"_rank_key{i}" for i, k in enumerate(keys)}
    cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in renamed.items()]
    ranks = ranks.select(*[F.col(k).alias(r) for k, r in renamed.items()], name)
    return df.join(ranks, cond, "inner").drop(*renamed.values())
