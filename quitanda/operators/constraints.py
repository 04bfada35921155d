"""Row rules that replace database constraints.

A database rejects a whole batch on the first bad row. Here every row is
tagged with the codes of every rule it breaks, so a load keeps the good
rows, quarantines the bad ones with their reasons, and loses nothing.
Codes: ``not_null:<col>``, ``length:<col>``, ``range:<col>``,
``pattern:<col>``, ``duplicate_key`` and ``foreign_key:<parent table>``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quitanda.operators.materialize import stored

REASONS = "motivos"


def with_reasons(df: DataFrame, checks: list[tuple[Column, str]]) -> DataFrame:
    """Add (or extend) the ``motivos`` array with the codes of broken rules.

    Few rows break a rule, so codes are gathered for these rows only.
    """
    new = F.array().cast("array<string>")
    if checks:
        broken = [F.coalesce(cond, F.lit(False)) for cond, _ in checks]
        codes = F.array(*[F.when(b, F.lit(code)) for b, (_, code) in zip(broken, checks, strict=True)])
        new = F.when(reduce(or_, broken), F.array_except(codes, F.array(F.lit(None).cast("string")))).otherwise(new)
    if REASONS in df.columns:
        return df.withColumn(REASONS, F.concat(F.col(REASONS), new))
    return df.withColumn(REASONS, new)


def not_null_rules(columns: list[str]) -> list[tuple[Column, str]]:
    return [(F.col(c).isNull(), f"not_null:{c}") for c in columns]


def length_rules(limits: dict[str, int]) -> list[tuple[Column, str]]:
    """Text longer (in characters) than its declared limit."""
    return [(F.length(F.col(c)) > n, f"length:{c}") for c, n in limits.items()]


def range_rule(column: str, low: int, high: int) -> tuple[Column, str]:
    """A non-NULL value outside [low, high]."""
    col = F.col(column)
    return (col.isNotNull() & ~col.between(low, high), f"range:{column}")


def pattern_rule(column: str, regex: str) -> tuple[Column, str]:
    """A non-NULL value that does not match ``regex`` (anchor it yourself)."""
    col = F.col(column)
    return (col.isNotNull() & ~col.rlike(regex), f"pattern:{column}")


def flag_duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Tag every row whose key occurs on another row with ``duplicate_key``.

    The per-key count is a window partitioned by the key, so only rows of
    one key meet in a task; keys are near-unique by design.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*key))
    return with_reasons(df.withColumn("_key_rows", n), [(F.col("_key_rows") > 1, "duplicate_key")]) \
        .drop("_key_rows")


def flag_missing_parent(df: DataFrame, column: str | Column, parent_keys: DataFrame,
                        parent_table: str, via_distinct: bool = False) -> DataFrame:
    """Tag rows whose non-NULL reference matches no accepted parent key.

    ``parent_keys`` has one column of distinct accepted keys. By default the
    rows are looked up directly (a left join; Spark broadcasts the keys when
    it measures them small). With ``via_distinct``, meant for large child
    tables, the child's distinct reference values are checked against the
    parents first (a partial aggregation, so a value carried by many rows
    travels once) and only the values found missing are joined back; that
    set is usually tiny, so the child rows are not shuffled for the check. It
    is stored, so pass a stored ``df``, or computing it computes ``df`` too.
    """
    ref = F.col(column) if isinstance(column, str) else column
    flag = f"_missing_{parent_table}"
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias("_parent_key"))
    if via_distinct:
        values = df.select(ref.alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
        missing = (values.join(keys, F.col("_ref") == F.col("_parent_key"), "left_anti")
                   .select(F.col("_ref").alias("_missing_key"), F.lit(True).alias(flag)))
        missing = stored(missing, f"missing-{parent_table}")
        joined = df.join(missing, ref == F.col("_missing_key"), "left").drop("_missing_key")
        broken = F.col(flag).isNotNull()
    else:
        found = keys.distinct().withColumn(flag, F.lit(True))
        joined = df.join(found, ref == F.col("_parent_key"), "left").drop("_parent_key")
        broken = ref.isNotNull() & F.col(flag).isNull()
    return with_reasons(joined, [(broken, f"foreign_key:{parent_table}")]).drop(flag)


def sorted_reasons(df: DataFrame) -> DataFrame:
    """Make ``motivos`` a sorted list of distinct codes."""
    reasons = F.col(REASONS)
    return df.withColumn(REASONS, F.when(F.size(reasons) > 1, F.sort_array(F.array_distinct(reasons))).otherwise(reasons))


def accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.size(F.col(REASONS)) == 0).drop(REASONS)


def rejected(df: DataFrame) -> DataFrame:
    return df.filter(F.size(F.col(REASONS)) > 0)
