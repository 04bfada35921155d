"""Composable data-quality checks.

Every check returns rows of ``(check, target, status, observed, detail)`` so
checks combine with ``unionByName`` into one report. Status is SUCCESS,
WARNING or ERROR. Checks are generic over tables and columns; presets in
:mod:`quitanda.plans.quality` apply them to the retail tables.

Row-level rules on one table share one aggregate (one scan); key and
reference rules are an aggregate or an anti join each. Only the one-row
results ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("observed", T.DecimalType(20, 2)),
    T.StructField("detail", T.StringType()),
])
RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields]
SUCCESS, WARNING, ERROR = "SUCCESS", "WARNING", "ERROR"


def as_result(df: DataFrame, check: str, target: str | Column, observed: Column, status: Column,
              detail: Column) -> DataFrame:
    """Project ``df`` (usually one aggregated row) to the result columns."""
    tgt = F.lit(target) if isinstance(target, str) else target
    return df.select(F.lit(check).alias("check"), tgt.alias("target"), status.alias("status"),
                     observed.cast("decimal(20,2)").alias("observed"), detail.alias("detail"))


def _above_zero(observed: Column, severity: str) -> Column:
    return F.when(observed > 0, F.lit(severity)).otherwise(F.lit(SUCCESS))


def count_rule(agg_row: DataFrame, check: str, target: str, count_col: str,
               severity: str = ERROR, what: str = "rows") -> DataFrame:
    """A rule whose finding is a count: any count above 0 is ``severity``."""
    n = F.col(count_col)
    return as_result(agg_row, check, target, n, _above_zero(n, severity),
                     F.format_string(f"%d {what}", n))


def row_count(df: DataFrame, check: str, target: str, warn_below: int = 10) -> DataFrame:
    """0 rows is ERROR, fewer than ``warn_below`` WARNING, else SUCCESS."""
    counted = df.agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    status = (F.when(n == 0, F.lit(ERROR)).when(n < warn_below, F.lit(WARNING))
              .otherwise(F.lit(SUCCESS)))
    return as_result(counted, check, target, n, status, F.format_string("%d rows", n))


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
            check: str, target: str) -> DataFrame:
    """Child rows whose reference equals no parent value; NULL is an orphan.

    Child values are counted per distinct value first (partial aggregation
    on the map side), so a value carried by a large share of the rows
    crosses the anti join as one row with its count.
    """
    keys = parent.select(F.col(parent_col).alias("_parent_key")).distinct()
    values = child.groupBy(child_col).agg(F.count(F.lit(1)).alias("_rows"))
    missing = values.join(keys, F.col(child_col) == F.col("_parent_key"), "left_anti")
    return count_rule(missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("n")), check, target,
                      "n", what="orphan rows")


@dataclass(frozen=True)
class RowRule:
    """A row-level rule: rows where ``breaks`` is true are counted for
    (``check``, ``<table>.<suffix>``); a NULL predicate passes."""
    check: str
    suffix: str
    breaks: Column
    severity: str = ERROR
    what: str = "rows"


def evaluate_row_rules(df: DataFrame, table: str, rules: list[RowRule]) -> DataFrame:
    """Count every rule's breaking rows in one aggregate over ``df`` and
    return one result row per rule (the rules may belong to several checks)."""
    agg = df.agg(*[F.count_if(F.coalesce(r.breaks, F.lit(False))).alias(f"_r{i}")
                   for i, r in enumerate(rules)])
    rows = F.array(*[F.struct(F.lit(r.check).alias("check"),
                              F.lit(f"{table}.{r.suffix}" if r.suffix else table).alias("target"),
                              F.col(f"_r{i}").alias("n"), F.lit(r.severity).alias("sev"),
                              F.lit(r.what).alias("what"))
                     for i, r in enumerate(rules)])
    n = F.col("n")
    return agg.select(F.inline(rows)).select(
        "check", "target", F.when(n > 0, F.col("sev")).otherwise(F.lit(SUCCESS)).alias("status"),
        n.cast("decimal(20,2)").alias("observed"),
        F.concat(n.cast("string"), F.lit(" "), F.col("what")).alias("detail"))


def rule_counts(df: DataFrame, table: str, rules: dict[str, Column], check: str,
                severity: str = ERROR, what: str = "rows") -> DataFrame:
    """Count rows breaking each rule of one check in one aggregate over ``df``.

    ``rules`` maps a target suffix (usually a column) to a predicate that is
    true for a breaking row; a NULL predicate passes.
    """
    return evaluate_row_rules(df, table, [RowRule(check, suffix, breaks, severity, what)
                                          for suffix, breaks in rules.items()])


def nulls(df: DataFrame, table: str, columns: Iterable[str], check: str) -> DataFrame:
    """Rows where each required column is NULL (ERROR when any)."""
    return rule_counts(df, table, {c: F.col(c).isNull() for c in columns}, check,
                       what="NULL values")


def duplicated_keys(df: DataFrame, key: list[str], check: str, target: str) -> DataFrame:
    """Number of distinct key values found on two or more rows (ERROR when any)."""
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    agg = per_key.agg(F.count_if(F.col("_rows") > 1).alias("n"))
    return count_rule(agg, check, target, "n", what="duplicated key values")


def min_rank_not_one(df: DataFrame, group: list[str], rank: str, check: str,
                     target: str) -> DataFrame:
    """Groups whose least rank is not 1 (ERROR when any)."""
    mins = df.groupBy(*group).agg(F.min(rank).alias("_min"))
    agg = mins.agg(F.count_if(F.col("_min") != 1).alias("n"))
    return count_rule(agg, check, target, "n", what="groups")


def rank_gaps(df: DataFrame, group: list[str], rank: str, check: str, target: str) -> DataFrame:
    """Rows (but each group's first) whose rank is not the previous rank + 1.

    Ties count, as in the existing check (ranks 1, 1, 3 give two). Computed from the
    per-group histogram of rank values, which is small, instead of ordering
    every row of a group in one task: a value seen c times contributes
    c - 1 rows, plus one more when it does not follow the previous distinct
    value by exactly one (except for the group's first value).
    """
    hist = df.groupBy(*group, rank).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy(rank)
    prev = F.lag(rank).over(w)
    steps = hist.select((F.col("_c") - 1
                         + F.when(prev.isNotNull() & (F.col(rank) != prev + 1), 1).otherwise(0))
                        .alias("_bad"))
    agg = steps.agg(F.coalesce(F.sum("_bad"), F.lit(0)).alias("n"))
    return count_rule(agg, check, target, "n", severity=WARNING, what="rank steps")


def rank_mismatches(df: DataFrame, group: list[str], rank: str, check: str,
                    target: str) -> DataFrame:
    """Rows whose stored rank differs from the rank recomputed from it
    (1 + rows of the group with a smaller stored rank); valid ties pass.
    Read off the per-group histogram of rank values, like :func:`rank_gaps`."""
    hist = df.groupBy(*group, rank).agg(F.count(F.lit(1)).alias("_c"))
    w = (Window.partitionBy(*group).orderBy(rank)
         .rowsBetween(Window.unboundedPreceding, -1))
    expected = F.coalesce(F.sum("_c").over(w), F.lit(0)) + 1
    bad = hist.select(F.when(F.col(rank) != expected, F.col("_c")).otherwise(0).alias("_bad"))
    agg = bad.agg(F.coalesce(F.sum("_bad"), F.lit(0)).alias("n"))
    return count_rule(agg, check, target, "n", severity=WARNING, what="rows off their rank")


def relative_gap(a: DataFrame, b: DataFrame, check: str, target: str,
                 tolerance_pct: float = 1.0, warn_when_missing: bool = False) -> DataFrame:
    """Compare two one-row totals ``a.total`` and ``b.total``.

    Observed is round(100 * |A - B| / B), WARNING above ``tolerance_pct``.
    When either total is NULL or 0 there is no row, or, with
    ``warn_when_missing``, a WARNING row with no observed value.
    """
    from quitanda.functions.money import percent
    both = a.select(F.col("total").alias("_a")).crossJoin(b.select(F.col("total").alias("_b")))
    usable = (F.col("_a").isNotNull() & F.col("_b").isNotNull()
              & (F.col("_a") != 0) & (F.col("_b") != 0))
    if not warn_when_missing:
        both = both.filter(usable)
    observed = F.when(usable, percent(F.abs(F.col("_a") - F.col("_b")), F.col("_b")))
    status = F.when(~usable | (observed > F.lit(tolerance_pct)), F.lit(WARNING)) \
        .otherwise(F.lit(SUCCESS))
    detail = F.format_string("%s against %s", F.col("_a").cast("string"), F.col("_b").cast("string"))
    return as_result(both, check, target, observed, status, detail)


def run_isolated(spark: SparkSession, checks: list[tuple[str, str | list[tuple[str, str]], Callable[[], DataFrame]]]
                 ) -> DataFrame:
    """Evaluate checks so that one that fails to build or run becomes an
    ERROR row for its target instead of stopping the others.

    Each entry is (check name, target, builder); a builder of several results
    gives the list of its (check name, target) pairs as target. The usual case, where
    every check runs, is evaluated as one union in a single action; only
    when that fails are the checks run one by one to find the culprit.
    Results are tiny (one row per target), so they are collected and
    returned as one DataFrame.
    """
    try:
        built = [build().select(*RESULT_COLUMNS) for _, _, build in checks]
        union = built[0]
        for part in built[1:]:
            union = union.unionByName(part)
        rows = [tuple(r) for r in union.collect()]
    except Exception:  # some check is broken: isolate it below
        rows = []
        for check, target, build in checks:
            try:
                rows.extend(tuple(r) for r in build().select(*RESULT_COLUMNS).collect())
            except Exception as exc:  # a broken check must not hide the others
                pairs = target if isinstance(target, list) else [(check, target)]
                rows += [(*pair, ERROR, None, f"check failed: {type(exc).__name__}: {exc}") for pair in pairs]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def quality_report(results: DataFrame, layer: str) -> DataFrame:
    """The results plus one summary row: the number of ERROR rows, and status
    ERROR if there is any, else SUCCESS."""
    summary = results.agg(
        F.count_if(F.col("status") == ERROR).alias("_errors"),
        F.count_if(F.col("status") == WARNING).alias("_warnings"),
        F.count_if(F.col("status") == SUCCESS).alias("_successes"))
    n = F.col("_errors")
    row = as_result(summary, "quality_report", layer, n, _above_zero(n, ERROR),
                    F.format_string("%d errors, %d warnings, %d successes", n,
                                    F.col("_warnings"), F.col("_successes")))
    return results.select(*RESULT_COLUMNS).unionByName(row)
