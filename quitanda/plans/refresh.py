"""Maintenance of stored tables: the refined marts, the stored regional
ranking, month-scoped KPI refreshes, the merged order table, the quality
runs and the daily run that chains them.

Stored tables are Parquet folders. A month-partitioned table is refreshed
with dynamic partition overwrite, so only the months recomputed are
replaced; a month that lost all its rows is overwritten with no rows.
"""

from __future__ import annotations

import datetime as dt
import warnings
import time
import traceback
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quitanda.functions.calendar import ntz_literal
from quitanda.operators import checks as C
from quitanda.operators.materialize import materialize, removes_intermediate_tables, small_tasks
from quitanda.operators.versions import month_start
from quitanda.plans import loading, marts, quality
from quitanda.sources.conform import AUDIT_COLUMNS, trusted_schema
from quitanda.sources.tables import SCHEMAS, Tables


def _as_dates(values) -> list[dt.date]:
    return [dt.date.fromisoformat(v) if isinstance(v, str) else v for v in values]


# Refined marts -------------------------------------------------------------

@removes_intermediate_tables
def rebuild_refined_marts(spark: SparkSession, t: Tables, refined_dir: str,
                          builders: dict | None = None) -> DataFrame:
    """Rebuild each mart in full under ``refined_dir/<mart>``, replacing any
    earlier copy. A mart that fails is reported as 'ERRO' and the others
    still run. Returns (mart, linhas, status).

    The inputs all marts share (current orders, lines joined to them) are
    materialised once first, so the line table is shuffled once per
    rebuild rather than once per mart.
    """
    builders = builders or marts.REFINED_MARTS
    try:
        t = marts.prepare(t)
    except Exception as exc:  # the marts can still build from the raw tables
        warnings.warn(f"marts are built without shared input: {exc}", stacklevel=2)
    rows = []
    for name, build in builders.items():
        path = f"{refined_dir.rstrip('/')}/{name}"
        try:
            with small_tasks(spark):
                build(t).write.mode("overwrite").parquet(path)
            rows.append((name, spark.read.parquet(path).count(), "OK"))
        except Exception:  # one mart's failure must not stop the others
            rows.append((name, None, "ERRO"))
    return spark.createDataFrame(rows, "mart string, linhas bigint, status string")


def read_mart(spark: SparkSession, refined_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{refined_dir.rstrip('/')}/{name}")


def check_marts_exist(spark: SparkSession, refined_dir: str,
                      names=("best_sellers_by_state", "brand_performance")) -> DataFrame:
    """1 and SUCCESS when a stored mart can be found, else 0 and ERROR."""
    rows = []
    for name in names:
        try:
            read_mart(spark, refined_dir, name).schema
            found = 1
        except Exception:  # an absent table is the finding, not a failure
            found = 0
        rows.append(("check_marts_exist", name, C.SUCCESS if found else C.ERROR, found,
                     "stored" if found else "missing"))
    return spark.createDataFrame(
        [(c, tg, s, Decimal(o).quantize(Decimal("0.01")), d) for c, tg, s, o, d in rows],
        C.RESULT_SCHEMA)


def validate_refined(spark: SparkSession, t: Tables, refined_dir: str,
                     as_of="2025-01-10", rebuild: bool = True) -> DataFrame:
    """Run the refined preset on the marts stored in ``refined_dir``, plus the
    summary row. The marts are rebuilt first unless ``rebuild`` is off."""
    if rebuild:
        rebuild_refined_marts(spark, t, refined_dir)

    def m1() -> DataFrame:
        return read_mart(spark, refined_dir, "best_sellers_by_state")

    def m2() -> DataFrame:
        return read_mart(spark, refined_dir, "brand_performance")

    checks = [
        ("check_marts_exist", [("check_marts_exist", m) for m in ("best_sellers_by_state", "brand_performance")],
         lambda: check_marts_exist(spark, refined_dir)),
        ("check_marts_not_empty", "best_sellers_by_state",
         lambda: quality.check_marts_not_empty({"best_sellers_by_state": m1()})),
        ("check_marts_not_empty", "brand_performance",
         lambda: quality.check_marts_not_empty({"brand_performance": m2()})),
        ("check_rank_start", "best_sellers_by_state.posicao", lambda: quality.check_rank_start(m1())),
        ("check_rank_gaps", "best_sellers_by_state.posicao", lambda: quality.check_rank_gaps(m1())),
        ("check_attainment", "brand_performance.perc_atingimento_meta",
         lambda: quality.check_attainment(m2())),
        ("check_non_negative", "brand_performance", lambda: quality.check_non_negative(m2())),
        ("reconcile_quantity", "best_sellers_by_state.total_qtd",
         lambda: quality.reconcile_quantity(m1(), t)),
        ("reconcile_revenue", "brand_performance.vlr_total_vendido",
         lambda: quality.reconcile_revenue(m2(), t)),
        ("check_date_range", "best_sellers_by_state.mes_ano",
         lambda: quality.check_date_range(m1(), as_of)),
        ("check_completeness", "best_sellers_by_state", lambda: quality.check_completeness(m1())),
        ("check_brand_coverage", "marca", lambda: quality.check_brand_coverage(t.marca, m2())),
    ]
    return C.quality_report(C.run_isolated(spark, checks), "refined")


def store_results(results: DataFrame, path: str, at: dt.datetime) -> DataFrame:
    """Append check results with their run time to a results table."""
    results.withColumn("executado_em", ntz_literal(at)) \
        .write.mode("append").parquet(path)
    return results


def failed(results: DataFrame) -> bool:
    """True when the report holds any ERROR row (the run must fail)."""
    return results.filter(F.col("status") == C.ERROR).limit(1).count() > 0


# Stored regional ranking ---------------------------------------------------

RANKING_ORDER = ["ano", "mes", "mes_referencia", "regiao", "sgl_uf_entrega", "id_produto",
                 "nome_produto", "marca", "ranking", "qtd_vendida", "qtd_pedidos",
                 "receita_total", "preco_medio_unitario"]


def in_months(column: str, months: list[dt.date]) -> F.Column:
    """The date lies in one of ``months`` (first days), as ranges that a file scan can skip by."""
    def after(m: dt.date) -> dt.date:
        return dt.date(m.year + m.month // 12, m.month % 12 + 1, 1)
    return reduce(or_, [(F.col(column) >= F.lit(m)) & (F.col(column) < F.lit(after(m))) for m in months], F.lit(False))


def orders_touching(pedido: DataFrame, dated: F.Column) -> DataFrame:
    """All versions of the orders that have some version meeting ``dated``.

    An order's date comes from its latest version, so the whole id is kept
    and results for other dates are discarded after computing.
    """
    return pedido.join(pedido.filter(dated).select("id").distinct(), "id", "left_semi").select(pedido.columns)


def tables_of_months(t: Tables, months) -> Tables:
    """The tables with only the orders that touch ``months``, for questions about these months alone."""
    return t.replace(pedido=orders_touching(t.pedido, in_months("data", _as_dates(months))))


def tables_of_target_month(t: Tables, year: int, month: int) -> Tables:
    """The tables with only the calendar days that belong to the month, and the orders that touch them."""
    days = t.calendario.filter((F.col("ano") == year) & (F.col("mes") == month))
    dated = F.col("data").isin([r[0] for r in days.select("data").distinct().collect()])
    return t.replace(calendario=days, pedido=orders_touching(t.pedido, dated))


def _write_months(df: DataFrame, path: str, column: str, months: list[dt.date] | None) -> None:
    """Replace the ``months`` partitions of a month-partitioned table (all
    when ``months`` is None); named months left without rows are cleared.

    Rows are dealt by month first, and large months over several tasks. So no task sorts
    rows of many months, and a month has few files however many tasks made its rows.
    """
    if months is None:
        with small_tasks(df.sparkSession):
            df.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(path)
        return
    # Materialise the recomputed months once: both the write and the list of
    # months that still have rows read it, instead of computing it twice.
    df = materialize(df)
    with small_tasks(df.sparkSession):
        df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(column).parquet(path)
    present = {r[0] for r in df.select(column).distinct().collect()}
    empty = df.drop(column).limit(0)
    for m in months:
        if m not in present:
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={m.isoformat()}")


@removes_intermediate_tables
def refresh_region_ranking(spark: SparkSession, t: Tables, path: str, months=None) -> DataFrame:
    """Store the uncut regional ranking partitioned by month at ``path``.

    ``months=None`` recomputes everything; a list of month first-days
    recomputes only those months (reading only the orders that touch them)
    and leaves every other stored month as it is. A partial refresh after a
    full one gives the same rows as a full refresh.
    """
    if months is None:
        ranking = marts.region_ranking(t)
        _write_months(ranking, path, "mes_referencia", None)
    else:
        months = _as_dates(months)
        scoped = tables_of_months(t, months)
        ranking = marts.region_ranking(scoped).filter(F.col("mes_referencia").isin(*months))
        _write_months(ranking, path, "mes_referencia", months)
    return read_ranking(spark, path)


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*RANKING_ORDER)


# Month-scoped KPI refresh ----------------------------------------------------

KPI_ORDER = ["mes_ano", "qtd_pedidos", "receita_bruta", "ticket_medio", "qtd_cancelamentos",
             "pct_cancelamento", "qtd_produtos_distintos", "qtd_itens_vendidos"]


def touched_months(pedido: DataFrame, cutoff) -> DataFrame:
    """Months of the order rows that arrived or changed at or after ``cutoff``."""
    cutoff = dt.datetime.fromisoformat(cutoff) if isinstance(cutoff, str) else cutoff
    at = ntz_literal(cutoff)
    return (pedido.filter((F.col("criado_em") >= at) | (F.col("atualizado_em") >= at))
            .select(month_start("data").alias("mes_ano")).distinct())


def refresh_kpi_months(spark: SparkSession, t: Tables, path: str, cutoff) -> DataFrame:
    """Recompute only the KPI months touched since ``cutoff`` in the stored
    KPI mart at ``path`` (partitioned by month) and return those rows."""
    months = [r[0] for r in touched_months(t.pedido, cutoff).collect()]
    if not months:
        return spark.createDataFrame([], spark.read.parquet(path).select(*KPI_ORDER).schema)
    scoped = tables_of_months(t, months)
    rows = marts.sales_kpis(scoped).filter(F.col("mes_ano").isin(*months))
    _write_months(rows, path, "mes_ano", months)
    return spark.read.parquet(path).filter(F.col("mes_ano").isin(*months)).select(*KPI_ORDER)


def store_kpis(t: Tables, path: str) -> None:
    """Write the full KPI mart partitioned by month."""
    _write_months(marts.sales_kpis(t), path, "mes_ano", None)


# Order versions ------------------------------------------------------------

ORDER_COLUMNS = [f.name for f in SCHEMAS["pedido"].fields]


def merge_order_versions(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge re-sent order versions into the order table.

    Per id: every column from the version with the greatest
    ``atualizado_em``, the first ``criado_em`` ever seen and the latest
    ``atualizado_em``; a re-sent version that changes nothing still moves
    ``atualizado_em`` forward. Idempotent and independent of row order.
    Ids absent from ``changes`` pass through without being re-aggregated.
    """
    values = [c for c in ORDER_COLUMNS if c not in ("id", "criado_em", "atualizado_em")]
    if current is None:
        touched, untouched = changes, None
    else:
        ids = changes.select("id").distinct()
        touched = current.join(ids, "id", "left_semi").unionByName(changes)
        untouched = current.join(ids, "id", "left_anti")
    merged = (touched.groupBy("id")
              .agg(F.max_by(F.struct(*values), "atualizado_em").alias("_v"),
                   F.min("criado_em").alias("criado_em"), F.max("atualizado_em").alias("atualizado_em"))
              .select("id", *[F.col(f"_v.{c}").alias(c) for c in values], "criado_em",
                      "atualizado_em"))
    merged = merged.select(*ORDER_COLUMNS)
    return merged if untouched is None else untouched.select(*ORDER_COLUMNS).unionByName(merged)


# Catalog changes -------------------------------------------------------------

CATALOG_KEYS = {"marca": ["id"], "produto": ["id"], "meta": ["ano", "mes", "id_marca"]}


def merge_rows(current: DataFrame, changes: DataFrame, key: list[str], at: dt.datetime) -> DataFrame:
    """Merge changed and new rows into a stored table with creation and update times.

    A change with a stored key replaces the values, keeps the creation time and is
    updated at ``at``. A new key comes with its own times, or ``at`` where ``changes``
    has no such column. Keys are unique on both sides and not NULL.
    """
    held, merged_at = F.col("_held").isNotNull(), ntz_literal(at)
    before = current.select(*key, F.col("criado_em").alias("_created"), F.lit(True).alias("_held"))
    own = {c: F.col(c) if c in changes.columns else merged_at for c in AUDIT_COLUMNS}
    merged = changes.join(before, key, "left").withColumns({
        "criado_em": F.when(held, F.col("_created")).otherwise(own["criado_em"]),
        "atualizado_em": F.when(held, merged_at).otherwise(own["atualizado_em"])})
    untouched = current.join(changes.select(*key), key, "left_anti")
    return untouched.select(current.columns).unionByName(merged.select(current.columns))


def merge_catalog(spark: SparkSession, t: Tables, changes: Tables, dst: str, at: dt.datetime) -> DataFrame:
    """Write new versions of brands, products and targets with ``changes`` merged in.

    Returns all stored rows in one shape: tabela, id (the brand for targets), ano, mes,
    nome, valor, criado_em, atualizado_em.
    """
    parts = []
    for name, key in CATALOG_KEYS.items():
        path = f"{dst}/{name}"
        merge_rows(t.get(name), changes.get(name), key, at).write.parquet(path)
        rows = spark.read.parquet(path)
        target = marts.target_column(rows) if name == "meta" else None
        shape = {"id": "id_marca", "ano": "ano", "mes": "mes", "valor": target} if target else {"id": "id", "nome": "nome"}
        kinds = {"id": "bigint", "ano": "int", "mes": "int", "nome": "string", "valor": "decimal(20,2)"}
        parts.append(rows.select(F.lit(name).alias("tabela"), *(
            (F.col(shape[c]) if c in shape else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()),
            *AUDIT_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


# Daily run -------------------------------------------------------------------

def trusted_tables(spark: SparkSession, raw_dir: str, trusted_dir: str) -> Tables:
    """Tables bundle over a loaded trusted layer; tables the load does not
    cover (geography, holidays, feeds) come from the raw folder."""
    frames = {name: spark.read.schema(trusted_schema(name)).parquet(f"{trusted_dir}/{name}")
              for name in loading.LOAD_ORDER}
    return Tables(spark, raw_dir, **frames)


def _stage(name: str, fn, retries: int = 1):
    """Run a stage, retrying it ``retries`` times; returns (report row, value)."""
    attempts, started = 0, time.time()
    while True:
        attempts += 1
        try:
            value = fn()
            return (name, attempts, "OK", round(time.time() - started, 3), None), value
        except Exception as exc:  # a stage failure is reported, then retried once
            if attempts > retries:
                detail = "".join(traceback.format_exception_only(type(exc), exc)).strip()[:500]
                return (name, attempts, "ERRO", round(time.time() - started, 3), detail), None


def daily_sales_run(spark: SparkSession, raw_dir: str, out_dir: str,
                    at: dt.datetime | None = None) -> DataFrame:
    """The daily run: load the raw tables, rebuild the marts, refresh the
    ranking and validate both layers, each stage retried once.

    Outputs land under ``out_dir``: ``trusted/``, ``quarantine/``,
    ``log_ingestao/``, ``refined/`` and ``quality/``. Returns one report
    row per stage: etapa, tentativas, status, segundos, detalhe. Status is
    OK, ERRO (failed twice), PULADA (skipped because the load failed) or
    REPROVADO (a quality preset ran and found ERROR checks).
    """
    at = at or dt.datetime.now().replace(microsecond=0)
    raw = Tables(spark, raw_dir)
    report = []
    row, _ = _stage("load_trusted_layer",
                    lambda: loading.load_trusted(spark, raw, out_dir, at).collect())
    report.append(row)
    loaded = row[2] == "OK"
    t = trusted_tables(spark, raw_dir, f"{out_dir}/trusted") if loaded else None
    refined = f"{out_dir}/refined"
    stages = [
        ("rebuild_refined_marts",
         lambda: _require_ok(rebuild_refined_marts(spark, t, refined))),
        ("refresh_region_ranking",
         lambda: refresh_region_ranking(spark, t, f"{refined}/region_ranking").limit(1).collect()),
        ("validate_trusted_layer",
         lambda: store_results(quality.validate_trusted(spark, t), f"{out_dir}/quality/trusted", at)),
        ("validate_refined_layer",
         lambda: store_results(_validate_stored(spark, t, refined), f"{out_dir}/quality/refined", at)),
    ]
    for name, fn in stages:
        if not loaded:
            report.append((name, 0, "PULADA", 0.0, "load failed"))
            continue
        with small_tasks(spark):
            row, value = _stage(name, fn)
        if row[2] == "OK" and isinstance(value, DataFrame) and "status" in value.columns \
                and name.startswith("validate") and failed(value):
            # A failed quality verdict is a result, not a transient error: it
            # is reported without retrying the stage.
            errors = value.filter(F.col("status") == C.ERROR).count()
            row = (name, row[1], "REPROVADO", row[3], f"{errors} checks with ERROR")
        report.append(row)
    schema = T.StructType([
        T.StructField("etapa", T.StringType()), T.StructField("tentativas", T.IntegerType()),
        T.StructField("status", T.StringType()), T.StructField("segundos", T.DoubleType()),
        T.StructField("detalhe", T.StringType())])
    return spark.createDataFrame(report, schema)


def _validate_stored(spark: SparkSession, t: Tables, refined_dir: str) -> DataFrame:
    return validate_refined(spark, t, refined_dir, rebuild=False)


def _require_ok(outcome: DataFrame) -> DataFrame:
    bad = outcome.filter(F.col("status") != "OK").collect()
    if bad:
        raise RuntimeError(f"marts failed: {[r['mart'] for r in bad]}")
    return outcome


# Reference SQL (DuckDB, over the raw tables) stating what each job returns.
from quitanda.functions import sqltext as _q
from quitanda.plans.marts import REGION_RANKING_SQL, SALES_KPIS_SQL

UPSERT_ORDERS_SQL = f"""WITH {_q.CURRENT_ORDERS},
g AS (SELECT id, MIN(criado_em) AS c, MAX(atualizado_em) AS a FROM pedido GROUP BY id)
SELECT o.id, o.data, o.status, o.sgl_uf_entrega, o.vlr_total, o.cliente_id_hash,
       o.id_geografia_entrega, o.id_canal, o.id_campanha, o.vlr_desconto, o.vlr_frete,
       g.c AS criado_em, g.a AS atualizado_em
FROM o JOIN g ON g.id = o.id"""

REFRESH_REGION_RANKING_SQL = REGION_RANKING_SQL

LATE_ARRIVAL_MONTH_REFRESH_SQL = f"""WITH k AS ({SALES_KPIS_SQL}),
t AS (SELECT DISTINCT {_q.month('data')} AS mes_ano FROM pedido
      WHERE criado_em >= TIMESTAMP '2024-12-01 00:00:00' OR atualizado_em >= TIMESTAMP '2024-12-01 00:00:00')
SELECT k.* FROM k WHERE k.mes_ano IN (SELECT mes_ano FROM t)"""

REBUILD_REFINED_MARTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS mart, CAST(COUNT(*) AS BIGINT) AS linhas, 'OK' AS status FROM ({sql})"
    for name, sql in [("best_sellers_by_state", marts.BEST_SELLERS_BY_STATE_SQL),
                      ("brand_performance", marts.BRAND_PERFORMANCE_SQL),
                      ("sales_kpis", marts.SALES_KPIS_SQL),
                      ("cancellation_analysis", marts.CANCELLATION_ANALYSIS_SQL),
                      ("category_variation", marts.CATEGORY_VARIATION_SQL),
                      ("regional_analysis", marts.REGIONAL_ANALYSIS_SQL)])

VALIDATE_REFINED_LAYER_SQL = quality._preset_sql([
    None, quality.CHECK_MARTS_NOT_EMPTY_SQL, quality.CHECK_RANK_START_SQL,
    quality.CHECK_RANK_GAPS_SQL, quality.CHECK_ATTAINMENT_SQL, quality.CHECK_NON_NEGATIVE_SQL,
    quality.RECONCILE_QUANTITY_SQL, quality.RECONCILE_REVENUE_SQL, quality.CHECK_DATE_RANGE_SQL,
    quality.CHECK_COMPLETENESS_SQL, quality.CHECK_BRAND_COVERAGE_SQL], "refined")

CHECK_MARTS_EXIST_SQL = " UNION ALL ".join(
    f"SELECT 'check_marts_exist' AS \"check\", '{name}' AS target, 'SUCCESS' AS status, "
    f"CAST(1 AS DECIMAL(20,2)) AS observed, 'stored' AS detail"
    for name in ("best_sellers_by_state", "brand_performance"))

VALIDATE_REFINED_LAYER_SQL = VALIDATE_REFINED_LAYER_SQL.replace(
    "SELECT * FROM (None)", f"SELECT * FROM ({CHECK_MARTS_EXIST_SQL})")
