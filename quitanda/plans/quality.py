"""Quality presets: the checks applied to the trusted tables and the marts.

Trusted checks read the tables as given (no de-duplication), because they
exist to find exactly the duplicates, orphans and bad values a load must
handle. Refined checks read the marts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.functions.money import line_value, percent
from quitanda.operators import checks as C
from quitanda.operators.versions import current_orders, distinct_lines, live
from quitanda.sources.tables import Tables

CORE_TABLES = ["marca", "produto", "calendario", "pedido", "pedido_item", "meta"]


def check_row_counts(t: Tables, warn_below: int = 10) -> DataFrame:
    """Empty core tables are ERROR, nearly empty ones WARNING."""
    parts = [C.row_count(t.get(name), "check_row_counts", name, warn_below) for name in CORE_TABLES]
    return _union(parts)


FOREIGN_KEYS = [
    ("produto", "id_marca", "marca", "id"),
    ("pedido", "data", "calendario", "data"),
    ("pedido_item", "id_pedido", "pedido", "id"),
    ("pedido_item", "id_produto", "produto", "id"),
    ("meta", "id_marca", "marca", "id"),
]


def _fk_target(child: str, col: str, parent: str, pcol: str) -> str:
    return f"{child}.{col}->{parent}.{pcol}"


def check_foreign_keys(t: Tables) -> DataFrame:
    """Child rows whose reference has no parent row (a NULL counts)."""
    return _union([C.orphans(t.get(c), col, t.get(p), pcol, "check_foreign_keys",
                             _fk_target(c, col, p, pcol))
                   for c, col, p, pcol in FOREIGN_KEYS])


REQUIRED = {
    "marca": ["nome"],
    "produto": ["nome", "id_marca"],
    "pedido": ["data", "vlr_total"],
    "pedido_item": ["id_pedido", "id_produto", "qtd_produto"],
    "calendario": ["ano", "mes"],
}


# Exactly two capital letters A-Z; \A and \z anchor the whole text, so a
# trailing newline does not slip through as it would with ^...$.
STATE_PATTERN = r"\A[A-Z]{2}\z"


def _calendar_mismatch() -> F.Column:
    d = F.col("data")
    return ((F.col("ano").isNotNull() & (F.col("ano") != F.year(d)))
            | (F.col("mes").isNotNull() & (F.col("mes") != F.month(d)))
            | (F.col("dia").isNotNull() & (F.col("dia") != F.dayofmonth(d))))


def row_rules() -> dict[str, list[C.RowRule]]:
    """Every row-level rule of the trusted preset, grouped by table, so a
    table's rules are counted in one aggregate over one scan."""
    state = F.col("sgl_uf_entrega")
    rules: dict[str, list[C.RowRule]] = {}
    for table, cols in REQUIRED.items():
        for c in cols:
            rules.setdefault(table, []).append(
                C.RowRule("check_not_null", c, F.col(c).isNull(), C.ERROR, "NULL values"))
    rules["pedido"] += [
        C.RowRule("check_ranges", "vlr_total", F.col("vlr_total") < 0),
        C.RowRule("check_state_pattern", "sgl_uf_entrega", state.isNotNull() & ~state.rlike(STATE_PATTERN))]
    rules["pedido_item"].append(C.RowRule("check_ranges", "qtd_produto", F.col("qtd_produto") <= 0))
    rules["calendario"] += [C.RowRule("check_ranges", "mes", ~F.col("mes").between(1, 12)),
                            C.RowRule("check_calendar", "", _calendar_mismatch())]
    return rules


def _row_rule_check(t: Tables, check: str) -> DataFrame:
    parts = []
    for table, rules in row_rules().items():
        mine = [r for r in rules if r.check == check]
        if mine:
            parts.append(C.evaluate_row_rules(t.get(table), table, mine))
    return _union(parts)


def check_not_null(t: Tables) -> DataFrame:
    """NULLs in required columns."""
    return _row_rule_check(t, "check_not_null")


def check_ranges(t: Tables) -> DataFrame:
    """Negative order totals, quantities of 0 or less, months outside 1-12."""
    return _row_rule_check(t, "check_ranges")


def check_state_pattern(t: Tables) -> DataFrame:
    """Non-NULL delivery states that are not exactly two capital letters."""
    return _row_rule_check(t, "check_state_pattern")


UNIQUE_KEYS = {"marca": ["id"], "produto": ["id"], "pedido": ["id"], "pedido_item": ["id"],
               "calendario": ["data"]}


def check_unique_keys(t: Tables) -> DataFrame:
    """Key values found on two or more rows (exact copies count)."""
    return _union([C.duplicated_keys(t.get(table), key, "check_unique_keys",
                                     f"{table}.{'.'.join(key)}")
                   for table, key in UNIQUE_KEYS.items()])


def order_line_sums(t: Tables) -> DataFrame:
    """Current orders that have at least one line, with the value of their
    live lines (lines with NULL units or price count 0)."""
    lines = distinct_lines(t.pedido_item, "flg_cancelado", "qtd_produto", "vlr_unitario")
    value = F.coalesce(line_value(F.col("qtd_produto"), F.col("vlr_unitario")), F.lit(0))
    sums = lines.groupBy("id_pedido").agg(
        F.sum(F.when(live(), value).otherwise(F.lit(0))).alias("soma_itens"))
    orders = current_orders(t.pedido).select(F.col("id").alias("id_pedido"), "vlr_total")
    return orders.join(sums, "id_pedido")


def check_order_totals(t: Tables, tolerance: float = 0.01, cap: int | None = 10) -> DataFrame:
    """Orders whose total is more than ``tolerance`` from their live lines.

    The count is capped at ``cap`` as the existing report shows it; ``cap=None``
    reports the full count. A NULL total never mismatches.
    """
    sums = order_line_sums(t)
    bad = F.abs(F.col("vlr_total") - F.col("soma_itens")) > F.lit(tolerance)
    agg = sums.agg(F.count_if(bad).alias("_n"))
    n = F.least(F.col("_n"), F.lit(cap)) if cap is not None else F.col("_n")
    return C.count_rule(agg.select(n.alias("n")), "check_order_totals", "pedido.vlr_total", "n",
                        severity=C.WARNING, what="orders off their live lines")


def check_orders_have_items(t: Tables) -> DataFrame:
    """Distinct order ids that no line refers to."""
    lines = t.pedido_item.select(F.col("id_pedido").alias("id")).distinct()
    missing = t.pedido.select("id").join(lines, "id", "left_anti").agg(
        F.countDistinct("id").alias("n"))
    return C.count_rule(missing, "check_orders_have_items", "pedido", "n", severity=C.WARNING,
                        what="orders without lines")


def check_calendar(t: Tables) -> DataFrame:
    """Calendar rows whose year, month or day disagree with the date."""
    return _row_rule_check(t, "check_calendar")


TRUSTED_CHECKS = [
    ("check_row_counts", check_row_counts),
    ("check_foreign_keys", check_foreign_keys),
    ("check_not_null", check_not_null),
    ("check_ranges", check_ranges),
    ("check_state_pattern", check_state_pattern),
    ("check_unique_keys", check_unique_keys),
    ("check_order_totals", check_order_totals),
    ("check_orders_have_items", check_orders_have_items),
    ("check_calendar", check_calendar),
]


ROW_RULE_CHECKS = {"check_not_null", "check_ranges", "check_state_pattern", "check_calendar"}


def validate_trusted(spark: SparkSession, t: Tables) -> DataFrame:
    """The trusted preset (33 results) plus the summary row.

    The row-level rules of each table share one aggregate; the key and
    reference checks run as their own aggregates and anti joins.
    """
    targets = {
        "check_row_counts": CORE_TABLES,
        "check_foreign_keys": [_fk_target(*key) for key in FOREIGN_KEYS],
        "check_unique_keys": [f"{table}.{'.'.join(key)}" for table, key in UNIQUE_KEYS.items()],
        "check_order_totals": ["pedido.vlr_total"], "check_orders_have_items": ["pedido"],
    }
    checks = [(table, [(r.check, f"{table}.{r.suffix}" if r.suffix else table) for r in rules],
               (lambda table=table, rules=rules: C.evaluate_row_rules(t.get(table), table, rules)))
              for table, rules in row_rules().items()]
    checks += [(name, [(name, target) for target in targets[name]], (lambda f=f: f(t))) for name, f in TRUSTED_CHECKS
               if name not in ROW_RULE_CHECKS]
    return C.quality_report(C.run_isolated(spark, checks), "trusted")


def post_load_counts(t: Tables) -> DataFrame:
    """Five figures printed after a load, with no threshold: orders, lines,
    orders without customer, lines without order, products without brand."""
    orders = t.pedido.agg(F.count(F.lit(1)).alias("pedidos"),
                          F.count_if(F.col("cliente_id_hash").isNull()).alias("pedidos_sem_cliente"))
    lines = t.pedido_item.agg(F.count(F.lit(1)).alias("itens"))
    order_ids = t.pedido.select(F.col("id").alias("id_pedido")).distinct()
    lines_without = (t.pedido_item.select("id_pedido").join(order_ids, "id_pedido", "left_anti")
                     .agg(F.count(F.lit(1)).alias("itens_sem_pedido")))
    brand_ids = t.marca.select(F.col("id").alias("id_marca")).distinct()
    products_without = (t.produto.select("id_marca").join(brand_ids, "id_marca", "left_anti")
                        .agg(F.count(F.lit(1)).alias("produtos_sem_marca")))
    figures = orders.crossJoin(lines).crossJoin(lines_without).crossJoin(products_without)
    names = ["pedidos", "itens", "pedidos_sem_cliente", "itens_sem_pedido", "produtos_sem_marca"]
    pairs = F.array(*[F.struct(F.lit(n).alias("figura"), F.col(n).cast("bigint").alias("valor"))
                      for n in names])
    return figures.select(F.inline(pairs))


# Refined checks ----------------------------------------------------------

RANK_GROUP = ["mes_ano", "sgl_uf_entrega"]


def check_rank_start(best_sellers: DataFrame) -> DataFrame:
    return C.min_rank_not_one(best_sellers, RANK_GROUP, "posicao", "check_rank_start",
                              "best_sellers_by_state.posicao")


def check_rank_gaps(best_sellers: DataFrame, mode: str = "as_coded") -> DataFrame:
    """As coded, every step that is not previous rank + 1 counts, so valid
    ties do too; as documented, only rows whose rank differs from the rank
    recomputed from the stored ranks count."""
    if mode == "as_documented":
        return C.rank_mismatches(best_sellers, RANK_GROUP, "posicao", "check_rank_gaps",
                                 "best_sellers_by_state.posicao")
    return C.rank_gaps(best_sellers, RANK_GROUP, "posicao", "check_rank_gaps",
                       "best_sellers_by_state.posicao")


def check_attainment(performance: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Brand-months with a positive target whose stored attainment is more
    than ``tolerance`` from 100 x sold / target (a NULL one fails)."""
    expected = F.col("vlr_total_vendido") * F.lit(100) / F.col("vlr_meta")
    pct = F.col("perc_atingimento_meta")
    failing = pct.isNull() | (F.abs(pct - expected) > F.lit(tolerance))
    agg = performance.filter(F.col("vlr_meta") > 0).agg(F.count_if(failing).alias("n"))
    return C.count_rule(agg, "check_attainment", "brand_performance.perc_atingimento_meta", "n")


def check_non_negative(performance: DataFrame) -> DataFrame:
    negative = (F.col("vlr_total_vendido") < 0) | (F.col("vlr_meta") < 0)
    agg = performance.agg(F.count_if(F.coalesce(negative, F.lit(False))).alias("n"))
    return C.count_rule(agg, "check_non_negative", "brand_performance", "n")


def reconcile_quantity(best_sellers: DataFrame, t: Tables, tolerance_pct: float = 1.0,
                       mode: str = "as_coded") -> DataFrame:
    """Mart units against units on live lines that have an order. As
    documented, a NULL or zero total is itself a WARNING."""
    a = best_sellers.agg(F.sum("total_qtd").alias("total"))
    order_ids = t.pedido.select(F.col("id").alias("id_pedido")).distinct()
    b = (distinct_lines(t.pedido_item.filter(live()), "qtd_produto")
         .join(order_ids, "id_pedido", "left_semi")
         .agg(F.sum("qtd_produto").alias("total")))
    return C.relative_gap(a, b, "reconcile_quantity", "best_sellers_by_state.total_qtd",
                          tolerance_pct, warn_when_missing=mode == "as_documented")


def reconcile_revenue(performance: DataFrame, t: Tables, tolerance_pct: float = 1.0,
                      mode: str = "as_coded") -> DataFrame:
    """Brand performance's summed sales against the sum of order totals. As
    documented, a NULL or zero total is itself a WARNING."""
    a = performance.agg(F.sum("vlr_total_vendido").alias("total"))
    b = current_orders(t.pedido).agg(F.sum("vlr_total").alias("total"))
    return C.relative_gap(a, b, "reconcile_revenue", "brand_performance.vlr_total_vendido",
                          tolerance_pct, warn_when_missing=mode == "as_documented")


def check_date_range(best_sellers: DataFrame, as_of: str | dt.date = "2025-01-10") -> DataFrame:
    """Number of months; WARNING when none or when the last is after ``as_of``."""
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    agg = best_sellers.agg(F.countDistinct("mes_ano").alias("n"), F.min("mes_ano").alias("first"),
                           F.max("mes_ano").alias("last"))
    status = (F.when((F.col("n") == 0) | (F.col("last") > F.lit(as_of)), F.lit(C.WARNING))
              .otherwise(F.lit(C.SUCCESS)))
    detail = F.format_string("months %s to %s", F.col("first").cast("string"),
                             F.col("last").cast("string"))
    return C.as_result(agg, "check_date_range", "best_sellers_by_state.mes_ano", F.col("n"),
                       status, detail)


def check_completeness(best_sellers: DataFrame, min_pct: float = 95.0) -> DataFrame:
    """Filled share of state and product name; WARNING under ``min_pct``."""
    cols = ["sgl_uf_entrega", "nome_produto"]
    agg = best_sellers.agg(F.count(F.lit(1)).alias("_rows"),
                           *[F.count(c).alias(f"_{c}") for c in cols])
    pairs = F.array(*[F.struct(F.lit(f"best_sellers_by_state.{c}").alias("t"),
                               F.coalesce(percent(F.col(f"_{c}"), F.col("_rows")),
                                          F.lit(0).cast("decimal(20,2)")).alias("pct"))
                      for c in cols])
    rows = agg.select(F.inline(pairs))
    status = F.when(F.col("pct") < F.lit(min_pct), F.lit(C.WARNING)).otherwise(F.lit(C.SUCCESS))
    return C.as_result(rows, "check_completeness", F.col("t"), F.col("pct"), status,
                       F.format_string("%s%% filled", F.col("pct").cast("string")))


def check_brand_coverage(marca: DataFrame, performance: DataFrame) -> DataFrame:
    """Brands with no row in brand performance."""
    covered = performance.select("id").distinct()
    agg = marca.select("id").join(covered, "id", "left_anti").agg(F.count(F.lit(1)).alias("n"))
    return C.count_rule(agg, "check_brand_coverage", "marca", "n", severity=C.WARNING,
                        what="brands without sales rows")


def check_marts_not_empty(marts: dict[str, DataFrame]) -> DataFrame:
    """Row count of each mart: WARNING when empty (unreadable marts are
    reported as ERROR by :func:`quitanda.operators.checks.run_isolated`)."""
    parts = []
    for name, df in marts.items():
        counted = df.agg(F.count(F.lit(1)).alias("n"))
        n = F.col("n")
        parts.append(C.as_result(counted, "check_marts_not_empty", name, n,
                                 F.when(n == 0, F.lit(C.WARNING)).otherwise(F.lit(C.SUCCESS)),
                                 F.format_string("%d rows", n)))
    return _union(parts)


def marts_not_empty_report(spark: SparkSession, builders: dict) -> DataFrame:
    """Row count per mart; a mart that cannot be built or read is ERROR."""
    return C.run_isolated(spark, [
        ("check_marts_not_empty", name, (lambda name=name, b=b: check_marts_not_empty({name: b()})))
        for name, b in builders.items()])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB, over the raw tables) for the trusted checks.
from quitanda.functions import sqltext as _q


def _status(n: str, severity: str = "ERROR") -> str:
    return f"CASE WHEN {n} > 0 THEN '{severity}' ELSE 'SUCCESS' END"


def _res(check: str, target: str, n: str, status: str, src: str, what: str = "rows") -> str:
    return (f"SELECT '{check}' AS \"check\", {target} AS target, {status} AS status, "
            f"CAST({n} AS DECIMAL(20,2)) AS observed, "
            f"CAST(CAST({n} AS BIGINT) AS VARCHAR) || ' {what}' AS detail FROM {src}")


CHECK_ROW_COUNTS_SQL = " UNION ALL ".join(
    _res("check_row_counts", f"'{t}'", "n",
         "CASE WHEN n = 0 THEN 'ERROR' WHEN n < 10 THEN 'WARNING' ELSE 'SUCCESS' END",
         f"(SELECT COUNT(*) AS n FROM {t})") for t in CORE_TABLES)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    _res("check_foreign_keys", f"'{_fk_target(c, col, p, pc)}'", "n", _status("n"),
         f"(SELECT COUNT(*) AS n FROM {c} x WHERE NOT EXISTS "
         f"(SELECT 1 FROM {p} y WHERE y.{pc} = x.{col}))", "orphan rows")
    for c, col, p, pc in FOREIGN_KEYS)

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    _res("check_not_null", f"'{t}.{c}'", "n", _status("n"),
         f"(SELECT COUNT(*) FILTER (WHERE {c} IS NULL) AS n FROM {t})", "NULL values")
    for t, cols in REQUIRED.items() for c in cols)

CHECK_RANGES_SQL = " UNION ALL ".join([
    _res("check_ranges", "'pedido.vlr_total'", "n", _status("n"),
         "(SELECT COUNT(*) FILTER (WHERE vlr_total < 0) AS n FROM pedido)"),
    _res("check_ranges", "'pedido_item.qtd_produto'", "n", _status("n"),
         "(SELECT COUNT(*) FILTER (WHERE qtd_produto <= 0) AS n FROM pedido_item)"),
    _res("check_ranges", "'calendario.mes'", "n", _status("n"),
         "(SELECT COUNT(*) FILTER (WHERE mes < 1 OR mes > 12) AS n FROM calendario)"),
])

CHECK_STATE_PATTERN_SQL = _res(
    "check_state_pattern", "'pedido.sgl_uf_entrega'", "n", _status("n"),
    "(SELECT COUNT(*) FILTER (WHERE sgl_uf_entrega IS NOT NULL AND NOT regexp_full_match("
    "sgl_uf_entrega, '[A-Z]{2}')) AS n FROM pedido)")

CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    _res("check_unique_keys", f"'{t}.{'.'.join(k)}'", "n", _status("n"),
         f"(SELECT COUNT(*) AS n FROM (SELECT {', '.join(k)} FROM {t} GROUP BY ALL "
         f"HAVING COUNT(*) > 1))", "duplicated key values")
    for t, k in UNIQUE_KEYS.items())

CHECK_ORDER_TOTALS_SQL = f"""{_q.PRELUDE},
s AS (SELECT id_pedido, SUM(CASE WHEN flg_cancelado = 'N'
             THEN COALESCE(CAST(qtd_produto AS DECIMAL(12,0)) * vlr_unitario, 0) ELSE 0 END) AS soma
      FROM l GROUP BY 1)
""" + _res("check_order_totals", "'pedido.vlr_total'", "n", _status("n", "WARNING"),
           "(SELECT LEAST(COUNT(*), 10) AS n FROM o JOIN s ON s.id_pedido = o.id "
           "WHERE abs(o.vlr_total - s.soma) > 0.01)", "orders off their live lines")

CHECK_ORDERS_HAVE_ITEMS_SQL = _res(
    "check_orders_have_items", "'pedido'", "n", _status("n", "WARNING"),
    "(SELECT COUNT(DISTINCT id) AS n FROM pedido p WHERE NOT EXISTS "
    "(SELECT 1 FROM pedido_item i WHERE i.id_pedido = p.id))", "orders without lines")

CHECK_CALENDAR_SQL = _res(
    "check_calendar", "'calendario'", "n", _status("n"),
    "(SELECT COUNT(*) FILTER (WHERE (ano IS NOT NULL AND ano <> year(data)) OR "
    "(mes IS NOT NULL AND mes <> month(data)) OR (dia IS NOT NULL AND dia <> day(data))) AS n "
    "FROM calendario)")

POST_LOAD_COUNTS_SQL = """
SELECT 'pedidos' AS figura, CAST(COUNT(*) AS BIGINT) AS valor FROM pedido
UNION ALL SELECT 'itens', COUNT(*) FROM pedido_item
UNION ALL SELECT 'pedidos_sem_cliente', COUNT(*) FILTER (WHERE cliente_id_hash IS NULL) FROM pedido
UNION ALL SELECT 'itens_sem_pedido', COUNT(*) FROM pedido_item i
  WHERE NOT EXISTS (SELECT 1 FROM pedido p WHERE p.id = i.id_pedido)
UNION ALL SELECT 'produtos_sem_marca', COUNT(*) FROM produto pr
  WHERE NOT EXISTS (SELECT 1 FROM marca m WHERE m.id = pr.id_marca)"""

# Reference SQL for the refined checks, over the marts' own reference SQL.
from quitanda.plans.marts import BEST_SELLERS_BY_STATE_SQL, BRAND_PERFORMANCE_SQL

_M1 = f"WITH m1 AS ({BEST_SELLERS_BY_STATE_SQL})"
_M2 = f"WITH m2 AS ({BRAND_PERFORMANCE_SQL})"

CHECK_RANK_START_SQL = _M1 + " " + _res(
    "check_rank_start", "'best_sellers_by_state.posicao'", "n", _status("n"),
    "(SELECT COUNT(*) FILTER (WHERE mn <> 1) AS n FROM "
    "(SELECT MIN(posicao) AS mn FROM m1 GROUP BY mes_ano, sgl_uf_entrega))", "groups")

CHECK_RANK_GAPS_SQL = _M1 + " " + _res(
    "check_rank_gaps", "'best_sellers_by_state.posicao'", "n", _status("n", "WARNING"),
    "(SELECT COUNT(*) FILTER (WHERE pv IS NOT NULL AND posicao <> pv + 1) AS n FROM "
    "(SELECT posicao, lag(posicao) OVER (PARTITION BY mes_ano, sgl_uf_entrega ORDER BY posicao) AS pv "
    "FROM m1))", "rank steps")

CHECK_ATTAINMENT_SQL = _M2 + " " + _res(
    "check_attainment", "'brand_performance.perc_atingimento_meta'", "n", _status("n"),
    "(SELECT COUNT(*) FILTER (WHERE perc_atingimento_meta IS NULL OR "
    "abs(perc_atingimento_meta - vlr_total_vendido * 100.0 / vlr_meta) > 0.01) AS n "
    "FROM m2 WHERE vlr_meta > 0)")

CHECK_NON_NEGATIVE_SQL = _M2 + " " + _res(
    "check_non_negative", "'brand_performance'", "n", _status("n"),
    "(SELECT COUNT(*) FILTER (WHERE vlr_total_vendido < 0 OR vlr_meta < 0) AS n FROM m2)")

CHECK_BRAND_COVERAGE_SQL = _M2 + " " + _res(
    "check_brand_coverage", "'marca'", "n", _status("n", "WARNING"),
    "(SELECT COUNT(*) AS n FROM marca WHERE id NOT IN (SELECT id FROM m2))",
    "brands without sales rows")

CHECK_DATE_RANGE_SQL = _M1 + """
SELECT 'check_date_range' AS "check", 'best_sellers_by_state.mes_ano' AS target,
       CASE WHEN COUNT(DISTINCT mes_ano) = 0 OR MAX(mes_ano) > DATE '2025-01-10' THEN 'WARNING'
            ELSE 'SUCCESS' END AS status,
       CAST(COUNT(DISTINCT mes_ano) AS DECIMAL(20,2)) AS observed,
       'months ' || CAST(MIN(mes_ano) AS VARCHAR) || ' to ' || CAST(MAX(mes_ano) AS VARCHAR) AS detail
FROM m1"""

CHECK_COMPLETENESS_SQL = _M1 + ", c AS (SELECT COUNT(*) AS r, COUNT(sgl_uf_entrega) AS s, " \
    "COUNT(nome_produto) AS p FROM m1) " + " UNION ALL ".join(
        f"SELECT 'check_completeness' AS \"check\", 'best_sellers_by_state.{col}' AS target, "
        f"CASE WHEN pct < 95 THEN 'WARNING' ELSE 'SUCCESS' END AS status, pct AS observed, "
        f"CAST(pct AS VARCHAR) || '% filled' AS detail "
        f"FROM (SELECT COALESCE({_q.percent(short, 'r')}, CAST(0 AS DECIMAL(20,2))) AS pct FROM c)"
        for col, short in (("sgl_uf_entrega", "s"), ("nome_produto", "p")))

RECONCILE_QUANTITY_SQL = f"""{_M1}, {_q.DISTINCT_LINES},
a AS (SELECT SUM(total_qtd) AS a FROM m1),
b AS (SELECT SUM(qtd_produto) AS b FROM l WHERE flg_cancelado = 'N'
      AND id_pedido IN (SELECT id FROM pedido))
SELECT 'reconcile_quantity' AS "check", 'best_sellers_by_state.total_qtd' AS target,
       CASE WHEN {_q.percent('abs(a - b)', 'b')} > 1 THEN 'WARNING' ELSE 'SUCCESS' END AS status,
       {_q.percent('abs(a - b)', 'b')} AS observed,
       CAST(a AS VARCHAR) || ' against ' || CAST(b AS VARCHAR) AS detail
FROM a, b WHERE a IS NOT NULL AND b IS NOT NULL AND a <> 0 AND b <> 0"""

RECONCILE_REVENUE_SQL = f"""{_M2}, {_q.CURRENT_ORDERS},
a AS (SELECT SUM(vlr_total_vendido) AS a FROM m2),
b AS (SELECT SUM(vlr_total) AS b FROM o)
SELECT 'reconcile_revenue' AS "check", 'brand_performance.vlr_total_vendido' AS target,
       CASE WHEN {_q.percent('abs(a - b)', 'b')} > 1 THEN 'WARNING' ELSE 'SUCCESS' END AS status,
       {_q.percent('abs(a - b)', 'b')} AS observed,
       CAST(a AS VARCHAR) || ' against ' || CAST(b AS VARCHAR) AS detail
FROM a, b WHERE a IS NOT NULL AND b IS NOT NULL AND a <> 0 AND b <> 0"""

CHECK_MARTS_NOT_EMPTY_SQL = " UNION ALL ".join(
    f"SELECT 'check_marts_not_empty' AS \"check\", '{name}' AS target, "
    f"CASE WHEN n = 0 THEN 'WARNING' ELSE 'SUCCESS' END AS status, "
    f"CAST(n AS DECIMAL(20,2)) AS observed, CAST(n AS VARCHAR) || ' rows' AS detail "
    f"FROM (SELECT COUNT(*) AS n FROM ({sql}))"
    for name, sql in [("best_sellers_by_state", BEST_SELLERS_BY_STATE_SQL),
                      ("brand_performance", BRAND_PERFORMANCE_SQL)])


def _preset_sql(parts: list[str], layer: str) -> str:
    body = " UNION ALL ".join(f"SELECT * FROM ({p})" for p in parts)
    return (f"WITH r AS ({body}) SELECT * FROM r UNION ALL "
            f"SELECT 'quality_report', '{layer}', "
            f"CASE WHEN COUNT(*) FILTER (WHERE status = 'ERROR') > 0 THEN 'ERROR' ELSE 'SUCCESS' END, "
            f"CAST(COUNT(*) FILTER (WHERE status = 'ERROR') AS DECIMAL(20,2)), "
            f"CAST(COUNT(*) FILTER (WHERE status = 'ERROR') AS VARCHAR) || ' errors, ' || "
            f"CAST(COUNT(*) FILTER (WHERE status = 'WARNING') AS VARCHAR) || ' warnings, ' || "
            f"CAST(COUNT(*) FILTER (WHERE status = 'SUCCESS') AS VARCHAR) || ' successes' FROM r")


VALIDATE_TRUSTED_LAYER_SQL = _preset_sql(
    [CHECK_ROW_COUNTS_SQL, CHECK_FOREIGN_KEYS_SQL, CHECK_NOT_NULL_SQL, CHECK_RANGES_SQL,
     CHECK_STATE_PATTERN_SQL, CHECK_UNIQUE_KEYS_SQL, CHECK_ORDER_TOTALS_SQL,
     CHECK_ORDERS_HAVE_ITEMS_SQL, CHECK_CALENDAR_SQL], "trusted")
