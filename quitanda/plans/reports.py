"""Operational reports over current orders: holiday comparison, order total
discrepancies, channel sales, approximate distinct counts and quantiles for
large volumes, and daily sales anomalies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.functions.money import line_value, money, percent, round_ratio
from quitanda.operators.materialize import materialize, stored
from quitanda.operators.versions import current_orders, distinct_lines, live, month_start
from quitanda.plans.quality import order_line_sums
from quitanda.sources.tables import Tables


def _date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def holiday_sales_comparison(spark: SparkSession, t: Tables, start="2021-01-01",
                             end="2024-12-31", kind: str = "Nacional") -> DataFrame:
    """Orders and revenue on holidays of ``kind`` against ordinary days, per
    month: days of each kind, orders dated on them, revenue and revenue per
    day. Orders are summed per day before meeting the calendar."""
    start, end = _date(start), _date(end)
    days = spark.range((end - start).days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("data"))
    holidays = (t.feriado.filter(F.col("tipo") == kind).select("data").distinct()
                .withColumn("_holiday", F.lit(True)))
    daily = (current_orders(t.pedido).groupBy("data")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("vlr_total").alias("_v")))
    per_day = (days.join(holidays, "data", "left").join(daily, "data", "left")
               .select(month_start("data").alias("mes_ano"),
                       F.when(F.col("_holiday"), F.lit("feriado")).otherwise(F.lit("normal"))
                       .alias("tipo_dia"), "_n", "_v"))
    monthly = per_day.groupBy("mes_ano", "tipo_dia").agg(
        F.count(F.lit(1)).alias("dias"), F.coalesce(F.sum("_n"), F.lit(0)).alias("qtd_pedidos"),
        F.coalesce(F.sum("_v"), F.lit(0)).alias("receita"))
    return monthly.select("mes_ano", "tipo_dia", F.col("dias").cast("int"),
                          F.col("qtd_pedidos").cast("bigint"), money(F.col("receita")).alias("receita"),
                          round_ratio(F.col("receita"), F.col("dias")).alias("receita_media_dia"))


def order_total_discrepancies(t: Tables, tolerance: float = 0.01) -> DataFrame:
    """Every current order with lines whose total is more than
    ``tolerance`` from the value of its live lines (no cap)."""
    sums = order_line_sums(t).filter(F.col("vlr_total").isNotNull())
    diff = F.col("vlr_total") - F.col("soma_itens")
    return sums.filter(F.abs(diff) > F.lit(tolerance)).select(
        F.col("id_pedido").alias("id"), money(F.col("vlr_total")).alias("vlr_total"),
        money(F.col("soma_itens")).alias("soma_itens"), money(diff).alias("diferenca"))


def channel_monthly_sales(t: Tables) -> DataFrame:
    """Finalised orders, revenue, discount and freight per month and channel."""
    orders = current_orders(t.pedido).filter(F.col("status") == "FINALIZADO")
    zero = F.lit(0)
    return (orders.groupBy(month_start("data").alias("mes_ano"), "id_canal")
            .agg(F.count(F.lit(1)).cast("bigint").alias("qtd_pedidos"),
                 money(F.coalesce(F.sum("vlr_total"), zero)).alias("receita"),
                 money(F.coalesce(F.sum("vlr_desconto"), zero)).alias("desconto"),
                 money(F.coalesce(F.sum("vlr_frete"), zero)).alias("frete")))


def campaign_performance(t: Tables) -> DataFrame:
    """Finalised orders, revenue and discount per month and campaign (NULL
    for orders without one), with the ticket and the campaign's share of
    the month's finalised orders. Month totals are a small aggregate joined
    back, not a window over a whole month."""
    orders = (current_orders(t.pedido).filter(F.col("status") == "FINALIZADO")
              .select(month_start("data").alias("mes_ano"), "id_campanha", "vlr_total", "vlr_desconto"))
    per_campaign = orders.groupBy("mes_ano", "id_campanha").agg(
        F.count(F.lit(1)).alias("qtd_pedidos"), F.coalesce(F.sum("vlr_total"), F.lit(0)).alias("_r"),
        F.coalesce(F.sum("vlr_desconto"), F.lit(0)).alias("_d"), F.count("vlr_total").alias("_priced"))
    months = per_campaign.groupBy("mes_ano").agg(F.sum("qtd_pedidos").alias("_month_orders"))
    out = per_campaign.join(months, "mes_ano")
    return out.select("mes_ano", "id_campanha", F.col("qtd_pedidos").cast("bigint"),
                      money(F.col("_r")).alias("receita"), money(F.col("_d")).alias("desconto"),
                      round_ratio(F.col("_r"), F.col("_priced")).alias("ticket_medio"),
                      percent(F.col("qtd_pedidos"), F.col("_month_orders")).alias("pct_pedidos_mes"))


def state_share_of_month(t: Tables) -> DataFrame:
    """Each delivery state's share of the month's finalised orders and
    revenue (a NULL state is its own group), to watch regional
    concentration. Month totals are a small aggregate joined back."""
    orders = (current_orders(t.pedido).filter(F.col("status") == "FINALIZADO")
              .select(month_start("data").alias("mes_ano"), "sgl_uf_entrega", "vlr_total"))
    per_state = orders.groupBy("mes_ano", "sgl_uf_entrega").agg(
        F.count(F.lit(1)).alias("qtd_pedidos"), F.coalesce(F.sum("vlr_total"), F.lit(0)).alias("_r"))
    months = per_state.groupBy("mes_ano").agg(F.sum("qtd_pedidos").alias("_mo"),
                                              F.sum("_r").alias("_mr"))
    out = per_state.join(months, "mes_ano")
    return out.select("mes_ano", "sgl_uf_entrega", F.col("qtd_pedidos").cast("bigint"),
                      money(F.col("_r")).alias("receita"),
                      percent(F.col("qtd_pedidos"), F.col("_mo")).alias("pct_pedidos"),
                      F.when(F.col("_mr") != 0, percent(F.col("_r"), F.col("_mr"))).alias("pct_receita"))


# Groups whose sketch estimate is below this are recounted exactly, which
# makes every small group exact (HyperLogLog is least reliable there).
EXACT_BELOW = 1000


def approx_distinct(rows: DataFrame, keys: list[str], column: str, out: str,
                    rsd: float = 0.01) -> DataFrame:
    """Distinct ``column`` values per ``keys``: a HyperLogLog++ estimate
    (relative standard deviation ``rsd``), replaced by the exact count in
    groups the estimate puts under ``EXACT_BELOW``. Large groups never
    gather their values in one task; small ones are cheap to count
    exactly. NULL key values form their own group."""
    est = rows.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).alias("_est"))
    small = est.filter(F.col("_est") < EXACT_BELOW).select(*[F.col(k).alias(f"_s_{k}") for k in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys]
    exact = (rows.join(small, cond, "left_semi").groupBy(*keys)
             .agg(F.countDistinct(column).alias("_exact"))
             .select(*[F.col(k).alias(f"_x_{k}") for k in keys], "_exact"))
    xcond = [F.col(k).eqNullSafe(F.col(f"_x_{k}")) for k in keys]
    joined = est.join(exact, xcond, "left")
    return joined.select(*keys, F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias(out))


def approx_distinct_customers_by_month(t: Tables) -> DataFrame:
    """Estimated distinct customers per month and delivery state."""
    orders = (current_orders(t.pedido).filter(F.col("cliente_id_hash").isNotNull())
              .select(month_start("data").alias("mes_ano"), "sgl_uf_entrega", "cliente_id_hash")
              .distinct())
    # Both the sketch and the exact recount of small groups read these rows.
    return approx_distinct(materialize(orders), ["mes_ano", "sgl_uf_entrega"], "cliente_id_hash",
                           "clientes_aprox")


def order_value_quantiles_by_state(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per
    state. Each is an actual order total; ``accuracy`` bounds the rank error
    at n / accuracy, and the sketches merge across tasks."""
    orders = current_orders(t.pedido).filter(
        F.col("vlr_total").isNotNull() & F.col("sgl_uf_entrega").isNotNull())
    q = F.percentile_approx("vlr_total", [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy("sgl_uf_entrega").agg(q.alias("_q"))
            .select("sgl_uf_entrega", *[F.col("_q")[i].cast("double").alias(n)
                                        for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_regional_analysis(t: Tables) -> DataFrame:
    """The regional analysis with estimated distinct products and brands.

    Sums and order counts are exact. One pass over the lines sums them per month,
    state and product; the sketches read that small table.
    """
    from quitanda.plans.marts import _order_sums, _product_sums, _products, _side_by_side
    keys, known = ["mes_ano", "sgl_uf_entrega"], F.col("sgl_uf_entrega").isNotNull()
    rows = stored(_product_sums(t, *keys).filter(known)
                  .join(_products(t).select("id_produto", "id_marca"), "id_produto", "left"), "product-sums")
    sums = _side_by_side(keys, _order_sums(t, *keys).filter(known),
                         rows.groupBy(*keys).agg(F.sum("receita").alias("receita"), F.sum("units").alias("units")))
    products = approx_distinct(rows, keys, "id_produto", "qtd_produtos_distintos")
    brands = approx_distinct(rows, keys, "id_marca", "qtd_marcas_distintas")
    return sums.join(products, keys, "left").join(brands, keys, "left").select(
        *keys, F.col("qtd_pedidos").cast("double"), money(F.col("receita")).alias("receita_total"),
        F.col("units").cast("bigint").alias("qtd_itens"),
        F.coalesce("qtd_produtos_distintos", F.lit(0.0)).alias("qtd_produtos_distintos"),
        F.coalesce("qtd_marcas_distintas", F.lit(0.0)).alias("qtd_marcas_distintas"))


def sales_anomalies(t: Tables, window_days: int = 28, threshold: float = 3.0,
                    min_history: int = 14) -> DataFrame:
    """Flag anomalous daily sales per delivery state and per brand.

    Daily value of live lines of finalised current orders is compared with
    the same series' previous ``window_days`` days (days without sales
    count as 0): z = (value - mean) / stddev. A day is anomalous when
    |z| > ``threshold`` and at least ``min_history`` earlier days exist.
    Each series is one state or brand, so a window holds one series' days.
    """
    orders = (current_orders(t.pedido).filter(F.col("status") == "FINALIZADO")
              .select(F.col("id").alias("id_pedido"), "data", "sgl_uf_entrega"))
    lines = (distinct_lines(t.pedido_item.filter(live()), "id_produto", "qtd_produto", "vlr_unitario")
             .select("id_pedido", "id_produto",
                     line_value(F.col("qtd_produto"), F.col("vlr_unitario")).alias("valor")))
    sales = lines.join(orders, "id_pedido")
    by_state = (sales.groupBy("data", F.col("sgl_uf_entrega").alias("chave"))
                .agg(F.sum("valor").alias("receita")).withColumn("dimensao", F.lit("uf")))
    brands = t.produto.select(F.col("id").alias("id_produto"), "id_marca")
    by_brand = (sales.groupBy("data", "id_produto").agg(F.sum("valor").alias("receita"))
                .join(brands, "id_produto")
                .groupBy("data", F.col("id_marca").cast("string").alias("chave"))
                .agg(F.sum("receita").alias("receita")).withColumn("dimensao", F.lit("marca")))
    daily = by_state.unionByName(by_brand).filter(F.col("chave").isNotNull())
    # Fill days without sales with 0 between each series' first and last day.
    spans = daily.groupBy("dimensao", "chave").agg(F.min("data").alias("_a"), F.max("data").alias("_b"))
    grid = spans.select("dimensao", "chave", F.explode(F.sequence("_a", "_b")).alias("data"))
    full = grid.join(daily, ["dimensao", "chave", "data"], "left").withColumn(
        "receita", F.coalesce(F.col("receita"), F.lit(0)).cast("double"))
    w = Window.partitionBy("dimensao", "chave").orderBy("data").rowsBetween(-window_days, -1)
    mean: Column = F.avg("receita").over(w)
    std: Column = F.stddev_samp("receita").over(w)
    n = F.count("receita").over(w)
    scored = full.select("dimensao", "chave", "data", "receita", mean.alias("media"),
                         std.alias("desvio"), n.alias("_n"))
    z = F.when(F.col("desvio") > 0, (F.col("receita") - F.col("media")) / F.col("desvio"))
    return scored.select("dimensao", "chave", "data", money(F.col("receita")).alias("receita"),
                         F.col("media"), F.col("desvio"), z.alias("z"),
                         # After a flat history any change stands out, though it has no score.
                         (F.coalesce(F.abs(z) > threshold, (F.col("desvio") == 0) & (F.col("receita") != F.col("media")),
                                     F.lit(False))
                          & (F.col("_n") >= min_history)).alias("anomalia"))


def brand_cancellation_rate(t: Tables) -> DataFrame:
    """Cancelled lines and their value as a share of each brand's month.

    A line is cancelled if its order or the line itself is. Lines are summed per
    order month and product before the product lookup, so a best seller's lines
    never meet in one task.
    """
    orders = current_orders(t.pedido).select(F.col("id").alias("id_pedido"), month_start("data").alias("mes_ano"),
                                             F.coalesce(F.col("status") == "CANCELADO", F.lit(False)).alias("_off"))
    lines = distinct_lines(t.pedido_item, "id_produto", "flg_cancelado", "qtd_produto", "vlr_unitario")
    off = F.col("_off") | F.coalesce(F.col("flg_cancelado") == "S", F.lit(False))
    value = F.coalesce(line_value(F.col("qtd_produto"), F.col("vlr_unitario")), F.lit(0))
    by_product = lines.join(orders, "id_pedido").groupBy("mes_ano", "id_produto").agg(
        F.count("*").alias("_n"), F.count_if(off).alias("_n_off"), F.sum(value).alias("_v"),
        F.sum(F.when(off, value).otherwise(F.lit(0))).alias("_v_off"))
    brands = t.produto.select(F.col("id").alias("id_produto"), "id_marca").join(
        t.marca.select(F.col("id").alias("id_marca"), F.col("nome").alias("nome_marca")), "id_marca")
    n, n_off, v, v_off = (F.sum(c) for c in ("_n", "_n_off", "_v", "_v_off"))
    return by_product.join(brands, "id_produto").groupBy("mes_ano", "id_marca", "nome_marca").agg(
        n.alias("qtd_itens"), n_off.alias("qtd_itens_cancelados"), money(v).alias("vlr_itens"),
        money(v_off).alias("vlr_cancelado"), percent(n_off, n).alias("pct_itens_cancelados"),
        F.when(v > 0, percent(v_off, v)).alias("pct_vlr_cancelado"))


def repeat_purchase_rate(pedido: DataFrame, days: int = 90) -> DataFrame:
    """Share of customers who order again within ``days`` of their first finalised order, per first month.

    A customer's orders are counted per day first, so even a shared account brings
    at most one row per calendar day to its group.
    """
    orders = current_orders(pedido).where("status = 'FINALIZADO' AND cliente_id_hash IS NOT NULL")
    daily = orders.groupBy("cliente_id_hash", "data").agg(F.count("*").alias("n"))
    dates = F.sort_array(F.collect_list(F.struct("data", "n")))
    customers = daily.groupBy("cliente_id_hash").agg(dates.alias("_d")).select(
        F.col("_d")[0]["data"].alias("_first"), F.col("_d")[0]["n"].alias("_n"), F.get("_d", F.lit(1))["data"].alias("_next"))
    again = (F.col("_n") > 1) | F.coalesce(F.datediff("_next", "_first") <= days, F.lit(False))
    return customers.groupBy(month_start("_first").alias("mes_coorte")).agg(
        F.count("*").alias("qtd_clientes"), F.count_if(again).alias("qtd_recompra"),
        percent(F.count_if(again), F.count("*")).alias("pct_recompra"))


def status_lead_times(events: DataFrame) -> DataFrame:
    """Seconds from creation to delivery of each order, with the 50th, 90th and 99th percentile of its month."""
    def times(status: str) -> Column:
        return F.when(F.col("status") == status, F.col("ts_evento"))
    per_order = events.where("status IN ('CRIADO', 'ENTREGUE')").groupBy("id_pedido").agg(
        F.min(times("CRIADO")).alias("ts_criado"), F.collect_set(times("ENTREGUE")).alias("_e"))
    delivered = F.array_min(F.filter("_e", lambda x: x >= F.col("ts_criado")))
    spans = materialize(per_order.select("id_pedido", month_start("ts_criado").cast("date").alias("mes_ano"), "ts_criado",
                                         delivered.alias("ts_entregue")).where("ts_entregue IS NOT NULL")
                        .withColumn("segundos", F.timestamp_diff("SECOND", F.col("ts_criado"), F.col("ts_entregue"))))
    shares = spans.groupBy("mes_ano").agg(*(
        F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY segundos)").cast("bigint").alias(f"p{p}_segundos")
        for p in (50, 90, 99)))
    return spans.join(shares, "mes_ano").select("id_pedido", "mes_ano", "ts_criado", "ts_entregue", "segundos",
                                                *(f"p{p}_segundos" for p in (50, 90, 99)))


# Reference SQL (DuckDB, over the raw tables) stating what each query returns.
from quitanda.functions import sqltext as _q

BRAND_CANCELLATION_RATE_SQL = f"""{_q.PRELUDE},
x AS (SELECT {_q.month('o.data')} AS mes_ano, m.id AS id_marca, m.nome AS nome_marca,
             coalesce(o.status = 'CANCELADO', false) OR coalesce(l.flg_cancelado = 'S', false) AS off,
             coalesce(l.qtd_produto * l.vlr_unitario, 0) AS v
      FROM l JOIN o ON o.id = l.id_pedido JOIN produto p ON p.id = l.id_produto JOIN marca m ON m.id = p.id_marca),
g AS (SELECT mes_ano, id_marca, nome_marca, COUNT(*) AS n, COUNT(*) FILTER (WHERE off) AS n_off, SUM(v) AS v,
             coalesce(SUM(v) FILTER (WHERE off), 0) AS v_off FROM x GROUP BY ALL)
SELECT mes_ano, id_marca, nome_marca, n AS qtd_itens, n_off AS qtd_itens_cancelados, {_q.money('v')} AS vlr_itens,
       {_q.money('v_off')} AS vlr_cancelado, {_q.percent('n_off', 'n')} AS pct_itens_cancelados,
       CASE WHEN v > 0 THEN {_q.percent('v_off', 'v')} END AS pct_vlr_cancelado FROM g"""

REPEAT_PURCHASE_RATE_SQL = f"""WITH {_q.CURRENT_ORDERS},
f AS (SELECT cliente_id_hash AS c, id, data, row_number() OVER (PARTITION BY cliente_id_hash ORDER BY data, id) AS n
      FROM o WHERE status = 'FINALIZADO' AND cliente_id_hash IS NOT NULL),
g AS (SELECT a.data, b.data - a.data <= 90 AS again FROM f a LEFT JOIN f b ON b.c = a.c AND b.n = 2 WHERE a.n = 1),
h AS (SELECT {_q.month('data')} AS mes_coorte, COUNT(*) AS n, COUNT(*) FILTER (WHERE again) AS r FROM g GROUP BY 1)
SELECT mes_coorte, n AS qtd_clientes, r AS qtd_recompra, {_q.percent('r', 'n')} AS pct_recompra FROM h"""

STATUS_LEAD_TIMES_SQL = f"""WITH a AS (
  SELECT id_pedido, MIN(ts_evento) AS c FROM pedido_status_evento WHERE status = 'CRIADO' GROUP BY 1),
b AS (SELECT a.id_pedido, c, MIN(ts_evento) AS e FROM a JOIN pedido_status_evento p
      ON p.id_pedido = a.id_pedido AND status = 'ENTREGUE' AND ts_evento >= c GROUP BY 1, 2),
s AS (SELECT *, {_q.month('c')} AS m, datediff('microsecond', c, e) // 1000000 AS s FROM b),
r AS (SELECT *, cume_dist() OVER (PARTITION BY m ORDER BY s) AS d FROM s)
SELECT id_pedido, m AS mes_ano, c AS ts_criado, e AS ts_entregue, s AS segundos,
       MIN(s) FILTER (WHERE d >= 0.5) OVER (PARTITION BY m) AS p50_segundos,
       MIN(s) FILTER (WHERE d >= 0.9) OVER (PARTITION BY m) AS p90_segundos,
       MIN(s) FILTER (WHERE d >= 0.99) OVER (PARTITION BY m) AS p99_segundos FROM r"""

HOLIDAY_SALES_COMPARISON_SQL = f"""WITH {_q.CURRENT_ORDERS},
d AS (SELECT CAST(x AS DATE) AS data FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(x)),
h AS (SELECT DISTINCT data FROM feriado WHERE tipo = 'Nacional'),
k AS (SELECT d.data, CASE WHEN h.data IS NOT NULL THEN 'feriado' ELSE 'normal' END AS tipo_dia FROM d
      LEFT JOIN h ON h.data = d.data),
od AS (SELECT data, COUNT(*) AS n, SUM(vlr_total) AS v FROM o GROUP BY 1),
g AS (SELECT {_q.month('k.data')} AS mes_ano, tipo_dia, COUNT(*) AS dias, COALESCE(SUM(n), 0) AS n,
             COALESCE(SUM(v), 0) AS v FROM k LEFT JOIN od ON od.data = k.data GROUP BY 1, 2)
SELECT mes_ano, tipo_dia, CAST(dias AS INTEGER) AS dias, CAST(n AS BIGINT) AS qtd_pedidos,
       {_q.money('v')} AS receita, {_q.round_ratio('v', 'dias')} AS receita_media_dia FROM g"""

ORDER_TOTAL_DISCREPANCIES_SQL = f"""{_q.PRELUDE},
s AS (SELECT id_pedido, SUM(CASE WHEN flg_cancelado = 'N'
             THEN COALESCE(CAST(qtd_produto AS DECIMAL(12,0)) * vlr_unitario, 0) ELSE 0 END) AS soma
      FROM l GROUP BY 1)
SELECT o.id, {_q.money('o.vlr_total')} AS vlr_total, {_q.money('s.soma')} AS soma_itens,
       {_q.money('o.vlr_total - s.soma')} AS diferenca
FROM o JOIN s ON s.id_pedido = o.id
WHERE o.vlr_total IS NOT NULL AND abs(o.vlr_total - s.soma) > 0.01"""

CHANNEL_MONTHLY_SALES_SQL = f"""WITH {_q.CURRENT_ORDERS}
SELECT {_q.month('data')} AS mes_ano, id_canal, CAST(COUNT(*) AS BIGINT) AS qtd_pedidos,
       {_q.money('COALESCE(SUM(vlr_total), 0)')} AS receita,
       {_q.money('COALESCE(SUM(vlr_desconto), 0)')} AS desconto,
       {_q.money('COALESCE(SUM(vlr_frete), 0)')} AS frete
FROM o WHERE status = 'FINALIZADO' GROUP BY 1, 2"""

CAMPAIGN_PERFORMANCE_SQL = f"""WITH {_q.CURRENT_ORDERS},
c AS (SELECT {_q.month('data')} AS mes_ano, id_campanha, COUNT(*) AS n,
             COALESCE(SUM(vlr_total), 0) AS r, COALESCE(SUM(vlr_desconto), 0) AS d,
             COUNT(vlr_total) AS priced
      FROM o WHERE status = 'FINALIZADO' GROUP BY 1, 2),
m AS (SELECT mes_ano, SUM(n) AS mn FROM c GROUP BY 1)
SELECT c.mes_ano, id_campanha, CAST(n AS BIGINT) AS qtd_pedidos, {_q.money('r')} AS receita,
       {_q.money('d')} AS desconto, {_q.round_ratio('r', 'priced')} AS ticket_medio,
       {_q.percent('n', 'mn')} AS pct_pedidos_mes
FROM c JOIN m ON m.mes_ano = c.mes_ano"""

STATE_SHARE_OF_MONTH_SQL = f"""WITH {_q.CURRENT_ORDERS},
c AS (SELECT {_q.month('data')} AS mes_ano, sgl_uf_entrega, COUNT(*) AS n,
             COALESCE(SUM(vlr_total), 0) AS r
      FROM o WHERE status = 'FINALIZADO' GROUP BY 1, 2),
m AS (SELECT mes_ano, SUM(n) AS mn, SUM(r) AS mr FROM c GROUP BY 1)
SELECT c.mes_ano, sgl_uf_entrega, CAST(n AS BIGINT) AS qtd_pedidos, {_q.money('r')} AS receita,
       {_q.percent('n', 'mn')} AS pct_pedidos,
       CASE WHEN mr <> 0 THEN {_q.percent('r', 'mr')} END AS pct_receita
FROM c JOIN m ON m.mes_ano = c.mes_ano"""
