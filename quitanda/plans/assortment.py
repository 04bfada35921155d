"""Questions about the assortment: prices charged, product classes and joint purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quitanda.functions import sqltext as _q
from quitanda.functions.money import money, percent
from quitanda.operators.asof import as_of
from quitanda.operators.materialize import stored
from quitanda.operators.pairs import count_pairs
from quitanda.operators.totals import totals_before
from quitanda.operators.versions import current_orders, distinct_lines, live, month_start
from quitanda.plans.dimensions import finalised_line_sales
from quitanda.sources.tables import Tables


def last_order_date(t: Tables):
    """The latest order date, read from that one column."""
    return t.pedido.agg(F.max("data")).first()[0]


def list_prices(prices: DataFrame) -> DataFrame:
    """One list price per product and day: the latest capture, ties by greater id."""
    return (prices.filter(F.col("preco").isNotNull()).groupBy("id_produto", "data_vigencia")
            .agg(F.max_by("preco", F.struct("capturado_em", "id")).alias("preco")))


def list_price_deviation(t: Tables) -> DataFrame:
    """What finalised sales charged against the list price on the order date, per product and month.

    Lines are summed per product and day first, since all of them share one list price.
    """
    daily = (finalised_line_sales(t).filter(F.col("valor").isNotNull()).groupBy("data", "id_produto")
             .agg(F.count(F.lit(1)).alias("_lines"), F.sum("qtd_produto").alias("_units"), F.sum("valor").alias("_charged")))
    priced = as_of(daily, list_prices(t.preco_produto), ["id_produto"], "data", "data_vigencia", "_list", last_order_date(t))
    known = F.col("_list").isNotNull()
    monthly = priced.groupBy(month_start("data").alias("mes_ano"), "id_produto").agg(
        F.sum("_lines").alias("qtd_itens"), F.coalesce(F.sum(F.when(~known, F.col("_lines"))), F.lit(0)).alias("qtd_sem_preco"),
        money(F.coalesce(F.sum(F.when(known, F.col("_charged"))), F.lit(0))).alias("vlr_cobrado"),
        money(F.coalesce(F.sum(F.col("_units").cast("decimal(18,0)") * F.col("_list.preco")), F.lit(0))).alias("vlr_tabela"))
    charged, listed = F.col("vlr_cobrado"), F.col("vlr_tabela")
    return monthly.withColumn("pct_desvio", F.when(listed > 0, percent(charged - listed, listed)))


def product_abc_curve(t: Tables) -> DataFrame:
    """Class A, B or C of each product and year by its place on the curve of cumulated sales."""
    sold = stored(finalised_line_sales(t).groupBy(F.year("data").alias("ano"), "id_produto")
                  .agg(money(F.coalesce(F.sum("valor"), F.lit(0))).alias("vlr_vendido")).filter("vlr_vendido > 0"), "product-sales")
    curve = totals_before(sold, ["ano"], "vlr_vendido", {"_sold": F.sum("vlr_vendido")})
    years = sold.groupBy("ano").agg(F.sum("vlr_vendido").alias("_year"))
    before, whole = F.col("_sold_before"), F.col("_year")
    return (sold.join(curve, ["ano", "vlr_vendido"]).join(years, "ano").select(
        "ano", "id_produto", "vlr_vendido", percent(before + F.col("_sold"), whole).alias("pct_acumulado"),
        F.when(before * 100 < whole * 80, F.lit("A")).when(before * 100 < whole * 95, F.lit("B")).otherwise(F.lit("C")).alias("classe")))


def products_bought_together(t: Tables) -> DataFrame:
    """Pairs of products in the same finalised order, and how much more often than by chance."""
    orders = current_orders(t.pedido).filter(F.col("status") == "FINALIZADO").select(F.col("id").alias("id_pedido"))
    baskets = stored(distinct_lines(t.pedido_item.filter(live()), "id_produto").join(orders, "id_pedido")
                     .filter(F.col("id_produto").isNotNull()).select("id_pedido", "id_produto").distinct(), "baskets")
    every = baskets.select(F.count_distinct("id_pedido").alias("_all"))
    holding = baskets.groupBy("id_produto").agg(F.count(F.lit(1)).alias("_n"))
    a, b = (holding.select(F.col("id_produto").alias(f"id_produto_{s}"), F.col("_n").cast("double").alias(f"_{s}")) for s in "ab")
    pairs = count_pairs(baskets, "id_pedido", "id_produto").select(
        F.col("a").alias("id_produto_a"), F.col("b").alias("id_produto_b"), F.col("n").alias("qtd_pedidos"))
    return stored(pairs.join(a, "id_produto_a").join(b, "id_produto_b").crossJoin(F.broadcast(every)).select(
        "id_produto_a", "id_produto_b", "qtd_pedidos", (F.col("qtd_pedidos") * 100.0 / F.col("_a")).alias("pct_a"),
        (F.col("qtd_pedidos") * 100.0 / F.col("_b")).alias("pct_b"),
        (F.col("qtd_pedidos") * F.col("_all") / (F.col("_a") * F.col("_b"))).alias("lift")), "pairs")


# Reference SQL (DuckDB, over the raw tables) stating what each query returns.
_SOLD = f"""{_q.PRELUDE},
s AS (SELECT o.data, l.id_pedido, l.id_produto, l.qtd_produto AS q, l.qtd_produto::DECIMAL(12,0) * l.vlr_unitario AS v
      FROM l JOIN o ON o.id = l.id_pedido WHERE l.flg_cancelado = 'N' AND o.status = 'FINALIZADO')"""

LIST_PRICE_DEVIATION_SQL = f"""{_SOLD},
p AS (SELECT id_produto, data_vigencia, arg_max(preco, (capturado_em, id)) AS preco
      FROM preco_produto WHERE preco IS NOT NULL GROUP BY ALL),
k AS (SELECT s.*, p.preco FROM s ASOF LEFT JOIN p ON p.id_produto = s.id_produto AND p.data_vigencia <= s.data
      WHERE s.v IS NOT NULL),
m AS (SELECT {_q.month('data')} AS mes_ano, id_produto, COUNT(*) AS qtd_itens, COUNT(*) - COUNT(preco) AS qtd_sem_preco,
             COALESCE(SUM(v) FILTER (preco IS NOT NULL), 0) AS c, COALESCE(SUM(q::DECIMAL(12,0) * preco), 0) AS t
      FROM k GROUP BY ALL)
SELECT mes_ano, id_produto, qtd_itens, qtd_sem_preco, {_q.money('c')} AS vlr_cobrado, {_q.money('t')} AS vlr_tabela,
       CASE WHEN t > 0 THEN {_q.percent('c - t', 't')} END AS pct_desvio
FROM m"""

PRODUCT_ABC_CURVE_SQL = f"""{_SOLD},
y AS (SELECT year(data)::INT AS ano, id_produto, SUM(v) AS v FROM s GROUP BY ALL HAVING SUM(v) > 0),
c AS (SELECT *, SUM(v) OVER (PARTITION BY ano ORDER BY v DESC RANGE UNBOUNDED PRECEDING) AS upto,
             SUM(v) OVER (PARTITION BY ano, v) AS same, SUM(v) OVER (PARTITION BY ano) AS whole FROM y)
SELECT ano, id_produto, {_q.money('v')} AS vlr_vendido, {_q.percent('upto', 'whole')} AS pct_acumulado,
       CASE WHEN (upto - same) * 100 < whole * 80 THEN 'A' WHEN (upto - same) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS classe
FROM c"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""{_SOLD},
b AS (SELECT DISTINCT id_pedido, id_produto FROM s),
n AS (SELECT id_produto, COUNT(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.id_produto AS a, y.id_produto AS b, COUNT(*) AS q
      FROM b x JOIN b y ON x.id_pedido = y.id_pedido AND x.id_produto < y.id_produto GROUP BY ALL)
SELECT p.a AS id_produto_a, p.b AS id_produto_b, q AS qtd_pedidos, 100.0 * q / na.n AS pct_a, 100.0 * q / nb.n AS pct_b,
       q::DOUBLE * (SELECT COUNT(DISTINCT id_pedido) FROM b) / (na.n::DOUBLE * nb.n) AS lift
FROM p JOIN n na ON na.id_produto = p.a JOIN n nb ON nb.id_produto = p.b"""
