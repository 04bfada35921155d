"""The monthly sales marts and the regional best-seller ranking.

Each mart is a pure function of the raw tables (a ``Tables`` bundle) and
returns a lazy DataFrame. Shared shape of every plan:

* orders are collapsed to their latest version (one shuffle on ``id``);
* lines are de-duplicated inside their ``id_pedido`` partitioning, so the
  join to orders reuses that shuffle;
* facts are aggregated to the coarsest grain the mart needs *before* the
  product, brand and calendar lookups join in, so dimension joins see
  thousands of rows instead of every line;
* ranks use :func:`rank_desc`, which never gathers a whole month or state
  into one task.

Default semantics reproduce the figures the existing reports show ("as coded"); the
``*_as_documented`` variants give the documented business meaning where the
code and documentation disagree (revenue counted once per order, ranking at
region grain).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quitanda.functions.money import line_value, money, percent, round_ratio
from quitanda.operators.materialize import materialize, stored
from quitanda.operators.ranking import rank_desc
from quitanda.operators.versions import current_orders, distinct_lines, live, month_start
from quitanda.sources.tables import Tables


# Names of the shared inputs :func:`prepare` adds to a table bundle.
PREPARED_ORDERS, PREPARED_LINES = "pedido_atual", "pedido_linhas"
ORDER_COLUMNS_USED = ["data", "status", "sgl_uf_entrega", "vlr_total", "id_geografia_entrega"]


def prepare(t: Tables) -> Tables:
    """Store the inputs every mart shares as Parquet, once: the current orders
    and the distinct order lines joined to their order.

    Marts built from the returned bundle read these instead of collapsing
    order versions, de-duplicating lines and joining them again, so a
    rebuild of all marts shuffles the line table once instead of once per
    mart. Lines without an order are left out; every mart drops them anyway.
    """
    orders = stored(current_orders(t.pedido).select("id", *ORDER_COLUMNS_USED), "current-orders")
    lines = distinct_lines(t.pedido_item).join(
        orders.withColumnRenamed("id", "id_pedido"), "id_pedido")
    return t.replace(**{PREPARED_ORDERS: orders, PREPARED_LINES: stored(lines, "order-lines")})


def _orders(t: Tables, *cols) -> DataFrame:
    """Current orders renamed for joining lines: ``id`` becomes ``id_pedido``."""
    o = t.get(PREPARED_ORDERS) if t.has(PREPARED_ORDERS) else current_orders(t.pedido)
    return o.select(F.col("id").alias("id_pedido"), *cols)


def _lines(t: Tables, *cols: str, only_live: bool = False) -> DataFrame:
    if t.has(PREPARED_LINES):
        lines = t.get(PREPARED_LINES)
        return (lines.filter(live()) if only_live else lines).select("id_pedido", *cols)
    if only_live:
        lines = distinct_lines(t.pedido_item.filter(live()), *cols)
    else:
        lines = distinct_lines(t.pedido_item, *cols)
    return lines.select("id_pedido", *cols)


def _order_lines(t: Tables, line_cols: list[str], order_cols: list, only_live: bool = False,
                 orders_filter=None) -> DataFrame:
    """Distinct lines with columns of their current order (inner join); read
    straight from the prepared table when there is one."""
    if t.has(PREPARED_LINES):
        rows = t.get(PREPARED_LINES)
        if only_live:
            rows = rows.filter(live())
        if orders_filter is not None:
            rows = rows.filter(orders_filter)
        return rows.select("id_pedido", *line_cols, *order_cols)
    orders = t.get(PREPARED_ORDERS) if t.has(PREPARED_ORDERS) else current_orders(t.pedido)
    if orders_filter is not None:
        orders = orders.filter(orders_filter)
    orders = orders.select(F.col("id").alias("id_pedido"), *order_cols)
    return _lines(t, *line_cols, only_live=only_live).join(orders, "id_pedido")


def _products(t: Tables) -> DataFrame:
    return t.produto.select(F.col("id").alias("id_produto"), F.col("nome").alias("nome_produto"),
                            "id_marca", "categoria")


AS_CODED, AS_DOCUMENTED = "as_coded", "as_documented"


def _check_mode(mode: str) -> bool:
    """True for the documented semantics, False for the existing reports' figures."""
    if mode not in (AS_CODED, AS_DOCUMENTED):
        raise ValueError(f"mode must be {AS_CODED!r} or {AS_DOCUMENTED!r}, not {mode!r}")
    return mode == AS_DOCUMENTED


def best_sellers_by_state(t: Tables, mode: str = AS_CODED) -> DataFrame:
    """Units per product ranked within month and delivery state.

    As coded, all lines of all orders count (no status or flag filter); as
    documented, only live lines. A NULL state is its own group, and a
    product whose units are all NULL ranks first.
    """
    documented = _check_mode(mode)
    units = (_order_lines(t, ["id_produto", "qtd_produto"],
                          [month_start("data").alias("mes_ano"), "sgl_uf_entrega"],
                          only_live=documented)
             .groupBy("mes_ano", "sgl_uf_entrega", "id_produto")
             .agg(F.sum("qtd_produto").alias("total_qtd")))
    named = materialize(units.join(_products(t).select("id_produto", "nome_produto"), "id_produto"))
    ranked = rank_desc(named, ["mes_ano", "sgl_uf_entrega"], "total_qtd", "posicao")
    return ranked.select("mes_ano", "sgl_uf_entrega", "id_produto", "nome_produto",
                         F.col("total_qtd").cast("bigint"), "posicao")


def target_column(meta: DataFrame) -> str:
    """The target amount column: ``valor`` in the trusted layer, ``vlr_meta``
    in the raw extract."""
    return "valor" if "valor" in meta.columns else "vlr_meta"


def _monthly_targets(meta: DataFrame) -> DataFrame:
    """Target per (ano, mes, id_marca); a key given more than once has none."""
    return (meta.groupBy("ano", "mes", "id_marca")
            .agg(F.count(F.lit(1)).alias("_rows"), F.first(target_column(meta)).alias("vlr_meta"))
            .select("ano", "mes", "id_marca",
                    F.when(F.col("_rows") == 1, F.col("vlr_meta")).alias("vlr_meta")))


def brand_performance(t: Tables, mode: str = AS_CODED) -> DataFrame:
    """Monthly sales per brand against the brand's target.

    As coded, each line carries its whole order's total, so an order counts
    once per line, and a missing target shows as 0. As documented, an order
    counts once per brand it sold (an order of two brands counts for both)
    and a missing target stays NULL. Year and month come from the calendar,
    so an order dated outside it drops out. Attainment is NULL for a
    missing or zero target.
    """
    documented = _check_mode(mode)
    brand_of = _products(t).select("id_produto", "id_marca")
    if documented:
        per_order = (_order_lines(t, ["id_produto"], ["data", "vlr_total"])
                     .join(brand_of, "id_produto")
                     .select("id_pedido", "id_marca", "data", "vlr_total").distinct()
                     .groupBy("data", "id_marca").agg(F.sum("vlr_total").alias("vendido")))
        by_day_brand = per_order
    else:
        by_day_product = (_order_lines(t, ["id_produto"], ["data", "vlr_total"])
                          .groupBy("data", "id_produto")
                          .agg(F.sum("vlr_total").alias("vendido")))
        by_day_brand = by_day_product.join(brand_of, "id_produto").drop("id_produto")
    cal = t.calendario.select("data", "ano", "mes")
    brands = t.marca.select(F.col("id").alias("id_marca"), F.col("nome").alias("nome_marca"))
    sold = (by_day_brand.join(cal, "data")
            .join(brands, "id_marca")
            .groupBy("ano", "mes", "id_marca", "nome_marca")
            .agg(F.sum("vendido").alias("vlr_total_vendido")))
    targets = _monthly_targets(t.meta)
    out = sold.join(targets, ["ano", "mes", "id_marca"], "left")
    target = F.col("vlr_meta") if documented else F.coalesce(F.col("vlr_meta"), F.lit(0))
    return out.select(
        "ano", "mes", F.col("id_marca").alias("id"), "nome_marca",
        money(F.col("vlr_total_vendido")).alias("vlr_total_vendido"),
        money(target).alias("vlr_meta"),
        percent(F.col("vlr_total_vendido"), target).alias("perc_atingimento_meta"))


def _product_sums(t: Tables, *keys: str) -> DataFrame:
    """Current orders left-joined to their live lines, summed per ``keys`` and product.

    ``receita`` counts an order's total once per joined row, ``_priced_rows``
    the rows that have one. An order without live lines is one row of product
    NULL. The lines are read and shuffled once, and what leaves the join is as
    small as the assortment.
    """
    lines = _lines(t, "id_produto", "qtd_produto", only_live=True)
    orders = _orders(t, month_start("data").alias("mes_ano"), "sgl_uf_entrega", "vlr_total")
    return (orders.join(lines, "id_pedido", "left").groupBy(*keys, "id_produto")
            .agg(F.sum("vlr_total").alias("receita"), F.count("vlr_total").alias("_priced_rows"),
                 F.sum("qtd_produto").alias("units")))


def _order_sums(t: Tables, *keys: str) -> DataFrame:
    """Order counts and totals per ``keys``, each current order once."""
    orders = _orders(t, month_start("data").alias("mes_ano"), "sgl_uf_entrega", "status", "vlr_total")
    return orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("qtd_pedidos"), F.sum("vlr_total").alias("_order_total"),
        F.count("vlr_total").alias("_priced_orders"),
        F.count_if(F.col("status") == "CANCELADO").alias("qtd_cancelamentos"))


def _side_by_side(keys: list[str], *parts: DataFrame) -> DataFrame:
    """Join small aggregates on ``keys`` by adding them up, so that NULL keys meet too."""
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part, allowMissingColumns=True)
    return both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in both.columns if c not in keys])


def sales_kpis(t: Tables) -> DataFrame:
    """Monthly orders, revenue, ticket, cancellation rate, assortment and units.

    As the existing report does, orders left-join their live lines and the order total
    is summed over the joined rows, so an order with n live lines counts
    its total n times.
    """
    return _monthly_kpis(t, "receita", "_priced_rows")


def sales_kpis_as_documented(t: Tables) -> DataFrame:
    """Monthly KPIs with each order's total counted once (true revenue and ticket)."""
    return _monthly_kpis(t, "_order_total", "_priced_orders")


def _monthly_kpis(t: Tables, revenue: str, priced: str) -> DataFrame:
    sold = _product_sums(t, "mes_ano").groupBy("mes_ano").agg(
        F.sum("receita").alias("receita"), F.sum("_priced_rows").alias("_priced_rows"),
        F.count("id_produto").alias("produtos"), F.sum("units").alias("units"))
    return _side_by_side(["mes_ano"], _order_sums(t, "mes_ano"), sold).select(
        "mes_ano", F.col("qtd_pedidos").cast("bigint"),
        money(F.col(revenue)).alias("receita_bruta"),
        round_ratio(F.col(revenue), F.col(priced)).alias("ticket_medio"),
        F.col("qtd_cancelamentos").cast("bigint"),
        percent(F.col("qtd_cancelamentos"), F.col("qtd_pedidos")).alias("pct_cancelamento"),
        F.col("produtos").cast("bigint").alias("qtd_produtos_distintos"),
        F.col("units").cast("bigint").alias("qtd_itens_vendidos"))


def cancellation_analysis(t: Tables, mode: str = AS_CODED) -> DataFrame:
    """Cancelled orders and lines by month, delivery state and brand name.

    A line counts when its order is CANCELADO or its own flag is 'S'. As
    coded, its order's full total is counted once per such line; as
    documented, once per order in each group (the ticket then averages over
    orders). Brands are grouped by name, so brands sharing a name merge.
    """
    documented = _check_mode(mode)
    kept = (_order_lines(t, ["id", "id_produto", "flg_cancelado"],
                         [month_start("data").alias("mes_ano"), "sgl_uf_entrega", "status",
                          "vlr_total"])
            .filter((F.col("status") == "CANCELADO") | (F.col("flg_cancelado") == "S")))
    per_order_product = (kept.groupBy("mes_ano", "sgl_uf_entrega", "id_pedido", "id_produto")
                         .agg(F.count(F.lit(1)).alias("_lines"),
                              F.sum("vlr_total").alias("_value"),
                              F.count("vlr_total").alias("_priced")))
    brands = t.marca.select(F.col("id").alias("id_marca"), F.col("nome").alias("marca"))
    with_brand = (per_order_product
                  .join(_products(t).select("id_produto", "id_marca"), "id_produto")
                  .join(brands, "id_marca"))
    if documented:
        # One row per (group, order): the order's total once, its lines summed.
        with_brand = (with_brand.groupBy("mes_ano", "sgl_uf_entrega", "marca", "id_pedido")
                      .agg(F.sum("_lines").alias("_lines"),
                           F.max(F.when(F.col("_priced") > 0, F.col("_value") / F.col("_lines")))
                           .alias("_value"))
                      .withColumn("_priced", F.when(F.col("_value").isNotNull(), 1).otherwise(0)))
    grouped = with_brand.groupBy("mes_ano", "sgl_uf_entrega", "marca").agg(
        F.countDistinct("id_pedido").alias("qtd_pedidos_cancelados"),
        F.sum("_value").alias("_value"),
        F.sum("_lines").alias("qtd_itens_cancelados"),
        F.sum("_priced").alias("_priced"))
    return grouped.select(
        "mes_ano", "sgl_uf_entrega", "marca",
        F.col("qtd_pedidos_cancelados").cast("bigint"),
        money(F.col("_value")).alias("vlr_total_cancelado"),
        F.col("qtd_itens_cancelados").cast("bigint"),
        round_ratio(F.col("_value"), F.col("_priced")).alias("ticket_medio_cancelado"))


def category_variation(t: Tables, mode: str = AS_CODED) -> DataFrame:
    """Units and value per category and month, with the change on the
    category's previous month: as coded, the previous month *with sales*;
    as documented, the previous calendar month (NULL when it had none)."""
    documented = _check_mode(mode)
    by_product = (_order_lines(t, ["id_produto", "qtd_produto", "vlr_unitario"],
                               [month_start("data").alias("mes_ano")], only_live=True)
                  .groupBy("mes_ano", "id_produto")
                  .agg(F.sum("qtd_produto").alias("qtd"),
                       F.sum(line_value(F.col("qtd_produto"), F.col("vlr_unitario"))).alias("valor")))
    products = _products(t).select(
        "id_produto", F.coalesce(F.col("categoria"), F.lit("Sem Categoria")).alias("categoria"))
    monthly = (by_product.join(products, "id_produto")
               .groupBy("mes_ano", "categoria")
               .agg(F.sum("qtd").alias("total_qtd"), F.sum("valor").alias("total_valor")))
    w = Window.partitionBy("categoria").orderBy("mes_ano")
    prev_q = F.lag("total_qtd").over(w)
    prev_v = F.lag("total_valor").over(w)
    if documented:
        follows = F.lag("mes_ano").over(w) == F.add_months(F.col("mes_ano"), -1)
        prev_q = F.when(follows, prev_q)
        prev_v = F.when(follows, prev_v)
    with_prev = monthly.select("*", prev_q.alias("_pq"), prev_v.alias("_pv"))
    return with_prev.select(
        "mes_ano", "categoria", F.col("total_qtd").cast("bigint"),
        money(F.col("total_valor")).alias("total_valor"),
        F.when(F.col("_pq") > 0, percent(F.col("total_qtd") - F.col("_pq"), F.col("_pq")))
        .alias("pct_variacao_qtd"),
        F.when(F.col("_pv") > 0, percent(F.col("total_valor") - F.col("_pv"), F.col("_pv")))
        .alias("pct_variacao_valor"))


def regional_analysis(t: Tables, mode: str = AS_CODED) -> DataFrame:
    """Monthly sales, ticket, units and product and brand variety per state.

    Orders with a state left-join their live lines, then products. As
    coded, an order total counts once per live line; as documented, once.
    """
    documented = _check_mode(mode)
    revenue, priced = ("_order_total", "_priced_orders") if documented else ("receita", "_priced_rows")
    keys, known = ["mes_ano", "sgl_uf_entrega"], F.col("sgl_uf_entrega").isNotNull()
    sold = (_product_sums(t, *keys).filter(known)
            .join(_products(t).select("id_produto", "id_marca"), "id_produto", "left")
            .groupBy(*keys).agg(
                F.sum("receita").alias("receita"), F.sum("_priced_rows").alias("_priced_rows"),
                F.count("id_produto").alias("produtos"), F.countDistinct("id_marca").alias("marcas"),
                F.sum("units").alias("units")))
    return _side_by_side(keys, _order_sums(t, *keys).filter(known), sold).select(
        *keys, F.col("qtd_pedidos").cast("bigint"),
        money(F.col(revenue)).alias("receita_total"),
        round_ratio(F.col(revenue), F.col(priced)).alias("ticket_medio"),
        F.col("units").cast("bigint").alias("qtd_itens"),
        F.col("produtos").cast("bigint").alias("qtd_produtos_distintos"),
        F.col("marcas").cast("bigint").alias("qtd_marcas_distintas"))


def _finalised_sales(t: Tables, by_state: bool = True) -> DataFrame:
    """Per-group sums of live lines of FINALIZADO orders with their region.

    Groups are (month, region, state, product), or (month, region,
    product) when ``by_state`` is false. A missing or NULL region is
    'Outros'. Lines are summed before the product and brand lookups.
    """
    geo = t.geografia.select(F.col("id_geografia").alias("id_geografia_entrega"), "regiao")
    lines = _order_lines(t, ["id_produto", "qtd_produto", "vlr_unitario"],
                         [month_start("data").alias("mes_referencia"), "sgl_uf_entrega",
                          "id_geografia_entrega"],
                         only_live=True, orders_filter=F.col("status") == "FINALIZADO")
    keys = ["mes_referencia", "regiao", "sgl_uf_entrega", "id_produto"] if by_state \
        else ["mes_referencia", "regiao", "id_produto"]
    sums = (lines
            .join(geo, "id_geografia_entrega", "left")
            .withColumn("regiao", F.coalesce(F.col("regiao"), F.lit("Outros")))
            .groupBy(*keys)
            .agg(F.sum("qtd_produto").alias("qtd_vendida"),
                 F.countDistinct("id_pedido").alias("qtd_pedidos"),
                 F.sum(line_value(F.col("qtd_produto"), F.col("vlr_unitario"))).alias("receita"),
                 F.sum("vlr_unitario").alias("_price_sum"),
                 F.count("vlr_unitario").alias("_price_n")))
    brands = t.marca.select(F.col("id").alias("id_marca"), F.col("nome").alias("marca"))
    products = _products(t).select("id_produto", "nome_produto", "id_marca")
    return sums.join(products, "id_produto").join(brands, "id_marca").drop("id_marca")


def region_ranking(t: Tables) -> DataFrame:
    """The uncut ranking of products by units per month and region.

    Grain is (month, region, state, product), as the stored ranking
    has it; ``preco_medio_unitario`` is the plain mean of unit prices.
    """
    sales = materialize(_finalised_sales(t))
    ranked = rank_desc(sales, ["mes_referencia", "regiao"], "qtd_vendida", "ranking")
    return ranked.select(
        F.year("mes_referencia").alias("ano"), F.month("mes_referencia").alias("mes"),
        "mes_referencia", "regiao", "sgl_uf_entrega", "id_produto", "nome_produto", "marca",
        "ranking", F.col("qtd_vendida").cast("bigint"), F.col("qtd_pedidos").cast("bigint"),
        money(F.col("receita")).alias("receita_total"),
        round_ratio(F.col("_price_sum"), F.col("_price_n")).alias("preco_medio_unitario"))


def top_sellers_by_region(t: Tables, n: int = 10) -> DataFrame:
    """Top ``n`` products per month and region, with their national rank.

    The national rank ranks the same (month, region, state, product) rows
    within the month, before the regional cut; ties share a rank, so a top
    ten may hold more than ten rows.
    """
    sales = materialize(_finalised_sales(t))
    ranked = rank_desc(sales, ["mes_referencia", "regiao"], "qtd_vendida", "ranking")
    ranked = rank_desc(ranked, ["mes_referencia"], "qtd_vendida", "ranking_nacional")
    return ranked.filter(F.col("ranking") <= n).select(
        F.year("mes_referencia").alias("ano"), F.month("mes_referencia").alias("mes"),
        "mes_referencia", "regiao", "sgl_uf_entrega", "id_produto", "nome_produto", "marca",
        "ranking", F.col("qtd_vendida").cast("bigint"), F.col("qtd_pedidos").cast("bigint"),
        money(F.col("receita")).alias("receita_total"),
        F.when(F.col("qtd_vendida") != 0, round_ratio(F.col("receita"), F.col("qtd_vendida")))
        .alias("preco_medio_unitario"),
        "ranking_nacional")


def top_sellers_by_region_as_documented(t: Tables, n: int = 10) -> DataFrame:
    """Top ``n`` per month and region at region grain (states merged), with
    the national rank taken on each product's monthly total."""
    sales = materialize(_finalised_sales(t, by_state=False))
    ranked = rank_desc(sales, ["mes_referencia", "regiao"], "qtd_vendida", "ranking")
    national = (sales.groupBy("mes_referencia", "id_produto")
                .agg(F.sum("qtd_vendida").alias("_national_units")))
    national = rank_desc(national, ["mes_referencia"], "_national_units", "ranking_nacional")
    top = ranked.filter(F.col("ranking") <= n).join(
        national.drop("_national_units"), ["mes_referencia", "id_produto"])
    return top.select(
        F.year("mes_referencia").alias("ano"), F.month("mes_referencia").alias("mes"),
        "mes_referencia", "regiao", "id_produto", "nome_produto", "marca",
        "ranking", F.col("qtd_vendida").cast("bigint"), F.col("qtd_pedidos").cast("bigint"),
        money(F.col("receita")).alias("receita_total"),
        F.when(F.col("qtd_vendida") != 0, round_ratio(F.col("receita"), F.col("qtd_vendida")))
        .alias("preco_medio_unitario"),
        "ranking_nacional")


# The six marts a full refined rebuild writes, by table name.
REFINED_MARTS = {
    "best_sellers_by_state": best_sellers_by_state,
    "brand_performance": brand_performance,
    "sales_kpis": sales_kpis,
    "cancellation_analysis": cancellation_analysis,
    "category_variation": category_variation,
    "regional_analysis": regional_analysis,
}


# Reference SQL (DuckDB, over the raw tables) stating what each mart returns.
from quitanda.functions import sqltext as _q

BEST_SELLERS_BY_STATE_SQL = f"""{_q.PRELUDE},
agg AS (
  SELECT {_q.month('o.data')} AS mes_ano, o.sgl_uf_entrega, l.id_produto,
         pr.nome AS nome_produto, SUM(l.qtd_produto) AS total_qtd
  FROM o JOIN l ON l.id_pedido = o.id JOIN produto pr ON pr.id = l.id_produto
  GROUP BY 1, 2, 3, 4)
SELECT mes_ano, sgl_uf_entrega, id_produto, nome_produto, CAST(total_qtd AS BIGINT) AS total_qtd,
       CAST(rank() OVER (PARTITION BY mes_ano, sgl_uf_entrega
                         ORDER BY total_qtd DESC NULLS FIRST) AS INTEGER) AS posicao
FROM agg"""

BRAND_PERFORMANCE_SQL = f"""{_q.PRELUDE},
mt AS (SELECT ano, mes, id_marca, CASE WHEN count(*) = 1 THEN any_value(vlr_meta) END AS valor
       FROM meta GROUP BY 1, 2, 3),
s AS (
  SELECT d.ano, d.mes, m.id, m.nome AS nome_marca, SUM(o.vlr_total) AS vendido
  FROM l JOIN o ON l.id_pedido = o.id JOIN calendario d ON o.data = d.data
  JOIN produto pr ON pr.id = l.id_produto JOIN marca m ON m.id = pr.id_marca
  GROUP BY 1, 2, 3, 4)
SELECT s.ano, s.mes, s.id, s.nome_marca, {_q.money('s.vendido')} AS vlr_total_vendido,
       {_q.money('COALESCE(mt.valor, 0)')} AS vlr_meta,
       {_q.percent('s.vendido', 'COALESCE(mt.valor, 0)')} AS perc_atingimento_meta
FROM s LEFT JOIN mt ON mt.id_marca = s.id AND mt.ano = s.ano AND mt.mes = s.mes"""

SALES_KPIS_SQL = f"""{_q.PRELUDE},
j AS (SELECT {_q.month('o.data')} AS mes_ano, o.id, o.status, o.vlr_total, l.id_produto, l.qtd_produto
      FROM o LEFT JOIN l ON l.id_pedido = o.id AND l.flg_cancelado = 'N'),
g AS (SELECT mes_ano, COUNT(DISTINCT id) AS qtd_pedidos, SUM(vlr_total) AS receita,
             COUNT(vlr_total) AS priced,
             COUNT(DISTINCT CASE WHEN status = 'CANCELADO' THEN id END) AS canc,
             COUNT(DISTINCT id_produto) AS prods, SUM(qtd_produto) AS itens
      FROM j GROUP BY 1)
SELECT mes_ano, CAST(qtd_pedidos AS BIGINT) AS qtd_pedidos, {_q.money('receita')} AS receita_bruta,
       {_q.round_ratio('receita', 'priced')} AS ticket_medio,
       CAST(canc AS BIGINT) AS qtd_cancelamentos, {_q.percent('canc', 'qtd_pedidos')} AS pct_cancelamento,
       CAST(prods AS BIGINT) AS qtd_produtos_distintos, CAST(itens AS BIGINT) AS qtd_itens_vendidos
FROM g"""

SALES_KPIS_AS_DOCUMENTED_SQL = f"""{_q.PRELUDE},
ord AS (SELECT {_q.month('data')} AS mes_ano, COUNT(*) AS qtd_pedidos, SUM(vlr_total) AS receita,
               COUNT(vlr_total) AS priced, COUNT(*) FILTER (WHERE status = 'CANCELADO') AS canc
        FROM o GROUP BY 1),
li AS (SELECT {_q.month('o.data')} AS mes_ano, COUNT(DISTINCT l.id_produto) AS prods,
              SUM(l.qtd_produto) AS itens
       FROM o JOIN l ON l.id_pedido = o.id WHERE l.flg_cancelado = 'N' GROUP BY 1)
SELECT ord.mes_ano, CAST(qtd_pedidos AS BIGINT) AS qtd_pedidos, {_q.money('receita')} AS receita_bruta,
       {_q.round_ratio('receita', 'priced')} AS ticket_medio,
       CAST(canc AS BIGINT) AS qtd_cancelamentos, {_q.percent('canc', 'qtd_pedidos')} AS pct_cancelamento,
       CAST(COALESCE(prods, 0) AS BIGINT) AS qtd_produtos_distintos, CAST(itens AS BIGINT) AS qtd_itens_vendidos
FROM ord LEFT JOIN li ON li.mes_ano = ord.mes_ano"""

CANCELLATION_ANALYSIS_SQL = f"""{_q.PRELUDE},
k AS (SELECT {_q.month('o.data')} AS mes_ano, o.sgl_uf_entrega, m.nome AS marca, o.id AS pid,
             l.id AS lid, o.vlr_total
      FROM l JOIN o ON l.id_pedido = o.id JOIN produto pr ON pr.id = l.id_produto
      JOIN marca m ON m.id = pr.id_marca
      WHERE o.status = 'CANCELADO' OR l.flg_cancelado = 'S'),
g AS (SELECT mes_ano, sgl_uf_entrega, marca, COUNT(DISTINCT pid) AS pedidos, SUM(vlr_total) AS valor,
             COUNT(DISTINCT lid) AS itens, COUNT(vlr_total) AS priced
      FROM k GROUP BY 1, 2, 3)
SELECT mes_ano, sgl_uf_entrega, marca, CAST(pedidos AS BIGINT) AS qtd_pedidos_cancelados,
       {_q.money('valor')} AS vlr_total_cancelado, CAST(itens AS BIGINT) AS qtd_itens_cancelados,
       {_q.round_ratio('valor', 'priced')} AS ticket_medio_cancelado
FROM g"""

CATEGORY_VARIATION_SQL = f"""{_q.PRELUDE},
g AS (SELECT {_q.month('o.data')} AS mes_ano, COALESCE(pr.categoria, 'Sem Categoria') AS categoria,
             SUM(l.qtd_produto) AS q, SUM(CAST(l.qtd_produto AS DECIMAL(12,0)) * l.vlr_unitario) AS v
      FROM l JOIN o ON l.id_pedido = o.id JOIN produto pr ON pr.id = l.id_produto
      WHERE l.flg_cancelado = 'N' GROUP BY 1, 2),
p AS (SELECT *, lag(q) OVER w AS pq, lag(v) OVER w AS pv FROM g
      WINDOW w AS (PARTITION BY categoria ORDER BY mes_ano))
SELECT mes_ano, categoria, CAST(q AS BIGINT) AS total_qtd, {_q.money('v')} AS total_valor,
       CASE WHEN pq > 0 THEN {_q.percent('q - pq', 'pq')} END AS pct_variacao_qtd,
       CASE WHEN pv > 0 THEN {_q.percent('v - pv', 'pv')} END AS pct_variacao_valor
FROM p"""

REGIONAL_ANALYSIS_SQL = f"""{_q.PRELUDE},
j AS (SELECT {_q.month('o.data')} AS mes_ano, o.sgl_uf_entrega, o.id, o.vlr_total, l.id_produto,
             l.qtd_produto, pr.id_marca
      FROM o LEFT JOIN l ON l.id_pedido = o.id AND l.flg_cancelado = 'N'
      LEFT JOIN produto pr ON pr.id = l.id_produto
      WHERE o.sgl_uf_entrega IS NOT NULL),
g AS (SELECT mes_ano, sgl_uf_entrega, COUNT(DISTINCT id) AS pedidos, SUM(vlr_total) AS receita,
             COUNT(vlr_total) AS priced, SUM(qtd_produto) AS itens,
             COUNT(DISTINCT id_produto) AS prods, COUNT(DISTINCT id_marca) AS marcas
      FROM j GROUP BY 1, 2)
SELECT mes_ano, sgl_uf_entrega, CAST(pedidos AS BIGINT) AS qtd_pedidos, {_q.money('receita')} AS receita_total,
       {_q.round_ratio('receita', 'priced')} AS ticket_medio, CAST(itens AS BIGINT) AS qtd_itens,
       CAST(prods AS BIGINT) AS qtd_produtos_distintos, CAST(marcas AS BIGINT) AS qtd_marcas_distintas
FROM g"""

_FINALISED_SALES = f"""{_q.PRELUDE},
s AS (SELECT {_q.month('o.data')} AS mes_referencia, COALESCE(g.regiao, 'Outros') AS regiao,
             o.sgl_uf_entrega, l.id_produto, pr.nome AS nome_produto, m.nome AS marca, o.id AS pid,
             l.qtd_produto, l.vlr_unitario,
             CAST(l.qtd_produto AS DECIMAL(12,0)) * l.vlr_unitario AS valor
      FROM l JOIN o ON l.id_pedido = o.id JOIN produto pr ON pr.id = l.id_produto
      JOIN marca m ON m.id = pr.id_marca
      LEFT JOIN geografia g ON g.id_geografia = o.id_geografia_entrega
      WHERE l.flg_cancelado = 'N' AND o.status = 'FINALIZADO')"""

REGION_RANKING_SQL = f"""{_FINALISED_SALES},
a AS (SELECT mes_referencia, regiao, sgl_uf_entrega, id_produto, nome_produto, marca,
             SUM(qtd_produto) AS q, COUNT(DISTINCT pid) AS pedidos, SUM(valor) AS receita,
             SUM(vlr_unitario) AS ps, COUNT(vlr_unitario) AS pn
      FROM s GROUP BY 1, 2, 3, 4, 5, 6)
SELECT CAST(year(mes_referencia) AS INTEGER) AS ano, CAST(month(mes_referencia) AS INTEGER) AS mes,
       mes_referencia, regiao, sgl_uf_entrega, id_produto, nome_produto, marca,
       CAST(rank() OVER (PARTITION BY mes_referencia, regiao ORDER BY q DESC NULLS FIRST) AS INTEGER) AS ranking,
       CAST(q AS BIGINT) AS qtd_vendida, CAST(pedidos AS BIGINT) AS qtd_pedidos,
       {_q.money('receita')} AS receita_total, {_q.round_ratio('ps', 'pn')} AS preco_medio_unitario
FROM a"""

TOP_SELLERS_BY_REGION_SQL = f"""{_FINALISED_SALES},
a AS (SELECT mes_referencia, regiao, sgl_uf_entrega, id_produto, nome_produto, marca,
             SUM(qtd_produto) AS q, COUNT(DISTINCT pid) AS pedidos, SUM(valor) AS receita
      FROM s GROUP BY 1, 2, 3, 4, 5, 6),
r AS (SELECT *, rank() OVER (PARTITION BY mes_referencia, regiao ORDER BY q DESC NULLS FIRST) AS ranking,
             rank() OVER (PARTITION BY mes_referencia ORDER BY q DESC NULLS FIRST) AS ranking_nacional
      FROM a)
SELECT CAST(year(mes_referencia) AS INTEGER) AS ano, CAST(month(mes_referencia) AS INTEGER) AS mes,
       mes_referencia, regiao, sgl_uf_entrega, id_produto, nome_produto, marca,
       CAST(ranking AS INTEGER) AS ranking, CAST(q AS BIGINT) AS qtd_vendida,
       CAST(pedidos AS BIGINT) AS qtd_pedidos, {_q.money('receita')} AS receita_total,
       CASE WHEN q <> 0 THEN {_q.round_ratio('receita', 'q')} END AS preco_medio_unitario,
       CAST(ranking_nacional AS INTEGER) AS ranking_nacional
FROM r WHERE ranking <= 10"""

TOP_SELLERS_BY_REGION_AS_DOCUMENTED_SQL = f"""{_FINALISED_SALES},
a AS (SELECT mes_referencia, regiao, id_produto, nome_produto, marca,
             SUM(qtd_produto) AS q, COUNT(DISTINCT pid) AS pedidos, SUM(valor) AS receita
      FROM s GROUP BY 1, 2, 3, 4, 5),
n AS (SELECT mes_referencia, id_produto,
             rank() OVER (PARTITION BY mes_referencia ORDER BY SUM(qtd_produto) DESC NULLS FIRST) AS rn
      FROM s GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY mes_referencia, regiao ORDER BY q DESC NULLS FIRST) AS ranking
      FROM a)
SELECT CAST(year(r.mes_referencia) AS INTEGER) AS ano, CAST(month(r.mes_referencia) AS INTEGER) AS mes,
       r.mes_referencia, regiao, r.id_produto, nome_produto, marca,
       CAST(ranking AS INTEGER) AS ranking, CAST(q AS BIGINT) AS qtd_vendida,
       CAST(pedidos AS BIGINT) AS qtd_pedidos, {_q.money('receita')} AS receita_total,
       CASE WHEN q <> 0 THEN {_q.round_ratio('receita', 'q')} END AS preco_medio_unitario,
       CAST(n.rn AS INTEGER) AS ranking_nacional
FROM r JOIN n ON n.mes_referencia = r.mes_referencia AND n.id_produto = r.id_produto
WHERE ranking <= 10"""
