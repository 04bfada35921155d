"""Dimensions and facts of the documented star schema, built from the raw
tables: category paths and roll-ups, the day calendar, a type 2 product
dimension, customer RFM segments and their history, the sales fact, order
status and price histories, and attainment of period targets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.functions.calendar import day_label
from quitanda.functions.money import line_value, money, percent, round_ratio
from quitanda.operators.hierarchy import ancestor_closure, bounded_paths
from quitanda.operators.history import change_runs, split_amount
from quitanda.operators.materialize import materialize, stored
from quitanda.operators.ranking import rank_desc
from quitanda.operators.versions import current_orders, distinct_lines, live, month_start
from quitanda.plans.marts import target_column
from quitanda.sources.tables import Tables


def _date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def category_paths(categoria: DataFrame) -> DataFrame:
    """Level and full path of each category from its parent links (at most
    three levels); NULL for orphans, cycles and deeper chains."""
    return bounded_paths(categoria, "id_categoria", "id_categoria_pai", "nome", max_depth=3)


def finalised_line_sales(t: Tables) -> DataFrame:
    """Live lines of current FINALIZADO orders with their value."""
    orders = (current_orders(t.pedido).filter(F.col("status") == "FINALIZADO")
              .select(F.col("id").alias("id_pedido"), "data", "id_canal",
                      F.col("id_geografia_entrega").alias("id_geografia")))
    lines = distinct_lines(t.pedido_item.filter(live()), "id_produto", "qtd_produto", "vlr_unitario")
    return lines.join(orders, "id_pedido").select(
        "id_pedido", "data", "id_canal", "id_geografia", "id_produto", "qtd_produto",
        line_value(F.col("qtd_produto"), F.col("vlr_unitario")).alias("valor"))


def category_rollup_sales(t: Tables) -> DataFrame:
    """Each category's own and all descendants' finalised units and value.

    Sales are summed per category first; the (descendant, ancestor) closure
    of the tree then carries each category's sums to every ancestor.
    """
    by_product = (finalised_line_sales(t).groupBy("id_produto")
                  .agg(F.sum("qtd_produto").alias("q"), F.sum("valor").alias("v")))
    by_category = (by_product.join(t.produto.select(F.col("id").alias("id_produto"),
                                                    "id_categoria"), "id_produto")
                   .groupBy("id_categoria").agg(F.sum("q").alias("q"), F.sum("v").alias("v")))
    closure = ancestor_closure(t.categoria, "id_categoria", "id_categoria_pai")
    rolled = (closure.join(by_category, F.col("descendente") == F.col("id_categoria"))
              .groupBy("ancestral").agg(F.sum("q").alias("q"), F.sum("v").alias("v")))
    cats = t.categoria.select("id_categoria")
    out = cats.join(rolled, F.col("id_categoria") == F.col("ancestral"), "left")
    return out.select("id_categoria",
                      F.coalesce(F.col("q"), F.lit(0)).cast("bigint").alias("total_qtd"),
                      money(F.coalesce(F.col("v"), F.lit(0))).alias("total_valor"))


def build_calendar(spark: SparkSession, feriado: DataFrame, start="2021-01-01",
                   end="2024-12-31") -> DataFrame:
    """One row per day from ``start`` to ``end``: date parts, quarter,
    half-year, Portuguese label and the day's holiday (the one with the
    smallest id when a date has several). Rerun to pick up holiday changes.

    Days come from ``spark.range``, so they are generated in parallel.
    """
    start, end = _date(start), _date(end)
    n = (end - start).days + 1
    days = spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("data"))
    holidays = (feriado.groupBy("data")
                .agg(F.min_by(F.struct("nome", "tipo"), "id").alias("_h")))
    d = F.col("data")
    return days.join(holidays, "data", "left").select(
        "data", F.year(d).alias("ano"), F.month(d).alias("mes"), F.dayofmonth(d).alias("dia"),
        F.quarter(d).alias("trimestre"),
        F.when(F.month(d) <= 6, F.lit(1)).otherwise(F.lit(2)).alias("semestre"),
        day_label(d).alias("descricao"), F.col("_h").isNotNull().alias("eh_feriado"),
        F.col("_h.nome").alias("nome_feriado"), F.col("_h.tipo").alias("tipo_feriado"))


def product_dimension_rows(produto: DataFrame) -> DataFrame:
    """Product rows in the dimension's shape (tracked columns only)."""
    return produto.select(F.col("id").alias("id_produto"), "nome", "id_marca", "id_categoria")


PRODUCT_TRACKED = ["nome", "id_marca", "id_categoria"]


def _finalised_customer_orders(pedido: DataFrame) -> DataFrame:
    return (current_orders(pedido)
            .filter((F.col("status") == "FINALIZADO") & F.col("cliente_id_hash").isNotNull())
            .select("id", "data", "cliente_id_hash", "vlr_total"))


def _scores(df: DataFrame, group: list[str]) -> DataFrame:
    """RFM scores: each measure scores 1 + floor(5 * worse / customers),
    where ``worse`` counts customers strictly worse on it (larger recency,
    smaller frequency or value), so ties score alike."""
    df = materialize(df)
    n = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")) if group else \
        df.agg(F.count(F.lit(1)).alias("_n"))
    scored = df.withColumn("_neg_f", -F.col("frequencia_compras")) \
        .withColumn("_neg_v", -F.col("valor_total"))
    # Days and purchase counts have few distinct values; nearly every spend differs.
    for value, rank, spread in (("recencia_dias", "_r_rank", False), ("_neg_f", "_f_rank", False),
                                ("_neg_v", "_v_rank", True)):
        scored = rank_desc(scored, group, value, rank, spread)
    scored = scored.join(n, group) if group else scored.crossJoin(n)

    def score(rank_col: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5).cast("bigint") * (F.col(rank_col) - 1) / F.col("_n"))).cast("int")

    total = score("_r_rank") + score("_f_rank") + score("_v_rank")
    # Rounded mean of three integers, half up: floor((2 * total + 3) / 6).
    rfm = F.floor((total * 2 + 3) / 6).cast("int")
    return (scored.withColumn("score_rfm", rfm)
            .withColumn("segmento", F.when(F.col("score_rfm") >= 4, F.lit("VIP"))
                        .otherwise(F.lit("Regular")))
            .drop("_neg_f", "_neg_v", "_r_rank", "_f_rank", "_v_rank", "_n"))


def customer_rfm(pedido: DataFrame, as_of="2025-01-01") -> DataFrame:
    """Recency, frequency and value per customer, scored and segmented.

    Finalised current orders dated up to ``as_of`` with a customer count.
    """
    as_of = _date(as_of)
    orders = _finalised_customer_orders(pedido).filter(F.col("data") <= F.lit(as_of))
    per_customer = orders.groupBy("cliente_id_hash").agg(
        F.datediff(F.lit(as_of), F.max("data")).alias("recencia_dias"),
        F.count(F.lit(1)).alias("frequencia_compras"),
        F.coalesce(F.sum("vlr_total"), F.lit(0)).alias("_valor"),
        F.count("vlr_total").alias("_priced"))
    per_customer = per_customer.select(
        "cliente_id_hash", F.col("recencia_dias").cast("int"),
        F.col("frequencia_compras").cast("bigint"), money(F.col("_valor")).alias("valor_total"),
        round_ratio(F.col("_valor"), F.col("_priced")).alias("ticket_medio"))
    return _scores(per_customer, []).select(
        "cliente_id_hash", "recencia_dias", "frequencia_compras", "valor_total", "ticket_medio",
        "score_rfm", "segmento")


def monthly_snapshots(first="2024-02-01", last="2025-01-01") -> list[dt.date]:
    """First days of each month from ``first`` to ``last``."""
    out, d = [], _date(first)
    last = _date(last)
    while d <= last:
        out.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def customer_segment_history(spark: SparkSession, pedido: DataFrame, first="2024-02-01",
                             last="2025-01-01") -> DataFrame:
    """Type 2 history of each customer's RFM segment over monthly snapshots.

    Orders are bucketed by the first snapshot that includes them and summed
    per (customer, bucket); running sums over buckets give every snapshot's
    measures without re-reading the orders once per snapshot. A customer
    appears in every snapshot after its first order, so runs of equal
    segment close only when the segment changes.
    """
    snaps = monthly_snapshots(first, last)
    snap_df = spark.createDataFrame([(i, s) for i, s in enumerate(snaps)], "k int, as_of date")
    orders = _finalised_customer_orders(pedido).filter(F.col("data") <= F.lit(snaps[-1]))
    # Bucket k: the first snapshot whose as_of is on or after the order date.
    bucket = F.lit(0)
    for i in range(1, len(snaps)):
        bucket = F.when(F.col("data") > F.lit(snaps[i - 1]), F.lit(i)).otherwise(bucket)
    per_bucket = (orders.withColumn("k", bucket).groupBy("cliente_id_hash", "k")
                  .agg(F.count(F.lit(1)).alias("_f"), F.coalesce(F.sum("vlr_total"), F.lit(0))
                       .alias("_v"), F.count("vlr_total").alias("_p"), F.max("data").alias("_d")))
    first_k = per_bucket.groupBy("cliente_id_hash").agg(F.min("k").alias("_k0"))
    grid = first_k.select("cliente_id_hash",
                          F.explode(F.sequence(F.col("_k0"), F.lit(len(snaps) - 1))).alias("k"))
    w = (Window.partitionBy("cliente_id_hash").orderBy("k")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (grid.join(per_bucket, ["cliente_id_hash", "k"], "left")
               .join(snap_df, "k")
               .select("cliente_id_hash", "k", "as_of",
                       F.sum(F.coalesce(F.col("_f"), F.lit(0))).over(w).alias("frequencia_compras"),
                       F.sum(F.coalesce(F.col("_v"), F.lit(0))).over(w).alias("valor_total"),
                       F.max("_d").over(w).alias("_last")))
    measures = running.select("cliente_id_hash", "k", "as_of",
                              F.datediff(F.col("as_of"), F.col("_last")).alias("recencia_dias"),
                              "frequencia_compras", "valor_total")
    scored = _scores(measures, ["k"])
    runs = change_runs(scored, ["cliente_id_hash"], ["k"], "segmento")
    wr = Window.partitionBy("cliente_id_hash").orderBy("k")
    return runs.select("cliente_id_hash", "segmento", F.col("as_of").alias("valid_from"),
                       F.lead("as_of").over(wr).alias("valid_to")) \
        .withColumn("is_current", F.col("valid_to").isNull())


def sales_fact(t: Tables) -> DataFrame:
    """One row per live line of a current order, with its dimension keys and
    its share of the order's discount and freight (split by line value,
    remainder on the line with the greatest id)."""
    orders = current_orders(t.pedido).select(
        F.col("id").alias("id_pedido"), "data", "id_canal", "id_campanha",
        F.col("id_geografia_entrega").alias("id_geografia"), "cliente_id_hash", "vlr_desconto",
        "vlr_frete")
    lines = distinct_lines(t.pedido_item).filter(live()).join(orders, "id_pedido")
    lines = lines.withColumn("vlr_total", money(line_value(F.col("qtd_produto"),
                                                           F.col("vlr_unitario"))))
    lines = split_amount(lines, "id_pedido", "id", "vlr_total", "vlr_desconto", "_desconto")
    lines = split_amount(lines, "id_pedido", "id", "vlr_total", "vlr_frete", "_frete")
    return lines.select(
        F.col("id").alias("id_item"), "id_pedido", "data", "id_canal", "id_campanha",
        "id_geografia", "cliente_id_hash", "id_produto", F.col("qtd_produto").alias("qtd_vendida"),
        "vlr_total", F.col("_desconto").alias("vlr_desconto"), F.col("_frete").alias("vlr_frete"))


def status_history(events: DataFrame) -> DataFrame:
    """Status changes per order from the status feed, in event-time order
    (ties by event id); repeats of the previous status are dropped and late
    arrivals take their place by event time."""
    clean = events.distinct().filter(F.col("status").isNotNull())
    runs = change_runs(clean, ["id_pedido"], ["ts_evento", "id"], "status")
    return runs.select("id", "id_pedido", F.col("previous_value").alias("status_anterior"),
                       F.col("status").alias("status_novo"), F.col("ts_evento").alias("data_mudanca"))


def price_history(prices: DataFrame) -> DataFrame:
    """Price intervals per product: one price per product and day (the
    latest capture, ties by greater id), repeated prices dropped, each
    interval [data_inicio, data_fim) ending where the next starts."""
    w_day = Window.partitionBy("id_produto", "data_vigencia").orderBy(
        F.col("capturado_em").desc(), F.col("id").desc())
    daily = (prices.filter(F.col("preco").isNotNull())
             .withColumn("_r", F.row_number().over(w_day)).filter(F.col("_r") == 1))
    runs = change_runs(daily, ["id_produto"], ["data_vigencia"], "preco")
    w = Window.partitionBy("id_produto").orderBy("data_vigencia")
    return runs.select("id_produto", F.col("previous_value").alias("preco_anterior"),
                       F.col("preco").alias("preco_novo"),
                       F.col("data_vigencia").alias("data_inicio"),
                       F.lead("data_vigencia").over(w).alias("data_fim"))


def monthly_brand_targets(meta: DataFrame) -> DataFrame:
    """Period targets from the monthly brand targets: one per (ano, mes,
    id_marca) key given exactly once, covering that calendar month."""
    once = (meta.groupBy("ano", "mes", "id_marca")
            .agg(F.count(F.lit(1)).alias("_rows"), F.first(target_column(meta)).alias("valor"))
            .filter(F.col("_rows") == 1))
    start = F.make_date(F.col("ano"), F.col("mes"), F.lit(1))
    return once.select(
        ((F.col("ano").cast("bigint") * 100 + F.col("mes")) * 1000 + F.col("id_marca"))
        .alias("id_meta"),
        "id_marca", F.lit(None).cast("bigint").alias("id_categoria"),
        F.lit(None).cast("bigint").alias("id_canal"), F.lit(None).cast("bigint").alias("id_geografia"),
        start.alias("periodo_inicio"), F.last_day(start).alias("periodo_fim"), "valor")


TARGET_DIMENSIONS = ["id_marca", "id_categoria", "id_canal", "id_geografia"]


def attainment_by_target(targets: DataFrame, t: Tables) -> DataFrame:
    """``targets`` (id_meta, the target dimensions, period and valor) with vlr_realizado and perc_atingimento.

    A NULL dimension matches every sale, also one where it is unknown; a category
    covers its descendants; both period ends are inclusive. Periods may overlap, and a
    sale counts in full for each target it matches.

    The order lines are read once: sales per day and dimensions are stored. Targets are then
    grouped by which dimensions they name. Each such shape sums the stored sales to its own
    grain and joins them on (month, named dimensions), so no target meets a sale it cannot match.
    """
    # Sum per day, product, channel and city first, so the product lookup
    # joins aggregated rows, not every line of a best-selling product.
    sales = (finalised_line_sales(t).groupBy("data", "id_produto", "id_canal", "id_geografia")
             .agg(F.sum("valor").alias("valor"))
             .join(t.produto.select(F.col("id").alias("id_produto"), "id_marca", "id_categoria"), "id_produto", "left")
             .groupBy("data", *TARGET_DIMENSIONS).agg(F.sum("valor").alias("valor")))
    sales = stored(sales, "daily-sales")
    shaped = targets.withColumn(
        "_shape", F.concat_ws(",", *[F.when(F.col(d).isNotNull(), F.lit(d)) for d in TARGET_DIMENSIONS]))
    months = F.explode(F.sequence(F.trunc("periodo_inicio", "month"),
                                  F.trunc("periodo_fim", "month"), F.expr("INTERVAL 1 MONTH")))
    realised = targets.select("id_meta", F.lit(None).cast("decimal(38,2)").alias("_v")).limit(0)
    for shape in [r["_shape"] for r in shaped.select("_shape").distinct().collect()]:
        dims = [d for d in shape.split(",") if d]
        daily = sales.groupBy("data", *dims).agg(F.sum("valor").alias("_v"))
        if "id_categoria" in dims:
            closure = ancestor_closure(t.categoria, "id_categoria", "id_categoria_pai")
            daily = (daily.join(closure, F.col("id_categoria") == F.col("descendente"))
                     .withColumn("id_categoria", F.col("ancestral")).groupBy("data", *dims).agg(F.sum("_v").alias("_v")))
        tgt = (shaped.filter(F.col("_shape") == shape)
               .select("id_meta", "periodo_inicio", "periodo_fim", *dims, months.alias("_mes")))
        realised = realised.unionByName(
            tgt.join(daily.withColumn("_mes", month_start("data")), ["_mes", *dims])
            .filter(F.col("data").between(F.col("periodo_inicio"), F.col("periodo_fim")))
            .groupBy("id_meta").agg(F.sum("_v").alias("_v")))
    done = F.coalesce(F.col("_v"), F.lit(0))
    return targets.join(realised, "id_meta", "left").select(
        "id_meta", *TARGET_DIMENSIONS, "periodo_inicio", "periodo_fim", money(F.col("valor")).alias("valor"),
        money(done).alias("vlr_realizado"), F.when(F.col("valor") > 0, percent(done, F.col("valor"))).alias("perc_atingimento"))


def target_attainment(targets: DataFrame, t: Tables) -> DataFrame:
    """The figures of :func:`attainment_by_target` alone."""
    return attainment_by_target(targets, t).select("id_meta", "valor", "vlr_realizado", "perc_atingimento")


# Reference SQL (DuckDB, over the raw tables) stating what each query returns.
from quitanda.functions import sqltext as _q

CATEGORY_PATHS_SQL = """
WITH c AS (SELECT id_categoria AS k, id_categoria_pai AS p, nome AS n FROM categoria),
w AS (SELECT c0.k AS k0, c0.p AS p0, c0.n AS n0, c1.k AS k1, c1.p AS p1, c1.n AS n1,
             c2.k AS k2, c2.p AS p2, c2.n AS n2
      FROM c c0 LEFT JOIN c c1 ON c1.k = c0.p LEFT JOIN c c2 ON c2.k = c1.p)
SELECT k0 AS id_categoria,
       CAST(CASE WHEN p0 IS NULL THEN 1
                 WHEN k1 IS NOT NULL AND k1 <> k0 AND p1 IS NULL THEN 2
                 WHEN k1 IS NOT NULL AND k2 IS NOT NULL AND k1 <> k0 AND k2 <> k0 AND k2 <> k1
                      AND p2 IS NULL THEN 3 END AS INTEGER) AS nivel_calculado,
       CASE WHEN p0 IS NULL THEN n0
            WHEN k1 IS NOT NULL AND k1 <> k0 AND p1 IS NULL THEN n1 || ' > ' || n0
            WHEN k1 IS NOT NULL AND k2 IS NOT NULL AND k1 <> k0 AND k2 <> k0 AND k2 <> k1
                 AND p2 IS NULL THEN n2 || ' > ' || n1 || ' > ' || n0 END AS caminho
FROM w"""

_FINALISED = f"""{_q.PRELUDE},
s AS (SELECT o.data, o.id_canal, o.id_geografia_entrega AS id_geografia, l.id_produto,
             l.qtd_produto, CAST(l.qtd_produto AS DECIMAL(12,0)) * l.vlr_unitario AS valor
      FROM l JOIN o ON o.id = l.id_pedido
      WHERE l.flg_cancelado = 'N' AND o.status = 'FINALIZADO')"""

CATEGORY_ROLLUP_SALES_SQL = """
WITH RECURSIVE o AS (SELECT * FROM pedido
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY atualizado_em DESC) = 1),
l AS (SELECT DISTINCT * FROM pedido_item),
s AS (SELECT l.id_produto, l.qtd_produto, CAST(l.qtd_produto AS DECIMAL(12,0)) * l.vlr_unitario AS valor
      FROM l JOIN o ON o.id = l.id_pedido WHERE l.flg_cancelado = 'N' AND o.status = 'FINALIZADO'),
bc AS (SELECT pr.id_categoria, SUM(s.qtd_produto) AS q, SUM(s.valor) AS v
       FROM s JOIN produto pr ON pr.id = s.id_produto GROUP BY 1),
walk(d, a, seen) AS (
  SELECT id_categoria, id_categoria, [id_categoria] FROM categoria
  UNION ALL
  SELECT w.d, c.id_categoria_pai, list_append(w.seen, c.id_categoria_pai)
  FROM walk w JOIN categoria c ON c.id_categoria = w.a
  WHERE c.id_categoria_pai IS NOT NULL
    AND c.id_categoria_pai IN (SELECT id_categoria FROM categoria)
    AND NOT list_contains(w.seen, c.id_categoria_pai)),
pairs AS (SELECT DISTINCT d, a FROM walk),
r AS (SELECT pairs.a, SUM(bc.q) AS q, SUM(bc.v) AS v FROM pairs JOIN bc ON bc.id_categoria = pairs.d
      GROUP BY 1)
SELECT c.id_categoria, CAST(COALESCE(r.q, 0) AS BIGINT) AS total_qtd,
       CAST(COALESCE(r.v, 0) AS DECIMAL(20,2)) AS total_valor
FROM categoria c LEFT JOIN r ON r.a = c.id_categoria"""

BUILD_CALENDAR_SQL = """
WITH d AS (SELECT CAST(x AS DATE) AS data FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(x)),
h AS (SELECT data, arg_min(nome, id) AS nome, arg_min(tipo, id) AS tipo FROM feriado GROUP BY data)
SELECT d.data, CAST(year(d.data) AS INTEGER) AS ano, CAST(month(d.data) AS INTEGER) AS mes,
       CAST(day(d.data) AS INTEGER) AS dia, CAST(quarter(d.data) AS INTEGER) AS trimestre,
       CAST(CASE WHEN month(d.data) <= 6 THEN 1 ELSE 2 END AS INTEGER) AS semestre,
       ['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado',
        'Domingo'][isodow(d.data)] || ', ' || strftime(d.data, '%d') || ' ' ||
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
        'Outubro', 'Novembro', 'Dezembro'][month(d.data)] || ' ' || strftime(d.data, '%Y') AS descricao,
       h.data IS NOT NULL AS eh_feriado, h.nome AS nome_feriado, h.tipo AS tipo_feriado
FROM d LEFT JOIN h ON h.data = d.data"""

_RFM_CUSTOMERS = """
WITH o AS (SELECT * FROM pedido
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY atualizado_em DESC) = 1),
f AS (SELECT * FROM o WHERE status = 'FINALIZADO' AND cliente_id_hash IS NOT NULL
      AND data <= DATE '{as_of}'),
c AS (SELECT cliente_id_hash, CAST(DATE '{as_of}' - MAX(data) AS INTEGER) AS recencia_dias,
             COUNT(*) AS frequencia_compras, COALESCE(SUM(vlr_total), 0) AS valor_total,
             COUNT(vlr_total) AS priced
      FROM f GROUP BY 1),
s AS (SELECT *,
        1 + (5 * (rank() OVER (ORDER BY recencia_dias DESC) - 1)) // COUNT(*) OVER () AS sr,
        1 + (5 * (rank() OVER (ORDER BY frequencia_compras ASC) - 1)) // COUNT(*) OVER () AS sf,
        1 + (5 * (rank() OVER (ORDER BY valor_total ASC) - 1)) // COUNT(*) OVER () AS sv
      FROM c)"""

CUSTOMER_RFM_SQL = _RFM_CUSTOMERS.format(as_of="2025-01-01") + f"""
SELECT cliente_id_hash, recencia_dias, CAST(frequencia_compras AS BIGINT) AS frequencia_compras,
       {_q.money('valor_total')} AS valor_total, {_q.round_ratio('valor_total', 'priced')} AS ticket_medio,
       CAST((2 * (sr + sf + sv) + 3) // 6 AS INTEGER) AS score_rfm,
       CASE WHEN (2 * (sr + sf + sv) + 3) // 6 >= 4 THEN 'VIP' ELSE 'Regular' END AS segmento
FROM s"""

SALES_FACT_SQL = f"""{_q.PRELUDE},
x AS (SELECT l.id AS id_item, l.id_pedido, o.data, o.id_canal, o.id_campanha,
             o.id_geografia_entrega AS id_geografia, o.cliente_id_hash, l.id_produto,
             l.qtd_produto AS qtd_vendida,
             CAST(CAST(l.qtd_produto AS DECIMAL(12,0)) * l.vlr_unitario AS DECIMAL(20,2)) AS vlr_total,
             o.vlr_desconto, o.vlr_frete
      FROM l JOIN o ON o.id = l.id_pedido WHERE l.flg_cancelado = 'N'),
y AS (SELECT *, SUM(COALESCE(vlr_total, 0)) OVER (PARTITION BY id_pedido) AS tot,
             MAX(id_item) OVER (PARTITION BY id_pedido) AS last_id FROM x),
z AS (SELECT *,
        CASE WHEN id_item <> last_id THEN
          CASE WHEN tot <> 0 THEN {_q.round_ratio('vlr_desconto * COALESCE(vlr_total, 0)', 'tot', digits=4)} ELSE 0 END END AS sd,
        CASE WHEN id_item <> last_id THEN
          CASE WHEN tot <> 0 THEN {_q.round_ratio('vlr_frete * COALESCE(vlr_total, 0)', 'tot', digits=4)} ELSE 0 END END AS sf
      FROM y)
SELECT id_item, id_pedido, data, id_canal, id_campanha, id_geografia, cliente_id_hash, id_produto,
       qtd_vendida, vlr_total,
       CAST(CASE WHEN vlr_desconto IS NULL THEN NULL WHEN id_item = last_id
            THEN vlr_desconto - COALESCE(SUM(sd) OVER (PARTITION BY id_pedido), 0) ELSE sd END AS DECIMAL(20,2)) AS vlr_desconto,
       CAST(CASE WHEN vlr_frete IS NULL THEN NULL WHEN id_item = last_id
            THEN vlr_frete - COALESCE(SUM(sf) OVER (PARTITION BY id_pedido), 0) ELSE sf END AS DECIMAL(20,2)) AS vlr_frete
FROM z"""

STATUS_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT * FROM pedido_status_evento WHERE status IS NOT NULL),
k AS (SELECT *, lag(status) OVER (PARTITION BY id_pedido ORDER BY ts_evento, id) AS prev FROM e),
kept AS (SELECT * FROM k WHERE prev IS NULL OR prev <> status)
SELECT id, id_pedido, lag(status) OVER (PARTITION BY id_pedido ORDER BY ts_evento, id) AS status_anterior,
       status AS status_novo, ts_evento AS data_mudanca
FROM kept"""

PRICE_HISTORY_SQL = """
WITH d AS (SELECT * FROM preco_produto WHERE preco IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id_produto, data_vigencia
                                      ORDER BY capturado_em DESC, id DESC) = 1),
k AS (SELECT *, lag(preco) OVER (PARTITION BY id_produto ORDER BY data_vigencia) AS prev FROM d),
kept AS (SELECT * FROM k WHERE prev IS NULL OR prev <> preco)
SELECT id_produto, lag(preco) OVER w AS preco_anterior, preco AS preco_novo,
       data_vigencia AS data_inicio, lead(data_vigencia) OVER w AS data_fim
FROM kept WINDOW w AS (PARTITION BY id_produto ORDER BY data_vigencia)"""

TARGET_ATTAINMENT_SQL = f"""{_FINALISED},
t AS (SELECT (ano * 100 + mes) * 1000 + id_marca AS id_meta, id_marca,
             make_date(ano, mes, 1) AS ini, last_day(make_date(ano, mes, 1)) AS fim,
             any_value(vlr_meta) AS valor
      FROM meta GROUP BY ano, mes, id_marca HAVING COUNT(*) = 1),
sp AS (SELECT s.*, pr.id_marca FROM s JOIN produto pr ON pr.id = s.id_produto),
r AS (SELECT t.id_meta, SUM(sp.valor) AS v FROM t JOIN sp ON sp.id_marca = t.id_marca
      AND sp.data BETWEEN t.ini AND t.fim GROUP BY 1)
SELECT CAST(t.id_meta AS BIGINT) AS id_meta, {_q.money('t.valor')} AS valor,
       {_q.money('COALESCE(r.v, 0)')} AS vlr_realizado,
       CASE WHEN t.valor > 0 THEN {_q.percent('COALESCE(r.v, 0)', 't.valor')} END AS perc_atingimento
FROM t LEFT JOIN r ON r.id_meta = t.id_meta"""

CUSTOMER_SEGMENT_HISTORY_SQL = """
WITH o AS (SELECT * FROM pedido
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY atualizado_em DESC) = 1),
f AS (SELECT * FROM o WHERE status = 'FINALIZADO' AND cliente_id_hash IS NOT NULL),
snaps AS (SELECT CAST(x AS DATE) AS as_of
          FROM range(DATE '2024-02-01', DATE '2025-01-02', INTERVAL 1 MONTH) t(x)),
c AS (SELECT s.as_of, f.cliente_id_hash, CAST(s.as_of - MAX(f.data) AS INTEGER) AS rec,
             COUNT(*) AS fr, COALESCE(SUM(f.vlr_total), 0) AS v
      FROM snaps s JOIN f ON f.data <= s.as_of GROUP BY 1, 2),
sc AS (SELECT *,
         1 + (5 * (rank() OVER (PARTITION BY as_of ORDER BY rec DESC) - 1)) // COUNT(*) OVER (PARTITION BY as_of) AS sr,
         1 + (5 * (rank() OVER (PARTITION BY as_of ORDER BY fr ASC) - 1)) // COUNT(*) OVER (PARTITION BY as_of) AS sf,
         1 + (5 * (rank() OVER (PARTITION BY as_of ORDER BY v ASC) - 1)) // COUNT(*) OVER (PARTITION BY as_of) AS sv
       FROM c),
seg AS (SELECT cliente_id_hash, as_of,
               CASE WHEN (2 * (sr + sf + sv) + 3) // 6 >= 4 THEN 'VIP' ELSE 'Regular' END AS segmento
        FROM sc),
k AS (SELECT *, lag(segmento) OVER (PARTITION BY cliente_id_hash ORDER BY as_of) AS prev FROM seg),
runs AS (SELECT cliente_id_hash, segmento, as_of FROM k WHERE prev IS NULL OR prev <> segmento)
SELECT cliente_id_hash, segmento, as_of AS valid_from,
       lead(as_of) OVER (PARTITION BY cliente_id_hash ORDER BY as_of) AS valid_to,
       lead(as_of) OVER (PARTITION BY cliente_id_hash ORDER BY as_of) IS NULL AS is_current
FROM runs"""
