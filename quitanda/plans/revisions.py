"""How reported months change after the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quitanda.functions.money import MONEY
from quitanda.operators.versions import month_start

FIGURES = {"qtd_pedidos": "bigint", "receita_bruta": MONEY, "qtd_cancelamentos": "bigint"}


def monthly_revenue_revisions(pedido: DataFrame) -> DataFrame:
    """Each month's orders, revenue and cancellations before and after every calendar month that changed them.

    An order enters with the last version of each calendar month it was updated in, and
    takes back what it counted for until then, if need be in another month. The
    changes are summed first, so running totals are only taken over months. Orders are shuffled
    once, by id.
    """
    version = F.struct(month_start("data").alias("mes"), F.coalesce("vlr_total", F.lit(0)).alias("total"),
                       F.coalesce(F.col("status") == "CANCELADO", F.lit(False)).alias("cancelled"))
    seen = (pedido.select("id", "atualizado_em", version.alias("_now")).repartition("id")
            .groupBy("id", month_start("atualizado_em").alias("mes_revisao")).agg(F.max_by("_now", "atualizado_em").alias("_now"))
            .withColumn("_before", F.lag("_now").over(Window.partitionBy("id").orderBy("mes_revisao"))))

    def counted(state: str, sign: int) -> F.Column:
        return F.struct(F.col(f"{state}.mes").alias("mes_ano"), F.lit(sign).alias("qtd_pedidos"),
                        (F.col(f"{state}.total") * sign).cast(MONEY).alias("receita_bruta"),
                        (F.col(f"{state}.cancelled").cast("int") * sign).alias("qtd_cancelamentos"))

    changes = (seen.select("mes_revisao", F.inline(F.array(counted("_now", 1), counted("_before", -1))))
               .filter(F.col("mes_ano").isNotNull()).groupBy("mes_ano", "mes_revisao").agg(*[F.sum(c).alias(c) for c in FIGURES])
               .filter(" OR ".join(f"{c} <> 0" for c in FIGURES)))
    so_far = Window.partitionBy("mes_ano").orderBy("mes_revisao")
    after = {c: F.sum(c).over(so_far) for c in FIGURES}
    return changes.select("mes_ano", "mes_revisao", *[
        value.cast(kind).alias(name) for c, kind in FIGURES.items()
        for name, value in ((f"{c}_antes", after[c] - F.col(c)), (f"{c}_depois", after[c]))])


# Reference SQL (DuckDB, over the raw tables): the orders known at the end of each month, compared with the month before.
MONTHLY_REVENUE_REVISIONS_SQL = """
WITH r AS (SELECT DISTINCT CAST(date_trunc('month', atualizado_em) AS DATE) AS r FROM pedido),
k AS (SELECT r, id, arg_max(struct_pack(data, status, vlr_total), atualizado_em) AS v
      FROM r JOIN pedido ON atualizado_em < r + INTERVAL 1 MONTH GROUP BY r, id),
f AS (SELECT CAST(date_trunc('month', v.data) AS DATE) AS m, r, COUNT(*) AS q, SUM(COALESCE(v.vlr_total, 0)) AS t,
             COUNT(*) FILTER (WHERE v.status = 'CANCELADO') AS c FROM k GROUP BY ALL),
g AS (SELECT m, r, COALESCE(q, 0) AS q, COALESCE(t, 0) AS t, COALESCE(c, 0) AS c
      FROM (SELECT DISTINCT m FROM f) CROSS JOIN r LEFT JOIN f USING (m, r)),
w AS (SELECT *, lag(q, 1, 0) OVER x AS q0, lag(t, 1, 0) OVER x AS t0, lag(c, 1, 0) OVER x AS c0
      FROM g WINDOW x AS (PARTITION BY m ORDER BY r))
SELECT m AS mes_ano, r AS mes_revisao, q0 AS qtd_pedidos_antes, q AS qtd_pedidos_depois, t0 AS receita_bruta_antes,
       t AS receita_bruta_depois, c0 AS qtd_cancelamentos_antes, c AS qtd_cancelamentos_depois
FROM w WHERE q <> q0 OR t <> t0 OR c <> c0"""
