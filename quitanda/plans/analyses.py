"""Analyses that read the marts: the questions the marts exist to answer.

Each takes a mart DataFrame (the regional ranking, the state best-seller
mart, the brand performance mart or the KPI mart) plus parameters, and
returns a DataFrame. Cuts at ``n`` filter on the stored rank, so ties at
the cut are all kept; only ``yearly_top_products`` is a true top-k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quitanda.functions.money import percent

RANKING_COLUMNS = ["mes_referencia", "regiao", "sgl_uf_entrega", "id_produto", "nome_produto",
                   "marca", "ranking", "qtd_vendida", "receita_total"]
RANKING_KEY = ["mes_referencia", "regiao", "sgl_uf_entrega", "id_produto"]


def _as_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def top_sellers_with_state(ranking: DataFrame, n: int = 10) -> DataFrame:
    """Regional top-n rows with their delivery state (no re-rank per state)."""
    return ranking.filter(F.col("ranking") <= n).select(*RANKING_COLUMNS)


def region_top(ranking: DataFrame, region: str = "Sudeste", month=None, n: int = 10) -> DataFrame:
    """Top-n rows of one region (exact name), for one month or for all."""
    cond = (F.col("regiao") == F.lit(region)) & (F.col("ranking") <= n)
    month = _as_date(month)
    if month is not None:
        cond = cond & (F.col("mes_referencia") == F.lit(month))
    return ranking.filter(cond).select(*RANKING_COLUMNS)


def compare_regions(ranking: DataFrame, month="2023-11-01", n: int = 5) -> DataFrame:
    """Top-n rows of every region in one month, 'Outros' included."""
    return (ranking.filter((F.col("mes_referencia") == F.lit(_as_date(month)))
                           & (F.col("ranking") <= n))
            .select(*RANKING_COLUMNS))


def _with_share(ranking: DataFrame) -> DataFrame:
    """The ranking plus ``participacao_pct``: the row's share of its
    month-and-region units, taken before any cut.

    The denominators are a (month, region) aggregate joined back, so a
    large region-month is summed by partial aggregation in parallel.
    """
    totals = (ranking.groupBy("mes_referencia", "regiao")
              .agg(F.sum("qtd_vendida").alias("_region_units")))
    return ranking.join(totals, ["mes_referencia", "regiao"]).withColumn(
        "participacao_pct",
        F.when(F.col("_region_units") != 0,
               percent(F.col("qtd_vendida"), F.col("_region_units")))).drop("_region_units")


def regional_share(ranking: DataFrame) -> DataFrame:
    """Each ranked row's share of its month-and-region units, before any cut."""
    return _with_share(ranking).select(*RANKING_KEY, "ranking", "qtd_vendida", "participacao_pct")


def product_history(ranking: DataFrame, pattern: str = "%Flux%") -> DataFrame:
    """Rank, units and regional share of products whose name matches a
    case-sensitive SQL LIKE pattern (names compared as stored)."""
    return (_with_share(ranking).filter(F.col("nome_produto").like(pattern))
            .select(*RANKING_KEY, "nome_produto", "ranking", "qtd_vendida", "participacao_pct"))


def national_best_sellers(ranking: DataFrame, n: int = 10, regions: int = 5) -> DataFrame:
    """Product names in the top n of exactly ``regions`` regions in a month.

    Grouped by name as stored, with 'Outros' counted as a region, as the
    existing report does.
    """
    counted = (ranking.filter(F.col("ranking") <= n)
               .groupBy("mes_referencia", "nome_produto")
               .agg(F.countDistinct("regiao").alias("qtd_regioes")))
    return (counted.filter(F.col("qtd_regioes") == regions)
            .select("mes_referencia", "nome_produto", F.col("qtd_regioes").cast("bigint"),
                    F.lit("Best Seller Nacional").alias("classificacao")))


def ranking_profile(ranking: DataFrame) -> DataFrame:
    """One row: row count, distinct months and regions, first and last month."""
    return ranking.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_registros"),
        F.countDistinct("mes_referencia").cast("bigint").alias("meses_distintos"),
        F.countDistinct("regiao").cast("bigint").alias("regioes_distintas"),
        F.min("mes_referencia").alias("primeiro_mes"),
        F.max("mes_referencia").alias("ultimo_mes"))


def ranking_depth(ranking: DataFrame) -> DataFrame:
    """Deepest rank and row count per month and region."""
    return (ranking.groupBy("mes_referencia", "regiao")
            .agg(F.max("ranking").alias("max_ranking"),
                 F.count(F.lit(1)).cast("bigint").alias("qtd_registros")))


def state_top(best_sellers: DataFrame, state: str = "SP", month="2023-11-01",
              n: int = 5) -> DataFrame:
    """Top-n rows of one state (exact) and month from the state best-seller mart."""
    return best_sellers.filter((F.col("sgl_uf_entrega") == F.lit(state))
                               & (F.col("mes_ano") == F.lit(_as_date(month)))
                               & (F.col("posicao") <= n))


def brands_on_target(performance: DataFrame, year: int = 2023, month: int = 11) -> DataFrame:
    """Brand-months of one month at or above 100% of target."""
    return performance.filter((F.col("ano") == year) & (F.col("mes") == month)
                              & (F.col("perc_atingimento_meta") >= 100))


def brands_below_target(performance: DataFrame) -> DataFrame:
    """Brand-months under 100% of target; NULL attainment is in neither list."""
    return performance.filter(F.col("perc_atingimento_meta") < 100)


def kpi_trend(kpis: DataFrame) -> DataFrame:
    """Monthly revenue, ticket and cancellation rate."""
    return kpis.select("mes_ano", "receita_bruta", "ticket_medio", "pct_cancelamento")


def yearly_top_products(best_sellers: DataFrame, year: int = 2023, n: int = 10) -> DataFrame:
    """The n product names with most units in a year and their number of states.

    Ties on units break by name in code-point order; NULL totals sort last.
    Exactly min(n, names) rows, numbered 1 to n.
    """
    totals = (best_sellers.filter(F.year("mes_ano") == year)
              .groupBy("nome_produto")
              .agg(F.sum("total_qtd").alias("total_vendido"),
                   F.countDistinct("sgl_uf_entrega").alias("qtd_estados")))
    top = totals.orderBy(F.col("total_vendido").desc_nulls_last(),
                         F.col("nome_produto").asc_nulls_last()).limit(n)
    w = Window.orderBy(F.col("total_vendido").desc_nulls_last(),
                       F.col("nome_produto").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("posicao"), "nome_produto",
                      F.col("total_vendido").cast("bigint"), F.col("qtd_estados").cast("bigint"))


# Reference SQL (DuckDB, over the raw tables) stating what each analysis returns.
from quitanda.functions import sqltext as _q
from quitanda.plans.marts import (BEST_SELLERS_BY_STATE_SQL, BRAND_PERFORMANCE_SQL,
                                  REGION_RANKING_SQL, SALES_KPIS_SQL)

_RR = f"WITH rr AS ({REGION_RANKING_SQL})"
_RR_COLS = ", ".join(RANKING_COLUMNS)

TOP_SELLERS_WITH_STATE_SQL = f"{_RR} SELECT {_RR_COLS} FROM rr WHERE ranking <= 10"

REGION_TOP_SQL = f"{_RR} SELECT {_RR_COLS} FROM rr WHERE regiao = 'Sudeste' AND ranking <= 10"

COMPARE_REGIONS_SQL = (f"{_RR} SELECT {_RR_COLS} FROM rr "
                       "WHERE mes_referencia = DATE '2023-11-01' AND ranking <= 5")

REGIONAL_SHARE_SQL = f"""{_RR},
t AS (SELECT mes_referencia, regiao, SUM(qtd_vendida) AS tot FROM rr GROUP BY 1, 2)
SELECT rr.mes_referencia, rr.regiao, sgl_uf_entrega, id_produto, ranking, qtd_vendida,
       CASE WHEN tot <> 0 THEN {_q.percent('qtd_vendida', 'tot')} END AS participacao_pct
FROM rr JOIN t ON t.mes_referencia = rr.mes_referencia AND t.regiao = rr.regiao"""

PRODUCT_HISTORY_SQL = f"""{_RR},
t AS (SELECT mes_referencia, regiao, SUM(qtd_vendida) AS tot FROM rr GROUP BY 1, 2)
SELECT rr.mes_referencia, rr.regiao, sgl_uf_entrega, id_produto, nome_produto, ranking, qtd_vendida,
       CASE WHEN tot <> 0 THEN {_q.percent('qtd_vendida', 'tot')} END AS participacao_pct
FROM rr JOIN t ON t.mes_referencia = rr.mes_referencia AND t.regiao = rr.regiao
WHERE nome_produto LIKE '%Flux%'"""

NATIONAL_BEST_SELLERS_SQL = f"""{_RR}
SELECT mes_referencia, nome_produto, CAST(COUNT(DISTINCT regiao) AS BIGINT) AS qtd_regioes,
       'Best Seller Nacional' AS classificacao
FROM rr WHERE ranking <= 10 GROUP BY 1, 2 HAVING COUNT(DISTINCT regiao) = 5"""

RANKING_PROFILE_SQL = f"""{_RR}
SELECT CAST(COUNT(*) AS BIGINT) AS total_registros,
       CAST(COUNT(DISTINCT mes_referencia) AS BIGINT) AS meses_distintos,
       CAST(COUNT(DISTINCT regiao) AS BIGINT) AS regioes_distintas,
       MIN(mes_referencia) AS primeiro_mes, MAX(mes_referencia) AS ultimo_mes FROM rr"""

RANKING_DEPTH_SQL = f"""{_RR}
SELECT mes_referencia, regiao, CAST(MAX(ranking) AS INTEGER) AS max_ranking,
       CAST(COUNT(*) AS BIGINT) AS qtd_registros FROM rr GROUP BY 1, 2"""

STATE_TOP_SQL = f"""WITH m1 AS ({BEST_SELLERS_BY_STATE_SQL})
SELECT * FROM m1 WHERE sgl_uf_entrega = 'SP' AND mes_ano = DATE '2023-11-01' AND posicao <= 5"""

BRANDS_ON_TARGET_SQL = f"""WITH m2 AS ({BRAND_PERFORMANCE_SQL})
SELECT * FROM m2 WHERE ano = 2023 AND mes = 11 AND perc_atingimento_meta >= 100"""

BRANDS_BELOW_TARGET_SQL = f"""WITH m2 AS ({BRAND_PERFORMANCE_SQL})
SELECT * FROM m2 WHERE perc_atingimento_meta < 100"""

KPI_TREND_SQL = f"""WITH m3 AS ({SALES_KPIS_SQL})
SELECT mes_ano, receita_bruta, ticket_medio, pct_cancelamento FROM m3"""

YEARLY_TOP_PRODUCTS_SQL = f"""WITH m1 AS ({BEST_SELLERS_BY_STATE_SQL}),
g AS (SELECT nome_produto, SUM(total_qtd) AS tv, COUNT(DISTINCT sgl_uf_entrega) AS ne
      FROM m1 WHERE year(mes_ano) = 2023 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY tv DESC NULLS LAST, nome_produto COLLATE "binary") AS INTEGER) AS posicao,
       nome_produto, CAST(tv AS BIGINT) AS total_vendido, CAST(ne AS BIGINT) AS qtd_estados
FROM g QUALIFY posicao <= 10"""
