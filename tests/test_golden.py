"""Hand-computed results on the golden five-order fixture."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from quitanda.plans import analyses, marts, quality
from tests.fixtures import golden_tables

JAN, MAR = dt.date(2024, 1, 1), dt.date(2024, 3, 1)


def _one(df, **where):
    cond = F.lit(True)
    for k, v in where.items():
        cond = cond & (F.col(k).isNull() if v is None else (F.col(k) == v))
    rows = df.filter(cond).collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_best_sellers_ties_share_rank_and_cancelled_lines_count(spark):
    m1 = marts.best_sellers_by_state(golden_tables(spark))
    jan_sp = {r.nome_produto: r.posicao for r in
              m1.filter((F.col("mes_ano") == JAN) & (F.col("sgl_uf_entrega") == "SP")).collect()}
    assert jan_sp == {"Shoe": 1, "Ball": 1, "Sock": 3}


def test_brand_performance_counts_order_total_once_per_line(spark):
    m2 = marts.brand_performance(golden_tables(spark))
    alfa = _one(m2, ano=2024, mes=1, id=1)
    assert (alfa.vlr_total_vendido, alfa.vlr_meta, alfa.perc_atingimento_meta) == \
        (D("600.00"), D("1000.00"), D("60.00"))
    beta = _one(m2, ano=2024, mes=1, id=2)
    assert (beta.vlr_total_vendido, beta.vlr_meta, beta.perc_atingimento_meta) == \
        (D("250.00"), D("0.00"), None)
    march = _one(m2, ano=2024, mes=3, id=1)
    assert (march.vlr_total_vendido, march.vlr_meta, march.perc_atingimento_meta) == \
        (D("420.00"), D("0.00"), None)


def test_sales_kpis_as_coded_and_as_documented(spark):
    t = golden_tables(spark)
    coded = _one(marts.sales_kpis(t), mes_ano=JAN)
    assert (coded.qtd_pedidos, coded.receita_bruta, coded.ticket_medio, coded.pct_cancelamento,
            coded.qtd_itens_vendidos) == (3, D("640.00"), D("160.00"), D("33.33"), 5)
    documented = _one(marts.sales_kpis_as_documented(t), mes_ano=JAN)
    assert (documented.receita_bruta, documented.ticket_medio) == (D("390.00"), D("130.00"))


def test_cancellation_counts_partly_cancelled_orders_at_full_value(spark):
    m4 = marts.cancellation_analysis(golden_tables(spark))
    assert _one(m4, mes_ano=JAN, sgl_uf_entrega="SP", marca="Alfa").vlr_total_cancelado == D("250.00")
    assert _one(m4, mes_ano=JAN, sgl_uf_entrega="RJ", marca="Alfa").vlr_total_cancelado == D("100.00")


def test_category_change_uses_previous_month_with_sales(spark):
    m5 = marts.category_variation(golden_tables(spark))
    row = _one(m5, mes_ano=MAR, categoria="Footwear")
    assert (row.pct_variacao_qtd, row.pct_variacao_valor) == (D("33.33"), D("40.00"))


def test_regional_analysis_january_sp(spark):
    m6 = marts.regional_analysis(golden_tables(spark))
    row = _one(m6, mes_ano=JAN, sgl_uf_entrega="SP")
    assert (row.receita_total, row.ticket_medio, row.qtd_itens, row.qtd_marcas_distintas) == \
        (D("500.00"), D("250.00"), 4, 2)


def test_top_sellers_state_grain_and_region_grain(spark):
    t = golden_tables(spark)
    coded = marts.top_sellers_by_region(t).filter(F.col("mes_referencia") == MAR)
    assert sorted((r.sgl_uf_entrega, r.qtd_vendida, r.ranking) for r in coded.collect()) == \
        [("RJ", 1, 2), ("SP", 3, 1)]
    documented = marts.top_sellers_by_region_as_documented(t).filter(F.col("mes_referencia") == MAR)
    row = documented.collect()
    assert len(row) == 1 and row[0].qtd_vendida == 4 and row[0].preco_medio_unitario == D("105.00")


def test_checks_on_golden(spark):
    t = golden_tables(spark)
    m1, m2 = marts.best_sellers_by_state(t), marts.brand_performance(t)
    assert quality.check_order_totals(t).first().observed == 0
    assert quality.check_orders_have_items(t).first().observed == 1
    assert quality.check_brand_coverage(t.marca, m2).first().observed == 1
    assert quality.check_rank_gaps(m1).first().observed == 2
    q = quality.reconcile_quantity(m1, t).first()
    assert (q.observed, q.status) == (D("11.11"), "WARNING")
    r = quality.reconcile_revenue(m2, t).first()
    assert (r.observed, r.status) == (D("56.79"), "WARNING")


def test_analyses_on_golden(spark):
    t = golden_tables(spark)
    m2 = marts.brand_performance(t)
    assert [r.id for r in analyses.brands_below_target(m2).collect()] == [1]
    assert analyses.brands_on_target(m2, 2024, 1).count() == 0


def test_documented_modes_on_golden(spark):
    t = golden_tables(spark)
    m1 = marts.best_sellers_by_state(t, "as_documented")
    jan_sp = {r.nome_produto: r.posicao for r in
              m1.filter((F.col("mes_ano") == JAN) & (F.col("sgl_uf_entrega") == "SP")).collect()}
    assert jan_sp == {"Shoe": 1, "Ball": 1}
    m2 = marts.brand_performance(t, "as_documented")
    alfa = _one(m2, ano=2024, mes=1, id=1)
    assert (alfa.vlr_total_vendido, alfa.vlr_meta, alfa.perc_atingimento_meta) == \
        (D("350.00"), D("1000.00"), D("35.00"))
    march = _one(m2, ano=2024, mes=3, id=1)
    assert (march.vlr_total_vendido, march.vlr_meta, march.perc_atingimento_meta) == \
        (D("420.00"), None, None)
    m4 = marts.cancellation_analysis(t, "as_documented")
    assert _one(m4, mes_ano=JAN, sgl_uf_entrega="SP", marca="Alfa").vlr_total_cancelado == D("250.00")
    m5 = _one(marts.category_variation(t, "as_documented"), mes_ano=MAR, categoria="Footwear")
    assert (m5.pct_variacao_qtd, m5.pct_variacao_valor) == (None, None)
    m6 = _one(marts.regional_analysis(t, "as_documented"), mes_ano=JAN, sgl_uf_entrega="SP")
    assert (m6.receita_total, m6.ticket_medio, m6.qtd_itens, m6.qtd_marcas_distintas) == \
        (D("250.00"), D("250.00"), 4, 2)


def test_unknown_mode_is_refused(spark):
    import pytest
    with pytest.raises(ValueError):
        marts.best_sellers_by_state(golden_tables(spark), "other")
