"""Forecasts against what happened later, and against orders that came later."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quitanda.plans import forecasts
from quitanda.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.01")


def without_orders_since(t: Tables, day: str) -> Tables:
    """Later orders become worthless and lose their customer."""
    later = F.col("data") >= F.lit(day).cast("date")
    return t.replace(pedido=t.pedido.withColumns({
        "status": F.when(later, "CANCELADO").otherwise(F.col("status")), "cliente_id_hash": F.when(~later, F.col("cliente_id_hash"))}))


def test_forecast_beats_last_year_and_ignores_later_orders(tables):
    rows = forecasts.brand_sales_forecast(tables, "2024-01-01").collect()
    assert len(rows) == 12 * tables.marca.count() and min(r.vlr_previsto for r in rows) >= 0
    past = {(r.id_marca, r.mes_ano.month): r.valor for r in forecasts.monthly_brand_sales(tables).filter("year(mes_ano) = 2023").collect()}
    repeated = sum(abs(past.get((r.id_marca, r.mes_ano.month), 0) - r.vlr_realizado) for r in rows)
    assert sum(abs(r.vlr_previsto - r.vlr_realizado) for r in rows) < repeated * 8 / 10
    blind = forecasts.brand_sales_forecast(without_orders_since(tables, "2024-01-01"), "2024-01-01").collect()
    assert {r[:2]: r.vlr_previsto for r in blind} == {r[:2]: r.vlr_previsto for r in rows}
    assert sum(r.vlr_realizado for r in blind) == 0


def test_forecast_of_little_history(spark):
    # Made-up sales: three months of one brand, of which one was returned.
    sales = spark.createDataFrame([(1, "2023-10-01", 30.0), (1, "2023-12-01", 60.0), (2, "2023-12-01", -5.0)], "b long, m string, valor double")
    sales = sales.select("b", F.col("m").cast("date").alias("mes_ano"), "valor")
    got = {(r.b, r.mes_ano.month): r.previsto for r in forecasts.forecast_year(sales, "b", "2024-01-01").collect()}
    assert set(got) == {(b, m) for b in (1, 2) for m in (10, 12)} and got[1, 12] > got[1, 10] > 0 == got[2, 12]
    assert forecasts.forecast_year(sales.limit(0), "b", "2024-01-01").count() == 0


def test_propensity_is_skilful_and_ignores_later_orders(tables):
    rows = forecasts.customer_purchase_propensity(tables.pedido, "2024-10-01").collect()
    known = forecasts.current_orders(tables.pedido).filter("status = 'FINALIZADO' AND data < '2024-10-01'")
    assert len(rows) == known.select(F.count_distinct("cliente_id_hash")).first()[0]
    share = sum(r.comprou for r in rows) / len(rows)
    assert sum((r.prob_compra - r.comprou) ** 2 for r in rows) / len(rows) < 0.75 * share * (1 - share)
    blind = forecasts.customer_purchase_propensity(without_orders_since(tables, "2024-10-01").pedido, "2024-10-01").collect()
    assert {r[0]: r.prob_compra for r in blind} == {r[0]: r.prob_compra for r in rows}
    assert not any(r.comprou for r in blind)


def test_propensity_without_earlier_customers(spark, tables):
    first = tables.pedido.agg(F.min("data")).first()[0]
    got = forecasts.customer_purchase_propensity(tables.pedido.filter(F.col("data") == F.lit(first)), "2021-02-01").collect()
    assert all(0 < r.prob_compra < 1 for r in got)
    assert forecasts.customer_purchase_propensity(tables.pedido.limit(0), "2021-02-01").count() == 0
