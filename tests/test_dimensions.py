"""History and dimension operators against brute force, and the approximate
reports against exact counts."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F
from quitanda.plans import dimensions, governance, reports
from quitanda.sources.tables import Tables
from tests.fixtures import frame

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1)


def test_status_history_brute_force(spark):
    def ts(day):
        return dt.datetime(2024, 1, day)

    # Made-up status events: a repeat, an exact copy, a late event and a NULL status.
    events = [(1, 10, "CRIADO", ts(1)), (2, 10, "CRIADO", ts(2)), (3, 10, "PAGO", ts(3)),
              (3, 10, "PAGO", ts(3)), (5, 10, "ENVIADO", ts(5)), (4, 10, "PAGO", ts(4)),
              (6, 10, None, ts(6)), (7, 11, "CRIADO", ts(1))]
    df = spark.createDataFrame([(i, o, s, t, t, "app") for i, o, s, t in events],
                               "id long, id_pedido long, status string, ts_evento timestamp_ntz, "
                               "recebido_em timestamp_ntz, origem string")
    got = sorted(tuple(r) for r in dimensions.status_history(df).collect())
    assert got == [(1, 10, None, "CRIADO", ts(1)), (3, 10, "CRIADO", "PAGO", ts(3)),
                   (5, 10, "PAGO", "ENVIADO", ts(5)), (7, 11, None, "CRIADO", ts(1))]


def test_price_history_intervals(spark):
    d = dt.date
    caps = [(1, 7, D("10.00"), d(2024, 1, 1), dt.datetime(2024, 1, 1, 1)),
            (2, 7, D("12.00"), d(2024, 1, 1), dt.datetime(2024, 1, 1, 2)),
            (3, 7, D("12.00"), d(2024, 1, 5), dt.datetime(2024, 1, 5, 1)),
            (4, 7, None, d(2024, 1, 7), dt.datetime(2024, 1, 7, 1)),
            (5, 7, D("9.00"), d(2024, 1, 9), dt.datetime(2024, 1, 9, 1))]
    got = sorted((tuple(r) for r in dimensions.price_history(frame(spark, "preco_produto", caps)).collect()),
                 key=lambda r: r[3])
    assert got == [(7, None, D("12.00"), d(2024, 1, 1), d(2024, 1, 9)),
                   (7, D("12.00"), D("9.00"), d(2024, 1, 9), None)]


def test_data_dictionary_withholds_personal_data(spark, small_dir):
    t = Tables(spark, small_dir)
    out = {(r.tabela, r.coluna): r for r in governance.data_dictionary(
        {"cliente_pii": t.cliente_pii, "marca": t.marca}).collect()}
    assert out[("cliente_pii", "cpf")].exemplo is None
    assert out[("cliente_pii", "cliente_id")].exemplo == str(t.cliente_pii.agg(F.min("cliente_id")).first()[0])
    assert out[("marca", "nome")].tipo == "string" and out[("marca", "id")].tipo == "bigint"


def test_approximate_counts_are_within_five_percent(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    approx = reports.approx_distinct_customers_by_month(t)
    from quitanda.operators.versions import current_orders
    exact = (current_orders(t.pedido).filter(F.col("cliente_id_hash").isNotNull())
             .groupBy(F.trunc("data", "month").alias("mes_ano"), "sgl_uf_entrega")
             .agg(F.countDistinct("cliente_id_hash").alias("n")))
    cond = [approx.mes_ano == exact.mes_ano, approx.sgl_uf_entrega.eqNullSafe(exact.sgl_uf_entrega)]
    for r in approx.join(exact, cond).select("clientes_aprox", "n").collect():
        if r.n < 100:
            assert r.clientes_aprox == r.n
        else:
            assert abs(r.clientes_aprox - r.n) <= 0.05 * r.n


def test_quantiles_rank_within_one_percent(spark, small_dir):
    t = Tables(spark, small_dir)
    from quitanda.operators.versions import current_orders
    orders = current_orders(t.pedido).filter(F.col("vlr_total").isNotNull()
                                             & F.col("sgl_uf_entrega").isNotNull())
    values = {}
    for r in orders.select("sgl_uf_entrega", "vlr_total").collect():
        values.setdefault(r.sgl_uf_entrega, []).append(float(r.vlr_total))
    import math
    for r in reports.order_value_quantiles_by_state(t).collect():
        xs = sorted(values[r.sgl_uf_entrega])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks) or \
                (target == 0 and ranks and ranks[0] == 1), (r.sgl_uf_entrega, q, v)


def test_approx_regional_analysis_matches_exact_within_bounds(spark, data_root):
    from quitanda.plans import marts
    t = Tables(spark, f"{data_root}/sf0.01")
    approx = {(r.mes_ano, r.sgl_uf_entrega): r for r in reports.approx_regional_analysis(t).collect()}
    exact = {(r.mes_ano, r.sgl_uf_entrega): r for r in marts.regional_analysis(t).collect()}
    assert approx.keys() == exact.keys()
    for key, e in exact.items():
        a = approx[key]
        assert (a.receita_total, a.qtd_itens) == (e.receita_total, e.qtd_itens)
        for col in ("qtd_pedidos", "qtd_produtos_distintos", "qtd_marcas_distintas"):
            want, got = getattr(e, col), getattr(a, col)
            assert got == want if want < 100 else abs(got - want) <= 0.05 * want, (key, col)
