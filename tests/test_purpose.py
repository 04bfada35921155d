"""Queries without a fixed output, tested by their purpose: anomaly flags
catch a planted spike, and the daily run retries a failing stage once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from quitanda.plans import refresh, reports
from quitanda.sources.tables import Tables
from tests.fixtures import T0, frame


def test_planted_sales_spike_is_flagged(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    orders, lines = [], []
    for i, d in enumerate(days):
        # Made-up steady daily sales with one spike on day 45.
        value = D("1000.00") if i == 45 else D(str(100 + (i % 5)))
        orders.append((i, d, "FINALIZADO", "SP", value, "h", None, 1, None, D("0"), D("0"), T0, T0))
        lines.append((i, i, 1, "N", 1, value))
    t = Tables(spark, None,
               pedido=frame(spark, "pedido", orders), pedido_item=frame(spark, "pedido_item", lines),
               produto=frame(spark, "produto", [(1, 1, "Item", None, None, None, T0, T0)]))
    flags = reports.sales_anomalies(t).filter(F.col("anomalia"))
    flagged = {(r.dimensao, r.chave, r.data) for r in flags.collect()}
    assert flagged == {("uf", "SP", days[45]), ("marca", "1", days[45])}


def test_stage_is_retried_once():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("transient failure")
        return "done"

    row, value = refresh._stage("flaky", flaky)
    assert (row[0], row[1], row[2], value) == ("flaky", 2, "OK", "done")

    def broken():
        raise RuntimeError("always fails")

    row, value = refresh._stage("broken", broken)
    assert (row[1], row[2], value) == (2, "ERRO", None)
