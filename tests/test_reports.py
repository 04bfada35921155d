"""Reports over small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from quitanda import jobs
from quitanda.operators import checks as C
from quitanda.plans import marts, quality, reports
from quitanda.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.fixtures import T0, frame, golden_tables


def test_brand_cancellation_rate(spark):
    jan, mar = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert_same_rows(reports.brand_cancellation_rate(golden_tables(spark)).collect(), [
        (jan, 1, "Alfa", 3, 2, D("310.00"), D("110.00"), D("66.67"), D("35.48")),
        (jan, 2, "Beta", 1, 0, D("50.00"), D("0.00"), D("0.00"), D("0.00")),
        (mar, 1, "Alfa", 2, 0, D("420.00"), D("0.00"), D("0.00"), D("0.00"))])


def _orders(spark, rows):
    return frame(spark, "pedido", [(i, d, "FINALIZADO", "SP", D("1"), c, 1, 1, None, D("0"), D("0"), T0, T0)
                                   for i, (c, d) in enumerate(rows)])


def test_repeat_purchase_counts_the_ninetieth_day_and_the_same_day(spark):
    day = dt.date(2024, 1, 10)
    orders = _orders(spark, [("a", day), ("a", day + dt.timedelta(90)), ("b", day), ("b", day + dt.timedelta(91)),
                             ("c", day), ("c", day), ("d", dt.date(2024, 2, 1))])
    assert_same_rows(reports.repeat_purchase_rate(orders).collect(), [
        (dt.date(2024, 1, 1), 3, 2, D("66.67")), (dt.date(2024, 2, 1), 1, 0, D("0.00"))])


def test_lead_times_skip_deliveries_before_creation(spark):
    t = dt.datetime(2024, 5, 1)
    s = dt.timedelta(seconds=1)
    rows = [(1, 1, "CRIADO", t), (2, 1, "ENTREGUE", t - s), (3, 1, "ENTREGUE", t + 10 * s), (4, 2, "CRIADO", t),
            (5, 2, "ENTREGUE", t + 30 * s), (6, 3, "CRIADO", t)]
    events = frame(spark, "pedido_status_evento", [(*r, r[3], "app") for r in rows])
    got = [(r.id_pedido, r.segundos, r.p50_segundos, r.p90_segundos) for r in reports.status_lead_times(events).collect()]
    assert sorted(got) == [(1, 10, 10, 30), (2, 30, 10, 30)]


def test_change_after_a_flat_history_is_an_anomaly(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(46)]
    lines = frame(spark, "pedido_item", [(i, i, 10, "N", 1, D("50000.00") if i == 45 else D("100.00")) for i in range(46)])
    t = golden_tables(spark).replace(pedido=_orders(spark, [("h", d) for d in days]), pedido_item=lines)
    found = {r.data for r in reports.sales_anomalies(t).where("anomalia").collect()}
    assert found == {days[45]}


def test_marts_are_stored(spark, small_dir):
    df = jobs.best_sellers_by_state(spark, small_dir)
    assert df.inputFiles()
    assert_same_rows(df.collect(), marts.best_sellers_by_state(Tables(spark, small_dir)).collect())


def test_a_broken_table_gives_an_error_row_for_each_of_its_checks(spark):
    t = golden_tables(spark)
    whole = {(r.check, r.target) for r in quality.validate_trusted(spark, t).collect()}
    results = quality.validate_trusted(spark, t.replace(calendario=t.calendario.drop("mes"))).collect()
    assert {(r.check, r.target) for r in results} == whole
    assert ("check_ranges", "calendario.mes") in {(r.check, r.target) for r in results if r.status == C.ERROR}
