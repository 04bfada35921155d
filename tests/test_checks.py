"""Each check passes on clean rows and catches its planted fault."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from quitanda.operators import checks as C
from quitanda.plans import marts, quality
from tests.fixtures import T0, frame, golden_tables


def _status(df, target=None):
    if target is not None:
        df = df.filter(F.col("target") == target)
    return [(r.status, r.observed) for r in df.collect()]


def test_row_count_thresholds(spark):
    for n, expected in [(0, "ERROR"), (9, "WARNING"), (10, "SUCCESS")]:
        df = spark.range(n)
        assert _status(C.row_count(df, "c", "t")) == [(expected, D(n))]


def test_orphans_and_nulls(spark):
    t = golden_tables(spark)
    bad_line = frame(spark, "pedido_item", [(99, 999, 10, "N", 1, D("1.00"))])
    bad = t.replace(pedido_item=t.pedido_item.unionByName(bad_line),
                    produto=t.produto.unionByName(
                        frame(spark, "produto", [(12, None, "Cap", None, None, None, T0, T0)])))
    fk = quality.check_foreign_keys(bad)
    assert _status(fk, "pedido_item.id_pedido->pedido.id") == [("ERROR", D(1))]
    assert _status(fk, "produto.id_marca->marca.id") == [("ERROR", D(1))]
    assert _status(quality.check_foreign_keys(t), "produto.id_marca->marca.id") == [("SUCCESS", D(0))]
    assert _status(quality.check_not_null(bad), "produto.id_marca") == [("ERROR", D(1))]


def test_ranges_and_state_pattern(spark):
    t = golden_tables(spark)
    cols = t.pedido.columns
    bad = t.pedido.limit(1).withColumn("vlr_total", F.lit(D("-0.01"))).select(cols)
    for state in ["sp", "S1", "SP\n", None]:
        bad = bad.unionByName(t.pedido.limit(1).withColumn("sgl_uf_entrega", F.lit(state).cast("string"))
                              .select(cols))
    faulty = t.replace(pedido=bad)
    assert _status(quality.check_ranges(faulty), "pedido.vlr_total") == [("ERROR", D(1))]
    assert _status(quality.check_state_pattern(faulty)) == [("ERROR", D(3))]
    assert _status(quality.check_state_pattern(t)) == [("SUCCESS", D(0))]


def test_duplicate_keys_and_calendar(spark):
    t = golden_tables(spark)
    tripled = t.pedido.unionByName(t.pedido.filter("id = 100")).unionByName(t.pedido.filter("id = 100"))
    assert _status(quality.check_unique_keys(t.replace(pedido=tripled)), "pedido.id") == [("ERROR", D(1))]
    wrong_day = frame(spark, "calendario", [(dt.date(2024, 1, 2), 2024, 1, 3, None)])
    assert _status(quality.check_calendar(t.replace(calendario=wrong_day))) == [("ERROR", D(1))]


def test_order_totals_tolerance_and_cap(spark):
    t = golden_tables(spark)

    def off_by(delta):
        total = F.when(F.col("id") == 100, F.col("vlr_total") + F.lit(D(delta)))
        return t.replace(pedido=t.pedido.withColumn("vlr_total", total.otherwise(F.col("vlr_total"))))

    assert _status(quality.check_order_totals(off_by("0.01"))) == [("SUCCESS", D(0))]
    assert _status(quality.check_order_totals(off_by("0.02"))) == [("WARNING", D(1))]
    rows = [(1000 + i, dt.date(2024, 1, 15), "FINALIZADO", "SP", D("5.00"), "h", 1, 1, None,
             D("0"), D("0"), T0, T0) for i in range(12)]
    lines = [(5000 + i, 1000 + i, 10, "N", 1, D("1.00")) for i in range(12)]
    many = t.replace(pedido=frame(spark, "pedido", rows), pedido_item=frame(spark, "pedido_item", lines))
    assert _status(quality.check_order_totals(many)) == [("WARNING", D(10))]
    assert _status(quality.check_order_totals(many, cap=None)) == [("WARNING", D(12))]


def test_refined_checks_catch_faults(spark):
    t = golden_tables(spark)
    m1, m2 = marts.best_sellers_by_state(t), marts.brand_performance(t)
    assert _status(quality.check_rank_start(m1)) == [("SUCCESS", D(0))]
    assert _status(quality.check_rank_start(m1.filter("posicao > 1"))) == [("ERROR", D(1))]
    raised = m2.withColumn("perc_atingimento_meta", F.col("perc_atingimento_meta") + F.lit(D("0.02")))
    assert _status(quality.check_attainment(raised)) == [("ERROR", D(1))]
    assert _status(quality.check_attainment(m2)) == [("SUCCESS", D(0))]
    negative = m2.withColumn("vlr_meta", F.when(F.col("id") == 2, F.lit(D("-1"))).otherwise(F.col("vlr_meta")))
    assert _status(quality.check_non_negative(negative)) == [("ERROR", D(1))]
    late = m1.withColumn("mes_ano", F.lit(dt.date(2030, 1, 1)))
    assert _status(quality.check_date_range(late))[0][0] == "WARNING"
    assert _status(quality.check_date_range(m1))[0][0] == "SUCCESS"
    empty = m1.limit(0)
    assert _status(quality.check_completeness(empty)) == [("WARNING", D(0)), ("WARNING", D(0))]


def test_isolated_runner_turns_failures_into_errors(spark):
    def broken():
        raise ValueError("no such table")
    results = C.run_isolated(spark, [("c1", "t1", broken),
                                     ("c2", "t2", lambda: C.row_count(spark.range(20), "c2", "t2"))])
    report = C.quality_report(results, "layer").collect()
    assert [(r.check, r.status) for r in report] == [("c1", "ERROR"), ("c2", "SUCCESS"),
                                                     ("quality_report", "ERROR")]
    assert report[-1].observed == D(1)


def test_documented_check_modes(spark):
    t = golden_tables(spark)
    m1 = marts.best_sellers_by_state(t)
    assert _status(quality.check_rank_gaps(m1, "as_documented")) == [("SUCCESS", D(0))]
    broken = m1.withColumn("posicao", F.when(F.col("nome_produto") == "Sock", 4)
                           .otherwise(F.col("posicao")))
    assert _status(quality.check_rank_gaps(broken, "as_documented")) == [("WARNING", D(1))]
    empty = m1.limit(0)
    assert quality.reconcile_quantity(empty, t).count() == 0
    assert [r.status for r in quality.reconcile_quantity(empty, t, mode="as_documented").collect()] == ["WARNING"]
