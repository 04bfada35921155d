"""Stored tables: partial refreshes equal full ones, emptied months are
cleared, the order merge is idempotent, and one failing mart does not stop
the others."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from quitanda.plans import marts, refresh
from quitanda.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.fixtures import T0, frame


def test_partial_ranking_refresh_equals_full(spark, small_dir):
    t = Tables(spark, small_dir)
    path = tempfile.mkdtemp(prefix="ranking-") + "/r"
    full = refresh.refresh_region_ranking(spark, t, path).collect()
    months = [r[0] for r in spark.read.parquet(path).select("mes_referencia").distinct().limit(3).collect()]
    partial = refresh.refresh_region_ranking(spark, t, path, months).collect()
    assert_same_rows(partial, full, "partial after full")


def test_month_that_lost_its_sales_is_cleared(spark, small_dir):
    t = Tables(spark, small_dir)
    path = tempfile.mkdtemp(prefix="ranking-") + "/r"
    refresh.refresh_region_ranking(spark, t, path)
    month = spark.read.parquet(path).agg(F.max("mes_referencia")).first()[0]
    gone = t.replace(pedido=t.pedido.filter(F.trunc("data", "month") != F.lit(month)))
    stored = refresh.refresh_region_ranking(spark, gone, path, [month])
    assert stored.filter(F.col("mes_referencia") == month).count() == 0
    assert stored.count() > 0


def test_kpi_month_refresh_matches_full_rebuild(spark, small_dir):
    t = Tables(spark, small_dir)
    path = tempfile.mkdtemp(prefix="kpis-") + "/k"
    refresh.store_kpis(t, path)
    touched = refresh.refresh_kpi_months(spark, t, path, "2024-12-01T00:00:00")
    months = [r[0] for r in touched.select("mes_ano").collect()]
    assert months
    full = marts.sales_kpis(t).filter(F.col("mes_ano").isin(*months))
    assert_same_rows(touched.collect(), full.collect(), "touched months")


def test_order_merge_is_idempotent_and_order_free(spark, small_dir):
    pedido = Tables(spark, small_dir).pedido
    once = refresh.merge_order_versions(None, pedido)
    twice = refresh.merge_order_versions(once, pedido)
    assert_same_rows(twice.collect(), once.collect(), "reapplied")
    shuffled = refresh.merge_order_versions(None, pedido.orderBy(F.rand(3)).repartition(5))
    assert_same_rows(shuffled.collect(), once.collect(), "reordered")
    assert once.select("id").distinct().count() == once.count()
    later = pedido.limit(1).withColumn("atualizado_em", F.lit(dt.datetime(2030, 1, 1)))
    moved = refresh.merge_order_versions(once, later).filter(F.col("atualizado_em") == dt.datetime(2030, 1, 1))
    assert moved.count() == 1


def test_rebuild_continues_after_a_failing_mart(spark, small_dir):
    def broken(t):
        return t.pedido.select(F.col("no_such_column"))
    builders = {"broken": broken, "sales_kpis": marts.sales_kpis}
    out = refresh.rebuild_refined_marts(spark, Tables(spark, small_dir),
                                        tempfile.mkdtemp(prefix="refined-"), builders)
    status = {r.mart: r.status for r in out.collect()}
    assert status == {"broken": "ERRO", "sales_kpis": "OK"}


def test_month_filter_prunes_stored_partitions(spark, small_dir):
    path = tempfile.mkdtemp(prefix="ranking-") + "/r"
    refresh.refresh_region_ranking(spark, Tables(spark, small_dir), path)
    plan = refresh.read_ranking(spark, path).filter(
        F.col("mes_referencia") == dt.date(2023, 11, 1))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(mes_referencia" in plan


def test_prepared_inputs_give_the_same_marts(spark, odd_dir):
    t = Tables(spark, odd_dir)
    prepared = marts.prepare(t)
    builders = dict(marts.REFINED_MARTS)
    builders["region_ranking"] = marts.region_ranking
    builders["top_sellers_by_region"] = marts.top_sellers_by_region
    for name, build in builders.items():
        assert_same_rows(build(prepared).collect(), build(t).collect(), name)
    for name in ("brand_performance", "cancellation_analysis", "regional_analysis"):
        build = builders[name]
        assert_same_rows(build(prepared, "as_documented").collect(),
                         build(t, "as_documented").collect(), f"{name} documented")
    replaced = prepared.replace(pedido=t.pedido.limit(0))
    assert not replaced.has(marts.PREPARED_LINES) and not replaced.has(marts.PREPARED_ORDERS)


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    t = Tables(spark, odd_dir)
    builders = [marts.best_sellers_by_state, marts.sales_kpis, marts.top_sellers_by_region,
                marts.cancellation_analysis]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [b(t).collect() for b in builders]
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        many = [b(t).collect() for b in builders]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for build, a, b in zip(builders, few, many):
        assert_same_rows(a, b, build.__name__)


def test_merged_rows_keep_creation_and_renew_update_times(spark):
    at = dt.datetime(2025, 1, 1)
    t1 = dt.datetime(2024, 5, 1)
    current = frame(spark, "marca", [(1, "Alfa", T0, T0), (2, "Beta", T0, T0)])
    changes = frame(spark, "marca", [(2, "Beta", t1, t1), (3, "Gama ", t1, t1)])
    merged = {tuple(r) for r in refresh.merge_rows(current, changes, ["id"], at).collect()}
    assert merged == {(1, "Alfa", T0, T0), (2, "Beta", T0, at), (3, "Gama ", t1, t1)}


def test_month_has_one_file_however_many_tasks_made_its_rows(spark):
    month = F.expr("add_months(DATE '2024-01-01', CAST(id % 3 AS INT))").alias("mes_ano")
    path = tempfile.mkdtemp(prefix="months-") + "/m"
    refresh._write_months(spark.range(600).repartition(6).select("id", month), path, "mes_ano", None)
    stored = spark.read.parquet(path)
    assert stored.count() == 600
    assert stored.select("mes_ano", F.input_file_name()).distinct().count() == 3
