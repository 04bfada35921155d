"""Plan shape: marts stay on the JVM, read only what they need, push the
live-line filter into the scan and shuffle the line table once before the
join to orders."""

from __future__ import annotations

import pytest

from quitanda.plans import assortment, loading, marts, refresh
from quitanda.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


MARTS = ["best_sellers_by_state", "brand_performance", "sales_kpis", "cancellation_analysis",
         "category_variation", "regional_analysis", "region_ranking", "top_sellers_by_region"]


@pytest.mark.parametrize("name", MARTS)
def test_marts_have_no_python_udf(spark, small_dir, name):
    plan = _plan(getattr(marts, name)(Tables(spark, small_dir)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_live_filter_and_column_pruning_reach_the_scan(spark, small_dir):
    plan = _plan(marts.sales_kpis(Tables(spark, small_dir)))
    assert "EqualTo(flg_cancelado,N)" in plan
    line_scans = [line for line in plan.splitlines() if "pedido_item.parquet" in line]
    assert line_scans and all("vlr_unitario" not in line for line in line_scans)
    order_scans = [line for line in plan.splitlines() if "pedido.parquet" in line]
    assert order_scans and all("cliente_id_hash" not in line for line in order_scans)


def test_lines_are_shuffled_once_before_deduplication(spark, small_dir):
    plan = _plan(marts.regional_analysis(Tables(spark, small_dir)))
    assert plan.count("REPARTITION_BY_COL") >= 1
    # The de-duplication aggregate sits on the id_pedido partitioning: no
    # shuffle keyed on every line column is added for it.
    import re
    assert not re.search(r"Exchange hashpartitioning\([^)]*(qtd_produto|flg_cancelado)", plan)


def test_prepared_marts_do_not_rescan_the_lines(spark, small_dir):
    prepared = marts.prepare(Tables(spark, small_dir))
    plan = _plan(marts.best_sellers_by_state(prepared))
    assert "pedido_item.parquet" not in plan and "REPARTITION_BY_COL" not in plan


@pytest.mark.parametrize("name", ["sales_kpis", "sales_kpis_as_documented", "regional_analysis"])
def test_lines_are_read_once(spark, small_dir, name):
    plan = _plan(getattr(marts, name)(Tables(spark, small_dir)))
    assert sum("pedido_item.parquet" in line for line in plan.splitlines()) == 1


def test_month_questions_skip_other_months_in_the_scan(spark, small_dir):
    scoped = refresh.tables_of_months(Tables(spark, small_dir), ["2023-11-01"])
    assert "GreaterThanOrEqual(data,2023-11-01)" in _plan(scoped.pedido)


def test_counted_pairs_are_stored_with_their_shares(spark, small_dir):
    plan = _plan(assortment.products_bought_together(Tables(spark, small_dir)))
    assert "Exchange" not in plan and "Join" not in plan


def test_orders_are_collapsed_by_their_version_alone(spark, small_dir):
    plan = _plan(loading.collapse(Tables(spark, small_dir).pedido, "pedido"))
    assert "Window" in plan and "Aggregate" not in plan
