"""Runnable jobs: one function per query, taking (spark, source_dir).

``source_dir`` is a folder of raw tables, one ``<name>.parquet`` each. Every
job reads the tables it needs with their declared schemas and returns the
query's result as a lazy DataFrame; jobs that maintain stored tables write
them under the session's shared folder (``spark.checkpoint.dir``) and
return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quitanda.operators.materialize import intermediate_folder, removes_intermediate_tables
from quitanda.plans import (analyses, assortment, backlog, dimensions, forecasts, governance, identities, loading, marts,
                            privacy, quality, reach, refresh, reports, revisions, star)
from quitanda.session import new_run_folder, shared_folder
from quitanda.sources.tables import SCHEMAS, Tables


def _tables(spark: SparkSession, source_dir: str) -> Tables:
    return Tables(spark, source_dir)


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a result as a new table and return the stored rows."""
    dst = new_run_folder(spark, name)
    df.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


# Marts -------------------------------------------------------------------

def best_sellers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "best_sellers_by_state", marts.best_sellers_by_state(_tables(spark, source_dir)))


def brand_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "brand_performance", marts.brand_performance(_tables(spark, source_dir)))


def sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "sales_kpis", marts.sales_kpis(_tables(spark, source_dir)))


def sales_kpis_as_documented(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.sales_kpis_as_documented(_tables(spark, source_dir))


def cancellation_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "cancellation_analysis", marts.cancellation_analysis(_tables(spark, source_dir)))


def category_variation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "category_variation", marts.category_variation(_tables(spark, source_dir)))


def regional_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored(spark, "regional_analysis", marts.regional_analysis(_tables(spark, source_dir)))


def top_sellers_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.top_sellers_by_region(_tables(spark, source_dir))


def top_sellers_by_region_as_documented(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.top_sellers_by_region_as_documented(_tables(spark, source_dir))


def region_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.region_ranking(_tables(spark, source_dir))


# Analyses over the marts -------------------------------------------------

def top_sellers_with_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.top_sellers_with_state(region_ranking(spark, source_dir))


def region_top(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.region_top(region_ranking(spark, source_dir), region="Sudeste")


def compare_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.compare_regions(
        marts.region_ranking(refresh.tables_of_months(_tables(spark, source_dir), ["2023-11-01"])), month="2023-11-01")


def regional_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.regional_share(region_ranking(spark, source_dir))


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.product_history(region_ranking(spark, source_dir), pattern="%Flux%")


def national_best_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.national_best_sellers(region_ranking(spark, source_dir))


def ranking_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.ranking_profile(region_ranking(spark, source_dir))


def ranking_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.ranking_depth(region_ranking(spark, source_dir))


def state_top(spark: SparkSession, source_dir: str) -> DataFrame:
    t = refresh.tables_of_months(_tables(spark, source_dir), ["2023-11-01"])
    return analyses.state_top(marts.best_sellers_by_state(t), "SP", "2023-11-01", 5)


def brands_on_target(spark: SparkSession, source_dir: str) -> DataFrame:
    t = refresh.tables_of_target_month(_tables(spark, source_dir), 2023, 11)
    return analyses.brands_on_target(marts.brand_performance(t), 2023, 11)


def brands_below_target(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.brands_below_target(marts.brand_performance(_tables(spark, source_dir)))


def kpi_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.kpi_trend(sales_kpis(spark, source_dir))


def yearly_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    t = refresh.tables_of_months(_tables(spark, source_dir), [dt.date(2023, m, 1) for m in range(1, 13)])
    return analyses.yearly_top_products(marts.best_sellers_by_state(t), 2023, 10)


# Quality checks ----------------------------------------------------------

def post_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.post_load_counts(_tables(spark, source_dir))


def check_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_row_counts(_tables(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_tables(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null(_tables(spark, source_dir))


def check_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_ranges(_tables(spark, source_dir))


def check_state_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_state_pattern(_tables(spark, source_dir))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique_keys(_tables(spark, source_dir))


def check_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_order_totals(_tables(spark, source_dir))


def check_orders_have_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_orders_have_items(_tables(spark, source_dir))


def check_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_calendar(_tables(spark, source_dir))


def check_rank_start(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_rank_start(marts.best_sellers_by_state(_tables(spark, source_dir)))


def check_rank_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_rank_gaps(marts.best_sellers_by_state(_tables(spark, source_dir)))


def check_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_attainment(marts.brand_performance(_tables(spark, source_dir)))


def check_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_non_negative(marts.brand_performance(_tables(spark, source_dir)))


def reconcile_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.reconcile_quantity(marts.best_sellers_by_state(t), t)


def reconcile_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.reconcile_revenue(marts.brand_performance(t), t)


def check_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_date_range(marts.best_sellers_by_state(_tables(spark, source_dir)), "2025-01-10")


def check_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_completeness(marts.best_sellers_by_state(_tables(spark, source_dir)))


def check_brand_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.check_brand_coverage(t.marca, marts.brand_performance(t))


def check_marts_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    built = {"best_sellers_by_state": lambda: marts.best_sellers_by_state(t),
             "brand_performance": lambda: marts.brand_performance(t)}
    return quality.marts_not_empty_report(spark, built)


def validate_trusted_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the trusted preset and store its results with their run time."""
    results = quality.validate_trusted(spark, _tables(spark, source_dir))
    return refresh.store_results(results, new_run_folder(spark, "quality"), dt.datetime.now())


# Trusted load ------------------------------------------------------------

def load_trusted_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every raw table into a new trusted layer; per-table counts."""
    dst = new_run_folder(spark, "trusted")
    return loading.load_trusted(spark, _tables(spark, source_dir), dst)


def load_csv_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a folder of CSV extracts into a new trusted layer; one row per expected file."""
    return loading.load_extracts(spark, _tables(spark, source_dir), new_run_folder(spark, "trusted"))


def quarantine_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row the load rejects, with the rules it breaks."""
    dst = new_run_folder(spark, "trusted")
    loading.load_trusted(spark, _tables(spark, source_dir), dst)
    return loading.read_quarantine(spark, dst)


def load_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume and rejection rate per table of a load."""
    dst = new_run_folder(spark, "trusted")
    return loading.load_metrics(loading.load_trusted(spark, _tables(spark, source_dir), dst))


def label_calendar_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill missing Portuguese day labels and store the labelled calendar."""
    dst = new_run_folder(spark, "calendario")
    labelled = loading.fill_calendar_labels(_tables(spark, source_dir).calendario, overwrite=False)
    labelled.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst).select("data", "descricao")


# Dimensions, facts and histories -----------------------------------------

def category_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.category_paths(_tables(spark, source_dir).categoria)


def category_rollup_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    shared_folder(spark)
    return dimensions.category_rollup_sales(_tables(spark, source_dir))


def build_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the 2021-2024 day calendar and store it."""
    dst = new_run_folder(spark, "calendario")
    cal = dimensions.build_calendar(spark, _tables(spark, source_dir).feriado,
                                    "2021-01-01", "2024-12-31")
    cal.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.customer_rfm(_tables(spark, source_dir).pedido, "2025-01-01")


def customer_segment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.customer_segment_history(spark, _tables(spark, source_dir).pedido,
                                               "2024-02-01", "2025-01-01")


def sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales fact and store it."""
    dst = new_run_folder(spark, "fato_vendas")
    dimensions.sales_fact(_tables(spark, source_dir)).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def status_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return backlog.status_backlog(_tables(spark, source_dir).pedido_status_evento)


def status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.status_history(_tables(spark, source_dir).pedido_status_evento)


def price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.price_history(_tables(spark, source_dir).preco_produto)


def target_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return dimensions.target_attainment(dimensions.monthly_brand_targets(t.meta), t)


# Governance --------------------------------------------------------------

def pseudonymize_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the pseudonym table apart from the personal data."""
    dst = new_run_folder(spark, "cliente_pseudo")
    governance.pseudonymize(_tables(spark, source_dir).cliente_pii, salt="") \
        .write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def purge_inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a new version of the customer table without the personal data of those inactive since 2023."""
    t = _tables(spark, source_dir)
    return _stored(spark, "cliente_pii", privacy.purge_inactive_customers(t.cliente_pii, t.pedido, "2023-01-01"))


@removes_intermediate_tables
def erase_customers(spark: SparkSession, source_dir: str, requests: DataFrame) -> DataFrame:
    """Load customers and orders, erase the people in ``requests`` (cliente_id) and list what is stored then.

    The layer from before the erasure is removed at the end.
    """
    t = _tables(spark, source_dir)
    layer, erased = intermediate_folder(spark, "trusted"), new_run_folder(spark, "trusted")
    loading.load_trusted(spark, t, layer, tables=["cliente_pii", "calendario", "pedido"])
    governance.pseudonymize(t.cliente_pii).write.parquet(f"{layer}/{privacy.PSEUDONYMS}")
    privacy.erase_customers(spark, layer, requests, erased)
    return privacy.customers_and_orders_held(spark, erased)


def data_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    described = {name: loading.received_table(spark, t, name).schema for name in SCHEMAS}
    return governance.data_dictionary({name: t.get(name) for name in SCHEMAS}, described=described)


def change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return governance.change_audit(_tables(spark, source_dir).pedido)


# Reports -----------------------------------------------------------------

def brand_cancellation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.brand_cancellation_rate(_tables(spark, source_dir))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeat_purchase_rate(_tables(spark, source_dir).pedido)


def status_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.status_lead_times(_tables(spark, source_dir).pedido_status_evento)


def holiday_sales_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.holiday_sales_comparison(spark, _tables(spark, source_dir),
                                            "2021-01-01", "2024-12-31")


def order_total_discrepancies(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_total_discrepancies(_tables(spark, source_dir))


def channel_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.channel_monthly_sales(_tables(spark, source_dir))


def campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finalised orders, revenue, discount, ticket and order share per month and campaign."""
    return reports.campaign_performance(_tables(spark, source_dir))


def state_share_of_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's share of the month's finalised orders and revenue."""
    return reports.state_share_of_month(_tables(spark, source_dir))


def monthly_revenue_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return revisions.monthly_revenue_revisions(_tables(spark, source_dir).pedido)


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_customers_by_month(_tables(spark, source_dir))


def order_value_quantiles_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_value_quantiles_by_state(_tables(spark, source_dir))


def approx_regional_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_regional_analysis(_tables(spark, source_dir))


def sales_anomaly_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_anomalies(_tables(spark, source_dir))


# Assortment and customers ------------------------------------------------

def list_price_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    return assortment.list_price_deviation(_tables(spark, source_dir))


def product_abc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return assortment.product_abc_curve(_tables(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return assortment.products_bought_together(_tables(spark, source_dir))


def resolve_customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    return identities.resolve_customer_identities(_tables(spark, source_dir).cliente_pii)


def customer_purchase_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecasts.customer_purchase_propensity(_tables(spark, source_dir).pedido, "2024-10-01")


def brand_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecasts.brand_sales_forecast(_tables(spark, source_dir), "2024-01-01")


def customers_trailing_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the monthly customer summaries, then count each twelve months from them."""
    path = f"{new_run_folder(spark, 'customer-summaries')}/table"
    reach.store_customer_summaries(_tables(spark, source_dir).pedido, path)
    return reach.customers_trailing_year(spark, path)


def sales_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the sales star schema and read each fact back through its keys."""
    return star.sales_star_schema(spark, _tables(spark, source_dir), f"{new_run_folder(spark, 'star')}/tables")


# Stored tables and pipelines ---------------------------------------------

def rebuild_refined_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the six marts into a new refined layer; one row per mart."""
    return refresh.rebuild_refined_marts(spark, _tables(spark, source_dir),
                                         new_run_folder(spark, "refined"))


def check_marts_exist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the marts, then confirm the two core mart tables are stored."""
    refined = new_run_folder(spark, "refined")
    refresh.rebuild_refined_marts(spark, _tables(spark, source_dir), refined)
    return refresh.check_marts_exist(spark, refined)


def validate_refined_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the marts and run the refined quality preset; results are
    stored with their run time."""
    run = new_run_folder(spark, "quality")
    results = refresh.validate_refined(spark, _tables(spark, source_dir), f"{run}/refined")
    return refresh.store_results(results, f"{run}/results", _now())


def refresh_region_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the regional ranking partitioned by month (all months)."""
    return refresh.refresh_region_ranking(spark, _tables(spark, source_dir),
                                          new_run_folder(spark, "region_ranking"))


def late_arrival_month_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the KPI mart, then recompute only the months touched by orders
    that arrived or changed since 2024-12-01."""
    t = _tables(spark, source_dir)
    path = new_run_folder(spark, "sales_kpis")
    refresh.store_kpis(t, path)
    return refresh.refresh_kpi_months(spark, t, path, "2024-12-01T00:00:00")


def upsert_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every received order version into a new version of the order table."""
    dst = new_run_folder(spark, "pedido")
    refresh.merge_order_versions(None, _tables(spark, source_dir).pedido) \
        .write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def daily_sales_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load, rebuild, refresh and validate, each stage retried once."""
    return refresh.daily_sales_run(spark, source_dir, new_run_folder(spark, "daily"), _now())


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)
