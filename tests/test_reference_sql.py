"""Every query with reference SQL returns exactly what the SQL returns,
on the small tables and on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from quitanda import jobs
from quitanda.plans import (analyses, assortment, backlog, dimensions, governance, identities, loading, marts, privacy,
                            quality, refresh, reports, revisions)
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = {
    "best_sellers_by_state": marts.BEST_SELLERS_BY_STATE_SQL,
    "brand_cancellation_rate": reports.BRAND_CANCELLATION_RATE_SQL,
    "repeat_purchase_rate": reports.REPEAT_PURCHASE_RATE_SQL,
    "status_lead_times": reports.STATUS_LEAD_TIMES_SQL,
    "brand_performance": marts.BRAND_PERFORMANCE_SQL,
    "sales_kpis": marts.SALES_KPIS_SQL,
    "sales_kpis_as_documented": marts.SALES_KPIS_AS_DOCUMENTED_SQL,
    "cancellation_analysis": marts.CANCELLATION_ANALYSIS_SQL,
    "category_variation": marts.CATEGORY_VARIATION_SQL,
    "regional_analysis": marts.REGIONAL_ANALYSIS_SQL,
    "region_ranking": marts.REGION_RANKING_SQL,
    "top_sellers_by_region": marts.TOP_SELLERS_BY_REGION_SQL,
    "top_sellers_by_region_as_documented": marts.TOP_SELLERS_BY_REGION_AS_DOCUMENTED_SQL,
    "top_sellers_with_state": analyses.TOP_SELLERS_WITH_STATE_SQL,
    "region_top": analyses.REGION_TOP_SQL,
    "compare_regions": analyses.COMPARE_REGIONS_SQL,
    "regional_share": analyses.REGIONAL_SHARE_SQL,
    "product_history": analyses.PRODUCT_HISTORY_SQL,
    "national_best_sellers": analyses.NATIONAL_BEST_SELLERS_SQL,
    "ranking_profile": analyses.RANKING_PROFILE_SQL,
    "ranking_depth": analyses.RANKING_DEPTH_SQL,
    "state_top": analyses.STATE_TOP_SQL,
    "brands_on_target": analyses.BRANDS_ON_TARGET_SQL,
    "brands_below_target": analyses.BRANDS_BELOW_TARGET_SQL,
    "kpi_trend": analyses.KPI_TREND_SQL,
    "yearly_top_products": analyses.YEARLY_TOP_PRODUCTS_SQL,
    "post_load_counts": quality.POST_LOAD_COUNTS_SQL,
    "check_row_counts": quality.CHECK_ROW_COUNTS_SQL,
    "check_foreign_keys": quality.CHECK_FOREIGN_KEYS_SQL,
    "check_not_null": quality.CHECK_NOT_NULL_SQL,
    "check_ranges": quality.CHECK_RANGES_SQL,
    "check_state_pattern": quality.CHECK_STATE_PATTERN_SQL,
    "check_unique_keys": quality.CHECK_UNIQUE_KEYS_SQL,
    "check_order_totals": quality.CHECK_ORDER_TOTALS_SQL,
    "check_orders_have_items": quality.CHECK_ORDERS_HAVE_ITEMS_SQL,
    "check_calendar": quality.CHECK_CALENDAR_SQL,
    "check_rank_start": quality.CHECK_RANK_START_SQL,
    "check_rank_gaps": quality.CHECK_RANK_GAPS_SQL,
    "check_attainment": quality.CHECK_ATTAINMENT_SQL,
    "check_non_negative": quality.CHECK_NON_NEGATIVE_SQL,
    "check_brand_coverage": quality.CHECK_BRAND_COVERAGE_SQL,
    "check_date_range": quality.CHECK_DATE_RANGE_SQL,
    "check_completeness": quality.CHECK_COMPLETENESS_SQL,
    "reconcile_quantity": quality.RECONCILE_QUANTITY_SQL,
    "reconcile_revenue": quality.RECONCILE_REVENUE_SQL,
    "check_marts_not_empty": quality.CHECK_MARTS_NOT_EMPTY_SQL,
    "validate_trusted_layer": quality.VALIDATE_TRUSTED_LAYER_SQL,
    "validate_refined_layer": refresh.VALIDATE_REFINED_LAYER_SQL,
    "check_marts_exist": refresh.CHECK_MARTS_EXIST_SQL,
    "rebuild_refined_marts": refresh.REBUILD_REFINED_MARTS_SQL,
    "refresh_region_ranking": refresh.REFRESH_REGION_RANKING_SQL,
    "late_arrival_month_refresh": refresh.LATE_ARRIVAL_MONTH_REFRESH_SQL,
    "upsert_orders": refresh.UPSERT_ORDERS_SQL,
    "label_calendar_days": loading.LABEL_CALENDAR_DAYS_SQL,
    "load_trusted_layer": loading.LOAD_TRUSTED_LAYER_SQL,
    "load_metrics": loading.LOAD_METRICS_SQL,
    "quarantine_invalid_rows": loading.QUARANTINE_INVALID_ROWS_SQL,
    "category_paths": dimensions.CATEGORY_PATHS_SQL,
    "category_rollup_sales": dimensions.CATEGORY_ROLLUP_SALES_SQL,
    "build_calendar": dimensions.BUILD_CALENDAR_SQL,
    "customer_rfm": dimensions.CUSTOMER_RFM_SQL,
    "customer_segment_history": dimensions.CUSTOMER_SEGMENT_HISTORY_SQL,
    "sales_fact": dimensions.SALES_FACT_SQL,
    "status_history": dimensions.STATUS_HISTORY_SQL,
    "price_history": dimensions.PRICE_HISTORY_SQL,
    "target_attainment": dimensions.TARGET_ATTAINMENT_SQL,
    "pseudonymize_customers": governance.PSEUDONYMIZE_CUSTOMERS_SQL,
    "change_audit": governance.CHANGE_AUDIT_SQL,
    "data_dictionary": governance.DATA_DICTIONARY_SQL,
    "holiday_sales_comparison": reports.HOLIDAY_SALES_COMPARISON_SQL,
    "order_total_discrepancies": reports.ORDER_TOTAL_DISCREPANCIES_SQL,
    "channel_monthly_sales": reports.CHANNEL_MONTHLY_SALES_SQL,
    "campaign_performance": reports.CAMPAIGN_PERFORMANCE_SQL,
    "state_share_of_month": reports.STATE_SHARE_OF_MONTH_SQL,
    "status_backlog": backlog.STATUS_BACKLOG_SQL,
    "list_price_deviation": assortment.LIST_PRICE_DEVIATION_SQL,
    "product_abc_curve": assortment.PRODUCT_ABC_CURVE_SQL,
    "products_bought_together": assortment.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "purge_inactive_customers": privacy.PURGE_INACTIVE_CUSTOMERS_SQL,
    "monthly_revenue_revisions": revisions.MONTHLY_REVENUE_REVISIONS_SQL,
    "resolve_customer_identities": identities.RESOLVE_CUSTOMER_IDENTITIES_SQL,
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    con = duck(folder)
    expected = con.execute(CASES[name]).fetchall()
    columns = [d[0] for d in con.description]
    assert df.columns == columns
    assert_same_rows(df.collect(), expected, name)
