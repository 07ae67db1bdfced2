"""Spark queries against independent DuckDB SQL over the same raw tables."""

import pytest

from compare import compare, duck
from shoplens.plans import analysis, coverage, customers, dashboard, features, marketplace, order_watch, recommendations
from shoplens.sources import etl

CASES = {
    "load_orders": (etl.load_orders, etl.LOAD_ORDERS_SQL),
    "load_order_items": (etl.load_order_items, etl.LOAD_ORDER_ITEMS_SQL),
    "load_order_payments": (etl.load_order_payments, etl.LOAD_ORDER_PAYMENTS_SQL),
    "load_customers": (etl.load_customers, etl.LOAD_CUSTOMERS_SQL),
    "load_order_reviews": (etl.load_order_reviews, etl.LOAD_ORDER_REVIEWS_SQL),
    "load_products": (etl.load_products, etl.LOAD_PRODUCTS_SQL),
    "load_sellers": (etl.load_sellers, etl.LOAD_SELLERS_SQL),
    "load_geolocation": (etl.load_geolocation, etl.LOAD_GEOLOCATION_SQL),
    "orphan_order_lines": (etl.orphan_order_lines, etl.ORPHAN_ORDER_LINES_SQL),
    "bad_timestamp_quarantine": (etl.bad_timestamp_quarantine, etl.BAD_TIMESTAMP_QUARANTINE_SQL),
    "order_funnel": (dashboard.order_funnel, dashboard.ORDER_FUNNEL_SQL),
    "step_funnel": (dashboard.step_funnel, dashboard.STEP_FUNNEL_SQL),
    "cohort_retention": (dashboard.cohort_retention, dashboard.COHORT_RETENTION_SQL),
    "payment_by_state": (dashboard.payment_by_state, dashboard.PAYMENT_BY_STATE_SQL),
    "orders_by_month": (dashboard.orders_by_month, dashboard.ORDERS_BY_MONTH_SQL),
    "seller_concentration": (dashboard.seller_concentration, dashboard.SELLER_CONCENTRATION_SQL),
    "late_delivery_by_state": (dashboard.late_delivery_by_state, dashboard.LATE_DELIVERY_BY_STATE_SQL),
    "review_score_by_lateness": (dashboard.review_score_by_lateness,
                                 dashboard.REVIEW_SCORE_BY_LATENESS_SQL),
    "calendar_dimension": (dashboard.calendar_dimension, dashboard.CALENDAR_DIMENSION_SQL),
    "first_order_per_person": (features.first_order_per_person, features.FIRST_ORDER_PER_PERSON_SQL),
    "order_item_summary": (features.order_item_summary, features.ORDER_ITEM_SUMMARY_SQL),
    "order_payment_summary": (features.order_payment_summary, features.ORDER_PAYMENT_SUMMARY_SQL),
    "sellers_per_state": (features.sellers_per_state, features.SELLERS_PER_STATE_SQL),
    "repeat_purchase_features": (features.repeat_purchase_features, features.REPEAT_PURCHASE_FEATURES_SQL),
    "scoring_candidates": (features.scoring_candidates, features.SCORING_CANDIDATES_SQL),
    "model_features_geo": (features.model_features_geo, features.MODEL_FEATURES_GEO_SQL),
    "segmentation_order_features": (features.segmentation_order_features,
                                    features.SEGMENTATION_ORDER_FEATURES_SQL),
    "customer_rfm": (features.customer_rfm, features.CUSTOMER_RFM_SQL),
    "delivery_days_by_distance_band": (analysis.delivery_days_by_distance_band,
                                       analysis.DELIVERY_DAYS_BY_DISTANCE_BAND_SQL),
    "order_status_history": (customers.order_status_history, customers.ORDER_STATUS_HISTORY_SQL),
    "time_to_second_order": (customers.time_to_second_order, customers.TIME_TO_SECOND_ORDER_SQL),
    "category_cross_sell": (customers.category_cross_sell, customers.CATEGORY_CROSS_SELL_SQL),
    "cohort_customer_value": (customers.cohort_customer_value, customers.COHORT_CUSTOMER_VALUE_SQL),
    "seller_scorecard": (marketplace.seller_scorecard, marketplace.SELLER_SCORECARD_SQL),
    "region_value_drivers": (marketplace.region_value_drivers, marketplace.REGION_VALUE_DRIVERS_SQL),
    "payment_reconciliation": (order_watch.payment_reconciliation, order_watch.PAYMENT_RECONCILIATION_SQL),
    "late_order_watch": (order_watch.late_order_watch, order_watch.LATE_ORDER_WATCH_SQL),
    "product_recommendations": (recommendations.product_recommendations, recommendations.PRODUCT_RECOMMENDATIONS_SQL),
    "seller_coverage_map": (coverage.seller_coverage_map, coverage.SELLER_COVERAGE_MAP_SQL),
    "review_terms_by_score": (analysis.review_terms_by_score, analysis.REVIEW_TERMS_BY_SCORE_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, odd, dataset, name):
    base = sf001 if dataset == "sf0.01" else odd
    query, sql = CASES[name]
    ok, msg = compare(query(spark, base), duck(base), sql)
    assert ok, msg
