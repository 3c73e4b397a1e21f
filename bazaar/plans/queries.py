"""Each analysis bound to a table location: ``name(spark, location) -> DataFrame``.

These are the entry points a job or notebook calls with the folder holding the marketplace
tables; each loads only the tables its analysis reads and applies default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import (
    abc,
    accounts,
    categories,
    cities,
    delivery,
    nearest,
    outliers,
    past_reviews,
    quality,
    sellers,
    settlement,
    snapshots,
    survival,
)
from bazaar.sources import load_dataset


def top_categories_by_revenue(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return categories.top_categories_by_revenue(t.items, t.products, t.categories)


def top_categories_by_orders(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return categories.top_categories_by_orders(t.items, t.products, t.categories)


def most_reviewed_products(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return categories.most_reviewed_products(t.items, t.reviews, t.products, t.categories)


def top_sellers(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return sellers.top_sellers(t.sellers, t.items, t.reviews)


def seller_state_breakdown(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return sellers.seller_state_breakdown(t.sellers, t.items)


def poorly_rated_sellers(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return sellers.poorly_rated_sellers(t.sellers, t.items, t.reviews)


def upsert_order_snapshots(spark: SparkSession, location: str) -> DataFrame:
    return snapshots.current_orders(load_dataset(spark, location).orders)


def referential_integrity_report(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return quality.referential_integrity_report(
        t.orders, t.items, t.payments, t.reviews, t.customers, t.sellers, t.products, t.categories
    )


def review_score_by_delivery_delay(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return delivery.review_score_by_delivery_delay(t.orders, t.reviews)


def delivery_time_by_customer_state(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return delivery.delivery_time_by_customer_state(t.orders, t.customers)


def late_delivery_rate_by_seller(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return delivery.late_delivery_rate_by_seller(t.orders, t.items)


def delivery_stage_durations(spark: SparkSession, location: str) -> DataFrame:
    return delivery.delivery_stage_durations(load_dataset(spark, location).orders)


def order_status_by_month(spark: SparkSession, location: str) -> DataFrame:
    return delivery.order_status_by_month(load_dataset(spark, location).orders)


def purchase_weekday_hour_heatmap(spark: SparkSession, location: str) -> DataFrame:
    return delivery.purchase_weekday_hour_heatmap(load_dataset(spark, location).orders)


def monthly_revenue_by_category(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return categories.monthly_revenue_by_category(t.orders, t.items, t.products, t.categories)


def category_mix_by_customer_state(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return categories.category_mix_by_customer_state(t.customers, t.orders, t.items, t.products, t.categories)


def category_pairs_bought_together(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return categories.category_pairs_bought_together(t.items, t.products, t.categories)


def freight_share_by_category(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return categories.freight_share_by_category(t.items, t.products, t.categories)


def cancellation_rate_by_category(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return categories.cancellation_rate_by_category(t.orders, t.items, t.products, t.categories)


def price_percentiles_by_category(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return categories.price_percentiles_by_category(t.items, t.products, t.categories)


def product_rank_within_category(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return categories.product_rank_within_category(t.items, t.products, t.categories)


def top_sellers_per_month(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return sellers.top_sellers_per_month(t.orders, t.items)


def seller_scorecard(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return sellers.seller_scorecard(t.sellers, t.orders, t.items, t.reviews)


def seller_activity_by_quarter(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return sellers.seller_activity_by_quarter(t.orders, t.items)


def seller_review_fanout_correction(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return sellers.seller_review_fanout_correction(t.sellers, t.items, t.reviews)


def data_quality_checks(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return quality.data_quality_checks(t.orders, t.items, t.payments, t.reviews)


def approx_distinct_customers_by_state(spark: SparkSession, location: str) -> DataFrame:
    from bazaar.operators import approx

    return approx.approx_distinct_customers_by_state(load_dataset(spark, location).customers)


def approx_price_quantiles_by_category(spark: SparkSession, location: str) -> DataFrame:
    from bazaar.operators import approx

    t = load_dataset(spark, location)
    return approx.approx_price_quantiles_by_category(t.items, t.products, t.categories)


def approx_top_products_by_item_rows(spark: SparkSession, location: str) -> DataFrame:
    from bazaar.operators import approx

    return approx.approx_top_products_by_item_rows(load_dataset(spark, location).items)


def buyer_seller_components(spark: SparkSession, location: str) -> DataFrame:
    from bazaar.operators import graph

    t = load_dataset(spark, location)
    return graph.buyer_seller_components(t.customers, t.orders, t.items)


def category_copurchase_pagerank(spark: SparkSession, location: str) -> DataFrame:
    from bazaar.operators import graph

    t = load_dataset(spark, location)
    return graph.category_copurchase_pagerank(t.items, t.products, t.categories)


def seller_shipping_sla(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return sellers.seller_shipping_sla(t.orders, t.items)


def category_delivery_delay(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return categories.category_delivery_delay(t.orders, t.items, t.products, t.categories)


def seller_repeat_customers(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return sellers.seller_repeat_customers(t.customers, t.orders, t.items)


def daily_order_backlog(spark: SparkSession, location: str) -> DataFrame:
    return delivery.daily_order_backlog(load_dataset(spark, location).orders)


def delivery_promise_by_route(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return delivery.delivery_promise_by_route(t.orders, t.items, t.customers, t.sellers)


def split_payments_by_seller(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return settlement.split_payments_by_seller(t.items, t.payments)


def city_spelling_clusters(spark: SparkSession, location: str) -> DataFrame:
    return cities.city_spelling_clusters(load_dataset(spark, location).accounts)


def nearest_sellers_by_zip(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return nearest.nearest_sellers_by_zip(t.customers, t.sellers, t.geolocation)


def delivery_time_survival(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return survival.delivery_time_survival(t.orders, t.customers)


def last_score_before_order(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return past_reviews.last_score_before_order(t.customers, t.orders, t.reviews)


def daily_revenue_outliers(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return outliers.daily_revenue_outliers(t.orders, t.items)


def product_abc_classes(spark: SparkSession, location: str) -> DataFrame:
    return abc.product_abc_classes(load_dataset(spark, location).items)


def signup_funnel_by_channel(spark: SparkSession, location: str) -> DataFrame:
    t = load_dataset(spark, location)
    return accounts.signup_funnel_by_channel(t.accounts, t.customers, t.orders)
