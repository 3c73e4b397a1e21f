"""The sales table: one row per item line with the facts that most reports join to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import mean2
from bazaar.operators.snapshots import CURRENT_ORDERS_SQL, CUSTOMER_ROWS_SQL, ITEM_LINES_SQL, current_orders, customer_rows, distinct_reviews, item_lines


def sales_table(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame, categories: DataFrame,
) -> DataFrame:
    """Every item line with its order's status, purchase and lateness, buyer, seller, category and score.

    Every line stays, and a fact without a match is null. ``late`` compares the full timestamps of delivery and
    estimate and is null before delivery. ``review_score`` is the mean over the order's reviews, so several
    reviews never multiply its lines. Repeated input rows change nothing.

    What belongs to an order is joined per order first, so the lines are shuffled once for all of it.
    """
    placed = current_orders(
        orders, "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
    )
    scores = distinct_reviews(reviews, "review_score").groupBy("order_id").agg(mean2("review_score").alias("review_score"))
    facts = (
        placed.join(customer_rows(customers, "customer_unique_id", "customer_state"), "customer_id", "left")
        .select(
            "order_id", "order_status", F.col("order_purchase_timestamp").alias("purchased_at"),
            (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"), "customer_unique_id", "customer_state",
        )
        .join(scores, "order_id", "full")  # a review may belong to an order that was never exported
    )
    named = products.select("product_id", "product_category_name").distinct().join(categories.distinct(), "product_category_name").select(
        "product_id", F.col("product_category_name_english").alias("category")
    )
    return (
        item_lines(items, "product_id", "seller_id", "price", "freight_value")
        .join(facts, "order_id", "left")
        .join(sellers.select("seller_id", "seller_state").distinct(), "seller_id", "left")
        .join(named, "product_id", "left")
        .select(
            "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "order_status", "purchased_at", "late",
            "customer_unique_id", "customer_state", "seller_state", "category", "review_score",
        )
    )


SALES_TABLE_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
r AS (SELECT order_id, 2 * 100 * sum(review_score) AS twice, count(review_score) AS n
      FROM (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews) GROUP BY 1)
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value, cur.order_status,
       cur.order_purchase_timestamp AS purchased_at, cur.order_delivered_customer_date > cur.order_estimated_delivery_date AS late,
       c.customer_unique_id, c.customer_state, s.seller_state, n.product_category_name_english AS category,
       CAST(((twice + r.n) // (2 * r.n)) / 100.0 AS DECIMAL(38,2)) AS review_score
FROM ({ITEM_LINES_SQL}) i LEFT JOIN cur USING (order_id)
LEFT JOIN ({CUSTOMER_ROWS_SQL}) c ON c.customer_id = cur.customer_id
LEFT JOIN shop_sellers s ON s.seller_id = i.seller_id
LEFT JOIN shop_products p ON p.product_id = i.product_id
LEFT JOIN category_names n ON n.product_category_name = p.product_category_name
LEFT JOIN r ON r.order_id = i.order_id
"""
