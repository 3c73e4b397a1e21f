"""Data checks: references that find no parent row, and rows breaking value rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _unmatched(check: str, child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: child rows, and child rows whose ``key`` has no equal ``parent_key``."""
    parents = parent.select(F.col(parent_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    counted = child.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    flagged = counted.join(parents.withColumn("_hit", F.lit(True)), "_k", "left")
    return flagged.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_checked"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).alias("rows_unmatched"),
    ).select(F.lit(check).alias("check"), "rows_checked", "rows_unmatched")


def referential_integrity_report(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Per check, child rows and those whose reference finds no parent (a NULL never matches).

    Parents are reduced to distinct keys and children to a count per key before a left join, so
    repeated parent rows cannot multiply the children and a frequent key is a single row.
    """
    checks = [
        _unmatched("items_without_order", items, "order_id", orders, "order_id"),
        _unmatched("items_without_product", items, "product_id", products, "product_id"),
        _unmatched("items_without_seller", items, "seller_id", sellers, "seller_id"),
        _unmatched("payments_without_order", payments, "order_id", orders, "order_id"),
        _unmatched("reviews_without_order", reviews, "order_id", orders, "order_id"),
        _unmatched("orders_without_customer", orders, "customer_id", customers, "customer_id"),
        _unmatched(
            "products_without_english_category",
            products,
            "product_category_name",
            categories,
            "product_category_name",
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


REFERENTIAL_INTEGRITY_REPORT_SQL = """
SELECT 'items_without_order' AS "check", count(*) AS rows_checked,
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) AS rows_unmatched FROM order_items
UNION ALL SELECT 'items_without_product', count(*),
       count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)) FROM order_items
UNION ALL SELECT 'items_without_seller', count(*),
       count(*) FILTER (WHERE seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM shop_sellers WHERE seller_id IS NOT NULL)) FROM order_items
UNION ALL SELECT 'payments_without_order', count(*),
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) FROM order_payments
UNION ALL SELECT 'reviews_without_order', count(*),
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)) FROM order_reviews
UNION ALL SELECT 'orders_without_customer', count(*),
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)) FROM shop_orders
UNION ALL SELECT 'products_without_english_category', count(*),
       count(*) FILTER (WHERE product_category_name IS NULL OR product_category_name NOT IN (SELECT product_category_name FROM category_names WHERE product_category_name IS NOT NULL)) FROM shop_products
"""


#: Each rule with the table it applies to.
QUALITY_RULES = [
    ("delivery_before_purchase", "shop_orders"),
    ("delivered_without_date", "shop_orders"),
    ("null_price", "order_items"),
    ("null_freight", "order_items"),
    ("negative_money", "order_items"),
    ("negative_money", "order_payments"),
    ("card_zero_installments", "order_payments"),
    ("score_out_of_range", "order_reviews"),
    ("answer_before_creation", "order_reviews"),
]


def quality_rules(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> list[tuple[str, str, DataFrame, Column]]:
    """The value rules as (rule, table name, table, predicate true for a failing row)."""
    tables = {"shop_orders": orders, "order_items": items, "order_payments": payments, "order_reviews": reviews}
    failing = [
        F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"),
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull(),
        F.col("price").isNull(),
        F.col("freight_value").isNull(),
        (F.col("price") < 0) | (F.col("freight_value") < 0),
        F.col("payment_value") < 0,
        (F.col("payment_type") == "credit_card") & (F.col("payment_installments") < 1),
        F.col("review_score").isNull() | ~F.col("review_score").between(1, 5),
        F.col("review_answer_timestamp") < F.col("review_creation_date"),
    ]
    return [(rule, table, tables[table], pred) for (rule, table), pred in zip(QUALITY_RULES, failing, strict=True)]


def quarantined_rows(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every failing row with its rule and table, the row itself kept as a JSON string.

    A row breaking two rules appears twice. JSON keeps one schema for rows of four tables. Each
    table is read once: every row is tagged with all the rules it breaks.
    """
    rules = quality_rules(orders, items, payments, reviews)
    parts = []
    for table, df in {t: d for _, t, d, _ in rules}.items():
        broken = F.array_compact(F.array(*[F.when(pred, F.lit(rule)) for rule, t, _, pred in rules if t == table]))
        parts.append(
            df.withColumn("_broken", broken)
            .filter(F.size("_broken") > 0)
            .select(F.explode("_broken").alias("rule"), F.lit(table).alias("table"), F.to_json(F.struct(*df.columns)).alias("row"))
        )
    return reduce(DataFrame.unionByName, parts)


def failures_by_rule(quarantined: DataFrame) -> DataFrame:
    """Rows per rule and table in a table of ``quarantined_rows``, as ``data_quality_checks`` gives them."""
    found = quarantined.groupBy("rule", "table").agg(F.count(F.lit(1)).alias("n"))
    every = quarantined.sparkSession.createDataFrame(QUALITY_RULES, "rule string, table string")
    return (
        every.join(found, ["rule", "table"], "left")
        .select("rule", "table", F.coalesce("n", F.lit(0)).alias("rows_failed"))
        .orderBy("rule", "table")
    )


def data_quality_checks(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per rule: the table it applies to and how many of its rows break it (0 rows still listed).

    All rules of one table are counted in a single aggregate, so each table is scanned once.
    ``negative_money`` applies to items and to payments and so has a row for each.
    """
    rules = quality_rules(orders, items, payments, reviews)
    parts = []
    for table in dict.fromkeys(t for _, t, _, _ in rules):
        own = [(rule, pred) for rule, t, _, pred in rules if t == table]
        df = next(d for _, t, d, _ in rules if t == table)
        counts = df.agg(*[F.sum(F.coalesce(pred, F.lit(False)).cast("long")).alias(f"_{i}") for i, (_, pred) in enumerate(own)])
        pairs = ", ".join(f"'{rule}', `_{i}`" for i, (rule, _) in enumerate(own))
        parts.append(
            counts.select(F.lit(table).alias("table"), F.expr(f"stack({len(own)}, {pairs}) AS (rule, n)"))
        )
    return (
        reduce(DataFrame.unionByName, parts)
        .select("rule", "table", F.coalesce("n", F.lit(0)).cast("long").alias("rows_failed"))
        .orderBy("rule", "table")
    )


DATA_QUALITY_CHECKS_SQL = """
SELECT rule, "table", rows_failed FROM (
  SELECT 'answer_before_creation' AS rule, 'order_reviews' AS "table",
         count(*) FILTER (WHERE review_answer_timestamp < review_creation_date) AS rows_failed FROM order_reviews
  UNION ALL SELECT 'card_zero_installments', 'order_payments',
         count(*) FILTER (WHERE payment_type = 'credit_card' AND payment_installments < 1) FROM order_payments
  UNION ALL SELECT 'delivered_without_date', 'shop_orders',
         count(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL) FROM shop_orders
  UNION ALL SELECT 'delivery_before_purchase', 'shop_orders',
         count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) FROM shop_orders
  UNION ALL SELECT 'negative_money', 'order_items',
         count(*) FILTER (WHERE price < 0 OR freight_value < 0) FROM order_items
  UNION ALL SELECT 'negative_money', 'order_payments', count(*) FILTER (WHERE payment_value < 0) FROM order_payments
  UNION ALL SELECT 'null_freight', 'order_items', count(*) FILTER (WHERE freight_value IS NULL) FROM order_items
  UNION ALL SELECT 'null_price', 'order_items', count(*) FILTER (WHERE price IS NULL) FROM order_items
  UNION ALL SELECT 'score_out_of_range', 'order_reviews',
         count(*) FILTER (WHERE review_score IS NULL OR review_score NOT BETWEEN 1 AND 5) FROM order_reviews
) ORDER BY rule, "table"
"""
