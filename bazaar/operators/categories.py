"""Category and product rankings over item rows joined to products and English category names.

A product's English category is the English name whose local name equals the product's category
exactly; products with a NULL, misspelled or untranslated category pool into one NULL category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bazaar.functions import calendar_days, money, month_start, percent, round_ratio, sum_of_pairs, top, total
from bazaar.operators.common import reviews_per_order
from bazaar.operators.snapshots import CURRENT_ORDERS_SQL, current_orders, customer_rows, item_lines


def english_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """``product_id`` with its English ``category`` (NULL when there is no exact match).

    The category table is a small dimension joined on the product side, so the big item table is
    joined to one narrow product row per product and is never widened by it.
    """
    return products.select("product_id", "product_category_name").join(
        categories.select("product_category_name", "product_category_name_english"),
        "product_category_name",
        "left",
    ).select("product_id", F.col("product_category_name_english").alias("category"))


def category_totals(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct orders, item revenue and mean item price per English category (NULL category pooled)."""
    return (
        items.select("order_id", "product_id", "price")
        .join(english_category(products, categories), "product_id", "inner")
        .groupBy("category")
        .agg(
            F.countDistinct("order_id").alias("num_orders"),
            total("price").alias("revenue"),
            round_ratio(F.sum("price"), F.count("price")).alias("avg_item_price"),
        )
    )


def top_categories_by_revenue(
    items: DataFrame, products: DataFrame, categories: DataFrame, n: int = 10, totals: DataFrame | None = None
) -> DataFrame:
    """The ``n`` English categories with the most item revenue (price only, unrounded sum).

    Also gives distinct orders and the mean item price. Items without a product drop out;
    untranslated products form one NULL category that competes for the top ``n``. ``totals`` are
    the ``category_totals`` of these tables, if already there.
    """
    grouped = category_totals(items, products, categories) if totals is None else totals
    return top(grouped, n, [F.col("revenue").desc_nulls_first()], ["category"])


def top_categories_by_orders(
    items: DataFrame, products: DataFrame, categories: DataFrame, n: int = 10, totals: DataFrame | None = None
) -> DataFrame:
    """The ``n`` English categories found in the most distinct orders (NULL category pooled).

    ``totals`` are the ``category_totals`` of these tables, if already there.
    """
    grouped = (category_totals(items, products, categories) if totals is None else totals).select("category", "num_orders")
    return top(grouped, n, [F.col("num_orders").desc()], ["category"])


def most_reviewed_products(
    items: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    n: int = 20,
) -> DataFrame:
    """The ``n`` products with the most item-review pairs, with category and mean pair score.

    A review belongs to an order, so an order with i item rows and r review rows gives i x r
    pairs, and the counts and scores are over those pairs by definition. Rather
    than materialising the pairs, reviews are first reduced to one row per order (row, id and
    score counts, score sum) and each item row is weighted by them: same figures, no fan-out.
    """
    per_order = reviews_per_order(reviews)
    pairs = (
        items.select("order_id", "product_id")
        .join(per_order, "order_id", "inner")
        .groupBy("product_id")
        .agg(
            F.sum("review_ids").alias("num_reviews"),
            F.sum("score_sum").alias("score_sum"),
            F.sum("score_count").alias("score_count"),
        )
    )
    grouped = pairs.join(english_category(products, categories), "product_id", "inner").select(
        "product_id",
        "category",
        "num_reviews",
        round_ratio("score_sum", "score_count").alias("avg_score"),
    )
    return top(grouped, n, [F.col("num_reviews").desc()], ["product_id", "category"])


def lines_with_category(items: DataFrame, products: DataFrame, categories: DataFrame, *columns: str) -> DataFrame:
    """Distinct item lines matched to a product, with their English ``category`` (NULL pooled)."""
    return item_lines(items, "product_id", *columns).join(
        english_category(products, categories), "product_id", "inner"
    )


def monthly_revenue_by_category(
    orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Delivered price + freight and distinct orders per purchase month and English category."""
    delivered = (
        current_orders(orders, "order_status", "order_purchase_timestamp")
        .filter(F.col("order_status") == "delivered")
        .select("order_id", month_start("order_purchase_timestamp").alias("month"))
    )
    return (
        lines_with_category(items, products, categories, "price", "freight_value")
        .join(delivered, "order_id", "inner")
        .groupBy("month", "category")
        .agg(
            F.countDistinct("order_id").alias("num_orders"),
            money(sum_of_pairs("price", "freight_value")).alias("revenue"),
        )
        .orderBy("month", F.col("category").asc_nulls_last())
    )


def category_mix_by_customer_state(
    customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Per customer state and category: distinct orders and their share of the state's orders."""
    states = (
        current_orders(orders, "customer_id")
        .join(customer_rows(customers, "customer_state"), "customer_id", "inner")
        .select("order_id", "customer_state")
    )
    pairs = (
        lines_with_category(items, products, categories)
        .select("order_id", "category")
        .distinct()
        .join(states, "order_id", "inner")
    )
    per_cat = pairs.groupBy("customer_state", "category").agg(F.count(F.lit(1)).alias("num_orders"))
    per_state = (
        pairs.select("customer_state", "order_id")
        .distinct()
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("state_orders"))
    )
    return (
        per_cat.join(per_state, per_cat["customer_state"].eqNullSafe(per_state["customer_state"]))
        .select(
            per_cat["customer_state"],
            "category",
            "num_orders",
            "state_orders",
            percent("num_orders", "state_orders").alias("share_pct"),
        )
        .orderBy(F.col("customer_state").asc_nulls_last(), F.col("category").asc_nulls_last())
    )


def category_pairs_bought_together(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Unordered pairs of different English categories bought in one order, with orders holding both.

    Each order is first reduced to its sorted set of categories, and identical sets are counted
    together, so pairs are expanded once per distinct set (weighted by its orders), never once
    per order. Orders with a single category produce nothing.
    """
    sets = (
        lines_with_category(items, products, categories)
        .filter(F.col("category").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("category")).alias("cats"))
        .filter(F.size("cats") >= 2)
        .groupBy("cats")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    pairs = F.expr(
        "flatten(transform(cats, (a, i) -> "
        "transform(slice(cats, i + 2, size(cats)), b -> named_struct('a', a, 'b', b))))"
    )
    return (
        sets.select(F.explode(pairs).alias("p"), "orders")
        .groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b"))
        .agg(F.sum("orders").alias("num_orders"))
        .orderBy("category_a", "category_b")
    )


CATEGORY_PAIRS_BOUGHT_TOGETHER_SQL = """
WITH c AS (
  SELECT DISTINCT i.order_id, n.product_category_name_english AS category
  FROM (SELECT DISTINCT order_id, order_item_id, product_id FROM order_items) i
  JOIN shop_products p ON i.product_id = p.product_id
  JOIN category_names n ON p.product_category_name = n.product_category_name
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS num_orders
FROM c a JOIN c b ON a.order_id = b.order_id AND a.category < b.category
GROUP BY 1, 2 ORDER BY 1, 2
"""


def freight_share_by_category(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: lines with both price and freight, their sums and freight as % of price."""
    return (
        lines_with_category(items, products, categories, "price", "freight_value")
        .filter(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("num_items"),
            F.sum("price").alias("_p"),
            F.sum("freight_value").alias("_f"),
        )
        .select(
            "category",
            "num_items",
            money("_p").alias("total_price"),
            money("_f").alias("total_freight"),
            round_ratio(F.col("_f") * 100, "_p").alias("freight_pct"),
        )
        .orderBy(F.col("category").asc_nulls_last())
    )


FREIGHT_SHARE_BY_CATEGORY_SQL = """
WITH l AS (
  SELECT n.product_category_name_english AS category, i.price, i.freight_value
  FROM (SELECT DISTINCT order_id, order_item_id, product_id, price, freight_value FROM order_items) i
  JOIN shop_products p ON i.product_id = p.product_id
  LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
  WHERE i.price IS NOT NULL AND i.freight_value IS NOT NULL
)
SELECT category, count(*) AS num_items, CAST(sum(price) AS DECIMAL(38,2)) AS total_price,
       CAST(sum(freight_value) AS DECIMAL(38,2)) AS total_freight,
       CASE WHEN sum(price) <> 0 THEN CAST(sign(sum(freight_value)) * sign(sum(price)) *
         ((2 * abs(CAST(sum(freight_value) * 100 AS HUGEINT)) * 10000 + abs(CAST(sum(price) * 100 AS HUGEINT)))
          // (2 * abs(CAST(sum(price) * 100 AS HUGEINT)))) / 100.0 AS DECIMAL(38,2)) END AS freight_pct
FROM l GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""


def cancellation_rate_by_category(
    orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Per category: orders containing it, those canceled or unavailable, and their share."""
    lost = current_orders(orders, "order_status").select(
        "order_id", F.col("order_status").isin("canceled", "unavailable").alias("lost")
    )
    return (
        lines_with_category(items, products, categories)
        .select("order_id", "category")
        .distinct()
        .join(lost, "order_id", "inner")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("num_orders"), F.sum(F.col("lost").cast("long")).alias("lost_orders"))
        .withColumn("lost_pct", percent("lost_orders", "num_orders"))
        .orderBy(F.col("category").asc_nulls_last())
    )


def price_percentiles_by_category(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile and maximum of item price per category.

    ``percentile_disc`` returns the value at position ceil(p * n) of the sorted prices. Its
    partial state is a count per distinct price, merged across tasks, so a large category costs
    memory in proportion to its distinct prices, not its rows, and is never sorted in one task.
    """
    price_t = "decimal(12,2)"

    def disc(p: float):
        return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY price)").cast(price_t)

    return (
        lines_with_category(items, products, categories, "price")
        .filter(F.col("price").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("num_items"),
            disc(0.5).alias("p50"),
            disc(0.9).alias("p90"),
            disc(0.99).alias("p99"),
            F.max("price").cast(price_t).alias("max_price"),
        )
        .orderBy(F.col("category").asc_nulls_last())
    )


PRICE_PERCENTILES_BY_CATEGORY_SQL = """
WITH l AS (
  SELECT n.product_category_name_english AS category, i.price
  FROM (SELECT DISTINCT order_id, order_item_id, product_id, price FROM order_items) i
  JOIN shop_products p ON i.product_id = p.product_id
  LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
  WHERE i.price IS NOT NULL
), r AS (
  SELECT category, price, row_number() OVER (PARTITION BY category ORDER BY price) AS pos,
         count(*) OVER (PARTITION BY category) AS n FROM l
)
SELECT category, max(n) AS num_items,
  CAST(max(CASE WHEN pos = CAST(ceil(0.5 * n) AS BIGINT) THEN price END) AS DECIMAL(12,2)) AS p50,
  CAST(max(CASE WHEN pos = CAST(ceil(0.9 * n) AS BIGINT) THEN price END) AS DECIMAL(12,2)) AS p90,
  CAST(max(CASE WHEN pos = CAST(ceil(0.99 * n) AS BIGINT) THEN price END) AS DECIMAL(12,2)) AS p99,
  CAST(max(price) AS DECIMAL(12,2)) AS max_price
FROM r GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""


def product_rank_within_category(
    items: DataFrame, products: DataFrame, categories: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` best-selling products of each category by lines, then revenue, then id.

    Lines are counted per product before products get their category, so the best-selling product
    is one row in that join. A ``row_number`` window filtered to ``<= k`` is planned with a
    per-partition group limit before the shuffle, so each task forwards at most ``k`` products per
    category.
    """
    sold = (
        item_lines(items, "product_id", "price")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price_sum"))
    )
    named = english_category(products, categories).groupBy("product_id", "category").agg(F.count(F.lit(1)).alias("m"))
    grouped = sold.join(named, "product_id").select(
        "category",
        "product_id",
        (F.col("lines") * F.col("m")).alias("units"),
        money(F.col("price_sum") * F.col("m")).alias("revenue"),
    )
    w = Window.partitionBy("category").orderBy(
        F.col("units").desc(), F.col("revenue").desc_nulls_last(), F.col("product_id").asc()
    )
    return (
        grouped.withColumn("product_rank", F.row_number().over(w).cast("int"))
        .filter(F.col("product_rank") <= k)
        .select("category", "product_rank", "product_id", "units", "revenue")
        .orderBy(F.col("category").asc_nulls_last(), "product_rank")
    )


_LINE_CATEGORY = """lc AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.price, i.freight_value, n.product_category_name_english AS category
  FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value FROM order_items) i
  JOIN shop_products p ON i.product_id = p.product_id
  LEFT JOIN category_names n ON p.product_category_name = n.product_category_name)"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}), {_LINE_CATEGORY}
SELECT CAST(date_trunc('month', cur.order_purchase_timestamp) AS TIMESTAMP) AS month, lc.category,
       count(DISTINCT lc.order_id) AS num_orders, CAST(sum(lc.price + lc.freight_value) AS DECIMAL(38,2)) AS revenue
FROM lc JOIN cur ON lc.order_id = cur.order_id WHERE cur.order_status = 'delivered'
GROUP BY 1, 2 ORDER BY 1, 2 ASC NULLS LAST
"""

CATEGORY_MIX_BY_CUSTOMER_STATE_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}), {_LINE_CATEGORY},
s AS (SELECT cur.order_id, c.customer_state FROM cur
      JOIN (SELECT DISTINCT customer_id, customer_state FROM shop_customers) c USING (customer_id)),
x AS (SELECT DISTINCT s.customer_state, lc.category, lc.order_id FROM lc JOIN s USING (order_id)),
t AS (SELECT customer_state, count(DISTINCT order_id) AS state_orders FROM x GROUP BY 1),
g AS (SELECT customer_state, category, count(*) AS num_orders FROM x GROUP BY 1, 2)
SELECT g.customer_state, category, num_orders, state_orders,
  CAST(((2 * num_orders * 10000 + state_orders) // (2 * state_orders)) / 100.0 AS DECIMAL(38,2)) AS share_pct
FROM g JOIN t ON g.customer_state IS NOT DISTINCT FROM t.customer_state
ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST
"""

CANCELLATION_RATE_BY_CATEGORY_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}), {_LINE_CATEGORY},
x AS (SELECT DISTINCT lc.category, lc.order_id, cur.order_status IN ('canceled', 'unavailable') AS lost
      FROM lc JOIN cur USING (order_id))
SELECT category, count(*) AS num_orders, count(*) FILTER (WHERE lost) AS lost_orders,
  CAST(((2 * count(*) FILTER (WHERE lost) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(38,2)) AS lost_pct
FROM x GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""

PRODUCT_RANK_WITHIN_CATEGORY_SQL = f"""
WITH {_LINE_CATEGORY},
g AS (SELECT category, product_id, count(*) AS units, CAST(sum(price) AS DECIMAL(38,2)) AS revenue FROM lc GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY units DESC, revenue DESC NULLS LAST, product_id)
              AS INTEGER) AS product_rank FROM g)
SELECT category, product_rank, product_id, units, revenue FROM r WHERE product_rank <= 10
ORDER BY 1 ASC NULLS LAST, 2
"""


def category_delivery_delay(
    orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Per English category: delivered orders holding it, mean calendar days delivered after the
    estimate (negative when early), and the share delivered late.

    Orders are current rows with status 'delivered' and both dates known; an order counts once in
    each category of its distinct item lines; NULL categories pool into one group.
    """
    delivered = (
        current_orders(orders, "order_status", "order_delivered_customer_date", "order_estimated_delivery_date")
        .filter(
            (F.col("order_status") == "delivered")
            & F.col("order_delivered_customer_date").isNotNull()
            & F.col("order_estimated_delivery_date").isNotNull()
        )
        .select(
            "order_id",
            calendar_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("delay"),
            (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"),
        )
    )
    return (
        lines_with_category(items, products, categories)
        .select("order_id", "category")
        .distinct()
        .join(delivered, "order_id", "inner")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.sum("delay").alias("_d"),
            F.sum(F.col("late").cast("long")).alias("late_orders"),
        )
        .select(
            "category",
            "delivered_orders",
            round_ratio("_d", "delivered_orders").alias("avg_delay_days"),
            "late_orders",
            percent("late_orders", "delivered_orders").alias("late_pct"),
        )
        .orderBy(F.col("category").asc_nulls_last())
    )


CATEGORY_DELIVERY_DELAY_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}), {_LINE_CATEGORY},
d AS (SELECT order_id,
             CAST(order_delivered_customer_date AS DATE) - CAST(order_estimated_delivery_date AS DATE) AS delay,
             order_delivered_customer_date > order_estimated_delivery_date AS late
      FROM cur WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
        AND order_estimated_delivery_date IS NOT NULL),
x AS (SELECT DISTINCT lc.category, lc.order_id FROM lc),
g AS (SELECT category, count(*) AS n, sum(delay) AS s, count(*) FILTER (WHERE late) AS late_orders
      FROM x JOIN d USING (order_id) GROUP BY 1)
SELECT category, n AS delivered_orders,
  CAST(sign(s) * ((2 * abs(s) * 100 + n) // (2 * n)) / 100.0 AS DECIMAL(38,2)) AS avg_delay_days,
  late_orders,
  CAST(((2 * late_orders * 10000 + n) // (2 * n)) / 100.0 AS DECIMAL(38,2)) AS late_pct
FROM g ORDER BY 1 ASC NULLS LAST
"""
