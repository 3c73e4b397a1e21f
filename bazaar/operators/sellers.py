"""Seller rankings: top sellers, revenue per seller state, poorly rated sellers.

Items reach reviews through their order, by definition of these reports: an item row pairs with every
review row of its order. Item rows are first reduced to one row per (seller, order) and reviews to
one row per order, so the fan-out is applied as a weight instead of as extra rows. This also
takes the hottest seller (a tenth of all item rows) through map-side partial aggregation before
any shuffle, so no single task receives its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bazaar.functions import money, month_start, percent, quarter_start, round_ratio, top
from bazaar.operators.common import reviews_per_order
from bazaar.operators.snapshots import CURRENT_ORDERS_SQL, current_orders, customer_rows, distinct_reviews, item_lines


def seller_orders(items: DataFrame) -> DataFrame:
    """One row per (``seller_id``, ``order_id``): item rows and their price sum."""
    return items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("item_rows"), F.sum("price").alias("price_sum")
    )


def _seller_rows(sellers: DataFrame, keys: list[str]) -> DataFrame:
    """Seller rows grouped by ``keys`` with their multiplicity ``m`` (a repeated row counts twice)."""
    return sellers.groupBy(*keys).agg(F.count(F.lit(1)).alias("m"))


def seller_totals(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per ``seller_id``: its orders and the sums over its item rows that the rankings below are made from.

    ``revenue_raw`` counts an item once per review of its order, or once if there is none; ``reviewed_raw`` leaves
    the latter out. ``num_reviews``, ``score_sum`` and ``score_count`` are over item-review pairs.
    """
    return (
        seller_orders(items)
        .join(reviews_per_order(reviews), "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("num_orders"),
            F.sum("price_sum").alias("price_sum"),
            F.sum(F.col("price_sum") * F.coalesce(F.col("review_rows"), F.lit(1))).alias("revenue_raw"),
            F.sum(F.col("price_sum") * F.col("review_rows")).alias("reviewed_raw"),
            F.sum(F.col("item_rows") * F.col("review_ids")).alias("num_reviews"),
            F.sum(F.col("item_rows") * F.col("score_sum")).alias("score_sum"),
            F.sum(F.col("item_rows") * F.col("score_count")).alias("score_count"),
        )
    )


def top_sellers(
    sellers: DataFrame, items: DataFrame, reviews: DataFrame, n: int = 20, totals: DataFrame | None = None
) -> DataFrame:
    """The ``n`` sellers with the most item revenue, with distinct orders and mean review score.

    Item rows of orders without reviews count once; otherwise once per review row, so revenue
    counts an item once per review of its order and the mean score is weighted by items, as the
    report defines it. Sellers without reviews keep a NULL score. ``totals`` are the ``seller_totals`` of
    these items and reviews, if already there.
    """
    per_seller = seller_totals(items, reviews) if totals is None else totals
    grouped = per_seller.join(_seller_rows(sellers, ["seller_id", "seller_city", "seller_state"]), "seller_id").select(
        "seller_id",
        "seller_city",
        "seller_state",
        "num_orders",
        money(F.col("revenue_raw") * F.col("m")).alias("revenue"),
        round_ratio("score_sum", "score_count").alias("avg_review_score"),
    )
    return top(
        grouped, n, [F.col("revenue").desc_nulls_first()], ["seller_id", "seller_city", "seller_state"]
    )


def seller_state_breakdown(sellers: DataFrame, items: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Per seller state: sellers with a sale, distinct orders and item revenue.

    Revenue is summed per seller before sellers get their state, so the busiest seller is one row
    by then. Distinct orders need the join of item rows and sellers; no later step relies on how
    that join is partitioned, so Spark can split the busiest seller's rows over several tasks.
    ``totals`` are the ``seller_totals`` of these items, if already there.
    """
    per_seller = items.groupBy("seller_id").agg(F.sum("price").alias("price_sum")) if totals is None else totals
    by_seller = (
        per_seller.join(_seller_rows(sellers, ["seller_id", "seller_state"]), "seller_id")
        .groupBy("seller_state")
        .agg(F.count(F.lit(1)).alias("num_sellers"), money(F.sum(F.col("price_sum") * F.col("m"))).alias("total_revenue"))
    )
    by_order = (
        items.select("seller_id", "order_id")
        .join(sellers.select("seller_id", "seller_state").distinct(), "seller_id")
        .select("seller_state", "order_id")
        .distinct()
        .groupBy("seller_state")
        .agg(F.count("order_id").alias("num_orders"))
    )
    return (
        by_seller.join(by_order, by_seller["seller_state"].eqNullSafe(by_order["seller_state"]))
        .select(by_seller["seller_state"], "num_sellers", "num_orders", "total_revenue")
        .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("seller_state").asc_nulls_last())
    )


def poorly_rated_sellers(
    sellers: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    min_reviews: int = 10,
    score_below: int = 3,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Sellers with at least ``min_reviews`` item-review pairs and a mean score below ``score_below``.

    Inner joins, so revenue is the price of reviewed items counted once per review of the order.
    The threshold applies to the exact, unrounded mean (compared as ``sum < bound * count``), while
    ``avg_score`` shows it rounded: a mean of 2.996 qualifies and shows as 3.00.
    ``totals`` are the ``seller_totals`` of these items and reviews, if already there.
    """
    per_seller = seller_totals(items, reviews) if totals is None else totals
    return (
        per_seller.join(_seller_rows(sellers, ["seller_id", "seller_state"]), "seller_id")
        .select(
            "seller_id",
            "seller_state",
            (F.col("num_reviews") * F.col("m")).alias("num_reviews"),
            "score_sum",
            "score_count",
            round_ratio("score_sum", "score_count").alias("avg_score"),
            money(F.col("reviewed_raw") * F.col("m")).alias("revenue"),
        )
        .filter(
            (F.col("num_reviews") >= F.lit(min_reviews))
            & (F.col("score_count") > 0)
            & (F.col("score_sum") < F.lit(score_below) * F.col("score_count"))
        )
        .select("seller_id", "seller_state", "num_reviews", "avg_score", "revenue")
        .orderBy(
            F.col("avg_score").asc_nulls_last(),
            F.col("seller_id").asc_nulls_last(),
            F.col("seller_state").asc_nulls_last(),
        )
    )


def top_sellers_per_month(orders: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """For each purchase month, the ``k`` sellers with the most delivered item revenue, ranked.

    The filtered ``row_number`` is planned with a per-partition group limit, so only ``k``
    sellers per month and task cross the shuffle.
    """
    delivered = (
        current_orders(orders, "order_status", "order_purchase_timestamp")
        .filter(F.col("order_status") == "delivered")
        .select("order_id", month_start("order_purchase_timestamp").alias("month"))
    )
    grouped = (
        item_lines(items, "seller_id", "price")
        .join(delivered, "order_id", "inner")
        .groupBy("month", "seller_id", "order_id")
        .agg(F.sum("price").alias("_p"))
        .groupBy("month", "seller_id")
        .agg(money(F.sum("_p")).alias("revenue"), F.count(F.lit(1)).alias("num_orders"))
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id").asc())
    return (
        grouped.withColumn("seller_rank", F.row_number().over(w).cast("int"))
        .filter(F.col("seller_rank") <= k)
        .select("month", "seller_rank", "seller_id", "revenue", "num_orders")
        .orderBy("month", "seller_rank")
    )


def seller_scorecard(sellers: DataFrame, orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per selling seller: orders, lines, revenue, mean score without fan-out, late share.

    Unlike ``top_sellers``, each review of an order counts once for each seller of the order, and
    each item line once. Lines are reduced to one row per (seller, order) first, which carries
    the hottest seller through partial aggregation before the shuffle on ``order_id``.
    """
    per_so = (
        item_lines(items, "seller_id", "price")
        .groupBy("seller_id", "order_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("_p"))
    )
    scores = (
        distinct_reviews(reviews, "review_score")
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("_ss"), F.count("review_score").alias("_sn"))
    )
    delivered = current_orders(orders, "order_status", "order_delivered_customer_date", "order_estimated_delivery_date").select(
        "order_id",
        ((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()).alias("_d"),
        (
            (F.col("order_status") == "delivered")
            & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
        ).alias("_late"),
    )
    per_seller = (
        per_so.join(scores, "order_id", "left")
        .join(delivered, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("num_orders"),
            F.sum("lines").alias("num_items"),
            money(F.sum("_p")).alias("revenue"),
            F.sum("_ss").alias("_ss"),
            F.sum("_sn").alias("_sn"),
            F.sum(F.coalesce(F.col("_d"), F.lit(False)).cast("long")).alias("_d"),
            F.sum(F.coalesce(F.col("_late"), F.lit(False)).cast("long")).alias("_late"),
        )
    )
    states = sellers.groupBy("seller_id").agg(F.max("seller_state").alias("seller_state"))
    return (
        per_seller.join(states, "seller_id", "left")
        .select(
            "seller_id",
            "seller_state",
            "num_orders",
            "num_items",
            "revenue",
            round_ratio("_ss", "_sn").alias("avg_score"),
            percent("_late", "_d").alias("late_pct"),
        )
        .orderBy("seller_id")
    )


def seller_activity_by_quarter(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per calendar quarter: active sellers, first-time sellers and sellers lost since last quarter.

    Quarters run from the first to the last with activity, gaps included; the quarter list is
    generated from the overall range and holds a few rows per year. The (seller, quarter) table,
    at most sellers x quarters rows, is checkpointed once because four counts read it.
    """
    quarters_of_orders = current_orders(orders, "order_purchase_timestamp").select(
        "order_id", quarter_start("order_purchase_timestamp").alias("quarter")
    )
    active = (
        item_lines(items, "seller_id")
        .join(quarters_of_orders, "order_id", "inner")
        .select("seller_id", "quarter")
        .distinct()
        .checkpoint(eager=True)
    )
    first = active.groupBy("seller_id").agg(F.min("quarter").alias("quarter"))
    span = active.agg(F.min("quarter").alias("lo"), F.max("quarter").alias("hi"))
    quarters = span.select(
        F.explode(F.sequence(F.col("lo").cast("date"), F.col("hi").cast("date"), F.expr("INTERVAL 3 MONTHS"))).alias("q")
    ).select(F.col("q").cast("timestamp_ntz").alias("quarter"))
    next_q = F.add_months(F.col("quarter"), 3).cast("timestamp_ntz")
    lost = active.select("seller_id", next_q.alias("quarter")).join(active, ["seller_id", "quarter"], "left_anti")
    counts = [
        active.groupBy("quarter").agg(F.count(F.lit(1)).alias("active_sellers")),
        first.groupBy("quarter").agg(F.count(F.lit(1)).alias("new_sellers")),
        lost.groupBy("quarter").agg(F.count(F.lit(1)).alias("lost_sellers")),
    ]
    out = quarters
    for c in counts:
        out = out.join(c, "quarter", "left")
    return out.select(
        "quarter",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("active_sellers", "new_sellers", "lost_sellers")],
    ).orderBy("quarter")


def seller_review_fanout_correction(sellers: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: fan-out revenue and review pairs as ``top_sellers`` counts them, next to
    item revenue over distinct lines and distinct reviews of its orders."""
    per_order = reviews_per_order(reviews)
    fan = (
        seller_orders(items)
        .join(per_order, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.sum(F.col("price_sum") * F.coalesce(F.col("review_rows"), F.lit(1))).alias("_fr"),
            F.sum(F.col("item_rows") * F.coalesce(F.col("review_rows"), F.lit(0))).alias("fanout_reviews"),
        )
    )
    lines = item_lines(items, "seller_id", "price")
    item_rev = lines.groupBy("seller_id").agg(F.sum("price").alias("_ir"))
    distinct_per_order = distinct_reviews(reviews).groupBy("order_id").agg(F.count(F.lit(1)).alias("_dr"))
    dist = (
        lines.select("seller_id", "order_id")
        .distinct()
        .join(distinct_per_order, "order_id", "inner")
        .groupBy("seller_id")
        .agg(F.sum("_dr").alias("_dr"))
    )
    known = sellers.select("seller_id").distinct()
    return (
        fan.join(known, "seller_id", "inner")
        .join(item_rev, "seller_id", "left")
        .join(dist, "seller_id", "left")
        .select(
            "seller_id",
            money("_fr").alias("fanout_revenue"),
            money("_ir").alias("item_revenue"),
            F.col("fanout_reviews").cast("long").alias("fanout_reviews"),
            F.coalesce(F.col("_dr"), F.lit(0)).cast("long").alias("distinct_reviews"),
        )
        .orderBy("seller_id")
    )


_LINES = "SELECT DISTINCT order_id, order_item_id, seller_id, price FROM order_items"

TOP_SELLERS_PER_MONTH_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
g AS (SELECT CAST(date_trunc('month', cur.order_purchase_timestamp) AS TIMESTAMP) AS month, l.seller_id,
             CAST(sum(l.price) AS DECIMAL(38,2)) AS revenue, count(DISTINCT l.order_id) AS num_orders
      FROM ({_LINES}) l JOIN cur USING (order_id) WHERE cur.order_status = 'delivered' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST, seller_id) AS INTEGER)
              AS seller_rank FROM g)
SELECT month, seller_rank, seller_id, revenue, num_orders FROM r WHERE seller_rank <= 5 ORDER BY 1, 2
"""

SELLER_SCORECARD_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
l AS ({_LINES}),
so AS (SELECT DISTINCT seller_id, order_id FROM l),
base AS (SELECT seller_id, count(DISTINCT order_id) AS num_orders, count(*) AS num_items,
                CAST(sum(price) AS DECIMAL(38,2)) AS revenue FROM l GROUP BY 1),
rv AS (SELECT order_id, sum(review_score) AS ss, count(review_score) AS sn
       FROM (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews) GROUP BY 1),
sc AS (SELECT so.seller_id, sum(rv.ss) AS ss, sum(rv.sn) AS sn,
              count(*) FILTER (WHERE cur.order_status = 'delivered' AND cur.order_delivered_customer_date IS NOT NULL) AS d,
              count(*) FILTER (WHERE cur.order_status = 'delivered'
                               AND cur.order_delivered_customer_date > cur.order_estimated_delivery_date) AS late
       FROM so LEFT JOIN rv USING (order_id) LEFT JOIN cur USING (order_id) GROUP BY 1)
SELECT base.seller_id, s.seller_state, num_orders, num_items, revenue,
  CASE WHEN sn > 0 THEN CAST(((2 * ss * 100 + sn) // (2 * sn)) / 100.0 AS DECIMAL(38,2)) END AS avg_score,
  CASE WHEN d > 0 THEN CAST(((2 * late * 10000 + d) // (2 * d)) / 100.0 AS DECIMAL(38,2)) END AS late_pct
FROM base JOIN sc USING (seller_id)
LEFT JOIN (SELECT seller_id, max(seller_state) AS seller_state FROM shop_sellers GROUP BY 1) s USING (seller_id)
ORDER BY 1
"""

SELLER_ACTIVITY_BY_QUARTER_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
a AS (SELECT DISTINCT l.seller_id, CAST(date_trunc('quarter', cur.order_purchase_timestamp) AS TIMESTAMP) AS quarter
      FROM ({_LINES}) l JOIN cur USING (order_id)),
q AS (SELECT CAST(unnest(generate_series(min(quarter), max(quarter), INTERVAL 3 MONTH)) AS TIMESTAMP) AS quarter FROM a),
f AS (SELECT seller_id, min(quarter) AS quarter FROM a GROUP BY 1)
SELECT q.quarter,
  (SELECT count(*) FROM a WHERE a.quarter = q.quarter) AS active_sellers,
  (SELECT count(*) FROM f WHERE f.quarter = q.quarter) AS new_sellers,
  (SELECT count(*) FROM a p WHERE p.quarter = q.quarter - INTERVAL 3 MONTH
     AND NOT EXISTS (SELECT 1 FROM a c WHERE c.seller_id = p.seller_id AND c.quarter = q.quarter)) AS lost_sellers
FROM q ORDER BY 1
"""

SELLER_REVIEW_FANOUT_CORRECTION_SQL = f"""
WITH fan AS (
  SELECT i.seller_id, CAST(sum(i.price) AS DECIMAL(38,2)) AS fanout_revenue, count(r.order_id) AS fanout_reviews
  FROM order_items i LEFT JOIN order_reviews r ON i.order_id = r.order_id
  WHERE i.seller_id IN (SELECT seller_id FROM shop_sellers) GROUP BY 1
), l AS ({_LINES}),
ir AS (SELECT seller_id, CAST(sum(price) AS DECIMAL(38,2)) AS item_revenue FROM l GROUP BY 1),
dr AS (SELECT so.seller_id, count(*) AS distinct_reviews
       FROM (SELECT DISTINCT seller_id, order_id FROM l) so
       JOIN (SELECT DISTINCT review_id, order_id FROM order_reviews) r USING (order_id) GROUP BY 1)
SELECT fan.seller_id, fanout_revenue, item_revenue, fanout_reviews, coalesce(distinct_reviews, 0) AS distinct_reviews
FROM fan LEFT JOIN ir USING (seller_id) LEFT JOIN dr USING (seller_id) ORDER BY 1
"""


def seller_shipping_sla(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: item lines handed to the carrier, and how many after their shipping limit date.

    Lines are distinct (order, line) pairs of orders whose current row has a carrier date; a line
    is late when the carrier date is after its ``shipping_limit_date`` (full timestamps).
    """
    handed = (
        current_orders(orders, "order_delivered_carrier_date")
        .filter(F.col("order_delivered_carrier_date").isNotNull())
    )
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    return (
        item_lines(items, "seller_id", "shipping_limit_date")
        .join(handed, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("shipped_lines"),
            F.sum(F.coalesce(late, F.lit(False)).cast("long")).alias("late_lines"),
            F.avg(
                F.timestamp_diff("SECOND", F.col("shipping_limit_date"), F.col("order_delivered_carrier_date"))
                / F.lit(3600.0)
            ).alias("avg_hours_past_limit"),
        )
        .withColumn("late_pct", percent("late_lines", "shipped_lines"))
        .select("seller_id", "shipped_lines", "late_lines", "late_pct", "avg_hours_past_limit")
        .orderBy("seller_id")
    )


SELLER_SHIPPING_SLA_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
l AS (SELECT DISTINCT order_id, order_item_id, seller_id, shipping_limit_date FROM order_items),
x AS (SELECT l.seller_id, l.shipping_limit_date, cur.order_delivered_carrier_date AS c
      FROM l JOIN cur USING (order_id) WHERE cur.order_delivered_carrier_date IS NOT NULL)
SELECT seller_id, count(*) AS shipped_lines, count(*) FILTER (WHERE c > shipping_limit_date) AS late_lines,
  CAST(((2 * count(*) FILTER (WHERE c > shipping_limit_date) * 10000 + count(*)) // (2 * count(*))) / 100.0
       AS DECIMAL(38,2)) AS late_pct,
  avg((epoch(c) - epoch(shipping_limit_date)) / 3600.0) AS avg_hours_past_limit
FROM x GROUP BY 1 ORDER BY 1
"""


def seller_repeat_customers(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: people who bought from it, those who did so in two or more distinct orders,
    and their share of its buyers.

    Orders are current rows linked to their person through the customer row; each (seller, person)
    pair is reduced to its distinct orders first, so a busy seller is counted from one row per buyer.
    """
    people = (
        current_orders(orders, "customer_id")
        .join(customer_rows(customers, "customer_unique_id"), "customer_id", "inner")
        .select("order_id", "customer_unique_id")
    )
    per_buyer = (
        item_lines(items, "seller_id")
        .select("seller_id", "order_id")
        .distinct()
        .join(people, "order_id", "inner")
        .groupBy("seller_id", "customer_unique_id")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    return (
        per_buyer.groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum((F.col("_orders") >= 2).cast("long")).alias("repeat_buyers"),
        )
        .withColumn("repeat_pct", percent("repeat_buyers", "buyers"))
        .orderBy("seller_id")
    )


SELLER_REPEAT_CUSTOMERS_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
p AS (SELECT cur.order_id, c.customer_unique_id FROM cur
      JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers) c USING (customer_id)),
b AS (SELECT s.seller_id, p.customer_unique_id, count(*) AS n
      FROM (SELECT DISTINCT seller_id, order_id FROM order_items) s JOIN p USING (order_id) GROUP BY 1, 2)
SELECT seller_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
  CAST(((2 * count(*) FILTER (WHERE n >= 2) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(38,2))
    AS repeat_pct
FROM b GROUP BY 1 ORDER BY 1
"""
