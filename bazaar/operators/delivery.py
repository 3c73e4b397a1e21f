"""Delivery performance and order timing over the current row of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bazaar.functions import (
    calendar_days,
    fractional_days,
    fractional_hours,
    month_start,
    percent,
    round_ratio,
    share_of_all,
)
from bazaar.operators.snapshots import (
    CURRENT_ORDERS_SQL,
    current_orders,
    customer_rows,
    distinct_reviews,
    item_lines,
)


def _late():
    """Delivered after the estimate, comparing full timestamps."""
    return F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")


def review_score_by_delivery_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean score and share of scores <= 2 per calendar days delivered after the estimate.

    Delay is negative for early deliveries. Orders are current rows with both dates known;
    reviews are distinct (review, order) pairs with a score.
    """
    delays = current_orders(orders, "order_delivered_customer_date", "order_estimated_delivery_date").filter(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    ).select(
        "order_id",
        calendar_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("delay_days"),
    )
    scored = distinct_reviews(reviews, "review_score").filter(F.col("review_score").isNotNull())
    return (
        scored.join(delays, "order_id", "inner")
        .groupBy("delay_days")
        .agg(
            F.count(F.lit(1)).alias("num_reviews"),
            F.sum("review_score").alias("_s"),
            F.sum((F.col("review_score") <= 2).cast("long")).alias("_low"),
        )
        .select(
            F.col("delay_days").cast("int").alias("delay_days"),
            "num_reviews",
            round_ratio("_s", "num_reviews").alias("avg_score"),
            percent("_low", "num_reviews").alias("pct_low"),
        )
        .orderBy("delay_days")
    )


def delivery_time_by_customer_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, mean days to deliver, and share delivered late."""
    delivered = current_orders(
        orders, "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
    ).filter(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    )
    return (
        delivered.join(customer_rows(customers, "customer_state"), "customer_id", "inner")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.avg(fractional_days("order_purchase_timestamp", "order_delivered_customer_date")).alias(
                "avg_delivery_days"
            ),
            F.sum(F.when(_late(), 1).otherwise(0)).cast("long").alias("late_orders"),
        )
        .withColumn("late_pct", percent("late_orders", "delivered_orders"))
        .orderBy(F.col("customer_state").asc_nulls_last())
    )


def late_delivery_rate_by_seller(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: delivered orders with its items, how many arrived late, and the share."""
    delivered = (
        current_orders(orders, "order_status", "order_delivered_customer_date", "order_estimated_delivery_date")
        .filter((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
        .select("order_id", F.coalesce(_late(), F.lit(False)).alias("late"))
    )
    per_seller_order = item_lines(items, "seller_id").select("seller_id", "order_id").distinct()
    return (
        per_seller_order.join(delivered, "order_id", "inner")
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.sum(F.col("late").cast("long")).alias("late_orders"))
        .withColumn("late_pct", percent("late_orders", "delivered_orders"))
        .orderBy(F.col("seller_id").asc_nulls_last())
    )


def delivery_stage_durations(orders: DataFrame) -> DataFrame:
    """Per purchase month: mean hours purchase to approval, approval to carrier, carrier to customer."""
    return (
        current_orders(
            orders, "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"
        )
        .groupBy(month_start("order_purchase_timestamp").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("num_orders"),
            F.avg(fractional_hours("order_purchase_timestamp", "order_approved_at")).alias("hours_to_approve"),
            F.avg(fractional_hours("order_approved_at", "order_delivered_carrier_date")).alias("hours_to_carrier"),
            F.avg(fractional_hours("order_delivered_carrier_date", "order_delivered_customer_date")).alias(
                "hours_to_customer"
            ),
        )
        .orderBy(F.col("month").asc_nulls_last())
    )


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Orders per purchase month and current status; stale snapshots and repeats do not count."""
    return (
        current_orders(orders, "order_status", "order_purchase_timestamp")
        .groupBy(month_start("order_purchase_timestamp").alias("month"), "order_status")
        .agg(F.count(F.lit(1)).alias("num_orders"))
        .orderBy(F.col("month").asc_nulls_last(), F.col("order_status").asc_nulls_last())
    )


def purchase_weekday_hour_heatmap(orders: DataFrame) -> DataFrame:
    """Orders per ISO weekday (1 Monday .. 7 Sunday) and hour of the stored purchase time."""
    ts = F.col("order_purchase_timestamp")
    return (
        current_orders(orders, "order_purchase_timestamp")
        .groupBy(
            ((F.dayofweek(ts) + 5) % 7 + 1).cast("int").alias("weekday"),
            F.hour(ts).cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("num_orders"))
        .withColumn("pct", share_of_all("num_orders"))
        .orderBy(F.col("weekday").asc_nulls_last(), F.col("hour").asc_nulls_last())
    )


_CUR = f"cur AS ({CURRENT_ORDERS_SQL})"

REVIEW_SCORE_BY_DELIVERY_DELAY_SQL = f"""
WITH {_CUR},
d AS (SELECT order_id, CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_estimated_delivery_date AS DATE)
                            AS INTEGER) AS delay_days
      FROM cur WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL),
r AS (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews WHERE review_score IS NOT NULL)
SELECT delay_days, count(*) AS num_reviews,
  CAST(((2 * sum(review_score) * 100 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(38,2)) AS avg_score,
  CAST(((2 * count(*) FILTER (WHERE review_score <= 2) * 10000 + count(*)) // (2 * count(*))) / 100.0
       AS DECIMAL(38,2)) AS pct_low
FROM r JOIN d USING (order_id) GROUP BY 1 ORDER BY 1
"""

DELIVERY_TIME_BY_CUSTOMER_STATE_SQL = f"""
WITH {_CUR},
c AS (SELECT DISTINCT customer_id, customer_state FROM shop_customers),
d AS (SELECT * FROM cur WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
SELECT customer_state, count(*) AS delivered_orders,
  avg((epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 86400.0) AS avg_delivery_days,
  count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
  CAST(((2 * count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) * 10000
         + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(38,2)) AS late_pct
FROM d JOIN c USING (customer_id) GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""

LATE_DELIVERY_RATE_BY_SELLER_SQL = f"""
WITH {_CUR},
d AS (SELECT order_id, coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS late
      FROM cur WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
s AS (SELECT DISTINCT seller_id, order_id FROM order_items)
SELECT seller_id, count(*) AS delivered_orders, count(*) FILTER (WHERE late) AS late_orders,
  CAST(((2 * count(*) FILTER (WHERE late) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(38,2)) AS late_pct
FROM s JOIN d USING (order_id) GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""

DELIVERY_STAGE_DURATIONS_SQL = f"""
WITH {_CUR}
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS month, count(*) AS num_orders,
  avg((epoch(order_approved_at) - epoch(order_purchase_timestamp)) / 3600.0) AS hours_to_approve,
  avg((epoch(order_delivered_carrier_date) - epoch(order_approved_at)) / 3600.0) AS hours_to_carrier,
  avg((epoch(order_delivered_customer_date) - epoch(order_delivered_carrier_date)) / 3600.0) AS hours_to_customer
FROM cur GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""

ORDER_STATUS_BY_MONTH_SQL = f"""
WITH {_CUR}
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS month, order_status, count(*) AS num_orders
FROM cur GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST
"""

PURCHASE_WEEKDAY_HOUR_HEATMAP_SQL = f"""
WITH {_CUR},
k AS (SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS weekday,
             CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour, count(*) AS num_orders FROM cur GROUP BY 1, 2)
SELECT weekday, hour, num_orders,
  CAST(((2 * num_orders * 10000 + sum(num_orders) OVER ()) // (2 * sum(num_orders) OVER ())) / 100.0
       AS DECIMAL(38,2)) AS pct
FROM k ORDER BY 1, 2
"""


def daily_order_backlog(orders: DataFrame) -> DataFrame:
    """Per calendar day: orders not yet delivered at its end, and those past their estimate.

    Canceled and unavailable orders are left out, as are delivered ones without a delivery date.
    Every order adds one on the first day it counts and takes it back on the day of its delivery;
    running sums over these daily changes, one row per day, give both figures.
    """
    status = F.coalesce("order_status", F.lit(""))
    day = lambda c: F.col(c).cast("date")
    current = current_orders(orders, "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date").filter(
        ~status.isin("canceled", "unavailable") & ~((status == "delivered") & F.col("order_delivered_customer_date").isNull())
        & F.col("order_purchase_timestamp").isNotNull()
    ).select(day("order_purchase_timestamp").alias("bought"), day("order_delivered_customer_date").alias("done"), day("order_estimated_delivery_date").alias("due"))
    late = F.when(F.col("due").isNotNull(), F.greatest("bought", "due"))
    change = lambda day, open_, overdue: F.struct(day.alias("day"), F.lit(open_).alias("open"), F.lit(overdue).alias("overdue"))
    changes = F.array(
        change(F.col("bought"), 1, 0),
        change(F.col("done"), -1, 0),
        change(F.when(F.coalesce(F.col("done") > late, F.lit(True)), late), 0, 1),
        change(F.when(F.col("done") > late, F.col("done")), 0, -1),
    )
    daily = (
        current.filter("done IS NULL OR done > bought").select(F.explode(changes).alias("c")).filter("c.day IS NOT NULL")
        .groupBy("c.day").agg(F.sum("c.open").alias("open"), F.sum("c.overdue").alias("overdue"))
    )
    days = current.agg(F.min("bought").alias("a"), F.max("bought").alias("b")).filter("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(so_far).cast("long")
    return days.join(daily, "day", "left").select("day", running("open").alias("open_orders"), running("overdue").alias("overdue_orders")).orderBy("day")


def delivery_promise_by_route(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, share: int = 95) -> DataFrame:
    """Per seller state and customer state: the days within which ``share`` percent of the orders
    arrive, next to the mean days promised and the percentage delivered late.

    An order counts once for each of its routes. Days are counted per route first, so a busy route
    is a few rows when its percentile is taken.
    """
    route = ["seller_state", "customer_state"]
    delivered = current_orders(
        orders, "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
    ).filter("order_status = 'delivered' AND order_delivered_customer_date >= order_purchase_timestamp")
    states = item_lines(items, "seller_id").select("order_id", "seller_id").distinct().join(
        sellers.select("seller_id", "seller_state").distinct(), "seller_id"
    ).select("order_id", "seller_state").distinct()
    facts = delivered.select(
        "order_id", "customer_id", calendar_days("order_purchase_timestamp", "order_delivered_customer_date").alias("days"),
        calendar_days("order_purchase_timestamp", "order_estimated_delivery_date").alias("promised"),
        F.coalesce(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False)).cast("int").alias("late"),
    ).join(customer_rows(customers, "customer_state"), "customer_id")
    by_days = states.join(facts, "order_id").groupBy(*route, "days").agg(
        F.count(F.lit(1)).alias("n"), F.sum("promised").alias("promised"), F.count("promised").alias("dated"), F.sum("late").alias("late")
    )
    whole = Window.partitionBy(*route)
    reached = F.sum("n").over(whole.orderBy("days")) * 100 >= F.sum("n").over(whole) * share
    return (
        by_days.withColumn("enough", F.when(reached, F.col("days")))
        .groupBy(*route)
        .agg(
            F.sum("n").alias("num_orders"), F.min("enough").alias("days_needed"),
            round_ratio(F.sum("promised"), F.sum("dated")).alias("avg_days_promised"), percent(F.sum("late"), F.sum("n")).alias("late_pct"),
        )
    )
