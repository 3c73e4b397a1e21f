"""How long orders stay undelivered, with those still on their way counted fairly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bazaar.functions import calendar_days
from bazaar.operators.snapshots import CURRENT_ORDERS_SQL, CUSTOMER_ROWS_SQL, EVENT_COLUMNS, current_orders, customer_rows


def delivery_time_survival(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state, the share of orders still undelivered after each number of days (Kaplan-Meier).

    Leaving out open orders would make deliveries look faster than they are. They count as undelivered until
    the last event in the data, and from then on neither way. Canceled and unavailable orders, delivered ones
    without a delivery date and deliveries before the purchase are left out. One row per state and number of
    days at which an order arrived.

    Orders are counted per state and number of days first; the curve is then worked out on those few rows.
    """
    delivered = F.col("order_delivered_customer_date")
    last = orders.agg(F.max(F.greatest(*EVENT_COLUMNS))).first()[0]
    end = F.lit(last and str(last)).cast("timestamp_ntz")
    counted = (
        current_orders(orders, "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date")
        .filter(~F.col("order_status").isin("canceled", "unavailable") & ((F.col("order_status") != "delivered") | delivered.isNotNull()))
        .filter(delivered.isNull() | (delivered >= F.col("order_purchase_timestamp")))
        .join(customer_rows(customers, "customer_state"), "customer_id")
        .groupBy("customer_state", calendar_days("order_purchase_timestamp", F.coalesce(delivered, end)).alias("days"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count(delivered).alias("delivered"))
    )
    later = Window.partitionBy("customer_state").orderBy(F.desc("days"))
    earlier = Window.partitionBy("customer_state").orderBy("days")
    return (
        counted.withColumn("at_risk", F.sum("orders").over(later))
        .filter("delivered > 0")
        .withColumn("undelivered_share", F.product(1 - F.col("delivered") / F.col("at_risk")).over(earlier))
        .select("customer_state", "days", "at_risk", "delivered", "undelivered_share")
        .orderBy("customer_state", "days")
    )


DELIVERY_TIME_SURVIVAL_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
x AS (
  SELECT customer_state, order_delivered_customer_date IS NOT NULL AS arrived,
         CAST(coalesce(order_delivered_customer_date, (SELECT max(greatest(order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date)) FROM shop_orders)) AS DATE) - CAST(order_purchase_timestamp AS DATE) AS days
  FROM cur JOIN ({CUSTOMER_ROWS_SQL}) USING (customer_id)
  WHERE order_status NOT IN ('canceled', 'unavailable') AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)
    AND (order_delivered_customer_date IS NULL OR order_delivered_customer_date >= order_purchase_timestamp)
), g AS (SELECT customer_state, days, count(*) AS n, count(*) FILTER (WHERE arrived) AS delivered FROM x GROUP BY 1, 2),
r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY customer_state ORDER BY days DESC) AS BIGINT) AS at_risk FROM g)
SELECT customer_state, CAST(days AS INTEGER), at_risk, delivered,
       product(1 - delivered / at_risk) OVER (PARTITION BY customer_state ORDER BY days) AS undelivered_share
FROM r WHERE delivered > 0 ORDER BY 1, 2
"""
