"""Settling payments with sellers: what was paid for an order, shared out to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from bazaar.operators.snapshots import ITEM_LINES_SQL, item_lines

_CENTS = T.DecimalType(38, 0)


def _cents(amount: str):
    return (F.col(amount) * 100).cast(_CENTS)


def split_payments_by_seller(items: DataFrame, payments: DataFrame) -> DataFrame:
    """The part of each order's payments that belongs to each of its sellers.

    Payments are split by the value (price plus freight) of the sellers' lines. Every share is rounded down to
    the cent, and the cents left over go to the largest cut-off fractions, ties to the smaller ``seller_id``, so
    the parts add up to the payments exactly. An order without lines, or whose lines are worth nothing, keeps
    its payments in one row without a seller. Orders without payments give no row; repeated rows count once.

    Payments and lines are both summed per order before they meet, and only an order's own sellers are ranked.
    """
    paid = (
        payments.select("order_id", "payment_sequential", "payment_value").distinct()
        .groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
        .select("order_id", F.coalesce(_cents("paid"), F.lit(0).cast(_CENTS)).alias("paid"))
    )
    order = Window.partitionBy("order_id")
    worth = (
        item_lines(items, "seller_id", "price", "freight_value")
        .groupBy("order_id", "seller_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("worth"))
        .select("order_id", "seller_id", F.coalesce(_cents("worth"), F.lit(0).cast(_CENTS)).alias("worth"))
        .withColumn("whole", F.sum("worth").over(order).cast(_CENTS))
        .filter("whole > 0")
    )
    exact = (F.col("paid") * F.col("worth")).cast(_CENTS)
    rest = F.pmod(exact, F.col("whole")).cast(_CENTS)
    shares = (
        paid.join(worth, "order_id", "left")
        .withColumn("rest", rest)
        .withColumn("share", F.when(F.col("whole").isNull(), F.col("paid")).otherwise(F.call_function("div", exact - rest, F.col("whole")).cast(_CENTS)))
        .withColumn("left", F.col("paid") - F.sum("share").over(order))
        .withColumn("turn", F.row_number().over(order.orderBy(F.col("rest").desc(), "seller_id")))
    )
    cents = F.col("share") + F.when(F.col("turn") <= F.col("left"), 1).otherwise(0)
    return shares.select("order_id", "seller_id", (cents.cast(T.DecimalType(36, 0)) / 100).cast("decimal(38,2)").alias("amount"))


SPLIT_PAYMENTS_BY_SELLER_SQL = f"""
WITH paid AS (
  SELECT order_id, CAST(coalesce(sum(payment_value), 0) * 100 AS HUGEINT) AS paid
  FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments) GROUP BY 1
), worth AS (
  SELECT order_id, seller_id, CAST(coalesce(sum(price + freight_value), 0) * 100 AS HUGEINT) AS worth
  FROM ({ITEM_LINES_SQL}) GROUP BY 1, 2
), whole AS (
  SELECT order_id, CAST(sum(worth) AS HUGEINT) AS whole FROM worth GROUP BY 1 HAVING sum(worth) > 0
), share AS (
  SELECT *, ((paid * worth) % whole + whole) % whole AS rest FROM paid JOIN whole USING (order_id) JOIN worth USING (order_id)
), ranked AS (
  SELECT *, (paid * worth - rest) // whole AS cents, row_number() OVER (PARTITION BY order_id ORDER BY rest DESC, seller_id) AS turn
  FROM share
)
SELECT order_id, seller_id,
       CAST((cents + CASE WHEN turn <= paid - sum(cents) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END) AS DECIMAL(36, 0)) / 100 AS amount
FROM ranked
UNION ALL
SELECT order_id, NULL, CAST(paid AS DECIMAL(36, 0)) / 100 FROM paid WHERE order_id NOT IN (SELECT order_id FROM whole)
"""
