"""Days whose revenue is far from usual for their weekday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bazaar.functions import money, sum_of_pairs
from bazaar.operators.snapshots import CURRENT_ORDERS_SQL, ITEM_LINES_SQL, current_orders, item_lines


def _with_median(days: DataFrame, value: str, name: str, kind: str) -> DataFrame:
    """``days`` with the exact median of ``value`` among the days of the same ``weekday``."""
    place = F.row_number().over(Window.partitionBy("weekday").orderBy(value))
    size = F.count(F.lit(1)).over(Window.partitionBy("weekday"))
    # The middle value, or both of them where their number is even.
    middle = F.when(F.abs(2 * F.col("_place") - F.col("_size") - 1) <= 1, F.col(value))
    median: Column = F.sum(middle).over(Window.partitionBy("weekday")) / F.count(middle).over(Window.partitionBy("weekday"))
    return days.withColumn("_place", place).withColumn("_size", size).withColumn(name, median.cast(kind)).drop("_place", "_size")


def daily_revenue_outliers(orders: DataFrame, items: DataFrame, limit: float = 3.5) -> DataFrame:
    """Days with revenue far above or below the median of their weekday, such as sales peaks and outages.

    Revenue is price plus freight of delivered orders by purchase day; days without any count as 0. The
    ``score`` is the distance from the weekday's median in units of its typical distance (the median of the
    absolute differences, times 1 / 0.6745, which makes it a standard deviation for normal values). Medians, unlike
    means, are not moved by the very days that are looked for. Weekdays that never vary give no rows.

    Lines are summed per day first; the medians are taken over days, a few hundred for each weekday.
    """
    placed = current_orders(orders, "order_status", "order_purchase_timestamp").filter("order_status = 'delivered'")
    revenue = (
        item_lines(items, "price", "freight_value")
        .join(placed.select("order_id", F.to_date("order_purchase_timestamp").alias("day")), "order_id")
        .groupBy("day").agg(sum_of_pairs("price", "freight_value").alias("revenue"))
        .checkpoint()
    )
    every = revenue.agg(F.min("day").alias("a"), F.max("day").alias("b")).filter("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("day"))
    days = every.join(revenue, "day", "left").select("day", F.weekday("day").alias("weekday"), money(F.coalesce("revenue", F.lit(0))).alias("revenue"))
    days = _with_median(days, "revenue", "weekday_median", "decimal(38,3)").withColumn("_apart", F.abs(F.col("revenue") - F.col("weekday_median")))
    days = _with_median(days, "_apart", "_spread", "decimal(38,4)")
    score = 0.6745 * (F.col("revenue") - F.col("weekday_median")).cast("double") / F.col("_spread").cast("double")
    return (
        days.filter("_spread > 0").withColumn("score", score).filter(F.abs("score") > limit)
        .select("day", "revenue", "weekday_median", "score").orderBy("day")
    )


DAILY_REVENUE_OUTLIERS_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
r AS (SELECT CAST(order_purchase_timestamp AS DATE) AS day, sum(price + freight_value) AS revenue
      FROM ({ITEM_LINES_SQL}) JOIN cur USING (order_id) WHERE order_status = 'delivered' GROUP BY 1),
e AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM r), (SELECT max(day) FROM r), INTERVAL 1 DAY)) AS DATE) AS day),
d AS (SELECT day, dayofweek(day) AS w, CAST(coalesce(revenue, 0) * 100 AS BIGINT) AS cents FROM e LEFT JOIN r USING (day)),
m AS (SELECT w, median(cents) AS m FROM d GROUP BY 1),
s AS (SELECT w, median(abs(cents - m)) AS s FROM d JOIN m USING (w) GROUP BY 1)
SELECT day, CAST(cents / 100 AS DECIMAL(38,2)), CAST(m / 100 AS DECIMAL(38,3)), 0.6745 * (cents - m) / s AS score
FROM d JOIN m USING (w) JOIN s USING (w) WHERE s > 0 AND abs(0.6745 * (cents - m) / s) > 3.5 ORDER BY 1
"""
