"""Products classed by their share of revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import percent, total
from bazaar.functions.ordering import with_running_total
from bazaar.operators.snapshots import ITEM_LINES_SQL, item_lines


def product_abc_classes(items: DataFrame, a_limit: int = 80, b_limit: int = 95) -> DataFrame:
    """Every sold product with its revenue rank, cumulative share and class.

    Products are ranked by revenue (item price), ties by ``product_id``. A product is in class A if those before
    it hold under ``a_limit`` percent of all revenue, in B under ``b_limit``, else in C; so the product that
    crosses a limit still belongs to the better class. Without any revenue all are in C. Repeated lines count once.
    """
    sold = item_lines(items, "product_id", "price").groupBy("product_id").agg(F.coalesce(total("price"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    ranked = with_running_total(sold, [F.desc("revenue"), F.col("product_id")], "revenue")
    whole = F.lit(ranked.agg(F.sum("revenue")).first()[0] or 0).cast("decimal(38,2)")
    under = lambda limit: F.col("before") * 100 < whole * limit
    return ranked.select(
        "product_id", (F.col("position") + 1).alias("revenue_rank"), "revenue",
        percent(F.col("before") + F.col("revenue"), whole).alias("cumulative_pct"),
        F.when((whole != 0) & under(a_limit), "A").when((whole != 0) & under(b_limit), "B").otherwise("C").alias("class"),
    )


PRODUCT_ABC_CLASSES_SQL = f"""
WITH p AS (SELECT product_id, CAST(coalesce(sum(price), 0) * 100 AS HUGEINT) AS cents FROM ({ITEM_LINES_SQL}) GROUP BY 1),
r AS (SELECT *, row_number() OVER w AS revenue_rank, CAST(sum(cents) OVER w AS HUGEINT) AS upto, CAST(sum(cents) OVER () AS HUGEINT) AS whole
      FROM p WINDOW w AS (ORDER BY cents DESC, product_id ROWS UNBOUNDED PRECEDING))
SELECT product_id, revenue_rank, CAST(cents / 100 AS DECIMAL(38,2)) AS revenue,
       CASE WHEN whole != 0 THEN CAST(((2 * 10000 * upto + whole) // (2 * whole)) / 100.0 AS DECIMAL(38,2)) END AS cumulative_pct,
       CASE WHEN whole = 0 THEN 'C' WHEN (upto - cents) * 100 < whole * 80 THEN 'A' WHEN (upto - cents) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS class
FROM r
"""
