"""What a person last said before ordering again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from bazaar.functions import calendar_days, month_start
from bazaar.operators.snapshots import CURRENT_ORDERS_SQL, CUSTOMER_ROWS_SQL, current_orders, distinct_reviews, order_people

_PERSON = "customer_unique_id"


def last_score_before_order(customers: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every order with the person's latest review of another order, written before this purchase.

    A review counts from the moment after its creation; of several created at once the greatest ``review_id``,
    then ``order_id``, is taken. Orders without a customer drop out, and those without an earlier review have
    nulls. Repeated rows change nothing.

    Reviews are looked up among those of the same person and month, and only then in the person's earlier months,
    of which no more than two reviews each are kept. The busiest account is so spread over as many groups as it
    has months. Both steps read the same events, which are shuffled once.
    """
    # Filters and a name of its own for the person let orders and reviews share the scans and shuffles of people.
    people = order_people(customers, current_orders(orders, "customer_id", "order_purchase_timestamp"), "order_purchase_timestamp")
    placed = people.filter(f"order_id IS NOT NULL AND {_PERSON} IS NOT NULL").select(
        "order_id", F.col(_PERSON).alias("person"), F.col("order_purchase_timestamp").alias("at")
    )
    review = F.struct(F.col("review_creation_date").alias("at"), "review_id", "order_id", "review_score")
    written = (
        distinct_reviews(reviews, "review_score", "review_creation_date")
        .join(placed.select("order_id", "person"), "order_id")
        .select("person", F.col("review_creation_date").alias("at"), review.alias("review"))
    )
    events = written.unionByName(placed, allowMissingColumns=True).filter("at IS NOT NULL").withColumn("month", month_start("at"))
    # An order stands before the reviews of the same moment, so it does not see them.
    by_time = [F.col("at"), F.col("review").asc_nulls_first(), F.col("order_id")]
    in_month = _with_past_reviews(events, Window.partitionBy("person", "month").orderBy(*by_time))

    months = in_month.groupBy("person", "month").agg(F.max("review").alias("review"), F.max("other").alias("other"))
    earlier = _with_past_reviews(months, Window.partitionBy("person").orderBy("month"), "other").filter("last IS NOT NULL").select(
        "person", "month", F.col("last").alias("earlier"), F.col("last_other").alias("earlier_other")
    )
    not_own = lambda column: F.when(F.col(f"{column}.order_id") != F.col("order_id"), F.col(column))
    found = F.coalesce(not_own("last"), F.col("last_other"), not_own("earlier"), F.col("earlier_other"))
    return in_month.filter("order_id IS NOT NULL").join(earlier, ["person", "month"], "left").withColumn("found", found).select(
        "order_id", F.col("person").alias(_PERSON), F.col("found.order_id").alias("reviewed_order_id"), F.col("found.review_id").alias("review_id"),
        F.col("found.review_score").alias("last_score"), calendar_days("found.at", "at").alias("days_since_review"),
    )


def _with_past_reviews(rows: DataFrame, by_time: WindowSpec, *others: str) -> DataFrame:
    """Add ``last``, the latest ``review`` of the rows before, and ``last_other``, the latest of any order but that one's.

    ``other`` is what a row's own review adds to the latter: the review before it, if of another order. Rows that
    stand for several reviews name the column with their own ``other``, which comes first.
    """
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    changed = F.when(F.col("last.order_id") != F.col("review.order_id"), F.col("last"))
    return (
        rows.withColumn("last", F.last("review", ignorenulls=True).over(before))
        .withColumn("other", F.coalesce(*others, changed))
        .withColumn("last_other", F.last("other", ignorenulls=True).over(before))
    )


LAST_SCORE_BEFORE_ORDER_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
p AS (SELECT order_id, customer_unique_id, order_purchase_timestamp AS at FROM cur JOIN ({CUSTOMER_ROWS_SQL}) USING (customer_id)),
r AS (SELECT DISTINCT review_id, order_id, review_score, review_creation_date, customer_unique_id FROM order_reviews JOIN p USING (order_id))
SELECT p.order_id, p.customer_unique_id, r.order_id AS reviewed_order_id, r.review_id, r.review_score AS last_score,
       CAST(CAST(p.at AS DATE) - CAST(r.review_creation_date AS DATE) AS INTEGER) AS days_since_review
FROM p LEFT JOIN r ON r.customer_unique_id = p.customer_unique_id AND r.order_id != p.order_id AND r.review_creation_date < p.at
QUALIFY row_number() OVER (PARTITION BY p.order_id ORDER BY r.review_creation_date DESC NULLS LAST, r.review_id DESC, r.order_id DESC) = 1
"""
