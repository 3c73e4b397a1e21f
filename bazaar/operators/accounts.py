"""People behind the orders: where they lived, how they came, and forgetting them on request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bazaar.functions import month_start, percent
from bazaar.operators.geo import with_folded_city
from bazaar.operators.lifecycle import repeat_purchase_gaps
from bazaar.operators.snapshots import CURRENT_ORDERS_SQL, CUSTOMER_ROWS_SQL, current_orders, customer_rows, order_people

_PERSON = "customer_unique_id"


def customer_address_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Where each person lived, told by their orders: one row per unbroken stay in a place.

    A place is a city (folded, so that spelling never makes a move) and its state. A stay begins with its first
    order and ends with the first from elsewhere; the last has no end. Returning to a place starts a new stay.
    Orders without a customer or city are left out.

    Orders are first put together per person and month; only the stays of each month are then ordered per person,
    where a stay that goes on from the month before is joined to it. So the busiest account is never sorted as a
    whole.
    """
    placed = current_orders(orders, "customer_id", "order_purchase_timestamp").join(
        customer_rows(customers, _PERSON, "customer_city", "customer_state"), "customer_id"
    )
    rows = with_folded_city(placed.filter(f"{_PERSON} IS NOT NULL AND customer_city IS NOT NULL"), "customer_city").select(
        _PERSON, month_start("order_purchase_timestamp").alias("month"), F.struct(F.col("order_purchase_timestamp").alias("at"), "order_id", "city", "customer_state").alias("order")
    )
    place = lambda order: F.struct(F.col(f"{order}.city"), F.col(f"{order}.customer_state"))
    moves = lambda order: (F.col("_previous").isNull() | (place(order) != place("_previous"))).cast("int")
    in_month = Window.partitionBy(_PERSON, "month").orderBy("order")
    stays = (
        rows.withColumn("_previous", F.lag("order").over(in_month))
        .withColumn("_stay", F.sum(moves("order")).over(in_month))
        .groupBy(_PERSON, "month", "_stay").agg(F.min("order").alias("first"), F.count(F.lit(1)).alias("n"))
    )
    by_time = Window.partitionBy(_PERSON).orderBy("month", "_stay")
    periods = (
        stays.withColumn("_previous", F.lag("first").over(by_time))
        .filter("month IS NOT NULL")  # orders without a time only tell where the person lived before
        .withColumn("period", F.sum(moves("first")).over(by_time).cast("int"))
        .groupBy(_PERSON, "period").agg(F.min("first").alias("first"), F.sum("n").alias("num_orders"))
    )
    until = F.lead("first.at").over(Window.partitionBy(_PERSON).orderBy("period"))
    return periods.select(
        _PERSON, "period", "first.city", "first.customer_state", F.col("first.at").alias("valid_from"), until.alias("valid_to"), "num_orders"
    )


def signup_funnel_by_channel(accounts: DataFrame, customers: DataFrame, orders: DataFrame, quick_days: int = 30, repeat_days: int = 180) -> DataFrame:
    """Per sign-up month and channel: accounts, buyers, quick buyers and buyers who came back.

    Quick buyers placed their first order under ``quick_days`` after signing up, or before; repeat buyers their
    second under ``repeat_days`` after the first. Unknown channels form a group of their own, and people without
    an account drop out.
    """
    people = order_people(customers, current_orders(orders, "customer_id", "order_purchase_timestamp"), "order_purchase_timestamp")
    first = people.groupBy(_PERSON).agg(F.min(F.struct(F.col("order_purchase_timestamp").alias("at"), "order_id")).alias("first"))
    second = repeat_purchase_gaps(customers, orders).select(F.col("previous_order_id").alias("_first_order"), (F.col("days_since_previous") < repeat_days).alias("again"))
    buyers = first.join(second, F.col("first.order_id") == F.col("_first_order"), "left").select(_PERSON, "first.at", "again")
    quick = F.timestamp_diff("SECOND", F.col("signed_up_at"), F.col("at")) < quick_days * 86400
    count = lambda condition: F.sum(F.coalesce(condition, F.lit(False)).cast("long"))
    return (
        accounts.select(_PERSON, "signed_up_at", "signup_channel").distinct()
        .join(buyers, _PERSON, "left")
        .groupBy(month_start("signed_up_at").alias("signup_month"), "signup_channel")
        .agg(F.count(F.lit(1)).alias("accounts"), F.count("at").alias("buyers"), count(quick).alias("quick_buyers"), count(F.col("again")).alias("repeat_buyers"))
        .withColumn("repeat_pct", percent("repeat_buyers", "buyers"))
        .orderBy("signup_month", F.col("signup_channel").asc_nulls_last())
    )


SIGNUP_FUNNEL_BY_CHANNEL_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL}),
p AS (SELECT customer_unique_id, order_purchase_timestamp AS moment,
             row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS n
      FROM cur JOIN ({CUSTOMER_ROWS_SQL}) USING (customer_id)),
b AS (SELECT customer_unique_id, min(moment) FILTER (WHERE n = 1) AS one, min(moment) FILTER (WHERE n = 2) AS two FROM p WHERE n <= 2 GROUP BY 1),
g AS (SELECT CAST(date_trunc('month', signed_up_at) AS TIMESTAMP) AS signup_month, signup_channel, count(*) AS accounts, count(one) AS buyers,
             count(*) FILTER (WHERE epoch(one) - epoch(signed_up_at) < 30 * 86400) AS quick_buyers,
             count(*) FILTER (WHERE epoch(two) - epoch(one) < 180 * 86400) AS repeat_buyers
      FROM shop_accounts LEFT JOIN b USING (customer_unique_id) GROUP BY 1, 2)
SELECT *, CASE WHEN buyers > 0 THEN CAST(((2 * repeat_buyers * 10000 + buyers) // (2 * buyers)) / 100.0 AS DECIMAL(38,2)) END AS repeat_pct
FROM g ORDER BY 1, 2 NULLS LAST
"""


def marked_for_erasure(accounts: DataFrame, customers: DataFrame, orders: DataFrame, reviews: DataFrame) -> dict[str, DataFrame]:
    """The tables with personal data, with ``erased`` telling the rows of people who asked for erasure."""
    people = accounts.filter("erasure_requested_at IS NOT NULL").select(_PERSON).distinct().withColumn("erased", F.lit(True))
    mark = lambda rows, keys, key: rows.join(keys, key, "left").select(*rows.columns, F.coalesce("erased", F.lit(False)).alias("erased"))
    theirs = mark(customers, people, _PERSON)
    ids = theirs.filter("erased").select("customer_id").distinct()
    their_orders = orders.select("order_id", "customer_id").join(ids, "customer_id").select("order_id").distinct().withColumn("erased", F.lit(True))
    return {"shop_accounts": mark(accounts, people, _PERSON), "shop_customers": theirs, "order_reviews": mark(reviews, their_orders, "order_id")}


def without_personal_data(marked: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The marked tables after erasure: accounts go, customers lose their place and identity, reviews their text.

    All other rows and values stay, so revenue per state and review scores don't change.
    """
    blank = lambda column, value=None: F.when(~F.col("erased"), F.col(column)).otherwise(F.lit(None) if value is None else F.col(value)).alias(column)
    blanked = {
        "shop_customers": {"customer_zip_code_prefix": None, "customer_city": None, _PERSON: "customer_id"},
        "order_reviews": {"review_comment_title": None, "review_comment_message": None},
    }
    out = {"shop_accounts": marked["shop_accounts"].filter("NOT erased").drop("erased")}
    for name, columns in blanked.items():
        rows = marked[name]
        out[name] = rows.select(*[blank(c, columns[c]) if c in columns else F.col(c) for c in rows.columns if c != "erased"])
    return out
