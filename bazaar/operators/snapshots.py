"""Current state of each order from raw snapshots, and distinct views of the other raw tables.

An order is exported several times as it advances; stale snapshots and exact repeats remain in
the raw table. The current row of an order is the snapshot whose latest known event is the
greatest; ties go to the snapshot with more known events, then to the greatest status in binary
order, then (for determinism) to the greatest remaining columns. The rule is a maximum, so it is
idempotent and order-independent: merging the same rows again, or in other batches, gives the
same table, and it is computed as one grouped aggregate with map-side partial maxima.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.sources.schemas import SCHEMAS

ORDER_COLUMNS = [f.name for f in SCHEMAS["shop_orders"].fields]
EVENT_COLUMNS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
]


def snapshot_rank(prefix: str = "") -> list[Column]:
    """Fields ordering snapshots of one order, most advanced last."""
    events = [F.col(prefix + c) for c in EVENT_COLUMNS]
    latest = F.greatest(*events)
    known = sum((e.isNotNull().cast("int") for e in events), F.lit(0))
    return [latest.alias("_latest"), known.alias("_known")]


def current_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """One row per ``order_id``: its most advanced snapshot, with ``columns`` of it unchanged.

    Without ``columns`` all eight are kept. Name those that are needed: the others are then neither
    shuffled nor, unless the rule itself looks at them, read.
    """
    kept = [c for c in ORDER_COLUMNS if c != "order_id" and (c in columns or not columns)]
    best = F.max(F.struct(*snapshot_rank(), "order_status", *[c for c in kept if c != "order_status"]))
    return orders.groupBy("order_id").agg(best.alias("_best")).select("order_id", *[f"_best.{c}" for c in kept])


def merge_order_snapshots(current: DataFrame | None, snapshots: DataFrame) -> DataFrame:
    """Merge new ``snapshots`` into a ``current`` orders table (or start one when ``None``)."""
    rows = snapshots.select(*ORDER_COLUMNS)
    if current is not None:
        rows = current.select(*ORDER_COLUMNS).unionByName(rows)
    return current_orders(rows)


CURRENT_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
               order_delivered_customer_date) DESC NULLS LAST,
      (order_purchase_timestamp IS NOT NULL)::INT + (order_approved_at IS NOT NULL)::INT
        + (order_delivered_carrier_date IS NOT NULL)::INT
        + (order_delivered_customer_date IS NOT NULL)::INT DESC,
      order_status DESC NULLS LAST, customer_id DESC NULLS LAST,
      order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
      order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST,
      order_estimated_delivery_date DESC NULLS LAST) AS rn
  FROM shop_orders
) WHERE rn = 1
"""


def item_lines(items: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct (``order_id``, ``order_item_id``) item line, with ``columns``.

    Rows equal in those two keys are copies, so a distinct over the keys and the wanted columns
    removes exactly the repeats (a hash aggregate on all selected columns).
    """
    keep = ["order_id", "order_item_id"] + [c for c in columns if c not in ("order_id", "order_item_id")]
    return items.select(*keep).distinct()


def distinct_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct (``review_id``, ``order_id``), with ``columns``."""
    keep = ["review_id", "order_id"] + [c for c in columns if c not in ("review_id", "order_id")]
    return reviews.select(*keep).distinct()


def customer_rows(customers: DataFrame, *columns: str) -> DataFrame:
    """One row per ``customer_id`` (rows equal in it are copies), with ``columns``."""
    keep = ["customer_id"] + [c for c in columns if c != "customer_id"]
    return customers.select(*keep).distinct()


def order_people(customers: DataFrame, current: DataFrame, *columns: str) -> DataFrame:
    """Current orders with their person (``customer_unique_id``); orders without one drop out."""
    return current.select("order_id", "customer_id", *columns).join(
        customer_rows(customers, "customer_unique_id"), "customer_id", "inner"
    )


# Distinct item lines and customer rows, as the analyses above deduplicate them.
ITEM_LINES_SQL = "SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value FROM order_items"
CUSTOMER_ROWS_SQL = (
    "SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state "
    "FROM shop_customers"
)
