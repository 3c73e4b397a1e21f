"""Backlog, delivery promise and freight bands on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from bazaar.operators import delivery
from tests.golden import frame, ts


def orders(spark):
    rows = [
        ("o1", "c1", "delivered", "2024-01-01 10:00:00", "2024-01-03 09:00:00", "2024-01-02 00:00:00"),
        ("o2", "c2", "shipped", "2024-01-02 10:00:00", None, "2024-01-04 00:00:00"),
        ("o3", "c3", "canceled", "2024-01-01 10:00:00", None, "2024-01-02 00:00:00"),
        ("o4", "c1", "delivered", "2024-01-04 10:00:00", "2024-01-04 20:00:00", "2024-01-09 00:00:00"),
        ("o5", "c1", "delivered", "2024-01-01 10:00:00", None, "2024-01-09 00:00:00"),
    ]
    names = ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    return frame(spark, "shop_orders", [dict(zip(names, [*r[:3], *map(ts, r[3:])])) for r in rows])


def test_daily_order_backlog(spark):
    found = [tuple(r) for r in delivery.daily_order_backlog(orders(spark)).collect()]
    # o1 is open on two days and overdue on the second; o2 from its purchase on, overdue on the last
    assert found == [(dt.date(2024, 1, 1), 1, 0), (dt.date(2024, 1, 2), 2, 1), (dt.date(2024, 1, 3), 1, 0), (dt.date(2024, 1, 4), 1, 1)]


def items(spark):
    rows = [("o1", 1, "p1", "s1", D("10.00")), ("o1", 2, "p1", "s1", D("5.00")), ("o4", 1, "p2", "s1", None), ("o9", 1, "p1", "s1", D("2.00"))]
    names = ("order_id", "order_item_id", "product_id", "seller_id", "freight_value")
    return frame(spark, "order_items", [dict(zip(names, r)) for r in [*rows, rows[0]]])


def places(spark):
    customers = frame(spark, "shop_customers", [{"customer_id": "c1", "customer_state": "AA", "customer_zip_code_prefix": "00001"}])
    sellers = frame(spark, "shop_sellers", [{"seller_id": "s1", "seller_state": "BB", "seller_zip_code_prefix": "00002"}])
    return customers, sellers


def test_delivery_promise_by_route(spark):
    found = [tuple(r) for r in delivery.delivery_promise_by_route(orders(spark), items(spark), *places(spark)).collect()]
    assert found == [("BB", "AA", 2, 2, D("3.00"), D("50.00"))]
