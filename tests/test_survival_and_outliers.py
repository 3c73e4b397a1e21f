"""Undelivered shares and unusual days, worked out by hand on orders made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from bazaar.operators.outliers import daily_revenue_outliers
from bazaar.operators.survival import delivery_time_survival
from tests.golden import frame, money, ts


def test_open_orders_count_until_the_data_ends(spark):
    rows = [
        ("a", "delivered", "2020-01-01 12:00:00", "2020-01-03 01:00:00"),  # 2 days
        ("b", "delivered", "2020-01-01 00:00:00", "2020-01-03 23:00:00"),  # 2 days
        ("c", "shipped", "2020-01-08 00:00:00", None),  # open for 3 days when the data ends
        ("d", "delivered", "2020-01-01 00:00:00", "2020-01-06 00:00:00"),  # 5 days
        ("e", "shipped", "2020-01-01 00:00:00", "2020-01-11 09:00:00"),  # arrived after 10 days; the last event
        ("x1", "canceled", "2020-01-01 00:00:00", None), ("x2", "delivered", "2020-01-01 00:00:00", None),
        ("x3", "delivered", "2020-01-05 00:00:01", "2020-01-05 00:00:00"), ("other", "created", "2020-01-02 00:00:00", None),
    ]
    orders = [dict(order_id=o, customer_id=o, order_status=s, order_purchase_timestamp=ts(p), order_delivered_customer_date=ts(d)) for o, s, p, d in rows]
    customers = [dict(customer_id=o, customer_unique_id=o, customer_state="BB" if o == "other" else "AA") for o, *_ in rows]
    found = delivery_time_survival(frame(spark, "shop_orders", orders + orders[:2]), frame(spark, "shop_customers", customers)).collect()
    assert [tuple(r)[:4] for r in found] == [("AA", 2, 5, 2), ("AA", 5, 2, 1), ("AA", 10, 1, 1)]
    assert [r["undelivered_share"] for r in found] == pytest.approx([0.6, 0.3, 0.0])


def test_peaks_are_found_and_weekends_are_not(spark):
    day, orders, items = dt.datetime(2020, 1, 6), [], []  # a Monday
    for i in range(140):
        at = day + dt.timedelta(days=i)
        usual = (20 if at.weekday() >= 5 else 100) + i % 5
        value = {50: 900, 75: 0}.get(i, usual)  # a peak, and a day without any line
        orders.append(dict(order_id=f"o{i}", customer_id="c", order_status="delivered", order_purchase_timestamp=at + dt.timedelta(hours=23)))
        if value:
            items += [dict(order_id=f"o{i}", order_item_id=n, price=money(f"{value - 1}.00"), freight_value=money("1.00") if n == 1 else None) for n in (1, 2)]
    found = daily_revenue_outliers(frame(spark, "shop_orders", orders), frame(spark, "order_items", items + items[:9])).collect()
    assert [(r["day"], float(r["revenue"]), r["score"] > 0) for r in found] == [
        ((day + dt.timedelta(days=50)).date(), 900.0, True), ((day + dt.timedelta(days=75)).date(), 0.0, False)
    ]
    assert daily_revenue_outliers(frame(spark, "shop_orders", orders), frame(spark, "order_items", [])).count() == 0
