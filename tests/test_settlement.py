"""Payments split among sellers, on orders made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from bazaar.operators.settlement import split_payments_by_seller
from tests.golden import frame, money


def split(spark, lines, payments):
    """Lines are (order, number, seller, price, freight), payments (order, number, value)."""
    items = frame(spark, "order_items", [dict(order_id=o, order_item_id=n, seller_id=s, price=money(p), freight_value=money(f)) for o, n, s, p, f in lines])
    paid = frame(spark, "order_payments", [dict(order_id=o, payment_sequential=n, payment_value=money(v)) for o, n, v in payments])
    return {(r["order_id"], r["seller_id"]): r["amount"] for r in split_payments_by_seller(items, paid).collect()}


def test_cents_left_over_go_to_the_largest_fractions(spark):
    found = split(
        spark,
        [
            ("thirds", 1, "b", "1.00", "0.00"), ("thirds", 2, "a", "0.50", "0.50"), ("thirds", 3, "c", "1.00", "0.00"), ("thirds", 3, "c", "1.00", "0.00"),
            ("uneven", 1, "a", "1.00", "0.00"), ("uneven", 2, "b", "2.00", "0.00"), ("uneven", 3, "c", "4.00", None),
            ("free", 1, "a", "0.00", "0.00"), ("unpaid", 1, "a", "5.00", "1.00"),
            ("refund", 1, "a", "1.00", "0.00"), ("refund", 2, "b", "2.00", "0.00"),
        ],
        [
            ("thirds", 1, "0.50"), ("thirds", 2, "0.50"), ("thirds", 2, "0.50"), ("uneven", 1, "1.00"), ("free", 1, "7.77"),
            ("no lines", 1, "3.00"), ("no value", 1, None), ("refund", 1, "-1.00"),
        ],
    )
    assert found == {
        ("thirds", "a"): Decimal("0.34"), ("thirds", "b"): Decimal("0.33"), ("thirds", "c"): Decimal("0.33"),
        ("uneven", "a"): Decimal("0.33"), ("uneven", "b"): Decimal("0.67"), ("uneven", "c"): Decimal("0.00"),
        ("free", None): Decimal("7.77"), ("no lines", None): Decimal("3.00"), ("no value", None): Decimal("0.00"),
        ("refund", "a"): Decimal("-0.33"), ("refund", "b"): Decimal("-0.67"),
    }
    assert split(spark, [], []) == {}


def test_parts_add_up(spark):
    lines = [(f"o{i}", n, f"s{n % 4}", f"{(i * 37 + n * 11) % 97}.{n:02d}", "0.03") for i in range(60) for n in range(1, 2 + i % 9)]
    found = split(spark, lines, [(f"o{i}", 1, f"{i}.{i:02d}") for i in range(60)])
    for i in range(60):
        assert sum(v for (o, _), v in found.items() if o == f"o{i}") == Decimal(f"{i}.{i:02d}")
