"""The analyses on the hand-made dataset, rows and order compared with hand-worked results."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from bazaar.operators import categories, sellers
from tests.golden import golden


@pytest.fixture(scope="module")
def g(spark):
    return golden(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_categories(g):
    assert rows(categories.top_categories_by_revenue(g["items"], g["products"], g["categories"])) == [
        (None, 2, D("45.01"), D("22.51")), ("home", 2, D("30.00"), D("10.00")), ("books", 1, D("20.01"), D("20.01"))]
    assert rows(categories.top_categories_by_orders(g["items"], g["products"], g["categories"])) == [
        ("home", 2), (None, 2), ("books", 1)]
    assert rows(categories.top_categories_by_orders(g["items"], g["products"], g["categories"], n=1)) == [("home", 2)]
    assert rows(categories.most_reviewed_products(g["items"], g["reviews"], g["products"], g["categories"])) == [
        ("p1", "home", 5, D("2.20")), ("p2", "books", 2, D("2.50")), ("p3", None, 1, D("1.00"))]


def test_sellers(g):
    assert rows(sellers.top_sellers(g["sellers"], g["items"], g["reviews"])) == [
        ("s2", "beta", "RJ", 2, D("80.02"), D("2.00")), ("s1", "alfa", "SP", 2, D("50.00"), D("2.20")),
        ("s3", "alfa", "SP", 1, D("5.01"), None)]
    assert rows(sellers.seller_state_breakdown(g["sellers"], g["items"])) == [
        ("RJ", 1, 2, D("60.01")), ("SP", 2, 3, D("35.01"))]
    assert rows(sellers.poorly_rated_sellers(g["sellers"], g["items"], g["reviews"], min_reviews=3)) == [
        ("s2", "RJ", 3, D("2.00"), D("80.02")), ("s1", "SP", 5, D("2.20"), D("50.00"))]
    assert rows(sellers.poorly_rated_sellers(g["sellers"], g["items"], g["reviews"])) == []


def test_rounded_mean_below_threshold_still_qualifies(spark, g):
    from tests.golden import frame

    # 249 scores of 3 and one of 2: mean 2.996, shown as 3.00, still below 3
    items = frame(spark, "order_items", [dict(order_id=f"q{i}", order_item_id=1, product_id="p1", seller_id="s9",
                                              price=D("1.00")) for i in range(250)])
    revs = frame(spark, "order_reviews", [dict(review_id=f"v{i}", order_id=f"q{i}", review_score=3 if i else 2)
                                          for i in range(250)])
    sel = frame(spark, "shop_sellers", [dict(seller_id="s9", seller_state="SP")])
    assert rows(sellers.poorly_rated_sellers(sel, items, revs)) == [("s9", "SP", 250, D("3.00"), D("250.00"))]


def test_review_thresholds_and_null_cases(spark, g):
    from tests.golden import frame

    def seller_rows(seller, n, score, price="1.00"):
        items = [dict(order_id=f"{seller}-{i}", order_item_id=1, product_id="p1", seller_id=seller,
                      price=D(price) if price else None) for i in range(n)]
        revs = [dict(review_id=f"{seller}-r{i}", order_id=f"{seller}-{i}", review_score=score) for i in range(n)]
        return items, revs

    items, revs = [], []
    for seller, n, score in (("nine", 9, 1), ("ten", 10, 1), ("threes", 10, 3)):
        i, r = seller_rows(seller, n, score)
        items += i
        revs += r
    sel = frame(spark, "shop_sellers", [dict(seller_id=s, seller_state="SP") for s in ("nine", "ten", "threes")])
    got = rows(sellers.poorly_rated_sellers(sel, frame(spark, "order_items", items), frame(spark, "order_reviews", revs)))
    assert got == [("ten", "SP", 10, D("1.00"), D("10.00"))]

    # A seller whose prices are all NULL sorts first in top_sellers, with a NULL revenue.
    nulls, _ = seller_rows("s9", 1, 5, price=None)
    with_null = g["items"].unionByName(frame(spark, "order_items", nulls))
    sel = g["sellers"].unionByName(frame(spark, "shop_sellers", [dict(seller_id="s9", seller_city="x", seller_state="SP")]))
    first = rows(sellers.top_sellers(sel, with_null, g["reviews"]))[0]
    assert first[0] == "s9" and first[4] is None

    # A review without an id changes the mean score of a product but not its review count.
    extra = frame(spark, "order_reviews", [dict(review_id=None, order_id="o2", review_score=5)])
    got = rows(categories.most_reviewed_products(g["items"], g["reviews"].unionByName(extra), g["products"],
                                                 g["categories"]))
    assert got[0] == ("p1", "home", 5, D("2.67"))  # pair scores 1, 4, 1, 4, 1 and 5
