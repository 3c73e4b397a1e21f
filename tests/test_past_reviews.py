"""The last review before an order, worked out by hand and by plain Python on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

from bazaar.operators.past_reviews import last_score_before_order
from bazaar.sources import load_dataset
from tests.conftest import data_root
from tests.golden import frame, ts


def found(spark, orders, reviews):
    """Orders are (order, person, purchase), reviews (review, order, score, creation)."""
    made = last_score_before_order(
        frame(spark, "shop_customers", [dict(customer_id=f"c-{o}", customer_unique_id=p) for o, p, _ in orders if p]),
        frame(spark, "shop_orders", [dict(order_id=o, customer_id=f"c-{o}", order_status="created", order_purchase_timestamp=at) for o, p, at in orders]),
        frame(spark, "order_reviews", [dict(review_id=r, order_id=o, review_score=s, review_creation_date=at) for r, o, s, at in reviews]),
    ).collect()
    assert len(made) == len({r["order_id"] for r in made})
    return {r["order_id"]: tuple(r)[2:] for r in made}


def test_ties_own_reviews_and_months(spark):
    orders = [("a", "u", ts("2020-01-01 10:00:00")), ("b", "u", ts("2020-01-20 00:00:00")), ("c", "u", ts("2020-03-05 00:00:01")), ("d", "v", ts("2020-03-05 00:00:01")), ("e", None, ts("2020-04-01 00:00:00"))]
    reviews = [
        ("r1", "a", 1, ts("2020-01-05 00:00:00")), ("r2", "a", 4, ts("2020-01-05 00:00:00")), ("r2", "a", 4, ts("2020-01-05 00:00:00")),
        ("r3", "a", 5, ts("2020-01-20 00:00:00")),  # at the very moment of b, so too late for it
        ("r4", "c", 2, ts("2020-02-01 00:00:00")), ("r5", "c", 2, ts("2020-03-01 00:00:00")),  # c was reviewed before its purchase
        ("r6", "gone", 2, ts("2020-01-01 00:00:00")),
    ]
    nothing = (None,) * 4
    assert found(spark, orders, reviews) == {"a": nothing, "b": ("a", "r2", 4, 15), "c": ("a", "r3", 5, 45), "d": nothing}
    assert found(spark, [], []) == {}


def test_equals_a_search_of_all_reviews(spark):
    rng, start = random.Random(2), dt.datetime(2021, 1, 1)
    orders = [(f"o{i}", f"u{rng.choice([0, 0, 0, 1, 2, 3])}", start + dt.timedelta(days=rng.randrange(150), hours=rng.choice([0, 9]))) for i in range(150)]
    reviews = [(f"r{rng.randrange(200)}", f"o{rng.randrange(150)}", rng.randint(1, 5), start + dt.timedelta(days=rng.randrange(150))) for _ in range(250)]
    reviews = list({(r, o): (r, o, s, at) for r, o, s, at in reviews}.values())
    person = {o: p for o, p, _ in orders}
    expected = {}
    for o, p, at in orders:
        past = [(w, r, q, s) for r, q, s, w in reviews if person[q] == p and q != o and w < at]
        w, r, q, s = max(past, default=(None,) * 4)
        expected[o] = (q, r, s, w and (at.date() - w.date()).days)
    assert found(spark, orders, reviews) == expected


def test_rows_without_keys_or_times(spark):
    customers = [dict(customer_id=c, customer_unique_id=p) for c, p in (("a", "u"), ("b", "u"), ("b", "u"), ("c", None), ("d", "u"), ("e", "u"))]
    day = "2020-01-0{} 00:00:00".format
    orders = [dict(order_id=o, customer_id=c, order_status="created", order_purchase_timestamp=at and ts(at)) for o, c, at in (
        ("a", "a", day(1)), ("b", "b", day(9)), ("b", "b", day(9)), ("c", "c", day(9)), ("d", "d", None), (None, "e", day(8)), ("f", None, day(8)),
    )]
    reviews = [dict(review_id=r, order_id=o, review_score=s, review_creation_date=at and ts(at)) for r, o, s, at in (
        ("r1", "a", 5, None), ("r2", "a", None, day(2)), ("r2", "a", None, day(2)), ("r3", None, 1, day(5)), ("r4", "c", 1, day(5)), ("r5", "d", 3, day(4)),
    )]
    tables = [frame(spark, name, rows) for name, rows in (("shop_customers", customers), ("shop_orders", orders), ("order_reviews", reviews))]
    assert sorted(map(tuple, last_score_before_order(*tables).collect())) == [("a", "u", None, None, None, None), ("b", "u", "d", "r5", 3, 5)]


def test_reads_each_table_once(spark, plans_for_size):
    t = load_dataset(spark, os.path.join(data_root(), "sf0.01"))
    made = last_score_before_order(t.customers, t.orders, t.reviews)
    assert made._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 3
