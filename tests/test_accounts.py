"""Address histories and erasure, on people made up for the tests."""

from __future__ import annotations

import os
import random
from bazaar.operators.accounts import customer_address_history
from bazaar.plans import reports
from bazaar.sources import load_dataset
from tests.compare import rows_of
from tests.conftest import data_root
from tests.golden import frame, ts


def test_address_history_without_keys_or_times(spark):
    customers = [
        dict(customer_id=c, customer_unique_id=p, customer_city=city, customer_state=s)
        for c, p, city, s in (("a", "u", "Vila", None), ("a", "u", "Vila", None), ("b", "u", "VILA", None), ("c", "u", " ", "AA"), ("d", None, "Vila", "AA"), ("e", "u", None, "AA"))
    ]
    orders = [
        dict(order_id=o, customer_id=c, order_status="created", order_purchase_timestamp=at and ts(at))
        for o, c, at in (("1", "a", "2020-01-01 00:00:00"), ("1", "a", "2020-01-01 00:00:00"), (None, "b", "2020-02-01 00:00:00"), ("3", "c", "2020-02-02 00:00:00"),
                         ("4", "d", "2020-02-03 00:00:00"), ("5", "e", "2020-02-04 00:00:00"), ("6", "a", None), ("7", None, "2020-02-05 00:00:00"))
    ]
    found = customer_address_history(frame(spark, "shop_customers", customers), frame(spark, "shop_orders", orders))
    first, second = ts("2020-01-01 00:00:00"), ts("2020-02-02 00:00:00")
    # The order without a time is from the same place as the first stay, which so isn't a move.
    assert sorted(map(tuple, found.collect())) == [("u", 0, "vila", None, first, second, 2), ("u", 1, "", "AA", second, None, 1)]


def test_address_history_reads_each_table_once(spark, plans_for_size):
    t = load_dataset(spark, os.path.join(data_root(), "sf0.01"))
    plan = customer_address_history(t.customers, t.orders)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2


def test_erasure_leaves_figures_and_runs_once(spark, workdir):
    odd = os.path.join(data_root(), "odd")
    before = load_dataset(spark, odd)
    counts = {r["table"]: r for r in reports.erase_customer_data(spark, odd, f"{workdir}/clean").collect()}
    people = {r[0] for r in before.accounts.filter("erasure_requested_at IS NOT NULL").select("customer_unique_id").collect()}
    customers = before.customers.collect()
    ids = {r["customer_id"] for r in customers if r["customer_unique_id"] in people}
    orders = {r["order_id"] for r in before.orders.collect() if r["customer_id"] in ids}
    assert people and ids and orders
    assert counts["shop_customers"]["rows_erased"] == sum(r["customer_unique_id"] in people for r in customers)
    assert counts["order_reviews"]["rows_erased"] == sum(r["order_id"] in orders for r in before.reviews.collect())
    assert counts["shop_accounts"]["rows_out"] == counts["shop_accounts"]["rows_in"] - len(people)

    after = {name: spark.read.parquet(f"{workdir}/clean/{name}.parquet") for name in counts}
    assert after["shop_customers"].columns == before.customers.columns and after["order_reviews"].columns == before.reviews.columns
    for r in after["shop_customers"].collect():
        if r["customer_id"] in ids:
            assert (r["customer_unique_id"], r["customer_city"], r["customer_zip_code_prefix"]) == (r["customer_id"], None, None)
    assert after["order_reviews"].filter("review_comment_message IS NOT NULL").count() < before.reviews.filter("review_comment_message IS NOT NULL").count()
    kept = ["review_id", "order_id", "review_score"]
    assert sorted(rows_of(after["order_reviews"].select(kept)), key=str) == sorted(rows_of(before.reviews.select(kept)), key=str)

    before.orders.write.parquet(f"{workdir}/clean/shop_orders.parquet")
    again = reports.erase_customer_data(spark, f"{workdir}/clean", f"{workdir}/again").collect()
    assert all(r["rows_erased"] == 0 and r["rows_in"] == r["rows_out"] for r in again)
