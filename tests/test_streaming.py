"""Streaming jobs: a stop after part of the input and a restart give the batch answer.

The tables are copied into folders of shuffled part files (so rows arrive out of order and in
several micro-batches). The first run sees only some of the files; the rest are added and the
job is started again on the same output folder.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from bazaar.sources import TABLE_NAMES, load_dataset
from bazaar.streaming import jobs
from tests.compare import rows_of
from tests.conftest import data_root
from tests.golden import frame, ts

STREAMED = ("shop_orders", "order_items", "order_reviews")
PARTS = 4


@pytest.fixture(scope="module")
def split_tables():
    """A copy of the odd tables with each streamed table as shuffled part files; half present."""
    source = os.path.join(data_root(), "odd")
    target = tempfile.mkdtemp(prefix="bazaar-stream-")
    held_back = tempfile.mkdtemp(prefix="bazaar-stream-later-")
    rng = np.random.default_rng(7)
    for name in TABLE_NAMES:
        src = os.path.join(source, f"{name}.parquet")
        if name not in STREAMED:
            shutil.copy(src, os.path.join(target, f"{name}.parquet"))
            continue
        table = pq.read_table(src)
        order = rng.permutation(table.num_rows)
        folder = os.path.join(target, f"{name}.parquet")
        os.makedirs(folder)
        for k, chunk in enumerate(np.array_split(order, PARTS)):
            where = folder if k < PARTS // 2 else os.path.join(held_back, name)
            os.makedirs(where, exist_ok=True)
            pq.write_table(table.take(chunk), os.path.join(where, f"part-{k}.parquet"))
    return source, target, held_back


def _release_rest(target: str, held_back: str) -> None:
    for name in STREAMED:
        for f in sorted(os.listdir(os.path.join(held_back, name))):
            shutil.copy(os.path.join(held_back, name, f), os.path.join(target, f"{name}.parquet", f))


def test_log_compaction_keeps_the_merged_result(spark, workdir):
    from bazaar.operators.snapshots import current_orders
    from bazaar.sources.schemas import SCHEMAS
    from bazaar.streaming.sinks import batch_log, read_merged

    orders = load_dataset(spark, os.path.join(data_root(), "odd")).orders
    want = sorted(rows_of(current_orders(orders)))
    parts = orders.randomSplit([1.0] * 5, seed=11)
    log = f"{workdir}/log"
    schema = SCHEMAS["shop_orders"]
    write = batch_log(log, current_orders, schema, compact_every=2)
    for i, part in enumerate(parts):
        write(part, i)
    assert sorted(rows_of(read_merged(spark, log, schema, current_orders))) == want
    assert sorted(os.listdir(f"{log}/_base")) == ["upto=1", "upto=3"]
    write(parts[0], 5)  # a replayed copy of an earlier batch changes nothing
    assert sorted(rows_of(read_merged(spark, log, schema, current_orders))) == want


def _order(**known):
    row = dict(order_id="o1", customer_id="c1", order_status="delivered", order_purchase_timestamp="2024-03-01 10:00:00",
               order_estimated_delivery_date="2024-03-08 00:00:00")
    return {k: ts(v) if k.endswith(("_timestamp", "_date", "_at")) else v for k, v in (row | known).items()}


def test_later_deliveries_change_days_but_raise_no_second_alert(spark, workdir):
    from bazaar.plans.reports import current_orders_table

    source, out = f"{workdir}/in", f"{workdir}/out"
    for day, count in (("10", 1), ("12", 1), ("11", 1)):  # made-up orders; each batch holds one snapshot
        rows = frame(spark, "shop_orders", [_order(order_delivered_customer_date=f"2024-03-{day} 09:00:00")])
        rows.coalesce(1).write.mode("append").parquet(f"{source}/shop_orders.parquet")
        found = jobs.stream_late_delivery_alerts(spark, source, f"{out}/alerts").collect()
        current = jobs.stream_upsert_orders_with_restart(spark, source, f"{out}/orders")
        assert len(found) == spark.read.parquet(f"{out}/alerts/alerts").count() == current.count() == count
    assert [tuple(r) for r in found] == [("o1", "c1", 4)]
    stored = current_orders_table(spark, f"{out}/orders/current_orders")
    assert [r["order_delivered_customer_date"] for r in stored.collect()] == [ts("2024-03-12 09:00:00")]


def test_hours_follow_the_wall_clock(spark, workdir):
    # 02:30 does not exist on that day in New York
    rows = frame(spark, "shop_orders", [_order(order_purchase_timestamp="2024-03-10 02:30:00")])
    rows.write.parquet(f"{workdir}/in/shop_orders.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = jobs.stream_hourly_order_counts(spark, f"{workdir}/in", f"{workdir}/out").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in found] == [(ts("2024-03-10 02:00:00"), ts("2024-03-10 03:00:00"), 1)]
