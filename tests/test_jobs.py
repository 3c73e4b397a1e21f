"""Jobs that write tables: ingest, dedupe, quality quarantine, resumable reports, upserts."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bazaar.operators import snapshots
from bazaar.plans import queries, reports
from bazaar.sources import TABLE_NAMES, load_dataset
from tests.compare import rows_of
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def test_ingest_and_dedupe(spark, odd, workdir):
    first = {r.table: r for r in reports.ingest_marketplace_tables(spark, odd, f"{workdir}/ingest").collect()}
    again = {r.table: r for r in reports.ingest_marketplace_tables(spark, odd, f"{workdir}/ingest").collect()}
    assert first == again and set(first) == set(TABLE_NAMES)
    raw = load_dataset(spark, odd)
    for name, r in first.items():
        assert r.rows_read == r.rows_written + r.rows_quarantined == raw.raw(name).count()
    dedup = {r.table: r for r in reports.dedupe_raw_tables(spark, odd, f"{workdir}/dedupe").collect()}
    for name, r in dedup.items():
        assert r.rows_out == raw.raw(name).distinct().count() <= r.rows_in
        assert spark.read.parquet(f"{workdir}/dedupe/deduped/{name}.parquet").count() == r.rows_out


def test_quality_quarantine_holds_every_failing_row(spark, odd, workdir):
    counts = reports.data_quality_checks(spark, odd, f"{workdir}/dq").collect()
    held = spark.read.parquet(f"{workdir}/dq/quarantine")
    assert held.count() == sum(r.rows_failed for r in counts)
    per_rule = {r.rule: r["count"] for r in held.groupBy("rule").count().collect()}
    assert all(per_rule.get(r.rule, 0) == r.rows_failed for r in counts)


def test_run_all_resumes_without_rewriting(spark, odd, workdir):
    root = f"{workdir}/all"
    # A run stopped after ingest and the first report script.
    from bazaar.sources.ingest import conformed_location, ingest_tables

    ingest_tables(spark, odd, root, skip_finished=True)
    tables = load_dataset(spark, conformed_location(root))
    reports.run_report(spark, "data_overview_report", tables, f"{root}/results", skip_finished=True)
    marker = f"{root}/results/table_row_counts/_SUCCESS"
    stamp = os.stat(marker).st_mtime_ns
    resumed = sorted(rows_of(reports.run_all_reports(spark, odd, root)))
    assert os.stat(marker).st_mtime_ns == stamp
    fresh = sorted(rows_of(reports.run_all_reports(spark, odd, f"{workdir}/fresh")))
    assert resumed == fresh and len(fresh) == 22
    for name, _, _ in fresh:
        assert rows_of(spark.read.parquet(f"{root}/results/{name}")) is not None


def test_reports_share_totals_and_equal_the_single_analyses(spark, odd, workdir, monkeypatch):
    made = []
    for name, totals in list(reports.TOTALS.items()):
        monkeypatch.setitem(reports.TOTALS, name, lambda t, name=name, totals=totals: made.append(name) or totals(t))
    tables = load_dataset(spark, odd)
    for report in ("category_analysis_report", "seller_performance_report"):
        for skip_finished in (False, True):
            reports.run_report(spark, report, tables, f"{workdir}/{report}", skip_finished)
        for name, *_ in reports.REPORTS[report]:
            alone = getattr(queries, name)(spark, odd)
            stored = spark.read.parquet(f"{workdir}/{report}/{name}")
            assert sorted(rows_of(stored), key=str) == sorted(rows_of(alone), key=str) and stored.dtypes == alone.dtypes, name
    assert sorted(made) == ["category_totals", "seller_totals"]


def test_upsert_is_idempotent_and_order_independent(spark, odd, workdir):
    orders = load_dataset(spark, odd).orders
    want = sorted(rows_of(snapshots.current_orders(orders)))
    halves = orders.randomSplit([0.5, 0.5], seed=3)
    table_a, table_b = f"{workdir}/up_a", f"{workdir}/up_b"
    reports.merge_into_current_orders(spark, halves[0], table_a)
    reports.merge_into_current_orders(spark, halves[1], table_a)
    reports.merge_into_current_orders(spark, orders, table_a)
    reports.merge_into_current_orders(spark, halves[1], table_b)
    got_b = reports.merge_into_current_orders(spark, halves[0], table_b)
    assert sorted(rows_of(reports.current_orders_table(spark, table_a))) == want
    assert sorted(rows_of(got_b)) == want
    assert got_b.groupBy("order_id").count().filter(F.col("count") > 1).count() == 0


def test_merge_rewrites_only_the_parts_it_touches(spark, odd, workdir):
    orders = load_dataset(spark, odd).orders
    table = f"{workdir}/orders"
    before = sorted(rows_of(reports.merge_into_current_orders(spark, orders, table)))
    files = {f for f in os.listdir(f"{table}/v=0") if f.startswith("part=")}
    one = orders.limit(1).withColumn("order_status", F.lit("zz"))
    after = sorted(rows_of(reports.merge_into_current_orders(spark, one, table)))
    assert len(files) > 10 and len([f for f in os.listdir(f"{table}/v=1") if f.startswith("part=")]) == 1
    assert after == sorted(rows_of(snapshots.current_orders(orders.unionByName(one)))) and len(after) == len(before)
    assert sorted(rows_of(reports.merge_into_current_orders(spark, orders.limit(0), table))) == after


def test_sales_table_is_replaced(spark, odd, workdir):
    first = reports.build_sales_table(spark, odd, workdir).count()
    lines = load_dataset(spark, odd).items.select("order_id", "order_item_id").distinct().count()
    assert first == reports.build_sales_table(spark, odd, workdir).count() == lines == spark.read.parquet(f"{workdir}/sales").count()
