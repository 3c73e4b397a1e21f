"""Report jobs: run a group of analyses over one snapshot of the input and write each result.

The six report scripts group the core analyses by subject (overview, sales, categories, customers,
sellers, reviews). Each writes every result as a Parquet table named after its analysis under the
job's output folder, replacing an earlier one, and returns one row per result with its row count
read back from the written table. ``run_all_reports`` ingests the raw tables first and skips
results already finished by an earlier, interrupted run, so a restart completes the rest without
rewriting or duplicating anything.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import accounts, categories, changes, customers, overview, quality, reviews, sales, sales_table, sellers, snapshots
from bazaar.plans.parts import merge_parts, next_number, read_parts
from bazaar.plans.storage import input_state, is_finished, output_root, row_count, write_table
from bazaar.sources import SCHEMAS, TABLE_NAMES, MarketplaceTables, load_dataset
from bazaar.sources.exchange import read_csv, write_csv
from bazaar.sources.ingest import conformed_location, dedupe_tables, ingest_tables

Analysis = Callable[..., DataFrame]

# Totals that several analyses of a report start from. A report stores them once.
TOTALS: dict[str, Callable[[MarketplaceTables], DataFrame]] = {
    "category_totals": lambda t: categories.category_totals(t.items, t.products, t.categories),
    "seller_totals": lambda t: sellers.seller_totals(t.items, t.reviews),
}

# Per report: the name of each result, its analysis of the tables, and the totals it takes besides.
REPORTS: dict[str, list[tuple[str, Analysis] | tuple[str, Analysis, str]]] = {
    "data_overview_report": [
        ("table_row_counts", lambda t: overview.table_row_counts(
            t.orders, t.products, t.sellers, t.customers, t.geolocation, t.payments, t.items, t.reviews)),
        ("products_per_category", lambda t: overview.products_per_category(t.products, t.categories)),
        ("order_status_breakdown", lambda t: overview.order_status_breakdown(t.orders)),
        ("order_date_range", lambda t: overview.order_date_range(t.orders)),
    ],
    "business_insights_report": [
        ("total_revenue", lambda t: sales.total_revenue(t.items)),
        ("monthly_revenue", lambda t: sales.monthly_revenue(t.orders, t.items)),
        ("order_value_stats", lambda t: sales.order_value_stats(t.items)),
        ("revenue_by_payment_type", lambda t: sales.revenue_by_payment_type(t.payments)),
        ("installment_distribution", lambda t: sales.installment_distribution(t.payments)),
    ],
    "category_analysis_report": [
        ("top_categories_by_revenue", lambda t, totals: categories.top_categories_by_revenue(
            t.items, t.products, t.categories, totals=totals), "category_totals"),
        ("top_categories_by_orders", lambda t, totals: categories.top_categories_by_orders(
            t.items, t.products, t.categories, totals=totals), "category_totals"),
        ("most_reviewed_products", lambda t: categories.most_reviewed_products(
            t.items, t.reviews, t.products, t.categories)),
    ],
    "customer_analysis_report": [
        ("customer_state_revenue", lambda t: customers.customer_state_revenue(t.customers, t.orders, t.items)),
        ("repeat_customer_split", lambda t: customers.repeat_customer_split(t.customers, t.orders)),
        ("top_customer_cities", lambda t: customers.top_customer_cities(t.customers)),
    ],
    "seller_performance_report": [
        ("top_sellers", lambda t, totals: sellers.top_sellers(
            t.sellers, t.items, t.reviews, totals=totals), "seller_totals"),
        ("seller_state_breakdown", lambda t, totals: sellers.seller_state_breakdown(
            t.sellers, t.items, totals=totals), "seller_totals"),
        ("poorly_rated_sellers", lambda t, totals: sellers.poorly_rated_sellers(
            t.sellers, t.items, t.reviews, totals=totals), "seller_totals"),
    ],
    "review_analysis_report": [
        ("review_score_distribution", lambda t: reviews.review_score_distribution(t.reviews)),
        ("monthly_review_score", lambda t: reviews.monthly_review_score(t.reviews)),
        ("review_response_time", lambda t: reviews.review_response_time(t.reviews)),
        ("low_score_delivery_split", lambda t: reviews.low_score_delivery_split(t.reviews, t.orders)),
    ],
}


def run_report(
    spark: SparkSession, report: str, tables: MarketplaceTables, root: str, skip_finished: bool = False
) -> DataFrame:
    """Write every result of ``report`` under ``root``; return (result, report, rows).

    Totals that its analyses share are kept under ``_totals``, which readers of the folder pass over.
    """
    written = set()

    def stored_totals(name: str) -> DataFrame:
        path = f"{root}/_totals/{name}"
        if name not in written and not (skip_finished and is_finished(spark, path)):
            write_table(TOTALS[name](tables), path)
        written.add(name)
        return spark.read.parquet(path)

    counts = []
    for name, analysis, *totals in REPORTS[report]:
        path = f"{root}/{name}"
        if not (skip_finished and is_finished(spark, path)):
            write_table(analysis(tables, *map(stored_totals, totals)), path)
        counts.append(row_count(spark, name, path).select("result", F.lit(report).alias("report"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def _report_job(report: str):
    def job(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
        root = output_root(spark, location, output, report)
        return run_report(spark, report, load_dataset(spark, location), root).select("result", "rows")

    job.__name__ = report
    job.__doc__ = f"Run {report} over the tables at ``location``; one row (result, rows) per written result."
    return job


data_overview_report = _report_job("data_overview_report")
business_insights_report = _report_job("business_insights_report")
category_analysis_report = _report_job("category_analysis_report")
customer_analysis_report = _report_job("customer_analysis_report")
seller_performance_report = _report_job("seller_performance_report")
review_analysis_report = _report_job("review_analysis_report")


def ingest_marketplace_tables(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Conform the nine raw tables, quarantine rows without their identifying column, write both."""
    return ingest_tables(spark, location, output_root(spark, location, output, "ingest_marketplace_tables"))


def dedupe_raw_tables(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write each raw table without exact repeats; rows in and out per table."""
    return dedupe_tables(spark, location, output_root(spark, location, output, "dedupe_raw_tables"))


def run_all_reports(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Ingest, then run all six reports on the conformed tables; resumable after a stop.

    Every written table is finished only when its ``_SUCCESS`` marker exists; on a restart with the
    same input files and output, finished tables are kept as they are and only the others are
    written. Without ``output``, changed input files start a run of their own; an ``output`` folder
    holds a single run, so changed input needs another one.
    """
    root = output_root(spark, location, output, "run_all_reports")
    if not output:
        root = f"{root}/{input_state(spark, location)}"
    ingest_tables(spark, location, root, skip_finished=True)
    tables = load_dataset(spark, conformed_location(root))
    parts = [run_report(spark, report, tables, f"{root}/results", skip_finished=True) for report in REPORTS]
    return reduce(DataFrame.unionByName, parts)


def data_quality_checks(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Count rows breaking each value rule and write the failing rows, with their rule, to a
    quarantine table."""
    t = load_dataset(spark, location)
    root = output_root(spark, location, output, "data_quality_checks")
    write_table(quality.quarantined_rows(t.orders, t.items, t.payments, t.reviews), f"{root}/quarantine")
    return quality.failures_by_rule(spark.read.parquet(f"{root}/quarantine"))


def current_orders_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest version of a current-orders table, or ``None`` before the first merge."""
    return read_parts(spark, table, SCHEMAS["shop_orders"])


def merge_into_current_orders(spark: SparkSession, snapshots_df: DataFrame, table: str) -> DataFrame:
    """Merge order snapshots into the current-orders table at ``table`` and return the new table.

    Only the parts of the table that hold these orders are written anew, beside the old ones, so the table
    being read is never overwritten and a failed merge leaves the previous version in place. The merge rule
    is idempotent and order-independent, so a repeated or reordered merge gives the same table.
    """
    merge_parts(snapshots_df, table, "order_id", SCHEMAS["shop_orders"], snapshots.current_orders, next_number(spark, table))
    return current_orders_table(spark, table)


def upsert_order_snapshots(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Merge the raw order snapshots at ``location`` into a current-orders table (one row per order)."""
    table = output_root(spark, location, output, "upsert_order_snapshots")
    return merge_into_current_orders(spark, load_dataset(spark, location).orders, table)


def build_sales_table(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write the sales table, one row per item line with its joined facts, and return it as stored.

    A rerun replaces the table.
    """
    t = load_dataset(spark, location)
    path = f"{output_root(spark, location, output, 'build_sales_table')}/sales"
    write_table(sales_table.sales_table(t.orders, t.items, t.reviews, t.customers, t.sellers, t.products, t.categories), path)
    return spark.read.parquet(path)


def follow_changes(spark: SparkSession, older: str, newer: str, key: str, feed: str, copy: str) -> DataFrame:
    """Write the changes between two stored versions of a table to ``feed`` and return them as stored.

    They are then applied to the older version, and the result is written to ``copy``, which so holds what the
    newer version holds. A rerun replaces both.
    """
    before, after = spark.read.parquet(older), spark.read.parquet(newer)
    write_table(changes.table_changes(before, after, key), feed)
    stored = spark.read.parquet(feed)
    write_table(changes.apply_changes(before, stored, key), copy)
    return stored


def customer_address_history(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write where each person lived and when, and return it as stored. A rerun replaces the table."""
    t = load_dataset(spark, location)
    path = f"{output_root(spark, location, output, 'customer_address_history')}/addresses"
    write_table(accounts.customer_address_history(t.customers, t.orders), path)
    return spark.read.parquet(path)


def erase_customer_data(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write the accounts, customers and reviews without the data of people who asked for erasure.

    Returns the rows read, written and erased per table. The tables lie in the output folder under their own
    names; run on them, the job erases nothing. A rerun replaces them.
    """
    t = load_dataset(spark, location)
    root = output_root(spark, location, output, "erase_customer_data")
    marked = accounts.marked_for_erasure(t.accounts, t.customers, t.orders, t.reviews)
    counts = []
    for name, table in accounts.without_personal_data(marked).items():
        write_table(table, f"{root}/{name}.parquet")
        rows_in, erased = marked[name].agg(F.count(F.lit(1)), F.count(F.when(F.col("erased"), 1))).first()
        written = row_count(spark, name, f"{root}/{name}.parquet", "table")
        counts.append(written.select(
            "table", F.lit(rows_in).cast("long").alias("rows_in"), F.col("rows").alias("rows_out"), F.lit(erased).cast("long").alias("rows_erased")
        ))
    return reduce(DataFrame.unionByName, counts)


def exchange_tables_as_csv(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Export the nine tables as CSV and load them back; rows, nulls and characters of the loaded tables.

    The original tables give the same figures. A rerun replaces the files.
    """
    t = load_dataset(spark, location)
    root = output_root(spark, location, output, "exchange_tables_as_csv")
    for name in TABLE_NAMES:
        write_csv(t.table(name), f"{root}/{name}.csv")
    return reduce(DataFrame.unionByName, [table_figures(name, read_csv(spark, f"{root}/{name}.csv", name)) for name in TABLE_NAMES])


def table_figures(name: str, table: DataFrame) -> DataFrame:
    """One row: the table's name, rows, null values and characters in text columns."""
    texts = [F.coalesce(F.length(c), F.lit(0)) for c, kind in table.dtypes if kind == "string"]
    nulls = sum((F.col(c).isNull().cast("long") for c in table.columns), F.lit(0))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    return table.agg(F.count(F.lit(1)).alias("rows"), total(nulls).alias("nulls"), total(sum(texts, F.lit(0))).alias("characters")).select(
        F.lit(name).alias("table"), "rows", "nulls", "characters"
    )
