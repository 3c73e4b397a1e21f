"""Streaming analyses: incremental versions of batch analyses, restartable from checkpoints.

Every job reads its tables with ``readStream``, runs until all files present have been
processed (``availableNow``), and returns the result over everything seen so far. Started again
with the same output folder, a job resumes from its checkpoint: files already processed are not
read again and a micro-batch interrupted half-way is replayed to the same effect.

Two shapes are used. Where Structured Streaming has the operator (deduplication, a grouped
aggregate), the stream keeps its state in the state store and writes to an exactly-once sink.
Where the result needs two grouping steps or a join of two unbounded streams (the current row of
each order, revenue of orders paired with their items), each micro-batch is reduced by its key
and appended to an idempotent log, and the result is the same reduction over the whole log. The
reductions are associative and idempotent (maximum, sum of per-key partials), so batch sizes and
arrival order do not change the answer. The stream compacts its log every so many batches, so reads
stay proportional to the current state plus recent batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions import calendar_days, money, month_start, round_ratio
from bazaar.operators.snapshots import current_orders
from bazaar.plans.parts import read_parts
from bazaar.plans.storage import output_root
from bazaar.sources.schemas import SCHEMAS
from bazaar.streaming.sinks import batch_log, merged_table, overwrite_each_batch, read_merged
from bazaar.streaming.sources import table_stream


def _run(query_writer, checkpoint: str) -> None:
    """Start a streaming write with ``checkpoint`` and wait until the available input is done."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _order_log(spark: SparkSession, location: str, root: str, max_files: int | None) -> DataFrame:
    """Stream order snapshots into a log of per-batch current rows; return the merged current table."""
    log = f"{root}/orders_log"
    stream = table_stream(spark, location, "shop_orders", max_files)
    _run(stream.writeStream.foreachBatch(batch_log(log, current_orders, SCHEMAS["shop_orders"])), f"{root}/_checkpoints/orders")
    return read_merged(spark, log, SCHEMAS["shop_orders"], current_orders)


def stream_upsert_orders_with_restart(
    spark: SparkSession, location: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the current-orders table (one row per order) up to date from the order stream.

    Each batch stores anew the parts of the table that hold its orders, under ``current_orders`` in the output folder, where
    others can read its newest version with ``plans.reports.current_orders_table``.
    """
    root = output_root(spark, location, output, "stream_upsert_orders_with_restart")
    table = f"{root}/current_orders"
    stream = table_stream(spark, location, "shop_orders", max_files_per_trigger)
    merge = merged_table(table, "order_id", SCHEMAS["shop_orders"], current_orders)
    _run(stream.writeStream.foreachBatch(merge), f"{root}/_checkpoints/orders")
    stored = read_parts(spark, table, SCHEMAS["shop_orders"])
    return spark.createDataFrame([], SCHEMAS["shop_orders"]) if stored is None else stored


def stream_current_status_counts(
    spark: SparkSession, location: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Orders per current status; an older snapshot arriving late does not move an order back."""
    root = output_root(spark, location, output, "stream_current_status_counts")
    current = _order_log(spark, location, root, max_files_per_trigger)
    return current.groupBy("order_status").agg(F.count(F.lit(1)).alias("num_orders")).orderBy("order_status")


_DELIVERED_ROWS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("month", T.TimestampNTZType()),
        T.StructField("rows", T.LongType()),
    ]
)
_ITEM_PARTIALS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("value", T.DecimalType(38, 2)),
        T.StructField("pairs", T.LongType()),
    ]
)


def stream_monthly_revenue(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    status: str = "delivered",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Delivered revenue and orders per purchase month, from order and item streams.

    Revenue sums price + freight over every (delivered order row, item row) pair of an order, so
    it factors into (order rows per order and month) x (item value per order). Each stream logs
    its per-order partials; an item may arrive long before or after its order.
    """
    root = output_root(spark, location, output, "stream_monthly_revenue")
    orders_log, items_log = f"{root}/delivered_rows", f"{root}/item_values"

    def reduce_orders(batch: DataFrame) -> DataFrame:
        return (
            batch.filter(F.col("order_status") == F.lit(status))
            .groupBy("order_id", month_start("order_purchase_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )

    def reduce_items(batch: DataFrame) -> DataFrame:
        return batch.groupBy("order_id").agg(
            F.sum(F.col("price") + F.col("freight_value")).cast("decimal(38,2)").alias("value"),
            F.count(F.lit(1)).alias("pairs"),
        )

    def merge_orders(log: DataFrame) -> DataFrame:
        return log.groupBy("order_id", "month").agg(F.sum("rows").alias("rows"))

    def merge_items(log: DataFrame) -> DataFrame:
        return log.groupBy("order_id").agg(
            F.sum("value").cast("decimal(38,2)").alias("value"), F.sum("pairs").alias("pairs")
        )

    orders = table_stream(spark, location, "shop_orders", max_files_per_trigger)
    items = table_stream(spark, location, "order_items", max_files_per_trigger)
    log_orders = batch_log(orders_log, reduce_orders, _DELIVERED_ROWS, merge_orders)
    log_items = batch_log(items_log, reduce_items, _ITEM_PARTIALS, merge_items)
    _run(orders.writeStream.foreachBatch(log_orders), f"{root}/_checkpoints/orders")
    _run(items.writeStream.foreachBatch(log_items), f"{root}/_checkpoints/items")

    rows = read_merged(spark, orders_log, _DELIVERED_ROWS, merge_orders)
    values = read_merged(spark, items_log, _ITEM_PARTIALS, merge_items)
    return (
        rows.join(values.filter(F.col("pairs") > 0), "order_id", "inner")
        .groupBy("month")
        .agg(money(F.sum(F.col("rows") * F.col("value"))).alias("revenue"), F.count(F.lit(1)).alias("num_orders"))
        .orderBy("month")
    )


def stream_review_scores_by_month(
    spark: SparkSession, location: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Monthly review counts and mean score, kept by a streaming aggregate in the state store."""
    root = output_root(spark, location, output, "stream_review_scores_by_month")
    result = f"{root}/result"
    per_month = (
        table_stream(spark, location, "order_reviews", max_files_per_trigger)
        .groupBy(month_start("review_creation_date").alias("month"))
        .agg(
            F.sum("review_score").alias("score_sum"),
            F.count("review_score").alias("score_count"),
            F.count(F.lit(1)).alias("num_reviews"),
        )
    )
    _run(per_month.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(result)), f"{root}/_checkpoints/reviews")
    return (
        spark.read.parquet(result)
        .select("month", round_ratio("score_sum", "score_count").alias("avg_score"), "num_reviews")
        .orderBy("month")
    )


def stream_hourly_order_counts(
    spark: SparkSession, location: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct orders per one-hour purchase window, late rows included.

    Each (window, order) is kept once by streaming deduplication, then counted per window by a
    streaming aggregate; both keep their state across restarts. No watermark is set, because no
    row may be dropped for being late.
    """
    root = output_root(spark, location, output, "stream_hourly_order_counts")
    result = f"{root}/result"
    ts = F.col("order_purchase_timestamp")
    counts = (
        table_stream(spark, location, "shop_orders", max_files_per_trigger)
        .filter(F.col("order_id").isNotNull() & ts.isNotNull())
        .select(_hour_start(ts).alias("window_start"), "order_id")
        .dropDuplicates(["window_start", "order_id"])
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("num_orders"))
    )
    _run(counts.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(result)), f"{root}/_checkpoints/orders")
    return (
        spark.read.parquet(result)
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "num_orders")
        .orderBy("window_start")
    )


def _hour_start(ts):
    """The start of the hour holding ``ts``, by the wall clock whatever the session's zone."""
    return F.window(ts, "1 hour")["start"]


def stream_dedupe_reviews(
    spark: SparkSession, location: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The review stream with every exact repeat removed, however late it arrives.

    Streaming ``dropDuplicates`` over all seven columns keeps the rows seen in the state store;
    the Parquet file sink commits each batch once through its own log, so a restart never emits
    a row twice.
    """
    root = output_root(spark, location, output, "stream_dedupe_reviews")
    target = f"{root}/reviews"
    cols = SCHEMAS["order_reviews"].fieldNames()
    stream = table_stream(spark, location, "order_reviews", max_files_per_trigger).dropDuplicates(cols)
    _run(stream.writeStream.format("parquet").option("path", target), f"{root}/_checkpoints/reviews")
    return spark.read.parquet(target).select(*cols)


_LATE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("days_late", T.IntegerType()),
    ]
)


def _latest_late(rows: DataFrame) -> DataFrame:
    """Per order its late row delivered last (ties: greatest customer id)."""
    best = F.max(F.struct("delivered_at", "customer_id", "days_late")).alias("best")
    return rows.groupBy("order_id").agg(best).select("order_id", "best.*")


def stream_late_delivery_alerts(
    spark: SparkSession, location: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One alert per order delivered after its estimate, with the days of its latest late delivery.

    The first late row of an order appends an alert to ``alerts`` in the output folder. Streaming
    deduplication remembers which orders have one, and the Parquet file sink commits each batch once,
    so neither a later late row nor a restart raises it again. A log of the latest late row of each
    order gives the result, which so includes deliveries that became known after the alert.
    """
    root = output_root(spark, location, output, "stream_late_delivery_alerts")
    log = f"{root}/late_rows"
    late = (
        table_stream(spark, location, "shop_orders", max_files_per_trigger)
        .filter(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
        .select(
            "order_id",
            F.col("order_delivered_customer_date").alias("delivered_at"),
            "customer_id",
            calendar_days("order_estimated_delivery_date", "order_delivered_customer_date").cast("int").alias("days_late"),
        )
    )
    alerts = late.dropDuplicates(["order_id"])
    _run(alerts.writeStream.format("parquet").option("path", f"{root}/alerts"), f"{root}/_checkpoints/alerts")
    _run(late.writeStream.foreachBatch(batch_log(log, _latest_late, _LATE_SCHEMA)), f"{root}/_checkpoints/late_rows")
    return read_merged(spark, log, _LATE_SCHEMA, _latest_late).select("order_id", "customer_id", "days_late")


_LINE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.IntegerType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
    ]
)


def stream_seller_daily_revenue(
    spark: SparkSession, location: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Item value per seller and purchase day from item and order streams, in any arrival order."""
    root = output_root(spark, location, output, "stream_seller_daily_revenue")
    lines_log = f"{root}/lines_log"
    current = _order_log(spark, location, root, max_files_per_trigger)
    items = table_stream(spark, location, "order_items", max_files_per_trigger)

    def reduce_lines(batch: DataFrame) -> DataFrame:
        return batch.select(*_LINE_SCHEMA.fieldNames()).distinct()

    _run(items.writeStream.foreachBatch(batch_log(lines_log, reduce_lines, _LINE_SCHEMA)), f"{root}/_checkpoints/items")
    lines = read_merged(spark, lines_log, _LINE_SCHEMA, DataFrame.distinct)
    days = current.select("order_id", F.col("order_purchase_timestamp").cast("date").alias("day"))
    return (
        lines.join(days, "order_id", "inner")
        .groupBy("seller_id", "day")
        .agg(
            F.count(F.lit(1)).alias("num_items"),
            F.countDistinct("order_id").alias("num_orders"),
            money(F.sum("price")).alias("revenue"),
        )
        .orderBy("seller_id", "day")
    )

