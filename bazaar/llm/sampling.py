"""Samples of different texts for fitting models."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def different_texts(docs: DataFrame, text: str, size: int) -> pa.Array:
    """At most ``size`` different texts of a column, those with the smallest hashes, in that order.

    Hashes alone are sorted; then one text is fetched for each that was picked. Nulls are left out.
    """
    hashed = docs.select(F.col(text).alias("text")).dropna().withColumn("hash", F.xxhash64("text"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(size).agg(F.max("hash")).first()[0]
    if last is None:
        return pa.array([], pa.string())
    rows = hashed.filter(F.col("hash") <= last).dropDuplicates(["hash"]).orderBy("hash").toArrow()
    return rows.column("text").combine_chunks()


def smallest(rows: DataFrame, group: str, key: str, n: int) -> DataFrame:
    """The rows with the ``n`` smallest keys of each group, found in steps so that none is large."""
    for deal in (64, 4, 1):
        order = Window.partitionBy(group, F.pmod(F.xxhash64(key), F.lit(deal))).orderBy(key)
        rows = rows.withColumn("_nth", F.row_number().over(order)).filter(F.col("_nth") <= n).drop("_nth")
    return rows


def different_texts_of_each(docs: DataFrame, text: str, group: str, size: int, most_bytes: int) -> tuple[pa.Array, list]:
    """At most ``size`` different texts of each group, those with the smallest hashes, and their groups.

    A group gives no further text once its texts hold ``most_bytes``. Rows with a null text or group are left out.
    All groups are sampled together: one pass over the table picks hashes, a second fetches their texts.
    """
    hashed = docs.select(F.col(text).alias("text"), F.col(group).alias("group")).dropna().withColumn("hash", F.xxhash64("text"))
    sizes = hashed.groupBy("group", "hash").agg(F.max(F.octet_length("text")).cast("long").alias("bytes"))
    so_far = F.sum("bytes").over(Window.partitionBy("group").orderBy("hash"))
    picked = smallest(sizes, "group", "hash", size).withColumn("before", so_far - F.col("bytes")).filter(F.col("before") < most_bytes)
    last = {r["group"]: r["last"] for r in picked.groupBy("group").agg(F.max("hash").alias("last")).collect()}
    if not last:
        return pa.array([], pa.string()), []
    limit = F.create_map(*[F.lit(x) for pair in last.items() for x in pair])
    rows = hashed.filter(F.col("hash") <= F.element_at(limit, F.col("group"))).dropDuplicates(["group", "hash"]).orderBy("group", "hash").toArrow()
    return rows.column("text").combine_chunks(), rows.column("group").to_pylist()
