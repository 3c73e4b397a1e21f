"""A stored table with one row per key, kept in parts so that a merge rewrites only those it touches.

A key's part follows from its hash. ``<table>/v=<n>/part=<p>`` holds the rows of a part as merge ``n`` left them,
and ``<table>/_parts/v=<n>`` lists which merge wrote each part's current rows. That list is written last, so a
reader sees all of a merge or nothing, and a merge that was cut off changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.plans.storage import latest_version, write_table

PARTS = 64


def _state(spark: SparkSession, table: str, before: int | None = None) -> tuple[dict[int, str], int] | None:
    """(folder of each part, number of parts) of the newest version, numbered under ``before`` if given."""
    latest = latest_version(spark, f"{table}/_parts", before)
    if latest is None:
        return None
    rows = spark.read.parquet(latest).collect()  # one row per part
    return {r["part"]: r["folder"] for r in rows if r["folder"]}, len(rows)


def read_parts(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame | None:
    """The newest version of the table, or ``None`` before the first merge."""
    state = _state(spark, table)
    if state is None:
        return None
    folders = [f"{table}/{folder}" for folder in state[0].values()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def next_number(spark: SparkSession, table: str) -> int:
    latest = latest_version(spark, f"{table}/_parts")
    return int(latest.rsplit("=", 1)[1]) + 1 if latest else 0


def merge_parts(
    rows: DataFrame, table: str, key: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], number: int, parts: int = PARTS
) -> tuple[list[str], list[str]]:
    """Merge ``rows`` into the table as version ``number``, from the last version before it.

    ``merge`` maps the stored and the new rows of ``schema`` to one row per ``key``. The number of parts is that
    of the table's first merge. Returns the folders written and those whose rows they replace.
    """
    spark = rows.sparkSession
    folders, parts = _state(spark, table, before=number) or ({}, parts)
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    touched = sorted(r["part"] for r in rows.select(part.alias("part")).distinct().collect())  # numbers under ``parts``
    replaced = [folders[p] for p in touched if p in folders]
    rows = rows.select(*schema.fieldNames())
    if replaced:
        rows = spark.read.schema(schema).parquet(*[f"{table}/{folder}" for folder in replaced]).unionByName(rows)
    if touched:
        merged = merge(rows).withColumn("part", part).repartition("part")
        merged.write.mode("overwrite").partitionBy("part").parquet(f"{table}/v={number}")
    written = {p: f"v={number}/part={p}" for p in touched}
    current = [(p, written.get(p, folders.get(p))) for p in range(parts)]
    write_table(spark.createDataFrame(current, "part int, folder string").coalesce(1), f"{table}/_parts/v={number}")
    return list(written.values()), replaced
