"""Row-level changes between two versions of a table, for copies that follow without a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(older: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """Rows that are ``new``, ``changed`` or ``removed`` in ``newer``, told by ``change``.

    Both versions have the same columns and one row per ``key``. A row is changed if any column differs, null
    being equal to null. New and changed rows have the newer version's values, removed ones the older's; rows
    equal in both are absent, so a version compared with itself gives no rows.
    """
    columns = [c for c in newer.columns if c != key]
    old = older.select(key, F.struct(*columns).alias("_old"), F.lit(True).alias("_in_old"))
    new = newer.select(key, F.struct(*columns).alias("_new"), F.lit(True).alias("_in_new"))
    change = F.when(F.col("_in_old").isNull(), "new").when(F.col("_in_new").isNull(), "removed").when(~F.col("_old").eqNullSafe(F.col("_new")), "changed")
    return (
        old.join(new, key, "full")
        .withColumn("change", change).filter("change IS NOT NULL")
        .withColumn("_row", F.when(F.col("change") == "removed", F.col("_old")).otherwise(F.col("_new")))
        .select(key, "change", *[F.col(f"_row.{c}").alias(c) for c in columns])
    )


def apply_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``table`` after ``changes``: the newer version, if it was the older one. Applying them again changes nothing."""
    return table.join(changes.select(key), key, "left_anti").select(*table.columns).unionByName(
        changes.filter("change != 'removed'").select(*table.columns)
    )
