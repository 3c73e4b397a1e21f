"""Ingest and deduplication jobs over the nine raw tables.

``ingest_marketplace_tables`` conforms each raw table to its declared schema and splits off rows
whose identifying column is NULL into a quarantine table; ``dedupe_raw_tables`` writes each raw
table with one copy of every distinct row. Both replace their earlier output when run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.sources.dataset import load_dataset
from bazaar.sources.schemas import IDENTIFYING_COLUMN, TABLE_NAMES


def conformed_location(root: str) -> str:
    """Folder of the conformed tables, readable with ``load_dataset``."""
    return f"{root}/conformed"


def ingest_tables(spark: SparkSession, location: str, root: str, format: str = "parquet", skip_finished: bool = False) -> DataFrame:
    """Write conformed and quarantine tables of every raw table under ``root``; return counts.

    Each table is conformed once (read by name, cast to its declared types, blanks in typed
    columns made NULL) and written twice through a filter on its identifying column; the counts
    are then taken from the written files, so the input is never counted separately.
    """
    from bazaar.plans.storage import is_finished, write_table

    raw = load_dataset(spark, location, format)
    out = []
    for table in TABLE_NAMES:
        key = IDENTIFYING_COLUMN[table]
        conformed = raw.table(table)
        good = f"{conformed_location(root)}/{table}.parquet"
        bad = f"{root}/quarantine/{table}.parquet"
        if not (skip_finished and is_finished(spark, good)):
            write_table(conformed.filter(F.col(key).isNotNull()), good)
        if not (skip_finished and is_finished(spark, bad)):
            write_table(conformed.filter(F.col(key).isNull()), bad)
        counts = _tagged_counts(spark.read.parquet(good), spark.read.parquet(bad), "rows_written", "rows_quarantined")
        out.append(
            counts.select(
                F.lit(table).alias("table"),
                (F.col("rows_written") + F.col("rows_quarantined")).alias("rows_read"),
                "rows_written",
                "rows_quarantined",
            )
        )
    return reduce(DataFrame.unionByName, out)


def dedupe_tables(spark: SparkSession, location: str, root: str, format: str = "parquet") -> DataFrame:
    """Write each raw table without exact repeated rows under ``root``; return rows in and out.

    Rows are repeats when equal in every column, NULLs equal; ``distinct`` is a hash aggregate on
    the whole row with map-side pre-aggregation, so heavily repeated rows collapse before the
    shuffle.
    """
    from bazaar.plans.storage import write_table

    raw = load_dataset(spark, location, format)
    out = []
    for table in TABLE_NAMES:
        target = f"{root}/deduped/{table}.parquet"
        write_table(raw.table(table).distinct(), target)
        counts = _tagged_counts(raw.raw(table), spark.read.parquet(target), "rows_in", "rows_out")
        out.append(counts.select(F.lit(table).alias("table"), "rows_in", "rows_out"))
    return reduce(DataFrame.unionByName, out)


def _tagged_counts(first: DataFrame, second: DataFrame, first_name: str, second_name: str) -> DataFrame:
    """Row counts of two tables in one row, from one aggregate over their tagged union."""
    tags = [F.lit(1).alias("_a"), F.lit(0).alias("_b")]
    both = first.select(*tags).unionByName(second.select(F.lit(0).alias("_a"), F.lit(1).alias("_b")))
    return both.agg(
        F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias(first_name),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias(second_name),
    )
