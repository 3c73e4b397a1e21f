"""Binding the marketplace tables of one location for scanning.

``load_dataset`` opens nothing eagerly: each table is scanned the first time it is used, read by
column name and conformed to its declared schema. Parquet keeps column pruning and filter
pushdown at the scan; CSV is read as text and cast once (Spark's CSV reader turns a CR LF line
break inside quoted text into LF, so Parquet is the format for exact text); a catalog database
is read with ``spark.table``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.sources.schemas import SCHEMAS

# Logical names used by the analyses, mapped to the stored table names.
LOGICAL_TABLES: dict[str, str] = {
    "orders": "shop_orders",
    "items": "order_items",
    "payments": "order_payments",
    "reviews": "order_reviews",
    "customers": "shop_customers",
    "sellers": "shop_sellers",
    "products": "shop_products",
    "categories": "category_names",
    "geolocation": "geo_zip_points",
    "accounts": "shop_accounts",
}

# Stored schema of each Parquet table by its path and state. Reading one takes a Spark job.
_stored_schemas: dict[tuple, T.StructType] = {}


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet table at ``path``, whose columns are looked up again only after its files changed."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(place):
        return spark.read.parquet(path)
    size = files.getContentSummary(place)
    state = (path, files.getFileStatus(place).getModificationTime(), size.getLength(), size.getFileCount())
    if state not in _stored_schemas:
        _stored_schemas[state] = spark.read.parquet(path).schema
    return spark.read.schema(_stored_schemas[state]).parquet(path)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` by name and cast them to their declared types.

    Extra input columns are dropped and a missing declared column fails the query. In string
    input, blank or white-space-only values of timestamp and number columns become NULL before
    the cast, so that they do not raise under ANSI mode; other malformed values still fail.
    """
    schema = SCHEMAS[table]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {table} lacks declared columns {missing}")
    input_types = dict(df.dtypes)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if input_types[f.name] == "string" and not isinstance(f.dataType, T.StringType):
            c = F.when(c.rlike(r"[^\s\p{Z}\x{85}]"), c)
        if input_types[f.name] != f.dataType.simpleString():
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


@dataclass
class MarketplaceTables:
    """The tables of one marketplace location, each opened on first use."""

    spark: SparkSession
    location: str
    format: str = "parquet"
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def raw(self, table: str) -> DataFrame:
        """The stored table, without conforming.

        The stored column names count, so ``conform`` can cast by name and reject a table that
        lacks a declared column. Only review texts hold line breaks; other CSV files are split
        among tasks by line.
        """
        if self.format == "parquet":
            return _read_parquet(self.spark, os.path.join(self.location, f"{table}.parquet"))
        if self.format == "csv":
            return (
                self.spark.read.option("header", True)
                .option("multiLine", table == "order_reviews")
                .option("escape", '"')
                .csv(os.path.join(self.location, f"{table}.csv"))
            )
        if self.format == "table":
            prefix = f"{self.location}." if self.location else ""
            return self.spark.table(f"{prefix}{table}")
        raise ValueError(f"unknown format {self.format!r}")

    def table(self, table: str) -> DataFrame:
        """The stored table conformed to its declared schema."""
        if table not in self._cache:
            self._cache[table] = conform(self.raw(table), table)
        return self._cache[table]

    def __getattr__(self, name: str) -> DataFrame:
        if name in LOGICAL_TABLES:
            return self.table(LOGICAL_TABLES[name])
        raise AttributeError(name)


def load_dataset(spark: SparkSession, location: str, format: str = "parquet") -> MarketplaceTables:
    """Bind the marketplace tables stored at ``location``.

    ``format`` is ``"parquet"`` (``<location>/<table>.parquet``), ``"csv"``
    (``<location>/<table>.csv`` with a header row) or ``"table"`` (``location`` is a catalog
    database, or empty for the current one). A table without one of its declared columns
    raises an error when it is first used.
    """
    return MarketplaceTables(spark, location, format)
