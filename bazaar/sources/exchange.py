"""Marketplace tables as CSV files, written and read back without changing a value.

A null is an empty field without quotes, an empty string one in quotes. Quotes inside a value are doubled;
padding, line breaks and backslashes stand as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaar.sources.schemas import SCHEMAS

_SHARED = dict(header=True, quote='"', escape='"', encoding="UTF-8", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
# Spark takes a value equal to its sign for null as null, quoted or not. No text holds these private characters.
_NULL = "\ue000\ue001\ue002"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV files under ``path``, replacing an earlier export."""
    df.write.mode("overwrite").options(**_SHARED, nullValue="", emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The exported ``table`` with its declared types; its columns are checked against the files' headers.

    Values may hold line breaks, so a file is read by one task; exports have many files.
    """
    reader = spark.read.schema(SCHEMAS[table]).options(**_SHARED, multiLine=True, enforceSchema=False, nullValue=_NULL, emptyValue="", maxCharsPerColumn=-1)
    return reader.option("mode", "FAILFAST").csv(path)
