"""Reading a marketplace table as a stream of new files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bazaar.plans.storage import _fs_path
from bazaar.sources.schemas import SCHEMAS


def table_stream(
    spark: SparkSession, location: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``table`` at ``location`` with its declared schema.

    ``<location>/<table>.parquet`` may be one file or a folder of part files; new files appearing
    there later are picked up as new micro-batches. ``max_files_per_trigger`` bounds a batch.
    """
    path = os.path.join(location, f"{table}.parquet")
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = _fs_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(location)
