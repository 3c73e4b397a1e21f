"""Idempotent micro-batch output.

Structured Streaming re-runs a micro-batch with the same id after a failure. Writing each batch
to its own ``batch=<id>`` folder with overwrite makes that replay harmless: the folder is
replaced by identical rows, so the log holds every batch exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.plans.parts import merge_parts
from bazaar.plans.storage import delete_table, is_finished, list_dirs, write_table


Reduce = Callable[[DataFrame], DataFrame]


def batch_log(
    path: str, reduce: Reduce, schema: T.StructType, merge: Reduce | None = None, compact_every: int = 32
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``reduce(batch)`` to ``<path>/batch=<id>``.

    Every ``compact_every`` batches the log so far, reduced by ``merge`` (``reduce`` if none), is
    written as a compaction, from which later reads start.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(reduce(batch), f"{path}/batch={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            write_table(read_merged(batch.sparkSession, path, schema, merge or reduce), f"{path}/_base/upto={batch_id}")

    return write


def merged_table(path: str, key: str, schema: T.StructType, merge: Reduce) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges every batch into the table of one row per ``key`` at ``path``.

    A batch writes anew only the parts of the table that hold its keys, from the last version of an earlier
    batch, so a batch that is run again has the same effect. Parts that this run wrote are deleted two versions
    after they were replaced: a reader of the last version but one can finish.
    """
    written: set[str] = set()
    replaced: list[list[str]] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        new, old = merge_parts(batch, path, key, schema, merge, batch_id)
        written.update(new)
        replaced.append([folder for folder in old if folder in written])
        if len(replaced) > 1:
            for folder in replaced.pop(0):
                delete_table(batch.sparkSession, f"{path}/{folder}")

    return write


def read_log(spark: SparkSession, path: str, schema: T.StructType, after: int = -1) -> DataFrame:
    """Batches of a log with an id above ``after`` (an empty frame of ``schema`` if none).

    The ``batch=<id>`` folders are a partition column, so the filter prunes whole folders.
    """
    if not any(name.startswith("batch=") for name in list_dirs(spark, path)):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    rows = spark.read.schema(with_batch).parquet(path)
    return rows.filter(F.col("batch") > F.lit(after)).select(*schema.fieldNames())


def _latest_base(spark: SparkSession, path: str) -> tuple[str | None, int]:
    """The newest finished compaction of a log and the last batch id it covers."""
    bases = sorted(
        (int(n.split("=", 1)[1]) for n in list_dirs(spark, f"{path}/_base") if n.startswith("upto=")), reverse=True
    )
    for upto in bases:
        if is_finished(spark, f"{path}/_base/upto={upto}"):
            return f"{path}/_base/upto={upto}", upto
    return None, -1


def read_merged(spark: SparkSession, path: str, schema: T.StructType, merge: Reduce) -> DataFrame:
    """The log reduced by ``merge``, reading the newest compaction plus the batches after it.

    ``merge`` must map rows of ``schema`` to rows of ``schema`` and be associative (a maximum,
    a sum of partials, a distinct).
    """
    base, upto = _latest_base(spark, path)
    fields = schema.fieldNames()
    rows = read_log(spark, path, schema, after=upto)
    if base:
        rows = spark.read.schema(schema).parquet(base).select(*fields).unionByName(rows)
    return merge(rows).select(*fields)


def overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function replacing the table at ``path`` by each (complete) batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write
