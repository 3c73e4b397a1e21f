"""Exact positions in a global sort order without funnelling rows through one task.

A window with an ORDER BY but no PARTITION BY (``row_number``, ``ntile``, ``lag``) moves every
row into a single partition. Here the rows are instead range-partitioned on the sort keys and
sorted within each partition; each row's position is its index within its partition plus the
number of rows in all earlier partitions. Only the per-partition counts (one row per partition,
a size fixed by the partition count) are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a 0-based ``name`` column giving each row's place in the total ``order``.

    ``order`` must be a total order (break ties with a unique key) so positions are
    deterministic. The sorted rows are checkpointed, so a recomputed task cannot renumber them.
    """
    partitions = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    tagged = (
        df.repartitionByRange(int(partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias(
            "_offset"
        ),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )


def _where_tiles_begin(groups: DataFrame, begin: Column, within: list[str], order: list[str]) -> DataFrame:
    """The groups that hold row ``begin`` when taken in ``order``, with its ``place`` inside the group."""
    before = F.sum("n").over(Window.partitionBy("name", *within).orderBy(*order)) - F.col("n")
    located = groups.withColumn("_before", before).withColumn("_begin", begin).withColumn("place", F.col("_begin") - F.col("_before"))
    return located.filter("place >= 0 AND place < n").drop("n", "_before", "_begin")


def tile_cuts(df: DataFrame, total: int, values: dict[str, Column], key: str, tiles: int) -> dict[str, list]:
    """Where each tile but the first begins when the ``total`` rows are ordered by a value, then by ``key``.

    Gives, for each name in ``values``, the rows (``value``, ``key``) that open a tile; tiles are those of SQL
    ``ntile``. Nothing is sorted as a whole: rows are counted by whole values, then, where a tile begins, by exact
    value and first letters of the key, and only the few rows of such a group are put in order.
    """
    starts = [t * (total // tiles) + min(t, total % tiles) for t in range(1, tiles)]
    starts = [s for s in starts if s < total]
    if not starts:
        return {name: [] for name in values}
    every = F.array(*[F.struct(F.lit(name).alias("name"), v.cast("decimal(38,2)").alias("value")) for name, v in values.items()])
    rows = df.select(F.col(key).alias("key"), F.explode(every).alias("v")).select(
        "v.name", "v.value", "key", F.floor("v.value").alias("whole"), F.substring("key", 1, 3).alias("letters")
    )
    count = F.count(F.lit(1)).alias("n")
    begin = F.explode(F.array(*[F.lit(s).cast("long") for s in starts]))
    wholes = _where_tiles_begin(rows.groupBy("name", "whole").agg(count), begin, [], ["whole"])
    # One row for each name and tile, here and below.
    exact = rows.join(F.broadcast(wholes), ["name", "whole"]).groupBy("name", "whole", "place", "value", "letters").agg(count)
    groups = _where_tiles_begin(exact, F.col("place"), ["whole", "place"], ["value", "letters"])
    few = rows.join(F.broadcast(groups), ["name", "whole", "value", "letters"])
    ordered = few.withColumn("_i", F.row_number().over(Window.partitionBy("name", "value", "letters", "place").orderBy("key")) - 1)
    found: dict[str, list] = {name: [] for name in values}
    for r in ordered.filter("_i = place").select("name", "value", "key").collect():
        found[r["name"]].append(r)
    return found


def tile_of(value: Column, key: str, cuts: list) -> Column:
    """The tile (from 1) of a row, by the ``tile_cuts`` of its value."""
    exact = value.cast("decimal(38,2)")
    reached = [(exact > c["value"]) | ((exact == c["value"]) & (F.col(key) >= c["key"])) for c in cuts]
    return sum((r.cast("int") for r in reached), F.lit(1)).cast("int")


def ntile_of(position: str | Column, total: str | Column, buckets: int) -> Column:
    """The ``ntile(buckets)`` group (1-based) of a 0-based position among ``total`` rows.

    Groups differ in size by at most one, earlier groups larger, as SQL ``ntile`` does.
    """
    pos = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    small = F.floor(n / buckets)
    extra = n % buckets
    big_rows = extra * (small + 1)
    in_big = F.floor(pos / (small + 1)) + 1
    in_small = extra + F.floor((pos - big_rows) / F.greatest(small, F.lit(1))) + 1
    return F.when(pos < big_rows, in_big).otherwise(in_small).cast("int")


def with_running_total(df: DataFrame, order: list[Column], value: str) -> DataFrame:
    """``df`` with each row's 0-based ``position`` in the total ``order`` and the sum of ``value`` ``before`` it.

    Works as ``with_position`` does: rows are numbered and summed within ranges, and one row per range tells what
    lies before it.
    """
    partitions = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = df.repartitionByRange(int(partitions), *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
    ahead = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_pid", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_rows"), F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_total"))
    inside = Window.partitionBy("_pid").orderBy(*order)
    earlier = F.coalesce(F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        ranged.withColumn("_place", F.row_number().over(inside)).withColumn("_earlier", earlier)
        .join(F.broadcast(offsets), "_pid")
        .withColumn("position", F.col("_rows") + F.col("_place") - 1).withColumn("before", F.col("_total") + F.col("_earlier"))
        .drop("_pid", "_place", "_earlier", "_rows", "_total")
    )
