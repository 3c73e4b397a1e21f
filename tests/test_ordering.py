"""Global positions and ntile groups without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from bazaar.functions.ordering import ntile_of, tile_cuts, tile_of, with_position


def test_positions_equal_row_number_and_ntile(spark):
    df = spark.range(0, 5003, numPartitions=7).select(
        (F.col("id") % 37).alias("k"), (F.col("id") * 7919 % 5003).alias("u")
    )
    order = [F.col("k").desc(), F.col("u").asc()]
    got = with_position(df, order, "pos").select(
        "k", "u", "pos", ntile_of("pos", F.lit(5003), 5).alias("tile")
    )
    w = Window.orderBy(*order)
    want = df.select("k", "u", (F.row_number().over(w) - 1).alias("pos"), F.ntile(5).over(w).alias("tile"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_tiles_by_cuts_match_a_window(spark):
    for rows in (0, 1, 3, 7, 500):
        df = spark.range(rows).selectExpr("sha1(cast(id AS string)) AS k", "cast(id % 7 - 3 AS decimal(12,2)) / 4 AS a", "if(id % 10 = 0, id, 1) AS b")
        values = {"x": F.col("a"), "y": -F.col("b")}
        cuts = tile_cuts(df, rows, values, "k", 4)
        tile = lambda column: F.expr(f"ntile(4) OVER (ORDER BY {column}, k)")
        same = [tile_of(v, "k", cuts[name]) == tile(column) for (name, v), column in zip(values.items(), ("a", "-b"))]
        assert df.select(*[s.alias(f"s{i}") for i, s in enumerate(same)]).filter("NOT (s0 AND s1)").count() == 0
