"""The sellers nearest to each customer zip prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bazaar.operators.geo import LAT_RANGE, LNG_RANGE, ZIP_PREFIX_CENTROIDS_SQL, haversine_km, zip_prefix_centroids

# Sides of the grid's cells in degrees; each is twice the one before, and the last holds the whole country.
CELL_SIDES = [0.0625 * 2**level for level in range(11)]


def _cell(axis: str, low: float, side: Column) -> Column:
    return F.floor((F.col(axis) - low) / side).cast("int")


def nearest_sellers_by_zip(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sellers nearest to each customer zip prefix, by great-circle distance of the centroids.

    Ties go to the smaller ``seller_id``. Prefixes and sellers without a centroid are left out.

    A map grid stands in for comparing all pairs. Each customer prefix takes the smallest cell around it that
    holds ``n`` sellers. No farther away than that cell is wide lie all it looks for, so they are among the
    sellers of the nine cells of twice the side around it: within the country's latitudes a degree of longitude is
    never shorter than 0.81 degrees of latitude, and a cell's diagonal fits into twice its side there. Of the
    sellers of one prefix, which are all equally far, only the first ``n`` can count.
    """
    centroids = zip_prefix_centroids(geolocation).select("zip_code_prefix", "lat", "lng").checkpoint()
    first = F.row_number().over(Window.partitionBy("zip_code_prefix").orderBy("seller_id"))
    near = (
        sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix")).distinct()
        .withColumn("first", first).filter(F.col("first") <= n)
        .join(centroids, "zip_code_prefix")
        .select("seller_id", F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng"))
    )
    places = customers.select(F.col("customer_zip_code_prefix").alias("zip_code_prefix")).distinct().join(centroids, "zip_code_prefix")

    levels = F.explode(F.array(*[F.struct(F.lit(i).alias("level"), F.lit(side).alias("side")) for i, side in enumerate(CELL_SIDES)]))
    top = len(CELL_SIDES) - 1
    in_cells = near.select("*", levels.alias("l")).select(
        "seller_id", "seller_lat", "seller_lng", "l.level", _cell("seller_lat", LAT_RANGE[0], F.col("l.side")).alias("y"), _cell("seller_lng", LNG_RANGE[0], F.col("l.side")).alias("x")
    )
    full = in_cells.groupBy("level", "y", "x").agg(F.count(F.lit(1)).alias("sellers")).filter((F.col("sellers") >= n) | (F.col("level") == top))
    smallest = (
        places.select("*", levels.alias("l"))
        .select("zip_code_prefix", "lat", "lng", "l.level", _cell("lat", LAT_RANGE[0], F.col("l.side")).alias("y"), _cell("lng", LNG_RANGE[0], F.col("l.side")).alias("x"))
        .join(full, ["level", "y", "x"])
        .groupBy("zip_code_prefix", "lat", "lng").agg(F.least(F.min("level") + 1, F.lit(top)).alias("level"))
    )
    side = F.element_at(F.array(*[F.lit(s) for s in CELL_SIDES]), F.col("level") + 1)
    around = smallest.withColumn("dy", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn("dx", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).select(
        "zip_code_prefix", "lat", "lng", "level", (_cell("lat", LAT_RANGE[0], side) + F.col("dy")).alias("y"), (_cell("lng", LNG_RANGE[0], side) + F.col("dx")).alias("x")
    )
    rank = F.row_number().over(Window.partitionBy("customer_zip").orderBy("distance_km", "seller_id"))
    return (
        around.join(in_cells, ["level", "y", "x"])
        .select(F.col("zip_code_prefix").alias("customer_zip"), "seller_id", haversine_km("lat", "lng", "seller_lat", "seller_lng").alias("distance_km"))
        .withColumn("distance_rank", rank).filter(F.col("distance_rank") <= n)
        .select("customer_zip", "seller_id", "distance_rank", "distance_km")
    )


NEAREST_SELLERS_BY_ZIP_SQL = f"""
WITH z AS ({ZIP_PREFIX_CENTROIDS_SQL}),
c AS (SELECT DISTINCT customer_zip_code_prefix AS customer_zip FROM shop_customers),
d AS (
  SELECT customer_zip, seller_id,
    2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(zs.lat) - radians(zc.lat)) / 2), 2)
      + cos(radians(zc.lat)) * cos(radians(zs.lat)) * pow(sin((radians(zs.lng) - radians(zc.lng)) / 2), 2)))) AS distance_km
  FROM c JOIN z zc ON zc.zip_code_prefix = customer_zip, shop_sellers s JOIN z zs ON zs.zip_code_prefix = s.seller_zip_code_prefix
)
SELECT customer_zip, seller_id, CAST(row_number() OVER (PARTITION BY customer_zip ORDER BY distance_km, seller_id) AS INTEGER) AS distance_rank, distance_km
FROM d QUALIFY distance_rank <= 5
"""
