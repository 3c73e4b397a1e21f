"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every linked node.

    Each round hangs every node's larger neighbours, then its smaller ones, onto the smallest
    neighbour known so far, which shortens a chain by a constant factor; the loop ends when a
    round leaves the links as they were, which is when each component is a star around its
    smallest node. The links are checkpointed after each round and never gathered anywhere; only
    their number and a checksum reach the driver. Links with a null end or to the node itself say
    nothing and are left out.
    """
    stars = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), F.col(a).isNotNull() & F.col(b).isNotNull())
        .toDF("high", "low", "whole")
        .filter("whole AND high != low")
        .select("high", "low")
        .distinct()
        .checkpoint()
    )
    seen = _state(stars)
    while True:
        stars = _to_smaller(_to_larger(stars)).checkpoint()
        now = _state(stars)
        if now == seen:
            break
        seen = now
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _to_larger(stars: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours onto the smallest of the node and its neighbours."""
    arcs = stars.toDF("node", "other").unionByName(stars.select(F.col("low").alias("node"), F.col("high").alias("other")))
    smallest = arcs.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return (
        _looked_up(arcs.filter("other > node"), smallest, "node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _to_smaller(stars: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours onto the smallest of those."""
    smallest = stars.groupBy("high").agg(F.min("low").alias("least"))
    return (
        _looked_up(stars, smallest, "high")
        .filter("low != least")
        .select(F.col("low").alias("high"), F.col("least").alias("low"))
        .unionByName(smallest.toDF("high", "low"))
        .distinct()
    )


def _looked_up(links: DataFrame, smallest: DataFrame, node: str) -> DataFrame:
    """``links`` with the ``least`` of their ``node``.

    ``smallest`` is grouped by node already, and a join on the same column would reuse that placement. Spark
    splits a skewed key only between two shuffles made for the join, so the key is wrapped: a node with a
    large share of all links is then spread over many tasks.
    """
    keyed = smallest.select(F.struct(F.col(node).alias("node")).alias("_key"), "least")
    return links.withColumn("_key", F.struct(F.col(node).alias("node"))).join(keyed, "_key").drop("_key")
