"""Connected components of long chains, stars and loose links."""

from __future__ import annotations

from bazaar.functions import components
from bazaar.functions.components import connected_components


def test_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(0, 300)]
    star = [(1000, x) for x in range(1001, 1050)]
    links = spark.createDataFrame([*chain, *star, (2000, 2000), (None, 5), (7, 6)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(301)}, **{x: 1000 for x in range(1000, 1050)}}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0


def test_links_of_one_node_are_spread(spark):
    links = spark.range(1, 60_001).selectExpr("0L AS a", "id AS b").union(spark.range(200_000, 205_000).selectExpr("id AS a", "id + 5000 AS b"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for step in (components._to_larger, components._to_smaller):
            joined = step(links.selectExpr("b AS high", "a AS low") if step is components._to_larger else links.selectExpr("a + 300000 AS high", "b AS low"))
            joined.collect()
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
        found = connected_components(links, "a", "b").groupBy("component").count().orderBy("component").limit(2).collect()
        assert [tuple(r) for r in found] == [(0, 60_001), (200_000, 2)]
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
