"""Graph analyses as iterated DataFrame joins: buyer-seller components and category PageRank.

Each iteration is a join of the edge list with the current node values followed by a grouped
aggregate, so work is spread over the edges and nothing is gathered on the driver. The node
values are checkpointed each round to cut the growing lineage; only a convergence scalar (rows
changed, largest change) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.components import connected_components
from bazaar.operators.categories import category_pairs_bought_together
from bazaar.operators.snapshots import current_orders, customer_rows, item_lines


def buyer_seller_edges(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (person, seller) pairs: the person bought an item line from the seller."""
    people = (
        current_orders(orders, "customer_id")
        .join(customer_rows(customers, "customer_unique_id"), "customer_id", "inner")
        .select("order_id", "customer_unique_id")
    )
    return (
        item_lines(items, "seller_id")
        .select("order_id", "seller_id")
        .distinct()
        .join(people, "order_id", "inner")
        .select(F.col("customer_unique_id").alias("person"), F.col("seller_id").alias("seller"))
        .filter(F.col("person").isNotNull() & F.col("seller").isNotNull())
        .distinct()
    )


def purchase_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Component labels of a bipartite person-seller graph: the smallest seller id reachable.

    Returns (seller labels, person labels). Each person is first contracted onto the smallest
    seller they bought from (their hub): linking every seller of a person to that hub keeps the
    sellers connected exactly as the person did, with one edge per (person, seller) instead of
    one per pair of the person's sellers. Components are then found on the seller graph only,
    which is far smaller than the person-seller edge list; a person takes the label of its hub.
    """
    edges = edges.checkpoint(eager=True)
    hubs = edges.groupBy("person").agg(F.min("seller").alias("hub")).checkpoint(eager=True)
    links = edges.join(hubs, "person").select("hub", "seller")
    found = connected_components(links, "hub", "seller").withColumnRenamed("node", "seller")
    labels = (
        edges.select("seller").distinct().join(found, "seller", "left")
        .select("seller", F.coalesce("component", "seller").alias("label"))
    )
    persons = hubs.join(labels.withColumnRenamed("seller", "hub"), "hub").select("person", "label")
    return labels, persons


def buyer_seller_components(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """People and sellers linked by purchases, grouped into connected components.

    ``component_id`` is the smallest seller id of the component, ``component_size`` its nodes of
    both kinds; only nodes with at least one link appear.
    """
    sellers, persons = purchase_components(buyer_seller_edges(customers, orders, items))
    nodes = persons.select(
        F.lit("person").alias("node_type"), F.col("person").alias("node_id"), F.col("label").alias("component_id")
    ).unionByName(
        sellers.select(
            F.lit("seller").alias("node_type"), F.col("seller").alias("node_id"), F.col("label").alias("component_id")
        )
    )
    sizes = nodes.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(sizes, "component_id").select("node_type", "node_id", "component_id", "component_size")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-13, max_rounds: int = 400, check_every: int = 10
) -> DataFrame:
    """PageRank of an undirected weighted graph given as (a, b, w) rows, one per edge.

    PR(v) = (1 - d) / N + d * sum over neighbours u of PR(u) * w(u, v) / W(u); ranks sum to 1.
    Power iteration; every ``check_every`` rounds the ranks are checkpointed and the loop stops
    once no rank moved by ``tol`` or more over those rounds. It raises an error if that takes more
    than ``max_rounds`` rounds, which it does not unless ``tol`` is finer than the sums are exact.
    """
    arcs = (
        edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w")
        .unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w"))
    )
    out_weight = arcs.groupBy("src").agg(F.sum("w").alias("total_w"))
    arcs = (
        arcs.join(out_weight, "src")
        .select("src", "dst", (F.col("w") / F.col("total_w")).cast("double").alias("p"))
        .checkpoint(eager=True)
    )
    nodes = arcs.select(F.col("src").alias("node")).distinct()
    n = nodes.count()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    for _ in range(0, max_rounds, check_every):
        previous = ranks
        for _ in range(check_every):
            flow = (
                arcs.join(ranks.withColumnRenamed("node", "src"), "src")
                .groupBy("dst")
                .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
            )
            ranks = ranks.join(flow.withColumnRenamed("dst", "node"), "node", "left").select(
                "node", (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")
            )
        ranks = ranks.checkpoint(eager=True)
        delta = (
            ranks.join(previous.withColumnRenamed("rank", "old"), "node")
            .agg(F.max(F.abs(F.col("rank") - F.col("old"))))
            .first()[0]
        )
        if delta is None or delta < tol:
            return ranks
    raise RuntimeError(f"ranks still moved by {delta} after {max_rounds} rounds")


def category_copurchase_pagerank(items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """PageRank of English categories over the graph of categories bought in one order."""
    pairs = category_pairs_bought_together(items, products, categories).select(
        F.col("category_a").alias("a"), F.col("category_b").alias("b"), F.col("num_orders").alias("w")
    ).checkpoint(eager=True)
    degree = (
        pairs.select(F.col("a").alias("category"))
        .unionByName(pairs.select(F.col("b").alias("category")))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("degree"))
    )
    ranks = pagerank(pairs).select(F.col("node").alias("category"), F.col("rank").alias("pagerank"))
    return ranks.join(degree, "category").select("category", "pagerank", "degree").orderBy("category")
