"""Exact top-k search by inner product with a paged M-tree.

An inner product is not a distance, but one more coordinate, ``sqrt(M**2 - |x|**2)`` with the largest norm
``M``, gives all vectors the same length; the nearest to a query, whose own extra coordinate is 0, then
have the largest products. In that space the vectors form a tree: regions around a bounded number of pivots,
split by distance as often as it takes until their pages are of bounded size, and nodes within a page. Every
level keeps covering radii and each entry's distance to its parent, so the triangle inequality rules out
regions, pages, nodes and single vectors, the last three mostly without computing a distance.

Queries travel in blocks. A block first searches the page that holds its queries for a good lower limit, then
the regions that the limit leaves, nearest nodes first. Repeated vectors are stored and searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bazaar.llm.sampling import smallest
from bazaar.llm.storage import stored

_PAGE = (
    "region int, ids binary, vectors binary, to_node binary, nodes binary, sizes binary, radii binary, to_page binary, "
    "centre binary, radius double, to_region double, asked binary, queries binary"
)
#: Most parts that a full part is split into at once.
_FAN = 64


def _lift(vectors: np.ndarray, norm: float) -> np.ndarray:
    """The vectors with the coordinate that gives all of them the length ``norm``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(norm**2 - (vectors**2).sum(axis=1), 0))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def _reach(queries: np.ndarray, limits: np.ndarray, norm: float) -> np.ndarray:
    """How far from each query a vector can lie and still reach its limit, with some room for rounding."""
    square = (queries**2).sum(axis=1) + norm**2
    return np.sqrt(np.maximum(square - 2 * limits, 0)) + 1e-6 * (1 + norm + np.sqrt(square))


def build_page(ids: np.ndarray, vectors: np.ndarray, norm: float) -> dict[str, np.ndarray]:
    """A page: its vectors grouped into nodes, with the distances that later bounds need."""
    lifted = _lift(vectors, norm)
    centre = lifted.mean(axis=0)
    pivots = lifted[np.argsort(ids, kind="stable")[: max(1, int(len(ids) ** 0.5))]]
    apart = _distances(lifted, pivots)
    node = apart.argmin(axis=1)
    order = np.lexsort((ids, node))
    used, first, sizes = np.unique(node[order], return_index=True, return_counts=True)
    to_node = apart[order, node[order]]
    return {
        "ids": ids[order], "vectors": vectors[order], "to_node": to_node, "nodes": pivots[used], "sizes": sizes,
        "radii": np.maximum.reduceat(to_node, first), "to_page": _distances(pivots[used], centre[None])[:, 0],
        "centre": centre,
    }


def search_page(queries: np.ndarray, limits: np.ndarray, page: dict[str, np.ndarray], norm: float, k: int) -> tuple[np.ndarray, ...]:
    """Each query's best ``k`` vectors in a page that reach its limit: rows of (query, id, product),
    and the new limits. A limit is the least product that can still matter; it rises as results
    come in.
    """
    flat = np.column_stack([queries, np.zeros(len(queries))])
    square = (queries**2).sum(axis=1) + norm**2
    slack = 1e-6 * (1 + norm + np.sqrt(square))
    reach = lambda rows: np.sqrt(np.maximum(square[rows] - 2 * limits[rows], 0)) + slack[rows]
    limits = limits.copy()
    to_centre = _distances(flat, page["centre"][None])[:, 0]
    parent_bound = np.abs(to_centre[:, None] - page["to_page"]) - page["radii"]
    everyone = np.arange(len(queries))
    near = parent_bound <= reach(everyone)[:, None]
    bound = np.full(near.shape, np.inf)
    to_nodes = np.full(near.shape, np.inf)
    for node in np.flatnonzero(near.any(axis=0)):
        rows = np.flatnonzero(near[:, node])
        to_nodes[rows, node] = _distances(flat[rows], page["nodes"][node : node + 1])[:, 0]
        bound[rows, node] = to_nodes[rows, node] - page["radii"][node]
    stops = np.cumsum(page["sizes"])
    top = np.full((len(queries), k), -np.inf)
    hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for node in np.argsort(bound.min(axis=0), kind="stable"):
        rows = np.flatnonzero(bound[:, node] <= reach(everyone))
        if not len(rows):
            continue
        members = slice(stops[node] - page["sizes"][node], stops[node])
        possible = np.abs(to_nodes[rows, node][:, None] - page["to_node"][members]) <= reach(rows)[:, None]
        at = np.flatnonzero(possible.any(axis=0)) + members.start
        products = queries[rows] @ page["vectors"][at].T
        row, member = np.nonzero(products >= limits[rows][:, None])
        if len(row):
            hits.append((rows[row], page["ids"][at[member]], products[row, member]))
            top[rows] = -np.partition(-np.concatenate([top[rows], products], axis=1), k - 1, axis=1)[:, :k]
            limits[rows] = np.maximum(limits[rows], top[rows].min(axis=1))
    row, ids, products = (np.concatenate(column) for column in zip(*hits))
    keep = products >= limits[row]
    row, ids, products = row[keep], ids[keep], products[keep]
    order = np.lexsort((ids, -products, row))
    row, ids, products = row[order], ids[order], products[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], ids[keep], products[keep], limits


def _unpack(row: tuple, width: int) -> dict[str, np.ndarray]:
    return {
        "ids": np.frombuffer(row.ids, np.int64), "vectors": np.frombuffer(row.vectors).reshape(-1, width), "to_node": np.frombuffer(row.to_node),
        "nodes": np.frombuffer(row.nodes).reshape(-1, width + 1), "sizes": np.frombuffer(row.sizes, np.int64),
        "radii": np.frombuffer(row.radii), "to_page": np.frombuffer(row.to_page), "centre": np.frombuffer(row.centre),
    }


def split(lifted: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Rows of the given vectors in parts of at most ``most``, full parts being split around pivots of their own."""
    parts = [np.arange(len(lifted))]
    while parts:
        part = parts.pop()
        if len(part) <= most:
            yield part
            continue
        nearest = _distances(lifted[part], lifted[part[: min(_FAN, 1 + len(part) // most)]]).argmin(axis=1)
        own = [part[nearest == i] for i in np.unique(nearest)]
        # vectors too close to tell apart are cut by number
        parts += own if len(own) > 1 else np.array_split(part, -(-len(part) // most))


def _split_regions(placed: DataFrame, most: int, norm: float) -> DataFrame:
    """``placed`` with the ``leaf`` of each vector: its region, split by distance until it holds ``most`` vectors or fewer.

    Each turn splits all leaves that are too large, around pivots of their own; the vectors travel in blocks. What no
    distance tells apart after several turns is cut by hash, as ``cut`` says.
    """
    placed = placed.withColumn("leaf", F.col("region").cast("string"))
    schema = "id long, vector array<double>, region int, asks boolean, leaf string"

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        columns = {name: [np.ascontiguousarray(part[name]).tobytes()] for name in ("id", "asks")}
        return pd.DataFrame({"leaf": part["leaf"].iloc[:1].tolist(), "region": [int(part["region"].iloc[0])], **columns, "vectors": [np.stack(part["vector"].to_numpy()).tobytes()]})

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids = np.frombuffer(row.id, np.int64)
                vectors = np.frombuffer(row.vectors).reshape(len(ids), -1)
                child = _distances(_lift(vectors, norm), _lift(np.stack(row.pivots), norm)).argmin(axis=1)
                yield pd.DataFrame({"id": ids, "vector": list(vectors), "region": row.region, "asks": np.frombuffer(row.asks, bool), "leaf": [f"{row.leaf}.{c}" for c in child]})

    for _ in range(8):
        sizes = placed.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"))
        large = stored(sizes.filter(F.col("n") > most))
        if large.isEmpty():
            return placed.withColumn("cut", F.lit(0))
        full = placed.join(large, "leaf")
        pivots = smallest(full.select("leaf", "vector", F.xxhash64("id").alias("order")), "leaf", "order", _FAN).groupBy("leaf").agg(F.collect_list("vector").alias("pivots"))
        blocks = full.groupBy("leaf", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / most))).applyInPandas(pack, "leaf string, region int, id binary, asks binary, vectors binary")
        placed = stored(placed.join(large, "leaf", "left_anti").select("id", "vector", "region", "asks", "leaf").unionByName(blocks.join(pivots, "leaf").mapInPandas(deal, schema)))
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / most).alias("cuts"))
    return placed.join(sizes, "leaf").withColumn("cut", F.pmod(F.xxhash64("id"), F.col("cuts")).cast("int"))


def top_products(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int = 20, page_rows: int = 512, most_regions: int = 1024, task_pages: int = 64) -> DataFrame:
    """For every query row, the ``k`` other rows whose vectors have the largest inner products with it.

    Columns: ``query``, ``rank`` from 1, ``key`` and ``product``; ties go to the smaller key. Rows whose
    key or vector is null, or whose vector holds a null, infinite or undefined component, take no
    part, neither as query nor as candidate; a shorter vector counts as padded with zeros. Keys are
    whole numbers; exactly repeated rows count once. Products are exact for whole components while
    they stay below 2**53. Fewer than ``k`` other rows give fewer results; no query, none.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(
        vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .filter(F.col("key").isNotNull() & F.col("vector").isNotNull() & finite)
        .withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    )
    width, norm = rows.agg(F.max(F.size("vector")), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    width, norm = width or 0, float(norm or 0) ** 0.5
    padded = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))

    groups = stored(
        smallest(padded.select("key", "vector").distinct(), "vector", "key", k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("key")).alias("keys"))
        .withColumn("id", F.col("keys")[0])
    )
    total = groups.count()
    count = min(most_regions, -(-total // page_rows)) or 1
    sample = groups.orderBy(F.xxhash64("id"), "id").limit(count).select("vector").toPandas()
    centres = _lift(np.stack(sample["vector"].to_numpy()) if len(sample) else np.zeros((1, width)), norm)

    @F.pandas_udf("region int, away double")
    def nearest(column: pd.Series) -> pd.DataFrame:
        if not len(column):
            return pd.DataFrame({"region": pd.Series(dtype="int32"), "away": pd.Series(dtype="float64")})
        apart = _distances(_lift(np.stack(column.to_numpy()), norm), centres)
        return pd.DataFrame({"region": apart.argmin(axis=1).astype("int32"), "away": apart.min(axis=1)})

    asked = stored(padded.filter("asks").select(F.col("key").alias("query"), "vector").distinct().join(groups.select("vector", "id"), "vector").select("query", "id"))
    asking = asked.select("id", F.lit(True).alias("asks")).distinct()
    placed = stored(
        groups.select("id", "vector", nearest("vector").alias("at")).join(asking, "id", "left")
        .select("id", "vector", "at.region", "at.away", F.coalesce("asks", F.lit(False)).alias("asks"))
    )
    found = {r["region"]: r["radius"] for r in placed.groupBy("region").agg(F.max("away").alias("radius")).collect()}
    radii = np.array([found.get(i, -np.inf) for i in range(len(centres))])

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("id")
        region, ids, vectors, asks = int(part["region"].iloc[0]), part["id"].to_numpy(), np.stack(part["vector"].to_numpy()), part["asks"].to_numpy(bool)
        lifted, out = _lift(vectors, norm), []
        for rows in split(lifted, page_rows):
            page = build_page(ids[rows], vectors[rows], norm)
            own = rows[asks[rows]]
            packed = {name: np.ascontiguousarray(values).tobytes() for name, values in {**page, "asked": ids[own], "queries": vectors[own]}.items()}
            away = _distances(page["centre"][None], np.stack([*lifted[rows], centres[region]]))[0]
            out.append({"region": region, **packed, "radius": away[:-1].max(), "to_region": away[-1]})
        return pd.DataFrame(out)

    leaves = _split_regions(placed.drop("away"), task_pages * page_rows, norm)
    pages = stored(leaves.groupBy("leaf", "cut").applyInPandas(build, _PAGE))

    def first_look(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                queries = np.frombuffer(row.queries).reshape(-1, width)
                limits = search_page(queries, np.full(len(queries), -np.inf), _unpack(row, width), norm, k + 1)[3]
                flat = np.column_stack([queries, np.zeros(len(queries))])
                near = _distances(flat, centres) - radii <= _reach(queries, limits, norm)[:, None]
                wanted = np.flatnonzero(near.any(axis=0))
                yield pd.DataFrame({
                    "region": wanted.astype("int32"), "asked": [np.frombuffer(row.asked, np.int64)[near[:, r]].tobytes() for r in wanted],
                    "queries": [queries[near[:, r]].tobytes() for r in wanted],
                    "limits": [limits[near[:, r]].tobytes() for r in wanted],
                })

    def full_look(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                asked, queries, limits = (b"".join(block[name] for block in row.blocks) for name in ("asked", "queries", "limits"))
                asked, queries, limits = np.frombuffer(asked, np.int64), np.frombuffer(queries).reshape(-1, width), np.frombuffer(limits)
                # the page's stored distance to its region's centre rules it out for some queries
                to_region = _distances(np.column_stack([queries, np.zeros(len(queries))]), centres[row.region][None])[:, 0]
                near = np.abs(to_region - row.to_region) - row.radius <= _reach(queries, limits, norm)
                query, ids, products, _ = search_page(queries[near], limits[near], _unpack(row, width), norm, k + 1)
                yield pd.DataFrame({"asked": asked[near][query], "id": ids, "product": products})

    start = pages.filter(F.octet_length("asked") > 0)
    deals = -(-asked.select("id").distinct().count() // page_rows) or 1
    second = (
        start.mapInPandas(first_look, "region int, asked binary, queries binary, limits binary")
        .groupBy("region", F.pmod(F.xxhash64("asked"), F.lit(deals)))
        .agg(F.collect_list(F.struct("asked", "queries", "limits")).alias("blocks"))
        .select("region", "blocks")
        .join(pages.drop("asked", "queries"), "region")
    )
    hits = second.mapInPandas(full_look, "asked long, id long, product double")
    ranked = Window.partitionBy("asked").orderBy(F.desc("product"), "key")
    best = (
        hits.join(groups.select("id", "keys"), "id")
        .select("asked", "product", F.explode("keys").alias("key"))
        .withColumn("nth", F.row_number().over(ranked))
        .filter(F.col("nth") <= k + 1)
        .groupBy("asked")
        .agg(F.sort_array(F.collect_list(F.struct("nth", "key", "product"))).alias("best"))
    )
    others = F.slice(F.filter("best", lambda b: b["key"] != F.col("query")), 1, k)
    return (
        asked.join(best, asked["id"] == best["asked"])
        .select("query", F.posexplode(others).alias("rank", "hit"))
        .select("query", (F.col("rank") + 1).alias("rank"), "hit.key", "hit.product")
    )
