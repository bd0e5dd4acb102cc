"""Exact top-k search by inner product in an M-tree whose pages are rows of a table.

The tree has three levels.  Routing objects are fitted to a bounded sample; every vector belongs
to the nearest one.  Its vectors are dealt into pages of bounded size, and each page keeps its
centre, covering radius and the distance from its centre to its routing object.  The vectors
are the leaves.

The search goes best first.  Each query reads one page near it, whose k-th best score is a floor
for the result.  Then it visits just the pages that may hold a vector above its floor.  By the
triangle inequality most pages are ruled out from stored distances, without a look at the
vectors.  Queries and pages meet in blocks of bounded size, so neither a common vector nor a
large query set fills a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cinemill.session import SavedTables

PAGE_VECTORS = 1024
BLOCK_QUERIES = 2048
#: Bounds of what the driver holds: sampled vectors and routing objects.
SAMPLE_VECTORS = 16_384
ROUTING_OBJECTS = 1024


def _matrix(cells) -> np.ndarray:
    """Vectors stored as bytes, one per row."""
    cells = list(cells)
    return np.frombuffer(b"".join(cells), dtype=np.int64).reshape(len(cells), -1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows: in floating point where that is exact, as it is faster."""
    largest = max(int(np.abs(a).max(initial=0)), 1) * max(int(np.abs(b).max(initial=0)), 1) * a.shape[1]
    if largest < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``a`` to each row of ``b``."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: float, keep: tuple[str, ...] = ()) -> DataFrame:
    """``id``, the vector with each component x as floor(scale * x), as 64-bit integers in
    ``vector``, and the columns named in ``keep``.  Left out are null ids, null vectors, vectors with a null, NaN or infinite
    component, empty ones, and those of another length than most."""
    usable = F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & ~F.exists(
        vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    rows = vectors.where(usable).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), *keep)
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            whole = np.floor(scale * values).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([row.tobytes() for row in whole], pa.binary()), *batch.columns[2:]],
                names=["id", "vector", *keep],
            )

    kind = vectors.schema[id_col].dataType.simpleString()
    return rows.where(F.size("vector") == (length["length"] if length else 0)).mapInArrow(
        scaled, ", ".join([f"id {kind}, vector binary", *(f"{c} {vectors.schema[c].dataType.simpleString()}" for c in keep)])
    )


def routing_objects(vectors: DataFrame, n: int) -> np.ndarray:
    """Routing objects for ``n`` vectors: centres of clusters in a sample of different vectors."""
    place = F.shiftrightunsigned(F.xxhash64("vector"), 11) / float(1 << 53)
    sample = vectors.where(place < 2 * SAMPLE_VECTORS / max(n, 1)).groupBy("vector").agg(F.lit(1)).orderBy("vector")
    points = _matrix(sample.select("vector").limit(SAMPLE_VECTORS).toArrow()["vector"].to_pylist()).astype(np.float64)
    wanted = min(ROUTING_OBJECTS, len(points), -(-n // PAGE_VECTORS))
    centres = points[np.random.default_rng(0).choice(len(points), wanted, replace=False)]
    for _ in range(8):
        nearest = distances(points, centres).argmin(axis=1)
        for k in range(wanted):
            if (nearest == k).any():
                centres[k] = points[nearest == k].mean(axis=0)
    return np.floor(centres)


def build_pages(vectors: DataFrame, centres: np.ndarray, tables: SavedTables) -> DataFrame:
    """The tree's pages: ``route`` (number of the routing object), ``page`` within it, ``centre``,
    ``radius``, ``parent_distance``, ``reach`` (largest distance from a vector to the routing
    object), ``norm`` (the largest), and the ``ids`` and ``vectors`` of the page."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            route = distances(_matrix(batch.column(1).to_pylist()), centres).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(route.astype(np.int32))], names=["id", "vector", "route"])

    kind = vectors.schema["id"].dataType.simpleString()
    routed = tables.save(vectors.mapInArrow(assign, f"id {kind}, vector binary, route int"))
    pages = np.ones(len(centres), dtype=np.int64)
    for row in routed.groupBy("route").count().collect():
        pages[row["route"]] = -(-row["count"] // PAGE_VECTORS)

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = _matrix(rows["vector"]).astype(np.float64)
        centre, parent = own.mean(axis=0, keepdims=True), centres[key[0]][None]
        return pd.DataFrame({
            "route": [key[0]], "page": [key[1]], "centre": [centre.tobytes()],
            "radius": [distances(own, centre).max()], "parent_distance": [distances(centre, parent)[0, 0]],
            "reach": [distances(own, parent).max()], "norm": [np.sqrt((own**2).sum(axis=1)).max()],
            "ids": [rows["id"].tolist()], "vectors": [b"".join(rows["vector"])],
        })

    n_pages = F.get(F.array(*(F.lit(int(n)) for n in pages)), F.col("route"))
    return routed.withColumn("page", F.pmod(F.xxhash64("id"), n_pages)).groupBy("route", "page").applyInPandas(
        pack, "route int, page long, centre binary, radius double, parent_distance double, reach double, norm double, "
        f"ids array<{kind}>, vectors binary",
    )


def _visit(visits: DataFrame, pages: DataFrame, blocks: int, k: int, kind: str) -> DataFrame:
    """The best ``k`` vectors at or above its ``floor`` for each query and page of ``visits``
    (``route``, ``page``, ``block``, ``id``, ``vector``, ``route_distance``, ``floor``)."""
    def search(page: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(page) and len(queries):
            node = page.iloc[0]
            # A little room makes up for rounding in the bounds.
            floor = queries["floor"].to_numpy() - 1e-6 * (1 + np.abs(queries["floor"].to_numpy()))
            asked = _matrix(queries["vector"])
            norm = np.sqrt((asked.astype(np.float64) ** 2).sum(axis=1))
            apart = np.abs(queries["route_distance"].to_numpy() - node["parent_distance"]) - node["radius"]
            open_ = (norm**2 + node["norm"] ** 2 - np.maximum(apart, 0) ** 2) / 2 * (1 + 1e-9) >= floor
            centre = np.frombuffer(node["centre"])
            open_[open_] = asked[open_] @ centre + norm[open_] * node["radius"] * (1 + 1e-9) >= floor[open_]
            ids = np.asarray(node["ids"])
            own = np.frombuffer(node["vectors"], dtype=np.int64).reshape(len(ids), -1)
            order = np.argsort(ids, kind="stable")
            ids, own = ids[order], own[order]
            rows = np.flatnonzero(open_)
            scores = inner_products(asked[rows], own)
            for row, line in zip(rows, scores):
                name = queries["id"].iat[row]
                at = np.flatnonzero((line >= floor[row]) & (ids != name))
                at = at[np.argsort(-line[at], kind="stable")[:k]]
                found["query_id"].append(np.full(len(at), name))
                found["vec_id"].append(ids[at])
                found["score"].append(line[at])
        return pd.DataFrame({name: np.concatenate(x) if x else np.empty(0, dtype=np.int64) for name, x in found.items()})

    keys = ["route", "page", "block"]
    copies = pages.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return copies.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInPandas(
        search, f"query_id {kind}, vec_id {kind}, score long"
    )


def top_scores(
    vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 64.0,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` vectors with the
    largest inner product for each row of ``queries``, ties to the smaller id.

    Both tables have the columns ``id_col`` and ``vector_col``.  Each component x counts as
    floor(scale * x).  Rows with the query's own id are no candidates; a query has fewer results
    if there are fewer candidates.  Null ids, null or empty vectors, vectors with a null or
    non-finite component and vectors of another length than most take no part.  Of rows that
    repeat an id each counts as a candidate.  Other columns are ignored.  Ids are integers.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    tables = SavedTables(vectors.sparkSession)
    stored = tables.save(whole_vectors(vectors, id_col, vector_col, scale))
    asked = tables.save(whole_vectors(queries, id_col, vector_col, scale))
    n, blocks = stored.count(), max(1, -(-asked.count() // BLOCK_QUERIES))
    if not n:
        return stored.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("score"))
    centres = routing_objects(stored, n)
    pages = tables.save(build_pages(stored, centres, tables))
    routes = pages.groupBy("route").agg(
        F.max("reach").alias("reach"), F.max("norm").alias("norm"), F.count("*").alias("pages")
    ).toArrow().to_pandas()
    used, centre_norms = centres[routes["route"]], np.sqrt((centres[routes["route"]] ** 2).sum(axis=1))
    reach, n_pages, number = (routes[c].to_numpy() for c in ("reach", "pages", "route"))

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with the routing objects that it must visit: all that may hold a vector at
        or above its floor or, without a floor yet, the nearest one."""
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                own = _matrix(part.column(1).to_pylist()).astype(np.float64)
                apart = distances(own, used)
                floor = part.column(2).to_numpy(zero_copy_only=False)
                norm = np.sqrt((own**2).sum(axis=1))[:, None]
                visit = (own @ used.T + norm * reach + 1e-6 * (1 + norm * centre_norms)) >= floor[:, None]
                if first_visit:
                    visit = apart == apart.min(axis=1, keepdims=True)
                row, col = np.nonzero(visit)
                yield pa.RecordBatch.from_arrays([
                    *(c.take(pa.array(row)) for c in part.columns), pa.array(number[col].astype(np.int32)),
                    pa.array(n_pages[col]), pa.array(apart[row, col]),
                ], names=["id", "vector", "floor", "route", "pages", "route_distance"])

    schema = f"id {kind}, vector binary, floor double, route int, pages long, route_distance double"
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    first_visit = True
    near = asked.withColumn("floor", F.lit(float("-inf"))).mapInArrow(routed, schema)
    near = near.select("*", block, F.pmod(F.xxhash64("id", F.lit(1)), "pages").alias("page"))
    floors = (
        _visit(near, pages, blocks, k, kind).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("floor")).where(F.col("n") >= k)
    )
    floors = tables.save(floors)
    first_visit = False
    far = (
        asked.join(floors, F.col("id") == F.col("query_id"), "left")
        .select("id", "vector", F.coalesce(F.col("floor").cast("double"), F.lit(float("-inf"))).alias("floor"))
        .mapInArrow(routed, schema)
        .select("*", block, F.explode(F.sequence(F.lit(0).cast("long"), F.col("pages") - 1)).alias("page"))
    )
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return tables.finish(
        _visit(far, pages, blocks, k, kind).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
