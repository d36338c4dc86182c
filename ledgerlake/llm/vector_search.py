"""Exact top-k search by inner product over an M-tree of paged metric nodes.

Vectors get one more component, so that all have the same length; the largest
inner products are then the smallest distances, and the triangle inequality
holds.  The root of the tree holds a bounded number of pivots.  Below each pivot
are pages of vectors, and every page keeps its own pivot, a covering radius and
the distance to the pivot above; every vector keeps the distance to its page's.

Queries travel in blocks.  They first visit the region nearest to them, which
gives each a k-th best score to beat, then those other regions that can beat it.
Stored distances rule out pages and vectors before any distance is computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import saved

#: Vectors of a page, vectors below a pivot for which another pivot is added, and pivots of the root at most.
PAGE, REGION, PIVOTS = 512, 8192, 512
#: Queries that travel together.
BLOCK = 512
#: Relative slack for distances, which are rounded; scores are exact.
SLACK = 1e-9


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of an Arrow list column, filled up with zeros to one width."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a component that brings all to the length of the longest (squared)."""
    x = x.astype(float)
    return np.hstack([x, np.sqrt(np.maximum(0, longest - (x * x).sum(axis=1)))[:, None]])


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * x @ y.T
    return np.sqrt(np.maximum(0, squares))


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; in doubles while those are exact."""
    largest = float(np.abs(x).max(initial=0)) * float(np.abs(y).max(initial=0)) * max(1, x.shape[1])
    return (x.astype(float) @ y.astype(float).T).astype(np.int64) if largest < 2 ** 53 else x @ y.T


def pages_of(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Rows split into pages around far-apart vectors; equal vectors fill page after page."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        own = points[rows]
        a = distances(own[:1], own)[0].argmax()
        from_a = distances(own[a:a + 1], own)[0]
        nearer = from_a <= distances(own[from_a.argmax()][None], own)[0]
        if nearer.all() or not nearer.any():
            nearer = np.arange(len(rows)) < len(rows) // 2
        open_ += [rows[nearer], rows[~nearer]]
    return done


def top_k(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` vectors with the greatest inner product for each query.

    ``vectors`` has ``id`` (bigint) and ``v`` (array<bigint> without nulls);
    ``is_query`` is a condition on ``id`` that tells which rows are queries too.
    A query's candidates are all rows but those with its own id; if there are
    fewer than ``k``, all are returned.  Equal scores go to the smaller id.
    Shorter vectors count as filled up with zeros.  Rows without an id are left
    out; rows that repeat an id each count as a candidate, and as one query each
    if their vectors differ.
    """
    rows = saved(vectors.where("id is not null").select("id", "v"), "vectors")
    whole = rows.agg(F.count("*"), F.max(F.size("v")),
                     F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    n, width, longest = whole[0], max(1, whole[1] or 0), (whole[2] or 0.0) + 1
    spark, no_rows = vectors.sparkSession, "query_id bigint, rank int, id bigint, score bigint"
    if not n:
        return spark.createDataFrame([], no_rows)
    drawn = rows.orderBy(F.xxhash64("id", F.lit(5)), "id").limit(min(PIVOTS, -(-n // REGION))).select("v").collect()
    pivots = lifted(np.array([[*r.v, *[0] * (width - len(r.v))] for r in drawn], np.int64), longest)

    def near(batches):
        for b in batches:
            region = distances(lifted(matrix(b.column("v"), width), longest), pivots).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(region, pa.int32())], ["id", "v", "region"])

    placed = saved(rows.mapInArrow(near, "id bigint, v array<bigint>, region int"), "vectors")
    # A region of many vectors is paged by several tasks.
    sizes = {r.region: r["count"] for r in placed.groupBy("region").count().collect()}
    parts = F.create_map(*[F.lit(int(x)) for r, c in sizes.items() for x in (r, -(-c // REGION))])
    part = F.pmod(F.xxhash64("id", F.lit(6)), F.element_at(parts, F.col("region"))).cast("int")

    def page(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        x = matrix(table.column("v").combine_chunks(), width)
        points, region = lifted(x, longest), table.column("region")[0].as_py()
        made = []
        for own in pages_of(points, PAGE):
            pivot = points[own].mean(axis=0)
            apart = distances(pivot[None], points[own])[0]
            own, apart = own[np.argsort(apart)], np.sort(apart)
            above = float(np.linalg.norm(pivot - pivots[region]))
            made.append((region, pivot.tobytes(), float(apart[-1]), above, ids[own].tobytes(), x[own].tobytes(), apart.tobytes()))
        return pa.table([pa.array(c) for c in zip(*made)], ["region", "pivot", "radius", "above", "ids", "vectors", "apart"]).cast(
            pa.schema([("region", pa.int32()), ("pivot", pa.binary()), ("radius", pa.float64()), ("above", pa.float64()),
                       ("ids", pa.binary()), ("vectors", pa.binary()), ("apart", pa.binary())]))

    pages = saved(placed.withColumn("part", part).groupBy("region", "part").applyInArrow(
        page, "region int, pivot binary, radius double, above double, ids binary, vectors binary, apart binary"), "pages")
    reach = np.full(len(pivots), -np.inf)  # covering radii of the regions
    for r in pages.groupBy("region").agg(F.max(F.col("above") + F.col("radius")).alias("reach")).collect():
        reach[r.region] = r.reach

    def visits(queries: DataFrame, first: bool) -> DataFrame:
        """Blocks of queries for the region nearest to them, or for all others that can beat their k-th best score."""

        def send(batches):
            for b in batches:
                for at in range(0, b.num_rows, BLOCK):
                    own = b.slice(at, BLOCK)
                    ids, region, least = (own.column(c).to_numpy(zero_copy_only=False) for c in ("id", "region", "least"))
                    q = matrix(own.column("v"), width)
                    if first:
                        wanted = region[:, None] == np.arange(len(pivots))
                    else:
                        wanted = distances(as_query(q), pivots) - reach <= limits(q, least, longest)[:, None]
                        wanted &= region[:, None] != np.arange(len(pivots))
                    for r in np.flatnonzero(wanted.any(axis=0)):
                        w = wanted[:, r]
                        yield pa.RecordBatch.from_arrays([pa.array([r], pa.int32()), *[pa.array([x[w].tobytes()]) for x in (ids, q, least)]],
                                                         ["region", "query_ids", "queries", "least"])

        return queries.mapInArrow(send, "region int, query_ids binary, queries binary, least binary")

    def search(batches):
        for b in batches:
            found = [best_of(row, pivots[row["region"]], width, longest, k) for row in b.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "id", "score"])

    def visit(blocks: DataFrame) -> DataFrame:
        return blocks.join(pages, "region").mapInArrow(search, "query_id bigint, id bigint, score bigint")

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = lambda found: found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    queries = placed.where(is_query).distinct().withColumn("least", F.lit(-np.inf))
    near_ones = saved(best(visit(visits(queries.orderBy("region"), True))), "scores")
    beat = near_ones.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least"))
    others = queries.drop("least").join(beat, "id", "left").select("id", "v", "region", F.coalesce("least", F.lit(-np.inf)).alias("least"))
    found = near_ones.drop("rank").union(visit(visits(others.orderBy("region"), False)))
    return best(found).select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score")


def as_query(q: np.ndarray) -> np.ndarray:
    return np.hstack([q.astype(float), np.zeros((len(q), 1))])


def limits(q: np.ndarray, least: np.ndarray, longest: float) -> np.ndarray:
    """Distance within which a vector has to lie to score ``least``."""
    squares = (q.astype(float) ** 2).sum(axis=1) + longest
    return np.sqrt(np.maximum(0, squares - 2 * least)) + SLACK * np.sqrt(squares) + 1e-6


def best_of(row: dict, above: np.ndarray, width: int, longest: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, id, score)`` of the best vectors of one page for a block of queries."""
    query_ids, least = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["least"])
    q = np.frombuffer(row["queries"], np.int64).reshape(-1, width)
    nothing = tuple(np.empty(0, np.int64) for _ in range(3))
    limit = limits(q, least, longest)
    # The distance to the pivot above bounds the one to the page's, which then need not be computed.
    open_ = np.abs(distances(as_query(q), above[None])[:, 0] - row["above"]) - row["radius"] <= limit
    if not open_.any():
        return nothing
    q, query_ids, limit, least = q[open_], query_ids[open_], limit[open_], least[open_]
    to_pivot = distances(as_query(q), np.frombuffer(row["pivot"])[None])[:, 0]
    open_ = to_pivot - row["radius"] <= limit
    if not open_.any():
        return nothing
    q, query_ids, limit, least, to_pivot = q[open_], query_ids[open_], limit[open_], least[open_], to_pivot[open_]
    # Vectors are ordered by their distance to the page's pivot: those in reach of any query are one stretch.
    apart = np.frombuffer(row["apart"])
    a, b = np.searchsorted(apart, (to_pivot - limit).min(), "left"), np.searchsorted(apart, (to_pivot + limit).max(), "right")
    ids = np.frombuffer(row["ids"], np.int64)[a:b]
    scores = products(q, np.frombuffer(row["vectors"], np.int64).reshape(-1, width)[a:b])
    wanted = (scores >= least[:, None]) & (query_ids[:, None] != ids)
    if len(ids) > k:
        kth = np.partition(np.where(wanted, scores, np.iinfo(np.int64).min), -k, axis=1)[:, -k]
        wanted &= scores >= kth[:, None]  # with ties, which are settled between pages
    i, j = np.nonzero(wanted)
    return query_ids[i], ids[j], scores[i, j]
