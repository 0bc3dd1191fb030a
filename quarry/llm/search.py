"""Exact search for the vectors with the highest inner products, by a dual traversal of cover trees.

Queries and data are dealt into blocks, and every pair of a query block and a data block is
one task. In a task each side becomes a cover tree: a node has a centre and a radius that
covers all its points. Two nodes bound every inner product between their points; the pair is
skipped when that bound lies below the worst kth score among the node's queries.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import saved, ship_package

DATA_BLOCK = 16_384
QUERY_BLOCK = 2_048
LEAF = 128
CHILDREN = 16
_PLACES = 1 << 20  # positions inside a block
_SMALL = float(1 << 42)  # scores below this leave room for a position in 64 bits


@dataclass
class Node:
    """Points of a part of the tree, all within ``radius`` of ``centre``."""

    points: np.ndarray
    centre: np.ndarray
    radius: float
    children: list["Node"] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, points: np.ndarray | None = None) -> Node:
    """Split points among centres taken farthest-first until they cover half the radius; equal points share a leaf."""
    points = np.arange(len(vectors)) if points is None else points
    own = vectors[points]
    centre = own[0]
    nearest = np.sqrt(((own - centre) ** 2).sum(axis=1))
    node = Node(points, centre, float(nearest.max()))
    if len(points) <= LEAF or node.radius == 0:
        return node
    owner, centres = np.zeros(len(points), dtype=int), 1
    while centres < CHILDREN and nearest.max() > node.radius / 2:
        away = np.sqrt(((own - own[nearest.argmax()]) ** 2).sum(axis=1))
        closer = away < nearest
        owner[closer], nearest = centres, np.minimum(away, nearest)
        centres += 1
    node.children = [cover_tree(vectors, points[owner == c]) for c in range(centres) if (owner == c).any()]
    return node


def _bound(q: Node, d: Node) -> float:
    """No inner product between the two nodes' points is higher."""
    q_norm, d_norm = np.linalg.norm(q.centre), np.linalg.norm(d.centre)
    return float(q.centre @ d.centre + q_norm * d.radius + d_norm * q.radius + q.radius * d.radius) * (1 + 1e-9) + 1e-6 * (q_norm * d_norm + 1)


def best_matches(queries: np.ndarray, data: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, positions), each queries x k, highest first; position -1 fills up.

    Rows of ``data`` come in the order in which ties are decided. ``own`` is each query's own
    position in ``data``, or -1. Scores are exact: very large components are multiplied as Python integers.
    """
    q_float, d_float = queries.astype(float), data.astype(float)
    largest = np.abs(q_float).max() * np.abs(d_float).max() * data.shape[1]
    exact = np.int64 if largest < _SMALL else object
    left, right = (q_float, d_float) if largest < _SMALL else (queries.astype(object), data.astype(object))
    nothing = -(2**62) if exact is np.int64 else -(2**200)
    best = np.full((len(queries), k), nothing, dtype=exact)  # score * places + (places - 1 - position), ascending
    worst = np.full(len(queries), -np.inf)

    q_root, d_root = cover_tree(q_float), cover_tree(d_float)
    queue, made = [(-_bound(q_root, d_root), 0, q_root, d_root)], 1
    while queue:
        bound, _, q, d = heapq.heappop(queue)
        if -bound < worst[q.points].min():
            continue
        if q.children or d.children:
            if q.children and (not d.children or q.radius >= d.radius):
                pairs = [(c, d) for c in q.children]
            else:
                pairs = [(q, c) for c in d.children]
            for a, b in pairs:
                heapq.heappush(queue, (-_bound(a, b), made, a, b))
                made += 1
            continue
        for at in range(0, len(d.points), 4 * LEAF):
            for row in range(0, len(q.points), 4 * LEAF):
                some, rows = d.points[at : at + 4 * LEAF], q.points[row : row + 4 * LEAF]
                keys = (left[rows] @ right[some].T).astype(exact) * _PLACES + (_PLACES - 1 - some).astype(exact)
                keys[own[rows][:, None] == some[None, :]] = nothing
                best[rows] = np.sort(np.concatenate([best[rows], keys], axis=1), axis=1)[:, -k:]
        low = best[q.points, 0]
        worst[q.points] = np.where(low == nothing, -np.inf, (low // _PLACES).astype(float))
    best = best[:, ::-1]
    found = best != nothing
    return np.where(found, best // _PLACES, 0), np.where(found, _PLACES - 1 - best % _PLACES, -1).astype(np.int64)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; a shorter vector counts as ending in zeros."""
    flat = column.combine_chunks()
    lengths = np.diff(flat.offsets.to_numpy())
    out = np.zeros((len(flat), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = flat.flatten().to_numpy()
    return out


def top_matches(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row the ``k`` other rows with the highest inner products.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers. Ties go to the smaller id. Rows without an id or a vector, or with
    a null component, take no part. Rows with the same id are separate rows: each is a candidate for the others. Scores beyond 64
    bits are reported as the nearest 64-bit number.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), is_query.alias("is_query"))
    usable = usable.filter("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    copy = F.row_number().over(Window.partitionBy("vec_id").orderBy("vector"))
    rows = saved(usable.withColumn("copy", copy), "vectors")
    n, queries, width = rows.agg(F.count(F.lit(1)), F.count_if("is_query"), F.max(F.size("vector"))).first()
    data_blocks, query_blocks = -(-max(n, 1) // DATA_BLOCK), -(-max(queries, 1) // QUERY_BLOCK)
    width = max(width or 1, 1)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", "copy"), F.lit(blocks)).cast("int")
        return df.select("vec_id", "copy", "vector", block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    left = dealt(rows.filter("is_query"), "query_block", query_blocks, "data_block", data_blocks)
    right = dealt(rows, "data_block", data_blocks, "query_block", query_blocks)
    result = pa.schema([("query_id", pa.int64()), ("query_copy", pa.int32()), ("vec_id", pa.int64()), ("copy", pa.int32()), ("score", pa.int64())])

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        if not asked.num_rows or not given.num_rows:
            return result.empty_table()
        given = given.sort_by([("vec_id", "ascending"), ("copy", "ascending")])
        place = {key: i for i, key in enumerate(zip(given["vec_id"].to_pylist(), given["copy"].to_pylist()))}
        own = np.array([place.get(key, -1) for key in zip(asked["vec_id"].to_pylist(), asked["copy"].to_pylist())])
        scores, places = best_matches(_matrix(asked["vector"], width), _matrix(given["vector"], width), own, k)
        query, rank = np.nonzero(places >= 0)
        at = pa.array(places[query, rank])
        score = np.clip(scores[query, rank], -(2**63), 2**63 - 1).astype(np.int64)
        columns = [asked["vec_id"].take(pa.array(query)), asked["copy"].take(pa.array(query)), given["vec_id"].take(at), given["copy"].take(at), pa.array(score)]
        return pa.table(columns, schema=result)

    keys = ["query_block", "data_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, query_copy int, vec_id long, copy int, score long")
    best = Window.partitionBy("query_id", "query_copy").orderBy(F.desc("score"), "vec_id", "copy")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
