"""Approximate nearest neighbours from low-dimensional stable projections.

Every vector is projected on eight Gaussian directions. A kd-tree over the projections, split at
the medians of a bounded sample, deals all vectors into cells; a cell that many vectors share,
such as copies of one, is dealt on into chunks. For a vector at distance d the squared projected
distance divided by d squared follows a chi-square law. So once a query has k neighbours
within r, a vector nearer than r can hide only at projected distances up to r times the root of
a chi-square quantile. Cells, and leaves within them, are visited in order of projected distance
until that bound is passed, and every vector seen on the way is measured exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.llm.common import stored
from curata.session import read_table

DIRECTIONS = 8
#: Rows of which the medians are taken, vectors in a chunk, in a leaf, and queries in a group.
SAMPLE_ROWS, CHUNK_ROWS, LEAF_ROWS, QUERY_ROWS = 50_000, 4096, 64, 16_384
#: Chance that a neighbour lies within the bound at which a search stops.
CONFIDENCE = 0.995


def chi_square_quantile(p: float, freedom: int = DIRECTIONS) -> float:
    """The value below which a chi-square variable with an even ``freedom`` lies with chance ``p``."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if below < p else (low, x)
    return high


@dataclass
class Tree:
    """Splits of a kd-tree in heap order: the coordinate and value at each inner node."""

    axes: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def build(cls, points: np.ndarray, depth: int) -> Tree:
        axes, values = np.zeros(2**depth, np.int64), np.zeros(2**depth)
        groups = {1: points}
        for node in range(1, 2**depth):
            own = groups.pop(node)
            if len(own):
                axes[node] = np.ptp(own, axis=0).argmax()
                values[node] = np.median(own[:, axes[node]])
            right = own[:, axes[node]] > values[node]
            groups[2 * node], groups[2 * node + 1] = own[~right], own[right]
        return cls(axes, values, depth)

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The number of the leaf that each point falls into."""
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axes[node]] > self.values[node])
        return node - 2**self.depth


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _directions(size: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((size, DIRECTIONS))


def _outside(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances of points (rows) from boxes (columns)."""
    gap = np.maximum(np.maximum(low[None] - points[:, None], points[:, None] - high[None]), 0)
    return (gap**2).sum(2)


def _search(queries: pa.Table, data: pa.Table, k: int, quantile: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The up to ``k`` nearest vectors of ``data`` to each query, within its radius."""
    if not queries.num_rows or not data.num_rows:
        return
    vectors, ids = _matrix(data["vector"]), data["id"].to_numpy()
    turn = _directions(vectors.shape[1])
    points = vectors @ turn
    depth = max(0, math.ceil(math.log2(len(ids) / LEAF_ROWS)))
    leaf = Tree.build(points, depth).leaves(points)
    order = np.argsort(leaf, kind="stable")
    vectors, ids, points = vectors[order], ids[order], points[order]
    starts = np.flatnonzero(np.r_[True, np.diff(leaf[order]) > 0])
    ends = np.r_[starts[1:], len(ids)]
    low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
    wanted = _matrix(queries["vector"])
    for q, own, radius, away in zip(wanted, queries["id"].to_pylist(), queries["radius"].to_pylist(), _outside(wanted @ turn, low, high), strict=True):
        near = np.argsort(away, kind="stable")
        best_d, best_id, done, step = np.zeros(0), np.zeros(0, np.int64), 0, 1
        while done < len(near) and away[near[done]] <= radius**2 * quantile:
            at = np.concatenate([np.arange(starts[i], ends[i]) for i in near[done : done + step]])
            at = at[ids[at] != own]
            d = np.concatenate([best_d, np.sqrt(((vectors[at] - q) ** 2).sum(1))])
            i = np.concatenate([best_id, ids[at]])
            first = np.lexsort((i, d))[:k]
            best_d, best_id = d[first], i[first]
            if len(first) == k:
                radius = min(radius, best_d[-1])
            done, step = done + step, step * 2
        yield own, best_id, best_d


def nearest(vectors: DataFrame, is_query: str, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each query, by Euclidean distance in double precision.

    ``is_query`` is an SQL condition on the id. Returns query_id, rank (from 1), the
    neighbour's id and score (the distance); ties go to the smaller id. Vectors that are
    null, zero, hold a null or non-finite component or differ in length from most others take
    no part, nor do rows without an id. Repeated rows are one vector. With fewer than ``k`` others, all
    are returned. An empty table gives an empty result.
    """
    fine = "id is not null and forall(vector, x -> x is not null and abs(x) < double('inf')) and exists(vector, x -> x <> 0)"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = stored(rows.filter(fine).dropDuplicates(["id"]).withColumn("vector", F.col("vector").cast("array<float>") if _is_float(vectors, vector_col) else F.col("vector")), "vectors")
    size, n = (rows.groupBy(F.size("vector")).count().orderBy(F.desc("count"), F.desc("size(vector)")).first() or (1, 0))
    rows = rows.filter(F.size("vector") == size)
    quantile, turn = chi_square_quantile(CONFIDENCE), _directions(size)

    sample = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1e6 * SAMPLE_ROWS / max(1, n)).select("vector").toArrow()
    tree = Tree.build(_matrix(sample["vector"]) @ turn if sample.num_rows else np.zeros((0, DIRECTIONS)), max(0, min(12, math.ceil(math.log2(max(1, n) / CHUNK_ROWS)))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = _matrix(batch["vector"]) @ turn
                yield pa.record_batch([*batch.columns, pa.array(tree.leaves(points)), pa.array(points.tolist())], ["id", "vector", "cell", "point"])

    kind = dict(rows.dtypes)["vector"]
    placed = stored(rows.mapInArrow(place, f"id long, vector {kind}, cell long, point array<double>"), "placed_vectors")
    edges = [f(F.col("point")[j]).alias(f"{f.__name__}{j}") for f in (F.min, F.max) for j in range(DIRECTIONS)]
    cells = placed.groupBy("cell").agg(F.count("*").alias("size"), *edges).orderBy("cell").collect()
    numbers, sizes = [r["cell"] for r in cells], {r["cell"]: -(-r["size"] // CHUNK_ROWS) for r in cells}
    boxes = np.array([r[2:] for r in cells]).reshape(len(cells), 2, DIRECTIONS)

    chunks = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair)) if sizes else F.create_map(F.lit(0), F.lit(1))
    placed = placed.withColumn("chunk", F.pmod(F.xxhash64("id"), chunks[F.col("cell")]))
    queries = placed.filter(F.expr(is_query.replace(id_col, "id")))

    def search(keyed: DataFrame) -> DataFrame:
        """``keyed``: queries with radius, cell and chunk; found neighbours of every pair."""
        keyed = stored(keyed, "searches")
        parts = keyed.groupBy("cell", "chunk").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("parts"))
        asked = keyed.join(parts, ["cell", "chunk"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        data = placed.select("id", "vector", "cell", "chunk").join(parts, ["cell", "chunk"])
        data = data.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))

        def run(left: pa.Table, right: pa.Table) -> pa.Table:
            found = list(_search(left, right, k, quantile))
            own = np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])
            ids, far = (np.concatenate([np.zeros(0, t), *(f[i] for f in found)]) for i, t in ((1, np.int64), (2, np.float64)))
            return pa.table({"query_id": own, "id": ids, "score": far})

        key = ["cell", "chunk", "part"]
        asked, data = (df.toDF(*df.columns) for df in (asked, data))  # columns of their own
        return asked.groupBy(*key).cogroup(data.groupBy(*key)).applyInArrow(run, "query_id long, id long, score double")

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                radius = batch["radius"].to_numpy()
                near = _outside(_matrix(batch["point"]), boxes[:, 0], boxes[:, 1]) <= (radius**2 * quantile)[:, None]
                row, cell = np.nonzero(near)
                out = batch.select(["id", "vector", "radius"]).take(pa.array(row))
                yield pa.record_batch([*out.columns, pa.array(np.array(numbers)[cell])], ["id", "vector", "radius", "cell"])

    everywhere = F.lit(float("inf"))
    first = search(queries.select("id", "vector", everywhere.alias("radius"), "cell", "chunk"))
    first = first.groupBy("query_id").agg(F.max("score").alias("far"), F.count("*").alias("found"))
    first = queries.join(first, queries["id"] == first["query_id"], "left")
    first = first.select("id", "vector", F.when(F.col("found") == k, F.col("far")).otherwise(everywhere).alias("radius"), "point")
    second = first.mapInArrow(visits, f"id long, vector {kind}, radius double, cell long")
    second = second.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), chunks[F.col("cell")].cast("long") - 1)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return search(second).withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _is_float(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] == "array<float>"


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest(read_table(spark, root, "embeddings"), "vec_id % 100 = 0")
