"""Approximate nearest neighbours with an inverted multi-index.

Each vector is cut in two halves, and each half is assigned to its nearest centroid of a codebook of its
own. The pair of centroids is the vector's cell, so two small codebooks give many fine cells. A query
walks the cells in order of the summed distance of the two centroids, kept by a heap, until the cells it
has seen hold enough vectors; those are ranked by their true distance.

The walk needs only the number of vectors per cell. Its result is the summed distance at which the query
stops, and with that number the query visits the index in blocks, each of which ranks its own vectors.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.tables import stored

#: Centroids per half; vectors on which they are trained (hash-random, at most so many); training turns.
CENTROIDS, TRAINING_ROWS, TURNS = 128, 20_000, 10
#: Share of the index that a query ranks at least. Vectors without any structure need this much for nine
#: of ten true neighbours; clustered ones need far less.
SHARE = 0.4
#: Blocks of cells, and the most vectors and queries that meet in one task at a time.
SHARDS, BLOCK_VECTORS, BLOCK_QUERIES = 16, 50_000, 4_000


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or zero, without null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def trained_centroids(rows: np.ndarray, seed: int = 3) -> np.ndarray:
    """K-means centroids; each turn moves centroids without rows to random rows."""
    dice = np.random.default_rng(seed)
    centroids = rows[dice.choice(len(rows), min(CENTROIDS, len(rows)), replace=False)]
    for _ in range(TURNS):
        nearest = squared_distances(rows, centroids).argmin(1)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], rows[dice.integers(len(rows), size=len(centroids))])
    return centroids


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows * rows).sum(1)[:, None] - 2 * rows @ centroids.T + (centroids * centroids).sum(1)


def last_distance(left: np.ndarray, right: np.ndarray, counts: np.ndarray, wanted: float) -> float:
    """The summed distance of the last cell that a query visits to see ``wanted`` vectors.

    ``left`` and ``right`` are the query's distances to the centroids of each half, ``counts`` the vectors
    per pair. Each half's centroids are sorted; the heap holds the next pair of every started row.
    """
    rows, columns = left.argsort(kind="stable"), right.argsort(kind="stable")
    near, far, held = left[rows].tolist(), right[columns].tolist(), counts[np.ix_(rows, columns)].tolist()
    heap = [(near[0] + far[0], 0, 0)]
    seen, distance = 0, 0.0
    while heap and seen < wanted:
        distance, i, j = heapq.heappop(heap)
        seen += held[i][j]
        if j == 0 and i + 1 < len(near):
            heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))
        if j + 1 < len(far):
            heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
    return distance


def nearest_in_block(vectors: pd.DataFrame, queries: pd.DataFrame, books: tuple[np.ndarray, np.ndarray], neighbours: int) -> pd.DataFrame:
    """Each query's nearest vectors among those of a block whose cells it visits."""
    rows, ids, cells = np.stack(vectors["v"].to_numpy()), vectors["vec_id"].to_numpy(), vectors["cell"].to_numpy()
    half = books[0].shape[1]
    left, right = np.divmod(cells, len(books[1]))
    lengths = (rows * rows).sum(1)
    found = []
    for query, q, limit in zip(queries["query_id"], queries["q"], queries["last"], strict=True):
        a, b = (squared_distances(x[None], c)[0] for x, c in zip((q[:half], q[half:]), books, strict=True))
        seen = np.flatnonzero((a[left] + b[right] <= limit) & (ids != query))
        if len(seen) > neighbours:
            rough = (lengths - 2 * (rows @ q))[seen]
            bound = np.partition(rough, neighbours - 1)[neighbours - 1]
            seen = seen[rough <= bound + 1e-9 * (1 + abs(bound) + q @ q)]
        exact = np.sqrt(((rows[seen] - q) ** 2).sum(1))
        best = np.lexsort((ids[seen], exact))[:neighbours]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[seen][best], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(
    vectors: DataFrame, queries: Column, neighbours: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The nearest vectors of each query row: ``query_id, rank, vec_id, score`` (Euclidean distance).

    ``queries`` is a condition that marks the query rows; a query is no neighbour of itself. Ties go to the
    smaller id. Unusable vectors (see ``usable``) and vectors whose length differs from the most common one
    take no part. Of equal vectors, only the first ``neighbours + 1`` by id can be in an answer, so only
    those are indexed, however many copies there are. With fewer vectors than asked for, all are returned.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("v"), queries.alias("asked")).where(usable(F.col("v")))
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    size = common["n"]
    rows = rows.where(F.size("v") == size)
    half = max(1, size // 2)
    sample = np.array([r["v"] for r in rows.orderBy(F.xxhash64("vec_id")).limit(TRAINING_ROWS).select("v").toLocalIterator()])
    books = trained_centroids(sample[:, :half]), trained_centroids(sample[:, half:])

    @F.pandas_udf("int")
    def cell_of(v: pd.Series) -> pd.Series:
        values = np.stack(v.to_numpy())
        a, b = (squared_distances(x, c).argmin(1) for x, c in zip((values[:, :half], values[:, half:]), books, strict=True))
        return pd.Series(a * len(books[1]) + b).astype("int32")

    copies = Window.partitionBy(F.xxhash64("v"), "v").orderBy("vec_id")
    firsts = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= neighbours + 1)
    index = stored(firsts.select("vec_id", "v", cell_of("v").alias("cell")), "vector-index")
    counts = np.zeros((len(books[0]), len(books[1])), np.int64)
    for r in index.groupBy("cell").count().collect():
        counts.flat[r["cell"]] = r["count"]
    wanted = SHARE * counts.sum() + neighbours

    @F.pandas_udf("double")
    def last_of(v: pd.Series) -> pd.Series:
        values = np.stack(v.to_numpy())
        left, right = (squared_distances(x, c) for x, c in zip((values[:, :half], values[:, half:]), books, strict=True))
        return pd.Series([last_distance(a, b, counts, wanted) for a, b in zip(left, right, strict=True)])

    asked = rows.where("asked").select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"), (last_of("v") + 1e-9).alias("last"))
    vector_blocks = int(counts.sum() // (SHARDS * BLOCK_VECTORS)) + 1
    query_blocks = rows.where("asked").count() // BLOCK_QUERIES + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    shard = F.floor(F.col("cell") / F.lit(counts.shape[1])).cast("int") % SHARDS
    parts = index.withColumns({"block": shard * vector_blocks + block("vec_id", vector_blocks), "group": every(query_blocks)})
    visits = asked.withColumns({"group": block("query_id", query_blocks), "block": every(SHARDS * vector_blocks)})
    found = (
        parts.groupBy("block", "group")
        .cogroup(visits.groupBy("block", "group"))
        .applyInPandas(
            lambda v, q: nearest_in_block(v, q, books, neighbours) if len(v) and len(q) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}),
            "query_id long, vec_id long, score double",
        )
    )
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
