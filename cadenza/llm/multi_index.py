"""Approximate nearest neighbours with an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def centroids(points: np.ndarray, k: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """k-means: ``k`` centres of the points (fewer distinct points repeat)."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), k, replace=len(points) < k)]
    for _ in range(rounds):
        nearest = np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)
        counts = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_cells(first: np.ndarray, second: np.ndarray, filled: np.ndarray, wanted: int) -> list[int]:
    """Walk pairs of centroids from the nearest on, by summed closeness.

    ``first`` and ``second`` hold the query's inner products with the
    centroids of either half, ``filled`` the number of vectors of each pair's
    cell. A heap holds the frontier of the sorted grid. Stops when the cells
    seen hold ``wanted`` vectors.
    """
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap, seen, cells = [(-(first[a[0]] + second[b[0]]), 0, 0)], {(0, 0)}, []
    while heap and wanted > 0:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(b) + int(b[j])
        if filled[cell]:
            cells.append(cell)
            wanted -= int(filled[cell])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (-(first[a[x]] + second[b[y]]), x, y))
    return cells


def nearest_vectors(vectors: DataFrame, every: int = 20, k: int = 20, share: float = 0.5, side: int = 64,
                    sample: int = 20_000, block: int = 4096) -> DataFrame:
    """For every ``every``-th vector, its ``k`` neighbours of largest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors that are NULL, zero,
    of another length than most, or that hold NULL or non-finite components
    take no part. Each half of a vector is quantised by ``side`` centroids of
    its own, trained on about ``sample`` vectors; every vector is listed under
    its pair of centroids. A query walks the pairs from the nearest on until
    their lists hold ``share`` of all vectors, and ranks these by the inner
    product of the original vectors in double precision, ties by smaller id.
    Vectors without clusters need a large share; well clustered ones a small
    one. Equal rows of one id count once.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. With no usable
    vector the result is empty; with few, all others are returned.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
              .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite
                     & F.exists("embedding", lambda x: x != 0))
              .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    sizes = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").head(1)
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, total = sizes[0]["n"], sizes[0]["count"]
    usable = usable.where(F.size("embedding") == width)
    drawn = usable.where(F.pmod(F.xxhash64(F.lit(7), "vec_id"), F.lit(1_000_000)) < 1e6 * sample / total)
    points = np.array([r["embedding"] for r in drawn.select("embedding").collect()]
                      or [usable.head()["embedding"]])
    half = width // 2
    left, right = centroids(points[:, :half], side), centroids(points[:, half:], side)
    # Cells of neighbouring first centroids are searched together, as a region.
    region_cells = -(-side // 16) * side

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("embedding").flatten()).reshape(-1, width)
            near = [np.argmin((c ** 2).sum(1) - 2 * part @ c.T, axis=1)
                    for part, c in ((x[:, :half], left), (x[:, half:], right))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("embedding"),
                 pa.array((near[0] * side + near[1]).astype(np.int32))], ["vec_id", "embedding", "cell"])

    listed = usable.mapInArrow(place, "vec_id long, embedding array<double>, cell int")
    filled = np.zeros(side * side, np.int64)  # one number per cell, whatever the table's size
    for row in listed.groupBy("cell").count().collect():
        filled[row["cell"]] = row["count"]
    # Crowded regions are cut into blocks, each searched by its own task.
    blocks = [max(1, -(-int(filled[i:i + region_cells].sum()) // block)) for i in range(0, len(filled), region_cells)]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("embedding").flatten()).reshape(-1, width)
            first, second = x[:, :half] @ left.T, x[:, half:] @ right.T
            for i, query in enumerate(batch.column("vec_id").to_pylist()):
                cells = np.sort(nearest_cells(first[i], second[i], filled, max(int(share * total), k) + 1))
                regions = np.unique(cells // region_cells)
                keys = [(r, b) for r in regions.tolist() for b in range(blocks[r])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([query] * len(keys), pa.int64()), pa.array([x[i]] * len(keys), pa.list_(pa.float64())),
                     pa.array([cells[cells // region_cells == r] % region_cells for r, _ in keys], pa.list_(pa.int64())),
                     pa.array([r for r, _ in keys], pa.int32()), pa.array([b for _, b in keys], pa.int32())],
                    ["query_id", "embedding", "cells", "region", "block"])

    probes = (usable.where(F.col("vec_id") % every == 0)
              .mapInArrow(probe, "query_id long, embedding array<double>, cells array<long>, region int, block int"))
    region = F.floor(F.col("cell") / region_cells).cast("int")
    parts = F.get(F.array(*[F.lit(b) for b in blocks]), region)
    entries = listed.select("vec_id", "embedding", F.pmod("cell", F.lit(region_cells)).alias("cell"), region.alias("region"),
                            F.pmod(F.xxhash64("vec_id"), parts).cast("int").alias("block"))

    def rank(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        if not len(entries) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        entries = entries.sort_values("vec_id")
        ids, cell = entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
        x, found = np.stack(entries["embedding"].to_numpy()), []
        for begin in range(0, len(queries), 256):
            part = queries.iloc[begin:begin + 256]
            asked = part["query_id"].to_numpy()
            visited = np.zeros((len(part), region_cells), bool)
            for row, cells in zip(visited, part["cells"]):
                row[cells] = True
            # Plain sums, not a blocked matrix product: equal vectors get equal scores.
            scores = np.einsum("qd,nd->qn", np.stack(part["embedding"].to_numpy()), x)
            scores[~visited[:, cell] | (asked[:, None] == ids[None, :])] = -np.inf
            if scores.shape[1] > k:  # ties at the last place stay in until the final order
                last = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
                scores[scores < last] = -np.inf
            row, column = np.nonzero(scores > -np.inf)
            found.append(pd.DataFrame({"query_id": asked[row], "vec_id": ids[column], "score": scores[row, column]})
                         .sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
                         .groupby("query_id").head(k))
        return pd.concat(found)

    near = (probes.groupBy("region", "block").cogroup(entries.groupBy("region", "block"))
            .applyInPandas(rank, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
