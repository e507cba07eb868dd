"""The k nearest neighbours of every point, from a bounded number of
candidates each.

Several random trees cut the points into small leaves: every level halves each
part at the median of a random direction. Close points mostly share a leaf in
at least one tree. Each leaf is compared on its own and the best of all trees
is kept, so a point meets at most ``trees * leaf`` others however many there
are. Distances are exact. Up to ``leaf`` points form a single leaf, and the
result is exact too; beyond that a few true neighbours may be missed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import shared_root


def _directions(trees: int, level: int, dims: int) -> list[list[float]]:
    return np.random.default_rng([level, dims]).standard_normal((trees, dims)).tolist()


def tree_leaves(points: DataFrame, trees: int, leaf: int, key: str, vec: str) -> DataFrame:
    """Every point once per tree: ``key``, ``vec``, ``tree`` and its ``node``."""
    count = points.count()
    placed = points.select(key, vec).withColumn("node", F.lit(1).cast("long"))
    if count <= leaf:
        return placed.withColumn("tree", F.lit(0))
    dims = len(points.select(vec).first()[0])
    placed = placed.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
    for level in range(math.ceil(math.log2(count / leaf))):
        listed = F.array(*[F.array(*[F.lit(x) for x in d]) for d in _directions(trees, level, dims)])
        along = F.aggregate(F.zip_with(vec, F.get(listed, F.col("tree")), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
        # Equal points are told apart by name, so they fill both halves alike.
        placed = placed.withColumn("_along", along + F.pmod(F.xxhash64(key, "tree", F.lit(level)), F.lit(1 << 20)) * 1e-15)
        medians = placed.groupBy("tree", "node").agg(F.percentile_approx("_along", 0.5, 1000).alias("_median"))
        placed = (placed.join(medians, ["tree", "node"])
                  .select(key, vec, "tree", (2 * F.col("node") + (F.col("_along") > F.col("_median")).cast("long")).alias("node"))
                  .checkpoint())
    return placed


def k_nearest(points: DataFrame, k: int, key: str = "name", vec: str = "vec",
              trees: int = 16, leaf: int = 512) -> DataFrame:
    """For each point, its ``k`` nearest other points by Euclidean distance,
    ties by key. ``points`` has a unique string ``key`` and an
    ``array<double>`` ``vec``. Returns (key, rank, neighbour, distance)."""
    shared_root(points.sparkSession)

    def closest(part: pd.DataFrame) -> pd.DataFrame:
        # Code-point order, which is how Spark orders text.
        part = part.iloc[np.argsort([name.encode() for name in part[key]])]
        names, x = part[key].to_numpy(), np.stack(part[vec].to_numpy())
        kept = min(k, len(x) - 1)
        best, distances = np.empty((len(x), kept), int), np.empty((len(x), kept))
        for i, point in enumerate(x):
            distance = np.sqrt(((x - point) ** 2).sum(axis=1))
            distance[i] = np.inf
            best[i] = np.argsort(distance, kind="stable")[:kept]
            distances[i] = distance[best[i]]
        return pd.DataFrame({key: np.repeat(names, kept), "neighbour": names[best.ravel()], "distance": distances.ravel()})

    near = (tree_leaves(points, trees, leaf, key, vec).groupBy("tree", "node")
            .applyInPandas(closest, f"`{key}` string, neighbour string, distance double")
            .groupBy(key, "neighbour").agg(F.min("distance").alias("distance")))
    order = Window.partitionBy(key).orderBy("distance", "neighbour")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(key, "rank", "neighbour", "distance"))
