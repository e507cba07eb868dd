"""Grouping points around centres, with the same result on every run."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.session import shared_root

SCALE = 1 << 20


def k_means(points: DataFrame, key: str, columns: list[str], k: int, rounds: int = 40) -> DataFrame:
    """Add ``cluster`` (0 to ``k - 1``) and ``distance`` to the cluster's mean.

    Coordinates are standardised; one that is the same everywhere counts as 0.
    They are then rounded to whole numbers, whose sums do not depend on the
    order of addition, so Spark's partitions have no influence. The first
    centres are drawn like dice weighted by squared distance (k-means++), with
    a hash of the key as the dice. Every round is one aggregate over the
    points; only the ``k`` centres reach the driver. NULL is not allowed in
    ``columns``; with fewer distinct points than ``k`` some clusters are empty.
    """
    shared_root(points.sparkSession)
    # Exact sums here too: the moments are taken of decimals.
    exact = [F.col(c).cast("decimal(20,8)") for c in columns]
    moments = points.agg(*[f for x in exact for f in (F.avg(x).cast("double"), F.avg((x * x).cast("decimal(28,8)")).cast("double"))]).first()
    scaled = []
    for i, c in enumerate(columns):
        mean, square = moments[2 * i] or 0.0, moments[2 * i + 1] or 0.0
        spread = max(square - mean * mean, 0.0) ** 0.5
        value = (F.col(c) - mean) / spread if spread > 1e-9 * max(1.0, abs(mean)) else F.lit(0.0)
        scaled.append(F.round(value * SCALE).cast("long").alias(f"_x{i}"))
    names = [f"_x{i}" for i in range(len(columns))]
    laid = points.select(key, *scaled).checkpoint()

    def nearest(centres: list[list[float]]) -> Column:
        """The squared distance (``gap``) and number of the nearest centre, as
        SQL text: a column object for each coordinate takes far longer to build."""
        gaps = [" + ".join(f"power({n} / {SCALE} - ({x!r}D), 2)" for n, x in zip(names, centre)) for centre in centres]
        return F.expr("least(" + ", ".join(f"named_struct('gap', {gap}, 'cluster', {i})" for i, gap in enumerate(gaps)) + ", null)")

    centres: list[list[float]] = []
    for i in range(k):
        weight = nearest(centres)["gap"] if centres else F.lit(1.0)
        dice = (F.pmod(F.xxhash64(F.lit(i), key), F.lit(1 << 40)) + 1) / float((1 << 40) + 1)
        row = (laid.select(key, *names, weight.alias("w"), dice.alias("d")).where("w > 0")
               .orderBy(F.log("d") / F.col("w"), ascending=False).limit(1).first())
        if row is None:
            break
        centres.append([row[n] / SCALE for n in names])
    if not centres:
        return laid.select(key, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    for _ in range(rounds):
        sums = (laid.withColumn("cluster", nearest(centres)["cluster"]).groupBy("cluster")
                .agg(F.count(F.lit(1)).alias("n"), *[F.sum(n).alias(n) for n in names]).collect())
        moved = list(centres)
        for row in sums:
            moved[row["cluster"]] = [row[n] / row["n"] / SCALE for n in names]
        if moved == centres:
            break
        centres = moved
    placed = laid.withColumn("cluster", nearest(centres)["cluster"])
    means = placed.groupBy("cluster").agg(*[(F.sum(n) / F.count(F.lit(1)) / SCALE).alias(f"_m{n}") for n in names])
    distance = F.sqrt(reduce(add, [F.pow(F.col(n) / SCALE - F.col(f"_m{n}"), F.lit(2)) for n in names]))
    return placed.join(F.broadcast(means), "cluster").select(key, "cluster", distance.alias("distance"))
