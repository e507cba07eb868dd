"""Exact quantiles with linear interpolation, computed without gathering a
column into one task.

Equal values are counted first, in each task before anything is moved, so a
value that most rows share is one row from then on. The distinct values are
sorted with a range-partitioned sort, each sorted partition adds up its own
counts, and the partition totals (one small row per partition and key) give
every partition's starting rank. Two values per quantile are then kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import shared_root


def exact_quantiles(long: DataFrame, quantiles: Sequence[float], key: str = "feature",
                    value: str = "value", count: str | None = None) -> DataFrame:
    """Quantiles per ``key`` over non-NULL values, interpolating linearly
    between order statistics as pandas does (1, 2, 3, 4 give 1.75, 2.5,
    3.25 for 0.25, 0.5, 0.75). Returns (key, q, value); keys without
    values give no rows. ``count`` names a column that says how often a row's
    value occurs; without it each row counts once."""
    shared_root(long.sparkSession)
    times = F.col(count) if count else F.lit(1)
    counted = (long.select(key, F.col(value).alias("v"), times.alias("n")).where(F.col("v").isNotNull())
               .groupBy(key, "v").agg(F.sum("n").alias("n")))
    laid = counted.orderBy(key, "v").withColumn("_p", F.spark_partition_id()).checkpoint()
    parts = laid.groupBy(key, "_p").agg(F.sum("n").alias("_n"))
    before = Window.partitionBy(key).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(key, "_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                           F.sum("_n").over(Window.partitionBy(key)).alias("_total"))
    positions = (offsets.select(key, "_total").distinct()
                 .select(key, F.explode(F.array(*[F.lit(float(q)) for q in quantiles])).alias("q"),
                         (F.col("_total") - 1).alias("_last"))
                 .withColumn("_h", F.col("_last") * F.col("q"))
                 .withColumn("_r", F.explode(F.array(F.floor("_h"), F.ceil("_h")))))
    # A value takes the ranks from _from up to, but not including, _to.
    upto = Window.partitionBy(key, "_p").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (laid.join(F.broadcast(offsets.select(key, "_p", "_off")), [key, "_p"])
              .select(F.col(key).alias("_key"), "v", (F.col("_off") + F.sum("n").over(upto)).alias("_to"), "n")
              .withColumn("_from", F.col("_to") - F.col("n")))
    # Two positions per key and quantile: small at any table size.
    picked = ranked.join(F.broadcast(positions), (F.col("_key") == F.col(key)) & (F.col("_r") >= F.col("_from"))
                         & (F.col("_r") < F.col("_to")))
    return (picked.groupBy(key, "q", "_h").agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
            .select(key, "q", (F.col("_lo") + (F.col("_h") - F.floor("_h")) * (F.col("_hi") - F.col("_lo"))).alias(value)))
