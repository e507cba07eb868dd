"""Ordering, top-k and ranking operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import shared_root


def asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``. ``orderBy().limit()`` plans as a
    TakeOrderedAndProject: each task keeps its own k best rows and only those
    meet in one place, so the cost does not grow with the table."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows numbered 1, 2, 3 ... within each group by ``order``, keeping the
    first ``k``. The filter sits right on the window so Spark plans a
    WindowGroupLimit that drops rows beyond k before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                  rank_col: str = "rank") -> DataFrame:
    """Rows numbered 1, 2, 3 ... without gaps within each group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def rank_max(df: DataFrame, value: str, out: str = "max_rank") -> DataFrame:
    """Ascending rank where ties take the highest position (1, 2, 2, 3 gives
    1, 3, 3, 4), as a double; NULL values get NULL.

    That rank is the running count of rows up to and including the value.
    Rows are first counted per distinct value (combined per task), the
    distinct values are sorted with a range-partitioned sort, each sorted
    partition sums its own counts, and the partition totals (one small row
    each) give every partition its starting count; no step needs all values
    in one task. The value table is joined back; Spark chooses broadcast or
    shuffle from its measured size."""
    shared_root(df.sparkSession)
    counts = (df.where(F.col(value).isNotNull()).groupBy(value)
              .agg(F.count(F.lit(1)).alias("_n")))
    tagged = (counts.orderBy(value)
              .withColumn("_p", F.spark_partition_id())
              .checkpoint())
    totals = tagged.groupBy("_p").agg(F.sum("_n").alias("_t"))
    start = totals.select(
        "_p", F.coalesce(F.sum("_t").over(Window.orderBy("_p").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_p").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    running = (tagged.join(F.broadcast(start), "_p")
               .select(value, (F.col("_off") + F.sum("_n").over(within)).cast("double")
                       .alias(out)))
    return df.join(running, on=value, how="left")


def head_tail(df: DataFrame, order: Sequence[Column], reverse: Sequence[Column], n: int = 5
              ) -> DataFrame:
    """The first and last ``n`` rows by ``order``, tagged ``part`` ('head' or
    'tail') with ``position`` counted from that end. ``reverse`` is ``order``
    reversed (including where NULLs go)."""
    head = (df.orderBy(*order).limit(n)
            .withColumn("part", F.lit("head"))
            .withColumn("position", F.row_number().over(Window.orderBy(*order))))
    tail = (df.orderBy(*reverse).limit(n)
            .withColumn("part", F.lit("tail"))
            .withColumn("position", F.row_number().over(Window.orderBy(*reverse))))
    return head.unionByName(tail)


def number_within_spread(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                         rank_col: str = "rank") -> DataFrame:
    """Rows numbered 1, 2, 3 ... within each group by ``order``, like
    ``number_within``, without ever placing a whole group in one task.

    One range-partitioned sort by (group, order) spreads a large group over
    several tasks. The sorted rows are checkpointed with their partition and
    position; the per-(group, partition) counts, one small row each, give
    every partition's starting number within its group, and a row's number
    is that start plus its position in the partition."""
    shared_root(df.sparkSession)
    group_order = [F.col(g).asc_nulls_first() for g in group]
    tagged = (df.orderBy(*group_order, *order)
              .withColumn("_p", F.spark_partition_id())
              .withColumn("_m", F.monotonically_increasing_id())
              .checkpoint())
    parts = tagged.groupBy(*group, "_p").agg(F.count(F.lit(1)).alias("_n"),
                                            F.min("_m").alias("_m0"))
    before = (Window.partitionBy(*group).orderBy("_p")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], "_p", "_m0",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    cond = tagged["_p"] == offsets["_p"]
    for i, g in enumerate(group):
        cond = cond & tagged[g].eqNullSafe(offsets[f"_g{i}"])
    joined = tagged.join(offsets, cond)
    number = (F.col("_off") + tagged["_m"] - F.col("_m0") + 1).cast("int")
    return joined.select(*[tagged[c] for c in df.columns], number.alias(rank_col))
