"""Statistics operators: wide-to-long reshaping, histograms, correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def no_nan(c: Column | str) -> Column:
    """A double column with NaN turned into NULL, so aggregates skip it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def long_format(df: DataFrame, columns: Sequence[str], name: str = "feature",
                value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, column) with the column's name and value."""
    return df.select(*keep, *columns).unpivot(list(keep), list(columns), name, value)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both sides are non-NULL; NULL
    when fewer than two rows or either side is constant (instead of the
    division-by-zero error of ``corr`` under ANSI mode)."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def equal_width_histogram(long: DataFrame, bins: int, key: str = "feature",
                          value: str = "value") -> DataFrame:
    """Equal-width histogram per ``key`` over non-NULL, non-NaN values.

    Bin b covers [lo + b*w, lo + (b+1)*w) with w = (hi - lo) / bins, the last
    bin also holding hi; every bin is listed, empty ones with count 0. A
    constant key gives one bin with lower = upper = lo. The per-key bounds are
    one row per key and are broadcast; values never leave their task except
    as partial counts per (key, bin)."""
    vals = long.select(key, no_nan(value).alias("v")).where(F.col("v").isNotNull())
    bounds = vals.groupBy(key).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = (vals.join(F.broadcast(bounds), key)
              .select(key, F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
                  F.least(F.floor((F.col("v") - F.col("lo")) / width), F.lit(bins - 1))
              ).cast("int").alias("bin")))
    counts = binned.groupBy(key, "bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = bounds.select(
        key, "lo", "hi",
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(0)))
                  .otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return (all_bins.join(counts, [key, "bin"], "left")
            .select(key, "bin",
                    (F.col("lo") + F.col("bin") * w).alias("lower"),
                    F.when(F.col("hi") == F.col("lo"), F.col("lo"))
                    .otherwise(F.col("lo") + (F.col("bin") + 1) * w).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))
