"""Column profiles: counts, NULLs, distinct values, moments, quartiles and
repeated rows, as one long (column_name, dtype, metric, value) frame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cadenza.operators.quantiles import exact_quantiles
from cadenza.operators.ranking import head_tail
from cadenza.operators.stats import no_nan
from cadenza.session import shared_root

QUARTILES = ((0.25, "25%"), (0.5, "50%"), (0.75, "75%"))


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """How often each non-NULL value of each column occurs: one table of
    ``column_name``, ``value`` (double) and ``n``.

    Each column is counted by a scan of its own, which on columnar files reads
    that column only, so no row is copied per column. Tasks count before they
    send anything, which turns a frequent value into one row per task."""
    counts = [df.select(no_nan(F.col(f"`{c}`")).cast("double").alias("value")).where("value is not null")
              .groupBy("value").agg(F.count(F.lit(1)).alias("n")).select(F.lit(c).alias("column_name"), "value", "n")
              for c in columns]
    return reduce(DataFrame.unionByName, counts)


def profile(df: DataFrame, approximate: bool = False) -> DataFrame:
    """Profile every column. All columns get 'count' (non-NULL), 'nulls' and
    'distinct' (non-NULL distinct values); double columns also 'mean',
    'std' (sample), 'min', '25%', '50%', '75%' and 'max', NaN counted as
    NULL. A '*' row counts rows equal to an earlier row ('duplicates').

    Counts and moments come from one aggregate pass. Distinct counts and
    quartiles of the double columns come from one table of value counts,
    distinct counts of the others from one scan of each (or, with
    ``approximate``, both from summaries in the first pass)."""
    cols = df.columns
    doubles = [c for c in cols if _is_double(df, c)]

    def val(c: str):
        return no_nan(F.col(f"`{c}`")) if c in doubles else F.col(f"`{c}`")

    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(val(c)).alias(f"c{i}"),
                 F.count_if(val(c).isNull()).alias(f"n{i}")]
        if approximate:
            aggs.append(F.approx_count_distinct(val(c), 0.01).alias(f"d{i}"))
        if c in doubles:
            aggs += [F.avg(val(c)).alias(f"a{i}"), F.stddev_samp(val(c)).alias(f"s{i}"),
                     F.min(val(c)).alias(f"lo{i}"), F.max(val(c)).alias(f"hi{i}")]
            if approximate:
                aggs.append(F.percentile_approx(val(c), [q for q, _ in QUARTILES], 10000)
                            .alias(f"p{i}"))
    one = df.agg(*aggs)
    entries = []
    for i, c in enumerate(cols):
        dtype = df.schema[c].dataType.simpleString()
        metrics = [("count", f"c{i}"), ("nulls", f"n{i}"), *([("distinct", f"d{i}")] if approximate else [])]
        if c in doubles:
            metrics += [("mean", f"a{i}"), ("std", f"s{i}"), ("min", f"lo{i}"),
                        ("max", f"hi{i}")]
        for metric, field in metrics:
            entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(dtype).alias("dtype"),
                                    F.lit(metric).alias("metric"),
                                    F.col(field).cast("double").alias("value")))
        if c in doubles and approximate:
            for j, (_, name) in enumerate(QUARTILES):
                entries.append(F.struct(F.lit(c).alias("column_name"),
                                        F.lit(dtype).alias("dtype"), F.lit(name).alias("metric"),
                                        F.col(f"p{i}")[j].cast("double").alias("value")))
    out = one.select(F.inline(F.array(*entries)))
    if not approximate:
        found = [df.agg(F.count_distinct(F.col(f"`{c}`")).alias("n")).select(F.lit(c).alias("column_name"), "n")
                 for c in cols if c not in doubles]
        if doubles:
            shared_root(df.sparkSession)
            counted = value_counts(df, doubles).checkpoint()
            found.append(counted.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")))
        out = out.unionByName(
            out.where("metric = 'count'").drop("value").join(reduce(DataFrame.unionByName, found), "column_name", "left")
            .select("column_name", "dtype", F.lit("distinct").alias("metric"), F.coalesce("n", F.lit(0)).cast("double").alias("value")))
    if doubles and not approximate:
        q = exact_quantiles(counted, [q for q, _ in QUARTILES], key="column_name", count="n")
        names = F.create_map(*[x for q_, n in QUARTILES for x in (F.lit(q_), F.lit(n))])
        dtypes = F.create_map(*[x for c in doubles
                                for x in (F.lit(c), F.lit(df.schema[c].dataType.simpleString()))])
        q = q.select("column_name", dtypes[F.col("column_name")].alias("dtype"),
                     names[F.col("q")].alias("metric"), F.col("value"))
        # a column with no values still reports its quartiles, as NULL
        empty = (out.where(F.col("metric") == "count").where(F.col("value") == 0)
                 .where(F.col("column_name").isin(doubles))
                 .select("column_name", "dtype",
                         F.explode(F.array(*[F.lit(n) for _, n in QUARTILES])).alias("metric"),
                         F.lit(None).cast("double").alias("value")))
        out = out.unionByName(q).unionByName(empty)
    dups = (df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("double").alias("value"))
            .select(F.lit("*").alias("column_name"), F.lit("row").alias("dtype"),
                    F.lit("duplicates").alias("metric"), "value"))
    return out.unionByName(dups)


def first_last_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """First and last ``n`` rows by ``key``."""
    return head_tail(df, [F.col(key).asc_nulls_last()], [F.col(key).desc_nulls_first()], n)
