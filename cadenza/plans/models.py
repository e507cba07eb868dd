"""Learning from audio features: a popularity regression, a hit
classifier and an artist similarity search.

Models are Spark ML estimators trained with distributed passes over the
rows (the normal equations of the regression are summed per partition; the
classifier runs L-BFGS over partition gradients); only coefficients reach
the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.clusters import k_means
from cadenza.operators.neighbours import k_nearest
from cadenza.schemas import FEATURES


def complete_rows(baseline: DataFrame, need_popularity: bool = True) -> DataFrame:
    """Baseline rows with all nine features present and not NaN (and a
    popularity, when asked)."""
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(f)
    if need_popularity:
        cond = cond & F.col("popularity").isNotNull()
    return baseline.where(cond)


def _features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def popularity_model(baseline: DataFrame) -> DataFrame:
    """Least-squares linear regression of popularity on the nine features;
    one prediction per training row. Deterministic for a fixed input."""
    rows = _features(complete_rows(baseline).select(
        "track_id", "popularity", *FEATURES,
        F.col("popularity").cast("double").alias("label")))
    model = LinearRegression(featuresCol="features", labelCol="label",
                             solver="normal", regParam=0.0).fit(rows)
    return model.transform(rows).select("track_id", "popularity",
                                        F.col("prediction").alias("predicted"))


def hit_classifier(baseline: DataFrame, threshold: int = 60) -> DataFrame:
    """Logistic regression telling hits (popularity at least ``threshold``)
    from the nine features; one probability per row."""
    rows = _features(complete_rows(baseline).select(
        "track_id", *FEATURES, (F.col("popularity") >= threshold).alias("hit"),
        (F.col("popularity") >= threshold).cast("double").alias("label")))
    if rows.select("hit").distinct().count() < 2:
        rate = rows.agg(F.avg("label")).first()[0] or 0.0
        return rows.select("track_id", "hit", F.lit(float(rate)).alias("probability"))
    model = LogisticRegression(featuresCol="features", labelCol="label").fit(rows)
    return model.transform(rows).select(
        "track_id", "hit", vector_to_array("probability")[1].alias("probability"))


def similar_artists(baseline: DataFrame, k: int = 5, min_tracks: int = 5) -> DataFrame:
    """For each album artist with at least ``min_tracks`` complete rows, the
    ``k`` artists whose mean standardised feature vector is closest.

    Each feature is standardised by its mean and population deviation over
    the complete rows (a constant feature contributes 0); artist vectors
    are group means, so each artist is one row however many tracks it has,
    and the search is exact for up to 512
    artists and approximate beyond (``operators.neighbours``)."""
    rows = complete_rows(baseline, need_popularity=False)
    moments = rows.agg(*[F.avg(f).alias(f"m_{f}") for f in FEATURES],
                       *[F.stddev_pop(f).alias(f"s_{f}") for f in FEATURES]).first()
    z = [F.when(F.lit(moments[f"s_{f}"] or 0.0) > 0,
                (F.col(f) - F.lit(moments[f"m_{f}"])) / F.lit(moments[f"s_{f}"] or 1.0))
         .otherwise(F.lit(0.0)).alias(f) for f in FEATURES]
    artists = (rows.where(F.col("artist").isNotNull()).select("artist", *z)
               .groupBy("artist").agg(F.count(F.lit(1)).alias("_n"),
                                      *[F.avg(f).alias(f) for f in FEATURES])
               .where(F.col("_n") >= min_tracks)
               .select(F.col("artist").alias("name"),
                       F.array(*[F.col(f) for f in FEATURES]).alias("vec")))
    if artists.limit(2).count() < 2:
        return baseline.sparkSession.createDataFrame(
            [], "artist string, rank int, neighbour string, distance double")
    return k_nearest(artists, k).select(F.col("name").alias("artist"),
                                        F.col("rank").cast("int").alias("rank"),
                                        "neighbour", "distance")


def sound_clusters(baseline: DataFrame, kinds: int = 8) -> DataFrame:
    """Tracks grouped into kinds of sound by their nine standardised features:
    the group's number and the distance to the group's mean."""
    rows = complete_rows(baseline, need_popularity=False).select("track_id", *FEATURES)
    return k_means(rows, "track_id", list(FEATURES), kinds)
