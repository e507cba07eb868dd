import datetime as dt

from pyspark.sql import functions as F

from cadenza.functions import (
    release_date_from_text,
    week_start,
)
from cadenza.plans import reports


def test_release_dates(spark):
    texts = ["2020", "2020-05", "2020-05-17", "x", "0000", "2021-02-30", "2020-13", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(release_date_from_text(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2020, 1, 1), dt.date(2020, 5, 1), dt.date(2020, 5, 17),
                   None, None, None, None, None]


def test_week_starts_on_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),)], "d date")
    assert [r.w for r in df.select(week_start(F.col("d")).alias("w")).collect()] == [
        dt.date(2024, 1, 1), dt.date(2024, 1, 8)]


def test_null_ids_never_join(spark):
    features = spark.createDataFrame(
        [(None, 0.1), ("t1", 0.2)], "id string, acousticness double")
    for f in ("danceability", "energy", "instrumentalness", "liveness", "loudness",
              "speechiness", "tempo", "valence"):
        features = features.withColumn(f, F.lit(0.5))
    features = features.withColumn("extracted_at", F.lit(None).cast("timestamp_ntz"))
    details = spark.createDataFrame(
        [(None, "A", "X", "S", None, 1), ("t1", "B", "Y", "T", None, 2)],
        "id string, album_name string, album_artists string, name string, "
        "album_release_date date, popularity int")
    got = [r.track_id for r in reports.baseline_rows(features, details).collect()]
    assert got == ["t1"]
