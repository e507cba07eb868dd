"""The artist directory, kinds of sound, and error laws of the estimates."""

import datetime as dt
import json
import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from cadenza import jobs
from cadenza.operators.clusters import k_means
from cadenza.plans import artists, landing
from cadenza.schemas import FEATURES

T0 = dt.datetime(2024, 5, 1)
RESPONSE = "endpoint string, request_key string, fetched_at timestamp_ntz, landed_at timestamp_ntz, body string"
ALBUM = "album_id string, artist_id string, artist_name string, extracted_at timestamp_ntz"


def test_directory_finds_artists_at_any_depth(spark):
    def at(day):
        return T0 + dt.timedelta(days=day)

    deep = {"id": "t", "artists": [{"id": "a", "name": "Ann"}, {"id": None, "name": "nobody"}, "text"],
            "x": {"y": [[{"artists": [{"id": "b", "name": "Bo", "artists": [{"id": "c"}]}]}]]}}
    found = {"artists": {"items": [{"id": "a", "name": "ANN", "popularity": 7, "followers": {"total": 9}, "genres": ["z", "b"]},
                                   {"id": "a", "name": "ANN", "popularity": 1}]}}
    rows = [("track", "t", at(1), at(1), json.dumps(deep)), ("artist_search", "ann", at(3), at(3), json.dumps(found)),
            ("track", "u", at(9), at(9), json.dumps({"id": "other", "artists": [{"id": "a", "name": "unusable"}]}))]
    stored = [("1", "a", "Anna", at(0)), ("2", "a", None, at(5)), ("3", "d", "Di", None), ("4", None, None, at(1))]
    got = {r.artist_id: tuple(r)[1:] for r in artists.artist_directory(
        spark.createDataFrame(rows, RESPONSE), spark.createDataFrame(stored, ALBUM)).collect()}
    assert got == {"a": ("ANN", at(0), at(5), 7, 9, ["z", "b"], 2), "b": ("Bo", at(1), at(1), None, None, None, 0),
                   "c": (None, at(1), at(1), None, None, None, 0), "d": ("Di", None, None, None, None, None, 1)}


def test_directory_covers_all_stored_artists(spark, odd):
    rows = jobs.artist_directory(spark, odd).toPandas()
    albums = pd.read_parquet(f"{odd}/new_releases.parquet").dropna(subset="artist_id").groupby("artist_id").size()
    assert rows.artist_id.is_unique and rows.set_index("artist_id").albums[albums.index].equals(albums.rename("albums"))
    assert rows.popularity.notna().any() and len(rows) > len(albums)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_kinds_of_sound(spark, request, which):
    folder = request.getfixturevalue(which)
    got = jobs.sound_clusters(spark, folder).toPandas()
    rows = jobs.track_baseline(spark, folder).toPandas().dropna(subset=list(FEATURES))
    assert sorted(got.track_id) == sorted(rows.track_id) and set(got.cluster) <= set(range(8))
    x = rows[list(FEATURES)]
    x = ((x - x.mean()) / x.std(ddof=0)).fillna(0).groupby(rows.track_id).first()
    got = got.groupby("track_id").first()
    if len(x) == len(rows):
        far = np.sqrt(((x - x.groupby(got.cluster).transform("mean")) ** 2).sum(axis=1))
        assert np.allclose(far, got.distance, atol=1e-4)
    assert (got.distance ** 2).sum() <= 0.7 * (x ** 2).sum().sum()


def test_clusters_do_not_depend_on_partitions(spark):
    rng = np.random.default_rng(1)
    points = [(i, *map(float, rng.normal(5 * (i % 3), 1, 2)), 4.0) for i in range(600)]
    df = spark.createDataFrame(points, "id long, x double, y double, same double")
    one, two = (sorted(map(tuple, k_means(df.repartition(n), "id", ["x", "y", "same"], 3).collect())) for n in (1, 7))
    assert one == two and len({(i % 3, c) for i, c, _ in one if abs(points[i][1] - 5 * (i % 3)) < 1}) <= 5
    assert k_means(df.limit(0), "id", ["x", "y", "same"], 3).count() == 0


def test_feed_entries_are_flattened(spark):
    album = {"album_type": "single", "artists": [{"id": "a", "name": "Ann"}], "available_markets": ["DE"], "external_urls": {"web": "w"},
             "href": "h", "id": "1", "images": [{"url": "i"}], "name": "First", "release_date": "2024", "release_date_precision": "year",
             "total_tracks": 3, "type": "album", "uri": "u"}
    page = json.dumps({"albums": {"items": [album, {**album, "id": "2"}]}})
    responses = spark.createDataFrame([("new_releases", "p", T0, T0, page), ("new_releases", "q", T0, T0, "<html>")], RESPONSE)
    rows = landing.src_new_releases(responses).orderBy("id").collect()
    assert [r.id for r in rows] == ["1", "2"] and len(rows[0]) == 13
    assert rows[0]["external_urls.web"] == "w" and rows[0].total_tracks == 3 and rows[0].artists[0].name == "Ann"
    assert json.loads(rows[0].images) == [{"url": "i"}]
    assert [r.id for r in landing.src_new_releases(responses, 1).collect()] == ["1"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_estimates_keep_their_error_laws(spark, request, which):
    folder = request.getfixturevalue(which)
    details, features = f"'{folder}/track_details.parquet'", pd.read_parquet(f"{folder}/audio_features.parquet")
    for row in jobs.approx_distinct_counts(spark, folder).collect():
        exact = duckdb.sql(f'SELECT count(DISTINCT "{row.column_name}") FROM {details}').fetchall()[0][0]
        assert abs(row.approx_distinct - exact) <= 0.05 * exact, row
    for row in jobs.approx_feature_quantiles(spark, folder).collect():
        values = np.sort(features[row.feature].dropna().to_numpy())
        for q in (1, 25, 50, 75, 99):
            value, rank = row[f"p{q:02}"], math.ceil(q / 100 * len(values))
            first, last = np.searchsorted(values, value) + 1, np.searchsorted(values, value, "right")
            assert first <= last and first - 0.01 * len(values) <= rank <= last + 0.01 * len(values), row
    exact = dict(duckdb.sql(f"SELECT album_artists, count(*) FROM {details} WHERE album_artists IS NOT NULL GROUP BY 1").fetchall())
    total = duckdb.sql(f"SELECT count(*) FROM {details}").fetchall()[0][0]
    top = {r.artist: r.approx_tracks for r in jobs.approx_top_artists(spark, folder).collect()}
    bar = sorted(exact.values(), reverse=True)[:20][-1] + 0.01 * total
    assert len(top) == min(20, len(exact)) and all(abs(n - exact[a]) <= 0.01 * total for a, n in top.items())
    assert all(a in top for a, n in exact.items() if n > bar)
