import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.operators.graph import connected_components, join_spread
from cadenza.plans import catalog
from tests.conftest import duck_rows, same_rows

CASES = [
    (jobs.weekly_top_releases, catalog.WEEKLY_TOP_RELEASES_SQL),
    (jobs.releases_per_week, catalog.RELEASES_PER_WEEK_SQL),
    (jobs.artist_feature_profile, catalog.ARTIST_FEATURE_PROFILE_SQL),
    (jobs.album_feature_summary, catalog.ALBUM_FEATURE_SUMMARY_SQL),
    (jobs.feature_popularity_corr, catalog.FEATURE_POPULARITY_CORR_SQL),
    (jobs.feature_histograms, catalog.FEATURE_HISTOGRAMS_SQL),
    (jobs.incomplete_albums, catalog.INCOMPLETE_ALBUMS_SQL),
    (jobs.orphan_tracks, catalog.ORPHAN_TRACKS_SQL),
    (jobs.duplicate_recordings, catalog.DUPLICATE_RECORDINGS_SQL),
    (jobs.artist_release_cadence, catalog.ARTIST_RELEASE_CADENCE_SQL),
    (jobs.market_availability, catalog.MARKET_AVAILABILITY_SQL),
    (jobs.market_gaps, catalog.MARKET_GAPS_SQL),
    (jobs.weekly_feature_trends, catalog.WEEKLY_FEATURE_TRENDS_SQL),
    (jobs.explicit_share_by_week, catalog.EXPLICIT_SHARE_BY_WEEK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_analysis_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    same_rows(job(spark, folder), duck_rows(folder, sql), digits=6)


def test_components_against_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("x", "x"), ("c", "a"), ("f", "e")]
    nodes = sorted({n for e in edges for n in e} | {"lonely"})
    got = {r.node: r.label for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    # brute force: repeated relaxation over the edge list
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for u, v in edges:
            m = min(label[u], label[v])
            if label[u] != m or label[v] != m:
                label[u] = label[v] = m
                changed = True
    assert got == label


def _labels(spark, edges, **options):
    """The labels found, and those of union-find."""
    parent = {n: n for e in edges for n in e}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    found = connected_components(spark.createDataFrame([(n,) for n in parent], "node long"),
                                 spark.createDataFrame(edges, "src long, dst long"), **options)
    return {r.node: r.label for r in found.collect()}, {n: root(n) for n in parent}


@pytest.mark.parametrize("hot_rows", [5, 100_000])
def test_components_of_a_chain_and_a_giant(spark, hot_rows):
    shuffled = random.Random(3).sample(range(300), 300)
    chain = list(zip(shuffled, shuffled[1:]))
    giant = [(1000 + i, 1999) for i in range(400)] + [(1000, 5000 + i) for i in range(400)]
    found, expected = _labels(spark, chain + giant, hot_rows=hot_rows)
    assert found == expected


def test_rows_of_hot_keys_are_not_shuffled(spark):
    rows = spark.range(1000).select((F.col("id") % 100 * (F.col("id") % 2)).alias("key"), "id")
    values = spark.createDataFrame([(0, "zero"), (1, "one")], "key long, value string")
    got = join_spread(rows, values, "key", 1000, hot_rows=50)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, rows.join(values, "key", "left").collect()), key=str)
    shuffled = rows.join(rows.groupBy("key").count().where("count > 50"), "key", "left_anti")
    assert shuffled.groupBy("key").count().agg(F.max("count")).head()[0] <= 50


def test_collaboration_components_on_credits(spark):
    rows = [("t1", '{Ann,"Bob, Jr"}', "Ann"), ("t2", '{"Bob, Jr",Cy}', "Cy"),
            ("t3", "{Dee}", "Dee"), ("t4", None, None), ("t5", "{NULL,Eve}", "Eve")]
    td = spark.createDataFrame(rows, "id string, artists string, album_artists string")
    got = {r.artist_name: (r.component, r.component_size)
           for r in catalog.collaboration_components(td).collect()}
    assert got == {"Ann": ("Ann", 3), "Bob, Jr": ("Ann", 3), "Cy": ("Ann", 3),
                   "Dee": ("Dee", 1), "Eve": ("Eve", 1)}


def test_credits_parse_quotes_and_nulls(spark):
    rows = [("t1", r'{Ann,"B \"Q\" \\ z",NULL}', "Ann"), ("t2", "{}", "X"),
            ("t3", "not an array", "X"), ("t4", '{" padded "}', " padded ")]
    td = spark.createDataFrame(rows, "id string, artists string, album_artists string")
    got = sorted(tuple(r) for r in catalog.track_artist_credits(td).collect())
    assert got == [("t1", 1, "Ann", True), ("t1", 2, 'B "Q" \\ z', False),
                   ("t1", 3, None, False), ("t4", 1, " padded ", True)]


def test_histogram_constant_and_edges(spark):
    af = spark.createDataFrame(
        [(float(v), 0.5, None) for v in range(0, 21)] + [(float("nan"), 0.5, None)],
        "energy double, tempo double, valence double")
    from cadenza.operators.stats import equal_width_histogram, long_format
    got = equal_width_histogram(long_format(af, ["energy", "tempo", "valence"]), 20).collect()
    energy = sorted((r.bin, r["count"]) for r in got if r.feature == "energy")
    assert len(energy) == 20 and energy[-1] == (19, 2) and sum(c for _, c in energy) == 21
    tempo = [(r.bin, r.lower, r.upper, r["count"]) for r in got if r.feature == "tempo"]
    assert tempo == [(0, 0.5, 0.5, 22)]
    assert not [r for r in got if r.feature == "valence"]


def test_corr_constant_feature_is_null(spark):
    b = spark.createDataFrame(
        [(0.5, float(i), 0.1 * i, i) for i in range(5)],
        "acousticness double, danceability double, energy double, popularity int")
    for f in ("instrumentalness", "liveness", "loudness", "speechiness", "tempo", "valence"):
        b = b.withColumn(f, F.lit(None).cast("double"))
    got = {r.feature: (r.correlation, r.n) for r in catalog.feature_popularity_corr(b).collect()}
    assert got["acousticness"] == (None, 5)
    assert got["danceability"][0] == pytest.approx(1.0) and got["tempo"] == (None, 0)


def test_market_lists(spark):
    rows = [("t1", "a1", '["US", "DE", "US"]', '["US", "DE", "FR"]'),
            ("t2", "a1", '["US"]', 'junk'), ("t3", None, "[]", "[]"),
            ("t4", "a2", None, '["US"]')]
    td = spark.createDataFrame(
        rows, "id string, album_id string, available_markets string, "
              "album_available_markets string")
    assert {tuple(r) for r in catalog.market_availability(td).collect()} == {
        ("US", 2, 1), ("DE", 1, 1)}
    assert [tuple(r) for r in catalog.market_gaps(td).collect()] == [("t1", "a1", ["FR"], 1)]


def test_weekly_top_uses_monday_weeks(spark):
    td = spark.createDataFrame(
        [("a", "x1", "A", dt.date(2024, 1, 7), 10), ("b", "x1", "A", dt.date(2024, 1, 8), 50),
         ("c", "x2", None, dt.date(2024, 1, 9), None)],
        "id string, album_id string, album_name string, album_release_date date, popularity int")
    got = sorted(tuple(r) for r in catalog.weekly_top_releases(td).collect())
    assert got == [(dt.date(2024, 1, 1), 1, "x1", "A", 10.0, 1),
                   (dt.date(2024, 1, 8), 1, "x1", "A", 50.0, 1),
                   (dt.date(2024, 1, 8), 2, "x2", None, None, 1)]
