import datetime as dt

import pytest
from cadenza import jobs
from cadenza.plans import reports
from tests.conftest import duck_rows, same_rows

CASES = [
    (jobs.track_baseline, reports.TRACK_BASELINE_SQL),
    (jobs.ten_most_popular, reports.TEN_MOST_POPULAR_SQL),
    (jobs.ranked_songs_by_album, reports.RANKED_SONGS_BY_ALBUM_SQL),
    (jobs.top_three_per_album, reports.TOP_THREE_PER_ALBUM_SQL),
    (jobs.head_tail_tracks, reports.HEAD_TAIL_TRACKS_SQL),
    (jobs.track_cleanup, reports.TRACK_CLEANUP_SQL),
    (jobs.sort_by_popularity, reports.SORT_BY_POPULARITY_SQL),
    (jobs.distinct_albums, reports.DISTINCT_ALBUMS_SQL),
    (jobs.count_by_album, reports.COUNT_BY_ALBUM_SQL),
    (jobs.least_popular_track, reports.LEAST_POPULAR_TRACK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    same_rows(job(spark, folder), duck_rows(folder, sql))


def test_baseline_order(spark, sf001):
    rows = jobs.track_baseline(spark, sf001).collect()
    keys = [(r.release_date is None, r.release_date, r.artist is None, r.artist or "",
             r.song_name is None, r.song_name or "") for r in rows]
    assert keys == sorted(keys)


def _baseline(spark, rows):
    schema = ("album string, artist string, song_name string, release_date date, "
              "track_id string, acousticness double, danceability double, energy double, "
              "instrumentalness double, liveness double, loudness double, speechiness double, "
              "tempo double, valence double, popularity int, extracted_at timestamp_ntz")
    full = []
    for album, track_id, popularity, dated, speech in rows:
        full.append((album, "A", "Song " + track_id, dt.date(2024, 1, 1) if dated else None,
                     track_id, 0.1, 0.2, 0.3, 0.0, 0.1, -5.0, speech, 120.0, 0.5, popularity,
                     dt.datetime(2024, 1, 2)))
    return spark.createDataFrame(full, schema)


def test_top_three_nulls_first_ties_by_id(spark):
    b = _baseline(spark, [("X", "t4", None, True, 0.1), ("X", "t2", 90, True, 0.1),
                          ("X", "t1", 90, True, 0.1), ("X", "t3", 10, True, 0.1),
                          ("X", "t0", 99, False, 0.1)])
    got = [r.track_id for r in reports.top_three_per_album(b).collect()]
    assert got == ["t4", "t1", "t2"]


def test_albums_sharing_a_title_share_three_places(spark):
    b = _baseline(spark, [("Greatest Hits", f"t{i}", 50 - i, True, 0.1) for i in range(5)]
                  + [("greatest hits", "u1", 1, True, 0.1)])
    got = reports.top_three_per_album(b).collect()
    assert [r.track_id for r in got if r.album == "Greatest Hits"] == ["t0", "t1", "t2"]
    assert [r.track_id for r in got if r.album == "greatest hits"] == ["u1"]


def test_ten_most_popular_puts_null_first(spark):
    b = _baseline(spark, [("X", f"t{i:02d}", i, False, 0.1) for i in range(15)]
                  + [("Y", "zz", None, True, 0.1)])
    got = [r.track_id for r in reports.ten_most_popular(b).collect()]
    assert got[0] == "zz" and got[1:] == [f"t{i:02d}" for i in range(14, 5, -1)]


def test_cleanup_rounding_and_max_rank(spark):
    b = _baseline(spark, [("X", "a", 1, True, 0.125), ("X", "b", 2, True, 0.545),
                          ("X", "c", 2, True, 0.575), ("X", "d", 3, True, 0.1),
                          ("X", "e", None, True, 0.1)])
    got = {r.track_id: r for r in reports.track_cleanup(b).collect()}
    assert [got[k].max_rank for k in "abcde"] == [1.0, 3.0, 3.0, 4.0, None]
    assert [got[k].speechiness for k in "abc"] == [0.12, 0.55, 0.57]
    assert got["a"].song_name == "song a"
    least = reports.least_popular_track(b).collect()
    assert [r.track_id for r in least] == ["a"]


def test_head_tail_with_few_rows(spark):
    b = _baseline(spark, [("X", "a", 1, True, 0.1), ("X", "b", 2, False, 0.1)])
    got = sorted((r.part, r.position, r.track_id)
                 for r in reports.head_tail_tracks(b).collect())
    assert got == [("head", 1, "a"), ("head", 2, "b"), ("tail", 1, "b"), ("tail", 2, "a")]


def test_top_three_plan_limits_inside_window(spark, sf001):
    plan = jobs.top_three_per_album(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_count_by_album_drops_null_but_distinct_keeps_it(spark):
    tf = spark.createDataFrame([(None,), ("A",), ("A",), ("a",)], "album string")
    assert sorted(reports.distinct_albums(tf).collect(), key=str) == sorted(
        [(None,), ("A",), ("a",)], key=str)
    assert {tuple(r) for r in reports.count_by_album(tf).collect()} == {("A", 2), ("a", 1)}


def test_spread_numbering_handles_a_hot_group(spark):
    from pyspark.sql import functions as F

    from cadenza.operators.ranking import number_within, number_within_spread

    rows = [("hot", f"t{i:04d}", i % 7) for i in range(3000)] + \
        [("cold", f"c{i}", i) for i in range(5)] + [(None, f"n{i}", 1) for i in range(3)]
    df = spark.createDataFrame(rows, "album string, track_id string, popularity int") \
        .repartition(6)
    order = [F.col("popularity").desc_nulls_first(), F.col("track_id").asc()]
    spread = {(r.track_id, r["rank"]) for r in number_within_spread(df, ["album"], order).collect()}
    plain = {(r.track_id, r["rank"]) for r in number_within(df, ["album"], order).collect()}
    assert spread == plain and len(spread) == 3008


def test_rank_max_many_values_matches_python(spark):
    import random

    from cadenza.operators.ranking import rank_max

    rnd = random.Random(5)
    values = [rnd.randint(0, 400) for _ in range(2000)] + [None] * 5
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, v int") \
        .repartition(7)
    got = {r.k: r.max_rank for r in rank_max(df, "v").collect()}
    present = sorted(v for v in values if v is not None)
    import bisect
    want = {i: (None if v is None else float(bisect.bisect_right(present, v)))
            for i, v in enumerate(values)}
    assert got == want
