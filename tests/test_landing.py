import datetime as dt

import pytest

from cadenza import jobs
from cadenza.plans import landing
from cadenza.sources import responses as R
from tests.conftest import duck_rows, same_rows

CASES = [
    (jobs.response_rejects, R.RESPONSE_REJECTS_SQL),
    (jobs.latest_valid_responses, R.LATEST_VALID_RESPONSES_SQL),
    (jobs.src_categories, landing.SRC_CATEGORIES_SQL),
    (jobs.src_artist_search, landing.SRC_ARTIST_SEARCH_SQL),
    (jobs.src_artist_top_tracks, landing.SRC_ARTIST_TOP_TRACKS_SQL),
    (jobs.extract_incremental_cursor, landing.EXTRACT_INCREMENTAL_CURSOR_SQL),
    (jobs.feed_presence, landing.FEED_PRESENCE_SQL),
    (jobs.popularity_changes, landing.POPULARITY_CHANGES_SQL),
    (jobs.track_popularity_history, landing.TRACK_POPULARITY_HISTORY_SQL),
    (jobs.response_error_rates, landing.RESPONSE_ERROR_RATES_SQL),
    (jobs.run_outcomes, landing.RUN_OUTCOMES_SQL),
    (jobs.album_attribute_drift, landing.ALBUM_ATTRIBUTE_DRIFT_SQL),
    (jobs.extract_incremental_keys, landing.EXTRACT_INCREMENTAL_KEYS_SQL),
    (jobs.feed_key_violations, landing.FEED_KEY_VIOLATIONS_SQL),
    (jobs.album_track_wide, landing.ALBUM_TRACK_WIDE_SQL),
    (jobs.refresh_candidates, landing.REFRESH_CANDIDATES_SQL),
    (jobs.artist_top_track_coverage, landing.ARTIST_TOP_TRACK_COVERAGE_SQL),
    (jobs.album_popularity_trend, landing.ALBUM_POPULARITY_TREND_SQL),
    (jobs.feed_poll_coverage, landing.FEED_POLL_COVERAGE_SQL),
    (jobs.feed_position_popularity, landing.FEED_POSITION_POPULARITY_SQL),
    (jobs.pending_requests, landing.PENDING_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_landing_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    same_rows(job(spark, folder), duck_rows(folder, sql), digits=6)


SCHEMA = ("endpoint string, request_key string, fetched_at timestamp_ntz, "
          "landed_at timestamp_ntz, body string")
T0 = dt.datetime(2024, 10, 1, 12, 0, 0)


def _resp(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_reject_reasons_in_order(spark):
    # Bodies below are made up for the test, several deliberately corrupt.
    rows = [
        ("track", "k1", T0, T0, None),
        ("track", "k2", T0, T0, "   "),
        ("track", "k3", T0, T0, '{"id": "k3", "name": "x"'),
        ("track", "k4", T0, T0, "<html><body>502 Bad Gateway</body></html>"),
        ("track", "k5", T0, T0, '{"error": {"status": 429, "message": "slow down"}}'),
        ("track", "k6", T0, T0, '[1, 2]'),
        ("track", "k7", T0, T0, '{"id": 7}'),
        ("track", "k8", T0, T0, '{"id": "other"}'),
        ("track", "k9", T0, T0, '{"id": "k9"}'),
        ("new_releases", "p1", T0, T0, '{"albums": {"items": {"id": "a"}}}'),
        ("new_releases", "p2", T0, T0, '{"albums": {"items": []}}'),
        ("weather", "w1", T0, T0, '{}'),
        ("track", "k10", T0, T0, '{"id": "k10"} trailing'),
        ("track", "k11", T0, T0, '{"id": "k11"} {"x": 1}'),
        ("track", "k12", T0, T0, '{"id": "k12"} junk}'),
        ("track", "k13", T0, T0, '{"id": "k13"}}'),
        ("track", "k14", T0, T0, '{"id": "k14"}] }'),
        ("track", "k15", T0, T0, "\f\u00a0"),
    ]
    got = {r.request_key: r.reason
           for r in R.response_rejects(_resp(spark, rows)).collect()}
    assert got == {"k1": "empty", "k2": "empty", "k3": "not_json", "k4": "not_json",
                   "k5": "error", "k6": "shape", "k7": "shape", "k8": "key_mismatch",
                   "p1": "shape", "w1": "endpoint", "k10": "not_json",
                   "k11": "not_json", "k12": "not_json", "k13": "not_json", "k14": "not_json",
                   "k15": "empty"}


def test_latest_valid_prefers_fetch_then_landing_then_body(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [("track", "k", T0, later, '{"id": "k", "popularity": 1}'),
            ("track", "k", later, T0, '{"id": "k", "popularity": 2}'),
            ("track", "k", later, T0, '{"id": "k", "popularity": 3}'),
            ("track", "k", later + dt.timedelta(hours=1), T0, '{"error": {"status": 404}}'),
            ("track", "z", T0, T0, '{"error": {"status": 404}}')]
    got = R.latest_valid_responses(_resp(spark, rows)).collect()
    assert len(got) == 1 and got[0].body.endswith("3}") and got[0].rows_seen == 4


def test_history_merges_equal_runs_and_null(spark):
    td = spark.createDataFrame(
        [("a", 10, T0), ("b", None, T0)], "id string, popularity int, extracted_at timestamp_ntz")
    h = [T0 + dt.timedelta(days=d) for d in range(1, 5)]
    rows = [("track", "a", h[0], h[0], '{"id": "a", "popularity": 10}'),
            ("track", "a", h[1], h[1], '{"id": "a", "popularity": 12}'),
            ("track", "a", h[1], h[1], '{"id": "a", "popularity": 12}'),
            ("track", "a", h[2], h[2], '{"id": "a", "popularity": 10}'),
            ("track", "b", h[0], h[0], '{"id": "b"}'),
            ("track", "b", T0, h[3], '{"id": "b", "popularity": 5}')]
    got = sorted(tuple(r) for r in
                 landing.track_popularity_history(_resp(spark, rows), td).collect())
    assert got == [("a", T0, 10, h[1], False), ("a", h[1], 12, h[2], False),
                   ("a", h[2], 10, None, True),
                   ("b", T0, 5, h[0], False), ("b", h[0], None, None, True)]


def test_run_outcomes_ties_and_running(spark):
    logs = spark.createDataFrame(
        [("p", 1, "2024-01-01 00:00:00", "start"), ("p", 1, "2024-01-01 00:01:00.5", "fail"),
         ("p", 1, "2024-01-01 00:01:00.5", "success"), ("p", 2, "2024-01-02 00:00:00", "start"),
         ("p", 3, "yesterday", "start"), ("p", 3, "2024-01-03 00:00:00", "fail")],
        "pipeline_name string, run_id bigint, timestamp string, status string")
    got = {r.run_id: (r.status, r.duration_s) for r in landing.run_outcomes(logs).collect()}
    assert got == {1: ("success", 60.5), 2: ("running", None), 3: ("fail", None)}


def test_cursor_without_mark_returns_all(spark):
    td = spark.createDataFrame([("a", None)], "id string, extracted_at timestamp_ntz")
    rows = [("track", "k", T0, T0, None), ("track", "k", T0, T0, None)]
    assert landing.extract_incremental_cursor(_resp(spark, rows), td).count() == 2


def test_popularity_moves_no_bodies(spark):
    rows = [("track", "a", T0, T0, '{"id": "a", "popularity": 3}'), ("track", "a", T0, T0, '{"id": "a", "popularity": 5, "x": 1}'),
            ("track", "a", T0 + dt.timedelta(days=1), T0, '{"id": "a", "popularity": 9}')]
    got = landing.popularity_changes(_resp(spark, rows[1:]))
    assert "body" not in got._jdf.queryExecution().executedPlan().toString()
    # Of two responses that tie on both times, the greater body counts.
    assert [(r.first_popularity, r.change) for r in landing.popularity_changes(_resp(spark, rows)).collect()] == [(5, 4)]
