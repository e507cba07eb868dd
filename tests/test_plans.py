"""Plan shape of the read-only queries: nothing evaluates Python row by row,
the Arrow-batched helper appears only where Unicode normalisation needs it,
and filters and column pruning reach the Parquet scans."""

import pytest

from cadenza import jobs

READ_ONLY = [
    "track_baseline", "ten_most_popular", "ranked_songs_by_album", "top_three_per_album",
    "head_tail_tracks", "sort_by_popularity", "distinct_albums", "count_by_album",
    "weekly_top_releases", "releases_per_week", "feature_popularity_corr",
    "artist_feature_profile", "album_feature_summary", "feature_histograms",
    "market_availability", "market_gaps", "incomplete_albums", "orphan_tracks",
    "duplicate_recordings", "track_artist_credits", "artist_release_cadence",
    "approx_distinct_counts", "approx_feature_quantiles", "approx_top_artists",
    "response_rejects", "latest_valid_responses", "src_categories", "src_artist_search",
    "src_artist_top_tracks", "extract_incremental_cursor", "feed_key_violations",
    "album_track_wide", "popularity_changes", "album_attribute_drift", "refresh_candidates",
    "artist_name_variants", "feed_presence", "response_error_rates", "run_outcomes",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_row_at_a_time_python(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan
    assert ("ArrowEvalPython" in plan) == (name == "artist_name_variants")


def test_scans_are_pruned_and_filtered(spark, sf0001):
    plan = _plan(jobs.src_categories(spark, sf0001))
    assert "PushedFilters: [IsNotNull(endpoint), EqualTo(endpoint,categories)]" in plan
    base = _plan(jobs.ten_most_popular(spark, sf0001))
    assert "ReadSchema: struct<id:string,name:string,popularity:int,album_artists:string," in base
    assert "available_markets" not in base
    assert "TakeOrderedAndProject" in base
