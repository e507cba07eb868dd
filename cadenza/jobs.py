"""Batch jobs over a folder of catalogue tables.

Each job takes a session and the folder holding one Parquet file per table
(``responses``, ``new_releases``, ``audio_features``, ``track_details``,
``track_facts``, ``pipeline_logs``, ``processed_ids``) and returns a
DataFrame. Most are lazy plans over the folder. The report refresh, CSV
export, popularity history and the two stream jobs here write into a fresh
store under the shared checkpoint folder and return what they wrote; loads
into existing stored tables are in ``cadenza.pipelines`` and
``cadenza.streaming``. Beyond single values, only the few side rows the
cleanup and integrity jobs report to the log reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.profile import first_last_rows, profile
from cadenza.pipelines import releases
from cadenza.pipelines.history import extend_popularity_history
from cadenza.pipelines.export import export_track_facts_csv
from cadenza.pipelines.shapes import track_fact_rows
from cadenza.session import fresh_folder
from cadenza.sinks.store import fresh_store
from cadenza.plans import artists, catalog, landing, models, reports
from cadenza.sources import responses as landed
from cadenza.sources.tables import TableFolder
from cadenza.streaming import jobs as stream_jobs
from cadenza.streaming.landing import landing_stream

log = logging.getLogger(__name__)


def _baseline(t: TableFolder) -> DataFrame:
    return reports.baseline_rows(t.audio_features, t.track_details)


def track_baseline(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return reports.track_baseline(t.audio_features, t.track_details)


def ten_most_popular(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ten_most_popular(_baseline(TableFolder(spark, folder)))


def ranked_songs_by_album(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ranked_songs_by_album(_baseline(TableFolder(spark, folder)))


def top_three_per_album(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_three_per_album(_baseline(TableFolder(spark, folder)))


def head_tail_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.head_tail_tracks(_baseline(TableFolder(spark, folder)))


def track_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """The tidied baseline; the least popular row is reported to the log."""
    baseline = _baseline(TableFolder(spark, folder))
    for row in reports.least_popular_track(baseline).collect():
        log.info("least popular track: %s", row.asDict())
    return reports.track_cleanup(baseline)


def sort_by_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sort_by_popularity(TableFolder(spark, folder).track_facts)


def distinct_albums(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_albums(TableFolder(spark, folder).track_facts)


def count_by_album(spark: SparkSession, folder: str) -> DataFrame:
    return reports.count_by_album(TableFolder(spark, folder).track_facts)


# Analyses of the stored catalogue.

def weekly_top_releases(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.weekly_top_releases(TableFolder(spark, folder).track_details)


def releases_per_week(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.releases_per_week(TableFolder(spark, folder).track_details)


def feature_popularity_corr(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.feature_popularity_corr(_baseline(TableFolder(spark, folder)))


def artist_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.artist_feature_profile(_baseline(TableFolder(spark, folder)))


def album_feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return catalog.album_feature_summary(t.audio_features, t.track_details)


def feature_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.feature_histograms(TableFolder(spark, folder).audio_features)


def market_availability(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.market_availability(TableFolder(spark, folder).track_details)


def market_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.market_gaps(TableFolder(spark, folder).track_details)


def incomplete_albums(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return catalog.incomplete_albums(t.new_releases, t.audio_features, t.track_details)


def orphan_tracks(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return catalog.orphan_tracks(t.new_releases, t.audio_features, t.track_details)


def duplicate_recordings(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.duplicate_recordings(TableFolder(spark, folder).track_details)


def track_artist_credits(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.track_artist_credits(TableFolder(spark, folder).track_details)


def collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.collaboration_components(TableFolder(spark, folder).track_details)


def artist_release_cadence(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.artist_release_cadence(TableFolder(spark, folder).new_releases)


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.approx_distinct_counts(TableFolder(spark, folder).track_details)


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.approx_feature_quantiles(TableFolder(spark, folder).audio_features)


def approx_top_artists(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.top_artists(TableFolder(spark, folder).track_details)


# Queries over the landed responses.

def response_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return landed.response_rejects(TableFolder(spark, folder).responses)


def latest_valid_responses(spark: SparkSession, folder: str) -> DataFrame:
    return landed.latest_valid_responses(TableFolder(spark, folder).responses)


def src_categories(spark: SparkSession, folder: str) -> DataFrame:
    return landing.src_categories(TableFolder(spark, folder).responses)


def src_artist_search(spark: SparkSession, folder: str) -> DataFrame:
    return landing.src_artist_search(TableFolder(spark, folder).responses)


def src_artist_top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return landing.src_artist_top_tracks(TableFolder(spark, folder).responses)


def extract_incremental_cursor(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return landing.extract_incremental_cursor(t.responses, t.track_details)


def feed_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return landing.feed_key_violations(TableFolder(spark, folder).responses)


def album_track_wide(spark: SparkSession, folder: str) -> DataFrame:
    return landing.album_track_wide(TableFolder(spark, folder).responses)


def popularity_changes(spark: SparkSession, folder: str) -> DataFrame:
    return landing.popularity_changes(TableFolder(spark, folder).responses)


def track_popularity_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history is kept as a table in a store that later runs extend;
    this run starts a fresh store from the folder's observations."""
    t = TableFolder(spark, folder)
    return extend_popularity_history(fresh_store(spark, "history"), t.responses,
                                     t.track_details)


def album_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return landing.album_attribute_drift(t.responses, t.new_releases)


def refresh_candidates(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return landing.refresh_candidates(t.responses, t.track_details)


def artist_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return landing.artist_name_variants(t.responses, t.new_releases)


def feed_presence(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return landing.feed_presence(t.responses, t.new_releases)


def response_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    return landing.response_error_rates(TableFolder(spark, folder).responses)


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return landing.run_outcomes(TableFolder(spark, folder).pipeline_logs)


# Profiling.

def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The profile; the first and last five rows by track id go to the log."""
    track_facts = TableFolder(spark, folder).track_facts
    for row in first_last_rows(track_facts, "track_id").collect():
        log.info("%s %s: %s", row.part, row.position, row.asDict())
    return profile(track_facts)


# Jobs that write new tables into a fresh store under the shared folder and
# return what they wrote, read back.

def refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    store = fresh_store(spark, "reports")
    return releases.refresh_reports(store, t.audio_features, t.track_details)


def track_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Joined track facts of the landed responses as CSV, read back."""
    responses = TableFolder(spark, folder).responses
    tracks = landing.latest_tracks(responses)
    features = landing.latest_features(responses)
    rows = track_fact_rows(tracks, features, run_time(responses))
    return export_track_facts_csv(rows, fresh_folder(spark, "track-csv"))


def run_time(responses: DataFrame):
    """A deterministic run time for jobs given only landed data: the last
    landing time."""
    return responses.agg(F.max("landed_at")).collect()[0][0]


# Stream jobs over the given folder's responses table, run until everything
# landed so far is processed. The pattern names the table itself, so it may be
# one file or a folder of part files.

def stream_response_health(spark: SparkSession, folder: str) -> DataFrame:
    store = fresh_store(spark, "health")
    stream = landing_stream(spark, f"{folder}/responses.parque[t]")
    return stream_jobs.stream_response_health(stream, store)


def stream_album_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    store = fresh_store(spark, "first-seen")
    stream = landing_stream(spark, f"{folder}/responses.parque[t]")
    return stream_jobs.stream_album_first_seen(stream, store)


# Learning from audio features.

def popularity_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.popularity_model(_baseline(TableFolder(spark, folder)))


def hit_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return models.hit_classifier(_baseline(TableFolder(spark, folder)))


def similar_artists(spark: SparkSession, folder: str) -> DataFrame:
    return models.similar_artists(_baseline(TableFolder(spark, folder)))


# Side outputs and increments.

def least_popular_track(spark: SparkSession, folder: str) -> DataFrame:
    return reports.least_popular_track(_baseline(TableFolder(spark, folder)))


def integrity_head_tail(spark: SparkSession, folder: str) -> DataFrame:
    return first_last_rows(TableFolder(spark, folder).track_facts, "track_id")


def extract_incremental_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return landing.extract_incremental_keys(t.audio_features, t.processed_ids)


def src_new_releases(spark: SparkSession, folder: str) -> DataFrame:
    return landing.src_new_releases(TableFolder(spark, folder).responses)


def weekly_feature_trends(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.weekly_feature_trends(_baseline(TableFolder(spark, folder)))


def artist_top_track_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return landing.artist_top_track_coverage(t.responses, t.track_details)


def album_popularity_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return landing.album_popularity_trend(t.responses, t.new_releases)


def feed_poll_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return landing.feed_poll_coverage(TableFolder(spark, folder).responses)


def feed_position_popularity(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return landing.feed_position_popularity(t.responses, t.new_releases, t.track_details)


def pending_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return landing.pending_requests(t.responses, t.new_releases, t.audio_features, t.track_details)


def explicit_share_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.explicit_share_by_week(TableFolder(spark, folder).track_details)


def artist_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Written as a table of a fresh store and read back."""
    t = TableFolder(spark, folder)
    return artists.refresh_artist_directory(fresh_store(spark, "artists"), t.responses, t.new_releases)


def sound_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.sound_clusters(_baseline(TableFolder(spark, folder)))
