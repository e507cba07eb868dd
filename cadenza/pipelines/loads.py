"""Keyed loads of the stored tables from landed responses or other stores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.operators.ranking import top_k
from cadenza.pipelines.shapes import album_rows, feature_rows, stamp, track_detail_rows
from cadenza.plans import reports
from cadenza.sinks.store import KeyViolation, TableStore
from cadenza.sources import responses as R


def raw_tables_upsert(store: TableStore, responses: DataFrame, run_ts: dt.datetime
                      ) -> DataFrame:
    """Upsert every album, feature row and track detail of the latest usable
    responses into the three stored tables, stamped ``run_ts``. A batch with
    a NULL or repeated key writes nothing. Returns per table the keys
    inserted and updated and the rows after the load."""
    latest = R.latest_valid_responses(responses, with_rows_seen=False).checkpoint()
    valid_feed = R.valid_responses(responses, "new_releases")
    batches = [
        (schemas.NEW_RELEASES,
         album_rows(R.latest_feed_albums(valid_feed, keep_null_ids=True), run_ts)),
        (schemas.AUDIO_FEATURES_TABLE,
         feature_rows(R.audio_feature_bodies(latest.where(F.col("endpoint") == "audio_features")),
                      run_ts)),
        (schemas.TRACK_DETAILS,
         track_detail_rows(R.track_bodies(latest.where(F.col("endpoint") == "track")), run_ts)),
    ]
    out = []
    for spec, batch in batches:
        try:
            result = store.upsert(batch, spec)
            inserted, updated = result.inserted, result.updated
        except KeyViolation:
            inserted, updated = 0, 0
        out.append((spec.name, inserted, updated, store.read(spec.name).count()))
    return store.spark.createDataFrame(
        out, "table_name string, inserted bigint, updated bigint, total_rows bigint")


def latest_feed_page(responses: DataFrame) -> DataFrame:
    """The single latest usable new-releases response."""
    valid = R.valid_responses(responses, "new_releases")
    return top_k(valid, [F.col("fetched_at").desc(), F.col("landed_at").desc(),
                         F.col("body").desc()], 1)


def insert_albums_strict(store: TableStore, responses: DataFrame, run_ts: dt.datetime
                         ) -> DataFrame:
    """Append the albums of the latest feed page to the stored albums. Any
    NULL, repeated or already stored album id refuses the whole page
    (``KeyViolation``) and nothing is written."""
    batch = album_rows(R.feed_entries(latest_feed_page(responses)), run_ts)
    store.insert(batch, schemas.NEW_RELEASES)
    return store.read("new_releases")


def processed_ids_refresh(store: TableStore, track_details: DataFrame, run_ts: dt.datetime
                          ) -> DataFrame:
    """Record every stored track id the processed-id ledger lacks, with
    ``run_ts``; ids already present keep their time."""
    store.create(schemas.PROCESSED_IDS)
    ids = track_details.where(F.col("id").isNotNull()).select("id").distinct()
    new = (ids.join(store.read("processed_ids").select("id"), "id", "left_anti")
           .select("id", stamp(run_ts).alias("last_processed_at")))
    store.upsert(new, schemas.PROCESSED_IDS)
    return store.read("processed_ids")


def replicate_new_tracks(target: TableStore, audio_features: DataFrame,
                         track_details: DataFrame, run_ts: dt.datetime,
                         joined_table: str = "track_features_details") -> DataFrame:
    """Copy source tracks not yet replicated into the target store, keeping
    the source's stamps: feature rows whose id is absent from the target's
    processed ids, and the detail rows of those ids. Then record the copied
    ids and replace the target's joined table. Returns the copied tracks in
    the baseline shape."""
    target.create(schemas.PROCESSED_IDS)
    done = target.read("processed_ids").select("id")
    features = (audio_features.where(F.col("id").isNotNull()).dropDuplicates()
                .join(done, "id", "left_anti").checkpoint())
    details = (track_details.dropDuplicates()
               .join(features.select("id"), "id", "left_semi").checkpoint())
    target.clone_schema(audio_features, "audio_features")
    target.clone_schema(track_details, "track_details")
    target.upsert(features, schemas.AUDIO_FEATURES_TABLE)
    target.upsert(details, schemas.TRACK_DETAILS)
    target.upsert(features.select("id", stamp(run_ts).alias("last_processed_at")),
                  schemas.PROCESSED_IDS)
    target.replace(joined_table, reports.track_baseline(
        target.read("audio_features"), target.read("track_details")))
    return reports.baseline_rows(features, details)
