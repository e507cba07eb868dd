"""Popularity history kept as a table that later runs extend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.plans.landing import popularity_observations, popularity_versions
from cadenza.schemas import TableSpec
from cadenza.sinks.store import TableStore

OBSERVATIONS = TableSpec(
    "popularity_observations",
    "id string, at timestamp_ntz, popularity int, source int, landed_at timestamp_ntz",
    ("id", "at"), stamp=None, group=("id",))

HISTORY = TableSpec(
    "track_popularity_history",
    "track_id string, valid_from timestamp_ntz, popularity int, valid_to timestamp_ntz, "
    "is_current boolean", ("track_id", "valid_from"), stamp=None, group=("track_id",))


def extend_popularity_history(store: TableStore, responses: DataFrame,
                              track_details: DataFrame) -> DataFrame:
    """Splice news into the stored history.

    Observations (stored detail rows and usable track responses) are kept one
    per track and instant: a response beats a stored row, then the later
    landing, then the greater popularity. Those already kept are no news.
    Only tracks with news get their versions rebuilt, from all their kept
    observations, so a late one splits the version it falls into. In a
    bucketed store a run rewrites just the buckets of these tracks; without
    buckets both tables are rewritten. A run without news writes nothing."""
    store.create(OBSERVATIONS)
    store.create(HISTORY)
    found = popularity_observations(responses, track_details, keep_order_columns=True)
    rows = found.select("id", "at", "popularity", F.col("_src").alias("source"), "landed_at")
    news = rows.subtract(store.read(OBSERVATIONS.name).select(*rows.columns)).checkpoint()
    if news.isEmpty():
        return store.read(HISTORY.name)
    store.upsert_latest(news, OBSERVATIONS, ["source", "landed_at", "popularity"])
    tracks = news.select("id").distinct()
    versions = popularity_versions(store.lookup(OBSERVATIONS, tracks, whole_groups=True).select("id", "at", "popularity"))
    store.replace_groups(versions, HISTORY, tracks.withColumnRenamed("id", "track_id"))
    return store.read(HISTORY.name)
