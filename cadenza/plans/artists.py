"""The artists that landed responses and stored albums mention."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.operators.ranking import top_k_per_group
from cadenza.session import shared_root
from cadenza.sinks.store import TableStore
from cadenza.sources import responses as R


def listed_objects(values: DataFrame, name: str) -> DataFrame:
    """The objects in every list called ``name``, however deep it lies.

    ``values`` has a VARIANT column ``value``; its other columns are carried
    along. All values are taken apart one level at a time: the members of an
    object with their names, those of a list without. Only objects and lists
    go on to the next level, so the walk ends at the deepest one. Returns the
    objects as ``item``."""
    shared_root(values.sparkSession)
    others = [c for c in values.columns if c != "value"]
    level = values.select(*others, F.lit(None).cast("string").alias("name"), "value")
    found = []
    while True:
        kind = F.schema_of_variant("value")
        nested = level.where(kind.startswith("OBJECT") | kind.startswith("ARRAY")).checkpoint()
        if nested.isEmpty():
            break
        members = F.try_variant_get("value", "$", "array<variant>")
        found.append(nested.where(F.col("name") == name).select(*others, F.explode(members).alias("item")))
        by_name = F.map_entries(F.try_variant_get("value", "$", "map<string,variant>"))
        # One step for objects and lists keeps the number of partitions.
        parts = F.coalesce(F.transform(by_name, lambda m: F.struct(m.key.alias("name"), m.value.alias("value"))),
                           F.transform(members, lambda m: F.struct(F.lit(None).cast("string").alias("name"), m.alias("value"))))
        level = nested.select(*others, F.explode(parts).alias("part")).select(*others, "part.name", "part.value")
    if not found:
        return values.limit(0).withColumnRenamed("value", "item")
    return reduce(DataFrame.unionByName, found).where(F.schema_of_variant("item").startswith("OBJECT"))


def artist_directory(responses: DataFrame, new_releases: DataFrame) -> DataFrame:
    """One row per artist id seen in any ``artists`` list of a usable response,
    in a search result or on a stored album.

    The name is the latest one given, ties to the smallest. Popularity,
    followers and genres come from the latest search result that holds the
    artist; ``albums`` counts stored albums."""
    valid = R.valid_responses(responses)
    bodies = valid.select(F.col("fetched_at").alias("seen_at"), R.parsed_body().alias("value"))
    search = valid.where("endpoint = 'artist_search'")
    hits = (search.select("fetched_at", "landed_at", "body",
                          F.posexplode(F.try_variant_get(R.parsed_body(), "$.artists.items", "array<variant>")).alias("place", "item"))
            .select("fetched_at", "landed_at", "body", "place", F.try_variant_get("item", "$", schemas.SEARCH_ARTIST).alias("artist"))
            .where("artist.id is not null"))
    credited = listed_objects(bodies, "artists").select(
        F.try_variant_get("item", "$.id", "string").alias("artist_id"), F.try_variant_get("item", "$.name", "string").alias("name"), "seen_at")
    stored = new_releases.select("artist_id", F.col("artist_name").alias("name"), F.col("extracted_at").alias("seen_at"))
    sightings = (credited.unionByName(hits.select(F.col("artist.id").alias("artist_id"), F.col("artist.name").alias("name"),
                                                  F.col("fetched_at").alias("seen_at")))
                 .unionByName(stored).where("artist_id is not null"))
    # Few rows are left once each artist's sightings under one name are one.
    names = sightings.groupBy("artist_id", "name").agg(F.min("seen_at").alias("first"), F.max("seen_at").alias("last"))
    latest = Window.partitionBy("artist_id").orderBy(F.col("name").isNull(), F.col("last").desc_nulls_last(), "name")
    artists = names.withColumn("artist_name", F.first("name").over(latest)).groupBy("artist_id").agg(
        F.min("artist_name").alias("artist_name"), F.min("first").alias("first_seen_at"), F.max("last").alias("last_seen_at"))
    profile = top_k_per_group(hits.withColumn("artist_id", F.col("artist.id")), ["artist_id"],
                              [F.desc("fetched_at"), F.desc("landed_at"), F.desc("body"), F.asc("place")], 1)
    albums = new_releases.where("artist_id is not null").groupBy("artist_id").agg(F.count(F.lit(1)).alias("albums"))
    return (artists.join(profile.select("artist_id", "artist"), "artist_id", "left").join(albums, "artist_id", "left")
            .select("artist_id", "artist_name", "first_seen_at", "last_seen_at", "artist.popularity",
                    F.col("artist.followers.total").alias("followers"), "artist.genres", F.coalesce("albums", F.lit(0)).alias("albums")))


def refresh_artist_directory(store: TableStore, responses: DataFrame, new_releases: DataFrame) -> DataFrame:
    """Write the directory as the store's table ``artist_directory``."""
    store.replace("artist_directory", artist_directory(responses, new_releases))
    return store.read("artist_directory")
