"""Queries over the landing zone: the raw API responses.

Every query validates bodies with the same rules (``sources.responses``),
parses each body once, and reduces many responses per key with aggregates
that combine per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.functions import earlier_first, normalised_name, release_date_from_text, wall_clock, week_start
from cadenza.operators.ranking import number_within_spread
from cadenza.sources import responses as R


LATEST = ("fetched_at", "landed_at")


def src_categories(responses: DataFrame) -> DataFrame:
    """Distinct (id, name) pairs of the landed category listings."""
    valid = R.valid_responses(responses, "categories")
    items = F.try_variant_get(R.parsed_body(), "$.categories.items",
                              "array<" + schemas.CATEGORY + ">")
    return (valid.select(F.explode(items).alias("c"))
            .select(F.col("c.id").alias("id"), F.col("c.name").alias("name"))
            .where(F.col("id").isNotNull()).distinct())


def src_artist_search(responses: DataFrame) -> DataFrame:
    """Each searched artist name resolved to the first hit of its latest
    usable search response; all NULL when nothing matched."""
    latest = R.latest_valid_responses(responses, "artist_search", with_rows_seen=False)
    first = F.try_variant_get(R.parsed_body(), "$.artists.items[0]", schemas.SEARCH_ARTIST)
    return latest.select(F.col("request_key").alias("search_text"), first.alias("a")).select(
        "search_text",
        F.col("a.id").alias("artist_id"),
        F.col("a.name").alias("artist_name"),
        F.col("a.popularity").alias("popularity"),
        F.col("a.followers.total").alias("followers"),
        F.col("a.genres").alias("genres"))


def src_artist_top_tracks(responses: DataFrame) -> DataFrame:
    """Each artist's top tracks from its latest usable response, numbered
    1, 2, 3 ... in server order."""
    latest = R.latest_valid_responses(responses, "artist_top_tracks", with_rows_seen=False)
    tracks = F.try_variant_get(
        R.parsed_body(), "$.tracks",
        "array<struct<id:string,name:string,popularity:int,album:struct<id:string>>>")
    return (latest.select(F.col("request_key").alias("artist_id"),
                          F.posexplode(tracks).alias("pos", "t"))
            .select("artist_id", (F.col("pos") + 1).alias("position"),
                    F.col("t.id").alias("track_id"), F.col("t.name").alias("track_name"),
                    F.col("t.popularity").alias("popularity"),
                    F.col("t.album.id").alias("album_id")))


def extract_incremental_cursor(responses: DataFrame, track_details: DataFrame,
                               cursor: str = "landed_at", mark: str = "extracted_at"
                               ) -> DataFrame:
    """Responses newer than the stored details' high-water mark (all of them
    when there is no mark). The mark is a scalar subquery, evaluated once."""
    high_water = track_details.agg(F.max(mark)).scalar()
    return responses.where(high_water.isNull() | (F.col(cursor) > high_water))


def extract_full(source: DataFrame, columns: list[str]) -> DataFrame:
    """The listed columns of every source row."""
    return source.select(*columns)


def extract_incremental_keys(source: DataFrame, target: DataFrame, key: str = "id"
                             ) -> DataFrame:
    """Source rows whose non-NULL key is absent from the target."""
    return (source.where(F.col(key).isNotNull())
            .join(target.select(key).where(F.col(key).isNotNull()), key, "left_anti")
            .select(*source.columns))


def feed_key_violations(responses: DataFrame) -> DataFrame:
    """Album keys of the feed that would break a keyed load: NULL ids and
    ids listed by more than one entry, with how many distinct versions."""
    entries = R.feed_entries(R.distinct_valid(responses, "new_releases"))
    grouped = entries.groupBy(F.col("album.id").alias("album_id")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct(F.to_json("entry")).alias("versions"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))
    return grouped.where(F.col("album_id").isNull() | (F.col("entries") > 1))


def _latest_bodies(responses: DataFrame, endpoint: str) -> DataFrame:
    return R.latest_valid_responses(responses, endpoint, with_rows_seen=False)


def feed_albums(responses: DataFrame) -> DataFrame:
    """Album ids of every usable feed response, each with the ALBUM entry of
    the latest poll listing it."""
    return R.latest_feed_albums(R.valid_responses(responses, "new_releases"))


def latest_features(responses: DataFrame) -> DataFrame:
    """The latest usable audio-feature body per track id."""
    return R.audio_feature_bodies(_latest_bodies(responses, "audio_features"))


def latest_tracks(responses: DataFrame) -> DataFrame:
    """The latest usable track body per track id."""
    return R.track_bodies(_latest_bodies(responses, "track"))


def latest_listings(responses: DataFrame) -> DataFrame:
    """Track listings from the latest usable listing per album id."""
    return R.album_track_listing(_latest_bodies(responses, "album_tracks"))


def album_track_wide(responses: DataFrame) -> DataFrame:
    """One row per (feed album, listed track) with usable features and
    track responses: album fields, track name and id, nine features and
    popularity."""
    albums = feed_albums(responses).select(
        F.col("album.name").alias("album_name"), "album_id",
        F.col("album.release_date").alias("release_date"),
        F.col("album.total_tracks").alias("total_tracks"),
        F.get(F.col("album.artists"), 0)["name"].alias("artist_name"),
        F.get(F.col("album.artists"), 0)["id"].alias("artist_id"))
    # An album may list a track twice; the wide row is kept once.
    listing = latest_listings(responses).groupBy("album_id", "track_id").agg(F.min("track_name").alias("track_name"))
    feats = latest_features(responses).select(
        F.col("id").alias("track_id"), *schemas.FEATURES)
    pops = latest_tracks(responses).select(
        F.col("request_key").alias("track_id"), F.col("t.popularity").alias("popularity"))
    return (albums.join(listing, "album_id")
            .join(feats, "track_id").join(pops, "track_id")
            .select("album_name", "album_id", "release_date", "total_tracks", "artist_name",
                    "artist_id", "track_name", "track_id", *schemas.FEATURES, "popularity"))


def _track_observations(responses: DataFrame) -> DataFrame:
    """The popularity that usable track responses report: one row per id,
    fetched_at and landed_at."""
    valid = R.valid_responses(responses, "track")
    pop = F.try_variant_get(R.parsed_body(), "$.popularity", "int")
    rows = valid.select(F.col("request_key").alias("id"), pop.alias("popularity"), *LATEST, "body")
    return R.without_ties(rows, ["id", *LATEST], ["popularity"])


def popularity_changes(responses: DataFrame) -> DataFrame:
    """How each track's popularity moved between its first and latest fetch
    (tracks fetched at two or more distinct times)."""
    obs = _track_observations(responses)
    earliest_first = F.struct(
        earlier_first(F.col("fetched_at")).alias("f"), F.col("landed_at"))
    out = obs.groupBy(F.col("id").alias("track_id")).agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("popularity", earliest_first).alias("first_popularity"),
        F.max_by("popularity", F.struct(*LATEST)).alias("last_popularity"),
        F.count_distinct("fetched_at").alias("fetches"))
    return (out.where(F.col("fetches") >= 2)
            .select("track_id", "first_fetched_at", "last_fetched_at", "first_popularity",
                    "last_popularity",
                    (F.col("last_popularity") - F.col("first_popularity")).alias("change"),
                    "fetches"))


def popularity_observations(responses: DataFrame, track_details: DataFrame,
                            keep_order_columns: bool = False) -> DataFrame:
    """Popularity observations per track: stored detail rows at their load
    stamp and usable track responses at their fetch time, one per instant
    (a response beats a stored row, then the later landing wins). With
    ``keep_order_columns`` the winner's source (1 response, 0 stored) and
    landing time are kept for later merging."""
    stored = (track_details.where(F.col("id").isNotNull() & F.col("extracted_at").isNotNull())
              .select("id", F.col("extracted_at").alias("at"), "popularity",
                      F.lit(0).alias("_src"), F.lit(None).cast("timestamp_ntz").alias("landed_at")))
    fetched = _track_observations(responses).select(
        "id", F.col("fetched_at").alias("at"), "popularity", F.lit(1).alias("_src"),
        "landed_at")
    both = stored.unionByName(fetched)
    order = F.struct("_src", "landed_at")
    if keep_order_columns:
        return (both.groupBy("id", "at")
                .agg(F.max_by(F.struct("popularity", "_src", "landed_at"), order)
                     .alias("w"))
                .select("id", "at", "w.*"))
    return both.groupBy("id", "at").agg(F.max_by("popularity", order).alias("popularity"))


def popularity_versions(observations: DataFrame) -> DataFrame:
    """Validity intervals from time-stamped observations (id, at,
    popularity): consecutive equal values (NULL equal to NULL) merge into one
    version, which lasts until the next version starts.

    Observations are numbered per track across tasks
    (``number_within_spread``); each one meets its predecessor, and each
    version its successor, through an equi-join on (id, number), whose keys
    are unique. So a track with a very long history is never sorted or
    scanned in one task."""
    numbered = number_within_spread(observations.select("id", "at", "popularity"), ["id"],
                                    [F.col("at").asc()], rank_col="_n")
    previous = numbered.select("id", (F.col("_n") + 1).alias("_n"),
                               F.col("popularity").alias("_prev"))
    starts = (numbered.join(previous, ["id", "_n"], "left")
              .where((F.col("_n") == 1) | ~F.col("popularity").eqNullSafe(F.col("_prev")))
              .select("id", "at", "popularity"))
    versions = number_within_spread(starts, ["id"], [F.col("at").asc()], rank_col="_v")
    following = versions.select("id", (F.col("_v") - 1).alias("_v"),
                                F.col("at").alias("valid_to"))
    return (versions.join(following, ["id", "_v"], "left")
            .select(F.col("id").alias("track_id"), F.col("at").alias("valid_from"),
                    "popularity", "valid_to", F.col("valid_to").isNull().alias("is_current")))


def track_popularity_history(responses: DataFrame, track_details: DataFrame) -> DataFrame:
    """Each track's popularity history as validity intervals."""
    return popularity_versions(popularity_observations(responses, track_details))


def album_attribute_drift(responses: DataFrame, new_releases: DataFrame) -> DataFrame:
    """Stored albums whose attributes in their latest feed entry differ from
    what was stored, one row per differing attribute, values as text."""
    feed = feed_albums(responses).select(
        "album_id",
        F.col("album.name").alias("f_name"),
        F.date_format(release_date_from_text(F.col("album.release_date")), "yyyy-MM-dd")
        .alias("f_date"),
        F.col("album.total_tracks").cast("string").alias("f_tracks"),
        F.get(F.col("album.artists"), 0)["id"].alias("f_artist"))
    stored = new_releases.select(
        "album_id",
        F.col("album_name").alias("s_name"),
        F.date_format("release_date", "yyyy-MM-dd").alias("s_date"),
        F.col("total_tracks").cast("bigint").cast("string").alias("s_tracks"),
        F.col("artist_id").alias("s_artist"))
    joined = stored.join(feed, "album_id")
    pairs = F.array(*[
        F.struct(F.lit(name).alias("attribute"), F.col("s_" + short).alias("stored_value"),
                 F.col("f_" + short).alias("feed_value"))
        for name, short in (("album_name", "name"), ("release_date", "date"),
                            ("total_tracks", "tracks"), ("artist_id", "artist"))])
    return (joined.select("album_id", F.inline(pairs))
            .where(~F.col("stored_value").eqNullSafe(F.col("feed_value"))))


def refresh_candidates(responses: DataFrame, track_details: DataFrame,
                       as_of: dt.datetime | Column | None = None, days: int = 30) -> DataFrame:
    """Stored tracks whose popularity was last observed more than ``days``
    before ``as_of`` (or never). Observations after ``as_of`` are ignored.
    Without ``as_of`` the latest fetch time in the landing zone is used."""
    if as_of is None:
        as_of_col = responses.agg(F.max("fetched_at")).scalar()
    elif isinstance(as_of, Column):
        as_of_col = as_of
    else:
        as_of_col = wall_clock(as_of)
    fetched = (R.valid_responses(responses, "track").where(F.col("fetched_at") <= as_of_col)
               .groupBy(F.col("request_key").alias("id")).agg(F.max("fetched_at").alias("_fetched")))
    stored = (track_details.where(F.col("id").isNotNull())
              .select("id", "album_id",
                      F.when(F.col("extracted_at") <= as_of_col, F.col("extracted_at"))
                      .alias("_stored")))
    joined = stored.join(fetched, "id", "left").select(
        "id", "album_id", F.greatest("_stored", "_fetched").alias("last_observed_at"))
    cutoff = as_of_col - F.make_interval(days=F.lit(days))
    return joined.where(F.col("last_observed_at").isNull()
                        | (F.col("last_observed_at") < cutoff))


def artist_name_variants(responses: DataFrame, new_releases: DataFrame) -> DataFrame:
    """Artist ids spelled in more than one way across stored albums and the
    credits of usable track responses."""
    stored = new_releases.select(F.col("artist_id"), F.col("artist_name").alias("name"))
    valid = R.valid_responses(responses, "track")
    lists = F.try_variant_get(
        R.parsed_body(), "$", "struct<artists:array<struct<id:string,name:string>>,"
        "album:struct<artists:array<struct<id:string,name:string>>>>")
    credited = (valid.select(lists.alias("b"))
                .select(F.explode(F.concat(F.coalesce("b.artists", F.array()),
                                           F.coalesce("b.album.artists", F.array()))).alias("a"))
                .select(F.col("a.id").alias("artist_id"), F.col("a.name").alias("name")))
    pairs = (stored.unionByName(credited)
             .where(F.col("artist_id").isNotNull() & F.col("name").isNotNull())
             .distinct())
    grouped = (pairs.withColumn("norm", normalised_name(F.col("name")))
               .groupBy("artist_id")
               .agg(F.array_sort(F.collect_list("name")).alias("names"),
                    F.count(F.lit(1)).cast("int").alias("variants"),
                    (F.count_distinct("norm") == 1).alias("same_when_normalised")))
    return grouped.where(F.col("variants") >= 2)


def feed_presence(responses: DataFrame, new_releases: DataFrame) -> DataFrame:
    """When each album entered and left the feed, how many polls listed it,
    its best position and whether it is stored."""
    entries = R.feed_entries(R.valid_responses(responses, "new_releases")).where(
        F.col("album.id").isNotNull())
    per_album = entries.groupBy(F.col("album.id").alias("album_id")).agg(
        F.min("fetched_at").alias("first_listed_at"),
        F.max("fetched_at").alias("last_listed_at"),
        F.count_distinct("request_key", "fetched_at").alias("polls"),
        F.min("position").cast("int").alias("best_position"))
    stored = (new_releases.where(F.col("album_id").isNotNull()).select("album_id").distinct()
              .withColumn("stored", F.lit(True)))
    return (per_album.join(stored, "album_id", "left")
            .withColumn("stored", F.coalesce("stored", F.lit(False))))


def response_error_rates(responses: DataFrame) -> DataFrame:
    """Daily landing-zone health per endpoint. Bodies are judged where they
    are read; equal rows are then counted by a digest of the body, so no body
    is shuffled."""
    late = F.col("landed_at") > F.col("fetched_at") + F.expr("INTERVAL 24 HOURS")
    flagged = (R.judged(responses)
               .groupBy("endpoint", "request_key", "fetched_at", "landed_at", F.sha2("body", 256).alias("digest"),
                        F.col("reason").isNotNull().alias("rej"),
                        F.coalesce(F.col("error_status") == 429, F.lit(False)).alias("lim"))
               .agg(F.count(F.lit(1)).alias("n"))
               .select("endpoint", F.to_date("fetched_at").alias("day"), "n", "rej", "lim",
                       F.coalesce(late, F.lit(False)).alias("late")))

    def weighted(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), F.col("n")).otherwise(F.lit(0))).cast("bigint")

    return flagged.groupBy("endpoint", "day").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.col("n") - 1).cast("bigint").alias("repeats"),
        weighted("rej").alias("rejected"), weighted("lim").alias("rate_limited"),
        weighted("late").alias("late"))


def album_popularity_trend(responses: DataFrame, new_releases: DataFrame) -> DataFrame:
    """Popularity of each stored album per Monday-to-Sunday week, from the
    fetches of its tracks. A track counts once a week, by its latest fetch
    with a popularity."""
    album_id = F.try_variant_get(R.parsed_body(), "$.album.id", "string")
    popularity = F.try_variant_get(R.parsed_body(), "$.popularity", "int")
    rows = (R.valid_responses(responses, "track")
            .select("request_key", *LATEST, "body", album_id.alias("album_id"), popularity.alias("popularity"))
            .where("album_id is not null and popularity is not null"))
    latest = (R.without_ties(rows, ["album_id", "request_key", *LATEST], ["popularity"])
              .withColumn("week_start", week_start(F.to_date("fetched_at"))).where("week_start is not null")
              .groupBy("album_id", "week_start", "request_key")
              .agg(F.max_by("popularity", F.struct(*LATEST)).alias("popularity")))
    weekly = latest.groupBy("album_id", "week_start").agg(
        F.count(F.lit(1)).alias("tracks"), F.avg("popularity").alias("avg_popularity"))
    stored = new_releases.groupBy("album_id").agg(F.min("album_name").alias("album_name"))
    return weekly.join(stored, "album_id").select("album_id", "week_start", "album_name", "tracks", "avg_popularity")


def feed_poll_coverage(responses: DataFrame) -> DataFrame:
    """Whether the feed was polled often enough: per poll, how many of its
    albums are new and how many the poll before listed too. A poll that shares
    none with the one before may have missed releases."""
    polls = (R.valid_responses(responses, "new_releases").groupBy("request_key", "fetched_at")
             .agg(F.max_by("body", F.struct("landed_at", "body")).alias("body")))
    ids = F.try_variant_get(R.parsed_body(), "$.albums.items", "array<struct<id:string>>")["id"]
    polls = polls.select("request_key", "fetched_at", F.array_compact(F.array_distinct(ids)).alias("ids"))
    polls = number_within_spread(polls, [], [F.col("fetched_at"), F.col("request_key")], rank_col="n")
    listed = polls.select("n", F.explode("ids").alias("album_id"))
    first = listed.groupBy("album_id").agg(F.min("n").alias("n")).groupBy("n").agg(F.count(F.lit(1)).alias("new_albums"))
    before = polls.select((F.col("n") + 1).alias("n"), F.col("ids").alias("_ids"), F.col("fetched_at").alias("_at"))
    shared = F.size(F.array_intersect("ids", "_ids")).cast("long")
    hours = F.expr("timestampdiff(MICROSECOND, _at, fetched_at)") / 3.6e9
    later = F.col("n") > 1
    return (polls.join(first, "n", "left").join(before, "n", "left")
            .select("request_key", "fetched_at", F.size("ids").cast("long").alias("albums"),
                    F.coalesce("new_albums", F.lit(0)).cast("long").alias("new_albums"),
                    F.when(later, shared).alias("shared_albums"), F.when(later, hours).alias("hours_since_previous"),
                    F.when(later, shared == 0).alias("may_have_missed")))


def feed_position_popularity(responses: DataFrame, new_releases: DataFrame, track_details: DataFrame) -> DataFrame:
    """Mean popularity of the feed's albums by the best position they reached,
    and the correlation of both. A track's popularity comes from its latest
    response, or else from its stored row."""
    fetched = latest_tracks(responses).select(
        F.col("request_key").alias("id"), F.col("t.album.id").alias("album_id"), F.col("t.popularity").alias("popularity"))
    stored = (track_details.where("id is not null").select("id", "album_id", "popularity").distinct()
              .join(fetched.select("id"), "id", "left_anti"))
    albums = fetched.unionByName(stored).groupBy("album_id").agg(F.avg("popularity").alias("popularity"))
    placed = (feed_presence(responses, new_releases).select("album_id", "best_position")
              .join(albums.where("popularity is not null"), "album_id"))
    # Sums by position are a few rows; the correlation follows from them.
    x, y = F.col("best_position").cast("double"), F.col("popularity")
    sums = placed.groupBy("best_position").agg(
        F.count(F.lit(1)).alias("albums"), F.avg(y).alias("avg_popularity"), F.sum(y).alias("_y"), F.sum(y * y).alias("_yy"))
    every, n = Window.partitionBy(), F.col("albums")
    total, sx, sy = F.sum(n).over(every), F.sum(n * x).over(every), F.sum("_y").over(every)
    spread_x = total * F.sum(n * x * x).over(every) - sx * sx
    spread_y = total * F.sum("_yy").over(every) - sy * sy
    both = total * F.sum(x * F.col("_y")).over(every) - sx * sy
    return sums.select("best_position", "albums", "avg_popularity",
                       F.when((spread_x > 0) & (spread_y > 1e-9 * sy * sy), both / F.sqrt(spread_x * spread_y)).alias("correlation"))


def pending_requests(responses: DataFrame, new_releases: DataFrame, audio_features: DataFrame,
                     track_details: DataFrame) -> DataFrame:
    """Requests still needed to complete the known albums: track listings,
    audio features and track details that are neither stored nor landed.
    Requests once answered by "not found" are left out."""
    judged = R.judged(responses)
    answered = judged.where("reason is null").select("endpoint", "request_key").distinct()
    feed = R.feed_entries(R.valid_responses(responses, "new_releases")).select(F.col("album.id").alias("album_id"))
    albums = new_releases.select("album_id").unionByName(feed).where("album_id is not null").distinct()
    listed = latest_listings(responses).join(albums, "album_id", "left_semi").select(F.col("track_id").alias("id"))
    tracks = (audio_features.select("id").unionByName(track_details.select("id")).unionByName(listed)
              .where("id is not null").distinct())

    def without(known: DataFrame, endpoint: str, stored: DataFrame) -> DataFrame:
        keys = known.toDF("request_key")
        return (keys.join(stored.toDF("request_key"), "request_key", "left_anti")
                .select(F.lit(endpoint).alias("endpoint"), "request_key"))

    needed = (without(albums, "album_tracks", track_details.select("album_id"))
              .unionByName(without(tracks, "audio_features", audio_features.select("id")))
              .unionByName(without(tracks, "track", track_details.select("id"))))
    tries = (judged.select("endpoint", "request_key", "fetched_at", "landed_at", F.sha2("body", 256).alias("digest"), "error_status")
             .distinct().groupBy("endpoint", "request_key")
             .agg(F.count(F.lit(1)).alias("attempts"), F.max("fetched_at").alias("last_attempt_at"),
                  F.max(F.coalesce(F.col("error_status") == 404, F.lit(False))).alias("_missing")))
    return (needed.join(answered, ["endpoint", "request_key"], "left_anti")
            .join(tries, ["endpoint", "request_key"], "left").where("not coalesce(_missing, false)")
            .select("endpoint", "request_key", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_attempt_at"))


_LEDGER_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"


def ledger_time(text: Column) -> Column:
    """Ledger timestamps: ``YYYY-MM-DD HH:MM:SS`` with an optional fraction;
    other text is NULL."""
    return F.when(text.rlike(_LEDGER_TIME), text.try_cast("timestamp_ntz"))


def run_outcomes(pipeline_logs: DataFrame) -> DataFrame:
    """One row per run of the ledger: start, end, outcome and duration."""
    ts = ledger_time(F.col("timestamp"))
    is_end = F.col("status").isin("success", "fail")
    rows = pipeline_logs.select("pipeline_name", "run_id", "status", ts.alias("ts"))
    out = rows.groupBy("pipeline_name", "run_id").agg(
        F.min(F.when(F.col("status") == "start", F.col("ts"))).alias("started_at"),
        F.max(F.when(is_end, F.col("ts"))).alias("ended_at"),
        F.max(F.when(is_end, F.struct(F.col("ts"), (F.col("status") == "success"),
                                      F.col("status")))).alias("_end"))
    duration = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / 1e6
    return out.select(
        "pipeline_name", "run_id", "started_at", "ended_at",
        F.coalesce(F.col("_end.status"), F.lit("running")).alias("status"),
        duration.cast("double").alias("duration_s"))


# Reference SQL (DuckDB dialect) over a ``responses`` view and the stored
# tables, built on the shared validation expression.

_WITH = "WITH " + R.CLASSIFIED_RESPONSES_SQL

SRC_CATEGORIES_SQL = _WITH + """,
items AS (SELECT unnest(from_json(json_extract(body, '$.categories.items'),
                                  '[{"id": "VARCHAR", "name": "VARCHAR"}]')) AS c
          FROM classified WHERE reason IS NULL AND endpoint = 'categories')
SELECT DISTINCT c.id AS id, c.name AS name FROM items WHERE c.id IS NOT NULL
"""

SRC_ARTIST_SEARCH_SQL = _WITH + """
SELECT request_key AS search_text,
       json_extract_string(body, '$.artists.items[0].id') AS artist_id,
       json_extract_string(body, '$.artists.items[0].name') AS artist_name,
       CAST(json_extract(body, '$.artists.items[0].popularity') AS INTEGER) AS popularity,
       CAST(json_extract(body, '$.artists.items[0].followers.total') AS BIGINT) AS followers,
       from_json(json_extract(body, '$.artists.items[0].genres'), '["VARCHAR"]') AS genres
FROM latest WHERE endpoint = 'artist_search'
"""

SRC_ARTIST_TOP_TRACKS_SQL = _WITH + """,
t AS (SELECT request_key, unnest(from_json(json_extract(body, '$.tracks'), '["JSON"]')) AS e,
             generate_subscripts(from_json(json_extract(body, '$.tracks'), '["JSON"]'), 1) AS pos
      FROM latest WHERE endpoint = 'artist_top_tracks')
SELECT request_key AS artist_id, CAST(pos AS INTEGER) AS position,
       json_extract_string(e, '$.id') AS track_id, json_extract_string(e, '$.name') AS track_name,
       CAST(json_extract(e, '$.popularity') AS INTEGER) AS popularity,
       json_extract_string(e, '$.album.id') AS album_id
FROM t
"""

EXTRACT_INCREMENTAL_CURSOR_SQL = """
SELECT * FROM responses
WHERE (SELECT max(extracted_at) FROM track_details) IS NULL
   OR landed_at > (SELECT max(extracted_at) FROM track_details)
"""

_FEED_ENTRIES = """,
dv AS (SELECT DISTINCT endpoint, request_key, fetched_at, landed_at, body
       FROM classified WHERE reason IS NULL AND endpoint = 'new_releases'),
fe AS (SELECT request_key, fetched_at, landed_at, body,
              unnest(from_json(json_extract(body, '$.albums.items'), '["JSON"]')) AS e,
              generate_subscripts(from_json(json_extract(body, '$.albums.items'), '["JSON"]'), 1)
                AS pos
       FROM dv)
"""

FEED_PRESENCE_SQL = _WITH + _FEED_ENTRIES + """
SELECT json_extract_string(e, '$.id') AS album_id, min(fetched_at) AS first_listed_at,
       max(fetched_at) AS last_listed_at,
       count(DISTINCT (request_key, fetched_at)) AS polls,
       CAST(min(pos) AS INTEGER) AS best_position,
       json_extract_string(e, '$.id') IN (SELECT album_id FROM new_releases
                                          WHERE album_id IS NOT NULL) AS stored
FROM fe WHERE json_extract_string(e, '$.id') IS NOT NULL GROUP BY 1
"""

_TRACK_OBS = """,
tv AS (SELECT DISTINCT endpoint, request_key, fetched_at, landed_at, body
       FROM classified WHERE reason IS NULL AND endpoint = 'track'),
obs AS (SELECT request_key AS id, CAST(json_extract(body, '$.popularity') AS INTEGER) AS popularity,
               fetched_at, landed_at, body FROM tv)
"""

POPULARITY_CHANGES_SQL = _WITH + _TRACK_OBS + """,
ranked AS (SELECT *,
  row_number() OVER (PARTITION BY id ORDER BY fetched_at, landed_at DESC, body DESC) AS f,
  row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, landed_at DESC, body DESC) AS l
  FROM obs),
agg AS (SELECT id, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
               max(CASE WHEN f = 1 THEN popularity END) AS first_popularity,
               max(CASE WHEN l = 1 THEN popularity END) AS last_popularity,
               count(DISTINCT fetched_at) AS fetches
        FROM ranked GROUP BY id)
SELECT id AS track_id, first_fetched_at, last_fetched_at, first_popularity, last_popularity,
       last_popularity - first_popularity AS change, fetches
FROM agg WHERE fetches >= 2
"""

TRACK_POPULARITY_HISTORY_SQL = _WITH + _TRACK_OBS + """,
allobs AS (
  SELECT id, extracted_at AS obs_at, popularity, 0 AS src, NULL::TIMESTAMP AS landed_at,
         NULL::VARCHAR AS body
  FROM track_details WHERE id IS NOT NULL AND extracted_at IS NOT NULL
  UNION ALL
  SELECT id, fetched_at, popularity, 1, landed_at, body FROM obs),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, obs_at
                       ORDER BY src DESC, landed_at DESC NULLS LAST, body DESC NULLS LAST) AS rn
                       FROM allobs) WHERE rn = 1),
marked AS (SELECT *, lag(popularity) OVER (PARTITION BY id ORDER BY obs_at) AS prev,
                  row_number() OVER (PARTITION BY id ORDER BY obs_at) AS k FROM one),
starts AS (SELECT id, obs_at, popularity FROM marked
           WHERE k = 1 OR popularity IS DISTINCT FROM prev)
SELECT id AS track_id, obs_at AS valid_from, popularity,
       lead(obs_at) OVER (PARTITION BY id ORDER BY obs_at) AS valid_to,
       lead(obs_at) OVER (PARTITION BY id ORDER BY obs_at) IS NULL AS is_current
FROM starts
"""

RESPONSE_ERROR_RATES_SQL = _WITH + """,
g AS (SELECT endpoint, request_key, fetched_at, landed_at, body, reason, count(*) AS n
      FROM classified GROUP BY ALL),
f AS (SELECT endpoint, CAST(fetched_at AS DATE) AS day, n, reason IS NOT NULL AS rej,
             coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                           THEN TRY_CAST(json_extract(body, '$.error.status') AS BIGINT) = 429
                      END, false) AS lim,
             coalesce(landed_at > fetched_at + INTERVAL 24 HOUR, false) AS late
      FROM g)
SELECT endpoint, day, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS repeats,
       CAST(sum(CASE WHEN rej THEN n ELSE 0 END) AS BIGINT) AS rejected,
       CAST(sum(CASE WHEN lim THEN n ELSE 0 END) AS BIGINT) AS rate_limited,
       CAST(sum(CASE WHEN late THEN n ELSE 0 END) AS BIGINT) AS late
FROM f GROUP BY endpoint, day
"""

RUN_OUTCOMES_SQL = r"""
WITH r AS (
  SELECT pipeline_name, run_id, status,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
              THEN TRY_CAST(timestamp AS TIMESTAMP) END AS ts
  FROM pipeline_logs),
a AS (
  SELECT pipeline_name, run_id,
         min(CASE WHEN status = 'start' THEN ts END) AS started_at,
         max(CASE WHEN status IN ('success', 'fail') THEN ts END) AS ended_at,
         arg_max(status, (ts, status = 'success'))
           FILTER (WHERE status IN ('success', 'fail')) AS end_status
  FROM r GROUP BY ALL)
SELECT pipeline_name, run_id, started_at, ended_at, coalesce(end_status, 'running') AS status,
       CAST(epoch_us(ended_at) - epoch_us(started_at) AS DOUBLE) / 1e6 AS duration_s
FROM a
"""

ALBUM_ATTRIBUTE_DRIFT_SQL = _WITH + r""",
fv AS (SELECT * FROM classified WHERE reason IS NULL AND endpoint = 'new_releases'),
fe AS (SELECT fetched_at, landed_at, body,
              unnest(from_json(json_extract(body, '$.albums.items'), '["JSON"]')) AS e FROM fv),
lf AS (SELECT * FROM (SELECT json_extract_string(e, '$.id') AS album_id, e,
         row_number() OVER (PARTITION BY json_extract_string(e, '$.id')
                            ORDER BY fetched_at DESC, landed_at DESC, body DESC) AS rn
       FROM fe WHERE json_extract_string(e, '$.id') IS NOT NULL) WHERE rn = 1),
fd AS (SELECT album_id, json_extract_string(e, '$.name') AS name,
              json_extract_string(e, '$.release_date') AS d,
              CAST(TRY_CAST(json_extract(e, '$.total_tracks') AS INTEGER) AS VARCHAR) AS tracks,
              json_extract_string(e, '$.artists[0].id') AS artist FROM lf),
fx AS (SELECT *, CASE
         WHEN d LIKE '0000%' THEN NULL
         WHEN regexp_full_match(d, '\d{4}') THEN strftime(TRY_CAST(d || '-01-01' AS DATE), '%Y-%m-%d')
         WHEN regexp_full_match(d, '\d{4}-\d{2}') THEN strftime(TRY_CAST(d || '-01' AS DATE), '%Y-%m-%d')
         WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN strftime(TRY_CAST(d AS DATE), '%Y-%m-%d')
       END AS date_text FROM fd),
j AS (SELECT n.album_id, n.album_name, strftime(n.release_date, '%Y-%m-%d') AS s_date,
             CAST(CAST(n.total_tracks AS BIGINT) AS VARCHAR) AS s_tracks, n.artist_id,
             fx.name, fx.date_text, fx.tracks, fx.artist
      FROM new_releases n JOIN fx ON n.album_id = fx.album_id)
SELECT album_id, 'album_name' AS attribute, album_name AS stored_value, name AS feed_value
FROM j WHERE album_name IS DISTINCT FROM name
UNION ALL SELECT album_id, 'release_date', s_date, date_text FROM j
WHERE s_date IS DISTINCT FROM date_text
UNION ALL SELECT album_id, 'total_tracks', s_tracks, tracks FROM j
WHERE s_tracks IS DISTINCT FROM tracks
UNION ALL SELECT album_id, 'artist_id', artist_id, artist FROM j
WHERE artist_id IS DISTINCT FROM artist
"""

EXTRACT_INCREMENTAL_KEYS_SQL = """
SELECT * FROM audio_features f
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM processed_ids p WHERE p.id = f.id)
"""

FEED_KEY_VIOLATIONS_SQL = _WITH + _FEED_ENTRIES + """
SELECT json_extract_string(e, '$.id') AS album_id, count(*) AS entries,
       count(DISTINCT json(e)) AS versions, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM fe GROUP BY 1 HAVING json_extract_string(e, '$.id') IS NULL OR count(*) > 1
"""

_LATEST_OF = """,
lf AS (SELECT * FROM (SELECT json_extract_string(e, '$.id') AS album_id, e,
         row_number() OVER (PARTITION BY json_extract_string(e, '$.id')
                            ORDER BY fetched_at DESC, landed_at DESC, body DESC) AS rn
       FROM (SELECT fetched_at, landed_at, body,
                    unnest(from_json(json_extract(body, '$.albums.items'), '["JSON"]')) AS e
             FROM classified WHERE reason IS NULL AND endpoint = 'new_releases'))
       WHERE rn = 1 AND album_id IS NOT NULL),
li AS (SELECT request_key AS album_id,
              unnest(from_json(json_extract(body, '$.items'), '["JSON"]')) AS it
       FROM latest WHERE endpoint = 'album_tracks'),
af AS (SELECT request_key AS track_id,
              TRY_CAST(json_extract(body, '$.acousticness') AS DOUBLE) AS acousticness,
              TRY_CAST(json_extract(body, '$.danceability') AS DOUBLE) AS danceability,
              TRY_CAST(json_extract(body, '$.energy') AS DOUBLE) AS energy,
              TRY_CAST(json_extract(body, '$.instrumentalness') AS DOUBLE) AS instrumentalness,
              TRY_CAST(json_extract(body, '$.liveness') AS DOUBLE) AS liveness,
              TRY_CAST(json_extract(body, '$.loudness') AS DOUBLE) AS loudness,
              TRY_CAST(json_extract(body, '$.speechiness') AS DOUBLE) AS speechiness,
              TRY_CAST(json_extract(body, '$.tempo') AS DOUBLE) AS tempo,
              TRY_CAST(json_extract(body, '$.valence') AS DOUBLE) AS valence
       FROM latest WHERE endpoint = 'audio_features'),
tr AS (SELECT request_key AS track_id,
              TRY_CAST(json_extract(body, '$.popularity') AS INTEGER) AS popularity
       FROM latest WHERE endpoint = 'track')
"""

ALBUM_TRACK_WIDE_SQL = _WITH + _LATEST_OF + """
SELECT json_extract_string(lf.e, '$.name') AS album_name, lf.album_id,
       json_extract_string(lf.e, '$.release_date') AS release_date,
       TRY_CAST(json_extract(lf.e, '$.total_tracks') AS INTEGER) AS total_tracks,
       json_extract_string(lf.e, '$.artists[0].name') AS artist_name,
       json_extract_string(lf.e, '$.artists[0].id') AS artist_id,
       json_extract_string(li.it, '$.name') AS track_name,
       json_extract_string(li.it, '$.id') AS track_id,
       af.acousticness, af.danceability, af.energy, af.instrumentalness, af.liveness,
       af.loudness, af.speechiness, af.tempo, af.valence, tr.popularity
FROM lf JOIN li ON lf.album_id = li.album_id
JOIN af ON af.track_id = json_extract_string(li.it, '$.id')
JOIN tr ON tr.track_id = json_extract_string(li.it, '$.id')
"""

REFRESH_CANDIDATES_SQL = _WITH + """,
cut AS (SELECT max(fetched_at) AS t FROM responses),
f AS (SELECT request_key AS id, max(fetched_at) AS fetched
      FROM classified WHERE reason IS NULL AND endpoint = 'track'
        AND fetched_at <= (SELECT t FROM cut) GROUP BY 1),
s AS (SELECT d.id, d.album_id,
             greatest(CASE WHEN d.extracted_at <= (SELECT t FROM cut) THEN d.extracted_at END,
                      f.fetched) AS last_observed_at
      FROM track_details d LEFT JOIN f ON d.id = f.id WHERE d.id IS NOT NULL)
SELECT id, album_id, last_observed_at FROM s
WHERE last_observed_at IS NULL
   OR last_observed_at < (SELECT t FROM cut) - INTERVAL 30 DAY
"""


def src_new_releases(responses: DataFrame, first_n: int | None = None) -> DataFrame:
    """Album entries of usable feed pages flattened to their 13 album
    fields (``artists`` stays a list, ``images`` is kept as JSON text;
    ``external_urls.web`` is a dotted column), optionally only the first
    ``first_n`` of each page."""
    from cadenza.operators.reshape import flatten_nested

    entries = R.feed_entries(R.valid_responses(responses, "new_releases"))
    if first_n is not None:
        entries = entries.where(F.col("position") <= first_n)
    flat = flatten_nested(entries.select(F.col("album.*")))
    return flat.withColumn("images", F.to_json("images"))


def artist_top_track_coverage(responses: DataFrame, track_details: DataFrame) -> DataFrame:
    """For each artist with a landed top-tracks list (its latest usable
    response), how many of the listed tracks are stored and which are not
    (ids ascending), to see which popular tracks the loads never reached."""
    top = src_artist_top_tracks(responses).where(F.col("track_id").isNotNull())
    stored = (track_details.where(F.col("id").isNotNull()).select(F.col("id").alias("track_id"))
              .distinct().withColumn("_s", F.lit(1)))
    joined = top.select("artist_id", "track_id").distinct().join(stored, "track_id", "left")
    return joined.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("top_tracks"),
        F.count("_s").alias("stored_tracks"),
        F.array_sort(F.collect_list(F.when(F.col("_s").isNull(), F.col("track_id"))))
        .alias("missing_track_ids"))


ARTIST_TOP_TRACK_COVERAGE_SQL = _WITH + """,
t AS (SELECT DISTINCT request_key AS artist_id, json_extract_string(e, '$.id') AS track_id
      FROM (SELECT request_key,
                   unnest(from_json(json_extract(body, '$.tracks'), '["JSON"]')) AS e
            FROM latest WHERE endpoint = 'artist_top_tracks')
      WHERE json_extract_string(e, '$.id') IS NOT NULL),
s AS (SELECT DISTINCT id FROM track_details WHERE id IS NOT NULL)
SELECT artist_id, count(*) AS top_tracks, count(s.id) AS stored_tracks,
       list_sort(coalesce(list(t.track_id) FILTER (WHERE s.id IS NULL), [])) AS missing_track_ids
FROM t LEFT JOIN s ON t.track_id = s.id GROUP BY artist_id
"""

ALBUM_POPULARITY_TREND_SQL = _WITH + _TRACK_OBS + """,
fetches AS (SELECT *, json_extract_string(body, '$.album.id') AS album_id,
                   CAST(date_trunc('week', fetched_at) AS DATE) AS week_start FROM obs),
numbered AS (SELECT *, row_number() OVER (PARTITION BY album_id, week_start, id
                                          ORDER BY fetched_at DESC, landed_at DESC, body DESC) AS r
             FROM fetches WHERE popularity IS NOT NULL AND week_start IS NOT NULL)
SELECT album_id, week_start, s.album_name, count(*) AS tracks, avg(popularity) AS avg_popularity
FROM numbered JOIN (SELECT album_id, min(album_name) AS album_name FROM new_releases GROUP BY 1) s USING (album_id)
WHERE r = 1 GROUP BY ALL
"""

FEED_POLL_COVERAGE_SQL = _WITH + """,
bodies AS (SELECT request_key, fetched_at, body, row_number() OVER (PARTITION BY request_key, fetched_at
                                                                    ORDER BY landed_at DESC, body DESC) AS r
           FROM classified WHERE reason IS NULL AND endpoint = 'new_releases'),
polls AS (SELECT request_key, fetched_at, row_number() OVER (ORDER BY fetched_at, request_key) AS n,
                 from_json(json_extract(body, '$.albums.items'), '["JSON"]') AS items FROM bodies WHERE r = 1),
listed AS (SELECT DISTINCT n, json_extract_string(e, '$.id') AS id FROM (SELECT n, unnest(items) AS e FROM polls)
           WHERE json_extract_string(e, '$.id') IS NOT NULL),
marked AS (SELECT n, id, min(n) OVER (PARTITION BY id) = n AS fresh,
                  coalesce(lag(n) OVER (PARTITION BY id ORDER BY n) = n - 1, false) AS again FROM listed),
counts AS (SELECT n, count(*) AS albums, count(*) FILTER (fresh) AS fresh, count(*) FILTER (again) AS again
           FROM marked GROUP BY n)
SELECT request_key, fetched_at, coalesce(albums, 0) AS albums, coalesce(fresh, 0) AS new_albums,
       CASE WHEN n > 1 THEN coalesce(again, 0) END AS shared_albums,
       epoch_us(fetched_at - lag(fetched_at) OVER (ORDER BY n)) / 3.6e9 AS hours_since_previous,
       CASE WHEN n > 1 THEN coalesce(again, 0) = 0 END AS may_have_missed
FROM polls LEFT JOIN counts USING (n)
"""

_TRACK_POPULARITY = """,
fetched AS (SELECT request_key AS id, json_extract_string(body, '$.album.id') AS album_id,
                  CAST(json_extract(body, '$.popularity') AS INTEGER) AS popularity
           FROM (SELECT *, row_number() OVER (PARTITION BY request_key
                                              ORDER BY fetched_at DESC, landed_at DESC, body DESC) AS r
                 FROM classified WHERE reason IS NULL AND endpoint = 'track') WHERE r = 1)
"""

FEED_POSITION_POPULARITY_SQL = _WITH + _FEED_ENTRIES + _TRACK_POPULARITY + """,
positions AS (SELECT json_extract_string(e, '$.id') AS album_id, CAST(min(pos) AS INTEGER) AS best_position
              FROM fe GROUP BY 1),
tracks AS (SELECT * FROM fetched UNION ALL
           SELECT DISTINCT id, album_id, popularity FROM track_details
           WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM fetched)),
albums AS (SELECT album_id, avg(popularity) AS popularity FROM tracks GROUP BY 1 HAVING avg(popularity) IS NOT NULL),
placed AS (SELECT best_position, popularity FROM positions JOIN albums USING (album_id))
SELECT best_position, count(*) AS albums, avg(popularity) AS avg_popularity,
       (SELECT corr(best_position, popularity) FROM placed) AS correlation
FROM placed GROUP BY 1
"""

PENDING_REQUESTS_SQL = _WITH + _FEED_ENTRIES + """,
albums AS (SELECT album_id AS id FROM new_releases WHERE album_id IS NOT NULL
           UNION SELECT json_extract_string(e, '$.id') FROM fe WHERE json_extract_string(e, '$.id') IS NOT NULL),
valid AS (SELECT DISTINCT endpoint, request_key FROM classified WHERE reason IS NULL),
listings AS (SELECT body FROM (SELECT *, row_number() OVER (PARTITION BY request_key
                                                          ORDER BY fetched_at DESC, landed_at DESC, body DESC) AS r
                             FROM classified WHERE reason IS NULL AND endpoint = 'album_tracks')
             WHERE r = 1 AND request_key IN (SELECT id FROM albums)),
tracks AS (SELECT id FROM audio_features UNION SELECT id FROM track_details
           UNION SELECT json_extract_string(unnest(from_json(json_extract(body, '$.items'), '["JSON"]')), '$.id')
           FROM listings),
needed AS (SELECT 'album_tracks' AS endpoint, id AS request_key FROM albums a
           WHERE NOT EXISTS (SELECT 1 FROM track_details t WHERE t.album_id = a.id)
           UNION ALL SELECT 'audio_features', id FROM tracks k
           WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM audio_features f WHERE f.id = k.id)
           UNION ALL SELECT 'track', id FROM tracks k
           WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM track_details t WHERE t.id = k.id)),
tries AS (SELECT endpoint, request_key, count(*) AS attempts, max(fetched_at) AS last_attempt_at,
                 bool_or(coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                                       THEN TRY_CAST(json_extract(body, '$.error.status') AS BIGINT) = 404 END, false))
                   AS missing
          FROM (SELECT DISTINCT * FROM responses) GROUP BY ALL)
SELECT endpoint, request_key, coalesce(attempts, 0) AS attempts, last_attempt_at
FROM needed ANTI JOIN valid USING (endpoint, request_key) LEFT JOIN tries USING (endpoint, request_key)
WHERE NOT coalesce(missing, false)
"""
