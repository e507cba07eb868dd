"""Landed API responses: validation, rejects, the latest usable response per
request, and typed views of each endpoint's bodies.

Each body is parsed once into a VARIANT; shape checks and field extraction
then read the binary form. Everything here is a column expression or an
aggregate with map-side combining, so it runs the same in batch and in
Structured Streaming micro-batches and does not care how many responses one
request key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.operators.ranking import top_k_per_group
from cadenza.session import shared_root

# The list each list-shaped endpoint must carry.
LIST_PATHS = {
    "categories": "$.categories.items",
    "new_releases": "$.albums.items",
    "album_tracks": "$.items",
    "artist_search": "$.artists.items",
    "artist_top_tracks": "$.tracks",
}
# Endpoints keyed by a track id that the body must repeat as ``id``.
KEYED_ENDPOINTS = ("audio_features", "track")
ENDPOINTS = tuple(LIST_PATHS) + KEYED_ENDPOINTS

RESPONSE_COLUMNS = ("endpoint", "request_key", "fetched_at", "landed_at", "body")

# Among responses to one request, the latest wins: greatest fetched_at, then
# landed_at, then body in binary order.
LATEST_ORDER = ("fetched_at", "landed_at", "body")


def parsed_body(body: Column | None = None) -> Column:
    return F.try_parse_json(F.col("body") if body is None else body)


_BLANKS = " \t\r\n"
# The parser stops after one complete value and ignores what follows. So a body
# is checked as the first element of a list that ends in this mark.
_END = "end of the body"


def _enclosed(body: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f', "{_END}"]')))


def reject_reason(endpoint: Column | None = None,
                  request_key: Column | None = None,
                  body: Column | None = None,
                  enclosed: Column | None = None) -> Column:
    """Why a response cannot be used, or NULL when it can. Checked in order:
    'endpoint' (unknown endpoint), 'empty', 'not_json', 'error' (top-level
    error field), 'shape' and 'key_mismatch'.

    Pass ``enclosed`` (the body parsed once, as a column of its own) so the
    branches below share one parse; ``with_reason`` does that."""
    endpoint = F.col("endpoint") if endpoint is None else endpoint
    request_key = F.col("request_key") if request_key is None else request_key
    body = F.col("body") if body is None else body
    v = enclosed if enclosed is not None else _enclosed(body)
    complete = F.coalesce(F.try_variant_get(v, "$[1]", "string") == F.lit(_END), F.lit(False))
    is_object = F.left(F.trim(body, F.lit(_BLANKS)), F.lit(1)) == F.lit("{")
    has_error = F.variant_get(v, "$[0].error", "variant").isNotNull()
    list_ok = F.lit(False)
    for endpoint_name, path in LIST_PATHS.items():
        list_ok = F.when(endpoint == F.lit(endpoint_name),
                         F.try_variant_get(v, "$[0]" + path[1:], "array<variant>").isNotNull()
                         ).otherwise(list_ok)
    id_variant = F.variant_get(v, "$[0].id", "variant")
    id_is_text = F.coalesce(F.schema_of_variant(id_variant) == F.lit("STRING"), F.lit(False))
    keyed = endpoint.isin(*KEYED_ENDPOINTS)
    shape_ok = is_object & F.when(keyed, id_is_text).otherwise(list_ok)
    id_text = F.try_variant_get(v, "$[0].id", "string")
    key_ok = F.coalesce(id_text == request_key, F.lit(False))
    return (
        F.when(~F.coalesce(endpoint.isin(*ENDPOINTS), F.lit(False)), F.lit("endpoint"))
        .when(body.isNull() | ~body.rlike(r"(?U)\S"), F.lit("empty"))
        .when(~complete, F.lit("not_json"))
        .when(is_object & has_error, F.lit("error"))
        .when(~shape_ok, F.lit("shape"))
        .when(keyed & ~key_ok, F.lit("key_mismatch"))
    )


def with_reason(responses: DataFrame) -> DataFrame:
    """The responses with a ``reason`` column (NULL for usable rows). The
    body is parsed once, in a projection of its own, and every check reads
    that parse."""
    return (responses.withColumn("_v", _enclosed(F.col("body")))
            .withColumn("reason", reject_reason(enclosed=F.col("_v")))
            .drop("_v"))


def judged(responses: DataFrame) -> DataFrame:
    """The responses with their ``reason`` and, for JSON objects that report
    an error, its ``error_status``."""
    is_object = F.left(F.trim("body", F.lit(_BLANKS)), F.lit(1)) == F.lit("{")
    status = F.try_variant_get("_v", "$[0].error.status", "bigint")
    return (responses.withColumn("_v", _enclosed(F.col("body")))
            .withColumn("reason", reject_reason(enclosed=F.col("_v")))
            .withColumn("error_status", F.when(is_object, status)).drop("_v"))


def response_rejects(responses: DataFrame) -> DataFrame:
    """Responses that cannot be used, each with its reason; repeated input
    rows stay repeated."""
    return (with_reason(responses)
            .where(F.col("reason").isNotNull())
            .select("endpoint", "request_key", "fetched_at", "landed_at", "reason"))


def valid_responses(responses: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Usable responses, optionally of one endpoint (filtered before parsing)."""
    if endpoint is not None:
        responses = responses.where(F.col("endpoint") == F.lit(endpoint))
    return (with_reason(responses).where(F.col("reason").isNull())
            .select(*RESPONSE_COLUMNS))


def _latest_struct() -> Column:
    return F.struct(*[F.col(c) for c in LATEST_ORDER])


def latest_valid_responses(responses: DataFrame, endpoint: str | None = None,
                           with_rows_seen: bool = True) -> DataFrame:
    """The latest usable response per (endpoint, request_key).

    One aggregate: ``max`` over (fetched_at, landed_at, body) of the usable
    rows and a count of all rows. Each task combines its rows per key before
    the shuffle, so a request key with a very large share of the rows costs
    one row per task in the exchange, not all of them."""
    if endpoint is not None:
        responses = responses.where(F.col("endpoint") == F.lit(endpoint))
    tagged = with_reason(responses).withColumn("_ok", F.col("reason").isNull())
    aggs = [F.max(F.when(F.col("_ok"), _latest_struct())).alias("_latest")]
    if with_rows_seen:
        aggs.append(F.count(F.lit(1)).alias("rows_seen"))
    out = (tagged.groupBy("endpoint", "request_key").agg(*aggs)
           .where(F.col("_latest").isNotNull())
           .select("endpoint", "request_key",
                   *[F.col("_latest")[c].alias(c) for c in LATEST_ORDER],
                   *(["rows_seen"] if with_rows_seen else [])))
    return out


def without_ties(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys`` with its ``values``: that of the greatest ``body``.

    Rows with equal keys nearly always agree on the values, as repeated
    landings do. So the bodies are left where they are, and read once more
    only if some keys are disputed, for those alone."""
    shared_root(rows.sparkSession)
    found = rows.select(*keys, *values).distinct().checkpoint()
    disputed = found.groupBy(*keys).count().where("count > 1").select(*keys)
    if disputed.isEmpty():
        return found
    settled = top_k_per_group(rows.join(disputed, keys, "left_semi"), keys, [F.col("body").desc()], 1)
    return found.join(disputed, keys, "left_anti").unionByName(settled.select(*keys, *values))


def distinct_valid(responses: DataFrame, endpoint: str) -> DataFrame:
    """Usable responses of one endpoint with exact repeated rows counted once."""
    return valid_responses(responses, endpoint).dropDuplicates(list(RESPONSE_COLUMNS))


# ---------------------------------------------------------------------------
# Typed views of bodies. Each takes responses already known to be usable.


def feed_entries(valid_feed: DataFrame) -> DataFrame:
    """One row per album entry of new-release pages: the response's
    request_key, fetched_at, landed_at and body, ``position`` (1-based) and
    ``album`` (typed ALBUM struct), plus ``entry`` (the entry as JSON
    variant, for comparing versions)."""
    items = F.try_variant_get(parsed_body(), "$.albums.items", "array<variant>")
    return (valid_feed
            .select(*RESPONSE_COLUMNS, F.posexplode(items).alias("pos", "entry"))
            .select(*RESPONSE_COLUMNS, (F.col("pos") + 1).alias("position"), "entry",
                    F.try_variant_get("entry", "$", schemas.ALBUM).alias("album")))


def album_fields(album: Column) -> list[Column]:
    """The stored album columns of an ALBUM struct (release date as text)."""
    return [
        album["name"].alias("album_name"),
        album["id"].alias("album_id"),
        album["release_date"].alias("release_date_text"),
        album["total_tracks"].alias("total_tracks"),
        F.get(album["artists"], 0)["name"].alias("artist_name"),
        F.get(album["artists"], 0)["id"].alias("artist_id"),
    ]


def latest_feed_albums(valid_feed: DataFrame, keep_null_ids: bool = False) -> DataFrame:
    """Each album id listed by the feed with the entry of the latest poll
    listing it (greatest fetched_at, then landed_at, then body). Entries
    without an id are dropped, or kept as one NULL group on request (so a
    keyed load can refuse them)."""
    entries = feed_entries(valid_feed)
    if not keep_null_ids:
        entries = entries.where(F.col("album.id").isNotNull())
    order = _latest_struct()
    return (entries.groupBy(F.col("album.id").alias("album_id"))
            .agg(F.max_by("album", order).alias("album"),
                 F.max("fetched_at").alias("listed_at")))


def album_track_listing(valid_listings: DataFrame) -> DataFrame:
    """One row per listed track of an album's track listing: album_id (the
    request key), position (1-based), track_id and track_name."""
    items = F.try_variant_get(parsed_body(), "$.items", "array<" + schemas.LISTED_TRACK + ">")
    return (valid_listings
            .select(F.col("request_key").alias("album_id"),
                    F.posexplode(items).alias("pos", "t"))
            .select("album_id", (F.col("pos") + 1).alias("position"),
                    F.col("t.id").alias("track_id"), F.col("t.name").alias("track_name")))


def audio_feature_bodies(valid_features: DataFrame) -> DataFrame:
    """The 18 audio-feature fields of each response, with fetched_at."""
    typed = F.try_variant_get(parsed_body(), "$", schemas.AUDIO_FEATURES)
    return valid_features.select(typed.alias("f"), "fetched_at", "landed_at").select(
        "f.*", "fetched_at", "landed_at")


def track_bodies(valid_tracks: DataFrame) -> DataFrame:
    """Each track response as a typed TRACK struct ``t`` with its
    request_key, fetched_at and landed_at."""
    typed = F.try_variant_get(parsed_body(), "$", schemas.TRACK)
    return valid_tracks.select("request_key", "fetched_at", "landed_at", typed.alias("t"))


# Reference SQL (DuckDB dialect): the same validation rules written with
# DuckDB's own JSON functions, as a common table expression ``classified``
# over the ``responses`` view, adding ``reason`` (NULL for usable rows).
CLASSIFIED_RESPONSES_SQL = r"""
classified AS (
  SELECT *, CASE
    WHEN endpoint IS NULL OR endpoint NOT IN ('categories', 'new_releases', 'album_tracks',
         'artist_search', 'artist_top_tracks', 'audio_features', 'track') THEN 'endpoint'
    WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty'
    WHEN NOT json_valid(body) THEN 'not_json'
    WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$.error') THEN 'error'
    WHEN json_type(body) <> 'OBJECT' THEN 'shape'
    WHEN endpoint = 'categories'
         AND coalesce(json_type(body, '$.categories.items'), '') <> 'ARRAY' THEN 'shape'
    WHEN endpoint = 'new_releases'
         AND coalesce(json_type(body, '$.albums.items'), '') <> 'ARRAY' THEN 'shape'
    WHEN endpoint = 'album_tracks'
         AND coalesce(json_type(body, '$.items'), '') <> 'ARRAY' THEN 'shape'
    WHEN endpoint = 'artist_search'
         AND coalesce(json_type(body, '$.artists.items'), '') <> 'ARRAY' THEN 'shape'
    WHEN endpoint = 'artist_top_tracks'
         AND coalesce(json_type(body, '$.tracks'), '') <> 'ARRAY' THEN 'shape'
    WHEN endpoint IN ('audio_features', 'track')
         AND coalesce(json_type(body, '$.id'), '') <> 'VARCHAR' THEN 'shape'
    WHEN endpoint IN ('audio_features', 'track')
         AND json_extract_string(body, '$.id') IS DISTINCT FROM request_key THEN 'key_mismatch'
  END AS reason
  FROM responses),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY endpoint, request_key
                                 ORDER BY fetched_at DESC, landed_at DESC, body DESC) AS _rn
    FROM classified WHERE reason IS NULL) WHERE _rn = 1)
"""

RESPONSE_REJECTS_SQL = "WITH " + CLASSIFIED_RESPONSES_SQL + """
SELECT endpoint, request_key, fetched_at, landed_at, reason FROM classified
WHERE reason IS NOT NULL
"""

LATEST_VALID_RESPONSES_SQL = "WITH " + CLASSIFIED_RESPONSES_SQL + """
SELECT l.endpoint, l.request_key, l.fetched_at, l.landed_at, l.body, c.n AS rows_seen
FROM latest l JOIN (SELECT endpoint, request_key, count(*) AS n FROM responses
                    GROUP BY ALL) c
  ON l.endpoint = c.endpoint AND l.request_key = c.request_key
"""


def release_date_sql(text: str) -> str:
    """DuckDB expression turning release-date text into a date, as
    ``functions.release_date_from_text`` does."""
    return rf"""CASE WHEN {text} LIKE '0000%' THEN NULL
     WHEN regexp_full_match({text}, '\d{{4}}') THEN TRY_CAST({text} || '-01-01' AS DATE)
     WHEN regexp_full_match({text}, '\d{{4}}-\d{{2}}') THEN TRY_CAST({text} || '-01' AS DATE)
     WHEN regexp_full_match({text}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN TRY_CAST({text} AS DATE)
END"""


# Common table expressions over ``classified``/``latest``: ``lf`` the latest
# feed entry per album id over every usable feed response, ``la`` album ids
# with a usable listing, ``li`` the items of each album's latest listing,
# ``af`` the nine features and ``tb`` the full body of each track's latest
# usable response.
LATEST_BODIES_SQL = """,
lf AS (SELECT * FROM (SELECT json_extract_string(e, '$.id') AS album_id, e,
         row_number() OVER (PARTITION BY json_extract_string(e, '$.id')
                            ORDER BY fetched_at DESC, landed_at DESC, body DESC) AS rn
       FROM (SELECT fetched_at, landed_at, body,
                    unnest(from_json(json_extract(body, '$.albums.items'), '["JSON"]')) AS e
             FROM classified WHERE reason IS NULL AND endpoint = 'new_releases'))
       WHERE rn = 1 AND album_id IS NOT NULL),
la AS (SELECT request_key AS album_id FROM latest WHERE endpoint = 'album_tracks'),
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
tb AS (SELECT request_key AS track_id, body, fetched_at, landed_at
       FROM latest WHERE endpoint = 'track')
"""
