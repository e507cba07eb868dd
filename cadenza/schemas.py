"""Schemas of the API bodies and the stored tables.

Bodies are parsed once into Spark's VARIANT type and then cast to the typed
structs below; fields the jobs never read are left out so the cast stays cheap.
"""

from __future__ import annotations

from dataclasses import dataclass

# The nine audio features, in report column order.
FEATURES = (
    "acousticness", "danceability", "energy", "instrumentalness", "liveness",
    "loudness", "speechiness", "tempo", "valence",
)

ARTIST = "struct<external_urls:struct<web:string>,href:string,id:string,name:string,type:string,uri:string>"

ALBUM = (
    "struct<album_type:string,artists:array<" + ARTIST + ">,available_markets:array<string>,"
    "external_urls:struct<web:string>,href:string,id:string,images:variant,name:string,"
    "release_date:string,release_date_precision:string,total_tracks:int,type:string,uri:string>"
)

TRACK = (
    "struct<album:" + ALBUM + ",artists:array<" + ARTIST + ">,available_markets:array<string>,"
    "disc_number:int,duration_ms:int,explicit:boolean,external_ids:struct<isrc:string>,"
    "external_urls:struct<web:string>,href:string,id:string,is_local:boolean,name:string,"
    "popularity:int,preview_url:string,track_number:int,type:string,uri:string>"
)

LISTED_TRACK = "struct<id:string,name:string,track_number:int,disc_number:int>"

AUDIO_FEATURES = (
    "struct<danceability:double,energy:double,key:double,loudness:double,mode:double,"
    "speechiness:double,acousticness:double,instrumentalness:double,liveness:double,"
    "valence:double,tempo:double,type:string,id:string,uri:string,track_href:string,"
    "analysis_url:string,duration_ms:int,time_signature:double>"
)

SEARCH_ARTIST = (
    "struct<id:string,name:string,popularity:int,followers:struct<total:bigint>,"
    "genres:array<string>>"
)

CATEGORY = "struct<id:string,name:string>"


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its name, DDL column list, key and load stamp column.

    ``group`` is the part of the key whose rows stay together in one bucket of
    a bucketed store; by default the whole key."""

    name: str
    ddl: str
    keys: tuple[str, ...]
    stamp: str | None = "extracted_at"
    group: tuple[str, ...] = ()

    @property
    def placed_by(self) -> list[str]:
        """The columns whose hash names a row's bucket."""
        return list(self.group or self.keys)

    @property
    def columns(self) -> list[str]:
        return [part.strip().split(" ")[0].strip("`") for part in _split_ddl(self.ddl)]


def _split_ddl(ddl: str) -> list[str]:
    parts, depth, current = [], 0, []
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(current))
            current = []
        else:
            current.append(ch)
    parts.append("".join(current))
    return [p for p in parts if p.strip()]


NEW_RELEASES = TableSpec(
    "new_releases",
    "album_name string, album_id string, release_date date, total_tracks double, "
    "artist_name string, artist_id string, extracted_at timestamp_ntz",
    ("album_id",),
)

AUDIO_FEATURES_TABLE = TableSpec(
    "audio_features",
    "danceability double, energy double, key double, loudness double, mode double, "
    "speechiness double, acousticness double, instrumentalness double, liveness double, "
    "valence double, tempo double, type string, id string, uri string, track_href string, "
    "analysis_url string, duration_ms int, time_signature double, extracted_at timestamp_ntz",
    ("id",),
)

TRACK_DETAILS = TableSpec(
    "track_details",
    "artists string, available_markets string, disc_number int, duration_ms int, "
    "explicit string, href string, id string, is_local string, name string, popularity int, "
    "preview_url string, track_number int, type string, uri string, album_album_type string, "
    "album_artists string, album_available_markets string, album_external_urls_web string, "
    "album_href string, album_id string, album_images string, album_name string, "
    "album_release_date date, album_release_date_precision string, album_total_tracks string, "
    "album_type string, album_uri string, external_ids_isrc string, external_urls_web string, "
    "extracted_at timestamp_ntz",
    ("id",),
)

TRACK_FACTS = TableSpec(
    "track_facts",
    "album string, artist string, song_name string, release_date string, track_id string, "
    "acousticness double, danceability double, energy double, instrumentalness double, "
    "liveness double, loudness double, speechiness double, tempo double, valence double, "
    "popularity double, updated_at timestamp_ntz",
    ("track_id",),
    stamp="updated_at",
)

PIPELINE_LOGS = TableSpec(
    "pipeline_logs",
    "pipeline_name string, run_id bigint, timestamp string, status string, config string, "
    "logs string",
    ("pipeline_name", "run_id", "timestamp", "status"),
    stamp=None,
)

PROCESSED_IDS = TableSpec(
    "processed_ids",
    "id string, last_processed_at timestamp_ntz",
    ("id",),
    stamp="last_processed_at",
)

RESPONSES = TableSpec(
    "responses",
    "endpoint string, request_key string, fetched_at timestamp_ntz, landed_at timestamp_ntz, "
    "body string",
    (),
    stamp=None,
)

STORED_TABLES = {
    spec.name: spec
    for spec in (NEW_RELEASES, AUDIO_FEATURES_TABLE, TRACK_DETAILS, TRACK_FACTS,
                 PIPELINE_LOGS, PROCESSED_IDS, RESPONSES)
}

# Columns of the baseline report and the reports built from it.
BASELINE_COLUMNS = (
    "album", "artist", "song_name", "release_date", "track_id", *FEATURES,
    "popularity", "extracted_at",
)
