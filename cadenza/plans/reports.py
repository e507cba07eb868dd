"""The ranking reports over stored tracks.

The baseline joins each track's audio features with its details; the top
ten, ranked-by-album and top-three reports are built from the baseline.
Popularity is sorted with NULL above every value, as the reporting database
sorts descending, and ties go to the smaller track id so results are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions import lower_text, round_half_even
from cadenza.operators.ranking import (
    asc_nulls_last,
    head_tail,
    number_within_spread,
    rank_max,
    top_k,
    top_k_per_group,
)
from cadenza.schemas import BASELINE_COLUMNS, FEATURES

BASELINE_ORDER = ("release_date", "artist", "song_name")
RANKED_COLUMNS = (
    "album", "artist", "rank", "popularity", "song_name", "release_date", "track_id",
    *FEATURES, "extracted_at",
)


def popularity_desc():
    return [F.col("popularity").desc_nulls_first(), F.col("track_id").asc()]


def baseline_rows(audio_features: DataFrame, track_details: DataFrame,
                  stamp: str = "extracted_at") -> DataFrame:
    """One row per track id present in both tables: album, first album
    artist, song name and release date from the details, the nine features
    and the feature row's load stamp. NULL ids match nothing (inner
    equi-join). Unordered; the reports built on it bring their own order.

    Only the 12 feature columns and 6 detail columns are read from Parquet.
    The join shuffles both sides on ``id`` (or broadcasts the smaller side
    when AQE measures it small)."""
    f = audio_features.select("id", *FEATURES, F.col(stamp).alias("extracted_at"))
    d = track_details.select(
        "id",
        F.col("album_name").alias("album"),
        F.col("album_artists").alias("artist"),
        F.col("name").alias("song_name"),
        F.col("album_release_date").alias("release_date"),
        "popularity",
    )
    joined = f.join(d, on="id", how="inner").withColumnRenamed("id", "track_id")
    return joined.select(*BASELINE_COLUMNS)


def track_baseline(audio_features: DataFrame, track_details: DataFrame,
                   stamp: str = "extracted_at") -> DataFrame:
    """The baseline report: ``baseline_rows`` ordered by release date,
    artist and song name, NULLs last, text in binary order."""
    return (baseline_rows(audio_features, track_details, stamp)
            .orderBy(*asc_nulls_last(BASELINE_ORDER)))


def ten_most_popular(baseline: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular baseline tracks; undated tracks take part."""
    return top_k(baseline, popularity_desc(), k).select(*BASELINE_COLUMNS)


def ranked_songs_by_album(baseline: DataFrame, group: tuple[str, ...] = ("album",)
                          ) -> DataFrame:
    """Dated baseline tracks numbered 1, 2, 3 ... by popularity within each
    album name (exact text; albums sharing a title share one numbering).
    A title shared by very many tracks is numbered across several tasks
    (``number_within_spread``), not sorted in one."""
    dated = baseline.where(F.col("release_date").isNotNull())
    return number_within_spread(dated, group, popularity_desc()).select(*RANKED_COLUMNS)


def top_three_per_album(baseline: DataFrame, k: int = 3,
                        group: tuple[str, ...] = ("album",)) -> DataFrame:
    """The ``k`` most popular dated songs of each album name, in baseline
    column order, sorted by album then popularity descending."""
    dated = baseline.where(F.col("release_date").isNotNull())
    return (top_k_per_group(dated, group, popularity_desc(), k)
            .select(*BASELINE_COLUMNS)
            .orderBy(F.col("album").asc_nulls_last(), *popularity_desc()))


def head_tail_tracks(baseline: DataFrame, n: int = 5) -> DataFrame:
    """First and last ``n`` baseline rows in the report's own order."""
    keys = (*BASELINE_ORDER, "track_id")
    order = [F.col(c).asc_nulls_last() for c in keys]
    reverse = [F.col(c).desc_nulls_first() for c in keys]
    return head_tail(baseline, order, reverse, n).select(
        "part", "position", "track_id", "album", "song_name", "release_date", "popularity")


def track_cleanup(baseline: DataFrame) -> DataFrame:
    """Baseline rows with lower-cased song names, speechiness rounded to two
    decimals half to even, and ``max_rank``: the number of rows whose
    popularity is at most this row's (ties take the highest position)."""
    tidy = (baseline
            .withColumn("song_name", lower_text(F.col("song_name")))
            .withColumn("speechiness", round_half_even(F.col("speechiness"), 2)))
    return rank_max(tidy, "popularity").select(*BASELINE_COLUMNS, "max_rank")


def least_popular_track(baseline: DataFrame) -> DataFrame:
    """The row with the lowest non-NULL popularity, ties by track id."""
    return top_k(baseline.where(F.col("popularity").isNotNull()),
                 [F.col("popularity").asc(), F.col("track_id").asc()], 1)


def sort_by_popularity(track_facts: DataFrame) -> DataFrame:
    """Wide-table tracks with a few features, by popularity, artist and song
    name ascending, NULLs last. Repeated rows stay."""
    cols = ("artist", "song_name", "release_date", "album", "popularity", "acousticness",
            "danceability", "updated_at")
    return track_facts.select(*cols).orderBy(
        *asc_nulls_last(("popularity", "artist", "song_name")))


def distinct_albums(track_facts: DataFrame) -> DataFrame:
    """Distinct album names of the wide table, NULL included as one row."""
    return track_facts.select("album").distinct()


def count_by_album(track_facts: DataFrame) -> DataFrame:
    """Rows per non-NULL album name as ``match_count``."""
    return (track_facts.where(F.col("album").isNotNull())
            .groupBy("album").agg(F.count(F.lit(1)).alias("match_count")))


# Reference SQL (DuckDB dialect) stating what the reports return, over views
# named after the stored tables. Tests compare the plans above with them.

TRACK_BASELINE_SQL = """
SELECT d.album_name AS album, d.album_artists AS artist, d.name AS song_name,
       d.album_release_date AS release_date, f.id AS track_id,
       f.acousticness, f.danceability, f.energy, f.instrumentalness, f.liveness,
       f.loudness, f.speechiness, f.tempo, f.valence, d.popularity, f.extracted_at
FROM audio_features f JOIN track_details d ON f.id = d.id
"""

TEN_MOST_POPULAR_SQL = f"""
SELECT * FROM ({TRACK_BASELINE_SQL}) b
ORDER BY popularity DESC NULLS FIRST, track_id LIMIT 10
"""

RANKED_SONGS_BY_ALBUM_SQL = f"""
SELECT album, artist,
       CAST(row_number() OVER (PARTITION BY album
            ORDER BY popularity DESC NULLS FIRST, track_id) AS INTEGER) AS rank,
       popularity, song_name, release_date, track_id, acousticness, danceability, energy,
       instrumentalness, liveness, loudness, speechiness, tempo, valence, extracted_at
FROM ({TRACK_BASELINE_SQL}) b WHERE release_date IS NOT NULL
"""

TOP_THREE_PER_ALBUM_SQL = f"""
SELECT album, artist, song_name, release_date, track_id, acousticness, danceability,
       energy, instrumentalness, liveness, loudness, speechiness, tempo, valence,
       popularity, extracted_at
FROM ({RANKED_SONGS_BY_ALBUM_SQL}) r WHERE rank <= 3
"""

HEAD_TAIL_TRACKS_SQL = f"""
WITH o AS (
  SELECT *, row_number() OVER (ORDER BY release_date ASC NULLS LAST, artist ASC NULLS LAST,
                               song_name ASC NULLS LAST, track_id ASC NULLS LAST) AS fwd,
            row_number() OVER (ORDER BY release_date DESC NULLS FIRST, artist DESC NULLS FIRST,
                               song_name DESC NULLS FIRST, track_id DESC NULLS FIRST) AS bwd
  FROM ({TRACK_BASELINE_SQL}) b)
SELECT 'head' AS part, CAST(fwd AS INTEGER) AS position, track_id, album, song_name,
       release_date, popularity FROM o WHERE fwd <= 5
UNION ALL
SELECT 'tail', CAST(bwd AS INTEGER), track_id, album, song_name, release_date, popularity
FROM o WHERE bwd <= 5
"""

TRACK_CLEANUP_SQL = f"""
WITH b AS ({TRACK_BASELINE_SQL}),
c AS (SELECT popularity, count(*) AS n FROM b WHERE popularity IS NOT NULL GROUP BY popularity),
r AS (SELECT popularity, CAST(sum(n) OVER (ORDER BY popularity) AS DOUBLE) AS max_rank FROM c)
SELECT b.album, b.artist, lower(b.song_name) AS song_name, b.release_date, b.track_id,
       b.acousticness, b.danceability, b.energy, b.instrumentalness, b.liveness, b.loudness,
       round_even(b.speechiness * 100, 0) / 100 AS speechiness, b.tempo, b.valence,
       b.popularity, b.extracted_at, r.max_rank
FROM b LEFT JOIN r ON b.popularity = r.popularity
"""

SORT_BY_POPULARITY_SQL = """
SELECT artist, song_name, release_date, album, popularity, acousticness, danceability, updated_at
FROM track_facts
"""

DISTINCT_ALBUMS_SQL = "SELECT DISTINCT album FROM track_facts"

COUNT_BY_ALBUM_SQL = """
SELECT album, count(*) AS match_count FROM track_facts WHERE album IS NOT NULL GROUP BY album
"""

LEAST_POPULAR_TRACK_SQL = f"""
SELECT * FROM ({TRACK_BASELINE_SQL}) b WHERE popularity IS NOT NULL
ORDER BY popularity, track_id LIMIT 1
"""
