"""Analyses of the stored catalogue: releases per week, feature statistics,
market coverage, data gaps, recordings, credits and artist graphs.

All of them are aggregates, joins and windows over the stored tables. Where a
key may be hot (one compilation artist holds a tenth of the track rows),
they rely on aggregates that combine rows per key inside each task before
the shuffle, and never collect one key's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions import json_string_list, pg_array_elements, week_start
from cadenza.operators.graph import connected_components, join_spread
from cadenza.operators.ranking import top_k, top_k_per_group
from cadenza.operators.stats import equal_width_histogram, long_format, no_nan, pearson
from cadenza.schemas import FEATURES


def weekly_top_releases(track_details: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` albums with the highest mean track popularity in each
    Monday-to-Sunday release week. An album counts in every week its rows'
    release dates fall in; its name is the smallest non-NULL one."""
    rows = (track_details
            .where(F.col("album_id").isNotNull() & F.col("album_release_date").isNotNull())
            .select(week_start(F.col("album_release_date")).alias("week_start"),
                    "album_id", "album_name", "popularity"))
    per_album = rows.groupBy("week_start", "album_id").agg(
        F.min("album_name").alias("album_name"),
        F.avg("popularity").alias("score"),
        F.count(F.lit(1)).alias("track_count"))
    order = [F.col("score").desc_nulls_last(), F.col("album_id").asc()]
    return (top_k_per_group(per_album, ["week_start"], order, k)
            .select("week_start", "rank", "album_id", "album_name", "score", "track_count"))


def releases_per_week(track_details: DataFrame) -> DataFrame:
    """Distinct albums and tracks per release week and album kind."""
    rows = track_details.where(
        F.col("album_id").isNotNull() & F.col("album_release_date").isNotNull())
    return (rows.groupBy(week_start(F.col("album_release_date")).alias("week_start"),
                         F.col("album_album_type").alias("album_type"))
            .agg(F.count_distinct("album_id").alias("albums"),
                 F.count_distinct("id").alias("tracks")))


def _feature_means(prefix: str = "avg_") -> list:
    return [F.avg(no_nan(f)).alias(prefix + f) for f in FEATURES]


def artist_feature_profile(baseline: DataFrame) -> DataFrame:
    """Track count and mean of each feature per artist (NULL artist is one
    group; NaN values are skipped)."""
    return baseline.groupBy("artist").agg(
        F.count(F.lit(1)).alias("track_count"), *_feature_means())


def album_feature_summary(audio_features: DataFrame, track_details: DataFrame) -> DataFrame:
    """Joined track count, mean popularity and mean features per album."""
    d = track_details.where(F.col("album_id").isNotNull()).select(
        "id", "album_id", "album_name", "popularity")
    f = audio_features.select("id", *FEATURES)
    return (d.join(f, "id").groupBy("album_id")
            .agg(F.min("album_name").alias("album_name"),
                 F.count(F.lit(1)).alias("tracks"),
                 F.avg("popularity").alias("avg_popularity"),
                 *_feature_means()))


def feature_popularity_corr(baseline: DataFrame) -> DataFrame:
    """Pearson correlation of each feature with popularity, with the number
    of rows where both are present. One aggregate pass computes all nine."""
    pop = F.col("popularity").cast("double")
    aggs = []
    for f in FEATURES:
        x = no_nan(f)
        aggs += [pearson(x, pop).alias(f + "__r"), F.regr_count(pop, x).alias(f + "__n")]
    one = baseline.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("feature"),
                              F.col(f + "__r").alias("correlation"),
                              F.col(f + "__n").cast("bigint").alias("n")) for f in FEATURES])
    return one.select(F.inline(rows))


def feature_histograms(audio_features: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histograms of the nine features."""
    return equal_width_histogram(long_format(audio_features, FEATURES), bins)


def market_availability(track_details: DataFrame) -> DataFrame:
    """Distinct tracks and albums available in each market code.

    Many tracks share one market list. Lists are numbered by a hash and each
    distinct one is split once; the tracks (and albums) that have only that
    list are counted before it is split. Just those with several lists are
    paired with single markets, to count each once."""
    rows = track_details.where("available_markets is not null").withColumn("list", F.xxhash64("available_markets"))
    lists = (rows.groupBy("list").agg(F.first("available_markets").alias("text"))
             .select("list", F.array_distinct(json_string_list(F.col("text"))).alias("markets")).where("markets is not null"))

    def count(column: str) -> DataFrame:
        held = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.min("list").alias("list"), F.max("list").alias("other"))
        alone = (held.where("list = other").groupBy("list").agg(F.count(F.lit(1)).alias("n")).join(lists, "list")
                 .select(F.explode("markets").alias("market"), "n"))
        several = (rows.join(held.where("list != other").select(column), column, "left_semi").select(column, "list").distinct()
                   .join(lists, "list").select(column, F.explode("markets").alias("market")).distinct()
                   .groupBy("market").agg(F.count(F.lit(1)).alias("n")))
        return alone.unionByName(several).groupBy("market").agg(F.sum("n").alias("n"))

    markets = lists.select(F.explode("markets").alias("market")).distinct()
    return (markets.join(count("id").withColumnRenamed("n", "tracks"), "market", "left")
            .join(count("album_id").withColumnRenamed("n", "albums"), "market", "left")
            .select("market", *[F.coalesce(c, F.lit(0)).cast("long").alias(name)
                                for c, name in (("tracks", "track_count"), ("albums", "album_count"))]))


def market_gaps(track_details: DataFrame) -> DataFrame:
    """Tracks whose market list lacks codes their album's list has."""
    track = json_string_list(F.col("available_markets"))
    album = json_string_list(F.col("album_available_markets"))
    return (track_details.select("id", "album_id", track.alias("t"), album.alias("a"))
            .where(F.col("t").isNotNull() & F.col("a").isNotNull())
            .select("id", "album_id", F.array_sort(F.array_except("a", "t")).alias("missing"))
            .where(F.size("missing") > 0)
            .withColumn("missing_count", F.size("missing")))


def incomplete_albums(new_releases: DataFrame, audio_features: DataFrame,
                      track_details: DataFrame) -> DataFrame:
    """Stored albums with fewer stored tracks than announced, or with stored
    tracks that lack features."""
    featured = audio_features.where(F.col("id").isNotNull()).select("id").distinct() \
        .withColumn("has_features", F.lit(1))
    tracks = (track_details.where(F.col("album_id").isNotNull() & F.col("id").isNotNull())
              .select("album_id", "id").distinct()
              .join(featured, "id", "left"))
    per_album = tracks.groupBy("album_id").agg(
        F.count(F.lit(1)).alias("stored_tracks"),
        F.count("has_features").alias("with_features"))
    joined = (new_releases.select("album_id", "album_name", "total_tracks")
              .join(per_album, "album_id", "left")
              .select("album_id", "album_name", "total_tracks",
                      F.coalesce("stored_tracks", F.lit(0)).alias("stored_tracks"),
                      F.coalesce("with_features", F.lit(0)).alias("with_features")))
    short = F.coalesce(F.col("stored_tracks") < F.col("total_tracks"), F.lit(False))
    return joined.where(short | (F.col("with_features") < F.col("stored_tracks")))


def orphan_tracks(new_releases: DataFrame, audio_features: DataFrame,
                  track_details: DataFrame) -> DataFrame:
    """Stored rows missing their partner rows, one row per (id, problem)."""
    d = track_details.where(F.col("id").isNotNull()).select("id", "album_id")
    f = audio_features.where(F.col("id").isNotNull()).select("id")
    albums = new_releases.where(F.col("album_id").isNotNull()).select("album_id")
    no_features = d.join(f, "id", "left_anti").select(
        "id", F.lit("no_features").alias("problem"), "album_id")
    no_details = f.join(d.select("id"), "id", "left_anti").select(
        "id", F.lit("no_details").alias("problem"), F.lit(None).cast("string").alias("album_id"))
    unknown = d.join(albums, "album_id", "left_anti").select(
        "id", F.lit("unknown_album").alias("problem"), "album_id")
    return no_features.unionByName(no_details).unionByName(unknown).distinct()


def duplicate_recordings(track_details: DataFrame) -> DataFrame:
    """ISRC codes (trimmed, upper-cased) held by two or more track ids."""
    code = F.upper(F.regexp_replace(F.col("external_ids_isrc"), r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    rows = (track_details.where(F.col("id").isNotNull())
            .select(code.alias("isrc"), "id", "album_id")
            .where(F.col("isrc").isNotNull() & (F.col("isrc") != F.lit(""))))
    return (rows.groupBy("isrc")
            .agg(F.count_distinct("id").alias("track_count"),
                 F.count_distinct("album_id").alias("album_count"),
                 F.array_sort(F.collect_set("id")).alias("track_ids"))
            .where(F.col("track_count") >= 2))


def track_artist_credits(track_details: DataFrame) -> DataFrame:
    """One row per credited artist of each stored track, in text order."""
    names = pg_array_elements(F.col("artists"))
    return (track_details.select(F.col("id").alias("track_id"), "album_artists",
                                 F.posexplode(names).alias("pos", "artist_name"))
            .select("track_id", (F.col("pos") + 1).alias("position"), "artist_name",
                    F.coalesce(F.col("artist_name") == F.col("album_artists"), F.lit(False))
                    .alias("is_album_artist")))


def collaboration_components(track_details: DataFrame) -> DataFrame:
    """Artists grouped into connected components of co-credited tracks.

    Each track links its credited names to the track's smallest name (a
    star, not every pair), which keeps connectivity while the edge count
    stays linear in the credits."""
    credits = (track_artist_credits(track_details)
               .where(F.col("artist_name").isNotNull())
               .select("track_id", F.col("artist_name").alias("node")))
    hub = credits.groupBy("track_id").agg(F.min("node").alias("hub"))
    edges = (credits.join(hub, "track_id")
             .where(F.col("node") != F.col("hub"))
             .select(F.col("node").alias("src"), F.col("hub").alias("dst")))
    labels = connected_components(credits.select("node"), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (join_spread(labels, sizes, "label", labels.count())
            .select(F.col("node").alias("artist_name"), F.col("label").alias("component"),
                    "component_size"))


def artist_release_cadence(new_releases: DataFrame) -> DataFrame:
    """Album count, first and last release and median gap in days between
    consecutive distinct release dates, per artist id."""
    albums = new_releases.where(F.col("artist_id").isNotNull())
    summary = albums.groupBy("artist_id").agg(
        F.min("artist_name").alias("artist_name"),
        F.count(F.lit(1)).alias("albums"),
        F.count("release_date").alias("dated_albums"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"))
    dates = (albums.where(F.col("release_date").isNotNull())
             .select("artist_id", "release_date").distinct())
    gap = F.datediff("release_date", F.lag("release_date").over(
        Window.partitionBy("artist_id").orderBy("release_date")))
    gaps = (dates.select("artist_id", gap.alias("gap")).where(F.col("gap").isNotNull())
            .groupBy("artist_id").agg(F.median("gap").cast("double").alias("median_gap_days")))
    return summary.join(gaps, "artist_id", "left")


def approx_distinct_counts(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values of every column, in one pass.

    Each column feeds a HyperLogLog sketch with 2^``lg_k`` slots (relative
    standard error about 0.8% at 14; small counts are exact). Sketches are
    compact binary buffers merged per task and then across tasks. Columns
    of types the sketch does not take are counted by their text form, which
    is distinct exactly when the values are."""
    sketchable = ("string", "int", "bigint")

    def value(c: str):
        col = F.col(f"`{c}`")
        kind = df.schema[c].dataType.simpleString()
        return col if kind in sketchable else col.cast("string")

    one = df.agg(*[F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value(c), lg_k)),
                              F.lit(0)).alias(c) for c in df.columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"`{c}`").cast("double").alias("approx_distinct"))
                     for c in df.columns])
    return one.select(F.inline(rows))


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_feature_quantiles(audio_features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Percentiles 1, 25, 50, 75 and 99 of each feature from one pass of
    Greenwald-Khanna summaries (rank error at most n / ``accuracy``)."""
    aggs = [F.percentile_approx(no_nan(f), list(QUANTILES), accuracy).alias(f)
            for f in FEATURES]
    one = audio_features.agg(*aggs)
    names = ("p01", "p25", "p50", "p75", "p99")
    rows = F.array(*[F.struct(F.lit(f).alias("feature"),
                              *[F.col(f)[i].alias(n) for i, n in enumerate(names)])
                     for f in FEATURES])
    return one.select(F.inline(rows))


def top_artists(track_details: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` album artists with the most stored tracks. Counts are exact:
    a grouped count combines per task before the shuffle, so the hot
    compilation artist costs one row per task, and only the k best rows of
    each task meet at the end."""
    counts = (track_details.where(F.col("album_artists").isNotNull())
              .groupBy(F.col("album_artists").alias("artist"))
              .agg(F.count(F.lit(1)).cast("double").alias("approx_tracks")))
    best = top_k(counts, [F.col("approx_tracks").desc(), F.col("artist").asc()], k)
    return best.select(
        F.row_number().over(Window.orderBy(F.col("approx_tracks").desc(), F.col("artist")))
        .alias("rank"), "artist", "approx_tracks")


# Reference SQL (DuckDB dialect) over views named after the stored tables.

def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


_AVG_FEATURES = ", ".join(f"avg({_nn(f)}) AS avg_{f}" for f in FEATURES)

_BASELINE = """
SELECT d.album_name AS album, d.album_artists AS artist, d.name AS song_name,
       d.album_release_date AS release_date, f.id AS track_id,
       f.acousticness, f.danceability, f.energy, f.instrumentalness, f.liveness,
       f.loudness, f.speechiness, f.tempo, f.valence, d.popularity, f.extracted_at
FROM audio_features f JOIN track_details d ON f.id = d.id
"""

WEEKLY_TOP_RELEASES_SQL = """
WITH a AS (
  SELECT CAST(date_trunc('week', album_release_date) AS DATE) AS week_start, album_id,
         min(album_name) AS album_name, avg(popularity) AS score, count(*) AS track_count
  FROM track_details WHERE album_id IS NOT NULL AND album_release_date IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start
                                  ORDER BY score DESC NULLS LAST, album_id) AS rank FROM a)
SELECT week_start, CAST(rank AS INTEGER) AS rank, album_id, album_name, score, track_count
FROM r WHERE rank <= 10
"""

RELEASES_PER_WEEK_SQL = """
SELECT CAST(date_trunc('week', album_release_date) AS DATE) AS week_start,
       album_album_type AS album_type, count(DISTINCT album_id) AS albums,
       count(DISTINCT id) AS tracks
FROM track_details WHERE album_id IS NOT NULL AND album_release_date IS NOT NULL
GROUP BY 1, 2
"""

ARTIST_FEATURE_PROFILE_SQL = f"""
SELECT artist, count(*) AS track_count, {_AVG_FEATURES}
FROM ({_BASELINE}) b GROUP BY artist
"""

ALBUM_FEATURE_SUMMARY_SQL = f"""
SELECT d.album_id, min(d.album_name) AS album_name, count(*) AS tracks,
       avg(d.popularity) AS avg_popularity, {_AVG_FEATURES}
FROM track_details d JOIN audio_features f ON d.id = f.id
WHERE d.album_id IS NOT NULL GROUP BY d.album_id
"""

FEATURE_POPULARITY_CORR_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS feature,
       CASE WHEN regr_sxx(popularity, {_nn(f)}) = 0 OR regr_syy(popularity, {_nn(f)}) = 0
            THEN NULL
            ELSE regr_sxy(popularity, {_nn(f)})
                 / sqrt(regr_sxx(popularity, {_nn(f)}) * regr_syy(popularity, {_nn(f)})) END
         AS correlation,
       CAST(regr_count(popularity, {_nn(f)}) AS BIGINT) AS n
FROM ({_BASELINE}) b""" for f in FEATURES)

FEATURE_HISTOGRAMS_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {_nn(f)} AS v FROM audio_features" for f in FEATURES) + """),
s AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM v WHERE v IS NOT NULL GROUP BY feature),
b AS (SELECT s.feature, s.lo, s.hi, g.bin FROM s,
      LATERAL (SELECT unnest(CASE WHEN s.hi = s.lo THEN [0] ELSE range(0, 20) END) AS bin) g),
c AS (SELECT v.feature,
             CAST(CASE WHEN s.hi = s.lo THEN 0
                       ELSE least(floor((v.v - s.lo) / ((s.hi - s.lo) / 20.0)), 19) END AS INTEGER)
               AS bin, count(*) AS n
      FROM v JOIN s ON v.feature = s.feature WHERE v.v IS NOT NULL GROUP BY 1, 2)
SELECT b.feature, CAST(b.bin AS INTEGER) AS bin, b.lo + b.bin * ((b.hi - b.lo) / 20.0) AS lower,
       CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + (b.bin + 1) * ((b.hi - b.lo) / 20.0) END
         AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM b LEFT JOIN c ON b.feature = c.feature AND b.bin = c.bin
"""

INCOMPLETE_ALBUMS_SQL = """
WITH t AS (SELECT DISTINCT album_id, id FROM track_details
           WHERE album_id IS NOT NULL AND id IS NOT NULL),
f AS (SELECT DISTINCT id FROM audio_features WHERE id IS NOT NULL),
p AS (SELECT t.album_id, count(*) AS stored_tracks, count(f.id) AS with_features
      FROM t LEFT JOIN f ON t.id = f.id GROUP BY t.album_id),
j AS (SELECT n.album_id, n.album_name, n.total_tracks,
             coalesce(p.stored_tracks, 0) AS stored_tracks,
             coalesce(p.with_features, 0) AS with_features
      FROM new_releases n LEFT JOIN p ON n.album_id = p.album_id)
SELECT * FROM j
WHERE coalesce(stored_tracks < total_tracks, false) OR with_features < stored_tracks
"""

ORPHAN_TRACKS_SQL = """
SELECT DISTINCT id, 'no_features' AS problem, album_id FROM track_details d
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM audio_features f WHERE f.id = d.id)
UNION
SELECT DISTINCT id, 'no_details', CAST(NULL AS VARCHAR) FROM audio_features f
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM track_details d WHERE f.id = d.id)
UNION
SELECT DISTINCT id, 'unknown_album', album_id FROM track_details d
WHERE id IS NOT NULL AND (album_id IS NULL OR NOT EXISTS
      (SELECT 1 FROM new_releases n WHERE n.album_id = d.album_id))
"""

DUPLICATE_RECORDINGS_SQL = r"""
WITH r AS (SELECT upper(regexp_replace(external_ids_isrc, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
                    AS isrc,
                  id, album_id
           FROM track_details WHERE id IS NOT NULL)
SELECT isrc, count(DISTINCT id) AS track_count, count(DISTINCT album_id) AS album_count,
       list_sort(list(DISTINCT id)) AS track_ids
FROM r WHERE isrc IS NOT NULL AND isrc <> '' GROUP BY isrc HAVING count(DISTINCT id) >= 2
"""

ARTIST_RELEASE_CADENCE_SQL = """
WITH a AS (SELECT * FROM new_releases WHERE artist_id IS NOT NULL),
s AS (SELECT artist_id, min(artist_name) AS artist_name, count(*) AS albums,
             count(release_date) AS dated_albums, min(release_date) AS first_release,
             max(release_date) AS last_release FROM a GROUP BY artist_id),
d AS (SELECT DISTINCT artist_id, release_date FROM a WHERE release_date IS NOT NULL),
g AS (SELECT artist_id, release_date - lag(release_date) OVER
             (PARTITION BY artist_id ORDER BY release_date) AS gap FROM d),
m AS (SELECT artist_id, CAST(quantile_cont(gap, 0.5) AS DOUBLE) AS median_gap_days
      FROM g WHERE gap IS NOT NULL GROUP BY artist_id)
SELECT s.*, m.median_gap_days FROM s LEFT JOIN m ON s.artist_id = m.artist_id
"""

_MARKET_LISTS = """
WITH m AS (
  SELECT id, album_id,
         CASE WHEN json_valid(available_markets) AND json_type(available_markets) = 'ARRAY'
              AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(from_json(available_markets, '["JSON"]'))
                              AS e) WHERE json_type(e) <> 'VARCHAR' OR e IS NULL)
              THEN from_json(available_markets, '["VARCHAR"]') END AS t,
         CASE WHEN json_valid(album_available_markets)
              AND json_type(album_available_markets) = 'ARRAY'
              AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(from_json(album_available_markets,
                              '["JSON"]')) AS e) WHERE json_type(e) <> 'VARCHAR' OR e IS NULL)
              THEN from_json(album_available_markets, '["VARCHAR"]') END AS a
  FROM track_details)
"""

MARKET_AVAILABILITY_SQL = _MARKET_LISTS + """
SELECT market, count(DISTINCT id) AS track_count, count(DISTINCT album_id) AS album_count
FROM (SELECT id, album_id, unnest(list_distinct(t)) AS market FROM m WHERE t IS NOT NULL)
GROUP BY market
"""

MARKET_GAPS_SQL = _MARKET_LISTS + """,
g AS (SELECT id, album_id,
             list_sort(list_distinct(list_filter(a, lambda x: NOT list_contains(t, x)))) AS missing
      FROM m WHERE t IS NOT NULL AND a IS NOT NULL)
SELECT id, album_id, missing, CAST(len(missing) AS INTEGER) AS missing_count
FROM g WHERE len(missing) > 0
"""


def weekly_feature_trends(baseline: DataFrame) -> DataFrame:
    """Per Monday-to-Sunday release week of the dated baseline tracks: the
    track count, mean popularity and mean of each audio feature (NaN and
    NULL skipped), to follow how new releases sound week by week."""
    dated = baseline.where(F.col("release_date").isNotNull())
    return dated.groupBy(week_start(F.col("release_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("tracks"), F.avg("popularity").alias("avg_popularity"),
        *_feature_means())


WEEKLY_FEATURE_TRENDS_SQL = f"""
SELECT CAST(date_trunc('week', release_date) AS DATE) AS week_start, count(*) AS tracks,
       avg(popularity) AS avg_popularity, {_AVG_FEATURES}
FROM ({_BASELINE}) b WHERE release_date IS NOT NULL GROUP BY 1
"""


def explicit_share_by_week(track_details: DataFrame) -> DataFrame:
    """Tracks per Monday-to-Sunday release week and the share of explicit ones
    among those whose flag is known."""
    flag = F.lower("explicit")
    explicit, known = F.count_if(flag == "true"), F.count_if(flag.isin("true", "false"))
    return (track_details.where("album_release_date is not null")
            .groupBy(week_start(F.col("album_release_date")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("tracks"), explicit.alias("explicit_tracks"),
                 F.try_divide(explicit, known).alias("explicit_share")))


EXPLICIT_SHARE_BY_WEEK_SQL = """
SELECT CAST(date_trunc('week', album_release_date) AS DATE) AS week_start, count(*) AS tracks,
       count(*) FILTER (lower(explicit) = 'true') AS explicit_tracks,
       count(*) FILTER (lower(explicit) = 'true')
         / nullif(count(*) FILTER (lower(explicit) IN ('true', 'false')), 0) AS explicit_share
FROM track_details WHERE album_release_date IS NOT NULL GROUP BY 1
"""
