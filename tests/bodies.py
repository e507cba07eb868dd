"""Builders of API response bodies for tests. All names, ids and values are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

SCHEMA = ("endpoint string, request_key string, fetched_at timestamp_ntz, "
          "landed_at timestamp_ntz, body string")


def artist(aid: str, name: str) -> dict:
    return {"external_urls": {"web": f"https://example.test/artist/{aid}"},
            "href": f"https://example.test/artists/{aid}", "id": aid, "name": name,
            "type": "artist", "uri": f"test:artist:{aid}"}


def album(aid: str, name: str | None, date: str = "2024-10-02", total: int = 2,
          artists: list | None = None) -> dict:
    return {"album_type": "album", "artists": artists if artists is not None else
            [artist("ar1", "Test Artist")], "available_markets": ["US", "DE"],
            "external_urls": {"web": f"https://example.test/album/{aid}"},
            "href": f"https://example.test/albums/{aid}", "id": aid,
            "images": [{"height": 64, "url": "https://example.test/img.png", "width": 64}],
            "name": name, "release_date": date,
            "release_date_precision": "day" if len(date) == 10 else "year",
            "total_tracks": total, "type": "album", "uri": f"test:album:{aid}"}


def track(tid: str, name: str, alb: dict, popularity: int = 50) -> dict:
    return {"album": alb, "artists": alb["artists"], "available_markets": ["US"],
            "disc_number": 1, "duration_ms": 200000, "explicit": False,
            "external_ids": {"isrc": f"TEST{tid}"},
            "external_urls": {"web": f"https://example.test/track/{tid}"},
            "href": f"https://example.test/tracks/{tid}", "id": tid, "is_local": False,
            "name": name, "popularity": popularity, "preview_url": None, "track_number": 1,
            "type": "track", "uri": f"test:track:{tid}"}


def features(tid: str, energy: float = 0.5) -> dict:
    return {"danceability": 0.5, "energy": energy, "key": 5, "loudness": -7.0, "mode": 1,
            "speechiness": 0.05, "acousticness": 0.1, "instrumentalness": 0.0,
            "liveness": 0.1, "valence": 0.4, "tempo": 120.0, "type": "audio_features",
            "id": tid, "uri": f"test:track:{tid}", "track_href": "x", "analysis_url": "y",
            "duration_ms": 200000, "time_signature": 4}


def feed(albums: list[dict]) -> dict:
    return {"albums": {"items": albums, "limit": 20, "next": None, "offset": 0,
                       "previous": None, "total": len(albums)}}


def listing(tracks: list[tuple[str, str]]) -> dict:
    return {"items": [{"id": t, "name": n, "track_number": i + 1, "disc_number": 1}
                      for i, (t, n) in enumerate(tracks)], "total": len(tracks)}


def row(endpoint: str, key: str, at: dt.datetime, body, landed: dt.datetime | None = None):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (endpoint, key, at, landed or at, text)
