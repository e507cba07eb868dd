"""Queries without a SQL statement, checked against plain-Python versions
over the sf0.01 and odd tables."""

import json
import math
import unicodedata
from collections import defaultdict

import pandas as pd
import pytest

from cadenza import jobs


def _pg_array(text):
    """Plain parser of PostgreSQL array-literal text; None when malformed."""
    if text is None or len(text) < 2 or text[0] != "{" or text[-1] != "}":
        return None
    body, out, i = text[1:-1], [], 0
    if body == "":
        return []
    while i <= len(body):
        if i < len(body) and body[i] == '"':
            j, buf = i + 1, []
            while j < len(body) and body[j] != '"':
                if body[j] == "\\":
                    j += 1
                    if j >= len(body):
                        return None
                buf.append(body[j])
                j += 1
            if j >= len(body):
                return None
            out.append("".join(buf))
            i = j + 1
        else:
            j = i
            while j < len(body) and body[j] not in ',"\\{}':
                j += 1
            if j == i or (j < len(body) and body[j] != ","):
                return None
            word = body[i:j]
            out.append(None if word == "NULL" else word)
            i = j
        if i == len(body):
            break
        if body[i] != ",":
            return None
        i += 1
        if i == len(body):
            return None
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_credits_match_python_parser(spark, request, which):
    folder = request.getfixturevalue(which)
    td = pd.read_parquet(f"{folder}/track_details.parquet")
    want = set()
    for tid, text, album_artist in zip(td["id"], td["artists"], td["album_artists"]):
        for pos, name in enumerate(_pg_array(text) or [], start=1):
            want.add((tid, pos, name, name is not None and name == album_artist))
    got = {tuple(r) for r in jobs.track_artist_credits(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_components_match_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    td = pd.read_parquet(f"{folder}/track_details.parquet")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for text in td["artists"]:
        names = [n for n in (_pg_array(text) or []) if n is not None]
        for n in names:
            parent.setdefault(n, n)
        for a, b in zip(names, names[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    want = {(n, min(g), len(g)) for g in groups.values() for n in g}
    got = {tuple(r) for r in jobs.collaboration_components(spark, folder).collect()}
    assert got == want


def _valid_tracks(responses):
    out = []
    for r in responses.itertuples():
        if r.endpoint != "track" or r.body is None:
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(body, dict) and "error" not in body and body.get("id") == r.request_key:
            out.append(body)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_name_variants_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    nr = pd.read_parquet(f"{folder}/new_releases.parquet")
    pairs = {(a, n) for a, n in zip(nr["artist_id"], nr["artist_name"])
             if a is not None and n is not None}
    for body in _valid_tracks(pd.read_parquet(f"{folder}/responses.parquet")):
        for art in (body.get("artists") or []) + ((body.get("album") or {}).get("artists") or []):
            if art.get("id") is not None and art.get("name") is not None:
                pairs.add((art["id"], art["name"]))
    names = defaultdict(set)
    for a, n in pairs:
        names[a].add(n)

    def norm(s):
        return unicodedata.normalize("NFC", s).casefold().strip()

    want = {(a, tuple(sorted(ns, key=lambda s: s.encode())), len(ns),
             len({norm(n) for n in ns}) == 1) for a, ns in names.items() if len(ns) > 1}
    got = {(r.artist_id, tuple(r.names), r.variants, r.same_when_normalised)
           for r in jobs.artist_name_variants(spark, folder).collect()}
    assert got == want


def test_similar_artists_match_brute_force(spark, sf001):
    from cadenza.schemas import FEATURES
    af = pd.read_parquet(f"{sf001}/audio_features.parquet")
    td = pd.read_parquet(f"{sf001}/track_details.parquet")
    b = af.merge(td[["id", "album_artists"]], on="id").dropna(subset=list(FEATURES))
    for f in FEATURES:
        sd = b[f].std(ddof=0)
        b[f] = (b[f] - b[f].mean()) / sd if sd > 0 else 0.0
    b = b.dropna(subset=["album_artists"])
    g = b.groupby("album_artists")
    vec = g[list(FEATURES)].mean()[g.size() >= 5]
    want = {}
    for a in vec.index:
        ds = sorted((math.dist(vec.loc[a], vec.loc[o]), o.encode(), o)
                    for o in vec.index if o != a)
        want[a] = [o for _, _, o in ds[:5]]
    got = defaultdict(list)
    for r in jobs.similar_artists(spark, sf001).collect():
        got[r.artist].append((r["rank"], r.neighbour))
    assert {a: [n for _, n in sorted(v)] for a, v in got.items()} == want
