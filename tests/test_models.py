import math
import random

import pytest
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.operators.neighbours import k_nearest, tree_leaves


def _brute(points, k):
    out = {}
    for a, va in points:
        ds = sorted((math.dist(va, vb), b) for b, vb in points if b != a)
        out[a] = [(b, d) for d, b in ds[:k]]
    return out


@pytest.mark.parametrize("seed,n,dims", [(1, 60, 9), (2, 200, 9), (3, 7, 2), (4, 40, 9)])
def test_k_nearest_is_exact(spark, seed, n, dims):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        centre = (i % 3) * 5.0  # three clusters and some lonely points
        scale = 10.0 if i % 11 == 0 else 1.0
        pts.append((f"a{i:03d}", [centre + rnd.gauss(0, scale) for _ in range(dims)]))
    df = spark.createDataFrame(pts, "name string, vec array<double>")
    got = {}
    for r in k_nearest(df, 5).collect():
        got.setdefault(r.name, []).append((r["rank"], r.neighbour, r.distance))
    want = _brute(pts, 5)
    assert set(got) == set(want)
    for a, rows in got.items():
        rows.sort()
        assert [b for _, b, _ in rows] == [b for b, _ in want[a]]
        assert all(math.isclose(d, w) for (_, _, d), (_, w) in zip(rows, want[a]))


def test_k_nearest_ties_by_name(spark):
    df = spark.createDataFrame([("c", [0.0]), ("a", [1.0]), ("b", [-1.0]), ("d", [2.0])],
                               "name string, vec array<double>")
    got = [(r["rank"], r.neighbour) for r in k_nearest(df, 2).where("name = 'c'").collect()]
    assert sorted(got) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_popularity_model_beats_the_mean(spark, request, which):
    out = jobs.popularity_model(spark, request.getfixturevalue(which))
    stats = out.agg(F.avg((F.col("predicted") - F.col("popularity")) ** 2).alias("mse"),
                    F.var_pop("popularity").alias("var")).first()
    assert stats.mse <= 0.97 * stats.var


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hit_classifier_auc(spark, request, which):
    rows = jobs.hit_classifier(spark, request.getfixturevalue(which)).collect()
    pos = [r.probability for r in rows if r.hit]
    neg = [r.probability for r in rows if not r.hit]
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) >= 0.55


def test_similar_artists_shape(spark, sf001):
    rows = jobs.similar_artists(spark, sf001).collect()
    per = {}
    for r in rows:
        per.setdefault(r.artist, []).append(r["rank"])
        assert r.artist != r.neighbour
    assert all(sorted(v) == [1, 2, 3, 4, 5] for v in per.values())


def test_k_nearest_stays_exact_in_a_dense_cluster(spark):
    rnd = random.Random(11)
    pts = [(f"d{i:03d}", [rnd.gauss(0, 0.01) for _ in range(9)]) for i in range(150)]
    pts += [(f"s{i:03d}", [rnd.gauss(0, 5.0) for _ in range(9)]) for i in range(40)]
    df = spark.createDataFrame(pts, "name string, vec array<double>")
    got = {}
    for r in k_nearest(df, 5).collect():
        got.setdefault(r.name, []).append((r["rank"], r.neighbour))
    want = _brute(pts, 5)
    assert {a: [b for _, b in sorted(v)] for a, v in got.items()} == {
        a: [b for b, _ in w] for a, w in want.items()}


@pytest.mark.parametrize("copies", [1, 4])
def test_candidates_stay_bounded_and_recall_high(spark, copies):
    rnd = random.Random(5)
    pts = [(f"a{i:04d}", [rnd.gauss(0, 1) for _ in range(9)]) for i in range(600 * copies)]
    df = spark.createDataFrame(pts, "name string, vec array<double>")
    sizes = tree_leaves(df, 16, 128, "name", "vec").groupBy("tree", "node").count()
    assert sizes.agg(F.max("count")).first()[0] <= 140
    got = {(r.name, r.neighbour) for r in k_nearest(df, 5, leaf=128).collect()}
    asked = rnd.sample(pts, 200)
    hits = 0
    for name, vec in asked:
        near = sorted((math.dist(vec, v), n) for n, v in pts if n != name)[:5]
        hits += sum((name, n) in got for _, n in near)
    assert len(got) == 5 * len(pts) and hits >= 0.9 * 5 * len(asked)
