"""Whole results of corpus operators against plain Python versions."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from cadenza.llm import jaccard_join, licenses, mixing, secrets, shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_shards_equal_a_running_sum(documents):
    laid = sorted(((r.doc_id, zlib.crc32((r.text or "").encode()), len((r.text or "").encode()) + 1) for r in documents.collect()),
                  key=lambda r: (r[0] is not None, r))
    total, end, slots, expected = sum(r[2] for r in laid), 0, Counter(), []
    for doc_id, crc, size in laid:
        end += size
        shard = (2 * end - size) * 16 // (2 * total)
        expected.append((doc_id, size, crc, "bytes", shard, slots[shard], None))
        slots[shard] += 1
    found = shards.document_shards(documents).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_listed_secrets_equal_plain_patterns(spark):
    # All credentials below are made up for this test.
    parts = ["password", "PassWd", "secret", "Token", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", "AKIA", "ABCD1234", "EFGH567890",
             "0123456789abcdef", "deadbeef", "xY_/+.-", "é", "😀", "\n", "ſecret", "K"]
    rng = np.random.default_rng(12)
    texts = ["".join(rng.choice(parts, rng.integers(1, 25))) for _ in range(3000)] + ["", None]
    kinds = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
             ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]
    found = secrets.secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = [(m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(kinds)
                 for m in pattern.finditer(texts[row.doc_id] or "") if len(m[group]) >= least]
        listed = [f"{kinds[k][0]}:{start}:{end}" for start, k, end in sorted(spans)]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)], texts[row.doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest(), texts[row.doc_id]
        assert set(listed) - {""} <= set(row.spans.split(","))


def test_mix_equals_sorting_each_source(spark):
    rng = np.random.default_rng(13)
    rows = [(i, "w " * int(rng.integers(0, 40)), [None, "a", "b", "b", "b", "c", "é"][rng.integers(0, 7)]) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    draws = {r[0]: (r[1] % 2**52 + 0.5) / 2.0**52 for r in table.select(
        "doc_id", F.xxhash64(F.lit(17), F.xxhash64("doc_id"))).collect()}
    size = {i: len(text.split()) for i, text, _ in rows}
    members = defaultdict(list)
    for i, _, source in rows:
        members[source].append(i)
    names = sorted((s for s in members if s is not None)) + [None]
    whole = {s: sum(size[i] for i in members[s]) for s in names}
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, left, open_ = {}, sum(whole.values()), set(names)
    while True:  # share what is left, cap, and share the excess again
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 3 * whole[s]}
        if not full:
            break
        target |= {s: 3 * whole[s] for s in full}
        left, open_ = left - sum(3 * whole[s] for s in full), open_ - full
    target |= {s: level * weight[s] for s in open_}
    taken = {}
    for s in names:
        copies = math.floor(target[s] / whole[s] + 1e-12)
        rest, used = target[s] - copies * whole[s], 0
        for i in sorted(members[s], key=lambda i: draws[i] / (1 - draws[i]) / math.log(size[i] + 2)):
            used += size[i]
            taken[i] = size[i] * (copies + (rest > 0 and used - size[i] / 2 <= rest))
    found = mixing.mixed_documents(table).collect()
    assert {r.doc_id: r.taken for r in found} == taken
    source_of = {i: s for i, _, s in rows}
    assert all(math.isclose(r.target, target[source_of[r.doc_id]]) and r.source_size == whole[source_of[r.doc_id]] for r in found)


def test_inherited_licences_equal_a_walk_up_the_folders(spark, nothing):
    notices = {"MIT": "Released under the MIT License.", "Apache-2.0": "Licensed under the Apache License, Version 2.0."}
    rng = np.random.default_rng(14)
    files = {}
    for _ in range(400):
        folder = "/".join(rng.choice(["a", "b", "c"], rng.integers(0, 5)))
        kind, name = rng.choice(list(notices)), rng.choice(["x.py", "y.py", "LICENSE"], p=[0.5, 0.4, 0.1])
        files[f"{folder}/{name}".lstrip("/")] = notices[kind] if name == "LICENSE" or rng.random() < 0.1 else "code"
    named = {text: kind for kind, text in notices.items()}

    def walk(path):
        if files[path] in named:
            return named[files[path]], "notice", None
        while path:
            path = path.rpartition("/")[0]
            grant = files.get(f"{path}/LICENSE".lstrip("/"))
            if grant:
                return named[grant], "inherited", path
        return None, None, None

    rows = [(i, path, text, "x", 1) for i, (path, text) in enumerate(files.items())]
    rows.append(rows[0])
    # Columns named like results are ignored.
    table = spark.createDataFrame(rows, "doc_id long, path string, text string, license string, depth int")
    found = licenses.license_scan(table).collect()
    assert len(found) == len(rows)
    assert {r.path: (r.license, r.origin, r.from_dir) for r in found} == {path: walk(path) for path in files}
    assert licenses.license_scan(nothing.withColumn("path", F.col("source"))).count() == 0


def test_shingle_counters_add_up_beyond_a_byte(spark):
    part = np.zeros(jaccard_join.PART, np.uint8)
    part[[3, 9]] = 200, 1
    rows = spark.createDataFrame([(2, bytearray(part.tobytes()))] * 6 + [(None, None)], "part int, counters binary").coalesce(1)
    common = jaccard_join.rarity(rows)
    at = 2 * jaccard_join.PART
    assert common[at + 3] == int(2 * math.log2(1201)) and common[at + 9] == int(2 * math.log2(7)) and not common[:at].any()
