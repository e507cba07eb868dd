"""Corpus operators against plain versions of what they compute."""

import math
import os
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose
from cadenza.llm import (common, context_tree, jaccard_join, language_id, licenses, mixing, multi_index, pieces,
                         secrets, shards, textarrays)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_shards_are_contiguous_balanced_and_gapless(documents, nothing):
    rows = shards.document_shards(documents, 4).toPandas()
    assert len(rows) == documents.count()
    assert rows.groupby("shard")["size"].sum().sum() == sum(len((r.text or "").encode()) + 1 for r in documents.collect())
    for _, part in rows.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    ids = rows[rows.doc_id.notna()].sort_values(["shard", "slot"])
    assert list(ids["doc_id"]) == sorted(ids["doc_id"])
    assert shards.document_shards(nothing).count() == 0


def test_shard_sizes_are_near_equal(spark):
    rows = spark.range(1000).selectExpr("id doc_id", "repeat('x', cast(id % 7 as int)) text")
    sizes = shards.document_shards(rows, 8).groupBy("shard").sum("size").toPandas()["sum(size)"]
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 14


def test_a_small_last_row_stays_in_the_last_shard(spark):
    rows = spark.createDataFrame([(i, 3_000_000_000) for i in range(10)] + [(10, 1500)], "doc_id long, n long")
    placed = shards.byte_shards(rows, rows["n"], ["doc_id"], 16).toPandas().set_index("doc_id")["shard"]
    assert placed[10] == 15 and placed.between(0, 15).all()


def test_context_tree_of_depth_one_matches_its_definition():
    grams, counts = np.array([0x6162, 0x6163, 0x6262], np.uint64), np.array([3, 1, 2])
    tree = context_tree.Subtree(grams[:2], counts[:2], 1)
    assert np.allclose(tree.chances().reshape(-1, 8)[:, -1], [3.5 / 5, 1.5 / 5])  # b and c part in the last bit
    assert np.allclose(context_tree.kt_block(np.array([2.0]), np.array([1.0])), np.log(1 / 16))


def test_gammas_of_small_and_large_counts():
    counts = np.array([[0.0, 7.0], [65_535.0, 65_536.0], [1e9, 3e6]])
    expected = [[math.lgamma(x + 0.5) for x in row] for row in counts]
    assert np.allclose(context_tree.count_gamma(counts, 0.5), expected, rtol=1e-12)


def test_text_scores_match_a_plain_word_model(documents, nothing):
    rows = documents.collect()
    trains = {r.doc_id: r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 7 != 2 for r in rows}
    counts = Counter(w for r in rows if trains[r.doc_id] for w in [*WORD.findall(lower(r.text)), None])
    total, kinds = sum(counts.values()), len(counts)
    texts = {r.doc_id: lower(r.text) for r in rows}
    scored = context_tree.document_scores(documents).collect()
    assert len(scored) == len(rows)
    for row in scored:
        words = [*WORD.findall(texts[row.doc_id]), None]
        assert (row.n_tokens, row.train_tokens) == (len(words), total)
        assert row.n_known == sum(counts[w] > 0 for w in words)
        assert row.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in words), abs=1e-4)
        assert row.score < 0
    assert context_tree.document_scores(nothing).count() == 0


def test_context_tree_of_seven_bytes_matches_its_definition(spark):
    texts = ["the old harbour", "the old tower", "another old harbour", "the harbour"]
    seen, longer = defaultdict(lambda: [0, 0]), defaultdict(set)

    def decisions(text):
        data = bytes(7) + text.encode() + b"\0"
        for i in range(7, len(data)):
            for k in range(7, -1, -1):
                yield data[i - 7:i], (256 | data[i]) >> (k + 1), data[i] >> k & 1

    for i, text in enumerate(texts):
        for context, node, bit in decisions(text):
            for d in range(8):
                seen[context[7 - d:], node][bit] += i < 3
                if d:
                    longer[context[8 - d:], node].add(context[7 - d:])

    @lru_cache(None)
    def weights(context, node):
        a, b = seen[context, node]
        own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
        if len(context) == 7:
            return own, 1.0
        whole = np.logaddexp(own, sum(weights(c, node)[0] for c in longer[context, node])) - math.log(2)
        return whole, math.exp(own - math.log(2) - whole)

    def chance(context, node, bit):
        mixed = 0.0
        for d in range(7, -1, -1):
            counts, share = seen[context[7 - d:], node], weights(context[7 - d:], node)[1]
            mixed = share * (counts[bit] + 0.5) / (sum(counts) + 1) + (1 - share) * mixed
        return mixed

    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in context_tree.text_scores(table, table["doc_id"] < 3).collect():
        assert row.score == pytest.approx(sum(math.log10(chance(*x)) for x in decisions(texts[row.doc_id])), abs=1e-6)


def test_languages_are_told_apart_on_unseen_texts(spark, documents, nothing):
    kinds = {"aa": "bada gola rima tuna", "bb": "skrt plng vrst zchw"}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(kinds[k].split(), 12)), k) for i in range(200) for k in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.document_languages(table).where("held_out").join(table, "doc_id").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.95 and found["score"].between(0, 1).all()
    odd = {r.doc_id: r for r in language_id.document_languages(documents).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (103, 104, 105))
    assert language_id.document_languages(nothing).count() == 0


def test_language_weights_cover_all_labelled_documents(documents, monkeypatch):
    usable = documents.where("text is not null and lang is not null")
    plain = np.zeros(language_id.BUCKETS + 1)
    for row in usable.collect():
        plain[np.unique(language_id.character_ngrams([row.text])[0])] += 1
    given = {}
    monkeypatch.setattr(language_id, "train", lambda texts, labels, **more: given.update(more, sample=len(texts)))
    language_id.fit_languages(documents, rows_per_language=5)
    frequency, total = given["spread"]
    assert total == usable.count() > given["sample"]
    assert (frequency[:-1] == plain[:-1]).all()


def test_pieces_equal_the_library(documents, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for row in pieces.encode_texts(documents, path).collect():
        assert row.ids == model.encode(texts[row.doc_id])
        assert row.decoded == model.decode(row.ids)
    with open(path, "rb") as f:
        encoder = pieces.ChunkEncoder(f.read(), max_words=2)
    for text in ("", " ", "  ", "a ", "a  ", " a", "x\ty\n z", "▁a", "a▁ b"):
        assert encoder.encode([text, "next"])[0].tolist() == model.encode(text) + model.encode("next")
    assert pieces.encode_texts(nothing, path).count() == 0


def test_licences_are_matched_and_inherited(spark, nothing):
    files = [(1, "r/LICENSE", "Licensed under the Apache License, Version 2.0."), (2, "r/a/b/x.py", "code"),
             (3, "r/a/LICENSE", "Released under the MIT License."), (4, "r/y.py", None), (5, "q/z.py", "code"),
             (6, "r/a/w.py", "# This work is licensed under the GNU General Public License, version 3."), (7, None, "")]
    found = {r.doc_id: (r.license, r.origin, r.from_dir) for r in licenses.license_scan(
        spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert found[2] == ("MIT", "inherited", "r/a") and found[4] == ("Apache-2.0", "inherited", "r")
    assert found[6] == ("GPL-3.0", "notice", None) and found[5] == found[7] == (None, None, None)


def test_full_texts_headers_and_identifiers_are_licences(spark):
    texts = {t[0]: t[1] for t in licenses.templates() if len(t[1]) > 800}
    gnu = ["This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by",
           "the Free Software Foundation, either version 3 of the License, or", "(at your option) any later version."]
    cases = {f"{name}/LICENSE": (text.replace("Copyright (c)", "Copyright (c) 2020 Jane Doe\nAll rights reserved."), name) for name, text in texts.items()}
    cases |= {
        "untitled/LICENSE": (texts["MIT"].split("\n\n", 2)[2], "MIT"),
        "a.py": ("#!/usr/bin/python\n#\n" + "".join(f"# {x}\n" for x in gnu) + "#\nimport os\n", "GPL-3.0"),
        "b.c": ("/*\n" + "".join(f" * {x}\n" for x in texts["BSD-2-Clause"].split("\n")) + " */\nint main() {}\n", "BSD-2-Clause"),
        "c.js": ("// SPDX-License-Identifier: Apache-2.0\nlet x = 1", "Apache-2.0"),
        "d/COPYING": ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n", "GPL-3.0"),
        "e/LICENSE": ("A story of the sea and of the people in it, and of the licence that they took with the truth.", None),
        "BSD-3-Clause/x.py": ("code", "BSD-3-Clause")}
    rows = [(i, path, text) for i, (path, (text, _)) in enumerate(cases.items())]
    found = {r.path: r.license for r in licenses.license_scan(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {path: name for path, (_, name) in cases.items()}


# All credentials below are made up for these tests.
def test_marks_in_texts_are_encoded_as_the_library_does():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        encoder = pieces.ChunkEncoder(f.read())
    rng = np.random.default_rng(6)
    texts = ["".join(rng.choice(list("  ▁▁ab.é"), rng.integers(1, 9))) for _ in range(5000)]
    flat, bounds = encoder.encode(texts)
    assert [flat[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == encoder.model.encode(texts)


def test_secrets_are_found_and_masked(spark, documents, nothing):
    key = "AKIA" + "ABCDEFGH12345678"
    text = f'é😀 token: secret: "abcdefghijklmnop" password="Xy12Xy12Xy12" {key} 0123456789abcdef0'
    rows = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, row string")
    report = secrets.secret_report(rows).head()
    assert (report.n_assign, report.n_access, report.n_hex) == (1, 1, 1)
    at = text.index("password")
    assert report.spans.startswith(f"assign:{at}:")
    masked = secrets.redact_secrets(rows, secrets.fit_character_models(secrets.labelled_strings(rows))).head()
    assert masked.text == 'é😀 token: secret: "abcdefghijklmnop" [SECRET]" [SECRET] [SECRET]' and masked.row == "x"
    assert secrets.secret_report(documents).count() == documents.count()
    assert secrets.secret_report(nothing).count() == 0


def test_character_models_tell_random_strings(spark):
    rng = np.random.default_rng(2)
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    random = ["".join(rng.choice(letters, 24)) for _ in range(300)]
    plain = ["".join(rng.choice(["get", "user", "name", "list", "index", "value"], 6)) for _ in range(300)]
    ratios = secrets.fit_character_models(spark.createDataFrame(
        [(w, True) for w in random[:200]] + [(w, False) for w in plain[:200]], "word string, random boolean"))
    rows = spark.createDataFrame(list(enumerate(random[200:] + plain[200:])), "doc_id long, text string")
    found = {r.row.doc_id: len(r.spans) for r in secrets.find_secrets(rows, ratios).collect()}
    assert sum(found[i] for i in range(100)) >= 95 and sum(found[i] for i in range(100, 200)) <= 5


def test_unlisted_keys_are_found_in_the_table_that_trains_the_models(spark, documents):
    rng = np.random.default_rng(3)
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    keys = ["ghp_" + "".join(rng.choice(letters, 36)) for _ in range(300)]  # made up
    plain = ["-" * 40, "the_quick_brown_fox_jumps", "overtheharbourtower", "=" * 20]
    rows = spark.createDataFrame([(1000 + i, f"the key {w} opens it") for i, w in enumerate(keys + plain)], "doc_id long, text string")
    table = documents.select("doc_id", "text").unionByName(rows)
    found = {r.doc_id: r.n_random for r in secrets.secret_report(table).collect()}
    assert sum(found[1000 + i] for i in range(300)) >= 297
    assert not any(n for i, n in found.items() if i is None or i < 1000 or i >= 1300)
    masked = secrets.redact_secrets(table, secrets.fit_character_models(secrets.labelled_strings(table)))
    assert masked.where("text = 'the key [SECRET] opens it'").count() >= 297


def test_names_dates_and_numbers_are_not_keys(spark, documents):
    rng = np.random.default_rng(5)
    parts = ("quick sort duplicates apache catalyst optimizer harbour invoices customer billing weather forecast kernel "
             "scheduler tensor gradient checkout basket shipping payroll employee vehicle insurance chapter paragraph").split()
    plain = ["org/apache/spark/sql/catalyst", "MAX_CONNECTION_POOL_SIZE", "test_quick_sort_with_duplicates", "+49-170-1234567-89"]
    for join in ("_".join, "-".join, "/".join, lambda w: "_".join(w).upper(), lambda w: "".join(x.capitalize() for x in w)):
        plain += [join(list(rng.choice(parts, 3))) for _ in range(35)]
    plain += [f"2024-{m:02}-17-2025-{m:02}-03" for m in range(1, 13)] + [str(10**17 // n) for n in range(3, 15)]
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    keys = ["".join(rng.choice(letters, 32)) for _ in range(200)]  # made up
    rows = spark.createDataFrame([(1000 + i, f"see {w} here") for i, w in enumerate(plain + keys)], "doc_id long, text string")
    found = {r.doc_id - 1000 for r in secrets.secret_report(documents.select("doc_id", "text").unionByName(rows)).where("n_random > 0").collect()}
    wrong = [w for i, w in enumerate(plain) if i in found]
    assert len(wrong) <= 0.02 * len(plain), wrong
    assert sum(len(plain) + i in found for i in range(200)) >= 190


def test_nearest_vectors_reach_nine_tenths(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 16)).astype(np.float32)
    x[20] *= 3
    x[7], x[8] = x[20], x[20]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16)]
    found = defaultdict(list)
    for r in multi_index.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    scores = x.astype(float) @ x.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    hits = sum(len(set(found[q]) & set(np.argsort(-scores[q], kind="stable")[:20])) for q in range(0, 3000, 20))
    assert hits >= 0.9 * 20 * 150 and set(found) == set(range(0, 3000, 20))
    assert found[20][:2] == [7, 8]
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0])], "vec_id long, embedding array<double>")
    assert [r.vec_id for r in multi_index.nearest_vectors(few).collect()] == [1]
    assert multi_index.nearest_vectors(few.limit(0)).count() == 0


def groups(texts: dict) -> dict:
    """Near-duplicate groups by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[b] < label[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_equal_all_pairs(spark, documents, nothing):
    texts = {r.doc_id: r.text for r in documents.where("doc_id is not null").collect()}
    found = {r.doc_id: r.component_id for r in jaccard_join.document_groups(documents).collect()}
    assert found.pop(None) is None and found == groups(texts)
    assert jaccard_join.document_groups(nothing).count() == 0


def test_different_texts_of_one_id_are_kept(spark):
    texts = ["a first text about the harbour", "quite another one about seven wizards"]
    rows = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (1, texts[0]), (2, texts[0])], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, rows, "").collect()
    assert sorted(tuple(r) for r in kept) == [(1, texts[0]), (1, texts[1])]


def test_large_regions_are_joined_exactly(spark):
    rng = np.random.default_rng(9)
    rows = {}
    for i in range(150):  # variants of one text, near its limit of similarity
        words = [f"w{k}" for k in range(120)]
        for at in rng.choice(120, rng.integers(0, 7), replace=False):
            words[at] = f"e{rng.integers(0, 30)}"
        rows[i] = " ".join(words)
    table = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard_join.document_groups(table).collect()} == groups(rows)


def test_texts_that_share_a_passage_are_not_compared_in_blocks(spark, monkeypatch):
    passage = " ".join(f"shared{i}" for i in range(40))
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(70)) + (f" {passage}" if i < 160 else "")) for i in range(240)]
    rows += [(1000 + i, rows[i][1] + " more") for i in range(0, 240, 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    rarity, written = jaccard_join.rarity, jaccard_join.written
    calls, blocked = [], []

    def blind_at_first(described):  # as counters are that a large corpus has filled
        calls.append(1)
        return rarity(described) * (len(calls) > 1)

    def watched(df, purpose):
        df = written(df, purpose)
        if purpose == "region-members":
            blocked.append(df.count())
        return df

    monkeypatch.setattr(jaccard_join, "rarity", blind_at_first)
    monkeypatch.setattr(jaccard_join, "written", watched)
    described = written(jaccard_join.describe_sets(table), "shingle-sets")
    links = jaccard_join.near_links(table, described, leaf=8, block=8)
    assert links.selectExpr("least(src, dst)", "greatest(src, dst)").distinct().count() == 6
    assert sum(blocked) == 0


def test_shingling_takes_little_memory(monkeypatch):
    monkeypatch.setattr(textarrays, "_powers", [])
    batch = pa.record_batch({"text": [" ".join(f"w{i * j}" for j in range(500)) for i in range(1200)]})
    tracemalloc.start()
    for piece in textarrays.slices(batch, "text", jaccard_join.SLICE):
        textarrays.shingle_sets(piece.column("text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 << 20


def test_written_tables_leave_no_shuffle_files(spark, monkeypatch):
    def shuffles():
        folders = [str(f) for f in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()]
        return {f for folder in folders for _, _, files in os.walk(folder) for f in files if f.startswith("shuffle_")}

    settings = ["spark.sql.classic.shuffleDependency.fileCleanup.enabled", "spark.sql.execution.arrow.maxRecordsPerBatch"]
    before, user = shuffles(), [spark.conf.get(name) for name in settings]
    table = common.written(spark.range(5000).groupBy((F.col("id") % 700).alias("k")).count(), "counts")
    for _ in range(50):  # executors remove the files a moment later
        if not shuffles() - before:
            break
        time.sleep(0.1)
    assert not shuffles() - before and table.count() == 700
    assert [spark.conf.get(name) for name in settings] == user


def test_counted_keys_are_merged_in_little_memory():
    rng = np.random.default_rng(4)
    held = [(np.unique(rng.integers(0, 1 << 40, 300_000, np.uint64)), np.int32(i)) for i in range(10)]
    held = [(keys, np.full(len(keys), i)) for keys, i in held] + [(np.arange(5, dtype=np.uint64), np.ones(5, np.int32))]
    tracemalloc.start()
    sizes = [len(keys) for keys, _ in context_tree.merged(held, 24, 1 << 17)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 << 20 and len(sizes) > 10
    found = list(context_tree.merged(held, 24, 1 << 17))
    keys, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
    assert (np.concatenate([k for k, _ in found]) == keys).all()
    assert (np.concatenate([n for _, n in found]) == np.bincount(at, np.concatenate([n for _, n in held]))).all()
    assert all(a[-1] >> np.uint64(24) < b[0] >> np.uint64(24) for (a, _), (b, _) in zip(found, found[1:]))


def test_values_of_a_block_are_found_in_little_memory():
    rng = np.random.default_rng(5)
    made_up = [" ".join(map(str, rng.integers(0, 1 << 20, 1000))) for _ in range(1200)]
    batch = pa.record_batch({"text": made_up})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    texts = pa.table({"block": [0], "rows": [sink.getvalue().to_pybytes()]})
    found, rows = (textarrays.word_hashes(*textarrays.text_bytes(batch["text"]))[0], context_tree.text_grams(batch["text"], 7)[0]), []
    for kind in (context_tree.WORD, context_tree.GRAM):
        keys = np.unique(found[kind])
        rows.append({"kind": kind, "part": 0, "size": len(keys), "values": context_tree.packed((keys >> np.uint64(1)).astype(np.int64))})
    table, size = pa.Table.from_pylist(rows), sum(map(len, made_up))
    tracemalloc.start()
    ends = [0, 0]
    for _, *both in context_tree.valued(texts, table, 7):
        for kind, (values, _) in enumerate(both):
            begin, ends[kind] = ends[kind], ends[kind] + len(values)
            assert (values == found[kind][begin:ends[kind]] >> np.uint64(1)).all()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ends == [len(found[0]), size + len(made_up)] and peak < 30 * size


def test_block_links_connect_near_members_only():
    sets = [np.arange(100), np.arange(5, 105), np.arange(500, 600)]
    table = pa.table({"side": [0, 0, 0, 1, 1, 1], "node": [1, 2, 3] * 2, "shingles": [s.tolist() for s in sets] * 2})
    assert {tuple(r.values()) for r in jaccard_join.link_blocks(table).to_pylist()} == {(1, 2)}


def test_mix_reaches_targets_and_repeats(documents, nothing):
    mix = mixing.mixed_documents(documents).toPandas()
    assert (mix["taken"] <= 3 * mix["size"]).all()
    assert sorted(map(str, mix["taken"])) == sorted(map(str, mixing.mixed_documents(documents).toPandas()["taken"]))
    assert mixing.mixed_documents(nothing).count() == 0


def test_capped_sources_pass_their_rest_on(spark):
    rows = [(i, "w " * 10, s) for i, s in enumerate(["a"] * 100 + ["b"] * 500 + ["c"] * 400 + [None] * 50)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mixed_documents(table).join(table, "doc_id").toPandas()
    by = mix.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    # 10,500 words: a and the NULL source are capped at 3 times their size.
    assert by["target"].round().tolist() == [3000, 4000, 2000, 1500]
    assert (abs(by["taken"] - by["target"]) <= 10).all()
    assert mixing.apply_mix(table, mixing.mixed_documents(table)).count() == mix["copies"].sum()


def test_pipeline_keeps_clean_documents(spark, documents, tmp_path):
    key = "AKIA" + "ABCDEFGH12345678"  # made up
    extra = spark.createDataFrame([(300, f"{prose(9, 40)} {key} {prose(8, 40)}", "en", "s0", 1, 0)], documents.schema)
    docs = documents.unionByName(extra).withColumn("lang_pred", documents["source"]).withColumn("lang_score", documents["row"])
    docs.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert {100, 101} & set(texts) == {100} and 102 not in texts and 103 not in texts
    assert "[SECRET]" in texts[300] and key not in texts[300]
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in tokens} == set(texts) and all(r.ids for r in tokens)
    assert corpus_pipeline.STAGES[3][1](spark, docs.limit(0), "").count() == 0
