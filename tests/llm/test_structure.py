"""Periodic runs, conversation repair and multiset fingerprints against plain
versions of what they compute."""

import re
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadenza.llm import multiset_hash
from cadenza.llm.conversations import cheapest_edits, repair_conversations
from cadenza.llm.periodic_runs import collapse_runs, runs_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    """All runs, by comparing the words at every distance."""
    found, n = {}, len(words)
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(6, 4 * p):
                found.setdefault((i, j + p - i), p)  # the smallest period comes first
            i = max(j, i + 1)
    return sorted((start, length, p) for (start, length), p in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=60), max_size=4))
def test_runs_are_those_found_by_comparing_all_distances(texts):
    bounds = np.cumsum([0, *map(len, texts)])
    start, length, period = runs_of(np.array(sum(texts, []), np.uint64) * np.uint64(77) + np.uint64(5), bounds)
    want = [(a + s, n, p) for a, t in zip(bounds, texts) for s, n, p in plain_runs(t)]
    assert list(zip(start, length, period)) == want


def test_runs_in_texts(spark, documents, nothing):
    # Made-up texts with loops of one, three and forty words.
    looped = ["start " + "very " * 9 + "end", "a b c " * 5 + "a B", " ".join(f"w{i % 40}" for i in range(170)), "x x x x x"]
    rows = documents.select("doc_id", "text").unionByName(
        spark.createDataFrame([(200 + i, t) for i, t in enumerate(looped)], "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    found = collapse_runs(rows).collect()
    assert len(found) == rows.count()
    for row in found:
        words = WORD.findall(texts[row.doc_id])
        runs = [tuple(r) for r in row.runs]
        if len(words) < 2000:
            assert runs == plain_runs(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    by_id = {r.doc_id: r.collapsed for r in found}
    assert by_id[200] == "start very end" and by_id[201] == "a b c B" and by_id[203] == "x x x x x"
    assert collapse_runs(nothing).count() == 0


def plain_edits(turns):
    """The cheapest edits, by trying all of them from the end backwards."""
    pattern = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def rest(at, last, inserted):
        options = [(0, "")] if at == len(turns) and last in ("", "a") else []

        def take(letter, cost, state):
            options.append((cost + state[0], letter + state[1]))

        free = "a" if last == "u" else "u"
        if inserted < 2:
            take("I", 3, rest(at, free, inserted + 1))
        if at < len(turns):
            turn = turns[at]
            take("D", 4, rest(at + 1, last, 0))
            if turn != "x":
                extra = 3 if turn.isupper() else 0
                take("R", 3 + extra, rest(at + 1, free, 0))
                if turn.lower() in pattern[last]:
                    take("K", extra, rest(at + 1, turn.lower(), 0))
        return min(options, default=(10**9, ""))

    return rest(0, "", 0)


@settings(max_examples=500, deadline=None)
@given(st.text("suaoSUAOx", max_size=9))
def test_edits_are_the_cheapest_and_first(turns):
    assert cheapest_edits(turns) == plain_edits(turns)


def test_conversations_are_repaired(spark):
    # Made-up chat turns, each conversation with other faults.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
            (2, 0, "system", "Be kind."), (2, 1, "assistant", "Well."), (2, 5, "user", " "), (2, None, "tool", "12."),
            (3, 0, "user", "Yes?"), (3, 0, "user", "Yes?"), (3, 1, "assistant", "no end"),
            (4, 2, None, None)]
    turns = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert (got[1].cost, got[1].audit) == (0, "KK")
    assert [tuple(t) for t in got[1].repaired] == [("user", "Hi."), ("assistant", "Hello!")]
    assert (got[2].gaps, got[2].blank, got[2].illegal) == (3, 1, 2)
    assert (got[3].duplicate, got[3].truncated, got[3].cost, got[3].audit) == (1, 1, 7, "KDK")
    assert (got[4].gaps, got[4].blank, got[4].audit, got[4].repaired) == (0, 1, "D", [])
    assert repair_conversations(turns.limit(0)).count() == 0


def sketches(spark, *texts):
    return spark.createDataFrame([(*texts,)], ", ".join(f"t{i} string" for i in range(len(texts)))).select(
        *[multiset_hash.fingerprint(F.col(f"t{i}")).alias(f"f{i}") for i in range(len(texts))])


def test_fingerprints_ignore_the_order_of_lines_only(spark):
    got = sketches(spark, "one. two\nthree", "three\none. two", "one.\n two\nthree", "one. two\nthree\n", None, "").first()
    assert got.f0 == got.f1 and got.f4 == got.f5
    assert len({tuple(f) for f in got}) == 4


def test_fingerprints_follow_edits(spark):
    old, new = "\n".join(f"line {i}" for i in range(50)), "\n".join(f"line {i}" for i in range(10, 50))
    rows = sketches(spark, old, new).withColumn("gone", multiset_hash.fingerprint_of(F.expr("transform(sequence(0, 9), i -> '\\nline ' || i)")))
    row = rows.select((multiset_hash.removed(F.col("f0"), F.col("gone")) == F.col("f1")).alias("less"),
                      (multiset_hash.merged(F.col("f1"), F.col("gone")) == F.col("f0")).alias("more")).first()
    assert row.less and row.more


@pytest.mark.parametrize("common", [0, 100, 300, 400])
def test_likeness_is_near_the_shared_part(spark, common):
    a = [f"line {i}" for i in range(400)]
    b = a[:common] + [f"other {i}" for i in range(400 - common)]
    got = sketches(spark, "\n".join(a), "\n".join(b)).select(multiset_hash.likeness(F.col("f0"), F.col("f1"))).first()[0]
    assert abs(got - common / 400) < 0.25 and (got == 1) == (common == 400)


def test_documents_get_fingerprints(documents, nothing):
    rows = multiset_hash.document_fingerprints(documents).collect()
    assert len(rows) == documents.count()
    by_id = {r.doc_id: r.fingerprint for r in rows}
    assert by_id[100] == by_id[101] != by_id[0] and by_id[103] == by_id[104]
    assert multiset_hash.document_fingerprints(nothing).count() == 0
