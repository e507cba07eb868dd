"""Naming the language of a text from its characters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.textarrays import slices

BUCKETS = 1 << 18
UNKNOWN = "und"
SPACE_CODE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point: its lower-case letter, or a space for what is no letter."""
    return np.fromiter((ord(chr(c).lower()[0]) if chr(c).isalpha() else SPACE_CODE
                        for c in range(0x110000)), np.uint32, 0x110000)


def character_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed character n-grams (n = 1, 2, 3) of texts.

    Runs of characters that are no letters count as one space. Returns the
    buckets as one array of three per character (``BUCKETS`` where an n-gram
    would cross the end of its text), the first character of each text in it,
    and each text's number of letters.
    """
    raw = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letters()[raw]
    ends = np.cumsum([len(t) for t in texts]).astype(np.int64)
    begins = np.concatenate([[0], ends[:-1]])
    letter = codes != SPACE_CODE
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first space of a run
    places = np.concatenate([[0], np.cumsum(keep)])
    total = np.concatenate([[0], np.cumsum(letter)])
    codes = codes[keep].astype(np.uint64)
    begins, ends, letters = places[begins], places[ends], total[ends] - total[begins]
    grams = np.full((len(codes), 3), BUCKETS, np.int32)
    key = np.zeros(len(codes), np.uint64)
    for n in range(3):
        key = key[:len(codes) - n] * np.uint64(0x9E3779B97F4A7C15) + codes[n:] + np.uint64(n + 1)
        grams[:len(key), n] = (key * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - 18)
        if n:
            last = ends[(ends - begins) >= n] - n
            for k in range(n):
                grams[np.minimum(last + k, len(codes) - 1), n] = BUCKETS
            short = (ends - begins < n) & (ends > begins)
            grams[begins[short], n] = BUCKETS
    return grams, begins, letters


@dataclass
class LanguageModel:
    """Languages, the score each n-gram bucket gives them, their biases, and
    the temperature that turns scores into calibrated probabilities."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the softmax, and the number of letters, of each text."""
        grams, begins, letters = character_ngrams(texts)
        out = np.tile(self.bias, (len(texts), 1)).astype(np.float64)
        if len(grams):
            sums = np.zeros((len(grams) + 1, len(self.languages)))
            for n in range(3):
                sums[1:] += self.weights[grams[:, n]]
            np.cumsum(sums, axis=0, out=sums)
            ends = np.concatenate([begins[1:], [len(grams)]])
            out += (sums[ends] - sums[begins]) / _weight_of(ends - begins)[:, None]
        return out, letters


def _weight_of(length: np.ndarray) -> np.ndarray:
    """Turns n-gram counts into percent; short texts give weaker evidence."""
    return (3 * length + 60) / 100


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], alpha: float = 0.3, beta: float = 1.0,
          l1: float = 0.02, l2: float = 0.5, epochs: int = 3, seed: int = 5,
          spread: tuple[np.ndarray, int] | None = None) -> LanguageModel:
    """Multinomial logistic regression on TF-IDF weighted n-grams.

    Each example updates the weights of its own n-grams by
    follow-the-regularised-leader with per-coordinate learning rates; the L1
    part of the penalty keeps rare n-grams at exactly 0. Every tenth example
    is held back to fit the temperature. ``spread`` says in how many documents
    of a larger corpus each bucket occurs, and how many there are; without it
    the examples are counted.
    """
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    examples, frequency = [], np.zeros(BUCKETS + 1)
    for text in texts:
        grams, _, letters = character_ngrams([text])
        buckets, counts = np.unique(grams, return_counts=True)
        counts = counts[buckets < BUCKETS] / _weight_of(np.array(len(grams)))
        buckets = buckets[buckets < BUCKETS]
        frequency[buckets] += 1
        examples.append((buckets, counts))
    frequency, total = spread or (frequency, len(texts))
    idf = np.log((1 + total) / (1 + frequency)) + 0.1
    idf[BUCKETS] = 0

    z, n = np.zeros((BUCKETS + 1, len(languages))), np.zeros((BUCKETS + 1, len(languages)))
    bias, n_bias = np.zeros(len(languages)), np.ones(len(languages))

    def weights(rows: np.ndarray | slice) -> np.ndarray:
        zr = z[rows]
        return np.where(np.abs(zr) <= l1, 0.0,
                        (np.sign(zr) * l1 - zr) / ((beta + np.sqrt(n[rows])) / alpha + l2))

    order = np.random.default_rng(seed).permutation(len(texts))
    held = order[::10] if len(order) >= 50 else order
    learn = np.setdiff1d(order, held) if len(order) >= 50 else order
    for epoch in range(epochs):
        for i in np.random.default_rng(seed + epoch).permutation(learn):
            buckets, counts = examples[i]
            x = counts * idf[buckets]
            w = weights(buckets)
            error = softmax(x @ w + bias)
            error[target[i]] -= 1
            g = x[:, None] * error
            more = n[buckets] + g * g
            z[buckets] += g - (np.sqrt(more) - np.sqrt(n[buckets])) / alpha * w
            n[buckets] = more
            n_bias += error * error
            bias -= 0.1 * error / np.sqrt(n_bias)
    model = LanguageModel(languages, (weights(slice(None)) * idf[:, None]).astype(np.float32), bias, 1.0)
    scores = np.concatenate([model.scores([texts[i]])[0] for i in held])
    choices = np.geomspace(0.05, 20, 120)
    losses = [-np.log(softmax(scores / t)[np.arange(len(held)), target[held]] + 1e-12).mean() for t in choices]
    model.temperature = float(choices[int(np.argmin(losses))])
    return model


def document_frequencies(documents: DataFrame) -> np.ndarray:
    """In how many texts each n-gram bucket occurs. Each task sends at most
    ``BUCKETS`` counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                grams, begins, _ = character_ngrams([t or "" for t in part.column("text").to_pylist()])
                text = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(grams))))
                pairs = np.unique((text[:, None] * (BUCKETS + 1) + grams).ravel())
                found += np.bincount(pairs % (BUCKETS + 1), minlength=BUCKETS + 1)
        buckets = np.flatnonzero(found[:BUCKETS])
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(found[buckets])], ["bucket", "n"])

    frequency = np.zeros(BUCKETS + 1)
    for bucket, n in (documents.select("text").mapInArrow(count, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        frequency[bucket] = n
    return frequency


def fit_languages(labelled: DataFrame, rows_per_language: int = 1000) -> LanguageModel | None:
    """Train on a sample of about ``rows_per_language`` rows of each language.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows without a text or
    language are left out. The sample is drawn by a hash of the id, so reruns
    agree. It is the only part of the corpus that reaches the driver, besides
    the document frequencies of n-grams, which cover all labelled rows. Returns
    None when no row is labelled.
    """
    usable = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, rows_per_language / n))])
    draw = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1_000_000)) / 1e6
    rows = usable.where(draw < share[F.col("lang")]).select("text", "lang", "doc_id").collect()
    rows = sorted(rows, key=lambda r: (r["doc_id"] is None, r["doc_id"], r["text"]))
    rows = rows or usable.limit(rows_per_language).collect()
    return train([r["text"] for r in rows], [r["lang"] for r in rows],
                 spread=(document_frequencies(usable), sum(counts.values())))


def predict_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (a calibrated probability) to documents.

    Whole texts are read. A text that is NULL or has no letter gets ``und``
    with score 0, as does every text when there is no model. All other
    columns pass through unchanged.
    """
    # The weights have BUCKETS rows whatever the corpus: a few MB per ten languages.
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*documents.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("lang_score", T.DoubleType())])
    names = [f.name for f in schema]
    at = documents.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, at, 1 << 20):
                texts = [t or "" for t in part.column(at).to_pylist()]
                if model is None:
                    languages, best = [UNKNOWN] * len(texts), np.zeros(len(texts))
                else:
                    scores, letters = model.scores(texts)
                    chances = softmax(scores / model.temperature)
                    best = np.where(letters > 0, chances.max(axis=1), 0.0)
                    languages = [model.languages[c] if n else UNKNOWN
                                 for c, n in zip(chances.argmax(axis=1), letters)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(languages, pa.string()), pa.array(best, pa.float64())], names)

    return documents.mapInArrow(predict, schema)


def document_languages(documents: DataFrame) -> DataFrame:
    """Predict the language of every document from labels of four fifths of them.

    A document whose id hashes to the other fifth is ``held_out``: its label
    is never used. Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score``.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    model = fit_languages(documents.where(~held_out))
    return (predict_languages(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))
