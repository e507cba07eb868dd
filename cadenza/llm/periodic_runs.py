"""Stretches of text that repeat with a short period, and texts without them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cadenza.llm.textarrays import BASE, mixed, slices, text_bytes, word_hashes

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")]), False)


def runs_of(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, ordered by start and period.

    ``words`` holds the hashed words of several texts laid end to end,
    ``bounds`` where each text begins and ends. A run is a longest stretch of
    one text with smallest period ``p``, of at least ``4 * p`` and 6 words.

    Every factor (stretch) of 1, 2, 4, ... words gets a name, made from the
    names of its halves, so equal factors have equal names. Take the length
    ``size`` with ``size / 2 < p <= size``. Inside a run, each factor of that
    length occurs next exactly ``p`` places later, and neither neighbour of
    the run has such a successor. So a longest row of places with successors
    at one distance is a whole run, and each run turns up at one length only.
    Only factors that occur twice in their text can have halves of longer
    ones, so few places are left after the first lengths.
    """
    sizes = np.diff(bounds)
    names = mixed(words ^ mixed(np.repeat(np.arange(1, len(sizes) + 1, dtype=np.uint64), sizes)))
    ends = np.repeat(bounds[1:], sizes)
    places, size = np.arange(len(words)), 1
    repeated = np.zeros(len(words) + 1, bool)
    found = [np.empty((0, 3), np.int64)]
    while len(places):
        order = places[np.argsort(names[places], kind="stable")]
        equal = names[order[1:]] == names[order[:-1]]
        gaps = np.diff(order)
        close = equal & (gaps <= size) & (2 * gaps > size)
        at, period = order[:-1][close], gaps[close]
        if len(at):
            by_place = np.argsort(at)
            at, period = at[by_place], period[by_place]
            first = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(period) != 0)])
            last = np.r_[first[1:], len(at)] - 1
            length = at[last] - at[first] + size + period[first]
            long = length >= np.maximum(6, 4 * period[first])
            found.append(np.column_stack([at[first], length, period[first]])[long])
        twice = np.sort(order[np.r_[False, equal] | np.r_[equal, False]])
        repeated[:] = False
        repeated[twice] = True
        places = twice[twice + 2 * size <= ends[twice]]
        places = places[repeated[places + size]]
        names[places] = mixed(names[places] * np.uint64(BASE) + names[places + size])
        size *= 2
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    return rows[:, 0], rows[:, 1], rows[:, 2]


def _without(text: bytes, drop: np.ndarray) -> str:
    """The words of a text that are not dropped, joined by one space."""
    words = text.split()  # bytes split at space and the characters 9 to 13 only
    if drop.any():
        words = [words[i] for i in np.flatnonzero(~drop).tolist()]
    return b" ".join(words).decode()


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Find periodic runs of words in each whole ``text`` and take them out.

    Returns ``doc_id``, ``runs`` (``start`` and ``length`` in words, from 0,
    and ``period``, ordered by start, then period) and ``collapsed``, the
    words joined by one space without what any run repeats after its first
    period. Words are compared exactly. A NULL text, an empty one and one of
    white space have no runs and an empty ``collapsed``. Repeated rows each
    get their own result, an empty table gives an empty one, and other
    columns are ignored. Texts are read where they lie, without a shuffle.
    """
    rows = documents.select("doc_id", "text")
    schema = T.StructType([rows.schema["doc_id"], T.StructField("runs", RUNS, False), T.StructField("collapsed", T.StringType(), False)])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", 2 << 20):
                data, cuts = text_bytes(piece.column("text"), fold=False)
                words, bounds = word_hashes(data, cuts)
                start, length, period = runs_of(words, bounds)
                # A word is dropped where more runs repeat than have ended.
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, start + period, 1)
                np.add.at(depth, start + length, -1)
                drop = np.cumsum(depth) > 0
                collapsed = [_without(data[a:b].tobytes(), drop[i:j]) for a, b, i, j in zip(
                    cuts.tolist(), cuts[1:].tolist(), bounds.tolist(), bounds[1:].tolist())]
                splits = np.searchsorted(start, bounds)
                local = start - np.repeat(bounds[:-1], np.diff(splits))
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (local, length, period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.ListArray.from_arrays(pa.array(splits, pa.int32()), runs), pa.array(collapsed, pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return rows.mapInArrow(find, schema)
