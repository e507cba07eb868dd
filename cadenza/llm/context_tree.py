"""Scoring texts with a byte-level context-tree-weighting model."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.common import lean_jobs, written
from cadenza.llm.textarrays import slices, text_bytes, word_hashes

WORD, GRAM = 0, 1
# Log probabilities travel as whole multiples of 1 / STEPS, which pack well.
STEPS = 1 << 26
PACKED = "block long, kind int, part long, size long, keys binary, counts binary"


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0 (Stirling's series)."""
    y = x + 7
    series = 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return ((y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series
            - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6)))


@lru_cache(None)
def small_gammas(offset: float) -> np.ndarray:
    return log_gamma(np.arange(1 << 16) + offset)


def count_gamma(counts: np.ndarray, offset: float) -> np.ndarray:
    """``log_gamma`` of whole counts plus an offset; most counts are small."""
    table = small_gammas(offset)
    out = table[np.minimum(counts, len(table) - 1).astype(np.int32)]
    large = counts >= len(table)
    out[large] = log_gamma(counts[large] + offset)
    return out


def kt_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives all bits seen."""
    return count_gamma(zeros, 0.5) + count_gamma(ones, 0.5) - count_gamma(zeros + ones, 1.0) - np.log(np.pi)


def weigh(estimate: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mix a node's own estimate with its children's, half and half.

    Returns the log of the mixture and the own estimate's share in it."""
    whole = np.logaddexp(estimate, below) - np.log(2)
    return whole, np.exp(estimate - np.log(2) - whole)


class Nodes(NamedTuple):
    """The nodes that decide one bit of the next byte, for contexts of one length."""

    start: np.ndarray  # the first gram of each node
    zeros: np.ndarray
    ones: np.ndarray
    whole: np.ndarray  # log probability of all bits seen here, mixed with longer contexts
    own: np.ndarray  # share of the node's own estimate in that mixture


class Subtree:
    """Contexts of ``shared`` to ``depth`` bytes with their weights.

    ``grams`` holds distinct sorted numbers of ``depth`` context bytes, the
    newest highest, and the next byte; ``counts`` how often each occurred in
    training (0 for grams that only need a score). So a context's grams, and
    those that agree on the first bits of the next byte, are neighbours. Every
    gram takes part in eight binary decisions in each of its contexts.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, depth: int, shared: int = 1):
        self.grams, self.shared = grams, shared
        self.levels: list[list[Nodes]] = []  # longest contexts first
        self.parents: list[list[np.ndarray]] = []
        n = counts.astype(np.float64)
        for d in range(depth, shared - 1, -1):
            if d < depth:  # forget the oldest byte
                shorter = (grams >> np.uint64(16) << np.uint64(8)) | (grams & np.uint64(255))
                grams, up = np.unique(shorter, return_inverse=True)
                n = np.bincount(up, n)
                self.parents.append([])
            self.levels.append([])
            for bit in range(8):
                start, at = self.runs(grams, bit)
                ones = np.add.reduceat(n * self.bits(grams, bit), start)
                zeros = np.add.reduceat(n, start) - ones
                estimate = kt_block(zeros, ones)
                whole, own = estimate, np.ones(len(start))
                if d < depth:
                    longer = self.levels[-2][bit]
                    parent = at[up[longer.start]]
                    self.parents[-1].append(parent)
                    whole, own = weigh(estimate, np.bincount(parent, longer.whole))
                self.levels[-1].append(Nodes(start, zeros, ones, whole, own))
        self.shortest = grams

    @staticmethod
    def bits(grams: np.ndarray, bit: int) -> np.ndarray:
        return (grams >> np.uint64(7 - bit)) & np.uint64(1)

    @staticmethod
    def runs(grams: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each node of a bit begins, and the node of every gram."""
        node = grams >> np.uint64(8 - bit)
        fresh = np.concatenate([[True], node[1:] != node[:-1]])
        return np.flatnonzero(fresh), np.cumsum(fresh) - 1

    def place(self, bit: int) -> tuple[np.ndarray, np.ndarray]:
        """Newest byte and number of the nodes of the shortest contexts. Node 1
        decides the first bit of a byte, node 2 or 3 the second, and so on."""
        grams = self.shortest[self.levels[-1][bit].start].astype(np.int64)
        newest = grams >> 8 * self.shared if self.shared else np.zeros_like(grams)
        return newest & 255, (256 | grams & 255) >> (8 - bit)

    def chances(self, chance: np.ndarray | None = None, rest: np.ndarray | None = None) -> np.ndarray:
        """For each gram and bit, the mixed chance of that bit.

        ``chance`` and ``rest`` give, by newest byte and node, what contexts
        shorter than ``shared`` add to the chance of a one, and the share that
        they leave."""
        out = np.empty((len(self.grams), 8))
        for bit in range(8):
            place = self.place(bit)
            one = np.zeros(len(place[0])) if chance is None else chance[place]
            left = np.ones(len(place[0])) if rest is None else rest[place]
            for depth in range(len(self.levels) - 1, -1, -1):
                nodes = self.levels[depth][bit]
                one = one + left * nodes.own * (nodes.ones + 0.5) / (nodes.zeros + nodes.ones + 1)
                left = left * (1 - nodes.own)
                if depth:
                    parent = self.parents[depth - 1][bit]
                    one, left = one[parent], left[parent]
            one = one[self.runs(self.grams, bit)[1]]
            out[:, bit] = np.where(self.bits(self.grams, bit) == 1, one, 1 - one)
        return out


def packed(values: np.ndarray) -> bytes:
    """64-bit values as compressed bytes, all first bytes before all second ones."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int, kind: type = np.uint64) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def fresh(keys: np.ndarray) -> np.ndarray:
    """Whether each key differs from the one before."""
    out = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=out[1:])
    return out


def starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    return np.flatnonzero(fresh(keys))


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct keys, sorted. Sorts ``keys`` in place, to hold no copy."""
    keys.sort()
    return keys[fresh(keys)]


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, with their summed counts."""
    order = np.argsort(keys)
    keys = keys[order]
    begin = starts(keys)
    return keys[begin], np.add.reduceat(counts[order], begin, dtype=np.int64)


def gathered(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of some packed rows with their summed counts. Rows are
    merged step by step, so memory depends on the distinct keys."""
    keys, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size, left = 0, len(table)
    for n, k, c in zip(table["size"].to_pylist(), table["keys"], table["counts"]):
        held.append((unpacked(k.as_buffer(), n), unpacked(c.as_buffer(), n, np.int64)))
        size, left = size + n, left - 1
        if size > max(1_000_000, len(keys)) or not left:
            keys, counts = summed(*map(np.concatenate, zip((keys, counts), *held)))
            size = 0
            held.clear()
    return keys, counts


def key_values(keys: DataFrame, depth: int, groups: int) -> tuple[DataFrame, int, int]:
    """What each block must know of its keys: the training count of its words
    and the log10 probability of the last byte of its grams, times ``STEPS``.

    ``keys`` are the packed keys of all blocks (see ``block_keys``). Returns
    ``block``, ``kind``, ``part`` and the packed ``values`` in the order of the
    keys, then the number of training words and of distinct ones. Contexts that
    end in the same two bytes are weighted together, so a common byte such as
    the space is spread over many tasks. The driver joins these parts through
    at most 256 * 255 numbers, one for each newest byte and node.
    """
    shared = min(depth, 2)
    grouped = keys.groupBy("kind", F.pmod(F.xxhash64("part"), F.lit(groups)))

    def tops(table: pa.Table) -> pa.Table:
        grams, counts = gathered(table)
        if table["kind"][0].as_py() == WORD:
            columns = [[-1], [0], [float(counts.sum())], [float((counts > 0).sum())], [0.0]]
        else:
            tree = Subtree(grams, counts, depth, shared)
            places = np.concatenate([np.stack(tree.place(bit)) for bit in range(8)], axis=1)
            columns = [*places, *[np.concatenate([getattr(nodes, x) for nodes in tree.levels[-1]]) for x in ("zeros", "ones", "whole")]]
        return pa.table(dict(zip(("newest", "node", "zeros", "ones", "whole"), columns)))

    with lean_jobs(keys.sparkSession):
        found = (grouped.applyInArrow(tops, "newest long, node long, zeros double, ones double, whole double")
                 .groupBy("newest", "node").agg(F.sum("zeros"), F.sum("ones"), F.sum("whole")).collect())
    zeros, ones, below = np.zeros((3, 256, 256))
    tokens = known = 0
    for newest, node, a, b, whole in found:
        if newest < 0:
            tokens, known = int(a), int(b)
        else:
            zeros[newest, node], ones[newest, node], below[newest, node] = a, b, whole
    own = np.zeros((256, 256))  # no share where the parts are this level already
    if shared == 2:
        below, own = weigh(kt_block(zeros, ones), below)
    a, b = zeros.sum(axis=0), ones.sum(axis=0)
    root = weigh(kt_block(a, b), below.sum(axis=0))[1]
    chance = root * (b + 0.5) / (a + b + 1) + (1 - root) * own * (ones + 0.5) / (zeros + ones + 1)
    rest = (1 - root) * (1 - own)

    def value(table: pa.Table) -> pa.Table:
        grams, counts = gathered(table)
        values = counts
        if table["kind"][0].as_py() == GRAM:
            exact = np.log10(Subtree(grams, counts, depth, shared).chances(chance, rest)).sum(axis=1)
            values = np.round(exact * STEPS).astype(np.int64)
        found = (values[np.searchsorted(grams, unpacked(k.as_buffer(), n))] for n, k in zip(table["size"].to_pylist(), table["keys"]))
        return table.select(["block", "kind", "part", "size"]).append_column("values", pa.array(map(packed, found), pa.binary()))

    return grouped.applyInArrow(value, "block long, kind int, part long, size long, values binary"), tokens, known


def text_grams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every text with the ``depth`` bytes before it, packed into
    one number (see ``Subtree``), and the bounds of each text's grams. Zero
    bytes stand before a text, and one after it as its end."""
    data, bounds = text_bytes(texts)
    n, spare = len(bounds) - 1, 7 - depth
    padded = np.zeros(spare + len(data) + n * (depth + 1), np.uint8)
    inside = np.ones(len(padded) - spare, bool)  # all but the zeros before each text
    begin = bounds[:-1] + np.arange(n) * (depth + 1)
    for k in range(depth):
        inside[begin + k] = False
    ends = bounds[1:] + np.arange(1, n + 1) * (depth + 1) - 1
    inside[ends] = False
    padded[spare:][inside] = data
    inside[ends] = True
    # Eight bytes from every place on, read as one number: the last is the highest.
    windows = np.ndarray(max(len(padded) - 7, 0), "<u8", padded, strides=(1,))
    grams = windows[inside[depth:]] >> np.uint64(8 * spare)
    newest = grams >> np.uint64(8 * depth)
    grams <<= np.uint64(8 * spare + 8)
    grams >>= np.uint64(8 * spare)
    grams |= newest
    return grams, bounds + np.arange(n + 1)


def dealt(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` by ``block``, compressed together, since both
    passes over the texts shuffle them."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy(zero_copy_only=False)
            order = np.argsort(blocks, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1) if len(order) else []:
                rows, sink = batch.take(pa.array(at)), pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(rows)
                yield pa.RecordBatch.from_arrays([pa.array([blocks[at[0]]]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                                 ["block", "rows"])

    return documents.mapInArrow(deal, "block long, rows binary")


def portions(block: pa.Table, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of a dealt block in slices whose texts have about ``max_bytes``."""
    if not len(block):
        return
    texts = pa.concat_tables(pa.ipc.open_stream(rows.as_buffer()).read_all() for rows in block["rows"])
    for batch in texts.combine_chunks().to_batches():
        yield from slices(batch, "text", max_bytes)


def merged(held: list[tuple[np.ndarray, np.ndarray]], shift: int, step: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct keys of sorted lists with their summed counts, in ranges of
    about ``step`` keys, so that sorting needs room for one range only. Keys
    that agree above their lowest ``shift`` bits come in one range."""
    every = min(step, 4096)
    sample = np.sort(np.concatenate([keys[::every] for keys, _ in held]))
    edges = np.unique(sample[step // every::step // every] >> np.uint64(shift) << np.uint64(shift))
    cuts = [np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]]) for keys, _ in held]
    for i in range(len(edges) + 1):
        keys, counts = (np.concatenate([x[k][cut[i]:cut[i + 1]] for x, cut in zip(held, cuts)]) for k in (0, 1))
        if len(keys):
            yield summed(keys, counts)


def looked_up(found: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each key found. Sorted keys are looked up fastest, since
    each lies close to the one before."""
    order = np.argsort(found)
    found = found[order]
    begin = starts(found)
    out = np.empty(len(found), values.dtype)
    out[order] = np.repeat(values[np.searchsorted(keys, found[begin])], np.diff(begin, append=len(found)))
    return out


def block_keys(documents: DataFrame, depth: int) -> DataFrame:
    """Hashed words and grams of each block of documents, with their counts.

    ``documents`` is the result of ``dealt``. Each block's distinct keys are
    sorted and cut into parts by their highest bits: the two newest context
    bytes of grams. Returns one row for each part with its ``size``,
    packed ``keys`` and packed ``counts`` in training texts (0 for keys that
    occur only in other texts).
    """
    def count(table: pa.Table) -> pa.Table:
        rows, held = [], ([], [])
        for part in portions(table, 2 << 20):
            text, trains = part.column("text"), part.column("trains").to_numpy(zero_copy_only=False)
            for (found, bounds), counted in zip((word_hashes(*text_bytes(text)), text_grams(text, depth)), held):
                training = np.repeat(trains, np.diff(bounds))
                seen = np.sort(found[training])
                begin = starts(seen)
                other = distinct(found[~training])
                counted += [(seen[begin], np.diff(begin, append=len(seen)).astype(np.int32)), (other, np.zeros(len(other), np.int32))]
        for kind, shift in ((WORD, 54), (GRAM, 8 * (depth + 1 - min(depth, 2)))):
            for keys, n in merged(held[kind], shift):
                high = (keys >> np.uint64(shift)).astype(np.int64)
                begin = np.flatnonzero(np.concatenate([[True], high[1:] != high[:-1]]))
                for i, j in zip(begin, [*begin[1:], len(keys)]):
                    rows.append((table["block"][0].as_py(), kind, int(high[i]), int(j - i), packed(keys[i:j]), packed(n[i:j])))
            held[kind].clear()
        names = ("block", "kind", "part", "size", "keys", "counts")
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
        return pa.table({name: pa.array(column, kind) for name, column, kind in zip(names, zip(*rows), kinds)})

    return documents.groupBy("block").applyInArrow(count, PACKED)


def valued(texts: pa.Table, table: pa.Table, depth: int) -> Iterator[tuple]:
    """The rows of a dealt block in slices, each with the values of all its words
    and of its grams, and the bounds of each text's. ``table`` has the block's
    values (see ``key_values``).

    Only one slice at a time has a number for each of its bytes."""
    parts, words, tables = list(portions(texts, 1 << 20)), [], []
    held: tuple[list[np.ndarray], ...] = ([], [])
    for part in parts:
        words.append(word_hashes(*text_bytes(part.column("text"))))
        held[WORD].append(distinct(words[-1][0].copy()))
        held[GRAM].append(distinct(text_grams(part.column("text"), depth)[0]))
    for kind in (WORD, GRAM):
        keys = np.concatenate([np.empty(0, np.uint64), *held[kind]])
        held[kind].clear()
        keys = distinct(keys)
        packs = table.filter(pc.equal(table["kind"], kind)).sort_by("part")
        values, end = np.empty(len(keys), np.int64), 0
        for data, n in zip(packs["values"], packs["size"].to_pylist()):
            values[end:end + n] = unpacked(data.as_buffer(), n, np.int64)
            end += n
        tables.append((keys, values))
    for part, word in zip(parts, words):
        yield part, *((looked_up(found, *known), bounds) for (found, bounds), known in zip((word, text_grams(part.column("text"), depth)), tables))


def text_scores(documents: DataFrame, trains: Column, depth: int = 7, block_bytes: int = 16 << 20) -> DataFrame:
    """Score whole texts by a word model and by a context tree over bytes.

    Both models learn from the rows where ``trains`` holds, with A-Z in lower
    case. The word model is a unigram model with add-one smoothing over words
    and one end per text. The context tree predicts each byte (and the end)
    bit by bit from the 0 to ``depth`` (at most 7) bytes before it; the
    estimates of all depths are mixed by context-tree weighting.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score`` (log10
    probabilities) and ``bits_per_byte`` (the tree's code length). A NULL text
    counts as empty. Without training rows every bit is even. Repeated rows
    are each scored and counted.

    No table of words or contexts is held whole anywhere: texts are dealt
    into blocks of about ``block_bytes``. Each block sends its distinct words
    and grams once, in sorted and compressed parts, and gets back their values
    alone, in the same order.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                            F.coalesce(trains, F.lit(False)).alias("trains"))
    size, ends = rows.agg(F.sum(F.octet_length("text") + 1), F.sum(F.col("trains").cast("long"))).head()
    blocks, ends = (size or 0) // block_bytes + 1, ends or 0
    rows = dealt(rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))))
    keys = written(block_keys(rows, depth), "text-keys")
    values, tokens, known = key_values(keys, depth, min(64 * blocks, 1 << 16))
    tokens += ends
    smooth = tokens + known + (ends > 0) + 1
    end_score = float(np.log10((ends + 1) / smooth))

    def score(texts: pa.Table, table: pa.Table) -> pa.Table:
        out = []
        for part, (count, words), (tree, grams) in valued(texts, table, depth):
            base, seen, tree = (np.diff(np.concatenate([[0], np.cumsum(x)])[bounds]) for x, bounds in (
                (np.log10((count + 1) / smooth), words), (count > 0, words), (tree / STEPS, grams)))
            words, size = np.diff(words), np.diff(grams)
            out.append(pa.table({
                "doc_id": part.column("doc_id"), "held_out": pc.invert(part.column("trains")),
                "n_tokens": words + 1, "n_known": seen.astype(np.int64) + (ends > 0),
                "base_score": base + end_score, "score": tree, "bits_per_byte": -tree * np.log2(10) / size}))
        return pa.concat_tables(out) if out else empty

    result = ("doc_id long, held_out boolean, n_tokens long, n_known long, "
              "base_score double, score double, bits_per_byte double")
    empty = pa.table({name: pa.array([], kind) for name, kind in (
        ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
        ("base_score", pa.float64()), ("score", pa.float64()), ("bits_per_byte", pa.float64()))})
    return (rows.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(score, result)
            .withColumn("train_tokens", F.lit(tokens).cast("long")))


def document_scores(documents: DataFrame) -> DataFrame:
    """Score all documents with models trained on six sevenths of them, chosen
    by a checksum of the id."""
    trains = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return text_scores(documents, trains)
