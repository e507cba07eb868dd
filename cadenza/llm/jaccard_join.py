"""Exact near-duplicate groups by Jaccard distance between shingle sets.

The join works in the metric space of Jaccard distances. Unrelated texts all
lie at distance 1 from each other, where no pivot can tell them apart, so the
space is first cut into regions of texts that share one of their rarest
shingles. Every pair of near texts meets in a region. In each region, a pivot
measures its distance to all members: those within the radius are linked to
it, and by the triangle inequality only members in a window of similar
distances can still be near each other. Small regions compare what is left
directly. The rest of large ones, mostly texts that share a passage and little
else, is joined again as a corpus of its own, where that passage is common and no
longer cuts regions. Only a rest that does not shrink so is compared in blocks.

Most sets that share a region are far apart. Short bit marks bound the distance
of two sets from below, so whole sets are fetched only for pairs that may be near.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.common import bind, written
from cadenza.llm.textarrays import mixed, shingle_sets, slices
from cadenza.operators.graph import connected_components

SLICE = 1 << 19
# How often shingles occur is kept in 2^22 counters, whatever the corpus.
COUNTER_BITS, PART = 22, 1 << 16
# Region keys are moved with 48 of a shingle's 64 bits. The few different shingles
# that share a key only bring sets together that turn out to be far apart.
KEY_BITS = np.uint64(0xFFFFFFFFFFFF0000)


def _set_id(shingles: np.ndarray) -> int:
    """Names a set by its content; equal sets have equal names, the empty set 0."""
    if not len(shingles):
        return 0
    return int(mixed(mixed(shingles ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64, keepdims=True)
                     + np.uint64(len(shingles))).view(np.int64)[0]) or 1


def _marks(shingles: np.ndarray) -> np.ndarray:
    """Two to four bits per shingle, in whole longs. Each shingle flips one bit,
    so two sets differ in at least as many shingles as their marks in bits."""
    size = max(64, 1 << int(2 * len(shingles)).bit_length())
    flips = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").view(np.int64)


def least_distance(size: Column, marks: Column, other_size: Column, other_marks: Column) -> Column:
    """A lower bound of the Jaccard distance of two sets, from sizes and marks.

    Marks of different length are folded to the shorter one, which keeps the
    bound. They are not compared if the sizes alone already part the sets."""
    def folded(a: Column, b: Column) -> Column:
        half = (F.size(a) / 2).cast("int")
        return F.when(F.size(a) > F.size(b), F.zip_with(F.slice(a, F.lit(1), half), F.slice(a, half + 1, half),
                                                        lambda x, y: x.bitwiseXOR(y))).otherwise(a)

    def bound(flips: Column) -> Column:
        return 2 * flips / (size + other_size + flips)

    flips = F.aggregate(F.zip_with(folded(marks, other_marks), folded(other_marks, marks), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                        F.lit(0), lambda total, n: total + n)
    by_size = 1 - F.least(size, other_size) / F.greatest(size, other_size)
    return F.when(5 * F.least(size, other_size) < 4 * F.greatest(size, other_size), by_size).otherwise(
        F.greatest(by_size, bind(flips, bound)))


def describe_sets(documents: DataFrame) -> DataFrame:
    """One row per document with the size, name and marks of its shingle set,
    and in other rows each task's shingle counters, in parts."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "node", "marks", "part", "counters"]
        counters = np.zeros(1 << COUNTER_BITS, np.uint8)
        for batch in batches:
            for piece in slices(batch, "text", SLICE):
                sets = shingle_sets(piece.column("text"))
                cells, n = np.unique(np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS), return_counts=True)
                cells = cells.astype(np.int64)
                counters[cells] = np.minimum(counters[cells] + n, 255)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_set_id(s) for s in sets], pa.int64()),
                     pa.array([_marks(s) for s in sets], pa.list_(pa.int64())), pa.nulls(len(sets), pa.int32()),
                     pa.nulls(len(sets), pa.binary())], names)
        for part in range(len(counters) // PART):
            row = counters[part * PART:(part + 1) * PART]
            if row.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(pa.int64())),
                     pa.array([part], pa.int32()), pa.array([row.tobytes()], pa.binary())], names)

    return documents.mapInArrow(describe, "doc_id long, n long, node long, marks array<long>, part int, counters binary")


def pack_counts(counts: np.ndarray) -> bytes:
    """Whole numbers as bytes: first the lowest byte of each, then the next and
    so on. The upper ones are nearly all 0 and so take no room once compressed."""
    return counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_counts(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def rarity(described: DataFrame) -> np.ndarray:
    """Roughly how common the shingles of each counter are: the logarithm of
    the summed counts, in ``2^COUNTER_BITS`` bytes."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, row in zip(batch.column("part").to_pylist(), batch.column("counters").to_pylist()):
                counts = np.frombuffer(row, np.uint8).astype(np.int64) if len(row) == PART else unpack_counts(row)
                sums[part] = sums.get(part, 0) + counts
        for part, row in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([pack_counts(row)], pa.binary())], ["part", "counters"])

    rows = described.where("part is not null").select("part", "counters")
    # Added up per task first, so few rows per part remain to be moved. Each of
    # these tasks adds about as many tables of counters as there are such tasks.
    tasks = max(8, math.isqrt(described.rdd.getNumPartitions()))
    summed = rows.coalesce(tasks).mapInArrow(add, "part int, counters binary").repartition(8, "part").mapInArrow(
        add, "part int, counters binary")
    common = np.zeros(1 << COUNTER_BITS, np.uint8)
    for part, row in summed.toLocalIterator():
        common[part * PART:(part + 1) * PART] = 2 * np.log2(1.0 + unpack_counts(row))
    return common


def region_keys(documents: DataFrame, common: np.ndarray) -> DataFrame:
    """The rarest shingles of each set: ``key``, ``node`` and ``rank``, which
    packs the set's centrality (upper half) and its size.

    Sets of ``n`` shingles within the radius share at least four fifths of
    them, so of any ``n // 5 + 1`` shingles one is shared. Taking the first
    in one order common to all texts makes both sets hold it. Any order would
    do; rare first keeps regions small. Texts of common shingles are central:
    they have few edits of their own and make good pivots.
    """
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for piece in slices(batch, "text", SLICE):
                keys, nodes, sizes, central = [], [], [], []
                for shingles in shingle_sets(piece.column("text")):
                    node = _set_id(shingles)
                    if node == 0 or node in seen:
                        continue
                    seen.add(node)
                    order = shared.value[(shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                    take = len(shingles) // 5 + 1
                    keys.append(shingles[np.argsort(order, kind="stable")[:take]] & KEY_BITS)
                    nodes.append(node)
                    sizes.append(take)
                    central.append((int(100 * order.mean()) << 32) + len(shingles))
                if len(seen) > 2_000_000:
                    seen.clear()
                if keys:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), sizes)),
                         pa.array(np.repeat(np.array(central, np.int64), sizes))], ["key", "node", "rank"])

    return documents.select("text").mapInArrow(pick, "key long, node long, rank long")


def picker(documents: DataFrame, holders: DataFrame) -> tuple[DataFrame, Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]]:
    """The texts with a hash of their ids, and what picks those of the documents
    named in ``holders`` (``doc_id``) from their batches.

    A fixed-size filter of 2^24 bits picks the documents where they are read,
    so no text is shuffled. It may let others through, which do no harm."""
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 24))
    rows = holders.select(cell.alias("cell")).groupBy(F.shiftright("cell", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("bits")).toLocalIterator()
    marks = np.zeros(1 << 18, np.int64)
    for at, bits in rows:
        marks[at] = bits
    shared = documents.sparkSession.sparkContext.broadcast(marks)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            wanted = shared.value[cells >> 6] >> (cells & 63) & 1
            yield batch.filter(pa.array(wanted.astype(bool))).select(["doc_id", "text"])

    return documents.select("doc_id", "text", cell.alias("cell")), pick


def texts_of(documents: DataFrame, holders: DataFrame) -> DataFrame:
    """The documents named in ``holders``, and maybe others (see ``picker``)."""
    rows, pick = picker(documents, holders)
    return rows.mapInArrow(pick, rows.drop("cell").schema)


def sets_of(documents: DataFrame, holders: DataFrame) -> DataFrame:
    """The shingle sets of the documents named in ``holders``, and maybe of others."""
    rows, pick = picker(documents, holders)

    # Picks and describes in one step, since each step has a Python process of its own.
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pick(batches):
            for piece in slices(batch, "text", SLICE):
                found = {_set_id(x): x.view(np.int64) for x in shingle_sets(piece.column("text")) if len(x)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.list_(pa.int64()))], ["node", "shingles"])

    return rows.mapInArrow(describe, "node long, shingles array<long>")


def distances(pairs: DataFrame, pivots: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact overlaps of pairs of sets: adds ``linked`` and ``distance``.
    ``pivots`` holds the sets of all pivots, ``sets`` those of all nodes."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance, linked = [], []
            for a, b in zip(batch.column("a"), batch.column("b")):
                x, y = a.values.to_numpy(), b.values.to_numpy()
                union = len(np.union1d(x, y))
                both = len(x) + len(y) - union
                distance.append(1 - both / union)
                linked.append(100 * both >= 80 * union)
            yield pa.RecordBatch.from_arrays(
                [batch.column("pivot"), batch.column("node"), pa.array(distance, pa.float64()),
                 pa.array(linked, pa.bool_())], ["pivot", "node", "distance", "linked"])

    return (pairs.join(sets.withColumnRenamed("shingles", "b"), "node")
            .join(pivots.select(F.col("node").alias("pivot"), F.col("shingles").alias("a")), "pivot")
            .mapInArrow(measure, "pivot long, node long, distance double, linked boolean"))


def edges_of(measured: DataFrame) -> DataFrame:
    return measured.where("linked").select(F.col("pivot").alias("src"), F.col("node").alias("dst"))


def components(links: DataFrame) -> DataFrame:
    """Label the ends of all links by connected component."""
    ends = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node")))
    return connected_components(ends, links)


def link_blocks(table: pa.Table) -> pa.Table:
    """Link the outer members of one block to all near members of another.

    Overlaps of all pairs are one matrix product over the shingles that both
    blocks have, a few thousand at a time. Every member gets one link to the
    smallest member of its connected part, so dense blocks return few rows.
    """
    sides = [table.filter(pc.equal(table["side"], k)) for k in (0, 1)]
    nodes = [t["node"].to_numpy() for t in sides]
    lists = [t["shingles"].combine_chunks() for t in sides]
    flat = [x.flatten().to_numpy() for x in lists]
    sizes = [pc.list_value_length(x).to_numpy(zero_copy_only=False) for x in lists]
    owner = [np.repeat(np.arange(len(n)), n) for n in sizes]
    both = np.intersect1d(flat[0], flat[1])
    shared = np.zeros((len(nodes[0]), len(nodes[1])), np.float32)
    for begin in range(0, len(both), 4096):
        part = both[begin:begin + 4096]
        marks = []
        for values, rows, n in zip(flat, owner, sizes):
            at = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[at] == values
            marks.append(np.zeros((len(n), len(part)), np.float32))
            marks[-1][rows[hit], at[hit]] = 1
        shared += marks[0] @ marks[1].T
    near = 100 * shared >= 80 * (sizes[0][:, None] + sizes[1][None, :] - shared)
    near &= nodes[0][:, None] != nodes[1][None, :]
    labels, largest = [n.copy() for n in nodes], np.iinfo(np.int64).max
    while near.any():
        before = labels[0].copy(), labels[1].copy()
        labels[0] = np.minimum(labels[0], np.where(near, labels[1][None, :], largest).min(axis=1))
        labels[1] = np.minimum(labels[1], np.where(near, labels[0][:, None], largest).min(axis=0))
        if all((x == y).all() for x, y in zip(before, labels)):
            break
    src, dst = np.concatenate(labels), np.concatenate(nodes)
    return pa.table({"src": src[src != dst], "dst": dst[src != dst]})


def near_links(documents: DataFrame, described: DataFrame, radius: float = 0.2, leaf: int = 32,
               block: int = 512) -> DataFrame:
    """Links between sets whose connected components are those of all near pairs.

    Members linked to one pivot are connected through it and are not compared
    with each other. Regions of which up to ``leaf`` members are left compare
    these directly. The members left of larger ones are joined again among
    themselves, while that makes them fewer. In the end, regions that overlap are
    merged and compared in blocks of about ``block`` members, spread over many tasks.
    """
    region = Window.partitionBy("key")
    keys = region_keys(documents, rarity(described))
    pivot = F.max(F.struct("rank", "node")).over(region)
    low_half = F.lit((1 << 32) - 1)
    # Copies of a text share many keys. Regions of the same members are one
    # region, named by a sum of hashes of its members.
    content = F.sum(F.xxhash64("node").cast("decimal(20,0)")).over(region)
    regions = (keys.select("node", F.col("rank").bitwiseAND(low_half).alias("size"), pivot.node.alias("pivot"),
                           pivot.rank.bitwiseAND(low_half).alias("pivot_size"), F.min("node").over(region).alias("low"), content.alias("content"),
                           F.max("node").over(region).alias("high"), F.count("*").over(region).alias("members"))
               .where("low != high").select(F.xxhash64("content", "members", "low", "high").alias("key"), "node", "size", "pivot", "pivot_size", "members")
               .distinct())
    regions = written(regions, "regions")

    known = (described.where("part is null").groupBy("node")
             .agg(F.first("n").alias("size"), F.first("marks").alias("marks"), F.min("doc_id").alias("doc_id")))
    roles = regions.groupBy("node").agg(F.max(F.col("node") == F.col("pivot")).alias("central"))
    placed = written(known.join(roles, "node"), "region-marks")
    marks = placed.select("node", "size", "marks")

    def sets_for(nodes: DataFrame) -> DataFrame:
        return written(sets_of(documents, placed.join(nodes.distinct(), "node", "left_semi")), "region-sets")

    def measure(pairs: DataFrame) -> DataFrame:
        return distances(pairs.select("pivot", "node"), sets_for(pairs.select(F.col("pivot").alias("node"))), sets_for(pairs.select("node")))

    # Sets whose sizes differ by more than a fifth cannot be near.
    pairs = regions.where("node != pivot").select("pivot", "node", "size", "pivot_size").distinct()
    alike = 5 * F.least("size", "pivot_size") >= 4 * F.greatest("size", "pivot_size")
    other = placed.where("central").select(F.col("node").alias("pivot"), F.col("size").alias("_size"), F.col("marks").alias("_marks"))
    bound = least_distance(F.col("size"), F.col("marks"), F.col("_size"), F.col("_marks"))
    compared = pairs.where(alike).select("pivot", "node").join(marks, "node").join(other, "pivot").select("pivot", "node", bound.alias("distance"))
    unlike = pairs.where(~alike).select("pivot", "node", (1 - F.least("size", "pivot_size") / F.greatest("size", "pivot_size")).alias("distance"))
    pairs = written(compared.unionByName(unlike), "region-pairs")
    measured = measure(pairs.where(F.col("distance") <= radius + 1e-9)).distinct().withColumn("known", F.lit(True))
    far = pairs.where(F.col("distance") > radius + 1e-9).select("pivot", "node", "distance", F.lit(False).alias("linked"), F.lit(False).alias("known"))
    measured = written(measured.unionByName(far), "region-distances")
    # Of the members near the pivot, only those close enough to one away from
    # it, by the triangle inequality, can have links still unknown.
    outer = F.min(F.when(~F.col("linked"), F.col("distance"))).over(region)
    rest = (regions.drop("size", "pivot_size").join(measured, ["pivot", "node"])
            .select("key", "node", "pivot", "distance", "linked", "known", outer.alias("outer"))
            .where(F.col("distance") >= F.col("outer") - radius - 1e-9)
            .select("key", "node", "pivot", "distance", "linked", "known", F.count("*").over(region).alias("members"))
            .where("members > 1"))
    rest = written(rest, "region-rest")

    # Gathered once by region: at most ``leaf`` members each.
    member = F.struct("node", "distance", "linked", "known", "size", "marks")
    small = (rest.where(F.col("members") <= leaf).drop("pivot").join(marks, "node")
             .groupBy("key").agg(F.collect_list(member).alias("members")))
    # A distance that is not known is a lower bound, which parts only members
    # that lie closer to the pivot.
    apart = F.col("a.distance") - F.col("b.distance")
    bound = least_distance(*[F.col(c) for c in ("a.size", "a.marks", "b.size", "b.marks")])
    pairs = (small.select("members", F.explode("members").alias("a")).select("a", F.explode("members").alias("b"))
             .where((F.col("b.node") < F.col("a.node")) & ~(F.col("a.linked") & F.col("b.linked"))
                    & ~(F.col("b.known") & (apart > radius + 1e-9)) & ~(F.col("a.known") & (apart < -radius - 1e-9)))
             .where(bound <= radius + 1e-9)
             .select(F.col("b.node").alias("pivot"), F.col("a.node").alias("node")).distinct())
    pairs = written(pairs, "region-pairs")
    links = edges_of(measured).unionByName(edges_of(written(measure(pairs), "region-distances")))

    large = rest.where(F.col("members") > leaf)
    holders = placed.join(large.select("node").distinct(), "node", "left_semi")
    left = holders.count()
    if left > 8 * block and 4 * left <= 3 * described.where("part is null").count():
        # Two near texts not compared so far are both among these.
        texts = written(texts_of(documents, holders), "region-texts")
        return links.unionByName(near_links(texts, written(describe_sets(texts), "shingle-sets"), radius, leaf, block))
    members = large.groupBy("node").agg(F.min("linked").alias("inner"), F.min("pivot").alias("pivot"))
    merged = connected_components(
        large.select("node").unionByName(large.select(F.col("pivot").alias("node"))),
        large.select(F.col("pivot").alias("src"), F.col("node").alias("dst")).distinct())
    sets = sets_of(documents, holders)
    members = written(members.join(merged, "node").join(sets, "node").select("label", "node", "inner", "shingles")
                      .dropDuplicates(["node"]),
                      "region-members")
    blocks = members.groupBy("label").agg(F.ceil(F.count("*") / block).alias("blocks"))
    placed = members.join(blocks, "label").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = placed.where(~F.col("inner")).select("label", F.col("block").alias("i"), every.alias("j"), F.lit(0).alias("side"), "node", "shingles")
    columns = placed.select("label", every.alias("i"), F.col("block").alias("j"), F.lit(1).alias("side"), "node", "shingles")
    blocked = (rows.unionByName(columns).groupBy("label", "i", "j").applyInArrow(link_blocks, "src long, dst long"))
    return links.unionByName(written(blocked, "region-links"))


def document_groups(documents: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles reach a Jaccard
    similarity of 0.8, directly or through other documents.

    Words are compared with A-Z in lower case. Returns ``doc_id``,
    ``n_shingles`` (distinct shingles; a text of fewer than five words is one)
    and ``component_id``, the smallest id of the group. A NULL text or one
    without words has no shingles and stays alone, as does a document without
    an id. Repeated rows are each returned; other columns are ignored. Equal
    sets are compared once, however many documents have them.
    """
    texts = documents.select("doc_id", "text")
    described = written(describe_sets(texts), "shingle-sets")
    links = near_links(texts, described)
    groups = components(links)
    rows = (described.where("part is null").select("doc_id", F.col("n").alias("n_shingles"), "node")
            .join(groups, "node", "left").withColumn("class", F.coalesce("label", "node")))
    smallest = rows.where("node != 0").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return (rows.join(smallest, "class", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull() & (F.col("node") != 0), F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))
