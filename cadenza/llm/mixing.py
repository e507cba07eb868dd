"""Mixing text sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.common import words, written


def with_source(rows: DataFrame, sources: DataFrame, how: str = "inner", salts: int = 64) -> DataFrame:
    """Join ``sources``, at most one row per ``source_key``, to many rows.

    Each source is joined under ``salts`` keys, among which its rows are spread
    by ``row_key``, so a source that holds much of the corpus fills many tasks.
    """
    spread = sources.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("row_key"), F.lit(salts)).cast("int"))
    return salted.join(spread, ["source_key", "_salt"], how).drop("_salt")


def mix_targets(sources: DataFrame, cap: float) -> DataFrame:
    """Share the summed ``size`` of all sources by ``weight``, capped.

    ``sources`` has one row per source. No target exceeds ``cap`` times its
    source's size; what a capped source cannot take is shared among the
    others by weight, and so on. That fixpoint has a closed form: in order of
    size per weight, a source is capped when its cap lies below the level
    that all later sources would get. Adds ``target``.
    """
    order = Window.orderBy(F.col("size") / F.col("weight"), "source_key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("size").over(everything) - cap * F.coalesce(F.sum("size").over(before), F.lit(0))
    level = left / F.sum("weight").over(after)
    capped = cap * F.col("size") <= level * F.col("weight")
    marked = sources.select("*", capped.alias("_capped"), level.alias("_level"))
    # Levels fall again after the first open source, whose level holds for all open ones.
    shared = F.max(F.when(~F.col("_capped"), F.col("_level"))).over(everything)
    return (marked.withColumn("target", F.when(F.col("_capped"), cap * F.col("size"))
                              .otherwise(shared * F.col("weight")).cast("double"))
            .drop("_capped", "_level"))


def pareto_copies(rows: DataFrame, odds: Column, seed: int, bins: int = 4096) -> DataFrame:
    """Decide how many copies of each row its source's target takes.

    ``rows`` has ``row_key`` (identifies a row for the random draw),
    ``source_key``, ``size``, ``source_size`` and ``target``. Every row first
    gets the whole copies that the target allows for all. For the rest, rows
    are ranked by Pareto order sampling: random odds ``u / (1 - u)`` divided
    by the row's inclusion odds. The lowest ranks are taken until their sizes
    fill what is left of the target. Only the order within a source matters,
    so ``odds`` need be right only up to a factor common to the source. ``u``
    is a hash of the key and seed, so reruns agree.

    Ranks are not sorted as a whole: sizes are summed per source and rank
    bin, and only rows of the one bin where a source's target ends are
    ordered one by one. Adds ``copies``.
    """
    share = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    whole = F.floor(share + 1e-12)
    draw = (F.pmod(F.xxhash64(F.lit(seed), "row_key"), F.lit(2**52)) + 0.5) / float(2**52)
    rank = (draw / (1 - draw)) / odds
    ranked = rows.select("*", whole.alias("_whole"),
                         (F.col("target") - whole * F.col("source_size")).alias("_left"),
                         (rank / (1 + rank)).alias("_rank"))
    ranked = ranked.withColumn("_bin", F.least(F.floor(F.col("_rank") * bins), F.lit(bins - 1)))

    before = Window.partitionBy("source_key").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    edges = (ranked.groupBy("source_key", "_bin")
             .agg(F.sum("size").alias("_in_bin"), F.first("_left").alias("_left"))
             .withColumn("_below", F.coalesce(F.sum("_in_bin").over(before), F.lit(0)))
             .where((F.col("_below") <= F.col("_left"))
                    & (F.col("_left") < F.col("_below") + F.col("_in_bin")))
             .select("source_key", F.col("_bin").alias("_edge"), "_below"))
    placed = with_source(ranked, edges, "left")

    running = (Window.partitionBy("source_key").orderBy("_rank", "row_key")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    at_edge = placed.where(F.col("_bin") == F.col("_edge")).withColumn(
        "_extra",
        # A row that straddles the target is taken when more than half of it fits.
        ((F.col("_left") > 0)
         & (F.col("_below") + F.sum("size").over(running) - F.col("size") / 2 <= F.col("_left"))).cast("int"))
    others = placed.where(F.coalesce(F.col("_bin") != F.col("_edge"), F.lit(True))).withColumn(
        "_extra", ((F.col("_left") > 0) & F.coalesce(F.col("_bin") < F.col("_edge"), F.lit(True))).cast("int"))
    return (others.unionByName(at_edge)
            .select(*rows.columns, (F.col("_whole") + F.col("_extra")).cast("int").alias("copies")))


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                    cap: int = 3, seed: int = 17) -> DataFrame:
    """How many copies of each document a mix of its sources takes.

    A document's size is its number of words (0 for a NULL text). Sources, in
    code-point order with NULL last, get ``weights`` in turn. The mix is as
    large as the corpus; no source is repeated more than ``cap`` times.
    Within a source, longer documents have somewhat higher odds for the last
    partial copy (by the logarithm of their size), whole copies go to all.
    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``
    (words taken, repeats counted) and ``copies``. An empty table gives an
    empty result; equal rows get equal draws.
    """
    sized = documents.select("doc_id", F.col("source").alias("_source"),
                             F.size(words(F.col("text"))).cast("long").alias("size"),
                             F.xxhash64("doc_id").alias("row_key"))
    # Marks NULL apart from every text and sorts it last.
    key = F.when(F.col("_source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), "_source"))
    sized = written(sized.withColumn("source_key", key).drop("_source"), "mix-sizes")
    # One row per source from here to the join.
    place = F.row_number().over(Window.orderBy("source_key")) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sized.groupBy("source_key").agg(F.sum("size").alias("size"))
               .withColumn("weight", F.get(listed, F.pmod(place, F.lit(len(weights))))))
    targets = mix_targets(sources, float(cap)).select(
        "source_key", F.col("size").alias("source_size"), "target")
    rows = with_source(sized, targets)
    copies = pareto_copies(rows, F.log(F.col("size") + 2.0), seed)
    return copies.select("doc_id", "size", "source_size", "target",
                         (F.col("copies") * F.col("size")).alias("taken"), "copies")


def apply_mix(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each document as often as ``mix`` says; 0 drops it."""
    copies = mix.groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    rows = documents.select(F.col("doc_id").alias("key"), F.struct("*").alias("row"))
    return (rows.join(copies, F.col("key").eqNullSafe(F.col("id"))).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
