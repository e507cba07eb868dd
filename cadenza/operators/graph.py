"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import shared_root

HOT_ROWS = 100_000  # a join key with no more rows than this is never a burden


def join_spread(rows: DataFrame, values: DataFrame, key: str, total: int, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Left join of ``rows`` (``total`` or fewer) with ``values``, which has at
    most one row per ``key``, however many rows share a key.

    Keys with more than a thousandth of all rows (and more than ``hot_rows``)
    are hot. There are fewer than 1,000 of them, so their values are broadcast
    and their rows stay where they are; only the other rows are shuffled.
    """
    limit = max(hot_rows, total // 1000)
    if total <= limit:
        return rows.join(values, key, "left")
    hot = rows.groupBy(key).count().where(F.col("count") > limit).select(key)
    return (rows.join(F.broadcast(hot.join(values, key, "left")), key)
            .unionByName(rows.join(F.broadcast(hot), key, "left_anti").join(values, key, "left")))


def _least(links: DataFrame, key: str) -> DataFrame:
    """The smallest neighbour of each node that has a smaller one."""
    return links.groupBy(F.col("src").alias(key)).agg(F.min("dst").alias("least"))


def _progress(links: DataFrame) -> tuple[int, bool]:
    """The number of links, and whether they form stars: every node either
    has one smaller neighbour and no greater one, or only greater ones."""
    ends = links.select(F.col("src").alias("node"), F.lit(1).alias("up")).unionByName(
        links.select(F.col("dst").alias("node"), F.lit(0).alias("up")))
    per_node = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
    total, tangled = per_node.agg(F.sum("up"), F.count_if(F.expr("up > 0 and n > 1"))).head()
    return total or 0, tangled == 0


def connected_components(nodes: DataFrame, edges: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``, both
    among the nodes. Edges with a NULL end are ignored; a NULL node gets a
    NULL label.

    Each link leads from a node to a smaller one. Two steps alternate until
    each component is a star around its smallest node: the greater neighbours
    of a node are linked to its smallest neighbour, then so are its smaller
    neighbours and itself. Neither step adds links, and the number of rounds
    grows slowly even on long chains. No task gathers a component or a node's
    neighbours: hot nodes are joined by ``join_spread``. Each step's links are
    checkpointed to the shared folder, so a lost executor repeats one step.
    """
    shared_root(nodes.sparkSession)
    links = (edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint())
    total, done = _progress(links)
    while not done:
        links = (join_spread(links, _least(links, "dst"), "dst", total, hot_rows)
                 .select("src", F.coalesce("least", "dst").alias("dst")).distinct().checkpoint())
        pair = F.explode(F.array("src", "dst")).alias("src")
        links = (join_spread(links, _least(links, "src"), "src", total, hot_rows)
                 .select(pair, F.col("least").alias("dst")).where("src != dst").distinct().checkpoint())
        total, done = _progress(links)
    labels = links.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    return (nodes.select("node").distinct().join(labels, "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")).checkpoint())
