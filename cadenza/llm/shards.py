"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.common import written


def byte_shards(rows: DataFrame, size: Column, order_by: list[str], shards: int) -> DataFrame:
    """Cut ``rows``, laid end to end in the given order, into equal byte ranges.

    Returns the columns of ``rows`` with ``size``, ``shard`` (0 to
    ``shards - 1``, rising along the order) and ``slot`` (the row's place in
    its shard, from 0, without gaps). A row belongs to the shard that holds
    its middle byte, so a shard misses the common target by less than its two
    border rows. ``size`` must be positive; rows tied in the order are laid
    down in any one order. An empty table gives an empty result; with fewer
    rows than shards some shards stay empty.

    The order is range-partitioned. Each partition numbers its own rows and
    adds up their bytes; only one total per partition is then summed across
    the table, so no task sees more than one partition.
    """
    sized = rows.withColumn("size", size.cast("long"))
    laid = (sized.repartitionByRange(*order_by)
            .withColumn("_part", F.spark_partition_id()))
    laid = written(laid, "shard-order")

    inside = Window.partitionBy("_part").orderBy(*order_by)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = laid.select("*", F.sum("size").over(upto).alias("_end"),
                           (F.row_number().over(inside) - 1).cast("long").alias("_row"))

    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = (laid.groupBy("_part").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
               .select("_part",
                       F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
                       F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
                       F.sum("_bytes").over(everything).alias("_total")))
    # One row per partition: broadcasting it stays small at any table size.
    placed = numbered.join(F.broadcast(offsets), "_part")
    twice_middle = (2 * (F.col("_bytes_before") + F.col("_end")) - F.col("size")).cast("decimal(38,0)")
    # Whole-number division: a rounded quotient can reach the next shard.
    shard = F.call_function("div", twice_middle * shards, (2 * F.col("_total")).cast("decimal(38,0)")).cast("int")
    placed = placed.select(*sized.columns, shard.alias("shard"),
                           (F.col("_rows_before") + F.col("_row")).alias("_place"))
    first = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return (placed.join(F.broadcast(first), "shard")
            .select(*sized.columns, "shard", (F.col("_place") - F.col("_first")).alias("slot")))


def document_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Shard documents by the bytes of their text.

    A document's size is its UTF-8 bytes plus one separator byte; a NULL text
    has no bytes. Only ids, sizes and checksums are moved, never texts. Other
    columns are ignored. Documents keep the order of their ids, so a shard is
    an id range; repeated ids are all placed.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", F.crc32(text.cast("binary")).alias("text_crc32"),
                            (F.octet_length(text) + 1).alias("size"))
    return (byte_shards(rows, F.col("size"), ["doc_id", "text_crc32"], shards)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
