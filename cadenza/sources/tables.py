"""Reading stored tables from a folder of Parquet tables (one per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class TableFolder:
    """A folder holding one Parquet table per name (``<folder>/<name>.parquet``).

    Reads are lazy; Catalyst pushes filters and the needed columns into each
    Parquet scan."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row of a catalog table."""
    return spark.table(name)


def scan_sql(spark: SparkSession, text: str, **args) -> DataFrame:
    """The rows of a caller's SQL text, with named parameters bound safely
    (``:name`` markers; ``IDENTIFIER(:t)`` for table names)."""
    return spark.sql(text, args=args or None)


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              lower: int, upper: int, partitions: int, properties: dict | None = None
              ) -> DataFrame:
    """A relational table read in parallel: one range of ``partition_column``
    per task, so no single connection carries the whole table."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=properties or {})
