"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.session import fresh_folder

# White space that separates words: space, tab, line feed, vertical tab, form
# feed and carriage return. Every other character belongs to a word.
SPACE = r"[\x20\x09-\x0D]"


# Rows with texts or sets are large, so fewer of them go to Python at a time.
BATCH_ROWS = 1000


@contextmanager
def lean_jobs(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside remove their shuffle files when they end, not when the
    driver next collects garbage, and hand Python at most ``BATCH_ROWS`` rows at a time."""
    rows = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                "spark.sql.execution.arrow.maxRecordsPerBatch": str(min(rows, BATCH_ROWS) if rows > 0 else BATCH_ROWS)}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Cuts the lineage at a point that several later steps read, so a lost
    executor repeats none of the work before it.
    """
    path = fresh_folder(df.sparkSession, purpose)
    with lean_jobs(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and hand the result to ``use``.

    Inside array functions a plain column expression may be evaluated again
    for every element; a lambda variable never is.
    """
    return F.get(F.transform(F.array(value), lambda x: use(x)), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text, in order; none for a NULL text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")
