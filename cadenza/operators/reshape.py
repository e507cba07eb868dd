"""Reshaping operators: nested-to-dotted flattening, name quoting, batch
unions and key differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quoted(name: str) -> Column:
    """A column whose name may hold dots (``album.name``), quoted so Spark
    does not read the dots as field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def _leaves(schema: StructType, prefix: tuple[str, ...] = ()):
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, path)
        else:
            yield path


def flatten_nested(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested structs become one column per leaf at any depth, named by the
    path joined with ``sep`` (``album.artists``, ``external_ids.isrc``);
    lists stay whole. One projection, so Spark reads only the leaves used
    downstream."""
    cols = []
    for path in _leaves(df.schema):
        col = quoted(path[0])
        for part in path[1:]:
            col = col.getField(part)
        cols.append(col.alias(sep.join(path)))
    return df.select(*cols)


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Concatenate batches by column name, keeping repeated rows and filling
    columns a batch lacks with NULL."""
    out = batches[0]
    for batch in batches[1:]:
        out = out.unionByName(batch, allowMissingColumns=True)
    return out


def except_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL source keys absent from the target."""
    return (source.select(key).where(F.col(key).isNotNull())
            .subtract(target.select(key).where(F.col(key).isNotNull())))


def keep_listed(df: DataFrame, key: str, values: Sequence | DataFrame) -> DataFrame:
    """Rows whose key is in a short literal list, or in a DataFrame of keys
    (a semi-join, so the key set never passes through the driver)."""
    if isinstance(values, DataFrame):
        return df.join(values.select(key).distinct(), key, "left_semi")
    return df.where(F.col(key).isin(list(values)))
