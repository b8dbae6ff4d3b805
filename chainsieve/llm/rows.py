"""Carry whole rows through joins without caring about the names of their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame, **keys: Column) -> DataFrame:
    """``docs`` as one struct column ``row`` beside the named key columns."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return docs.select(whole, *[k.alias(name) for name, k in keys.items()])


def unpacked(rows: DataFrame) -> DataFrame:
    """The columns that :func:`packed` put away."""
    return rows.select("row.*")
