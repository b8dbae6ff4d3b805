"""Ranks and running totals over large groups without gathering a group in one task.

A window over a whole source puts that source in one task, and one source can hold a third
of all rows. Rows are therefore cut into buckets by their sort key, which is spread evenly;
bucket totals are summed up to offsets, and windows run inside one bucket only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Buckets per group. The offset table has at most this many rows a group.
BUCKETS = 4096


def seeded_fraction(seed: int, *cols: str) -> F.Column:
    """A repeatable pseudo-random number in [0, 1) made from ``cols`` and ``seed``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.shiftrightunsigned(h, 11) * F.lit(2.0 ** -53)


def with_running_totals(rows: DataFrame, groups: list[str], fraction: str, ties: list[str],
                        weight: str, prefix: str) -> DataFrame:
    """Add the place of every row in its group, in the order of ``fraction`` then ``ties``.

    ``fraction`` lies in [0, 1) and is spread evenly, so buckets stay even. New columns:
    ``<prefix>_rank`` (from 0), ``<prefix>_before`` (sum of ``weight`` over earlier rows),
    ``<prefix>_rows`` and ``<prefix>_sum`` (of the group). Rows equal in every sort column
    take neighbouring places in any order. Nulls in ``groups`` form a group of their own.
    """
    bucket, keys = f"{prefix}_bucket", [f"{prefix}_g{i}" for i in range(len(groups))]
    # Null-safe keys: an array compares equal to itself even when it holds a null.
    cut = rows.withColumn(bucket, F.floor(F.col(fraction) * BUCKETS))
    for k, g in zip(keys, groups):
        cut = cut.withColumn(k, F.struct(F.col(g).isNull(), F.coalesce(F.col(g).cast("string"), F.lit(""))))
    part = [*keys, bucket]
    totals = cut.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), F.sum(weight).alias("_w"))
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_w").over(earlier), F.lit(0)).alias("_w0"),
        F.sum("_n").over(whole).alias(f"{prefix}_rows"),
        F.sum("_w").over(whole).alias(f"{prefix}_sum"))
    inside = Window.partitionBy(*part).orderBy(fraction, *ties)
    return (cut.join(offsets, part)
            .withColumn(f"{prefix}_rank", F.col("_n0") + F.row_number().over(inside) - 1)
            .withColumn(f"{prefix}_before", F.col("_w0") + F.coalesce(
                F.sum(weight).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .drop(*part, "_n0", "_w0"))
