"""Running totals in chain order without a single-partition window.

A window ordered over a whole key (or the whole table) puts that key in one task; one
address can hold a third of all rows. Rows are therefore cut into height buckets: each
(key, bucket) piece is summed on its own, the small per-piece totals are prefix-summed per
key, and the offset is added to a window that runs inside each piece only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Heights per bucket. A bucket is the unit of work of a running sum: smaller buckets spread a
# hot key over more tasks, larger ones keep the offset table smaller.
DEFAULT_BUCKET_HEIGHTS = 1024


def running_totals(df: DataFrame, keys: list[str], order: list[str | Column],
                   sums: dict[str, Column], counts: list[str] | None = None,
                   bucket_heights: int = DEFAULT_BUCKET_HEIGHTS) -> DataFrame:
    """Add inclusive running sums (and 1-based row numbers) per key in chain order.

    ``order`` must start with ``height``. ``sums`` maps output names to the value column to
    accumulate; ``counts`` names columns that receive 1-based row numbers. ``keys`` may be
    empty, for one running total over the whole table.
    """
    counts = counts or []
    b = df.withColumn("_bucket", F.floor(F.col("height") / bucket_heights))
    piece = [*keys, "_bucket"]
    totals = b.groupBy(*piece).agg(
        *[F.sum(v).alias(f"_t_{k}") for k, v in sums.items()],
        F.count(F.lit(1)).alias("_t_n"))
    wk = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offs = totals.select(
        *piece,
        *[F.coalesce(F.sum(f"_t_{k}").over(wk), F.lit(0)).alias(f"_o_{k}") for k in sums],
        F.coalesce(F.sum("_t_n").over(wk), F.lit(0)).alias("_o_n"))
    w = Window.partitionBy(*piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = b.join(offs, piece)
    cols = [F.col(f"_o_{k}") + F.sum(v).over(w) for k, v in sums.items()]
    out = out.select(
        "*",
        *[c.alias(k) for c, k in zip(cols, sums)],
        *[(F.col("_o_n") + F.row_number().over(w)).alias(c) for c in counts])
    drop = ["_bucket", "_o_n"] + [f"_o_{k}" for k in sums]
    return out.drop(*drop)


def rank_all(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Dense 1-based position over a whole table in ``order``.

    A range-partitioned sort gives ordered partitions; ``monotonically_increasing_id``
    numbers rows within each partition, the sorted table is checkpointed so those numbers
    are stable, and per-partition counts (one row per partition) give each partition's
    offset. No step gathers the table into one task.
    """
    srt = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    srt = srt.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = srt.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    wo = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.select("_part", F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    out = (srt.withColumn("_part", part).join(F.broadcast(offs), "_part")
           .withColumn(name, F.col("_off") + local + 1))
    return out.drop("_mid", "_part", "_off").orderBy(name)
