"""Mix sources to target weights along a curriculum that changes during training.

Each source gets a share of the training budget by weight, limited by how often its texts
may repeat. Its weight follows a schedule over training time. The integral of the schedule
is the source's cumulative demand for words; inverting it tells at what time the next words
of the source are due. Documents queue up in a seeded order, take the time at which demand
reaches them, and all sources are sorted by that time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainsieve.llm.ranking import seeded_fraction, with_running_totals
from chainsieve.llm.rows import packed, unpacked
from chainsieve.operators.windows import rank_all
from chainsieve.session import materialize

# Relative weights, dealt to the sources in code-point order and repeated.
WEIGHTS = (5, 2, 1)
# A source's weight changes linearly from (1 - slope) to (1 + slope) times its mean: the
# heaviest sources come early, the lightest gain ground towards the end of training.
SLOPES = (-0.5, 0.0, 0.8)


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, budget: float = 1.5, max_repeats: int = 2,
                   weights: tuple = WEIGHTS, slopes: tuple = SLOPES) -> DataFrame:
    """``(source, source_size, target, slope)`` from ``(source, source_size)``.

    ``budget`` times all words is shared by weight. No target exceeds ``max_repeats`` times
    its source; what that leaves over is shared again among the others by weight. With
    sources sorted by how soon they fill up, the final share per weight is the highest level
    that any of them leaves to the rest, so no iteration is needed. One row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]),
                                       ((F.row_number().over(by_name) - 1) % len(values) + 1).cast("int"))
    rows = sizes.select("source", "source_size", pick(weights).alias("weight"), pick(slopes).alias("slope"),
                        (F.col("source_size") * float(max_repeats)).alias("most"))
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    full = F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(every) * budget - full) / open_weight)
    # The level rises while fuller sources drop out and falls once an open one is dropped.
    share = F.max("level").over(every) * F.col("weight")
    return rows.select("source", "source_size", "slope", F.least("most", share).alias("target"))


def due_time(done: Column, slope: Column) -> Column:
    """The time in [0, 1] at which a source has met the share ``done`` of its demand.

    The weight is ``1 + slope * (2t - 1)``, so the demand met by time t is
    ``(1 - slope) * t + slope * t**2``; this solves it for t.
    """
    start = 1 - slope
    return 2 * done / (start + F.sqrt(start * start + 4 * slope * done))


def reading_times(docs: DataFrame, budget: float = 1.5, max_repeats: int = 2, seed: int = 29,
                  weights: tuple = WEIGHTS, slopes: tuple = SLOPES, id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often and when training reads each document; one row per row of ``docs``.

    Columns: ``id, source, size`` (words), ``source_size, target, taken`` (words, repeats
    counted) and ``times``, an array of training times in [0, 1), one per reading. Documents
    are read whole, as long as the middle of the document lies within the target, so a
    source misses its target by less than its longest document. Null sources form a source;
    empty texts have size 0. Rows equal in id and size are interchangeable.
    """
    # Written once, so that words are counted in a single pass.
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                   word_count(text_col).alias("size")), "document-sizes")
    rows = rows.withColumn("draw", seeded_fraction(seed, "id", "size"))
    queue = with_running_totals(rows, ["source"], "draw", ["id", "size"], "size", "own")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                             budget, max_repeats, weights, slopes).withColumnRenamed("source", "_source")
    planned = queue.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    starts = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                         lambda k: k * F.col("source_size") + F.col("own_before"))
    read = F.filter(starts, lambda s: s + F.col("size") / 2 <= F.col("target"))
    # A source without words has no demand to invert; its empty texts come first.
    times = F.transform(read, lambda s: F.when(
        F.col("target") > 0, due_time(s / F.col("target"), F.col("slope"))).otherwise(F.lit(0.0)))
    return (planned.withColumn("times", times)
            .select("id", "source", "size", "source_size", "target",
                    (F.size("times") * F.col("size")).alias("taken"), "times"))


def mixing_plan(docs: DataFrame, **options) -> DataFrame:
    """:func:`reading_times` with ``places``: where each reading stands in training, from 0.

    All sources are sorted together by time, equal times by id. ``options`` are those of
    :func:`reading_times`.
    """
    plan = materialize(reading_times(docs, **options).withColumn("row", F.monotonically_increasing_id()), "reading-times")
    reads = plan.select("row", "id", "source", "size", F.explode("times").alias("time"))
    places = (rank_all(reads, ["time", "id", "source", "size", "row"], "place").groupBy("row")
              .agg(F.array_sort(F.collect_list(F.col("place") - 1)).alias("places")))
    return (plan.join(places, "row", "left").drop("row")
            .withColumn("places", F.coalesce("places", F.array().cast("array<bigint>"))))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` in training order, repeated as the mix asks, with their columns.

    Documents of which the mix takes nothing are left out. Rows that share an id and a size
    share one plan. The order is that of the partitions and of the rows in them.
    """
    plan = reading_times(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    reads = (plan.groupBy(F.col("id").alias("read_id"), F.col("source").alias("read_source"),
                          F.col("size").alias("read_size"))
             .agg(F.max("times").alias("times")).where(F.size("times") > 0))
    rows = packed(docs, id=F.col(id_col), source=F.col(source_col), size=word_count(text_col))
    same = (F.col("id").eqNullSafe(F.col("read_id")) & F.col("source").eqNullSafe(F.col("read_source"))
            & (F.col("size") == F.col("read_size")))
    return unpacked(rows.join(reads, same).withColumn("time", F.explode("times")).orderBy("time", "id"))
