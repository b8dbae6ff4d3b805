"""Deal documents into shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked; a row's fractional rank
says how far through its source it lies. It holds a draw of its own, so that many sources of
one row each spread evenly too. Sorting all rows by fractional rank interleaves the sources
in proportion, and cutting that order into equal runs gives every shard the mixture of the
whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.llm.ranking import seeded_fraction, with_running_totals
from chainsieve.llm.rows import packed


def interleaved_shards(docs: DataFrame, shards: int = 16, seed: int = 17, id_col: str = "doc_id",
                       text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(id, source, size, text_crc32, shard, slot)``, one row per row of ``docs``.

    Row counts of shards differ by at most one, and slots count from 0 without gaps. A null
    source is a source of its own; a null text has no bytes; ``size`` is the UTF-8 length
    plus one. Rows equal in id and text take neighbouring places. An empty table gives an
    empty result. Every run over the same rows gives the same shards.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = rows.withColumn("draw", seeded_fraction(seed, "id", "text_crc32"))
    ties = ["id", "text_crc32", "size"]
    ranked = with_running_totals(rows, ["source"], "draw", ties, "size", "own")
    ranked = ranked.withColumn("depth", (F.col("own_rank") + F.col("draw")) / F.col("own_rows"))
    placed = with_running_totals(ranked, [], "depth", ["draw", *ties], "size", "all")
    placed = placed.withColumn("shard", F.expr(f"cast((all_rank * {shards}) div all_rows as int)"))
    first = F.expr(f"(shard * all_rows + {shards} - 1) div {shards}")
    return placed.select("id", "source", "size", "text_crc32", "shard", (F.col("all_rank") - first).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 17, id_col: str = "doc_id",
                 text_col: str = "text", source_col: str = "source") -> None:
    """Write ``docs`` to a new folder ``path`` with one subfolder per shard, in slot order.

    Files hold ``slot`` and the document's columns as the struct ``row``.
    Ids must be unique. A shard is written by as many tasks as its range of slots needs.
    """
    places = interleaved_shards(docs, shards, seed, id_col, text_col, source_col).select("id", "shard", "slot")
    (packed(docs, row_id=F.col(id_col)).join(places, F.col("row_id").eqNullSafe(F.col("id")))
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .select("shard", "slot", "row").write.partitionBy("shard").parquet(path))
