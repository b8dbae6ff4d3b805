"""Turn the raw ``documents`` table into encoded training data.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with the
columns of ``documents``; the last one returns token ids. Between stages the documents are
written as Parquet and read again, so a lost executor never costs more than one stage.
``folder`` holds the ``labels`` table that names trusted documents.

No stage fails on odd rows. Null, empty and short texts leave with the quality rules. Of rows
with one text the smallest id stays, once. A null source is a source of its own, and equal
places in the training order go by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.llm import byte_bpe, exact_dedup, jaccard_join, mixture, quality
from chainsieve.llm.queries import rank_path, table, trusted_ids
from chainsieve.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs, trusted_ids(spark, folder))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, as often as the source weights ask."""
    return mixture.mixed_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, position, ids, text_sha256)``: token ids with a digest of what they decode to.

    ``position`` ascends in training order, with gaps. ``docs`` must be read from the files
    that the stage before wrote, since those hold the order: files are numbered, and rows
    keep their places in them. Null and empty texts have no ids.
    """
    file_number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    place = F.shiftleft(file_number, 40) + F.col("_metadata.row_index")
    rows = docs.select(F.struct("doc_id", place.alias("position")).alias("doc_id"), "text")
    decoded = byte_bpe.round_trip(rows, rank_path())
    return decoded.select("id.doc_id", "id.position", "ids", F.sha2("bytes", 256).alias("text_sha256"))


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("near-duplicate join", dissimilar_documents),
    ("source mixing", mixed_documents),
    ("byte-level encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
