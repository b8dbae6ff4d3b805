"""Named queries over the ``documents``, ``labels`` and ``conversations`` tables of a folder.

Each takes ``(spark, folder)``, runs one operator with production settings over whole tables
and reduces its output to numbers and digests.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.llm import (byte_bpe, chat, collocations, exact_dedup, jaccard_join, language_model, mixture,
                            personal_data, quality, sharding, substring_dedup, top_k)
from chainsieve.session import ensure_package


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def rank_path(folder: str | None = None) -> str:
    """The multilingual byte-level BPE rank file in the tokenizer folder."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay when each text is kept once."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, score and verdict of every document."""
    return quality.quality_report(table(spark, folder, "documents"), trusted_ids(spark, folder)).withColumnRenamed("id", "doc_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that links of similar word shingles connect."""
    return jaccard_join.near_duplicate_groups(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def encoded_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes."""
    ensure_package(spark)
    path = rank_path(tokenizer_dir)
    docs = table(spark, folder, "documents")
    encoded = byte_bpe.encode_texts(docs, path)
    ranks = spark.sparkContext.broadcast(byte_bpe.rank_file(docs, path))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_bpe.vocabulary_of(ranks.value)
        for batch in batches:
            lists = batch.column(1)
            ids, ends = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            rows = [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), lists.value_lengths().cast(pa.int64()),
                pa.array([hashlib.sha256(r.astype("<u4").tobytes()).hexdigest() for r in rows], pa.string()),
                pa.array([hashlib.sha256(vocabulary.decode(r).tobytes()).hexdigest() for r in rows], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("id", "ids").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal row counts, each with the mixture of all sources."""
    return sharding.interleaved_shards(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation as one training text."""
    return chat.chat_texts(table(spark, folder, "conversations"))


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes, and when and at which place it first reads it."""
    return mixture.mixing_plan(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source",
        F.get("times", F.lit(0)).alias("first_time"), F.get("places", F.lit(0)).alias("first_place"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of personal data found by rule in every document, and all spans."""
    found = personal_data.personal_data(table(spark, folder, "documents"))
    sure = F.filter("spans", lambda s: s["by_rule"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(F.col("id").alias("doc_id"), *[count(k) for k in personal_data.KINDS],
                        F.sha2(listed(sure).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document by word frequencies and by the language model."""
    return language_model.text_scores(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier documents already hold, and a digest of the rest."""
    return substring_dedup.without_repeats(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners by inner product of every vector whose id is divisible by 20."""
    return top_k.top_products(table(spark, folder, "embeddings"), lambda vec_id: vec_id % 20 == 0)
