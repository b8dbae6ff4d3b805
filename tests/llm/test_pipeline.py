"""The corpus pipeline and the query functions on a small table with odd rows."""

import hashlib
import os
import random

import pytest

from chainsieve.llm import mixture, queries
from tests.conftest import data_dir

corpus_pipeline = pytest.importorskip("corpus_pipeline")
needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer folder")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents in three sources: copies, near copies, nulls and repeated rows."""
    draw = random.Random(8)
    vocabulary = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(120):
        words = draw.choices(vocabulary, k=120)
        rows.append((i, " ".join(words), "en", draw.choice(["a", "b", None]), 1))
        if i % 10 == 0:
            rows.append((1000 + i, "  ".join(words), "en", "b", 1))
            rows.append((2000 + i, " ".join(words[:-3]), "en", "a", 1))
    rows += [(3000, None, None, None, None), (3001, "", "en", "a", 0), (3002, "too short", "en", "a", 9), rows[0]]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3) \
        .write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(3000)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@needs_tokenizer
def test_pipeline_keeps_one_of_each_text_in_training_order(spark, folder):
    docs = queries.table(spark, folder, "documents")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert set(texts) == set(range(120)) and kept.count() == 120
    plan = mixture.mixing_plan(kept).collect()
    order = [i for _, i in sorted((t, r.id) for r in plan for t in r.times)]
    got = corpus_pipeline.run(spark, folder).orderBy("position").collect()
    assert [r.doc_id for r in got] == order
    assert all(r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() and r.ids for r in got)


FIRST_COLUMNS = {
    "exact_duplicates": ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
    "document_quality": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    "near_duplicate_groups": ["doc_id", "n_shingles", "component_id"],
    "encoded_digests": ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    "document_shards": ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
    "personal_data_spans": ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
    "training_mixture": ["doc_id", "size", "source_size", "target", "taken"],
    "documents_without_repeats": ["doc_id", "n_words", "n_removed", "kept_sha256"],
}


@needs_tokenizer
@pytest.mark.parametrize("name", sorted(FIRST_COLUMNS))
def test_queries_give_a_row_per_document(spark, name):
    got = getattr(queries, name)(spark, data_dir("sf0.001"))
    assert got.columns[:len(FIRST_COLUMNS[name])] == FIRST_COLUMNS[name]
    ids = [r.doc_id for r in queries.table(spark, data_dir("sf0.001"), "documents").collect()]
    assert sorted(r.doc_id for r in got.select("doc_id").collect()) == sorted(ids)


@needs_tokenizer
def test_digests_are_those_of_the_texts(spark):
    docs = {r.doc_id: r.text for r in queries.table(spark, data_dir("sf0.001"), "documents").collect()}
    got = {r.doc_id: r.decoded_sha256 for r in queries.encoded_digests(spark, data_dir("sf0.001")).collect()}
    assert got == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in docs.items()}
