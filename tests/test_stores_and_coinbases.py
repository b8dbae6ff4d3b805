"""Stored block files are judged by path, and coinbases that also spend pay nobody."""

from pyspark.sql import functions as F

from chainsieve.operators import graph
from chainsieve.operators.incremental import BlockStore
from chainsieve.operators.ledger import Ledger
from chainsieve.streaming.ledger_streams import LEDGER_TABLES, LedgerRowStore, block_file_stream, ledger_row_streams
from tests.conftest import data_dir


def test_merge_takes_new_files_under_a_used_batch_name(spark, tmp_path):
    files = spark.read.parquet(f"{data_dir('sf0.01')}/block_files.parquet")
    paths = sorted(r.path for r in files.select("path").collect())
    store = BlockStore(spark, str(tmp_path / "store"))
    assert store.merge(files.where(F.col("path") == paths[0]), "b000000")
    assert store.merge(files.where(F.col("path") != paths[0]), "b000000")
    assert not store.merge(files, "b000000")
    assert sorted(r.path for r in store.processed().collect()) == paths


def test_waiting_block_files_are_merged_at_once(spark, tmp_path):
    content = bytes(spark.read.parquet(f"{data_dir('sf0.001')}/block_files.parquet").first().content)
    watch, names = tmp_path / "watch", [f"blk{n:05d}.dat" for n in range(10)]
    watch.mkdir()
    for name in names:  # one file under ten names, made up for the test
        (watch / name).write_bytes(content)
    block_file_stream(spark, str(watch), str(tmp_path / "store"), str(tmp_path / "checkpoint")).awaitTermination()
    store = BlockStore(spark, str(tmp_path / "store"))
    assert sorted(r.path for r in store.processed().collect()) == names
    assert store.commits.latest()["version"] == 0


def test_waiting_ledger_files_share_a_micro_batch(spark, tmp_path):
    sources = {t: str(tmp_path / "watch" / t) for t in LEDGER_TABLES}
    rows = {t: spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet") for t in LEDGER_TABLES}
    for t, path in sources.items():
        rows[t].repartition(3).write.parquet(path)
    for limit, n_batches in ((None, 1), (1, 3)):
        store = LedgerRowStore(spark, str(tmp_path / f"store-{n_batches}"))
        options = {} if limit is None else {"max_bytes_per_trigger": limit}
        for query in ledger_row_streams(spark, sources, store, str(tmp_path / f"checkpoint-{n_batches}"), **options):
            query.awaitTermination()
        assert {len(store.batches(t)) for t in LEDGER_TABLES} == {n_batches}
        assert all(store.table(t).count() == rows[t].count() for t in LEDGER_TABLES)


def test_coinbase_with_a_real_input_makes_no_edge(spark):
    zero, block = b"\0" * 32, b"\1" * 32
    key_hash = lambda n: b"\x76\xa9\x14" + bytes([n]) * 20 + b"\x88\xac"
    tx = lambda n: bytes([n]) * 32
    headers = spark.createDataFrame(
        [(block, zero, zero, 1, 0, 0, 0, "f", 0, 0)],
        "block_hash binary, prev_hash binary, merkle_root binary, version long, block_time long, bits long, "
        "nonce long, file string, offset long, size long")
    txs = spark.createDataFrame([(tx(n), block, n, 1, 0, 100) for n in (1, 2, 3)],
                                "txid binary, block_hash binary, tx_index int, version long, lock_time long, size long")
    rows = [(tx(1), block, 1, 0, zero, 2**32 - 1), (tx(2), block, 2, 0, tx(1), 0),
            (tx(3), block, 3, 0, zero, 2**32 - 1), (tx(3), block, 3, 1, tx(2), 0)]
    inputs = spark.createDataFrame([(*r, b"", 0) for r in rows],
                                   "txid binary, block_hash binary, tx_index int, vin int, prev_txid binary, "
                                   "prev_vout long, script binary, sequence long")
    outputs = spark.createDataFrame([(tx(n), block, n, 0, 50, key_hash(n)) for n in (1, 2, 3)],
                                    "txid binary, block_hash binary, tx_index int, vout long, value long, script binary")
    ledger = Ledger(spark, headers, txs, inputs, outputs)
    assert ledger.spends.count() == 2
    edges = graph.payment_edges(ledger.payments, ledger.outputs).select("src", "dst").collect()
    assert [(bytes(e.src)[0], bytes(e.dst)[0]) for e in edges] == [(1, 2)]
