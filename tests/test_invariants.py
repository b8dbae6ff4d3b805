"""Invariants: results do not depend on storage order or partitioning; values stay in range."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainsieve.functions import codec
from chainsieve.functions.opcodes import walk
from chainsieve.operators import graph
from chainsieve.operators.ledger import Ledger
from chainsieve.plans import ledger_queries
from tests.conftest import data_dir


def _shuffled(spark, folder, name, tmp_path, parts):
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    out = str(tmp_path / name)
    df.orderBy(F.rand(7)).repartition(parts).write.parquet(out)
    return spark.read.parquet(out)


def test_main_chain_ignores_storage_order(spark, tmp_path):
    folder = data_dir("sf0.01")
    tables = [_shuffled(spark, folder, t, tmp_path, 5)
              for t in ("block_headers", "ledger_txs", "tx_inputs", "tx_outputs")]
    led = Ledger(spark, *tables, materialized=False)
    got = {(bytes(r.block_hash).hex(), r.height, r.is_main) for r in led.blocks.collect()}
    want = {(r.block_hash, r.height, r.is_main) for r in ledger_queries.main_chain(spark, folder).collect()}
    assert got == want
    bal = {(bytes(r.address).hex(), r.balance) for r in
           ledger_queries.accounts.address_balances(
               ledger_queries.accounts.address_movements(led.outputs, led.spends)).collect()}
    assert bal == {(r.address, r.balance) for r in ledger_queries.address_balances(spark, folder).collect()}


def test_pagerank_ignores_partition_count(spark):
    folder = data_dir("sf0.01")
    e = spark.read.parquet(os.path.join(folder, "edge_dump.parquet"))
    base = {r.vertex: r.rank for r in graph.pagerank(e, rounds=3).ranks.collect()}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = {r.vertex: r.rank for r in graph.pagerank(e.repartition(11), rounds=3).ranks.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert max(abs(base[v] - other[v]) for v in base) < 1e-14
    assert abs(sum(base.values()) - 1.0) < 1e-12


def test_taint_is_a_share(spark):
    t = [r.taint for r in ledger_queries.taint(spark, data_dir("sf0.01")).collect()]
    assert t and all(1e-20 < x <= 1.0 + 1e-12 for x in t)


def test_statement_ends_at_set_balance(spark):
    folder = data_dir("sf0.01")
    st_rows = ledger_queries.address_statement(spark, folder).collect()
    last = max(st_rows, key=lambda r: (r.height, r.tx_index, r.side, r.io_index))
    members = {r.address for r in st_rows}
    bal = sum(r.balance for r in ledger_queries.address_balances(spark, folder).collect() if r.address in members)
    assert last.new_balance == bal


@given(st.integers(0, 255), st.binary(min_size=20, max_size=20))
@settings(max_examples=200, deadline=None)
def test_base58check_round_trip(version, payload):
    text = codec.base58check(version, payload)
    assert set(text) <= set(codec.BASE58_ALPHABET)
    if version == 0:
        assert codec.base58_address(text) == payload
        assert text.startswith("1")


@given(st.binary(max_size=300))
@settings(max_examples=300, deadline=None)
def test_script_walker_covers_every_byte(script):
    pos = 0
    for p, op, name, data, cut in walk(script):
        assert p == pos and script[p] == op
        if data is None:
            pos += 1
        else:
            width = {76: 1, 77: 2, 78: 4}.get(op, 0)
            if cut:
                assert p + 1 + width + len(data) >= len(script) or len(data) < width
                pos = len(script)
            else:
                pos = p + 1 + width + len(data)
    assert pos >= len(script)
