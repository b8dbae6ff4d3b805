"""List parsing, statements and balances against plain-Python versions."""

import collections
import os
import re

from pyspark.sql import functions as F

from chainsieve.functions import codec
from chainsieve.plans import ledger_queries
from chainsieve.sources import lists
from tests.conftest import data_dir

HEX40 = re.compile(r"^[0-9a-fA-F]{40}([^0-9a-fA-F]|$)")


def _parse(line):
    if HEX40.match(line):
        return line[:40].lower()
    a = codec.base58_address(line)
    return a.hex() if a else None


def test_read_address_list_matches_python(spark):
    folder = data_dir("odd")
    got = {(r.list_id, r.line_no, r.line): (r.address, r.ok)
           for r in ledger_queries.read_address_list(spark, folder).collect()}
    raw = spark.read.parquet(os.path.join(folder, "address_lists.parquet")).collect()
    want = {(r.list_id, r.line_no, r.line): (_parse(r.line), _parse(r.line) is not None) for r in raw}
    assert got == want


def test_address_list_edge_lines(spark):
    # Made-up list lines for the test: valid forms, padding, comments and corrupted digits.
    good = codec.base58check(0, bytes(range(20)))
    lines = [good, " " + good, good + "\r", "#" + good, "", bytes(range(20)).hex().upper(),
             bytes(range(20)).hex() + " note", bytes(range(20)).hex() + "ab", good[:-1] + "1",
             codec.base58check(5, bytes(range(20)))]
    df = spark.createDataFrame([("l", i, s) for i, s in enumerate(lines)], "list_id string, line_no int, line string")
    out = {r.line_no: r.address for r in lists.read_address_list(df).collect()}
    addr = bytes(range(20))
    assert out == {0: addr, 1: None, 2: None, 3: None, 4: None, 5: addr, 6: addr, 7: None,
                   8: None if codec.base58_address(good[:-1] + "1") is None else addr, 9: None}


def test_txid_list_rules(spark):
    h = "ab" * 32
    lines = [h, h.upper() + "\tnote", " " + h, h[:63], h[:30] + "zz" + h[32:], h + h, "txid", ""]
    df = spark.createDataFrame([("t", i, s) for i, s in enumerate(lines)], "list_id string, line_no int, line string")
    out = [(bytes(r.txid).hex(), r.first_line, r.n_lines) for r in lists.read_txid_list(df).collect()]
    assert out == [(h, 0, 3)]


def test_statement_is_running_sum_of_set(spark):
    folder = data_dir("sf0.01")
    first = spark.read.parquet(os.path.join(folder, "address_lists.parquet")).agg(F.min("list_id")).collect()[0][0]
    members = {r.address for r in ledger_queries.read_address_list(spark, folder).collect()
               if r.list_id == first and r.ok}
    moves = sorted((r.height, r.tx_index, r.side, r.io_index, r.delta, r.address)
                   for r in ledger_queries.address_movements(spark, folder).collect() if r.address in members)
    st = ledger_queries.address_statement(spark, folder).collect()
    got = sorted((r.height, r.tx_index, r.side, r.io_index, r.delta, r.new_balance, r.old_balance) for r in st)
    run, want = 0, []
    for h, i, s, io, d, _ in moves:
        run += d
        want.append((h, i, s, io, d, run, run - d))
    assert got == want


def test_statement_totals_match_movements(spark):
    folder = data_dir("sf0.01")
    parsed = ledger_queries.read_address_list(spark, folder).collect()
    sets = collections.defaultdict(set)
    for r in parsed:
        sets[r.list_id]
        if r.ok:
            sets[r.list_id].add(r.address)
    moves = ledger_queries.address_movements(spark, folder).collect()
    got = {r.list_id: (r.n_addresses, r.n_movements, r.received, r.spent, r.balance)
           for r in ledger_queries.statement_totals(spark, folder).collect()}
    for lid, members in sets.items():
        m = [r.delta for r in moves if r.address in members]
        rec = sum(d for d in m if d > 0)
        spent = -sum(d for d in m if d < 0)
        assert got[lid] == (len(members), len(m), rec, spent, rec - spent)


def test_top_balances_order_and_base58(spark):
    folder = data_dir("sf0.01")
    bal = sorted(((-r.balance, r.address) for r in ledger_queries.address_balances(spark, folder).collect()))[:100]
    top = ledger_queries.top_balances(spark, folder).collect()
    assert [(r.rank, r.address, r.balance) for r in top] == [(i + 1, a, -b) for i, (b, a) in enumerate(bal)]
    assert all(r.base58 == codec.base58check(0, bytes.fromhex(r.address)) for r in top)
    assert all(r.balance_coins * 10**8 == r.balance for r in top)


def test_balances_sum_to_unspent_solved_value(spark):
    folder = data_dir("sf0.01")
    total = ledger_queries.balance_summary(spark, folder).collect()[0].total_balance
    unspent = sum(r.value for r in ledger_queries.unspent_outputs(spark, folder).collect() if r.address)
    assert total == unspent


def test_statement_csv_round_trip(spark, tmp_path):
    folder = data_dir("sf0.01")
    st = sorted(ledger_queries.address_statement(spark, folder).collect(),
                key=lambda r: (r.height, r.tx_index, r.side, r.io_index))
    out = str(tmp_path / "csv")
    back = ledger_queries.write_statement_csv(spark, folder, out_dir=out).collect()
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, files[0])) as fh:
        assert fh.readline().strip() == "Time,Address,TXId,TXAmount,NewBalance"
    assert [(r.Time, r.Address, r.TXId, r.TXAmount * 10**8, r.NewBalance * 10**8) for r in back] == \
        [(r.block_time // 86400 + 25569, r.address, r.txid, r.delta, r.new_balance) for r in st]
