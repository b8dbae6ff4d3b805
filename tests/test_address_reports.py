"""Reports over addresses, rewards and whole blocks against plain recomputations."""

import collections
import hashlib

from chainsieve.operators.ledger import ledger_for
from chainsieve.operators.views import register_views
from chainsieve.plans import export_queries, ledger_queries as lq
from tests.conftest import data_dir

DIGITS = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def _base58check(address: str) -> str:
    raw = b"\0" + bytes.fromhex(address)
    raw += hashlib.sha256(hashlib.sha256(raw).digest()).digest()[:4]
    number, out = int.from_bytes(raw), ""
    while number:
        number, digit = divmod(number, 58)
        out = DIGITS[digit] + out
    return "1" * (len(raw) - len(raw.lstrip(b"\0"))) + out


def test_address_directory_and_reward_payouts(spark):
    folder = data_dir("sf0.01")
    outputs = lq.classify_outputs(spark, folder).collect()
    paid = collections.Counter(o.address for o in outputs if o.address)
    want = {(a, _base58check(a), n) for a, n in paid.items()}
    got = lq.address_directory(spark, folder).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want

    rewards = {(c.height, c.tx_index) for c in lq.coinbase_txs(spark, folder).collect()}
    want = {(o.height, o.txid, o.vout, o.value, o.script_type, o.address, o.address and _base58check(o.address),
             o.address is None and o.value > 0) for o in outputs if (o.height, o.tx_index) in rewards}
    got = lq.reward_payouts(spark, folder).collect()
    assert len(got) == len(want)
    assert {(r.height, r.txid, r.vout, r.value, r.script_type, r.address, r.base58, r.flagged) for r in got} == want
    keys = {(r.height, r.txid, r.vout): r.pubkey for r in lq.payout_pubkeys(spark, folder).collect()}
    assert all(r.pubkey == keys.get((r.height, r.txid, r.vout)) for r in got)


def test_address_closure_lists_whole_clusters(spark):
    folder = data_dir("sf0.01")
    clusters = {r.address: r.cluster_id for r in lq.address_clusters(spark, folder).collect()}
    members = collections.defaultdict(list)
    for address, cluster in clusters.items():
        members[cluster].append(address)
    seeds = {(r.list_id, r.address) for r in lq.read_address_list(spark, folder).collect() if r.ok}
    want = set()
    for list_id, seed in seeds:
        group = members[clusters[seed]] if seed in clusters else [seed]
        want |= {(list_id, seed, a, len(group)) for a in group}
    got = lq.address_closure(spark, folder).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_cluster_taint_matches_sequential_sweep(spark):
    folder = data_dir("sf0.01")
    moves = lq.address_movements(spark, folder).collect()
    busiest = lambda side: min(collections.Counter(m.address for m in moves if m.side == side).items(), key=lambda x: (-x[1], x[0]))[0]
    src, dst = busiest(0), busiest(1)
    clusters = {r.address: r.cluster_id for r in lq.address_clusters(spark, folder).collect()}
    sources = {(m.height, m.tx_index) for m in moves if m.side == 0 and clusters[m.address] == clusters[src]}
    spent = collections.defaultdict(list)
    for s in lq.resolve_spends(spark, folder).collect():
        spent[s.height, s.tx_index].append(((s.prev_height, s.prev_tx_index), s.value))
    taint = dict.fromkeys(sources, 1.0)
    for at in sorted(spent):
        total = sum(v for _, v in spent[at])
        if at not in sources and total:
            taint[at] = sum(v * taint.get(p, 0.0) for p, v in spent[at]) / total
    want = {("incoming", *at): taint[at] for at in {(m.height, m.tx_index) for m in moves if m.side == 1 and m.address == dst}
            if taint.get(at, 0.0) > 1e-20}
    last = max(((m.height, m.tx_index) for m in moves if m.side == 0 and m.address == dst), default=None)
    if last:
        want["latest_spend", *last] = taint.get(last, 0.0)
    got = {(r.kind, r.height, r.tx_index): r.taint for r in lq.cluster_taint(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_chain_documents_and_views_hold_the_whole_ledger(spark):
    folder = data_dir("sf0.001")
    outputs = lq.classify_outputs(spark, folder).collect()
    docs = export_queries.chain_documents(spark, folder).collect()
    assert sorted(d.height for d in docs) == sorted(b.height for b in ledger_for(spark, folder).blocks.where("is_main").collect())
    held = [(t.txid, o.vout, o.value, o.address) for d in docs for t in d.transactions or [] for o in t.outputs or []]
    assert sorted(held, key=str) == sorted([(o.txid, o.vout, o.value, o.address) for o in outputs], key=str)
    assert all([t.tx_index for t in d.transactions] == sorted(t.tx_index for t in d.transactions) for d in docs if d.transactions)

    led = ledger_for(spark, folder)
    assert register_views(led, "t_") == ["t_blocks", "t_transactions", "t_inputs", "t_outputs", "t_spends"]
    found = spark.sql("SELECT count(*) AS n, sum(s.value) AS v FROM t_spends s JOIN t_transactions t USING (height, tx_index)").first()
    rows = led.spends.collect()
    assert (found.n, found.v) == (len(rows), sum(r.value for r in rows))
