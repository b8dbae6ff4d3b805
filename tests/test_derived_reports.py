"""Reports derived from movements, clusters and taint, against plain-Python versions."""

import collections
import datetime
import os

from pyspark.sql import functions as F

from chainsieve.plans import ledger_queries as lq
from tests.conftest import data_dir

FOLDER = "sf0.01"


def _members(spark, folder, smallest=True):
    rows = lq.read_address_list(spark, folder).collect()
    first = min(r.list_id for r in rows)
    sets = collections.defaultdict(set)
    for r in rows:
        sets[r.list_id]
        if r.ok:
            sets[r.list_id].add(r.address)
    return sets[first] if smallest else sets


def _moves(spark, folder):
    return sorted(lq.address_movements(spark, folder).collect(),
                  key=lambda r: (r.height, r.tx_index, r.side, r.io_index))


def _day(t):
    return datetime.datetime.fromtimestamp(t, datetime.timezone.utc).date()


def test_address_transactions(spark):
    folder = data_dir(FOLDER)
    members = _members(spark, folder)
    per = collections.OrderedDict()
    for m in _moves(spark, folder):
        if m.address in members:
            k = (m.height, m.tx_index)
            rec = per.setdefault(k, [m.txid, m.block_time, 0, 0, set()])
            rec[2 if m.side == 1 else 3] += m.delta if m.side == 1 else -m.delta
            rec[4].add(m.address)
    run, want = 0, {}
    for (h, i), (txid, t, rec, sent, addrs) in per.items():
        run += rec - sent
        want[(h, i)] = (txid, t, rec, sent, rec - sent, run, len(addrs))
    got = {(r.height, r.tx_index): (r.txid, r.block_time, r.received, r.sent, r.net, r.balance_after, r.n_addresses)
           for r in lq.address_transactions(spark, folder).collect()}
    assert got == want


def test_balance_history_daily(spark):
    folder = data_dir(FOLDER)
    members = _members(spark, folder)
    run = collections.Counter()
    want = {}
    for m in _moves(spark, folder):
        if m.address in members:
            run[m.address] += m.delta
            k = (m.address, _day(m.block_time))
            n, d, _ = want.get(k, (0, 0, 0))
            want[k] = (n + 1, d + m.delta, run[m.address])
    got = {(r.address, r.day): (r.n_movements, r.delta, r.balance)
           for r in lq.balance_history_daily(spark, folder).collect()}
    assert got == want


def test_cluster_balances(spark):
    folder = data_dir(FOLDER)
    clusters = {r.address: r.cluster_id for r in lq.address_clusters(spark, folder).collect()}
    per = collections.defaultdict(lambda: [0, 0, 0])
    for r in lq.address_balances(spark, folder).collect():
        c = per[clusters.get(r.address, r.address)]
        c[0] += 1
        c[1] += r.balance > 0
        c[2] += r.balance
    order = sorted(per, key=lambda c: (-per[c][2], c))
    want = {c: (*per[c], i + 1) for i, c in enumerate(order)}
    got = {r.cluster_id: (r.n_addresses, r.n_positive, r.balance, r.rank)
           for r in lq.cluster_balances(spark, folder).collect()}
    assert got == want


def test_watchlist_exposure(spark):
    folder = data_dir(FOLDER)
    taint = {(r.height, r.tx_index): r.taint for r in lq.taint(spark, folder).collect()}
    sets = _members(spark, folder, smallest=False)
    credits = [m for m in _moves(spark, folder) if m.side == 1]
    got = {r.list_id: r for r in lq.watchlist_exposure(spark, folder).collect()}
    for lid, members in sets.items():
        mine = [m for m in credits if m.address in members]
        r = got[lid]
        assert r.n_members == len(members)
        assert r.received == sum(m.delta for m in mine)
        assert abs(r.tainted_received - sum(m.delta * taint.get((m.height, m.tx_index), 0.0) for m in mine)) < 1e-3
        assert r.n_tainted_credits == sum(1 for m in mine if taint.get((m.height, m.tx_index), 0.0) > 1e-20)


def test_approximate_queries_meet_their_bounds(spark):
    folder = data_dir(FOLDER)
    exact = {r.day: r.n_active_addresses for r in lq.daily_chain_activity(spark, folder).collect()}
    for r in lq.approx_daily_active_addresses(spark, folder).collect():
        e = exact[r.day]
        assert abs(r.approx_active - e) <= (0.05 * e if e >= 1000 else 10)
    outs = lq.classify_outputs(spark, folder).collect()
    by_type = collections.defaultdict(list)
    for o in outs:
        by_type[o.script_type].append(o.value)
    for r in lq.approx_value_quantiles(spark, folder).collect():
        vals = sorted(by_type[r.script_type])
        n = len(vals)
        assert r.n_outputs == n
        lo = sum(1 for v in vals if v < r.value_q)
        hi = sum(1 for v in vals if v <= r.value_q)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n
    credits = collections.Counter(m.address for m in _moves(spark, folder) if m.side == 1)
    n = sum(credits.values())
    top = lq.approx_top_receivers(spark, folder).collect()
    assert len(top) == 20
    for r in top:
        assert credits[r.address] <= r.est <= credits[r.address] + 0.001 * n
    heavy = {a for a, c in credits.items() if c > n / 20}
    assert heavy <= {r.address for r in top}


def test_validate_ledger_kinds(spark):
    folder = data_dir(FOLDER)
    found = lq.validate_ledger(spark, folder).collect()
    kinds = collections.Counter(r.kind for r in found)
    unresolved = lq.unresolved_inputs(spark, folder).collect()
    assert kinds["unresolved_input"] == len({(r.txid, r.vin) for r in unresolved})
    blocks = lq.main_chain(spark, folder).collect()
    assert kinds["unconnected_block"] == sum(1 for b in blocks if b.height is None)
    assert kinds["off_main_block"] == sum(1 for b in blocks if b.height is not None and not b.is_main)
    hdr = spark.read.parquet(os.path.join(folder, "block_headers.parquet"))
    twice = hdr.groupBy("block_hash").count().where(F.col("count") > 1).count()
    assert kinds["block_stored_twice"] == twice
    assert kinds["txid_reused"] == len(lq.repeated_txids(spark, folder).collect())
