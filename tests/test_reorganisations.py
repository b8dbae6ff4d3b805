"""Reorganisations and confirmations against a node that replays every arrival."""

import collections
import random

import pytest

from chainsieve.operators import reorganisations
from chainsieve.plans import node_queries
from tests.conftest import data_dir

ZERO = bytes(32)


def replay(blocks, txs):
    """The main chain after each arrival, as ``(seq, time, {block: height})``."""
    parent, height, waiting, tip = {}, {}, collections.defaultdict(list), None
    for seq, block, prev, time in sorted(blocks):
        if block in parent:
            continue
        parent[block] = prev
        ready = [block] if prev == ZERO or prev in height else []
        if not ready:
            waiting[prev].append(block)
        while ready:
            b = ready.pop()
            height[b] = 0 if parent[b] == ZERO else height[parent[b]] + 1
            ready += waiting.pop(b, [])
        best = min(height, key=lambda b: (-height[b], b), default=None)
        if best is not None and (tip is None or height[best] > height[tip]):
            tip = best
        held, at = {}, tip
        while at is not None and at != ZERO:
            held[at], at = height[at], parent[at]
        yield seq, time, held


def held_txids(chain, by_block):
    out = {}
    for block, h in chain.items():
        for txid in by_block.get(block, ()):
            out[txid] = min(h, out.get(txid, h))
    return out


def plain_results(blocks, txs):
    everything, payments = collections.defaultdict(set), collections.defaultdict(set)
    for block, index, txid in txs:
        everything[block].add(txid)
        if index > 0:
            payments[block].add(txid)
    impact, before, chain = [], {}, {}
    reached, dropped, now = collections.Counter(), collections.Counter(), {}
    for seq, time, after in replay(blocks, txs):
        held = held_txids(after, everything)
        for row in impact:
            if row[5] is None and row[3] in held:
                row[5] = seq
        impact += [[seq, time, len(set(chain) - set(after)), t, h, None] for t, h in before.items() if t not in held]
        paid = held_txids(after, payments)
        for t in set(now) - set(paid):
            dropped[t] = reached[t]
        for t, h in paid.items():
            reached[t] = max(reached[t], max(after.values()) - h + 1)
        before, chain, now = held, after, paid
    risk = [(k, sum(r >= k for r in reached.values()), sum(d >= k for d in dropped.values()),
             sum(d >= k and t not in now for t, d in dropped.items())) for k in range(1, max(reached.values(), default=0) + 1)]
    return sorted(map(tuple, impact)), risk


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_node_queries_equal_a_replay(spark, scale):
    read = lambda name, *cols: [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in
                                spark.read.parquet(f"{data_dir(scale)}/{name}.parquet").select(*cols).collect()]
    impact, risk = plain_results(read("node_blocks", "seq", "block_hash", "prev_hash", "received_at"),
                                 read("node_txs", "block_hash", "tx_index", "txid"))
    assert impact and len(risk) > 5
    got = node_queries.reorg_impact(spark, data_dir(scale))
    assert sorted(map(tuple, got.collect())) == sorted(r[:3] + (r[3].hex(),) + r[4:] for r in impact)
    assert sorted(map(tuple, node_queries.confirmation_risk(spark, data_dir(scale)).collect())) == risk


@pytest.mark.parametrize("seed", range(3))
def test_random_forks(spark, seed):
    """Invented blocks: deep forks, two first blocks, late parents and blocks that come twice."""
    draw = random.Random(seed)
    name = lambda i: i.to_bytes(32, "big")
    parents = {1: 0, 2: 0}
    for i in range(3, 80):
        parents[i] = draw.choice([i - 1, i - 1, i - 2, max(1, i - draw.randint(1, 30))])
    order = sorted(parents, key=lambda i: i + draw.choice([0, 0, 0, 9]))
    order += draw.sample(order, 5)
    blocks = [(3 * s, name(b), name(parents[b]), 1000 + s) for s, b in enumerate(order, 1) if b != 40]
    txs = [(name(b), i, name(draw.randint(1000, 1150))) for b in parents for i in range(4)]
    txs += txs[:7]
    impact, risk = plain_results(blocks, txs)
    history = reorganisations.chain_history(spark.createDataFrame(
        blocks, "seq long, block_hash binary, prev_hash binary, received_at long"))
    members = spark.createDataFrame(txs, "block_hash binary, tx_index int, txid binary")
    got = reorganisations.reorg_impact(history, members).collect()
    assert sorted(tuple(r[:3]) + (bytes(r.txid),) + tuple(r[4:]) for r in got) == impact
    got = reorganisations.confirmation_risk(history, members.where("tx_index > 0")).collect()
    assert sorted(map(tuple, got)) == risk


def test_no_arrivals(spark):
    history = reorganisations.chain_history(spark.createDataFrame([], "seq long, block_hash binary, prev_hash binary, received_at long"))
    members = spark.createDataFrame([], "block_hash binary, tx_index int, txid binary")
    assert reorganisations.reorg_impact(history, members).count() == 0
    assert reorganisations.confirmation_risk(history, members).count() == 0
