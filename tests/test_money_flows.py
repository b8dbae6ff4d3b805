"""The payment core, peeling chains and tainted holdings against plain versions."""

import collections
from decimal import Decimal

import pandas as pd
import pytest

from chainsieve.operators import circulation, peeling, taint
from chainsieve.operators.ledger import ledger_for
from chainsieve.plans import flow_queries as fq
from chainsieve.plans import ledger_queries as lq
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def result(df):
    return sorted(map(tuple, df.collect()), key=str)


def reached(steps, starts):
    seen, todo = set(starts), list(starts)
    while todo:
        for b in steps.get(todo.pop(), ()):
            if b not in seen:
                seen.add(b)
                todo.append(b)
    return seen


def plain_core(pairs):
    """Components by one search forwards and one backwards from each address left."""
    after, before = collections.defaultdict(set), collections.defaultdict(set)
    for a, b in pairs:
        after[a].add(b)
        before[b].add(a)
    component = {}
    for a in sorted(set(after) | set(before)):
        if a not in component:
            for b in (reached(after, [a]) & reached(before, [a])) if after.get(a) and before.get(a) else [a]:
                component[b] = a
    sizes = collections.Counter(component.values())
    core = min(sizes, key=lambda c: (-sizes[c], c))
    members = [a for a, c in component.items() if c == core]
    leads, led = reached(before, members), reached(after, members)
    part = lambda a: "core" if component[a] == core else "in" if a in leads else "out" if a in led else "other"
    return sorted(((a, c, sizes[c], part(a)) for a, c in component.items()), key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_payment_core(spark, scale):
    pairs = [(r.src, r.dst) for r in lq.payment_edges(spark, data_dir(scale)).collect()]
    want = plain_core(pairs)
    assert {r[3] for r in want} >= {"core", "in", "out"}
    assert result(fq.payment_core(spark, data_dir(scale))) == want


@pytest.mark.parametrize("size", [40, 10_000])
def test_core_of_rings_long_paths_and_hubs(spark, size):
    """Small blocks cut every ring and path into pieces that must find each other."""
    name = lambda i: (i * 7919 % 10007).to_bytes(2, "big")
    ring = lambda *nodes: list(zip(nodes, nodes[1:] + nodes[:1]))
    pairs = (ring(*range(40)) + ring(*range(50, 60)) + ring(70, 71) + [(45, 3), (44, 45), (20, 50), (59, 62), (62, 63), (80, 81)]
             + [(100 + i, 101 + i) for i in range(40)] + [(140, 9)] + [(5, 200 + i) for i in range(30)] + [(230, 201), (81, 62)])
    rows = [(name(a), name(b), i // 3, i % 3) for i, (a, b) in enumerate(pairs)]
    table = spark.createDataFrame(rows + [(name(3), name(3), 0, 0), (None, name(3), 0, 0)],
                                  "src binary, dst binary, first_height long, first_tx_index int")
    want = plain_core([r[:2] for r in rows])
    got = [(bytes(r[0]), bytes(r[1]), r[2], r[3]) for r in circulation.payment_core(table, size).collect()]
    assert sorted(got, key=str) == want and {r[3] for r in want} == {"core", "in", "out", "other"}
    turned = table.selectExpr("dst as src", "src as dst", "first_height", "first_tx_index")
    swap = {"in": "out", "out": "in"}
    got = [(bytes(r[0]), bytes(r[1]), r[2], swap.get(r[3], r[3])) for r in circulation.payment_core(turned, size).collect()]
    assert sorted(got, key=str) == want


def test_core_of_nothing(spark):
    assert circulation.payment_core(spark.createDataFrame(
        [], "src binary, dst binary, first_height long, first_tx_index int")).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_peel_chains(spark, scale):
    led = ledger_for(spark, data_dir(scale))
    outputs, inputs, spends, first = (collections.defaultdict(list) for _ in range(4))
    for r in led.outputs.collect():
        outputs[r.height, r.tx_index].append((-r.value, r.vout, r.address, r.txid))
    for r in led.inputs.select("height", "tx_index", "is_coinbase").collect():
        inputs[r.height, r.tx_index].append(r.is_coinbase)
    for r in led.spends.collect():
        spends[r.height, r.tx_index].append(((r.prev_height, r.prev_tx_index, r.prev_vout), r.value))
        first[r.prev_height, r.prev_tx_index, r.prev_vout].append((r.height, r.tx_index))
    peels = {p for p in spends if inputs[p] == [False] and len(outputs[p]) == 2}
    after = {}
    for p in peels:
        spender = min(first.get((*p, min(outputs[p])[1]), [None]))
        if spender in peels:
            after[p] = spender
    want = []
    for p in set(after) - set(after.values()):
        run = [p]
        while run[-1] in after:
            run.append(after[run[-1]])
        parts = [max(outputs[q]) for q in run]
        value, peeled, left = spends[p][0][1], -sum(x[0] for x in parts), -min(outputs[run[-1]])[0]
        want.append((*p, outputs[p][0][3].hex(), *run[-1], outputs[run[-1]][0][3].hex(), len(run), value, Decimal(peeled), left,
                     Decimal(value - peeled - left), len({bytes(x[2]) for x in parts if x[2] is not None})))
    assert want and max(r[6] for r in want) > 2
    assert result(fq.peel_chains(spark, data_dir(scale))) == sorted(want, key=str)


def test_starts_of_long_runs(spark):
    before = {i: i - 1 if i % 300 else None for i in range(900)} | {1000: None, 1001: 1000}
    got = {r.place: r.start for r in peeling.run_starts(spark.createDataFrame(list(before.items()), "place long, before long")).collect()}
    assert got == {i: i - i % 300 if i < 900 else 1000 for i in before}


def plain_taint(spends, sources):
    """One sweep in chain order."""
    funds = collections.defaultdict(list)
    for r in spends:
        funds[r.height, r.tx_index].append(((r.prev_height, r.prev_tx_index), r.value))
    shares = {}
    for at in sorted(set(funds) | sources):
        total = sum(v for _, v in funds[at])
        share = 1.0 if at in sources else sum(v * shares.get(p, 0.0) for p, v in funds[at]) / total if total else 0.0
        if share:
            shares[at] = share
    return shares


@pytest.mark.parametrize("scale", SCALES)
def test_tainted_holdings(spark, scale):
    led = ledger_for(spark, data_dir(scale))
    places = collections.defaultdict(set)
    for r in led.txs.collect():
        places[bytes(r.txid).hex()].add((r.height, r.tx_index))
    cases = collections.defaultdict(set)
    for r in lq.read_txid_list(spark, data_dir(scale)).collect():
        cases[r.list_id] |= places[r.txid]
    spends, unspent = led.payments.collect(), lq.unspent_outputs(spark, data_dir(scale)).collect()
    want = collections.defaultdict(lambda: [0, 0, 0.0])
    for case, sources in cases.items():
        shares = plain_taint(spends, sources)
        for r in unspent:
            share = shares.get((r.height, r.tx_index), 0.0)
            if share > 1e-20:
                row = want[case, r.address or "X"]
                row[0], row[1], row[2] = row[0] + 1, row[1] + r.value, row[2] + r.value * share
    got = {(r.list_id, r.address): [r.n_outputs, int(r.value), r.tainted_value] for r in fq.tainted_holdings(spark, data_dir(scale)).collect()}
    assert len({c for c, _ in want}) > 1 and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9) for k in want)


@pytest.mark.parametrize("window", [12, 1000])
def test_sources_of_one_case_are_ordinary_to_others(spark, window):
    Spend = collections.namedtuple("Spend", "height tx_index prev_height prev_tx_index value")
    spends = [Spend(i, 0, i - 1, 0, 3) for i in range(1, 30)] + [Spend(i, 0, i - 5, 0, 1) for i in range(5, 30)]
    sources = {"a": {(2, 0), (9, 0)}, "b": {(4, 0)}, "c": {(9, 0), (28, 0)}}
    got = taint.taint_of_cases(
        spark.createDataFrame(spends, "height long, tx_index int, prev_height long, prev_tx_index int, value long"),
        spark.createDataFrame([(c, *p) for c, at in sources.items() for p in at], "case string, height long, tx_index int"), window)
    want = {(c, *p): v for c, at in sources.items() for p, v in plain_taint(spends, at).items()}
    assert {tuple(r)[:3]: r.taint for r in got.collect()} == pytest.approx(want)


def test_cases_share_the_links_of_a_window():
    links = pd.DataFrame([(0, 0, 0, 1, 0.5), (0, 1, 1, 0, 1.0), (1, 0, 1, 2, 0.25)], columns=["f_h", "f_i", "s_h", "s_i", "w"])
    # The second case has a source of its own at (1, 0), which takes nothing in.
    seeds = pd.DataFrame([("a", 0, 0, 1.0), ("b", 0, 0, 1.0), ("b", 1, 0, 1.0), ("b", 1, 0, None)], columns=["case", "height", "tx_index", "d"])
    got = {(r.case, r.height, r.tx_index): r.d for r in taint._propagate(seeds, links).itertuples()}
    assert got == {("a", 0, 0): 1.0, ("a", 0, 1): 0.5, ("a", 1, 0): 0.5, ("a", 1, 2): 0.125,
                   ("b", 0, 0): 1.0, ("b", 0, 1): 0.5, ("b", 1, 0): 1.0, ("b", 1, 2): 0.25}
