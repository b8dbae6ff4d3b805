"""Owners, distances, supply, income and listed transactions against plain versions.

The plain versions start from the ledger's own main-chain tables, which other tests check.
"""

import collections
import datetime

import pytest

from chainsieve.operators import distance
from chainsieve.operators.ledger import ledger_for
from chainsieve.plans import ledger_queries as lq
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


def plain(df, *cols):
    return [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.select(*cols).collect()]


def result(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module", params=SCALES)
def data(spark, request):
    led = ledger_for(spark, data_dir(request.param))
    return {
        "folder": data_dir(request.param),
        "blocks": plain(led.blocks.where("is_main"), "height", "block_time"),
        "outputs": plain(led.outputs, "height", "tx_index", "vout", "value", "script_type", "address", "script", "block_time", "txid"),
        "spends": plain(led.spends, "height", "tx_index", "vin", "prev_height", "prev_tx_index", "prev_vout", "value", "address"),
        "inputs": plain(led.inputs, "height", "tx_index", "vin", "prev_txid", "prev_vout", "script", "is_coinbase", "txid"),
        "clusters": {r["address"]: r["cluster_id"] for r in lq.address_clusters(spark, data_dir(request.param)).collect()},
    }


def coinbases(data):
    return {(r[0], r[1]) for r in data["inputs"] if r[6]}


def plain_payments(data):
    entity = lambda a: data["clusters"].get(a.hex(), a.hex())
    payer = {(r[0], r[1]): entity(r[7]) for r in data["spends"] if r[7] is not None and (r[0], r[1]) not in coinbases(data)}
    for h, i, _, value, _, address, _, time, _ in data["outputs"]:
        if address is not None and (h, i) in payer and entity(address) != payer[h, i]:
            yield payer[h, i], entity(address), value, h, i, time


def test_entity_payments(spark, data):
    want = collections.defaultdict(list)
    for payer, payee, *rest in plain_payments(data):
        want[payer, payee].append(rest)
    want = [(*k, sum(r[0] for r in v), len(v), len({(r[1], r[2]) for r in v}), min(r[1] for r in v), max(r[1] for r in v))
            for k, v in want.items()]
    assert want and result(lq.entity_payments(spark, data["folder"])) == result_of(want, 2)


def result_of(rows, *decimals):
    from decimal import Decimal
    return sorted((tuple(Decimal(v) if i in decimals else v for i, v in enumerate(r)) for r in rows), key=str)


def test_named_flows(spark, data):
    votes = collections.defaultdict(set)
    labels = spark.read.parquet(f"{data['folder']}/address_lists.parquet").select("list_id", "line_no", "label").distinct()
    for r in lq.read_address_list(spark, data["folder"]).join(labels, ["list_id", "line_no"]).collect():
        name = (r.label or "").strip(" \t\r\n")
        if r.ok and name:
            votes[data["clusters"].get(r.address, r.address), name].add(r.address)
    names = {}
    for (entity, name), members in votes.items():
        names[entity] = min(names.get(entity, (1, b"")), (-len(members), name.encode()))
    want = collections.defaultdict(lambda: [0, 0])
    for payer, payee, value, _, _, time in plain_payments(data):
        pair = tuple(names.get(e, (0, b""))[1].decode() for e in (payer, payee))
        if any(pair):
            month = datetime.datetime.fromtimestamp(time, datetime.UTC).date().replace(day=1)
            want[month, *pair][0] += 1
            want[month, *pair][1] += value
    assert want and result(lq.named_flows(spark, data["folder"])) == result_of([(*k, *v) for k, v in want.items()], 4)


def plain_distances(edges, seeds):
    out = {s: (0, s) for s in seeds}
    front = dict(zip(seeds, seeds))
    hops = 0
    while front:
        hops += 1
        new = {}
        for a, seed in front.items():
            for b in edges.get(a, ()):
                if b not in out:
                    new[b] = min(seed, new.get(b, seed))
        out.update({b: (hops, s) for b, s in new.items()})
        front = new
    return sorted((a, *v) for a, v in out.items())


def test_payment_distance(spark, data):
    edges = collections.defaultdict(set)
    for r in lq.payment_edges(spark, data["folder"]).collect():
        edges[r.src].add(r.dst)
    lines = lq.read_address_list(spark, data["folder"]).where("ok").collect()
    first = min(r.list_id for r in lines)
    want = plain_distances(edges, {r.address for r in lines if r.list_id == first})
    assert max(r[1] for r in want) > 2
    assert result(lq.payment_distance(spark, data["folder"])) == sorted(want, key=str)


def test_distances_of_long_paths_and_hubs(spark, monkeypatch):
    monkeypatch.setattr(distance, "BROADCAST_MAX_ROWS", 3)
    name = lambda i: i.to_bytes(2, "big")
    pairs = [(i, i + 1) for i in range(25)] + [(5, 100 + i) for i in range(50)] + [(120, 3), (7, 7), (200, 6)]
    edges = collections.defaultdict(set)
    for a, b in pairs:
        edges[name(a)].add(name(b))
    table = spark.createDataFrame([(name(a), name(b)) for a, b in pairs], "src binary, dst binary")
    seeds = spark.createDataFrame([(name(s),) for s in (0, 200, 0, 999)] + [(None,)], "address binary")
    got = plain(distance.distances(table, seeds), "address", "hops", "seed")
    assert sorted(got) == plain_distances(edges, {name(s) for s in (0, 200, 999)})
    assert distance.distances(table, seeds.where("false")).count() == 0


def test_supply_audit(spark, data):
    made, spent, lost, first = (collections.Counter() for _ in range(4))
    for r in data["outputs"]:
        made[r[0]] += r[3]
        lost[r[0]] += r[3] * (r[4] == -2)
    for r in sorted(data["spends"]):
        if r[3:6] not in first:
            first[r[3:6]] = 1
            spent[r[0]] += r[6]
    want, supply, gone, allowed = [], 0, 0, 0
    for h, time in sorted(data["blocks"]):
        supply += made[h] - spent[h]
        gone += lost[h]
        allowed += 5_000_000_000 >> (h // 210_000)
        want.append((h, time, made[h], spent[h], supply, gone, allowed, supply - allowed))
    assert result(lq.supply_audit(spark, data["folder"])) == result_of(want, 2, 3, 4, 5, 6, 7)
    unspent = lq.unspent_outputs(spark, data["folder"]).agg({"value": "sum"}).first()[0]
    assert supply == unspent


def test_mining_income(spark, data):
    income = collections.defaultdict(lambda: collections.defaultdict(list))
    for h, i, _, value, _, address, _, time, _ in data["outputs"]:
        if (h, i) in coinbases(data) and address is not None:
            month = datetime.datetime.fromtimestamp(time, datetime.UTC).strftime("%Y-%m")
            income[month][address.hex()].append((h, value))
    want = {}
    for month, earners in income.items():
        total = sum(v for rows in earners.values() for _, v in rows)
        order = sorted(earners, key=lambda a: (-sum(v for _, v in earners[a]), a))
        for rank, a in enumerate(order, 1):
            value = sum(v for _, v in earners[a])
            want[month, a] = (len({h for h, _ in earners[a]}), value, value / total if total else 0, rank)
    got = {(r.month, r.address): (r.n_blocks, int(r.value), r.share, r["rank"]) for r in lq.mining_income(spark, data["folder"]).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-12) for k in want)


def test_transaction_io(spark, data):
    listed = {r.txid for r in lq.read_txid_list(spark, data["folder"]).collect()}
    hexed = lambda b: None if b is None else b.hex()
    outputs = {(r[0], r[1], r[2]): r for r in data["outputs"]}
    spends = {(r[0], r[1], r[2]): outputs[r[3:6]] for r in data["spends"]}
    want = [(r[8].hex(), r[0], r[1], "output", r[2], r[3], r[4], hexed(r[5]), r[6].hex(), None, None, None)
            for r in data["outputs"] if r[8].hex() in listed]
    for h, i, vin, prev, vout, script, own, txid in data["inputs"]:
        if txid.hex() in listed:
            out = spends.get((h, i, vin))
            spent = (out[3], out[4], hexed(out[5])) if out else (5_000_000_000 >> (h // 210_000) if own else None, None, None)
            want.append((txid.hex(), h, i, "input", vin, *spent, script.hex(), None if own else prev.hex(), None if own else vout,
                         out[6].hex() if out else None))
    assert want and result(lq.transaction_io(spark, data["folder"])) == sorted(want, key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_top_receivers_keep_their_bound(spark, scale):
    m = lq.movements_of(ledger_for(spark, data_dir(scale))).where("side = 1")
    exact = {bytes(r.address).hex(): r["count"] for r in m.groupBy("address").count().collect()}
    n = sum(exact.values())
    for tracked in (10_000, 4_000):
        got = lq.approx_top_receivers(spark, data_dir(scale), tracked=tracked).collect()
        assert [r["rank"] for r in got] == list(range(1, 21))
        assert got == sorted(got, key=lambda r: (-r.est, r.address))
        assert all(exact[r.address] <= r.est <= exact[r.address] + 0.001 * n for r in got)
        assert {a for a, c in exact.items() if c > n / 20} <= {r.address for r in got}
