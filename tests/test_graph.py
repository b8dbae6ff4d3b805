"""Graph jobs against brute-force versions and the published toy ranking."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from chainsieve.operators import graph
from chainsieve.plans import graph_queries, ledger_queries
from tests.conftest import data_dir

# Toy graph: 1->2,3; 2->1,4,5; 3->1; 4->2,5; 5->2,4; vertex 6 has no edges.
TOY_EDGES = [(1, 2), (1, 3), (2, 1), (2, 4), (2, 5), (3, 1), (4, 2), (4, 5), (5, 2), (5, 4)]
# Converged ranks published for the toy graph (teleport 0.15, tolerance 1e-5).
TOY_RANKS = {2: 0.2751457826086084, 1: 0.20641007653393728, 4: 0.1862354215461003,
             5: 0.1862354215461003, 3: 0.11684705957458362, 6: 0.02912621283903718}


def _toy(spark):
    e = spark.createDataFrame(TOY_EDGES, "src long, dst long")
    v = spark.createDataFrame([(i,) for i in range(1, 7)], "id long")
    return e, v


def test_toy_graph_converges_to_published_ranking(spark):
    e, v = _toy(spark)
    r = graph.pagerank(e, vertices=v)
    got = {row["vertex"]: row["rank"] for row in r.ranks.collect()}
    assert r.rounds == 27
    for k, want in TOY_RANKS.items():
        assert abs(got[k] - want) < 1e-7
    assert abs(sum(got.values()) - 1.0) < 1e-12


def _pagerank_brute(edges, verts, rounds):
    n = len(verts)
    out = collections.Counter(s for s, _ in edges)
    r = {v: 1.0 / n for v in verts}
    for _ in range(rounds):
        d = sum(r[v] for v in verts if out[v] == 0)
        nxt = {v: 0.0 for v in verts}
        for s, t in edges:
            nxt[t] += r[s] / out[s]
        r = {v: 0.15 / n + 0.85 * (nxt[v] + d / n) for v in verts}
    return r


@pytest.mark.parametrize("rounds", [1, 5])
def test_fixed_rounds_match_brute_force(spark, rounds):
    folder = data_dir("sf0.01")
    ed = spark.read.parquet(os.path.join(folder, "edge_dump.parquet")).collect()
    edges = [(bytes(x.src).hex(), bytes(x.dst).hex()) for x in ed]
    verts = sorted({a for e in edges for a in e})
    want = _pagerank_brute(edges, verts, rounds)
    got = {r.vertex: r.rank for r in graph_queries.pagerank(spark, folder, rounds).collect()}
    assert set(got) == set(want)
    assert max(abs(got[v] - want[v]) for v in verts) < 1e-12


def test_hub_sources_are_salted_without_changing_ranks(spark, monkeypatch):
    # A star with one source and many targets, split over several salt slices.
    edges = [(0, i) for i in range(1, 40)] + [(i, 0) for i in range(1, 5)]
    e = spark.createDataFrame(edges, "src long, dst long")
    plain = {r.vertex: r.rank for r in graph.pagerank(e, rounds=4).ranks.collect()}
    monkeypatch.setattr(graph, "SALT_CHUNK", 7)
    salted = {r.vertex: r.rank for r in graph.pagerank(e, rounds=4).ranks.collect()}
    assert max(abs(plain[v] - salted[v]) for v in plain) < 1e-15


def test_clusters_match_union_find(spark):
    folder = data_dir("sf0.01")
    spends = ledger_queries.resolve_spends(spark, folder).collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_tx = collections.defaultdict(set)
    for r in spends:
        if r.address:
            by_tx[(r.height, r.tx_index)].add(r.address)
            parent.setdefault(r.address, r.address)
    for members in by_tx.values():
        m = sorted(members)
        for a in m[1:]:
            ra, rb = find(a), find(m[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = collections.defaultdict(list)
    for a in parent:
        comps[find(a)].append(a)
    want = {a: (min(c), len(c)) for c in comps.values() for a in c}
    got = {r.address: (r.cluster_id, r.cluster_size) for r in ledger_queries.address_clusters(spark, folder).collect()}
    assert got == want


def test_long_path_component(spark):
    # A path of 200 nodes needs many label-propagation rounds but few star rounds.
    links = spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long")
    comp = graph.connected_components(links).collect()
    assert {r.component for r in comp} == {0}
    assert len(comp) == 201


@pytest.mark.parametrize("window", [None, 1, 7, 1024])
def test_taint_matches_sequential_sweep(spark, window):
    folder = data_dir("sf0.01")
    spends = ledger_queries.resolve_spends(spark, folder).collect()
    lines = spark.read.parquet(os.path.join(folder, "txid_lists.parquet"))
    first = lines.agg(F.min("list_id")).collect()[0][0]
    ids = {r.txid for r in ledger_queries.read_txid_list(spark, folder).where(F.col("list_id") == first).collect()}
    txs = ledger_queries.ledger_before(spark, folder, 10**9).collect()
    sources = {(t.height, t.tx_index) for t in txs if t.txid in ids}
    ins = collections.defaultdict(list)
    for s in spends:
        ins[(s.height, s.tx_index)].append(((s.prev_height, s.prev_tx_index), s.value))
    taint = {}
    for pos in sorted({(t.height, t.tx_index) for t in txs}):
        if pos in sources:
            taint[pos] = 1.0
            continue
        tot = sum(v for _, v in ins[pos])
        num = sum(v * taint.get(p, 0.0) for p, v in ins[pos])
        taint[pos] = num / tot if tot and num else 0.0
    want = {p: t for p, t in taint.items() if t > 1e-20}
    if window is None:
        from chainsieve.operators import taint as taint_ops
        src = spark.createDataFrame(sorted(sources), "height bigint, tx_index int")
        led = ledger_queries.ledger_for(spark, folder)
        got = {(r.height, r.tx_index): r.taint for r in taint_ops.taint_by_hops(led.spends, src).collect()
               if r.taint > 1e-20}
    else:
        from chainsieve.operators import taint as taint_ops
        src = spark.createDataFrame(sorted(sources), "height bigint, tx_index int")
        led = ledger_queries.ledger_for(spark, folder)
        got = {(r.height, r.tx_index): r.taint for r in taint_ops.taint(led.spends, src, window).collect()
               if r.taint > 1e-20}
    assert set(got) == set(want)
    assert max(abs(got[p] - want[p]) for p in want) < 1e-12


def test_toy_graph_from_adjacency_text(spark, tmp_path):
    # The toy graph as tab-separated adjacency lines; vertex 6 is a lone id without edges.
    lines = ["1\t2\t3", "2\t1\t4\t5", "3\t1", "4\t2\t5", "5\t2\t4", "6"]
    path = tmp_path / "graph.txt"
    path.write_text("\n".join(lines))
    from chainsieve.sources import edgefiles
    edges, verts = edgefiles.adjacency_edges(edgefiles.read_adjacency_text(spark, str(path)))
    r = graph.pagerank(edges, vertices=verts)
    got = {int(row["vertex"]): row["rank"] for row in r.ranks.collect()}
    assert r.rounds == 27
    assert all(abs(got[k] - v) < 1e-7 for k, v in TOY_RANKS.items())
