"""Raw block decoding, exports and sinks."""

import hashlib
import os

from chainsieve.functions.opcodes import walk
from chainsieve.plans import export_queries, graph_queries, ledger_queries
from tests.conftest import data_dir


def _dsha(b):
    return hashlib.sha256(hashlib.sha256(b).digest()).digest()


def _merkle(txids):
    level = [bytes.fromhex(t)[::-1] for t in txids]
    while len(level) > 1:
        if len(level) % 2:
            level.append(level[-1])
        level = [_dsha(level[i] + level[i + 1]) for i in range(0, len(level), 2)]
    return level[0][::-1].hex()


def test_relational_export_keys_resolve(spark, tmp_path):
    folder = data_dir("sf0.01")
    out = str(tmp_path / "rel")
    outputs = export_queries.relational_export(spark, folder, out_dir=out).collect()
    tables = {n: spark.read.parquet(f"{out}/{n}").collect() for n in ("blocks", "transactions", "inputs")}
    tx_ids = [r.id for r in tables["transactions"]]
    assert sorted(tx_ids) == list(range(len(tx_ids)))
    assert sorted(r.id for r in outputs) == list(range(len(outputs)))
    assert {r.tx_id for r in outputs} <= set(tx_ids)
    block_ids = {r.id for r in tables["blocks"]}
    assert {r.block_id for r in tables["transactions"]} <= block_ids
    out_by_id = {r.id: r for r in outputs}
    for r in tables["inputs"]:
        assert out_by_id[r.output_id].offset == r.offset
        assert r.tx_id in set(tx_ids)


def test_ranking_lines_in_rank_order(spark):
    folder = data_dir("sf0.01")
    lines = graph_queries.write_ranking(spark, folder).collect()
    ranked = graph_queries.rank_addresses(spark, folder).collect()
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    assert [r.address for r in sorted(lines, key=lambda r: r.line_no)] == \
        [r.base58 for r in sorted(ranked, key=lambda r: r.position)]


def test_script_tokens_match_walker(spark):
    folder = data_dir("sf0.01")
    rows = export_queries.script_tokens(spark, folder).collect()
    got = {(r.txid, r.vout, r.pos): (r.opcode, r.name, r.data, r.truncated) for r in rows}
    assert len(got) == len(rows)
    outs = ledger_queries.ledger_for(spark, folder).outputs.select("txid", "vout", "script").collect()
    want = {}
    for o in outs:
        for pos, op, name, data, cut in walk(bytes(o.script)):
            want[(bytes(o.txid).hex(), o.vout, pos)] = (op, name, None if data is None else data.hex(), cut)
    assert got == want


def test_payout_pubkeys_lie_on_the_curve(spark):
    p = 2**256 - 2**32 - 977
    for r in ledger_queries.payout_pubkeys(spark, data_dir("sf0.01")).collect():
        if r.pubkey is None:
            assert not r.on_curve
            continue
        x, y = int(r.pubkey[2:66], 16), int(r.pubkey[66:], 16)
        if r.script_type == 2:
            assert (y * y - x ** 3 - 7) % p == 0


def test_embedded_message_text(spark):
    for r in ledger_queries.embedded_messages(spark, data_dir("sf0.01")).collect():
        raw = bytes.fromhex(r.script_hex)
        assert r.text == "".join(chr(b) if 0x20 <= b <= 0x7E else "." for b in raw)


def test_relational_export_as_tab_separated_text(spark, tmp_path):
    from chainsieve.operators.ledger import ledger_for
    folder = data_dir("sf0.01")
    tables = export_queries.relational_tables(ledger_for(spark, folder))
    out = str(tmp_path / "tsv")
    paths = export_queries.write_relational(tables, out, "tsv")
    txs = spark.read.option("header", True).option("sep", "\t").csv(paths["transactions"]).collect()
    assert len(txs) == tables["transactions"].count()
    assert all(len(r.hash) == 64 and r.hash == r.hash.lower() for r in txs)


def test_flagship_writes_export_ranking_and_progress(spark, tmp_path):
    from chainsieve.sources import edgefiles
    folder = data_dir("sf0.01")
    out = str(tmp_path / "central")
    top = graph_queries.central_addresses(spark, folder, out_dir=out).collect()
    edges = {(r.src, r.dst) for r in ledger_queries.payment_edges(spark, folder).collect()}
    exported = edgefiles.read_edge_records(spark, f"{out}/edges").collect()
    assert len(exported) == len(edges)
    assert {(bytes(r.src).hex(), bytes(r.dst).hex()) for r in exported} == edges
    assert all(os.path.getsize(os.path.join(out, "edges", f)) % 40 == 0
               for f in os.listdir(os.path.join(out, "edges")) if f.endswith(".bin"))
    lines = edgefiles.read_ranking_lines(spark, f"{out}/ranking").collect()
    vertices = {a for e in edges for a in e}
    assert len(lines) == len(vertices)
    assert [r.rank for r in sorted(lines, key=lambda r: r.line_no)][:len(top)] == \
        [float(f"{r['rank']:.16e}") for r in top]
    progress = spark.read.json(f"{out}/progress").collect()
    assert sorted(r["round"] for r in progress) == list(range(1, top[0].rounds + 1))
    assert max(progress, key=lambda r: r["round"]).unchanged == len(vertices)
