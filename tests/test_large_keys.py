"""Plans for tables with hot keys and loops: same results, bounded groups, no needless shuffles."""

from pyspark.sql import functions as F

from chainsieve import session
from chainsieve.operators import graph, taint
from chainsieve.operators.ledger import Ledger
from tests.conftest import data_dir


def test_components_with_hot_keys_looked_up_apart(spark, monkeypatch):
    # Two stars and a path; the bounds are lowered so that star centres count as hot.
    links = [(0, i) for i in range(1, 60)] + [(100, i) for i in range(101, 130)] + [(i, i + 1) for i in range(200, 220)]
    monkeypatch.setattr(graph, "BROADCAST_MAX_ROWS", 20)
    monkeypatch.setattr(graph, "SALT_CHUNK", 5)
    comp = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert comp == {**{i: 0 for i in range(60)}, **{i: 100 for i in range(100, 130)}, **{i: 200 for i in range(200, 221)}}


def test_look_up_takes_each_row_once(spark, monkeypatch):
    rows = spark.createDataFrame([(i % 3 and 1, i) for i in range(90)] + [(k, k) for k in range(2, 9)], "k long, v long")
    table = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("v").alias("top"))
    want = sorted(map(tuple, rows.join(table.drop("n"), "k").collect()))
    monkeypatch.setattr(graph, "BROADCAST_MAX_ROWS", 10)
    monkeypatch.setattr(graph, "SALT_CHUNK", 4)
    got = graph.look_up(rows, table, "k", "n", rows.count())
    assert sorted(map(tuple, got.collect())) == want


def test_long_tables_do_not_pass_through_the_driver_in_each_round(spark):
    hinted = lambda rows: "broadcast" in session.maybe_broadcast(spark.range(3), rows)._jdf.queryExecution().logical().toString()
    assert hinted(1000) and not hinted(500_000)


def test_long_tables_are_shuffled_however_few_bytes_they_take(spark):
    plan = lambda rows: spark.range(9).join(session.maybe_broadcast(spark.range(3), rows), "id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan(1000) and "BroadcastHashJoin" not in plan(500_000)


def test_busy_keys_alone_are_broadcast_by_a_long_look_up(spark, monkeypatch):
    monkeypatch.setattr(graph, "BROADCAST_MAX_ROWS", 10)
    rows = spark.range(90).select((F.col("id") % 7).alias("k"), "id")
    found = graph.look_up(rows, rows.groupBy("k").agg(F.count(F.lit(1)).alias("n")), "k", "n", 90)
    assert "SortMergeJoin" in found._jdf.queryExecution().executedPlan().toString()


def test_blocks_of_a_long_chain_are_not_broadcast(spark):
    led = Ledger.from_parquet(spark, data_dir())
    led.main_blocks
    led._counts["main_blocks"] = 500_000
    plan = led._on_main(led.raw_inputs, ["tx_index", "vin"])._jdf.queryExecution().executedPlan().toString()
    # Inputs and blocks are dealt once each, and the grouping finds the inputs in place.
    assert "Broadcast" not in plan and plan.count("Exchange hashpartitioning") == 2, plan


def test_links_stay_in_place_for_grouped_rows(spark):
    kept = session.keep_dealt(spark.range(1000).select((F.col("id") % 50).alias("block")), 1000, None, "block")
    parts = kept.rdd.getNumPartitions()
    kept.unpersist()
    assert parts == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_cached_side_of_a_loop_is_not_shuffled_again(spark, monkeypatch):
    monkeypatch.setattr(session, "BROADCAST_MAX_ROWS", 0)
    edges = spark.range(1000).select((F.col("id") % 50).alias("src"), F.col("id").alias("dst"))
    kept = session.keep_dealt(edges, 1000, 1000, "src")
    ranks = spark.range(50).select(F.col("id").alias("src"), F.rand(1).alias("r"))
    assert kept.join(ranks, "src").count() == 1000
    plan = kept.join(ranks.hint("merge"), "src")._jdf.queryExecution().executedPlan().toString()
    kept.unpersist()
    # One exchange deals the ranks; others are those that dealt the cached edges once.
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len([line for line in exchanges if "REPARTITION_BY_NUM" not in line]) == 1, plan


def test_taint_windows_are_bounded_inside_one_busy_block(spark):
    # All transactions stand in one block; each spends from the two before it.
    n, size = 300, 50
    links = spark.createDataFrame([(0, i - k, 0, i, 0.5) for i in range(2, n) for k in (1, 2)],
                                  "f_h long, f_i int, s_h long, s_i int, w double")
    sources = spark.createDataFrame([(0, 0)], "s_h long, s_i int")
    win = {r.tx_index: r.win for r in taint.position_windows(links, sources, size).collect()}
    assert len(win) == n
    assert [win[i] for i in range(n)] == sorted(win.values())
    inside = [win[r.s_i] for r in links.collect() if win[r.s_i] == win[r.f_i]]
    assert len(set(win.values())) > 5
    assert max(inside.count(w) for w in set(inside)) <= size
