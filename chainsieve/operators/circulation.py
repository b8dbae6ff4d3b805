"""Where money can circulate: strongly connected parts of a payment graph.

Two addresses belong together when payments lead from each to the other. Every address learns
the smallest address that leads to it and the smallest that it leads to. Where both are the
same, that address and all like it form one part, and it is the part's smallest member. Links
between addresses with different answers can't lie inside a part, so they go, and the rest is
asked again. Addresses are hashes, so each repetition splits what is left about in half.

Answers spread in blocks of neighbouring addresses. A task settles all links inside its block
at once, and only values that leave a block wait for the next round, so long chains of
payments don't cost a round for each hop.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.operators.graph import look_up
from chainsieve.operators.windows import running_totals
from chainsieve.session import cut, ensure_package, keep_dealt, materialize

# Addresses and links a block holds, at most about twice as many; it bounds a task's memory.
BLOCK_SIZE = 500_000
_NODES = "node binary, block long, degree long, up binary, down binary, moved boolean"


def address_blocks(edges: DataFrame, size: int) -> DataFrame:
    """``(node, block, degree)`` of all addresses on ``edges``, in order of first appearance.

    An address weighs 1 and one more for each of its links, and a block ends where the running
    weight passes a multiple of ``size``. Only the first address of a block can weigh more, and
    of its links those inside the block are no more than the block's other addresses.
    """
    end = lambda side: edges.select(F.col(side).alias("node"), F.struct("first_height", "first_tx_index").alias("at"))
    seen = end("src").union(end("dst")).groupBy("node").agg(F.count(F.lit(1)).alias("degree"), F.min("at").alias("at"))
    placed = seen.select("node", "degree", F.col("at.first_height").alias("height"), F.col("at.first_tx_index").alias("tx_index"))
    return running_totals(placed, [], ["height", "tx_index", "node"], {"upto": F.col("degree") + 1}).select(
        "node", F.floor((F.col("upto") - 1) / size).cast("long").alias("block"), "degree")


def _spread(values: dict[bytes, bytes], links: Iterable[tuple[bytes, bytes]]) -> None:
    """Lower each node's value to the smallest among the nodes that lead to it."""
    steps = defaultdict(list)
    for a, b in links:
        steps[a].append(b)
    for start in sorted(values, key=values.get):
        value, todo = values[start], [start]
        while todo:
            # The smallest value comes first, so a node's steps are needed only once.
            for b in steps.pop(todo.pop(), ()):
                values[b] = min(values[b], value)
                todo.append(b)


def _settle(nodes: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """Spread values over the links inside one block."""
    up, down = dict(zip(nodes.node, nodes.up)), dict(zip(nodes.node, nodes.down))
    _spread(up, zip(links.src, links.dst))
    _spread(down, zip(links.dst, links.src))
    new_up, new_down = nodes.node.map(up), nodes.node.map(down)
    return nodes.assign(up=new_up, down=new_down, moved=nodes.moved | (new_up != nodes.up) | (new_down != nodes.down))


def spread_smallest(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the smallest ``up`` of all that lead to each and ``down`` of all it leads to.

    ``nodes`` holds ``(node, block, degree, up, down)``, ``links`` distinct pairs
    ``(src, dst, src_block, dst_block)`` between them, best stored. Paths may be of any length.
    """
    seen = links.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("src_block") != F.col("dst_block")).alias("cross")).first()
    # They meet the nodes of their block in each round, and stay in place for it.
    inner = keep_dealt(links.where("src_block = dst_block").select(F.col("src_block").alias("block"), "src", "dst"),
                       seen["n"], None, "block")
    cross = links.where("src_block != dst_block").select("src", "dst")
    nodes = nodes.withColumn("moved", F.lit(True))
    while True:
        nodes, now = cut(nodes.groupBy("block").cogroup(inner.groupBy("block")).applyInPandas(
            lambda a, b: _settle(a, b), _NODES), F.count_if("moved").alias("moved"))
        if not now["moved"] or not seen["cross"]:
            inner.unpersist()
            return nodes.drop("moved")
        # What changed in a block travels along the links that leave it, both ways.
        sent = lambda end, value: look_up(cross, nodes.where("moved").select(F.col("node").alias(end), value, "degree"),
                                          end, "degree", 2 * seen["n"])
        nothing = F.lit(None).cast("binary")
        come = (sent("src", "up").select(F.col("dst").alias("node"), "up", nothing.alias("down"))
                .unionByName(sent("dst", "down").select(F.col("src").alias("node"), nothing.alias("up"), "down"))
                .groupBy("node").agg(F.min("up").alias("new_up"), F.min("down").alias("new_down")))
        lower = F.coalesce(F.col("new_up") < F.col("up"), F.lit(False)) | F.coalesce(F.col("new_down") < F.col("down"), F.lit(False))
        nodes = nodes.join(come, "node", "left").select(
            "node", "block", "degree", F.least("up", "new_up").alias("up"), F.least("down", "new_down").alias("down"), lower.alias("moved"))


def _with_ends(links: DataFrame, nodes: DataFrame, n_links: int, *columns: str) -> DataFrame:
    """``links`` with ``columns`` of the nodes at both ends, named ``src_...`` and ``dst_...``."""
    for end in ("src", "dst"):
        table = nodes.select(F.col("node").alias(end), "degree", *(F.col(c).alias(f"{end}_{c}") for c in columns))
        links = look_up(links, table, end, "degree", 2 * n_links)
    return links


def payment_core(edges: DataFrame, block_size: int | None = None) -> DataFrame:
    """``(address, component, component_size, part)`` for every address on ``edges``.

    ``edges`` holds distinct pairs ``(src, dst)`` with ``first_height`` and ``first_tx_index``.
    ``component`` is the smallest of the addresses that payments lead to and back from. The
    core is the component with most members, ties to the smaller name. ``part`` is ``core``,
    ``in`` (leads to the core), ``out`` (the core leads to it) or ``other``. Pairs with a null
    side or of an address with itself are left out.
    """
    ensure_package(edges.sparkSession)
    edges = materialize(edges.where("src != dst").select("src", "dst", "first_height", "first_tx_index"), "edges")
    nodes, seen = cut(address_blocks(edges, block_size or BLOCK_SIZE), F.coalesce(F.sum("degree"), F.lit(0)).alias("n"))
    n_links = seen["n"] // 2
    all_links, _ = cut(_with_ends(edges.select("src", "dst"), nodes, n_links, "block"))
    links, left, found = all_links, n_links, []
    while left:
        ends = links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node"))).distinct()
        solved = spread_smallest(nodes.join(ends, "node", "left_semi").select(
            "*", F.col("node").alias("up"), F.col("node").alias("down")), links)
        found.append(solved.where("up = down").select("node", F.col("up").alias("component")))
        links = _with_ends(links, solved.where("up != down"), left, "up", "down").where(
            "src_up = dst_up and src_down = dst_down").select("src", "dst", "src_block", "dst_block")
        # An address that nothing leads to, or that leads nowhere, is a component by itself.
        links = (links.join(links.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
                 .join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi"))
        links, seen = cut(links, F.count(F.lit(1)).alias("n"))
        left = seen["n"]
    named = nodes
    if found:
        named = nodes.join(reduce(DataFrame.unionByName, found), "node", "left")
    else:
        named = nodes.withColumn("component", F.col("node"))
    named, seen = cut(named.withColumn("component", F.coalesce("component", "node")), F.count(F.lit(1)).alias("n"))
    sizes = named.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    core = sizes.orderBy(F.desc("component_size"), "component").first()
    inside = F.col("component") == F.lit(bytes(core.component) if core else None)
    # Members of the core start with the empty value, which is smaller than any other.
    mark = F.when(inside, F.lit(b"")).otherwise(F.lit(b"\xff"))
    reached = spread_smallest(nodes.join(named.select("node", "component"), "node").select(
        "node", "block", "degree", mark.alias("up"), mark.alias("down")), all_links)
    part = (F.when(inside, "core").when(F.col("down") == F.lit(b""), "in").when(F.col("up") == F.lit(b""), "out").otherwise("other"))
    sized = look_up(named.select("node", "component"), sizes.withColumn("n", F.col("component_size")), "component", "n", seen["n"])
    return sized.join(reached.select("node", "up", "down"), "node").select(
        F.col("node").alias("address"), "component", "component_size", part.alias("part"))
