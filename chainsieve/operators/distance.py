"""Breadth-first search over the payment graph from many addresses at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.operators.graph import look_up
from chainsieve.session import BROADCAST_MAX_ROWS, cut, keep_dealt, materialize, maybe_broadcast

# Rounds after which the addresses reached so far are put into one table again.
MERGE_ROUNDS = 8


def distances(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(address, hops, seed)`` for all addresses that steps from ``seeds`` lead to.

    ``edges`` holds distinct ``(src, dst)`` pairs, ``seeds`` one column ``address``. ``hops``
    is the fewest steps from any seed, ``seed`` the smallest one at that distance. The search
    ends when a round reaches nothing new, so paths may be of any length.

    Edges stay where they are between rounds; only the newly reached addresses travel. An
    address with very many payees is looked up apart, so that no task gets all its edges.
    """
    edges = materialize(edges.select("src", "dst"), "edges")
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n_out"))
    degrees, seen = cut(out, F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("n_out"), F.lit(0)).alias("m"))
    links = keep_dealt(edges, seen["m"], seen["n"], "src")
    new = seeds.where("address is not null").select("address").distinct().select(
        "address", F.lit(0).alias("hops"), F.col("address").alias("seed"))
    new, found = cut(new, F.count(F.lit(1)).alias("n"))
    reached, n_reached, hops = [new], found["n"], 0
    while found["n"]:
        hops += 1
        sources = maybe_broadcast(new.select(F.col("address").alias("src"), "seed"), found["n"]).join(degrees, "src")
        if found["n"] <= BROADCAST_MAX_ROWS:
            steps = links.join(F.broadcast(sources.drop("n_out")), "src")
        else:
            steps = look_up(links, sources, "src", "n_out", seen["m"])
        known = reduce(DataFrame.unionByName, [r.select("address") for r in reached])
        new = (steps.groupBy(F.col("dst").alias("address")).agg(F.min("seed").alias("seed"))
               .join(maybe_broadcast(known, n_reached), "address", "left_anti")
               .select("address", F.lit(hops).alias("hops"), "seed"))
        new, found = cut(new, F.count(F.lit(1)).alias("n"))
        n_reached += found["n"]
        reached.append(new)
        if len(reached) > MERGE_ROUNDS:
            reached = [cut(reduce(DataFrame.unionByName, reached))[0]]
    links.unpersist()
    return reduce(DataFrame.unionByName, reached)
