"""Payment graph: edges, vertices, PageRank, co-spend components.

All loops are DataFrame joins and aggregates with a driver loop that collects one row of
per-round scalars; every round's state is checkpointed to the shared folder, so lineage
stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.operators.accounts import before
from chainsieve.session import BROADCAST_MAX_ROWS, cut, keep_dealt, maybe_broadcast

TELEPORT = 0.15
TOLERANCE = 1e-5
# Out-edges per salt slice: a source with more distinct out-neighbours than this is split
# into several join keys so that no single task carries a hub's whole adjacency.
SALT_CHUNK = 50_000


def payment_edges(spends: DataFrame, outputs: DataFrame, before_height: int | None = None) -> DataFrame:
    """Distinct (src, dst) address pairs of non-coinbase txs, without self-loops.

    Each side is first reduced to distinct addresses per tx (with their smallest vin/vout),
    so the per-tx product is as small as the answer allows. ``first_*`` is the smallest
    (height, tx_index, vin, vout) occurrence; ``n_txs`` counts tx positions.
    """
    ins = (before(spends, before_height).where(F.col("address").isNotNull())
           .groupBy("height", "tx_index", F.col("address").alias("src"))
           .agg(F.min("vin").alias("vin")))
    outs = (before(outputs, before_height).where(F.col("address").isNotNull())
            .groupBy("height", "tx_index", F.col("address").alias("dst"))
            .agg(F.min("vout").alias("vout")))
    pairs = ins.join(outs, ["height", "tx_index"]).where(F.col("src") != F.col("dst"))
    first = F.min(F.struct("height", "tx_index", "vin", "vout"))
    return (pairs.groupBy("src", "dst")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("n_txs"))
            .select("src", "dst", F.col("f.height").alias("first_height"),
                    F.col("f.tx_index").alias("first_tx_index"), F.col("f.vin").alias("first_vin"),
                    F.col("f.vout").alias("first_vout"), "n_txs"))


def graph_summary(spends: DataFrame, outputs: DataFrame, edges: DataFrame) -> DataFrame:
    """One row of counts over the resolved inputs and the outputs of non-coinbase txs."""
    tx_in = spends.where(F.col("address").isNotNull()).select("height", "tx_index", "address")
    tx_out = outputs.where(F.col("address").isNotNull()).select("height", "tx_index", "address")
    seen = tx_in.select("address").union(tx_out.select("address")).agg(
        F.countDistinct("address").alias("addresses_seen"))
    paying_tx = tx_out.select("height", "tx_index").distinct()
    sending = (tx_in.join(paying_tx, ["height", "tx_index"], "left_semi")
               .agg(F.countDistinct("address").alias("sending_addresses")))
    e = edges.agg(F.count(F.lit(1)).alias("edges"))
    v = (edges.select(F.col("src").alias("a")).union(edges.select(F.col("dst").alias("a")))
         .agg(F.countDistinct("a").alias("vertices")))
    return seen.crossJoin(sending).crossJoin(e).crossJoin(v)


def graph_vertices(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Every endpoint (plus optional extra vertices) with out/in degree, distinct
    out-neighbours and the dangling flag. Repeated records count each time."""
    outd = edges.groupBy(F.col("src").alias("vertex")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.countDistinct("dst").alias("n_out_neighbours"))
    ind = edges.groupBy(F.col("dst").alias("vertex")).agg(F.count(F.lit(1)).alias("in_degree"))
    ids = edges.select(F.col("src").alias("vertex")).union(edges.select(F.col("dst").alias("vertex")))
    if vertices is not None:
        ids = ids.union(vertices.select(F.col(vertices.columns[0]).alias("vertex")))
    z = F.lit(0).cast("bigint")
    return (ids.distinct().join(outd, "vertex", "left").join(ind, "vertex", "left")
            .select("vertex", F.coalesce("out_degree", z).alias("out_degree"),
                    F.coalesce("in_degree", z).alias("in_degree"),
                    F.coalesce("n_out_neighbours", z).alias("n_out_neighbours"))
            .withColumn("dangling", F.col("out_degree") == 0))


@dataclass
class RankResult:
    ranks: DataFrame        # vertex, rank
    rounds: int
    unchanged: int
    history: list[tuple[int, int]]   # (round, vertices unchanged) per round


def pagerank(edges: DataFrame, rounds: int | None = None, tol: float = TOLERANCE,
             max_rounds: int = 100, vertices: DataFrame | None = None,
             teleport: float = TELEPORT, progress=None) -> RankResult:
    """PageRank with uniform start, dangling rank shared out and teleport ``teleport``.

    ``r'(v) = teleport/N + (1-teleport) * (sum over u->v of r(u)/out(u) + D/N)``, D the rank
    of vertices without out-edges. With ``rounds`` it runs exactly that many rounds;
    otherwise it stops after the first round in which every vertex moves by strictly less
    than ``tol``, or at ``max_rounds``. Repeated edge records count each time.

    Plan: edges are reduced to (src, dst, weight), salted for hub sources, checkpointed once
    and cached dealt by (src, salt). Each round moves only the rank table (replicated per
    salt for hubs) and the partially aggregated contributions; the edges stay in place.
    """
    spark = edges.sparkSession
    e = edges.select("src", "dst")
    verts = graph_vertices(e, vertices).select("vertex", "out_degree", "n_out_neighbours")
    verts = verts.withColumn(
        "nsalt", F.when(F.col("n_out_neighbours") > 0,
                        1 + F.floor(F.col("n_out_neighbours") / SALT_CHUNK)).cast("int"))
    verts, stats = cut(verts, F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col("out_degree") == 0).alias("nd"),
                       F.coalesce(F.sum("n_out_neighbours"), F.lit(0)).alias("m"))
    n, n_dangling = int(stats["n"]), int(stats["nd"])
    if n == 0:
        empty = spark.createDataFrame([], "vertex binary, rank double")
        return RankResult(empty, 0, 0, [])
    weighted = (e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
                .join(verts.select(F.col("vertex").alias("src"), "out_degree", "nsalt"), "src")
                .select("src", "dst", (F.col("m") / F.col("out_degree")).alias("w"),
                        F.pmod(F.xxhash64("dst"), F.col("nsalt")).cast("int").alias("salt")))
    weighted, _ = cut(weighted)
    # A rank row exists per vertex and salt slice.
    n_ranks = n + int(stats["m"]) // SALT_CHUNK
    weighted = keep_dealt(weighted, int(stats["m"]), n_ranks, "src", "salt")

    state = verts.select(
        "vertex", F.lit(1.0 / n).alias("rank"), F.lit(None).cast("double").alias("prev"),
        "nsalt", (F.col("out_degree") == 0).alias("dangling"))
    dangling_mass = n_dangling / n
    history: list[tuple[int, int]] = []
    k, unchanged = 0, 0
    limit = rounds if rounds is not None else max_rounds
    while k < limit:
        k += 1
        rep = (state.where(F.col("nsalt").isNotNull())
               .select(F.col("vertex").alias("src"), F.col("rank").alias("r"),
                       F.explode(F.sequence(F.lit(0), F.col("nsalt") - 1)).alias("salt")))
        contrib = (weighted.join(maybe_broadcast(rep, n_ranks), ["src", "salt"])
                   .groupBy(F.col("dst").alias("vertex")).agg(F.sum(F.col("r") * F.col("w")).alias("c")))
        base = teleport / n + (1 - teleport) * dangling_mass / n
        state = (state.join(contrib, "vertex", "left")
                 .select("vertex",
                         (F.lit(base) + (1 - teleport) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"),
                         F.col("rank").alias("prev"), "nsalt", "dangling"))
        state, row = cut(state,
                         F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("d"),
                         F.count_if(F.abs(F.col("rank") - F.col("prev")) < tol).alias("u"))
        dangling_mass, unchanged = float(row["d"]), int(row["u"])
        history.append((k, unchanged))
        if progress is not None:
            progress(k, unchanged)
        if rounds is None and unchanged == n:
            break
    weighted.unpersist()
    return RankResult(state.select("vertex", "rank"), k, unchanged, history)


def rank_order(rank_col: str = "rank", key: str = "vertex") -> list:
    """Descending rank rounded to 12 decimals, then ascending key."""
    return [F.round(F.col(rank_col), 12).desc(), F.col(key).asc()]


def cospend_edges(spends: DataFrame) -> DataFrame:
    """Star links among the distinct input addresses of each tx, centred on the smallest.

    ``(address, centre, n_txs)``: one row per distinct link; the per-tx centre is a
    grouped minimum, so no pairs within a tx are built.
    """
    per_tx = (spends.where(F.col("address").isNotNull())
              .select("height", "tx_index", "address").distinct())
    centre = per_tx.groupBy("height", "tx_index").agg(F.min("address").alias("centre"))
    links = per_tx.join(centre, ["height", "tx_index"]).where(F.col("address") != F.col("centre"))
    return links.groupBy("address", "centre").agg(F.count(F.lit(1)).alias("n_txs"))


def look_up(rows: DataFrame, table: DataFrame, key: str, weight: str, n_rows: int) -> DataFrame:
    """``rows`` joined with the one row of ``table`` for their ``key``.

    ``weight`` counts the rows of each key, ``n_rows`` bounds their sum. A key with very many
    rows would land in one task, so such keys are broadcast and only the others shuffled: of
    ``n_rows`` rows, few keys can have that many. ``weight`` is dropped.
    """
    if n_rows <= BROADCAST_MAX_ROWS:
        return rows.join(F.broadcast(table.drop(weight)), key)
    hot = F.col(weight) > max(SALT_CHUNK, n_rows // BROADCAST_MAX_ROWS)
    few = F.broadcast(table.where(hot).drop(weight))
    rest = rows.join(few.select(key), key, "left_anti").join(table.where(~hot).drop(weight).hint("merge"), key)
    return rows.join(few, key).unionByName(rest)


def connected_components(links: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, component) for an undirected edge list ``(a, b)``; component = smallest node.

    Alternating large-star and small-star steps (Kiveris et al., SoCC 2014) turn every
    component into a star around its minimum in O(log^2 n) rounds. Edges are kept
    canonical (a > b), and rounds stop when a round leaves the edge set exactly unchanged.
    """
    e = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
         .where(F.col("a") != F.col("b")).distinct())
    e, seen = cut(e, F.count(F.lit(1)).alias("n"))
    for _ in range(max_rounds):
        prev, prev_n = e, seen["n"]
        # Large star: each node links its larger neighbours to the minimum of its neighbourhood.
        both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            e.select(F.col("b").alias("u"), F.col("a").alias("v")))
        m = both.groupBy("u").agg(F.min("v").alias("mn"), F.count(F.lit(1)).alias("n")).select(
            "u", F.least("u", "mn").alias("m"), "n")
        e = (look_up(both, m, "u", "n", 2 * prev_n).where(F.col("v") > F.col("u"))
             .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())
        # Small star: each node links itself and its smaller neighbours to their minimum.
        m2 = e.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
        j = look_up(e, m2, "a", "n", 2 * prev_n)
        e = (j.select(F.col("b").alias("a"), F.col("m").alias("b")).where(F.col("a") != F.col("b"))
             .union(j.select("a", F.col("m").alias("b"))).distinct())
        e, seen = cut(e, F.count(F.lit(1)).alias("n"))
        # Both sets are distinct, so equal sizes and no new edge mean an unchanged set.
        if seen["n"] == prev_n and e.subtract(prev).limit(1).count() == 0:
            # A converged edge set is a star per component: a -> its minimum b.
            centres = e.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
            return e.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres).distinct()
    raise RuntimeError(f"connected components did not converge within {max_rounds} rounds")


def address_clusters(spends: DataFrame) -> DataFrame:
    """Every input address of a non-coinbase tx with its cluster id and cluster size."""
    links = cospend_edges(spends).select(F.col("address").alias("a"), F.col("centre").alias("b"))
    comp = connected_components(links)
    spenders = spends.where(F.col("address").isNotNull()).select("address").distinct()
    labelled = (spenders.join(comp.withColumnRenamed("node", "address"), "address", "left")
                .select("address", F.coalesce("component", "address").alias("cluster_id")))
    labelled, seen = cut(labelled, F.count(F.lit(1)).alias("n"))
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")).withColumn("n", F.col("cluster_size"))
    return look_up(labelled, sizes, "cluster_id", "n", seen["n"]).select("address", "cluster_id", "cluster_size")


def address_closure(clusters: DataFrame, seeds: DataFrame) -> DataFrame:
    """For each (list_id, seed), every member of the seed's cluster; an unclustered seed
    returns itself with size 1."""
    s = seeds.select("list_id", F.col("address").alias("seed")).distinct()
    c = clusters.select(F.col("address").alias("seed"), "cluster_id", "cluster_size")
    tagged = s.join(c, "seed", "left")
    members = clusters.select("cluster_id", "address")
    inside = (tagged.where(F.col("cluster_id").isNotNull()).join(members, "cluster_id")
              .select("list_id", "seed", "address", "cluster_size"))
    alone = (tagged.where(F.col("cluster_id").isNull())
             .select("list_id", "seed", F.col("seed").alias("address"), F.lit(1).cast("bigint").alias("cluster_size")))
    return inside.unionByName(alone)
