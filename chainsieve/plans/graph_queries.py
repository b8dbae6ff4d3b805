"""Named queries over payment-graph edge tables and the flagship ranking job.

``edge_dump`` holds exported (src, dst) records of a payment graph; every record is an
edge, so repeated records count each time. The flagship job builds the graph from the
ledger itself, exports it, ranks it to convergence and writes the ranking.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.functions.columns import base58, hexs
from chainsieve.operators import graph
from chainsieve.operators.ledger import ledger_for
from chainsieve.operators.windows import rank_all
from chainsieve.session import cut, ensure_package, work_path
from chainsieve.sources import edgefiles

log = logging.getLogger("chainsieve.rank")


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    ensure_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/edge_dump.parquet").select("src", "dst")


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex of the exported graph with degrees and the dangling flag."""
    v = graph.graph_vertices(_edges(spark, folder))
    return v.select(hexs("vertex").alias("vertex"), "out_degree", "in_degree", "n_out_neighbours", "dangling")


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices per out-degree and per in-degree."""
    v = graph.graph_vertices(_edges(spark, folder))
    out = v.groupBy(F.col("out_degree").alias("degree")).agg(F.count(F.lit(1)).alias("n_vertices")) \
        .select(F.lit("out").alias("direction"), "degree", "n_vertices")
    inn = v.groupBy(F.col("in_degree").alias("degree")).agg(F.count(F.lit(1)).alias("n_vertices")) \
        .select(F.lit("in").alias("direction"), "degree", "n_vertices")
    return out.unionByName(inn)


def edge_dump_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated records, self-loops, vertices, dangling share and the busiest destination."""
    e = _edges(spark, folder)
    totals = e.agg(F.count(F.lit(1)).alias("n_records"),
                   F.count_if(F.col("src") == F.col("dst")).alias("n_self_loops"))
    distinct = e.distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
    v = graph.graph_vertices(e)
    vs = v.agg(F.count(F.lit(1)).alias("n_vertices"), F.count_if("dangling").alias("n_dangling"),
               F.max("in_degree").alias("max_in_degree"),
               F.min_by("vertex", F.struct(-F.col("in_degree"), F.col("vertex"))).alias("top_dst"))
    one = totals.crossJoin(distinct).crossJoin(vs)
    return one.select("n_records", "n_distinct", (F.col("n_records") - F.col("n_distinct")).alias("n_repeated"),
                      "n_self_loops", "n_vertices", "n_dangling", "max_in_degree",
                      hexs("top_dst").alias("top_dst"))


def pagerank(spark: SparkSession, folder: str, rounds: int = 5) -> DataFrame:
    """Ranks after exactly ``rounds`` rounds."""
    r = graph.pagerank(_edges(spark, folder), rounds=rounds)
    return r.ranks.select(hexs("vertex").alias("vertex"), "rank")


def _progress(k: int, unchanged: int) -> None:
    log.info("rank round %d: %d vertices unchanged", k, unchanged)


def pagerank_converged(spark: SparkSession, folder: str, tol: float = graph.TOLERANCE,
                       max_rounds: int = 100) -> DataFrame:
    """Ranks once every vertex moves less than ``tol`` (at most ``max_rounds`` rounds)."""
    r = graph.pagerank(_edges(spark, folder), tol=tol, max_rounds=max_rounds, progress=_progress)
    return r.ranks.select(hexs("vertex").alias("vertex"), "rank", F.lit(r.rounds).cast("int").alias("rounds"),
                          F.lit(r.unchanged).cast("bigint").alias("unchanged"))


def ranked(ranks: DataFrame, limit: int | None) -> DataFrame:
    """Ranks in rank order with 1-based ``position``; a limit plans as a top-k."""
    order = graph.rank_order("rank", "vertex")
    if limit is not None:
        from pyspark.sql.window import Window
        top = ranks.orderBy(*order).limit(limit)
        return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return rank_all(ranks, order, "position")


def rank_addresses(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """All vertices by descending converged rank, with Base58Check addresses."""
    r = graph.pagerank(_edges(spark, folder), progress=_progress)
    out = ranked(r.ranks, limit)
    return out.select(F.col("position").cast("bigint").alias("position"), hexs("vertex").alias("vertex"),
                      base58(F.col("vertex")).alias("base58"), "rank")


def write_ranking(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the full converged ranking as ``rank<TAB><TAB>base58`` lines, read them back."""
    r = graph.pagerank(_edges(spark, folder), progress=_progress)
    path = out_dir or work_path(spark, "ranking")
    labelled = r.ranks.withColumn("base58", base58(F.col("vertex")))
    edgefiles.write_ranking_lines(labelled, path, order=graph.rank_order("rank", "vertex"))
    return edgefiles.read_ranking_lines(spark, path)


def rank_edge_files(spark: SparkSession, edge_path: str, ranking_path: str,
                    limit: int = 20) -> DataFrame:
    """Ranking job straight from binary edge files: read the records, rank to convergence,
    write the ranking lines, and return the first ``limit`` positions."""
    edges = edgefiles.read_edge_records(spark, edge_path)
    r = graph.pagerank(edges, progress=_progress)
    labelled = r.ranks.withColumn("base58", base58(F.col("vertex")))
    edgefiles.write_ranking_lines(labelled, ranking_path, order=graph.rank_order("rank", "vertex"))
    out = ranked(r.ranks, limit)
    return out.select("position", hexs("vertex").alias("vertex"), "rank",
                      F.lit(r.rounds).cast("int").alias("rounds"))


def central_addresses(spark: SparkSession, folder: str, before_height: int | None = None,
                      limit: int = 20, out_dir: str | None = None) -> DataFrame:
    """Flagship: the most central addresses of the ledger's payment graph.

    Ledger -> distinct payment edges (checkpointed once) -> 40-byte edge export and PageRank
    to convergence over the same edge table (progress logged per round) -> full ranking
    written as text -> top ``limit`` rows.
    """
    led = ledger_for(spark, folder)
    base = out_dir or work_path(spark, "central")
    edges, _ = cut(graph.payment_edges(led.payments, led.outputs, before_height).select("src", "dst"))
    edgefiles.write_edge_records(edges, f"{base}/edges")
    r = graph.pagerank(edges, progress=_progress)
    # Per-round progress (round, vertices unchanged) is kept beside the ranking.
    spark.createDataFrame(r.history, "round int, unchanged bigint").coalesce(1) \
        .write.mode("overwrite").json(f"{base}/progress")
    labelled = r.ranks.withColumn("base58", base58(F.col("vertex")))
    edgefiles.write_ranking_lines(labelled, f"{base}/ranking", order=graph.rank_order("rank", "vertex"))
    top = ranked(r.ranks, limit)
    return top.select("position", hexs("vertex").alias("address"), base58(F.col("vertex")).alias("base58"),
                      "rank", F.lit(r.rounds).cast("int").alias("rounds"))


def payment_edge_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export the ledger's payment graph as 40-byte records and read the files back."""
    led = ledger_for(spark, folder)
    path = out_dir or work_path(spark, "edge-records")
    edges = graph.payment_edges(led.payments, led.outputs).select("src", "dst")
    edgefiles.write_edge_records(edges, path)
    back = edgefiles.read_edge_records(spark, path)
    return back.select(hexs("src").alias("src"), hexs("dst").alias("dst"))
