"""Taint: the share of each transaction's input value descending from source transactions.

Sources have taint 1. Any other tx has ``sum(value * taint(funder)) / sum(value)`` over its
resolved inputs. The map is linear along links weighted ``value / tx input total`` (never
into a source), so taint is the sum of values pushed along every path from the sources and
can be propagated in pieces:

* :func:`taint` solves windows of neighbouring transactions in parallel tasks and carries
  value across windows round by round, so deep spend chains cost few rounds;
* :func:`taint_by_hops` pushes increments one hop per round, all in DataFrame joins.

Both append each round's values to a table in the shared folder and sum them at the end,
so no partial answer is ever returned: reaching the round limit raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainsieve.operators.windows import running_totals
from chainsieve.session import cut, ensure_package, keep_dealt, maybe_broadcast, partitions_for, work_path

TAINT_FLOOR = 1e-20


def tx_flow_weights(spends: DataFrame) -> DataFrame:
    """(f_h, f_i, s_h, s_i, w): share of the spending tx's resolved input value drawn from
    each funding tx. Txs whose resolved inputs sum to 0 pass no taint."""
    # A tx's funders are gathered by one shuffle: its distinct funding txs are at most its inputs.
    v = F.sum(F.col("value").cast("double"))
    flows = (spends.repartition("height", "tx_index")
             .groupBy("height", "tx_index", "prev_height", "prev_tx_index").agg(v.alias("v")))
    total = F.sum("v").over(Window.partitionBy("height", "tx_index"))
    return (flows.withColumn("tot", total).where(F.col("tot") > 0)
            .select(F.col("prev_height").alias("f_h"), F.col("prev_tx_index").alias("f_i"), F.col("height").alias("s_h"),
                    F.col("tx_index").alias("s_i"), (F.col("v") / F.col("tot")).alias("w"))
            .where(F.col("w") > 0))


def taint_by_hops(spends: DataFrame, sources: DataFrame, max_rounds: int = 1_000_000) -> DataFrame:
    """(height, tx_index, taint) for every tx reached from ``sources`` (height, tx_index),
    sources included with taint 1; one round per hop. Rows with taint 0 are absent."""
    spark = spends.sparkSession
    src = sources.select(F.col("height").alias("s_h"), F.col("tx_index").alias("s_i")).distinct()
    weights, seen = cut(tx_flow_weights(spends).join(src, ["s_h", "s_i"], "left_anti"),
                        F.count(F.lit(1)).alias("n"))
    weights, _ = cut(weights.repartition(partitions_for(spark, seen["n"]), "f_h", "f_i"))
    path = work_path(spark, "taint-increments")
    frontier = src.select(F.col("s_h").alias("f_h"), F.col("s_i").alias("f_i"), F.lit(1.0).alias("d"))
    frontier, _ = cut(frontier)
    frontier.select(F.col("f_h").alias("height"), F.col("f_i").alias("tx_index"), "d") \
        .write.mode("append").parquet(path)
    for _ in range(max_rounds):
        inc = (frontier.join(weights, ["f_h", "f_i"])
               .groupBy("s_h", "s_i").agg(F.sum(F.col("d") * F.col("w")).alias("d"))
               .where(F.col("d") != 0)
               .select(F.col("s_h").alias("f_h"), F.col("s_i").alias("f_i"), "d"))
        frontier, seen = cut(inc, F.count(F.lit(1)).alias("n"))
        if seen["n"] == 0:
            total = spark.read.parquet(path)
            return (total.groupBy("height", "tx_index").agg(F.sum("d").alias("taint"))
                    .where(F.col("taint") != 0))
        frontier.select(F.col("f_h").alias("height"), F.col("f_i").alias("tx_index"), "d") \
            .write.mode("append").parquet(path)
    raise RuntimeError(f"taint did not settle within {max_rounds} rounds")


# Links and transactions per window of the windowed propagation, at most: a window is solved in
# one task, so its size bounds task memory; rounds are bounded by the windows a path crosses.
WINDOW_SIZE = 500_000

# Cases whose values one task carries through a window together. Links travel once for all of them.
CASES_AT_ONCE = 32

_VALUE_SCHEMA = "case string, height bigint, tx_index int, d double"


def _propagate(seeds, links):
    """Push the seed values of some cases through a window's internal links in chain order.

    Links run from earlier to later positions, so visiting them by receiver position sees
    every funder's value complete before it is used. A seed row without a value names a
    source of its case, which takes nothing in.
    """
    import numpy as np
    import pandas as pd
    place = lambda h, i: (h.to_numpy(np.int64) << 32) + i.to_numpy(np.int64)
    case, names = pd.factorize(seeds["case"])
    ends = [place(seeds["height"], seeds["tx_index"]), place(links["f_h"], links["f_i"]), place(links["s_h"], links["s_i"])]
    spots, index = np.unique(np.concatenate(ends), return_inverse=True)
    at, funder, spender = np.split(index, np.cumsum([len(ends[0]), len(ends[1])]))
    value = np.zeros((len(spots), len(names)))
    d = seeds["d"].to_numpy(float)
    given = ~np.isnan(d)
    np.add.at(value, (at[given], case[given]), d[given])
    closed: dict[int, list[int]] = {}
    for s, c in zip(at[~given].tolist(), case[~given].tolist()):
        closed.setdefault(s, []).append(c)
    live = value.any(axis=1).tolist()
    order = np.lexsort((funder, spender))
    for f, s, w in zip(funder[order].tolist(), spender[order].tolist(), links["w"].to_numpy()[order].tolist()):
        if live[f]:
            part = value[f] * w
            if s in closed:
                part[closed[s]] = 0.0
            value[s] += part
            live[s] = True
    spot, column = np.nonzero(value)
    return pd.DataFrame({"case": names.to_numpy()[column] if len(column) else [], "height": spots[spot] >> 32,
                         "tx_index": spots[spot] & 0xFFFFFFFF, "d": value[spot, column]})


def position_windows(links: DataFrame, sources: DataFrame, size: int) -> DataFrame:
    """``(height, tx_index, win)`` of every tx on a link or in ``sources``; windows follow chain order.

    A tx weighs 1 and one more for each link into it, and windows are cut where the running
    weight passes a multiple of ``size``. The first tx of a window may weigh more, but its
    links come from earlier windows, so no window holds more than ``size`` txs and links
    of its own, however busy a single block or tx is.
    """
    spot = lambda df, h, i, n: df.select(F.col(h).alias("height"), F.col(i).alias("tx_index"), F.lit(n).alias("n"))
    weights = (spot(links, "s_h", "s_i", 1).union(spot(links, "f_h", "f_i", 0)).union(spot(sources, "s_h", "s_i", 0))
               .groupBy("height", "tx_index").agg((F.sum("n") + 1).alias("n")))
    return running_totals(weights, [], ["height", "tx_index"], {"upto": F.col("n")}).select(
        "height", "tx_index", F.floor((F.col("upto") - 1) / size).cast("bigint").alias("win"))


def taint(spends: DataFrame, sources: DataFrame, window_size: int | None = None,
          max_rounds: int = 1_000_000) -> DataFrame:
    """(height, tx_index, taint) for every tx reached from ``sources`` (height, tx_index),
    sources included with taint 1. Rows with taint 0 are absent."""
    one = sources.select(F.lit("").alias("case"), "height", "tx_index")
    return taint_of_cases(spends, one, window_size, max_rounds).drop("case")


def taint_of_cases(spends: DataFrame, sources: DataFrame, window_size: int | None = None,
                   max_rounds: int = 1_000_000) -> DataFrame:
    """(case, height, tx_index, taint): the taint of each case by its own sources alone.

    ``sources`` holds (case, height, tx_index), ``case`` a string that is never null. All
    cases share the links and the rounds, but not their values: a source of one case is an
    ordinary tx to the others.

    Transactions are split into windows of at most ``window_size`` txs and links (default:
    ``WINDOW_SIZE``). Each round, every window that received value
    solves all of its internal links in one task for up to about ``CASES_AT_ONCE`` cases (``cogroup`` +
    ``applyInPandas``, windows in parallel), and only links leaving a window carry value into the next round. Rounds are
    therefore bounded by the windows a tainted path crosses, not by its number of hops. Every
    round's values are written to the shared folder and summed at the end; reaching the round
    limit raises.
    """
    spark = spends.sparkSession
    ensure_package(spark)
    src, listed = cut(sources.select("case", F.col("height").alias("s_h"), F.col("tx_index").alias("s_i")).distinct(),
                      F.count(F.lit(1)).alias("n"))
    n_cases = src.select("case").distinct().count()
    # No value enters a source of the same case.
    sealed = maybe_broadcast(src, listed["n"])
    # Where all cases have a source in common, links into it carry nothing for any of them.
    common = src.groupBy("s_h", "s_i").count().where(F.col("count") == n_cases)
    links, seen = cut(tx_flow_weights(spends).join(common, ["s_h", "s_i"], "left_anti"), F.count(F.lit(1)).alias("n"))
    size = window_size or WINDOW_SIZE
    windows, _ = cut(position_windows(links, src, size))
    at = lambda h, i, w: windows.select(F.col("height").alias(h), F.col("tx_index").alias(i), F.col("win").alias(w))
    links, _ = cut(links.join(at("f_h", "f_i", "f_w"), ["f_h", "f_i"]).join(at("s_h", "s_i", "s_w"), ["s_h", "s_i"]))
    inner, _ = cut(links.where(F.col("f_w") == F.col("s_w")).select(F.col("s_w").alias("win"), "f_h", "f_i", "s_h", "s_i", "w")
                   .repartition(partitions_for(spark, seen["n"]), "win"))
    cross = links.where(F.col("f_w") < F.col("s_w")).select("f_h", "f_i", "s_h", "s_i", "s_w", "w")
    # A round's values name each linked tx once a case, and no more txs than links and sources exist.
    cross = keep_dealt(cross, seen["n"], 2 * seen["n"] * n_cases, "f_h", "f_i")
    path = work_path(spark, "taint-values")
    arrivals = src.join(at("s_h", "s_i", "win"), ["s_h", "s_i"]).select(
        "case", F.col("s_h").alias("height"), F.col("s_i").alias("tx_index"), "win", F.lit(1.0).alias("d"))
    closed, _ = cut(arrivals.withColumn("d", F.lit(None).cast("double")))
    n_groups = -(-n_cases // CASES_AT_ONCE)
    grouped = lambda df: df.withColumn("cases", F.pmod(F.xxhash64("case"), F.lit(n_groups)))
    parts: list[str] = []
    for _ in range(max_rounds):
        # The span of window numbers bounds how many distinct windows are active.
        arrivals, now = cut(arrivals, F.count(F.lit(1)).alias("n"), (F.max("win") - F.min("win") + 1).alias("w"))
        if now["n"] == 0:
            cross.unpersist()
            total = spark.read.schema(_VALUE_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], _VALUE_SCHEMA)
            return (total.groupBy("case", "height", "tx_index").agg(F.sum("d").alias("taint"))
                    .where(F.col("taint") != 0))
        # The aliases make them columns apart from those of the arrivals, which meet them again below.
        active = maybe_broadcast(grouped(arrivals).select(F.col("cases").alias("cases"), F.col("win").alias("win")).distinct(),
                                 now["w"] * n_groups)
        seeds = grouped(arrivals).unionByName(grouped(closed).join(active, ["cases", "win"], "left_semi"))
        values = (seeds.groupBy("cases", "win").cogroup(inner.join(active, "win").groupBy("cases", "win"))
                  .applyInPandas(lambda a, b: _propagate(a, b), _VALUE_SCHEMA))
        parts.append(f"{path}/{len(parts)}")
        values.write.parquet(parts[-1])
        values = spark.read.schema(_VALUE_SCHEMA).parquet(parts[-1])
        arrivals = (cross.join(maybe_broadcast(values.withColumnsRenamed({"height": "f_h", "tx_index": "f_i"}), values.count()), ["f_h", "f_i"])
                    .groupBy("case", "s_h", "s_i", F.col("s_w").alias("win"))
                    .agg(F.sum(F.col("d") * F.col("w")).alias("d"))
                    .where(F.col("d") != 0).join(sealed, ["case", "s_h", "s_i"], "left_anti")
                    .select("case", F.col("s_h").alias("height"), F.col("s_i").alias("tx_index"), "win", "d"))
    raise RuntimeError(f"taint did not settle within {max_rounds} rounds")


def tainted_holdings(unspent: DataFrame, taints: DataFrame) -> DataFrame:
    """Who holds unspent outputs of tainted txs: one row per case and address.

    Outputs without an address count together as ``X``. ``tainted_value`` weighs each output
    with the taint of its tx; an output that several cases reach counts in full in each.
    """
    held = unspent.join(taints.where(F.col("taint") > TAINT_FLOOR), ["height", "tx_index"])
    return held.groupBy("case", F.coalesce(F.lower(F.hex("address")), F.lit("X")).alias("address")).agg(
        F.count(F.lit(1)).alias("n_outputs"), F.sum(F.col("value").cast("decimal(38,0)")).cast("decimal(38,0)").alias("value"),
        F.sum(F.col("value") * F.col("taint")).alias("tainted_value"))


def with_txids(taints: DataFrame, txs: DataFrame) -> DataFrame:
    return taints.join(txs.select("height", "tx_index", "txid"), ["height", "tx_index"])


def cluster_taint(movements: DataFrame, spends: DataFrame, txs: DataFrame,
                  cluster_members: DataFrame, dst_address: bytes) -> DataFrame:
    """Taint reaching ``dst_address`` from every tx that debits the source cluster.

    Rows: 'incoming' for each position crediting the destination with taint above the
    floor, and one 'latest_spend' row for the destination's last debit in chain order.
    """
    debits = movements.where(F.col("side") == 0)
    sources = (debits.join(cluster_members.select("address").distinct(), "address", "left_semi")
               .select("height", "tx_index").distinct())
    t = taint(spends, sources)
    dst = movements.where(F.col("address") == F.lit(dst_address))
    incoming = (dst.where(F.col("side") == 1).select("height", "tx_index").distinct()
                .join(t, ["height", "tx_index"]).where(F.col("taint") > TAINT_FLOOR)
                .select(F.lit("incoming").alias("kind"), "height", "tx_index", "taint"))
    last = (dst.where(F.col("side") == 0)
            .agg(F.max(F.struct("height", "tx_index")).alias("p"))
            .where(F.col("p").isNotNull())
            .select(F.col("p.height").alias("height"), F.col("p.tx_index").alias("tx_index")))
    latest = (last.join(t, ["height", "tx_index"], "left")
              .select(F.lit("latest_spend").alias("kind"), "height", "tx_index",
                      F.coalesce("taint", F.lit(0.0)).alias("taint")))
    return with_txids(incoming.unionByName(latest), txs).select("kind", "txid", "height", "tx_index", "taint")


def watchlist_exposure(movements: DataFrame, taints: DataFrame, members: DataFrame,
                       list_ids: DataFrame) -> DataFrame:
    """Per address list: members, value received, taint-weighted value received and the
    number of credits from tainted txs."""
    credits = movements.where(F.col("side") == 1).select("address", "height", "tx_index", "delta")
    c = credits.join(members, "address").join(taints, ["height", "tx_index"], "left")
    per = c.groupBy("list_id").agg(
        F.sum("delta").alias("received"),
        F.coalesce(F.sum(F.col("delta").cast("double") * F.coalesce("taint", F.lit(0.0))), F.lit(0.0))
        .alias("tainted_received"),
        F.count_if(F.col("taint") > TAINT_FLOOR).alias("n_tainted_credits"))
    sizes = members.groupBy("list_id").agg(F.count(F.lit(1)).alias("n_members"))
    z = F.lit(0).cast("bigint")
    return (list_ids.join(sizes, "list_id", "left").join(per, "list_id", "left")
            .select("list_id", F.coalesce("n_members", z).alias("n_members"),
                    F.coalesce("received", z).alias("received"),
                    F.coalesce("tainted_received", F.lit(0.0)).alias("tainted_received"),
                    F.coalesce("n_tainted_credits", z).alias("n_tainted_credits")))
