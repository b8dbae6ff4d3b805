"""How one node's main chain changed while blocks arrived, and what that did to transactions.

A node keeps the highest connected block as its tip. Arrivals are never replayed one by one:

1. A block is connected once its last ancestor has arrived, a running maximum along its
   ancestors that pointer doubling finds in about log2(length) joins.
2. The tip only ever rises, so a height is first reached at the earliest connection of any
   block of that height. Grouping heights by that arrival gives every change of the tip.
3. The last common ancestor of the old and the new tip splits each change into blocks taken
   off and blocks put on, found by jumps of halving length.
4. Blocks put on and taken off give the spans of time in which the chain held a transaction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainsieve.operators import chain
from chainsieve.operators.windows import running_totals
from chainsieve.session import cut, materialize


@dataclass
class ChainHistory:
    """``tips``: every change of the tip, as ``(seq, received_at, tip, height, old_height,
    fork_height, blocks_out)``; ``spans``: when a block was on the main chain, as ``(block_hash, height,
    since, until)``, where ``until`` is null for blocks that stayed."""

    tips: DataFrame
    spans: DataFrame


def _first_arrivals(arrivals: DataFrame) -> DataFrame:
    first = F.min_by(F.struct("prev_hash", "received_at"), "seq").alias("a")
    return (arrivals.groupBy("block_hash").agg(F.min("seq").alias("seq"), first)
            .select("block_hash", "seq", "a.prev_hash", "a.received_at"))


def _connected(blocks: DataFrame, state: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """``(node, height, since)``: connected blocks with the arrival that connected them."""
    heights = chain.heights_from_state(state).where("height is not null")
    since = blocks.join(heights, "block_hash").select(F.col("block_hash").alias("node"), "height", F.col("seq").alias("since"))
    since, _ = cut(since)
    for table in jumps:
        ancestor = since.select(F.col("node").alias("anc"), F.col("since").alias("earlier"))
        since, _ = cut(since.join(table, "node").join(ancestor, "anc")
                       .select("node", "height", F.greatest("since", "earlier").alias("since")))
    return since


def _tip_changes(connected: DataFrame) -> DataFrame:
    """``(seq, tip, height, old_tip, old_height)``; the first tip has no old one."""
    reached = connected.groupBy("height").agg(F.min("since").alias("seq"))
    steps = reached.groupBy("seq").agg(F.max("height").alias("height"), (F.min("height") - 1).alias("old_height"))
    tips = (connected.withColumnRenamed("since", "seq").join(steps, ["seq", "height"])
            .groupBy("seq", "height", "old_height").agg(F.min("node").alias("tip")))
    tips, _ = cut(tips)
    old = tips.select(F.col("height").alias("old_height"), F.col("tip").alias("old_tip"))
    return tips.join(old, "old_height", "left")


def _jump(rows: DataFrame, table: DataFrame, name: str) -> DataFrame:
    """Add ``name_up``, the ancestor that ``table`` gives for the block in column ``name``."""
    return rows.join(table.select(F.col("node").alias(name), F.col("anc").alias(f"{name}_up")), name)


def _fork_heights(changes: DataFrame, heights: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """``(seq, fork_height)``: the height up to which the old and the new chain are the same."""
    pairs = changes.where("old_tip is not null").select(
        "seq", F.col("tip").alias("new"), F.col("old_tip").alias("old"), (F.col("height") - F.col("old_height")).alias("ahead"))
    pairs, seen = cut(pairs, F.coalesce(F.max("ahead"), F.lit(0)).alias("most"))
    # Bring the new tip's ancestor to the old tip's height.
    for k in reversed(range(int(seen["most"]).bit_length())):
        far = F.col("ahead") >= 2 ** k
        pairs, _ = cut(_jump(pairs, jumps[k], "new").select(
            "seq", F.when(far, F.col("new_up")).otherwise(F.col("new")).alias("new"), "old",
            F.when(far, F.col("ahead") - 2 ** k).otherwise(F.col("ahead")).alias("ahead")))
    # Most changes extend the old tip. Only the others look further down, as far as they must.
    same = pairs.where("new = old").select("seq", F.col("old").alias("fork"))
    apart, seen = cut(pairs.where("new != old").select("seq", "new", "old"), F.count(F.lit(1)).alias("n"))
    longest = 0
    while seen["n"] and longest < len(jumps):
        both = _jump(_jump(apart, jumps[longest], "new"), jumps[longest], "old")
        seen = both.agg(F.count_if(F.col("new_up") != F.col("old_up")).alias("n")).first()
        longest += 1
    for k in reversed(range(longest)):
        differ = F.col("new_up") != F.col("old_up")
        apart, _ = cut(_jump(_jump(apart, jumps[k], "new"), jumps[k], "old").select(
            "seq", F.when(differ, F.col("new_up")).otherwise(F.col("new")).alias("new"),
            F.when(differ, F.col("old_up")).otherwise(F.col("old")).alias("old")))
    parents = _jump(_jump(apart, jumps[0], "new"), jumps[0], "old")
    # Chains that start from different first blocks have no common height.
    forks = same.unionByName(parents.select("seq", F.when(F.col("new_up") == F.col("old_up"), F.col("old_up")).alias("fork")))
    return (forks.join(heights.select(F.col("node").alias("fork"), "height"), "fork", "left")
            .select("seq", F.coalesce("height", F.lit(-1)).cast("long").alias("fork_height")))


def _branch(tops: DataFrame, heights: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """All blocks from each ``node`` down to above its ``fork_height``: ``(seq, node, height)``.

    Adding the ends of all jumps, the longest first, reaches every block of the branch.
    """
    levels = heights.select("node", "height")
    reached, seen = cut(tops.join(levels, "node").select("seq", "node", "height", "fork_height"),
                        F.coalesce(F.max(F.col("height") - F.col("fork_height")), F.lit(0)).alias("most"))
    for k in reversed(range(min(len(jumps), int(seen["most"]).bit_length()))):
        ends = (_jump(reached, jumps[k], "node").where(F.col("height") - 2 ** k > F.col("fork_height"))
                .select("seq", F.col("node_up").alias("node"), (F.col("height") - 2 ** k).alias("height"), "fork_height"))
        reached, _ = cut(reached.unionByName(ends))
    return reached.select("seq", "node", "height")


def chain_history(arrivals: DataFrame) -> ChainHistory:
    """The main chain of a node over time, from ``(seq, block_hash, prev_hash, received_at)``.

    Blocks count from their first arrival on, in order of ``seq``, once they and all their
    ancestors have arrived. The tip moves when a higher block is connected, to the highest
    and of several to the one with the smallest hash.
    """
    blocks, _ = cut(_first_arrivals(arrivals))
    state, jumps = chain.pointer_tables(blocks)
    connected = _connected(blocks, state, jumps)
    changes, _ = cut(_tip_changes(connected))
    forks, _ = cut(_fork_heights(changes, connected, jumps))
    changes = changes.join(forks, "seq", "left").withColumn("fork_height", F.coalesce("fork_height", F.lit(-1)))
    tips = materialize(changes.join(blocks.select("seq", "received_at"), "seq").select(
        "seq", "received_at", "tip", "height", "old_tip", "old_height", "fork_height",
        F.when(F.col("old_tip").isNotNull(), F.col("old_height") - F.col("fork_height"))
        .otherwise(F.lit(0)).cast("long").alias("blocks_out")), "tip-changes")
    put_on = _branch(tips.select("seq", F.col("tip").alias("node"), "fork_height"), connected, jumps)
    taken_off = _branch(tips.where("blocks_out > 0").select("seq", F.col("old_tip").alias("node"), "fork_height"),
                        connected, jumps)
    events = put_on.withColumn("on", F.lit(True)).unionByName(taken_off.withColumn("on", F.lit(False)))
    # A block has one event per change that touched it, on and off in turn.
    turns = Window.partitionBy("node").orderBy("seq")
    spans = (events.withColumn("until", F.lead("seq").over(turns)).where("on")
             .select(F.col("node").alias("block_hash"), "height", F.col("seq").alias("since"), "until"))
    return ChainHistory(tips.drop("old_tip"), materialize(spans, "block-spans"))


def tx_spans(history: ChainHistory, txs: DataFrame) -> DataFrame:
    """``(txid, height, since, until)`` for each stay of a transaction's block on the main chain."""
    members = txs.select("block_hash", "txid").distinct()
    return members.join(history.spans, "block_hash").select("txid", "height", "since", "until")


def departures(spans: DataFrame) -> DataFrame:
    """``(reorg_seq, txid, left_height, back_seq)``: when the chain ceased to hold a transaction.

    ``back_seq`` is the arrival that brought it back, null when none did. A transaction that
    the new branch or the common part holds as well has not left.
    """
    left = (spans.where("until is not null").groupBy("txid", F.col("until").alias("reorg_seq"))
            .agg(F.min("height").alias("left_height")))
    others = spans.select("txid", "since", "until")
    held = (F.col("since") <= F.col("reorg_seq")) & (F.col("until").isNull() | (F.col("until") > F.col("reorg_seq")))
    return (left.join(others, "txid").groupBy("reorg_seq", "txid", "left_height")
            .agg(F.count_if(held).alias("n_held"),
                 F.min(F.when(F.col("since") > F.col("reorg_seq"), F.col("since"))).alias("back_seq"))
            .where("n_held = 0").drop("n_held"))


def reorg_impact(history: ChainHistory, txs: DataFrame) -> DataFrame:
    """Transactions that left the main chain, one row per reorganisation and txid."""
    gone = departures(materialize(tx_spans(history, txs), "tx-spans"))
    reorgs = history.tips.where("blocks_out > 0").select(
        F.col("seq").alias("reorg_seq"), F.col("received_at").alias("reorg_time"), "blocks_out")
    return gone.join(reorgs, "reorg_seq").select("reorg_seq", "reorg_time", "blocks_out", "txid", "left_height", "back_seq")


def confirmation_risk(history: ChainHistory, txs: DataFrame) -> DataFrame:
    """For each number of confirmations: how many transactions had it, lost it and never returned.

    A transaction has as many confirmations as there are main-chain blocks from the lowest one
    that holds it to the tip. The tip only rises, so a stay on the chain ends with its highest
    number, and what a transaction had before its last departure is all it could lose.
    """
    spans = materialize(tx_spans(history, txs), "tx-spans")
    top = history.tips.agg(F.max("height")).first()[0]
    before = history.tips.select(F.col("seq").alias("until"), "old_height")
    stays = (spans.join(before, "until", "left")
             .select("txid", "until", (F.coalesce("old_height", F.lit(top)) - F.col("height") + 1).alias("confirmations")))
    last = departures(spans).groupBy("txid").agg(F.max("reorg_seq").alias("last_seq"))
    per_tx = (stays.join(last, "txid", "left").groupBy("txid").agg(
        F.max("confirmations").alias("reached"),
        F.max(F.when(F.col("until") <= F.col("last_seq"), F.col("confirmations"))).alias("dropped"),
        F.bool_or(F.col("until").isNull()).alias("held")))
    counted = materialize(per_tx.select(F.explode(F.array(
        F.struct(F.col("reached").alias("confirmations"), F.lit(1).alias("r"), F.lit(0).alias("d"), F.lit(0).alias("l")),
        F.struct(F.col("dropped").alias("confirmations"), F.lit(0).alias("r"), F.lit(1).alias("d"),
                 F.when(F.col("held"), 0).otherwise(1).alias("l")))).alias("c"))
        .select("c.*").where("confirmations is not null")
        .groupBy("confirmations").agg(*[F.sum(c).alias(c) for c in "rdl"]), "confirmation-counts")
    most = counted.agg(F.max("confirmations")).first()[0] or 0
    # Every transaction counts for all numbers up to its own, so totals run downwards.
    levels = txs.sparkSession.range(1, most + 1).withColumnRenamed("id", "confirmations")
    rows = levels.join(counted, "confirmations", "left").withColumn("height", F.lit(most) - F.col("confirmations"))
    totals = running_totals(rows, [], ["height"], {n: F.coalesce(F.col(c), F.lit(0)) for n, c in
                                                   [("n_reached", "r"), ("n_dropped", "d"), ("n_lost", "l")]})
    return totals.select("confirmations", "n_reached", "n_dropped", "n_lost")
