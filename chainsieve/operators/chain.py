"""Chain reconstruction: block heights and the main chain, by pointer doubling.

A chain can be as long as the header table, so walking it one parent per round would need
one Spark job per block. Pointer doubling composes each block's ancestor pointer with its
ancestor's pointer, so a chain of n blocks resolves in about log2(n) joins over the header
table. The per-round pointer tables are kept: starting from the tip and adding every
table's jump target once, in descending order, reaches every ancestor of the tip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.functions.columns import ZERO_HASH
from chainsieve.session import cut, maybe_broadcast

# Status of a block's pointer: still climbing, reached genesis, or hit a missing parent.
_PENDING, _GENESIS, _MISSING = 0, 1, 2


def distinct_blocks(headers: DataFrame) -> DataFrame:
    """One row per block_hash; a block stored twice keeps its first copy by (file, offset)."""
    first = F.min(F.struct("file", "offset", "prev_hash", "merkle_root", "version",
                           "block_time", "bits", "nonce", "size"))
    return (headers.groupBy("block_hash").agg(first.alias("c"))
            .select("block_hash", "c.*"))


def _cut(df: DataFrame) -> DataFrame:
    # Reliable checkpoint: survives executor loss, and keeps each round's plan short.
    return cut(df)[0]


def _pending() -> F.Column:
    return F.count_if(F.col("status") == _PENDING).alias("pending")


def pointer_tables(blocks: DataFrame, max_rounds: int = 64) -> tuple[DataFrame, list[DataFrame]]:
    """Resolve every block's distance to its root.

    Returns the final state ``(node, anc, dist, status)`` and the list of per-round pointer
    tables ``(node, anc)``, where round k's ``anc`` is the ancestor 2^k blocks up (or the
    root when closer). ``status`` tells whether the root is a genesis block.
    """
    b = blocks.select("block_hash", "prev_hash")
    state = b.select(
        F.col("block_hash").alias("node"),
        F.when(F.col("prev_hash") == F.lit(ZERO_HASH), F.col("block_hash"))
        .otherwise(F.col("prev_hash")).alias("anc"),
        F.when(F.col("prev_hash") == F.lit(ZERO_HASH), F.lit(0)).otherwise(F.lit(1))
        .cast("bigint").alias("dist"),
        F.when(F.col("prev_hash") == F.lit(ZERO_HASH), F.lit(_GENESIS))
        .otherwise(F.lit(_PENDING)).alias("status"),
    )
    # First round: pointers to parents that are not stored become MISSING.
    known = b.select(F.col("block_hash").alias("k"))
    state = (state.join(known, state.anc == known.k, "left")
             .select("node", "anc", "dist",
                     F.when((F.col("status") == _PENDING) & F.col("k").isNull(), F.lit(_MISSING))
                     .otherwise(F.col("status")).alias("status")))
    state, seen = cut(state, _pending(), F.count(F.lit(1)).alias("n"))
    n_blocks = seen["n"]
    tables = [state.select("node", "anc")]
    for _ in range(max_rounds):
        if seen["pending"] == 0:
            return state, tables
        # The pointer table has one row per block; while it is short it is broadcast, so a round
        # is a single map stage. Settled blocks look up themselves, as they share few roots.
        s2 = maybe_broadcast(state, n_blocks).select(F.col("node").alias("n2"), F.col("anc").alias("a2"),
                          F.col("dist").alias("d2"), F.col("status").alias("s2"))
        pending = F.col("status") == _PENDING
        nxt = state.join(s2, F.when(pending, F.col("anc")).otherwise(F.col("node")) == F.col("n2"), "left")
        state = nxt.select(
            "node",
            F.when(pending, F.col("a2")).otherwise(F.col("anc")).alias("anc"),
            F.when(pending, F.col("dist") + F.col("d2")).otherwise(F.col("dist")).alias("dist"),
            F.when(pending, F.col("s2")).otherwise(F.col("status")).alias("status"),
        )
        state, seen = cut(state, _pending())
        tables.append(state.select("node", "anc"))
    raise RuntimeError(f"block heights did not resolve within {max_rounds} doubling rounds")


def heights_from_state(state: DataFrame) -> DataFrame:
    """(block_hash, height); height is NULL when an ancestor is missing."""
    return state.select(
        F.col("node").alias("block_hash"),
        F.when(F.col("status") == _GENESIS, F.col("dist")).alias("height"),
    )


def block_heights(blocks: DataFrame) -> DataFrame:
    """Height of every distinct block above genesis (genesis = 0), whatever the storage order."""
    state, _ = pointer_tables(blocks)
    return blocks.select("block_hash", "prev_hash").join(heights_from_state(state), "block_hash")


def main_chain(blocks: DataFrame) -> DataFrame:
    """Blocks with ``height`` and ``is_main``: the highest block and all of its ancestors.

    The tip is the block of greatest height, ties to the smallest hash. Longest means most
    blocks, not most work. ``blocks`` must hold one row per block_hash.
    """
    state, tables = pointer_tables(blocks)
    heights = heights_from_state(state)
    tip = (heights.where(F.col("height").isNotNull())
           .orderBy(F.col("height").desc(), F.col("block_hash").asc())
           .limit(1).select(F.col("block_hash").alias("node")))
    reached = tip
    for table in reversed(tables):
        jumps = reached.join(table, "node").select(F.col("anc").alias("node"))
        # The reached set is at most one row per main-chain height.
        reached = _cut(reached.unionByName(jumps).distinct())
    main = reached.select(F.col("node").alias("block_hash"), F.lit(True).alias("is_main"))
    return (blocks.join(heights, "block_hash")
            .join(main, "block_hash", "left")
            .withColumn("is_main", F.coalesce(F.col("is_main"), F.lit(False))))
