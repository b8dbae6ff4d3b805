"""Hash trees over a dataset, and checks of changed rows against them.

Every source has a tree over its rows, and the roots of all sources have one above them.
A check never changes a tree: each leaf that is read again makes a new version of it, which
has its own ancestors of that leaf and shares all other nodes, so many rows are judged at
once, each on its own.

Trees are cut into aligned blocks of a few levels. A task holds the nodes of one block; the
roots of all blocks are the leaves of the next layer, which is cut the same way. On the way
down each block learns the untouched siblings between its root and the top. With them the
task of a leaf's block carries every version on from the root of the block to the root of all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsieve.operators.windows import rank_all
from chainsieve.session import BROADCAST_ONCE_MAX_ROWS, ensure_package, materialize, maybe_broadcast

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 3
# Levels of a block: 3**7 = 2187 leaves at most.
BLOCK_LEVELS = 7


def row_digest(fields: list[str | Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and itself; null is ``-``."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]).cast("binary"), 256)


def digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# What lies left and right of a node's ancestors, level by level.
PATH = "array<struct<left: string, right: string>>"


def _levels(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """The levels of a block from its nodes to its root.

    A block that is a whole tree, of ``size`` nodes, ends once one node remains; any other
    one climbs ``height`` levels, as the rest of its tree does.
    """
    levels, whole = [nodes], size <= FAN ** height
    while len(levels[-1]) > 1 or not (whole or len(levels) > height):
        last = levels[-1]
        levels.append([digest(last[i:i + FAN]) for i in range(0, len(last), FAN)])
    return levels


def _siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """Digests left and right of a node's ancestors, level by level."""
    path = []
    for level in levels[:-1]:
        run = place - place % FAN
        path.append(("".join(level[run:place]), "".join(level[place + 1:run + FAN])))
        place //= FAN
    return path


def folded_root(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that a leaf leads to with the siblings on its way up."""
    for left, right in path:
        leaf = digest([left, leaf, right])
    return leaf


def _block(height: int) -> Column:
    return F.floor(F.col("pos") / FAN ** height).alias("block")


def _block_roots(leaves: DataFrame, height: int) -> DataFrame:
    """The roots of all blocks as leaves of the next layer."""

    def root(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = rows["size"].iat[0]
        levels = _levels(rows.sort_values("pos")["node"].tolist(), size, height)
        return pd.DataFrame({"tree": [key[0]], "pos": [key[1]], "size": [-(-size // FAN ** height)],
                             "node": levels[-1]})

    return leaves.groupBy("tree", _block(height)).applyInPandas(root, "tree long, pos long, size long, node string")


def _paths(leaves: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``(tree, pos, path, subroot, root)`` of every node of a layer.

    ``above`` holds the same for the roots of the layer's blocks.
    """

    def join(key: tuple, rows: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        rows, top = rows.sort_values("pos"), upper.iloc[0]
        levels = _levels(rows["node"].tolist(), rows["size"].iat[0], height)
        rest = [(step["left"], step["right"]) for step in top["path"]]
        return pd.DataFrame({"tree": rows["tree"], "pos": rows["pos"],
                             "path": [[{"left": a, "right": b} for a, b in _siblings(levels, i) + rest]
                                      for i in range(len(rows))],
                             "subroot": top["subroot"], "root": top["root"]})

    return (leaves.groupBy("tree", _block(height)).cogroup(above.groupBy("tree", "pos"))
            .applyInPandas(join, f"tree long, pos long, path {PATH}, subroot string, root string"))


def _paths_to_top(leaves: DataFrame, tops: Callable[[DataFrame], DataFrame], height: int) -> DataFrame:
    """``(tree, pos, path, subroot, root)`` for the roots of the blocks of ``leaves``.

    ``tops`` turns the roots of whole trees into that form.
    """
    roots = materialize(_block_roots(leaves, height), "block-roots")
    if roots.where("size > 1").isEmpty():
        return tops(roots)
    return materialize(_paths(roots, _paths_to_top(roots, tops, height), height), "paths")


def _single_tree(roots: DataFrame) -> DataFrame:
    return roots.select("tree", "pos", F.array().cast(PATH).alias("path"), F.col("node").alias("subroot"),
                        F.col("node").alias("root"))


def _under_one_root(subroots: DataFrame, height: int) -> DataFrame:
    """Join the trees of all sources, in their order, under one root."""
    top = rank_all(subroots.select(F.col("tree").alias("source_tree"), F.col("node").alias("subroot")), ["source_tree"])
    leaves = materialize(top.select("source_tree", F.lit(0).cast("long").alias("tree"), (F.col("rank") - 1).alias("pos"),
                                    F.lit(subroots.count()).cast("long").alias("size"), F.col("subroot").alias("node")), "sources")
    paths = _paths(leaves, _paths_to_top(leaves, _single_tree, height), height).drop("subroot")
    return materialize(leaves.join(paths, ["tree", "pos"]).select(
        F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("pos"), "path", F.col("node").alias("subroot"), "root"),
        "source-paths")


def verify_rows(docs: DataFrame, changed: dict[str, Column] | None = None, fields: tuple = FIELDS,
                id_col: str = "doc_id", group_col: str = "source", height: int = BLOCK_LEVELS) -> DataFrame:
    """Build the hash trees of ``docs`` and check a second reading of each row against them.

    ``changed`` names the fields whose values may differ in that reading, with the column
    that holds them; each row is judged alone, with the siblings of the first reading.
    Returns a row per row: ``id, leaf, subroot, root, proof_sha256`` (digest of all siblings
    from the leaf to the root), ``folded_root`` (recomputed from the second reading) and
    ``verified`` (whether that is the root).

    Leaves are sorted by id, null first, and rows that share an id by their digest, so rows
    repeated whole are leaves of their own. A null source is a source, before all others.
    An empty table gives an empty result. Columns other than the fields are not read. Blocks
    are ``height`` levels high.
    """
    spark = docs.sparkSession
    ensure_package(spark)
    second = [(changed or {}).get(f, F.col(f)) for f in fields]
    hashed = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("source"), row_digest(list(fields)).alias("node"),
        row_digest(second).alias("seen")), "leaves")
    ranked = rank_all(hashed, ["source", "id", "node"])
    # The place of its first leaf names a tree, which keeps trees in the order of sources.
    trees = materialize(ranked.groupBy("source").agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("size")), "trees")
    named = maybe_broadcast(trees.withColumnRenamed("source", "of"), trees.count(), BROADCAST_ONCE_MAX_ROWS)
    leaves = materialize(ranked.join(named, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "node", "seen", "tree", "size", (F.col("rank") - F.col("tree")).alias("pos")), "placed-leaves")
    if trees.isEmpty():
        above = _single_tree(leaves)
    else:
        above = _paths_to_top(leaves.select("tree", "pos", "size", "node"), lambda roots: _under_one_root(roots, height), height)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()

    def check(key: tuple, rows: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        rows, top = rows.sort_values("pos"), upper.iloc[0]
        levels = _levels(rows["node"].tolist(), rows["size"].iat[0], height)
        rest = [(step["left"], step["right"]) for step in top["path"]]
        shared = "".join(left + right for left, right in rest)
        proofs, folded = [], []
        for place, seen in enumerate(rows["seen"]):
            path = _siblings(levels, place)
            proofs.append(digest([left + right for left, right in path] + [shared]))
            folded.append(folded_root(seen, path + rest))
        return pd.DataFrame({"id": rows["id"], "leaf": rows["node"], "subroot": top["subroot"], "root": top["root"],
                             "proof_sha256": proofs, "folded_root": folded,
                             "verified": [f == top["root"] for f in folded]})

    return (leaves.groupBy("tree", _block(height)).cogroup(above.groupBy("tree", "pos")).applyInPandas(
        check, f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, "
               "folded_root string, verified boolean"))
