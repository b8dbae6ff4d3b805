"""Groups of near-duplicate texts: an exact Jaccard join on word shingles.

Two sets with a Jaccard similarity of at least t share a token among the first few of each,
whatever global order sorts them: a set of n tokens need show only ``n - ceil(t * n) + 1``.
One order, common tokens last, finds the candidates with few collisions. Texts that share
only a passage meet there too, so candidates first compare sketches: one bit for each token,
which tells how far two sets must at least differ. Whole sets travel only within groups that
sketches leave connected. There two more orders, by ascending and by descending hash, must
agree before a pair is verified.

Documents with equal sets are one node throughout, so copies cost nothing, and only enough
links to connect each group are kept, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.llm.arrays import find_words, mix, shingle_hashes, text_slices, word_hashes
from chainsieve.llm.rows import packed, unpacked
from chainsieve.operators.graph import connected_components
from chainsieve.session import BROADCAST_ONCE_MAX_ROWS, ensure_package, materialize, maybe_broadcast

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# Tokens sorted last because they are common; the list is broadcast. Any list gives the same
# groups, a good one fewer candidates.
COMMON_TOKENS = 262_144
COMMON_IN_BATCH = 3
# Sets and sketches compared in one call. Larger groups are split.
BLOCK = 2048
SKETCH_BLOCK = 4096
SKETCH_BYTES_AT_ONCE = 512
# Members of a large group that every part of it is compared with at first, about so many.
SEEDS = 32
TOKEN_COLUMNS = 4096
FEW_HOLDERS = 32
# Bits of the table that tells tasks which tokens others show as well: 16 MB for any corpus.
HINT_BITS = 1 << 27
# Bytes of each token that sets carry to the task that compares them.
TOKEN_BYTES = 6


def prefix_length(n: int, percent: int = MIN_PERCENT) -> int:
    """How many of ``n`` tokens a set must show in any order."""
    return n - (percent * n + 99) // 100 + 1


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, list[np.ndarray], np.ndarray]]:
    """Ids, shingle sets and set fingerprints (0 for an empty set), some rows at a time."""
    with np.errstate(over="ignore"):
        for batch in batches:
            for row, stop, data, offsets in text_slices(batch.column(1)):
                starts, lengths, first = find_words(data, offsets)
                sets = shingle_hashes(word_hashes(data, starts, lengths, lower=True), first, size)
                nodes = np.array([(mix(s).sum() ^ np.uint64(len(s))) if len(s) else 0 for s in sets], np.uint64)
                yield batch.column(0).slice(row, stop - row), sets, nodes.view(np.int64)


def _sketch(tokens: np.ndarray) -> bytes:
    """Parities of how many tokens fall into each of 1 to 2 bins for every token, at least 64."""
    bins = 1 << max(6, (len(tokens) - 1).bit_length())
    return np.packbits(np.bincount((tokens & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1).tobytes()


def _common_first(docs: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """One scan: ``(id, n_shingles, node, sketch)`` of all documents, and counts of common tokens."""
    id_type = docs.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets, nodes in _sets(batches, size):
            tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
            tokens, counts = tokens[counts >= COMMON_IN_BATCH], counts[counts >= COMMON_IN_BATCH]
            n, m = len(ids), len(tokens)
            pad = lambda a, before, after: pa.concat_arrays([pa.nulls(before, a.type), a, pa.nulls(after, a.type)])
            yield pa.RecordBatch.from_arrays([
                pa.array([True] * n + [False] * m), pad(ids, 0, m), pad(pa.array([len(s) for s in sets], pa.int64()), 0, m),
                pad(pa.array(nodes), 0, m), pad(pa.array([_sketch(s) if len(s) else None for s in sets], pa.binary()), 0, m),
                pad(pa.array(tokens.view(np.int64)), n, 0), pad(pa.array(counts, pa.int64()), n, 0),
            ], ["is_doc", "id", "n_shingles", "node", "sketch", "token", "n"])

    found = materialize(docs.mapInArrow(
        scan, f"is_doc boolean, id {id_type}, n_shingles long, node long, sketch binary, token long, n long"), "shingle-scan")
    return (found.where("is_doc").select("id", "n_shingles", "node", "sketch"),
            found.where("not is_doc").groupBy("token").agg(F.sum("n").alias("n")))


def _common_places(common: DataFrame) -> Broadcast:
    """The most common tokens in order, and the place of each among all tokens."""
    top = common.orderBy(F.desc("n"), "token").limit(COMMON_TOKENS).toPandas().token.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(top)
    return common.sparkSession.sparkContext.broadcast((top[order], len(top) - order))


def _postings(docs: DataFrame, known: Broadcast, size: int, percent: int, hint: np.ndarray | None = None) -> DataFrame:
    """``(token, node, end)``: what each set shows when common tokens come last.

    ``end`` is the place of the last shown token in the order that all sets share. With a
    ``hint`` most tokens that no other set shows are left out.
    """
    hints = docs.sparkSession.sparkContext.broadcast(hint)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, places = known.value
        seen: set[int] = set()  # copies in one task show their tokens once
        for _, sets, nodes in _sets(batches, size):
            shown, owners, ends = [], [], []
            for tokens_of_set, node in zip(sets, nodes.tolist()):
                if not len(tokens_of_set) or node in seen:
                    continue
                seen.add(node)
                place = np.zeros(len(tokens_of_set), np.int64)
                if len(tokens):
                    at = np.minimum(np.searchsorted(tokens, tokens_of_set), len(tokens) - 1)
                    place = np.where(tokens[at] == tokens_of_set, places[at], 0)
                keep = np.argsort(place, kind="stable")[:prefix_length(len(tokens_of_set), percent)]
                # Tokens that are not common come first, by hash.
                end = int(place[keep[-1]]) or int(tokens_of_set[keep[-1]] >> np.uint64(1)) - 2 ** 63
                if hints.value is not None:
                    spot = tokens_of_set[keep] & np.uint64(HINT_BITS - 1)
                    keep = keep[hints.value[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8) & 1 == 1]
                shown.append(tokens_of_set[keep])
                owners.append(np.full(len(keep), node))
                ends.append(np.full(len(keep), end))
            if shown:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(shown).view(np.int64)), pa.array(np.concatenate(owners)),
                    pa.array(np.concatenate(ends))], ["token", "node", "end"])

    return docs.mapInArrow(scan, "token long, node long, end long")


def _hint(shared: DataFrame) -> np.ndarray:
    """A bit for each of ``HINT_BITS`` remainders of the shared tokens."""
    spot = F.col("token").bitwiseAND(F.lit(HINT_BITS - 1)) + 1  # bitmap functions count from 1
    parts = (shared.groupBy(F.bitmap_bucket_number(spot).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits")).toPandas())
    table = np.zeros(HINT_BITS // 8, np.uint8)
    for part, bits in zip(parts.part, parts.bits):
        table[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _candidate_groups(rows: DataFrame, common: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """``(hub, node)``: two similar sets have a hub in common.

    The hub of a token is the smallest node showing it. Of two sets, the one whose shown
    tokens end first has no shown token that the other holds without showing it. So what it
    shows alone is not in their overlap, and the rest of it bounds the size of a similar
    partner: its ``reach``. The reach says nothing about partners that end before it. Sets
    without a possible partner at their hub leave.
    """
    known = _common_places(common)
    shared = materialize(_postings(rows, known, size, percent).groupBy("token").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
                         .where("hub != last").select("token", "hub"), "shared-tokens")
    postings = _postings(rows, known, size, percent, _hint(shared))
    members = materialize(postings.join(shared, "token").groupBy("hub", "node").agg(
        F.countDistinct("token").alias("n"), F.first("end").alias("end")),
                          "hub-members")
    met = members.groupBy("node").agg(F.sum("n").alias("n_met"), F.first("end").alias("end")).join(nodes, "node")
    shows = F.expr(f"n_shingles - ({percent} * n_shingles + 99) div 100 + 1")
    left = F.col("n_shingles") - shows + F.least("n_met", shows)
    reach = F.floor(left * (100 + percent) / percent) - F.col("n_shingles")
    rated = materialize(members.select("hub", "node").join(
        met.select("node", F.col("n_shingles").alias("size"), reach.alias("reach"), "end"), "node"), "rated-members")
    a, b = rated.alias("a"), rated.alias("b")
    possible = ((F.col("a.hub") == F.col("b.hub")) & (F.col("a.node") != F.col("b.node"))
                & (((F.col("a.end") <= F.col("b.end")) & (F.col("b.size") <= F.col("a.reach")))
                   | ((F.col("b.end") <= F.col("a.end")) & (F.col("a.size") <= F.col("b.reach"))))
                & (100 * F.col("b.size") >= percent * F.col("a.size")) & (100 * F.col("a.size") >= percent * F.col("b.size")))
    # Hubs stay apart: joining those with a member in common would soon join all of a large corpus.
    return a.join(b, possible, "left_semi").select("hub", "node")


def _folded(sketches: np.ndarray, width: int) -> np.ndarray:
    """Sketches of sets as if made with only ``width`` bytes."""
    return np.bitwise_xor.reduce(sketches.reshape(len(sketches), -1, width), axis=1)


def _least_difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits every sketch of ``a`` differs from every one of ``b``."""
    total = np.zeros((len(a), len(b)), np.int32)
    for low in range(0, a.shape[1], SKETCH_BYTES_AT_ONCE):
        x, y = (1 - 2 * np.unpackbits(part[:, low:low + SKETCH_BYTES_AT_ONCE], axis=1).astype(np.float32) for part in (a, b))
        total += ((x.shape[1] - x @ y.T) / 2).astype(np.int32)
    return total


def maybe_similar(sketches: list[bytes], sizes: np.ndarray, percent: int = MIN_PERCENT) -> np.ndarray:
    """A matrix that is true for all similar sets and few others.

    Each token that only one of two sets holds changes one bit, so similar sets differ in few.
    """
    found = np.zeros((len(sizes), len(sizes)), bool)
    widths = np.array([len(s) for s in sketches])
    groups = {int(w): np.flatnonzero(widths == w) for w in np.unique(widths)}
    bits = {w: np.frombuffer(b"".join(sketches[i] for i in at), np.uint8).reshape(-1, w) for w, at in groups.items()}
    for narrow, a in groups.items():
        for wide, b in groups.items():
            if wide < narrow or 100 * sizes[a].max() < percent * sizes[b].min():
                continue
            n, m = sizes[a][:, None], sizes[b][None, :]
            close = (100 + percent) * _least_difference(bits[narrow], _folded(bits[wide], narrow)).astype(np.int64) <= (100 - percent) * (n + m)
            close &= (100 * n >= percent * m) & (100 * m >= percent * n)
            found[np.ix_(a, b)] = close
            found[np.ix_(b, a)] = close.T
    return found


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common tokens of every two sets.

    Tokens that few of the sets hold are counted pair by pair, all at once; the others by
    products of 0/1 matrices.
    """
    size = len(sets)
    owner = np.repeat(np.arange(size), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    few = (counts[column] > 1) & (counts[column] <= FEW_HOLDERS)
    a, key = owner[few], column[few]
    total, at, apart = np.zeros(size * size, np.int64), np.arange(len(a)), 1
    while len(at):
        at = at[at + apart < len(a)]
        at = at[key[at] == key[at + apart]]
        total += np.bincount(a[at] * size + a[at + apart], minlength=size * size)
        apart += 1
    total = total.reshape(size, size)
    total += total.T
    many = counts[column] > FEW_HOLDERS
    owner, column = owner[many], np.cumsum(np.append(0, np.diff(column[many]) != 0))[:many.sum()]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, TOKEN_COLUMNS):
        first, last = np.searchsorted(column, [low, low + TOKEN_COLUMNS])
        part = np.zeros((size, int(column[last - 1]) + 1 - low), np.float32)
        part[owner[first:last], column[first:last] - low] = 1
        total += (part @ part.T).astype(np.int64)
    return total


def similar_sets(sets: list[np.ndarray], percent: int = MIN_PERCENT) -> np.ndarray:
    """A matrix that is true for similar sets, which must be sorted.

    A pair must first share shown tokens in ascending and in descending order.
    """
    sizes = np.array([len(s) for s in sets])
    show = [prefix_length(n, percent) for n in sizes]
    rising = shared_counts([s[:k] for s, k in zip(sets, show)]) > 0
    falling = shared_counts([s[len(s) - k:] for s, k in zip(sets, show)]) > 0
    maybe = rising & falling
    np.fill_diagonal(maybe, False)
    left = np.flatnonzero(maybe.any(axis=1))
    if not len(left):
        return maybe
    common = shared_counts([sets[i] for i in left])
    union = sizes[left][:, None] + sizes[left][None, :] - common
    maybe[np.ix_(left, left)] &= 100 * common >= percent * union
    return maybe


def _spanning(near: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect the same places as all true cells of a symmetric matrix."""
    new, a, b = np.ones(len(near), bool), [], []
    for start in range(len(near)):
        reached = [start] if new[start] else []
        new[start] = False
        while reached:
            at = reached.pop()
            found = np.flatnonzero(near[at] & new)
            new[found] = False
            reached += found.tolist()
            a += [at] * len(found)
            b += found.tolist()
    return a, b


def _packed(tokens: np.ndarray) -> bytes:
    """The last bytes of each token, in ascending order of what is left."""
    short = np.sort(tokens & np.uint64(2 ** (8 * TOKEN_BYTES) - 1))
    return short.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    tokens = np.zeros((len(data) // TOKEN_BYTES, 8), np.uint8)
    tokens[:, :TOKEN_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, TOKEN_BYTES)
    return tokens.view("<u8").ravel()


def _in_blocks(groups: DataFrame, key: str, block: int) -> DataFrame:
    """Tasks ``(key, i, j)`` of at most about ``block`` rows in which every two of a group meet."""
    sizes = groups.groupBy(key).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shares = F.expr(f"if(members <= {block}, 1, (2 * members + {block} - 1) div {block})")
    own = F.pmod(F.xxhash64("node"), F.col("shares"))
    return (groups.join(sizes, key).withColumn("shares", shares).withColumn("own", own)
            .withColumn("other", F.explode(F.expr("sequence(0L, shares - 1)")))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .where("i < j or shares = 1").drop("members", "shares", "own", "other"))


def _in_parts(groups: DataFrame, key: str, block: int) -> DataFrame:
    """Tasks ``(key, i, j)`` that each hold a part of a group and all its rows marked ``everywhere``."""
    shares = F.expr(f"(2 * members + {block} - 1) div {block}")
    parts = F.expr("if(everywhere, sequence(0L, shares - 1), array(own))")
    return (groups.withColumn("shares", shares).withColumn("own", F.pmod(F.xxhash64("node"), F.col("shares")))
            .withColumn("i", F.explode(parts)).withColumn("j", F.col("i")).select(key, "node", "i", "j"))


def _links(tasks: DataFrame, key: str, near: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes of each task that are ``near`` each other."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = rows.node.to_numpy()
        a, b = _spanning(near(rows))
        return pd.DataFrame({"a": nodes[a], "b": nodes[b]}, dtype=np.int64)

    return tasks.groupBy(key, "i", "j").applyInPandas(compare, "a long, b long")


def _group_links(groups: DataFrame, key: str, block: int, with_values: Callable[[DataFrame], DataFrame],
                 near: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes of each group that are ``near`` each other.

    ``with_values`` adds to tasks what ``near`` compares. Sending a large group once per pair
    of its blocks takes disk with the square of its size. So its parts are first compared
    within themselves and with some seeds. That connects most near copies of one text, and
    only members left out must still meet all others. Where more than a block is left out,
    every two blocks meet.
    """
    sizes = groups.groupBy(key).agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > block)
    large = materialize(groups.select(key, "node").join(sizes, key), "large-groups")
    if large.isEmpty():
        return _links(with_values(_in_blocks(groups, key, block)), key, near)
    seed = F.pmod(F.xxhash64("node", F.lit(SEEDS)), "members") < SEEDS
    first = materialize(_links(with_values(_in_parts(large.withColumn("everywhere", seed), key, block)), key, near), "first-links")
    found = connected_components(first).select("node", F.col("component").alias("label"))
    labelled = materialize(large.join(found, "node", "left").withColumn("label", F.coalesce("label", "node")), "labelled-members")
    main = labelled.groupBy(key, "label").agg(F.count(F.lit(1)).alias("n")).groupBy(key).agg(F.max(F.struct("n", "label")).alias("main"))
    rest = materialize(labelled.join(main, key).where("main.n < members").select(
        key, "node", "members", (F.col("members") - F.col("main.n")).alias("n_left"),
        (F.col("label") != F.col("main.label")).alias("everywhere")), "members-left")
    whole = groups.select(key, "node").join(sizes, key, "left_anti").unionByName(rest.where(F.col("n_left") > block).select(key, "node"))
    tasks = _in_blocks(whole, key, block).select(key, "node", "i", "j").unionByName(
        _in_parts(rest.where(F.col("n_left") <= block), key, block))
    return first.unionByName(_links(with_values(tasks), key, near))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``(id, n_shingles, component_id)``, one row per row of ``docs``.

    A document's set holds its distinct runs of ``shingle_words`` words with A-Z lower-cased;
    a shorter text has one shingle, its whole sequence. Documents link when at least
    ``min_percent`` percent of the union of their sets is common; ``component_id`` is the
    smallest id that links lead to, the document's own included. Null, empty and blank texts
    have no shingles and link with nothing. A null id never names a group: such a row gets
    the smallest id of its group, or null. Shingles and sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    ensure_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known, common = _common_first(rows, shingle_words)
    nodes = known.where("n_shingles > 0").groupBy("node").agg(
        F.max("n_shingles").alias("n_shingles"), F.min(F.struct(F.col("id").isNull(), "id")).alias("first"))
    groups = materialize(_candidate_groups(rows, common, nodes, shingle_words, min_percent), "candidates")
    sketches = known.join(groups.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n_shingles"))
    maybe = connected_components(_group_links(
        groups, "hub", SKETCH_BLOCK, lambda tasks: tasks.join(sketches, "node"),
        lambda tasks: maybe_similar(tasks.sketch.tolist(), tasks.n_shingles.to_numpy(), min_percent)))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # rows that repeat an id send equal sets once
        for _, sets, marks in _sets(batches, shingle_words):
            new = {mark: tokens for mark, tokens in zip(marks.tolist(), sets) if mark not in seen}
            seen.update(new)
            yield pa.RecordBatch.from_arrays([pa.array(list(new), pa.int64()), pa.array(map(_packed, new.values()), pa.binary())],
                                             ["node", "tokens"])

    def with_sets(tasks: DataFrame) -> DataFrame:
        chosen = materialize(tasks.join(nodes, "node").select(
            "component", "i", "j", "node", F.col("first.id").alias("wanted_id")), "connected-candidates")
        # Candidates are few: while their list is short it travels to the texts.
        n = chosen.count()
        wanted = maybe_broadcast(chosen.select("wanted_id").distinct(), n, BROADCAST_ONCE_MAX_ROWS)
        texts = rows.join(wanted, F.col("id").eqNullSafe(F.col("wanted_id")), "left_semi").select("id", "text")
        return texts.mapInArrow(build, "node long, tokens binary").join(
            maybe_broadcast(chosen.drop("wanted_id"), n, BROADCAST_ONCE_MAX_ROWS), "node")

    links = _group_links(maybe, "component", BLOCK, with_sets,
                         lambda tasks: similar_sets([_unpacked(t) for t in tasks.tokens], min_percent))
    linked = connected_components(links)
    # Written before the join, so that a hot group can be split over several tasks.
    placed = materialize(known.join(linked, "node", "left").select(
        "id", "n_shingles", F.coalesce("component", "node").alias("root")), "placed-documents")
    names = materialize(placed.where("n_shingles > 0").groupBy("root").agg(F.min("id").alias("component_id")), "group-names")
    alone = placed.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return placed.where("n_shingles > 0").join(names, "root").select("id", "n_shingles", "component_id").unionByName(alone)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose id names their group, with all columns.

    Each group keeps its smallest id. Rows that share that id all stay; rows without an id
    stay only when no other row of their group has one.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    dropped = materialize(groups.where(~F.col("id").eqNullSafe(F.col("component_id"))).select(
        F.col("id").alias("dropped_id")).distinct(), "near-duplicates")
    rows = packed(docs, id=F.col(id_col))
    gone = F.col("id").eqNullSafe(F.col("dropped_id"))
    return unpacked(rows.join(maybe_broadcast(dropped, dropped.count(), BROADCAST_ONCE_MAX_ROWS), gone, "left_anti"))
