"""Remove long passages that an earlier document already holds.

Every window of ``WINDOW`` words has an anchor, the word group in it that comes first in a
fixed order, so equal windows have equal anchors. Stretches around anchors that several
documents hold are the only places where a passage can repeat. Their distinct texts are
dealt into reference shards by anchor. A suffix automaton of each shard, whose states know
the smallest document they occur in, is streamed over with the stretches: its matching
statistics say for every window which document had it first.

The reference grows with the corpus, so its shards are not broadcast to all tasks; the
stretches travel to the shard that can match them instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.llm.arrays import find_words, mix, ranges, text_slices, word_hashes
from chainsieve.session import BROADCAST_ONCE_MAX_ROWS, ensure_package, materialize, maybe_broadcast

WINDOW = 50
GROUP_WORDS = 8
# Word groups found this often in one batch count as common and anchor a window only when it
# holds nothing rarer. The list is broadcast; any list gives the same result.
COMMON_IN_BATCH = 3
COMMON_GROUPS = 262_144
# Windows in one stretch at most, which matters for periodic text only.
STRETCH = 64
# Distinct stretches in one automaton.
SHARD_STRETCHES = 1000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class SuffixAutomaton:
    """All substrings of some word sequences, each with the smallest owner it occurs in."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.owner = [-1], [0], [None]

    def _state(self, length: int, link: int, arrows: dict[int, int]) -> int:
        self.next.append(arrows)
        self.link.append(link)
        self.length.append(length)
        self.owner.append(None)
        return len(self.next) - 1

    def _split(self, at: int, word: int, state: int) -> int:
        """The state for what ``at`` and ``word`` spell, cut off from a longer ``state``."""
        if self.length[state] == self.length[at] + 1:
            return state
        clone = self._state(self.length[at] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = clone
        while at >= 0 and self.next[at].get(word) == state:
            self.next[at][word] = clone
            at = self.link[at]
        return clone

    def add(self, words: Iterable[int], owner: int) -> None:
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
            else:
                at, last = last, self._state(self.length[last] + 1, 0, {})
                while at >= 0 and word not in self.next[at]:
                    self.next[at][word] = last
                    at = self.link[at]
                if at >= 0:
                    self.link[last] = self._split(at, word, self.next[at][word])
            if self.owner[last] is None or owner < self.owner[last]:
                self.owner[last] = owner

    def settle(self) -> None:
        """Pass owners on to the suffixes of every state; call once after the last ``add``."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            up, own = self.link[state], self.owner[state]
            if up > 0 and own is not None and (self.owner[up] is None or own < self.owner[up]):
                self.owner[up] = own

    def first_owners(self, words: Iterable[int], window: int) -> list[int | None]:
        """For each position, the smallest owner of the last ``window`` words, if they occur."""
        state, matched, out = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while self.length[self.link[state]] >= window if state else False:
                state = self.link[state]
                matched = self.length[state]
            out.append(self.owner[state] if matched >= window else None)
        return out


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _groups(hashes: np.ndarray) -> np.ndarray:
    """Hashes of ``GROUP_WORDS`` neighbouring words, below 2**63."""
    out = hashes[:len(hashes) - GROUP_WORDS + 1]
    for k in range(1, GROUP_WORDS):
        out = mix(out * _BASE + hashes[k:len(hashes) - GROUP_WORDS + 1 + k])
    return out >> np.uint64(1)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count, base)))


def _stretches(order: np.ndarray, hashes: np.ndarray, powers: np.ndarray, inverses: np.ndarray,
               window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: ``(anchor, content hash, first window, windows)``."""
    anchors = _sliding_least(order, window - GROUP_WORDS + 1)
    new = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    counts = np.diff(np.append(new, len(anchors)))
    if counts.max() > STRETCH:
        parts = -(-counts // STRETCH)
        new = np.repeat(new, parts) + STRETCH * ranges(np.zeros(len(new), np.int64), parts)
        counts = np.diff(np.append(new, len(anchors)))
    total = np.append(np.uint64(0), np.cumsum(hashes * powers[:len(hashes)]))
    content = (total[new + counts + window - 1] - total[new]) * inverses[new]
    return anchors[new], content + counts.astype(np.uint64), new, counts


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word hashes and first word of each text, some rows at a time."""
    for row, _, data, offsets in text_slices(batch.column(column)):
        starts, lengths, first = find_words(data, offsets)
        yield row, word_hashes(data, starts, lengths), first


def _common_groups(docs: DataFrame) -> np.ndarray:
    """Word groups that are frequent somewhere, sorted; at most ``COMMON_GROUPS``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                found = [_groups(h) for _, h, _ in _texts(batch, 0) if len(h) >= GROUP_WORDS]
                values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
                often = counts >= COMMON_IN_BATCH
                yield pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(counts[often])], ["g", "n"])

    top = (docs.select("text").mapInArrow(count, "g long, n long").groupBy("g").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "g").limit(COMMON_GROUPS).toPandas())
    return np.sort(top.g.to_numpy(np.int64).view(np.uint64))


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(id, print, runs)``: runs of windows that a smaller id holds, as (first, count).

    ``docs`` has the columns ``id, print, text``, where ``print`` tells rows of one id apart.
    """
    id_type = docs.schema["id"].dataType.simpleString()
    common = docs.sparkSession.sparkContext.broadcast(_common_groups(docs))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = common.value
        with np.errstate(over="ignore"):
            for batch in batches:
                for row, hashes, first in _texts(batch, 2):
                    sizes = np.diff(first)
                    if not len(sizes) or sizes.max() < window:
                        continue
                    order = _groups(hashes)
                    if len(frequent):
                        at = np.minimum(np.searchsorted(frequent, order), len(frequent) - 1)
                        order |= (frequent[at] == order).astype(np.uint64) << np.uint64(63)
                    powers, inverses = (_powers(b, int(sizes.max())) for b in (_BASE, _INVERSE))
                    long = np.flatnonzero(sizes >= window)
                    parts = [_stretches(order[a:b - GROUP_WORDS + 1], hashes[a:b], powers, inverses, window)
                             for a, b in zip(first[long].tolist(), first[long + 1].tolist())]
                    rows = pa.array(np.repeat(row + long, [len(p[0]) for p in parts]))
                    anchors, contents, starts, counts = (np.concatenate(c) for c in zip(*parts))
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(rows), batch.column(1).take(rows), pa.array(anchors.view(np.int64)),
                        pa.array(mix(contents).view(np.int64)), pa.array(starts), pa.array(counts)],
                        ["id", "print", "anchor", "content", "first", "windows"])

    found = materialize(docs.where("id is not null").mapInArrow(
        find, f"id {id_type}, print long, anchor long, content long, first long, windows long"), "stretches")
    shared = materialize(found.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a != b")
                         .select("anchor"), "shared-anchors")
    places = materialize(found.join(shared, "anchor"), "shared-stretches")
    distinct = materialize(places.groupBy("anchor", "content").agg(
        F.min(F.struct("id", "print", "first", "windows")).alias("at")), "distinct-stretches")
    count = distinct.count()
    wanted = distinct.groupBy("at.id", "at.print").agg(
        F.collect_list(F.struct("anchor", "content", "at.first", "at.windows")).alias("parts")).withColumnsRenamed(
        {"id": "own_id", "print": "own_print"})
    holders = docs.join(maybe_broadcast(wanted, count, BROADCAST_ONCE_MAX_ROWS), (F.col("id") == F.col("own_id")) & (F.col("print") == F.col("own_print")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, first in _texts(batch, 1):
                lists = batch.column(2).slice(row, len(first) - 1)
                anchor, content, start, windows = (c.to_numpy() for c in lists.flatten().flatten())
                owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                sizes = windows + window - 1
                words = hashes[ranges(first[owner] + start, sizes)].view(np.int64)
                ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor), pa.array(content), batch.column(0).slice(row, len(lists)).take(pa.array(owner)),
                    pa.ListArray.from_arrays(ends, words)], ["anchor", "content", "owner", "words"])

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["owner", "anchor", "content"])
        automaton = SuffixAutomaton()
        texts = [w.tolist() for w in rows.words]
        for words, owner in zip(texts, rows.owner.tolist()):
            automaton.add(words, owner)
        automaton.settle()
        firsts = [automaton.first_owners(words, window)[window - 1:] for words in texts]
        return pd.DataFrame({"anchor": rows.anchor, "content": rows.content, "owners": firsts})

    shards = max(1, -(-count // SHARD_STRETCHES))
    owners = materialize(
        holders.select("id", "text", "parts").mapInArrow(read, f"anchor long, content long, owner {id_type}, words array<long>")
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
        .applyInPandas(match, f"anchor long, content long, owners array<{id_type}>"), "window-owners")
    # Most stretches are late as a whole and make one run.
    late = F.filter(F.transform("owners", lambda o, k: F.when(o < F.col("id"), F.struct(
        (F.col("first") + k).alias("first"), F.lit(1).cast("long").alias("windows")))), lambda x: x.isNotNull())
    return (places.join(owners, ["anchor", "content"]).withColumn("late", late).where(F.size("late") > 0)
            .select("id", "print", F.when(F.size("late") == F.col("windows"), F.array(F.struct("first", "windows")))
                    .otherwise(F.col("late")).alias("late"))
            .groupBy("id", "print").agg(F.flatten(F.collect_list("late")).alias("runs")))


def without_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_removed, kept_text, removed)``, one row per row of ``docs``.

    A word goes when one of its windows of ``window`` words also starts in a document with a
    smaller id. Windows are judged on the input. ``removed`` lists the spans that go as word
    positions (start, end exclusive), as long as they can be; ``kept_text`` joins the other
    words by one space. Null and empty texts have no words. Rows without an id lose nothing
    and take nothing from others; rows that share an id take nothing from each other.
    """
    ensure_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("print"), F.col(text_col).alias("text"))
    late = materialize(repeated_windows(rows, window), "late-windows").withColumnsRenamed({"id": "late_id", "print": "late_print"})
    id_type = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, lates = batch.columns
            out: list[list] = [[], [], [], []]
            for row, _, data, offsets in text_slices(texts):
                starts, lengths, first = find_words(data, offsets)
                raw = data.tobytes()
                for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    gone, spans = np.zeros(b - a + 1, np.int64), []
                    if lates[row + k].is_valid:
                        start, count = (c.to_numpy() for c in lates[row + k].values.flatten())
                        np.add.at(gone, start, 1)
                        np.add.at(gone, start + count + window - 1, -1)
                        edge = np.diff((np.cumsum(gone) > 0).astype(np.int8), prepend=0)
                        spans = [{"start": s, "end": e} for s, e in zip(np.flatnonzero(edge > 0).tolist(), np.flatnonzero(edge < 0).tolist())]
                    keep = np.cumsum(gone)[:-1] == 0
                    s, n = starts[a:b][keep].tolist(), lengths[a:b][keep].tolist()
                    for column, value in zip(out, (b - a, b - a - len(s), b" ".join([raw[i:i + m] for i, m in zip(s, n)]).decode(), spans)):
                        column.append(value)
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.string()),
                                              pa.array(out[3], span)], ["id", "n_words", "n_removed", "kept_text", "removed"])

    same = (F.col("id") == F.col("late_id")) & (F.col("print") == F.col("late_print"))
    n_runs = late.agg(F.coalesce(F.sum(F.size("runs")), F.lit(0))).first()[0]
    return rows.join(maybe_broadcast(late, n_runs, BROADCAST_ONCE_MAX_ROWS), same, "left").select("id", "text", "runs").mapInArrow(
        cut, f"id {id_type}, n_words long, n_removed long, kept_text string, removed array<struct<start:long,end:long>>")
