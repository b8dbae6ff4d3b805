"""Byte-level BPE over whole columns of text, from a public file of token ranks.

Texts become arrays of code-point classes. What may start a token depends on a small state
that every character transforms; composing those transformations by an associative scan
gives the state before each character, and with it all boundaries at once, without a regular
expression. The slices between boundaries are merged pair by pair; each distinct slice is
merged once per task and then found in a cache. Byte offsets of all tokens are kept, and
decoding is a gather from the table of token bytes.
"""

from __future__ import annotations

import base64
import functools
import heapq
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.llm.arrays import ranges, text_slices
from chainsieve.session import ensure_package

OTHER, LETTER, NUMBER, WHITE, BLANK, QUOTE = range(6)
WHITE_SPACE = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# State before a character: FREE, or BOUND when a blank or symbol there takes a following
# quote into its own token. One row per class: the next state from FREE and from BOUND.
FREE, BOUND = 0, 1
NEXT_STATE = np.array([[BOUND, BOUND], [FREE, FREE], [FREE, FREE], [FREE, FREE], [BOUND, BOUND], [BOUND, BOUND]], np.uint8)
# English endings that form a token with a free quote before them.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")
# Slices up to this many bytes are merged together in arrays, longer ones with a heap.
SHORT_SLICE = 40
# Distinct slices remembered per task, which bounds its memory.
CACHE_SLICES = 400_000
NO_RANK = np.iinfo(np.int64).max


@functools.cache
def _classes() -> np.ndarray:
    """Class of every code point."""
    table = np.zeros(0x110000, np.uint8)
    kinds = {"L": LETTER, "N": NUMBER}
    for c in range(0x110000):
        kind = kinds.get(unicodedata.category(chr(c))[0])
        if kind:
            table[c] = kind
    table[WHITE_SPACE] = WHITE
    table[0x20], table[0x27] = BLANK, QUOTE
    return table


def _code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions and values of the code points of UTF-8 text."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at].astype(np.int32)
    points = lead.copy()
    for size, low, mask in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
        some = np.flatnonzero((lead >= low) & (lead < (0xC0, 0xE0, 0xF0, 0xF8)[size - 1]))
        value = lead[some] & mask
        for k in range(1, size):
            value = (value << 6) | (data[at[some] + k] & 0x3F)
        points[some] = value
    return at, points


def scan_states(classes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """State before each character, by composing the characters' transition functions.

    In step k a function is composed with the one 2**k characters before it. A constant
    function forgets what came before, so only the others take part in the next step.
    """
    step = NEXT_STATE[np.concatenate([[LETTER], classes[:-1]])]
    step[firsts] = FREE
    unsettled, back = np.flatnonzero(step[:, FREE] != step[:, BOUND]), 1
    while len(unsettled):
        earlier = step[np.maximum(unsettled - back, 0)]
        step[unsettled] = np.take_along_axis(step[unsettled], earlier.astype(np.int64), axis=1)
        unsettled, back = unsettled[step[unsettled, FREE] != step[unsettled, BOUND]], back * 2
    return step[:, FREE]


def slice_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the slices of all texts begin."""
    at, points = _code_points(data)
    if not len(at):
        return np.zeros(0, np.int64)
    classes = _classes()[points]
    firsts = np.searchsorted(at, offsets[:-1][np.diff(offsets) > 0])
    state = scan_states(classes, firsts)
    kind = np.where(classes == QUOTE, OTHER, np.where(classes == BLANK, WHITE, classes))
    before = np.concatenate([[255], kind[:-1]])
    before[firsts] = 255
    after = np.concatenate([kind[1:], [WHITE]])
    after[firsts[1:] - 1] = WHITE
    follows_blank = np.concatenate([[False], classes[:-1] == BLANK])
    follows_blank[firsts] = False
    # The last white space before a word stands apart from the rest of its run.
    starts = np.where(kind == WHITE, (before != WHITE) | (after != WHITE), (before != kind) & ~follows_blank)
    # A free quote takes an ending; the letters after it begin a slice.
    length = len(points)
    text_end = np.append(firsts[1:], length)
    quotes = np.flatnonzero((classes == QUOTE) & (state == FREE))
    room = text_end[np.searchsorted(firsts, quotes, "right") - 1] - quotes
    letter = lambda k: points[np.minimum(quotes + k, length - 1)]
    taken = np.where((room > 1) & np.isin(letter(1), [ord(c) for c in SHORT_ENDINGS]), 1, 0)
    for a, b in LONG_ENDINGS:
        taken[(room > 2) & (letter(1) == ord(a)) & (letter(2) == ord(b))] = 2
    quotes, room, taken = quotes[taken > 0], room[taken > 0], taken[taken > 0]
    starts[quotes + 1] = False
    rest = (quotes + taken + 1)[room > taken + 1]
    starts[rest[kind[rest] == LETTER]] = True
    return at[starts]


class Vocabulary:
    """Token ranks with the merging tables made from them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.size = size
        pairs = sorted((ranks[t[:k]] * size + ranks[t[k:]], rank) for t, rank in ranks.items()
                       for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks)
        self.pair_keys, self.pair_ranks = np.array(pairs, np.int64).reshape(-1, 2).T.copy()

    @classmethod
    def from_text(cls, text: str) -> Vocabulary:
        """From lines of a base-64 token and its rank."""
        pairs = (line.split() for line in text.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of a sequence of token ids."""
        return self.bytes[ranges(self.starts[ids], self.lengths[ids])]

    def merge_short(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many slices side by side: ``(ids of all slices, number of ids of each)``.

        A round merges the leftmost pair of lowest rank of every slice that has one.
        """
        ids, owner = self.single[data], np.repeat(np.arange(len(lengths)), lengths)
        kept_ids, kept_owner = [], []
        while len(ids):
            key = ids[:-1] * self.size + ids[1:]
            spot = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            known = (self.pair_keys[spot] == key) & (owner[:-1] == owner[1:])
            cost = np.append(np.where(known, self.pair_ranks[spot], NO_RANK), NO_RANK)
            begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            count = np.diff(np.append(begins, len(ids)))
            least = np.minimum.reduceat(cost, begins)
            busy = np.repeat(least < NO_RANK, count)
            kept_ids.append(ids[~busy])
            kept_owner.append(owner[~busy])
            hits = np.flatnonzero((cost == np.repeat(least, count)) & busy)
            hits = hits[np.append(True, owner[hits[1:]] != owner[hits[:-1]])] if len(hits) else hits
            ids[hits] = cost[hits]
            busy[hits + 1] = False
            ids, owner = ids[busy], owner[busy]
        owner = np.concatenate(kept_owner) if kept_owner else np.zeros(0, np.int64)
        order = np.argsort(owner, kind="stable")
        ids = np.concatenate(kept_ids)[order] if kept_ids else np.zeros(0, np.int64)
        return ids, np.bincount(owner, minlength=len(lengths))

    def merge_long(self, piece: bytes) -> list[int]:
        """Merge one long slice; a heap holds the pairs, so time is near linear."""
        ends = list(range(1, len(piece) + 1))
        previous = list(range(-1, len(piece) - 1))
        rank_at = lambda i: self.ranks.get(piece[i:ends[ends[i]]]) if ends[i] < len(piece) else None
        heap = [(r, i, i + 2) for i in range(len(piece) - 1) if (r := rank_at(i)) is not None]
        heapq.heapify(heap)
        gone = bytearray(len(piece))
        while heap:
            _, i, end = heapq.heappop(heap)
            if gone[i] or ends[i] >= len(piece) or ends[ends[i]] != end:
                continue
            right = ends[i]
            gone[right], ends[i] = 1, end
            if end < len(piece):
                previous[end] = i
            for left in (previous[i], i):
                if left >= 0 and (r := rank_at(left)) is not None:
                    heapq.heappush(heap, (r, left, ends[ends[left]]))
        out, i = [], 0
        while i < len(piece):
            out.append(self.ranks[piece[i:ends[i]]])
            i = ends[i]
        return out


class Encoder:
    """Encodes texts, remembering the ids of the slices it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.ids, self.starts, self.counts = (np.zeros(0, np.int64) for _ in range(3))

    def learn(self, pieces: list[bytes]) -> None:
        """Merge new slices and append their ids to the cache."""
        ids, counts = [], np.zeros(len(pieces), np.int64)
        sizes = np.array([len(p) for p in pieces])
        short = np.flatnonzero(sizes <= SHORT_SLICE)
        joined = np.frombuffer(b"".join([pieces[i] for i in short]), np.uint8)
        short_ids, short_counts = self.vocabulary.merge_short(joined, sizes[short])
        counts[short] = short_counts
        starts = np.zeros(len(pieces), np.int64)
        starts[short] = np.cumsum(short_counts) - short_counts
        ids, at = [short_ids], len(short_ids)
        for i in np.flatnonzero(sizes > SHORT_SLICE):
            own = self.vocabulary.merge_long(pieces[i])
            ids.append(np.array(own, np.int64))
            starts[i], counts[i], at = at, len(own), at + len(own)
        self.starts = np.concatenate([self.starts, starts + len(self.ids)])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, *ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids of all texts, number of ids of each text)``."""
        if len(self.numbers) > CACHE_SLICES:
            self.forget()
        starts = slice_starts(data, offsets)
        raw, numbers, new = data.tobytes(), self.numbers, []
        found = np.empty(len(starts), np.int64)
        bounds = starts.tolist()
        for k, (a, b) in enumerate(zip(bounds, [*bounds[1:], len(raw)])):
            piece = raw[a:b]
            number = numbers.get(piece)
            if number is None:
                number = numbers[piece] = len(numbers)
                new.append(piece)
            found[k] = number
        if new:
            self.learn(new)
        counts = self.counts[found]
        ids = self.ids[ranges(self.starts[found], counts)]
        ends = np.append(0, np.cumsum(counts))
        first = np.searchsorted(starts, offsets)
        return ids, np.diff(ends[first])


@functools.lru_cache(maxsize=2)
def vocabulary_of(text: str) -> Vocabulary:
    return Vocabulary.from_text(text)


def rank_file(docs: DataFrame, path: str) -> str:
    """The content of a rank file, read through Spark; its size is that of a vocabulary."""
    lines = docs.sparkSession.read.text(path).select("value").collect()
    return "\n".join(r.value for r in lines)


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids array<int>, starts array<int>)``, one row per row of ``docs``.

    ``ids`` are the token ids of the whole text, special tokens being ordinary text, and
    ``starts`` the byte offset of each token. Null and empty texts have no tokens. Repeated
    rows are encoded each by itself.
    """
    ensure_package(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file(docs, ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(ranks.value)
        encoder = Encoder(vocabulary)
        for batch in batches:
            for row, stop, data, offsets in text_slices(batch.column(1)):
                ids, counts = encoder.encode(data, offsets)
                ends = np.append(0, np.cumsum(counts)).astype(np.int32)
                sizes = vocabulary.lengths[ids]
                starts = np.cumsum(sizes) - sizes - np.repeat(offsets[:-1], counts)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, stop - row), pa.ListArray.from_arrays(ends, ids.astype(np.int32)),
                    pa.ListArray.from_arrays(ends, starts.astype(np.int32))], ["id", "ids", "starts"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, starts array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``(id, ids, bytes)``: the bytes that the ids of every row stand for; null ids give null."""
    ensure_package(encoded.sparkSession)
    ranks = encoded.sparkSession.sparkContext.broadcast(rank_file(encoded, ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(ranks.value)
        for batch in batches:
            texts = [None if ids is None else vocabulary.decode(ids.values.to_numpy().astype(np.int64)).tobytes()
                     for ids in map(lambda x: x if x.is_valid else None, batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.binary())],
                                             ["id", "ids", "bytes"])

    rows = encoded.select("id", "ids")
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, bytes binary")


def round_trip(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids, bytes)``: the token ids of every text and the bytes they decode to.

    The same task encodes and decodes, so it needs one Python worker and one vocabulary.
    Null and empty texts have no tokens and no bytes.
    """
    ensure_package(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file(docs, ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(ranks.value)
        encoder = Encoder(vocabulary)
        for batch in batches:
            for row, stop, data, offsets in text_slices(batch.column(1)):
                ids, counts = encoder.encode(data, offsets)
                ends = np.append(0, np.cumsum(counts)).astype(np.int32)
                byte_ends = np.append(0, np.cumsum(vocabulary.lengths[ids]))[ends].astype(np.int32)
                texts = pa.Array.from_buffers(pa.binary(), stop - row, [
                    None, pa.py_buffer(byte_ends.tobytes()), pa.py_buffer(vocabulary.decode(ids).tobytes())])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, stop - row), pa.ListArray.from_arrays(ends, ids.astype(np.int32)), texts],
                    ["id", "ids", "bytes"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, bytes binary")
