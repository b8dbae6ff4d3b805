"""Phrases whose words belong together, mined from all texts of a language.

A phrase counts when it is frequent, and frequent phrases are few beside all runs of words
that texts hold. They are found in two passes:

1. Each task counts the hashed runs of its texts and sends them to the hash partition they
   belong to, which adds them to a Misra-Gries summary: when the summary is full, the count
   of the largest counter that has no place is taken off all of them, and those that reach
   zero go. A summary holds more counters than its partition's runs divided by the threshold,
   so all it ever takes off is less than the threshold and no frequent phrase gets lost.
2. A second pass over the texts counts the surviving phrases exactly, by their words.

Scores and the choice of phrases are joins over the table of frequent phrases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainsieve.llm.arrays import find_words, mix, ranges, text_slices, word_hashes
from chainsieve.session import ensure_package, materialize

MIN_COUNT = 30
MAX_WORDS = 4
# Texts counted at once, in bytes; the arrays made on the way take some 60 times as much.
CHUNK_BYTES = 4_000_000
# Counters that a summary starts with. It grows when its partition needs more.
COUNTERS = 1 << 20
# Surviving hashes sent to all tasks at once. More of them take more passes over the texts.
SENT_HASHES = 8_000_000

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


class Runs:
    """The runs of one to ``max_words`` words in some texts, hashed with their language."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, max_words: int):
        self.data = _LOWER[data]
        breaks = np.union1d(np.flatnonzero(_BREAK[data]), offsets)
        self.data[_BREAK[data]] = 0x20
        self.starts, self.lengths, first = find_words(self.data, offsets)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        piece = np.searchsorted(breaks, self.starts, "right")
        words = word_hashes(self.data, self.starts, self.lengths)
        run = mix(words ^ languages[self.text])
        hashes, begins, sizes = [run], [np.arange(len(words), dtype=np.int32)], [len(words)]
        for more in range(1, max_words):
            run = mix(run[:-1] * _STEP + words[more:])
            begin = np.flatnonzero(piece[:-more] == piece[more:])
            hashes.append(run[begin])
            begins.append(begin.astype(np.int32))
            sizes.append(len(begin))
        self.hashes, self.begins = np.concatenate(hashes), np.concatenate(begins)
        self.words = np.repeat(np.arange(1, max_words + 1, dtype=np.int8), sizes)

    def phrases(self, chosen: np.ndarray) -> pa.Array:
        """The words of the chosen runs, joined by single spaces."""
        sizes = self.words[chosen].astype(np.int64)
        words = ranges(self.begins[chosen], sizes)
        # Each word takes the byte after it along, which becomes the space between words.
        lengths = self.lengths[words] + 1
        text = np.append(self.data, np.uint8(0x20))[ranges(self.starts[words], lengths)]
        ends = np.cumsum(lengths)
        text[ends - 1] = 0x20
        last = np.cumsum(sizes) - 1
        kept = np.ones(len(text), bool)
        kept[ends[last] - 1] = False
        offsets = np.append(0, ends[last] - np.arange(1, len(chosen) + 1))
        return pa.Array.from_buffers(pa.large_string(), len(chosen),
                                     [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text[kept])])


def _runs(batches: Iterator[pa.RecordBatch], max_words: int, chunk_bytes: int) -> Iterator[tuple[pa.Array, Runs]]:
    """Languages and runs of texts, chunk by chunk."""
    for batch in batches:
        named = batch.column(0).dictionary_encode()
        names = np.array([_seed(name) for name in named.dictionary.to_pylist()], np.uint64)
        seeds = names[named.indices.to_numpy()]
        for row, stop, data, offsets in text_slices(batch.column(1), chunk_bytes):
            yield batch.column(0)[row:stop], Runs(data, offsets, seeds[row:stop], max_words)


def _seed(language: str) -> int:
    """A hash that no word shares, or a word and a language could change places."""
    data = np.frombuffer(b"language " + language.encode(), np.uint8)
    return int(word_hashes(data, np.zeros(1, np.int64), np.array([len(data)]))[0])


def _counted(hashes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order and how often each occurs."""
    if counts is None:
        return np.unique(hashes, return_counts=True)
    order = np.argsort(hashes, kind="stable")
    hashes, counts = hashes[order], counts[order]
    begin = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
    return hashes[begin], np.add.reduceat(counts, begin) if len(begin) else counts


class Summary:
    """A Misra-Gries summary that never takes off ``threshold`` or more."""

    def __init__(self, threshold: int, counters: int = COUNTERS):
        self.threshold, self.counters, self.taken_off = threshold, counters, 0
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Merge another summary, or plain counts."""
        self.hashes, self.counts = _counted(np.append(self.hashes, hashes), np.append(self.counts, counts))
        while len(self.counts) > self.counters:
            place = len(self.counts) - self.counters - 1
            least = int(np.partition(self.counts, place)[place])
            if self.taken_off + least < self.threshold:
                self.taken_off += least
                self.counts = self.counts - least
                self.hashes, self.counts = self.hashes[self.counts > 0], self.counts[self.counts > 0]
            else:
                self.counters *= 2

    def survivors(self) -> np.ndarray:
        """Hashes that may have occurred ``threshold`` times."""
        return self.hashes[self.counts + self.taken_off >= self.threshold]


def _surviving_hashes(texts: DataFrame, min_count: int, max_words: int, chunk_bytes: int, counters: int) -> DataFrame:
    """``(key)``: leading bits of the hashes of all runs that may be frequent, and of few others."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Several parts per partition, so that partitions are about even, and small enough parts
    # for the thousands of rows that a task is handed at once.
    part_bits = max(12, math.ceil(math.log2(partitions)) + 2)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in _runs(batches, max_words, chunk_bytes):
            keys, counts = _counted(runs.hashes >> np.uint64(32 - part_bits))
            ends = np.searchsorted(keys, np.arange(1, 2 ** part_bits + 1, dtype=np.uint64) << np.uint64(32))
            offsets = pa.py_buffer((np.append(0, ends) * 4).astype(np.int64))
            packed = [pa.Array.from_buffers(pa.large_binary(), 2 ** part_bits, [None, offsets, pa.py_buffer(x.astype("<u4"))])
                      .cast(pa.binary()) for x in (keys & np.uint64(0xFFFFFFFF), counts)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(2 ** part_bits, dtype=np.int32)), *packed],
                                             ["part", "hashes", "counts"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, waiting, n_waiting = Summary(min_count, counters), [], 0
        for batch in batches:
            sizes = pc.binary_length(batch.column(1)).to_numpy() // 4
            low, counts = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u4") for i in (1, 2))
            part = np.repeat(batch.column(0).to_numpy().astype(np.uint64), sizes)
            waiting.append(((part << np.uint64(32)) | low, counts.astype(np.int64)))
            n_waiting += len(low)
            if n_waiting >= summary.counters:
                summary.add(*map(np.concatenate, zip(*waiting)))
                waiting, n_waiting = [], 0
        if waiting:
            summary.add(*map(np.concatenate, zip(*waiting)))
        yield pa.RecordBatch.from_arrays([pa.array(summary.survivors().astype(np.int64))], ["key"])

    counts = texts.mapInArrow(count, "part int, hashes binary, counts binary")
    return materialize(counts.repartition(partitions, "part").mapInArrow(summarise, "key long")
                       .withColumn("bits", F.lit(32 + part_bits)), "surviving-hashes")


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                     text_col: str = "text", lang_col: str = "lang", sent_hashes: int = SENT_HASHES,
                     chunk_bytes: int = CHUNK_BYTES, counters: int = COUNTERS) -> DataFrame:
    """``(lang, phrase, words, f)``: every run of words found ``min_count`` times or more.

    A row with null as ``phrase`` holds the number of all words of the language.
    """
    spark = docs.sparkSession
    ensure_package(spark)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    survivors = _surviving_hashes(texts, min_count, max_words, chunk_bytes, counters)
    # At least one pass, for the number of words.
    passes = max(1, -(-survivors.count() // sent_hashes))
    found = []
    for number in range(passes):
        chosen = survivors.where(F.pmod("key", F.lit(passes)) == number).toArrow()
        bits = chosen.column("bits")[0].as_py() if len(chosen) else 64
        sent = spark.sparkContext.broadcast(np.sort(chosen.column("key").to_numpy().astype(np.uint64)))

        def count(batches: Iterator[pa.RecordBatch], sent=sent, bits=bits, totals=number == 0) -> Iterator[pa.RecordBatch]:
            keys = sent.value
            # A small table of the keys' last bits tells most other runs apart.
            hint = np.zeros(1 << 22, bool)
            hint[keys & np.uint64(len(hint) - 1)] = True
            for languages, runs in _runs(batches, max_words, chunk_bytes):
                own = runs.hashes >> np.uint64(64 - bits)
                maybe = np.flatnonzero(hint[own & np.uint64(len(hint) - 1)])
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, own[maybe]), len(keys) - 1)
                    maybe = maybe[keys[at] == own[maybe]]
                _, first, n = np.unique(runs.hashes[maybe], return_index=True, return_counts=True)
                chosen = maybe[first]
                yield pa.RecordBatch.from_arrays(
                    [languages.take(pa.array(runs.text[runs.begins[chosen]])), runs.phrases(chosen).cast(pa.string()),
                     pa.array(runs.words[chosen].astype(np.int32)), pa.array(n)], ["lang", "phrase", "words", "f"])
                if totals:
                    per_text = np.bincount(runs.text, minlength=len(languages))
                    yield pa.RecordBatch.from_arrays(
                        [languages, pa.nulls(len(languages), pa.string()), pa.array(np.zeros(len(languages), np.int32)),
                         pa.array(per_text)], ["lang", "phrase", "words", "f"])

        counted = texts.mapInArrow(count, "lang string, phrase string, words int, f long")
        found.append(materialize(counted.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))
                                 .where((F.col("f") >= min_count) | F.col("phrase").isNull()), "frequent-phrases"))
    return reduce(DataFrame.unionByName, found)


def _part(first: F.Column | int, length: F.Column | int) -> F.Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def collocations(docs: DataFrame, top: int = 2000, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 absorbed_percent: int = 80, text_col: str = "text", lang_col: str = "lang", **options) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are runs of characters other than spaces and tabs, with A-Z lower-cased; phrases
    don't reach over ``. , ; : ! ?`` or line ends. A phrase of 2 to ``max_words`` words that
    occurs ``a >= min_count`` times is cut where its parts, found ``l`` and ``r`` times, belong
    together least, and scores ``2000000 * a / (l + r)`` there, rounded down. It is left out
    when a longer phrase accounts for ``absorbed_percent`` of its occurrences or more. ``n``
    counts the words of the language.

    Null texts are empty, a null language is ``und``, repeated rows count each time, and equal
    scores go by ``a``, then by phrase in byte order. An empty table gives an empty result.
    Other columns are not read. ``options`` are those of :func:`frequent_phrases`.
    """
    frequent = frequent_phrases(docs, min_count, max_words, text_col, lang_col, **options)
    totals = frequent.where("phrase is null").groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = frequent.where("phrase is not null")
    known = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    phrases = frequent.where("words > 1").withColumnRenamed("f", "a")

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("head"),
                       _part(F.col("k") + 1, F.col("words")).alias("tail"))
    share = F.expr("cast(cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r) as long)")
    scored = (cuts.join(known("head", "l"), ["lang", "head"]).join(known("tail", "r"), ["lang", "tail"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(share.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: _part(at, size))))
    inside = (phrases.where("words > 2").select("lang", F.explode(spans).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    exact = lambda name, factor: F.col(name).cast("decimal(19,0)") * factor
    kept = (scored.join(inside, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (exact("longer", 100) < exact("a", absorbed_percent))))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
