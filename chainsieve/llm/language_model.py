"""Score texts with a log-bilinear language model trained on the corpus itself.

The model predicts a symbol from the symbols before it: each frequent word is a symbol, and
the many rare words share one symbol per class of word endings. Context vectors are weighted
by position, added up and multiplied with the vectors of all symbols, so one matrix product
gives normalised probabilities for a whole batch. Training contrasts the true symbols with
noise drawn from their frequencies; every task trains on its documents and the parameters
are averaged. Inside its class a rare word has the probability of its corpus frequency,
which comes from counts over all training documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsieve.llm.arrays import find_words, mix, text_slices, word_hashes
from chainsieve.session import ensure_package, materialize

HELD_OUT_PART = 10
PRIOR = 0.1
CLASSES = 64
# Words with symbols of their own: at least so many, and more as the square root of the number
# of tokens grows, so that a larger corpus trains a larger model.
FREQUENT_SYMBOLS = 192
ROOT_PER_SYMBOL = 16
CONTEXT = 3
WIDTH = 16
NOISE = 64
TRAIN_BATCH = 2048
SCORES_AT_ONCE = 65_536
RATE = 0.1
# Words whose counts travel to every task; the counts of all others are joined.
KNOWN_WORDS = 262_144
# The token that ends a text. Its low bits, like those of all keys, name a class.
END = np.int64(-CLASSES)


def held_out(id_col: str | Column) -> Column:
    """Whether a document is kept from training, by its id; a null id is."""
    text = F.coalesce(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col, F.lit(""))
    return F.crc32(text.cast("binary")) % HELD_OUT_PART == 0


def text_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the tokens of all texts and the bounds of each text; a text ends with ``END``.

    A key is a hash of the lower-cased word whose lowest bits name the class of its last two
    bytes.
    """
    starts, lengths, first = find_words(data, offsets)
    hashes = word_hashes(data, starts, lengths, lower=True)
    last = starts + lengths - 1
    letters = np.where((data >= 0x41) & (data <= 0x5A), data + 0x20, data).astype(np.uint64) if len(data) else data
    ending = letters[last] * np.uint64(256) + np.where(lengths > 1, letters[last - 1], 0).astype(np.uint64)
    keys = (hashes & ~np.uint64(CLASSES - 1)) | (mix(ending) % np.uint64(CLASSES))
    return np.insert(keys.view(np.int64), first[1:], END), first + np.arange(len(first))


@dataclass
class Symbols:
    """Frequent words with their counts, and what is needed to score the words of a class."""
    words: np.ndarray         # keys of known words, sorted
    counts: np.ndarray
    numbers: np.ndarray       # symbol of each known word: its own or that of its class
    class_log_totals: np.ndarray
    shares: np.ndarray        # probability of every symbol in the corpus

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol of every token, and its count or -1 where the word is not known here."""
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        known = self.words[at] == keys
        return np.where(known, self.numbers[at], keys & (CLASSES - 1)), np.where(known, self.counts[at], -1)


def symbols_of(counts: DataFrame) -> Symbols:
    """The most frequent words of ``(key, n)`` get symbols after those of the classes."""
    top = counts.orderBy(F.desc("n"), "key").limit(KNOWN_WORDS).toPandas()
    totals = counts.groupBy(F.col("key").bitwiseAND(CLASSES - 1).alias("c")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).toPandas()
    keys, n = top.key.to_numpy(np.int64), top.n.to_numpy(np.int64)
    frequent = max(FREQUENT_SYMBOLS, int(totals.n.sum() ** 0.5) // ROOT_PER_SYMBOL)
    own = np.flatnonzero(keys != END)[:frequent - 1]
    own = np.append(np.flatnonzero(keys == END), own)
    numbers = keys & (CLASSES - 1)
    total, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    total[totals.c], distinct[totals.c] = totals.n, totals.v
    np.subtract.at(total, numbers[own], n[own])
    np.subtract.at(distinct, numbers[own], 1)
    numbers[own] = CLASSES + np.arange(len(own))
    shares = np.concatenate([total, n[own], np.zeros(frequent - len(own))]) + 1
    order = np.argsort(keys)
    if not len(keys):  # nothing to train on: every word is unknown
        keys, n, numbers, order = np.array([np.iinfo(np.int64).max]), np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
    return Symbols(keys[order], n[order], numbers[order], np.log10(total + PRIOR * (distinct + 1)), shares / shares.sum())


class LogBilinear:
    """Context vectors, symbol vectors, position weights and biases, as one flat array."""

    def __init__(self, shares: np.ndarray, flat: np.ndarray | None = None):
        self.size = len(shares)
        self.log_shares = np.log(shares).astype(np.float32)
        sizes = [(self.size + 1) * WIDTH, self.size * WIDTH, CONTEXT * WIDTH, self.size]
        if flat is None:
            flat = np.random.default_rng(7).normal(0, 0.1, sum(sizes)).astype(np.float32)
            flat[-self.size - CONTEXT * WIDTH:-self.size] = 1 / CONTEXT
            flat[-self.size:] = self.log_shares
        self.flat = flat.astype(np.float32)
        context, symbol, place, self.bias = np.split(self.flat, np.cumsum(sizes)[:-1])
        self.context, self.symbol = context.reshape(-1, WIDTH), symbol.reshape(-1, WIDTH)
        self.place = place.reshape(CONTEXT, WIDTH)

    def before(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The ``CONTEXT`` symbols before each one; an extra number stands for the text's start."""
        depth = np.arange(len(symbols)) - np.repeat(bounds[:-1], np.diff(bounds))
        return np.stack([np.where(depth >= k, np.roll(symbols, k), self.size) for k in range(1, CONTEXT + 1)])

    def hidden(self, before: np.ndarray) -> np.ndarray:
        return sum(self.context[b] * w for b, w in zip(before, self.place))

    def log10_probabilities(self, symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Normalised over all symbols, once for each different context."""
        context = np.zeros(len(symbols), np.int64)
        for b in before:
            context = context * (self.size + 1) + b
        _, first, which = np.unique(context, return_index=True, return_inverse=True)
        hidden = self.hidden(before[:, first])
        norms, rows = np.empty(len(first), np.float32), max(1, SCORES_AT_ONCE // self.size)
        for low in range(0, len(first), rows):
            scores = hidden[low:low + rows] @ self.symbol.T + self.bias
            norms[low:low + rows] = np.log(np.exp(scores, out=scores).sum(axis=1))
        own = np.einsum("ij,ij->i", hidden[which], self.symbol[symbols]) + self.bias[symbols]
        return (own - norms[which]).astype(np.float64) / np.log(10)

    def train(self, symbols: np.ndarray, before: np.ndarray, squares: np.ndarray, draw: np.random.Generator) -> None:
        """One pass of noise-contrastive steps; ``squares`` adapts the rate of each parameter."""
        shares = np.exp(self.log_shares.astype(np.float64))
        shares /= shares.sum()
        floor = self.log_shares + np.log(NOISE).astype(np.float32)
        grad = LogBilinear(shares, np.zeros_like(self.flat))
        for low in range(0, len(symbols), TRAIN_BATCH):
            own, ctx = symbols[low:low + TRAIN_BATCH], before[:, low:low + TRAIN_BATCH]
            noise = draw.choice(self.size, NOISE, p=shares)
            h, q, z = self.hidden(ctx), self.symbol[own], self.symbol[noise]
            true = 1 / (1 + np.exp(np.einsum("ij,ij->i", h, q) + self.bias[own] - floor[own]))
            false = -1 / (1 + np.exp(-(h @ z.T + self.bias[noise] - floor[noise])))
            grad.flat[:] = 0
            dh = true[:, None] * q + false @ z
            _add_rows(grad.symbol, own, true[:, None] * h)
            np.add.at(grad.symbol, noise, false.T @ h)
            grad.bias += np.bincount(own, true, self.size).astype(np.float32)
            np.add.at(grad.bias, noise, false.sum(axis=0))
            for k in range(CONTEXT):
                _add_rows(grad.context, ctx[k], dh * self.place[k])
                grad.place[k] = (dh * self.context[ctx[k]]).sum(axis=0)
            step = grad.flat / len(own)
            squares += step * step
            self.flat += RATE * step / np.sqrt(squares + 1e-8)


def _add_rows(total: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each row of ``values`` to the named row of ``total``."""
    width = total.shape[1]
    places = (rows[:, None] * width + np.arange(width)).ravel()
    total += np.bincount(places, values.ravel(), total.size).reshape(total.shape).astype(total.dtype)


def word_counts(texts: DataFrame) -> DataFrame:
    """``(key, n)`` of every token of the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                tokens = [text_tokens(data, offsets)[0] for _, _, data, offsets in text_slices(batch.column(0))]
                if tokens:
                    keys, counts = np.unique(np.concatenate(tokens), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])
    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def trained_model(texts: DataFrame, symbols: Symbols) -> np.ndarray:
    """Parameters averaged over all tasks, each weighted by the tokens it trained on."""
    named = symbols.numbers >= CLASSES  # other words go by their class
    few = replace(symbols, words=symbols.words[named], counts=symbols.counts[named], numbers=symbols.numbers[named])
    shared = texts.sparkSession.sparkContext.broadcast(few)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        model, tokens, draw = LogBilinear(known.shares), 0, np.random.default_rng(11)
        squares = np.zeros_like(model.flat)
        with np.errstate(over="ignore"):
            for batch in batches:
                for _, _, data, offsets in text_slices(batch.column(0)):
                    keys, bounds = text_tokens(data, offsets)
                    numbers, _ = known.look_up(keys)
                    model.train(numbers, model.before(numbers, bounds), squares, draw)
                    tokens += len(keys)
        if tokens:
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(len(model.flat))), pa.array(model.flat.astype(np.float64)),
                pa.array(np.full(len(model.flat), tokens))], ["place", "value", "weight"])

    if not named.any():
        return LogBilinear(symbols.shares).flat
    mean = (texts.mapInArrow(train, "place long, value double, weight long").groupBy("place")
            .agg((F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("value")).orderBy("place").toPandas())
    return mean.value.to_numpy() if len(mean) else LogBilinear(symbols.shares).flat


def text_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` of every row.

    Scores are log10 probabilities of whole texts: ``base_score`` by word frequencies with a
    prior of ``PRIOR``, ``score`` by the model. Both learn from documents that are not held
    out. A null or empty text is its end token alone. Repeated rows are scored alike. With
    nothing to learn from, all words are unknown. Rows are told apart by 64-bit hashes.
    """
    ensure_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), held_out(id_col).alias("held_out"), F.col(text_col).alias("text"))
    texts = rows.where("not held_out").select("text")
    counts = materialize(word_counts(texts), "word-counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    symbols = symbols_of(counts)
    shared = docs.sparkSession.sparkContext.broadcast((symbols, trained_model(texts, symbols)))
    id_type = rows.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, flat = shared.value
        model = LogBilinear(known.shares, flat)
        with np.errstate(over="ignore"):
            for batch in batches:
                for row, stop, data, offsets in text_slices(batch.column(3)):
                    keys, bounds = text_tokens(data, offsets)
                    numbers, counted = known.look_up(keys)
                    found = counted >= 0
                    frequency = np.where(found, np.log10(np.maximum(counted, 0) + PRIOR), 0)
                    inside = np.where(numbers < CLASSES, frequency - known.class_log_totals[np.minimum(numbers, CLASSES - 1)], 0)
                    likely = model.log10_probabilities(numbers, model.before(numbers, bounds)) + inside
                    n, rare = stop - row, np.flatnonzero(~found)
                    add = lambda values: np.add.reduceat(values, bounds[:-1])
                    marks = batch.column(2).slice(row, n)
                    owner = np.searchsorted(bounds, rare, "right") - 1
                    pad = lambda a: pa.concat_arrays([a, pa.nulls(len(rare), a.type)])
                    yield pa.RecordBatch.from_arrays([
                        pad(batch.column(0).slice(row, n)), pad(batch.column(1).slice(row, n)), pa.concat_arrays([marks, marks.take(pa.array(owner))]),
                        pad(pa.array(np.diff(bounds))), pad(pa.array(add(found.astype(np.int64)))), pad(pa.array(add(frequency))),
                        pad(pa.array(add(likely))), pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(keys[rare])]),
                    ], ["id", "held_out", "mark", "n_tokens", "n_found", "frequency", "likely", "rare"])

    marked = rows.select("id", "held_out", F.xxhash64("id", "text").alias("mark"), "text")
    scored = materialize(marked.mapInArrow(
        score, f"id {id_type}, held_out boolean, mark long, n_tokens long, n_found long, frequency double, likely double, rare long"), "scored-texts")
    rest = (scored.where("rare is not null").select("mark", F.col("rare").alias("key")).join(counts, "key", "left")
            .groupBy("mark").agg(F.count("n").alias("n_rare_known"), F.count(F.lit(1)).alias("n_rare"),
                                 F.sum(F.log10(F.coalesce("n", F.lit(0)) + PRIOR)).alias("rare_frequency")))
    full = scored.where("n_tokens is not null").drop("rare").join(rest, "mark", "left")
    # Equal rows share a mark and their sums; each takes its part.
    part = (F.col("n_tokens") - F.col("n_found")) / F.col("n_rare")
    own = lambda name: F.coalesce(F.col(name) * part, F.lit(0.0))
    return full.select(
        "id", "held_out", "n_tokens", (F.col("n_found") + F.round(own("n_rare_known")).cast("long")).alias("n_known"),
        F.lit(size.n).cast("long").alias("train_tokens"),
        (F.col("frequency") + own("rare_frequency") - F.col("n_tokens") * float(np.log10(size.n + PRIOR * (size.v + 1)))).alias("base_score"),
        (F.col("likely") + own("rare_frequency")).alias("score"))
