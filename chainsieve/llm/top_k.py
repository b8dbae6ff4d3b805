"""Exact search for the k vectors with the largest inner products.

Every query is scored against every vector, but scores are never stored or sorted. Tasks
count them in histograms, the sums of which show the bin that holds each query's k-th
largest score. That bin is cut finer in the next round, until it is one score wide. A last
round keeps what lies above that score, and of the vectors that tie for it those with the
smallest ids.

Queries are scored in blocks, so neither a task nor the driver ever holds more than one
block of them, whatever their number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainsieve.llm.arrays import ranges
from chainsieve.session import ensure_package, materialize

SCALE = 64
# Queries of one block: the driver sends their vectors and thresholds to all tasks.
QUERY_BLOCK = 8192
BIN_BITS = 9
# Scores that a task holds at once.
TASK_SCORES = 1 << 21


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``(id, vector)`` with each component x as ``floor(scale * x)``.

    Rows without an id or vector, and those whose vector holds a null, NaN or infinite
    component, are left out. Of rows that share an id, the least vector counts.
    """
    whole = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < F.lit(math.inf), F.lit(False)))
    return (rows.select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(finite)
            .select("id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
            .groupBy("id").agg(F.min("vector").alias("vector")))


@dataclass
class Block:
    """Queries with what is known so far about the k-th largest score of each.

    Scores are compared as unsigned numbers, moved up by ``base``. The k-th largest lies in
    the ``bins`` bins of ``2**shift`` scores from ``low`` on; ``rest`` of the k scores lie there.
    """

    ids: np.ndarray
    vectors: np.ndarray
    base: int
    low: np.ndarray
    rest: np.ndarray
    shift: int
    bins: int
    task_scores: int = TASK_SCORES

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(ids, scores)`` of some vectors after the other, one column of scores per query."""
        width, count = self.vectors.shape[1], max(1, self.task_scores // len(self.ids))
        for batch in batches:
            lists = batch.column(1)
            lengths = lists.value_lengths().to_numpy()
            inner = ranges(np.zeros(len(lengths), np.int64), lengths)
            used = inner < width
            matrix = np.zeros((len(lengths), width), self.vectors.dtype)
            matrix[np.repeat(np.arange(len(lengths)), lengths)[used], inner[used]] = lists.flatten().to_numpy()[used]
            ids = batch.column(0).to_numpy()
            for at in range(0, len(ids), count):
                some = ids[at:at + count]
                products = matrix[at:at + count] @ self.vectors.T
                moved = products.astype(np.int64).view(np.uint64) + np.uint64(self.base)
                yield some, moved

    def own(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where queries meet themselves: rows among ``ids`` and columns."""
        column = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        row = np.flatnonzero(self.ids[column] == ids)
        return row, column[row]

    def histograms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``(query, rest, bin, n)``: how many scores of the batches fall in each bin.

        Bins below a task's own k-th largest score can't hold the k-th of all, so they are
        not sent.
        """
        totals = np.zeros(len(self.ids) * self.bins, np.int64)
        start = np.arange(len(self.ids)) * self.bins
        for ids, scores in self.scores(batches):
            place = (scores - self.low) >> np.uint64(self.shift)
            counted = (scores >= self.low) & (place < self.bins)
            counted[self.own(ids)] = False
            totals += np.bincount((place.astype(np.int64) + start)[counted], minlength=len(totals))
        table = totals.reshape(len(self.ids), self.bins)
        higher = np.cumsum(table[:, ::-1], axis=1)[:, ::-1] - table
        query, place = np.nonzero((table > 0) & (higher < self.rest[:, None]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query.astype(np.int32)), pa.array(self.rest[query]), pa.array(place.astype(np.int32)),
             pa.array(table[query, place])], ["query", "rest", "bin", "n"])

    def refine(self, found: list) -> None:
        """Narrow every query to the bin ``(query, bin, higher)`` that holds its k-th score.

        A query that is not ``found`` has fewer than k partners: everything from 0 on is kept.
        """
        for query, place, higher in found:
            self.low[query] += np.uint64(place << self.shift)
            self.rest[query] -= higher
        self.bins = 1 << min(BIN_BITS, self.shift)
        self.shift = max(0, self.shift - BIN_BITS)

    def winners(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``(query_id, vec_id, score)`` above each k-th score, and the first ids that tie for it."""
        tied = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for ids, scores in self.scores(batches):
            above, equal = scores > self.low, scores == self.low
            above[self.own(ids)] = equal[self.own(ids)] = False
            row, query = np.nonzero(above)
            yield self._rows(query, ids[row], scores[row, query])
            row, query = np.nonzero(equal)
            tied = self._first(np.append(tied[0], query), np.append(tied[1], ids[row]))
        yield self._rows(*tied, self.low[tied[0]])

    def _first(self, query: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((ids, query))
        query, ids = query[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.rest[query]
        return query[kept], ids[kept]

    def _rows(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[query]), pa.array(ids), pa.array((scores - np.uint64(self.base)).view(np.int64))],
            ["query_id", "vec_id", "score"])


def _block(rows: pa.Table, longest: float, k: int) -> Block:
    """A block of queries before the first round; ``longest`` is the greatest length of a vector."""
    rows = rows.sort_by("id")
    lists = rows.column("vector").combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    vectors = np.zeros((len(lengths), max(1, int(lengths.max()))), np.int64)
    vectors[np.repeat(np.arange(len(lengths)), lengths), ranges(np.zeros(len(lengths), np.int64), lengths)] = \
        lists.flatten().to_numpy()
    # No product or partial sum is larger than the lengths of both vectors multiplied.
    bound = int(longest * np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1)).max() * 1.000001) + 1
    exact = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    base = min(bound, 1 << 63)
    bits = min(64, (2 * base).bit_length())
    return Block(rows.column("id").to_numpy(), vectors.astype(exact), base, np.zeros(len(lengths), np.uint64),
                 np.full(len(lengths), k, np.int64), max(0, bits - BIN_BITS), 1 << min(bits, BIN_BITS))


def top_products(rows: DataFrame, is_query: Callable[[Column], Column], k: int = 20, id_col: str = "vec_id",
                 vector_col: str = "embedding", scale: int = SCALE, query_block: int = QUERY_BLOCK) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k best partners of every query, best first.

    ``is_query`` tells from the id column which rows are queries. A row is no partner of its
    own. Scores are inner products of :func:`integer_vectors`, ties go to the smaller id, and
    a query with fewer than k partners gets them all. Missing components of shorter vectors
    count as 0; products beyond 64 bits wrap around. An empty table, or one without queries,
    gives an empty result. Other columns are not read.
    """
    spark = rows.sparkSession
    ensure_package(spark)
    vectors = materialize(integer_vectors(rows, id_col, vector_col, scale), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    queries = vectors.where(is_query(F.col("id")))
    longest = vectors.agg(F.max(F.sqrt(square))).first()[0]
    n_blocks = -(-queries.count() // query_block)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = []
    for number in range(n_blocks):
        chosen = queries.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == number).toArrow()
        if not len(chosen):
            continue
        block = _block(chosen, longest, k)
        while block.bins > 1:
            block.refine(_kth_bins(vectors, block))
        sent = spark.sparkContext.broadcast(block)
        kept = vectors.mapInArrow(lambda batches, sent=sent: sent.value.winners(batches),
                                  "query_id long, vec_id long, score long")
        ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        found.append(materialize(ranked.select("query_id", "rank", "vec_id", "score"), "best-partners"))
    none = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionByName, found) if found else none


def _kth_bins(vectors: DataFrame, block: Block) -> list:
    """One round of counting: ``(query, bin, higher)`` for the bin of each k-th largest score."""
    sent = vectors.sparkSession.sparkContext.broadcast(block)
    counts = vectors.mapInArrow(lambda batches: sent.value.histograms(batches), "query int, rest long, bin int, n long")
    downwards = Window.partitionBy("query").orderBy(F.desc("bin"))
    summed = (counts.groupBy("query", "rest", "bin").agg(F.sum("n").alias("n"))
              .withColumn("reached", F.sum("n").over(downwards)))
    return (summed.where("reached >= rest and reached - n < rest")
            .select("query", "bin", F.col("reached") - F.col("n")).collect())
