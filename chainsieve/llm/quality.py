"""Quality rules: counts that reveal broken texts, and a likelihood ratio against a corpus.

Hashed words and word pairs of trusted documents and of the whole raw corpus give two
multinomials. A document's score is the mean log ratio of the two over its own words and
pairs: above 0 it reads more like the trusted documents than like the corpus. The same
threshold decides every document, without drawing lots.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsieve.llm.rows import packed, unpacked
from chainsieve.session import materialize

BUCKETS = 65_536
# Added to every bucket on both sides, after the corpus is scaled to the size of the trusted
# text: so many times what a bucket in use holds on average. A bucket too rare to be expected
# there says little, and repeating all rows of a table changes no verdict.
SMOOTHING = 1.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
THRESHOLD = -0.1
# Trusted documents read for the target multinomial; the corpus side always reads everything.
MAX_TRUSTED = 20_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where lambdas refer to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def word_marks(text: Column) -> Column:
    """A 64-bit hash of every word."""
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def repeated_words(marks: Column) -> Column:
    """Words inside three-word windows that the text holds at least twice.

    ``marks`` must be a lambda variable or a column. Sorting the windows puts equal ones side
    by side; texts whose windows are all distinct need no sorting.
    """
    windows = F.transform(F.slice(marks, F.lit(1), F.greatest(F.size(marks) - 2, F.lit(0))),
                          lambda x, i: F.xxhash64(x, F.get(marks, i + 1), F.get(marks, i + 2)))

    def count(w: Column) -> Column:
        twice = let(F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), lambda s: F.filter(
            s, lambda x, i: F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False))))
        covered = F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(F.size(F.array_distinct(covered)))
    return let(windows, count).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def gram_marks(marks: Column) -> Column:
    """Hashes of all words and of all pairs of neighbouring words; see :func:`repeated_words`."""
    return F.concat(marks, F.transform(F.slice(marks, F.lit(1), F.greatest(F.size(marks) - 1, F.lit(0))),
                                       lambda x, i: F.xxhash64(x, F.get(marks, i + 1))))


def bucket_of(mark: Column, buckets: int) -> Column:
    return F.pmod(mark, F.lit(buckets)).cast("int")


def log_ratios(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               buckets: int = BUCKETS, max_trusted: int = MAX_TRUSTED) -> DataFrame:
    """One row ``(ratios,)``: the log ratio of trusted to corpus probability per bucket.

    ``trusted_ids`` has one column of ids. At most ``max_trusted`` of them are used, those
    whose hashes are smallest. Without trusted documents all ratios are 0.
    """
    key = trusted_ids.columns[0]
    chosen = (trusted_ids.select(F.col(key).alias("trusted_id")).distinct()
              .orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(max_trusted))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The list is bounded by max_trusted, so it travels to the texts and not the reverse.
    marked = rows.join(F.broadcast(chosen), F.col("id") == F.col("trusted_id"), "left")
    counts = (marked.select(F.col("trusted_id").isNotNull().cast("long").alias("trusted"),
                            F.explode(let(word_marks(F.col("text")), gram_marks)).alias("mark"))
              .groupBy(bucket_of(F.col("mark"), buckets).alias("bucket")).agg(F.sum("trusted").alias("target"), F.count(F.lit(1)).alias("raw")))
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
    count = lambda n: F.coalesce(F.col(n), F.lit(0)).alias(n)
    table = every.select("bucket", count("target"), count("raw")).agg(
        F.sort_array(F.collect_list(F.struct("bucket", "target", "raw"))).alias("table"),
        (F.sum("target") / F.greatest(F.sum("raw"), F.lit(1))).alias("part"),
        (F.greatest(F.sum("target"), F.lit(1)) * SMOOTHING
         / F.greatest(F.count_if(F.col("raw") > 0), F.lit(1))).alias("extra"))
    return table.select(F.transform("table", lambda x: F.ln(
        (x["target"] + F.col("extra")) / (x["raw"] * F.col("part") + F.col("extra")))).alias("ratios"))


def quality_report(docs: DataFrame, trusted_ids: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id",
                   text_col: str = "text", buckets: int = BUCKETS, max_trusted: int = MAX_TRUSTED,
                   keep_columns: bool = False) -> DataFrame:
    """Counts, score and verdict of every row of ``docs``.

    Columns: ``id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, score``. A document fails the base rules with fewer than ``MIN_WORDS`` words or
    when more than ``MAX_REPEATED_PERCENT`` of its words repeat; other documents are kept
    when their score reaches ``threshold``. Null and empty texts have no words, score 0 and
    fail. Repeated rows are judged one by one. With ``keep_columns`` the row itself comes
    along as the struct ``row``.
    """
    # Written once: the ratios rest on the whole corpus and are read by every task.
    ratios = materialize(log_ratios(docs, trusted_ids, id_col, text_col, buckets, max_trusted), "log-ratios")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = packed(docs, id=F.col(id_col), text=F.col(text_col)) if keep_columns else docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def measure(marks: Column) -> Column:
        total = let(gram_marks(marks), lambda g: F.aggregate(
            g, F.lit(0.0), lambda acc, x: acc + F.get(F.col("table"), bucket_of(x, buckets))) / F.greatest(F.size(g), F.lit(1)))
        return F.struct(F.size(marks).cast("long").alias("n_words"), repeated_words(marks).alias("n_repeat_words"),
                        total.alias("score"))

    # Exploding the single measure keeps a later filter on it from computing it again.
    measured = rows.withColumn("table", ratios.scalar()).withColumn(
        "m", F.explode(F.array(let(word_marks(F.col("text")), measure))))
    failed = (F.col("m.n_words") < MIN_WORDS) | (
        F.col("m.n_repeat_words") * 100 > F.col("m.n_words") * MAX_REPEATED_PERCENT)
    matches = lambda pattern: F.regexp_count(text, F.lit(pattern))
    return measured.select(
        *(["row"] if keep_columns else []), "id", "m.n_words", (F.char_length(text) - matches(r"[\x20\x09-\x0D]")).cast("long").alias("word_chars"),
        matches(r"[#*$%&|<>]").cast("long").alias("n_symbols"),
        duplicate_lines(F.col("text")).alias("n_dup_lines"), "m.n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("m.score") >= threshold)).alias("kept"), "m.score")


def keep_good_documents(docs: DataFrame, trusted_ids: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_report` keeps, with their own columns."""
    return unpacked(quality_report(docs, trusted_ids, keep_columns=True, **options).where("kept"))
