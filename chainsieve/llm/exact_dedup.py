"""Exact duplicates found by naming pieces of text with integers.

Every text is cut into blocks of a fixed number of bytes. The distinct blocks are sorted and
numbered, so that two blocks have one name exactly when their bytes are equal. Then adjacent
names are paired and the distinct pairs are named in turn, which halves the length of every
sequence each round, until each document has a single name: its identity. Nothing rests on
a digest being unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsieve.llm.rows import packed, unpacked
from chainsieve.session import materialize

BLOCK_BYTES = 8192
# Names carry their round in the lowest bits, so that names of different rounds never meet.
ROUND_BITS = 6
NO_PARTNER = -1


def single_spaced(text: str | Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _named(contents: DataFrame, round_no: int) -> DataFrame:
    """Distinct rows of ``contents`` with an integer name.

    Rows are dealt by hash and sorted within partitions, so a recomputed partition gives the
    same names again.
    """
    number = F.shiftleft(F.monotonically_increasing_id(), ROUND_BITS) + round_no
    return contents.distinct().sortWithinPartitions(*contents.columns).withColumn("name", number)


def _name_blocks(blocks: DataFrame) -> DataFrame:
    """Replace ``block`` (bytes) by its name; ``mark`` is a hash of the bytes.

    Block contents are shuffled once, to be sorted and numbered; their names travel back
    by ``mark``. Marks that stand for several contents are named over the bytes themselves.
    """
    names = materialize(_named(blocks.select("mark", "block"), 0).select("mark", "name"), "block-names")
    shared = names.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark")
    if shared.isEmpty():
        return blocks.drop("block").join(names, "mark").drop("mark")
    clear = blocks.drop("block").join(names.join(shared, "mark", "left_anti"), "mark").drop("mark")
    unclear = blocks.join(shared, "mark", "left_semi").drop("mark")
    # Pairs of later rounds never use round 63, which is left to these names.
    exact = materialize(_named(unclear.select("block"), 63), "block-names")
    return clear.unionByName(unclear.join(exact, "block").drop("block"))


def text_identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    block_bytes: int = BLOCK_BYTES, mark=F.xxhash64) -> DataFrame:
    """``(id, text_sha256, identity)``: texts are equal exactly when identities are.

    Texts are compared after :func:`single_spaced`. Rows that repeat both id and text count
    as one document; rows that share an id but not a text stay apart. Null ids are kept.
    """
    text = single_spaced(F.col(text_col))
    body = text.cast("binary")
    count = F.greatest(F.lit(1), F.ceil(F.octet_length(text) / block_bytes)).cast("int")
    blocks = (docs.select(F.col(id_col).alias("id"), F.sha2(body, 256).alias("text_sha256"),
                          body.alias("body"), count.alias("length"))
              .select("id", "text_sha256", "length", F.posexplode(F.transform(
                  F.sequence(F.lit(0), F.col("length") - 1),
                  lambda i: F.substring(F.col("body"), i * block_bytes + 1, F.lit(block_bytes)))))
              .withColumnsRenamed({"pos": "place", "col": "block"})
              .withColumn("mark", mark("block")))
    state = materialize(_name_blocks(blocks), "named-blocks")
    done = state.where("length = 1").select("id", "text_sha256", "name")
    longest = state.agg(F.max("length")).first()[0] or 1
    round_no = 0
    while longest > 1:
        round_no, longest = round_no + 1, (longest + 1) // 2
        even = F.col("place") % 2 == 0
        pairs = (state.where("length > 1")
                 .groupBy("id", "text_sha256", F.ceil(F.col("length") / 2).cast("int").alias("length"),
                          F.floor(F.col("place") / 2).cast("int").alias("place"))
                 .agg(F.max(F.when(even, F.col("name"))).alias("left_name"),
                      F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(NO_PARTNER)).alias("right_name")))
        names = materialize(_named(pairs.select("left_name", "right_name"), round_no), "pair-names")
        state = materialize(pairs.join(names, ["left_name", "right_name"])
                            .drop("left_name", "right_name"), "named-pairs")
        done = done.unionByName(state.where("length = 1").select("id", "text_sha256", "name"))
    return done.groupBy("id", "text_sha256").agg(F.max("name").alias("identity"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES, mark=F.xxhash64) -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the smallest id is kept; a null id is kept only when no other document
    has its text. Null texts count as empty, and empty texts equal each other. An empty
    table gives an empty result. Other columns of ``docs`` are not read.
    """
    named = materialize(text_identities(docs, id_col, text_col, block_bytes, mark), "identities")
    # Written before the join, so that a hot identity can be split over several tasks.
    groups = materialize(named.groupBy("identity").agg(
        F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "identity-groups")
    return named.join(groups, "identity").select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, each once, with all columns."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(
        F.col("id").alias("kept_id"), F.col("text_sha256").alias("kept_sha"))
    rows = packed(docs, id=F.col(id_col), sha=F.sha2(single_spaced(F.col(text_col)).cast("binary"), 256))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("sha") == F.col("kept_sha"))
    return unpacked(rows.join(kept, same, "left_semi").dropDuplicates(["id", "sha"]))
