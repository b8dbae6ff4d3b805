"""Canonical main-chain ledger built from the stored block, transaction, input and output tables.

Steps, each a plain DataFrame job:
  1. distinct blocks, heights and main-chain flag (``operators.chain``);
  2. main-chain rows of every ledger table, whole-row copies removed, each row given its
     position (height, tx_index) and block time;
  3. outputs classified by script type with their receiving address;
  4. inputs resolved to the outputs they spend (``resolve_spends``).

A :class:`Ledger` materialises each step once as Parquet in the shared work folder, so the
many reports reading it share one decode and later scans get pruning and pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainsieve.functions.columns import (
    ZERO_HASH,
    embedded_hash,
    hash160_udf,
    pubkey_bytes,
    script_type,
)
from chainsieve.operators import chain
from chainsieve.session import ensure_package, materialize, maybe_broadcast


def classify_outputs(outputs: DataFrame) -> DataFrame:
    """Add ``script_type`` and ``address`` (binary, NULL when unsolved) to an outputs table.

    Pattern tests are built-in expressions. Only keys of pay-to-key rows (types 1 and 2) are
    hashed by the Arrow UDF; it is handed NULL for all other rows, so outputs are read once.
    """
    typed = outputs.withColumn("script_type", script_type(F.col("script")))
    code = F.col("script_type")
    return typed.withColumn("address", F.coalesce(
        embedded_hash(F.col("script"), code), hash160_udf(pubkey_bytes(F.col("script"), code))))


def earlier(a_h: str, a_i: str, b_h: str, b_i: str):
    """Chain-order test: position (a_h, a_i) lies strictly before (b_h, b_i)."""
    return (F.col(a_h) < F.col(b_h)) | ((F.col(a_h) == F.col(b_h)) & (F.col(a_i) < F.col(b_i)))


def resolve_candidates(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Resolved spends: each non-coinbase input with the output it spends.

    An input spends output ``prev_vout`` of the latest earlier main-chain copy of
    ``prev_txid``. Copies of one txid carry the same bytes, hence the same outputs, so the
    latest earlier output with that (txid, vout) is the answer. The join shuffles both sides
    on (txid, vout); grouping on keys that include them reuses that partitioning.
    """
    i = inputs.where(~F.col("is_coinbase")).select(
        "txid", "vin", "height", "tx_index", "block_time", "prev_txid", "prev_vout", "of_coinbase")
    o = outputs.select(
        F.col("txid").alias("o_txid"), F.col("vout").alias("o_vout"),
        F.col("height").alias("prev_height"), F.col("tx_index").alias("prev_tx_index"),
        F.col("block_time").alias("prev_block_time"), "value", "script_type", "address")
    cand = i.join(o, (i.prev_txid == o.o_txid) & (i.prev_vout == o.o_vout)
                  & earlier("prev_height", "prev_tx_index", "height", "tx_index"))
    best = F.max_by(F.struct("prev_height", "prev_tx_index", "prev_block_time", "value",
                             "script_type", "address"),
                    F.struct("prev_height", "prev_tx_index"))
    return (cand.groupBy("prev_txid", "prev_vout", "txid", "vin", "height", "tx_index", "block_time", "of_coinbase")
            .agg(best.alias("s"))
            .select("txid", "vin", "height", "tx_index", "block_time", "prev_txid", "prev_vout",
                    "s.prev_height", "s.prev_tx_index", "s.prev_block_time", "s.value",
                    "s.script_type", "s.address", "of_coinbase"))


class Ledger:
    """The main-chain ledger of one dataset, with its derived tables materialised once.

    ``headers``, ``txs``, ``inputs`` and ``outputs`` are the stored tables as written by the
    decoder (columns of block_headers, ledger_txs, tx_inputs and tx_outputs).
    """

    def __init__(self, spark: SparkSession, headers: DataFrame, txs: DataFrame,
                 inputs: DataFrame, outputs: DataFrame, materialized: bool = True):
        ensure_package(spark)
        self.spark = spark
        self.raw_headers = headers
        self.raw_txs = txs
        self.raw_inputs = inputs
        self.raw_outputs = outputs
        self.materialized = materialized
        self._cache: dict[str, DataFrame] = {}
        self._counts: dict[str, int] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "Ledger":
        def rd(name: str) -> DataFrame:
            return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
        return cls(spark, rd("block_headers"), rd("ledger_txs"), rd("tx_inputs"), rd("tx_outputs"))

    def _keep(self, name: str, df: DataFrame, sort_cols: list[str] | None = None) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = materialize(df, name, sort_cols) if self.materialized else df
        return self._cache[name]

    # -- blocks ---------------------------------------------------------------------------
    @property
    def blocks(self) -> DataFrame:
        """One row per distinct block: header fields, first stored copy, height, is_main."""
        if "blocks" not in self._cache:
            distinct = self._keep("distinct_blocks", chain.distinct_blocks(self.raw_headers))
            self._keep("blocks", chain.main_chain(distinct))
        return self._cache["blocks"]

    @property
    def main_blocks(self) -> DataFrame:
        """block_hash, height, block_time of main-chain blocks, broadcast when measured small."""
        if "main_blocks" not in self._cache:
            mb = self.blocks.where("is_main").select("block_hash", "height", "block_time")
            self._counts["main_blocks"] = mb.count()
            self._cache["main_blocks"] = mb
        return maybe_broadcast(self._cache["main_blocks"], self._counts["main_blocks"])

    @property
    def tip_height(self) -> int:
        if "tip" not in self._counts:
            row = self.blocks.where("is_main").agg(F.max("height")).collect()[0][0]
            self._counts["tip"] = -1 if row is None else int(row)
        return self._counts["tip"]

    def _on_main(self, df: DataFrame, key: list[str]) -> DataFrame:
        # Whole-row copies share their key within a block; keep one of each. One shuffle by block
        # serves the join and the grouping, and rows of a block share most of their bytes.
        return df.repartition("block_hash").join(self.main_blocks, "block_hash").dropDuplicates(["block_hash", *key])

    # -- transactions, inputs, outputs ----------------------------------------------------
    @property
    def txs(self) -> DataFrame:
        """Main-chain transactions: txid, block_hash, height, tx_index, block_time, version,
        lock_time, size."""
        return self._keep("txs", self._on_main(self.raw_txs, ["tx_index"]).select(
            "txid", "block_hash", "height", "tx_index", "block_time", "version", "lock_time", "size"),
            ["height", "tx_index"])

    @property
    def _marked_inputs(self) -> DataFrame:
        # Whether a coinbase is among a transaction's inputs is asked while its block is in one task.
        own = F.col("prev_txid") == F.lit(ZERO_HASH)
        whole_tx = Window.partitionBy("block_hash", "tx_index")
        return self._keep("inputs", self._on_main(self.raw_inputs, ["tx_index", "vin"]).select(
            "txid", "block_hash", "height", "tx_index", "block_time", "vin", "prev_txid",
            "prev_vout", "script", "sequence", own.alias("is_coinbase"),
            F.coalesce(F.bool_or(own).over(whole_tx), F.lit(False)).alias("of_coinbase")),
            ["height", "tx_index"])

    @property
    def inputs(self) -> DataFrame:
        """Main-chain inputs with position and ``is_coinbase`` (upstream txid all zero)."""
        return self._marked_inputs.drop("of_coinbase")

    @property
    def outputs(self) -> DataFrame:
        """Main-chain outputs with position, ``script_type`` and binary ``address``."""
        base = classify_outputs(self._on_main(self.raw_outputs, ["tx_index", "vout"]))
        return self._keep("outputs", base.select(
            "txid", "block_hash", "height", "tx_index", "block_time", "vout", "value",
            "script", "script_type", "address"), ["height", "tx_index"])

    @property
    def spends(self) -> DataFrame:
        """Resolved inputs with the spent output's position, value, script type and address.

        ``of_coinbase`` marks real inputs that a coinbase carries besides its own.
        """
        return self._keep("spends", resolve_candidates(self._marked_inputs, self.outputs), ["height", "tx_index"])

    @property
    def payments(self) -> DataFrame:
        """Spends of ordinary transactions. A coinbase may carry real inputs besides its own;
        they count as spent but pay nobody, so edges, clusters and taint leave them out."""
        return self.spends.where("not of_coinbase")

    @property
    def coinbase_positions(self) -> DataFrame:
        """(height, tx_index) of every main-chain tx with a zero-prev_txid input."""
        return (self.inputs.where("is_coinbase").select("height", "tx_index").distinct())


_LEDGERS: dict[tuple[str, str], tuple[list[str], Ledger]] = {}


def ledger_for(spark: SparkSession, folder: str) -> Ledger:
    """The session's shared :class:`Ledger` for a dataset folder.

    It is built on first use, and anew once files were added to the folder's tables or taken
    from them.
    """
    ensure_package(spark)
    key = (spark.sparkContext.applicationId, folder.rstrip("/"))
    fresh = Ledger.from_parquet(spark, folder)
    files = sorted(f for t in (fresh.raw_headers, fresh.raw_txs, fresh.raw_inputs, fresh.raw_outputs)
                   for f in t.inputFiles())
    known, led = _LEDGERS.get(key, ([], None))
    if led is None or led.spark is not spark or known != files:
        _LEDGERS[key] = files, fresh
        return fresh
    return led
