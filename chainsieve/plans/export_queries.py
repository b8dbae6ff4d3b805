"""Exports of the main chain: relational tables, nested block documents, script tokens."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainsieve.functions.columns import base58, hexs, type_label
from chainsieve.functions.opcodes import walk
from chainsieve.operators.accounts import before
from chainsieve.operators.ledger import Ledger, ledger_for
from chainsieve.operators.windows import running_totals
from chainsieve.session import work_path
from chainsieve.sources.sinks import write_tables


def dense_ids(df: DataFrame, within: list[str], name: str = "id") -> DataFrame:
    """Dense ids from 0 in (height, *within) order.

    Per-height row counts are prefix-summed with bucketed running totals; ids inside a
    height come from a window over that block only, so no task sees more than one block's
    rows plus the small offset table.
    """
    counts = df.groupBy("height").agg(F.count(F.lit(1)).alias("_n"))
    offs = running_totals(counts, [], ["height"], {"_cum": F.col("_n")}).select(
        "height", (F.col("_cum") - F.col("_n")).alias("_off"))
    w = Window.partitionBy("height").orderBy(*within)
    return (df.join(offs, "height")
            .withColumn(name, F.col("_off") + F.row_number().over(w) - 1).drop("_off"))


def relational_tables(led: Ledger, before_height: int | None = None) -> dict[str, DataFrame]:
    """blocks, transactions, outputs and inputs with dense ids and resolving foreign keys."""
    blocks = before(led.blocks.where("is_main"), before_height).select(
        F.col("height").alias("id"), F.col("block_hash").alias("hash"), F.col("block_time").alias("time"))
    txs = dense_ids(before(led.txs, before_height).select("height", "tx_index", "txid"), ["tx_index"])
    transactions = txs.select("id", F.col("txid").alias("hash"), F.col("height").alias("block_id"))
    tx_keys = txs.select("height", "tx_index", F.col("id").alias("tx_id"))
    outs = dense_ids(before(led.outputs, before_height).select("height", "tx_index", "vout", "value", "address"),
                     ["tx_index", "vout"])
    outputs = outs.join(tx_keys, ["height", "tx_index"]).select(
        "id", F.coalesce(base58(F.col("address")), F.lit("X")).alias("dst_address"), "value", "tx_id",
        F.col("vout").cast("int").alias("offset"), "height", "tx_index", "vout")
    spends = before(led.spends, before_height).select("height", "tx_index", "vin", "prev_height",
                                                      "prev_tx_index", "prev_vout")
    ins = dense_ids(spends, ["tx_index", "vin"])
    out_keys = outputs.select(F.col("height").alias("prev_height"), F.col("tx_index").alias("prev_tx_index"),
                              F.col("vout").alias("prev_vout"), F.col("id").alias("output_id"))
    inputs = (ins.join(out_keys, ["prev_height", "prev_tx_index", "prev_vout"])
              .join(tx_keys, ["height", "tx_index"])
              .select("id", "output_id", "tx_id", F.col("prev_vout").cast("int").alias("offset")))
    return {"blocks": blocks, "transactions": transactions,
            "outputs": outputs.select("id", "dst_address", "value", "tx_id", "offset"), "inputs": inputs}


def write_relational(tables: dict[str, DataFrame], path: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the export as Parquet, or as tab-separated text with hex hashes."""
    if fmt == "tsv":
        tables = {n: df.select(*[hexs(c).alias(c) if t == "binary" else F.col(c) for c, t in df.dtypes])
                  for n, df in tables.items()}
    return write_tables(tables, path, fmt)


def _export(spark: SparkSession, folder: str, before_height: int | None, out_dir: str | None) -> dict[str, str]:
    tables = relational_tables(ledger_for(spark, folder), before_height)
    return write_relational(tables, out_dir or work_path(spark, "relational"))


def relational_export(spark: SparkSession, folder: str, before_height: int | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Write the four export tables; return the exported outputs table."""
    paths = _export(spark, folder, before_height, out_dir)
    return spark.read.parquet(paths["outputs"])


def relational_export_inputs(spark: SparkSession, folder: str, before_height: int | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Write the four export tables; return the exported inputs table."""
    paths = _export(spark, folder, before_height, out_dir)
    return spark.read.parquet(paths["inputs"])


def chain_document_frame(led: Ledger) -> DataFrame:
    """One nested row per main-chain block: storage location, hash, time and its txs, each
    with resolved inputs and classified outputs in index order."""
    spends = led.spends.select("height", "tx_index", "vin", "prev_txid", "prev_vout", "value", "address")
    ins = (led.inputs.join(spends, ["height", "tx_index", "vin", "prev_txid", "prev_vout"], "left")
           .groupBy("height", "tx_index")
           .agg(F.array_sort(F.collect_list(F.struct(
               "vin", hexs("prev_txid").alias("prev_txid"), "prev_vout", "is_coinbase",
               F.col("value").alias("spent_value"), hexs("address").alias("spent_address")))).alias("inputs")))
    outs = (led.outputs.groupBy("height", "tx_index")
            .agg(F.array_sort(F.collect_list(F.struct(
                "vout", "value", "script_type", type_label(F.col("script_type")).alias("type_label"),
                hexs("address").alias("address")))).alias("outputs")))
    txs = (led.txs.join(ins, ["height", "tx_index"], "left").join(outs, ["height", "tx_index"], "left")
           .groupBy("height")
           .agg(F.array_sort(F.collect_list(F.struct(
               "tx_index", hexs("txid").alias("txid"), "version", "lock_time", "size", "inputs", "outputs")))
                .alias("transactions")))
    blocks = led.blocks.where("is_main").select("height", "file", "offset", "size",
                                                 hexs("block_hash").alias("block_hash"), "block_time")
    return blocks.join(txs, "height", "left")


def chain_documents(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON document per main-chain block and return the documents.

    A document holds one block's transactions, so its size is bounded by the block size.
    """
    docs = chain_document_frame(ledger_for(spark, folder))
    path = out_dir or work_path(spark, "chain-documents")
    docs.write.mode("error").json(path)
    return spark.read.schema(docs.schema).json(path)


TOKEN_SCHEMA = "txid binary, vout bigint, pos int, opcode int, name string, data binary, truncated boolean"


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for txid, vout, script in zip(batch.column("txid").to_pylist(), batch.column("vout").to_pylist(),
                                      batch.column("script").to_pylist()):
            for pos, op, name, data, cut in walk(script or b""):
                rows.append({"txid": txid, "vout": vout, "pos": pos, "opcode": op, "name": name,
                             "data": data, "truncated": cut})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("txid", pa.binary()), ("vout", pa.int64()), ("pos", pa.int32()), ("opcode", pa.int32()),
                ("name", pa.string()), ("data", pa.binary()), ("truncated", pa.bool_())]))


def script_token_frame(outputs: DataFrame) -> DataFrame:
    """Tokens of every distinct output (txid, vout). Copies of a txid at two positions carry
    the same bytes, so each output script is walked once."""
    distinct = outputs.select("txid", "vout", "script").dropDuplicates(["txid", "vout"])
    return distinct.mapInArrow(_tokens, TOKEN_SCHEMA)


def script_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of every main-chain output script."""
    t = script_token_frame(ledger_for(spark, folder).outputs)
    return t.select(hexs("txid").alias("txid"), "vout", "pos", "opcode", "name", hexs("data").alias("data"),
                    "truncated")
