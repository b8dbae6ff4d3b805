"""Named queries over what one node received: ``node_blocks`` (seq, block_hash, prev_hash,
received_at) in order of arrival and ``node_txs`` (block_hash, tx_index, txid)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainsieve.functions.columns import hexs
from chainsieve.operators import reorganisations


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def reorg_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per reorganisation: the transactions that left the main chain, and when they came back."""
    history = reorganisations.chain_history(_table(spark, folder, "node_blocks"))
    out = reorganisations.reorg_impact(history, _table(spark, folder, "node_txs"))
    return out.withColumn("txid", hexs("txid"))


def confirmation_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Per number of confirmations: payments that reached it, dropped out later, and stayed out.

    Coinbases are no payments and don't count.
    """
    history = reorganisations.chain_history(_table(spark, folder, "node_blocks"))
    return reorganisations.confirmation_risk(history, _table(spark, folder, "node_txs").where("tx_index > 0"))
