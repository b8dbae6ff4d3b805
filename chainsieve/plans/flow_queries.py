"""Named queries that follow money through a stored ledger over many payments.

Each function takes ``(spark, folder)`` and returns a DataFrame with hashes and addresses as
lower-case hex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.functions.columns import hexs
from chainsieve.operators import circulation, graph, peeling, reports, taint
from chainsieve.operators.ledger import ledger_for
from chainsieve.sources.lists import read_txid_list


def payment_core(spark: SparkSession, folder: str) -> DataFrame:
    """The core of addresses among which money can circulate, and who feeds or drains it."""
    led = ledger_for(spark, folder)
    parts = circulation.payment_core(graph.payment_edges(led.payments, led.outputs))
    return parts.withColumn("address", hexs("address")).withColumn("component", hexs("component"))


def peel_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of transactions that each pay a part away and pass the rest on to the next."""
    runs = peeling.peel_chains(peeling.peels(ledger_for(spark, folder)))
    return runs.withColumn("start_txid", hexs("start_txid")).withColumn("end_txid", hexs("end_txid"))


def tainted_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """For every txid list, who holds unspent coins that descend from its transactions."""
    led = ledger_for(spark, folder)
    listed = read_txid_list(spark.read.parquet(f"{folder.rstrip('/')}/txid_lists.parquet"))
    sources = led.txs.join(listed, "txid").select(F.col("list_id").alias("case"), "height", "tx_index")
    held = taint.tainted_holdings(reports.unspent_outputs(led), taint.taint_of_cases(led.payments, sources))
    return held.withColumnRenamed("case", "list_id")
