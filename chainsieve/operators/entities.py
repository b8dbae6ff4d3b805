"""Payments between owners: the payment graph with every co-spending cluster as one party."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.operators.graph import look_up
from chainsieve.operators.ledger import Ledger
from chainsieve.session import cut


def with_entities(rows: DataFrame, clusters: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with the owner of the address in ``key``: its cluster, or itself without one.

    One address may receive a tenth of all outputs, so addresses with very many rows are
    looked up apart from the rest.
    """
    uses = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_uses"))
    owners = (uses.join(clusters.select(F.col("address").alias(key), "cluster_id"), key, "left")
              .select(key, F.coalesce("cluster_id", key).alias(name), "_uses"))
    owners, seen = cut(owners, F.coalesce(F.sum("_uses"), F.lit(0)).alias("n"))
    return look_up(rows, owners, key, "_uses", seen["n"])


def payments(led: Ledger, clusters: DataFrame) -> DataFrame:
    """Every output that pays another entity than the one that funds its transaction.

    Columns: ``payer, payee, value, height, tx_index, block_time``. All solved inputs of a
    transaction belong to one cluster, so its smallest input address stands for the payer.
    Outputs back to the payer are change. Transactions without a solved input pay nobody.
    """
    funded = (led.payments.where("address is not null").groupBy("height", "tx_index")
              .agg(F.min("address").alias("funder")))
    payers = with_entities(funded, clusters, "funder", "payer").select("height", "tx_index", "payer")
    outs = led.outputs.where("address is not null").select("height", "tx_index", "block_time", "value", "address")
    payees = with_entities(outs.join(funded.select("height", "tx_index"), ["height", "tx_index"], "left_semi"),
                           clusters, "address", "payee")
    return (payees.join(payers, ["height", "tx_index"]).where(F.col("payer") != F.col("payee"))
            .select("payer", "payee", "value", "height", "tx_index", "block_time"))


def entity_payments(paid: DataFrame) -> DataFrame:
    """One row per payer and payee: value, outputs, transactions, first and last height.

    Outputs are added up per transaction first, which leaves one row to count for each and
    keeps the busiest pair's rows few.
    """
    per_tx = paid.groupBy("payer", "payee", "height", "tx_index").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("value"), F.count(F.lit(1)).alias("n"))
    return per_tx.groupBy("payer", "payee").agg(
        F.sum("value").cast("decimal(38,0)").alias("value"), F.sum("n").alias("n_payments"),
        F.count(F.lit(1)).alias("n_txs"), F.min("height").alias("first_height"), F.max("height").alias("last_height"))


def entity_names(clusters: DataFrame, labels: DataFrame) -> DataFrame:
    """``(entity, name)`` from ``(address, label)``: the label that most addresses bear.

    Labels lose white space at both ends; null and empty ones name nothing. An address
    counts once for each of its labels, and ties go to the smallest label in byte order.
    """
    trimmed = F.btrim("label", F.lit(" \t\r\n"))
    named = labels.select("address", trimmed.alias("name")).where("name != ''").distinct()
    votes = (named.join(clusters.select("address", "cluster_id"), "address", "left")
             .groupBy(F.coalesce("cluster_id", "address").alias("entity"), "name").agg(F.count(F.lit(1)).alias("n")))
    return votes.groupBy("entity").agg(F.min(F.struct(-F.col("n"), "name")).alias("best")).select("entity", "best.name")


def named_flows(paid: DataFrame, names: DataFrame) -> DataFrame:
    """Payments between named parties per month, added up; an unnamed side is ``''``."""
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("block_time") / 86400).cast("int")), "month")
    sums = paid.groupBy(month.alias("month"), "payer", "payee").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("v"))
    side = lambda name: names.select(F.col("entity").alias(name), F.col("name").alias(f"{name}_name"))
    flows = (sums.join(side("payer"), "payer", "left").join(side("payee"), "payee", "left")
             .where("payer_name is not null or payee_name is not null"))
    return flows.groupBy("month", F.coalesce("payer_name", F.lit("")).alias("payer"),
                         F.coalesce("payee_name", F.lit("")).alias("payee")).agg(
        F.sum("n").alias("n_payments"), F.sum("v").cast("decimal(38,0)").alias("value"))
