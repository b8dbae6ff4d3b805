"""Where coins come from: the supply after each block, and who earns the rewards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.functions.columns import subsidy
from chainsieve.operators.ledger import Ledger
from chainsieve.operators.reports import coinbase_outputs
from chainsieve.operators.windows import rank_all, running_totals
from chainsieve.session import materialize

DEC = "decimal(38,0)"


def supply_audit(led: Ledger) -> DataFrame:
    """Per main-chain block: value created and spent, and running totals up to it.

    ``supply`` is the value left unspent, ``lost`` the part of it under lost scripts,
    ``allowed`` what the subsidy schedule permits and ``excess`` the difference. An output
    spent more than once counts at its first spend. Blocks without transactions are listed.
    """
    amount = lambda c: F.sum(F.col(c).cast(DEC))
    made = led.outputs.groupBy("height").agg(
        amount("value").alias("created"), F.sum(F.when(F.col("script_type") == -2, F.col("value")).cast(DEC)).alias("lost_here"))
    # Every spend of one output carries its value, so the lowest height is the first spend's.
    first = led.spends.groupBy("prev_height", "prev_tx_index", "prev_vout").agg(
        F.min("height").alias("height"), F.first("value").alias("value"))
    used = first.groupBy("height").agg(amount("value").alias("spent"))
    zero = F.lit(0).cast(DEC)
    blocks = (led.blocks.where("is_main").select("height", "block_time")
              .join(made, "height", "left").join(used, "height", "left")
              .select("height", "block_time", *[F.coalesce(c, zero).alias(c) for c in ("created", "spent", "lost_here")],
                      subsidy(F.col("height")).cast(DEC).alias("subsidy")))
    totals = running_totals(blocks, [], ["height"], {
        "supply": (F.col("created") - F.col("spent")).cast(DEC), "lost": F.col("lost_here"), "allowed": F.col("subsidy")})
    cast = lambda c, name: c.cast(DEC).alias(name)
    return totals.select("height", "block_time", cast(F.col("created"), "created"), cast(F.col("spent"), "spent"),
                         cast(F.col("supply"), "supply"), cast(F.col("lost"), "lost"), cast(F.col("allowed"), "allowed"),
                         cast(F.col("supply") - F.col("allowed"), "excess"))


def mining_income(led: Ledger) -> DataFrame:
    """Per UTC month and rewarded address: blocks, value, share of the month and rank.

    Addresses are ranked over all months at once and a month's first rank is taken off, so
    no month has to fit in one task.
    """
    day = F.date_from_unix_date(F.floor(F.col("block_time") / 86400).cast("int"))
    paid = (coinbase_outputs(led).where("address is not null")
            .groupBy(F.date_format(day, "yyyy-MM").alias("month"), "address", "height")
            .agg(F.sum(F.col("value").cast(DEC)).alias("value")))
    income = materialize(paid.groupBy("month", "address").agg(
        F.count(F.lit(1)).alias("n_blocks"), F.sum("value").cast(DEC).alias("value")), "mining-income")
    ranked = rank_all(income, [F.col("month"), F.col("value").desc(), F.col("address")], "place")
    months = ranked.groupBy("month").agg(F.min("place").alias("first"), F.sum("value").cast("double").alias("total"))
    share = F.when(F.col("total") > 0, F.col("value").cast("double") / F.col("total")).otherwise(F.lit(0.0))
    # A chain has some hundred months.
    return ranked.join(F.broadcast(months), "month").select(
        "month", "address", "n_blocks", "value", share.alias("share"), (F.col("place") - F.col("first") + 1).alias("rank"))


def transaction_io(led: Ledger, txids: DataFrame) -> DataFrame:
    """Every input and output of listed transactions, one row each.

    ``txids`` has one binary column ``txid``. Inputs carry the script of the output they
    spend as ``spent_script``; those without a known upstream output leave its columns null,
    and coinbase inputs are worth the block's subsidy.
    """
    wanted = txids.select("txid").distinct()
    listed = materialize(led.txs.join(wanted, "txid", "left_semi").select("height", "tx_index"), "listed-positions")
    at = ["height", "tx_index"]
    null = lambda kind: F.lit(None).cast(kind)
    outs = led.outputs.join(listed, at, "left_semi").select(
        "txid", *at, F.lit("output").alias("side"), F.col("vout").cast("long").alias("io_index"), "value", "script_type",
        "address", "script", null("binary").alias("prev_txid"), null("long").alias("prev_vout"),
        null("binary").alias("spent_script"))
    spent = led.spends.join(listed, at, "left_semi").select(
        *at, "vin", "prev_height", "prev_tx_index", F.col("prev_vout").alias("spent_vout"), "value", "script_type", "address")
    scripts = led.outputs.select(F.col("height").alias("prev_height"), F.col("tx_index").alias("prev_tx_index"),
                                 F.col("vout").alias("spent_vout"), F.col("script").alias("spent_script"))
    spent = spent.join(scripts, ["prev_height", "prev_tx_index", "spent_vout"])
    own = F.col("is_coinbase")
    ins = led.inputs.join(listed, at, "left_semi").join(spent, [*at, "vin"], "left").select(
        "txid", *at, F.lit("input").alias("side"), F.col("vin").cast("long").alias("io_index"),
        F.when(own, subsidy(F.col("height"))).otherwise(F.col("value")).alias("value"), "script_type", "address", "script",
        F.when(~own, F.col("prev_txid")).alias("prev_txid"), F.when(~own, F.col("prev_vout")).alias("prev_vout"), "spent_script")
    return outs.unionByName(ins)
