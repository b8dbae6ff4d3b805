"""Peeling chains: runs of transactions that each pay a part away and pass the rest on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.operators.ledger import Ledger
from chainsieve.session import cut


def _place(height: str, tx_index: str) -> F.Column:
    """A position as one number that ascends in chain order."""
    return F.shiftleft(F.col(height).cast("long"), 31) + F.col(tx_index)


def peels(led: Ledger) -> DataFrame:
    """Transactions with one input, which resolves, and two outputs, and the peel before each.

    The larger output is the rest (``rest_value``), ties to the smaller vout; the other one is
    peeled off (``part_value``, ``part_address``). ``before`` is the place of the peel whose
    rest this one is first to spend, null without such a peel.
    """
    single = (led.inputs.groupBy("height", "tx_index").agg(F.count(F.lit(1)).alias("n"), F.bool_or("is_coinbase").alias("mints"))
              .where("n = 1 and not mints").select("height", "tx_index"))
    by_value = F.struct((-F.col("value")).alias("less"), "vout", "address")
    paid = (led.outputs.groupBy("height", "tx_index").agg(
        F.count(F.lit(1)).alias("n"), F.min(by_value).alias("rest"), F.max(by_value).alias("part")).where("n = 2").drop("n"))
    spent = led.spends.select("height", "tx_index", "txid", F.col("value").alias("value_in"),
                              _place("prev_height", "prev_tx_index").alias("from"), "prev_vout")
    found = (spent.join(single, ["height", "tx_index"]).join(paid, ["height", "tx_index"])
             .withColumn("place", _place("height", "tx_index")))
    found, _ = cut(found.select(
        "place", "height", "tx_index", "txid", "value_in", "from", "prev_vout", F.col("rest.vout").alias("rest_vout"),
        (-F.col("rest.less")).alias("rest_value"), (-F.col("part.less")).alias("part_value"),
        F.col("part.address").alias("part_address")))
    first = led.spends.groupBy(_place("prev_height", "prev_tx_index").alias("before"), F.col("prev_vout").alias("rest_vout")).agg(
        F.min(_place("height", "tx_index")).alias("place"))
    follows = found.select(F.col("place").alias("before"), "rest_vout").join(first, ["before", "rest_vout"]).select("place", "before")
    return found.drop("from", "prev_vout", "rest_vout").join(follows, "place", "left")


def run_starts(peels: DataFrame) -> DataFrame:
    """``(place, start)``: the first peel of the run that each belongs to.

    Every peel points back, at first one step and then twice as far each round, so a run of n
    peels takes about log2(n) rounds. Peels that point at their start look up themselves and
    the others all point at different ones, so that no task gets a whole run.
    """
    state, seen = cut(peels.select("place", F.coalesce("before", "place").alias("start"), F.col("before").isNull().alias("done")),
                      F.count_if(~F.col("done")).alias("open"))
    while seen["open"]:
        further = state.select(F.col("place").alias("asked"), F.col("start").alias("next"), F.col("done").alias("next_done"))
        state = state.withColumn("asked", F.when(F.col("done"), F.col("place")).otherwise(F.col("start"))).join(further, "asked")
        state, seen = cut(state.select("place", F.col("next").alias("start"), F.col("next_done").alias("done")),
                          F.count_if(~F.col("done")).alias("open"))
    return state.select("place", "start")


def peel_chains(peels: DataFrame) -> DataFrame:
    """One row per run of two or more peels that can't be extended, with its sums and ends."""
    money = "decimal(38,0)"
    found, _ = cut(peels)
    later = found.where("before is not null")
    members = found.join(later.select("place").union(later.select("before")).distinct(), "place", "left_semi")
    runs = members.join(run_starts(members), "place").groupBy("start").agg(
        F.min(F.struct("place", "height", "tx_index", "txid", "value_in")).alias("a"),
        F.max(F.struct("place", "height", "tx_index", "txid", "rest_value")).alias("z"),
        F.count(F.lit(1)).alias("n_peels"), F.sum(F.col("part_value").cast(money)).cast(money).alias("peeled"),
        F.countDistinct("part_address").alias("n_payees"))
    return runs.select(
        F.col("a.height").alias("start_height"), F.col("a.tx_index").alias("start_tx_index"), F.col("a.txid").alias("start_txid"),
        F.col("z.height").alias("end_height"), F.col("z.tx_index").alias("end_tx_index"), F.col("z.txid").alias("end_txid"),
        "n_peels", F.col("a.value_in").alias("value_in"), "peeled", F.col("z.rest_value").alias("value_left"),
        (F.col("a.value_in") - F.col("peeled") - F.col("z.rest_value")).cast(money).alias("fees"), "n_payees")
