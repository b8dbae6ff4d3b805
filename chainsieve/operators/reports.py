"""Block, transaction and output reports over a :class:`~chainsieve.operators.ledger.Ledger`.

Each function is a DataFrame job over the canonical main-chain tables; binary hashes stay
binary here and are turned into hex by the query layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.functions.columns import expand_pubkey_udf, subsidy, utc_day
from chainsieve.operators.ledger import Ledger, earlier
from chainsieve.session import BROADCAST_ONCE_MAX_ROWS, cut, maybe_broadcast

DEC = "decimal(38,0)"


def _dsum(c) -> F.Column:
    return F.coalesce(F.sum(F.col(c).cast(DEC)), F.lit(0).cast(DEC))


def chain_stats(led: Ledger) -> DataFrame:
    """One row: files, blocks, main and off-main blocks, txs, inputs, outputs, volume, averages."""
    hdr = led.raw_headers.agg(F.countDistinct("file").alias("n_files"))
    blk = led.blocks.agg(F.count(F.lit(1)).alias("n_blocks"), F.count_if("is_main").alias("n_main"))
    txs = led.txs.agg(F.count(F.lit(1)).alias("n_txs"))
    ins = led.inputs.agg(F.count(F.lit(1)).alias("n_inputs"))
    outs = led.outputs.agg(F.count(F.lit(1)).alias("n_outputs"), _dsum("value").alias("volume"))
    one = hdr.crossJoin(blk).crossJoin(txs).crossJoin(ins).crossJoin(outs)
    return one.select(
        "n_files", "n_blocks", "n_main", (F.col("n_blocks") - F.col("n_main")).alias("n_off_main"),
        "n_txs", "n_inputs", "n_outputs", "volume",
        F.try_divide(F.col("n_txs").cast("double"), F.col("n_main")).alias("avg_txs_per_block"),
        F.try_divide(F.col("n_inputs").cast("double"), F.col("n_txs")).alias("avg_inputs_per_tx"),
        F.try_divide(F.col("n_outputs").cast("double"), F.col("n_txs")).alias("avg_outputs_per_tx"),
        F.try_divide(F.col("volume").cast("double"), F.col("n_outputs")).alias("avg_output_value"))


def coinbase_txs(led: Ledger) -> DataFrame:
    """Main-chain txs with a zero-prev_txid input: input count, multi-input flag, value out,
    and the script of the coinbase input with the smallest vin."""
    ins = led.inputs.groupBy("height", "tx_index").agg(
        F.count(F.lit(1)).alias("n_inputs"),
        F.min_by("script", F.when(F.col("is_coinbase"), F.col("vin"))).alias("coinbase_script"),
        F.max(F.col("is_coinbase").cast("int")).alias("_cb"))
    cb = ins.where(F.col("_cb") == 1).drop("_cb")
    vout = led.outputs.groupBy("height", "tx_index").agg(F.sum("value").alias("value_out"))
    return (cb.join(led.txs.select("height", "tx_index", "txid", "block_hash", "block_time"),
                    ["height", "tx_index"])
            .join(vout, ["height", "tx_index"], "left")
            .select("txid", "height", "tx_index", "block_hash", "block_time",
                    F.col("n_inputs").cast("int").alias("n_inputs"),
                    (F.col("n_inputs") > 1).alias("multi_input"),
                    F.coalesce("value_out", F.lit(0).cast("bigint")).alias("value_out"),
                    "coinbase_script"))


def coinbase_outputs(led: Ledger) -> DataFrame:
    cb = led.coinbase_positions
    return led.outputs.join(cb, ["height", "tx_index"], "left_semi")


def block_rewards(led: Ledger) -> DataFrame:
    """Per main-chain block with a coinbase: subsidy, total claimed (lost scripts excluded), fees."""
    cb = coinbase_txs(led).select("height", "block_hash").distinct()
    outs = coinbase_outputs(led).groupBy("height").agg(
        F.sum(F.when(F.col("script_type") != -2, F.col("value")).otherwise(0)).alias("total"))
    return (cb.join(outs, "height", "left")
            .select("height", "block_hash", subsidy(F.col("height")).alias("subsidy"),
                    F.coalesce("total", F.lit(0).cast("bigint")).alias("total"))
            .withColumn("fees", F.col("total") - F.col("subsidy")))


def payout_pubkeys(outputs: DataFrame) -> DataFrame:
    """Full 65-byte keys of pay-to-key outputs; compressed keys expanded over secp256k1.

    Only the distinct compressed keys go through the Arrow UDF; the result joins back.
    """
    pk = outputs.where(F.col("script_type").isin(1, 2)).withColumn(
        "key", F.when(F.col("script_type") == 1, F.substring("script", 2, 65))
        .otherwise(F.substring("script", 2, 33)))
    comp = (pk.where(F.col("script_type") == 2).select("key").distinct()
            .withColumn("full", expand_pubkey_udf(F.col("key"))))
    out = pk.join(comp, "key", "left")
    return out.select("txid", "vout", "height", "tx_index", "script_type",
                      F.when(F.col("script_type") == 1, F.col("key")).otherwise(F.col("full")).alias("pubkey"),
                      ((F.col("script_type") == 1) | F.col("full").isNotNull()).alias("on_curve"))


def pristine_blocks(led: Ledger) -> DataFrame:
    cb = coinbase_txs(led)
    spent = led.spends.select(F.col("prev_height").alias("height"),
                              F.col("prev_tx_index").alias("tx_index")).distinct()
    return (cb.join(spent, ["height", "tx_index"], "left_anti")
            .select("height", "block_time", "txid", "value_out"))


def tx_values(led: Ledger) -> DataFrame:
    """Per main-chain position: counts, value in over resolved inputs, value out, and whether
    every non-coinbase input resolved."""
    ins = led.inputs.groupBy("height", "tx_index").agg(
        F.count(F.lit(1)).alias("n_inputs"),
        F.count_if(~F.col("is_coinbase")).alias("n_spending"),
        F.max(F.col("is_coinbase").cast("int")).alias("_cb"))
    res = led.spends.groupBy("height", "tx_index").agg(
        F.count(F.lit(1)).alias("n_resolved"), F.sum("value").alias("value_in"))
    outs = led.outputs.groupBy("height", "tx_index").agg(
        F.count(F.lit(1)).alias("n_outputs"), F.sum("value").alias("value_out"))
    z = F.lit(0).cast("bigint")
    return (led.txs.join(ins, ["height", "tx_index"], "left")
            .join(res, ["height", "tx_index"], "left")
            .join(outs, ["height", "tx_index"], "left")
            .select("txid", "height", "tx_index", "block_hash", "block_time", "version", "size",
                    "lock_time",
                    F.coalesce("n_inputs", z).alias("n_inputs"),
                    F.coalesce("n_outputs", z).alias("n_outputs"),
                    (F.coalesce("_cb", F.lit(0)) == 1).alias("is_coinbase"),
                    (F.coalesce("n_spending", z) == F.coalesce("n_resolved", z)).alias("complete"),
                    F.coalesce("value_in", z).alias("value_in_resolved"),
                    F.coalesce("value_out", z).alias("value_out")))


def tx_fees(led: Ledger) -> DataFrame:
    v = tx_values(led).where(~F.col("is_coinbase"))
    vin = F.when(F.col("complete"), F.col("value_in_resolved"))
    fee = vin - F.col("value_out")
    return v.select("txid", "height", "tx_index", vin.alias("value_in"), "value_out",
                    fee.alias("fee"), "size",
                    F.try_divide(fee.cast("double"), F.col("size").cast("double")).alias("fee_per_byte"),
                    "block_hash")


def transaction_details(led: Ledger, txids: DataFrame) -> DataFrame:
    """Details of the main-chain positions of listed txids (``txids``: one binary column)."""
    v = tx_values(led).join(txids.select("txid").distinct(), "txid", "left_semi")
    vin = (F.when(F.col("is_coinbase"), subsidy(F.col("height")))
           .when(F.col("complete"), F.col("value_in_resolved")))
    fee = F.when(~F.col("is_coinbase") & F.col("complete"), F.col("value_in_resolved") - F.col("value_out"))
    return v.select("txid", "height", "tx_index", "block_time", "version", "size", "lock_time",
                    "n_inputs", "n_outputs", vin.alias("value_in"), "value_out", fee.alias("fee"))


def fee_reconciliation(led: Ledger) -> DataFrame:
    main = led.blocks.where("is_main").select("height")
    rewards = coinbase_outputs(led).groupBy("height").agg(
        F.sum(F.when(F.col("script_type") != -2, F.col("value")).otherwise(0)).alias("total"))
    fees = tx_fees(led).groupBy("height").agg(
        F.coalesce(F.sum("fee"), F.lit(0).cast("bigint")).alias("tx_fees_sum"),
        F.count_if(F.col("fee").isNull()).alias("n_unknown"))
    z = F.lit(0).cast("bigint")
    out = (main.join(rewards, "height", "left").join(fees, "height", "left")
           .select("height", subsidy(F.col("height")).alias("subsidy"),
                   F.coalesce("total", z).alias("total"),
                   F.coalesce("tx_fees_sum", z).alias("tx_fees_sum"),
                   F.coalesce("n_unknown", z).alias("n_unknown")))
    return out.withColumn("difference", F.col("total") - F.col("subsidy") - F.col("tx_fees_sum"))


def _day(col: str = "block_time"):
    return utc_day(col)


def _month(col: str = "block_time"):
    return F.trunc(_day(col), "month")


def daily_chain_activity(led: Ledger, movements: DataFrame) -> DataFrame:
    blocks = led.blocks.where("is_main").select(_day().alias("day"), "height")
    nb = blocks.groupBy("day").agg(F.count(F.lit(1)).alias("n_blocks"))
    nt = led.txs.groupBy(_day().alias("day")).agg(F.count(F.lit(1)).alias("n_txs"))
    no = led.outputs.groupBy(_day().alias("day")).agg(
        F.count(F.lit(1)).alias("n_outputs"), _dsum("value").alias("volume"))
    m = movements.select("address", "height", "tx_index", "side", "io_index", _day().alias("day"))
    act = m.groupBy("day").agg(F.countDistinct("address").alias("n_active_addresses"))
    first = (m.groupBy("address").agg(F.min_by("day", "height").alias("day"))
             .groupBy("day").agg(F.count(F.lit(1)).alias("n_new_addresses")))
    z = F.lit(0).cast("bigint")
    return (nb.join(nt, "day", "left").join(no, "day", "left").join(act, "day", "left")
            .join(first, "day", "left")
            .select("day", "n_blocks", F.coalesce("n_txs", z).alias("n_txs"),
                    F.coalesce("n_outputs", z).alias("n_outputs"),
                    F.coalesce("volume", F.lit(0).cast(DEC)).alias("volume"),
                    F.coalesce("n_active_addresses", z).alias("n_active_addresses"),
                    F.coalesce("n_new_addresses", z).alias("n_new_addresses")))


def spent_flags(led: Ledger) -> DataFrame:
    """Distinct spent output positions (prev_height, prev_tx_index, prev_vout)."""
    return led.spends.select(F.col("prev_height").alias("height"), F.col("prev_tx_index").alias("tx_index"),
                             F.col("prev_vout").alias("vout")).distinct()


def script_type_summary(led: Ledger) -> DataFrame:
    spent = spent_flags(led).withColumn("_spent", F.lit(1))
    o = led.outputs.join(spent, ["height", "tx_index", "vout"], "left")
    return o.groupBy(_month().alias("month"), "script_type").agg(
        F.count(F.lit(1)).alias("n_outputs"), _dsum("value").alias("value"),
        F.count_if(F.col("value") == 0).alias("n_zero_value"),
        F.count_if(F.col("_spent").isNotNull()).alias("n_spent"))


def largest_transactions(led: Ledger, limit: int) -> DataFrame:
    from pyspark.sql.window import Window
    v = tx_values(led).where(~F.col("is_coinbase"))
    order = [F.col("value_out").desc(), F.col("height").asc(), F.col("tx_index").asc()]
    top = v.orderBy(*order).limit(limit)
    paid = (led.outputs.join(top.select("height", "tx_index"), ["height", "tx_index"], "left_semi")
            .groupBy("height", "tx_index").agg(F.countDistinct("address").alias("n_addresses_paid")))
    out = top.join(paid, ["height", "tx_index"], "left")
    w = Window.orderBy(*order)
    return out.select(F.row_number().over(w).cast("int").alias("rank"), "txid", "height", "tx_index",
                      "value_out", "n_inputs", "n_outputs",
                      F.coalesce("n_addresses_paid", F.lit(0).cast("bigint")).alias("n_addresses_paid"))


def unspent_outputs(led: Ledger, at_height: int | None = None) -> DataFrame:
    """Outputs not spent by any resolved spend; with ``at_height``, the set just before it."""
    o = led.outputs if at_height is None else led.outputs.where(F.col("height") < at_height)
    s = led.spends if at_height is None else led.spends.where(F.col("height") < at_height)
    spent = s.select(F.col("prev_height").alias("height"), F.col("prev_tx_index").alias("tx_index"),
                     F.col("prev_vout").alias("vout"))
    return o.join(spent, ["height", "tx_index", "vout"], "left_anti")


AGE_BUCKETS = [("0-5", 0, 5), ("6-143", 6, 143), ("144-1007", 144, 1007),
               ("1008-4319", 1008, 4319), ("4320-52559", 4320, 52559), ("52560+", 52560, None)]


def utxo_age_profile(led: Ledger) -> DataFrame:
    tip = led.tip_height
    u = unspent_outputs(led).withColumn("age", F.lit(tip) - F.col("height"))
    bucket = None
    for name, lo, hi in AGE_BUCKETS:
        cond = (F.col("age") >= lo) if hi is None else F.col("age").between(lo, hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    agg = u.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_outputs"), _dsum("value").alias("value"),
        F.countDistinct("address").alias("n_addresses"))
    spark = led.spark
    names = spark.createDataFrame([(n, i) for i, (n, _, _) in enumerate(AGE_BUCKETS)], "bucket string, _o int")
    z = F.lit(0).cast("bigint")
    return (names.join(agg, "bucket", "left").orderBy("_o")
            .select("bucket", F.coalesce("n_outputs", z).alias("n_outputs"),
                    F.coalesce("value", F.lit(0).cast(DEC)).alias("value"),
                    F.coalesce("n_addresses", z).alias("n_addresses")))


def coin_days_destroyed(led: Ledger) -> DataFrame:
    s = led.spends
    wait = F.greatest(F.col("block_time") - F.col("prev_block_time"), F.lit(0))
    cdd = F.col("value").cast("double") / 1e8 * wait.cast("double") / 86400.0
    return s.groupBy(_day().alias("day")).agg(
        F.count(F.lit(1)).alias("n_spends"), _dsum("value").alias("value_spent"),
        F.sum(cdd).alias("coin_days_destroyed"))


def dormant_outputs(led: Ledger, min_age: int) -> DataFrame:
    tip = led.tip_height
    u = unspent_outputs(led).withColumn("age", F.lit(tip) - F.col("height"))
    return (u.where((F.col("age") >= min_age) & (F.col("value") > 0))
            .select("txid", "vout", "height", "value", "address", "age"))


REUSE_BUCKETS = [("1", 1, 1), ("2", 2, 2), ("3-9", 3, 9), ("10-99", 10, 99), ("100+", 100, None)]


def address_reuse(led: Ledger, movements: DataFrame) -> DataFrame:
    per = movements.where(F.col("side") == 1).groupBy("address").agg(
        F.count(F.lit(1)).alias("n_credits"), F.sum("delta").alias("received"))
    bucket = None
    for name, lo, hi in REUSE_BUCKETS:
        cond = (F.col("n_credits") >= lo) if hi is None else F.col("n_credits").between(lo, hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    agg = per.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_addresses"), _dsum("received").alias("value_received"),
        F.min_by("address", F.struct(-F.col("n_credits"), F.col("address"))).alias("top_address"))
    names = led.spark.createDataFrame([(n, i) for i, (n, _, _) in enumerate(REUSE_BUCKETS)],
                                      "bucket string, _o int")
    z = F.lit(0).cast("bigint")
    return (names.join(agg, "bucket", "left").orderBy("_o")
            .select("bucket", F.coalesce("n_addresses", z).alias("n_addresses"),
                    F.coalesce("value_received", F.lit(0).cast(DEC)).alias("value_received"),
                    "top_address"))


def spend_latency(led: Ledger) -> DataFrame:
    s = led.spends.withColumn("lat", F.col("height") - F.col("prev_height")).withColumn("month", _month())
    per = s.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_spends"),
        F.count_if(F.col("lat") == 0).alias("same_block"),
        F.count_if(F.col("lat").between(1, 143)).alias("within_day"),
        F.max("lat").alias("max_latency"),
        F.try_divide(F.sum(F.col("value").cast("double") * F.col("lat")),
                     F.sum(F.col("value").cast("double"))).alias("value_weighted_mean"))
    # Lower median: the smallest latency whose cumulative count reaches half the month.
    hist = s.groupBy("month", "lat").agg(F.count(F.lit(1)).alias("c"))
    from pyspark.sql.window import Window
    w = Window.partitionBy("month").orderBy("lat").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("cum", F.sum("c").over(w)).join(per.select("month", "n_spends"), "month")
    med = (cum.where(F.col("cum") * 2 >= F.col("n_spends"))
           .groupBy("month").agg(F.min("lat").alias("median_latency")))
    return per.join(med, "month").select("month", "n_spends", "same_block", "within_day",
                                         F.col("median_latency").cast("bigint").alias("median_latency"),
                                         F.col("max_latency").cast("bigint").alias("max_latency"),
                                         "value_weighted_mean")


def double_spends(led: Ledger) -> DataFrame:
    pos = F.struct("height", "tx_index", "vin")
    return (led.spends.groupBy("prev_height", "prev_tx_index", "prev_vout", "prev_txid")
            .agg(F.count(F.lit(1)).alias("n_spends"),
                 F.min_by("txid", pos).alias("first_spender"),
                 F.max_by("txid", pos).alias("last_spender"),
                 F.max("value").alias("value"))
            .where(F.col("n_spends") >= 2)
            .select("prev_txid", "prev_vout", "prev_height", "n_spends", "first_spender",
                    "last_spender", "value"))


def repeated_txids(led: Ledger) -> DataFrame:
    pos = F.struct("height", "tx_index")
    return (led.txs.groupBy("txid").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.min(pos).alias("f"), F.max(pos).alias("l"))
        .where(F.col("n_positions") >= 2)
        .select("txid", "n_positions", F.col("f.height").alias("first_height"),
                F.col("f.tx_index").alias("first_tx_index"), F.col("l.height").alias("last_height"),
                F.col("l.tx_index").alias("last_tx_index")))


def stale_block_report(led: Ledger) -> DataFrame:
    """Connected off-main blocks: height, time, distinct txids and those the main chain lacks.

    Stale blocks are few, so their hashes and then their txids are measured and broadcast
    (within the size bound) into scans of the big tables instead of shuffling those tables.
    """
    stale, seen = cut(led.blocks.where(F.col("height").isNotNull() & ~F.col("is_main"))
                      .select("block_hash", "height", "block_time"), F.count(F.lit(1)).alias("n"))
    stale_txs, seen_tx = cut(
        led.raw_txs.join(maybe_broadcast(stale.select("block_hash"), seen["n"], BROADCAST_ONCE_MAX_ROWS), "block_hash", "left_semi")
        .select("block_hash", "txid").distinct(), F.count(F.lit(1)).alias("n"))
    carried = (led.txs.select("txid")
               .join(maybe_broadcast(stale_txs.select("txid").distinct(), seen_tx["n"], BROADCAST_ONCE_MAX_ROWS), "txid", "left_semi")
               .distinct().withColumn("_main", F.lit(True)))
    per = (stale_txs.join(carried, "txid", "left")
           .groupBy("block_hash").agg(F.count(F.lit(1)).alias("n_tx"),
                                      F.count_if(F.col("_main").isNull()).alias("n_orphaned")))
    main_at = led.blocks.where("is_main").select("height", F.col("block_hash").alias("main_hash"))
    z = F.lit(0).cast("bigint")
    return (stale.join(per, "block_hash", "left").join(main_at, "height", "left")
            .select("block_hash", "height", "block_time", F.coalesce("n_tx", z).alias("n_tx"),
                    F.coalesce("n_orphaned", z).alias("n_orphaned"), "main_hash"))


def block_interval_stats(led: Ledger) -> DataFrame:
    main = led.blocks.where("is_main").select("block_hash", "prev_hash", "height", "block_time", "bits")
    parent = main.select(F.col("block_hash").alias("prev_hash"), F.col("block_time").alias("pt"))
    b = main.join(parent, "prev_hash", "left").withColumn(
        "interval", F.when(F.col("height") >= 1, F.col("block_time") - F.col("pt")))
    return b.groupBy(F.floor(F.col("height") / 2016).cast("bigint").alias("period")).agg(
        F.min("height").alias("first_height"), F.max("height").alias("last_height"),
        F.count(F.lit(1)).alias("n_blocks"),
        F.min_by("bits", "height").alias("bits"),
        F.avg("interval").alias("mean_interval"),
        F.min("interval").alias("min_interval"), F.max("interval").alias("max_interval"),
        F.count_if(F.col("interval") < 0).alias("n_backwards"))


def unresolved_inputs(led: Ledger) -> DataFrame:
    i = led.inputs.where(~F.col("is_coinbase")).select(
        "txid", "vin", "height", "tx_index", "prev_txid", "prev_vout")
    miss = i.join(led.spends.select("height", "tx_index", "vin"), ["height", "tx_index", "vin"], "left_anti")
    t = led.txs.select(F.col("txid").alias("t_txid"), F.col("height").alias("t_h"),
                       F.col("tx_index").alias("t_i"))
    found = (miss.join(t, (miss.prev_txid == t.t_txid) & earlier("t_h", "t_i", "height", "tx_index"))
             .select("height", "tx_index", "vin").distinct().withColumn("_has_tx", F.lit(True)))
    return (miss.join(found, ["height", "tx_index", "vin"], "left")
            .select("txid", "vin", "height", "tx_index", "prev_txid", "prev_vout",
                    F.when(F.col("_has_tx"), F.lit("missing_output")).otherwise(F.lit("missing_tx"))
                    .alias("reason")))


def tx_flow_edges(led: Ledger) -> DataFrame:
    return (led.payments.groupBy("prev_height", "prev_tx_index", "height", "tx_index")
            .agg(F.max("prev_txid").alias("prev_txid"), F.max("txid").alias("txid"),
                 F.sum("value").alias("value"), F.count(F.lit(1)).alias("n_inputs")))


def embedded_messages(led: Ledger) -> DataFrame:
    cb = coinbase_txs(led)
    text = F.regexp_replace(F.decode(F.col("coinbase_script"), "ISO-8859-1"), r"[^\x20-\x7E]", ".")
    return cb.select("txid", "height", F.lower(F.hex("coinbase_script")).alias("script_hex"),
                     text.alias("text")).withColumn("has_text", F.col("text").rlike("[A-Za-z0-9]{4}"))


def address_directory(outputs: DataFrame) -> DataFrame:
    return (outputs.where(F.col("address").isNotNull()).groupBy("address")
            .agg(F.count(F.lit(1)).alias("n_outputs")))
