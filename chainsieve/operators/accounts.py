"""Address accounting: movements, balances, statements and per-address reports.

A movement is one signed change of an address's holdings: a credit for every output paying
a solved address, a debit for every resolved spend of such an output. Chain order is
``(height, tx_index, side, io_index)`` with debits (side 0) before credits (side 1), so
every "first", "last" and "running" result below follows that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainsieve.functions.columns import base58, coins, utc_day
from chainsieve.operators.windows import rank_all, running_totals

CHAIN_ORDER = ["height", "tx_index", "side", "io_index"]


def chain_order_struct():
    return F.struct(*[F.col(c) for c in CHAIN_ORDER])


def address_movements(outputs: DataFrame, spends: DataFrame) -> DataFrame:
    """Credits and debits of solved addresses, one row per output or resolved spend."""
    credits = outputs.where(F.col("address").isNotNull()).select(
        "height", "tx_index", F.lit(1).alias("side"), F.col("vout").cast("bigint").alias("io_index"),
        "block_time", "txid", "address", F.col("value").alias("delta"),
        F.col("txid").alias("source_txid"), F.col("vout").cast("bigint").alias("source_vout"))
    debits = spends.where(F.col("address").isNotNull()).select(
        "height", "tx_index", F.lit(0).alias("side"), F.col("vin").cast("bigint").alias("io_index"),
        "block_time", "txid", "address", (-F.col("value")).alias("delta"),
        F.col("prev_txid").alias("source_txid"), F.col("prev_vout").cast("bigint").alias("source_vout"))
    return credits.unionByName(debits)


def before(df: DataFrame, before_height: int | None) -> DataFrame:
    """Rows strictly below a height; ``None`` keeps everything."""
    return df if before_height is None else df.where(F.col("height") < F.lit(before_height))


def address_balances(movements: DataFrame, before_height: int | None = None) -> DataFrame:
    """Per address: balance, n_in, n_out, last_in_time and last_out_time.

    ``n_in`` counts positive movements, ``n_out`` the rest (a zero-value credit is an out).
    Last times belong to the latest movement in chain order, not the greatest time.
    Partial aggregation runs map-side, so a hot address costs one row per task.
    """
    m = before(movements, before_height)
    inflow = F.col("delta") > 0
    # Every movement of one height carries that block's time, so the latest height decides
    # the time of the last movement; a fixed-width ordering keeps this a hash aggregation.
    h = F.col("height")
    return m.groupBy("address").agg(
        F.sum("delta").alias("balance"),
        F.count_if(inflow).alias("n_in"),
        F.count_if(~inflow).alias("n_out"),
        F.max_by("block_time", F.when(inflow, h)).alias("last_in_time"),
        F.max_by("block_time", F.when(~inflow, h)).alias("last_out_time"),
    )


def balance_summary(balances: DataFrame) -> DataFrame:
    return balances.agg(
        F.count(F.lit(1)).alias("n_addresses"),
        F.count_if(F.col("balance") > 0).alias("n_positive"),
        F.coalesce(F.sum(F.col("balance").cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))
        .alias("total_balance"),
        F.count_if(F.col("balance") < 0).alias("n_negative"),
    )


def balance_detail(movements: DataFrame) -> DataFrame:
    """Every movement with its 1-based sequence and running balance per address."""
    return running_totals(movements, ["address"], CHAIN_ORDER,
                          {"balance_after": F.col("delta")}, counts=["seq"])


def restrict(df: DataFrame, members: DataFrame, key: str = "address") -> DataFrame:
    """Rows whose ``key`` is in ``members`` (a one-column DataFrame of distinct keys)."""
    return df.join(members.select(key).distinct(), key, "left_semi")


def address_statement(movements: DataFrame, members: DataFrame) -> DataFrame:
    """Movements of an address set in chain order with the set's running balance."""
    m = restrict(movements, members)
    out = running_totals(m, [], CHAIN_ORDER, {"new_balance": F.col("delta")})
    return out.withColumn("old_balance", F.col("new_balance") - F.col("delta"))


def statement_csv_frame(statement: DataFrame) -> DataFrame:
    """Spreadsheet columns: day number, hex address and txid, coin amounts."""
    from chainsieve.functions.columns import hexs
    return statement.select(
        (F.floor(F.col("block_time") / 86400) + 25569).cast("bigint").alias("Time"),
        hexs("address").alias("Address"), hexs("txid").alias("TXId"),
        coins(F.col("delta")).alias("TXAmount"), coins(F.col("new_balance")).alias("NewBalance"),
        *CHAIN_ORDER)


def statement_totals(movements: DataFrame, list_members: DataFrame, list_ids: DataFrame) -> DataFrame:
    """Per list: set size, movement count, received, spent and balance (zeros when idle)."""
    sizes = list_members.groupBy("list_id").agg(F.count(F.lit(1)).alias("n_addresses"))
    moves = movements.select("address", "delta").join(list_members, "address")
    sums = moves.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("n_movements"),
        F.sum(F.when(F.col("delta") > 0, F.col("delta")).otherwise(0)).alias("received"),
        (-F.sum(F.when(F.col("delta") < 0, F.col("delta")).otherwise(0))).alias("spent"))
    out = list_ids.join(sizes, "list_id", "left").join(sums, "list_id", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "list_id",
        F.coalesce("n_addresses", z).alias("n_addresses"),
        F.coalesce("n_movements", z).alias("n_movements"),
        F.coalesce("received", z).alias("received"),
        F.coalesce("spent", z).alias("spent"),
    ).withColumn("balance", F.col("received") - F.col("spent"))


def address_transactions(movements: DataFrame, members: DataFrame) -> DataFrame:
    """Per tx touching the set: received, sent, net, balance after and addresses moved."""
    m = restrict(movements, members)
    per_tx = m.groupBy("height", "tx_index", "txid", "block_time").agg(
        F.sum(F.when(F.col("side") == 1, F.col("delta")).otherwise(0)).alias("received"),
        (-F.sum(F.when(F.col("side") == 0, F.col("delta")).otherwise(0))).alias("sent"),
        F.countDistinct("address").alias("n_addresses"))
    per_tx = per_tx.withColumn("net", F.col("received") - F.col("sent"))
    return running_totals(per_tx, [], ["height", "tx_index"], {"balance_after": F.col("net")})


def balance_history_daily(movements: DataFrame, members: DataFrame) -> DataFrame:
    """End-of-day balance per address and UTC day with a movement.

    The balance after a day is the running balance at that day's last movement in chain
    order; times can go backwards, so a day groups its blocks whatever their order.
    """
    m = restrict(movements, members).withColumn("day", utc_day("block_time"))
    run = running_totals(m, ["address"], CHAIN_ORDER, {"balance": F.col("delta")})
    return run.groupBy("address", "day").agg(
        F.count(F.lit(1)).alias("n_movements"),
        F.sum("delta").alias("delta"),
        F.max_by("balance", chain_order_struct()).alias("balance"))


def ranked_balances(balances: DataFrame, limit: int | None) -> DataFrame:
    """Balances by descending balance, then ascending address, with 1-based rank.

    With a limit the plan is a top-k (``TakeOrderedAndProject``), never a full sort.
    """
    ordered = balances.orderBy(F.col("balance").desc(), F.col("address").asc())
    if limit is not None:
        top = ordered.limit(limit)
        w = Window.orderBy(F.col("balance").desc(), F.col("address").asc())
        return top.withColumn("rank", F.row_number().over(w).cast("int"))
    return rank_all(balances, [F.col("balance").desc(), F.col("address").asc()])


def top_balances(balances: DataFrame, limit: int) -> DataFrame:
    top = ranked_balances(balances, limit)
    return top.select("rank", "address", base58(F.col("address")).alias("base58"), "balance",
                      coins(F.col("balance")).alias("balance_coins"), "n_in", "n_out")


def activity_span(movements: DataFrame) -> DataFrame:
    # Movements of one height share its block time, so height alone orders first and last.
    return movements.groupBy("address").agg(
        F.min("height").alias("first_height"),
        F.max("height").alias("last_height"),
        F.min_by("block_time", "height").alias("first_time"),
        F.max_by("block_time", "height").alias("last_time"),
        F.countDistinct("height", "tx_index").alias("n_txs"),
        F.sum(F.when(F.col("delta") > 0, F.col("delta")).otherwise(0)).alias("received"),
        (-F.sum(F.when(F.col("delta") < 0, F.col("delta")).otherwise(0))).alias("spent"))


def list_holdings(movements: DataFrame, members: DataFrame, version: int = 0, unit: int = 100_000_000) -> DataFrame:
    """Balance and activity of every listed address that ever moved value, per list.

    ``members`` holds distinct ``(list_id, address)`` pairs. Addresses are printed with the
    coin's ``version`` byte and balances in coins of ``unit`` base units. An address whose
    balance is zero stays; one without movements gives no row.
    """
    held = address_balances(restrict(movements, members))
    printed = held.withColumn("base58", base58(F.col("address"), version))
    # Eight decimals hold every unit of a coin exactly.
    coin_balance = (F.col("balance").cast("decimal(20,0)") * F.lit(100_000_000 // unit).cast("decimal(9,0)"))
    return members.join(printed, "address").select(
        "list_id", "address", "base58",
        (coin_balance.cast("decimal(28,0)") * F.lit("0.00000001").cast("decimal(9,8)")).cast("decimal(28,8)").alias("balance"),
        "n_in", "n_out", "last_in_time", "last_out_time")
