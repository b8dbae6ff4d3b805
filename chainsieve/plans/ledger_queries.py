"""Named queries over a stored ledger folder (block_headers, ledger_txs, tx_inputs,
tx_outputs, address_lists, txid_lists as Parquet).

Each function takes ``(spark, folder)`` and returns a DataFrame with hashes and addresses
as lower-case hex. Parameters default to the values documented on each function; the
underlying operators in :mod:`chainsieve.operators` take them explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainsieve.functions.columns import base58, hexs, type_label, utc_day
from chainsieve.operators import accounts, entities, graph, reports, supply
from chainsieve.operators import taint as taint_ops
from chainsieve.operators.distance import distances
from chainsieve.operators.ledger import Ledger, ledger_for
from chainsieve.session import ensure_package
from chainsieve.sources import lists
from chainsieve.sources.blockfiles import coin_profile


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def movements_of(led: Ledger) -> DataFrame:
    return accounts.address_movements(led.outputs, led.spends)


def _smallest(df: DataFrame, col: str):
    return df.agg(F.min(col)).collect()[0][0]


def _half_tip(led: Ledger) -> int:
    return led.tip_height // 2


# -- chain --------------------------------------------------------------------------------

def block_heights(spark: SparkSession, folder: str) -> DataFrame:
    """Height of every distinct stored block; NULL when an ancestor is missing."""
    b = ledger_for(spark, folder).blocks
    return b.select(hexs("block_hash").alias("block_hash"), hexs("prev_hash").alias("prev_hash"), "height")


def main_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct block with height, main-chain flag and block time."""
    b = ledger_for(spark, folder).blocks
    return b.select(hexs("block_hash").alias("block_hash"), "height", "is_main", "block_time")


def ledger_before(spark: SparkSession, folder: str, before_height: int | None = None) -> DataFrame:
    """Main-chain txs below ``before_height`` (default: half the tip height)."""
    led = ledger_for(spark, folder)
    h = _half_tip(led) if before_height is None else before_height
    return (accounts.before(led.txs, h)
            .select(hexs("txid").alias("txid"), "height", "tx_index", "block_time", "version",
                    "lock_time", "size"))


def coinbase_txs(spark: SparkSession, folder: str) -> DataFrame:
    """Reward txs of the main chain, flagging those with more than one input."""
    cb = reports.coinbase_txs(ledger_for(spark, folder))
    return cb.select(hexs("txid").alias("txid"), "height", "tx_index", "n_inputs", "multi_input",
                     "value_out", hexs("coinbase_script").alias("coinbase_script"))


def resolve_spends(spark: SparkSession, folder: str) -> DataFrame:
    """Each resolved non-coinbase input with the output it spends."""
    s = ledger_for(spark, folder).spends
    return s.select(hexs("txid").alias("txid"), "vin", "height", "tx_index",
                    hexs("prev_txid").alias("prev_txid"), "prev_vout", "prev_height", "prev_tx_index",
                    "value", "script_type", hexs("address").alias("address"))


def unresolved_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Main-chain inputs whose upstream tx or output index cannot be found."""
    u = reports.unresolved_inputs(ledger_for(spark, folder))
    return u.select(hexs("txid").alias("txid"), "vin", "height", "tx_index",
                    hexs("prev_txid").alias("prev_txid"), "prev_vout", "reason")


def classify_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Every main-chain output with script type, type label and receiving address."""
    o = ledger_for(spark, folder).outputs
    return o.select(hexs("txid").alias("txid"), "vout", "height", "tx_index", "value", "script_type",
                    type_label(F.col("script_type")).alias("type_label"), hexs("address").alias("address"))


# -- accounts -----------------------------------------------------------------------------

def _movements_hex(m: DataFrame) -> DataFrame:
    return m.select("height", "tx_index", "side", "io_index", "block_time", hexs("txid").alias("txid"),
                    hexs("address").alias("address"), "delta", hexs("source_txid").alias("source_txid"),
                    "source_vout")


def address_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Signed credits and debits of every solved address, in chain order."""
    return _movements_hex(movements_of(ledger_for(spark, folder)))


def _balances_hex(b: DataFrame) -> DataFrame:
    return b.select(hexs("address").alias("address"), "balance", "n_in", "n_out", "last_in_time",
                    "last_out_time")


def address_balances(spark: SparkSession, folder: str, before_height: int | None = None) -> DataFrame:
    """Balances and counts per address below ``before_height`` (default: no cut-off)."""
    led = ledger_for(spark, folder)
    return _balances_hex(accounts.address_balances(movements_of(led), before_height))


def balance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses with movements, positive and negative balances, and their total."""
    led = ledger_for(spark, folder)
    return accounts.balance_summary(accounts.address_balances(movements_of(led)))


def balance_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every movement of every address with its sequence number and running balance."""
    d = accounts.balance_detail(movements_of(ledger_for(spark, folder)))
    return d.select(hexs("address").alias("address"), F.col("seq").cast("bigint").alias("seq"),
                    "height", "tx_index", "side", "io_index", hexs("txid").alias("txid"),
                    hexs("source_txid").alias("source_txid"), "source_vout", "delta", "balance_after")


def unspent_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Main-chain outputs that no main-chain input spends."""
    u = reports.unspent_outputs(ledger_for(spark, folder))
    return u.select(hexs("txid").alias("txid"), "vout", "height", "tx_index", "value", "script_type",
                    hexs("address").alias("address"))


def top_balances(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """The ``limit`` largest balances at the tip with Base58Check forms."""
    led = ledger_for(spark, folder)
    t = accounts.top_balances(accounts.address_balances(movements_of(led)), limit)
    return t.select("rank", hexs("address").alias("address"), "base58", "balance", "balance_coins",
                    "n_in", "n_out")


def _list_members(spark: SparkSession, folder: str, list_id: str | None, smallest: bool = True):
    lines = _table(spark, folder, "address_lists")
    if list_id is None and smallest:
        list_id = _smallest(lines, "list_id")
    return lists.list_members(lines, list_id), list_id


def address_statement(spark: SparkSession, folder: str, list_id: str | None = None) -> DataFrame:
    """Movements of one address list's set with the set's running balance (default: the
    smallest list_id)."""
    members, _ = _list_members(spark, folder, list_id)
    s = accounts.address_statement(movements_of(ledger_for(spark, folder)), members)
    return s.select("height", "tx_index", "side", "io_index", "block_time", hexs("txid").alias("txid"),
                    hexs("address").alias("address"), "delta", "old_balance", "new_balance")


def statement_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per address list: set size, movements, received, spent, balance."""
    lines = _table(spark, folder, "address_lists")
    members = lists.list_members(lines)
    ids = lines.select("list_id").distinct()
    return accounts.statement_totals(movements_of(ledger_for(spark, folder)), members, ids)


def list_holdings(spark: SparkSession, folder: str, lines: DataFrame | None = None, coin: str = "bitcoin") -> DataFrame:
    """Holdings of all addresses in users' lists (default: the stored lists), read and printed
    in the address form and unit of ``coin``."""
    profile = coin_profile(coin)
    lines = _table(spark, folder, "address_lists") if lines is None else lines
    members = lists.list_members(lines, version=profile.address_version)
    h = accounts.list_holdings(movements_of(ledger_for(spark, folder)), members, profile.address_version, profile.unit)
    return h.select(F.lit(profile.name).alias("coin"), "list_id", hexs("address").alias("address"), "base58", "balance",
                    "n_in", "n_out", "last_in_time", "last_out_time")


def address_transactions(spark: SparkSession, folder: str, list_id: str | None = None) -> DataFrame:
    """Per tx touching a list's set: received, sent, net, balance after, addresses moved."""
    members, _ = _list_members(spark, folder, list_id)
    t = accounts.address_transactions(movements_of(ledger_for(spark, folder)), members)
    return t.select(hexs("txid").alias("txid"), "height", "tx_index", "block_time", "received", "sent",
                    "net", "balance_after", "n_addresses")


def balance_history_daily(spark: SparkSession, folder: str, list_id: str | None = None) -> DataFrame:
    """End-of-day balance per address of a list and day with a movement."""
    members, _ = _list_members(spark, folder, list_id)
    h = accounts.balance_history_daily(movements_of(ledger_for(spark, folder)), members)
    return h.select(hexs("address").alias("address"), "day", "n_movements", "delta", "balance")


def address_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last movement of every address, tx count, received and spent."""
    a = accounts.activity_span(movements_of(ledger_for(spark, folder)))
    return a.select(hexs("address").alias("address"), "first_height", "last_height", "first_time",
                    "last_time", "n_txs", "received", "spent")


def rich_list_changes(spark: SparkSession, folder: str, limit: int = 100,
                      then_height: int | None = None) -> DataFrame:
    """How the top ``limit`` balances changed between ``then_height`` (default: half the tip
    height) and the tip."""
    led = ledger_for(spark, folder)
    h = _half_tip(led) if then_height is None else then_height
    m = movements_of(led)
    now = accounts.address_balances(m).select("address", F.col("balance").alias("balance_now"))
    then = accounts.address_balances(m, h).select("address", F.col("balance").alias("balance_then"))
    top_now = accounts.ranked_balances(now.withColumnRenamed("balance_now", "balance"), limit) \
        .select("address", F.col("rank").alias("rank_now"))
    top_then = accounts.ranked_balances(then.withColumnRenamed("balance_then", "balance"), limit) \
        .select("address", F.col("rank").alias("rank_then"))
    addrs = top_now.select("address").union(top_then.select("address")).distinct()
    z = F.lit(0).cast("bigint")
    out = (addrs.join(top_now, "address", "left").join(top_then, "address", "left")
           .join(now, "address", "left").join(then, "address", "left")
           .select("address", "rank_now", "rank_then", F.coalesce("balance_now", z).alias("balance_now"),
                   F.coalesce("balance_then", z).alias("balance_then")))
    return out.select(hexs("address").alias("address"), "rank_now", "rank_then", "balance_now",
                      "balance_then", (F.col("balance_now") - F.col("balance_then")).alias("change"))


def address_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses by number of credits received, with value and the busiest address per bucket."""
    led = ledger_for(spark, folder)
    r = reports.address_reuse(led, movements_of(led))
    return r.select("bucket", "n_addresses", "value_received", hexs("top_address").alias("top_address"))


def utxo_snapshot(spark: SparkSession, folder: str, at_height: int | None = None) -> DataFrame:
    """Unspent outputs just before ``at_height`` (default: half the tip height)."""
    led = ledger_for(spark, folder)
    h = _half_tip(led) if at_height is None else at_height
    u = reports.unspent_outputs(led, h)
    return u.select(hexs("txid").alias("txid"), "vout", "height", "tx_index", "value", "script_type",
                    hexs("address").alias("address"))


# -- blocks and transactions --------------------------------------------------------------

def chain_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the stored chain."""
    return reports.chain_stats(ledger_for(spark, folder))


def block_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Per main-chain block with a coinbase: subsidy, total claimed and fees."""
    r = reports.block_rewards(ledger_for(spark, folder))
    return r.select("height", hexs("block_hash").alias("block_hash"), "subsidy", "total", "fees")


def reward_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Every coinbase output with address, Base58, script type and public key."""
    led = ledger_for(spark, folder)
    outs = reports.coinbase_outputs(led)
    keys = reports.payout_pubkeys(outs).select("height", "tx_index", "vout", "pubkey")
    o = outs.join(keys, ["height", "tx_index", "vout"], "left")
    return o.select("height", hexs("txid").alias("txid"), "vout", "value", "script_type",
                    hexs("address").alias("address"), base58(F.col("address")).alias("base58"),
                    hexs("pubkey").alias("pubkey"),
                    (F.col("address").isNull() & (F.col("value") > 0)).alias("flagged"))


def pristine_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Main-chain coinbases none of whose outputs was ever spent."""
    p = reports.pristine_blocks(ledger_for(spark, folder))
    return p.select("height", "block_time", hexs("txid").alias("txid"), "value_out")


def transaction_details(spark: SparkSession, folder: str, list_id: str | None = None) -> DataFrame:
    """Details of the txs named by a txid list (default: the smallest list_id)."""
    lines = _table(spark, folder, "txid_lists")
    if list_id is None:
        list_id = _smallest(lines, "list_id")
    ids = lists.read_txid_list(lines.where(F.col("list_id") == list_id))
    d = reports.transaction_details(ledger_for(spark, folder), ids)
    return d.withColumn("txid", hexs("txid"))


def tx_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Fee and fee rate of every non-coinbase main-chain tx."""
    f = reports.tx_fees(ledger_for(spark, folder))
    return f.select(hexs("txid").alias("txid"), "height", "tx_index", "value_in", "value_out", "fee",
                    "size", "fee_per_byte")


def transaction_io(spark: SparkSession, folder: str) -> DataFrame:
    """Every input and output of the txs named by any txid list, with both scripts of each spend."""
    ids = lists.read_txid_list(_table(spark, folder, "txid_lists"))
    t = supply.transaction_io(ledger_for(spark, folder), ids)
    return t.select(*[hexs(c).alias(c) if c in ("txid", "address", "script", "prev_txid", "spent_script") else c
                      for c in ("txid", "height", "tx_index", "side", "io_index", "value", "script_type", "address",
                                "script", "prev_txid", "prev_vout", "spent_script")])


def supply_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Coin supply after every main-chain block against what the subsidy schedule allows."""
    return supply.supply_audit(ledger_for(spark, folder))


def mining_income(spark: SparkSession, folder: str) -> DataFrame:
    """Income and share of every rewarded address per month, best earners first."""
    return supply.mining_income(ledger_for(spark, folder)).withColumn("address", hexs("address"))


def fee_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per main-chain block: claimed reward beyond the subsidy against the fees paid."""
    return reports.fee_reconciliation(ledger_for(spark, folder))


def daily_chain_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: blocks, txs, outputs, volume, active and new addresses."""
    led = ledger_for(spark, folder)
    return reports.daily_chain_activity(led, movements_of(led))


def script_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Outputs, value, zero-value and spent outputs per script type and month."""
    return reports.script_type_summary(ledger_for(spark, folder))


def largest_transactions(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """The ``limit`` non-coinbase txs moving the most value."""
    t = reports.largest_transactions(ledger_for(spark, folder), limit)
    return t.withColumn("txid", hexs("txid"))


def utxo_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Unspent value at the tip by age bucket in blocks."""
    return reports.utxo_age_profile(ledger_for(spark, folder))


def coin_days_destroyed(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: spends, value spent and coin-days destroyed."""
    return reports.coin_days_destroyed(ledger_for(spark, folder))


def dormant_outputs(spark: SparkSession, folder: str, min_age: int | None = None) -> DataFrame:
    """Unspent non-zero outputs at least ``min_age`` blocks old (default: half the tip height)."""
    led = ledger_for(spark, folder)
    a = _half_tip(led) if min_age is None else min_age
    d = reports.dormant_outputs(led, a)
    return d.select(hexs("txid").alias("txid"), "vout", "height", "value", hexs("address").alias("address"),
                    "age")


def spend_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks between creation and spending of outputs, per spend month."""
    return reports.spend_latency(ledger_for(spark, folder))


def double_spends(spark: SparkSession, folder: str) -> DataFrame:
    """Outputs spent by more than one main-chain input."""
    d = reports.double_spends(ledger_for(spark, folder))
    return d.select(hexs("prev_txid").alias("prev_txid"), "prev_vout", "prev_height", "n_spends",
                    hexs("first_spender").alias("first_spender"), hexs("last_spender").alias("last_spender"),
                    "value")


def repeated_txids(spark: SparkSession, folder: str) -> DataFrame:
    """Txids used at more than one main-chain position."""
    r = reports.repeated_txids(ledger_for(spark, folder))
    return r.withColumn("txid", hexs("txid"))


def stale_block_report(spark: SparkSession, folder: str) -> DataFrame:
    """Connected off-main blocks with their height and transactions the main chain lacks."""
    s = reports.stale_block_report(ledger_for(spark, folder))
    return s.select(hexs("block_hash").alias("block_hash"), "height", "block_time", "n_tx", "n_orphaned",
                    hexs("main_hash").alias("main_hash"))


def block_interval_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Block spacing per difficulty period of the main chain."""
    return reports.block_interval_stats(ledger_for(spark, folder))


def tx_flow_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Value-weighted funding links between transactions."""
    t = reports.tx_flow_edges(ledger_for(spark, folder))
    return t.select("prev_height", "prev_tx_index", "height", "tx_index", hexs("prev_txid").alias("prev_txid"),
                    hexs("txid").alias("txid"), "value", "n_inputs")


def embedded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Hex and printable-text views of every main-chain coinbase script."""
    e = reports.embedded_messages(ledger_for(spark, folder))
    return e.withColumn("txid", hexs("txid"))


def payout_pubkeys(spark: SparkSession, folder: str) -> DataFrame:
    """Full public keys of pay-to-key outputs, NULL off the curve."""
    p = reports.payout_pubkeys(ledger_for(spark, folder).outputs)
    return p.select(hexs("txid").alias("txid"), "vout", "height", "script_type", hexs("pubkey").alias("pubkey"),
                    "on_curve")


def address_directory(spark: SparkSession, folder: str, version: int = 0) -> DataFrame:
    """Every distinct solved address with hex and Base58Check forms."""
    d = reports.address_directory(ledger_for(spark, folder).outputs)
    return d.select(hexs("address").alias("address"), base58(F.col("address"), version).alias("base58"),
                    "n_outputs")


def read_address_list(spark: SparkSession, folder: str) -> DataFrame:
    """Address list lines normalised to hashes with a checksum verdict."""
    r = lists.read_address_list(_table(spark, folder, "address_lists"))
    return r.select("list_id", "line_no", "line", hexs("address").alias("address"), "ok")


def read_txid_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct txids per list from lines starting with 64 hex digits."""
    r = lists.read_txid_list(_table(spark, folder, "txid_lists"))
    return r.select("list_id", hexs("txid").alias("txid"), "first_line", "n_lines")


# -- graph --------------------------------------------------------------------------------

def payment_edges(spark: SparkSession, folder: str, before_height: int | None = None) -> DataFrame:
    """Distinct payer-to-payee pairs with their first position (default: no cut-off)."""
    led = ledger_for(spark, folder)
    e = graph.payment_edges(led.payments, led.outputs, before_height)
    return e.select(hexs("src").alias("src"), hexs("dst").alias("dst"), "first_height", "first_tx_index",
                    "first_vin", "first_vout", "n_txs")


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses seen, sending addresses, edges and vertices of the payment graph."""
    led = ledger_for(spark, folder)
    e = graph.payment_edges(led.payments, led.outputs)
    paid = led.outputs.join(led.coinbase_positions, ["height", "tx_index"], "left_anti")
    return graph.graph_summary(led.payments, paid, e)


def first_edges(spark: SparkSession, folder: str, limit: int = 1000) -> DataFrame:
    """The first ``limit`` distinct payment edges in order of first appearance."""
    from pyspark.sql.window import Window
    led = ledger_for(spark, folder)
    order = ["first_height", "first_tx_index", "first_vin", "first_vout"]
    top = graph.payment_edges(led.payments, led.outputs).orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("bigint").alias("seq"), hexs("src").alias("src"),
                      hexs("dst").alias("dst"), "first_height", "first_tx_index")


def cospend_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Star links among the input addresses of each tx, centred on the smallest."""
    c = graph.cospend_edges(ledger_for(spark, folder).payments)
    return c.select(hexs("address").alias("address"), hexs("centre").alias("centre"), "n_txs")


def _clusters(led: Ledger) -> DataFrame:
    if "clusters" not in led._cache:  # computing them runs jobs
        led._keep("clusters", graph.address_clusters(led.payments))
    return led._cache["clusters"]


def address_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Co-spend components: every spending address with its cluster id and size."""
    c = _clusters(ledger_for(spark, folder))
    return c.select(hexs("address").alias("address"), hexs("cluster_id").alias("cluster_id"), "cluster_size")


def address_closure(spark: SparkSession, folder: str) -> DataFrame:
    """For every list and seed address, all addresses of the seed's cluster."""
    seeds = lists.list_members(_table(spark, folder, "address_lists"))
    c = graph.address_closure(_clusters(ledger_for(spark, folder)), seeds)
    return c.select("list_id", hexs("seed").alias("seed"), hexs("address").alias("address"), "cluster_size")


def payment_distance(spark: SparkSession, folder: str, list_id: str | None = None) -> DataFrame:
    """Fewest payments from an address list to every address that its money can have reached
    (default: the smallest list_id), and the smallest listed address that near."""
    led = ledger_for(spark, folder)
    seeds, _ = _list_members(spark, folder, list_id)
    d = distances(graph.payment_edges(led.payments, led.outputs), seeds)
    return d.select(hexs("address").alias("address"), "hops", hexs("seed").alias("seed"))


def entity_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Value moved between owners, each co-spending cluster counting as one; change left out."""
    led = ledger_for(spark, folder)
    p = entities.entity_payments(entities.payments(led, _clusters(led)))
    return p.withColumn("payer", hexs("payer")).withColumn("payee", hexs("payee"))


def named_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Payments between the parties that users' address labels name, per month."""
    led = ledger_for(spark, folder)
    lines = _table(spark, folder, "address_lists")
    listed = lists.read_address_list(lines, keep=["label"]).where("ok").select("address", "label")
    names = entities.entity_names(_clusters(led), listed)
    return entities.named_flows(entities.payments(led, _clusters(led)), names)


def cluster_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Total balance per co-spend cluster, ranked by balance."""
    from chainsieve.operators.windows import rank_all
    led = ledger_for(spark, folder)
    bal = accounts.address_balances(movements_of(led)).select("address", "balance")
    c = _clusters(led).select("address", "cluster_id")
    per = (bal.join(c, "address", "left")
           .withColumn("cluster_id", F.coalesce("cluster_id", "address"))
           .groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_addresses"),
                                      F.count_if(F.col("balance") > 0).alias("n_positive"),
                                      F.sum("balance").alias("balance")))
    ranked = rank_all(per, [F.col("balance").desc(), F.col("cluster_id").asc()])
    return ranked.select(hexs("cluster_id").alias("cluster_id"), "n_addresses", "n_positive", "balance",
                         F.col("rank").cast("bigint").alias("rank"))


def _txid_sources(spark: SparkSession, folder: str, led: Ledger, list_id: str | None) -> DataFrame:
    lines = _table(spark, folder, "txid_lists")
    if list_id is None:
        list_id = _smallest(lines, "list_id")
    ids = lists.read_txid_list(lines.where(F.col("list_id") == list_id)).select("txid")
    return led.txs.join(ids, "txid", "left_semi").select("height", "tx_index")


def taint(spark: SparkSession, folder: str, list_id: str | None = None) -> DataFrame:
    """Taint of every tx reached from a txid list's txs (default: the smallest list_id)."""
    led = ledger_for(spark, folder)
    t = taint_ops.taint(led.payments, _txid_sources(spark, folder, led, list_id))
    t = t.where(F.col("taint") > taint_ops.TAINT_FLOOR)
    return taint_ops.with_txids(t, led.txs).select(hexs("txid").alias("txid"), "height", "tx_index", "taint")


def _busiest(movements: DataFrame, side: int) -> bytes | None:
    row = (movements.where(F.col("side") == side).groupBy("address").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("address").asc()).limit(1).collect())
    return bytes(row[0]["address"]) if row else None


def cluster_taint(spark: SparkSession, folder: str, src_address: str | None = None,
                  dst_address: str | None = None) -> DataFrame:
    """Taint reaching ``dst_address`` from ``src_address``'s cluster (hex; defaults: the
    address with most debits and the address with most credits)."""
    led = ledger_for(spark, folder)
    m = movements_of(led)
    src = bytes.fromhex(src_address) if src_address else _busiest(m, 0)
    dst = bytes.fromhex(dst_address) if dst_address else _busiest(m, 1)
    seed = spark.createDataFrame([("s", src)], "list_id string, address binary")
    members = graph.address_closure(_clusters(led), seed).select("address")
    t = taint_ops.cluster_taint(m, led.payments, led.txs, members, dst)
    return t.select("kind", hexs("txid").alias("txid"), "height", "tx_index", "taint")


def watchlist_exposure(spark: SparkSession, folder: str, txid_list_id: str | None = None) -> DataFrame:
    """Per address list: value received from txs tainted by a txid list."""
    led = ledger_for(spark, folder)
    t = taint_ops.taint(led.payments, _txid_sources(spark, folder, led, txid_list_id))
    lines = _table(spark, folder, "address_lists")
    members = lists.list_members(lines)
    return taint_ops.watchlist_exposure(movements_of(led), t, members, lines.select("list_id").distinct())


def hub_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Daily value into and out of the address with most credits."""
    led = ledger_for(spark, folder)
    m = movements_of(led)
    hub = _busiest(m, 1)
    hm = m.where(F.col("address") == F.lit(hub)).withColumn("day", utc_day("block_time"))
    per = hm.groupBy("day").agg(
        F.count_if(F.col("side") == 1).alias("n_in"),
        F.coalesce(F.sum(F.when(F.col("side") == 1, F.col("delta"))), F.lit(0).cast("bigint")).alias("value_in"),
        F.count_if(F.col("side") == 0).alias("n_out"),
        F.coalesce(-F.sum(F.when(F.col("side") == 0, F.col("delta"))), F.lit(0).cast("bigint")).alias("value_out"))
    # Counterparties: other input addresses of txs crediting the hub, other output
    # addresses of txs debiting it.
    in_tx = hm.where(F.col("side") == 1).select("height", "tx_index", "day").distinct()
    out_tx = hm.where(F.col("side") == 0).select("height", "tx_index", "day").distinct()
    payers = led.spends.select("height", "tx_index", "address").join(in_tx, ["height", "tx_index"])
    payees = led.outputs.select("height", "tx_index", "address").join(out_tx, ["height", "tx_index"])
    cp = (payers.unionByName(payees)
          .where(F.col("address").isNotNull() & (F.col("address") != F.lit(hub)))
          .groupBy("day").agg(F.countDistinct("address").alias("n_counterparties")))
    return (per.join(cp, "day", "left")
            .select("day", "n_in", "value_in", "n_out", "value_out",
                    (F.col("value_in") - F.col("value_out")).alias("net"),
                    F.coalesce("n_counterparties", F.lit(0).cast("bigint")).alias("n_counterparties")))


def approx_daily_active_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active addresses per UTC day (HyperLogLog sketch of 2**14 registers)."""
    led = ledger_for(spark, folder)
    m = movements_of(led).withColumn("day", utc_day("block_time"))
    days = led.blocks.where("is_main").select(utc_day("block_time").alias("day")).distinct()
    est = m.groupBy("day").agg(F.hll_sketch_estimate(F.hll_sketch_agg("address", 14)).alias("approx_active"))
    return (days.join(est, "day", "left")
            .select("day", F.coalesce("approx_active", F.lit(0).cast("bigint")).alias("approx_active")))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of output values per script type."""
    o = ledger_for(spark, folder).outputs
    qs = [0.5, 0.9, 0.99]
    per = o.groupBy("script_type").agg(
        F.percentile_approx("value", qs, 10000).alias("v"), F.count(F.lit(1)).alias("n_outputs"))
    return per.select("script_type", F.posexplode("v").alias("i", "value_q"), "n_outputs").select(
        "script_type", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value_q").cast("bigint").alias("value_q"), "n_outputs")


def approx_top_receivers(spark: SparkSession, folder: str, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """Addresses receiving the most outputs, found in one pass with bounded memory.

    Tasks keep a frequent-items sketch of at most ``tracked`` addresses each, and sketches are
    merged. An estimate is never below the true count, and with 10,000 tracked addresses it is
    above it by less than a thousandth of all credits.
    """
    credits = movements_of(ledger_for(spark, folder)).where("side = 1").select(hexs("address").alias("address"))
    top = credits.agg(F.expr(f"approx_top_k(address, {int(k)}, {int(tracked)})").alias("found"))
    order = F.array_sort(F.transform("found", lambda f: F.struct(-f["count"], f["item"].alias("address"))))
    return top.select(F.posexplode(order)).select(
        (F.col("pos") + 1).alias("rank"), "col.address", (-F.col("col.col1")).alias("est"))


def write_statement_csv(spark: SparkSession, folder: str, out_dir: str | None = None,
                        list_id: str | None = None) -> DataFrame:
    """Write a list's statement as one CSV file with a header and read it back."""
    from chainsieve.sources import sinks
    from chainsieve.session import work_path
    members, _ = _list_members(spark, folder, list_id)
    st = accounts.address_statement(movements_of(ledger_for(spark, folder)), members)
    path = out_dir or work_path(spark, "statement-csv")
    sinks.write_statement_csv(accounts.statement_csv_frame(st), path)
    schema = "Time bigint, Address string, TXId string, TXAmount decimal(20,8), NewBalance decimal(20,8)"
    return spark.read.csv(path, header=True, schema=schema)


def ledger_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register blocks, txs, inputs, outputs and spends as temporary views and return a
    per-view row count computed through SQL over them."""
    from chainsieve.operators.views import register_views
    names = register_views(ledger_for(spark, folder))
    q = " UNION ALL ".join(f"SELECT '{n}' AS view, COUNT(*) AS n_rows FROM {n}" for n in names)
    return spark.sql(q)


def validate_ledger(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every structural defect of the stored ledger, one finding per row. Unresolved inputs
    and unconnected blocks are also written apart from the clean tables, under
    ``quarantine_dir`` (default: a fresh folder in the shared work folder)."""
    from chainsieve.operators.validation import quarantine, validate
    from chainsieve.session import work_path
    led = ledger_for(spark, folder)
    quarantine(led, quarantine_dir or work_path(spark, "quarantine"))
    return validate(led)


def fee_rate_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per main-chain block: how many non-coinbase txs have a known fee, and the 10th, 50th
    and 90th percentile of their fee per byte (exact percentiles, interpolated)."""
    f = reports.tx_fees(ledger_for(spark, folder)).where(F.col("fee_per_byte").isNotNull())
    return f.groupBy("height").agg(
        F.count(F.lit(1)).alias("n_txs"),
        F.percentile("fee_per_byte", 0.1).alias("p10"),
        F.percentile("fee_per_byte", 0.5).alias("p50"),
        F.percentile("fee_per_byte", 0.9).alias("p90"))


def address_first_funding(spark: SparkSession, folder: str) -> DataFrame:
    """For every address, the first transaction that paid it (chain order), that payment's
    value, and the smallest solved input address of that transaction (NULL for coinbase or
    unsolved inputs)."""
    led = ledger_for(spark, folder)
    credits = movements_of(led).where(F.col("side") == 1)
    first = credits.groupBy("address").agg(
        F.min(F.struct("height", "tx_index", "io_index", "txid", "delta")).alias("f"))
    payer = (led.spends.where(F.col("address").isNotNull())
             .groupBy("height", "tx_index").agg(F.min("address").alias("funder")))
    out = (first.select("address", "f.height", "f.tx_index", "f.txid", F.col("f.delta").alias("value"))
           .join(payer, ["height", "tx_index"], "left"))
    return out.select(hexs("address").alias("address"), hexs("txid").alias("txid"), "height", "tx_index",
                      "value", hexs("funder").alias("funder"))
