"""Structural checks of a stored ledger, one finding per row, plus quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.functions.columns import hexs
from chainsieve.operators import reports
from chainsieve.operators.ledger import Ledger


def validate(led: Ledger) -> DataFrame:
    """Findings ``(kind, subject, detail)``; duplicate findings collapse to one row."""
    z = F.lit(0).cast("bigint")
    twice = (led.raw_headers.groupBy("block_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select(F.lit("block_stored_twice").alias("kind"), hexs("block_hash").alias("subject"),
                     F.col("n").alias("detail")))
    unconnected = (led.blocks.where(F.col("height").isNull())
                   .select(F.lit("unconnected_block").alias("kind"), hexs("block_hash").alias("subject"),
                           z.alias("detail")))
    off_main = (led.blocks.where(F.col("height").isNotNull() & ~F.col("is_main"))
                .select(F.lit("off_main_block").alias("kind"), hexs("block_hash").alias("subject"),
                        z.alias("detail")))
    cols = led.raw_txs.columns
    repeated = (led.raw_txs.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                .select(F.lit("repeated_row").alias("kind"), hexs("txid").alias("subject"),
                        F.col("n").alias("detail")))
    reused = (reports.repeated_txids(led)
              .select(F.lit("txid_reused").alias("kind"), hexs("txid").alias("subject"),
                      F.col("n_positions").alias("detail")))
    multi = (reports.coinbase_txs(led).where("multi_input")
             .select(F.lit("multi_input_coinbase").alias("kind"), hexs("txid").alias("subject"),
                     F.col("n_inputs").cast("bigint").alias("detail")))
    unresolved = (reports.unresolved_inputs(led)
                  .select(F.lit("unresolved_input").alias("kind"), hexs("txid").alias("subject"),
                          F.col("vin").cast("bigint").alias("detail")))
    doubles = (reports.double_spends(led)
               .select(F.lit("double_spend").alias("kind"), hexs("prev_txid").alias("subject"),
                       F.col("prev_vout").alias("detail")))
    known = led.raw_headers.select("block_hash").distinct()
    orphan_tx = (led.raw_txs.join(known, "block_hash", "left_anti")
                 .select(F.lit("tx_without_block").alias("kind"), hexs("txid").alias("subject"),
                         z.alias("detail")))
    parts = [twice, unconnected, off_main, repeated, reused, multi, unresolved, doubles, orphan_tx]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def quarantine(led: Ledger, path: str) -> dict[str, str]:
    """Write unresolved inputs and unconnected blocks apart from the clean tables."""
    from chainsieve.sources.sinks import write_tables
    return write_tables({
        "unresolved_inputs": reports.unresolved_inputs(led),
        "unconnected_blocks": led.blocks.where(F.col("height").isNull()),
    }, path)
