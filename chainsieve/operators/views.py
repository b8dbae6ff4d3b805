"""Named views of the canonical ledger for users' own SQL and DataFrame analyses."""

from __future__ import annotations


from chainsieve.operators.ledger import Ledger

VIEW_NAMES = ("blocks", "transactions", "inputs", "outputs", "spends")


def register_views(led: Ledger, prefix: str = "") -> list[str]:
    """Register the ledger tables as temporary views and return their names.

    ``blocks`` has every distinct block with height and is_main; the others hold main-chain
    rows with their position (height, tx_index) and block_time. Hashes are binary; use
    ``lower(hex(col))`` for display.
    """
    tables = {
        "blocks": led.blocks,
        "transactions": led.txs,
        "inputs": led.inputs,
        "outputs": led.outputs,
        "spends": led.spends,
    }
    names = []
    for name, df in tables.items():
        view = f"{prefix}{name}"
        df.createOrReplaceTempView(view)
        names.append(view)
    return names
