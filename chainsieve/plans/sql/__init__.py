"""DuckDB SQL that states what some queries return, used to test them.

Each ``NAME.sql`` file computes the result of query NAME over the stored tables registered
as views under their own names (block_headers, ledger_txs, tx_inputs, tx_outputs, ...).
A file whose text starts with ``WITH`` is complete; any other file is the tail of a query
whose common table expressions come from ``_prelude.sql`` (the canonical main-chain
ledger). Files marked ``-- needs: hash160`` call a ``hash160(blob)`` function that plain
DuckDB lacks; they are returned only when ``with_hash160`` is true.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def compose(body: str) -> str:
    text = body.strip()
    if text.upper().startswith("WITH"):
        return text
    prelude = (HERE / "_prelude.sql").read_text().strip()
    if "-- needs: hash160" in text:
        prelude += "\n" + (HERE / "_addresses.sql").read_text().strip()
    prelude = "\n".join(ln for ln in prelude.splitlines() if not ln.startswith("--"))
    body = "\n".join(ln for ln in text.splitlines() if not ln.startswith("--"))
    return f"WITH RECURSIVE\n{prelude}\n{body}"


def load_sql(with_hash160: bool = False) -> dict[str, str]:
    """Query name -> complete DuckDB SQL for every ``.sql`` file beside this module."""
    out = {}
    for p in sorted(HERE.glob("*.sql")):
        if p.stem.startswith("_"):
            continue
        body = p.read_text()
        if "-- needs: hash160" in body and not with_hash160:
            continue
        out[p.stem] = compose(body)
    return out
