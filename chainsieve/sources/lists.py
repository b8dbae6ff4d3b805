"""User-supplied address and txid lists, normalised to binary keys.

Lists arrive as text lines (one row per line with ``list_id`` and ``line_no``). Hex forms
are recognised with built-in regular expressions; only lines that may be Base58 go
through the Arrow Base58Check decoder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsieve.functions.columns import base58_address

_HEX40 = r"^[0-9a-fA-F]{40}([^0-9a-fA-F]|$)"
_B58_LINE = r"^[1-9A-HJ-NP-Za-km-z]+$"
_HEX64 = r"^[0-9a-fA-F]{64}"


def read_address_list(lines: DataFrame, version: int = 0, keep: list[str] | None = None) -> DataFrame:
    """One row per list line: ``list_id, line_no, line, address`` (binary) and ``ok``.

    A line starting with exactly 40 hex digits is a raw hash, whatever follows. Otherwise
    the whole line must be a Base58Check address of the coin whose ``version`` byte is given,
    with a valid checksum, so addresses of other coins are not taken for its own. Lines
    are taken as they are: white space, blanks and comments are not addresses. ``keep`` names
    further columns to return.
    """
    from chainsieve.session import ensure_package
    ensure_package(lines.sparkSession)
    line = F.col("line")
    is_hex = line.rlike(_HEX40)
    hex_addr = F.unhex(F.substring(line, 1, 40))
    b58 = F.when(~is_hex & line.rlike(_B58_LINE), base58_address(line, version))
    addr = F.when(is_hex, hex_addr).otherwise(b58)
    return (lines.select("list_id", "line_no", "line", *(keep or []), addr.alias("address"))
            .withColumn("ok", F.col("address").isNotNull()))


def read_txid_list(lines: DataFrame) -> DataFrame:
    """Distinct ``(list_id, txid)`` from lines whose first 64 characters are hex digits.

    ``txid`` is binary in display order; ``first_line`` is the smallest line giving it and
    ``n_lines`` the number of qualifying lines.
    """
    q = lines.where(F.col("line").rlike(_HEX64))
    return (q.select("list_id", "line_no", F.unhex(F.substring("line", 1, 64)).alias("txid"))
            .groupBy("list_id", "txid")
            .agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("n_lines")))


def list_members(address_lines: DataFrame, list_id: str | None = None, version: int = 0) -> DataFrame:
    """Distinct ok addresses per list: ``(list_id, address)``."""
    df = read_address_list(address_lines, version)
    if list_id is not None:
        df = df.where(F.col("list_id") == list_id)
    return df.where("ok").select("list_id", "address").distinct()

