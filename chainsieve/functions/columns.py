"""Column expressions over ledger values.

Everything that Spark can express natively (hex, script pattern tests, subsidy) stays a
built-in expression inside whole-stage codegen. Hashes Spark lacks (RIPEMD-160), Base58 and
curve arithmetic run as Arrow-batched pandas UDFs, and callers apply them to distinct or
already filtered values only.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, StringType

from chainsieve.functions import codec

ZERO_HASH = bytes(32)
COINBASE_VOUT = 4294967295
SATOSHI = 100_000_000

# Script type codes and labels of classified outputs.
SCRIPT_TYPE_LABELS = {
    0: "pubkey_hash",
    1: "pubkey",
    2: "compressed_pubkey",
    3: "script_hash",
    -2: "lost",
    -1: "unknown",
}


def hexs(col: str | Column) -> Column:
    """Lower-case hex of a binary column (hashes are stored in display order)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.hex(c))


def _byte(script: Column, pos: int) -> Column:
    return F.substring(script, pos, 1)


def script_type(script: Column) -> Column:
    """Script type code; the first matching pattern wins."""
    n = F.length(script)
    return (
        F.when((n == 25) & (F.substring(script, 1, 3) == F.lit(b"\x76\xa9\x14"))
               & (F.substring(script, 24, 2) == F.lit(b"\x88\xac")), F.lit(0))
        .when((n == 67) & (_byte(script, 1) == F.lit(b"\x41")) & (_byte(script, 67) == F.lit(b"\xac")), F.lit(1))
        .when((n == 35) & (_byte(script, 1) == F.lit(b"\x21")) & (_byte(script, 35) == F.lit(b"\xac")), F.lit(2))
        .when((n == 23) & (F.substring(script, 1, 2) == F.lit(b"\xa9\x14"))
              & (_byte(script, 23) == F.lit(b"\x87")), F.lit(3))
        .when(F.substring(script, 1, 6) == F.lit(b"script"), F.lit(-2))
        .otherwise(F.lit(-1))
    )


def type_label(code: Column) -> Column:
    expr = F.when(code == 0, F.lit(SCRIPT_TYPE_LABELS[0]))
    for k in (1, 2, 3, -2):
        expr = expr.when(code == k, F.lit(SCRIPT_TYPE_LABELS[k]))
    return expr.otherwise(F.lit(SCRIPT_TYPE_LABELS[-1]))


def embedded_hash(script: Column, code: Column) -> Column:
    """Address bytes carried in the script itself (types 0 and 3); NULL otherwise."""
    return (F.when(code == 0, F.substring(script, 4, 20))
            .when(code == 3, F.substring(script, 3, 20)))


def pubkey_bytes(script: Column, code: Column) -> Column:
    """The public key pushed by a pay-to-key script (types 1 and 2); NULL otherwise."""
    return (F.when(code == 1, F.substring(script, 2, 65))
            .when(code == 2, F.substring(script, 2, 33)))


def subsidy(height: Column) -> Column:
    """Block subsidy in base units: 50 coins halved every 210,000 blocks, 0 from 64 halvings."""
    halvings = F.floor(height / 210000).cast("int")
    return F.when(halvings >= 64, F.lit(0).cast("bigint")).otherwise(
        F.call_function("shiftright", F.lit(5_000_000_000).cast("bigint"), halvings))


def utc_day(seconds: str | Column = "block_time") -> Column:
    """UTC calendar day of epoch seconds, independent of the session time zone."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(c / 86400).cast("int"))


def coins(amount: Column) -> Column:
    """Base units to an exact coin amount.

    The dividend is kept at decimal(20,0) so that the quotient keeps all 8 decimals (a wider
    dividend would make Spark round the quotient to 6 decimals).
    """
    return (amount.cast("decimal(20,0)") / F.lit(SATOSHI).cast("decimal(10,0)")).cast("decimal(20,8)")


@pandas_udf(BinaryType())
def hash160_udf(keys: pd.Series) -> pd.Series:
    return keys.map(lambda k: None if k is None else codec.hash160(bytes(k)))


@pandas_udf(StringType())
def base58_v0_udf(addrs: pd.Series) -> pd.Series:
    return addrs.map(lambda a: None if a is None else codec.base58check(0, bytes(a)))


def base58(addr: Column, version: int = 0) -> Column:
    """Base58Check text of a 20-byte address with the given version byte."""
    if version == 0:
        return base58_v0_udf(addr)

    @pandas_udf(StringType())
    def _enc(addrs: pd.Series) -> pd.Series:
        return addrs.map(lambda a: None if a is None else codec.base58check(version, bytes(a)))

    return _enc(addr)


def base58_address(lines: Column, version: int = 0) -> Column:
    """The 20 address bytes of Base58Check text with the given version byte; else NULL."""
    @pandas_udf(BinaryType())
    def _dec(texts: pd.Series) -> pd.Series:
        return texts.map(lambda s: None if s is None else codec.base58_address(s, version))

    return _dec(lines)


@pandas_udf(BinaryType())
def expand_pubkey_udf(keys: pd.Series) -> pd.Series:
    return keys.map(lambda k: None if k is None else codec.expand_pubkey(bytes(k)))
