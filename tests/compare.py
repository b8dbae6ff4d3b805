"""Helpers to run a named query and the SQL stating its result, and compare the two."""

from __future__ import annotations

import datetime
import decimal
import hashlib
import math
import os

import duckdb

TABLES = ["block_headers", "ledger_txs", "tx_inputs", "tx_outputs", "address_lists", "txid_lists",
          "edge_dump", "block_files"]


ALIASES = {"write_edge_records": "payment_edge_records"}


def _hash160(b: bytes) -> bytes:
    return hashlib.new("ripemd160", hashlib.sha256(b).digest()).digest()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.create_function("hash160", _hash160, ["BLOB"], "BLOB", null_handling="special")
    con.execute("SET TimeZone = 'UTC'")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, datetime.datetime):
        return v.date() if v.hour == v.minute == v.second == 0 else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def rows_of(records, columns, digits: int):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in records),
                  key=lambda t: tuple((x is None, str(x)) for x in t))
