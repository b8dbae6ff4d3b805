"""Column-level helpers: hex, script classification, subsidy, Base58Check, hash160, secp256k1."""

from chainsieve.functions.columns import (
    COINBASE_VOUT,
    SATOSHI,
    SCRIPT_TYPE_LABELS,
    ZERO_HASH,
    base58,
    coins,
    embedded_hash,
    hash160_udf,
    hexs,
    pubkey_bytes,
    script_type,
    subsidy,
    type_label,
)

__all__ = [
    "COINBASE_VOUT", "SATOSHI", "SCRIPT_TYPE_LABELS", "ZERO_HASH", "base58", "coins",
    "embedded_hash", "hash160_udf", "hexs", "pubkey_bytes", "script_type", "subsidy", "type_label",
]
