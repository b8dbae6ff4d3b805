"""Per-value codecs used inside Arrow-batched UDFs: Base58Check, hash160, secp256k1.

These are small pure-Python helpers; Spark calls them through the vectorised UDFs in
``chainsieve.functions.columns`` on batches of distinct values.
"""

from __future__ import annotations

import hashlib

# Base58 digits in value order (0..57), as used by Base58Check addresses.
BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_B58_INDEX = {c: i for i, c in enumerate(BASE58_ALPHABET)}

# secp256k1 field prime: 2^256 - 2^32 - 977; the curve is y^2 = x^3 + 7.
SECP256K1_P = 2**256 - 2**32 - 977


def double_sha256(data: bytes) -> bytes:
    return hashlib.sha256(hashlib.sha256(data).digest()).digest()


def hash160(data: bytes) -> bytes:
    """RIPEMD-160 of SHA-256, the 20-byte address of a public key."""
    return hashlib.new("ripemd160", hashlib.sha256(data).digest()).digest()


def base58_encode(data: bytes) -> str:
    n = int.from_bytes(data, "big")
    digits = []
    while n:
        n, r = divmod(n, 58)
        digits.append(BASE58_ALPHABET[r])
    zeros = len(data) - len(data.lstrip(b"\x00"))
    return "1" * zeros + "".join(reversed(digits))


def base58check(version: int, payload: bytes) -> str:
    body = bytes([version]) + payload
    return base58_encode(body + double_sha256(body)[:4])


def base58_address(line: str, version: int = 0) -> bytes | None:
    """Decode a Base58Check address line to its 20-byte hash, or None when it is not one.

    Every character must be a Base58 digit, the number must fit in 25 bytes, and the last
    four bytes must equal the checksum of ``version`` followed by the 20 address bytes.
    """
    if not line:
        return None
    n = 0
    for ch in line:
        d = _B58_INDEX.get(ch)
        if d is None:
            return None
        n = n * 58 + d
    if n.bit_length() > 200:
        return None
    raw = n.to_bytes(25, "big")
    addr, check = raw[1:21], raw[21:]
    if double_sha256(bytes([version]) + addr)[:4] != check:
        return None
    return addr


def expand_pubkey(key: bytes) -> bytes | None:
    """65-byte uncompressed form of a 33-byte compressed secp256k1 key; None off the curve."""
    if len(key) != 33 or key[0] not in (2, 3):
        return None
    x = int.from_bytes(key[1:], "big")
    p = SECP256K1_P
    if x >= p:
        return None
    rhs = (pow(x, 3, p) + 7) % p
    y = pow(rhs, (p + 1) // 4, p)
    if (y * y) % p != rhs:
        return None
    if (y & 1) != (key[0] & 1):
        y = p - y
    return b"\x04" + key[1:] + y.to_bytes(32, "big")
