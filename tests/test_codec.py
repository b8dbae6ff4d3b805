"""Address and key codecs."""

from chainsieve.functions import codec
from chainsieve.sources.edgefiles import arrow_uri


def test_base58check_of_zero_hash():
    assert codec.base58check(0, bytes(20)) == "1111111111111111111114oLvT2"


def test_base58_round_trip():
    addr = bytes(range(1, 21))
    text = codec.base58check(0, addr)
    assert codec.base58_address(text) == addr
    # Made-up corruption for the test: one changed digit breaks the checksum.
    bad = text[:-1] + ("2" if text[-1] != "2" else "3")
    assert codec.base58_address(bad) is None
    assert codec.base58_address(codec.base58check(5, addr)) is None
    assert codec.base58_address("0OIl") is None
    assert codec.base58_address("") is None


def test_expand_pubkey_generator_point():
    gx = "79be667ef9dcbbac55a06295ce870b07029bfcdb2dce28d959f2815b16f81798"
    gy = "483ada7726a3c4655da4fbfc0e1108a8fd17b448a68554199c47d08ffb10d4b8"
    full = codec.expand_pubkey(bytes.fromhex("02" + gx))
    assert full.hex() == "04" + gx + gy
    odd = codec.expand_pubkey(bytes.fromhex("03" + gx))
    assert int(odd.hex()[66:], 16) % 2 == 1


def test_expand_pubkey_off_curve():
    assert codec.expand_pubkey(bytes.fromhex("02" + "ff" * 32)) is None
    # x = 5: 125 + 7 = 132 has no square root modulo p.
    assert codec.expand_pubkey(bytes.fromhex("02" + (5).to_bytes(32, "big").hex())) is None


def test_object_store_paths_are_given_the_name_arrow_knows():
    assert arrow_uri("s3a://bucket/edges/part.bin") == "s3://bucket/edges/part.bin"
    assert [arrow_uri(p) for p in ("hdfs://host/a", "/s3a/x", "s3://b/c")] == ["hdfs://host/a", "/s3a/x", "s3://b/c"]
