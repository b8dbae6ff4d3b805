"""Script opcode names and a script walker used by the token job."""

from __future__ import annotations

# Standard script opcode names by byte value, in byte order. Bytes 0x01-0x4b are direct
# pushes (named 'PUSH' by the walker); any byte not listed here is 'OP_UNKNOWN'.
OPCODE_NAMES = {
    0x00: "OP_0", 0x4C: "OP_PUSHDATA1", 0x4D: "OP_PUSHDATA2", 0x4E: "OP_PUSHDATA4",
    0x4F: "OP_1NEGATE", 0x50: "OP_RESERVED",
    0x51: "OP_1", 0x52: "OP_2", 0x53: "OP_3", 0x54: "OP_4", 0x55: "OP_5", 0x56: "OP_6",
    0x57: "OP_7", 0x58: "OP_8", 0x59: "OP_9", 0x5A: "OP_10", 0x5B: "OP_11", 0x5C: "OP_12",
    0x5D: "OP_13", 0x5E: "OP_14", 0x5F: "OP_15", 0x60: "OP_16",
    0x61: "OP_NOP", 0x62: "OP_VER", 0x63: "OP_IF", 0x64: "OP_NOTIF", 0x65: "OP_VERIF",
    0x66: "OP_VERNOTIF", 0x67: "OP_ELSE", 0x68: "OP_ENDIF", 0x69: "OP_VERIFY", 0x6A: "OP_RETURN",
    0x6B: "OP_TOALTSTACK", 0x6C: "OP_FROMALTSTACK", 0x6D: "OP_2DROP", 0x6E: "OP_2DUP",
    0x6F: "OP_3DUP", 0x70: "OP_2OVER", 0x71: "OP_2ROT", 0x72: "OP_2SWAP", 0x73: "OP_IFDUP",
    0x74: "OP_DEPTH", 0x75: "OP_DROP", 0x76: "OP_DUP", 0x77: "OP_NIP", 0x78: "OP_OVER",
    0x79: "OP_PICK", 0x7A: "OP_ROLL", 0x7B: "OP_ROT", 0x7C: "OP_SWAP", 0x7D: "OP_TUCK",
    0x7E: "OP_CAT", 0x7F: "OP_SUBSTR", 0x80: "OP_LEFT", 0x81: "OP_RIGHT", 0x82: "OP_SIZE",
    0x83: "OP_INVERT", 0x84: "OP_AND", 0x85: "OP_OR", 0x86: "OP_XOR", 0x87: "OP_EQUAL",
    0x88: "OP_EQUALVERIFY", 0x89: "OP_RESERVED1", 0x8A: "OP_RESERVED2",
    0x8B: "OP_1ADD", 0x8C: "OP_1SUB", 0x8D: "OP_2MUL", 0x8E: "OP_2DIV", 0x8F: "OP_NEGATE",
    0x90: "OP_ABS", 0x91: "OP_NOT", 0x92: "OP_0NOTEQUAL", 0x93: "OP_ADD", 0x94: "OP_SUB",
    0x95: "OP_MUL", 0x96: "OP_DIV", 0x97: "OP_MOD", 0x98: "OP_LSHIFT", 0x99: "OP_RSHIFT",
    0x9A: "OP_BOOLAND", 0x9B: "OP_BOOLOR", 0x9C: "OP_NUMEQUAL", 0x9D: "OP_NUMEQUALVERIFY",
    0x9E: "OP_NUMNOTEQUAL", 0x9F: "OP_LESSTHAN", 0xA0: "OP_GREATERTHAN",
    0xA1: "OP_LESSTHANOREQUAL", 0xA2: "OP_GREATERTHANOREQUAL", 0xA3: "OP_MIN", 0xA4: "OP_MAX",
    0xA5: "OP_WITHIN", 0xA6: "OP_RIPEMD160", 0xA7: "OP_SHA1", 0xA8: "OP_SHA256",
    0xA9: "OP_HASH160", 0xAA: "OP_HASH256", 0xAB: "OP_CODESEPARATOR", 0xAC: "OP_CHECKSIG",
    0xAD: "OP_CHECKSIGVERIFY", 0xAE: "OP_CHECKMULTISIG", 0xAF: "OP_CHECKMULTISIGVERIFY",
    0xB0: "OP_NOP1", 0xB1: "OP_NOP2", 0xB2: "OP_NOP3", 0xB3: "OP_NOP4", 0xB4: "OP_NOP5",
    0xB5: "OP_NOP6", 0xB6: "OP_NOP7", 0xB7: "OP_NOP8", 0xB8: "OP_NOP9", 0xB9: "OP_NOP10",
    0xFA: "OP_SMALLINTEGER", 0xFB: "OP_PUBKEYS", 0xFD: "OP_PUBKEYHASH", 0xFE: "OP_PUBKEY",
    0xFF: "OP_INVALIDOPCODE",
}


def walk(script: bytes):
    """Yield (pos, opcode, name, data, truncated) for every element of a script.

    Bytes 1-75 push that many bytes; 76, 77 and 78 read a 1-, 2- or 4-byte little-endian
    length first. A push cut short by the end of the script is marked truncated and keeps
    the bytes present.
    """
    p, n = 0, len(script)
    while p < n:
        op = script[p]
        if 1 <= op <= 75:
            data = script[p + 1:p + 1 + op]
            yield p, op, "PUSH", data, len(data) < op
            p += 1 + op
        elif op in (76, 77, 78):
            width = {76: 1, 77: 2, 78: 4}[op]
            field = script[p + 1:p + 1 + width]
            if len(field) < width:
                yield p, op, OPCODE_NAMES[op], field, True
                return
            size = int.from_bytes(field, "little")
            data = script[p + 1 + width:p + 1 + width + size]
            yield p, op, OPCODE_NAMES[op], data, len(data) < size
            p += 1 + width + size
        else:
            yield p, op, OPCODE_NAMES.get(op, "OP_UNKNOWN"), None, False
            p += 1
