"""Constant returned by a function head, decoded from its first code bytes.

The code is turned into upper-case hex and decoded with anchored regular expressions,
so the whole decoder is a native Spark expression.

x86-64: instructions are matched whole, from byte 0, against a list of supported
encodings (prologues, pushes and pops, no-ops, moves, ALU operations, branches and calls,
which are decoded and otherwise ignored). Decoding stops at the first ``ret``; the result
is the last constant put into AL, AX, EAX or RAX before it (an immediate move or a
self-``xor``). An encoding outside the list, no ``ret`` or no constant gives NULL. A
``C3`` byte inside an immediate is never mistaken for a ``ret`` because matching is
anchored at instruction boundaries.

ARM64: fixed 4-byte little-endian words; needs at least 8 bytes. The constant is the
last ``movz``/``movn`` (``mov`` alias) immediate written to ``w0`` or ``x0`` before the
first ``ret``; ``movn`` stores the bitwise NOT.

Constants are reported as signed 32-bit values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relcat.functions.expr import let

_H = "[0-9A-F]"
# ModRM byte with its SIB byte and displacement, by addressing mode.
MODRM = ("(?:[C-F]" + _H
         + "|[4-7][4C]" + _H + "{4}"
         + "|[4-7][0-35-9ABD-F]" + _H + "{2}"
         + "|[89AB][4C]" + _H + "{10}"
         + "|[89AB][0-35-9ABD-F]" + _H + "{8}"
         + "|[0-3][5D]" + _H + "{8}"
         + "|[0-3][4C]" + _H + "[5D]" + _H + "{8}"
         + "|[0-3][4C]" + _H + "[0-46-9A-CE-F]"
         + "|[0-3][0-36-9ABE-F])")
REX = "(?:4" + _H + ")?"

# Encodings that set the return register to a constant, with the immediate captured.
X86_SETTERS = {
    # mov eax, imm32 (optional REX without W or B)
    "imm32": "(?:4[0246])?B8(" + _H + "{8})",
    # mov rax, imm64 (low 32 bits kept)
    "imm64": "4[8ACE]B8(" + _H + "{8})" + _H + "{8}",
    # mov eax / rax, imm32 through C7 /0
    "c7imm32": "(?:4[02468ACE])?C7C0(" + _H + "{8})",
    # mov ax, imm16
    "imm16": "66B8(" + _H + "{4})",
    "c7imm16": "66C7C0(" + _H + "{4})",
    # mov al, imm8
    "imm8": "(?:4[02468ACE])?B0(" + _H + "{2})",
    "c6imm8": "(?:4[02468ACE])?C6C0(" + _H + "{2})",
    # xor eax, eax and its 8-, 16- and 64-bit forms
    "xor": "(?:66)?(?:4[028A])?(?:30|31|32|33)C0",
}

# Supported encodings that do not set a constant.
X86_OTHER = [
    "F30F1EFA",                                   # endbr64
    "90", "6690", "CC", "C9", "98", "99", "4898", "4899",
    "(?:66)?(?:2E)?0F1F" + MODRM,                 # multi-byte nop
    REX + "5" + _H,                               # push / pop
    REX + "9[1-7]",                               # xchg eax, reg
    REX + "B[0-7]" + _H + "{2}",                  # mov r8, imm8
    "(?:4[0-7])?B[8-F]" + _H + "{8}",             # mov r32, imm32
    "4[8-F]B[8-F]" + _H + "{16}",                 # mov r64, imm64
    "66B[8-F]" + _H + "{4}",                      # mov r16, imm16
    "66" + REX + "C7" + MODRM + _H + "{4}",       # mov r/m, imm16
    REX + "C7" + MODRM + _H + "{8}",              # mov r/m, imm32
    REX + "C6" + MODRM + _H + "{2}",              # mov r/m8, imm8
    # ALU, mov, test, xchg and lea between a register and r/m
    "(?:66)?" + REX + "(?:0[0-3]|0[89AB]|1[0-3]|1[89AB]|2[0-3]|2[89AB]|3[0-3]|3[89AB]"
    "|8[4-9A-D]|63)" + MODRM,
    "(?:66)?" + REX + "0F(?:B6|B7|BE|BF|AF|4" + _H + "|9" + _H + ")" + MODRM,
    "(?:66)?" + REX + "83" + MODRM + _H + "{2}",  # ALU r/m, imm8
    "66" + REX + "81" + MODRM + _H + "{4}",       # ALU r/m, imm16
    REX + "81" + MODRM + _H + "{8}",              # ALU r/m, imm32
    REX + "80" + MODRM + _H + "{2}",              # ALU r/m8, imm8
    REX + "C1" + MODRM + _H + "{2}",              # shift by imm8
    REX + "D[13]" + MODRM,                        # shift by 1 or CL
    REX + "6B" + MODRM + _H + "{2}",              # imul imm8
    REX + "69" + MODRM + _H + "{8}",              # imul imm32
    REX + "(?:0[4C]|1[4C]|2[4C]|3[4C]|A8)" + _H + "{2}",   # ALU al, imm8
    REX + "(?:0[5D]|1[5D]|2[5D]|3[5D]|A9)" + _H + "{8}",   # ALU eax, imm32
    REX + "FF" + MODRM,                           # inc / dec / call / jmp / push r/m
    "E8" + _H + "{8}", "E9" + _H + "{8}",         # call / jmp rel32
    "EB" + _H + "{2}", "7" + _H + _H + "{2}",     # jmp / jcc rel8
    "0F8" + _H + _H + "{8}",                      # jcc rel32
]

X86_INSN = "(?:" + "|".join(list(X86_SETTERS.values()) + X86_OTHER) + ")"
X86_RET = "(?:C3|C2" + _H + "{4})"
X86_BEFORE_RET = "^(" + X86_INSN + "*+)" + X86_RET


def _le_hex_to_long(h: Column, n_bytes: int) -> Column:
    """Little-endian hex immediate to an unsigned number."""
    parts = [F.substring(h, 2 * i + 1, 2) for i in reversed(range(n_bytes))]
    return F.conv(F.concat(*parts), 16, 10).cast("bigint")


def _to_i32(v: Column) -> Column:
    low = F.pmod(v, F.lit(1 << 32))
    return F.when(low >= (1 << 31), low - (1 << 32)).otherwise(low)


def x86_constant(code: Column) -> Column:
    """Constant in the return register before the first ``ret`` (x86-64), or NULL."""
    return let(F.hex(code), _x86_from_hex)


def _x86_from_hex(h: Column) -> Column:
    prefix = F.regexp_extract(h, X86_BEFORE_RET, 1)
    tokens = F.regexp_extract_all(prefix, F.lit("(" + X86_INSN + ")"), 1)
    setter_any = "^(?:" + "|".join(X86_SETTERS.values()) + ")$"
    last_setter = F.try_element_at(F.filter(tokens, lambda t: t.rlike(setter_any)), F.lit(-1))

    def decode(last):
        def imm(kind, n_bytes):
            pat = "^" + X86_SETTERS[kind] + "$"
            return F.when(last.rlike(pat), _le_hex_to_long(F.regexp_extract(last, pat, 1), n_bytes))

        value = F.coalesce(
            imm("imm32", 4), imm("imm64", 4), imm("c7imm32", 4),
            imm("imm16", 2), imm("c7imm16", 2), imm("imm8", 1), imm("c6imm8", 1),
            F.when(last.rlike("^" + X86_SETTERS["xor"] + "$"), F.lit(0).cast("bigint")),
        )
        return F.when(last.isNotNull(), _to_i32(value))

    return F.when(h.rlike(X86_BEFORE_RET), let(last_setter, decode))


def _word(h: Column, i: Column) -> Column:
    """The i-th (1-based) 32-bit little-endian word of hex text, as a number."""
    w = F.substring(h, (i - 1) * 8 + 1, 8)
    return F.conv(F.concat(F.substring(w, 7, 2), F.substring(w, 5, 2),
                           F.substring(w, 3, 2), F.substring(w, 1, 2)), 16, 10).cast("bigint")


def arm64_constant(code: Column) -> Column:
    """Constant in w0/x0 before the first ``ret`` (ARM64), or NULL."""
    return let(F.hex(code), _arm64_from_hex)


def _arm64_from_hex(h: Column) -> Column:
    n_words = F.floor(F.length(h) / 8).cast("int")
    words = F.transform(F.sequence(F.lit(1), F.greatest(n_words, F.lit(1))),
                        lambda i: _word(h, i))

    def is_ret(w):
        return w.bitwiseAND(F.lit(0xFFFFFC1F)) == F.lit(0xD65F0000)

    def movewide(w, opc):
        return w.bitwiseAND(F.lit(0x7F80001F)) == F.lit(opc)

    def decode(ws):
        ret_pos = F.array_position(F.transform(ws, is_ret), True)
        before = F.slice(ws, 1, F.greatest(ret_pos - 1, F.lit(0)).cast("int"))
        writes = F.filter(before, lambda w: movewide(w, 0x52800000) | movewide(w, 0x12800000))
        last_write = F.try_element_at(writes, F.lit(-1))

        def value_of(last):
            imm16 = F.shiftright(last, 5).bitwiseAND(F.lit(0xFFFF))
            hw = F.shiftright(last, 21).bitwiseAND(F.lit(3))
            # only the low 32 bits are reported, so shifts by 32 or 48 leave zero there
            low32 = F.when(hw == 0, imm16).when(hw == 1, imm16 * 65536).otherwise(F.lit(0).cast("bigint"))
            value = F.when(movewide(last, 0x12800000), F.lit(0xFFFFFFFF) - low32).otherwise(low32)
            return F.when(last.isNotNull(), _to_i32(value))

        return F.when(ret_pos > 0, let(last_write, value_of))

    return F.when(F.length(h) >= 16, let(words, decode))


def constant_return(machine: Column, code: Column) -> Column:
    """Decode by machine type: x86_64 and arm64; other machines give NULL."""
    return (F.when(code.isNull(), F.lit(None).cast("bigint"))
             .when(machine == "x86_64", x86_constant(code))
             .when(machine == "arm64", arm64_constant(code)))


# Driver status codes 0..13 by value.
STATUS_NAMES = [
    "ADBC_STATUS_OK", "ADBC_STATUS_UNKNOWN", "ADBC_STATUS_NOT_IMPLEMENTED",
    "ADBC_STATUS_NOT_FOUND", "ADBC_STATUS_ALREADY_EXISTS", "ADBC_STATUS_INVALID_ARGUMENT",
    "ADBC_STATUS_INVALID_STATE", "ADBC_STATUS_INVALID_DATA", "ADBC_STATUS_INTEGRITY",
    "ADBC_STATUS_INTERNAL", "ADBC_STATUS_IO", "ADBC_STATUS_CANCELLED",
    "ADBC_STATUS_UNAUTHORIZED", "ADBC_STATUS_TIMEOUT",
]
NOT_IMPLEMENTED = 2


def return_status(constant: Column) -> Column:
    names = F.array(*[F.lit(n) for n in STATUS_NAMES])
    return F.when((constant >= 0) & (constant < len(STATUS_NAMES)),
                  F.element_at(names, (constant + 1).cast("int")))


def is_stub(constant: Column) -> Column:
    return F.coalesce(constant == NOT_IMPLEMENTED, F.lit(False))
