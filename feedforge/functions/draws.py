"""Seeded random draws as pure Column expressions.

Every draw of a cell is derived from two 64-bit ``xxhash64`` words of its
coordinates ``(seed, stream, row_id, pos, tag)``, salted ``a`` and ``b``.  The low
60 bits of each give the non-negative words ``a`` and ``b``; the sign bit of the first
gives an independent fair coin.  Because the draw depends only on the cell's
coordinates, results do not change with partitioning or task retries.  ``xxhash64``
is a built-in, code-generated expression: no string digest to format and re-parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Printable ASCII range used for random strings (inclusive code points).
PRINTABLE_FIRST = 33
PRINTABLE_COUNT = 94
STRING_LENGTH = 10
# Characters removed from random strings after drawing them.
REMOVED_CHARS = ('"', "\\")
# What one and two base-94 digits (the lowest first) stand for, split by spaces; removed characters are left out already.
_KEPT = ["" if chr(PRINTABLE_FIRST + i) in REMOVED_CHARS else chr(PRINTABLE_FIRST + i) for i in range(PRINTABLE_COUNT)]
LETTERS = {1: " ".join(_KEPT), 2: " ".join(low + high for high in _KEPT for low in _KEPT)}
# Literal token written after every field of an extra-columns row.
EXTRA_TOKEN = "falsename"


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


WORD_MASK = (1 << 60) - 1


def cell_words(seed, stream, row_id, pos, tag) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of the cell's coordinates."""
    parts = [_c(seed).cast("bigint"), _c(stream).cast("string"), _c(row_id).cast("bigint"),
             _c(pos).cast("int"), _c(tag).cast("string")]
    return F.xxhash64(*parts, F.lit("a")), F.xxhash64(*parts, F.lit("b"))


def cell_hash(seed, stream, row_id, pos, tag) -> Column:
    """``struct<w1, w2>``: the two hashes of ``cell_words`` as one value."""
    w1, w2 = cell_words(seed, stream, row_id, pos, tag)
    return F.struct(w1.alias("w1"), w2.alias("w2"))


def word_a(h: Column) -> Column:
    return h["w1"].bitwiseAND(F.lit(WORD_MASK))


def word_b(h: Column) -> Column:
    return h["w2"].bitwiseAND(F.lit(WORD_MASK))


def null_coin(h: Column) -> Column:
    """True (meaning: replace with null) with probability 1/2, independent of a and b."""
    return h["w1"] < F.lit(0)


def double_value(h: Column) -> Column:
    """Uniform [0, 1) rounded half up to two decimals: k/100, with 0 and 1 at half weight."""
    return double_from_word(word_a(h))


def double_token(h: Column) -> Column:
    """Printed double: shortest decimal with at least one digit after the point."""
    return double_value(h).cast("string")


def int_value(h: Column) -> Column:
    """Uniform signed 32-bit integer."""
    return int_from_word(word_a(h))


def int_token(h: Column) -> Column:
    return int_value(h).cast("string")


def string_from_words(a: Column, b: Column) -> Column:
    """Ten printable ASCII characters (33-126) from the base-94 digits of two words,
    then every '"' and '\\' deleted."""
    def letters(w: Column, start: int, n: int) -> Column:
        digits = F.pmod(F.call_function("div", w, F.lit(PRINTABLE_COUNT ** start)), F.lit(PRINTABLE_COUNT ** n))
        return F.get(F.split(F.lit(LETTERS[n]), " "), digits.cast("int"))

    return F.concat(*(letters(w, start, n) for w in (a, b) for start, n in ((0, 2), (2, 2), (4, 1))))


def string_value(h: Column) -> Column:
    """Ten printable ASCII characters (33-126), then every '"' and '\\' deleted."""
    return string_from_words(word_a(h), word_b(h))


def double_from_word(a: Column) -> Column:
    return F.floor((F.pmod(a, F.lit(200)) + 1) / 2) / F.lit(100.0)


def int_from_word(a: Column) -> Column:
    return (F.pmod(a, F.lit(4294967296)) - F.lit(2147483648)).cast("int")


def quote_token(c) -> Column:
    """Wrap a value in double quotes, always and without escaping; null stays null."""
    return F.concat(F.lit('"'), _c(c), F.lit('"'))


def string_token(h: Column) -> Column:
    return quote_token(string_value(h))


def random_null(value, h: Column) -> Column:
    """``value`` or null on a fair coin that does not depend on the value."""
    return F.when(~null_coin(h), _c(value))


def kind_draw(kinds: Column, h: Column) -> Column:
    """One element of a non-empty ``kinds`` array, uniformly."""
    m = F.greatest(F.size(kinds), F.lit(1))
    return F.element_at(kinds, (F.pmod(word_a(h), m) + 1).cast("int"))


# Reference statement (DuckDB) for the quoting rule over the contact table.
QUOTED_CELL_CODE_SQL = """SELECT cell_code, '"' || cell_code || '"' AS token FROM contact_history"""
