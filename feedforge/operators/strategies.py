"""Row strategies: how a row of each kind turns a descriptor's fields into tokens.

A strategy is a function from the row's *cells* to an ``array<string>`` Column.  The
cells are ``array<struct<t, nl, a, b, coin>>``, one per field: the hive type, the
nullable flag, and the two random words and the null coin of that field of that row
(see ``functions.draws``).  The words are decoded from the cell hash once per cell,
and every token of the cell is built from them.
All strategies are plain Column expressions, so a whole batch, whatever its mix of
kinds and descriptors, compiles into one projection.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedforge.functions import draws as D

Strategy = Callable[[Column], Column]
VALID = "valid"
BUILTIN_KINDS = ("valid", "null_fault", "wrong_type", "extra_columns")


def cells(fields: Column, seed, stream, row_id) -> Column:
    """One struct per field, built in a single pass straight from the two hash words."""
    def one(f, i):
        w1, w2 = D.cell_words(seed, stream, row_id, i, "v")
        return F.struct(f["hive_type"].alias("t"), f["nullable"].alias("nl"),
                        w1.bitwiseAND(F.lit(D.WORD_MASK)).alias("a"), w2.bitwiseAND(F.lit(D.WORD_MASK)).alias("b"),
                        (w1 < F.lit(0)).alias("coin"))
    return F.transform(fields, one)


def double_token(c: Column) -> Column:
    return D.double_from_word(c["a"]).cast("string")


def int_token(c: Column) -> Column:
    return D.int_from_word(c["a"]).cast("string")


def string_token(c: Column) -> Column:
    return D.quote_token(D.string_from_words(c["a"], c["b"]))


def valid_token(c: Column) -> Column:
    """A token of the field's declared type, never null."""
    return (F.when(c["t"] == "double", double_token(c))
            .when(c["t"] == "int", int_token(c))
            .otherwise(string_token(c)))


def wrong_token(c: Column) -> Column:
    """double and int fields get a quoted string; string fields an unquoted double."""
    return F.when(c["t"] == "string", double_token(c)).otherwise(string_token(c))


def null_fault_token(c: Column) -> Column:
    """Null on a fair coin; otherwise a double if nullable, a quoted string if not."""
    return (F.when(c["coin"], F.lit(None).cast("string"))
            .when(c["nl"], double_token(c))
            .otherwise(string_token(c)))


def valid_tokens(cs: Column) -> Column:
    return F.transform(cs, valid_token)


def wrong_type_tokens(cs: Column) -> Column:
    return F.transform(cs, wrong_token)


def null_fault_tokens(cs: Column) -> Column:
    return F.transform(cs, null_fault_token)


def extra_column_tokens(cs: Column) -> Column:
    """Every valid token followed by the literal extra column."""
    return F.flatten(F.transform(cs, lambda c: F.array(valid_token(c), F.lit(D.EXTRA_TOKEN))))


BUILTIN: dict[str, Strategy] = {
    "valid": valid_tokens,
    "null_fault": null_fault_tokens,
    "wrong_type": wrong_type_tokens,
    "extra_columns": extra_column_tokens,
}


def with_custom_faults(custom: Mapping[str, Strategy] | None) -> dict[str, Strategy]:
    """Built-in strategies plus caller-defined whole-row faults.

    A custom name may not shadow a built-in kind; names are unique by construction of
    the mapping, and a list of pairs with a repeated name is rejected too.
    """
    out = dict(BUILTIN)
    if not custom:
        return out
    items = list(custom.items()) if isinstance(custom, Mapping) else list(custom)
    seen = set()
    for name, fn in items:
        if not isinstance(name, str) or not name:
            raise ValueError(f"fault name must be a non-empty string, got {name!r}")
        if name in BUILTIN_KINDS:
            raise ValueError(f"fault name {name!r} is reserved by a built-in kind")
        if name in seen:
            raise ValueError(f"fault name {name!r} given twice")
        if not callable(fn):
            raise ValueError(f"strategy for {name!r} is not callable")
        seen.add(name)
        out[name] = fn
    return out


def render(kind: Column, cs: Column, strategies: Mapping[str, Strategy]) -> Column:
    """Tokens of a row: the strategy of its kind applied to its cells."""
    expr = None
    for name, fn in strategies.items():
        expr = F.when(kind == name, fn(cs)) if expr is None else expr.when(kind == name, fn(cs))
    return expr


def drop_last(cs: Column) -> Column:
    """Example custom fault: the valid tokens without the last one."""
    v = valid_tokens(cs)
    return F.slice(v, 1, F.size(v) - 1)
