"""Token rules for delimited lines: stripping, quote-aware splitting and token classes.

Splitting scans the line left to right: a token starting with a double quote runs to
the next quote followed by the delimiter or the end of the line, any other token runs
to the next delimiter.  The scan is written as regular expressions evaluated in the
JVM, so no row leaves it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"  # byte-order mark some writers put first
# Unquoted integer and decimal-number tokens.  A number is digits with an optional
# fraction and an optional exponent, as in batch names.
INT_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE]-?[0-9]+)?\z"
SUPPORTED_TYPES = ("double", "string", "int")


def strip_line(line) -> Column:
    """Remove one trailing carriage return, then one leading U+FEFF."""
    c = F.col(line) if isinstance(line, str) else line
    no_cr = F.when(F.endswith(c, F.lit("\r")), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)
    return F.when(F.startswith(no_cr, F.lit(BOM)), F.substring(no_cr, F.lit(2), F.length(no_cr))).otherwise(no_cr)


def delimiter_regex(delim: Column) -> Column:
    r"""A Java regex matching ``delim`` literally (``\Q...\E``)."""
    return F.concat(F.lit("\\Q"), delim, F.lit("\\E"))


def _token_regex(d: Column) -> Column:
    """One token: a quoted token running to the first quote followed by the delimiter
    or the end, or an unquoted token (not starting with a quote) up to the delimiter.
    Written as unrolled loops with possessive quantifiers: no backtracking, and the
    regex engine iterates instead of recursing, so values of any length are safe."""
    return F.concat(F.lit('("[^"]*+(?:"(?!'), d, F.lit(r'|\z)[^"]*+)*+"(?='), d, F.lit(r'|\z)|(?!")(?:(?!'), d,
                    F.lit(').)*+)'))


def raw_tokens(line: Column, delim: Column) -> Column:
    """Every token of a stripped line as written, quotes included, found in one pass.

    A match may only start at the beginning of the line or right after a delimiter.
    """
    d = delimiter_regex(delim)
    each = F.concat(F.lit("(?s)(?:(?<="), d, F.lit(")|^)"), _token_regex(d), F.lit("(?:"), d, F.lit(r"|\z)"))
    return F.call_function("regexp_extract_all", line, each, F.lit(1))


def tokenize(line: Column, delim: Column, raw: Column | None = None) -> Column:
    """Quote-aware split of an already stripped line, from its ``raw_tokens`` if given.

    Returns ``struct<tokens: array<string>, quoted: array<boolean>, unclosed: boolean>``.
    Quoted tokens lose their quotes; an empty token is null; an unclosed quote gives
    null ``tokens`` and ``quoted`` and ``unclosed`` true.

    The line is fully split exactly when the raw tokens joined by the delimiter give
    back the line; otherwise a quote never closed and the scan skipped text.
    """
    raw = raw_tokens(line, delim) if raw is None else raw
    closed = F.call_function("array_join", raw, delim) == line
    tokens = F.transform(raw, lambda t: F.when(F.startswith(t, F.lit('"')), F.substring(t, F.lit(2), F.length(t) - 2))
                         .otherwise(F.nullif(t, F.lit(""))))
    quoted = F.transform(raw, lambda t: F.startswith(t, F.lit('"')))
    return F.struct(F.when(closed, tokens).alias("tokens"), F.when(closed, quoted).alias("quoted"),
                    (~closed).alias("unclosed"))


def is_int_token(tok: Column, quoted: Column) -> Column:
    """Unquoted integer that fits in 32 bits."""
    return (~quoted) & tok.rlike(INT_PATTERN) & tok.try_cast("int").isNotNull()


def is_decimal_token(tok: Column, quoted: Column) -> Column:
    """Unquoted decimal number (integers included)."""
    return (~quoted) & tok.rlike(DECIMAL_PATTERN)


def fits_type(hive_type: Column, tok: Column, quoted: Column) -> Column:
    """Whether a non-null token fits a declared field type under the typed load rules."""
    return (F.when(hive_type == "double", is_decimal_token(tok, quoted))
            .when(hive_type == "int", is_int_token(tok, quoted))
            .otherwise(F.lit(True)))


def typed_text(hive_type: Column, tok: Column) -> Column:
    """Canonical text of a fitting token: doubles and ints re-printed, strings unchanged."""
    return (F.when(hive_type == "double", tok.try_cast("double").cast("string"))
            .when(hive_type == "int", tok.try_cast("int").cast("string"))
            .otherwise(tok))


def shape_letter(tok: Column, quoted: Column) -> Column:
    """X falsename, I integer, D other decimal number, S quoted, E null, O other."""
    return (F.when(tok.isNull(), F.lit("E"))
            .when(quoted, F.lit("S"))
            .when(tok == F.lit("falsename"), F.lit("X"))
            .when(tok.rlike(INT_PATTERN), F.lit("I"))
            .when(is_decimal_token(tok, quoted), F.lit("D"))
            .otherwise(F.lit("O")))


def expected_letter(hive_type: Column) -> Column:
    return F.when(hive_type == "double", "D").when(hive_type == "int", "I").otherwise("S")
