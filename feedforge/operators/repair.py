"""Reading quarantined lines after all, where only one reading fits the feed's descriptor.

Two things happen to lines on their way: a quote gets lost, or tokens come in or drop out.  A line is repaired only if all
ways to undo the damage lead to the same values.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.functions.tokens import DECIMAL_PATTERN, INT_PATTERN, strip_line, typed_text
from feedforge.operators.parse import feed_catalog, with_stem

REPAIRABLE = ("unclosed_quote", "wrong_token_count")
#: A token and whether it was quoted; an empty token is None.
Token = tuple[str | None, bool]


def next_token(line: str, delimiter: str, at: int) -> tuple[Token, int] | None:
    """The token that begins at ``at`` and where it ends; None if its quote never closes."""
    if not line.startswith('"', at):
        end = line.find(delimiter, at)
        end = len(line) if end < 0 else end
        return (line[at:end] or None, False), end
    end = line.find('"', at + 1)
    while end >= 0 and end + 1 < len(line) and not line.startswith(delimiter, end + 1):
        end = line.find('"', end + 1)
    return None if end < 0 else ((line[at + 1:end], True), end + 1)


def tokens_from(line: str, delimiter: str, at: int, most: int | None = None) -> list[Token] | None:
    """The tokens from ``at`` on; None if a quote never closes or if there are more than ``most``."""
    tokens: list[Token] = []
    while most is None or len(tokens) < most:
        found = next_token(line, delimiter, at)
        if found is None:
            return None
        tokens.append(found[0])
        if found[1] == len(line):
            return tokens
        at = found[1] + len(delimiter)
    return None


def meaning(token: Token, field: dict) -> tuple | None:
    """What a token means in a field, alike for equal values; None if it does not fit.  Strings must be quoted."""
    text, quoted = token
    if text is None:
        return () if field["nullable"] else None
    if field["hive_type"] == "string":
        return (text,) if quoted else None
    pattern = INT_PATTERN if field["hive_type"] == "int" else DECIMAL_PATTERN
    if quoted or not re.match(pattern.replace(r"\z", r"\Z"), text):
        return None
    if field["hive_type"] == "double":
        return (repr(float(text)),)
    return (int(text),) if -2 ** 31 <= int(text) < 2 ** 31 else None


def with_one_quote(line: str, delimiter: str, fields: list[dict]) -> dict[tuple, list]:
    """Readings after adding one quote, before a delimiter or at the end, that closes a token opened by a quote."""
    readings, before, at = {}, [], 0
    while len(before) < len(fields):
        found = next_token(line, delimiter, at)
        if line.startswith('"', at):
            last = len(line) if found is None else found[1] - 1
            closings = [m.start() for m in re.finditer(f"(?={re.escape(delimiter)})", line[:last + len(delimiter)]) if at < m.start() < last]
            for close in [*closings, *([len(line)] if found is None else [])]:
                left = len(fields) - len(before) - 1
                rest = [] if close == len(line) else tokens_from(line, delimiter, close + len(delimiter), left)
                if rest is None or len(rest) != left:
                    continue
                tokens = [*before, (line[at + 1:close], True), *rest]
                values = tuple(map(meaning, tokens, fields))
                if None not in values:
                    readings[values] = [text for text, _ in tokens]
        if found is None or found[1] == len(line):
            break
        before.append(found[0])
        at = found[1] + len(delimiter)
    return readings


def with_other_tokens(tokens: list[Token], fields: list[dict]) -> dict[tuple, list]:
    """Readings without the surplus tokens, or with the missing ones as nulls, that keep the most tokens.

    Aligns tokens and fields from the end.  Each state keeps two readings at most: that is enough to know of a doubt.
    """
    surplus = len(tokens) > len(fields)
    row: list[tuple[int, dict]] = [(0, {(): []}) if surplus or at == len(tokens) else (-1, {}) for at in range(len(tokens) + 1)]
    for field in reversed(fields):
        after, row = row, [(-1, {})] * (len(tokens) + 1)
        for at in range(len(tokens), -1, -1):
            options = []
            if surplus and at < len(tokens):
                options.append(row[at + 1])
            if not surplus and field["nullable"]:
                options.append((after[at][0], {((), *v): [None, *t] for v, t in after[at][1].items()}))
            value = meaning(tokens[at], field) if at < len(tokens) else None
            if value is not None:
                kept, readings = after[at + 1]
                options.append((kept + (tokens[at][0] is not None), {(value, *v): [tokens[at][0], *t] for v, t in readings.items()}))
            options = [option for option in options if option[1]]
            if options:
                best = max(kept for kept, _ in options)
                merged = {v: t for kept, readings in options if kept == best for v, t in readings.items()}
                row[at] = best, dict(list(merged.items())[:2])
    return row[0][1]


def repaired_tokens(line: str, delimiter: str, fields: list[dict]) -> list | None:
    """The tokens of the only reading of a damaged line, one per field; None if there is none or a doubt."""
    readings = with_one_quote(line, delimiter, fields)
    if not readings:
        tokens = tokens_from(line, delimiter, 0)
        readings = with_other_tokens(tokens, fields) if tokens else {}
    return next(iter(readings.values())) if len(readings) == 1 else None


def repaired_lines(quarantined: DataFrame, files: DataFrame) -> DataFrame:
    """The quarantined lines that can be read after all: their place, ``reason``, typed ``values`` and the mended ``line``.

    Takes lines with an unclosed quote or a wrong number of tokens.  First one closing quote is added.  If that gives no
    reading, surplus tokens are left out or missing nulls put in, and the readings that keep the most tokens count.  Lines
    with several readings of different values stay as they are.
    """
    feeds = feed_catalog(files).select("stem", "delimiter", "fields")
    damaged = with_stem(quarantined.where(F.col("reason").isin(*REPAIRABLE))).join(feeds, "stem")
    place = ["batch", "file", "line_no", "landed_at", "reason"]
    damaged = damaged.select(*place, strip_line("line").alias("line"), "delimiter", "fields")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = zip(*(batch[c].to_pylist() for c in ("line", "delimiter", "fields")))
            tokens = pa.array([repaired_tokens(*one) for one in inputs], pa.list_(pa.string()))
            yield batch.append_column("tokens", tokens).filter(tokens.is_valid())

    found = damaged.mapInArrow(read, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in damaged.schema) + ", tokens array<string>")
    values = F.transform("fields", lambda f, i: typed_text(f["hive_type"], F.get("tokens", i)))
    quoted = F.transform("fields", lambda f, i: F.when(f["hive_type"] == "string", F.concat(F.lit('"'), F.get("tokens", i), F.lit('"')))
                         .otherwise(F.get("tokens", i)))
    mended = F.call_function("array_join", quoted, F.col("delimiter"), F.lit(""))
    return found.select(*place, values.alias("values"), mended.alias("line"))


def repair_quarantine(quarantined: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Part quarantined lines into ``<folder>/landed``, mended lines that loads can read, and ``<folder>/quarantine``."""
    spark = quarantined.sparkSession
    place = ["batch", "file", "line_no", "landed_at"]
    repaired_lines(quarantined, files).write.parquet(f"{folder}/repaired")
    repaired = spark.read.parquet(f"{folder}/repaired")
    repaired.select("batch", "file", "line_no", "line", "landed_at").write.parquet(f"{folder}/landed")
    quarantined.join(repaired.select(*place), place, "left_anti").write.parquet(f"{folder}/quarantine")
    return repaired.select("batch", "file", "line_no", "reason", "values")
