"""Parsing landed lines by their feed's descriptor.

A line's descriptor is found through its batch name: the stem of a well-formed name
must equal the ``nameFile`` of a descriptor that passes validation.  The descriptor
catalog holds one row per feed; Spark decides from its size how to join it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions import names
from feedforge.functions import tokens as T
from feedforge.sources import descriptors as Desc
from feedforge.sources.landed import current_copies

def feed_catalog(files: DataFrame) -> DataFrame:
    """Valid descriptors keyed by output stem, with the header text their files may carry."""
    d = Desc.valid_descriptors(files)
    return d.select(
        F.col("name_file").alias("stem"), "path", "delimiter", "header", "table_name", "fields",
        F.col("n_fields").cast("int").alias("n_fields"),
        F.call_function("array_join", F.transform("fields", lambda f: f["name"]), F.col("delimiter"))
        .alias("header_text"))


def with_stem(landed: DataFrame) -> DataFrame:
    p = names.parse_batch_name(F.col("batch"))
    return landed.withColumn("stem", p["stem"])


def with_feed(landed: DataFrame, files: DataFrame, how: str = "inner") -> DataFrame:
    """Lines of batches whose well-formed stem has a valid descriptor, with its settings."""
    cat = feed_catalog(files)
    return with_stem(landed).join(cat, "stem", how)


def tokenized(lines: DataFrame) -> DataFrame:
    """Add ``stripped`` and the split ``tokens``, ``quoted``, ``unclosed`` (needs ``delimiter``).

    The raw tokens and the split each come from a one-row generator (``inline``).  The
    optimizer neither pushes filters below it nor copies its input into later
    expressions, so the regular expression runs once per line.
    """
    df = lines.withColumn("stripped", T.strip_line(F.col("line")))
    raw = T.raw_tokens(F.col("stripped"), F.col("delimiter"))
    df = df.select("*", F.inline(F.array(F.struct(raw.alias("raw_tokens")))))
    t = T.tokenize(F.col("stripped"), F.col("delimiter"), F.col("raw_tokens"))
    return df.select("*", F.inline(F.array(t))).drop("raw_tokens")


def tokenize_lines(landed: DataFrame, files: DataFrame) -> DataFrame:
    return tokenized(with_feed(landed, files)).select("batch", "file", "line_no", "landed_at", "tokens", "quoted",
                                                     "unclosed")


def _tok(i: Column) -> Column:
    return F.get(F.col("tokens"), i)


def _quoted(i: Column) -> Column:
    return F.get(F.col("quoted"), i)


def misfit_any() -> Column:
    return F.exists(F.transform(F.col("fields"), lambda f, i: F.struct(f["hive_type"].alias("t"), i.alias("i"))),
                    lambda x: _tok(x["i"]).isNotNull() & ~T.fits_type(x["t"], _tok(x["i"]), _quoted(x["i"])))


def classified(tok_df: DataFrame) -> DataFrame:
    """Add ``line_kind`` (empty, header, data) and ``reason`` for data lines."""
    kind = (F.when(F.col("stripped") == "", F.lit("empty"))
            .when((F.col("line_no") == 1) & (F.col("header") == 1) & (F.col("stripped") == F.col("header_text")),
                  F.lit("header"))
            .otherwise(F.lit("data")))
    reason = (F.when(F.col("line_kind") != "data", F.lit(None).cast("string"))
              .when(F.col("unclosed"), F.lit("unclosed_quote"))
              .when(F.size("tokens") != F.col("n_fields"), F.lit("wrong_token_count"))
              .when(misfit_any(), F.lit("wrong_type")))
    return tok_df.withColumn("line_kind", kind).withColumn("reason", reason)


def typed_values() -> Column:
    """Per field: canonical text of the value; null unless the line parses."""
    vals = F.transform(F.col("fields"), lambda f, i: F.when(_tok(i).isNotNull(), T.typed_text(f["hive_type"], _tok(i))))
    return F.when((F.col("line_kind") == "data") & F.col("reason").isNull(), vals)


def parsed_lines(lines_with_feed: DataFrame) -> DataFrame:
    return classified(tokenized(lines_with_feed)).withColumn("values", typed_values())


def typed_parse_lines(landed: DataFrame, files: DataFrame) -> DataFrame:
    return parsed_lines(with_feed(landed, files)).select("batch", "file", "line_no", "landed_at", "line_kind",
                                                        "reason", "values")


def quarantine(landed: DataFrame, files: DataFrame) -> DataFrame:
    """Current-copy lines that cannot be loaded, with the reason."""
    cur = current_copies(landed)
    df = with_feed(cur, files, "left")
    p = names.parse_batch_name(F.col("batch"))
    df = df.withColumn("_wf", p["well_formed"])
    parsed = parsed_lines(df.withColumn("delimiter", F.coalesce("delimiter", F.lit(","))))
    reason = (F.when(~F.col("_wf"), F.lit("bad_batch_name"))
              .when(F.col("path").isNull(), F.lit("no_descriptor"))
              .otherwise(F.col("reason")))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("batch", "file", "line_no", "landed_at", "line", "reason"))


def header_line_detection(landed: DataFrame, files: DataFrame) -> DataFrame:
    df = with_feed(landed.where(F.col("line_no") == 1), files)
    return (df.where(T.strip_line(F.col("line")) == F.col("header_text"))
            .select("batch", "file", "landed_at", F.coalesce(F.col("header") == 1, F.lit(False)).alias("declared")))


def unbalanced_quote_lines(landed: DataFrame, files: DataFrame) -> DataFrame:
    df = tokenized(with_feed(landed, files))
    return df.where("unclosed").select("batch", "file", "line_no", "landed_at", "line")


def non_ascii_lines(landed: DataFrame, files: DataFrame) -> DataFrame:
    cat = feed_catalog(files).select("stem", "delimiter")
    df = with_stem(landed).join(cat, "stem", "left")
    s = T.strip_line(F.col("line"))
    tab_ok = F.coalesce(F.contains(F.col("delimiter"), F.lit("\t")), F.lit(False))
    good = F.when(tab_ok, F.lit("^[\\t\\x20-\\x7E]*")).otherwise(F.lit("^[\\x20-\\x7E]*"))
    bad = F.when(tab_ok, F.lit("[^\\t\\x20-\\x7E]")).otherwise(F.lit("[^\\x20-\\x7E]"))
    df = df.withColumn("_s", s)
    prefix = F.call_function("regexp_extract", F.col("_s"), good, F.lit(0))
    pos = F.length(prefix) + 1
    return (df.where(F.call_function("regexp_like", F.col("_s"), bad))
            .select("batch", "file", "line_no", "landed_at", F.length("_s").cast("int").alias("n_chars"),
                    pos.cast("int").alias("first_bad_pos"),
                    F.call_function("ascii", F.substring(F.col("_s"), pos, F.lit(1))).cast("int").alias("first_bad_code")))
