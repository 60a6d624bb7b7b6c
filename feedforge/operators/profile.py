"""Profiles of landed feeds: line shapes, token counts, type fit, nulls, cardinality,
token lengths, inferred schemas and per-batch quality.

All profiles aggregate by (stem, position) or by batch.  The aggregates are
algebraic or sketch-based (HyperLogLog++ for distinct counts, the Greenwald-Khanna
style ``percentile_approx`` for quantiles), so Spark combines them map-side and a
hot stem costs no more than a cold one after the partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.functions import names
from feedforge.functions import tokens as T
from feedforge.operators.parse import feed_catalog, parsed_lines, tokenized, with_feed, with_stem
from feedforge.sources.landed import current_copies


def current_parsed(landed: DataFrame, files: DataFrame) -> DataFrame:
    """Current copies of batches whose stem has a descriptor, tokenized and classified."""
    known = with_stem(landed).join(feed_catalog(files).select("stem"), "stem", "left_semi").drop("stem")
    return parsed_lines(with_feed(current_copies(known), files))


def data_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("line_kind") == "data") & ~F.col("unclosed"))


def full_width(parsed: DataFrame) -> DataFrame:
    """Data lines whose token count equals the descriptor's field count."""
    return data_lines(parsed).where(F.size("tokens") == F.col("n_fields"))


def field_tokens(lines: DataFrame) -> DataFrame:
    """One row per (line, field): ``pos``, ``name``, ``hive_type``, ``nullable``, ``tok``, ``q``."""
    cells = F.transform(F.col("fields"), lambda f, i: F.struct(
        i.cast("int").alias("pos"), f["name"].alias("name"), f["hive_type"].alias("hive_type"),
        f["nullable"].alias("nullable"), F.get(F.col("tokens"), i).alias("tok"),
        F.get(F.col("quoted"), i).alias("q")))
    return lines.select("stem", "batch", F.explode(cells).alias("c")).select("stem", "batch", "c.*")


def shape_letters() -> Column:
    return F.transform(F.col("tokens"), lambda t, i: T.shape_letter(t, F.get(F.col("quoted"), i)))


def shape_class(letters: Column) -> Column:
    expected = F.transform(F.col("fields"), lambda f: T.expected_letter(f["hive_type"]))
    n = F.col("n_fields")
    same_width = F.size(letters) == n
    per_field = F.transform(F.col("fields"), lambda f, i: F.struct(
        F.get(letters, i).alias("l"), T.expected_letter(f["hive_type"]).alias("e"), f["nullable"].alias("nl")))
    wrong = F.forall(per_field, lambda x: (x["l"] != "E") & (x["l"] != x["e"]))
    nulled = (F.exists(per_field, lambda x: x["l"] == "E")
              & F.forall(per_field, lambda x: (x["l"] == "E")
                         | (x["l"] == F.when(x["nl"], F.lit("D")).otherwise(F.lit("S")))))
    extra = F.flatten(F.transform(expected, lambda e: F.array(e, F.lit("X"))))
    return (F.when(same_width & (letters == expected), F.lit("valid_shape"))
            .when((F.size(letters) == 2 * n) & (letters == extra), F.lit("extra_columns_shape"))
            .when(same_width & wrong, F.lit("wrong_type_shape"))
            .when(same_width & nulled, F.lit("null_fault_shape"))
            .otherwise(F.lit("other")))


def with_shapes(lines: DataFrame) -> DataFrame:
    df = lines.withColumn("_letters", shape_letters())
    return (df.withColumn("shape", F.array_join("_letters", ""))
            .withColumn("shape_class", shape_class(F.col("_letters"))).drop("_letters"))


def line_shape_profile(landed: DataFrame, files: DataFrame) -> DataFrame:
    return with_shapes(data_lines(current_parsed(landed, files))).select(
        "batch", "file", "line_no", "shape", "shape_class")


def token_count_histogram(landed: DataFrame, files: DataFrame) -> DataFrame:
    d = data_lines(current_parsed(landed, files))
    return (d.groupBy("stem", F.size("tokens").cast("int").alias("n_tokens"))
            .agg(F.first("n_fields").alias("n_fields"), F.count("*").alias("lines")))


def field_type_violations(landed: DataFrame, files: DataFrame) -> DataFrame:
    ft = field_tokens(full_width(current_parsed(landed, files)))
    present = F.col("tok").isNotNull()
    bad = present & ~T.fits_type(F.col("hive_type"), F.col("tok"), F.col("q"))
    agg = ft.groupBy("stem", "pos").agg(
        F.first("name").alias("name"), F.first("hive_type").alias("hive_type"),
        F.count(F.when(present, 1)).alias("tokens"), F.count(F.when(bad, 1)).alias("violations"))
    return agg.withColumn("share", F.when(F.col("tokens") > 0, F.col("violations") / F.col("tokens")))


def null_rate_by_field(landed: DataFrame, files: DataFrame) -> DataFrame:
    ft = field_tokens(full_width(current_parsed(landed, files)))
    agg = ft.groupBy("stem", "pos").agg(
        F.first("name").alias("name"), F.first("nullable").alias("nullable"),
        F.count("*").alias("lines"), F.count(F.when(F.col("tok").isNull(), 1)).alias("nulls"))
    return agg.withColumn("null_share", F.col("nulls") / F.col("lines"))


def field_cardinality_profile(landed: DataFrame, files: DataFrame, rsd: float = 0.01) -> DataFrame:
    ft = field_tokens(full_width(current_parsed(landed, files)))
    return ft.groupBy("stem", "pos").agg(
        F.count("tok").alias("non_null"),
        F.approx_count_distinct("tok", rsd).cast("double").alias("distinct_estimate"))


def token_length_quantiles(landed: DataFrame, files: DataFrame, accuracy: int = 10000) -> DataFrame:
    ft = field_tokens(full_width(current_parsed(landed, files))).where(F.col("tok").isNotNull())
    ln = F.length("tok")
    agg = ft.groupBy("stem", "pos").agg(
        F.count("*").alias("tokens"), F.percentile_approx(ln, [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max(ln).alias("max_len"))
    return agg.select("stem", "pos", "tokens", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"),
                      F.col("max_len").cast("int").alias("max_len"))


def infer_line_schema(landed: DataFrame, files: DataFrame) -> DataFrame:
    """Field count (most common token count) and narrowest type per position, per stem.

    Lines are split once: types are gathered for every token count, then the most common count is kept.
    """
    cat = feed_catalog(files).select("stem", "delimiter", "header", "header_text", "n_fields", "fields")
    cur = with_stem(current_copies(landed)).where(F.col("stem").isNotNull())
    df = cur.join(cat, "stem", "left").withColumn("delimiter", F.coalesce("delimiter", F.lit(",")))
    t = tokenized(df)
    header = (F.col("line_no") == 1) & F.coalesce(F.col("header") == 1, F.lit(False)) & (
        F.col("stripped") == F.col("header_text"))
    lines = t.where(~F.col("unclosed") & (F.col("stripped") != "") & ~F.coalesce(header, F.lit(False)))
    cells = lines.select("stem", F.size("tokens").alias("n_fields"),
                         F.posexplode(F.arrays_zip("tokens", "quoted")).alias("pos", "c"))
    tok, q = F.col("c.tokens"), F.col("c.quoted")
    agg = cells.groupBy("stem", "n_fields", "pos").agg(
        F.bool_and(tok.isNull() | T.is_int_token(tok, q)).alias("all_int"),
        F.bool_and(tok.isNull() | T.is_decimal_token(tok, q)).alias("all_dec"),
        F.bool_or(tok.isNotNull()).alias("any_value"),
        F.bool_or(tok.isNull()).alias("nullable"),
        F.count("*").alias("lines"))
    rank = F.struct("lines", -F.col("n_fields"))
    agg = agg.withColumn("usual", F.max(rank).over(Window.partitionBy("stem"))).where(F.col("usual") == rank)
    hive = (F.when(~F.col("any_value"), F.lit("string")).when(F.col("all_int"), F.lit("int"))
            .when(F.col("all_dec"), F.lit("double")).otherwise(F.lit("string")))
    return agg.select("stem", F.col("n_fields").cast("int").alias("n_fields"), F.col("pos").cast("int").alias("pos"),
                      hive.alias("hive_type"), "nullable", "lines")


def schema_drift_report(landed: DataFrame, files: DataFrame) -> DataFrame:
    inferred = infer_line_schema(landed, files)
    cat = feed_catalog(files)
    declared = cat.select("stem", F.posexplode("fields").alias("pos", "f")).select(
        "stem", F.col("pos").cast("int").alias("pos"), F.col("f.hive_type").alias("declared_type"),
        F.col("f.nullable").alias("declared_nullable"))
    stems = inferred.select("stem").distinct().join(cat.select("stem"), "stem")
    i = inferred.join(stems, "stem").select("stem", "pos", F.col("hive_type").alias("inferred_type"),
                                            F.col("nullable").alias("inferred_nullable"))
    d = declared.join(stems, "stem")
    j = d.join(i, ["stem", "pos"], "full")
    accepted = (F.when(F.col("declared_type") == "double", F.col("inferred_type").isin("int", "double"))
                .when(F.col("declared_type") == "int", F.col("inferred_type") == "int")
                .otherwise(F.lit(True)))
    drift = (F.when(F.col("inferred_type").isNull(), F.lit("missing_field"))
             .when(F.col("declared_type").isNull(), F.lit("extra_field"))
             .when(~accepted, F.lit("type"))
             .when(F.col("inferred_nullable") & ~F.col("declared_nullable"), F.lit("nullability")))
    return (j.withColumn("drift", drift).where(F.col("drift").isNotNull())
            .select("stem", "pos", "declared_type", "inferred_type", "drift"))


def batch_quality_report(landed: DataFrame, files: DataFrame) -> DataFrame:
    p = current_parsed(landed, files)
    kind, reason = F.col("line_kind"), F.col("reason")
    per_batch = p.groupBy("batch").agg(
        F.first("stem").alias("stem"),
        F.count_distinct("file").alias("files"),
        F.count(F.when(kind == "data", 1)).alias("data_lines"),
        F.count(F.when(kind == "header", 1)).alias("header_lines"),
        F.count(F.when(kind == "empty", 1)).alias("empty_lines"),
        F.count(F.when((kind == "data") & reason.isNull(), 1)).alias("parsed"),
        F.count(F.when(reason == "unclosed_quote", 1)).alias("unclosed_quote"),
        F.count(F.when(reason == "wrong_token_count", 1)).alias("wrong_token_count"),
        F.count(F.when(reason == "wrong_type", 1)).alias("wrong_type"))
    times = landed.groupBy("batch").agg(F.min("landed_at").alias("first_landed_at"),
                                        F.max("landed_at").alias("last_landed_at"))
    pn = names.parse_batch_name(F.col("batch"))
    return (per_batch.join(times, "batch")
            .select("batch", "stem", "files", "data_lines", "header_lines", "empty_lines", "parsed",
                    "unclosed_quote", "wrong_token_count", "wrong_type",
                    pn["valid_pct"].alias("declared_valid_pct"),
                    F.when(F.col("data_lines") > 0, F.col("parsed") / F.col("data_lines")).alias("parsed_share"),
                    "first_landed_at", "last_landed_at"))


def declared_vs_observed_share(landed: DataFrame, files: DataFrame) -> DataFrame:
    is_data = F.col("line_kind") == "data"
    shaped = current_parsed(landed, files).withColumn("_vs", F.when(~is_data | F.col("unclosed"), F.lit(False)).otherwise(
        shape_class(shape_letters()) == "valid_shape"))
    agg = shaped.groupBy("batch", "stem").agg(F.count(F.when(is_data, 1)).alias("data_lines"),
                                              F.count(F.when(F.col("_vs"), 1)).alias("valid_shaped"))
    pn = names.parse_batch_name(F.col("batch"))
    agg = agg.withColumn("declared_pct", pn["valid_pct"]).where(
        pn["well_formed"] & (F.col("declared_pct") >= 0) & (F.col("declared_pct") <= 100))
    k = F.floor((F.lit(100.0) - F.col("declared_pct")) / 10)
    observed = F.when(F.col("data_lines") > 0, 100.0 * F.col("valid_shaped") / F.col("data_lines"))
    return agg.select("batch", "stem", "declared_pct", (10.0 * (10 - k)).cast("double").alias("effective_pct"),
                      "data_lines", "valid_shaped", observed.alias("observed_pct"),
                      (observed - 10.0 * (10 - k)).alias("gap"))
