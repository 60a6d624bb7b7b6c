"""Table descriptors: JSON files that declare a feed's output stem, delimiter and fields.

The descriptor table holds one row per file found in the descriptor folders
(``path``, ``modified_at``, ``body``).  Bodies are parsed with Spark's variant type, so
each setting is checked against its exact JSON type (a number is not a string, ``1.0``
is not an integer).  The folder catalog is small, fixed-size metadata: one row per
feed, not per data row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.functions.tokens import SUPPORTED_TYPES
from feedforge.session import new_scratch

FIELD_TYPE = "array<struct<name:string,hive_type:string,nullable:boolean,pivot:boolean>>"

# Verdicts of descriptor_scan, in the order they are checked.
SCAN_ERRORS = ("skipped", "not_json", "no_name_file", "no_delimiter", "no_fields",
               "empty_fields", "bad_field", "unknown_type")


def _jtype(v: Column, key: str) -> Column:
    """Variant type name of ``v[key]`` (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID``...)."""
    return F.schema_of_variant(F.variant_get(v, f"$['{key}']", "variant"))


def _jstring(v: Column, key: str) -> Column:
    return F.when(_jtype(v, key) == "STRING", F.variant_get(v, f"$['{key}']", "string"))


def _jint(v: Column, key: str) -> Column:
    return F.when(_jtype(v, key) == "BIGINT", F.try_variant_get(v, f"$['{key}']", "int"))


def file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def folder(path: Column) -> Column:
    """Everything before the last ``/``."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def is_hidden(path: Column) -> Column:
    """Files a folder listing skips: names starting with ``_`` or ``.``."""
    n = file_name(path)
    return F.startswith(n, F.lit("_")) | F.startswith(n, F.lit("."))


def load_catalog(files: DataFrame) -> DataFrame:
    """Parse the descriptor files once and read the result back from the shared work folder.

    Later steps of a job then plan against a small table of known size instead of parsing
    the files again.
    """
    spark = files.sparkSession
    path = new_scratch(spark, "descriptors")
    parsed = parse_descriptors(files)
    parsed.write.parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


def parse_descriptors(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per descriptor file with every top-level setting, the field list (null if a
    check other than that of its types fails) and the first failing check (``error``; null
    when the file can drive generation).  Columns named in ``keep`` are carried along.
    An already parsed catalog is returned unchanged."""
    if "error" in files.columns and "body" not in files.columns:
        return files
    body = F.col("body")
    trimmed = F.regexp_replace(body, r"^\s+|\s+$", "")
    # Wrapping in [...] makes trailing content after the first object a parse error.
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    obj = F.variant_get(wrapped, "$[0]", "variant")
    one_object = (F.startswith(trimmed, F.lit("{")) & F.endswith(trimmed, F.lit("}"))
                  & F.startswith(F.schema_of_variant(obj), F.lit("OBJECT"))
                  & F.variant_get(wrapped, "$[1]", "variant").isNull())
    df = files.select("path", *keep, F.when(one_object, obj).alias("v"))
    v = F.col("v")
    fields_type = _jtype(v, "fields")
    elems = F.when(F.startswith(fields_type, F.lit("ARRAY")), F.variant_get(v, "$['fields']", "array<variant>"))
    df = df.select(
        "path", *keep, "v",
        _jstring(v, "nameFile").alias("name_file"),
        _jstring(v, "delimiter").alias("delimiter"),
        _jstring(v, "quoteChar").alias("quote_char"),
        _jstring(v, "tableName").alias("table_name"),
        _jstring(v, "sourceGroup").alias("source_group"),
        _jint(v, "header").alias("header"),
        _jint(v, "footer").alias("footer"),
        _jint(v, "fieldsNumber").alias("fields_number"),
        elems.alias("elems"),
    )
    e = F.col("elems")

    def good_field(x):
        return ((_jtype(x, "name") == "STRING") & (_jtype(x, "hiveType") == "STRING")
                & (_jtype(x, "nullable") == "BOOLEAN") & (_jtype(x, "pivot") == "BOOLEAN"))

    bad_field = F.exists(e, lambda x: ~F.coalesce(good_field(x), F.lit(False)))
    unknown_type = F.exists(e, lambda x: ~F.variant_get(x, "$['hiveType']", "string").isin(*SUPPORTED_TYPES))
    error = (F.when(is_hidden(F.col("path")), F.lit("skipped"))
             .when(v.isNull(), F.lit("not_json"))
             .when(F.coalesce(F.col("name_file"), F.lit("")) == "", F.lit("no_name_file"))
             .when(F.coalesce(F.col("delimiter"), F.lit("")) == "", F.lit("no_delimiter"))
             .when(e.isNull(), F.lit("no_fields"))
             .when(F.size(e) == 0, F.lit("empty_fields"))
             .when(bad_field, F.lit("bad_field"))
             .when(unknown_type, F.lit("unknown_type")))
    fields = F.transform(e, lambda x: F.struct(
        F.variant_get(x, "$['name']", "string").alias("name"),
        F.variant_get(x, "$['hiveType']", "string").alias("hive_type"),
        F.variant_get(x, "$['nullable']", "boolean").alias("nullable"),
        F.variant_get(x, "$['pivot']", "boolean").alias("pivot")))
    return df.select(
        "path", *keep, "name_file", "delimiter", "quote_char", "table_name", "source_group",
        "header", "footer", "fields_number",
        F.when(e.isNotNull(), F.size(e)).alias("n_fields"),
        error.alias("error"),
        F.when(error.isNull() | (error == "unknown_type"), fields).cast(FIELD_TYPE).alias("fields"),
    )


def descriptor_scan(files: DataFrame) -> DataFrame:
    return parse_descriptors(files).select(
        "path", "name_file", "delimiter", "quote_char", "table_name", "source_group",
        "header", "footer", "fields_number", F.col("n_fields").cast("int").alias("n_fields"), "error")


def validate_descriptors(parsed: DataFrame) -> DataFrame:
    """Parsed descriptors plus ``reason``: the scan error, else ``duplicate_name_file``
    when another passing descriptor declares the same output stem.  Hidden files keep
    ``skipped`` so explicit references to them still fail."""
    w = Window.partitionBy("name_file")
    dup = F.count(F.when(F.col("error").isNull(), F.lit(1))).over(w) > 1
    return parsed.withColumn(
        "reason",
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(dup, F.lit("duplicate_name_file")))


def descriptor_validation(files: DataFrame) -> DataFrame:
    v = validate_descriptors(parse_descriptors(files))
    return v.where(F.col("error").isNull() | (F.col("error") != "skipped")).select(
        "path", F.col("reason").isNull().alias("ok"), "reason")


def valid_descriptors(files: DataFrame) -> DataFrame:
    """Descriptors that pass validation: the ones generation and loads may use."""
    return validate_descriptors(parse_descriptors(files)).where(F.col("reason").isNull()).drop("reason", "error")


def scanned_ok(files: DataFrame) -> DataFrame:
    """Descriptors with a null scan error (shared stems allowed)."""
    return parse_descriptors(files).where(F.col("error").isNull()).drop("error")


def field_catalog(files: DataFrame) -> DataFrame:
    return scanned_ok(files).select("path", "name_file", F.posexplode("fields").alias("pos", "f")).select(
        "path", "name_file", F.col("pos").cast("int").alias("pos"), F.col("f.name").alias("name"),
        F.col("f.hive_type").alias("hive_type"), F.col("f.nullable").alias("nullable"),
        F.col("f.pivot").alias("pivot"))


def descriptor_options(files: DataFrame) -> DataFrame:
    return scanned_ok(files).select("path", "name_file", "delimiter", "quote_char", "header")


SQL_TYPE = {"double": "DOUBLE", "string": "STRING", "int": "INT"}


def ddl_of(fields: Column) -> Column:
    """``\\`name\\` TYPE [NOT NULL], ...`` for a typed field list."""
    def one(f):
        t = F.when(f["hive_type"] == "double", "DOUBLE").when(f["hive_type"] == "int", "INT").otherwise("STRING")
        return F.concat(F.lit("`"), F.replace(f["name"], F.lit("`"), F.lit("``")), F.lit("` "), t,
                        F.when(~f["nullable"], F.lit(" NOT NULL")).otherwise(F.lit("")))
    return F.array_join(F.transform(fields, one), ", ")


def descriptor_to_ddl(files: DataFrame) -> DataFrame:
    return scanned_ok(files).select("path", "name_file", ddl_of(F.col("fields")).alias("ddl"))


def descriptor_summary(files: DataFrame) -> DataFrame:
    f = F.col("fields")

    def n(pred):
        return F.size(F.filter(f, pred)).cast("int")

    return scanned_ok(files).select(
        "path", "name_file", "table_name", F.col("n_fields").cast("int").alias("n_fields"),
        n(lambda x: x["hive_type"] == "double").alias("n_double"),
        n(lambda x: x["hive_type"] == "string").alias("n_string"),
        n(lambda x: x["hive_type"] == "int").alias("n_int"),
        n(lambda x: ~x["nullable"]).alias("n_required"),
        n(lambda x: x["pivot"]).alias("n_pivot"),
        "fields_number",
        (F.col("fields_number") == F.col("n_fields")).alias("count_agrees"))


def duplicate_name_files(files: DataFrame) -> DataFrame:
    p = parse_descriptors(files)
    declared = p.where(F.coalesce(F.col("error"), F.lit("")) != "not_json").where(
        F.coalesce(F.col("name_file"), F.lit("")) != "")
    return (declared.groupBy("name_file")
            .agg(F.count("*").alias("n_files"), F.array_sort(F.collect_list("path")).alias("paths"))
            .where(F.col("n_files") >= 2))


def resolve_arguments(args: DataFrame, files: DataFrame) -> DataFrame:
    """Descriptor files reached by each argument (column ``arg``).

    An argument reaches a file it names exactly, or, after dropping one trailing ``/``,
    the direct, non-hidden files of the folder it names.  Returns
    ``(arg, path, found, error)``, with one ``found = false`` row for an argument that
    reaches nothing.
    """
    scan = parse_descriptors(files).select("path", "error", folder(F.col("path")).alias("folder"),
                                           is_hidden(F.col("path")).alias("hidden"))
    a = args.select("arg").distinct()
    by_file = a.join(scan, a["arg"] == scan["path"]).select("arg", "path", "error")
    a2 = a.withColumn("as_folder", F.regexp_replace("arg", "/$", ""))
    by_folder = (a2.join(scan, (a2["as_folder"] == scan["folder"]) & ~scan["hidden"])
                 .select("arg", "path", "error"))
    reached = by_file.unionByName(by_folder).distinct().withColumn("found", F.lit(True))
    missing = (a.join(reached.select("arg").distinct(), "arg", "left_anti")
               .select("arg", F.lit(None).cast("string").alias("path"), F.lit(None).cast("string").alias("error"),
                       F.lit(False).alias("found")))
    return reached.unionByName(missing).select("arg", "path", "found", "error")
