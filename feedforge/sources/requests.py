"""Generation requests as typed on the command line, checked and parsed by Spark.

A request names a row count, a valid share in percent, an optional comma list of
fault names, an output folder and descriptor paths or folders.  Parsing mirrors the
command line: bad counts reject the request, a share outside 0-100 (or unreadable)
becomes 100, fault names may use the old spellings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions.draws import EXTRA_TOKEN, PRINTABLE_COUNT, REMOVED_CHARS, STRING_LENGTH
from feedforge.functions.names import batch_name
from feedforge.sources.descriptors import parse_descriptors, resolve_arguments, validate_descriptors

# Fault kinds in their canonical order, and the old command-line spellings.
FAULT_KINDS = ("null_fault", "wrong_type", "extra_columns")
FAULT_ALIASES = {"MORECOLUMNS": "extra_columns", "TYPEFALSE": "wrong_type", "WBOOL": "null_fault"}
DEFAULT_BLOCK = 10


def parse_row_count(arg: Column) -> Column:
    """Optional ``+`` then ASCII digits, at most 2147483647; else null."""
    return F.when(arg.rlike(r"^\+?[0-9]+\z"), F.regexp_replace(arg, r"^\+", "").try_cast("int"))


def parse_valid_pct(arg: Column) -> Column:
    """``struct<valid_pct, pct_clamped>``: unreadable or out-of-range shares become 100."""
    v = F.when(arg.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), arg.try_cast("double"))
    bad = v.isNull() | (v < 0) | (v > 100)
    return F.struct(F.when(bad, F.lit(100.0)).otherwise(v).alias("valid_pct"), bad.alias("pct_clamped"))


def faulty_per_block(valid_pct: Column, block=DEFAULT_BLOCK) -> Column:
    """k = floor((100 - p) * b / 100): how many slots at the end of each block are faulty."""
    b = block if isinstance(block, Column) else F.lit(block)
    return F.floor((F.lit(100.0) - valid_pct) * b / F.lit(100.0)).cast("int")


def canonical_fault(name: Column) -> Column:
    expr = F.when(name.isin(*FAULT_KINDS), name)
    for old, new in FAULT_ALIASES.items():
        expr = expr.when(name == old, F.lit(new))
    return expr


def fault_kinds(faults_arg: Column, k: Column) -> Column:
    """``struct<kinds, error>`` for a raw fault list; null list means every kind."""
    names = F.filter(F.transform(F.split(faults_arg, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", "")),
                     lambda x: x != "")
    mapped = F.transform(names, canonical_fault)
    unknown = F.exists(mapped, lambda x: x.isNull())
    kinds = F.filter(F.array(*[F.lit(x) for x in FAULT_KINDS]), lambda x: F.array_contains(mapped, x))
    error = (F.when(faults_arg.isNull(), F.lit(None).cast("string"))
             .when(unknown, F.lit("unknown_fault"))
             .when((F.size(kinds) == 0) & (k > 0), F.lit("no_faults")))
    all_kinds = F.array(*[F.lit(x) for x in FAULT_KINDS])
    return F.struct(F.when(error.isNull(), F.when(faults_arg.isNull(), all_kinds).otherwise(kinds)).alias("kinds"),
                    error.alias("error"))


def parse_requests(requests: DataFrame, block=DEFAULT_BLOCK) -> DataFrame:
    """Requests with ``row_count``, ``valid_pct``, ``pct_clamped``, ``k``, ``kinds`` and
    ``fault_error`` added."""
    pct = parse_valid_pct(F.col("valid_pct_arg"))
    df = requests.select("*", parse_row_count(F.col("row_count_arg")).alias("row_count"),
                         pct["valid_pct"].alias("valid_pct"), pct["pct_clamped"].alias("pct_clamped"))
    df = df.withColumn("k", faulty_per_block(F.col("valid_pct"), block))
    fk = fault_kinds(F.col("faults_arg"), F.col("k"))
    return df.withColumn("kinds", fk["kinds"]).withColumn("fault_error", fk["error"])


def fault_select(requests: DataFrame) -> DataFrame:
    return parse_requests(requests).select("request_id", "kinds", F.col("fault_error").alias("error"))


def request_arguments(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", F.explode("descriptor_args").alias("arg"))


def request_reach(requests: DataFrame, files: DataFrame) -> DataFrame:
    """(request_id, arg, path, found, reason) for every descriptor argument of every
    request; ``reason`` is the reached descriptor's validation verdict."""
    verdicts = validate_descriptors(parse_descriptors(files)).select("path", "reason")
    args = request_arguments(requests)
    reach = resolve_arguments(args, files)
    return (args.join(reach, "arg").join(verdicts, "path", "left")
            .select("request_id", "arg", "path", "found", "reason"))


def validate_requests(requests: DataFrame, files: DataFrame, block=DEFAULT_BLOCK) -> DataFrame:
    """Parsed requests plus ``reason`` (first failing check) and ``ok``."""
    parsed = parse_requests(requests, block)
    reach = request_reach(requests, files)
    per_request = reach.groupBy("request_id").agg(
        F.max(F.when(~F.col("found"), 1).otherwise(0)).alias("_missing"),
        F.max(F.when(F.col("found") & F.col("reason").isNotNull(), 1).otherwise(0)).alias("_invalid"))
    df = parsed.join(per_request, "request_id", "left")
    reason = (F.when(F.col("row_count").isNull(), F.lit("bad_count"))
              .when(F.col("fault_error").isNotNull(), F.col("fault_error"))
              .when(F.coalesce(F.col("_missing"), F.lit(1)) == 1, F.lit("no_descriptor"))
              .when(F.col("_invalid") == 1, F.lit("invalid_descriptor")))
    return df.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull()).drop("_missing", "_invalid")


def request_validation(requests: DataFrame, files: DataFrame) -> DataFrame:
    return validate_requests(requests, files).select(
        "request_id", "row_count", "valid_pct", "pct_clamped", "kinds", "ok", "reason")


def outputs_of(validated: DataFrame, files: DataFrame) -> DataFrame:
    """One row per (accepted request, reached descriptor) with the descriptor's settings, from the result of
    ``validate_requests``."""
    ok = validated.where("ok")
    args = request_arguments(ok)
    reach = args.join(resolve_arguments(args, files).where("found"), "arg").select("request_id", "path").distinct()
    desc = parse_descriptors(files).select("path", "name_file", "delimiter", "fields", "n_fields")
    out = ok.join(reach, "request_id").join(desc, "path")
    return out.withColumn("batch", batch_name(F.col("name_file"), F.col("valid_pct"), F.col("submitted_at")))


def accepted_outputs(requests: DataFrame, files: DataFrame, block=DEFAULT_BLOCK) -> DataFrame:
    return outputs_of(validate_requests(requests, files, block), files)


def batch_names(requests: DataFrame, files: DataFrame) -> DataFrame:
    return accepted_outputs(requests, files).select("request_id", "path", "batch")


def whole_block_rows(n: Column) -> Column:
    """Rows the command line writes: 10 * ceil((n - 1) / 10) for n >= 2, else 0."""
    return F.when(n >= 2, (F.ceil((n.cast("bigint") - 1) / 10) * 10)).otherwise(F.lit(0)).cast("bigint")


def valid_exact(n: Column, k: Column, block=DEFAULT_BLOCK) -> Column:
    b = F.lit(block)
    return (F.floor(n / b) * (b - k) + F.least(F.pmod(n, b), b - k)).cast("bigint")


def mean_int_size() -> float:
    """Mean printed length of a uniform signed 32-bit integer."""
    digits = sum((top - 10**k + 1) for top in (2**31 - 1, 2**31) for k in range(10))
    return (1 + digits + 2**31) / 2**32  # zero has one digit, half of all numbers a sign


# Mean sizes of drawn tokens: a tenth of the doubles have one decimal; strings lose 2 of 94 characters and gain quotes.
DOUBLE_SIZE, INT_SIZE, STRING_SIZE = 3.9, mean_int_size(), STRING_LENGTH * (1 - len(REMOVED_CHARS) / PRINTABLE_COUNT) + 2


def mean_line_sizes(fields: Column, delimiter: Column) -> dict[str, Column]:
    """Mean bytes of a line of each kind, its newline included."""
    def line(size, tokens=F.size(fields)):
        sizes = F.aggregate(fields, F.lit(0.0), lambda total, f: total + size(f))
        return sizes + (tokens - 1) * F.octet_length(delimiter) + 1

    def valid(f):
        return (F.when(f["hive_type"] == "double", F.lit(DOUBLE_SIZE)).when(f["hive_type"] == "int", F.lit(INT_SIZE))
                .otherwise(F.lit(STRING_SIZE)))

    return {"valid": line(valid),
            "null_fault": line(lambda f: F.when(f["nullable"], F.lit(DOUBLE_SIZE / 2)).otherwise(F.lit(STRING_SIZE / 2))),
            "wrong_type": line(lambda f: F.when(f["hive_type"] == "string", F.lit(DOUBLE_SIZE)).otherwise(F.lit(STRING_SIZE))),
            "extra_columns": line(lambda f: valid(f) + len(EXTRA_TOKEN), 2 * F.size(fields))}


def generation_cost(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Batches, lines and expected bytes that each accepted request will write."""
    sizes = mean_line_sizes(F.col("fields"), F.col("delimiter"))
    faulty = sum((F.when(F.array_contains("kinds", kind), sizes[kind]).otherwise(F.lit(0.0)) for kind in FAULT_KINDS), F.lit(0.0))
    lines = whole_block_rows(F.col("row_count"))
    bad = (lines / 10 * F.col("k")).cast("bigint")
    size = (lines - bad) * sizes["valid"] + F.when(bad > 0, bad * faulty / F.size("kinds")).otherwise(F.lit(0.0))
    return accepted_outputs(requests, files).groupBy("request_id").agg(
        F.first("out_dir").alias("out_dir"), F.count("*").cast("int").alias("n_batches"), F.sum(lines).alias("n_lines"),
        F.sum(size).alias("bytes"))


def request_row_plan(requests: DataFrame, files: DataFrame) -> DataFrame:
    out = accepted_outputs(requests, files)
    n = F.col("row_count")
    rows_blocks = whole_block_rows(n)
    valid_blocks = (rows_blocks / 10 * (10 - F.col("k"))).cast("bigint")
    ve = valid_exact(n, F.col("k"))
    return out.select("request_id", "path", "name_file", n.alias("n"), "k",
                      rows_blocks.alias("rows_blocks"), valid_blocks.alias("valid_blocks"),
                      (rows_blocks - valid_blocks).alias("faulty_blocks"),
                      ve.alias("valid_exact"), (n - ve).cast("bigint").alias("faulty_exact"))


def batch_name_collisions(requests: DataFrame, files: DataFrame) -> DataFrame:
    out = accepted_outputs(requests, files).select("batch", "request_id", "path", "submitted_at")
    return (out.groupBy("batch")
            .agg(F.count_distinct("request_id", "path").alias("n_writers"),
                 F.array_sort(F.collect_set("request_id")).alias("request_ids"),
                 F.max_by("request_id", F.struct("submitted_at", "request_id")).alias("survivor"))
            .where(F.col("n_writers") >= 2))
