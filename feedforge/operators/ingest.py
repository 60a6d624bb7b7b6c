"""Loading landed batches into typed target tables, and auditing the loads.

A load selects batches by a name pattern, parses their current lines by each batch's
descriptor, appends the rows that parse (the i-th field into the i-th target
column), sets the rest apart in a quarantine table and logs one attempt per batch.
The parsed lines are written once to the work folder and every output is derived
from that copy, so the parse runs once and a lost executor never forces a re-parse
of the landed data.

Targets are Parquet folders partitioned by ``src_batch``, ``load_attempt_id`` and ``load_run``, the name of
the run that wrote the rows.  Every load is a run of its own, so loading the same lines again appends them again.
A run that was stopped can go on under its name: it replaces what it wrote before.  A batch reload also empties the
batch's partitions of earlier runs; an emptied partition holds one row without ``loaded_at``, which reads leave out.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from feedforge.functions.names import minutes_between
from feedforge.operators.parse import feed_catalog, parsed_lines, with_feed
from feedforge.sources.batches import select_batches
from feedforge.sources.landed import current_copies

CONTACT_TABLE = "crm_contact_hist"
PROFILE_TABLE = "ins_profile"
CONTACT_PATTERN = r"^(?<filename>feed00[13-6]\.dat).*"
PROFILE_PATTERN = r"^(?<filename>feed00[2789]\.dat).*"

# Typed columns of the two targets, in descriptor field order.
CONTACT_COLUMNS = [("customer_key", "double"), ("treatment_key", "double"), ("contact_status", "double"),
                   ("contact_time", "string"), ("update_time", "string"), ("extra_fields", "string"),
                   ("cell_code", "string")]
PROFILE_COLUMNS = [(c, "string") for c in (
    "person_ref", "age_band", "client_state", "cnt_acc", "cnt_life", "cnt_care", "cnt_base", "cnt_funeral",
    "cnt_other", "ten_acc", "ten_life", "ten_care", "ten_base", "ten_funeral", "ten_other")]
PARTITIONS = ("src_batch", "load_attempt_id", "load_run")
LINEAGE_COLUMNS = [("src_batch", "string"), ("loaded_at", "timestamp"), ("load_attempt_id", "bigint")]
TARGET_COLUMNS = {CONTACT_TABLE: CONTACT_COLUMNS, PROFILE_TABLE: PROFILE_COLUMNS}

LOG_SCHEMA = ("attempt_id bigint, run_id bigint, app_name string, pattern string, mode string, batch string, "
              "target_table string, started_at timestamp, ended_at timestamp, status string, lines_read bigint, "
              "rows_appended bigint, rows_rejected bigint")
QUARANTINE_SCHEMA = "batch string, file string, line_no bigint, landed_at timestamp, line string, reason string"


def target_schema(columns) -> str:
    return ", ".join(f"{n} {t}" for n, t in [*columns, *LINEAGE_COLUMNS])


def target_rows(parsed: DataFrame, columns, run_ts, attempt_id) -> DataFrame:
    """Target rows from parsed data lines that parse: field i into column i."""
    ok = parsed.where((F.col("line_kind") == "data") & F.col("reason").isNull())
    cols = [F.get(F.col("values"), i).cast(t).alias(n) for i, (n, t) in enumerate(columns)]
    ts = run_ts if not isinstance(run_ts, str) else F.to_timestamp(F.lit(run_ts))
    ts = ts if hasattr(ts, "alias") else F.lit(ts)
    aid = attempt_id if hasattr(attempt_id, "alias") else F.lit(attempt_id)
    return ok.select(*cols, F.col("batch").alias("src_batch"), ts.cast("timestamp").alias("loaded_at"),
                     aid.cast("bigint").alias("load_attempt_id"))


def read_target(spark: SparkSession, path: str, columns) -> DataFrame:
    order = [n for n, _ in [*columns, *LINEAGE_COLUMNS]]
    return (spark.read.schema(target_schema(columns)).parquet(path).where(F.col("loaded_at").isNotNull())
            .select(*order))


def init_target(existing: DataFrame, path: str, columns) -> None:
    """Create a target folder holding ``existing`` rows, partitioned by source batch."""
    order = [n for n, _ in [*columns, *LINEAGE_COLUMNS]]
    (existing.select(*order, F.lit("before").alias("load_run")).write.mode("errorifexists").partitionBy(*PARTITIONS)
     .parquet(path))


def run_name(run: str | None) -> str:
    """``run``, or a new name for a load that does not go on with an earlier one."""
    return run or uuid.uuid4().hex


def write_runs(rows: DataFrame, path: str) -> None:
    """Write rows that name their ``load_run``; what the same run wrote for the same batch before is replaced."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(path))


def append_rows(rows: DataFrame, path: str, run: str | None = None) -> None:
    """Add rows.  With the name of an earlier ``run``, they replace what that run wrote for the same batches."""
    write_runs(rows.withColumn("load_run", F.lit(run_name(run))), path)


def replace_batches(rows: DataFrame, batches: DataFrame, path: str, columns, staging_path: str, run: str | None = None) -> None:
    """Put ``rows`` in the place of everything the target holds for ``batches``, in one write."""
    held = (rows.sparkSession.read.schema(f"{target_schema(columns)}, load_run string").parquet(path)
            .where(F.col("loaded_at").isNotNull() & (F.col("load_run") != run_name(run)))
            .join(batches.withColumnRenamed("batch", "src_batch"), "src_batch", "left_semi").select(*PARTITIONS).distinct())
    emptied = stage(held, staging_path).select(
        *(F.lit(None).cast(t).alias(n) for n, t in columns), "src_batch", F.lit(None).cast("timestamp").alias("loaded_at"),
        "load_attempt_id", "load_run")
    write_runs(rows.withColumn("load_run", F.lit(run_name(run))).unionByName(emptied), path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the work folder and read it back: a reliable cut of lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_load(landed: DataFrame, files: DataFrame, target_path: str, descriptor_path: str,
                pattern: str = CONTACT_PATTERN, run_ts=None, attempt_id: int = 0,
                columns=CONTACT_COLUMNS, run: str | None = None) -> DataFrame:
    """Parse every line the pattern selects (all copies, repeats kept) with one
    descriptor and append the rows that parse to the target.  Returns the new rows.
    A stopped load that is called again with its ``run`` name replaces its own rows."""
    cat = feed_catalog(files).where(F.col("path") == descriptor_path)
    if cat.limit(1).count() == 0:
        raise ValueError(f"descriptor {descriptor_path} is not usable for loads")
    selected = select_batches(landed, pattern).drop("stem")
    spec = cat.first()
    lit = _literal_feed(spec)
    lines = selected.select("*", *lit)
    rows = target_rows(parsed_lines(lines), columns, run_ts, attempt_id)
    append_rows(rows, target_path, run)
    return rows


def _literal_feed(spec) -> list:
    """A collected descriptor's settings as literal columns (one descriptor: bounded)."""
    fields = F.array(*[F.struct(F.lit(f["name"]).alias("name"), F.lit(f["hive_type"]).alias("hive_type"),
                                F.lit(f["nullable"]).alias("nullable"), F.lit(f["pivot"]).alias("pivot"))
                       for f in spec["fields"]])
    return [F.lit(spec["delimiter"]).alias("delimiter"), F.lit(spec["header"]).cast("int").alias("header"),
            fields.alias("fields"), F.lit(spec["n_fields"]).cast("int").alias("n_fields"),
            F.lit(spec["header_text"]).alias("header_text"), F.lit(spec["table_name"]).alias("table_name"),
            F.lit(spec["path"]).alias("path")]


def selected_lines(landed: DataFrame, files: DataFrame, pattern: str, table_name: str) -> DataFrame:
    """Current lines of the batches a pattern selects whose own descriptor feeds ``table_name``."""
    sel = select_batches(landed, pattern).drop("stem")
    lines = with_feed(current_copies(sel), files)
    return lines.where(F.col("table_name") == table_name)


def load_batches(spark: SparkSession, lines: DataFrame, table_name: str, target_path: str, log_path: str,
                 quarantine_path: str, staging_path: str, run_ts, attempt_id: int, pattern: str,
                 run_id: int | None = None, app_name: str | None = None, replace: bool = False,
                 run: str | None = None) -> DataFrame:
    """Parse ``lines`` once, append (or replace per batch) the rows that parse,
    quarantine the rest and log one SUCCEEDED attempt per loaded batch.

    Rows and log entries carry ``attempt_id``.  Loading again appends again; a load that stopped before its log was
    written goes on if called with the same ``run`` name, and replaces its rows and quarantined lines.  With ``replace``,
    batches of which no line parses lose their old rows too.
    Returns the rows written to the target.
    """
    columns = TARGET_COLUMNS[table_name]
    parsed = stage(parsed_lines(lines).select("batch", "file", "line_no", "landed_at", "line", "line_kind",
                                              "reason", "values"), staging_path)
    rows, run = target_rows(parsed, columns, run_ts, attempt_id), run_name(run)
    if replace:
        replace_batches(rows, parsed.select("batch").distinct(), target_path, columns, f"{staging_path}-replaced", run)
    else:
        append_rows(rows, target_path, run)
    bad = parsed.where(F.col("reason").isNotNull()).select("batch", "file", "line_no", "landed_at", "line", "reason")
    (bad.withColumn("load_run", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_run").parquet(quarantine_path))
    ts = F.to_timestamp(F.lit(run_ts)) if isinstance(run_ts, str) else F.lit(run_ts)
    log = parsed.groupBy("batch").agg(
        F.count(F.when(F.col("line_kind") == "data", 1)).alias("lines_read"),
        F.count(F.when((F.col("line_kind") == "data") & F.col("reason").isNull(), 1)).alias("rows_appended"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rows_rejected"))
    log = log.select(F.lit(attempt_id).cast("bigint").alias("attempt_id"),
                     F.lit(run_id if run_id is not None else attempt_id).cast("bigint").alias("run_id"),
                     F.lit(app_name).cast("string").alias("app_name"), F.lit(pattern).alias("pattern"),
                     F.lit("OVERWRITE" if replace else "APPEND").alias("mode"), "batch",
                     F.lit(table_name).alias("target_table"), ts.cast("timestamp").alias("started_at"),
                     ts.cast("timestamp").alias("ended_at"), F.lit("SUCCEEDED").alias("status"),
                     "lines_read", "rows_appended", "rows_rejected")
    log.write.mode("append").parquet(log_path)
    return rows


def committed_batches(log: DataFrame, table_name: str) -> DataFrame:
    return (log.where((F.col("status") == "SUCCEEDED") & (F.col("target_table") == table_name))
            .select("batch").distinct())


# ---------------------------------------------------------------- load audits


def _last_attempt(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    order = F.struct("started_at", "attempt_id")
    return log.groupBy(*keys).agg(
        F.count("*").alias("attempts"),
        F.max_by("attempt_id", order).alias("last_attempt_id"),
        F.max_by("status", order).alias("last_status"),
        F.max("started_at").alias("last_started_at"),
        F.max_by("ended_at", order).alias("_last_ended_at"),
        F.count(F.when(F.col("status") == "SUCCEEDED", 1)).alias("_succeeded"))


def batches_pending_ingest(landed: DataFrame, log: DataFrame, pattern: str) -> DataFrame:
    sel = select_batches(landed, pattern).groupBy("batch").agg(F.first("stem").alias("stem"),
                                                               F.count("*").alias("rows"))
    last = _last_attempt(log, ["batch"])
    j = sel.join(last, "batch", "left")
    return (j.where(F.coalesce(F.col("_succeeded"), F.lit(0)) == 0)
            .select("batch", "stem", "rows", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                    "last_status"))


def failed_ingest_retry_list(log: DataFrame, landed: DataFrame) -> DataFrame:
    last = _last_attempt(log, ["batch", "target_table"]).where(F.col("_succeeded") == 0)
    present = landed.select("batch").distinct().withColumn("still_landed", F.lit(True))
    return (last.join(present, "batch", "left")
            .select("batch", "target_table", "attempts", "last_attempt_id", "last_status", "last_started_at",
                    ((F.col("last_status") == "RUNNING") & F.col("_last_ended_at").isNull()).alias("stale"),
                    F.coalesce("still_landed", F.lit(False)).alias("still_landed")))


def ingest_run_summary(log: DataFrame) -> DataFrame:
    first = F.struct(-F.col("attempt_id"))
    s = F.col("status")
    return log.groupBy("run_id").agg(
        F.max_by("pattern", first).alias("pattern"), F.max_by("app_name", first).alias("app_name"),
        F.count("*").alias("attempts"),
        F.count(F.when(s == "SUCCEEDED", 1)).alias("succeeded"),
        F.count(F.when(s == "FAILED", 1)).alias("failed"),
        F.count(F.when(s == "RUNNING", 1)).alias("running"),
        F.sum("rows_appended").alias("rows_appended"),
        F.min("started_at").alias("started_at"),
        F.when(F.count(F.when(F.col("ended_at").isNull(), 1)) > 0, F.lit(None)).otherwise(
            F.max("ended_at")).cast("timestamp").alias("ended_at"))


def _target_counts(target: DataFrame, table_name: str) -> DataFrame:
    return (target.groupBy("load_attempt_id", "src_batch").agg(F.count("*").alias("rows"))
            .withColumn("target", F.lit(table_name)))


def target_lineage_orphans(contact: DataFrame, profiles: DataFrame, log: DataFrame) -> DataFrame:
    """Rows per load that no succeeded attempt for their own batch and target explains, with the reason.

    An attempt may have loaded several batches, with a log entry for each.  Only where none of them names the batch and
    target do the attempt's other entries decide.
    """
    t = _target_counts(contact, CONTACT_TABLE).unionByName(_target_counts(profiles, PROFILE_TABLE))
    best = F.max_by("status", F.struct(F.col("status") == "SUCCEEDED", "status"))
    own = log.groupBy(F.col("attempt_id").alias("load_attempt_id"), F.col("batch").alias("src_batch"),
                      F.col("target_table").alias("target")).agg(best.alias("own_status"))
    any_entry = log.groupBy(F.col("attempt_id").alias("load_attempt_id")).agg(best.alias("any_status"))
    j = t.join(own, ["load_attempt_id", "src_batch", "target"], "left").join(any_entry, "load_attempt_id", "left")
    status = F.coalesce("own_status", "any_status")
    issue = (F.when(status.isNull(), F.lit("missing_attempt"))
             .when(status != "SUCCEEDED", F.lit("not_succeeded"))
             .when(F.col("own_status").isNull(), F.lit("mismatch")))
    return (j.withColumn("log_status", status).withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("target", "load_attempt_id", "src_batch", "rows", "log_status", "issue"))


def load_reconciliation(log: DataFrame, contact: DataFrame, profiles: DataFrame) -> DataFrame:
    def per_attempt(t, name):
        # a distinct count and the smallest name say whether all rows share one batch,
        # with bounded state per attempt
        return (t.groupBy("load_attempt_id").agg(F.count("*").alias("n"),
                                                 F.count_distinct("src_batch").alias("n_batches"),
                                                 F.min("src_batch").alias("one_batch"))
                .withColumn("target", F.lit(name)))

    per = per_attempt(contact, CONTACT_TABLE).unionByName(per_attempt(profiles, PROFILE_TABLE))
    ok = log.where((F.col("status") == "SUCCEEDED") & F.col("target_table").isin(CONTACT_TABLE, PROFILE_TABLE))
    j = ok.join(per, (ok["attempt_id"] == per["load_attempt_id"]) & (ok["target_table"] == per["target"]), "left")
    in_target = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    matches = F.when(F.col("n").isNull(), F.lit(True)).otherwise(
        (F.col("n_batches") == 1) & (F.col("one_batch") == F.col("batch")))
    return j.select("attempt_id", "batch", "target_table", "rows_appended", in_target.alias("rows_in_target"),
                    matches.alias("batch_matches"),
                    F.when(F.col("rows_appended").isNotNull(), F.col("rows_appended") == in_target).alias("counts_match"))


def target_duplicate_loads(contact: DataFrame) -> DataFrame:
    return (contact.groupBy("src_batch").agg(
        F.count_distinct("load_attempt_id").alias("loads"), F.count("*").alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
        .where(F.col("loads") >= 2))


def required_field_violations(contact: DataFrame) -> DataFrame:
    ck, tk = F.col("customer_key").isNull(), F.col("treatment_key").isNull()
    return (contact.groupBy("src_batch").agg(
        F.count("*").alias("rows"), F.count(F.when(ck, 1)).alias("null_customer_key"),
        F.count(F.when(tk, 1)).alias("null_treatment_key"), F.count(F.when(ck & tk, 1)).alias("null_both"))
        .where((F.col("null_customer_key") > 0) | (F.col("null_treatment_key") > 0)))


def ingest_latency(log: DataFrame, landed: DataFrame) -> DataFrame:
    first = landed.groupBy("batch").agg(F.min("landed_at").alias("first_landed_at"))
    ok = log.where(F.col("status") == "SUCCEEDED")
    return ok.join(first, "batch").select(
        "attempt_id", "batch", "first_landed_at", "started_at",
        F.floor(minutes_between(F.col("started_at"), F.col("first_landed_at"))).cast("bigint").alias("wait_minutes"))


def overlapping_loads(log: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Pairs of load attempts that ran at the same time on one target.

    Each attempt counts for every stretch of ``bucket_minutes`` that it touches, and meets the attempts that start in the same
    stretch, so that a pair is found once, where the later one starts.  Attempts that only touch do not overlap; those
    without an end are left out.
    """
    width = bucket_minutes * 60_000_000
    start, end = F.unix_micros("started_at"), F.unix_micros("ended_at")
    ran = log.where("ended_at > started_at").select("target_table", F.struct("attempt_id", "run_id", "started_at", "ended_at").alias("load"),
                                                   F.floor(start / width).alias("first"), F.floor(end / width).alias("last"))
    begun = ran.select("target_table", F.col("first").alias("at"), F.col("load").alias("later"))
    running = ran.select("target_table", F.explode(F.sequence("first", "last")).alias("at"), F.col("load").alias("earlier"))
    earlier = F.struct("earlier.started_at", "earlier.attempt_id") < F.struct("later.started_at", "later.attempt_id")
    return (begun.join(running, ["target_table", "at"]).where(earlier & (F.col("earlier.ended_at") > F.col("later.started_at")))
            .select("target_table", F.least("earlier.attempt_id", "later.attempt_id").alias("first_attempt_id"),
                    F.greatest("earlier.attempt_id", "later.attempt_id").alias("second_attempt_id"),
                    (F.col("earlier.run_id") == F.col("later.run_id")).alias("same_run"), F.col("later.started_at").alias("overlap_start"),
                    F.least("earlier.ended_at", "later.ended_at").alias("overlap_end")))


# Reference statements (DuckDB, input tables registered as views) for tests.

INGEST_RUN_SUMMARY_SQL = """
SELECT run_id, arg_min_null(pattern, attempt_id) AS pattern, arg_min_null(app_name, attempt_id) AS app_name,
       count(*) AS attempts,
       count(*) FILTER (WHERE status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS running,
       sum(rows_appended) AS rows_appended, min(started_at) AS started_at,
       CASE WHEN count(*) FILTER (WHERE ended_at IS NULL) > 0 THEN NULL ELSE max(ended_at) END AS ended_at
FROM ingest_log GROUP BY run_id
"""

LOAD_RECONCILIATION_SQL = """
WITH t AS (
  SELECT 'crm_contact_hist' AS target_table, load_attempt_id, count(*) AS n,
         count(DISTINCT src_batch) AS nb, min(src_batch) AS b
  FROM contact_history GROUP BY load_attempt_id
  UNION ALL
  SELECT 'ins_profile', load_attempt_id, count(*), count(DISTINCT src_batch), min(src_batch)
  FROM insurance_profiles GROUP BY load_attempt_id)
SELECT l.attempt_id, l.batch, l.target_table, l.rows_appended, coalesce(t.n, 0) AS rows_in_target,
       CASE WHEN t.n IS NULL THEN true ELSE (t.nb = 1 AND t.b = l.batch) END AS batch_matches,
       CASE WHEN l.rows_appended IS NULL THEN NULL ELSE l.rows_appended = coalesce(t.n, 0) END AS counts_match
FROM ingest_log l
LEFT JOIN t ON t.target_table = l.target_table AND t.load_attempt_id = l.attempt_id
WHERE l.status = 'SUCCEEDED' AND l.target_table IN ('crm_contact_hist', 'ins_profile')
"""

TARGET_DUPLICATE_LOADS_SQL = """
SELECT src_batch, count(DISTINCT load_attempt_id) AS loads, count(*) AS rows,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM contact_history GROUP BY src_batch HAVING count(DISTINCT load_attempt_id) >= 2
"""

REQUIRED_FIELD_VIOLATIONS_SQL = """
SELECT src_batch, count(*) AS rows,
       count(*) FILTER (WHERE customer_key IS NULL) AS null_customer_key,
       count(*) FILTER (WHERE treatment_key IS NULL) AS null_treatment_key,
       count(*) FILTER (WHERE customer_key IS NULL AND treatment_key IS NULL) AS null_both
FROM contact_history GROUP BY src_batch
HAVING count(*) FILTER (WHERE customer_key IS NULL OR treatment_key IS NULL) > 0
"""

INGEST_LATENCY_SQL = """
SELECT l.attempt_id, l.batch, f.first_landed_at, l.started_at,
       CAST(floor((epoch_us(l.started_at) - epoch_us(f.first_landed_at)) / 60000000.0) AS BIGINT) AS wait_minutes
FROM ingest_log l
JOIN (SELECT batch, min(landed_at) AS first_landed_at FROM landed_lines GROUP BY batch) f USING (batch)
WHERE l.status = 'SUCCEEDED'
"""

TARGET_LINEAGE_ORPHANS_SQL = """
WITH t AS (
  SELECT 'crm_contact_hist' AS target, load_attempt_id, src_batch, count(*) AS rows
  FROM contact_history GROUP BY load_attempt_id, src_batch
  UNION ALL
  SELECT 'ins_profile', load_attempt_id, src_batch, count(*)
  FROM insurance_profiles GROUP BY load_attempt_id, src_batch),
j AS (
  SELECT t.target, t.load_attempt_id, t.src_batch, t.rows, l.status AS log_status,
         CASE WHEN l.attempt_id IS NULL THEN 'missing_attempt'
              WHEN l.status <> 'SUCCEEDED' THEN 'not_succeeded'
              WHEN l.batch <> t.src_batch OR l.target_table <> t.target THEN 'mismatch' END AS issue
  FROM t LEFT JOIN ingest_log l ON l.attempt_id = t.load_attempt_id)
SELECT * FROM j WHERE issue IS NOT NULL
"""

FAILED_INGEST_RETRY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch, target_table ORDER BY started_at DESC, attempt_id DESC) AS r,
         count(*) OVER (PARTITION BY batch, target_table) AS attempts,
         sum(CASE WHEN status = 'SUCCEEDED' THEN 1 ELSE 0 END) OVER (PARTITION BY batch, target_table) AS ok
  FROM ingest_log)
SELECT batch, target_table, attempts, attempt_id AS last_attempt_id, status AS last_status,
       started_at AS last_started_at, (status = 'RUNNING' AND ended_at IS NULL) AS stale,
       batch IN (SELECT batch FROM landed_lines) AS still_landed
FROM ranked WHERE r = 1 AND ok = 0
"""

PENDING_INGEST_SQL = """
WITH sel AS (
  SELECT batch, regexp_extract(batch, '^(feed0[0-9]{2}\\.dat).*$', 1) AS stem, count(*) AS rows
  FROM landed_lines WHERE regexp_full_match(batch, '(feed0[0-9]{2}\\.dat).*')
  GROUP BY batch),
ranked AS (
  SELECT batch, status, row_number() OVER (PARTITION BY batch ORDER BY started_at DESC, attempt_id DESC) AS r,
         count(*) OVER (PARTITION BY batch) AS attempts,
         sum(CASE WHEN status = 'SUCCEEDED' THEN 1 ELSE 0 END) OVER (PARTITION BY batch) AS ok
  FROM ingest_log)
SELECT s.batch, s.stem, s.rows, coalesce(k.attempts, 0) AS attempts, k.status AS last_status
FROM sel s LEFT JOIN (SELECT * FROM ranked WHERE r = 1) k USING (batch)
WHERE coalesce(k.ok, 0) = 0
"""

OVERLAPPING_LOADS_SQL = """
SELECT a.target_table, a.attempt_id AS first_attempt_id, b.attempt_id AS second_attempt_id, a.run_id = b.run_id AS same_run,
       greatest(a.started_at, b.started_at) AS overlap_start, least(a.ended_at, b.ended_at) AS overlap_end
FROM ingest_log a JOIN ingest_log b ON a.target_table = b.target_table AND a.attempt_id < b.attempt_id
WHERE least(a.ended_at, b.ended_at) > greatest(a.started_at, b.started_at)
  AND a.ended_at IS NOT NULL AND b.ended_at IS NOT NULL
"""
