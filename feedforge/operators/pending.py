"""Loading every pending batch, whatever its feed, into the typed table that its descriptor names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.operators.ingest import LOG_SCHEMA, append_rows, target_rows
from feedforge.operators.parse import feed_catalog, parsed_lines, with_feed
from feedforge.sources.landed import current_copies


def pending_lines(landed: DataFrame, files: DataFrame, log: DataFrame) -> DataFrame:
    """Current lines, with their feed's settings, of batches that no succeeded attempt loaded into their own table."""
    done = log.where("status = 'SUCCEEDED'").select("batch", F.col("target_table").alias("table_name")).distinct()
    batches = with_feed(landed.select("batch").distinct(), files).where(F.col("table_name").isNotNull())
    waiting = batches.select("batch", "table_name").join(done, ["batch", "table_name"], "left_anti").select("batch")
    return with_feed(current_copies(landed.join(waiting, "batch", "left_semi")), files)


def load_pending(landed: DataFrame, files: DataFrame, log: DataFrame, folder: str, run_ts, attempt_id: int) -> DataFrame:
    """Load all pending batches and return their counts.

    Under ``folder``: ``targets/<table>`` gets the rows, typed by the descriptor's fields, with their source batch;
    ``quarantine`` the data lines that don't parse, with the reason; ``log`` one succeeded attempt per batch.  The log
    comes last: a run that stops before can run again with the same ``attempt_id``, which replaces its rows.
    """
    spark = landed.sparkSession
    parsed = parsed_lines(pending_lines(landed, files, log)).select(
        "table_name", "path", "batch", "file", "line_no", "landed_at", "line", "line_kind", "reason", "values")
    staged = f"{folder}/parsed-{attempt_id}"
    parsed.write.mode("overwrite").partitionBy("path").parquet(staged)
    parsed = spark.read.schema(parsed.schema).parquet(staged)
    for feed in feed_catalog(files).where(F.col("table_name").isNotNull()).collect():  # one row per feed, not per batch
        columns = [(f["name"], f["hive_type"]) for f in feed["fields"]]
        rows = target_rows(parsed.where(F.col("path") == feed["path"]), columns, run_ts, attempt_id)
        append_rows(rows, f"{folder}/targets/{feed['table_name']}", run=str(attempt_id))
    bad = parsed.where(F.col("reason").isNotNull())
    bad.select("batch", "file", "line_no", "landed_at", "line", "reason").write.mode("overwrite").parquet(
        f"{folder}/quarantine/attempt={attempt_id}")
    counts = parsed.groupBy(F.col("table_name").alias("target_table"), "batch").agg(
        F.count("*").alias("lines_read"),
        F.count_if((F.col("line_kind") == "data") & F.col("reason").isNull()).alias("rows_appended"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"))
    known = {"attempt_id": attempt_id, "run_id": attempt_id, "mode": "APPEND", "started_at": run_ts, "ended_at": run_ts,
             "status": "SUCCEEDED"}
    entries = [F.col(name) if name in counts.columns else F.lit(known.get(name)).cast(kind).alias(name)
               for name, kind in (column.split() for column in LOG_SCHEMA.split(", "))]
    counts.select(*entries).write.mode("overwrite").parquet(f"{folder}/log/attempt={attempt_id}")
    return spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/log/attempt={attempt_id}").select(*counts.columns)
