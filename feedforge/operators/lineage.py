"""Following batches from the request that wrote them to the target rows they became, and removing stray loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedforge.operators.ingest import CONTACT_TABLE, PROFILE_TABLE, target_lineage_orphans
from feedforge.sources.landed import batch_inventory


def batch_lineage(writes: DataFrame, requests: DataFrame, landed: DataFrame, log: DataFrame, contact: DataFrame,
                  profiles: DataFrame) -> DataFrame:
    """One row per written batch: its latest write, that write's request, landed copies, load attempts and target rows.

    Each table is counted per batch before it is joined, so that a batch with most of the lines adds one row.
    """
    latest = F.max_by(F.struct("request_id", "lines_written"), F.struct("written_at", "write_id"))
    written = writes.groupBy("batch").agg(F.count("*").alias("writes"), latest.alias("last"))
    landings = batch_inventory(landed).select("batch", F.col("deliveries").alias("landed_copies"),
                                              F.col("current_rows").alias("lines_landed"))
    attempts = log.groupBy("batch").agg(F.array_sort(F.collect_list("attempt_id")).alias("attempt_ids"),
                                        F.count_if(F.col("status") == "SUCCEEDED").alias("loads_succeeded"))
    loaded = (contact.select("src_batch").union(profiles.select("src_batch"))
              .groupBy(F.col("src_batch").alias("batch")).agg(F.count("*").alias("target_rows")))

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    return (written.select("batch", "writes", "last.*").join(requests.select("request_id", "submitted_at"), "request_id", "left")
            .join(landings, "batch", "left").join(attempts, "batch", "left").join(loaded, "batch", "left")
            .select("batch", "writes", "request_id", "submitted_at", "lines_written", count("landed_copies"), count("lines_landed"),
                    F.coalesce("attempt_ids", F.array().cast("array<bigint>")).alias("attempt_ids"),
                    count("loads_succeeded"), count("target_rows")))


def load_actions(contact: DataFrame, profiles: DataFrame, log: DataFrame) -> DataFrame:
    """What to do with each load, all rows of a target with one ``src_batch`` and ``load_attempt_id``.

    Loads without a matching successful attempt are orphans.  Of a batch's other loads the largest is kept, since some
    were cut short, and of equally large ones the last; the rest are duplicates.
    """
    keys = ["target", "src_batch", "load_attempt_id"]
    loads = None
    for name, rows in ((CONTACT_TABLE, contact), (PROFILE_TABLE, profiles)):
        part = rows.groupBy(F.lit(name).alias("target"), "src_batch", "load_attempt_id").agg(F.count("*").alias("rows"))
        loads = part if loads is None else loads.union(part)
    orphans = target_lineage_orphans(contact, profiles, log).select(*keys, F.lit(True).alias("orphan")).distinct()
    best = Window.partitionBy("target", "src_batch", "orphan").orderBy(F.desc("rows"), F.desc("load_attempt_id"))
    return (loads.join(orphans, keys, "left").withColumn("place", F.row_number().over(best))
            .select(*keys, "rows", F.when(F.col("orphan"), "orphan").when(F.col("place") == 1, "keep").otherwise("duplicate")
                    .alias("action")))


def repair_targets(contact: DataFrame, profiles: DataFrame, log: DataFrame, folder: str) -> DataFrame:
    """Write both targets without orphans and duplicates under ``folder``; returns the actions of `load_actions`.

    ``<folder>/<target>`` holds the kept rows unchanged, ``<folder>/removed/<target>`` the others with their action.
    """
    load_actions(contact, profiles, log).write.parquet(f"{folder}/actions")
    actions = contact.sparkSession.read.parquet(f"{folder}/actions")
    for name, rows in ((CONTACT_TABLE, contact), (PROFILE_TABLE, profiles)):
        own = actions.where(F.col("target") == name).select("src_batch", "load_attempt_id", "action")
        marked = rows.join(own, ["src_batch", "load_attempt_id"])
        marked.where("action = 'keep'").select(*rows.columns).write.parquet(f"{folder}/{name}")
        marked.where("action != 'keep'").select(*rows.columns, "action").write.parquet(f"{folder}/removed/{name}")
    return actions


# Reference statements (DuckDB, input tables registered as views) for tests.

BATCH_LINEAGE_SQL = """
WITH w AS (
  SELECT *, row_number() OVER (PARTITION BY batch ORDER BY written_at DESC, write_id DESC) AS r,
         count(*) OVER (PARTITION BY batch) AS writes FROM write_log),
files AS (SELECT batch, file, max(landed_at) AS landed_at FROM landed_lines GROUP BY batch, file),
current AS (SELECT DISTINCT batch, file, landed_at, line_no FROM landed_lines SEMI JOIN files USING (batch, file, landed_at)),
target AS (SELECT src_batch FROM contact_history UNION ALL SELECT src_batch FROM insurance_profiles)
SELECT w.batch, w.writes, w.request_id, q.submitted_at, w.lines_written,
       (SELECT count(DISTINCT (file, landed_at)) FROM landed_lines l WHERE l.batch = w.batch) AS landed_copies,
       (SELECT count(*) FROM current c WHERE c.batch = w.batch) AS lines_landed,
       coalesce((SELECT list(attempt_id ORDER BY attempt_id) FROM ingest_log g WHERE g.batch = w.batch), []) AS attempt_ids,
       (SELECT count(*) FROM ingest_log g WHERE g.batch = w.batch AND status = 'SUCCEEDED') AS loads_succeeded,
       (SELECT count(*) FROM target t WHERE t.src_batch = w.batch) AS target_rows
FROM w LEFT JOIN run_requests q ON q.request_id = w.request_id WHERE w.r = 1
"""

LOAD_ACTIONS_SQL = """
WITH loads AS (
  SELECT 'crm_contact_hist' AS target, src_batch, load_attempt_id, count(*) AS rows FROM contact_history GROUP BY ALL
  UNION ALL
  SELECT 'ins_profile', src_batch, load_attempt_id, count(*) FROM insurance_profiles GROUP BY ALL),
checked AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM ingest_log g WHERE g.attempt_id = load_attempt_id AND g.status = 'SUCCEEDED'
                        AND g.batch = src_batch AND g.target_table = target) AS orphan FROM loads)
SELECT target, src_batch, load_attempt_id, rows,
       CASE WHEN orphan THEN 'orphan'
            WHEN row_number() OVER (PARTITION BY target, src_batch, orphan ORDER BY rows DESC, load_attempt_id DESC) = 1
            THEN 'keep' ELSE 'duplicate' END AS action
FROM checked
"""
