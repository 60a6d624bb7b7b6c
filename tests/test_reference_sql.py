"""Jobs compared with their reference statements, on the smallest scale folder and on
the copy with nulls, repeated rows and repeated keys."""

import datetime as dt
import math
import os

import duckdb
import pytest

from feedforge.plans import jobs
from feedforge.functions import draws
from feedforge.operators import ingest, lineage
from feedforge.sources import landed

STATEMENTS = [
    (jobs.quote_token, draws.QUOTED_CELL_CODE_SQL),
    (jobs.redelivered_file_dedup, landed.CURRENT_COPIES_SQL),
    (jobs.batch_inventory, landed.BATCH_INVENTORY_SQL),
    (jobs.latest_batch_per_stem, landed.LATEST_BATCH_PER_STEM_SQL),
    (jobs.late_batches, landed.LATE_BATCHES_SQL),
    (jobs.missing_batches, landed.MISSING_BATCHES_SQL),
    (jobs.overlapping_loads, ingest.OVERLAPPING_LOADS_SQL),
    (jobs.ingest_run_summary, ingest.INGEST_RUN_SUMMARY_SQL),
    (jobs.load_reconciliation, ingest.LOAD_RECONCILIATION_SQL),
    (jobs.target_duplicate_loads, ingest.TARGET_DUPLICATE_LOADS_SQL),
    (jobs.required_field_violations, ingest.REQUIRED_FIELD_VIOLATIONS_SQL),
    (jobs.ingest_latency, ingest.INGEST_LATENCY_SQL),
    (jobs.target_lineage_orphans, ingest.TARGET_LINEAGE_ORPHANS_SQL),
    (jobs.failed_ingest_retry_list, ingest.FAILED_INGEST_RETRY_SQL),
    (jobs.batches_pending_ingest, ingest.PENDING_INGEST_SQL),
    (jobs.batch_lineage_report, lineage.BATCH_LINEAGE_SQL),
    (jobs.repair_target_loads, lineage.LOAD_ACTIONS_SQL),
]
TABLES = ["landed_lines", "ingest_log", "contact_history", "insurance_profiles", "write_log", "run_requests"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def rows(seq):
    return sorted((tuple(norm(x) for x in r) for r in seq), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", STATEMENTS, ids=[job.__name__ for job, _ in STATEMENTS])
def test_job_matches_reference(spark, data_root, folder, job, statement):
    d = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    expected = rows(con.execute(statement).fetchall())
    got = rows(job(spark, d).collect())
    assert got == expected
