import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedforge.operators import ingest as I
from feedforge.operators.lineage import repair_targets
from feedforge.plans import jobs

LANDED = "batch string, file string, line_no bigint, line string, landed_at timestamp"
B1 = "feed001.dat.80.0-20.0.202406150930"
B2 = "feed001.dat.90.0-10.0.202406160930"


@pytest.fixture()
def landed(spark):
    # made-up landed lines, some deliberately corrupt
    t1, t2 = dt.datetime(2024, 6, 15, 8, 0), dt.datetime(2024, 6, 16, 8, 0)
    good = '0.5,0.25,,"2024-01-01","x","",",c"'
    rows = [(B1, "p0", 1, good, t1), (B1, "p0", 2, "0.1,falsename", t1),
            (B1, "p0", 1, good, t2), (B1, "p0", 2, good, t2), (B1, "p0", 3, '"q",0.1,0.1,0.1,0.1,0.1,0.1', t2),
            (B2, "p0", 1, good, t1), (B2, "p0", 2, ",,,,,,", t1),
            ("feed002.dat.80.0-20.0.202406150930", "p0", 1, '"a"', t1)]
    return spark.createDataFrame(rows, LANDED)


def empty_target(spark):
    return spark.createDataFrame([], I.target_schema(I.CONTACT_COLUMNS))


def dirs(scratch):
    return {k: f"{scratch}/{k}" for k in ("target", "log", "quarantine", "staging", "staging2")}


def load(spark, landed, catalog, d, replace=False, attempt=100, staging="staging", run=None):
    lines = I.selected_lines(landed, catalog, I.CONTACT_PATTERN, I.CONTACT_TABLE)
    return I.load_batches(spark, lines, I.CONTACT_TABLE, d["target"], d["log"], d["quarantine"], d[staging],
                          dt.datetime(2024, 7, 1), attempt, I.CONTACT_PATTERN, replace=replace, run=run)


def test_append_keeps_rows_and_doubles_on_rerun(spark, landed, catalog, scratch):
    d = dirs(scratch)
    existing = spark.createDataFrame([(1.0, 2.0, None, None, None, None, "old", "old.batch",
                                       dt.datetime(2024, 1, 1), 7)], I.target_schema(I.CONTACT_COLUMNS))
    I.init_target(existing, d["target"], I.CONTACT_COLUMNS)
    load(spark, landed, catalog, d)
    t = I.read_target(spark, d["target"], I.CONTACT_COLUMNS)
    assert t.where(F.col("src_batch") == "old.batch").count() == 1
    # current copy of B1: two good lines and one wrong-typed line; B2: two lines that parse
    assert t.where(F.col("src_batch") == B1).count() == 2
    assert t.where(F.col("src_batch") == B2).count() == 2
    row = t.where(F.col("src_batch") == B1).first()
    assert (row["customer_key"], row["contact_status"], row["cell_code"], row["extra_fields"]) == (0.5, None, ",c", "")
    q = spark.read.parquet(d["quarantine"]).collect()
    assert [(r["batch"], r["line_no"], r["reason"]) for r in q] == [(B1, 3, "wrong_type")]
    log = {r["batch"]: r for r in spark.read.parquet(d["log"]).collect()}
    assert (log[B1]["lines_read"], log[B1]["rows_appended"], log[B1]["rows_rejected"]) == (3, 2, 1)
    assert log[B1]["attempt_id"] == log[B2]["attempt_id"] == row["load_attempt_id"] == 100
    load(spark, landed, catalog, d, attempt=200, staging="staging2")
    assert I.read_target(spark, d["target"], I.CONTACT_COLUMNS).where(F.col("src_batch") == B1).count() == 4


def test_overwrite_is_idempotent(spark, landed, catalog, scratch):
    d = dirs(scratch)
    existing = spark.createDataFrame([(1.0, 2.0, None, None, None, None, "old", B1, dt.datetime(2024, 1, 1), 7)] * 3,
                                     I.target_schema(I.CONTACT_COLUMNS))
    I.init_target(existing, d["target"], I.CONTACT_COLUMNS)
    load(spark, landed, catalog, d, replace=True)
    once = sorted(map(repr, I.read_target(spark, d["target"], I.CONTACT_COLUMNS).drop("load_attempt_id").collect()))
    load(spark, landed, catalog, d, replace=True, attempt=300, staging="staging2")
    twice = sorted(map(repr, I.read_target(spark, d["target"], I.CONTACT_COLUMNS).drop("load_attempt_id").collect()))
    assert once == twice and len(once) == 4


def test_attempt_stopped_before_its_log_can_run_again(spark, landed, catalog, scratch):
    d = dirs(scratch)
    I.init_target(spark.createDataFrame([], I.target_schema(I.CONTACT_COLUMNS)), d["target"], I.CONTACT_COLUMNS)
    lines = I.selected_lines(landed, catalog, I.CONTACT_PATTERN, I.CONTACT_TABLE)
    I.append_rows(I.target_rows(I.parsed_lines(lines), I.CONTACT_COLUMNS, dt.datetime(2024, 7, 1), 100), d["target"], run="monday")
    load(spark, landed, catalog, d, run="monday")
    assert I.read_target(spark, d["target"], I.CONTACT_COLUMNS).count() == 4
    assert spark.read.parquet(d["log"]).count() == 2
    load(spark, landed, catalog, d, staging="staging2")  # the same attempt id, but a load of its own
    assert I.read_target(spark, d["target"], I.CONTACT_COLUMNS).count() == 8
    assert spark.read.parquet(d["quarantine"]).count() == 2


def test_repair_keeps_a_load_of_several_batches(spark, landed, catalog, scratch):
    d = dirs(scratch)
    I.init_target(empty_target(spark), d["target"], I.CONTACT_COLUMNS)
    load(spark, landed, catalog, d)
    contact, log = I.read_target(spark, d["target"], I.CONTACT_COLUMNS), spark.read.parquet(d["log"])
    profiles = spark.createDataFrame([], I.target_schema(I.PROFILE_COLUMNS))
    assert log.count() == 2 and I.target_lineage_orphans(contact, profiles, log).collect() == []
    actions = repair_targets(contact, profiles, log, f"{scratch}/repaired").collect()
    assert {(r.src_batch, r.action) for r in actions} == {(B1, "keep"), (B2, "keep")}
    repaired = spark.read.parquet(f"{scratch}/repaired/{I.CONTACT_TABLE}")
    assert sorted(map(repr, repaired.collect())) == sorted(map(repr, contact.collect()))
    load(spark, landed, catalog, d, attempt=200, staging="staging2")
    twice = repair_targets(I.read_target(spark, d["target"], I.CONTACT_COLUMNS), profiles, spark.read.parquet(d["log"]), f"{scratch}/again")
    assert {(r.load_attempt_id, r.action) for r in twice.collect()} == {(100, "duplicate"), (200, "keep")}
    removed = spark.read.parquet(f"{scratch}/again/removed/{I.CONTACT_TABLE}")
    assert {(r.load_attempt_id, r.action) for r in removed.collect()} == {(100, "duplicate")} and removed.count() == 4


@pytest.mark.parametrize("job", [jobs.append_load, jobs.ingest_append_batches])
def test_appending_twice_gives_new_rows_twice(spark, small_dir, scratch, job):
    columns = [n for n, _ in I.CONTACT_COLUMNS]
    before = spark.read.parquet(f"{small_dir}/contact_history.parquet")
    once = job(spark, small_dir).count()
    assert once > before.count()
    I.init_target(before, f"{scratch}/t", I.CONTACT_COLUMNS)
    first = job(spark, small_dir, target=f"{scratch}/t").count()
    after = job(spark, small_dir, target=f"{scratch}/t")
    assert (first, after.count()) == (once, 2 * once - before.count())
    kept = after.where(F.col("load_attempt_id") != 1_000_000).select(*columns, "src_batch")
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, before.select(*columns, "src_batch").collect()))


def test_overwrite_clears_batches_that_no_longer_parse(spark, landed, catalog, scratch):
    d = dirs(scratch)
    existing = spark.createDataFrame([(1.0, 2.0, None, None, None, None, "old", b, dt.datetime(2024, 1, 1), 7)
                                      for b in (B1, B2, "other")], I.target_schema(I.CONTACT_COLUMNS))
    I.init_target(existing, d["target"], I.CONTACT_COLUMNS)
    # lines cut off for the test, so that none of them parses
    load(spark, landed.withColumn("line", F.lit("cut off")), catalog, d, replace=True)
    left = I.read_target(spark, d["target"], I.CONTACT_COLUMNS)
    assert [r["src_batch"] for r in left.collect()] == ["other"]


def test_committed_batches_are_skipped(spark, landed, catalog):
    log = spark.createDataFrame([(1, 1, None, "p", "APPEND", B1, "crm_contact_hist", dt.datetime(2024, 1, 1), None,
                                  "SUCCEEDED", 1, 1, 0),
                                 (2, 1, None, "p", "APPEND", B2, "crm_contact_hist", dt.datetime(2024, 1, 1), None,
                                  "RUNNING", 1, 1, 0)], I.LOG_SCHEMA)
    done = I.committed_batches(log, I.CONTACT_TABLE)
    lines = I.selected_lines(landed, catalog, I.CONTACT_PATTERN, I.CONTACT_TABLE).join(done, "batch", "left_anti")
    assert {r["batch"] for r in lines.collect()} == {B2}


def test_audits(spark):
    log = spark.createDataFrame([
        (1, 10, "app", "p1", "APPEND", "b1", "crm_contact_hist", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 1),
         "FAILED", None, None, None),
        (2, 10, None, "p2", "APPEND", "b1", "crm_contact_hist", dt.datetime(2024, 1, 2), None, "RUNNING", 5, 5, 0),
        (3, 11, "app", "p1", "APPEND", "b2", "crm_contact_hist", dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 4),
         "SUCCEEDED", 2, 2, 0)], I.LOG_SCHEMA)
    s = {r["run_id"]: r for r in I.ingest_run_summary(log).collect()}
    assert (s[10]["pattern"], s[10]["attempts"], s[10]["failed"], s[10]["running"], s[10]["ended_at"]) == (
        "p1", 2, 1, 1, None)
    assert s[10]["rows_appended"] == 5 and s[11]["succeeded"] == 1
    landed = spark.createDataFrame([("b1", "f", 1, "x", dt.datetime(2024, 1, 1))], LANDED)
    retry = I.failed_ingest_retry_list(log, landed).collect()
    assert [(r["batch"], r["attempts"], r["last_status"], r["stale"], r["still_landed"]) for r in retry] == [
        ("b1", 2, "RUNNING", True, True)]
    contact = spark.createDataFrame([(None, 1.0, None, None, None, None, None, "b2", dt.datetime(2024, 1, 4), 3),
                                     (None, None, None, None, None, None, None, "b2", dt.datetime(2024, 1, 4), 3),
                                     (1.0, 1.0, None, None, None, None, None, "b3", dt.datetime(2024, 1, 4), 9)],
                                    I.target_schema(I.CONTACT_COLUMNS))
    v = I.required_field_violations(contact).collect()
    assert [(r["src_batch"], r["rows"], r["null_customer_key"], r["null_both"]) for r in v] == [("b2", 2, 2, 1)]
    profiles = spark.createDataFrame([], I.target_schema(I.PROFILE_COLUMNS))
    orphans = I.target_lineage_orphans(contact, profiles, log).collect()
    assert [(r["load_attempt_id"], r["issue"]) for r in orphans] == [(9, "missing_attempt")]
    rec = I.load_reconciliation(log, contact, profiles).collect()
    assert [(r["attempt_id"], r["rows_in_target"], r["counts_match"], r["batch_matches"]) for r in rec] == [
        (3, 2, True, True)]
