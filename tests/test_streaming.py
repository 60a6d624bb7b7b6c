import datetime as dt

from pyspark.sql import functions as F

from feedforge.operators import ingest as I
from feedforge.operators.parse import parsed_lines
from feedforge.streaming import ingest as SI

LANDED = "batch string, file string, line_no bigint, line string, landed_at timestamp"
B1 = "feed001.dat.80.0-20.0.202406150930"
B2 = "feed001.dat.90.0-10.0.202406160930"
GOOD = '0.5,0.25,,"a","b","",",c"'


def landed_rows():
    # made-up landed lines, some deliberately corrupt
    d1, d2, d3 = dt.datetime(2024, 6, 15, 8), dt.datetime(2024, 6, 16, 8), dt.datetime(2024, 6, 17, 8)
    return [
        (B1, "p0", 1, GOOD, d1), (B1, "p0", 2, GOOD, d1), (B1, "p0", 3, GOOD, d1),
        (B2, "p0", 1, GOOD, d2), (B2, "p0", 2, "0.1,falsename", d2), (B2, "p0", 2, "0.1,falsename", d2),
        # B1 lands again, cut short and with a line rewritten: it replaces the first copy
        (B1, "p0", 1, '0.9,0.9,,"z","b","",""', d3), (B1, "p0", 2, GOOD, d3), (B1, "p0", 2, GOOD, d3),
    ]


def key(rows):
    return sorted(repr((r["customer_key"], r["treatment_key"], r["contact_time"], r["cell_code"], r["src_batch"]))
                  for r in rows)


def test_restart_neither_loses_nor_repeats(spark, catalog, scratch):
    rows = landed_rows()
    df = spark.createDataFrame(rows, LANDED)
    expected_lines = I.selected_lines(df, catalog, I.CONTACT_PATTERN, I.CONTACT_TABLE)
    expected = key(I.target_rows(parsed_lines(expected_lines), I.CONTACT_COLUMNS, dt.datetime(2024, 7, 1), 1)
                   .collect())
    src, state, ckpt = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ckpt"
    assert SI.read_ingested(spark, state).count() == 0
    # first run sees the first two landing days only, then stops
    SI.stage_landing(spark.createDataFrame(rows[:6], LANDED), src)
    SI.start_ingest(spark, src, catalog, state, ckpt, max_files_per_trigger=1).awaitTermination()
    first = key(SI.read_ingested(spark, state).collect())
    assert len(first) == 4
    # the third day lands; the restarted stream resumes from its checkpoint
    spark.createDataFrame(rows[6:], LANDED).withColumn("landed_day", F.to_date("landed_at")).write.mode(
        "append").partitionBy("landed_day").parquet(src)
    SI.start_ingest(spark, src, catalog, state, ckpt, max_files_per_trigger=1).awaitTermination()
    assert key(SI.read_ingested(spark, state).collect()) == expected
    # replaying a micro-batch (as after a crash before its commit) changes nothing
    again = spark.createDataFrame(rows[6:], LANDED)
    SI.append_micro_batch(again, 99, catalog, state)
    assert key(SI.read_ingested(spark, state).collect()) == expected
