"""Descriptor changes, cost estimates, lookalike rows and loads of all pending feeds, on small made-up inputs."""

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from feedforge.operators.ingest import LOG_SCHEMA
from feedforge.operators.lookalikes import lookalikes
from feedforge.operators.pending import load_pending
from feedforge.sources.requests import INT_SIZE, generation_cost
from feedforge.sources.versions import descriptor_changes

MOVES = [("parcel", "double", False, False), ("route", "int", True, False), ("picked_up", "string", True, False)]
RATIOS = [("id", "int", False, True), ("ratio[a,b]", "double", True, False)]


def test_descriptor_changes(spark, describe):
    def body(*fields, **more):
        return describe("a.dat", [(n, t, True, False) for n, t in fields], **more)

    day = [dt.datetime(2022, m, 5) for m in range(1, 7)]
    history = spark.createDataFrame([
        (9, "/m/a", day[0], body(("x", "int"), ("y", "string"))),
        (8, "/m/a", day[0], "{"),  # cut off for the test
        (7, "/m/a", day[1], body(("y", "string"), ("x", "int"), header=1)),
        (3, "/m/a", day[1], body(("x", "int"), ("y", "string"), ("x", "double"))),
        (5, "/m/b", day[3], body(("x", "date"), ("Y", "string")))], "version_id long, path string, modified_at timestamp, body string")
    files = spark.createDataFrame([("/m/b", day[3], body(("x", "date")))], "path string, modified_at timestamp, body string")
    got = {tuple(r) for r in descriptor_changes(files, history).drop("modified_at", "name_file").collect()}
    assert got == {(4, "/m/b", "x", "type_changed", "int", "date"), (4, "/m/b", "y", "removed", "string", None),
                   (4, "/m/b", "Y", "added", None, "string"), (5, "/m/b", "Y", "removed", "string", None)}


def test_generation_cost(spark, catalog):
    assert INT_SIZE == pytest.approx(9.982598573)
    asked = [(1, "100", "100", None), (2, "100", "80", "wrong_type"), (3, "1", "0", None), (4, "x", "80", None), (5, "10", "100", "")]
    requests = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), n, p, f, "/out", ["/meta/crm/feed001.dat.schema"], 1)
                                      for i, n, p, f in asked], "request_id long, submitted_at timestamp, row_count_arg string, "
                                     "valid_pct_arg string, faults_arg string, out_dir string, descriptor_args array<string>, draw_key long")
    got = {r.request_id: r for r in generation_cost(requests, catalog).collect()}
    text = 10 * 92 / 94 + 2
    valid, wrong = 3 * 3.9 + 4 * text + 7, 3 * text + 4 * 3.9 + 7
    assert {i: r.n_lines for i, r in got.items()} == {1: 100, 2: 100, 3: 0, 5: 10}
    assert got[1].bytes == pytest.approx(100 * valid) and got[2].bytes == pytest.approx(80 * valid + 20 * wrong)
    assert got[3].bytes == 0 and got[5].bytes == pytest.approx(10 * valid)


def test_lookalikes(spark):
    rows = spark.range(6000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 7 / 4).alias("a"),
                                    F.when(F.col("id") % 2 > 0, F.col("id").cast("string")).otherwise("often").alias("b"))
    made = lookalikes(rows, ["a", "b"]).collect()
    n = len(made)
    assert sorted(r.row_id for r in made) == list(range(6000))
    real = rows.collect()
    shares = {}
    for c in ("a", "b"):
        want, shares[c] = collections.Counter(r[c] for r in real), collections.Counter(r[c] for r in made)
        assert shares[c].keys() <= want.keys()
        assert all(abs(shares[c][v] - want[v]) / n <= 3 / math.sqrt(n) for v in want)
    for (a, b), k in collections.Counter((r.a, r.b) for r in made).items():
        assert abs(k / n - shares["a"][a] * shares["b"][b] / n**2) <= 3 / math.sqrt(n)
    again = {r.row_id: r for r in lookalikes(rows.repartition(5), ["a", "b"]).collect()}
    assert all(again[r.row_id] == r for r in made)
    assert any(again[r.row_id] != r for r in lookalikes(rows, ["a", "b"], seed=1).collect())
    assert lookalikes(rows.limit(0), ["a", "b"], n=5).count() == 0


def test_pending_feeds(spark, scratch, describe):
    t = dt.datetime(2024, 6, 15)
    files = spark.createDataFrame([
        ("/m/1", t, describe("a.dat", MOVES, tableName="moves")),
        ("/m/2", t, describe("b.dat", RATIOS, delimiter=";", header=1, tableName="ratios")),
        ("/m/3", t, describe("c.dat", RATIOS))], "path string, modified_at timestamp, body string")
    a, done, b, c = (f"{stem}.dat.80.0-20.0.20240615093{i}" for i, stem in enumerate("aabc"))
    good = '0.5,,"x"'
    # made-up lines, one of them deliberately too short
    landed = spark.createDataFrame([(a, "p", 1, good, t), (a, "p", 2, "1,2", t), (a, "p", 3, "", t), (done, "p", 1, good, t),
                                    (b, "p", 1, "id;ratio[a,b]", t), (c, "p", 1, "1;3", t)],
                                   "batch string, file string, line_no bigint, line string, landed_at timestamp")
    log = spark.createDataFrame([(1, 1, None, None, "APPEND", done, "moves", t, t, "SUCCEEDED", 1, 1, 0),
                                 (2, 1, None, None, "APPEND", a, "other", t, t, "SUCCEEDED", 1, 1, 0)], LOG_SCHEMA)
    for _ in range(2):  # an attempt that runs again replaces its rows
        got = {tuple(r) for r in load_pending(landed, files, log, scratch, t, 7).collect()}
        assert got == {("moves", a, 3, 1, 1), ("ratios", b, 1, 0, 0)}
    rows = spark.read.parquet(f"{scratch}/targets/moves").collect()
    assert [(r.parcel, r.picked_up, r.route, r.src_batch, r.load_attempt_id) for r in rows] == [(0.5, "x", None, a, 7)]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == ["wrong_token_count"]
    after = log.unionByName(spark.read.schema(LOG_SCHEMA).parquet(f"{scratch}/log/attempt=7"))
    assert load_pending(landed, files, after, f"{scratch}/again", t, 8).count() == 0
