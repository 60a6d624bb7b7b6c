import datetime as dt

from feedforge.operators.generate import replay_requests
from feedforge.sources import requests as R

REQ_SCHEMA = ("request_id bigint, submitted_at timestamp, submitted_by string, row_count_arg string, "
              "valid_pct_arg string, faults_arg string, out_dir string, descriptor_args array<string>, "
              "draw_key bigint")


def requests(spark, rows):
    ts = dt.datetime(2024, 1, 2, 3, 4, 5)
    full = [(i, ts, "qa", n, p, f, "/out/", args, 7) for i, (n, p, f, args) in enumerate(rows)]
    return spark.createDataFrame(full, REQ_SCHEMA)


def test_row_count_and_share_parsing(spark):
    rows = [("1000", "80", None, ["/a"]), ("-1", "85.5", None, ["/a"]), ("abc", "-5", None, ["/a"]),
            (" 300", "150", None, ["/a"]), ("1e3", "eighty", None, ["/a"]), ("2147483648", "80.0", None, ["/a"]),
            ("", "0", None, ["/a"]), ("+12", "+7.25", None, ["/a"]), ("2147483647", "100", None, ["/a"])]
    df = R.parse_requests(requests(spark, rows)).orderBy("request_id").collect()
    assert [r["row_count"] for r in df] == [1000, None, None, None, None, None, None, 12, 2147483647]
    assert [r["valid_pct"] for r in df] == [80.0, 85.5, 100.0, 100.0, 100.0, 80.0, 0.0, 7.25, 100.0]
    assert [r["pct_clamped"] for r in df] == [False, False, True, True, True, False, False, False, False]


def test_fault_select(spark):
    rows = [("10", "80", "MORECOLUMNS,TYPEFALSE,WBOOL", ["/a"]), ("10", "80", " WBOOL , TYPEFALSE", ["/a"]),
            ("10", "80", "BADFAULT", ["/a"]), ("10", "80", "", ["/a"]), ("10", "100", "", ["/a"]),
            ("10", "80", "WBOOL,WBOOL", ["/a"]), ("10", "80", "extra_columns,null_fault", ["/a"]),
            ("10", "80", None, ["/a"]), ("10", "80", "wbool", ["/a"])]
    got = R.fault_select(requests(spark, rows)).orderBy("request_id").collect()
    assert got[0]["kinds"] == ["null_fault", "wrong_type", "extra_columns"]
    assert got[1]["kinds"] == ["null_fault", "wrong_type"]
    assert (got[2]["kinds"], got[2]["error"]) == (None, "unknown_fault")
    assert (got[3]["kinds"], got[3]["error"]) == (None, "no_faults")
    assert (got[4]["kinds"], got[4]["error"]) == ([], None)
    assert got[5]["kinds"] == ["null_fault"]
    assert got[6]["kinds"] == ["null_fault", "extra_columns"]
    assert got[7]["kinds"] == ["null_fault", "wrong_type", "extra_columns"]
    assert got[8]["error"] == "unknown_fault"


def test_row_plan_examples(spark, catalog):
    arg = ["/meta/crm/feed001.dat.schema"]
    rows = [("12", "80", None, arg), ("100", "85", None, arg), ("100", "0", None, arg), ("1", "80", None, arg),
            ("11", "80", None, arg), ("100", "91", None, arg), ("100", "-5", None, arg), ("10", "20", None, arg)]
    plan = R.request_row_plan(requests(spark, rows), catalog).orderBy("request_id").collect()
    got = [(r["n"], r["rows_blocks"], r["valid_blocks"], r["faulty_blocks"]) for r in plan]
    assert got == [(12, 20, 16, 4), (100, 100, 90, 10), (100, 100, 0, 100), (1, 0, 0, 0), (11, 10, 8, 2),
                   (100, 100, 100, 0), (100, 100, 100, 0), (10, 10, 2, 8)]
    assert [r["valid_exact"] for r in plan][:3] == [10, 90, 0]


def test_validation_reasons(spark, catalog):
    rows = [("10", "80", None, ["/meta/crm/feed001.dat.schema"]), ("x", "80", None, ["/meta/crm/"]),
            ("10", "80", "NOPE", ["/meta/crm/"]), ("10", "80", None, ["/meta/missing/"]),
            ("10", "80", None, ["/meta/dup/"]), ("10", "80", None, ["/meta/ref/_SUCCESS"])]
    v = R.request_validation(requests(spark, rows), catalog).orderBy("request_id").collect()
    assert [r["reason"] for r in v] == [None, "bad_count", "unknown_fault", "no_descriptor", "invalid_descriptor",
                                        "invalid_descriptor"]


def test_batch_names(spark, catalog):
    rows = [("10", "80", None, ["/meta/crm/feed001.dat.schema"]), ("10", "99.9", None, ["/meta/crm/"]),
            ("10", "150", None, ["/meta/crm/feed001.dat.schema"])]
    names = [r["batch"] for r in R.batch_names(requests(spark, rows), catalog).orderBy("request_id").collect()]
    assert names == ["feed001.dat.80.0-20.0.202401020304", "feed001.dat.99.9-0.09999999999999432.202401020304",
                     "feed001.dat.100.0-0.0.202401020304"]
    coll = R.batch_name_collisions(requests(spark, rows + [rows[0]]), catalog).collect()
    assert [(c["batch"], c["n_writers"], c["request_ids"], c["survivor"]) for c in coll] == [
        ("feed001.dat.80.0-20.0.202401020304", 2, [0, 3], 3)]
