import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedforge.functions import tokens as T
from feedforge.operators import parse as P
from feedforge.sources import landed as L

LANDED = "batch string, file string, line_no bigint, line string, landed_at timestamp"


def split(spark, lines, delim=","):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    t = T.tokenize(T.strip_line(F.col("line")), F.lit(delim))
    return [tuple(r) for r in df.select(t.alias("t")).select("t.*").collect()]


def test_tokenize_quotes_and_nulls(spark):
    got = split(spark, ['"a,b",c,,"d"', 'x,"y",z', "", '"', '"open,more', '""', 'ab"c,"q"'])
    assert got[0] == (["a,b", "c", None, "d"], [True, False, False, True], False)
    assert got[1] == (["x", "y", "z"], [False, True, False], False)
    assert got[2] == ([None], [False], False)
    assert got[3] == (None, None, True)
    assert got[4] == (None, None, True)
    assert got[5] == ([""], [True], False)
    assert got[6] == (['ab"c', "q"], [False, True], False)


def test_tokenize_leading_empty_and_long_values(spark):
    assert split(spark, [",b", ",", "a,"])[0:3] == [([None, "b"], [False, False], False),
                                                    ([None, None], [False, False], False),
                                                    (["a", None], [False, False], False)]
    long = "x" * 100000
    got = split(spark, [f'"{long}",b', "a," * 30000 + "z", f'"a{long}'])
    assert [len(t or "") for t in got[0][0]] == [100000, 1]
    assert len(got[1][0]) == 30001
    assert got[2] == (None, None, True)


def test_tokenize_multichar_and_tab(spark):
    assert split(spark, ['"a"|"||b||'], "||")[0] == (['a"|', "b", None], [True, False, False], False)
    assert split(spark, ["1\t\"x\ty\"\t"], "\t")[0] == (["1", "x\ty", None], [False, True, False], False)


def test_strip_line(spark):
    # made-up raw lines with a byte-order mark and Windows line ends
    df = spark.createDataFrame([("﻿a,b\r",), ("a\r\r",), ("﻿﻿x",)], "l string")
    assert [r[0] for r in df.select(T.strip_line(F.col("l"))).collect()] == ["a,b", "a\r", "﻿x"]


def test_token_classes(spark):
    toks = ["1", "-7", "2147483648", "0.5", "1.0E-5", "1e3", "abc", "1.", "+3", " 1"]
    df = spark.createDataFrame([(t,) for t in toks], "t string")
    q = F.lit(False)
    r = df.select(T.is_int_token(F.col("t"), q).alias("i"), T.is_decimal_token(F.col("t"), q).alias("d")).collect()
    assert [x["i"] for x in r] == [True, True, False, False, False, False, False, False, False, False]
    assert [x["d"] for x in r] == [True, True, True, True, True, True, False, False, False, False]


@pytest.fixture()
def landed(spark):
    # made-up landed lines: redelivered copies, a corrupt quote and malformed batch names
    t1, t2 = dt.datetime(2024, 6, 15, 8, 0), dt.datetime(2024, 6, 16, 8, 0)
    b = "feed001.dat.80.0-20.0.202406150930"
    rows = [
        (b, "p0", 1, "0.1,0.2,0.3,\"a\",\"b\",\"c\",\"d\"", t1),
        (b, "p0", 2, "0.1,0.2,,,,,", t1),
        (b, "p0", 3, "0.1,falsename,0.2", t1),
        (b, "p0", 1, "0.5,0.5,0.5,\"a\",\"b\",\"c\",\"d\"\r", t2),
        (b, "p0", 1, "0.5,0.5,0.5,\"a\",\"b\",\"c\",\"d\"\r", t2),
        (b, "p0", 2, "\"x\",0.2,0.3,\"a\",\"b\",\"c\",\"d\"", t2),
        (b, "p0", 3, "", t2),
        (b, "p0", 4, "0.1,0.2,0.3,\"unclosed,\"b\",\"c\",\"d", t2),
        ("feed002.dat.85.5-14.5.202401311240", "p0", 1, "answer_1,answer_2", t1),
        ("FEED001.DAT.80.0-20.0.202406150930", "p0", 1, "0.1", t1),
        ("feed001.dat.80.0-20.0.2024061509", "p0", 1, "0.1", t1),
        ("feed001.dat.80.0-20.0.202413150930", "p0", 1, "0.1", t1),
        ("feed009.dat.80.0-20.0.202406150930.tmp", "p0", 1, "0.1", t1),
    ]
    return spark.createDataFrame(rows, LANDED)


def test_batch_name_parse(landed):
    got = {r["batch"]: r for r in L.batch_name_parse(landed).collect()}
    ok = got["feed001.dat.80.0-20.0.202406150930"]
    assert (ok["stem"], ok["valid_pct"], ok["fault_pct"], ok["well_formed"]) == ("feed001.dat", 80.0, 20.0, True)
    assert ok["name_minute"] == dt.datetime(2024, 6, 15, 9, 30)
    assert got["FEED001.DAT.80.0-20.0.202406150930"]["stem"] == "FEED001.DAT"
    for bad in ("feed001.dat.80.0-20.0.2024061509", "feed001.dat.80.0-20.0.202413150930",
                "feed009.dat.80.0-20.0.202406150930.tmp"):
        assert got[bad]["well_formed"] is False and got[bad]["stem"] is None


def test_current_copies(landed):
    cur = L.redelivered_file_dedup(landed).where(F.col("batch") == "feed001.dat.80.0-20.0.202406150930").orderBy(
        "line_no").collect()
    assert [r["line_no"] for r in cur] == [1, 2, 3, 4]
    assert all(r["copies"] == 2 for r in cur)
    assert cur[0]["line"].startswith("0.5")


def test_typed_parse(landed, catalog):
    tp = P.typed_parse_lines(landed, catalog).where(F.col("batch") == "feed001.dat.80.0-20.0.202406150930")
    got = {(r["landed_at"].day, r["line_no"]): r for r in tp.collect()}
    assert got[(15, 1)]["reason"] is None and got[(15, 1)]["values"] == ["0.1", "0.2", "0.3", "a", "b", "c", "d"]
    assert got[(15, 2)]["reason"] is None and got[(15, 2)]["values"][2:] == [None] * 5
    assert got[(15, 3)]["reason"] == "wrong_token_count"
    assert got[(16, 2)]["reason"] == "wrong_type"
    assert got[(16, 3)]["line_kind"] == "empty"
    assert got[(16, 4)]["reason"] == "unclosed_quote"


def test_quarantine_and_orphans(landed, catalog):
    q = {(r["batch"], r["line_no"]): r["reason"] for r in P.quarantine(landed, catalog).collect()}
    assert q[("feed009.dat.80.0-20.0.202406150930.tmp", 1)] == "bad_batch_name"
    assert q[("FEED001.DAT.80.0-20.0.202406150930", 1)] == "no_descriptor"
    assert q[("feed001.dat.80.0-20.0.202406150930", 2)] == "wrong_type"
    assert ("feed001.dat.80.0-20.0.202406150930", 3) not in q


def test_header_detection(spark, catalog):
    header = ",".join(f"answer_{i}" for i in range(1, 16))
    t = dt.datetime(2024, 1, 1)
    rows = [("feed002.dat.80.0-20.0.202401010000", "a", 1, "﻿" + header + "\r", t),
            ("feed002.dat.80.0-20.0.202401010000", "a", 2, header, t),
            ("feed001.dat.80.0-20.0.202401010000", "a", 1, header, t)]
    df = spark.createDataFrame(rows, LANDED)
    h = P.header_line_detection(df, catalog).collect()
    assert [(r["file"], r["declared"]) for r in h] == [("a", True)]
    kinds = {r["line_no"]: r["line_kind"] for r in P.typed_parse_lines(df, catalog).where(
        F.col("batch").startswith("feed002")).collect()}
    assert kinds == {1: "header", 2: "data"}


def test_non_ascii(spark, catalog):
    t = dt.datetime(2024, 1, 1)
    rows = [("feed001.dat.80.0-20.0.202401010000", "a", 1, "﻿abéc\r", t),
            ("feed001.dat.80.0-20.0.202401010000", "a", 2, "a\tb", t),
            ("feed001.dat.80.0-20.0.202401010000", "a", 3, "plain", t)]
    got = P.non_ascii_lines(spark.createDataFrame(rows, LANDED), catalog).orderBy("line_no").collect()
    assert [(r["line_no"], r["n_chars"], r["first_bad_pos"], r["first_bad_code"]) for r in got] == [
        (1, 4, 3, 233), (2, 3, 2, 9)]
