import pytest
from pyspark.sql import functions as F

from feedforge.operators import generate as G
from feedforge.operators import mix
from feedforge.operators import strategies as S
from feedforge.sources import descriptors as Desc

F1 = "/meta/crm/feed001.dat.schema"
F2 = "/meta/ins/feed002.dat.schema"
F3 = "/meta/ref/other003.dat.schema"


def shape(tok):
    if tok is None:
        return "?"
    if tok == "falsename":
        return "X"
    if tok.startswith('"') and tok.endswith('"') and len(tok) >= 2:
        return "S"
    if "." in tok:
        float(tok)
        return "D"
    int(tok)
    return "I"


def kind_shapes(spark, catalog, kind, path, n=300):
    d = Desc.valid_descriptors(catalog).where(F.col("path") == path)
    return [r["tokens"] for r in G.kind_rows(d, n, kind).orderBy("row_id").collect()]


@pytest.mark.parametrize("kind,path,expected", [
    ("valid", F1, "DDDSSSS"), ("wrong_type", F1, "SSSDDDD"), ("extra_columns", F1, "DXDXDXSXSXSXSX"),
    ("valid", F3, "IISD"), ("wrong_type", F3, "SSDS"), ("extra_columns", F3, "IXIXSXDX"),
    ("valid", F2, "S" * 15), ("wrong_type", F2, "D" * 15)])
def test_row_shapes(spark, catalog, kind, path, expected):
    for toks in kind_shapes(spark, catalog, kind, path, 200):
        assert "".join(shape(t) for t in toks) == expected


def test_null_fault_shapes(spark, catalog):
    rows = kind_shapes(spark, catalog, "null_fault", F3, 2000)
    nulls = sum(t is None for r in rows for t in r)
    assert abs(nulls / (4 * 2000) - 0.5) < 0.03
    for toks in rows:
        # survivors: double when nullable (quantity, ratio), quoted string when required (id, code)
        assert [shape(t) for t in toks] == [s if t is not None else "?" for t, s in zip(toks, "SDSD")]


def test_dataset_mix_and_kinds(spark, catalog):
    df = G.generate_dataset(catalog, F1, 2000, 80, None, 42).collect()
    assert len(df) == 2000
    for r in df:
        assert (r["kind"] == "valid") == (r["row_id"] % 10 < 8)
        assert r["n_tokens"] == (14 if r["kind"] == "extra_columns" else 7)
    kinds = {r["kind"] for r in df}
    assert kinds == {"valid", "null_fault", "wrong_type", "extra_columns"}


def test_allowed_kinds_only(spark, catalog):
    df = G.generate_dataset(catalog, F1, 1000, 0, ["TYPEFALSE", " WBOOL"], 42)
    assert {r["kind"] for r in df.select("kind").distinct().collect()} == {"null_fault", "wrong_type"}


def test_same_rows_whatever_the_split(spark, catalog, monkeypatch):
    a = G.generate_dataset(catalog, F1, 3000, 70, None, 42, run_ts="2024-01-02 03:04:00").orderBy("row_id").collect()
    monkeypatch.setattr(mix, "ROWS_PER_PARTITION", 97)
    monkeypatch.setattr(mix, "CHUNK", 50)
    b = G.generate_dataset(catalog, F1, 3000, 70, None, 42, run_ts="2024-01-02 03:04:00").orderBy("row_id").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    c = G.generate_dataset(catalog, F1, 3000, 70, None, 43).orderBy("row_id").collect()
    assert sum(x["line"] != y["line"] for x, y in zip(a, c)) > 2900


def test_whole_blocks(spark, catalog):
    for n, rows in [(1, 0), (2, 10), (11, 10), (12, 20), (1000, 1000)]:
        assert G.generate_dataset(catalog, F1, n, 80, None, 42, whole_blocks_count=True).count() == rows
    assert G.generate_dataset(catalog, F1, 0, 80, None, 42).count() == 0


def test_rejections(spark, catalog):
    with pytest.raises(ValueError, match="negative"):
        G.generate_dataset(catalog, F1, -1)
    with pytest.raises(ValueError, match="duplicate_name_file"):
        G.generate_dataset(catalog, "/meta/dup/a.schema", 10)
    with pytest.raises(ValueError, match="not_json"):
        G.generate_dataset(catalog, "/meta/bad/trunc.schema", 10)
    with pytest.raises(ValueError, match="unknown fault"):
        G.generate_dataset(catalog, F1, 10, 80, ["BOGUS"])
    with pytest.raises(ValueError, match="no fault kinds"):
        G.generate_dataset(catalog, F1, 10, 80, [])
    with pytest.raises(ValueError):
        G.generate_catalog(catalog, ["/meta/bad/"], 10)
    for bad in ("valid", "null_fault"):
        with pytest.raises(ValueError, match="reserved"):
            S.with_custom_faults({bad: S.drop_last})
    with pytest.raises(ValueError, match="twice"):
        S.with_custom_faults([("x", S.drop_last), ("x", S.drop_last)])


def test_custom_fault(spark, catalog):
    df = G.generate_dataset(catalog, F1, 4000, 0, ["null_fault", "wrong_type", "extra_columns", "drop_last"], 42,
                            custom_faults={"drop_last": S.drop_last})
    rows = df.collect()
    counts = {}
    for r in rows:
        counts[r["kind"]] = counts.get(r["kind"], 0) + 1
        if r["kind"] == "drop_last":
            assert r["n_tokens"] == 6 and r["line"].count(",") >= 5
    assert set(counts) == {"null_fault", "wrong_type", "extra_columns", "drop_last"}
    assert all(abs(c / 4000 - 0.25) < 0.04 for c in counts.values())


def test_generate_for_keys(spark, catalog):
    keys = spark.createDataFrame([(k,) for k in [0, 3, 8, 9, 19, -1, -2, 1000001]], "o_orderkey bigint")
    d = Desc.valid_descriptors(catalog).where(F.col("path") == F1)
    got = {r["o_orderkey"]: r["kind"] for r in G.generate_for_keys(keys, "o_orderkey", d, 80).collect()}
    for k, kind in got.items():
        assert (kind == "valid") == (k % 10 < 8)


def test_inject_faults_valid_lines_round_trip(spark):
    # made-up typed rows with nulls, a quote and the delimiter inside strings
    rows = [(0.5, 1.0, None, "a,b", None, 'x"y', "c")] * 5 + [(2.25, None, 3.0, "", "z", None, None)] * 5
    t = spark.createDataFrame(rows, "k1 double, k2 double, k3 double, s1 string, s2 string, s3 string, s4 string")
    out = G.inject_faults(t, t.columns, 80.0).collect()
    assert sum(r["kind"] == "valid" for r in out) == 8
    valid = {r["line"] for r in out if r["kind"] == "valid"}
    assert valid <= {'0.5,1.0,,"a,b",,"x"y","c"', '2.25,,3.0,"","z",,'}
