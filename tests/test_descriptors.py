from pyspark.sql import functions as F

from feedforge.sources import descriptors as Desc


def by_path(df, col):
    return {r["path"]: r[col] for r in df.collect()}


def test_scan_errors_in_order(catalog):
    err = by_path(Desc.descriptor_scan(catalog), "error")
    assert err["/meta/crm/feed001.dat.schema"] is None
    assert err["/meta/ref/other003.dat.schema"] is None  # spans lines
    assert err["/meta/ref/_SUCCESS"] == "skipped"
    assert err["/meta/ref/notes.txt"] == "not_json"
    assert err["/meta/bad/trunc.schema"] == "not_json"
    assert err["/meta/bad/two.schema"] == "not_json"
    assert err["/meta/bad/nofields.schema"] == "no_fields"
    assert err["/meta/bad/empty.schema"] == "empty_fields"
    assert err["/meta/bad/nonull.schema"] == "bad_field"
    assert err["/meta/bad/date.schema"] == "unknown_type"
    assert err["/meta/bad/upper.schema"] == "unknown_type"
    assert err["/meta/bad/noname.schema"] == "no_name_file"
    assert err["/meta/bad/numname.schema"] == "no_name_file"


def test_scan_settings_keep_json_types(catalog):
    row = Desc.descriptor_scan(catalog).where(F.col("path") == "/meta/ins/feed002.dat.schema").first()
    assert row["header"] == 1 and row["n_fields"] == 15 and row["delimiter"] == ","
    assert row["quote_char"] == '"'


def test_validation_fails_every_shared_stem(catalog):
    v = Desc.descriptor_validation(catalog)
    reasons = by_path(v, "reason")
    assert reasons["/meta/dup/a.schema"] == reasons["/meta/dup/b.schema"] == "duplicate_name_file"
    assert "/meta/ref/_SUCCESS" not in reasons
    ok = by_path(v, "ok")
    assert ok["/meta/crm/feed001.dat.schema"] and not ok["/meta/dup/a.schema"]


def test_field_catalog_keeps_names_and_order(catalog):
    fc = Desc.field_catalog(catalog).where(F.col("name_file") == "other003.dat").orderBy("pos").collect()
    assert [r["name"] for r in fc] == ["id", "quantity", "code", "ratio[a,b]"]
    assert [r["hive_type"] for r in fc] == ["int", "int", "string", "double"]
    assert fc[0]["pivot"] and not fc[1]["pivot"]


def test_ddl(catalog):
    ddl = by_path(Desc.descriptor_to_ddl(catalog), "ddl")
    assert ddl["/meta/ref/other003.dat.schema"] == (
        "`id` INT NOT NULL, `quantity` INT, `code` STRING NOT NULL, `ratio[a,b]` DOUBLE")


def test_summary_counts(catalog):
    s = Desc.descriptor_summary(catalog).where(F.col("name_file") == "feed001.dat").first()
    assert (s["n_fields"], s["n_double"], s["n_string"], s["n_int"], s["n_required"]) == (7, 3, 4, 0, 2)
    assert s["count_agrees"] is None


def test_duplicates(catalog):
    d = Desc.duplicate_name_files(catalog).collect()
    assert [(r["name_file"], r["n_files"], r["paths"]) for r in d] == [
        ("dup.dat", 2, ["/meta/dup/a.schema", "/meta/dup/b.schema"])]


def test_resolve_arguments(spark, catalog):
    args = spark.createDataFrame([("/meta/ref/",), ("/meta/ref",), ("/meta/ref//",), ("/meta/ref/_SUCCESS",),
                                  ("/meta/crm/feed001.dat.schema",), ("/nowhere/",)], "arg string")
    r = Desc.resolve_arguments(args, catalog)
    got = {(x["arg"], x["path"], x["found"]) for x in r.collect()}
    assert ("/meta/ref/", "/meta/ref/other003.dat.schema", True) in got
    assert ("/meta/ref/", "/meta/ref/notes.txt", True) in got
    assert ("/meta/ref", "/meta/ref/other003.dat.schema", True) in got
    assert not any(a == "/meta/ref/" and p == "/meta/ref/_SUCCESS" for a, p, _ in got)
    assert ("/meta/ref/_SUCCESS", "/meta/ref/_SUCCESS", True) in got
    assert ("/meta/ref//", None, False) in got
    assert ("/nowhere/", None, False) in got


def test_load_catalog_is_equivalent(catalog):
    a = sorted(map(tuple, Desc.descriptor_scan(catalog).collect()))
    b = sorted(map(tuple, Desc.descriptor_scan(Desc.load_catalog(catalog)).collect()))
    assert a == b
