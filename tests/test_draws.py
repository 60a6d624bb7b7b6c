import math

from pyspark.sql import functions as F

from feedforge.functions import draws as D


def share_ok(count, n, q, sigmas=4):
    return abs(count / n - q) <= sigmas * math.sqrt(q * (1 - q) / n)


def draws(spark, n=20000, parts=4):
    h = D.cell_hash(42, "t", F.col("id"), 0, "v")
    return spark.range(0, n, 1, parts).select(
        "id", D.string_value(h).alias("s"), D.double_value(h).alias("d"), D.double_token(h).alias("dt"),
        D.int_value(h).alias("i"), D.null_coin(h).alias("coin"))


def test_string_distribution(spark):
    n = 20000
    df = draws(spark, n)
    r = df.agg(F.count(F.when(F.length("s") == 10, 1)).alias("ten"),
               F.count(F.when(F.col("s").contains(","), 1)).alias("comma"),
               F.count(F.when(F.col("s").rlike('["\\\\]'), 1)).alias("bad"),
               F.min(F.length("s")).alias("lo")).first()
    assert r["bad"] == 0
    assert share_ok(r["ten"], n, (92 / 94) ** 10)
    assert share_ok(r["comma"], n, 1 - (93 / 94) ** 10)


def test_string_characters_are_printable(spark):
    chars = draws(spark, 2000).select(F.explode(F.split("s", "")).alias("c")).where(F.col("c") != "")
    codes = chars.select(F.ascii("c").alias("x")).agg(F.min("x"), F.max("x")).first()
    assert codes[0] >= 33 and codes[1] <= 126


def test_double_values_and_tokens(spark):
    n = 40000
    df = draws(spark, n)
    counts = {r["d"]: r["count"] for r in df.groupBy("d").count().collect()}
    assert set(counts) <= {k / 100 for k in range(101)}
    assert share_ok(counts.get(0.0, 0), n, 1 / 200) and share_ok(counts.get(1.0, 0), n, 1 / 200)
    assert share_ok(counts.get(0.5, 0), n, 1 / 100)
    toks = {r["dt"] for r in df.where(F.col("d").isin(0.0, 0.07, 0.5, 1.0)).select("dt").distinct().collect()}
    assert toks <= {"0.0", "0.07", "0.5", "1.0"}


def test_int_and_coin(spark):
    n = 40000
    df = draws(spark, n)
    r = df.agg(F.count(F.when(F.col("i") < 0, 1)).alias("neg"),
               F.count(F.when(F.col("coin"), 1)).alias("coin"),
               F.count(F.when(F.col("i") >= 2 ** 28 * 7, 1)).alias("top")).first()
    assert share_ok(r["neg"], n, 0.5) and share_ok(r["coin"], n, 0.5)
    assert share_ok(r["top"], n, 1 / 16)


def test_draws_do_not_depend_on_partitioning(spark):
    a = draws(spark, 3000, 1).orderBy("id").collect()
    b = draws(spark, 3000, 7).orderBy("id").collect()
    assert a == b


def test_other_seed_changes_draws(spark):
    h1 = D.cell_hash(42, "t", F.col("id"), 0, "v")
    h2 = D.cell_hash(43, "t", F.col("id"), 0, "v")
    r = spark.range(200).select(D.string_value(h1).alias("a"), D.string_value(h2).alias("b"))
    assert r.where(F.col("a") != F.col("b")).count() > 190


def test_quote_token_keeps_everything(spark):
    # made-up cell codes, including a quote, a backslash, a delimiter, spaces and null
    vals = ['ab"c', "x\\y", "a,b", "  pad ", "é", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string").select(D.quote_token(F.col("v")).alias("t"))
    assert [r["t"] for r in df.collect()] == ['"ab"c"', '"x\\y"', '"a,b"', '"  pad "', '"é"', None]


def test_random_null_is_independent_of_value(spark):
    n = 20000
    h = D.cell_hash(42, "orders", F.col("id"), 0, "v")
    df = spark.range(n).select(D.random_null(F.lit(1.5), h).alias("v"), D.random_null(F.lit(-3.0), h).alias("w"))
    r = df.agg(F.count(F.when(F.col("v").isNull(), 1)), F.count(F.when(F.col("v").isNull() != F.col("w").isNull(), 1))
               ).first()
    assert share_ok(r[0], n, 0.5) and r[1] == 0
