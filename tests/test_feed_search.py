"""Searches over feeds and their logs against trying everything."""

import collections
import datetime as dt
import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from feedforge.operators import ingest as I
from feedforge.operators.cover import covering_lines
from feedforge.operators import dependencies
from feedforge.operators.dependencies import column_dependencies, value_ranges
from feedforge.operators.orphans import likely_descriptors
from feedforge.operators.parse import classified, quarantine, tokenized, with_feed
from feedforge.operators.patterns import field_patterns, with_levels
from feedforge.operators.profile import line_shape_profile
from feedforge.operators.repair import meaning, repair_quarantine, repaired_tokens
from feedforge.sources.landed import current_copies
from feedforge.sources.versions import best_pairs, renamed_fields

FIELD = {"d": ("double", False), "D": ("double", True), "s": ("string", False), "S": ("string", True), "i": ("int", True)}


def plain_split(line):
    """Tokens of a comma-separated line, or None if a quote never closes."""
    tokens = []
    while True:
        found = re.match(r'("(?:[^"]|"(?!,|\Z))*"(?=,|\Z)|(?!")[^,]*)(?:,|\Z)', line, re.S)
        if not found:
            return None
        text = found[1]
        tokens.append((text[1:-1], True) if text.startswith('"') else (text or None, False))
        if found.end() == len(line) and not found[0].endswith(",") or found[0] == text:
            return tokens
        line = line[found.end():]


def all_readings(line, fields):
    """Every reading, by adding a quote at each place, then by every choice of tokens or nulls."""
    fits = lambda tokens: len(tokens) == len(fields) and all(meaning(t, f) is not None for t, f in zip(tokens, fields))
    values = lambda tokens: tuple(map(meaning, tokens, fields))
    found = set()
    for at in range(1, len(line) + 1):
        if at < len(line) and line[at] != ",":
            continue
        before = line[:at]
        opened = plain_split(before) is None  # the last token there has an open quote
        tokens = plain_split(before + '"' + line[at:])
        if opened and tokens and fits(tokens):
            found.add(values(tokens))
    if found:
        return found
    tokens, n = plain_split(line), len(fields)
    if tokens is None:
        return set()
    if len(tokens) > n:
        options = [list(c) for c in itertools.combinations(tokens, n)]
    else:
        options = []
        for places in itertools.combinations(range(n), len(tokens)):
            row = [(None, False)] * n
            for place, token in zip(places, tokens):
                row[place] = token
            options.append(row)
    options = [(sum(t[0] is not None for t in o), values(o)) for o in options if fits(o)]
    return {v for kept, v in options if kept == max(k for k, _ in options)}


def test_repaired_tokens():
    rng, repaired = random.Random(6), 0
    for _ in range(6000):
        fields = [dict(zip(("hive_type", "nullable"), FIELD[k])) for k in rng.choices("dDsSi", k=rng.randint(1, 4))]
        tokens = [rng.choice(["0.5", "7", "", "x", '"a"', '"b,c"', '"b', 'a"', "falsename", '""', "0.50"]) for _ in range(rng.randint(1, 6))]
        line = ",".join(tokens)
        whole = plain_split(line)
        if not line or whole is not None and len(whole) == len(fields):
            continue
        expected, found = all_readings(line, fields), repaired_tokens(line, ",", fields)
        assert (found is not None) == (len(expected) == 1), (line, fields, expected, found)
        if found is not None:
            again = tuple(meaning((t, f["hive_type"] == "string" and t is not None), f) for t, f in zip(found, fields))
            assert again in expected
            repaired += 1
    assert repaired > 300


def test_repaired_lines_load(spark, catalog, scratch):
    batch, day = "other003.dat.80.0-20.0.202406150930", dt.datetime(2024, 6, 15)
    # made-up lines, all deliberately damaged: fields are int, int or null, string, double or null
    lines = ['1;2;"a;0.5', '1;falsename;2;falsename;"a";0.5', '1;"a"', '1;2;3;"a"', 'x;"a"']
    landed = spark.createDataFrame([(batch, "p", i, line, day) for i, line in enumerate(lines, 1)],
                                   "batch string, file string, line_no bigint, line string, landed_at timestamp")
    bad = quarantine(landed, catalog)
    out = {r.line_no: r for r in repair_quarantine(bad, catalog, scratch + "/r").collect()}
    assert {n: r["values"] for n, r in out.items()} == {1: ["1", "2", "a", "0.5"], 2: ["1", "2", "a", "0.5"], 3: ["1", None, "a", None]}
    assert out[1].reason == "unclosed_quote"
    again = spark.read.parquet(scratch + "/r/landed")
    assert quarantine(again, catalog).count() == 0 and again.count() == 3
    assert {r.line_no for r in spark.read.parquet(scratch + "/r/quarantine").collect()} == {4, 5}


def test_column_dependencies(spark):
    rng = random.Random(8)
    rows = [(a, b, float("nan") if a == 1 else -0.0 if rng.random() < .5 else 0.0, None if b else "", (a + b) % 3, rng.randrange(4), "k")
            for a, b in [(rng.randrange(4), rng.randrange(3)) for _ in range(60)]]
    df = spark.createDataFrame(rows * 2, "a int, b int, `f.x` double, t string, s int, r int, k string")
    same = lambda v: "nan" if isinstance(v, float) and math.isnan(v) else (v + 0.0 if isinstance(v, float) else v)
    names, found = sorted(df.columns), []
    table = [{c: same(v) for c, v in zip(df.columns, row)} for row in rows]
    for size in range(4):
        for s in itertools.combinations(names, size):
            for c in set(names) - set(s):
                groups = collections.defaultdict(set)
                for row in table:
                    groups[tuple(row[x] for x in s)].add(row[c])
                if all(len(g) == 1 for g in groups.values()) and not any(c == d and set(f) <= set(s) for f, d in found):
                    found.append((s, c))
    assert sorted(map(tuple, column_dependencies(df).collect())) == sorted((",".join(s), c) for s, c in found)
    assert {tuple(r) for r in column_dependencies(df.limit(0)).collect()} == {("", c) for c in names}


def test_what_follows_is_not_asked(spark, monkeypatch):
    # a and b stand for each other and fix c; d and e fix a only together; one row in 400 breaks (c, d, e) -> f
    rng, rows = random.Random(4), []
    for i in range(400):
        d, e = rng.randrange(20), rng.randrange(20)
        a = d * 20 + e if i % 2 else None
        rows.append((a, str(a), a and a // 7, d, e if i % 2 else -1, (d * 31 + e) % 50 if i else -1))
    rows.append((*rows[0][:5], 99))
    asked, ranges = [], dependencies.value_ranges
    monkeypatch.setattr(dependencies, "value_ranges", lambda cells, now, one_in=1: asked.append([s for s, _ in now]) or ranges(cells, now, one_in))
    found = {tuple(r) for r in column_dependencies(spark.createDataFrame(rows, "a int, b string, c int, d int, e int, f int")).collect()}
    expected = set()
    for size in range(4):
        for s in itertools.combinations(range(6), size):
            for c in set(range(6)) - set(s):
                names = {"abcdef"[i] for i in s}
                holds = len({tuple(r[i] for i in s) for r in rows}) == len({tuple(r[i] for i in (*s, c)) for r in rows})
                if holds and not any(d == "abcdef"[c] and set(filter(None, f.split(","))) <= names for f, d in expected):
                    expected.add((",".join(sorted(names)), "abcdef"[c]))
    assert found == expected and {("a", "b"), ("b", "a"), ("a", "c"), ("d,e", "a")} <= found
    larger = [{"abcdef"[i] for i in s} for sets in asked for s in sets if len(s) > 1]
    assert larger and not any({"a", "b"} <= s or {"a", "c"} <= s for s in larger)
    assert not any("a" in s and (s - {"a"}) | {"b"} in larger for s in larger)


def test_value_ranges_hold_only_what_is_asked(spark):
    cells = spark.createDataFrame([([i % 3, i % 6, i, 7],) for i in range(60)], "cells array<bigint>")
    out = value_ranges(cells, [((0,), 1), ((0, 1), 3)])
    assert out.columns == ["question", "key", "low", "high"]
    assert sorted((r.question, r.low, r.high) for r in out.collect()) == [(0, i, i + 3) for i in range(3)] + [(1, 7, 7)] * 6


@pytest.mark.parametrize("min_share", [0, 0.01, 0.2])
def test_field_patterns(spark, small_dir, min_share):
    landed, files = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("landed_lines", "descriptor_files"))
    lines = classified(tokenized(with_feed(current_copies(landed), files))).where("line_kind = 'data' and size(tokens) = n_fields")
    tokens = collections.defaultdict(list)
    for row in lines.select("stem", "tokens", F.col("fields.name").alias("names")).collect():
        for pos, (token, name) in enumerate(zip(row.tokens, row.names)):
            if token is not None:
                tokens[row.stem, pos, name].append(re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", token))))
    expected = set()
    for field, exact in tokens.items():
        often = lambda counts: {p for p, n in counts.items() if n >= min_share * len(exact)}
        counts = collections.Counter(exact)
        kept = often(counts)
        rest = collections.Counter(re.sub(r"(?s)(.)\1+", r"\1", p) for p in exact if p not in kept)
        loose = often(rest)
        expected |= {(*field, 0, p, counts[p]) for p in kept} | {(*field, 1, p, rest[p]) for p in loose}
        if others := sum(n for p, n in rest.items() if p not in loose):
            expected.add((*field, 2, "*", others))
    out = field_patterns(landed, files, min_share).select("stem", "pos", "field", "level", "pattern", "tokens").collect()
    assert {tuple(r) for r in out} == expected and len(out) == len(expected)


def test_overlapping_loads(spark):
    rng, start = random.Random(3), dt.datetime(2024, 3, 1)
    minute = lambda m: start + dt.timedelta(minutes=m)
    rows = []
    for i in range(120):
        began = rng.randrange(0, 3000, 10)
        rows.append((i, i // 2, rng.choice("ab"), minute(began), rng.choice([None, *[minute(began + rng.choice([0, 10, 50, 600]))] * 5])))
    log = spark.createDataFrame(rows, "attempt_id long, run_id long, target_table string, started_at timestamp, ended_at timestamp")
    expected = {(a[2], a[0], b[0], a[1] == b[1], max(a[3], b[3]), min(a[4], b[4])) for a, b in itertools.combinations(rows, 2)
                if a[2] == b[2] and a[4] and b[4] and min(a[4], b[4]) > max(a[3], b[3])}
    out = I.overlapping_loads(log).collect()
    assert len(out) == len(expected) > 50 and {tuple(r) for r in out} == expected


def test_best_pairs():
    rng = random.Random(2)
    for _ in range(300):
        left, right = rng.randint(1, 4), rng.randint(1, 4)
        weights = {(f"a{i}", f"b{j}"): rng.randint(1, 9) / 10 for i in range(left) for j in range(right) if rng.random() < 0.7}
        if not weights:
            continue
        total = lambda pairs: sum(weights.get(p, -9) for p in pairs)
        best = max(total(zip(some, others)) for n in range(5) for some in itertools.combinations([f"a{i}" for i in range(left)], n)
                   for others in itertools.permutations([f"b{j}" for j in range(right)], n))
        pairs = best_pairs(weights)
        assert total(pairs) == pytest.approx(best) and len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(pairs)


def test_renamed_fields(spark):
    changes = spark.createDataFrame([("f", 2, *change) for change in [
        ("CellCode", "removed", "string", None), ("CELLCODE", "added", None, "string"), ("CellCodes", "added", None, "string"),
        ("Age", "removed", "int", None), ("Ages", "added", None, "double"), ("rings", "removed", "int", None), ("right", "added", None, "int"),
        ("Size", "type_changed", "int", "double")]] + [("f", 3, "Ages", "removed", "int", None)],
        "name_file string, version int, field string, change string, old_type string, new_type string")
    assert [tuple(r) for r in renamed_fields(changes).collect()] == [("f", 2, "CellCode", "CELLCODE", "string", 1.0)]
    loose = {tuple(r)[2:5] for r in renamed_fields(changes, 0.1).collect()}
    assert loose == {("CellCode", "CELLCODE", "string"), ("rings", "right", "int")}


def test_covering_lines(spark, small_dir):
    landed, files = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("landed_lines", "descriptor_files"))
    features, sets = {}, collections.defaultdict(set)
    profile = {(r.batch, r.file, r.line_no): r for r in line_shape_profile(landed, files).collect()}
    for r in classified(tokenized(with_feed(current_copies(landed), files))).where("line_kind = 'data'").collect():
        shown = profile.get((r.batch, r.file, r.line_no))
        found = {("reason", r.reason)} | ({("class", shown.shape_class), *enumerate(shown.shape)} if shown else set())
        features[r.stem, r.batch, r.file, r.line_no, r.line] = found
        sets[r.stem].add(frozenset(found))
    chosen = collections.defaultdict(list)
    for r in covering_lines(landed, files).collect():
        chosen[r.stem].append(features[tuple(r)])
    assert chosen.keys() == sets.keys()
    for stem, lines in chosen.items():
        every = set().union(*sets[stem])
        assert set().union(*lines) == every
        assert all(set().union(*lines[:i], *lines[i + 1:]) != every for i in range(len(lines)))
        if len(lines) <= 4:  # few enough to try all smaller choices
            least = next((n for n in range(1, len(lines)) for some in itertools.combinations(sets[stem], n)
                          if set().union(*some) == every), len(lines)) if len(sets[stem]) < 40 else 1
            assert len(lines) <= (1 + math.log(max(map(len, sets[stem])))) * least


def test_likely_descriptor(spark, small_dir):
    landed, files = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("landed_lines", "descriptor_files"))
    own = {r.batch: r for r in with_feed(landed.select("batch").distinct(), files).select("batch", "path").collect()}
    valid = collections.Counter(r.batch for r in line_shape_profile(landed, files).where("shape_class = 'valid_shape'").collect())
    hidden = landed.withColumn("batch", F.concat(F.lit("lost."), "batch"))
    found = {r.batch.removeprefix("lost."): r for r in likely_descriptors(hidden, files, hidden.select("batch")).collect()}
    assert found.keys() == {r.batch for r in landed.select("batch").distinct().collect()}
    told = [b for b in own if valid[b] > 0]
    assert len(told) > 10
    for batch in told:
        assert found[batch].valid_lines >= valid[batch]
        assert own[batch].path in found[batch].paths or found[batch].valid_lines > valid[batch]
    assert sum(own[b].path in found[b].paths for b in told) > 0.9 * len(told)
    junk = hidden.limit(5).withColumn("line", F.lit("???"))
    assert {(r.valid_lines, tuple(r.paths)) for r in likely_descriptors(junk, files, junk.select("batch")).collect()} == {(0, ())}


def test_patterns_of_one_field_are_not_brought_to_one_task(spark, catalog):
    landed = spark.createDataFrame([], "batch string, file string, line_no bigint, line string, landed_at timestamp")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = field_patterns(landed, catalog)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan


def test_rare_patterns_are_merged_before_they_are_counted(spark):
    # made-up patterns of free text, one token each, and two that are common
    free = {"".join(random.Random(i).choices("Aa9 -.", k=12)) for i in range(5000)}
    rows = [("s", 0, "f", p, 1) for p in free] + [("s", 0, "f", "99.99", 500), ("s", 0, "f", "999", 40), ("s", 0, "f", "9999", 40)]
    out = with_levels(spark.createDataFrame(rows, "stem string, pos int, field string, exact string, n bigint"), 0.01)
    sums = {(r.level, r.pattern): r.n for r in out.groupBy("level", "pattern").agg(F.sum("n").alias("n")).collect()}
    assert sums[0, "99.99"] == 500 and sums[1, "9"] == 80 and sum(sums.values()) == len(free) + 580
    assert len(sums) < len(free) / 20
