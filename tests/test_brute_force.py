"""Jobs without a SQL statement, checked against plain Python versions of their rules
over the smallest scale folder and the copy with nulls and repeats."""

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from feedforge.functions import tokens as T
from feedforge.plans import jobs
from feedforge.plans.tables import table
from feedforge.sources import descriptors as Desc
from feedforge.sources import landed as L

FOLDERS = ["sf0.001", "odd"]


def scan_one(path, body):
    name = path.rsplit("/", 1)[-1]
    if name.startswith("_") or name.startswith("."):
        return "skipped", None
    try:
        obj = json.loads(body.strip()) if body.strip() else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return "not_json", None
    def string(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None
    if not string("nameFile"):
        return "no_name_file", obj
    if not string("delimiter"):
        return "no_delimiter", obj
    fields = obj.get("fields")
    if not isinstance(fields, list):
        return "no_fields", obj
    if not fields:
        return "empty_fields", obj
    for f in fields:
        if not (isinstance(f, dict) and isinstance(f.get("name"), str) and isinstance(f.get("hiveType"), str)
                and isinstance(f.get("nullable"), bool) and isinstance(f.get("pivot"), bool)):
            return "bad_field", obj
    if any(f["hiveType"] not in ("double", "string", "int") for f in fields):
        return "unknown_type", obj
    return None, obj


@pytest.mark.parametrize("folder", FOLDERS)
def test_descriptor_scan_matches_json_module(spark, data_root, folder):
    files = table(spark, os.path.join(data_root, folder), "descriptor_files")
    got = {r["path"]: r for r in Desc.descriptor_scan(files).collect()}
    for r in files.collect():
        err, obj = scan_one(r["path"], r["body"])
        g = got[r["path"]]
        assert g["error"] == err, r["path"]
        if obj is not None:
            assert g["name_file"] == (obj.get("nameFile") if isinstance(obj.get("nameFile"), str) else None)
            hdr = obj.get("header")
            assert g["header"] == (hdr if isinstance(hdr, int) and not isinstance(hdr, bool) else None)


def scan_tokens(line, delim):
    """Left-to-right scan: the plain statement of the splitting rule."""
    tokens, quoted, i = [], [], 0
    while True:
        if line.startswith('"', i):
            j = i + 1
            while True:
                j = line.find('"', j)
                if j < 0:
                    return None, None, True
                if line.startswith(delim, j + 1) or j + 1 == len(line):
                    break
                j += 1
            tokens.append(line[i + 1:j])
            quoted.append(True)
            i = j + 1
        else:
            j = line.find(delim, i)
            j = len(line) if j < 0 else j
            tokens.append(line[i:j] or None)
            quoted.append(False)
            i = j
        if i >= len(line):
            return tokens, quoted, False
        i += len(delim)
        if i == len(line):
            tokens.append(None)
            quoted.append(False)
            return tokens, quoted, False


def strip(line):
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("﻿"):
        line = line[1:]
    return line


@pytest.mark.parametrize("folder", FOLDERS)
def test_tokenizer_matches_scan(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    files = jobs._files(spark, d)
    from feedforge.operators.parse import with_feed

    lines = with_feed(table(spark, d, "landed_lines"), files).select(
        "line", "delimiter", T.tokenize(T.strip_line(F.col("line")), F.col("delimiter")).alias("t"))
    for r in lines.collect():
        expected = scan_tokens(strip(r["line"]), r["delimiter"])
        assert (r["t"]["tokens"], r["t"]["quoted"], r["t"]["unclosed"]) == expected, r["line"]


NAME = re.compile(r"^(.+?)\.([0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?)-([0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?)\.([0-9]{12})$")


@pytest.mark.parametrize("folder", FOLDERS)
def test_batch_name_parse_matches_re(spark, data_root, folder):
    landed = table(spark, os.path.join(data_root, folder), "landed_lines")
    for r in L.batch_name_parse(landed).collect():
        m = NAME.match(r["batch"])
        minute = None
        if m:
            try:
                minute = dt.datetime.strptime(m.group(4), "%Y%m%d%H%M")
            except ValueError:
                minute = None
        ok = bool(m) and minute is not None
        assert r["well_formed"] == ok, r["batch"]
        if ok:
            assert (r["stem"], r["valid_pct"], r["fault_pct"], r["name_minute"]) == (
                m.group(1), float(m.group(2)), float(m.group(3)), minute)


def letter(tok, q):
    if tok is None:
        return "E"
    if q:
        return "S"
    if tok == "falsename":
        return "X"
    if re.fullmatch(r"-?[0-9]+", tok) and -2 ** 31 <= int(tok) < 2 ** 31:
        return "I"
    if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE]-?[0-9]+)?", tok):
        return "D"
    return "O"


def shape_class(letters, fields):
    exp = ["D" if f["hive_type"] == "double" else "I" if f["hive_type"] == "int" else "S" for f in fields]
    n = len(fields)
    if letters == exp:
        return "valid_shape"
    if len(letters) == 2 * n and letters[1::2] == ["X"] * n and letters[0::2] == exp:
        return "extra_columns_shape"
    if len(letters) == n and all(x != "E" and x != e for x, e in zip(letters, exp)):
        return "wrong_type_shape"
    if len(letters) == n and "E" in letters and all(
            x == "E" or x == ("D" if f["nullable"] else "S") for x, f in zip(letters, fields)):
        return "null_fault_shape"
    return "other"


@pytest.mark.parametrize("folder", FOLDERS)
def test_line_shapes_match_python(spark, data_root, folder):
    from feedforge.operators import profile as Prof
    from feedforge.operators.parse import with_feed

    d = os.path.join(data_root, folder)
    files = jobs._files(spark, d)
    cur = L.current_copies(table(spark, d, "landed_lines"))
    lines = {(r["batch"], r["file"], r["line_no"]): r for r in with_feed(cur, files).collect()}
    got = Prof.line_shape_profile(table(spark, d, "landed_lines"), files).collect()
    assert got
    for g in got:
        r = lines[(g["batch"], g["file"], g["line_no"])]
        toks, quoted, unclosed = scan_tokens(strip(r["line"]), r["delimiter"])
        assert not unclosed
        letters = [letter(t, q) for t, q in zip(toks, quoted)]
        assert g["shape"] == "".join(letters)
        assert g["shape_class"] == shape_class(letters, r["fields"]), r["line"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_inferred_schema_matches_python(spark, data_root, folder):
    from collections import Counter, defaultdict

    from feedforge.operators import profile as Prof
    from feedforge.operators.parse import feed_catalog

    d = os.path.join(data_root, folder)
    files = jobs._files(spark, d)
    feeds = {r["stem"]: r for r in feed_catalog(files).collect()}
    cur = L.with_name_parts(L.current_copies(table(spark, d, "landed_lines"))).where("well_formed").collect()
    per_stem = defaultdict(list)
    for r in cur:
        feed = feeds.get(r["stem"])
        delim = feed["delimiter"] if feed else ","
        s = strip(r["line"])
        if s == "":
            continue
        if feed and r["line_no"] == 1 and feed["header"] == 1 and s == feed["header_text"]:
            continue
        toks, quoted, unclosed = scan_tokens(s, delim)
        if not unclosed:
            per_stem[r["stem"]].append(list(zip(toks, quoted)))
    expected = {}
    for stem, rows in per_stem.items():
        counts = Counter(len(x) for x in rows)
        n = min(counts, key=lambda k: (-counts[k], k))
        used = [x for x in rows if len(x) == n]
        for pos in range(n):
            col = [x[pos] for x in used]
            vals = [letter(t, q) for t, q in col if t is not None]
            if not vals:
                t = "string"
            elif all(v == "I" for v in vals):
                t = "int"
            elif all(v in ("I", "D") for v in vals):
                t = "double"
            else:
                t = "string"
            expected[(stem, pos)] = (n, t, any(tok is None for tok, _ in col), len(used))
    got = {(r["stem"], r["pos"]): (r["n_fields"], r["hive_type"], r["nullable"], r["lines"])
           for r in Prof.infer_line_schema(table(spark, d, "landed_lines"), files).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_parse_matches_python(spark, data_root, folder):
    from feedforge.operators import parse as P

    d = os.path.join(data_root, folder)
    files = jobs._files(spark, d)
    feeds = {r["stem"]: r for r in P.feed_catalog(files).collect()}
    landed = table(spark, d, "landed_lines")
    raw = {(r["batch"], r["file"], r["line_no"], r["landed_at"]): r for r in
           L.with_name_parts(landed).where("well_formed").collect()}
    for g in P.typed_parse_lines(landed, files).collect():
        r = raw[(g["batch"], g["file"], g["line_no"], g["landed_at"])]
        feed = feeds[r["stem"]]
        s = strip(r["line"])
        if s == "":
            assert g["line_kind"] == "empty"
            continue
        if r["line_no"] == 1 and feed["header"] == 1 and s == feed["header_text"]:
            assert g["line_kind"] == "header"
            continue
        assert g["line_kind"] == "data"
        toks, quoted, unclosed = scan_tokens(s, feed["delimiter"])
        fields = feed["fields"]
        if unclosed:
            reason = "unclosed_quote"
        elif len(toks) != len(fields):
            reason = "wrong_token_count"
        else:
            bad = False
            for (t, q), f in zip(zip(toks, quoted), fields):
                if t is None:
                    continue
                kind = letter(t, q)
                if f["hive_type"] == "double" and kind not in ("I", "D"):
                    bad = True
                if f["hive_type"] == "int" and kind != "I":
                    bad = True
            reason = "wrong_type" if bad else None
        assert g["reason"] == reason, r["line"]
        if reason is None:
            for v, (t, q), f in zip(g["values"], zip(toks, quoted), fields):
                if t is None:
                    assert v is None
                elif f["hive_type"] == "string":
                    assert v == t
                elif f["hive_type"] == "int":
                    assert v == str(int(t))
                else:
                    assert float(v) == float(t)
