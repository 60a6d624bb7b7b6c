"""Which batches a name pattern selects, and the settings read from descriptors."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from feedforge.plans import jobs
from feedforge.sources import descriptors as D


def test_selected_lines(spark, small_dir):
    columns = ["batch", "file", "line_no", "line", "landed_at"]
    table = pq.read_table(os.path.join(small_dir, "landed_lines.parquet"), columns=columns[:4]).to_pylist()
    wanted = [(r["batch"], m[1], r["file"], r["line_no"], r["line"]) for r in table
              if (m := re.fullmatch(r"(feed0[0-9]{2}\.dat).*", r["batch"]))]
    got = jobs.pattern_scan(spark, small_dir)
    assert got.columns == ["batch", "stem", "file", "line_no", "line", "landed_at"]
    assert 0 < len(wanted) < len(table)
    assert sorted(tuple(r)[:5] for r in got.collect()) == sorted(wanted)


def test_descriptor_options(spark, catalog):
    usable = {r.path for r in D.descriptor_scan(catalog).where("error IS NULL").collect()}
    bodies = {r.path: json.loads(r.body) for r in catalog.collect() if r.path in usable}
    assert {"/meta/crm/feed001.dat.schema", "/meta/ins/feed002.dat.schema", "/meta/ref/other003.dat.schema"} <= usable
    assert {r.path: (r.name_file, r.delimiter, r.quote_char, r.header) for r in D.descriptor_options(catalog).collect()} == {
        path: (body["nameFile"], body["delimiter"], body.get("quoteChar"), body.get("header")) for path, body in bodies.items()}
