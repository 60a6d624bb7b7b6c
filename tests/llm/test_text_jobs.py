"""Each operator against a plain version of its rule, on rows with copies, nulls and odd white space."""

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedforge.llm import (benchmark_leaks, byte_pairs, language_model, license_scan, listed, near_duplicates, repeated_lines,
                           repeated_windows, repetition_rules, shared_counts, toxicity, web_archive)
from feedforge.session import new_scratch

WORD = r"[^\x20\x09-\x0D]+"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text, lower=False):
    return re.findall(WORD, (text or "").translate(LOWER) if lower else text or "")


def by_id(df, key="id"):
    rows = df.collect()
    out = {r[key]: r for r in rows}
    assert len(out) == len(rows)
    return out


def test_repeated_windows(docs, texts):
    size, split = 35, {i: words(t) for i, t in texts}
    count = collections.Counter(tuple(w[k:k + size]) for w in split.values() for k in range(len(w) - size + 1))
    out = by_id(repeated_windows.remove_repeated_windows(docs))
    assert out.keys() == split.keys()
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - size + 1) if count[tuple(w[k:k + size])] > 1 for j in range(size)}
        assert out[i].kept == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (out[i].n_words, out[i].n_removed) == (len(w), len(gone))
        assert {k for s in out[i].removed for k in range(s.start, s.end)} == gone


def test_language_model(docs, texts):
    trained = {i: i % 5 > 0 for i, _ in texts}
    split = {i: [*words(t, lower=True), None] for i, t in texts}
    single = collections.Counter(w for i, s in split.items() if trained[i] for w in s)
    pairs = collections.Counter(p for i, s in split.items() if trained[i] for p in zip([None, *s], s))
    total, prior = sum(single.values()), language_model.PRIOR
    out = by_id(language_model.score_texts(docs, docs["doc_id"] % 5 > 0))
    for i, s in split.items():
        root = [(single[w] + 1) / (total + len(single) + 1) for w in s]
        score = sum(math.log10((pairs[p] + prior * r) / (single[p[0]] + prior)) for p, r in zip(zip([None, *s], s), root))
        row = out[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(s), sum(single[w] > 0 for w in s), total)
        assert row.held_out == (not trained[i])
        assert row.base_score == pytest.approx(sum(map(math.log10, root))) and row.score == pytest.approx(score)


def test_shared_lines(docs, texts):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    lines = {i: (t or "").split("\n") for i, t in texts}
    holders = collections.defaultdict(set)
    for i, found in lines.items():
        for line in found:
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    result = repeated_lines.drop_shared_lines(docs)
    assert result.columns == [*docs.columns, "line_counts"]
    out, dropped = by_id(result, "doc_id"), 0
    for i, found in lines.items():
        kept = [x for x in found if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == i]
        assert out[i].text == "\n".join(kept)
        assert (out[i].line_counts.total, out[i].line_counts.dropped) == (len(found), len(found) - len(kept))
        dropped += len(found) - len(kept)
    assert dropped == 5


def test_shared_lines_of_rows_with_one_id(spark):
    line = "Shared by all of these documents, word for word."
    rows = [(i, f"own {i}\n{line}") for i in range(6)] + [(0, "first\nsecond, which is long enough to count as a line")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, line_counts int")
    out = repeated_lines.drop_shared_lines(docs, counts="n")
    assert out.columns == ["doc_id", "text", "line_counts", "n"]
    assert sorted((r.doc_id, r.text) for r in out.collect()) == sorted([*((i, f"own {i}") for i in range(5)), rows[5], rows[6]])


def test_counts_beyond_32_bits(spark):
    many = np.array([2 ** 33 + 1], np.int64)
    assert shared_counts.unpack(shared_counts.pack(many), np.int64).tolist() == many.tolist()
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "doc_id long, text string")
    blocks = shared_counts.in_blocks(rows, "doc_id", "text")
    answers = shared_counts.count_keys(blocks, lambda table: (np.array([7], np.uint64), np.array([2 ** 32 - 1], np.int64)))
    totals = {n for r in answers.collect() for n in shared_counts.unpack(bytes(r["counts"]), np.int64).tolist()}
    assert totals == {blocks.select("block").distinct().count() * (2 ** 32 - 1)}


def test_repetition(docs, texts):
    out = by_id(repetition_rules.repetition_report(docs))
    for i, t in texts:
        w = words(t)
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for j in range(3)}
        longest = 0
        for a in range(len(w)):
            for b in range(a + 1, len(w)):
                k = 0
                while b + k < len(w) and w[a + k] == w[b + k]:
                    k += 1
                longest = max(longest, k)
        assert (out[i].n_words, out[i].n_repeat_words, out[i].longest_repeat) == (len(w), len(covered), longest)
        assert out[i].word_chars == sum(map(len, w))
    kept = repetition_rules.drop_repetitive(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {i for i, r in out.items() if r.kept}
    assert out[texts[-2][0]].kept is False and out[5].kept == (out[5].n_words >= 50)


def near_groups(texts):
    """Shingle sets, and the smallest id that links lead to, from comparing every pair."""
    sets = {}
    for i, t in texts:
        w = words(t, lower=True)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:  # the smallest id spreads along all links
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return sets, group


def test_near_duplicates(docs, texts):
    sets, group = near_groups(texts)
    out = by_id(near_duplicates.near_duplicate_groups(docs))
    assert {i: r.component_id for i, r in out.items()} == group
    assert {i: r.n_shingles for i, r in out.items()} == {i: len(s) for i, s in sets.items()}
    assert {r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()} == {i for i, g in group.items() if i == g}


def test_near_duplicates_of_one_template(spark):
    rng = random.Random(5)
    edited = lambda text: [w if k not in spots else f"w{rng.random()}" for spots in [rng.sample(range(200), 3)] for k, w in enumerate(text)]
    firsts = [edited([f"t{k}" for k in range(200)]) for _ in range(200)]
    texts = list(enumerate(" ".join(t) for first in firsts for t in (first, edited(first))))
    _, group = near_groups(texts)
    assert len(set(group.values())) > 50
    out = by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")))
    assert {i: r.component_id for i, r in out.items()} == group


def test_all_texts_of_a_crowded_bucket_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 40)
    members = spark.range(300).selectExpr("1L as bucket", "id", "if(id < 100, 0, id) as component", "100L as n_shingles")
    sketched = spark.range(300).select("id", F.lit(bytes(near_duplicates.BINS)).alias("marks"))

    def met(table):
        x, y = near_duplicates.near_pairs(table, np.zeros((len(table), near_duplicates.BINS), np.uint8), 80)
        ids = table["id"].to_numpy()
        return pa.table({"id": np.maximum(ids[x], ids[y]), "hub": np.minimum(ids[x], ids[y])})

    pairs = [(r.id, r.hub) for r in near_duplicates.blocks(members).groupBy("block").applyInArrow(met, "id long, hub long").collect()]
    assert sorted(pairs) == [(a, b) for a in range(100, 300) for b in range(a)]
    links = near_duplicates.alike(members, sketched, 80)
    assert near_duplicates.connected(links).agg(F.min("component"), F.max("component"), F.count("*")).first() == (0, 0, 299)
    sets = spark.range(300).selectExpr("id", "if(id = 7, array(1L, 2L), array(id, 1000L)) as shingles")
    members = spark.createDataFrame([(1, i, i, 2) for i in (7, 8, 9)], "bucket long, id long, component long, n_shingles long")
    linked = lambda similarity: sorted(map(tuple, near_duplicates.confirmed_by_block(members, sets, similarity).collect()))
    assert linked(33) == [(9, 8)] and linked(34) == []


def test_links_grow_with_the_texts_and_not_with_their_pairs(spark, monkeypatch):
    sketched = spark.range(2000).select("id", F.lit(bytes(near_duplicates.BINS)).alias("marks"))
    members = sketched.selectExpr("1L as bucket", "id", "id as component", "2L as n_shingles")
    blocks = near_duplicates.blocks(members).count()
    assert near_duplicates.alike(members, sketched, 80).count() < blocks
    sets = sketched.selectExpr("id", "array(id, -1L) as shingles")
    links = near_duplicates.confirmed_by_block(members, sets, 33)
    assert links.count() < blocks and near_duplicates.connected(links).where("component = 0").count() == 1999
    families = spark.range(2000).selectExpr("id", "id % 2 as family")
    buckets = members.union(members.selectExpr("2L", "id", "component", "n_shingles"))
    assert sorted(near_duplicates.by_family(buckets, families).groupBy("bucket").count().collect()) == [(0, 1000), (1, 1000)]
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)  # too many texts for one bucket
    assert [r["count"] for r in near_duplicates.by_family(buckets, families).groupBy("bucket").count().collect()] == [1000] * 4


def test_listed_ids(spark, docs, monkeypatch):
    rows = docs.select(F.when(F.col("doc_id") % 7 > 0, F.col("doc_id")).alias("doc_id"), "text", F.lit(1).alias("word"))
    ids = spark.range(0, 1000, 3).toDF("doc_id")
    all_ids = [r.doc_id for r in rows.collect()]
    for bits in (26, 7):  # with few bits, some ids share theirs
        monkeypatch.setattr(listed, "BITS", bits)
        inside, outside = listed.listed(rows, "doc_id", ids), listed.unlisted(rows, "doc_id", ids)
        assert inside.columns == outside.columns == rows.columns
        assert sorted(r.doc_id for r in inside.collect()) == [i for i in sorted(filter(None, all_ids)) if i % 3 == 0]
        assert (sorted((r.doc_id for r in outside.collect()), key=str)
                == sorted((i for i in all_ids if i is None or i % 3), key=str))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_byte_pairs(spark, docs, texts):
    ranks = byte_pairs.read_ranks()
    whole = byte_pairs.encoding(ranks)
    more = {i: t or "" for i, t in texts} | {900: "a" * 700 + " b's 'll're \n\n  x" * 50, 901: "x'll" * 300, 902: "b" + " " * 900 + "c 12,345"}
    df = spark.createDataFrame(list(more.items()), "doc_id long, text string")
    encoded = byte_pairs.encode(df, ranks, chunk=100, overlap=20)
    assert {i: r.ids for i, r in by_id(encoded).items()} == {i: whole.encode_ordinary(t) for i, t in more.items()}
    assert {i: bytes(r.decoded).decode() for i, r in by_id(byte_pairs.decode(encoded, ranks)).items()} == more


def test_archives(spark):
    page = "<html>" + "made up for the test " * 9 + "</html>"
    rows = [(1, "http://a/", "short"), (2, "http://a/2", "short"), (7, "http://b/", page), (5, "http://c/ \n", page),
            (9, None, None), (11, "http://d/", "café \r\n\r\n" + page), (12, "http://e/", page)]
    folder = new_scratch(spark, "archives")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    out = by_id(web_archive.read_archives(spark, folder), "page_id")
    for i, _, html in rows:
        raw = (html or "").encode()
        row = out[i]
        assert row.error is None and (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 5) if i in (7, 12) else ("response", None))
        assert row.payload is None if i in (7, 12) else bytes(row.payload) == raw


def test_damaged_records():
    good = web_archive.record(1, "http://a/", b"made up", hashlib.sha256(b"made up").hexdigest(), None)
    assert web_archive.parse_record(good)["payload"] == b"made up"
    for bad in (good[:-1], good.replace(b"made", b"fake"), good.replace(b"WARC-Date", b"Other"), b"junk"):
        with pytest.raises(ValueError):
            web_archive.parse_record(bad)
    import zstandard

    frame = zstandard.ZstdCompressor().compress(good)
    assert [x for _, x in web_archive.frames(frame + frame)] == [good, good]
    with pytest.raises(ValueError):
        list(web_archive.frames(frame[:-9]))


def test_licence_notices(spark, docs):
    rows = [(1, "Intro words here.\nLICENSED under the Apache License, version 2.0!\nMore"), (2, "the license of a bird"),
            (3, "Licensed under CC BY-NC 4.0. " + "filler " * 300 + "Released under the MIT License."), (4, None)]
    found = license_scan.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.id, r.notice, r.first, r.last) for r in found} == {
        (1, "Apache-2.0", 3, 10), (3, "CC-BY-NC-4.0", 0, 6), (3, "MIT", 307, 311)}
    assert license_scan.align([1, 2, 9, 3, 4, 2], [1, 2, 3, 4]) == [(0, 0), (1, 1), (3, 2), (4, 3)]


def test_similar_licences(spark):
    cases = {"Released under the BSD License": "BSD name", "Released under the MIT License": "MIT", "Released under the Foo License": None,
             "licensed under the GNU General Public License, version 2": "GPL-2.0", "Licensed under CC BY-ND 4.0": None,
             "Licensed under the GNU General Public License, Version 3": "GPL-3.0", "Released under the ISC license": "ISC",
             "licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
             "licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
             "licensed under the GNU Library General Public License, version 2": None,
             "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
             "Licensed under the Apache License, Version 1.1": None, "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0"}
    rows = [(i, f"Some words before. {line}. And some after.") for i, line in enumerate(cases)]
    found = license_scan.find_notices(spark.createDataFrame(rows + rows[:1], "doc_id long, text string")).collect()
    assert sorted((r.id, r.notice) for r in found) == sorted(
        [(0, "BSD name")] + [(i, name) for i, name in enumerate(cases.values()) if name])


def test_each_licence_is_found_by_its_own_wording(spark):
    names = list(license_scan.NOTICES)
    found = license_scan.find_notices(spark.createDataFrame(list(enumerate(license_scan.NOTICES.values())), "doc_id long, text string"))
    assert {(r.id, r.notice) for r in found.collect()} == set(enumerate(names))


def test_repeated_licence_notices(spark):
    lines = [license_scan.NOTICES["MIT"], license_scan.NOTICES["Apache-2.0 header"]]
    sizes = [len(re.findall("[A-Za-z0-9]+", line)) for line in lines]
    rows = [(i, "Some words before.\n" + f"{line}\n" * 3 + "And some after.") for i, line in enumerate(lines)]
    found = license_scan.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id, r.first, r.last) for r in found) == [
        (i, 3 + k * n, 2 + (k + 1) * n) for i, n in enumerate(sizes) for k in range(3)]


def test_benchmark_leaks(spark, docs, texts):
    prose = {i: t for i, t in texts if i < 40}
    item = prose[7].split()[:24]
    reworded = [w if k % 6 else "other" for k, w in enumerate(item)]
    rows = [*prose.items(), (100, prose[8] + " " + " ".join(item) + ". " + prose[9]), (101, prose[10] + " " + " ".join(reworded)), (102, None)]
    df = spark.createDataFrame([(i, t) for i, t in rows], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item).upper()), (2, None), (3, "only two"), (None, prose[11])], "item_id long, text string")
    assert {(r.id, r.item_id) for r in benchmark_leaks.find_leaks(df, benchmark).collect()} == {(7, 1), (100, 1), (101, 1)}
    assert benchmark_leaks.find_leaks(df, benchmark.limit(0)).count() == 0


def test_leaks_in_many_texts(spark, texts):
    prose = [t for i, t in texts if i < 40]
    item = prose[7].split()[:24]
    reworded = " ".join(w if k % 5 else "other" for k, w in enumerate(item))
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    for copy in (" ".join(item), reworded):
        rows = [(i, f"{t} {copy} {prose[i - 1]}" if i % 3 == 0 else t) for i, t in enumerate(prose)]
        found = benchmark_leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
        assert {r.id for r in found} == {7, *range(0, 40, 3)}


def test_whole_items_leak(spark, texts):
    own = [f"{a}{b}" for a in "bdfgklmnprst" for b in "aeiou" for _ in "x"]  # 60 made-up words, and as many more
    item = own + [w + "x" for w in own]
    filler = [texts[3][1].split()[k % 40] for k in range(30)]
    cases = {1: item, 2: item[:60], 3: item[60:], 4: item[:50] + ["other"] * 9 + item[50:], 5: ["so", "quick", "Answer!", "then"],
             6: ["quick"] + filler + ["answer"], 7: [w for k in item[:12] for w in [k, *filler]], 8: item[:12], 9: ["answer", "quick"]}
    df = spark.createDataFrame([(i, " ".join(filler + w + filler)) for i, w in cases.items()], "doc_id long, text string")
    items = [(1, " ".join(item)), (2, "Quick answer"), (3, " ".join(item[:12])), (4, "quick"), (5, "quick answer")]
    found = benchmark_leaks.find_leaks(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.id, r.item_id) for r in found} == {(1, 1), (4, 1), (5, 2), (5, 5), (1, 3), (2, 3), (4, 3), (8, 3)}
    assert len(found) == 8


def test_common_subsequences():
    rng = random.Random(2)
    for size in (5, 64, 130):
        item, text = [[rng.randrange(40) for _ in range(n)] for n in (size, 90)]
        longest = [[0] * (size + 1) for _ in range(91)]
        for i, a in enumerate(text):
            for j, b in enumerate(item):
                longest[i + 1][j + 1] = longest[i][j] + 1 if a == b else max(longest[i][j + 1], longest[i + 1][j])
        place = np.array(text)
        order = np.argsort(place, kind="stable")
        own, match = benchmark_leaks.places_of(np.array(item), place, (order, np.searchsorted(place[order], np.arange(41))))
        bits = benchmark_leaks.common_subsequences(match, np.array([0]), np.array([len(own)]), 0)
        assert benchmark_leaks.count_bits(bits).tolist() == [longest[-1][-1]]


def test_toxicity(spark, texts):
    # insults and labels are made up for the test
    prose = [t for i, t in texts if i < 40] * 5
    rows = [(i, t + (" you blockhead" if i % 4 == 0 else "")) for i, t in enumerate(prose)]
    new = [(1000, prose[3] + " what a block-head!"), (1001, prose[3]), (1002, None), (1003, "")]
    df = spark.createDataFrame(rows + new, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    out = {i: r.score for i, r in by_id(toxicity.toxicity_scores(df, labels, labels["doc_id"] < 160)).items()}
    assert all((out[i] >= 0.5) == (i % 4 == 0) for i in range(160, 200))
    assert out[1000] > out[1001] and max(out[1002], out[1003]) < 0.5
    flat = toxicity.toxicity_scores(df, labels.limit(0), F.lit(True))
    assert flat.where("score > 0.5").count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    jobs = [repeated_windows.remove_repeated_windows(none), language_model.score_texts(none, F.lit(True)),
            repeated_lines.drop_shared_lines(none), repetition_rules.repetition_report(none), near_duplicates.near_duplicate_groups(none),
            license_scan.find_notices(none), toxicity.toxicity_scores(none, labels, F.lit(True)),
            benchmark_leaks.find_leaks(none, spark.createDataFrame([(1, "a b c d e")], "item_id long, text string"))]
    assert [df.count() for df in jobs] == [0] * len(jobs)
