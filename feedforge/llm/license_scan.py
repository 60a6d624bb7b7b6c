"""Licence notices in texts, found by patience alignment with the wording of known licences."""

from __future__ import annotations

import bisect
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedforge.llm.words import MARKS, hash_words, slices, split_words

# Standard notices of common licences, as their publishers word them.  Words in brackets name the licence or its version: a
# text must hold all of them, with nothing in between.
NOTICES = {
    "AGPL-3.0": "licensed under the [GNU Affero General Public License], version [3]",
    "AGPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU Affero "
                   "General Public License] as published by the Free Software Foundation",
    "Apache-2.0": "Licensed under the [Apache] License, Version [2.0]",
    "Apache-2.0 header": "Licensed under the [Apache] License, Version [2.0] (the \"License\"); you may not use this file except in "
                         "compliance with the License. You may obtain a copy of the License at",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met",
    "BSD name": "Released under the [BSD License]",
    "BSD-2-Clause": "Released under the [BSD 2-Clause] License",
    "BSD-3-Clause": "Released under the [BSD 3-Clause] License",
    "CC-BY-4.0": "Licensed under [CC BY 4.0]",
    "CC-BY-SA-4.0": "Licensed under [CC BY-SA 4.0]",
    "CC-BY-NC-4.0": "Licensed under [CC BY-NC 4.0]",
    "CC0-1.0": "Licensed under [CC0 1.0]",
    "CC0-1.0 waiver": "To the extent possible under law, the author has [waived] all copyright and related or neighboring rights to "
                      "this work",
    "GPL-2.0": "licensed under the [GNU General Public License], version [2]",
    "GPL-3.0": "licensed under the [GNU General Public License], version [3]",
    "GPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU General "
                  "Public License] as published by the Free Software Foundation",
    "ISC": "Released under the [ISC] License",
    "ISC permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                      "granted, provided that the above copyright notice and this permission notice appear in all copies",
    "LGPL-2.1": "licensed under the [GNU Lesser General Public License], version [2.1]",
    "LGPL-3.0": "licensed under the [GNU Lesser General Public License], version [3]",
    "LGPL header": "This library is free software; you can redistribute it and/or modify it under the terms of the [GNU Lesser "
                   "General Public License] as published by the Free Software Foundation",
    "MIT": "Released under the [MIT] License",
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                      "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "MPL-2.0": "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    "MPL-2.0 name": "Licensed under the [Mozilla Public License], version [2.0]",
    "Unlicense": "This is free and [unencumbered] software released into the public domain",
}
#: Share of a notice's words that must be found in order.
COVERAGE = 0.8
#: Words too common to suggest a notice by themselves.
COMMON = "a and any are at be by file for free from in is it may not of or that the this to under use with you".split()


def longest_increasing(values: list[int]) -> list[int]:
    """Positions of a longest increasing subsequence."""
    tops: list[int] = []
    ends: list[int] = []
    before = [-1] * len(values)
    for i, value in enumerate(values):
        pile = bisect.bisect_left(tops, value)
        if pile:
            before[i] = ends[pile - 1]
        tops[pile:pile + 1], ends[pile:pile + 1] = [value], [i]
    out, at = [], ends[-1] if ends else -1
    while at >= 0:
        out.append(at)
        at = before[at]
    return out[::-1]


def align(text: list[int], notice: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, in order in both.

    Anchors on words that occur once in either; the gaps between anchors are aligned in the same way, after their
    equal beginnings and ends.
    """
    pairs, gaps = [], [(0, len(text), 0, len(notice))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == notice[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        in_text, in_notice = Counter(text[a:b]), Counter(notice[c:d])
        place = {word: i for i, word in enumerate(notice[c:d], c) if in_notice[word] == 1}
        both = [(i, place[word]) for i, word in enumerate(text[a:b], a) if in_text[word] == 1 and word in place]
        anchors = [both[i] for i in longest_increasing([j for _, j in both])]
        pairs += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(pairs)


def best_places(found: list[tuple]) -> list[tuple]:
    """Places (text, coverage, words, first word, name) without those that overlap a better covered or longer one.

    Works from the best to the worst; the places kept of each text are in order, so that only neighbours can overlap.
    """
    kept: dict[int, list[tuple]] = {}
    for place in sorted(set(found), key=lambda p: (-p[1], -p[2], p[3], p[4])):
        others = kept.setdefault(place[0], [])
        at = bisect.bisect_left(others, place[3], key=lambda o: o[3])
        if all(place[3] >= o[3] + o[2] or o[3] >= place[3] + place[2] for o in others[max(at - 1, 0):at + 1]):
            others.insert(at, place)
    return [place for places in kept.values() for place in places]


def find_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, doc_id: str = "doc_id", text: str = "text",
                 coverage: float = COVERAGE) -> DataFrame:
    """One row per place where a text words a notice, with at least ``coverage`` of the words in order.

    Columns: ``id``, ``notice``, ``coverage`` (aligned words as a share of the notice or, if longer, of the place) and the
    ``first`` and ``last`` word of the place, counted from 0.  Of notices that overlap only the best
    stays.  Letter case and ASCII punctuation do not matter.  Places are stretches of text where the notice's rarer words stand within twice its length of each other, so that a long text is aligned near its notices only.  A stretch can
    hold a notice several times, so it is aligned from each word that can begin one, as far as one can reach.
    Words in brackets in a notice tell it from similar ones: places without them, or with others between them, do not count.
    Null and empty texts hold no notice, repeated rows each give their own places, and other columns are ignored.
    """
    names = sorted(notices)
    words = split_words(pa.array([notices[n] for n in names], pa.string()), lower=True, blank=MARKS)
    hashes, first = hash_words(words, MARKS), words.first()
    wording = [hashes[a:b] for a, b in zip(first, first[1:])]
    opened, closed = (np.cumsum(words.data == ord(mark)) for mark in "[]")
    bracket = np.where(opened > closed, opened, 0)[words.start]
    naming = [np.flatnonzero(bracket[a:b]).tolist() for a, b in zip(first, first[1:])]
    joined = [[k for k in n if bracket[a + k] == bracket[min(a + k + 1, len(bracket) - 1)] and k + 1 in n]
              for n, a in zip(naming, first)]
    common = hash_words(split_words(pa.array([" ".join(COMMON)])))
    rare = [np.setdiff1d(w, common) for w in wording]
    telling = np.unique(np.concatenate([np.empty(0, np.uint64), *rare]))
    needs = [max(1, int(np.ceil(coverage * len(w))) - (len(w) - len(r))) for w, r in zip(wording, rare)]

    def places(hit: np.ndarray, found: np.ndarray, row: np.ndarray, i: int) -> Iterator[tuple[int, int]]:
        """Stretches with enough of notice ``i``'s rarer words."""
        at = hit[np.isin(found, rare[i])]
        if len(at) < needs[i]:
            return
        apart = (np.diff(at) > 2 * len(wording[i])) | (row[at[1:]] != row[at[:-1]])
        for group in np.split(at, np.flatnonzero(apart) + 1):
            if len(group) >= needs[i]:
                yield int(group[0]), int(group[-1]) + 1

    def windows(near: np.ndarray, i: int) -> Iterator[tuple[int, int]]:
        """Parts of a stretch that begin with a word of notice ``i``, are as long as it can be and hold enough rarer words."""
        start = np.flatnonzero(np.isin(near, wording[i]))
        end = np.minimum(start + int(len(wording[i]) / coverage), len(near))
        before = np.concatenate([[0], np.cumsum(np.isin(near, rare[i]))])
        enough = before[end] - before[start] >= needs[i]
        yield from zip(start[enough].tolist(), end[enough].tolist())

    def named(pairs: list[tuple[int, int]], i: int) -> bool:
        """Whether aligned words include those that name notice ``i``."""
        place = {k: at for at, k in pairs}
        return all(k in place for k in naming[i]) and all(place[k + 1] == place[k] + 1 for k in joined[i])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch["text"], lower=True, blank=MARKS)
            hashes, first = hash_words(words, MARKS), words.first()
            hit = np.flatnonzero(np.isin(hashes, telling))
            found, found_at = hashes[hit], []
            for i, name in enumerate(names):
                for a, b in places(hit, found, words.row, i):
                    r, margin = int(words.row[a]), len(wording[i])
                    a, b = max(a - margin, int(first[r])), min(b + margin, int(first[r + 1]))
                    near, notice = hashes[a:b].tolist(), wording[i].tolist()
                    for c, d in windows(hashes[a:b], i):
                        pairs = align(near[c:d], notice)
                        if pairs and named(pairs, i):
                            span = pairs[-1][0] - pairs[0][0] + 1
                            found_at.append((r, len(pairs) / max(len(notice), span), span, a + c + pairs[0][0] - int(first[r]), name))
            kept = best_places([place for place in found_at if place[1] >= coverage])
            yield pa.record_batch({
                "id": batch["id"].take(pa.array([k[0] for k in kept], pa.int64())), "notice": pa.array([k[4] for k in kept], pa.string()),
                "coverage": pa.array([k[1] for k in kept], pa.float64()), "first": pa.array([k[3] for k in kept], pa.int64()),
                "last": pa.array([k[3] + k[2] - 1 for k in kept], pa.int64())})

    rows = docs.select(docs[doc_id].alias("id"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(scan, f"id {docs.schema[doc_id].dataType.simpleString()}, notice string, coverage double, "
                                 "first bigint, last bigint")


def document_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_notices(spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))).withColumnRenamed("id", "doc_id")
