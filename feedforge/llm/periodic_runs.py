"""Stretches of words that go on repeating themselves, found exactly from the Lyndon words of a text.

A run is a stretch whose words recur at a fixed distance, its period.  Each run holds a Lyndon word of that length, least
among its rotations, in one of two opposite orders of the vocabulary.  So the longest Lyndon word at every place, in both
orders, gives all roots of runs; comparing the text with itself one period on extends a root to its run.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedforge.llm.words import slices

#: A run has at least this many words and this many periods.
MIN_WORDS, MIN_PERIODS = 6, 4
#: How often stretches are split at their rare words before they are searched.
SPLITS = 3


def lyndon_lengths(ranks: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each place; ``ranks`` use all numbers from 0 on.

    This is the grouping phase of Baier's suffix sorter.  A group holds the places whose Lyndon words found so far are
    equal.  From the greatest group down, each place before members of the group takes their words into its own, and moves
    to a new group right above its former one.  Places of finished groups are unlinked, so that the nearest smaller place
    is always the left neighbour.
    """
    n = len(ranks)
    group = [-1, *ranks, -1]
    end = list(range(1, n + 3))  # one past the Lyndon word of each place; places count from 1
    left, right = list(range(-1, n + 1)), list(range(1, n + 3))
    members: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for place, rank in enumerate(ranks, 1):
        members[rank].append(place)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    top = len(members) - 1
    above.append(-1)  # stands for the group above the greatest one
    below.append(top)
    members.append([])
    current = top
    while current >= 0:
        moved: dict[tuple[int, int], list[int]] = {}
        for place in members[current]:
            before = left[place]
            if group[place] != current or group[before] == current:
                continue
            times, last, after = 1, place, right[place]
            while group[after] == current:
                times, last, after = times + 1, after, right[after]
            right[before], left[after] = after, before
            if before:
                end[before] = end[last]
                moved.setdefault((times, group[before]), []).append(before)
        for times, old in sorted(moved, reverse=True):
            new, higher = len(members), above[old]
            members.append(moved[times, old])
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
            for place in members[new]:
                group[place] = new
        current = below[current]
    return [end[place] - place for place in range(1, n + 1)]


def common_length(items: Sequence, a: int, b: int) -> int:
    """How many items from ``a`` and from ``b`` on are equal, for ``a < b``."""
    done, step = 0, 8
    while step:
        stop = min(step, len(items) - b - done)
        if stop and items[a + done:a + done + stop] == items[b + done:b + done + stop]:
            done += stop
            step *= 2
        else:
            step = min(step, stop) // 2
    return done


def runs_of(ranks: list[int], min_words: int, min_periods: int) -> set[tuple[int, int, int]]:
    """``(start, length, period)`` of every run."""
    n, top, backwards = len(ranks), max(ranks, default=0), ranks[::-1]
    found = set()
    for order in (ranks, [top - r for r in ranks]):
        lengths = lyndon_lengths(order)
        for at, period in enumerate(lengths):
            last = at + (min_periods - 2) * period  # the run surely holds the root this often in full
            if last + period > n or lengths[last] != period:
                continue
            if at >= period and lengths[at - period] == period and ranks[at - period:at] == ranks[at:at + period]:
                continue  # found from the root before
            before = common_length(backwards, n - at - period, n - at) if at else 0
            length = before + period + common_length(ranks, at, at + period)
            if length >= max(min_words, min_periods * period):
                found.add((at - before, length, period))
    return found


def crowded(words: Sequence[Hashable], times: int, least: int) -> Iterator[tuple[int, Sequence[Hashable]]]:
    """Stretches that may hold runs: each word of a run occurs ``times`` times in it, so rarer words lie outside."""
    waiting = [(0, words, 0)]
    while waiting:
        start, part, splits = waiting.pop()
        counts = Counter(part)
        rare = [i for i, word in enumerate(part) if counts[word] < times] if splits < SPLITS else []
        if not rare:
            if len(part) >= least:
                yield start, part
            continue
        waiting += [(start + a + 1, part[a + 1:b], splits + 1) for a, b in zip([-1, *rare], [*rare, len(part)]) if b - a > least]


def periodic_runs(words: Sequence[Hashable], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of ``min_periods`` (2 or more) periods, by start, then period."""
    found = []
    for start, part in crowded(words, min_periods, min_words):
        rank = {word: i for i, word in enumerate(dict.fromkeys(part))}
        found += [(start + at, length, period)
                  for at, length, period in runs_of([rank[w] for w in part], min_words, min_periods)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    dropped = bytearray(len(words))
    for start, length, period in runs:
        dropped[start + period:start + length] = b"\1" * (length - period)
    return [word for word, gone in zip(words, dropped) if not gone] if runs else words


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                  min_periods: int = MIN_PERIODS) -> DataFrame:
    """Find stretches of words that repeat with a fixed period, and keep only their first period.

    Words are what white space separates; they count as equal only if written alike.  One row per input row: ``id``,
    ``runs`` (``start`` as a word number, ``length`` and ``period``, by start, then period), ``strongest`` (the run with
    most periods; of equals the first, then the one with the shortest period) and ``collapsed``, the words kept, joined by
    one space.  A null or empty text has no runs and an empty ``collapsed``.  Rows that repeat an id are judged each for
    itself; other columns are ignored; an empty table gives an empty result.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, strongest, collapsed = [], [], []
            for raw in batch["text"].cast(pa.large_binary()).to_pylist():
                words = (raw or b"").split()  # at ASCII white space
                runs = periodic_runs(words, min_words, min_periods)
                best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                strongest.append(best and dict(zip(("start", "length", "period"), best)))
                collapsed.append(b" ".join(collapse(words, runs)))
            yield pa.record_batch({"id": batch["id"], "runs": pa.array(found, pa.list_(run)), "strongest": pa.array(strongest, run),
                                   "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())})

    rows = docs.select(docs[doc_id].alias("id"), docs[text].cast("string").alias("text"))
    struct = "struct<start: bigint, length: bigint, period: bigint>"
    return rows.mapInArrow(of, f"id {docs.schema[doc_id].dataType.simpleString()}, runs array<{struct}>, "
                               f"strongest {struct}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the strongest one and digests of all runs and of the collapsed text, per ``doc_id``."""
    best = F.col("strongest")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapse_runs(docs).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("bigint").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
