"""Which columns of a table determine others, by a level-wise search over sets of columns."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

#: First passes look at one in so many values of each set; a single exception there already ends a dependency.
SAMPLED_VALUES = 64, 8
#: Rows that a task takes when all values are looked at, so that its groups, up to some hundred per row, stay in memory.
TASK_ROWS = 50_000


def cell(df: DataFrame, name: str) -> Column:
    """A hash of a value that tells null from everything else and takes -0.0 for 0.0 and any NaN for the same."""
    value = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        value = F.when(F.isnan(value), F.lit(float("nan"))).otherwise(value + F.lit(0.0))
    return F.xxhash64(value.isNull(), value)


def value_ranges(cells: DataFrame, asked: list[tuple[tuple[int, ...], int]], one_in: int = 1) -> DataFrame:
    """The least and greatest hash of a column, ``low`` and ``high``, for each ``key``: values of a set of columns.

    ``asked`` lists sets of columns, each with one column to look at; ``question`` is the place in that list.  Groups are
    reduced before they are shuffled, so that frequent values do no harm, and hold nothing of columns that are not asked for.
    With ``one_in``, only that share of each set's values is looked at.
    """
    by_set: dict[tuple[int, ...], list[tuple[int, int]]] = {}
    for question, (columns, at) in enumerate(asked):
        by_set.setdefault(columns, []).append((question, at))
    sets = cells.sparkSession.createDataFrame([(i, list(columns), looks) for i, (columns, looks) in enumerate(by_set.items())],
                                              "set int, columns array<int>, looks array<struct<question: int, at: int>>")
    parts = (F.get("cells", F.get("columns", F.lit(i))) for i in range(max(map(len, by_set))))
    rows = cells.crossJoin(F.broadcast(sets)).select("cells", "looks", F.xxhash64("set", *parts).alias("key"))
    if one_in > 1:
        rows = rows.where(F.pmod(F.xxhash64("key"), F.lit(one_in)) == 0)
    rows = rows.select("cells", "key", F.explode("looks").alias("look"))
    value = F.get("cells", "look.at")
    return rows.groupBy("look.question", "key").agg(F.min(value).alias("low"), F.max(value).alias("high"))


def closure(columns: Iterable[int], found: list[tuple[tuple[int, ...], int]]) -> frozenset[int]:
    """The given columns and all that follow from them by the dependencies ``found``."""
    known = set(columns)
    while more := {d for s, d in found if d not in known and known.issuperset(s)}:
        known |= more
    return frozenset(known)


def exceptions(cells: DataFrame, asked: list[tuple[tuple[int, ...], int]], one_in: int = 1) -> set[int]:
    """Places in ``asked`` of the sets that do not determine their column."""
    ranges = value_ranges(cells, asked, one_in)
    return {row.question for row in ranges.where("low < high").select("question").distinct().collect()}  # a row per question at most


def rare_exceptions(cells: DataFrame, width: int, asked: list[tuple[tuple[int, ...], int]]) -> set[int]:
    """The same over ``cells`` of ``width`` columns, for questions that are nearly all answered with yes.

    All columns in question for a set are looked at as one first, and apart only for sets that do not determine them all.
    """
    by_set: dict[tuple[int, ...], tuple[int, ...]] = {}
    for s, c in asked:
        by_set[s] = (*by_set.get(s, ()), c)
    joint = list(dict.fromkeys(by_set.values()))
    hashes = (F.xxhash64(*(F.get("cells", F.lit(c)) for c in columns)) for columns in joint)
    wider = cells.select(F.concat("cells", F.array(*hashes)).alias("cells"))
    sets = list(by_set)
    wrong = {sets[i] for i in exceptions(wider, [(s, width + joint.index(by_set[s])) for s in sets])}
    open_still = [i for i, (s, _) in enumerate(asked) if s in wrong and len(by_set[s]) > 1]
    apart = exceptions(cells, [asked[i] for i in open_still]) if open_still else set()
    return {i for i, (s, _) in enumerate(asked) if s in wrong and len(by_set[s]) == 1} | {open_still[i] for i in apart}


def column_dependencies(df: DataFrame, most: int = 3) -> DataFrame:
    """``determinant`` and ``dependent``: each column with the smallest sets of up to ``most`` columns that determine it.

    A set determines a column if no two rows agree in the set and differ in the column.  Names of a set are joined by
    commas in ascending order.  Constant columns, and all columns of an empty table, are determined by the empty set.
    The table is only asked what does not follow from dependencies known so far, and in full only if a look at some of the
    values found no exception.  Sets with the same closure group the rows alike, so one of them answers for all.
    """
    names = sorted(df.columns)
    cells = df.select(F.array(*(cell(df, name) for name in names)).alias("cells"))
    spread = cells.repartition(cells.count() // TASK_ROWS + 1).persist(StorageLevel.DISK_ONLY)
    found: list[tuple[tuple[int, ...], int]] = []
    smaller: list[tuple[int, ...]] = []
    every = frozenset(range(len(names)))
    for size in range(most + 1):
        sets = list(combinations(range(len(names)), size))
        one_of = {closure(s, found): s for s in sets}
        # What a smaller set does not determine, no part of its closure does.
        closed = {closure(s, found) for s in smaller}
        asked = [(k, c) for k in one_of for c in sorted(every.intersection(*(e for e in closed if k <= e)) - k)]
        for one_in in SAMPLED_VALUES if size else ():
            if asked:
                wrong = exceptions(cells, [(one_of[k], c) for k, c in asked], one_in)
                asked = [q for i, q in enumerate(asked) if i not in wrong]
        while asked:
            # Sets with the least closures first: what they determine, sets with larger ones do too.
            first = [(k, c) for k, c in asked if not any(j < k and c == d for j, d in asked)]
            wrong = rare_exceptions(spread, len(names), [(one_of[k], c) for k, c in first])
            found += [(one_of[k], c) for i, (k, c) in enumerate(first) if i not in wrong]
            asked = [(k, c) for k, c in asked if (k, c) not in first and c not in closure(k, found)]
        found += [(s, c) for s in sets for c in closure(s, found) - set(s) if not any(c == d and set(f) <= set(s) for f, d in found)]
        smaller += sets
    spread.unpersist()
    rows = [(",".join(names[c] for c in s), names[d]) for s, d in found]
    return df.sparkSession.createDataFrame(rows, "determinant string, dependent string")
