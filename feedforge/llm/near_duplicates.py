"""Near-duplicate texts: MinHash buckets propose links, full shingle sets confirm them."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.llm.listed import listed, may_be_listed, unlisted
from feedforge.llm.saved import saved
from feedforge.llm.shingle_sketches import BANDS, BINS, band_keys, shingle_sets, sketch
from feedforge.llm.words import mixed, slices, split_words

#: Words of a shingle, and the percentage of all shingles that two texts must share.
SHINGLE, SIMILARITY = 5, 80
#: Texts of one bucket are compared in blocks of up to twice so many, and a task takes blocks of about so many rows at once.
BLOCK, TASK_ROWS = 512, 10_000
#: Standard errors by which a sketch may fall short of the similarity before its pair is left out.
ERRORS = 4.5


def lists(values: np.ndarray, row: np.ndarray, texts: int) -> pa.Array:
    ends = np.searchsorted(row, np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def sketches(rows: DataFrame, shingle: int) -> DataFrame:
    """Per text: the size of its shingle set, a 128-bit digest of the set, and its bucket in each band."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n = batch.num_rows
            shingles, row = shingle_sets(split_words(batch["text"], lower=True), shingle)
            sums = np.zeros((2, n), np.uint64)
            np.add.at(sums[0], row, mixed(shingles))
            np.add.at(sums[1], row, mixed(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
            keys = band_keys(sketch(shingles, row, n)).view(np.int64)
            yield pa.record_batch({
                "id": batch["id"], "n_shingles": np.bincount(row, minlength=n), "h": sums[0].view(np.int64),
                "g": sums[1].view(np.int64),
                "bands": pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * keys.shape[1], pa.int32()), pa.array(keys.ravel()))})

    return rows.mapInArrow(of, "id bigint, n_shingles bigint, h bigint, g bigint, bands array<bigint>")


def full_sets(rows: DataFrame, shingle: int) -> DataFrame:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, row = shingle_sets(split_words(batch["text"], lower=True), shingle)
            yield pa.record_batch({"id": batch["id"], "shingles": lists(shingles, row, batch.num_rows)})

    return rows.mapInArrow(of, "id bigint, shingles array<bigint>")


def marks(shingles: pa.Array) -> np.ndarray:
    """The last byte of each MinHash value of every set, one row per set."""
    n, sizes = len(shingles), pc.list_value_length(shingles).to_numpy()
    values, row = shingles.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(n), sizes)
    order = np.lexsort((values, row))
    return sketch(values[order], row, n).astype(np.uint8)


def marked(sets: DataFrame) -> DataFrame:
    """``marks`` per text."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"id": batch["id"], "marks": pa.array([m.tobytes() for m in marks(batch["shingles"])], pa.binary())})

    return sets.mapInArrow(of, "id bigint, marks binary")


def with_central(members: DataFrame, similarity: int) -> DataFrame:
    """Pairs of each bucket's texts with its most central one, which meets most texts in all its buckets.

    Edited copies leave some of their original's buckets, each for others, so the original is the most central.
    """
    central = members.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("id")).alias("order"), "id", "n_shingles")).alias("hub"))
    return (members.join(central, "bucket").where(F.col("id") != F.col("hub.id"))
            .where(100 * F.least("n_shingles", "hub.n_shingles") >= similarity * F.greatest("n_shingles", "hub.n_shingles"))
            .select(F.greatest("id", "hub.id").alias("id"), F.least("id", "hub.id").alias("hub")).distinct())


def blocks(members: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, once for each ``block`` in which they meet others.

    A bucket's largest component and its other texts are cut into parts of about `BLOCK` texts.  Any two parts are a block,
    and so is each part of the other texts; parts of the largest component need not meet each other.
    """
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    leads = (sizes.groupBy("bucket").agg(F.max(F.struct("size", "component")).alias("lead"), F.sum("size").alias("n"), F.count("*").alias("components"))
             .where("components > 1")
             .select("bucket", F.col("lead.component").alias("leader"), F.ceil(F.col("lead.size") / BLOCK).alias("inner"),
                     F.ceil((F.col("n") - F.col("lead.size")) / BLOCK).alias("outer")))
    leading, some = F.col("component") == F.col("leader"), F.xxhash64("id")
    part = F.when(leading, F.pmod(some, "inner")).otherwise(F.col("inner") + F.pmod(some, "outer"))
    first = F.when(leading, F.col("inner")).otherwise(F.lit(0))
    return (members.join(leads, "bucket").withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(first, F.col("inner") + F.col("outer") - 1)))
            .select(F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
                    "id", "component", "n_shingles", "part", (F.col("part") == F.col("other")).alias("alone")))


def near_pairs(table: pa.Table, values: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``table``, sorted by ``block``, of all pairs of texts that meet there and may be similar.

    The ``values`` of their sketches are compared.  A pair is left out if these agree so rarely that two similar texts would
    hardly ever do so; small sets have fewer independent values.
    """
    block, component, size, part, alone = (table[c].to_numpy() for c in ("block", "component", "n_shingles", "part", "alone"))
    end = np.searchsorted(block, block, "right")
    share, found = similarity / 100, []
    a = np.arange(len(block))
    for step in range(1, len(block)):
        a = a[a + step < end[a]]
        if not len(a):
            break
        b = a + step
        low, high = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
        meet = (component[a] != component[b]) & (alone[a] | (part[a] != part[b])) & (100 * low >= similarity * high)
        x, y, low = a[meet], b[meet], low[meet]
        near = (values[x] == values[y]).sum(axis=1)
        close = near >= BINS * (share - ERRORS * np.sqrt(share * (1 - share) * (1 / low + 1 / BINS)))
        found.append(np.stack([x, y])[:, close])
    x, y = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
    return x, y


def first_linked(x: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places, the first one that the pairs ``x``, ``y`` connect it with."""
    first = np.arange(n)
    while True:
        low, after = np.minimum(first[x], first[y]), first.copy()
        np.minimum.at(after, x, low)
        np.minimum.at(after, y, low)
        after = after[after]
        if (after == first).all():
            return first
        first = after


def alike(members: DataFrame, sketched: DataFrame, similarity: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all texts which share a bucket but no component and may be similar.

    The sketches of all pairs in a block are compared, but each text is linked only once there, with the first text that
    such pairs lead to.  So there are never more links than texts in the blocks.
    """
    def of(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        values = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(-1, BINS)
        first, ids = first_linked(*near_pairs(table, values, similarity), len(values)), table["id"].to_numpy()
        linked = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"a": ids[linked], "b": ids[first[linked]]})

    rows = saved(blocks(members), "blocks")
    task = F.pmod("block", F.lit(rows.count() // TASK_ROWS + 1)).alias("task")
    return rows.join(sketched, "id").groupBy(task).applyInArrow(of, "a bigint, b bigint")


def by_family(members: DataFrame, families: DataFrame) -> DataFrame:
    """Members whose ``bucket`` is their family, so that each text is there once and not in every bucket it had.

    ``families`` are the groups that `alike` connects.  One too large for that keeps its buckets, without other families.
    """
    sizes = families.groupBy("family").agg(F.count("*").alias("size"))
    own = F.when(F.col("size") > BANDS * BLOCK, F.xxhash64("family", "bucket")).otherwise(F.col("family"))
    return members.join(families.join(sizes, "family"), "id").select(own.alias("bucket"), "id", "component", "n_shingles").distinct()


def confirmed(edges: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The edges whose full sets share ``similarity`` percent of their union."""
    some = lambda column: may_be_listed(sets, "id", edges.select(F.col(column).alias("id")))[0]
    pairs = edges.join(some("id"), "id").join(some("hub").toDF("hub", "others"), "hub")
    both = F.size(F.array_intersect("shingles", "others"))
    return (pairs.withColumn("both", both)
            .where(100 * F.col("both") >= similarity * (F.size("shingles") + F.size("others") - F.col("both")))
            .select(F.col("id").alias("a"), F.col("hub").alias("b")))


def confirmed_by_block(members: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all texts of one bucket whose full sets share ``similarity`` percent of their union.

    A set is sent once for each block, not for each pair, and texts that are connected already are not compared again.
    """
    def of(table: pa.Table) -> pa.Table:
        ids, shingles = table["id"].to_numpy(), table["shingles"].combine_chunks()
        x, y = near_pairs(table, marks(shingles), similarity)
        order = np.argsort(x, kind="stable")
        x, y = x[order], y[order]
        sizes = pc.list_value_length(shingles).to_numpy()
        first = np.cumsum(sizes) - sizes
        values, place = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
        group, found = table["component"].to_numpy().copy(), [np.empty((2, 0), np.int64)]
        for i, at in zip(np.unique(x), np.split(y, np.flatnonzero(np.diff(x)) + 1)):
            at = at[group[at] != group[i]]
            if not len(at):
                continue
            held = np.zeros(len(values), np.int64)
            held[place[first[i]:first[i] + sizes[i]]] = 1
            both = np.add.reduceat(held[place], first)[at]
            linked = at[100 * both >= similarity * (sizes[i] + sizes[at] - both)]
            groups, one = np.unique(group[linked], return_index=True)
            group[np.isin(group, groups)] = group[i]
            found.append(np.stack([np.full(len(one), ids[i]), ids[linked[one]]]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    rows = saved(blocks(members), "blocks")
    some = may_be_listed(sets, "id", rows.select("id"))[0]
    return rows.join(some, "id").groupBy("block").applyInArrow(of, "a bigint, b bigint")


def connected(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected with, for all other ids in ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes: larger neighbours move to the smallest one around, then each
    vertex and its smaller neighbours do.  Both keep the graph connected and shrink it towards stars.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        around = edges.union(edges.select("b", "a"))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest.toDF("a", "b"))
                 .where("a != b").distinct())
        after = saved(small, "edges")
        if not after.exceptAll(edges).head(1) and not edges.exceptAll(after).head(1):
            return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
        edges = after


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                          similarity: int = SIMILARITY) -> DataFrame:
    """Group texts linked by sharing ``similarity`` percent of their distinct shingles of ``shingle`` words.

    Words are lower-cased (A-Z only); a text with fewer words is one shingle.  One row per input row: ``id``,
    ``n_shingles``, ``component_id`` (the smallest id that links lead to) and ``kept`` (whether it is that one).  Texts
    without words are linked with nothing.  Ids must be whole numbers; rows that repeat an id count as one document, and
    rows with a null id stay alone with a null component.  Other columns are ignored.

    Texts with equal sets are one vertex.  Each bucket first compares its texts with the most central one, which gathers most
    groups.  Then the sketches of all texts that share a bucket but no group are compared, block by block.  Those that may be
    similar form families, and all texts of a family that are still apart are compared by their full sets.
    """
    rows = docs.select(docs[doc_id].cast("bigint").alias("id"), docs[text].cast("string").alias("text"))
    all_sketches = saved(sketches(rows, shingle), "sketches")
    inked = all_sketches.where("n_shingles > 0 and id is not null")
    equal = inked.groupBy("h", "g").agg(F.min_by(F.struct("id", "n_shingles", "bands"), "id").alias("first"), F.count("*").alias("n"))
    equal = saved(equal.select("h", "g", "n", "first.*"), "texts")
    postings = equal.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    met = saved(postings.withColumn("n", F.count("*").over(Window.partitionBy("bucket"))).where("n > 1"), "met")
    weights = met.groupBy("id").agg(F.sum("n").alias("weight"))
    members = saved(met.join(weights, "id").select("bucket", "id", "n_shingles", "weight"), "buckets")
    sets = saved(full_sets(listed(rows, "id", members.select("id").distinct()), shingle)
                 .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("shingles"))).alias("shingles")), "sets")

    copies = equal.where("n > 1").select("h", "g", F.col("id").alias("b"))
    links = inked.select("h", "g", F.col("id").alias("a")).join(copies, ["h", "g"]).select("a", "b")
    grouped = saved(connected(links.union(confirmed(saved(with_central(members, similarity), "pairs"), sets, similarity))), "components")
    placed = members.join(grouped, "id", "left").withColumn("component", F.coalesce("component", "id"))
    near = saved(alike(placed, marked(sets), similarity), "pairs")
    if not near.isEmpty():
        families = connected(near).withColumnRenamed("component", "family")
        families = saved(families.union(families.select("family", "family").distinct()), "families")
        known = grouped.select(F.col("id").alias("a"), F.col("component").alias("b"))
        grouped = saved(connected(known.union(confirmed_by_block(by_family(placed, families), sets, similarity))), "components")
    return (all_sketches.select("id", "n_shingles").join(grouped, "id", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without those that follow a near-duplicate of smaller id."""
    dropped = near_duplicate_groups(docs, doc_id, text).where(~F.col("kept"))
    return unlisted(docs, doc_id, dropped.select(F.col("id").cast(docs.schema[doc_id].dataType).alias(doc_id)).distinct())


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share 80 percent of their four-word shingles."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return near_duplicate_groups(docs, shingle=4).withColumnRenamed("id", "doc_id")
