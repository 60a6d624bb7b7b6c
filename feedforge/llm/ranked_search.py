"""The documents that answer a text best, found through bit-sliced Bloom signatures and scored exactly.

A document's signature has a few bits for each of its terms, and further ones for each step that the term's frequency
reaches.  Signatures are stored as slices, one bitmap over the documents per bit.  For a query, the slices of its terms say
which documents may hold them and how often at most; nothing that a document holds is missed.  The weighted sums are
therefore upper bounds of the scores.  Texts are read again only for documents whose bound reaches the tenth best score.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.llm.listed import may_be_listed
from feedforge.llm.saved import saved
from feedforge.llm.words import MARKS, hash_words, mixed, slices, split_words

#: Documents to return per query.
BEST = 10
#: Queries that one pass over the index answers.
QUERIES = 256
#: Bits that a term sets, and bits of a signature per entry of the fullest document that shares its width.
BITS, ROOM = 4, 10
#: Frequencies from which a term sets further bits: 1, 2, 3, 4, 6, 8, 12, 16 and so on.
STEPS = np.array([1, *sorted({2 ** k for k in range(1, 40)} | {3 * 2 ** k for k in range(39)})])
#: Bytes of text per row of the index, and query terms that are looked up at a time.
INDEX_SLICE, TERMS_AT_ONCE = 4 << 20, 4096
#: Fewer documents than fill a byte are not worth slices of their own.
LEAST_GROUP = 8

INDEX = ("slice bigint, ids array<bigint>, lengths array<bigint>, digests array<bigint>, sizes array<int>, widths array<int>, "
         "bitmaps array<binary>, terms array<bigint>, holders array<bigint>")


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and frequency of every distinct term of each text.

    Terms are letters, digits and characters beyond ASCII in a row; A-Z count as lower case.
    """
    words = split_words(texts, lower=True, blank=MARKS)
    hashes = hash_words(words, MARKS)
    order = np.lexsort((hashes, words.row))
    row, hashes = words.row[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])])[:len(row)])
    return row[new], hashes[new], np.diff(new, append=len(row))


def places(terms: np.ndarray, step: np.ndarray | int, width: int) -> np.ndarray:
    """The `BITS` places in a signature that stand for each term reaching a frequency step."""
    keys = mixed(terms + np.uint64(0x9E3779B97F4A7C15) * np.asarray(step, np.uint64))
    return np.stack([mixed(keys + np.uint64(i)) % np.uint64(width) for i in range(1, BITS + 1)], axis=-1).astype(np.int64)


def signature_index(docs: DataFrame, slice_bytes: int = INDEX_SLICE) -> DataFrame:
    """Bit-sliced signatures of ``docs`` (``id``, ``text``), one row for about ``slice_bytes`` of text.

    Within a slice, documents with a similar number of entries share a signature width: ``sizes`` says how many do.
    ``terms`` and ``holders`` count the slice's documents per term; ``digests`` are equal for equal bags of terms.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", slice_bytes):
            row, terms, counts = term_counts(batch["text"])
            texts = batch.num_rows
            steps = np.searchsorted(STEPS, counts, "right")
            entries = np.bincount(row, steps, texts).astype(np.int64)
            digests = np.zeros(texts, np.uint64)
            np.add.at(digests, row, mixed(terms ^ mixed(counts.astype(np.uint64))))
            order = np.argsort(entries, kind="stable")
            position = np.argsort(order)
            widths = np.ceil(np.log2(np.maximum(entries[order], 16))).astype(np.int64)
            cuts = [0]
            for cut in np.flatnonzero(np.diff(widths)) + 1:
                if cut - cuts[-1] >= LEAST_GROUP:
                    cuts.append(int(cut))
            cuts.append(texts)
            at = np.repeat(position[row], steps)
            keys = np.repeat(terms, steps)
            step = np.arange(len(keys)) - np.repeat(np.cumsum(steps) - steps, steps)
            group = np.searchsorted(cuts, at, "right") - 1
            bitmaps, used = [], []
            for g, (a, b) in enumerate(zip(cuts, cuts[1:])):
                width = ROOM << int(widths[b - 1])
                bits = np.zeros((width, b - a), bool)
                mine = group == g
                bits[places(keys[mine], step[mine], width), (at[mine] - a)[:, None]] = True
                bitmaps.append(np.packbits(bits, axis=1).tobytes())
                used.append(width)
            lengths = np.bincount(row, counts, texts).astype(np.int64)
            known, holders = np.unique(terms, return_counts=True)
            one = lambda values, kind: pa.array([values], pa.list_(kind))
            yield pa.record_batch({
                "slice": pa.array([number]), "ids": one(batch["id"].take(pa.array(order)).to_pylist(), pa.int64()),
                "lengths": one(lengths[order], pa.int64()), "digests": one(digests[order].view(np.int64), pa.int64()),
                "sizes": one(np.diff(cuts), pa.int32()), "widths": one(used, pa.int32()), "bitmaps": one(bitmaps, pa.binary()),
                "terms": one(known.view(np.int64), pa.int64()), "holders": one(holders, pa.int64())})
            number += 1

    return docs.mapInArrow(of, INDEX)


class Queries(NamedTuple):
    """The terms of some queries and what they weigh; ``owner``, ``place`` and ``weight`` list each query's terms."""

    count: int
    terms: np.ndarray  # distinct, in order
    owner: np.ndarray
    place: np.ndarray
    weight: np.ndarray  # of the term, times its occurrences in the query
    documents: int
    words: int

    def matrix(self) -> np.ndarray:
        weights = np.zeros((self.count, len(self.terms)))
        weights[self.owner, self.place] = self.weight
        return weights

    def gains(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What terms of these frequencies add, per unit of weight, in documents of these lengths."""
        damping = 25 + 75 * lengths * self.documents // max(self.words, 1)
        return 1_000_000_000 * counts // (1000 * counts + 8 * damping)

    def bounds(self, weights: np.ndarray, lengths: np.ndarray, width: int, bitmap: bytes) -> np.ndarray:
        """Upper bounds of each query's score (row) in each document (column) of one signature width."""
        bits = np.frombuffer(bitmap, np.uint8).reshape(width, -1)
        sums = np.zeros((self.count, len(lengths)))
        for first in range(0, len(self.terms), TERMS_AT_ONCE):
            terms = self.terms[first:first + TERMS_AT_ONCE]
            level = np.zeros((len(terms), len(lengths)), np.int8)
            left, holds = np.arange(len(terms)), np.full((len(terms), bits.shape[1]), 255, np.uint8)
            for step in range(len(STEPS) - 1):
                holds = holds & np.bitwise_and.reduce(bits[places(terms[left], step, width)], axis=1)
                some = holds.any(axis=1)
                left, holds = left[some], holds[some]
                if not len(left):
                    break
                level[left] += np.unpackbits(holds, axis=1, count=len(lengths)).view(np.int8)
            term, doc = np.nonzero(level)
            gains = np.zeros(level.shape)
            gains[term, doc] = self.gains(STEPS[level[term, doc]] - 1, lengths[doc])
            sums += weights[:, first:first + TERMS_AT_ONCE] @ gains  # whole numbers below 2**53, so exact
        return sums


def read_queries(texts: pa.Array, index: DataFrame, documents: int, words: int) -> Queries:
    """Weigh the terms of the queries by how many documents of the index hold them."""
    spark = index.sparkSession
    owner, hashes, counts = term_counts(texts)
    terms, place = np.unique(hashes, return_inverse=True)
    asked = spark.createDataFrame(pa.table({"term": terms.view(np.int64)}))  # the terms of at most QUERIES texts or so
    held = (index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select(F.col("t.terms").alias("term"), "t.holders")
            .join(F.broadcast(asked), "term").groupBy("term").agg(F.sum("holders").alias("n")).toArrow())
    holders = np.zeros(len(terms), np.int64)
    holders[np.searchsorted(terms, held["term"].to_numpy().view(np.uint64))] = held["n"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    return Queries(len(texts), terms, owner, place, weights[place] * counts, documents, words)


def bounded_documents(index: DataFrame, queries: Queries, chosen) -> DataFrame:
    """The documents of each slice that ``chosen`` picks for each query by their bounds, in its order."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = queries.matrix()
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            flat = {name: row[name].flatten() for name in ("ids", "lengths", "digests", "sizes", "widths", "bitmaps")}
            named = flat["ids"].is_valid().to_numpy(zero_copy_only=False)
            ids = flat["ids"].fill_null(0).to_numpy()
            lengths, digests = flat["lengths"].to_numpy(), flat["digests"].to_numpy()
            ends = np.cumsum(flat["sizes"].to_numpy())
            parts = [queries.bounds(weights, lengths[end - size:end], width, bitmap.as_buffer()) for end, size, width, bitmap in
                     zip(ends, flat["sizes"].to_pylist(), flat["widths"].to_pylist(), flat["bitmaps"])]
            bounds = np.hstack(parts).astype(np.int64) * named
            picked = [chosen(query, values, ids, digests) for query, values in enumerate(bounds)]
            sizes = [len(p) for p in picked]
            query, at = np.repeat(np.arange(len(picked)), sizes), np.concatenate(picked)
            yield pa.record_batch({
                "slice": np.repeat(row["slice"].to_numpy(), len(at)), "query": query.astype(np.int32),
                "place": np.concatenate([np.arange(1, n + 1, dtype=np.int32) for n in sizes]), "id": ids[at],
                "bound": bounds[query, at]})

    return (index.select("slice", "ids", "lengths", "digests", "sizes", "widths", "bitmaps")
            .mapInArrow(of, "slice bigint, query int, place int, id bigint, bound bigint"))


def exact_scores(docs: DataFrame, wanted: DataFrame, queries: Queries) -> DataFrame:
    """``query``, ``id`` and ``score`` of the ``wanted`` pairs, from the whole texts; zero scores are left out."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = queries.matrix().astype(np.int64)
        for batch in slices(batches, "text"):
            row, terms, counts = term_counts(batch["text"])
            place = np.minimum(np.searchsorted(queries.terms, terms), max(len(queries.terms) - 1, 0))
            lengths = np.bincount(row, counts, batch.num_rows).astype(np.int64)
            known = np.flatnonzero(queries.terms[place] == terms)
            row, place, gains = row[known], place[known], queries.gains(counts[known], lengths[row[known]])
            first = np.searchsorted(row, np.arange(batch.num_rows + 1))
            asked = batch["queries"].to_pylist()
            scores = [weights[np.ix_(q, place[a:b])] @ gains[a:b] for q, a, b in zip(asked, first, first[1:])]
            sizes = [len(q) for q in asked]
            yield pa.record_batch({"query": pa.array([x for q in asked for x in q], pa.int32()),
                                   "id": batch["id"].take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                                   "score": pa.array(np.concatenate(scores))})

    asked = saved(wanted.groupBy("id").agg(F.collect_set("query").alias("queries")), "asked")
    texts = may_be_listed(docs, "id", asked.select("id"))[0].join(asked, "id")
    return (texts.select("id", "text", "queries").mapInArrow(of, "query int, id bigint, score bigint")
            .groupBy("query", "id").agg(F.max("score").alias("score")).where("score > 0"))


def ranked(scores: DataFrame, value: str, best: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc(value), "id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def answer(docs: DataFrame, index: DataFrame, queries: Queries, best: int) -> DataFrame:
    """The ``best`` documents of each query with their ``rank`` and ``score``."""
    def leading(query: int, values: np.ndarray, ids: np.ndarray, digests: np.ndarray) -> np.ndarray:
        some = np.flatnonzero(values)
        if len(some) > best:
            some = some[values[some] >= np.partition(values[some], -best)[-best]]
        return some[np.lexsort((ids[some], -values[some]))[:best]]

    tops = saved(bounded_documents(index, queries, leading), "bounds")
    first = saved(exact_scores(docs, ranked(tops.groupBy("query", "id").agg(F.max("bound").alias("bound")), "bound", best), queries), "scores")
    last = {r["query"]: (r["score"], r["id"]) for r in ranked(first, "score", best).where(F.col("rank") == best).collect()}
    to_beat = [last.get(query, (1, 2 ** 63 - 1)) for query in range(queries.count)]  # one per query

    def reaching(query: int, values: np.ndarray, ids: np.ndarray, digests: np.ndarray) -> np.ndarray:
        """Documents not provably behind the last one so far; of those with equal terms, the ``best`` smallest ids."""
        score, doc = to_beat[query]
        some = np.flatnonzero((values > score) | (values == score) & (ids <= doc))
        some = some[np.lexsort((ids[some], digests[some]))]
        new_bag = np.concatenate([[True], digests[some[1:]] != digests[some[:-1]]])[:len(some)]
        some = some[new_bag | np.concatenate([[True], ids[some[1:]] != ids[some[:-1]]])[:len(some)]]
        at = np.arange(len(some))
        opens = np.concatenate([[True], digests[some[1:]] != digests[some[:-1]]])[:len(some)]
        return some[at - np.maximum.accumulate(np.where(opens, at, 0)) < best]

    marks = index.sparkSession.createDataFrame([(q, s, d) for q, (s, d) in enumerate(to_beat)], "query int, score bigint, doc bigint")
    close = tops.join(F.broadcast(marks), "query").where("bound > score or (bound = score and id <= doc)")
    crowded = close.where(F.col("place") == best).select("slice").distinct()  # more of their documents may reach the score
    rest = saved(bounded_documents(index.join(crowded, "slice", "left_semi"), queries, reaching), "bounds")
    wanted = close.select("query", "id").union(rest.select("query", "id")).distinct().join(first, ["query", "id"], "left_anti")
    return ranked(first.union(exact_scores(docs, wanted, queries)), "score", best).select("query", "rank", "id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id",
                   query_text: str = "text", best: int = BEST) -> DataFrame:
    """Rank all documents for each query and return the ``best`` ones that share a term with it.

    One row per query and document: ``query_id``, ``rank`` from 1, ``id`` and ``score``, a sum over the query's terms that
    grows with their frequency in the document and shrinks with the number of documents that hold them and with the
    document's length.  Equal scores are ordered by id.  Null and empty texts hold no terms and are never returned, and
    queries without terms have no rows.  Rows that repeat an id count as documents of their own; the best of them stands
    for the id.  Documents without an id count, but are never returned.  Repeated queries count once; different texts of one
    ``query_id`` are ranked each for itself.  Other columns are ignored.  Ids of documents must be whole numbers.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[doc_id].cast("bigint").alias("id"), docs[text].cast("string").alias("text"))
    index = saved(signature_index(rows), "signatures")
    measures = index.agg(F.sum(F.size(F.filter("lengths", lambda n: n > 0))), F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n))).first()
    asked = saved(queries.select(queries[query_id].alias("query_id"), queries[query_text].cast("string").alias("text"))
                  .where("text is not null").distinct(), "queries")
    blocks = -(-asked.count() // QUERIES)
    kind = queries.schema[query_id].dataType.simpleString()
    out = spark.createDataFrame([], f"query_id {kind}, rank int, id bigint, score bigint")
    for block in range(blocks):
        texts = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not len(texts) or not measures[0]:
            continue
        found = answer(rows, index, read_queries(texts["text"].combine_chunks(), index, *measures), best)
        names = spark.createDataFrame(pa.table({"query": pa.array(np.arange(len(texts)), pa.int32()), "query_id": texts["query_id"]}))
        out = out.union(saved(found.join(F.broadcast(names), "query").select("query_id", "rank", "id", "score"), "answers"))
    return out


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    docs, items = (spark.read.parquet(os.path.join(tables_dir, f"{t}.parquet")) for t in ("documents", "benchmark"))
    return best_documents(docs, items).withColumnsRenamed({"query_id": "item_id", "id": "doc_id"})
