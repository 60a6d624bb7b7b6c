"""Benchmark items in texts, verbatim or reworded, found by latent semantic retrieval."""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.listed import unlisted
from feedforge.llm.saved import saved
from feedforge.llm.words import MARKS, Words, hash_runs, hash_windows, hash_words, slices, split_words

#: Items that one scan of the texts looks for; a larger benchmark takes several scans.
ITEMS = 2_000
#: Words in a passage of text, which begins at every half of it.
PASSAGE = 32
#: Words found in a larger share of all texts say nothing about an item, unless most of its words are as frequent.
COMMON = 0.25
#: Items whose telling words are in a larger share of all texts weigh too little for the latent space to find.
FREQUENT = 0.05
#: Dimensions of the latent space, passes of the decomposition, and the cosine that makes a passage a candidate.
RANK, PASSES, COSINE = 128, 3, 0.3
#: Share of an item's telling words that must follow in order: if verbatim, and if reworded with the answer intact.
VERBATIM, REWORDED = 0.85, 0.6
#: Share of an item's words, at its end, that count as the answer, and how much of it a reworded copy must hold.
ANSWER, ANSWER_FOUND = 0.25, 0.6
#: The words found must stand within this many times the item's length.
SPREAD = 2
#: Items of fewer words, or with under three telling ones, are found by their whole sequence of words only.
SHORT = 8


class Index(NamedTuple):
    """Telling words (``vocabulary``, sorted hashes) with weights and latent directions, and the items made of them.

    ``terms`` holds each item's telling words in order as places in the vocabulary, and ``sizes`` its number of words.
    For the latent search, long items are cut into parts of at most 64 telling words: ``vectors`` has a row for each part,
    ``part_of`` names its item, and ``frequent`` marks the parts that are compared with every passage.
    ``sequences`` has the items to find word by word: for each length, their hashes in order and their ids.
    """

    vocabulary: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    part_of: np.ndarray
    frequent: np.ndarray
    items: list[int]
    terms: list[np.ndarray]
    sizes: list[int]
    sequences: dict[int, tuple[np.ndarray, np.ndarray]]


def item_words(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    """``id`` and ``words``, the hashes of an item's words in order."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch["text"], lower=True, blank=MARKS)
            values = pa.array(hash_words(words, MARKS).view(np.int64))
            yield pa.record_batch({"id": batch["id"], "words": pa.ListArray.from_arrays(pa.array(words.first(), pa.int32()), values)})

    rows = benchmark.where(benchmark[item_id].isNotNull()).select(
        benchmark[item_id].cast("bigint").alias("id"), benchmark[text].cast("string").alias("text"))
    return rows.mapInArrow(of, "id bigint, words array<bigint>")


def places_in(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes the sorted vocabulary holds, and where."""
    if not len(vocabulary):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    at = np.flatnonzero(vocabulary[place] == hashes)
    return at, place[at]


def text_frequencies(rows: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many texts each word of the vocabulary occurs, and the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(len(vocabulary), np.int64), 0
        for batch in slices(batches, "text"):
            words = split_words(batch["text"], lower=True, blank=MARKS)
            at, place = places_in(vocabulary, hash_words(words, MARKS))
            once = np.unique(words.row[at].astype(np.int64) * len(vocabulary) + place)
            total += np.bincount(once % max(len(vocabulary), 1), minlength=len(vocabulary))
            texts += batch.num_rows
        yield pa.record_batch({"place": np.arange(len(vocabulary) + 1), "n": np.append(total, texts)})

    counted = rows.select("text").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    out = np.zeros(len(vocabulary) + 1, np.int64)
    for row in counted.collect():
        out[row.place] = row.n
    return out[:-1], int(out[-1])


def latent_basis(items: DataFrame, vocabulary: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Leading right singular vectors of the items' TF-IDF matrix, by randomised subspace iteration.

    Every pass multiplies the matrix and its transpose with the current directions, each task for its own items.  The
    products are added up on the executors, so that one matrix of vocabulary by rank comes to the driver.
    """
    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part) for part in parts["sum"].to_pylist())
        return pa.table({"block": parts["block"].slice(0, 1), "sum": pa.array([total.tobytes()], pa.binary())})

    rank = min(RANK, len(vocabulary))
    directions = np.random.default_rng(7).standard_normal((len(vocabulary), rank))
    for _ in range(PASSES):
        directions, _ = np.linalg.qr(directions)

        def multiply(batches: Iterator[pa.RecordBatch], directions: np.ndarray = directions) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(directions)
            for batch in batches:
                for words in batch["words"]:
                    _, place = places_in(vocabulary, words.values.to_numpy().view(np.uint64))
                    one = directions[place].T @ weights[place]
                    np.add.at(total, place, weights[place][:, None] * one)
            blocks = [total[k:k + 4096].tobytes() for k in range(0, len(total), 4096)]
            yield pa.record_batch({"block": pa.array(range(len(blocks)), pa.int64()), "sum": pa.array(blocks, pa.binary())})

        parts = items.select("words").coalesce(16).mapInArrow(multiply, "block bigint, sum binary")
        blocks = parts.groupBy("block").applyInArrow(add, "block bigint, sum binary").collect()
        directions = np.frombuffer(b"".join(r["sum"] for r in sorted(blocks))).reshape(directions.shape)
    return np.linalg.qr(directions)[0]


def telling_words(weights: np.ndarray, least: float) -> np.ndarray:
    """Which of an item's words, given by weight, tell it from other texts.

    These are the words of at least the weight ``least``, and those not much lighter than the item's middle word: copies
    of an item make all of its words frequent, and they must not leave it without any.
    """
    return weights >= min(least, np.median(weights) / 2) if len(weights) else np.empty(0, bool)


def build_index(items: DataFrame, rows: DataFrame) -> Index:
    """Index at most about `ITEMS` items; word weights come from all texts."""
    table = items.toArrow()
    wording = [words.values.to_numpy().view(np.uint64) for words in table["words"]]
    lengths = [len(w) for w in wording]
    whole = [hash_runs(w, len(w))[0] if len(w) > 1 else None for w in wording]
    vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *wording]))
    frequencies, texts = text_frequencies(rows, vocabulary)
    weights = np.log((2.0 + texts) / (1.0 + frequencies))
    least = np.log((2.0 + texts) / (1.0 + max(COMMON * texts, 1)))
    wording = [w[telling_words(weights[np.searchsorted(vocabulary, w)], least)] for w in wording]
    telling = np.isin(vocabulary, np.concatenate([np.empty(0, np.uint64), *wording]))
    vocabulary, weights, frequencies = vocabulary[telling], weights[telling], frequencies[telling]
    basis = latent_basis(items, vocabulary, weights) if len(vocabulary) else np.zeros((0, 1))
    ids, terms, sizes, parts, part_of = [], [], [], [], []
    short: dict[int, list[tuple[int, int]]] = {}
    for item, words, length, sequence in zip(table["id"].to_pylist(), wording, lengths, whole):
        if length < SHORT or len(words) < 3:
            if length > 1:
                short.setdefault(length, []).append((int(sequence), item))
            continue
        place = np.searchsorted(vocabulary, words)
        split = np.array_split(place, -(-len(place) // 64))
        parts, part_of = parts + split, part_of + [len(ids)] * len(split)
        ids.append(item)
        terms.append(place)
        sizes.append(length)
    vectors = np.array([weights[t] @ basis[t] for t in parts]).reshape(len(parts), basis.shape[1])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    frequent = np.array([np.median(frequencies[t]) > max(FREQUENT * texts, 1) for t in parts], bool)
    sequences = {n: (np.array([h for h, _ in sorted(found)], np.uint64), np.array([i for _, i in sorted(found)], np.int64))
                 for n, found in short.items()}
    return Index(vocabulary, (basis * weights[:, None]).astype(np.float32), vectors.astype(np.float32),
                 np.array(part_of, np.int64), frequent, ids, terms, sizes, sequences)


def sums_of(rows: np.ndarray, place: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Sum of ``rows[place]`` over each stretch of ``place``; one step adds one word to every stretch that has it."""
    lengths = np.diff(opens, append=len(place))
    order = np.argsort(-lengths, kind="stable")
    total = np.zeros((len(opens), rows.shape[1]), rows.dtype)
    for step in range(int(lengths.max(initial=0))):
        live = int(np.count_nonzero(lengths > step))
        total[:live] += rows[place[opens[order[:live]] + step]]
    out = np.empty_like(total)
    out[order] = total
    return out


def places_of(terms: np.ndarray, place: np.ndarray, of_term: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``place`` an item's words stand, in order, and which of the item's words each is equal to, as bits.

    ``of_term`` lists where each word of the vocabulary stands.
    """
    own_terms, which = np.unique(terms, return_inverse=True)
    number = np.arange(len(terms))
    bits = np.zeros((len(own_terms), -(-len(terms) // 64)), np.uint64)
    np.bitwise_or.at(bits, (which, number // 64), np.uint64(1) << (number % 64).astype(np.uint64))
    order, starts = of_term
    own = np.sort(np.concatenate([order[starts[t]:starts[t + 1]] for t in own_terms]))
    return own, bits[np.searchsorted(own_terms, place[own])]


def common_subsequences(match: np.ndarray, begin: np.ndarray, end: np.ndarray, least: float) -> np.ndarray:
    """For each region ``match[begin:end]``, the item's words that a longest common subsequence uses, as bits.

    Regions that hold fewer than ``least`` of the item's words, in whatever order, get no bits.
    """
    out = np.zeros((len(begin), match.shape[1]), np.uint64)
    live = np.flatnonzero((end - begin >= least) & (end > begin))
    if len(live):
        edges = np.column_stack([begin[live], end[live]]).ravel()
        held = np.bitwise_or.reduceat(np.concatenate([match, np.zeros_like(match[:1])]), edges, axis=0)[::2]
        live = live[count_bits(held) >= least]
    if len(live):
        at, stop, row = begin[live], end[live], np.full((len(live), match.shape[1]), 2**64 - 1, np.uint64)
        for step in range(int((stop - at).max())):  # a bit turns 0 where the subsequence grows
            now = np.where((at + step < stop)[:, None], match[np.minimum(at + step, len(match) - 1)], np.uint64(0))
            hit, kept, carry = row & now, row & ~now, np.zeros(len(live), np.uint64)
            for k in range(match.shape[1]):  # one long addition over all 64-bit columns
                part = row[:, k] + hit[:, k]
                row[:, k] = part + carry
                carry = ((part < hit[:, k]) | (row[:, k] < carry)).astype(np.uint64)
            row |= kept
        out[live] = ~row
    return out


def count_bits(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=1, dtype=np.int64)


def find_sequences(index: Index, words: Words, hashes: np.ndarray) -> set[tuple[int, int]]:
    """Texts and the short items whose words they hold one after another."""
    found = set()
    for n, (keys, items) in index.sequences.items():
        runs, at = hash_windows(words, hashes, n)
        low, high = np.searchsorted(keys, runs), np.searchsorted(keys, runs, "right")
        for k in np.flatnonzero(high > low):
            found.update((int(words.row[at[k]]), int(item)) for item in items[low[k]:high[k]])
    return found


def search(index: Index, texts: pa.Array) -> dict[tuple[int, int], tuple[float, float]]:
    """Leaked items by text: share of telling words found in order, and cosine."""
    words = split_words(texts, lower=True, blank=MARKS)
    hashes = hash_words(words, MARKS)
    found = {pair: (1.0, 1.0) for pair in find_sequences(index, words, hashes)}
    at, place = places_in(index.vocabulary, hashes)
    if not len(at) or not index.items:
        return found
    first, half = words.first(), PASSAGE // 2
    row = words.row[at]
    stretches = (np.diff(first) // half + 2)  # half passages of each text, and an empty one after them
    offset = np.concatenate([[0], np.cumsum(stretches)])
    stretch = offset[row] + (at - first[row]) // half
    opens = np.flatnonzero(np.diff(stretch, prepend=-1))
    sums = sums_of(index.basis, place, opens)
    numbers = stretch[opens]
    after = np.searchsorted(numbers, numbers + 1)
    follows = (after < len(numbers)) & (numbers[np.minimum(after, len(numbers) - 1)] == numbers + 1)
    passages = sums.copy()
    passages[follows] += sums[after[follows]]
    passages = np.concatenate([sums, passages])  # half passages too, for short items
    passages /= np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-9)
    order = np.argsort(place, kind="stable")
    of_term = order, np.searchsorted(place[order], np.arange(len(index.vocabulary) + 1))
    for start in range(0, len(passages), 50_000):
        cosines = passages[start:start + 50_000] @ index.vectors.T
        which, part = np.nonzero((cosines >= COSINE) | index.frequent)
        value, opening = cosines[which, part], opens[(which + start) % len(numbers)]
        item = index.part_of[part]
        by_item = np.argsort(item, kind="stable")
        for same in np.split(by_item, np.flatnonzero(np.diff(item[by_item])) + 1) if len(item) else []:
            number = int(item[same[0]])
            for text, share, cosine in leaks_of(index.terms[number], index.sizes[number], at, row, place, of_term,
                                                opening[same], value[same]):
                pair = text, index.items[number]
                found[pair] = max(found.get(pair, (0.0, 0.0)), (share, cosine))
    return found


def leaks_of(terms: np.ndarray, size: int, at: np.ndarray, row: np.ndarray, place: np.ndarray,
             of_term: tuple[np.ndarray, np.ndarray], near: np.ndarray, cosines: np.ndarray) -> Iterator[tuple[int, float, float]]:
    """Texts that hold an item, with the share of its telling words found and the cosine.

    ``near`` are the candidate passages, as indexes of ``at``.  A wide region around each is aligned first; where enough
    words follow in order, every stretch of `SPREAD` times the item's ``size`` is judged by itself.
    """
    own, match = places_of(terms, place, of_term)
    if len(own) < REWORDED * len(terms):
        return
    spot, text = at[own], row[own]
    reach = SPREAD * size + PASSAGE
    begin = np.maximum(np.searchsorted(spot, at[near] - reach), np.searchsorted(text, row[near]))
    end = np.minimum(np.searchsorted(spot, at[near] + reach), np.searchsorted(text, row[near], "right"))
    least = REWORDED * len(terms)
    good = np.flatnonzero(count_bits(common_subsequences(match, begin, end, least)) >= least)
    if not len(good):
        return
    starts = np.unique(np.concatenate([np.arange(begin[k], end[k]) for k in good]))
    ends = np.minimum(np.searchsorted(spot, spot[starts] + SPREAD * size), np.searchsorted(text, text[starts], "right"))
    bits = common_subsequences(match, starts, ends, least)
    share = count_bits(bits) / len(terms)
    tail = max(int(np.ceil(ANSWER * len(terms))), 1)
    last = np.arange(len(terms) - tail, len(terms))
    mask = np.zeros(match.shape[1], np.uint64)
    np.bitwise_or.at(mask, last // 64, np.uint64(1) << (last % 64).astype(np.uint64))
    answer = count_bits(bits & mask) / tail
    leaked = (share >= VERBATIM) | (share >= REWORDED) & (answer >= ANSWER_FOUND)
    for one in np.unique(text[starts[leaked]]):
        yield int(one), float(share[leaked & (text[starts] == one)].max()), float(cosines[good][row[near[good]] == one].max())


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """One row per text and benchmark item that it holds: ``id``, ``item_id``, ``share`` and ``cosine``.

    Items and overlapping passages of all texts are compared in a latent space of TF-IDF vectors.  Around each passage
    near an item, a longest common subsequence tells how many of the item's words follow in order, within a stretch of
    twice its length.  Most of them make a verbatim leak; fewer make a reworded one if the item's end, where the answer
    stands, is there as well.  Case, punctuation and words that very many texts use do not count, unless most of an item's
    words are as frequent, as in an item that many texts hold.  Items of two to seven words, and those with under three
    telling ones, are found by all of their words one after another; a single word is no item, and matches nothing.
    Repeated items and texts each give their own rows, and without texts or items there are none.
    Null or empty texts and items match nothing, rows with a null item id are left out, and other columns are ignored.
    Item ids must be whole numbers.
    """
    rows = docs.select(docs[doc_id].alias("id"), docs[text].cast("string").alias("text"))
    items = saved(item_words(benchmark, item_id, item_text), "benchmark")
    scans = max(1, -(-items.count() // ITEMS))
    schema = f"id {docs.schema[doc_id].dataType.simpleString()}, item_id bigint, share double, cosine double"
    out = None
    for scan in range(scans):
        index = docs.sparkSession.sparkContext.broadcast(
            build_index(items.where(F.pmod(F.xxhash64("id", "words"), F.lit(scans)) == scan), rows))

        def look(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                found = search(index.value, batch["text"])
                yield pa.record_batch({"id": batch["id"].take(pa.array([t for t, _ in found], pa.int64())),
                                       "item_id": pa.array([i for _, i in found], pa.int64()),
                                       "share": pa.array([s for s, _ in found.values()], pa.float64()),
                                       "cosine": pa.array([c for _, c in found.values()], pa.float64())})

        part = rows.mapInArrow(look, schema)
        out = part if out is None else out.union(part)
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without those that hold a benchmark item."""
    leaked = find_leaks(docs, benchmark, doc_id, text).select(F.col("id").alias(doc_id)).distinct()
    return unlisted(docs, doc_id, leaked)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    docs, benchmark = (spark.read.parquet(os.path.join(tables_dir, f"{t}.parquet")) for t in ("documents", "benchmark"))
    return find_leaks(docs, benchmark).withColumnRenamed("id", "doc_id")
