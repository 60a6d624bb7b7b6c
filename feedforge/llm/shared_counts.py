"""Counting 64-bit keys over all texts and telling each block of texts what it needs to know.

Window hashes and n-grams are about as many as the words of the corpus, too many for one row
each.  Texts are dealt into blocks; a block sends its distinct keys with their counts, packed
in sorted arrays, to the buckets that share out the key range.  A bucket adds up the counts of
all blocks and answers each block with those keys only that are more frequent elsewhere than
the block knows.  Spark shuffles and groups the packed rows.  Neither blocks nor buckets hold
more than a task's share, and a frequent key costs one entry per block, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACKED = "bucket int, block int, keys binary, counts binary"
ANSWER = PACKED + ", tokens array<bigint>, types array<bigint>"


def in_blocks(docs: DataFrame, doc_id: str, text: str, **more: Column) -> DataFrame:
    """Columns ``block``, ``id`` and ``text``, and the given ones; twice as many blocks as shuffle partitions."""
    blocks = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64(docs[doc_id], docs[text]), F.lit(blocks)).cast("int")
    return docs.select(block.alias("block"), docs[doc_id].alias("id"), docs[text].cast("string").alias("text"),
                       *(c.alias(n) for n, c in more.items()))


def pack(numbers: np.ndarray) -> bytes:
    """Bytes of equal rank side by side, highest first: those of sorted numbers compress well."""
    wide = numbers.astype(numbers.dtype.newbyteorder(">"))
    return wide.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpack(raw: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(raw, np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(np.dtype(kind).newbyteorder(">")).ravel().astype(kind)


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def count_keys(blocks: DataFrame, keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
               kinds: int = 1) -> DataFrame:
    """Answers to each block: its keys whose count over all blocks exceeds its own, with that count.

    ``keys_of`` gives the distinct keys of one block's rows in order and how often each occurs (0 allowed).  ``tokens``
    and ``types`` are a bucket's sum of counts and number of keys with a count, for each kind of key: the kind is
    the key modulo ``kinds``.  Every block hears from every bucket.
    """
    buckets = 2 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)

    def send(rows: pa.Table) -> pa.Table:
        keys, counts = keys_of(rows)
        at = [0, *np.searchsorted(keys, edges), len(keys)]
        parts = [(pack(keys[a:b]), pack(counts[a:b].astype(np.int64))) for a, b in zip(at, at[1:])]
        block = rows["block"][0].as_py()
        return pa.table({"bucket": pa.array(range(buckets), pa.int32()), "block": pa.array([block] * buckets, pa.int32()),
                         "keys": pa.array([k for k, _ in parts], pa.binary()),
                         "counts": pa.array([c for _, c in parts], pa.binary())})

    def answer(rows: pa.Table) -> pa.Table:
        sent = [(unpack(k.as_py(), np.uint64), unpack(c.as_py(), np.int64))
                for k, c in zip(rows["keys"], rows["counts"])]
        keys, totals = merged(np.concatenate([k for k, _ in sent]), np.concatenate([c for _, c in sent]))
        kind = (keys % np.uint64(kinds)).astype(np.int64)
        tokens = np.bincount(kind, totals, kinds).astype(np.int64).tolist()
        types = np.bincount(kind[totals > 0], minlength=kinds).tolist()
        replies = []
        for own, counts in sent:
            all_counts = totals[np.searchsorted(keys, own)]
            more = all_counts > counts
            replies.append((pack(own[more]), pack(all_counts[more])))
        n = len(replies)
        return pa.table({"bucket": rows["bucket"], "block": rows["block"],
                         "keys": pa.array([k for k, _ in replies], pa.binary()),
                         "counts": pa.array([c for _, c in replies], pa.binary()),
                         "tokens": pa.array([tokens] * n, pa.list_(pa.int64())),
                         "types": pa.array([types] * n, pa.list_(pa.int64()))})

    return blocks.groupBy("block").applyInArrow(send, PACKED).groupBy("bucket").applyInArrow(answer, ANSWER)


def known_totals(keys: np.ndarray, counts: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Counts over all blocks of one block's own ``keys``."""
    totals = counts.astype(np.int64)
    for told, many in zip(answers["keys"], answers["counts"]):
        totals[np.searchsorted(keys, unpack(told.as_py(), np.uint64))] = unpack(many.as_py(), np.int64)
    return totals
