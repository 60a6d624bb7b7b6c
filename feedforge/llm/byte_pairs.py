"""Byte-level BPE encoding of texts of any length, and decoding, with a given vocabulary."""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.words import slices

#: How texts are split before merging; the rank files are made for this pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Characters of a chunk, and those that it shares with the next one.
CHUNK, OVERLAP = 32_768, 1_024
#: What follows a place by up to this many characters can change how the text is split there.
LOOKAHEAD = 3
#: Ids that are decoded at once, unless one text has more, which bounds a task's memory.
DECODED_IDS = 1 << 18


@functools.lru_cache(2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


@functools.lru_cache(2)
def vocabulary(ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all tokens one after another, and where each id's begin."""
    known = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    tokens = [known.get(i, b"") for i in range(max(known) + 1)]
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def encode_texts(texts: pa.Array, ranks: bytes) -> pa.Array:
    own = encoding(ranks)
    ids = [own.encode_to_numpy(text or "", disallowed_special=()).astype(np.int32) for text in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))


def decode_ids(ids: pa.Array, ranks: bytes) -> pa.Array:
    """The raw bytes of each list's tokens, concatenated; null gives no bytes."""
    data, starts = vocabulary(ranks)
    counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    lengths = starts[flat + 1] - starts[flat]
    ends = np.cumsum(np.concatenate([[0], lengths]))
    source = np.repeat(starts[flat] - ends[:-1], lengths) + np.arange(ends[-1])
    offsets = ends[np.cumsum(np.concatenate([[0], counts]))]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids),
                                            [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[source])])


def boundaries(text: str) -> list[int]:
    return [m.start() for m in regex.finditer(PATTERN, text)]


def common_boundaries(chunks: list[dict]) -> list[int]:
    """Where the splits of neighbouring chunks first agree; from there on both split the text alike.

    If two neighbours never agree, the rest of the text stays in one piece.
    """
    cuts = []
    for one, other in zip(chunks, chunks[1:]):
        both = set(one["tail"]) & set(other["head"])
        if not both:
            break
        cuts.append(min(both))
    return cuts


def long_text_ids(texts: DataFrame, ranks: bytes, chunk: int, overlap: int) -> DataFrame:
    """Ids of distinct texts (``digest``, ``text``), each encoded by many tasks."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(batch["digest"].to_pylist(), batch["text"].to_pylist()):
                for at in range(0, len(text), chunk):
                    yield pa.record_batch({"digest": [digest], "at": pa.array([at], pa.int64()),
                                           "text": [text[at:at + chunk + overlap]]})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, at, text in zip(*(batch[c].to_pylist() for c in ("digest", "at", "text"))):
                found = boundaries(text)
                head = [at + b for b in found if b < overlap]
                tail = [at + b for b in found if chunk <= b <= len(text) - LOOKAHEAD]
                yield pa.record_batch({"digest": [digest], "at": pa.array([at], pa.int64()),
                                       "head": pa.array([head], pa.list_(pa.int64())),
                                       "tail": pa.array([tail], pa.list_(pa.int64()))})

    def stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text, chunks in zip(*(batch[c].to_pylist() for c in ("digest", "text", "chunks"))):
                cuts = [0, *common_boundaries(chunks), len(text)]
                for a, b in zip(cuts, cuts[1:]):
                    yield pa.record_batch({"digest": [digest], "at": pa.array([a], pa.int64()), "text": [text[a:b]]})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch({"digest": batch["digest"], "at": batch["at"], "ids": encode_texts(batch["text"], ranks)})

    pieces = "digest string, at bigint, text string"
    chunks = texts.mapInArrow(cut, pieces).repartition("digest", "at")
    splits = chunks.mapInArrow(split, "digest string, at bigint, head array<bigint>, tail array<bigint>")
    by_text = splits.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("at", "head", "tail"))).alias("chunks"))
    stitched = texts.join(by_text, "digest").mapInArrow(stitch, pieces).repartition("digest", "at")
    encoded = stitched.mapInArrow(encode, "digest string, at bigint, ids array<int>")
    return encoded.groupBy("digest").agg(F.flatten(F.transform(
        F.sort_array(F.collect_list(F.struct("at", "ids"))), lambda piece: piece["ids"])).alias("ids"))


def encode(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text", chunk: int = CHUNK,
           overlap: int = OVERLAP) -> DataFrame:
    """Token ids of every text: one row per input row with ``id`` and ``ids``.

    Texts longer than ``chunk`` characters are cut into chunks that overlap, which many tasks pre-tokenise at once.  Where
    the splits of two neighbours agree again, the text is cut for good; the pieces are encoded apart and their ids
    put together in order.  Any cut is a boundary of the whole text's own split, so the ids equal those of encoding
    it at once.  Shorter texts are one piece from the start.  A null or empty text has no ids.  Special tokens' names are
    ordinary text.  Other columns are ignored.
    """
    rows = docs.select(docs[doc_id].alias("id"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    id_type = docs.schema[doc_id].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch({"id": batch["id"], "ids": encode_texts(batch["text"], ranks)})

    short = rows.where(F.char_length("text") <= chunk).mapInArrow(whole, f"id {id_type}, ids array<int>")
    long = rows.where(F.char_length("text") > chunk).withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    texts = long.select("digest", "text").dropDuplicates(["digest"])
    found = long.select("id", "digest").join(long_text_ids(texts, ranks, chunk, overlap), "digest")
    return short.unionByName(found.select("id", "ids"))


def decode(encoded: DataFrame, ranks: bytes, ids: str = "ids") -> DataFrame:
    """Replace the column of ids by the bytes they stand for, under the name ``decoded``.  Null gives no bytes."""
    others = [c for c in encoded.columns if c not in (ids, "decoded")]

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, ids, DECODED_IDS):
            yield pa.record_batch([*(part[c] for c in others), decode_ids(part[ids], ranks).cast(pa.binary())],
                                  [*others, "decoded"])

    kept = encoded.select(*others, ids)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != ids)
    return kept.mapInArrow(back, f"{schema}, decoded binary")


def read_ranks(path: str | None = None) -> bytes:
    """A rank file of under a few MB, by default the multilingual one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode ``docs``; per document the number of tokens and digests of its ids and of the decoded bytes."""
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    encoded = encode(docs, ranks).select(F.col("id").alias("doc_id"), F.size("ids").cast("bigint").alias("n_tokens"),
                                         F.sha2(listed.cast("binary"), 256).alias("ids_sha256"), "ids")
    return decode(encoded, ranks).select("doc_id", "n_tokens", "ids_sha256",
                                         F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return round_trip(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")), read_ranks())
