"""Zstandard-compressed WARC archives: one frame per record, the dictionary in a leading skippable frame.

Archives are written and read through Spark's own file sources, so that they can lie in any store Spark reaches.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.llm.words import slices
from feedforge.session import new_scratch

#: First four bytes of the skippable frame that holds the dictionary, and of a Zstandard frame.
DICTIONARY_MAGIC, FRAME_MAGIC = 0x184D2A5D, 0xFD2FB528
#: An empty skippable frame, which Spark's text writer puts after each record as its line end.
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
DICTIONARY_BYTES = 16_384
#: Payloads of an archive's start from which its dictionary is made, at most.
DICTIONARY_RECORDS = 200
#: Payloads below this size are always written in full.
MIN_REVISIT = 100


def dictionary(samples: list[bytes]) -> bytes:
    """A compression dictionary from the first records; plain content where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:].ljust(8, b" ")


def record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit carries the HTTP header alone."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    named = lambda number: f"<{uuid.uuid5(uuid.NAMESPACE_OID, str(number)).urn}>"
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {named(page_id)}",
              "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {''.join(url.split())}", f"WARC-Page-ID: {page_id}",
              f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
              f"Content-Length: {len(block)}"]
    if refers_to is not None:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   f"WARC-Refers-To: {named(refers_to)}", f"WARC-Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per row as archives in a new ``folder``, one archive per task.

    Of pages with equal payloads of at least `MIN_REVISIT` bytes the smallest id is a response and the others revisit it; rows
    that repeat that id are responses too.  A null page has an empty payload, a null url an empty one; rows with a null id
    are left out.
    """
    rows = pages.where(pages[page_id].isNotNull()).select(
        pages[page_id].cast("bigint").alias("id"), F.coalesce(pages[url].cast("string"), F.lit("")).alias("url"),
        F.coalesce(pages[html].cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    first = (rows.where(F.octet_length("html") >= MIN_REVISIT).groupBy("digest")
             .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    rows = rows.join(first, "digest", "left").withColumn("refers_to", F.when(F.col("first") < F.col("id"), F.col("first")))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in slices(batches, "html"):
            columns = [batch[c].to_pylist() for c in ("id", "url", "html", "digest", "refers_to")]
            frames = []
            if writer is None:
                shared = dictionary([text.encode() for text in columns[2][:DICTIONARY_RECORDS]])
                frames.append(struct.pack("<II", DICTIONARY_MAGIC, len(shared)) + shared)
                writer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared), write_checksum=True)
            frames += [writer.compress(record(i, u, text.encode(), d, r)) for i, u, text, d, r in zip(*columns)]
            yield pa.record_batch({"frame": pa.array(frames, pa.binary())})

    frames = rows.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string").alias("value"))
    frames.write.option("lineSep", EMPTY_FRAME).text(folder)


def frames(archive: bytes) -> Iterator[tuple[int, bytes]]:
    """Each frame's position and decompressed bytes; skippable frames only serve to hold the dictionary."""
    view, at, reader = memoryview(archive), 0, zstandard.ZstdDecompressor()
    if len(view) >= 8 and struct.unpack_from("<I", view)[0] == DICTIONARY_MAGIC:
        shared = bytes(view[8:8 + struct.unpack_from("<I", view, 4)[0]])
        if struct.unpack_from("<I", shared)[0] == FRAME_MAGIC:
            shared = zstandard.ZstdDecompressor().decompressobj().decompress(shared)
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared))
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError(f"{len(view) - at} stray bytes at {at}")
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + size
            continue
        one = reader.decompressobj()
        parts, start = [], at
        while not one.eof and at < len(view):
            parts.append(one.decompress(view[at:at + 65_536]))
            at += 65_536
        if not one.eof:
            raise ValueError(f"frame at {start} is cut off")
        at = min(at, len(view)) - len(one.unused_data)
        yield start, b"".join(parts)


def parse_record(raw: bytes) -> dict:
    """Fields of one record, after checks of its header, lengths and digest; raises ValueError where they fail."""
    head, found, body = raw.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not found or not lines[0].startswith("WARC/"):
        raise ValueError("no WARC header")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"header lacks {', '.join(sorted(missing))}")
    size = int(fields["content-length"])
    if len(body) != size + 4 or body[size:] != b"\r\n\r\n":
        raise ValueError(f"block of {len(body) - 4} bytes, {size} declared")
    out = {"record_type": fields["warc-type"], "url": fields.get("warc-target-uri"), "payload": None, "payload_bytes": None,
           "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
           "page_id": fields.get("warc-page-id"), "refers_to": fields.get("warc-refers-to-page-id")}
    if fields["warc-type"] in ("response", "revisit"):
        http, _, payload = body[:size].partition(b"\r\n\r\n")
        lengths = [int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        out["payload_bytes"] = lengths[0] if lengths else len(payload)
        if fields["warc-type"] == "response":
            if len(payload) != out["payload_bytes"]:
                raise ValueError(f"payload of {len(payload)} bytes, {out['payload_bytes']} declared")
            digest = hashlib.sha256(payload).hexdigest()
            if out["payload_digest"] not in (None, digest):
                raise ValueError("payload differs from its digest")
            out |= {"payload": payload, "payload_digest": digest}
    return out


RECORD = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("record_type", pa.string()), ("url", pa.string()),
                    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("page_id", pa.int64()), ("refers_to", pa.int64()), ("error", pa.string())])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, one row each, with the archive's path and the frame's position.

    A record that fails a check has its reason in ``error`` and no other fields; if a frame cannot be decoded, the rest of its
    archive is lost and one row says so.  ``payload`` is null for revisits, whose size and digest are those of the
    payload they refer to.  A task holds one archive at a time, so archives must fit in memory.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, size, at = [], 0, None
                try:
                    for at, raw in frames(content.as_buffer()):
                        try:
                            row = parse_record(raw)
                            row |= {k: int(row[k]) if row[k] else None for k in ("page_id", "refers_to")} | {"error": None}
                        except ValueError as problem:
                            row = {"error": str(problem)}
                        rows.append({"archive": path.as_py(), "offset": at} | row)
                        size += len(raw)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows, size = [], 0
                except (ValueError, zstandard.ZstdError) as problem:
                    rows.append({"archive": path.as_py(), "offset": at, "error": f"unreadable from here on: {problem}"})
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, "archive string, offset bigint, record_type string, url string, payload binary, "
                                  "payload_bytes bigint, payload_digest string, page_id bigint, refers_to bigint, error string")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in the shared work folder, read the archives back and list their records."""
    folder = new_scratch(spark, "archives")
    write_archives(spark.read.parquet(os.path.join(tables_dir, "pages.parquet")), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")
