"""Write web pages as WARC archives and read them back in parallel byte ranges.

Each record is a gzip member of its own.  A reading task gets a byte range, looks for
the first gzip magic number in it that really starts a record, and from there reads
member after member.  It owns the records that start inside its range.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GZIP_MAGIC = b"\x1f\x8b\x08"
# Shorter payloads are stored every time: a reference would take as much room.
LEAST_REVISIT_BYTES = 1000
READ_BYTES = 1 << 20
RANGES_IN_TASK = 4
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, "
                 "record_type string, refers_to bigint")


def _record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """One gzip member holding a response, or a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x1f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _parsed(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def page(field: str):
        number = fields.get(field, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    revisit = fields["WARC-Type"] == "revisit"
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is not the one that was archived")
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "payload": None if revisit else payload, "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page to archives in ``folder``; return the written files (path, bytes).

    Of pages with equal long payloads the one with the largest id is stored in full and
    the others refer to it.  A NULL html is an empty payload.  ``folder`` must be shared
    by all workers.  A task that runs again writes a new file; only files of tasks that
    ended well are listed in the result, which is kept beside them.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    stored = (rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    linked = (rows.join(stored.drop("copies"), "digest", "left")
              .select("page_id", "url", "payload", "digest",
                      F.when(F.col("page_id") != F.col("stored_id"), F.col("stored_id")).alias("refers_to")))

    def run(batches):
        files, base = pafs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        path, size, out = f"{base}/part-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                out = out or files.open_output_stream(path, compression=None)
                size += out.write(_record(*row))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    linked.mapInArrow(run, "path string, bytes bigint").write.parquet(f"{folder}/written_files")
    return spark.read.parquet(f"{folder}/written_files")


def members_from(source, start: int, end: int):
    """Decompressed records whose gzip member starts in bytes ``start`` to ``end`` of an open file."""
    def is_record(at: int) -> bool:
        source.seek(at)
        try:
            return zlib.decompressobj(31).decompress(source.read(4096), 16).startswith(b"WARC/")
        except zlib.error:
            return False

    def first_member():
        at, tail = start, b""
        while at < end + len(GZIP_MAGIC) - 1:
            source.seek(at)
            data = source.read(READ_BYTES)
            if not data:
                return None
            found = (tail + data).find(GZIP_MAGIC)
            while found >= 0:
                place = at - len(tail) + found
                if place >= end:
                    return None
                if is_record(place):
                    return place
                found = (tail + data).find(GZIP_MAGIC, found + 1)
            at, tail = at + len(data), (tail + data)[1 - len(GZIP_MAGIC):]
        return None

    at = first_member()
    if at is None:
        return
    source.seek(at)
    data = b""
    while at < end:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            data = data or source.read(READ_BYTES)
            if not data:
                if parts:
                    raise EOFError(f"the record at byte {at} is cut off")
                return
            parts.append(member.decompress(data))
            at += len(data) - len(member.unused_data)
            data = member.unused_data
        yield b"".join(parts)


def read_archives(spark: SparkSession, files: DataFrame, folder: str, range_bytes: int = 4 << 20) -> DataFrame:
    """All records of the listed archives (path, bytes), read in ranges of ``range_bytes``.

    ``folder`` names the file system the paths belong to.  A revisit has no payload; its
    length and digest are those of the payload it refers to.  A response whose payload does
    not have the length and digest in its headers is an error.
    """
    ranges = files.select("path", F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)),
                                                       F.lit(range_bytes).cast("bigint"))).alias("start"))
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
              ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]

    def run(batches):
        archive_files, _ = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns)):
                with archive_files.open_input_file(path) as source:
                    held, size = [], 0
                    for record in members_from(source, start, start + range_bytes):
                        held.append(_parsed(record))
                        size += len(record)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(held, pa.schema(fields))
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, pa.schema(fields))

    # A range is a few bytes that stand for many, so every task gets a few of them, whatever their size here.
    tasks = -(-ranges.count() // RANGES_IN_TASK)
    return ranges.repartition(max(tasks, 1)).mapInArrow(run, RECORD_SCHEMA)
