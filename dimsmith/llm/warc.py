"""Web archives written and read by Spark tasks, payloads as a table of chunks.

:func:`write_archives` turns rows into gzipped WARC files below a shared folder, one
member per record.  :func:`read_chunks` reads them back as rows of one chunk each, named by
record and chunk number.  Every row carries the length and SHA-1 of the payload so far, so a
payload of any size is hashed, copied or searched while only one chunk of it is in memory.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimsmith.llm.scratch import file_system, new_folder, written

CHUNK_BYTES = 1 << 20
#: A task starts a new archive when the current one has reached this size.
ARCHIVE_BYTES = 1 << 28
RECORD_ID = "<urn:page:{}>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_SCHEMA = (
    "archive string, record_id string, record_type string, refers_to string, chunk_no long, data binary, "
    "payload_bytes long, payload_digest string, is_last boolean"
)


def bare_digest(sha1) -> str:
    """Upper-case base32 of a SHA-1, as web archives give it."""
    return base64.b32encode(sha1.digest()).decode()


def record_header(fields: dict[str, object]) -> bytes:
    """Header lines of a WARC record; line breaks inside a value are escaped."""
    lines = [f"{k}: {str(v).replace('\r', '%0D').replace('\n', '%0A')}" for k, v in fields.items() if v is not None]
    return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode("utf-8", "surrogateescape")


def write_record(out, page: str | None, url: str | None, payload: memoryview, original: str | None, date: str) -> None:
    """Appends one record as a gzip member; ``original`` is the page whose payload it repeats."""
    sha1 = hashlib.sha1(payload)
    body = payload if original is None else payload[:0]
    header = record_header(
        {
            "WARC-Type": "response" if original is None else "revisit",
            "WARC-Record-ID": RECORD_ID.format(page) if page is not None else f"<{uuid.uuid4().urn}>",
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": f"sha1:{bare_digest(sha1)}",
            "WARC-Profile": None if original is None else REVISIT_PROFILE,
            "WARC-Refers-To": None if original is None else RECORD_ID.format(original),
            "X-Payload-Length": len(payload),
            "Content-Type": "application/octet-stream",
            "Content-Length": len(body),
        }
    )
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0) as member:
        member.write(header)
        for at in range(0, len(body), CHUNK_BYTES):
            member.write(body[at : at + CHUNK_BYTES])
        member.write(b"\r\n\r\n")


def mark_revisits(pages: DataFrame, key: str, payload: str, smallest: int = 0) -> DataFrame:
    """Adds ``original``: the smallest key with the same payload, where that is another row.

    Payloads under ``smallest`` bytes never refer to another.  Rows that repeat the smallest
    key stay full records; rows without a key refer to one that has.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(key).alias("page"), "url", body.alias("payload"), F.sha1(body).alias("digest")
    )
    groups = written(
        rows.filter(F.length("payload") >= smallest)
        .groupBy("digest")
        .agg(F.min("page").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("digest", "first"),
        "repeated-payloads",
    )
    repeats = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page"))
    return rows.join(groups, "digest", "left").select(
        "page", "url", "payload", F.when(repeats, F.col("first")).alias("original")
    )


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Writes rows of ``page, url, payload, original`` as archives; returns their paths.

    The returned table is the list of finished files: a task that was repeated leaves a
    file that no row names.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = file_system(folder)
        out, done = None, []
        for batch in batches:
            for page, url, payload, original in zip(*batch.columns, strict=True):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    done.append(f"{folder}/{name}")
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                write_record(
                    out, page.as_py(), url.as_py(), memoryview(payload.as_buffer()), original.as_py(), date
                )
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.record_batch([pa.array(done, pa.string())], names=["archive"])

    rows = records.select(F.col("page").cast("string"), "url", "payload", F.col("original").cast("string"))
    return written(rows.mapInArrow(task, "archive string"), "archives")


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Header fields and payload chunks of each record; the chunks must be used up in turn."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "surrogateescape").partition(":")
            fields[name.lower()] = value.strip()

        def chunks(left: int = int(fields["content-length"])) -> Iterator[bytes]:
            while left:
                data = stream.read(min(left, CHUNK_BYTES))
                if not data:
                    raise EOFError("an archive ends within a record")
                left -= len(data)
                yield data

        yield fields, chunks()


def read_chunks(archives: DataFrame) -> DataFrame:
    """Chunk table of the archives that ``archives`` lists, checked against their digests.

    A record without a body has one row with empty data.  Revisit records state length and
    digest of the payload they stand for.  No archives give no rows.
    """

    def rows_of(path: str) -> Iterator[tuple]:
        files, name = file_system(path)
        with files.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
            for fields, chunks in read_records(io.BufferedReader(stream, CHUNK_BYTES)):
                kind = fields["warc-type"]
                stated = fields["warc-payload-digest"].removeprefix("sha1:")
                total = int(fields["content-length"])
                about = (path, fields["warc-record-id"], kind, fields.get("warc-refers-to"))
                sha1, size, number = hashlib.sha1(), 0, 0
                for data in chunks:
                    sha1.update(data)
                    size += len(data)
                    if size == total and bare_digest(sha1) != stated:
                        raise ValueError(f"{about[1]} in {path} differs from its digest")
                    yield (*about, number, data, size, bare_digest(sha1), size == total)
                    number += 1
                if not total:
                    yield (*about, 0, b"", int(fields["x-payload-length"]), stated, True)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            for row in rows_of(path):
                rows.append(row)
                held += len(row[5]) + 200
                if held >= 4 * CHUNK_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = [c.split()[0] for c in CHUNK_SCHEMA.split(", ")]
    text, number = pa.string(), pa.int64()
    types = [text, text, text, text, number, pa.binary(), number, text, pa.bool_()]
    tasks = archives.sparkSession.sparkContext.defaultParallelism * 4
    return archives.repartition(tasks, "archive").mapInArrow(task, CHUNK_SCHEMA)


def page_of(record: str) -> Column:
    """Page id in a record id; null for records that were written without one."""
    return F.regexp_extract(record, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``pages`` written as archives and read back: length, digest and kind of each record."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = write_archives(mark_revisits(pages, "page_id", "html"), new_folder(spark, "warc"))
    return (
        read_chunks(archives)
        .filter("is_last")
        .select(
            page_of("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            page_of("refers_to").alias("refers_to"),
        )
    )
