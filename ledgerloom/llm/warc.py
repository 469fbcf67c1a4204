"""WARC archives as a table of chunks.

A record is not a row but a run of rows: record identifier, chunk number, a
chunk of bounded size, and the SHA-256 of the payload up to and including that
chunk.  Writing and reading stream such rows, so no task has to hold a record,
however large its payload is.

Every writing task makes its own file, under a name that no other attempt uses,
and reports it in a manifest row.  Only files in the manifest count, so an
attempt that was lost or repeated leaves no records behind.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from gzip import GzipFile
from io import BufferedReader
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import splittable_join
from ledgerloom.session import work_dir
from ledgerloom.sources.tables import read_table

CHUNK_BYTES = 1 << 20
FILE_BYTES = 1 << 30  # payload after which a task begins its next file
MIN_REVISIT_BYTES = 100
CHUNKS = "record_id long, record_type string, target_uri string, refers_to long, payload_bytes long, " \
         "payload_digest string, chunk_no long, chunk binary"
READ = CHUNKS + ", running_digest string, last boolean, record_uri string, refers_to_uri string, recorded_at string, http_head string"
OWN_ID = "urn:record:"


def _store(url: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(url if "://" in url or url.startswith("file:") else "file://" + url)


def record_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES,
                  min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Turn (page_id, url, html) into chunk rows, in order within each record.

    Of equal payloads of at least ``min_revisit_bytes`` the page with the smallest
    page_id becomes the response and the others become revisits of it, which
    carry no payload.  NULL html is an empty payload, NULL url an empty target.  A
    page without a page_id, and each row that repeats the smallest, is a response.
    """
    page = pages.select(F.col("page_id").cast("long").alias("record_id"), F.coalesce("url", F.lit("")).alias("target_uri"),
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    digests = page.select("record_id", F.length("payload").cast("long").alias("payload_bytes"),
                          F.sha2("payload", 256).alias("payload_digest"))
    first = (digests.filter(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest")
             .agg(F.min("record_id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    page = page.withColumn("payload_bytes", F.length("payload").cast("long")) \
        .withColumn("payload_digest", F.sha2("payload", 256))
    marked = splittable_join(page, first, "payload_digest", "left")
    again = F.coalesce(F.col("first_id") < F.col("record_id"), F.lit(False))
    marked = marked.select("record_id", F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
                           F.when(again, F.col("first_id")).alias("refers_to"), "payload_bytes", "payload_digest",
                           F.when(again, F.lit(b"")).otherwise(F.col("payload")).alias("payload"))
    last = F.greatest(F.ceil(F.length("payload") / F.lit(chunk_bytes)) - 1, F.lit(0)).cast("long")
    size = F.lit(chunk_bytes)
    return (marked.withColumn("chunk_no", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .withColumn("chunk", F.substring("payload", (F.col("chunk_no") * size + 1).cast("int"), size)).drop("payload"))


def _urn(record_id: int | None) -> str:
    return f"<{OWN_ID}{'' if record_id is None else record_id}>"


def _head(row: dict, length: int) -> bytes:
    fields = {"WARC-Type": row["record_type"], "WARC-Record-ID": _urn(row["record_id"]),
              "WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
              # A line break in a target would end its header line.
              "WARC-Target-URI": row["target_uri"].replace("\r", "%0D").replace("\n", "%0A"),
              "WARC-Payload-Digest": f"sha256:{row['payload_digest']}", "Payload-Length": row["payload_bytes"],
              "Content-Type": "text/html; charset=utf-8", "Content-Length": length}
    if row["refers_to"] is not None:
        fields |= {"WARC-Refers-To": _urn(row["refers_to"]),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode()


def _writer(folder: str, file_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        out = member = None
        name, records, written = "", 0, 0

        def closed() -> pa.RecordBatch:
            member.write(b"\r\n\r\n")
            member.close()
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records], pa.int64())], ["path", "records"])

        for batch in batches:
            for index in range(batch.num_rows):
                row = {c: batch.column(c)[index].as_py() for c in batch.schema.names if c != "chunk"}
                if row["chunk_no"] == 0:
                    if out is not None and written >= file_bytes:
                        yield closed()
                        out = None
                    if out is None:
                        name, records, written = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                        out = store.open_output_stream(f"{root}/{name.rpartition('/')[2]}", compression=None)
                    else:
                        member.write(b"\r\n\r\n")
                        member.close()
                    member = GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0)  # one member for each record
                    member.write(_head(row, row["payload_bytes"] if row["record_type"] == "response" else 0))
                    records += 1
                chunk = batch.column("chunk")[index].as_buffer()
                member.write(chunk)
                written += chunk.size
        if out is not None:
            yield closed()
    return write


def write_warc(chunks: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write chunk rows as ``.warc.gz`` files below ``folder``; return the manifest (path, records).

    The rows of a record must follow each other in one partition, as
    ``record_chunks`` gives them.  An empty table writes no file.
    """
    return chunks.mapInArrow(_writer(folder, file_bytes), "path string, records long").checkpoint()


def _fields(stream: BinaryIO) -> dict[str, str]:
    """Header lines up to the blank one, by lower-cased name; a line that begins with white space continues the one before."""
    fields, name = {}, ""
    while (line := stream.readline()).strip():
        text = line.decode("utf-8", "replace")
        if text[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _http_head(stream: BinaryIO, length: int) -> tuple[str, int]:
    """The status or request line and headers of an HTTP message of ``length`` bytes, and their size with the blank line."""
    lines, size = [], 0
    while size < length and (line := stream.readline(length - size)):
        size += len(line)
        if not line.strip():
            break
        lines.append(line.decode("utf-8", "replace").rstrip("\r\n"))
    return "\n".join(lines), size


def _records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """The chunk rows of an archive, one after the other."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        fields = _fields(stream)
        uris = [fields[key].strip("<>") if key in fields else None for key in ("warc-record-id", "warc-refers-to")]
        record_id, refers_to = (int(own) if uri and uri.startswith(OWN_ID) and (own := uri.removeprefix(OWN_ID)) else None for uri in uris)
        left, chunk_no, digest, head = int(fields["content-length"]), 0, hashlib.sha256(), None
        if fields.get("content-type", "").lower().startswith("application/http"):
            head, size = _http_head(stream, left)
            left -= size
        stored = None if fields["warc-type"] == "revisit" else left
        row = {"record_id": record_id, "record_type": fields["warc-type"], "target_uri": fields.get("warc-target-uri", "").strip("<>"),
               "refers_to": refers_to, "payload_bytes": int(fields["payload-length"]) if "payload-length" in fields else stored,
               "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
               "record_uri": uris[0], "refers_to_uri": uris[1], "recorded_at": fields.get("warc-date"), "http_head": head}
        while left or not chunk_no:
            chunk = stream.read(min(left, chunk_bytes)) if left else b""
            if left and not chunk:
                raise ValueError(f"record {uris[0]} ends early")
            left -= len(chunk)
            digest.update(chunk)
            yield row | {"chunk_no": chunk_no, "chunk": chunk, "running_digest": digest.hexdigest(), "last": not left}
            chunk_no += 1


def _reader(chunk_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("target_uri", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("chunk_no", pa.int64()), ("chunk", pa.binary()), ("running_digest", pa.string()),
                        ("last", pa.bool_()), ("record_uri", pa.string()), ("refers_to_uri", pa.string()),
                        ("recorded_at", pa.string()), ("http_head", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, name = _store(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None, buffer_size=1 << 20) as raw:
                for row in _records(GzipFile(fileobj=raw, mode="rb") if name.endswith(".gz") else BufferedReader(raw), chunk_bytes):
                    rows.append(row)
                    size += len(row["chunk"]) + 500
                    if size >= 4 * chunk_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
    return read


def read_warc(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archives named in ``files`` (path) as chunk rows with running digests.

    ``last`` marks a record's final chunk, whose running digest is that of the
    whole stored payload; a record without payload has one empty chunk.

    Archives of other writers, compressed record by record or not at all, are read too.  Their
    identifiers are in ``record_uri`` and ``refers_to_uri``, while ``record_id`` and ``refers_to`` are NULL.
    Of an HTTP message the first line and the headers are in ``http_head`` and the body is the
    payload, as it was stored.  ``payload_digest`` is what the record states, with its
    algorithm unless that is SHA-256; ``payload_bytes`` of a revisit is NULL where the record doesn't state it.
    """
    return files.select("path").mapInArrow(_reader(chunk_bytes), READ)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole ``pages`` table below the work folder, read it back, and list its records.

    A response's digest is the one computed while reading; a revisit, which has no
    payload of its own, names that of the response it refers to.
    """
    folder = f"{work_dir(spark)}/warc-{uuid.uuid4().hex}"
    stored = read_warc(write_warc(record_chunks(read_table(spark, root, "pages")), folder)).filter("last")
    whole = F.when(F.col("record_type") == "response", F.col("running_digest")).otherwise(F.col("payload_digest"))
    return stored.select(F.col("record_id").alias("page_id"), "payload_bytes", whole.alias("payload_digest"),
                         "record_type", "refers_to")
