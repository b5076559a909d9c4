"""Web captures as WARC archives: written, read back and assembled.

``write_archives`` writes a request, a response and a metadata record for every
page, each a gzip member of its own.  Of pages with the same large enough content
one keeps it; the others' records are revisits, which repeat its digest and name
its record.  ``read_records`` streams any archives, record by record.
``captures`` joins the records that belong together: records name others of their
capture in WARC-Concurrent-To fields, directly or through a third one, and one nested
row per capture holds them all.

Defined cases: a null page text is an empty payload; characters that can't stand
in a header are percent-encoded in URLs, and a null URL is left out.  Rows that
repeat a page id and its content are one capture; records whose response is
missing make a capture without one.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.components import connected_components
from tripstar.llm.storage import WholeFile, file_system, stored

LEVEL = 4  # of compression
BATCH_BYTES = 8 << 20
FIELDS = {
    "WARC-Type": "record_type",
    "WARC-Record-ID": "record_id",
    "WARC-Concurrent-To": "concurrent_to",
    "WARC-Refers-To": "refers_to",
    "WARC-Target-URI": "url",
    "WARC-Date": "date",
    "WARC-Payload-Digest": "digest",
}
RECORD = ", ".join(f"{name} {'array<string>' if name == 'concurrent_to' else 'string'}" for name in FIELDS.values())
RECORD += ", payload binary, payload_bytes long"


def _record_id(kind: str, page: int, digest: str) -> str:
    name = f"{kind} {page} {digest}".encode()
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha256(name).digest()[:16], version=4)}>"


def _record(kind: str, content_type: str, block: bytes, fields: dict[str, str | None]) -> bytes:
    lines = [f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    lines += [f"Content-Type: {content_type}", f"Content-Length: {len(block)}"]
    content = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    pack = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return pack.compress(content) + pack.flush()


def page_records(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """The three records of one page."""
    url = None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~")
    kind = "response" if refers_to is None else "revisit"
    record_id = _record_id("capture", page, digest)
    common = {"WARC-Date": date, "WARC-Target-URI": url}
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    answer = common | {"WARC-Record-ID": record_id, "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(digest)).decode()}
    if refers_to is not None:
        answer["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        answer["WARC-Refers-To"] = _record_id("capture", refers_to, digest)
        payload = b""
    try:
        parts = urlsplit(url or "")
        host, path = parts.netloc, (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    except ValueError:
        host, path = "", "/"
    asked = f"GET {path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    linked = common | {"WARC-Concurrent-To": record_id}
    return (
        _record("request", "application/http; msgtype=request", asked, linked | {"WARC-Record-ID": _record_id("request", page, digest)})
        + _record(kind, "application/http; msgtype=response", head + payload, answer)
        + _record("metadata", "application/warc-fields", f"page-id: {page}\r\n".encode(), linked | {"WARC-Record-ID": _record_id("metadata", page, digest)})
    )


def write_archives(
    pages: DataFrame, folder: str, *, date: str, revisit_bytes: int = 1000, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Write all pages with an id to ``folder``; returns the archives' paths.

    Of pages with equal content of ``revisit_bytes`` or more, the one with the
    largest id keeps it.
    """
    content = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    rows = pages.where(F.col(key).isNotNull())
    slim = rows.select(F.col(key).cast("long").alias("id"), F.sha1(content).alias("digest"), F.length(content).alias("size"))
    slim = slim.where(F.col("size") >= revisit_bytes)
    shared = slim.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("least")).where("least < refers_to")
    revisits = slim.join(shared, "digest").where("id < refers_to").select("id", "digest", "refers_to").distinct()
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"), content.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).join(revisits, ["id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz", None
        for batch in batches:
            file = file or WholeFile(path)
            columns = [batch.column(name).to_pylist() for name in ("id", "url", "payload", "digest", "refers_to")]
            for row in zip(*columns, strict=True):
                file.write(page_records(*row, date))
        if file:
            file.publish()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(rows.mapInArrow(write, "path string"), "archives")


def _records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of an archive, one at a time."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the blank lines between records
        fields, linked = {}, []
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
            if name.strip().lower() == "warc-concurrent-to":  # the one field that may be repeated
                linked.append(value.strip())
        payload = stream.read(int(fields.get("content-length") or 0))
        size = len(payload)
        if "application/http" in fields.get("content-type", ""):
            head, _, payload = payload.partition(b"\r\n\r\n")
            size = len(payload)
            if fields.get("warc-type") == "revisit":
                sizes = [x.split(b":")[1] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
                size = int(sizes[0]) if sizes else None
        row = {name: fields.get(field.lower()) for field, name in FIELDS.items()}
        if (row["digest"] or "").startswith("sha1:"):
            row["digest"] = b32decode(row["digest"][5:].upper()).hex()
        yield row | {"concurrent_to": linked, "payload": payload, "payload_bytes": size}


def read_records(archives: DataFrame) -> DataFrame:
    """All records of the archives whose paths are the rows of a one-column table.

    payload is the body of HTTP messages, else the record's whole block; digest
    is the SHA-1 that the record states, in hexadecimal.
    """
    text = [pa.field(name, pa.list_(pa.string()) if name == "concurrent_to" else pa.string()) for name in FIELDS.values()]
    kind = pa.schema([*text, pa.field("payload", pa.binary()), pa.field("payload_bytes", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            fs, name = file_system(path)
            with fs.open_input_stream(name, compression=None, buffer_size=1 << 20) as raw:
                stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if name.endswith(".gz") else io.BufferedReader(raw)
                for row in _records(stream):
                    rows.append(row)
                    size += len(row["payload"])
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, kind)

    paths = archives.select(archives.columns[0])
    return paths.repartition(max(1, paths.count()), paths.columns[0]).mapInArrow(read, RECORD)


def _renamed(records: DataFrame) -> DataFrame:
    """(node, component) for captures that go by several record ids, because records are linked in chains.

    Usually every record names the response, or is it, and there are none.
    """
    ids = stored(records.select("record_id", F.coalesce(F.get("concurrent_to", F.lit(0)), "record_id").alias("name"), "concurrent_to"), "record-ids")
    more = ids.where("size(concurrent_to) > 1").select("name", F.explode("concurrent_to").alias("other"))
    used = ids.where("name != record_id").select("name").union(more.select("other")).distinct().withColumnRenamed("name", "used")
    chained = ids.where("name != record_id").join(used, F.col("record_id") == F.col("used"), "left_semi")
    links = more.union(chained.select("name", "record_id")).where("name != other").distinct()
    return connected_components(links)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: capture_id, response, requests and metadata.

    ``response`` is the response or revisit record, whose id is the capture's, and the
    other two are lists; all have the columns of ``records``.  Records meet that are linked
    in any number of steps.
    """

    def those(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.struct(*records.columns))))

    kind = F.col("record_type")
    parts = records.where(kind.isin("request", "response", "revisit", "metadata"))
    parts = parts.withColumn("capture_name", F.coalesce(F.get("concurrent_to", F.lit(0)), "record_id"))
    parts = parts.join(_renamed(parts.select(records.columns)), F.col("capture_name") == F.col("node"), "left")
    parts = parts.groupBy(F.coalesce("component", "capture_name").alias("name")).agg(
        those(kind.isin("response", "revisit")).alias("responses"),
        those(kind == "request").alias("requests"),
        those(kind == "metadata").alias("metadata"),
    )
    response = F.get("responses", F.lit(0))
    return parts.select(F.coalesce(response["record_id"], "name").alias("capture_id"), response.alias("response"), "requests", "metadata")
