"""Web pages as WARC archives: write captures, read records, put captures together again.

A capture is three records: the request, the response (or a revisit, when an
equal payload is stored elsewhere) and metadata. Request and metadata name the
response in WARC-Concurrent-To, or the response names them. Records are written
and read one by one and may come back in any order and from any file; those
identifiers bring them together in one nested row per capture, also where the
response is missing.

A null payload counts as empty. Of equal payloads of some length, the page with
the largest id keeps the response; rows that repeat this page are responses as
well. A null page id is never the largest. An empty table gives no archive.
"""

from __future__ import annotations

import base64
import hashlib
import gzip
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groupaudit.llm.shared_files import new_file, open_input, open_output
from groupaudit.session import new_output_path

#: Shorter payloads are always stored; a revisit record would save nothing.
LEAST_SHARED_BYTES = 1_000

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = "record_id string, concurrent_to string, type string, target_uri string, date string, payload_digest string, payload_bytes long, payload binary, fields map<string,string>"


def record(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member of its own, so that archives can be read from any record on."""
    lines = [f"WARC-Type: {kind}"]
    # Header values stay on their line whatever the table holds.
    lines += [f"{k}: {v.replace(chr(13), '%0D').replace(chr(10), '%0A')}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode()
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def read_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive, compressed or not."""
    packed = source.read(2) == b"\x1f\x8b"
    source.seek(0)
    stream = gzip.GzipFile(fileobj=source) if packed else source
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def http_message(block: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and body of an HTTP message."""
    head, _, body = block.partition(b"\r\n\r\n")
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, body


def with_roles(pages: DataFrame, id_column: str, url_column: str, payload_column: str) -> DataFrame:
    """The pages with ``digest`` and ``keeper``: the page that a payload is stored with, if others share it.

    ``keeper`` is a struct of the page's ``id``, the number of rows that repeat it
    (``times``) and its ``url``.
    """
    spark = pages.sparkSession
    folder = new_output_path(spark, "warc-copies")
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    rows = pages.withColumn("__payload", payload).withColumn("digest", F.sha1("__payload"))
    sizes = rows.filter(F.octet_length("__payload") >= LEAST_SHARED_BYTES).select("digest", F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    same = sizes.groupBy("digest", "id").agg(F.count("*").alias("times"), F.min("url").alias("url"))
    # Only payloads that occur again matter; written first, a short list is broadcast by its known size.
    shared = same.groupBy("digest").agg(F.max(F.struct("id", "times", "url")).alias("keeper"), F.sum("times").alias("n")).filter("n > 1").drop("n")
    shared.write.parquet(folder)
    return rows.join(spark.read.schema(shared.schema).parquet(folder), "digest", "left")


def write_archives(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", folder: str | None = None) -> DataFrame:
    """Write all pages to archives; gives ``path`` and ``n_captures`` of each file.

    ``folder`` defaults to a new one in the shared work folder.
    """
    spark = pages.sparkSession
    folder = folder or new_output_path(spark, "warc")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = with_roles(pages.select(id_column, url_column, payload_column), id_column, url_column, payload_column)
    keeper = F.struct(F.col("keeper.id").cast("string").alias("id"), "keeper.times", "keeper.url")
    rows = rows.select(F.col(id_column).cast("string").alias("id"), F.col(url_column).alias("url"), "__payload", "digest", F.when(F.col("keeper.id").isNotNull(), keeper).alias("keeper"))
    run_id = uuid.uuid4()

    def capture(page: str | None, url: str | None, payload: bytes, digest: str, keeper: dict | None) -> bytes:
        # Revisits name the response they refer to, so its identifier follows from the page; that of a page stored twice could not.
        known = f"<urn:uuid:{uuid.uuid5(run_id, digest + keeper['id'])}>" if keeper and keeper["times"] == 1 else None
        refers_to = keeper["id"] if keeper and keeper["id"] != page else None
        response = known if known and refers_to is None else f"<urn:uuid:{uuid.uuid4()}>"
        common = {"WARC-Target-URI": url, "WARC-Date": date}
        stored = {"WARC-Record-ID": response, **common, "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        http = {"Content-Type": "application/http; msgtype=response"}
        main = record("response", stored | http, head + payload) if refers_to is None else record("revisit", stored | {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": known, "WARC-Refers-To-Target-URI": keeper["url"], "WARC-Refers-To-Date": date} | http, head)
        belongs = lambda: {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Concurrent-To": response, **common}
        request = record("request", belongs() | {"Content-Type": "application/http; msgtype=request"}, b"GET / HTTP/1.1\r\n\r\n")
        fields = "".join(f"{k}: {v}\r\n" for k, v in (("page-id", page), ("refers-to-page", refers_to)) if v is not None)
        return request + main + record("metadata", belongs() | {"Content-Type": "application/warc-fields"}, fields.encode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = path = None
        written = 0
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    path = new_file(folder, TaskContext.get().partitionId(), ".warc.gz")
                    out = open_output(path)
                out.write(capture(*(column[i].as_py() for column in batch.columns)))
                written += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_captures": [written]})

    # Written at once: reading the list again must not write the archives again.
    rows.mapInArrow(run, "path string, n_captures long").write.parquet(f"{folder}/files")
    return spark.read.schema("path string, n_captures long").parquet(f"{folder}/files")


def archive_records(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives in ``files`` (column ``path``), with the columns of ``RECORD_SCHEMA``.

    The digest is bare lower-case hex. Responses are measured and hashed (SHA-1) from
    their payload as it is read, whatever their header says, so damage shows; revisits
    tell the size and digest of the full payload.
    """
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
    kinds = [pa.string()] * 6 + [pa.int64(), pa.binary(), pa.map_(pa.string(), pa.string())]

    def row(headers: dict[str, str], block: bytes) -> tuple:
        kind = headers.get("warc-type")
        digest, size, payload, fields = None, None, None, None
        if kind in ("response", "revisit"):
            http, body = http_message(block)
            size = len(body) if kind == "response" else int(http.get("content-length", 0))
            payload = body if with_payload and kind == "response" else None
            name, _, value = headers.get("warc-payload-digest", "").partition(":")
            if kind == "response":
                digest = hashlib.sha1(body).hexdigest()
            else:
                digest = base64.b32decode(value).hex() if name == "sha1" and len(value) == 32 else value.lower() or None
        elif kind == "metadata":
            pairs = (line.partition(":") for line in block.decode("utf-8", "replace").splitlines() if line)
            fields = [(k.strip(), v.strip()) for k, _, v in pairs]
        return (*(headers.get(h) for h in ("warc-record-id", "warc-concurrent-to", "warc-type", "warc-target-uri", "warc-date")), digest, size, payload, fields)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with open_input(path) as source:
                    for headers, block in read_records(source):
                        rows.append(row(headers, block))
                        held += len(block) if with_payload else 0
                        if len(rows) == 2_000 or held > 8_000_000:
                            yield table(rows)
                            rows, held = [], 0
                if rows:
                    yield table(rows)

    tasks = max(1, files.sparkSession.sparkContext.defaultParallelism * 4)
    return files.select("path").repartition(tasks, "path").mapInArrow(run, RECORD_SCHEMA)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``response``, ``request`` and ``metadata``, each a record or null.

    The records are written once, so archives are read once. Each record then goes
    to its capture: that of the response it names, of the response that names it, or
    of the response that names the same record. Records that name none and that
    none names are captures of their own; of several requests of one capture, that
    with the least identifier is kept.
    """
    folder = new_output_path(records.sparkSession, "warc-records")
    records.write.parquet(folder)
    records = records.sparkSession.read.schema(records.schema).parquet(folder)
    is_response = F.col("type").isin("response", "revisit")
    named = F.coalesce("concurrent_to", "record_id")
    rows = records.select(F.when(is_response, F.col("record_id")).otherwise(named).alias("capture"), F.struct(*records.columns).alias("record"))
    naming = records.filter(is_response & F.col("concurrent_to").isNotNull())
    if not naming.isEmpty():
        # As many rows as such responses, so never a broadcast.
        naming = naming.groupBy(F.col("concurrent_to").alias("capture")).agg(F.min("record_id").alias("response_id"))
        rows = rows.join(naming.hint("merge"), "capture", "left").withColumn("capture", F.coalesce("response_id", "capture"))

    def one(name: str, *kinds: str) -> Column:
        return F.min_by("record", F.when(F.col("record.type").isin(*kinds), F.col("record.record_id"))).alias(name)

    return rows.groupBy("capture").agg(one("response", "response", "revisit"), one("request", "request"), one("metadata", "metadata")).drop("capture")
