"""Web archives: writing pages as WARC records, reading archives back, and assembling one row per capture.

A capture is a transaction of up to three records: the request, the response (or a revisit, which stands for a
response with an equal payload stored elsewhere) and metadata. The others name the response in WARC-Concurrent-To.
Archives are written and read through Spark, so they can lie on any storage it knows.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.batches import written

CRLF = "\r\n"
RECORD = ("record_id string, type string, target_uri string, concurrent_to string, refers_to string, "
          "payload_digest string, payload_bytes bigint, payload binary")
CHUNK = 1 << 20


def _record(kind: Column | str, record_id: Column, block: Column, content_type: str, *fields: Column) -> Column:
    """One record without the blank lines that end it. Fields that are null are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")),
             *fields, F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), block)


def write_archives(pages: DataFrame, path: str, *, key: str = "page_id", url: str = "url", body: str = "html",
                   captured_at: str = "2000-01-01T00:00:00Z", least_revisit: int = 100, pages_per_file: int = 5000) -> None:
    """Write each page as request, response and metadata records into gzipped archives under ``path``.

    Of pages with equal payloads of ``least_revisit`` bytes or more, the one with the smallest key is stored; the
    others become revisits of it. A null body is an empty payload. White space and control characters, which no
    header line may hold, are cut from URLs.
    """
    pages = pages.select(F.col(key).alias("key"), F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7f]", "").alias("url"),
                         F.coalesce(body, F.lit("")).alias("body")).withColumn("digest", F.sha2(F.encode("body", "utf-8"), 256))
    long = pages.where(F.octet_length("body") >= least_revisit).select("key", "digest")
    first = long.groupBy("digest").agg(F.min("key").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = written(long.join(first, "digest").where("key <> stored").select("key", "stored").distinct(), "revisits")
    pages = pages.join(revisits, "key", "left")

    def named(part: str, of: str = "key") -> Column:
        return F.concat(F.lit("urn:capture:"), F.col(of).cast("string"), F.lit(f":{part}"))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    shared = (field("WARC-Date", F.lit(captured_at)), field("WARC-Target-URI", F.col("url")))
    beside = field("WARC-Concurrent-To", F.concat(F.lit("<"), named("response"), F.lit(">")))
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.octet_length("body"), F.lit(CRLF * 2))
    again = F.col("stored").isNotNull()
    records = F.array(
        _record("request", named("request"), F.concat(F.lit("GET "), F.col("url"), F.lit(f" HTTP/1.1{CRLF * 2}")), "application/http;msgtype=request", *shared, beside),
        _record(F.when(again, "revisit").otherwise("response"), named("response"), F.concat(head, F.when(again, "").otherwise(F.col("body"))),
                "application/http;msgtype=response", *shared, field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
                field("WARC-Refers-To", F.concat(F.lit("<"), named("response", "stored"), F.lit(">")))),
        _record("metadata", named("metadata"), F.concat(F.lit("page: "), F.col("key").cast("string"), F.lit(CRLF)), "application/warc-fields", *shared, beside))
    lines = pages.where("key is not null").select(F.explode(records).alias("value"))
    lines.write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", 3 * pages_per_file).text(path)


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to a blank one, by lower-case name."""
    out = {}
    while (line := stream.readline().strip(b"\r\n")):
        name, _, value = line.partition(b":")
        out[name.decode("latin-1").strip().lower()] = value.decode("utf-8", "replace").strip()
    return out


def parse_records(data: bytes, with_payload: bool) -> Iterator[dict]:
    """Records of one archive, gzipped or not, in order. Payload digest and size of a response are measured."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(data))) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"no WARC record starts with {line[:40]!r}")
            continue
        head = _fields(stream)
        block = io.BytesIO(stream.read(int(head["content-length"])))
        row = {"record_id": head["warc-record-id"].strip("<>"), "type": head["warc-type"], "target_uri": head.get("warc-target-uri"),
               "payload_digest": head.get("warc-payload-digest", "").rpartition(":")[2] or None, "payload_bytes": None, "payload": None}
        row |= {name: value.strip("<>") if (value := head.get(f"warc-{name.replace('_', '-')}")) else None for name in ("concurrent_to", "refers_to")}
        if head.get("content-type", "").startswith("application/http"):
            block.readline()
            http = _fields(block)
            payload = block.read()
            row["payload_bytes"] = len(payload)
            if row["type"] == "revisit":  # its payload is stored with another record
                row["payload_bytes"] = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
            else:
                row["payload_digest"] = hashlib.sha256(payload).hexdigest()
                row["payload"] = payload if with_payload else None
        elif with_payload or row["type"] == "metadata":
            row["payload"] = block.read()
        yield row


def read_records(spark: SparkSession, path: str, *, with_payload: bool = True) -> DataFrame:
    """All records of the archives under ``path``; without payloads, only metadata keep theirs."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f, pa.int64() if f == "payload_bytes" else pa.binary() if f == "payload" else pa.string()) for f in
                            ("record_id", "type", "target_uri", "concurrent_to", "refers_to", "payload_digest", "payload_bytes", "payload")])
        for batch in batches:
            for data in batch.column(0):
                rows, size = [], 0
                for row in parse_records(data.as_py(), with_payload):
                    rows.append(row)
                    size += 200 + len(row["payload"] or b"")
                    if size > 8 * CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and the nested ``request``, ``response`` and ``metadata`` records.

    Records belong to the capture that they name in their concurrent-to field, or to their own. A part without a
    record is null; of several records of a kind, the one with the greatest identifier is taken, so a record that an
    archive repeats counts once.
    """
    parts = {"request": ("request",), "response": ("response", "revisit"), "metadata": ("metadata",)}
    row = F.struct("record_id", "type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload")
    wanted = records.where(F.col("type").isin(*[kind for kinds in parts.values() for kind in kinds]))
    return wanted.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        *[F.max(F.when(F.col("type").isin(*kinds), row)).alias(name) for name, kinds in parts.items()])
