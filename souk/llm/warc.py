"""Web archives (WARC) written in deterministic shards, and read back.

Pages are dealt into shards by ranges of their id, chosen from a histogram of payload bytes,
so the same pages always give the same files, whatever the cluster looks like. A task writes a
shard in order of id, starts a new file when the compressed size is reached, and gives each
file its final name only once it is complete. The manifest lists the files of finished tasks;
readers follow it, so what a lost executor left behind is never read.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_BYTES = 32_000_000
FILE_BYTES = 8_000_000
SMALLEST_REVISIT = 100
BINS = 1 << 16
CAPTURED = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "_manifest"
_MANIFEST_ROW = "file string, shard long, records long, bytes long, sha256 string"
_RECORD_ROW = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; one without a scheme is on a mount all machines share."""
    return fs.FileSystem.from_uri(folder if "://" in folder else os.path.abspath(folder))


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One archive record as a gzip member of its own; a revisit has headers but no payload."""
    body = b"" if refers_to is not None else payload
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload) + body
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id, digest)}",
        f"WARC-Date: {CAPTURED}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page_id is not None:
        headers.append(f"X-Page-ID: {page_id}")
    if url is not None:
        # Blanks and control characters would break the header.
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f-\xa0]", lambda m: quote(m[0]), url))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {record_id(refers_to, digest)}", f"X-Refers-To-Page-ID: {refers_to}", f"WARC-Profile: {PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


class _ShardFile:
    """A file under a temporary name, renamed when it is complete."""

    def __init__(self, folder: str, shard: int, number: int):
        self.system, self.folder = _file_system(folder)
        self.name, self.shard = f"shard-{shard:08d}-{number:04d}.warc.gz", shard
        self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
        self.stream = self.system.open_output_stream(self.temporary, compression=None)
        self.records, self.bytes, self.digest = 0, 0, hashlib.sha256()

    def add(self, data: bytes) -> None:
        self.stream.write(data)
        self.digest.update(data)
        self.records += 1
        self.bytes += len(data)

    def commit(self) -> tuple:
        self.stream.close()
        self.system.move(self.temporary, f"{self.folder}/{self.name}")
        return self.name, self.shard, self.records, self.bytes, self.digest.hexdigest()


def _write_shards(folder: str, file_bytes: int):
    """Rows come by shard and page, the notes on what a page repeats before the page itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, number, noted, notes = None, 0, None, {}
        for batch in batches:
            done = []
            for row in range(batch.num_rows):
                shard, page_id, is_page, url, html, digest, refers_to = (column[row].as_py() for column in batch.columns)
                if noted != (shard, page_id):
                    noted, notes = (shard, page_id), {}
                if not is_page:
                    notes[digest] = refers_to
                    continue
                if file and (file.shard != shard or file.bytes >= file_bytes):
                    number = number + 1 if file.shard == shard else 0
                    done.append(file.commit())
                    file = None
                file = file or _ShardFile(folder, shard, number)
                payload = (html or "").encode()
                digest = hashlib.sha256(payload).hexdigest()
                file.add(record(page_id, url, payload, digest, notes.get(digest)))
            if done:
                yield _batch(done, _MANIFEST_ROW)
        if file:
            yield _batch([file.commit()], _MANIFEST_ROW)

    return run


_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(field.split() for field in schema.split(", ")))
    return pa.record_batch([pa.array(c, _ARROW[t]) for c, t in zip(zip(*rows), types)], names=list(names))


def with_shard(pages: DataFrame, size: str, shard_bytes: int) -> DataFrame:
    """Adds ``shard``: consecutive ranges of ``page_id`` of about ``shard_bytes`` each.

    Cuts come from a histogram with at most 65,536 bins of ids, the only thing collected. Where
    most ids crowd into one bin its shard is longer; it is still written as a stream.
    """
    low, high = pages.agg(F.min("page_id"), F.max("page_id")).first()
    low, width = low or 0, ((high or 0) - (low or 0)) // BINS + 1
    bin_of = F.coalesce(F.floor((F.col("page_id") - F.lit(low)) / F.lit(width)), F.lit(-1)).cast("long")
    histogram = pages.groupBy(bin_of.alias("bin")).agg(F.sum(size).alias("n")).orderBy("bin").collect()
    total, bins = 0, []
    for row in histogram:
        bins.append((row["bin"], total // shard_bytes))
        total += row["n"]
    table = pages.sparkSession.createDataFrame(bins, "bin long, shard long")
    return pages.withColumn("bin", bin_of).join(F.broadcast(table), "bin").drop("bin")


def write_archives(
    pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Writes a record per row of ``pages`` (``page_id, url, html``) and returns the manifest.

    Of pages with equal payloads of 100 bytes or more the one with the smallest ``page_id`` is
    a response and the others are revisits of it. A NULL ``html`` is an empty payload, a NULL
    ``url`` or ``page_id`` is left out of the headers, and repeated rows give repeated records.
    ``folder`` must be new, and every executor must reach it. Payloads are shuffled once.
    """
    system, path = _file_system(folder)
    system.create_dir(path, recursive=True)
    body = F.coalesce("html", F.lit(""))
    sized = pages.select(F.col("page_id").cast("long"), "url", "html", F.octet_length(body).cast("long").alias("size"))
    dealt = with_shard(sized, "size", shard_bytes)
    narrow = dealt.where(F.col("size") >= SMALLEST_REVISIT).select("shard", "page_id", F.sha2(body, 256).alias("digest"))
    first = narrow.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    notes = narrow.join(first.hint("merge"), "digest").where("refers_to IS NOT NULL AND NOT page_id <=> refers_to")
    nothing = F.lit(None).cast("string")
    rows = notes.select(
        "shard", "page_id", F.lit(0).alias("is_page"), nothing.alias("url"), nothing.alias("html"), "digest", "refers_to"
    ).unionByName(dealt.select(
        "shard", "page_id", F.lit(1).alias("is_page"), "url", "html", nothing.alias("digest"),
        F.lit(None).cast("long").alias("refers_to"),
    ))
    written = (
        rows.repartition("shard").sortWithinPartitions("shard", "page_id", "is_page", "url", "html")
        .mapInArrow(_write_shards(folder, file_bytes), _MANIFEST_ROW)
    )
    written.write.parquet(f"{folder}/{MANIFEST}")
    return pages.sparkSession.read.schema(_MANIFEST_ROW).parquet(f"{folder}/{MANIFEST}")


def parse_records(stream) -> Iterator[tuple]:
    """Records of an uncompressed archive stream; a payload that does not fit its digest fails."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        http, _, payload = stream.read(int(headers["content-length"])).partition(b"\r\n\r\n")
        size = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
        digest = headers["warc-payload-digest"].removeprefix("sha256:")
        revisit = headers["warc-type"] == "revisit"
        if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"damaged payload in record {headers['warc-record-id']}")
        number = {k: int(headers[k]) if k in headers else None for k in ("x-page-id", "x-refers-to-page-id")}
        yield (number["x-page-id"], headers.get("warc-target-uri"), None if revisit else payload, size, digest,
               headers["warc-type"], number["x-refers-to-page-id"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of the archives that the manifest of ``folder`` lists.

    ``page_id, url, payload`` (NULL for revisits)``, payload_bytes, payload_digest`` (both of the
    full payload)``, record_type, refers_to``.
    """
    manifest = spark.read.schema(_MANIFEST_ROW).parquet(f"{folder}/{MANIFEST}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with system.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for row in parse_records(stream):
                        rows.append(row)
                        held += len(row[2] or b"") + 200
                        if held > 8_000_000:
                            yield _batch(rows, _RECORD_ROW)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows, _RECORD_ROW)

    files = max(1, manifest.count())
    return manifest.select("file").repartition(files, "file").mapInArrow(run, _RECORD_ROW)
