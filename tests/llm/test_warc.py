import hashlib
import os

from pyspark.sql import functions as F

from souk.llm.warc import read_archives, write_archives

PAGES = "page_id long, url string, html string"


def expected(rows):
    payloads = [(i, (html or "").encode()) for i, _, html in rows]
    first = {}
    for i, p in payloads:
        if i is not None and len(p) >= 100:
            first[p] = min(i, first.get(p, i))
    out = []
    for i, p in payloads:
        lead = first.get(p)
        revisit = lead is not None and lead != i
        out.append((i, len(p), hashlib.sha256(p).hexdigest(), "revisit" if revisit else "response", lead if revisit else None))
    return sorted(out, key=str)


def test_round_trip_and_same_files_again(spark, scratch):
    long = "<p>ä" + "x" * 200
    rows = [(i, f"http://a.example/{i}", f"<html>{i}</html>" * (i % 40)) for i in range(300)]
    rows += [(500, "http://b.example/ \r\nX: 1", long), (501, None, long), (400, "http://c.example", long), (502, "u", None),
             (503, "u", ""), (504, "u", "same short"), (505, "u", "same short"), (None, "u", long), (506, "u", "a"), (506, "u", "a"),
             (10**15, "far", "\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame(rows, PAGES).withColumn("shard", F.lit("clash"))
    digests = []
    for name, parts in (("one", 2), ("two", 7)):
        folder = os.path.join(scratch, name)
        manifest = write_archives(pages.repartition(parts), folder, shard_bytes=20_000, file_bytes=1_000)
        digests.append(sorted((r.file, r.sha256) for r in manifest.collect()))
        back = read_archives(spark, folder)
        columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        assert sorted((tuple(r) for r in back.select(columns).collect()), key=str) == expected(rows)
        texts = {r.page_id: bytes(r.payload).decode() for r in back.where("record_type = 'response'").collect()}
        assert all(texts[i] == (html or "") for i, _, html in rows if i in texts)
    assert digests[0] == digests[1] and len(digests[0]) > 5


def test_empty_table(spark, scratch):
    folder = os.path.join(scratch, "none")
    write_archives(spark.createDataFrame([], PAGES), folder)
    assert read_archives(spark, folder).count() == 0
