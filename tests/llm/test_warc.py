import gzip
import hashlib

from made_up import sentence
from pyarrow import fs

from churnlake.llm.warc import index_archives, read_records, with_revisits, write_archives

SCHEMA = "page_id long, url string, html string, payload string, digest int"


def test_pages_come_back_as_they_were(spark):
    body = f"<p>{sentence(1)}</p>"
    pages = [(1, "http://a.example/é?x=1 2", body), (2, None, body), (3, "http://b.example/\r\nX: y", "short"),
             (4, "u", "short"), (5, "u", None), (6, "u", ""), (7, "u", body), (8, "u", "a\r\n\r\nb" * 99),
             (9, "u", "漢" * 400_000)]
    table = spark.createDataFrame([(*p, "x", 1) for p in pages], SCHEMA).repartition(3)
    files = write_archives(with_revisits(table), file_bytes=2000)
    index = index_archives(files)
    assert index.count() == len(pages)
    found = {r.page_id: r for r in read_records(index, range_bytes=5000, max_gap=10).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first = 1 if html == body else page_id
        r = found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if first == page_id else ("revisit", first))
        assert r.payload == (payload if first == page_id else None)


def test_index_points_to_single_records(spark):
    table = spark.createDataFrame([(i, f"http://h.example/{i}", sentence(i), "x", 1) for i in range(30)], SCHEMA)
    index = index_archives(write_archives(with_revisits(table))).collect()
    for row in index:
        store, path = fs.FileSystem.from_uri(row.file)
        with store.open_input_file(path) as source:
            record = gzip.decompress(source.read_at(row.length, row.offset))
        assert record.startswith(b"WARC/1.1\r\n") and f"WARC-Target-URI: {row.url}\r\n".encode() in record
        assert hashlib.sha256(sentence(int(row.url.rpartition("/")[2])).encode()).hexdigest() == row.digest


def test_no_pages(spark):
    files = write_archives(with_revisits(spark.createDataFrame([], SCHEMA)))
    assert read_records(index_archives(files)).count() == 0
