import gzip
import hashlib
import zlib

from claimlake.llm import warc

DATE = "2025-01-01T00:00:00Z"


def _record(i, text):
    return warc.build("response", i, f"http://h.example/{i}", text, hashlib.sha1(text).hexdigest(), None, DATE)


def _found(data):
    return [x[2].payload if isinstance(x[2], warc.Record) else (x[0], x[1]) for x in warc.salvage(data)]


def test_damage_costs_only_the_records_it_hits():
    # Archives that the test damages on purpose.
    texts = [b"page %d " % i * 50 for i in range(5)]
    for whole in ([_record(i, t) for i, t in enumerate(texts)], [zlib.compress(_record(i, t), 6, 31) for i, t in enumerate(texts)]):
        ends = [sum(map(len, whole[:k])) for k in range(6)]
        data = b"".join(whole)
        assert _found(data) == texts
        assert _found(b"\0".join(whole) + b"\0") == texts
        bad = bytearray(data)
        bad[ends[2] - 30] ^= 0xFF
        assert _found(bytes(bad)) == [texts[0], (ends[1], ends[2]), *texts[2:]]
        assert _found(data[:ends[2]] + b"junk WARC/1.1 \x1f\x8b\x08" + data[ends[2]:]) == [*texts[:2], (ends[2], ends[2] + 17), *texts[2:]]
        assert _found(data[:-9]) == [*texts[:4], (ends[4], len(data) - 9)]
        assert _found(data[1:]) == [(0, ends[1] - 1), *texts[1:]]
    assert _found(b"") == [] and _found(b"nothing") == [(0, 7)]


def test_pages_come_back(spark, tmp_path):
    big = "é<p>" * 400
    pages = [(1, "http://a.example/x y\n", big, 0), (2, None, big, 0), (9, "u", big, 0), (3, "u", "small", 0), (4, "u", "small", 0),
             (5, "u", None, 0), (6, "u", "WARC/1.1\r\nContent-Length: 3\r\n\r\n" * 60, 0), (7, "u", "x" * 300_000, 0), (None, "u", "no id", 0)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, digest int")
    warc.write(df.repartition(2), f"{tmp_path}/w", per_file=3)
    rows = warc.read(spark, f"{tmp_path}/w").collect()
    assert all(r.error is None for r in rows)
    found = {r.page_id: r for r in rows}
    assert len(rows) == len(pages)
    for page, _, html, _ in pages:
        data, r = (html or "").encode(), found[page]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = page in (1, 2)
        assert (r.record_type, r.refers_to) == (("revisit", 9) if revisit else ("response", None))
        assert r.payload == (None if revisit else data)
    assert found[1].url == "http://a.example/x%20y%0A"
    for file in tmp_path.glob("w/part*"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_empty_table(spark):
    assert warc.round_trip(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
