"""Archives survive the round trip, and damage is noticed."""

import io

import pytest

from tablecraft.llm import warc


def test_round_trip_with_repeated_and_odd_pages(spark, scratch):
    page = "<p>" + "made up text " * 50
    rows = [(i, f"http://a.example/{i}", f"{page}{i % 7}") for i in range(60)]
    rows += [(100, None, None), (101, "http://a.example/x\r\nEvil: 1", ""), (None, "http://b.example/é", f"{page}0")]
    rows += [(102, "u", "é" * 70_000), (103, "u", "only once"), (103, "u", "only once"), (None, None, "no id")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string")
    archives = warc.write_archives(pages, f"{scratch}/archives")
    found = warc.read_archives(archives, payloads=True).collect()
    assert len(found) == len(rows) == archives.groupBy().sum("n_records").first()[0]

    last = {}
    for page_id, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if page_id is None else page_id)
    expected = []
    for page_id, _, html in rows:
        data, first = (html or "").encode(), last[html or ""]
        revisit = first >= 0 and first != page_id
        expected.append((page_id, len(data), warc.payload_digest(data), "revisit" if revisit else "response", first if revisit else None))
    keys = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted((tuple(r[k] for k in keys) for r in found), key=str) == sorted(expected, key=str)
    stored = {bytes(r["payload"]).decode() for r in found if r["record_type"] == "response"}
    assert stored == set(last)


def archive(records):
    out = io.BytesIO()
    compressor = warc.write_archive_head(out, [b"some text %d that repeats a little" % i * 20 for i in range(50)])
    for record in records:
        out.write(compressor.compress(record))
    return out.getvalue()


def test_reader_streams_large_records(monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 64)
    records = [warc.build_record(i, "http://a.example", b"<p>%d" % i * n, None, False) for i, n in enumerate((0, 1, 9_000))]
    assert list(warc.read_records(io.BytesIO(archive(records)))) == records


def test_damage_is_noticed():
    record = warc.build_record(1, "http://a.example", b"text", None, False)
    data = archive([record])
    with pytest.raises(ValueError, match="ends within a record"):
        list(warc.read_records(io.BytesIO(data[:-3])))
    for damaged in (record[:-1], record.replace(b"WARC/1.1", b"HTTP/1.1"), record.replace(b"WARC-Date", b"Date")):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)
    with pytest.raises(ValueError, match="payload"):
        warc.describe_record(record.replace(b"text\r\n\r\n", b"tixt\r\n\r\n"))


def foreign_record(kind, block, **more):
    """A made-up record as other programs write them."""
    names = {"WARC-Type": kind, "warc-record-id": "<urn:x>", "WARC-DATE": "2024-01-01T00:00:00Z", "Content-length": len(block)}
    lines = "".join(f"{n.replace('_', '-')}:{v}\r\n" for n, v in (names | more).items())
    return f"WARC/1.0\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def test_archives_of_other_programs(spark, scratch):
    http, body = {"Content_Type": "application/http; msgtype=response"}, b"<p>made up</p>"
    chunks = b"4;x=1\r\n" + body[:4] + b"\r\nA\r\n" + body[4:] + b"\r\n0\r\n\r\n"
    chunked = b"HTTP/1.1 200\r\ntransfer-encoding: Chunked\r\n\r\n"
    sha1 = lambda data: f"sha1:{warc.payload_digest(data)}"
    records = [
        foreign_record("warcinfo", b"software: made up\r\n", Content_Type="application/warc-fields"),
        foreign_record("request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", **http, WARC_Target_URI="<http://a.example/>"),
        foreign_record("response", chunked + chunks, **http),
        foreign_record("response", chunked + chunks, **http, WARC_Payload_Digest=sha1(chunks)),
        foreign_record("response", chunked + body, **http, WARC_Payload_Digest=sha1(body)),  # joined by the writer
        foreign_record("response", b"HTTP/1.0 200 OK\r\nSERVER:x\r\n\r\n" + body, **http),
        foreign_record("metadata", b"", Content_Type="application/warc-fields"),
    ]
    path = f"{scratch}/other.warc.zst"
    with open(path, "wb") as out:
        out.write(b"".join(map(warc.zstandard.ZstdCompressor().compress, records)))
    found = warc.read_archives(spark.createDataFrame([(f"file://{path}",)], "archive string"), payloads=True).collect()
    assert [r.record_type for r in found] == ["warcinfo", "request", *["response"] * 4, "metadata"]
    assert found[1].url == "http://a.example/" and found[1].payload == b""
    responses = {(bytes(r.payload), r.payload_bytes, r.payload_digest, r.page_id) for r in found[2:6]}
    assert responses == {(body, len(body), warc.payload_digest(body), None)}
    with pytest.raises(ValueError, match="damaged"):
        warc.describe_record(foreign_record("response", chunked + chunks, **http, WARC_Payload_Digest=sha1(b"other")))


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, f"{scratch}/none")).count() == 0
