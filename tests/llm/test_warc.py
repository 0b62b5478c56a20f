"""Derived archive records: links, headers, digests and texts, from made-up responses."""

import gzip
import json
import zlib

from wattlake.llm import warc

PAGE = "<html><title>No</title><body><p>Café &amp; <b>bar</b><br>open<script>x</script><div title='a>b'>late</div>".encode("latin-1")


def response(number, body, http="", kind="response", digest=None):
    block = b"HTTP/1.1 200 OK\r\nServer: made-up\r\n" + http.encode() + b"\r\n" + body
    return warc.build([("WARC-Type", kind), ("WARC-Record-ID", f"<urn:test:{number}>"), ("WARC-Date", "2024-01-01T00:00:00Z"),
                       ("WARC-Target-URI", f"http://example.com/{number}"), ("WARC-Payload-Digest", digest or warc.digest(body))], block)


HTML = "Content-Type: text/html; charset=latin-1\r\n"
CHUNKED = b"%x\r\n%s\r\n0\r\n\r\n"


def test_records_are_linked_and_whole(spark):
    packed = gzip.compress(PAGE, mtime=0)
    rows = [response(1, PAGE, HTML), response(2, CHUNKED % (len(packed), packed), HTML + "Transfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n"),
            response(3, b"\x89PNG", "Content-Type: image/png\r\n"), response(4, b"plain", "Content-Type: text/plain\r\n", digest="sha1:WRONG"),
            response(5, b"", HTML), response(6, b"x", kind="request"), b"no record", None, response(1, PAGE, HTML), response(7, PAGE, HTML)[:-90]]
    records = spark.createDataFrame([(r, "x") for r in rows], "record binary, record_type string")
    got = warc.derive(records).collect()
    texts = sorted((r.refers_to[10:-1], r.text) for r in got if r.record_type == "conversion")
    page = "Café & bar\nopen\nlate"
    assert texts == [("1", page), ("1", page), ("2", page), ("4", "plain"), ("5", "")]
    assert sorted(r.refers_to[10:-1] for r in got if r.record_type == "metadata") == ["1", "1", "2", "3", "4", "5"]
    assert len([r for r in got if r.record_type == "invalid"]) == 3
    ids = {r.record_id for r in got}
    for r in got:
        if r.record_type == "invalid":
            continue
        version, headers, rest = warc.split_headers(bytes(r.record))
        block = rest[:int(warc.value(headers, "Content-Length"))]
        assert version == "WARC/1.0" and rest == block + b"\r\n\r\n" and warc.digest(block) == r.block_digest
        assert warc.value(headers, "WARC-Refers-To") == r.refers_to and r.digest_matches == (r.refers_to != "<urn:test:4>")
        assert (warc.value(headers, "WARC-Concurrent-To") or r.record_id) in ids
        if r.record_type == "metadata":
            assert ["Server", "made-up"] in json.loads(r.text)["http_headers"]
    assert warc.derive(records.limit(0)).count() == 0


def test_damaged_and_oddly_coded_bodies():
    text = " ".join(str(i * i) for i in range(5000)).encode()
    packed, raw = gzip.compress(text, mtime=0), zlib.compressobj(wbits=-15)
    coding = lambda body, name: warc.decoded(body, [("Content-Encoding", name)])
    for body, name in ((packed, "gzip"), (packed + b"\0\0", "x-gzip"), (zlib.compress(text), "deflate"), (raw.compress(text) + raw.flush(), "deflate"),
                       (text, "gzip"), (text, "deflate"), (text, "br"), (text, "identity")):
        assert coding(body, name) == (text, True)
    assert coding(packed + packed, "gzip") == (text * 2, True)
    part, whole = coding(packed[:len(packed) // 2], "gzip")
    assert not whole and len(part) > len(text) // 4 and text.startswith(part)
    assert coding(b"\xff\xfe\x00made up", "br") == (b"", False) and coding(b"", "gzip") == (b"", True)
    rows = warc.derive_one(response(1, packed[:-200], "Content-Type: text/plain\r\nContent-Encoding: gzip\r\n"))
    assert [r[-1] for r in rows] == [False, False] and text.decode().startswith(rows[1][9]) and rows[1][9]
