"""Derived records of small archives made up for the test."""

import gzip
import json

from sessioncast.llm import warc


def response(name, body=b"<title>T</title><a href='/x'>Link</a><p>Caf\xe9</p>", http="Content-Type: text/html; charset=latin-1\r\n", **more):
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n".encode() + body
    headers = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:{name}>", "WARC-Target-URI": f"http://{name}/", "WARC-Block-Digest": warc.sha1_digest(block)}
    return warc.build_record(headers | more, block)


def test_links_between_records():
    metadata, conversion = warc.derive(response("a"))
    assert conversion["refers_to"] == metadata["refers_to"] == "<urn:a>"
    assert f"WARC-Concurrent-To: {conversion['record_id']}" in metadata["record"]
    assert conversion["content"] == "T\nLink\nCafé"
    fields = json.loads(metadata["content"])
    assert fields["status"] == 200 and fields["title"] == "T" and fields["links"] == ["/x"]
    assert fields["block_digest_matches"] and not fields["truncated"]
    assert fields["http_headers"]["content-type"] == "text/html; charset=latin-1"
    assert conversion["block_digest"] == warc.sha1_digest(conversion["content"].encode())


def test_encodings_and_odd_records():
    packed = gzip.compress("<p>žluť</p>".encode())
    chunked = b"%x\r\n" % len(packed) + packed + b"\r\n0\r\n\r\n"
    http = "Content-Type: text/html\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n"
    assert warc.derive(response("b", chunked, http))[1]["content"] == "žluť"
    assert [r["warc_type"] for r in warc.derive(response("c", b"\x89PNG", "Content-Type: image/png\r\n"))] == ["metadata"]
    assert json.loads(warc.derive(response("d")[:-9])[0]["content"])["truncated"]
    for other in (None, b"", b"no record", warc.build_record({"WARC-Type": "request"}, b"GET /")):
        assert warc.derive(other) == []


def test_files(spark, tmp_path):
    records = [warc.build_record({"WARC-Type": "warcinfo"}, b"x: y"), response("a"), response("b", b""), response("a")]
    with open(tmp_path / "in.warc.gz", "wb") as file:
        for record in records:
            file.write(gzip.compress(record + b"\r\n\r\n"))
    archived = warc.read_records(spark, str(tmp_path / "in.warc.gz"))
    assert [bytes(r.record).rstrip(b"\r\n") for r in archived.collect()] == [r.rstrip(b"\r\n") for r in records]
    derived = warc.derived_records(archived.selectExpr("record", "1 AS page", "2 AS content"))
    assert derived.count() == 6 and derived.columns.count("content") == 1
    warc.write_records(derived, str(tmp_path / "out"))
    again = {bytes(r.record).rstrip(b"\r\n").decode() for r in warc.read_records(spark, str(tmp_path / "out")).collect()}
    assert again == {r.record.rstrip("\r\n") for r in derived.collect()}


def test_both_versions_and_payloads_that_speak_of_them(spark, tmp_path):
    body = b"<p>One</p>\r\n\r\nWARC/1.1 is a file format.\r\n\r\nWARC/1. \xff"
    records = [warc.build_record({"WARC-Type": "warcinfo"}, b"x: y"), response("a", body), response("b"), response("c", body)]
    for name, version in (("old", b"WARC/1.0"), ("new", b"WARC/1.1")):
        wanted = [version + record[8:] for record in records]
        (tmp_path / name).write_bytes(b"".join(record + b"\r\n\r\n" for record in wanted))
        found = warc.read_records(spark, str(tmp_path / name))
        assert [bytes(r.record).rstrip(b"\r\n") for r in found.collect()] == [r.rstrip(b"\r\n") for r in wanted]
        assert warc.derived_records(found).count() == 6
