"""Derived WARC records of small made-up responses."""

from __future__ import annotations

import gzip
import json
import zlib

from kennel.llm.warc_derivatives import derive_records, derived, digest, plain_text

PAGE = """<!DOCTYPE html><html><head><title> A &amp; B </title><meta name="description" content="About &lt;it&gt;">
<script>var t = "</p>";</script></head><body><!-- <p>hidden</p> --><h1>Head</h1><p>One <b>t</b>wo &eacute;<br>three
<a href='/x?a=1&amp;b=2' title="a > b">link</a></p><a href="http://[bad">x</a></body></html>"""


def test_records_refer_to_their_response(spark):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + PAGE.encode()
    rows = [
        ("<urn:uuid:1>", "http://example.com/a/", block, 1),
        ("<urn:uuid:2>", None, None, 2),
        ("<urn:uuid:3>", "http://example.com/t", b"HTTP/1.1 200 OK\r\nContent-Type: text/plain; charset=latin-1\r\n\r\n<b>\xe9", 3),
        (None, "http://example.com/", block, 4),
    ]
    frame = spark.createDataFrame(rows, "record_id string, target_uri string, block binary, content int").selectExpr("*", "content AS page")
    got = {(r.page, r.record_type): r for r in derive_records(frame).collect()}
    assert set(got) == {(p, t) for p in (1, 2, 3) for t in ("metadata", "conversion")}
    about, text = got[1, "metadata"], got[1, "conversion"]
    assert text.content == "Head\nOne two é\nthree link\nx"
    assert json.loads(about.content) == {"title": "A & B", "description": "About <it>", "links": ["http://example.com/x?a=1&b=2"]}
    assert about.refers_to == text.refers_to == "<urn:uuid:1>" and about.record_id != text.record_id
    assert text.source_digest == digest(PAGE.encode()) and text.block_digest == digest(text.content.encode())
    assert "charset=utf-8" in text.source_headers
    assert got[2, "conversion"].content == "" and got[3, "conversion"].content == "<b>é"
    assert derive_records(frame.limit(0)).count() == 0


def test_unclosed_markup_ends():
    assert plain_text("a<p>b<script>x") == "a\nb"
    assert plain_text("<" * 50_000 + "a '\"") != ""


def test_a_head_without_end_tag_leaves_the_text():
    page = "<html><head><title>T</title><meta name=a><script>if (a<b) '<div>'</script>"
    assert plain_text(page + "<body><p>one</p>two") == "one\ntwo"
    assert plain_text(page + "<h1>one</h1><header>two</header>") == "one\ntwo"


def test_custom_elements_are_not_taken_for_silent_ones():
    assert plain_text("<template-card>one</template-card><p>two</p><style-guide>three") == "one\ntwo\nthree"


def _text(headers: str, payload: bytes) -> str:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{headers}\r\n".encode() + payload
    about, text = derived("<urn:uuid:1>", None, block)
    assert about["source_digest"] == digest(payload)
    return text["content"]


def test_payloads_are_decoded_as_a_browser_would():
    page = "<p>é one</p><p>two</p>".encode()
    chunked = b"".join(b"%x;x=1\r\n%s\r\n" % (len(part), part) for part in (page[:5], page[5:])) + b"0\r\n\r\n"
    assert _text("Transfer-Encoding: chunked\r\n", chunked) == "é one\ntwo"
    assert _text("Transfer-Encoding: chunked\r\n", page) == "é one\ntwo"
    assert _text("Content-Encoding: gzip\r\n", gzip.compress(page[:9]) + gzip.compress(page[9:])) == "é one\ntwo"
    assert _text("Content-Encoding: deflate\r\n", zlib.compress(page)) == _text("Content-Encoding: deflate\r\n", zlib.compress(page)[2:-4]) == "é one\ntwo"
    assert _text("Content-Encoding: gzip\r\n", page) == "é one\ntwo"
    assert _text("Content-Encoding: br\r\n", b"\x0b\x02\x80") == ""
    assert _text("", "<meta charset='windows-1251'><p>да".encode("windows-1251")) == "да"
    assert _text("", '<meta http-equiv=Content-Type content="text/html; charset=Shift_JIS"><p>日本'.encode("shift_jis")) == "日本"
    assert _text("", b"<meta charset=unheard-of><p>x") == "x"
