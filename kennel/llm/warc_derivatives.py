"""Metadata and plain-text records derived from WARC responses.

Every response gives two records that refer back to it: a metadata record with
what its headers and markup say (title, description, links), as JSON, and a
conversion record with its text. Record ids are derived from the response's id,
so a repeated run gives the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A head may lack its end tag; of what it can hold, only these elements have text.
_SILENT = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"""</?([a-z][a-z0-9]*)\b(?:[^>"']|"[^"]*"|'[^']*')*+>|<[!?][^>]*>""", re.I)
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
_DESCRIPTION = re.compile(r"""<meta\b(?=[^>]*\bname\s*=\s*["']?description\b)[^>]*\bcontent\s*=\s*(?:"([^"]*)"|'([^']*)')""", re.I)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CHARSET = re.compile(r"charset\s*=\s*\"?([\w.:-]+)", re.I)
_META_CHARSET = re.compile(rb"<meta\b[^>]*\bcharset\s*=\s*[\"']?\s*([\w.:-]+)", re.I)
#: Bytes of a page in which browsers look for its <meta> charset.
_PRESCAN = 1024
_CHUNKED = re.compile(r"^transfer-encoding:.*\bchunked\b", re.I | re.M)
_CODINGS = re.compile(r"^content-encoding:(.*)", re.I | re.M)
_CHUNK_SIZE = re.compile(rb"([0-9a-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n", re.I)
_RECORDS = (
    "array<struct<record_id:string,record_type:string,refers_to:string,content_type:string,"
    "source_headers:string,source_digest:string,block_digest:string,content:string>>"
)


def digest(data: bytes) -> str:
    """SHA-1 in the form that WARC headers use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, bytes]:
    """The header text and the payload of an HTTP response."""
    head, blank, payload = block.partition(b"\r\n\r\n")
    return (head.decode("latin-1"), payload) if blank and head.startswith(b"HTTP/") else ("", block)


def plain_text(markup: str) -> str:
    """Visible text of a page, one line for each block of it."""
    visible = _TAG.sub(lambda tag: "" if (tag[1] or "").lower() in _INLINE else "\n", " ".join(_SILENT.sub(" ", markup).split()))
    lines = (" ".join(line.split()) for line in html.unescape(visible).split("\n"))
    return "\n".join(line for line in lines if line)


def _without_chunks(payload: bytes) -> bytes:
    """Data of a chunked payload, as far as it goes; one stored without its size lines stays as it is."""
    parts, at = [], 0
    while size := _CHUNK_SIZE.match(payload, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(payload[size.end() : size.end() + length])
        at = size.end() + length
        at += 2 if payload.startswith(b"\r\n", at) else 1
    return b"".join(parts) if parts and at >= len(payload) else payload


def _inflated(data: bytes) -> bytes:
    """Contents of gzip, zlib or bare deflate data, as far as they go; other data stays as it is."""
    for kind in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        parts, rest = [], data
        try:
            while rest:
                stream = zlib.decompressobj(kind)
                parts.append(stream.decompress(rest))
                rest = stream.unused_data
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return data


def body(payload: bytes, headers: str) -> bytes:
    """A payload without its chunks and compression. Of compressions other than gzip and deflate nothing is left."""
    if _CHUNKED.search(headers):
        payload = _without_chunks(payload)
    named = _CODINGS.search(headers)
    for coding in reversed(named[1].lower().split(",") if named else []):
        coding = coding.strip()
        if coding in ("gzip", "x-gzip", "deflate"):
            payload = _inflated(payload)
        elif coding not in ("", "identity"):
            return b""
    return payload


def _decoded(content: bytes, headers: str) -> str:
    """Text in the charset that the headers or else the page itself names, or else in UTF-8."""
    named = _CHARSET.search(headers)
    inside = None if named else _META_CHARSET.search(content, 0, _PRESCAN)
    charset = named[1] if named else inside[1].decode("latin-1") if inside else "utf-8"
    if inside and charset.lower().startswith("utf-16"):  # can't be, as the tag was found by its bytes
        charset = "utf-8"
    try:
        return content.decode(charset, errors="replace")
    except (LookupError, UnicodeError):
        return content.decode(errors="replace")


def derived(record_id: str, target_uri: str | None, block: bytes) -> list[dict]:
    """The metadata and the conversion record of one response."""
    headers, payload = split_response(block)
    markup = _decoded(body(payload, headers), headers)
    is_markup = "content-type:" not in headers.lower() or "html" in headers.lower()
    title = _TITLE.search(markup) if is_markup else None
    description = _DESCRIPTION.search(markup) if is_markup else None
    links = []
    for link in _LINK.finditer(markup) if is_markup else ():
        try:
            links.append(urljoin(target_uri or "", html.unescape(link[1] or link[2] or link[3] or "").strip()))
        except ValueError:  # an address that can't be parsed
            continue
    about = {
        "title": " ".join(html.unescape(title[1]).split()) if title else None,
        "description": html.unescape(description[1] or description[2] or "") if description else None,
        "links": list(dict.fromkeys(links)),
    }
    contents = (
        ("metadata", "application/json", json.dumps(about, ensure_ascii=False)),
        ("conversion", "text/plain", plain_text(markup) if is_markup else markup),
    )
    return [
        {
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id}#{kind}')}>",
            "record_type": kind,
            "refers_to": record_id,
            "content_type": content_type,
            "source_headers": headers,
            "source_digest": digest(payload),
            "block_digest": digest(content.encode(errors="replace")),
            "content": content,
        }
        for kind, content_type, content in contents
    ]


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for every row of responses.

    responses needs record_id, target_uri and block, the bytes of an HTTP
    response; its other columns pass through unless a record has a column of
    that name. A null block counts as empty and gives records with empty text; a
    block without HTTP headers is taken as the payload. Text is taken from the
    payload as a browser would decode it, source_digest from its stored bytes. A row without record_id
    gives nothing, as no record could refer to it.
    """

    def records(ids: pa.Array, uris: pa.Array, blocks: pa.Array) -> pa.Array:
        rows = zip(ids.to_pylist(), uris.to_pylist(), blocks, strict=True)
        return pa.array([derived(i, u, b.as_py() or b"") if i is not None else [] for i, u, b in rows], _ARROW)

    made = {field.name for field in _ARROW.value_type}
    kept = [c for c in responses.columns if c not in made and c != "block"]
    return responses.select(*kept, F.inline(F.arrow_udf(records, _RECORDS)("record_id", "target_uri", "block")))


_ARROW = pa.list_(pa.struct([(name.split(":")[0], pa.string()) for name in _RECORDS[13:-2].split(",")]))
