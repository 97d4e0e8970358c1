"""Serialise and parse individual WARC 1.1 records."""

import base64
import gzip
import hashlib
import io
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNKNOWN_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC response or revisit record. ``payload`` is None for revisits."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    captured_at: str
    payload_digest: str | None
    original_record_id: str | None
    http_head: bytes
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def render(capture: dict) -> bytes:
    """Serialise a capture as a response, or a revisit if ``original`` is set, with new headers."""
    payload = capture["payload"]
    original = capture["original"]
    digest = payload_digest(payload)
    http_head = capture["http_head"] or (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    block = http_head if original else http_head + payload
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["captured_at"],
        "WARC-Target-URI": _escape_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE_URI,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": original["captured_at"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse(archive: bytes) -> Iterator[Record]:
    """Yield the responses and revisits in a plain or gzipped archive. Raises if it is corrupt."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, found {version_line[:40]!r}."
            )
        headers = _read_headers(stream)
        length = headers.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(f"WARC record {headers.get('warc-record-id')} is cut off.")
        if headers.get("warc-type") in ("response", "revisit"):
            yield _build_record(headers, block)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    return headers


def _build_record(headers: dict[str, str], block: bytes) -> Record:
    has_http_head = block.startswith(b"HTTP/") and _BLANK_LINE in block
    body_offset = block.index(_BLANK_LINE) + len(_BLANK_LINE) if has_http_head else 0
    payload = block[body_offset:] if headers["warc-type"] == "response" else None
    declared_digest = (
        headers.get("warc-payload-digest", "").rpartition(":")[2].upper() or None
    )
    page_id = headers.get("warc-page-id")
    url = headers.get("warc-target-uri")
    return Record(
        headers.get("warc-record-id"),
        headers["warc-type"],
        int(page_id) if page_id and page_id.removeprefix("-").isdecimal() else None,
        None if url == _UNKNOWN_URL else url,
        headers.get("warc-date"),
        declared_digest if payload is None else payload_digest(payload),
        headers.get("warc-refers-to"),
        block[:body_offset],
        payload,
    )


def _record_id(capture: dict, digest: str) -> str:
    name = f"{capture['page_id']} {_escape_uri(capture['url'])} {capture['captured_at']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else _UNKNOWN_URL
