"""Serialise and parse WARC 1.1 records for HTML pages, including headers, digests and gzip compression."""

from __future__ import annotations

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION_LINE = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension header fields that link each record to its source row.
PAGE_FIELD = "Page-ID"
ORIGINAL_PAGE_FIELD = "Refers-To-Page-ID"
# Placeholder target URI for pages without a URL.
NO_TARGET_URI = "about:blank"
# Makes zlib write a gzip member with no timestamp or file name, so the output is deterministic.
GZIP_WBITS = 16 + zlib.MAX_WBITS


class Capture(NamedTuple):
    """The unique key of a record. `repeat` is a sequence number that distinguishes otherwise identical rows."""

    url: str
    page_id: int | None
    digest: str
    repeat: int = 0

    @property
    def record_id(self) -> str:
        return _make_record_id(f"{self.digest} {self.page_id} {self.repeat} {self.url}")

    @property
    def target(self) -> str:
        """The target URI, with characters that are unsafe in a header percent-encoded."""
        return quote(self.url, safe=string.punctuation) or NO_TARGET_URI


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: tarn\r\nformat: WARC File Format 1.1\r\n"
    return _build_gzip_record(
        "warcinfo", _make_record_id(f"{file_name} {date}"), date, headers, block
    )


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record with the payload, or a revisit record without it if `original` is given."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        PAGE_FIELD: capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return _build_gzip_record(
            "response", capture.record_id, date, headers, http_header.encode() + payload
        )
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        ORIGINAL_PAGE_FIELD: original.page_id,
    }
    return _build_gzip_record(
        "revisit", capture.record_id, date, headers, http_header.encode()
    )


def read_page_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of an uncompressed stream.

    Raises ValueError on a malformed record or a digest mismatch.
    """
    while first_line := stream.readline():
        if first_line != VERSION_LINE:
            raise ValueError(f"expected a WARC 1.1 record, found {first_line[:40]!r}")
        headers = {}
        while line := stream.readline().decode().rstrip("\r\n"):
            name, _, headers[name] = line.partition(": ")
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(len(RECORD_END)) != RECORD_END or headers[
            "WARC-Block-Digest"
        ] != _compute_digest(block):
            raise ValueError(
                f"record {headers['WARC-Record-ID']} is cut short or does not match its digest"
            )
        if headers["WARC-Type"] in ("response", "revisit"):
            yield _parse_page_record(headers, block)


def _parse_page_record(headers: dict[str, str], block: bytes) -> dict:
    payload = (
        block.partition(b"\r\n\r\n")[2] if headers["WARC-Type"] == "response" else None
    )
    if payload is not None and headers["WARC-Payload-Digest"] != _compute_digest(
        payload
    ):
        raise ValueError(
            f"the payload of record {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in (PAGE_FIELD, ORIGINAL_PAGE_FIELD)
    )
    return {
        "page_id": page_id,
        "url": (
            None
            if headers["WARC-Target-URI"] == NO_TARGET_URI
            else headers["WARC-Target-URI"]
        ),
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to": refers_to,
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }


def _build_gzip_record(
    record_type: str, record_id: str, date: str, headers: dict, block: bytes
) -> bytes:
    """Serialise a record as a separate gzip member, so readers can seek to any record."""
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **headers,
    }
    headers |= {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        b"".join([VERSION_LINE, header_text.encode(), b"\r\n", block, RECORD_END]),
        wbits=GZIP_WBITS,
    )


def _compute_digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
