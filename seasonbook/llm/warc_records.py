"""Serialize and parse WARC 1.1 (ISO 28500) records as independently readable gzip members."""

import base64
import gzip
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """An archived page. A revisit has no payload and refers to the page whose response holds it."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_digest: str
    payload: bytes | None


class RecordLocation(NamedTuple):
    """A record's file and start offset. File names are unique, so this also determines its id."""

    file: str
    offset: int

    @property
    def record_id(self) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.file}#{self.offset}').urn}>"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Return a header-safe URL, percent-encoding spaces, control characters and non-ASCII."""
    return quote(url or "about:blank", safe=string.punctuation)


def serialize(
    record: Record,
    date: str,
    compression_level: int,
    location: RecordLocation,
    original_location: RecordLocation | None = None,
) -> bytes:
    """Serialize the record for `location`. A revisit needs its response's `original_location`."""
    http_headers = {"Content-Type": "text/html; charset=utf-8"}
    warc_headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": location.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": record.url,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "WARC-Page-ID": record.page_id,
    }
    if record.record_type == REVISIT:
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = original_location.record_id
        warc_headers["WARC-Refers-To-Page-ID"] = record.refers_to
    else:
        http_headers["Content-Length"] = len(record.payload)
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    uncompressed = _encode_header("WARC/1.1", warc_headers) + block + _BLANK_LINE
    return gzip.compress(uncompressed, compression_level, mtime=0)


def parse(gzip_member: bytes) -> Record:
    """Parse one record, raising if it is truncated or its payload does not match its digest."""
    header_bytes, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    warc_headers = dict(line.split(": ", 1) for line in lines)
    length = int(warc_headers["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("not one complete WARC record")
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if warc_headers["WARC-Type"] == RESPONSE:
        payload = body[:length].partition(_BLANK_LINE)[2]
        if payload_digest(payload) != digest:
            raise ValueError(
                f"the payload of {warc_headers['WARC-Record-ID']} has another digest"
            )
    page_id, refers_to = (
        int(warc_headers[name]) if name in warc_headers else None
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return Record(
        page_id,
        warc_headers["WARC-Target-URI"],
        warc_headers["WARC-Type"],
        refers_to,
        digest,
        payload,
    )


def _encode_header(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE
