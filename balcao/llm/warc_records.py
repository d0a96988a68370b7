"""Serialization and parsing of WARC 1.1 (ISO 28500) response and revisit records."""

import base64
import hashlib
import string
from typing import NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A captured page. A revisit has no `payload`; `refers_to` identifies the record storing it."""

    record_id: str
    url: str | None
    payload_bytes: int
    payload_digest: str
    refers_to: str | None
    payload: bytes | None


def base32(digest: bytes) -> str:
    """Encode a digest as Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def serialize(record: WarcRecord, date: str) -> bytes:
    """Serialize a record, percent-encoding whitespace and non-ASCII characters in the URL."""
    block = (
        _HTTP_HEADER_TEMPLATE.format(record.payload_bytes).encode()
        + _BLANK_LINE
        + (record.payload or b"")
    )
    fields = {
        "WARC-Type": "revisit" if record.refers_to else "response",
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(record.url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if record.refers_to:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{record.refers_to}>",
        }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse(data: bytes) -> WarcRecord:
    """Parse a record from bytes produced by `serialize`.

    Raises:
        ValueError: The record's length or payload digest does not match its header.
    """
    header, _, body = data.partition(_BLANK_LINE)
    fields = _fields(header)
    record_id = fields["WARC-Record-ID"].strip("<>")
    if len(body) != int(fields["Content-Length"]) + len(_BLANK_LINE):
        raise ValueError(f"{record_id} has the wrong length")
    http_header, _, payload = body.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)
    url = fields["WARC-Target-URI"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        size = int(_fields(http_header)["Content-Length"])
        return WarcRecord(
            record_id, url, size, digest, fields["WARC-Refers-To"].strip("<>"), None
        )
    if base32(hashlib.sha1(payload).digest()) != digest:
        raise ValueError(f"the payload of {record_id} does not match its digest")
    return WarcRecord(record_id, url, len(payload), digest, None, payload)


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
