"""Encode and decode WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Mapping

# WARC-Profile for a revisit record whose payload is identical to the referenced record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in Base32, the conventional encoding for web archives."""
    return encode_base32(hashlib.sha1(payload).digest())


def encode_base32(digest: bytes) -> str:
    """Encode a digest as uppercase Base32."""
    return base64.b32encode(digest).decode()


def encode(fields: Mapping[str, object], payload_bytes: int, payload: bytes) -> bytes:
    """Encode an HTTP response record, omitting null fields. Pass an empty payload for a revisit."""
    block = _HTTP_HEADER_TEMPLATE % payload_bytes + _BLANK_LINE + payload
    fields = {
        **fields,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    record = _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def decode(member: bytes) -> tuple[dict[str, str], int, bytes]:
    """Decode a record into its header fields, full payload size and stored payload."""
    header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    length = int(fields["Content-Length"])
    if not header.startswith(_VERSION.encode()) or body[length:] != _BLANK_LINE:
        raise ValueError(f"Not one whole {_VERSION} record")
    http_header, _, payload = body[:length].partition(_BLANK_LINE)
    return fields, int(_parse_header_fields(http_header)["Content-Length"]), payload


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
