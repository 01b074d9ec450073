"""Encode and decode individual WARC 1.1 records, and format their CDXJ index lines."""

from __future__ import annotations

import hashlib
import json
import re
import string
import uuid
import zlib
from datetime import datetime
from urllib.parse import quote

GZIP_WBITS = 16 + zlib.MAX_WBITS

RECORD_SCHEMA = (
    "record_type string, record_id string, url string, page_id bigint, refers_to bigint, "
    "status int, payload_bytes bigint, payload_digest string, payload binary"
)

# The standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"
_URL_PATTERN = re.compile(r"https?://(?:www\.)?([^/?#:]*)([^/?#]*)/?([^#]*)")


def _target_uri(page_id: int | None, url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def encode_record(page: dict, captured_at: datetime) -> bytes:
    """Encode a page as a WARC record in its own gzip member; a revisit if `refers_to` is set."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b"
        % (page["payload_bytes"], page["payload"] or b"")
    )
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["page_id"], page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["refers_to"] is not None:
        warc_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page["refers_to"], page["refers_to_url"], page["digest"]
            ),
            "WARC-Refers-To-Target-URI": _target_uri(
                page["refers_to"], page["refers_to_url"]
            ),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    header_lines = [
        f"{name}: {value}" for name, value in warc_headers.items() if value is not None
    ]
    header_bytes = "\r\n".join(["WARC/1.1", *header_lines]).encode()
    return zlib.compress(
        header_bytes + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR, 3, GZIP_WBITS
    )


def format_index_line(
    page: dict, captured_at: datetime, filename: str, offset: int, length: int
) -> str:
    """Format the CDXJ line for a page's record, keyed in SURT form so lines sort by reversed host."""
    url = _target_uri(page["page_id"], page["url"])
    url_key = url.lower()
    if url_match := _URL_PATTERN.match(url_key):
        url_key = f"{','.join(reversed(url_match[1].split('.')))}{url_match[2]})/{url_match[3]}"
    entry = {
        "url": url,
        "mime": "text/html" if page["refers_to"] is None else "warc/revisit",
        "status": 200,
        "digest": f"sha256:{page['digest']}",
        "filename": filename,
        "offset": offset,
        "length": length,
    }
    return f"{url_key} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n"


def decode_record(data: bytes) -> dict:
    """Decode one record, optionally gzipped, into a dict matching `RECORD_SCHEMA`.

    Fails if the record is truncated or its payload does not match its SHA-256 digest.
    """
    if data.startswith(b"\x1f\x8b"):
        data = zlib.decompress(data, GZIP_WBITS)
    version, warc_headers, body = _parse_message(data)
    content_length = _parse_int(warc_headers.get("content-length"))
    if (
        not version.startswith("WARC/")
        or content_length is None
        or content_length > len(body)
    ):
        raise ValueError("not a whole WARC record")
    record_type = warc_headers.get("warc-type")
    digest = warc_headers.get("warc-payload-digest")
    status_line = ""
    http_headers = {}
    payload = body[:content_length]
    if warc_headers.get("content-type", "").startswith("application/http"):
        status_line, http_headers, payload = _parse_message(payload)
    payload_size = len(payload)
    if record_type == "revisit":
        payload = None
        payload_size = _parse_int(http_headers.get("content-length"))
    elif digest_match := re.fullmatch("sha256:([0-9a-f]{64})", digest or ""):
        if digest_match[1] != hashlib.sha256(payload).hexdigest():
            raise ValueError(
                f"the payload of {warc_headers.get('warc-record-id')} is damaged"
            )
    return {
        "record_type": record_type,
        "record_id": warc_headers.get("warc-record-id"),
        "url": warc_headers.get("warc-target-uri"),
        "page_id": _parse_int(warc_headers.get("page-id")),
        "refers_to": _parse_int(warc_headers.get("refers-to-page-id")),
        "status": _parse_int(status_line.partition(" ")[2][:3]),
        "payload_bytes": payload_size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_message(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Parse a WARC record or HTTP message into its start line, headers and body."""
    header_bytes, _, body = data.partition(_HEADER_TERMINATOR)
    start_line, *header_lines = re.split(
        r"\r\n(?![ \t])", header_bytes.decode(errors="replace")
    )
    pairs = (line.partition(":") for line in header_lines)
    return start_line, {name.lower(): value.strip() for name, _, value in pairs}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
