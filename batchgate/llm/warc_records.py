"""Serialize and parse individual WARC records (ISO 28500), uncompressed or as one gzip member each."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
PAGE_ID_FIELD = "WARC-Page-ID"
_CRLF_CRLF = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 31
_FAST_COMPRESSION = 1
_READ_CHUNK_BYTES = 1 << 13
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record: header fields with lowercased names, the content block, and the next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block, with the headers stripped if it is an HTTP message."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_CRLF_CRLF)[2]
        return self.block


def build_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: dict | None = None,
) -> bytes:
    """Serialize a response record, or a revisit record with no payload if ``original`` (page id and URL) is given."""
    digest = hashlib.sha1(payload).digest()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
    }
    if page_id is not None:
        fields[PAGE_ID_FIELD] = page_id
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(
            original["page_id"], original["url"], digest, date
        )
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _CRLF_CRLF + block + _CRLF_CRLF


def compressed(record: bytes) -> bytes:
    """Compress the record as a standalone gzip member."""
    return zlib.compress(record, _FAST_COMPRESSION, _GZIP_WBITS)


def read_record_at(
    stream: BinaryIO, offset: int, file_size: int, *, with_block: bool = True
) -> WarcRecord | None:
    """Read the record at ``offset``, or return None if no complete record starts there."""
    stream.seek(offset)
    is_gzip = stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    stream.seek(offset)
    if not is_gzip:
        return _parse_record(stream, file_size, with_block)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    try:
        while not decompressor.eof and (data := stream.read(_READ_CHUNK_BYTES)):
            chunks.append(decompressor.decompress(data))
    except zlib.error:
        return None
    member = b"".join(chunks)
    record = (
        _parse_record(io.BytesIO(member), len(member), with_block)
        if decompressor.eof
        else None
    )
    if record is None or record.successor != len(member):
        return None
    return WarcRecord(
        record.fields, record.block, stream.tell() - len(decompressor.unused_data)
    )


def _parse_record(
    stream: BinaryIO, stream_size: int, with_block: bool
) -> WarcRecord | None:
    if not re.fullmatch(rb"WARC/1\.\d\r\n", stream.readline(len(PLAIN_MAGIC) + 3)):
        return None
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        text = line.decode(errors="replace")
        is_continuation = name is not None and text.startswith((" ", "\t"))
        if not line.endswith(b"\r\n") or not (is_continuation or ":" in text):
            return None
        if is_continuation:
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    content_length = fields.get("content-length", "")
    if (
        not re.fullmatch("[0-9]{1,18}", content_length)
        or stream.tell() + int(content_length) > stream_size
    ):
        return None
    block_end = stream.tell() + int(content_length)
    block = stream.read(int(content_length)) if with_block else b""
    stream.seek(block_end)
    return (
        WarcRecord(fields, block, stream.tell())
        if stream.read(len(_CRLF_CRLF)) == _CRLF_CRLF
        else None
    )


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode the URL to prevent header injection through line breaks."""
    return quote(url, safe=_URL_SAFE_CHARS) if url else "about:blank"


def _make_record_id(
    page_id: int | None, url: str | None, digest: bytes, date: str
) -> str:
    """Build a deterministic record id, so a revisit can reference its original without reading that record."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page_id} {digest.hex()} {_encode_target_uri(url)}').urn}>"
