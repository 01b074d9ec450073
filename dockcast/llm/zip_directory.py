"""Locate the members of a ZIP or ZIP64 file using a few range reads, without extracting them."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
_CHUNK_BYTES = 1 << 20


class _RecordLayout(NamedTuple):
    signature: bytes
    fields: struct.Struct

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if (
            data[offset : offset + 4] != self.signature
            or len(data) < offset + self.fields.size
        ):
            raise ValueError(
                f"damaged ZIP file: no {self.signature!r} record where one should be"
            )
        return self.fields.unpack_from(data, offset)

    def read(self, source: pa.NativeFile, offset: int) -> tuple:
        return self.unpack(source.read_at(self.fields.size, offset))


# Signatures and fixed-size fields of the ZIP record types; unused fields are skipped.
_EOCD = _RecordLayout(b"PK\x05\x06", struct.Struct("<4xH4xHIIH"))
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", struct.Struct("<8xQ4x"))
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", struct.Struct("<16xI12xQQQ"))
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI"))
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", struct.Struct("<26xHH"))
_ZIP64_FIELD = 0x0001
_IN_ZIP64_FIELD = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800


class Member(NamedTuple):
    """A central directory entry. `size` is the member's compressed size."""

    name: str
    method: int
    size: int
    header_offset: int

    def data_offset(self, source: pa.NativeFile) -> int:
        """Return the data offset. The local header's length may differ from the directory entry's."""
        name_length, extra_length = _LOCAL_HEADER.read(source, self.header_offset)
        return (
            self.header_offset + _LOCAL_HEADER.fields.size + name_length + extra_length
        )

    def content(self, source: pa.NativeFile) -> Iterator[bytes]:
        """Stream the decompressed content in size-bounded chunks."""
        if self.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{self.name} has the unsupported compression method {self.method}"
            )
        start = self.data_offset(source)
        chunks = (
            source.read_at(
                min(_CHUNK_BYTES, self.size - bytes_read), start + bytes_read
            )
            for bytes_read in range(0, self.size, _CHUNK_BYTES)
        )
        return chunks if self.method == STORED else inflate(chunks, -zlib.MAX_WBITS)


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams into size-bounded chunks."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()
    if not decompressor.eof:
        raise ValueError("compressed data is cut off")


def read_members(source: pa.NativeFile) -> list[Member]:
    """Read all entries from the central directory."""
    n_entries, size, offset = _locate_directory(source)
    directory = source.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(n_entries):
        flags, method, compressed_size, file_size, *lengths, header_offset = (
            _DIRECTORY_ENTRY.unpack(directory, pos)
        )
        name_offset = pos + _DIRECTORY_ENTRY.fields.size
        extra_offset = name_offset + lengths[0]
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_offset : extra_offset + lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [file_size, compressed_size, header_offset], extra
        )
        members.append(Member(name, method, compressed_size, header_offset))
        pos = name_offset + sum(lengths)
    return members


def _locate_directory(source: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    locator_size = _ZIP64_EOCD_LOCATOR.fields.size
    tail_size = min(source.size(), locator_size + _EOCD.fields.size + _LONGEST_COMMENT)
    tail = source.read_at(tail_size, source.size() - tail_size)
    # The signature may also appear in the archive comment; the real EOCD's comment ends at EOF.
    pos = len(tail) - _EOCD.fields.size + 1
    while pos > 0 and (pos := tail.rfind(_EOCD.signature, 0, pos + 3)) >= 0:
        disk_number, *directory_info, comment_length = _EOCD.unpack(tail, pos)
        if pos + _EOCD.fields.size + comment_length == len(tail):
            if pos >= locator_size and tail.startswith(
                _ZIP64_EOCD_LOCATOR.signature, pos - locator_size
            ):
                (zip64_eocd_offset,) = _ZIP64_EOCD_LOCATOR.unpack(
                    tail, pos - locator_size
                )
                disk_number, *directory_info = _ZIP64_EOCD.read(
                    source, zip64_eocd_offset
                )
            if disk_number:
                raise ValueError("ZIP files of several volumes are not supported")
            return tuple(directory_info)
    raise ValueError("not a ZIP file, or one that is cut off")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels, in order, with the values from the ZIP64 extra field."""
    pos = 0
    while pos + 4 <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_FIELD:
            zip64_values = list(
                struct.unpack_from(f"<{values.count(_IN_ZIP64_FIELD)}Q", extra, pos + 4)
            )
            return [
                zip64_values.pop(0) if value == _IN_ZIP64_FIELD else value
                for value in values
            ]
        pos += 4 + length
    return values
