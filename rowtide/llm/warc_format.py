"""Parsing and serialisation of WARC 1.1 records (ISO 28500)."""

import gzip
from base64 import b32encode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha1
from typing import BinaryIO

CRLF = b"\r\n"
_MAX_HEADER_BYTES = 2**24
_READ_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a malformed or truncated record."""


@dataclass(frozen=True)
class Record:
    """A WARC record: the raw header, including its trailing blank line, and the content block."""

    header: bytes
    block: bytes

    @classmethod
    def of(cls, fields: Mapping[str, object], block: bytes) -> "Record":
        """Build a record, omitting fields whose value is None."""
        all_fields = {**fields, "Content-Length": len(block)}
        lines = [
            f"{name}: {value}"
            for name, value in all_fields.items()
            if value is not None
        ]
        return cls("\r\n".join(["WARC/1.1", *lines, "", ""]).encode(), block)

    @cached_property
    def fields(self) -> dict[str, str]:
        """The header fields keyed by lowercase name, with continuation lines unfolded."""
        text = self.header.decode(errors="replace").replace("\r\n", "\n")
        lines = text.replace("\n ", " ").replace("\n\t", " ").split("\n")[1:]
        split_lines = (line.partition(":") for line in lines if line)
        return {name.strip().lower(): value.strip() for name, _, value in split_lines}

    @property
    def payload(self) -> bytes:
        """The undecoded HTTP message body, or the whole block for a non-HTTP record."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(CRLF * 2)[2]
        return self.block

    def to_bytes(self) -> bytes:
        return self.header + self.block + CRLF * 2

    def to_member(self, level: int) -> bytes:
        """Compress the record into a standalone gzip member. The output is deterministic."""
        return gzip.compress(self.to_bytes(), level, mtime=0)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream in a single pass, buffering one at a time."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.strip():
            header = _read_header(stream, line)
            length = Record(header, b"").fields.get("content-length", "")
            if not length.isdecimal():
                raise CorruptArchiveError("a record has no valid Content-Length")
            yield Record(header, _read_block(stream, int(length)))


def base32_sha1(content: bytes) -> str:
    return b32encode(sha1(content).digest()).decode()


def _read_header(stream: BinaryIO, line: bytes) -> bytes:
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not start with a WARC version")
    header = bytearray(line)
    while line not in (CRLF, b"\n"):
        line = stream.readline(_MAX_HEADER_BYTES)
        header += line
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("a record's header does not end")
    return bytes(header)


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _READ_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError("a record is cut off")
        length -= len(chunks[-1])
    return b"".join(chunks)
