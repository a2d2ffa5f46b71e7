"""Read and write WARC 1.1 records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import uuid
from collections.abc import Mapping
from urllib.parse import quote, urlsplit

from pyarrow import fs

SUFFIX = ".warc.gz"

# WARC profile for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HEADER_TERMINATOR = b"\r\n\r\n"
_URI_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"
_COMPRESSION_LEVEL = 1


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest."""
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def target_uri(url: str | None) -> str:
    """Make a URL header-safe by percent-encoding spaces, control and non-ASCII characters."""
    return quote(url or "about:blank", _URI_SAFE_CHARS)


def build_http_headers(content_length: int) -> bytes:
    """Build the HTTP status line and headers for an HTML response."""
    headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    return f"{headers}Content-Length: {content_length}".encode() + _HEADER_TERMINATOR


def extract_http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP response."""
    return block.partition(_HEADER_TERMINATOR)[2]


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Encode and compress a record, adding the block's digest and length to its header fields."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in all_fields.items())]
    )
    record = b"".join([header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR])
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def decode_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Decode a compressed record into header fields and a block. Raise an error if corrupt."""
    header, _, rest = gzip.decompress(member).partition(_HEADER_TERMINATOR)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or rest[length:] != _HEADER_TERMINATOR:
        raise ValueError("not a whole WARC record")
    return fields, rest[:length]


def resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow filesystem and a path within it."""
    if urlsplit(directory).scheme:
        return fs.FileSystem.from_uri(quote(directory, ":/@"))
    return fs.LocalFileSystem(), os.path.abspath(directory)


class ArchiveWriter:
    """Writes one archive to a temporary file and renames it on completion.

    The final name is a content hash, so a retried task either overwrites a file with identical
    bytes or creates a new one. It never corrupts a file that an index references.
    """

    def __init__(self, directory: str):
        self._system, self._folder = resolve_filesystem(directory)
        self._system.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.open"
        self._stream = self._system.open_output_stream(
            self._draft, None, buffer_size=2**20
        )
        self._hash = hashlib.sha256()
        self.size = 0

    def append(self, member: bytes) -> int:
        """Append an encoded record and return its offset."""
        self._stream.write(member)
        self._hash.update(member)
        self.size += len(member)
        return self.size - len(member)

    def finish(self) -> str:
        """Publish the archive and return its file name."""
        self._stream.close()
        name = self._hash.hexdigest()[:32] + SUFFIX
        self._system.move(self._draft, f"{self._folder}/{name}")
        return name
