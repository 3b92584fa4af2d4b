"""Read and write WARC records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_READ_BYTES = 16 << 10
_INFLATE_BYTES = 1 << 20


class CorruptRecordError(Exception):
    """Raised when a record is truncated, has invalid framing, or fails digest verification."""


@dataclass(frozen=True)
class Record:
    """A WARC record and its byte ``offset`` in the archive. Header names are lowercase."""

    offset: int
    headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def compute_labelled_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def decode_digest(labelled_digest: str) -> bytes:
    """Decode a base32 or hex labelled digest to raw bytes."""
    algorithm, _, value = labelled_digest.partition(":")
    if len(value) == 2 * _hash(algorithm, b"").digest_size and not value.endswith("="):
        return bytes.fromhex(value)
    return base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def compress_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as one gzip member, adding its content length and block digest."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return zlib.compress(
        f"WARC/1.1\r\n{lines}\r\n".encode() + block + _RECORD_END, level, _GZIP_WBITS
    )


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Yield records in order, holding only one in memory at a time.

    A corrupt record is yielded with ``error`` set and no payload. Reading then resumes at the next
    gzip member that contains a record.
    """
    offset, pending = 0, b""
    while pending := pending or archive.read(_READ_BYTES):
        member = _GzipMemberReader(archive, pending)
        headers = {}
        try:
            stream = io.BufferedReader(member)
            headers = _read_headers(stream)
            block = _read_block(stream, headers)
            record = Record(offset, headers, _extract_verified_payload(headers, block))
            offset, pending = offset + member.compressed_size(), member.leftover()
        except (CorruptRecordError, zlib.error) as exc:
            record = Record(offset, headers, error=str(exc))
            offset, pending = _find_next_member(archive, offset + 1), b""
            archive.seek(offset)
        yield record


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, archive: BinaryIO, pending: bytes) -> None:
        self._archive = archive
        self._pending = pending
        self._taken = len(pending)
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._inflater.eof:
            inflated = self._inflater.decompress(self._pending, len(buffer))
            self._pending = self._inflater.unconsumed_tail
            if inflated:
                buffer[: len(inflated)] = inflated
                return len(inflated)
            if not self._inflater.eof:
                self._pending = self._archive.read(_READ_BYTES)
                self._taken += len(self._pending)
                if not self._pending:
                    raise CorruptRecordError("the archive ends inside a gzip member")
        return 0

    def leftover(self) -> bytes:
        """Return the bytes read from the archive past the end of this member."""
        return self._inflater.unused_data

    def compressed_size(self) -> int:
        """Return the member's compressed size. Only valid once it has been fully read."""
        return self._taken - len(self.leftover())


def _hash(algorithm: str, content: bytes) -> "hashlib._Hash":
    return hashlib.new(algorithm.strip().lower().replace("-", ""), content)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    if not re.fullmatch(rb"WARC/\d+\.\d+\r?\n", stream.readline(16)):
        raise CorruptRecordError("the member does not begin with a WARC version")
    headers = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (raw_line := stream.readline(remaining_bytes)) not in (b"\r\n", b"\n"):
        remaining_bytes -= len(raw_line)
        line = raw_line.decode(errors="replace")
        if line.startswith((" ", "\t")) and name:
            headers[name] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
        else:
            raise CorruptRecordError("the header is malformed or does not end")
    return headers


def _read_block(stream: BinaryIO, headers: Mapping[str, str]) -> bytes:
    """Exactly Content-Length bytes. They are read in steps, since the length may be wrong."""
    if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
        raise CorruptRecordError("Content-Length is missing or not a number")
    chunks = []
    remaining_bytes = int(headers["content-length"])
    while remaining_bytes and (
        chunk := stream.read(min(remaining_bytes, _INFLATE_BYTES))
    ):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if remaining_bytes or stream.read(len(_RECORD_END) + 1) != _RECORD_END:
        raise CorruptRecordError("the member does not end where Content-Length says")
    return b"".join(chunks)


def _extract_verified_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    payload = block
    if headers.get("content-type", "").lower().startswith("application/http"):
        blank_line = re.search(rb"\r?\n\r?\n", block)
        payload = block[blank_line.end() :] if blank_line else b""
    to_verify = {"warc-block-digest": block}
    # The payload digest of a revisit or partial record cannot be verified without the full payload.
    partial_headers = {"warc-truncated", "warc-segment-number"} & headers.keys()
    if headers.get("warc-type") != "revisit" and not partial_headers:
        to_verify["warc-payload-digest"] = payload
    for name in sorted({"warc-block-digest", "warc-payload-digest"} & headers.keys()):
        try:
            expected_digest = decode_digest(headers[name])
        except ValueError as exc:
            raise CorruptRecordError(f"{name} cannot be read") from exc
        algorithm = headers[name].partition(":")[0]
        if (
            name in to_verify
            and _hash(algorithm, to_verify[name]).digest() != expected_digest
        ):
            raise CorruptRecordError(f"{name} does not match")
    return payload


def _find_next_member(archive: BinaryIO, offset: int) -> int:
    """Return the position of the first compressed record at or after ``offset``, or of EOF."""
    while True:
        archive.seek(offset)
        window = archive.read(_READ_BYTES)
        magic_index = window.find(_GZIP_MAGIC)
        if magic_index < 0 and len(window) < _READ_BYTES:
            return offset + len(window)
        if magic_index == 0 and _is_record_start(window):
            return offset
        offset += (
            max(magic_index, 1) if magic_index >= 0 else len(window) - len(_GZIP_MAGIC)
        )


def _is_record_start(compressed: bytes) -> bool:
    try:
        return zlib.decompressobj(_GZIP_WBITS).decompress(compressed, 5) == b"WARC/"
    except zlib.error:
        return False
