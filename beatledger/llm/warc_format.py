"""WARC (ISO 28500) record serialization and a parser that recovers from corruption."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from beatledger.runtime import register_module_by_value

register_module_by_value(__name__)

BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE_PATTERN.pattern)
_MAX_SIGNATURE_BYTES = len("WARC/1.1\r\n")
_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 16 << 20
_READ_CHUNK_BYTES = 16 << 10


class Record(NamedTuple):
    """A validated record with its byte range in the file, or that of its enclosing gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and the first validation error found in it."""

    start: int
    end: int
    problem: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


class _StreamBuffer:
    """A buffer that reads archive bytes on demand and retains them until released."""

    def __init__(self, pieces: Iterable[bytes], size: int):
        self._pieces, self._size = iter(pieces), size
        self._held, self._offset = bytearray(), 0

    def read(self, start: int, length: int) -> bytes:
        """Read ``length`` bytes from ``start``, returning fewer only at the end of the archive."""
        if start >= self._size:
            return b""
        buffer_start = start - self._offset
        while (
            len(self._held) < buffer_start + length
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._held += chunk
        return bytes(self._held[buffer_start : buffer_start + length])

    def release(self, position: int) -> None:
        """Discard buffered bytes before ``position``."""
        del self._held[: position - self._offset]
        self._offset = position


def gzip_member(content: bytes) -> bytes:
    """Compress ``content`` into a single deterministic gzip member."""
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WBITS)
    return compressor.compress(content) + compressor.flush()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and adding the block's length and digest."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def _inflate(buffer: _StreamBuffer, start: int) -> tuple[bytes, int]:
    """Return a gzip member's content and end offset, verifying its checksum and length."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    position = start
    while not decompressor.eof:
        chunk = buffer.read(position, _READ_CHUNK_BYTES)
        if not chunk:
            raise _CorruptRecordError("cut-off gzip member")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            raise _CorruptRecordError("corrupt gzip member") from None
        position += len(chunk)
    return b"".join(parts), position - len(decompressor.unused_data)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    fields = {}
    for line in _LINE_FOLD_PATTERN.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    ):
        match = _FIELD_PATTERN.fullmatch(line)
        if not match:
            raise _CorruptRecordError("malformed header")
        name = match[1].lower()
        # A truncated header runs into the next record's header, producing duplicate fields.
        if name in fields and name in _REQUIRED_FIELDS:
            raise _CorruptRecordError("repeated header field")
        fields[name] = match[2].strip(" \t")
    if not all(name in fields for name in _REQUIRED_FIELDS):
        raise _CorruptRecordError("missing header field")
    if not re.fullmatch(r"[\w-]+", fields["warc-type"]):
        raise _CorruptRecordError("malformed header")
    return fields


def _digest_matches(digest_header: str, block: bytes) -> bool:
    """Check the block against a hex or Base32 digest. Unknown algorithms always pass."""
    algorithm, _, expected = digest_header.lower().replace("sha-", "sha").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32 = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (digest.hex(), base32.rstrip("="))


def _read_header(buffer: _StreamBuffer, start: int) -> bytes:
    """Read from ``start`` up to the next blank line."""
    length = _READ_CHUNK_BYTES
    while length <= _MAX_HEADER_BYTES:
        header, terminator, _ = buffer.read(start, length).partition(BLANK_LINE)
        if terminator:
            return header
        length *= 4
    raise _CorruptRecordError("cut-off header")


def _read_plain_record(buffer: _StreamBuffer, start: int) -> Record:
    version_match = _VERSION_LINE_PATTERN.match(
        buffer.read(start, _MAX_SIGNATURE_BYTES)
    )
    if not version_match:
        raise _CorruptRecordError("no record starts here")
    header = _read_header(buffer, start + version_match.end())
    fields = _parse_header_fields(header)
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("wrong content length")
    block_start = start + version_match.end() + len(header) + len(BLANK_LINE)
    length = int(fields["content-length"])
    if buffer.read(block_start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    block = buffer.read(block_start, length)
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong block digest")
    return Record(start, block_start + length + len(BLANK_LINE), fields, block)


def _read_at(
    buffer: _StreamBuffer, start: int
) -> tuple[list[Record | CorruptRange], int]:
    """Parse the record or gzip member at ``start`` and return its entries and end offset."""
    if buffer.read(start, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
        content, end = _inflate(buffer, start)
        return [
            entry._replace(start=start, end=end) for entry in recover_records(content)
        ], end
    record = _read_plain_record(buffer, start)
    return [record], record.end


def _find_next_record_start(buffer: _StreamBuffer, position: int) -> int:
    """Return the offset of the next gzip signature or version line, or the end of the archive."""
    while True:
        buffer.release(position)
        chunk = buffer.read(position, _READ_CHUNK_BYTES + _MAX_SIGNATURE_BYTES)
        if candidate := _RECORD_START_PATTERN.search(chunk):
            return position + candidate.start()
        if len(chunk) <= _READ_CHUNK_BYTES:
            return position + len(chunk)
        position += _READ_CHUNK_BYTES


def recover_records_from_chunks(
    pieces: Iterable[bytes], size: int
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges of a plain or gzipped archive in file order.

    The archive has at most ``size`` bytes and may be chunked at arbitrary offsets. After a
    validation error, parsing resumes at the next gzip signature or version line that starts
    a valid member or record. False matches are merged into the same corrupt range.
    """
    buffer = _StreamBuffer(pieces, size)
    position = 0
    corrupt_range = None
    while buffer.read(position, 1):
        buffer.release(position)
        try:
            entries, position = _read_at(buffer, position)
        except _CorruptRecordError as exc:
            end = _find_next_record_start(buffer, position + 1)
            corrupt_range = (
                corrupt_range._replace(end=end)
                if corrupt_range
                else CorruptRange(position, end, str(exc))
            )
            position = end
            continue
        if corrupt_range:
            yield corrupt_range
            corrupt_range = None
        yield from entries
    if corrupt_range:
        yield corrupt_range


def recover_records(data: bytes) -> Iterator[Record | CorruptRange]:
    """Run ``recover_records_from_chunks`` on an in-memory archive."""
    return recover_records_from_chunks([data], len(data))
