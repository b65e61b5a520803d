"""WARC record serialization and a sequential reader that verifies each record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_READ_BYTES = 2**16
_HEADER_CHUNK_BYTES = 2**12
_MAX_HEADER_BYTES = 2**20


def digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in WARC header format (`sha1:<base32>`)."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def gzip_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member with its length and block digest, omitting null headers."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    )
    raw_headers = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        raw_headers + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


@dataclass
class Record:
    """A parsed record: its gzip member's byte range, headers keyed by lowercase name, and payload.

    `status` is `ok`, or `bad_block_digest` or `bad_payload_digest` if digest verification fails.
    For `bad_gzip`, `bad_framing` and `truncated`, only the byte range is known.
    """

    offset: int
    length: int
    status: str
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield every record in a seekable stream, holding one at a time in memory.

    Each corrupt byte range yields one record with an error status, and reading resumes at the next
    readable record.
    """
    source = _BufferedSource(stream)
    corrupt_record = None
    while source.has_more():
        offset = source.position
        try:
            headers, block = _GzipMemberReader(source).record()
        except _CorruptMemberError as error:
            corrupt_record = corrupt_record or Record(offset, 0, str(error))
            source.skip_to_member(offset + 1)
            corrupt_record.length = source.position - corrupt_record.offset
            continue
        if corrupt_record:
            yield corrupt_record
            corrupt_record = None
        yield _verify_record(
            Record(offset, source.position - offset, "ok", headers), block
        )
    if corrupt_record:
        yield corrupt_record


class _CorruptMemberError(Exception):
    """Raised when a gzip member cannot be read. The message is the status to report."""


class _BufferedSource:
    """A buffered stream of compressed bytes. `ahead` holds bytes read but not yet consumed."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.ahead = b""

    @property
    def position(self) -> int:
        return self._stream.tell() - len(self.ahead)

    def has_more(self) -> bool:
        self.ahead = self.ahead or self._stream.read(_READ_BYTES)
        return bool(self.ahead)

    def skip_to_member(self, start: int) -> None:
        """Seek to the first gzip magic bytes at or after `start`, or to EOF if there are none."""
        self._stream.seek(start)
        buffer = self.ahead = b""
        while chunk := self._stream.read(_READ_BYTES):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
            if (magic_index := buffer.find(_GZIP_MAGIC)) >= 0:
                self.ahead = buffer[magic_index:]
                return


class _GzipMemberReader:
    """A reader for one gzip member that decompresses only up to the record's declared length."""

    def __init__(self, source: _BufferedSource):
        self._source = source
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._content = bytearray()

    def record(self) -> tuple[dict[str, str], bytes]:
        """Read the headers and content block, leaving the source at the end of the member."""
        content = self._content
        while (header_end := content.find(_HEADER_TERMINATOR)) < 0:
            if self._inflater.eof or len(content) > _MAX_HEADER_BYTES:
                raise _CorruptMemberError("bad_framing")
            self._inflate_to(len(content) + _HEADER_CHUNK_BYTES)

        headers = _parse_headers(content[:header_end])
        length = parse_int64(headers.get("content-length"))
        if not content.startswith(b"WARC/") or length is None or length < 0:
            raise _CorruptMemberError("bad_framing")
        start = header_end + len(_HEADER_TERMINATOR)
        # Request one extra byte so that zlib reads the gzip trailer and verifies its checksum.
        self._inflate_to(start + length + len(_HEADER_TERMINATOR) + 1)
        if content[start + length :] != _HEADER_TERMINATOR:
            raise _CorruptMemberError("bad_framing")
        return headers, bytes(content[start : start + length])

    def _inflate_to(self, size: int) -> None:
        source, inflater = self._source, self._inflater
        while len(self._content) < size and not inflater.eof:
            if not source.has_more():
                raise _CorruptMemberError("truncated")
            max_length = min(size - len(self._content), _MAX_HEADER_BYTES)
            try:
                self._content += inflater.decompress(source.ahead, max_length)
            except zlib.error as error:
                raise _CorruptMemberError("bad_gzip") from error
            source.ahead = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )


def parse_int64(text: str | None) -> int | None:
    """Parse a header value as an int64, or return None if missing, invalid or out of range."""
    try:
        number = int(text or "")
    except ValueError:
        return None
    return number if -(2**63) <= number < 2**63 else None


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines."""
    text = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in text.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _verify_record(record: Record, block: bytes) -> Record:
    """Populate the record's HTTP headers and payload, and verify its digests.

    A revisit's payload digest is not checked, because it describes another record.
    """
    headers, payload = record.headers, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_headers, _, payload = block.partition(_HEADER_TERMINATOR)
        record.http_headers = _parse_headers(raw_headers)
    if headers.get("warc-type") != "revisit":
        record.payload = payload
        if not _digest_matches(headers.get("warc-payload-digest"), payload):
            record.status = "bad_payload_digest"
    if not _digest_matches(headers.get("warc-block-digest"), block):
        record.status = "bad_block_digest"
    return record


def _digest_matches(expected: str | None, content: bytes) -> bool:
    """Check `content` against a base32 or base16 digest. Missing or unsupported digests pass."""
    label, _, value = (expected or "").upper().partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, content).digest()
    encoded_digests = base64.b16encode(actual), base64.b32encode(actual).rstrip(b"=")
    return value.encode().rstrip(b"=") in encoded_digests
