"""Serialize and parse WARC 1.1 records and their Zstandard container, as specified by the IIPC.

An archive may start with a skippable frame containing a dictionary; each record is one frame.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers in on-disk byte order, for dictionary, skippable and compressed frames.
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
SKIPPABLE_MAGICS = tuple(
    bytes([first_byte]) + DICTIONARY_MAGIC[1:] for first_byte in range(0x50, 0x60)
)
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"

MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
TYPES_WITH_TARGET = (
    "request",
    "response",
    "resource",
    "revisit",
    "conversion",
    "continuation",
)
MAX_RECORD_BYTES = 1 << 30

_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20
# Frames are decompressed in chunks of this many bytes, so oversized records are detected early.
_STEP_BYTES = 2048
# From RFC 8878: the maximum frame header size, the header's checksum flag, and the RLE block type.
_MAX_HEADER_BYTES = 18
_HAS_CHECKSUM = 0x04
_RLE_BLOCK = 1
_FIELD_PATTERN = re.compile(r"([!-9;-~]+):[ \t]*(.*)", re.DOTALL)
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")


class InvalidRecordError(ValueError):
    """Raised when a frame or the record it contains is invalid."""


class Record(NamedTuple):
    """A parsed record with lower-case header names. The payload is the content block without any HTTP headers."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def format_digest(content: bytes, algorithm: str = "sha1") -> str:
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, content).digest()).decode()}"


def format_header_block(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize the first line and all fields that are not None, followed by a blank line."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    integrity_fields = {
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    return (
        format_header_block("WARC/1.1", {**fields, **integrity_fields})
        + block
        + _BLANK_LINE
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed


def parse_record(content: bytes) -> Record:
    """Parse one record, validating its version, mandatory fields, length, terminator and digests."""
    header_block, separator, rest = content.partition(_BLANK_LINE)
    version, headers, is_well_formed = _parse_header_block(header_block)
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise InvalidRecordError("no WARC version line")
    if not (separator and is_well_formed):
        raise InvalidRecordError("malformed header")
    required_fields = MANDATORY_FIELDS + ("warc-target-uri",) * (
        headers.get("warc-type") in TYPES_WITH_TARGET
    )
    if missing := [name for name in required_fields if not headers.get(name)]:
        raise InvalidRecordError(f"missing {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise InvalidRecordError("malformed warc-date")
    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise InvalidRecordError("content-length does not match the block")
    _verify_digest(headers, "warc-block-digest", block)

    http_headers, payload = {}, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_header_block, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_header_block(http_header_block)[1]
    is_partial = (
        headers["warc-type"] == "revisit"
        or {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    if not is_partial and "transfer-encoding" not in http_headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return Record(headers, http_headers, payload)


def _parse_header_block(header_block: bytes) -> tuple[str, dict[str, str], bool]:
    """Return the first line, the parsed fields, and whether all field lines are well formed.

    Folded lines are unfolded, and the values of repeated fields are joined with commas.
    """
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_block.decode(errors="replace")
    ).split("\r\n")
    matches = [_FIELD_PATTERN.fullmatch(line) for line in lines]
    fields = {}
    for match in filter(None, matches):
        name = match[1].lower()
        value = match[2].rstrip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first_line, fields, all(matches)


def _verify_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(actual).decode().lower().rstrip("="),
            actual.hex(),
        ):
            raise InvalidRecordError(f"{name} does not match")


class ArchiveReader:
    """Reads an archive from a seekable stream, keeping one record in memory at a time."""

    def __init__(self, stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES):
        self._stream = stream
        self._max_record_bytes = max_record_bytes
        self._buffer, self._buffer_start = b"", 0
        self._decompressor = zstandard.ZstdDecompressor()
        self._size = stream.seek(0, 2)

    def __iter__(self) -> Iterator[tuple[int, Record | InvalidRecordError]]:
        return self.read(0, self._size)

    def splits(self, split_bytes: int) -> Iterator[tuple[int, int]]:
        """Yield frame-aligned byte ranges of about ``split_bytes`` each, reading only frame and block lengths."""
        start = offset = 0
        while offset < self._size:
            offset = self._frame_end(offset) or self._next_frame(offset + 1)
            if offset - start >= split_bytes or offset >= self._size:
                yield start, offset
                start = offset

    def read(
        self, start: int, stop: int
    ) -> Iterator[tuple[int, Record | InvalidRecordError]]:
        """Yield the offset and the record or error for each frame in a split, continuing past corrupt frames."""
        if start and self._peek(0, 4) == DICTIONARY_MAGIC:
            # Only the first split reports a corrupt dictionary.
            with suppress(InvalidRecordError, zstandard.ZstdError):
                self._load_dictionary(self._skip(0))
        while start < stop and (magic := self._peek(start, 4)):
            end = None
            try:
                if magic in SKIPPABLE_MAGICS:
                    end = self._skip(start)
                    if start == 0 and magic == DICTIONARY_MAGIC:
                        self._load_dictionary(end)
                else:
                    content, end = self._decode(start)
                    yield start, parse_record(content)
            except (InvalidRecordError, zstandard.ZstdError) as error:
                yield start, InvalidRecordError(str(error))
            start = end or self._next_frame(start + 1)

    def _peek(self, start: int, size: int) -> bytes:
        if (
            not self._buffer_start
            <= start
            <= self._buffer_start + len(self._buffer) - size
        ):
            self._stream.seek(start)
            self._buffer, self._buffer_start = (
                self._stream.read(max(size, _READ_BYTES)),
                start,
            )
        return self._buffer[
            start - self._buffer_start : start - self._buffer_start + size
        ]

    def _skip(self, start: int) -> int:
        end = start + 8 + int.from_bytes(self._peek(start, 8)[4:], "little")
        if end > self._size:
            raise InvalidRecordError("truncated skippable frame")
        return end

    def _frame_end(self, start: int) -> int | None:
        """Return the frame's declared end offset if another frame or EOF follows it, otherwise None."""
        try:
            end = (
                self._skip(start)
                if self._peek(start, 4) in SKIPPABLE_MAGICS
                else self._skip_blocks(start)
            )
        except (InvalidRecordError, zstandard.ZstdError):
            return None
        return (
            end if self._peek(end, 4) in (FRAME_MAGIC, b"", *SKIPPABLE_MAGICS) else None
        )

    def _skip_blocks(self, start: int) -> int:
        header = self._peek(start, _MAX_HEADER_BYTES)
        if not header.startswith(FRAME_MAGIC):
            raise InvalidRecordError("no frame")
        offset = start + zstandard.frame_header_size(header)
        is_last = False
        while not is_last:
            block_header = int.from_bytes(self._peek(offset, 3), "little")
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            size = block_header >> 3
            offset += (
                3
                + (1 if block_type == _RLE_BLOCK else size)
                + (4 if is_last and header[4] & _HAS_CHECKSUM else 0)
            )
            if offset > self._size:
                raise InvalidRecordError("truncated frame")
        return offset

    def _load_dictionary(self, end: int) -> None:
        content = (
            self._decode(8)[0]
            if self._peek(8, 4) == FRAME_MAGIC
            else self._peek(8, end - 8)
        )
        self._decompressor = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(content)
        )

    def _decode(self, offset: int) -> tuple[bytes, int]:
        decoder = self._decompressor.decompressobj()
        content = bytearray()
        while not decoder.eof:
            if not (chunk := self._peek(offset, _STEP_BYTES)):
                raise InvalidRecordError("truncated frame")
            content += decoder.decompress(chunk)
            offset += len(chunk)
            if len(content) > self._max_record_bytes:
                raise InvalidRecordError(
                    f"record exceeds {self._max_record_bytes} bytes"
                )
        return bytes(content), offset - len(decoder.unused_data)

    def _next_frame(self, offset: int) -> int:
        while len(window := self._peek(offset, _STEP_BYTES)) >= len(FRAME_MAGIC):
            if FRAME_MAGIC in window:
                return offset + window.index(FRAME_MAGIC)
            offset += len(window) - len(FRAME_MAGIC) + 1
        return offset + len(window)
