"""Serialize WARC records as gzip members and read them sequentially from a stream."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

CHUNK_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 24

_GZIP = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """The record at `offset`: its header fields (lowercase names) and payload, or a parse error."""

    offset: int
    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes | None
    error: str | None


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize `block` as one gzip member with its length, digest and the non-null `fields`."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP)


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Yield each record of `archive`, holding one in memory at a time.

    A member that fails decompression, framing or digest checks yields a record with only `offset`
    and `error`. The reader then resynchronizes at the next member, which is the only time it seeks.
    """
    offset, lookahead, resyncing = 0, b"", False
    while lookahead := lookahead or archive.read(CHUNK_BYTES):
        member = _Member(archive, lookahead)
        try:
            record = Record(
                offset, *_parse_member(io.BufferedReader(member, CHUNK_BYTES)), None
            )
        except (ValueError, zlib.error) as error:
            # While resyncing, do not report false matches of the gzip magic bytes as new errors.
            if not resyncing or member.is_record:
                yield Record(offset, {}, {}, None, str(error))
            (offset, lookahead), resyncing = _next_member(archive, offset + 1), True
        else:
            yield record
            lookahead, resyncing = member.inflater.unused_data, False
            offset += member.taken - len(lookahead)


class _Member(io.RawIOBase):
    """Decompressed stream of a gzip member that starts in `lookahead` and continues in `archive`."""

    def __init__(self, archive: BinaryIO, lookahead: bytes) -> None:
        self.archive = archive
        self.ahead = lookahead
        self.taken = len(lookahead)
        self.inflater = zlib.decompressobj(_GZIP)
        self.start = b""

    @property
    def is_record(self) -> bool:
        return self.start == b"WARC/"

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.inflater.eof:
            if not self.ahead:
                self.ahead = self.archive.read(CHUNK_BYTES)
                self.taken += len(self.ahead)
                if not self.ahead:
                    raise ValueError("the archive ends within a record")
            data = self.inflater.decompress(self.ahead, len(buffer))
            self.ahead = self.inflater.unconsumed_tail
            if data:
                self.start = (self.start + data[:5])[:5]
                buffer[: len(data)] = data
                return len(data)
        return 0


def _parse_member(member: BinaryIO) -> tuple[dict[str, str], dict[str, str], bytes]:
    if not member.readline(16).startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    header = bytearray()
    while (line := member.readline(MAX_HEADER_BYTES)) != b"\r\n":
        header += line
        if not line or len(header) > MAX_HEADER_BYTES:
            raise ValueError("the header does not end")
    fields = _fields(header)
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no valid Content-Length")
    # Read in chunks so that an incorrect Content-Length cannot cause a huge allocation.
    chunks = []
    remaining_bytes = int(fields["content-length"])
    while chunk := member.read(min(remaining_bytes, 1 << 20)):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if remaining_bytes or member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise ValueError("the gzip member does not end where Content-Length says")

    payload = block = b"".join(chunks)
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    _verify_digest(fields, "warc-block-digest", block)
    if fields.get("warc-type") != "revisit" and "warc-truncated" not in fields:
        _verify_digest(fields, "warc-payload-digest", payload)
    return fields, _fields(http_header), payload


def _fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n"))
    return {name.lower(): value.strip(" \t") for name, colon, value in pairs if colon}


def _verify_digest(fields: dict[str, str], field_name: str, content: bytes) -> None:
    """Verify `content` against the hex or Base32 digest in `field_name`, if present."""
    if field_name in fields:
        algorithm, _, expected = fields[field_name].lower().partition(":")
        digest = hashlib.new(algorithm.replace("-", ""), content).digest()
        if expected != digest.hex():
            if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
                "="
            ):
                raise ValueError(f"{field_name} does not match")


def _next_member(archive: BinaryIO, offset: int) -> tuple[int, bytes]:
    """Find the next gzip header from `offset`; return its offset and first bytes (empty at EOF)."""
    archive.seek(offset)
    buffer = b""
    while chunk := archive.read(CHUNK_BYTES):
        offset += max(len(buffer) - 2, 0)
        buffer = buffer[-2:] + chunk
        if (index := buffer.find(_GZIP_MAGIC)) >= 0:
            return offset + index, buffer[index:]
    return offset, b""
