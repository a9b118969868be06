"""Serialize and parse WARC 1.1 records. Each record in a ``.warc.gz`` file is one gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_WBITS = zlib.MAX_WBITS | 16
COMPRESSION_LEVEL = 3
READ_BYTES = 2**14
BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed record: its WARC and HTTP headers, keyed by lowercase name, and its payload."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip one record, omitting headers whose value is None."""
    all_headers = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}" for name, value in all_headers.items() if value is not None
    ]
    raw_headers = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        raw_headers + BLANK_LINE + block + BLANK_LINE, COMPRESSION_LEVEL, GZIP_WBITS
    )


def parse_record(data: bytes) -> Record:
    raw_headers, _, body = data.partition(BLANK_LINE)
    headers = _parse_headers(raw_headers)
    block_size = int(headers.get("content-length", -1))
    if (
        not raw_headers.startswith(b"WARC/")
        or block_size < 0
        or body[block_size:] != BLANK_LINE
    ):
        raise ValueError("A gzip member of the archive is not exactly one WARC record")
    if not headers.get("content-type", "").startswith("application/http"):
        return Record(headers, {}, body[:block_size])
    raw_http_headers, _, payload = body[:block_size].partition(BLANK_LINE)
    return Record(headers, _parse_headers(raw_http_headers), payload)


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, compressed length, record) tuples, holding one record in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(READ_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at offset {offset}"
                )
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, parse_record(b"".join(chunks))
        offset += length


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}
