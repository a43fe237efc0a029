"""WARC 1.1 records, and the framing of a Zstandard-compressed WARC file with an embedded dictionary."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping, Sequence

import zstandard

# Skippable frame header: magic number and length. Readers load the dictionary frame and skip all other kinds.
_FRAME_HEADER = struct.Struct("<II")
_DICTIONARY_MAGIC = 0x184D2A5D
_PADDING_MAGIC = 0x184D2A50

_SAMPLE_BYTES_PER_RECORD = 1 << 15
_READ_CHUNK_BYTES = 1 << 12


def encode_message(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Encode the start line and headers of a WARC record or HTTP message, including the terminating blank line."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def decode_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record or HTTP message into its headers, keyed by lowercase name, and its body."""
    head, _, body = message.partition(b"\r\n\r\n")
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    return b"".join(
        [
            encode_message("WARC/1.1", {**headers, "Content-Length": len(block)}),
            block,
            b"\r\n\r\n",
        ]
    )


def decode_record(record: bytes) -> tuple[dict[str, str], bytes]:
    headers, body = decode_message(record)
    length = int(headers.get("content-length", -1))
    if not record.startswith(b"WARC/") or body[length:] != b"\r\n\r\n":
        raise ValueError("A frame does not hold one whole WARC record.")
    return headers, body[:length]


def compress_archive(
    records: Sequence[bytes], dictionary_bytes: int, level: int
) -> bytes:
    """Compress each record into a checksummed frame, after a skippable frame with a dictionary trained on them."""
    dictionary = _train_dictionary(records, dictionary_bytes, level)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    return b"".join(
        [
            _FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(compressed_dict)),
            compressed_dict,
            *map(compressor.compress, records),
        ]
    )


def padding_header(length: int) -> bytes:
    """Return a skippable frame header that makes readers skip the next ``length`` bytes."""
    return _FRAME_HEADER.pack(_PADDING_MAGIC, length)


def decompress_archive(archive: bytes | memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield (frame offset, frame length, record) for each record. Raise if the file is corrupt or truncated."""
    data = memoryview(archive)
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(data):
        if len(data) - offset < _FRAME_HEADER.size:
            raise ValueError("The archive ends inside a frame.")
        magic, length = _FRAME_HEADER.unpack_from(data, offset)
        if magic >> 4 == _PADDING_MAGIC >> 4:
            end = offset + _FRAME_HEADER.size + length
            if end > len(data):
                raise ValueError("The archive ends inside a frame.")
            if magic == _DICTIONARY_MAGIC:
                decompressor = zstandard.ZstdDecompressor(
                    _load_dictionary(bytes(data[end - length : end]))
                )
        else:
            record, end = _read_frame(decompressor, data, offset)
            yield offset, end - offset, record
        offset = end


def _train_dictionary(
    records: Sequence[bytes], dictionary_bytes: int, level: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary on an evenly spaced sample of records totalling about 32 times the dictionary size."""
    total_bytes = sum(map(len, records))
    samples = [
        record[:_SAMPLE_BYTES_PER_RECORD]
        for record in records[:: max(1, total_bytes // (32 * dictionary_bytes))]
    ]
    # Training fails with too few samples, so repeat them for very small archives.
    samples *= -(-16 // len(samples))
    return zstandard.train_dictionary(
        max(1024, min(dictionary_bytes, total_bytes // 32)),
        samples,
        k=512,
        d=8,
        level=level,
    )


def _load_dictionary(dict_data: bytes) -> zstandard.ZstdCompressionDict:
    if dict_data.startswith(zstandard.FRAME_HEADER):
        dict_data = zstandard.ZstdDecompressor().decompressobj().decompress(dict_data)
    return zstandard.ZstdCompressionDict(dict_data)


def _read_frame(
    decompressor: zstandard.ZstdDecompressor, data: memoryview, offset: int
) -> tuple[bytes, int]:
    stream, parts = decompressor.decompressobj(), []
    while not stream.eof:
        chunk = data[offset : offset + _READ_CHUNK_BYTES]
        if not chunk:
            raise ValueError("The archive ends inside a frame.")
        parts.append(stream.decompress(chunk))
        offset += len(chunk)
    return b"".join(parts), offset - len(stream.unused_data)
