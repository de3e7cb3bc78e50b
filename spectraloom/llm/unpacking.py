"""Stream compressed data of any size as overlapping chunks."""

import bz2
import gzip
import io
import lzma
import string
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

import zstandard

CHUNK_BYTES = 2**20
OVERLAP_BYTES = 2**16
# Chunks can grow to this size to avoid splitting a long run of encoded text, which may itself hold compressed data.
MAX_CHUNK_BYTES = 2**25

_ENCODED_TEXT_CHARS = f"{string.ascii_letters}{string.digits}+/_-=%\\&#;\r\n".encode()

Opener = Callable[[], BinaryIO]


class _ZlibReader(io.RawIOBase):
    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._state = zlib.decompressobj()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data, compressed = b"", True
        while compressed and not data and not self._state.eof:
            compressed = self._state.unconsumed_tail or self._source.read(
                io.DEFAULT_BUFFER_SIZE
            )
            data = self._state.decompress(compressed, len(buffer))
        buffer[: len(data)] = data
        return len(data)


# Magic bytes and stream reader for each compression format.
FORMATS: dict[str, tuple[tuple[bytes, ...], Callable[[BinaryIO], BinaryIO]]] = {
    "gzip": ((b"\x1f\x8b\x08",), gzip.open),
    "zlib": (
        (b"x\x01", b"x^", b"x\x9c", b"x\xda"),
        lambda source: io.BufferedReader(_ZlibReader(source)),
    ),
    "bzip2": ((b"BZh",), bz2.open),
    "xz": ((b"\xfd7zXZ\x00",), lzma.open),
    "zstd": (
        (b"\x28\xb5\x2f\xfd",),
        lambda source: io.BufferedReader(zstandard.open(source)),
    ),
}
MAGIC = tuple(magic for magics, _ in FORMATS.values() for magic in magics)


class Chunk(NamedTuple):
    """A chunk of a stream. ``is_torn`` is true if the size limit forced a split within a run of encoded text."""

    data: bytes
    is_torn: bool = False


def iter_chunks(open_stream: Opener) -> Iterator[Chunk]:
    """Yield overlapping chunks until EOF or the first read or decompression error.

    Every byte range of up to ``OVERLAP_BYTES`` is fully contained in at least one chunk.
    """
    buffer = bytearray()
    with suppress(
        EOFError, OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError
    ), open_stream() as stream:
        while data := stream.read1(OVERLAP_BYTES):
            if len(buffer) >= CHUNK_BYTES:
                in_encoded_run = not buffer[-OVERLAP_BYTES:].translate(
                    None, _ENCODED_TEXT_CHARS
                )
                if not in_encoded_run or len(buffer) >= MAX_CHUNK_BYTES:
                    chunk, buffer = (
                        Chunk(bytes(buffer), in_encoded_run),
                        buffer[-OVERLAP_BYTES:],
                    )
                    yield chunk
            buffer += data
    yield Chunk(bytes(buffer))
