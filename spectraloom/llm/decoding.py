"""Recursive decoding of nested encodings, tracking the source offset of every decoded byte.

Only the segment around an escape is rewritten, compressed data is read in chunks, and a layer is released once all of
its nested layers have been decoded. Memory use therefore scales with nesting depth rather than decoded size.
"""

import binascii
import html
import io
import math
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO, NamedTuple

from xxhash import xxh3_128_digest

from spectraloom.llm import unpacking

# Maximum number of visited layers to cache, beyond those still on the stack. Eviction can only cause repeated work.
REMEMBERED_LAYERS = 2**18

PERCENT_ESCAPE = r"%[0-9A-Fa-f]{2}"
CHARACTER_ESCAPE = (
    r"\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|[\\/\"'nrt])"
    r"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[a-z]{2,8});"
)
BASE64_RUN = r"[A-Za-z0-9+/_-]{16,}"
# UTF-8 byte sequences of full-width ASCII variants and zero-width characters.
CONFUSABLE_CHAR = r"\xEF\xBC[\x81-\xBF]|\xEF\xBD[\x80-\x9E]|\xE2\x80[\x8B-\x8D]|\xE2\x81\xA0|\xEF\xBB\xBF|\xC2\xAD"
# A text can contain a nested layer only if its bytes match one of these patterns.
ENCODING_PATTERNS = (PERCENT_ESCAPE, CHARACTER_ESCAPE, BASE64_RUN, CONFUSABLE_CHAR)

_PERCENT = re.compile(PERCENT_ESCAPE.encode())
_UNICODE = re.compile(f"{CHARACTER_ESCAPE}|{CONFUSABLE_CHAR}".encode())
_BASE64 = re.compile(BASE64_RUN.encode())
_WRAPPED_BASE64 = re.compile(
    rb"(?<![A-Za-z0-9+/])(?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]+"
)
_HEX = re.compile(rb"[0-9A-Fa-f]{24,}")
_CONTROL_BYTE = re.compile(rb"[\x00-\x08\x0E-\x1F\x7F]")
_READABLE_RUN = re.compile(rb"[\x20-\x7E]{14}")
_URL_SAFE = bytes.maketrans(b"-_", b"+/")
# No escape, encoded run or secret spans this delimiter, before or after decoding.
_DELIMITER = re.compile(rb"[.,!?)\]}>]\s")
_UP_TO_LAST_DELIMITER = re.compile(b"(?s:.*" + _DELIMITER.pattern + b")?")

Span = tuple[int, int]


class _Origin(NamedTuple):
    """A layer's lineage: its ``encoding``, a function mapping its spans to the parent layer, and the parent's origin."""

    encoding: str
    to_parent: Callable[[int, int], Span]
    parent: "_Origin | None"


@dataclass(frozen=True)
class Layer:
    """Decoded bytes and their origin. For the first chunk of a stream, ``open_whole`` opens the entire stream.

    ``is_torn`` is inherited from the chunk the layer was decoded from (see ``unpacking.iter_chunks``). ``opaque`` means
    that compressed data beyond this layer was left unread.
    """

    data: bytes
    origin: _Origin | None = None
    open_whole: unpacking.Opener | None = None
    is_torn: bool = False
    opaque: bool = False

    def inner(
        self, data: bytes, encoding: str, to_parent: Callable[[int, int], Span]
    ) -> "Layer":
        return Layer(
            data, _Origin(encoding, to_parent, self.origin), is_torn=self.is_torn
        )

    def trace(self, start: int, end: int) -> tuple[Span, list[str]]:
        """Return a span's source span in the outermost layer, and its encodings from outermost to innermost."""
        origin, encodings = self.origin, []
        while origin:
            start, end = origin.to_parent(start, end)
            encodings.append(origin.encoding)
            origin = origin.parent
        return (start, end), encodings[::-1]

    def identity(self) -> tuple[bytes, Span, bool]:
        return xxh3_128_digest(self.data), self.trace(0, len(self.data))[0], self.opaque


def _unescape_segment(
    layer: Layer, span: Span, encoding: str, pattern: re.Pattern, decode: Callable
) -> Layer:
    starts, edits, offset = [0], [(0, 0, 0)], span[0]

    def replace(match: re.Match) -> bytes:
        decoded, (new_end, _, old_end) = decode(match[0]), edits[-1]
        if decoded != match[0]:
            starts.append(new_end + match.start() - old_end)
            edits.append((starts[-1] + len(decoded), *match.span()))
        return decoded

    def to_source_span(position: int) -> Span:
        new_end, old_start, old_end = edits[bisect_right(starts, position) - 1]
        old_position = old_end + position - new_end
        return (
            (old_start, old_end)
            if position < new_end
            else (old_position, old_position + 1)
        )

    data = pattern.sub(replace, layer.data[slice(*span)])
    return layer.inner(
        data,
        encoding,
        lambda start, end: (
            offset + to_source_span(start)[0],
            offset + to_source_span(end - 1)[1],
        ),
    )


def _unescaped_layers(
    layer: Layer, encoding: str, pattern: re.Pattern, decode: Callable[[bytes], bytes]
) -> Iterator[Layer]:
    """Yield an unescaped layer for each delimited segment that contains escapes.

    The whole segment is included because a secret may be only partially escaped.
    """
    data, end = layer.data, 0
    while escape := pattern.search(data, end):
        start = _UP_TO_LAST_DELIMITER.match(data, end, escape.start()).end()
        delimiter = _DELIMITER.search(data, escape.end())
        end = delimiter.end() if delimiter else len(data)
        inner = _unescape_segment(layer, (start, end), encoding, pattern, decode)
        if inner.data.startswith(unpacking.MAGIC):
            inner = _unescape_segment(
                layer, (start, end := len(data)), encoding, pattern, decode
            )
        if inner.data != data[start:end]:
            yield inner


def _decode_character(escape: bytes) -> bytes:
    text = escape.decode()
    if text[0] == "&":
        return html.unescape(text).encode()
    if text[0] != "\\":
        return (
            b""
            if unicodedata.category(text) == "Cf"
            else unicodedata.normalize("NFKC", text).encode()
        )
    if text[1] == "x":
        return bytes.fromhex(text[2:])
    if len(text) > 2:
        return chr(int(text[2:], 16)).encode(errors="replace")
    return {"n": b"\n", "r": b"\r", "t": b"\t"}.get(text[1], escape[1:])


def _is_plausible_payload(data: bytes) -> bool:
    """Return whether decoded bytes look like text or compressed data.

    Long words and hashes also match the base64 pattern, but decode to noise.
    """
    is_text = not _CONTROL_BYTE.search(data) and "\ufffd" not in data.decode(
        errors="replace"
    )
    return (
        is_text or data.startswith(unpacking.MAGIC) or bool(_READABLE_RUN.search(data))
    )


def _base64_layers(layer: Layer, match: re.Match) -> Iterator[Layer]:
    """Decode a base64 run at all four alignments, since it may be prefixed with unrelated text."""
    digits = match[0].translate(_URL_SAFE, b"\r\n")
    positions = range(*match.span())
    if len(digits) < len(positions):
        positions = [
            position for position in positions if layer.data[position] not in b"\r\n"
        ]
    for skip in range(4):
        aligned = digits[skip:-1] if (len(digits) - skip) % 4 == 1 else digits[skip:]
        if _is_plausible_payload(data := binascii.a2b_base64(aligned + b"==")):

            def to_parent(start: int, end: int, skip: int = skip) -> Span:
                return (
                    positions[skip + start * 4 // 3],
                    positions[skip + (end * 4 - 1) // 3] + 1,
                )

            yield layer.inner(data, "base64", to_parent)


def _hex_layers(layer: Layer, match: re.Match) -> Iterator[Layer]:
    for offset in (match.start(), match.start() + 1):
        if _is_plausible_payload(
            data := binascii.a2b_hex(
                layer.data[offset : match.end() - (match.end() - offset) % 2]
            )
        ):
            yield layer.inner(
                data,
                "hex",
                lambda start, end, offset=offset: (
                    offset + 2 * start,
                    offset + 2 * end,
                ),
            )


def _decompressed_layers(
    layer: Layer, name: str, reader: Callable[[BinaryIO], BinaryIO], limit: float
) -> Iterator[Layer]:
    """Yield a layer for each decompressed chunk of a blob. Every chunk maps back to the entire compressed blob."""
    open_compressed = layer.open_whole or partial(io.BytesIO, layer.data)
    blob_span = (0, len(layer.data))
    n_bytes = 0
    origin = _Origin(name, lambda start, end: blob_span, layer.origin)

    def open_decompressed() -> BinaryIO:
        return reader(open_compressed())

    for chunk_idx, (data, is_torn) in enumerate(
        unpacking.iter_chunks(open_decompressed)
    ):
        n_bytes += len(data)
        is_stream_head = chunk_idx == 0 and len(data) >= unpacking.CHUNK_BYTES
        opaque = n_bytes > limit or layer.is_torn
        yield Layer(
            data, origin, open_decompressed if is_stream_head else None, is_torn, opaque
        )
        if n_bytes > limit:
            return


def _inner_layers(layer: Layer, limit: float) -> Iterator[Layer]:
    for name, (magics, reader) in unpacking.FORMATS.items():
        if layer.data.startswith(magics):
            yield from _decompressed_layers(layer, name, reader, limit)
    yield from _unescaped_layers(
        layer, "url", _PERCENT, lambda escape: binascii.a2b_hex(escape[1:])
    )
    yield from _unescaped_layers(layer, "unicode", _UNICODE, _decode_character)
    runs = list(_BASE64.finditer(layer.data))
    for run in runs:
        yield from _base64_layers(layer, run)
        for match in _HEX.finditer(layer.data, *run.span()):
            yield from _hex_layers(layer, match)
    if any(len(run[0]) >= 60 for run in runs):
        for match in _WRAPPED_BASE64.finditer(layer.data):
            yield from _base64_layers(layer, match)


def decode_layers(data: bytes, max_blob_bytes: float = math.inf) -> Iterator[Layer]:
    """Yield the input and all of its nested layers in depth-first pre-order.

    Layers are deduplicated by content and source span. This breaks cycles and avoids repeated work when independent
    encodings can be decoded in any order. A compressed blob that expands to more than ``max_blob_bytes`` ends with an
    opaque layer; other blobs are unaffected.
    """
    stack = [(None, iter([Layer(data)] if data else []))]
    seen = set()
    while stack:
        if (layer := next(stack[-1][1], None)) is None:
            stack.pop()
        elif layer.data and (identity := layer.identity()) not in seen:
            yield layer
            stack.append((identity, _inner_layers(layer, max_blob_bytes)))
            seen.add(identity)
            if len(seen) > REMEMBERED_LAYERS + len(stack):
                seen = {active_identity for active_identity, _ in stack}
