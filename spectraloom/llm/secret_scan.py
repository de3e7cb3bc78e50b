"""Detect credentials in text, including inside arbitrarily nested URL, Unicode, base64, hex and compression layers."""

import math
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spectraloom.llm.decoding import ENCODING_PATTERNS, Layer, decode_layers
from spectraloom.llm.frames import doc_id, sanitize_text
from spectraloom.llm.texts import Columns, map_texts

# Maps each kind of secret to a regex that captures it and the minimum length of the capture group.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
    "private_key": (r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*)", 60),
    "web_token": (
        r"\b(eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,})",
        40,
    ),
    "service_token": (
        r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,})",
        24,
    ),
    "url_password": (r"://[^\s/:@]+:([^\s/:@]+)@", 6),
}
# Marks a compressed blob that was not fully scanned. Treat it as a secret.
OPAQUE = "opaque"
KINDS = (*RULES, OPAQUE)

_COMPILED = {
    kind: (re.compile(pattern.encode()), min_length)
    for kind, (pattern, min_length) in RULES.items()
}
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _ in RULES.values()), *ENCODING_PATTERNS]
)


class Finding(NamedTuple):
    """A detected secret, with its span in code points (end exclusive) and its encoding layers, outermost first."""

    kind: str
    start: int
    end: int
    encodings: list[str]


def _iter_matches(
    layer: Layer, whole_assignments: bool
) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, min_length) in _COMPILED.items():
        group = 0 if whole_assignments and kind == "assign" else 1
        yield from (
            (kind, *match.span(group))
            for match in pattern.finditer(layer.data)
            if len(match[1]) >= min_length
        )
    if layer.opaque:
        yield OPAQUE, 0, len(layer.data)


def find_secrets(
    text: bytes, max_blob_bytes: float = math.inf, whole_assignments: bool = False
) -> list[Finding]:
    """Find secrets in UTF-8 text, sorted by start, then kind. Deduplicate across layers, keeping the shallowest."""
    matches = {}
    for layer in decode_layers(text, max_blob_bytes):
        for kind, start, end in _iter_matches(layer, whole_assignments):
            span, encodings = layer.trace(start, end)
            matches[kind, span] = min(
                matches.get((kind, span), encodings), encodings, key=len
            )
    if not matches:
        return []
    char_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    findings = [
        Finding(kind, *char_offsets.searchsorted(span).tolist(), path)
        for (kind, span), path in matches.items()
    ]
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def scan_secrets(
    docs: DataFrame, max_blob_bytes: float = math.inf, whole_assignments: bool = False
) -> DataFrame:
    """Return ``doc_id`` and a ``findings`` array of ``kind, start, end, encodings`` for each document.

    The span of an encoded secret covers the characters that encode it; for a compressed secret it covers the whole
    blob. Null or empty text has no findings, and text is never truncated. Rows are scanned independently, without a
    shuffle, so null ids and duplicate rows are preserved. Other columns are ignored, and empty input produces empty
    output.

    An 'assign' finding covers the assigned value. With ``whole_assignments``, it starts at the keyword instead.

    Blobs are fully decompressed, in time proportional to their decompressed size. Set ``max_blob_bytes`` to guard
    against decompression bombs; larger blobs are then reported as 'opaque'. A blob is also 'opaque' if it contains
    nested compressed data in a single encoded run of more than 32 MB.
    """
    scan_text = partial(
        find_secrets, max_blob_bytes=max_blob_bytes, whole_assignments=whole_assignments
    )

    def scan_batch(column: pa.Array) -> Columns:
        texts = column.cast(pa.large_binary())
        prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        return {
            "findings": [
                scan_text(text.as_py()) if matched else []
                for text, matched in zip(texts, prefilter_mask)
            ]
        }

    ddl = "findings array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
    return map_texts(docs.select(doc_id(), sanitize_text()), scan_batch, ddl)
