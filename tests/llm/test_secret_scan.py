"""All credentials in here are made up for the tests and open nothing."""

import base64
import bz2
import gzip
import hashlib
import io
import lzma
import random
import re
import zlib
from collections import Counter
from contextlib import suppress
from urllib.parse import quote_from_bytes

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from spectraloom.llm import decoding, unpacking
from spectraloom.llm.decoding import decode_layers
from spectraloom.llm.queries import nested_secrets
from spectraloom.llm.secret_scan import RULES, find_secrets, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    make_doc_rows,
    generate_prose,
)

SECRET = b'note password = "made-up.value42" end'
ACCESS_KEY = "AKIA" + "MADEUP0000000000"

ENCODERS = {
    "url": lambda data: quote_from_bytes(data, safe="").encode(),
    "unicode": lambda data: "".join(f"\\u{byte:04x}" for byte in data).encode(),
    "entities": lambda data: "".join(f"&#{byte};" for byte in data).encode(),
    "base64": base64.b64encode,
    "url-safe base64": lambda data: base64.urlsafe_b64encode(data).rstrip(b"="),
    "wrapped base64": lambda data: base64.encodebytes(
        gzip.compress(data + b" " + generate_prose(1, 20).encode())
    ).strip(),
    "hex": lambda data: data.hex().upper().encode(),
    **{
        packer.__name__: lambda data, packer=packer: base64.b64encode(
            packer.compress(data)
        )
        for packer in (gzip, zlib, bz2, lzma, zstandard)
    },
}


def find_secret_substrings(text: str) -> list[tuple]:
    return [
        (kind, text[start:end], encodings)
        for kind, start, end, encodings in find_secrets(text.encode())
    ]


@settings(deadline=None, max_examples=150)
@given(st.lists(st.sampled_from(list(ENCODERS)), min_size=1, max_size=4))
def test_a_secret_is_found_under_any_nesting(names):
    blob = SECRET
    for name in names:
        blob = ENCODERS[name](blob)
    findings = [
        finding
        for finding in find_secrets("é😀 see ".encode() + blob + b" (end)")
        if finding.kind == "assign"
    ]
    assert findings
    assert all(
        7 <= finding.start < finding.end <= 7 + len(blob) for finding in findings
    )


def test_depth_has_no_limit():
    blob = SECRET
    for _ in range(30):
        blob = ENCODERS["zlib"](blob)
    assert [len(finding.encodings) for finding in find_secrets(blob)] == [60]


def test_spans_cover_just_the_characters_that_encode_the_secret():
    assert find_secret_substrings("é?a=%20&token%3D%22abc%2Fdefgh%22&b") == [
        ("assign", "abc%2Fdefgh", ["url"])
    ]
    assert find_secret_substrings("ｔｏｋｅｎ：ab\u200bcdefgh!") == [
        ("assign", "ab\u200bcdefgh", ["unicode"])
    ]
    blob = base64.b64encode(b"my token=abcdefghi, bye").decode()
    assert find_secret_substrings(f"é x{blob}") == [
        ("assign", base64.b64encode(b"abcdefghi").decode(), ["base64"])
    ]
    assert find_secret_substrings(f"%41 {ACCESS_KEY}") == [("access", ACCESS_KEY, [])]
    assert find_secret_substrings("db://nobody:made-up@host.invalid") == [
        ("url_password", "made-up", [])
    ]


def test_a_layer_that_unpacks_to_itself_is_opened_once(monkeypatch):
    monkeypatch.setattr(
        unpacking,
        "FORMATS",
        {"mirror": ((b"ab", b"ba"), lambda data: io.BytesIO(data.read()[::-1]))},
    )
    monkeypatch.setattr(decoding, "REMEMBERED_LAYERS", -2)
    assert [layer.data for layer in decode_layers(b"ab")] == [b"ab", b"ba"]
    assert list(decode_layers(b"")) == []


def test_a_bomb_is_read_in_chunks_and_hides_nothing_beside_it():
    bomb = ENCODERS["gzip"](b" " * 6 * 10**7 + SECRET)
    deep = SECRET
    for _ in range(3):
        deep = base64.b64encode(deep)
    text = bomb + b" and " + deep
    beside = ("assign", ["base64"] * 3)
    assert [(kind, path) for kind, *_, path in find_secrets(text)] == [
        ("assign", ["base64", "gzip"]),
        beside,
    ]
    assert [(kind, path) for kind, *_, path in find_secrets(text, 10_000)] == [
        ("opaque", ["base64", "gzip"]),
        beside,
    ]
    assert (
        max(len(layer.data) for layer in decode_layers(text))
        < 2 * unpacking.CHUNK_BYTES
    )


def test_escapes_in_a_long_text_cost_only_their_surroundings():
    deep = SECRET
    for _ in range(40):
        deep = ENCODERS["url"](deep)
    text = b" ".join(
        [
            generate_prose(1, 200_000).encode(),
            b"&" + b"amp;" * 9,
            deep,
            generate_prose(2, 200_000).encode(),
        ]
    )
    # A percent sign that was escaped so often is also a long run of hex digits.
    assert [(kind, path) for kind, *_, path in find_secrets(text) if kind != "hex"] == [
        ("assign", ["url"] * 40)
    ]
    assert sum(len(layer.data) for layer in decode_layers(text)) < 1.2 * len(text)


@pytest.mark.parametrize(
    "outer", [gzip, zlib, bz2, lzma, zstandard], ids=lambda packer: packer.__name__
)
def test_nothing_hides_at_the_edge_of_a_chunk(monkeypatch, outer):
    for name, size in {
        "CHUNK_BYTES": 1024,
        "OVERLAP_BYTES": 128,
        "MAX_CHUNK_BYTES": 16_384,
    }.items():
        monkeypatch.setattr(unpacking, name, size)

    def kinds(content: bytes) -> list[str]:
        return [
            finding.kind for finding in find_secrets(ENCODERS[outer.__name__](content))
        ]

    filler = generate_prose(3, 2000).encode()
    assert all(
        kinds(filler[:at] + b" " + SECRET + filler[:999]) == ["assign"]
        for at in range(960, 1180, 11)
    )
    assert (
        kinds(gzip.compress(filler + SECRET))
        == kinds(filler + ENCODERS["zlib"](filler + SECRET))
        == ["assign"]
    )
    assert kinds(ENCODERS["zlib"](generate_prose(4, 20_000).encode() + SECRET)) == [
        "opaque"
    ]


def reference_findings(cells: list[tuple[int, int, int]]) -> set[tuple]:
    """Recursion over whole layers of URL, base64 and gzip, in which every byte carries its span of the text."""
    data = bytes(cell[0] for cell in cells)
    found = set()

    def span(start: int, end: int) -> tuple[int, int]:
        return cells[start][1], cells[end - 1][2]

    for kind, (pattern, least) in RULES.items():
        found |= {
            (kind, *span(*m.span(1)))
            for m in re.finditer(pattern.encode(), data)
            if len(m[1]) >= least
        }
    units = re.finditer(rb"(?s)%([0-9A-Fa-f]{2})|.", data)
    inner = [
        [
            (int(unit[1], 16) if unit[1] else unit[0][0], *span(*unit.span()))
            for unit in units
        ]
    ]
    for run in re.finditer(rb"[A-Za-z0-9+/_-]{16,}", data):
        for first in range(run.start(), run.start() + 4):
            decoded = base64.urlsafe_b64decode(
                data[first : run.end() - ((run.end() - first) % 4 == 1)] + b"=="
            )
            places = [
                span(first + at * 4 // 3, first + at * 4 // 3 + 2)
                for at in range(len(decoded))
            ]
            inner.append([(byte, *place) for byte, place in zip(decoded, places)])
    with suppress(zlib.error):
        inner.append(
            [
                (byte, *span(0, len(data)))
                for byte in zlib.decompressobj(31).decompress(data)
            ]
        )
    return found.union(
        *(reference_findings(layer) for layer in inner if layer and layer != cells)
    )


@settings(deadline=None, max_examples=60, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(["url", "base64", "gzip"]), max_size=3),
        min_size=1,
        max_size=3,
    )
)
def test_spans_equal_those_of_a_plain_recursive_decoder(nestings):
    text = b""
    for number, names in enumerate(nestings):
        blob = f"First, {ACCESS_KEY}. Then ".encode() + SECRET
        for name in names:
            blob = b"see " + ENCODERS[name](blob) + b", 100%25 sure"
        text += generate_prose(number, 12).encode("ascii", "ignore") + b" " + blob
    expected = reference_findings([(byte, at, at + 1) for at, byte in enumerate(text)])
    assert {finding[:3] for finding in find_secrets(text)} == expected


@pytest.mark.parametrize(
    "text",
    [
        generate_prose(1, 5000),
        "100%25 &amp; \\n " + "Donaudampfschifffahrtsgesellschaft " * 3,
    ],
)
def test_clean_text_has_no_findings(text):
    assert find_secret_substrings(text) == []


def test_plain_secrets_are_counted_in_every_row(spark, out):
    chance = random.Random(0)
    atoms = [
        "Password",
        "API_key",
        "toKen",
        "ſecret",
        *'=" é',
        " : ",
        "short",
        "0a1b2c3d" * 2,
        "AKIA",
        "MADEUP00",
    ]
    texts = ["".join(chance.choices(atoms, k=40)) for _ in range(300)]
    encoded = [ENCODERS["gzip"](SECRET).decode(), "ｔｏｋｅｎ：abcdefgh"]
    rows = [
        *EDGE_CASE_ROWS,
        *make_doc_rows([*encoded, f"{generate_prose(2, 90_000)} {ACCESS_KEY}", *texts]),
    ]
    documents(spark, rows).write.parquet(f"{out}/documents.parquet")
    kinds = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }

    def plain(text):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, least) in kinds.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= least
        ]
        listed = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        )
        return (
            *[sum(span[0] == kind for span in spans) for kind in kinds],
            hashlib.sha256(listed.encode()).hexdigest(),
        )

    result = nested_secrets(spark, out)
    assert collect_multiset(result.drop("spans"), "*") == Counter(
        (row[0], *plain(row[1])) for row in rows
    )
    decoded = result.filter("doc_id IN (0, 1)").orderBy("doc_id").collect()
    assert [row.spans[:9] for row in decoded] == ["assign:0:", "assign:0:"]
    assert scan_secrets(documents(spark, [])).collect() == []


def test_an_assignment_is_listed_once_from_its_keyword_on(spark, out):
    text = f"é😀 %41 Token = '{ACCESS_KEY}' secret=short"
    documents(spark, make_doc_rows([text])).write.parquet(f"{out}/documents.parquet")
    (row,) = nested_secrets(spark, out).collect()
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (
        1,
        1,
        0,
        "assign:7:36,access:16:36",
    )
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
