import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from spectraloom.llm import infilling, queries
from spectraloom.llm.infilling import (
    CODE_POINTS,
    GRAPHEMES,
    LINES,
    WORDS,
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    make_doc_rows,
    generate_prose,
)

# Synthetic texts containing complete and partial sentinels.
SENTINEL_TEXTS = [
    "a <P> b",
    "<S>",
    "x<M>",
    "<<<P<S<M",
    "P>S>M><",
    "<p><s><m>",
    "<" * 9,
    "x",
]
ROWS = (
    EDGE_CASE_ROWS
    + make_doc_rows(SENTINEL_TEXTS * 12)
    + make_doc_rows((generate_prose(seed, 1 + seed) for seed in range(200)), 1000)
)


def reference_infill(
    doc_id: int | None, units: list[str], settings: InfillingConfig = InfillingConfig()
) -> tuple:
    digest = sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    text = "".join(units)
    if (
        not text
        or any(sentinel in text for sentinel in settings.sentinels)
        or draws[2] % 100 >= settings.percent
    ):
        return doc_id, "plain", len(units), None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    p, s, m = settings.sentinels
    if draws[3] % 100 < settings.suffix_first_percent:
        return (
            doc_id,
            "spm",
            len(units),
            len(prefix),
            len(middle),
            s + suffix + p + prefix + m + middle,
        )
    return (
        doc_id,
        "psm",
        len(units),
        len(prefix),
        len(middle),
        p + prefix + s + suffix + m + middle,
    )


@pytest.mark.parametrize(
    "settings, cut",
    [
        (InfillingConfig(), list),
        (
            InfillingConfig(LINES, 7, 100, 50, ("<|pre|>", "<|suf|>", "<|mid|>")),
            re.compile("[^\n]*\n|[^\n]+").findall,
        ),
    ],
)
def test_infilling_matches_reference_and_round_trips(spark, settings, cut):
    result = fill_in_middle(documents(spark, ROWS), settings)
    actual = collect_multiset(
        result.withColumn(
            "original", restore_original_text(col("text"), col("form"), settings)
        ),
        "*",
    )
    assert actual == Counter(
        (*reference_infill(row[0], cut(row[1] or ""), settings), row[1] or "")
        for row in ROWS
    )
    assert {row[1] for row in actual} == {"plain", "psm", "spm"}
    assert any(row[4] == 0 for row in actual)


def test_round_trip_query_hashes_all_rows_without_shuffle(spark, sample_dir):
    expected = Counter()
    for doc_id, text in collect_multiset(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    ):
        _, form, n_units, *lengths, output = reference_infill(doc_id, list(text or ""))
        digests = [
            sha256(version.encode()).hexdigest() for version in (output, text or "")
        ]
        expected[doc_id, n_units, form, *lengths, *digests] += 1
    result = queries.infilling_round_trip(spark, sample_dir)
    assert collect_multiset(result, "*") == expected
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


def test_grapheme_clusters_are_not_split():
    assert InfillingConfig(GRAPHEMES).unit_ends(
        "e\u0301\r\n\U0001f469\u200d\U0001f52cx"
    ) == [2, 4, 7, 8]


@given(
    st.text("ab \n\u0301\U0001f600", max_size=40),
    st.sampled_from([CODE_POINTS, GRAPHEMES, WORDS, LINES]),
)
def test_chunked_matching_preserves_unit_boundaries(text, unit):
    expected = InfillingConfig(unit).unit_ends(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(infilling, "UNITS_PER_MATCH", 3)
        assert list(InfillingConfig(unit).unit_ends(text)) == expected


@pytest.mark.parametrize(
    "sentinels",
    [("<P>", "<P>", "<M>"), ("ab", "bc", "d"), ("xx", "y", "z"), ("", "y", "z")],
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(sentinels=sentinels)


def test_rejects_unit_pattern_that_does_not_cover_text():
    with pytest.raises(ValueError, match="do not cover"):
        InfillingConfig("[a-z]").unit_ends("a b")


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(documents(spark, [])).count() == 0
