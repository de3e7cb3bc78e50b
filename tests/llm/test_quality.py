import re
import string
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spectraloom.llm.mcd import chi_square_cdf, chi_square_quantile, fit_mcd
from spectraloom.llm.quality import (
    FEATURES,
    assess_quality,
    drop_low_quality,
    text_statistics,
)
from spectraloom.llm.queries import quality_outliers
from spectraloom.runtime import create_local_df, materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_retained_rows,
    collect_multiset,
    documents,
    make_doc_rows,
    generate_prose,
    split,
    words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_counts(text: str | None) -> tuple[int, ...]:
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(st.lists(st.text("aA#é😀\u00a0  \n\r", max_size=60), min_size=1, max_size=5))
def test_text_statistics_match_reference_counts(texts):
    stats = text_statistics(pa.array(texts))
    assert list(zip(*(stats[name] for name in COUNT_COLUMNS))) == list(
        map(plain_counts, texts)
    )


def test_chi_square_quantiles_match_known_values():
    quantiles = [
        chi_square_quantile(*case)
        for case in [(0.95, 1), (0.975, 2), (0.5, 5), (0.999, 8)]
    ]
    assert quantiles == pytest.approx([3.841, 7.378, 4.351, 26.124], abs=1e-3)


def reference_mcd(
    points: np.ndarray, floors: np.ndarray | float = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit standard FastMCD with multiple random starts, exact half-samples and one reweighting step."""
    n, p = points.shape
    rng = np.random.default_rng(0)

    def fit(subset, support_fraction):
        correction = support_fraction / chi_square_cdf(
            chi_square_quantile(support_fraction, p), p + 2
        )
        return (
            subset.mean(0),
            correction * np.cov(subset.T, bias=True) + np.eye(p) * floors**2,
        )

    def squared_mahalanobis(center, covariance):
        return np.einsum(
            "ij,jk,ik->i", points - center, np.linalg.inv(covariance), points - center
        )

    def run_c_steps(estimate):
        for _ in range(30):
            estimate = fit(
                points[np.argsort(squared_mahalanobis(*estimate))[: n // 2 + 1]], 0.5
            )
        return estimate

    initial_estimates = (fit(rng.choice(points, p + 2), 0.5) for _ in range(20))
    best = min(
        map(run_c_steps, initial_estimates),
        key=lambda estimate: np.linalg.det(estimate[1]),
    )
    return fit(
        points[squared_mahalanobis(*best) <= chi_square_quantile(0.975, p)], 0.975
    )


def test_mcd_is_robust_to_clustered_outliers_per_group(spark, monkeypatch):
    monkeypatch.setattr("spectraloom.llm.mcd.GROUPS_AT_ONCE", 1)
    rng = np.random.default_rng(1)
    transform = np.array([[1, 0.9, 0], [0, 0.4, 0], [0, 0.5, 2]])
    samples_by_group = {
        group: rng.normal(size=(1500, 3)) @ transform + 10 * group for group in (0, 1)
    }
    for samples in samples_by_group.values():
        samples[:450] += [6, -6, 0]
    rows = [
        (group, point)
        for group, samples in samples_by_group.items()
        for point in samples.tolist()
    ]
    points = materialize(
        create_local_df(spark, rows, "group long, point array<double>").repartition(4)
    )
    models = fit_mcd(points, floors=[0.01] * 3).collect()
    assert len(models) == 2
    for group, center, whitening in models:
        expected_center, expected_covariance = reference_mcd(samples_by_group[group])
        whitening = np.reshape(whitening, (3, 3))
        np.testing.assert_allclose(center, expected_center, atol=0.05)
        np.testing.assert_allclose(
            whitening @ expected_covariance @ whitening.T, np.eye(3), atol=0.05
        )


def test_assesses_quality_per_group_and_handles_edge_case_rows(spark):
    def make_table_text(seed: int) -> str:
        return " | ".join(dict.fromkeys(words(seed, 120)))

    # Synthetic low-quality texts.
    low_quality_texts = [
        make_table_text(1),
        generate_prose(2, 100).upper(),
        " ".join(f"{word}###" for word in words(3, 99)),
        "buy now " * 60,
    ]
    clean_rows = make_doc_rows(
        (generate_prose(seed, 60 + seed) for seed in range(80)), 100
    )
    clean_rows += make_doc_rows(
        map(make_table_text, range(100, 160)), 300, source="tables"
    )
    clean_rows += make_doc_rows(
        [generate_prose(500, 90)], 500, source="tiny"
    ) + make_doc_rows([generate_prose(501, 90)], 501, lang="rare")
    rows = [
        *EDGE_CASE_ROWS,
        *clean_rows,
        *make_doc_rows(low_quality_texts),
        *make_doc_rows([make_table_text(7)] * 200, 1000),
    ]

    verdicts = collect_multiset(
        assess_quality(documents(spark, rows)), "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    expected_counts = [(row[0], plain_counts(row[1])) for row in rows]
    assert verdicts == Counter(
        (doc_id, *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        for doc_id, counts in expected_counts
    )
    long_edge_rows = [row for row in EDGE_CASE_ROWS if len(split(row[1])) >= 50]
    assert_retained_rows(
        drop_low_quality(documents(spark, rows)), [*clean_rows, *long_edge_rows]
    )


def reference_features(text: str) -> list[float]:
    n_words, n_chars, n_symbols, n_dup_lines, n_repeats = plain_counts(text)
    categories = Counter(map(unicodedata.category, text))
    char_counts = (
        n_symbols,
        categories["Lu"],
        categories["Nd"],
        len(re.findall("[.,;:!?]", text)),
    )
    ratios = [
        sum(len(word) <= 3 for word in split(text)) / n_words,
        *(count / n_chars for count in char_counts),
    ]
    ratios += [n_dup_lines / (text.count("\n") + 5), n_repeats / n_words]
    return [np.log(n_chars / n_words), *np.arcsin(np.sqrt(ratios))]


def test_quality_matches_reference_across_language_and_source_sizes(spark):
    letters = "абцдефгхийклмнопщрстувшжыз"
    cyrillic = str.maketrans(string.ascii_letters, letters + letters.upper())
    clean_rows, low_quality_rows = (
        make_doc_rows(generate_prose(seed, 70 + seed) for seed in range(120)),
        [],
    )
    for size in (10, 49, 50):
        texts = [
            generate_prose(1000 * size + n, 80 + 3 * n).translate(cyrillic)
            for n in range(size + 2)
        ]
        clean_rows += make_doc_rows(texts[2:], 1000 * size, lang=f"ru{size}")
        # Synthetic low-quality documents. The second is the only document from its source in this language.
        low_quality_rows += make_doc_rows([texts[0].upper()], -size, lang=f"ru{size}")
        low_quality_rows += make_doc_rows(
            [texts[1].replace(" ", "## ")],
            -1000 * size,
            lang=f"ru{size}",
            source="spam",
        )
    rows = clean_rows + low_quality_rows
    floors = np.array(list(FEATURES.values()))
    results_by_id = {
        row.doc_id: row for row in assess_quality(documents(spark, rows)).collect()
    }
    assert {doc_id for doc_id, row in results_by_id.items() if row.kept} == {
        row[0] for row in clean_rows
    }

    points = np.array([reference_features(row[1]) for row in rows])
    for group in {row[2:] for row in rows}:
        group_indices, lang_indices = (
            [i for i, row in enumerate(rows) if row[2 : 2 + n] == group[:n]]
            for n in (2, 1)
        )
        fits = reference_mcd(points[group_indices], floors), reference_mcd(
            points[lang_indices], floors
        )
        center, covariance = (
            np.average(pair, axis=0, weights=[len(group_indices), 3])
            for pair in zip(*fits)
        )
        for i in group_indices:
            squared_distance = (points[i] - center) @ np.linalg.solve(
                covariance, points[i] - center
            )
            assert results_by_id[rows[i][0]].distance == pytest.approx(
                squared_distance**0.5, rel=0.05, abs=0.1
            )
            assert results_by_id[rows[i][0]].kept == (
                squared_distance <= chi_square_quantile(1 - 1e-7, 8)
            )


@pytest.mark.parametrize("texts", [[], [generate_prose(1, 50), generate_prose(2, 49)]])
def test_falls_back_to_base_rules_without_comparable_documents(spark, texts):
    result = assess_quality(documents(spark, make_doc_rows(texts)))
    verdicts = collect_multiset(
        result.selectExpr("doc_id", "kept", "round(distance, 9)"), "*"
    )
    assert verdicts == Counter([(0, True, 0), (1, False, None)][: len(texts)])


def test_verdicts_match_held_out_labels(spark, sample_dir):
    labelled = quality_outliers(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = collect_multiset(
        labelled.filter("NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
