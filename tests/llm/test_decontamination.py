"""All benchmark items in this module are synthetic test data."""

import random
from collections import Counter
from itertools import compress, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spectraloom.llm import decontamination
from spectraloom.llm.decontamination import (
    ContaminationConfig,
    longest_common_subsequence,
    drop_contaminated,
    find_contamination,
)
from spectraloom.llm.latent import (
    MIN_QUERY_WEIGHT,
    N_TERMS,
    fit_latent_space,
    extract_word_hashes,
    hashes_to_terms,
)
from spectraloom.llm.queries import benchmark_leaks
from spectraloom.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_retained_rows,
    collect_multiset,
    documents,
    make_doc_rows,
    generate_prose,
    words,
)

VERDICTS_BY_SEVERITY = ("copy", "paraphrase", "excerpt")


def make_benchmark_df(spark, rows):
    return create_local_df(
        spark,
        [(*row, None)[:3] for row in rows],
        "item_id long, text string, answer string",
    )


def collect_verdicts(contamination_df) -> dict[tuple, str]:
    matches = collect_multiset(
        contamination_df.selectExpr("doc_id", "inline(matches)"),
        "doc_id",
        "item_id",
        "verdict",
    )
    return {(doc_id, item_id): verdict for doc_id, item_id, verdict in matches}


def embed_passage(seed: int, passage: list[str]) -> str:
    return " ".join(
        [*words(seed, 40 + seed % 23), *passage, *words(seed + 1, seed % 50)]
    )


def reference_lcs_lengths(pattern: list, text: list) -> list[int]:
    """Return the LCS length of the pattern and each prefix of the text, using dynamic programming."""
    row = [0] * (len(text) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [0]
        for i, text_word in enumerate(text):
            row.append(
                prev_row[i] + 1
                if pattern_word == text_word
                else max(row[-1], prev_row[i + 1])
            )
    return row


@given(
    st.lists(st.integers(0, 3), max_size=70), st.lists(st.integers(0, 4), max_size=70)
)
def test_lcs_matches_reference(pattern, text):
    lengths = reference_lcs_lengths(pattern, text)
    assert longest_common_subsequence(pattern, text) == (
        lengths[-1],
        lengths.index(lengths[-1]),
    )


def test_latent_space_matches_dense_svd(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.sample(words(i % 6, 40), 28) + words(i + 9, 4)) for i in range(200)
    ]
    corpus = documents(spark, make_doc_rows(texts[:160]))
    queries = documents(spark, make_doc_rows(texts[160:]))
    space = fit_latent_space(corpus, queries, rank=6, passes=4, seed=0)

    terms = hashes_to_terms(extract_word_hashes(pa.array(texts))[0]).reshape(200, 32)
    counts = np.array([np.bincount(row, minlength=N_TERMS) for row in terms])
    tfidf = counts * np.log(201 / ((counts > 0).sum(axis=0) + 0.5))
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    tfidf[160:] *= MIN_QUERY_WEIGHT**0.5
    term_mask = counts.any(axis=0)
    _, values, vectors = np.linalg.svd(tfidf[:, term_mask], full_matrices=False)
    np.testing.assert_allclose(space.singular_values, values[:6], rtol=1e-3)
    np.testing.assert_allclose(
        np.linalg.svd(vectors[:6] @ space.vectors[term_mask])[1], 1, atol=1e-3
    )


def test_retrieves_injected_items_without_false_positives(spark):
    rng = random.Random(0)
    items = [words(5000 + i, 14 + i % 50) for i in range(600)]

    def paraphrase(item: list[str]) -> list[str]:
        replaced_positions = rng.sample(range(len(item) * 3 // 4), len(item) // 4)
        return [
            f"other{i}" if i in replaced_positions else word
            for i, word in enumerate(item)
        ]

    rows = make_doc_rows(embed_passage(2 * i, item) for i, item in enumerate(items))
    rows += make_doc_rows(
        (embed_passage(2000 + 2 * i, paraphrase(item)) for i, item in enumerate(items)),
        1000,
    )
    rows += make_doc_rows((generate_prose(7000 + i, 300) for i in range(300)), 2000)
    result = find_contamination(
        documents(spark, rows),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    pairs = {
        (row.doc_id, match.item_id) for row in result.collect() for match in row.matches
    }
    copies, paraphrases = (
        {(first_id + i, i) for i in range(600)} for first_id in (0, 1000)
    )
    assert copies <= pairs <= copies | paraphrases
    assert len(pairs & paraphrases) >= 0.95 * len(paraphrases)


def test_detects_copies_paraphrases_and_excerpts_with_large_benchmark(spark):
    rng = random.Random(0)
    items = [words(50_000 + i, 15 + i % 45) for i in range(5000)]

    def paraphrase(item: list[str]) -> list[str]:
        replaced_positions = rng.sample(range(len(item) * 3 // 4), len(item) // 5)
        return [
            f"other{i}" if i in replaced_positions else word
            for i, word in enumerate(item)
        ]

    def sample_excerpt(item: list[str]) -> list[str]:
        return item[rng.randint(0, len(item) - 13) :][:13]

    injected_pairs = list(enumerate(rng.sample(range(5000), 900)))
    texts = [
        embed_passage(
            2 * doc_id, (list, paraphrase, sample_excerpt)[doc_id % 3](items[item_id])
        )
        for doc_id, item_id in injected_pairs
    ]
    tables = documents(spark, make_doc_rows(texts)), make_benchmark_df(
        spark, enumerate(map(" ".join, items))
    )
    assert set(collect_verdicts(find_contamination(*tables))) == set(injected_pairs)

    cosine_pairs = set(
        collect_verdicts(
            find_contamination(*tables, ContaminationConfig(word_indexes=False))
        )
    )
    assert cosine_pairs <= set(injected_pairs)
    assert len(cosine_pairs & set(injected_pairs[1::3])) >= 0.9 * 300


def test_verdicts_match_brute_force_window_search(spark):
    rng = random.Random(2)
    items = [
        [f"w{rng.randrange(3000)}" for _ in range(length)]
        for length in (8, 12, 16, 20, 24, 30)
    ]

    def perturb(item: list[str]) -> list[str]:
        rate = rng.choice([0, 0.15, 0.35, 0.5, 0.7])
        return [
            word if rng.random() >= rate else "x"
            for word in item[: rng.choice([None, None, 14])]
        ]

    texts = [
        [*words(seed, seed % 40), *perturb(items[seed % 6]), *words(seed + 99, 9)]
        for seed in range(90)
    ]
    passages = [
        set(text[i : i + 32]) for text in texts + items for i in range(0, len(text), 32)
    ]
    frequency = Counter(word for passage in passages for word in passage)

    def has_min_idf_overlap(query_words: list[str], window: list[str]) -> bool:
        weights = np.log(
            (len(passages) + 1)
            / (np.array([frequency[word] for word in query_words]) + 0.5)
        )
        return weights @ np.isin(query_words, window) >= weights.sum() / 2

    def classify_window(item: list[str], window: list[str]) -> set[str]:
        lcs_ratio = (
            reference_lcs_lengths(item, window)[-1]
            / len(item)
            * has_min_idf_overlap(item, window)
        )
        ngrams = (" ".join(item[i : i + 13]) for i in range(len(item) - 12))
        verdict_flags = lcs_ratio >= 0.8, lcs_ratio >= 0.5 and has_min_idf_overlap(
            item[len(item) * 4 // 5 :], window
        )
        return set(
            compress(
                VERDICTS_BY_SEVERITY,
                [
                    *verdict_flags,
                    any(f" {ngram} " in f" {' '.join(window)} " for ngram in ngrams),
                ],
            )
        )

    expected = {}
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        windows = [
            text[i : i + max(32, 2 * len(item))]
            for i, word in enumerate(text)
            if word in item
        ]
        if verdicts := set().union(
            *(classify_window(item, window) for window in windows)
        ):
            expected[doc_id, item_id] = min(verdicts, key=VERDICTS_BY_SEVERITY.index)
    tables = documents(spark, make_doc_rows(map(" ".join, texts))), make_benchmark_df(
        spark, enumerate(map(" ".join, items))
    )
    assert (
        collect_verdicts(find_contamination(*tables, ContaminationConfig(rank=24)))
        == expected
    )
    assert set(expected.values()) == set(VERDICTS_BY_SEVERITY) and len(expected) < len(
        texts
    )


def test_paraphrase_with_large_gaps_requires_latent_search(spark):
    item = [f"q{i}" for i in range(24)]
    gapped_paraphrase = [
        token for i, word in enumerate(item) if i % 3 for token in (word, *words(i, 4))
    ]
    docs = documents(
        spark,
        make_doc_rows(
            [
                embed_passage(1, gapped_paraphrase),
                *(generate_prose(seed, 200) for seed in range(30)),
            ]
        ),
    )
    benchmark = make_benchmark_df(spark, [(7, " ".join(item))])
    assert collect_verdicts(
        find_contamination(docs, benchmark, ContaminationConfig(rank=24))
    ) == {(0, 7): "paraphrase"}
    assert (
        collect_verdicts(
            find_contamination(
                docs, benchmark, ContaminationConfig(rank=24, min_cosine=2)
            )
        )
        == {}
    )


def test_short_items_and_scripts_without_spaces(spark):
    chinese = "一列火车以每小时六十公里的速度行驶，另一列从对面开来，请问它们几点相遇？"
    japanese = "りんごが三つあります。二つ食べたら、いくつ残りますか"
    items = [
        chinese,
        japanese,
        "Who painted Guernica first?",
        "the of",
        "相遇问题",
        "เมืองหลวงของประเทศไทยคือที่ไหน",
    ]
    leaks = [
        f"今天的作业是{chinese.replace('，', ', ')}大家想一想",
        f"問題です{japanese}答えてください",
    ]
    leaks += [
        f"{generate_prose(1, 50)} WHO painted Guernica first! Again: who painted Guernica first",
        "one of the of the two",
    ]
    leaks += ["这是一道相遇问题的例子", f"คำถามคือ{items[5]}ครับ"]
    clean = [
        "火车每天从这里经过，我们从来不问它几点到。",
        "who first painted Guernica",
        "ประเทศไทยมีอาหารอร่อยมากมาย",
    ]
    rows = make_doc_rows(leaks + clean)
    config = ContaminationConfig(rank=24)
    docs = documents(spark, rows)
    benchmark = make_benchmark_df(spark, enumerate(items))

    result = find_contamination(docs, benchmark, config)
    expected = ["copy", "copy", "short_copy", "common_phrase", "short_copy", "copy"]
    assert collect_verdicts(result) == {
        (i, i): verdict for i, verdict in enumerate(expected)
    }
    assert set(collect_multiset(result.filter("contaminated"), "doc_id")) == {
        (0,),
        (1,),
        (2,),
        (4,),
        (5,),
    }
    assert_retained_rows(
        drop_contaminated(docs, benchmark.filter("item_id IN (2, 3)"), config),
        [*rows[:2], *rows[3:]],
    )


def test_verdicts_spans_and_answers_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_PASS", 600)
    question = [f"q{i}é" for i in range(30)]
    essay = [f"e{i}" for i in range(200)]
    paraphrased = [word if i % 3 else "x" for i, word in enumerate(question)]
    reformatted = [f"«{word.upper()}»!!" for word in question]
    passages = [
        reformatted,
        [*paraphrased, "it", "is", "1789"],
        [*paraphrased, "it", "is", "1492"],
        essay[50:80],
        question[::-1],
    ]
    benchmark = make_benchmark_df(
        spark, [(1, " ".join(question), "1789"), (2, " ".join(essay))]
    )
    docs = documents(
        spark,
        make_doc_rows(
            embed_passage(23 * (1 + i), passage) for i, passage in enumerate(passages)
        ),
    )
    result = find_contamination(docs, benchmark, answer_column="answer").selectExpr(
        "doc_id", "inline(matches)"
    )
    matches = collect_multiset(
        result, "doc_id", "item_id", "verdict", "first_word", "last_word", "has_answer"
    )
    expected = {
        (0, 1, "copy", 40, 69, False),
        (1, 1, "paraphrase", 41, 69, True),
        (3, 2, "excerpt", 40, 69, False),
    }
    assert set(matches) == expected


@pytest.mark.parametrize(
    "n_copies, answer",
    [(100, ""), (1, "yes " * 1000)],
    ids=["repeated item", "long answers"],
)
def test_benchmark_batches_respect_bytes_per_pass(spark, monkeypatch, n_copies, answer):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_PASS", 8000)
    texts = [generate_prose(300 + i, 20) for i in range(4)]
    text_indices = [0] * n_copies + [1, 2, 3]
    benchmark = make_benchmark_df(
        spark, [(item_id, texts[i], answer) for item_id, i in enumerate(text_indices)]
    )
    collected_tables = []
    original_to_arrow = type(benchmark).toArrow
    monkeypatch.setattr(
        type(benchmark),
        "toArrow",
        lambda df: collected_tables.append(original_to_arrow(df))
        or collected_tables[-1],
    )
    result = find_contamination(
        documents(spark, make_doc_rows(texts)), benchmark, answer_column="answer"
    )

    batch_sizes = [
        len(table) for table in collected_tables if "answer" in table.column_names
    ]
    assert (
        sum(batch_sizes) == len(texts) and (max(batch_sizes) - 1) * len(answer) < 8000
    )
    pairs = collect_multiset(
        result.selectExpr("doc_id", "inline(matches)"), "item_id", "doc_id"
    )
    assert pairs == Counter(enumerate(text_indices))


def test_edge_case_rows_in_corpus_and_benchmark(spark):
    item = generate_prose(77, 30)
    leaks = [
        (None, item, None, None),
        (-7, f"{generate_prose(1, 200_000)} {item}", "en", "web"),
        *[(3, item, "en", None)] * 2,
    ]
    benchmark = make_benchmark_df(
        spark,
        [
            (None, item),
            (None, item),
            (1, None),
            (2, ""),
            (3, "the of"),
            (4, "?! ... -"),
        ],
    )
    docs = documents(spark, [*EDGE_CASE_ROWS, *leaks])
    config = ContaminationConfig(rank=24)
    expected = Counter(
        [
            *((row[0], False) for row in EDGE_CASE_ROWS),
            *((row[0], True) for row in leaks),
        ]
    )
    assert (
        collect_multiset(
            find_contamination(docs, benchmark, config), "doc_id", "contaminated"
        )
        == expected
    )
    assert_retained_rows(drop_contaminated(docs, benchmark, config), EDGE_CASE_ROWS)


@pytest.mark.parametrize("n_docs, n_items", [(0, 1), (1, 0)])
def test_empty_tables(spark, n_docs, n_items):
    text = generate_prose(1, 40)
    result = find_contamination(
        documents(spark, make_doc_rows([text] * n_docs)),
        make_benchmark_df(spark, [(1, text)] * n_items),
    )
    assert list(map(tuple, result.collect())) == [(0, False, [])] * n_docs


def test_sample_corpus_leaks_match_substring_search(spark, sample_dir):
    docs, items = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    item_ids_by_doc = {
        doc.doc_id: sorted(
            item.item_id for item in items if item.text.lower() in doc.text.lower()
        )
        for doc in docs
    }
    expected = Counter(
        (doc_id, bool(item_ids), ",".join(map(str, item_ids)))
        for doc_id, item_ids in item_ids_by_doc.items()
    )
    assert (
        collect_multiset(
            benchmark_leaks(spark, sample_dir), "doc_id", "contaminated", "items"
        )
        == expected
    )
