from collections import Counter, defaultdict

import pytest

from spectraloom.llm.mixing import Mixture, mix_decisions, mix_documents
from spectraloom.llm.queries import TRAINING_MIX
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_retained_rows,
    collect_multiset,
    documents,
    make_doc_rows,
    uses_python_workers,
    split,
)

SOURCE_SIZES = {
    "hot": 1500,
    "B": 200,
    "a": 20,
    "é": 300,
    "src10": 150,
    "src2": 3,
    None: 100,
}
ROWS = [
    row
    for source_index, (source, n_docs) in enumerate(SOURCE_SIZES.items())
    for row in make_doc_rows(
        ("w " * (1 + i % 37) for i in range(n_docs)),
        10_000 * source_index,
        source=source,
    )
] + make_doc_rows([None, " "], 90_000, source="blank")


def reference_targets(rows: list[tuple]) -> dict:
    """Allocate the budget by source weight, capping targets and redistributing the excess until none exceeds its cap."""
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        budget_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        targets = {
            source: budget_per_weight * weights[source] for source in sizes
        } | capped
        if not (
            newly_capped := {
                s: 2 * sizes[s] for s in sizes if targets[s] > 2 * sizes[s]
            }
        ):
            return targets
        capped |= newly_capped


def test_threshold_sampling_matches_sort_based_sampling(spark):
    docs = documents(spark, ROWS)
    result = mix_decisions(docs, TRAINING_MIX)
    decisions = result.collect()
    draws = dict(docs.select("doc_id", TRAINING_MIX.draw()).collect())
    assert {row.source: row.target for row in decisions} == pytest.approx(
        reference_targets(ROWS)
    )
    for source in SOURCE_SIZES:
        rows = sorted(
            (row for row in decisions if row.source == source),
            key=lambda row: draws[row.doc_id],
        )
        full_epochs, remaining_budget = divmod(rows[0].target, rows[0].source_size)
        for row in rows:
            assert (
                row.taken
                == row.size * (full_epochs + (2 * remaining_budget > row.size))
                <= 2 * row.size
            )
            remaining_budget -= row.size
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 37 / 2
    assert collect_multiset(
        mix_decisions(documents(spark, ROWS[::-1], 5), TRAINING_MIX), "*"
    ) == collect_multiset(result, "*")
    assert not uses_python_workers(result)


def test_smaller_budgets_select_subsets_of_larger_budgets(spark):
    mixture = Mixture(
        {"hot": 1, "é": 1, None: 0.5}, budgets=(0.05, 0.3, 1.0, 9.0), max_copies=3
    )
    copies = defaultdict(list)
    for row in (
        mix_decisions(documents(spark, ROWS), mixture).orderBy("budget").collect()
    ):
        copies[row.doc_id, row.source].append(row.copies)
    assert all(counts == sorted(counts) for counts in copies.values())
    assert all(
        counts[-1] == (3 if source in mixture.weights else 0)
        for (_, source), counts in copies.items()
    )
    assert 0 < sum(counts[0] for counts in copies.values()) < len(ROWS) / 10


def test_replicates_edge_case_rows_according_to_mix_decisions(spark):
    rows = [*EDGE_CASE_ROWS, *ROWS[1400:]]
    decisions = mix_decisions(documents(spark, rows), TRAINING_MIX).collect()
    assert Counter((row.doc_id, row.size) for row in decisions) == Counter(
        (row[0], len(split(row[1]))) for row in rows
    )
    assert {row.source: row.target for row in decisions} == pytest.approx(
        reference_targets(rows)
    )
    mixed = mix_documents(documents(spark, rows), TRAINING_MIX)
    assert collect_multiset(mixed, "doc_id") == Counter(
        (row.doc_id,) for row in decisions for _ in range(row.copies)
    )
    assert_retained_rows(
        mixed.filter("source = 'src2'"), [row for row in rows if row[3] == "src2"] * 2
    )
    assert not uses_python_workers(mixed)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_blank_corpus(spark, texts):
    decisions = mix_decisions(documents(spark, make_doc_rows(texts)), TRAINING_MIX)
    assert collect_multiset(decisions, "target", "taken") == Counter(
        [(0.0, 0)] * len(texts)
    )


def test_rejects_invalid_mixtures(spark):
    with pytest.raises(ValueError):
        Mixture((1, -1))
    with pytest.raises(ValueError):
        mix_documents(documents(spark, []), Mixture((1,), budgets=(1, 2)))
